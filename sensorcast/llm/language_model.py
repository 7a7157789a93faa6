"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

The model grows with the corpus, so it is built in shards of bounded size. It is broadcast if its measured size is
within the limit. Otherwise, n-gram lookups are shuffled to the shards. Both strategies produce identical scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sensorcast.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_indices,
    mix64,
    sizes_to_offsets,
    run_offsets,
    segment_sums,
)
from sensorcast.llm.bloom_counts import (
    LEVEL_COUNTS,
    MAX_ORDER,
    Shard,
    build_filter,
    shard_offsets,
)
from sensorcast.llm.frames import split_batches_by_bytes, map_texts, sanitize_text
from sensorcast.llm.words import hash_whitespace_words, utf8_bytes
from sensorcast.runtime import map_arrow_batches, materialize, materialize_with_stats

MAX_MODEL_BROADCAST_BYTES = 256 << 20
TEXT_BYTES_PER_SHARD = 8 << 20

_BATCH_BYTES = 4 << 20
# A worker holding the full model has less memory for its batch, and shards are fetched a few at a time.
_BATCH_BYTES_BESIDE_MODEL = 1 << 20
_FETCH_BYTES = 4 << 20
_TASKS_PER_PARTITION = 4
_BOUNDARY = 0
# Shuffle-based scoring runs in this many sequential waves, each freeing its shuffle files before the next starts.
_WAVES = 2

# Witten-Bell smoothing needs the number of distinct words following a history. It is estimated from the history's
# count using Heaps' law: factor * count ** exponent.
_HEAPS_FACTOR, _HEAPS_EXPONENT = 16.0, 0.75

_BLOCK_COLUMNS = {
    "words": np.uint64,
    "word_counts": np.uint32,
    "ngrams": np.uint32,
    "ngram_counts": np.uint32,
}
_SHARD_SCHEMA = "shard bigint, words binary, word_counts binary, cells binary, n_tokens bigint, n_words bigint"
_SCORE_COLUMNS = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """N-gram counts stored in ``shards``. ``n_tokens`` is the corpus size and ``n_words`` the vocabulary size."""

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_words: int
    n_bytes: int


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, one row per order, and the token offsets of the texts.

    A single boundary token ends each text and serves as its first word's history. N-grams extending past it get key 0.
    """
    words = hash_whitespace_words(texts)
    tokens = np.insert(words.hashes, words.offsets[1:], _BOUNDARY)
    sizes = np.diff(words.offsets) + 1
    _, position = segment_indices(sizes)
    keys = np.empty((order, len(tokens)), np.uint64)
    hashes = tokens
    for n in range(1, order + 1):
        keys[n - 1] = np.where(position + 2 >= n, hashes >> 3 << 3 | n, 0)
        hashes = mix64((np.roll(hashes, 1) + 1) * GOLDEN_RATIO_64 + tokens)
    return keys, sizes_to_offsets(sizes)


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated keys in shard order, and the inverse indices that reconstruct ``keys``.

    Each key's index is packed into its low bits so that a plain sort can replace a much slower argsort. If two keys
    share all their high bits, duplicates may remain, which only causes redundant lookups.
    """
    flat_keys = keys.ravel()
    index_bits = keys.size.bit_length()
    packed = flat_keys >> index_bits << index_bits | np.arange(
        keys.size, dtype=np.uint64
    )
    packed.sort()
    packed &= (1 << index_bits) - 1
    sorted_keys = flat_keys[packed.view(np.int64)]
    inverse = np.empty(keys.size, np.uint32)
    is_run_start = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    inverse[packed.view(np.int64)] = np.cumsum(is_run_start, dtype=np.uint32) - 1
    return sorted_keys[is_run_start], inverse.reshape(keys.shape)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack numeric sequences into binary values, which Spark shuffles without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _from_binary_array(
    binary_array: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the values and offsets packed by ``_to_binary_array``."""
    data, byte_offsets = utf8_bytes(binary_array)
    return data.copy().view(dtype), byte_offsets // np.dtype(dtype).itemsize


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1


def _count_ngrams_by_shard(texts: pa.Array, order: int, n_shards: int) -> list:
    """Count a batch's n-grams, one row per shard. Within a shard, higher-order n-grams use 32-bit fingerprints."""
    keys = _ngram_keys(texts, order)[0]
    keys, counts = np.unique(keys[keys != 0], return_counts=True)
    shard_ids, offsets = shard_offsets(keys, n_shards)
    is_word = keys & MAX_ORDER == 1
    columns = [shard_ids]
    column_sources = (
        (keys, is_word),
        (counts, is_word),
        (keys, ~is_word),
        (counts, ~is_word),
    )
    for (values, mask), dtype in zip(column_sources, _BLOCK_COLUMNS.values()):
        columns.append(
            _to_binary_array(
                values[mask].astype(dtype), sizes_to_offsets(mask)[offsets]
            )
        )
    return columns


def _merge_word_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts, len(unique_keys)).astype(np.uint64)


def _merge_ngram_counts(
    fingerprints: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by fingerprint, packing each pair into one 64-bit integer so that they sort together."""
    if not len(fingerprints):
        return fingerprints, counts
    pairs = np.stack((counts, fingerprints), axis=1).astype("<u4", copy=False)
    pairs.view("<u8").ravel().sort()
    starts = run_offsets(pairs[:, 1])[:-1]
    return pairs[starts, 1], np.add.reduceat(pairs[:, 0], starts, dtype=np.uint64)


def _build_shard(blocks: pa.Table) -> pa.Table:
    columns = [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in _BLOCK_COLUMNS.items()
    ]
    (words, word_counts), (ngrams, counts) = _merge_word_counts(
        *columns[:2]
    ), _merge_ngram_counts(*columns[2:])
    shard = Shard.of(words, word_counts, build_filter(ngrams, counts))
    totals = {"n_tokens": int(word_counts.sum()), "n_words": len(words)}
    return pa.Table.from_pylist(
        [{"shard": blocks["shard"][0].as_py(), **shard._asdict(), **totals}]
    )


def _repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin. Shards are few and large, so hash partitioning would cause skew."""
    n_partitions = min(
        n_shards,
        _TASKS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.withColumn("shard", col("shard").cast("int")).repartitionById(
        n_partitions, "shard"
    )


def train_model(
    docs: DataFrame, order: int = 3, text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD
) -> NgramModel:
    """Train a model by counting the n-grams up to ``order`` in the full ``text`` of each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null is treated as empty.
    No n-grams are pruned; singletons are stored in the first level of the Bloom filter.
    Counts are pre-aggregated per batch before the shuffle, so frequent n-grams do not cause skew.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}.")
    texts = docs.select(sanitize_text())
    n_shards = math.ceil(_total_text_bytes(texts) / text_bytes_per_shard)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            _count_ngrams_by_shard(batch["text"], order, n_shards)
            for batch in split_batches_by_bytes(batches, _BATCH_BYTES)
        )

    blocks = map_arrow_batches(
        texts,
        count_ngrams,
        ", ".join(["shard bigint", *(f"{name} binary" for name in _BLOCK_COLUMNS)]),
    )
    by_shard = _repartition_by_shard(blocks, n_shards).groupBy("shard")
    shards = materialize_with_stats(
        by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), _FETCH_BYTES
    )
    totals = shards.rows.agg(
        zeroifnull(F.sum("n_tokens")), zeroifnull(F.sum("n_words"))
    ).first()
    return NgramModel(
        shards.rows.select("shard", *Shard._fields),
        n_shards,
        order,
        *totals,
        shards.n_bytes,
    )


def _score_batch(
    texts: pa.Array, lookup_counts: Callable, order: int, unigram_total: int
) -> list:
    """Compute the score columns. ``lookup_counts`` returns the model's counts for keys from ``_deduplicate_keys``."""
    keys, offsets = _ngram_keys(texts, order)
    unique_keys, inverse = _deduplicate_keys(keys)
    counts, *higher_order_counts = lookup_counts(unique_keys)[inverse]
    probs = (counts + 1) / unigram_total
    n_known = segment_sums((counts > 0).astype(np.int64), offsets)
    base_score = segment_sums(np.log10(probs), offsets)
    for order_keys, estimated_counts in zip(keys[1:], higher_order_counts):
        history_counts = np.where(order_keys != 0, np.roll(counts, 1), 0)
        # Cap each count at those of the n-gram's prefix and suffix, which removes most Bloom filter false positives.
        counts = np.minimum(estimated_counts, np.minimum(history_counts, counts))
        n_successors = _HEAPS_FACTOR * np.maximum(history_counts, 1) ** _HEAPS_EXPONENT
        probs = (counts + n_successors * probs) / (history_counts + n_successors)
    return [
        np.diff(offsets),
        n_known,
        base_score,
        segment_sums(np.log10(probs), offsets),
    ]


def _score_by_broadcast(
    docs: DataFrame, model: NgramModel, score: Callable
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    n_shards = model.n_shards
    broadcasts = {
        shard_id: sc.broadcast(tuple(fields))
        for shard_id, *fields in model.shards.toLocalIterator()
    }

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys))
        shard_ids, offsets = shard_offsets(keys, n_shards)
        for shard_id, start, end in zip(shard_ids.tolist(), offsets, offsets[1:]):
            if shard_id in broadcasts:
                counts[start:end] = Shard(*broadcasts[shard_id].value).counts(
                    keys[start:end]
                )
        return counts

    scored = map_texts(
        docs,
        lambda texts: score(texts, lookup_counts),
        _SCORE_COLUMNS,
        max_bytes=_BATCH_BYTES_BESIDE_MODEL,
    )
    scored = materialize(scored)
    for broadcast in broadcasts.values():
        broadcast.destroy()
    return scored


def _serialize_batches(texts: DataFrame) -> DataFrame:
    """Serialize each batch as one compressed row, materialized to keep ``bundle`` IDs stable across task retries."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield [pa.array([sink.getvalue().to_pybytes()])]

    compressed = map_arrow_batches(texts, compress_batches, "texts binary")
    return materialize(compressed.withColumn("bundle", monotonically_increasing_id()))


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _build_shard_requests(
    serialized_batches: DataFrame, order: int, n_shards: int
) -> DataFrame:
    """Build one lookup request per batch and shard, with its distinct word keys and 32-bit n-gram fingerprints."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for batch_id, payload in zip(batch["bundle"], batch["texts"]):
                keys, _ = _deduplicate_keys(
                    _ngram_keys(_deserialize_batch(payload)["text"], order)[0]
                )
                (shard_ids, offsets), is_word = (
                    shard_offsets(keys, n_shards),
                    keys & MAX_ORDER == 1,
                )
                word_offsets = sizes_to_offsets(is_word)[offsets]
                words = _to_binary_array(keys[is_word], word_offsets)
                ngrams = _to_binary_array(
                    keys[~is_word].astype(np.uint32), offsets - word_offsets
                )
                yield [pa.repeat(batch_id, len(shard_ids)), shard_ids, words, ngrams]

    return map_arrow_batches(
        serialized_batches,
        build_requests,
        "bundle bigint, shard bigint, asked_words binary, asked_ngrams binary",
    )


def _lookup_in_shards(requests: DataFrame, model: NgramModel) -> DataFrame:
    """Look up word counts and Bloom filter levels. Requests are sorted after their shard's row and streamed."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard_id = None
        shard = None
        empty_shard = Shard(b"", b"", bytes(8))
        for batch in batches:
            offsets = run_offsets(batch["shard"].to_numpy())
            for start, end in zip(offsets, offsets[1:]):
                if not batch["bundle"][start].is_valid:
                    shard_id = batch["shard"][start]
                    shard = Shard(*(batch[c][start].as_py() for c in Shard._fields))
                    start += 1
                if len(shard_requests := batch[start:end]):
                    target_shard = (
                        shard if shard_requests["shard"][0] == shard_id else empty_shard
                    )
                    words, word_offsets = _from_binary_array(
                        shard_requests["asked_words"], np.uint64
                    )
                    ngrams, ngram_offsets = _from_binary_array(
                        shard_requests["asked_ngrams"], np.uint32
                    )
                    counts = _to_binary_array(
                        target_shard.exact_counts(words), word_offsets
                    )
                    yield [
                        shard_requests["bundle"],
                        shard_requests["shard"],
                        counts,
                        _to_binary_array(target_shard.levels(ngrams), ngram_offsets),
                    ]

    combined_rows = _repartition_by_shard(
        model.shards.unionByName(requests, allowMissingColumns=True), model.n_shards
    )
    sorted_rows = combined_rows.sortWithinPartitions("shard", asc_nulls_first("bundle"))
    return map_arrow_batches(
        sorted_rows,
        lookup_partition,
        "bundle bigint, shard int, word_counts binary, levels binary",
    )


def _score_by_shuffle(docs: DataFrame, model: NgramModel, score: Callable) -> DataFrame:
    """Score texts in batches of bounded size. Each batch looks up its distinct n-grams in the shards once."""
    texts = docs.select("doc_id", sanitize_text())
    schema = StructType([texts.schema[0], *StructType.fromDDL(_SCORE_COLUMNS)])

    def score_cogroup(serialized_batch: pa.Table, responses: pa.Table) -> pa.Table:
        sorted_responses = responses.sort_by("shard")

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            counts = np.empty(len(keys))
            is_word = keys & MAX_ORDER == 1
            counts[is_word] = _from_binary_array(
                sorted_responses["word_counts"].combine_chunks(), np.uint64
            )[0]
            counts[~is_word] = LEVEL_COUNTS[
                _from_binary_array(
                    sorted_responses["levels"].combine_chunks(), np.uint8
                )[0]
            ]
            return counts

        batch = _deserialize_batch(serialized_batch["texts"][0])
        return pa.table(
            [batch["doc_id"], *score(batch["text"], lookup_counts)], names=schema.names
        )

    def score_wave(wave_batches: DataFrame) -> DataFrame:
        responses = _lookup_in_shards(
            _build_shard_requests(wave_batches, model.order, model.n_shards), model
        )
        return materialize_with_stats(
            wave_batches.groupBy("bundle")
            .cogroup(responses.groupBy("bundle"))
            .applyInArrow(score_cogroup, schema)
        ).rows

    serialized_batches = _serialize_batches(texts)
    wave_col = pmod(xxhash64("bundle"), lit(_WAVES))
    return reduce(
        DataFrame.union,
        (
            score_wave(serialized_batches.filter(wave_col == wave))
            for wave in range(_WAVES)
        ),
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_MODEL_BROADCAST_BYTES,
) -> DataFrame:
    """Score the full text of each row and return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)``.

    Scores are log10 probabilities. ``base_score`` uses only the model's unigram probabilities,
    ``(count + 1) / (n_tokens + n_words + 1)``, and ``n_known`` is the number of tokens seen in training. ``score``
    interpolates the unigram probabilities with higher-order n-grams using Witten-Bell smoothing.

    A null or empty text consists of the end token only. A model trained on no rows scores every text as 0.
    Null and duplicate IDs are passed through, and other columns are ignored.
    """
    order = model.order
    unigram_total = model.n_tokens + model.n_words + 1

    def score_texts(texts: pa.Array, lookup_counts: Callable) -> list:
        return _score_batch(texts, lookup_counts, order, unigram_total)

    scored = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )(docs, model, score_texts)
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
