"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned on a histogram of lengths, whose size is
bounded by the sequence capacity. Spark then assigns the pieces to the planned slots. The result matches running
best-two-fit on the whole corpus, regardless of partitioning.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from sensorcast.llm.arrays import to_list_array, segment_indices, sizes_to_offsets
from sensorcast.llm.frames import split_batches_by_bytes, sanitize_text
from sensorcast.llm.tokens import ENCODING_BATCH_BYTES, broadcast_encoder
from sensorcast.runtime import map_arrow_batches, materialize_with_stats

_MIN_SALT_BUCKETS = 64
_PIECES_PER_SALT_BUCKET = 1_000_000
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split documents longer than ``capacity`` into pieces of that length.

    Returns ``(doc_id, piece, start, length, ids_crc32)``, plus ``ids`` if ``keep_ids`` is set. ``start`` is the
    piece's token offset in its document; the checksum covers the ids as little-endian 32-bit integers. A null or
    empty text yields only the EOS token. Every row is treated as a document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches_by_bytes(batches, ENCODING_BATCH_BYTES):
            ids, offsets = get_encoder().ids(batch["text"])
            ids, sizes = (
                np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False),
                np.diff(offsets) + 1,
            )
            row_idx, piece_idx = segment_indices(-(-sizes // capacity))
            lengths = np.minimum(sizes[row_idx] - piece_idx * capacity, capacity)
            piece_offsets = sizes_to_offsets(lengths)
            checksums = np.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(piece_offsets, piece_offsets[1:])
                ],
                np.int64,
            )
            columns = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                lengths,
                checksums,
            ]
            yield [*columns, to_list_array(ids, piece_offsets)] if keep_ids else columns

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return map_arrow_batches(
        texts, tokenize_partition, f"{schema}, ids array<int>" if keep_ids else schema
    )


def _best_fit_pair(length_counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum up to ``free_space``. Ties go to the most even pair."""
    shorter = np.flatnonzero(length_counts[: free_space // 2 + 1])
    lengths = np.flatnonzero(length_counts[:free_space])
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (length_counts[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return ()
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return shorter[best_idx], longer[best_idx]


def plan_sequences(length_counts: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Run best-two-fit on a histogram with ``length_counts[n]`` pieces of length ``n``. Its last index is the capacity.

    Yields each packing pattern (piece counts by length) and the number of consecutive sequences that use it.
    """
    length_counts, capacity = length_counts.copy(), len(length_counts) - 1
    while length_counts.any():
        pattern = np.zeros_like(length_counts)
        free_space = capacity
        upper_bound = capacity + 1
        while (
            fitting_lengths := np.flatnonzero(
                length_counts[: min(free_space + 1, upper_bound)]
            )
        ).size:
            smallest = upper_bound = fitting_lengths[-1]
            pattern[smallest] = min(length_counts[smallest], free_space // smallest)
            free_space -= pattern[smallest] * smallest
        required_counts = pattern.copy()
        if (
            free_space
            and pattern.sum() > 1
            and sum(
                pair := _best_fit_pair(length_counts - pattern, free_space + smallest)
            )
            > smallest
        ):
            np.add.at(required_counts, list(pair), 1)
            pattern = required_counts.copy()
            pattern[smallest] -= 1
        is_used = pattern > 0
        n_repeats = (
            int(((length_counts - required_counts)[is_used] // pattern[is_used]).min())
            + 1
        )
        length_counts -= n_repeats * pattern
        yield pattern, n_repeats


def _build_slot_table(length_counts: np.ndarray) -> pa.Table:
    """Build the lookup table that maps rank ranges within each piece length to sequences and offsets."""
    slots = []
    next_rank = np.zeros_like(length_counts)
    sequence_id = 0
    for pattern, n_repeats in plan_sequences(length_counts):
        offset = 0
        for length in np.flatnonzero(pattern)[::-1]:
            end_rank = next_rank[length] + n_repeats * pattern[length]
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    sequence_id,
                    pattern[length],
                    offset,
                )
            )
            next_rank[length] = end_rank
            offset += length * pattern[length]
        sequence_id += n_repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _rank_within_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window so no single task sorts all pieces of a length."""
    order_cols = ("doc_id", "piece", "ids_crc32")
    n_salt_buckets = max(
        _MIN_SALT_BUCKETS, math.ceil(n_pieces / _PIECES_PER_SALT_BUCKET)
    )
    salted = pieces.withColumn("lane", pmod(xxhash64(*order_cols), lit(n_salt_buckets)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = materialize_with_stats(
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("ahead"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy(*order_cols)
    )
    return salted.join(bucket_offsets.lookup, ["length", "lane"]).withColumn(
        "rank", col("ahead") + rank_in_bucket - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``. Both are zero-based, without gaps.

    Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the two unpacked
    pieces that best fit the freed space, if that leaves less unused. Pieces of equal length are assigned to slots in
    a deterministic pseudo-random order. Empty input returns no rows.
    """
    materialized = materialize_with_stats(pieces)
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized.rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
        length_counts[length] = count
    slots = materialize_with_stats(
        pieces.sparkSession.createDataFrame(_build_slot_table(length_counts))
    )
    with_slots = _rank_within_length(materialized.rows, materialized.n_rows).join(
        slots.lookup, "length"
    )
    return with_slots.filter("rank >= first_rank AND rank < end_rank").select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Run ``tokenize_and_split`` and ``pack_pieces``, returning one row per piece with its sequence and offset."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_id, keep_ids), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, offsets)`` training rows from packed pieces, which must include ``ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
