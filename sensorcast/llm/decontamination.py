"""Benchmark contamination detection using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiles can occur in any order, so an item is detected even if its sentences are reordered or interleaved with other
text. The benchmark is indexed by its seeds (word n-grams of the minimum match length) and broadcast in blocks of
bounded size. Documents are never shuffled, and a pair is tiled only if its shared seeds could reach the minimum
coverage.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from sensorcast.llm.arrays import (
    segment_indices,
    find_in_sorted,
    sizes_to_offsets,
    slices_by_size,
    segment_sums,
)
from sensorcast.llm.frames import (
    BATCH_BYTES,
    split_batches_by_bytes,
    deduplicate_by_id,
    sanitize_text,
    exclude_ids,
)
from sensorcast.llm.words import WordHashes, hash_alphanumeric_words, ngrams
from sensorcast.runtime import map_arrow_batches, materialize
from sensorcast.sources.files import empty_dataframe

# A block's index uses 40 bytes per word: about 50 MB for prose, or 170 MB if every word is a single letter.
BLOCK_BYTES = 8 << 20

_MODULUS, _RADIX = (1 << 61) - 1, 1_000_003
_SCREEN_BITS = 22
_SEEDS_AT_ONCE = 1 << 20
_ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})
_TILES = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "length")])
)
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<item_start:int,doc_start:int,length:int>>"


def _rolling_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of each window of ``length`` tokens with no marked (None) token."""
    outgoing_factor = pow(_RADIX, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _RADIX
            + token
            - (tokens[end - length] * outgoing_factor if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield end - length + 1, window_hash


def _shared_windows(item: list, doc: list, length: int) -> list[tuple[int, deque]]:
    """Return ``(item start, document starts)`` for each unmarked item window whose hash occurs in the document.

    Identical windows share one queue of starts, so the cost for repetitive text grows with its length rather than
    with the number of matching pairs.
    """
    windows = list(_rolling_hashes(item, length))
    starts_by_hash = {window_hash: deque() for _, window_hash in windows}
    for doc_start, window_hash in (
        _rolling_hashes(doc, length) if starts_by_hash else ()
    ):
        if window_hash in starts_by_hash:
            starts_by_hash[window_hash].append(doc_start)
    return [
        (item_start, starts_by_hash[window_hash])
        for item_start, window_hash in windows
        if starts_by_hash[window_hash]
    ]


def _mark_tiles(item: list, doc: list, length: int) -> Iterator[tuple[int, int, int]]:
    """Mark matches of ``length`` in place and yield them, earliest first.

    Existing tiles are at least this long and cannot lie strictly inside a window, so checking its endpoints is enough.
    """

    def is_unmarked(tokens: list, start: int) -> bool:
        return tokens[start] is not None and tokens[start + length - 1] is not None

    for item_start, doc_starts in _shared_windows(item, doc, length):
        while doc_starts and not is_unmarked(doc, doc_starts[0]):
            doc_starts.popleft()
        for doc_start in doc_starts if is_unmarked(item, item_start) else ():
            if (
                item[item_start : item_start + length]
                == doc[doc_start : doc_start + length]
            ):
                item[item_start : item_start + length] = doc[
                    doc_start : doc_start + length
                ] = [None] * length
                yield item_start, doc_start, length
                break


def greedy_tiles(
    item: Sequence[int], doc: Sequence[int | None], min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as ``(item start, document start, length)``, longest first with ties broken by earliest start.

    The next matching length is found by binary search, with one rolling hash pass per step.
    """
    item, doc, tiles = list(item), list(doc), []
    length = min(len(item), len(doc))
    while length >= min_match:
        tiles += _mark_tiles(item, doc, length)
        shorter_lengths = range(min_match, length)
        length = (
            min_match
            - 1
            + bisect_left(
                shorter_lengths, True, key=lambda n: not _shared_windows(item, doc, n)
            )
        )
    return tiles


class _SeedIndex(NamedTuple):
    """Inverted index for a block of items. ``seeds`` is sorted, and the other arrays refer to seeds by position."""

    item_ids: pa.Array
    words: np.ndarray
    word_offsets: np.ndarray
    needed: np.ndarray
    seeds: np.ndarray
    screen: np.ndarray
    item_seeds: np.ndarray
    seed_offsets: np.ndarray
    postings: np.ndarray
    posting_offsets: np.ndarray


def _build_index(items: pa.Table, min_match: int, min_coverage: float) -> _SeedIndex:
    """Index each item under just enough of its rarest seeds that any match must contain one (prefix filtering).

    The remaining seeds cover too few words to match on their own, so a phrase shared by many items adds no postings.
    """
    words = hash_alphanumeric_words(items["text"].combine_chunks())
    word_counts = np.diff(words.offsets)
    min_covered = np.ceil(word_counts * min_coverage - 1e-9).astype(np.int64)
    hashes, seed_offsets = ngrams(words, min_match)
    seeds, item_seeds, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    seed_items, seed_starts = segment_indices(np.diff(seed_offsets))
    covered_words = (words.offsets[seed_items] + seed_starts)[:, None] + np.arange(
        min_match
    )
    max_frequencies = np.zeros(len(words.hashes), np.int64)
    np.maximum.at(
        max_frequencies,
        covered_words.ravel(),
        np.repeat(frequencies[item_seeds], min_match),
    )
    word_items, rank = segment_indices(word_counts)
    is_rare = np.empty(len(max_frequencies), bool)
    is_rare[np.lexsort((-max_frequencies, word_items))] = (
        rank >= min_covered[word_items] - 1
    )
    is_indexed = is_rare[covered_words].any(axis=1)
    posting_seeds, postings = np.divmod(
        np.unique(item_seeds[is_indexed] * len(word_counts) + seed_items[is_indexed]),
        len(word_counts),
    )
    prefilter = np.zeros(1 << _SCREEN_BITS, bool)
    prefilter[seeds >> 64 - _SCREEN_BITS] = True
    posting_offsets = sizes_to_offsets(np.bincount(posting_seeds, minlength=len(seeds)))
    ids = items["item_id"].combine_chunks()
    return _SeedIndex(
        ids,
        *words,
        min_covered,
        seeds,
        prefilter,
        item_seeds,
        seed_offsets,
        postings,
        posting_offsets,
    )


def _find_candidates(
    index: _SeedIndex, seeds: np.ndarray, min_match: int
) -> Iterator[int]:
    """Yield the items in which the sorted, distinct ``seeds`` cover enough words. Tiles cannot cover any other words."""
    segments, positions = segment_indices(
        index.posting_offsets[seeds + 1] - index.posting_offsets[seeds]
    )
    items = np.unique(
        index.postings[index.posting_offsets[seeds][segments] + positions]
    )
    seed_counts = index.seed_offsets[items + 1] - index.seed_offsets[items]
    for chunk in slices_by_size(seed_counts, _SEEDS_AT_ONCE):
        segments, positions = segment_indices(seed_counts[chunk])
        matched, _ = find_in_sorted(
            seeds,
            index.item_seeds[index.seed_offsets[items[chunk]][segments] + positions],
        )
        newly_covered = np.zeros(len(segments), np.int64)
        newly_covered[matched] = np.minimum(
            np.diff(matched + segments[matched] * min_match, prepend=-min_match),
            min_match,
        )
        yield from items[chunk][
            segment_sums(newly_covered, sizes_to_offsets(seed_counts[chunk]))
            >= index.needed[items[chunk]]
        ]


def _match_batch(
    index: _SeedIndex, words: WordHashes, min_match: int
) -> Iterator[tuple[int, int, float, list]]:
    """Yield ``(row, item, coverage, tiles)`` for each match in the batch."""
    hashes, offsets = ngrams(words, min_match)
    prefiltered = np.flatnonzero(
        index.screen[(hashes >> 64 - _SCREEN_BITS).view(np.int64)]
    )
    found, hit_seeds = find_in_sorted(index.seeds, hashes[prefiltered])
    hits = prefiltered[found]
    bounds = np.searchsorted(hits, offsets)
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        starts = hits[row_slice] - offsets[row]
        seeds = hit_seeds[row_slice]
        for item in _find_candidates(index, np.unique(seeds), min_match):
            # Only words inside a shared seed can be tiled, so collapse each gap between them to one marked token.
            shared_starts = starts[
                np.isin(
                    seeds,
                    index.item_seeds[
                        index.seed_offsets[item] : index.seed_offsets[item + 1]
                    ],
                )
            ]
            positions = np.unique(shared_starts[:, None] + np.arange(min_match))
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            doc = np.insert(
                words.hashes[words.offsets[row] + positions].astype(object), gaps, None
            )
            positions = np.insert(positions, gaps, -1)
            item_words = index.words[
                index.word_offsets[item] : index.word_offsets[item + 1]
            ].tolist()
            tiles = greedy_tiles(item_words, doc, min_match)
            if (n_covered := sum(length for *_, length in tiles)) >= index.needed[item]:
                yield row, item, n_covered / len(item_words), sorted(
                    (item_start, positions[doc_start], n)
                    for item_start, doc_start, n in tiles
                )


def _match_block(texts: DataFrame, index: _SeedIndex, min_match: int) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(tuple(index))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block_index = _SeedIndex(*broadcast_index.value)
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            if matches := list(
                _match_batch(
                    block_index, hash_alphanumeric_words(batch["text"]), min_match
                )
            ):
                rows, items, coverages, tiles = map(list, zip(*matches))
                ids = [batch["doc_id"].take(rows), block_index.item_ids.take(items)]
                yield [*ids, pa.array(coverages), pa.array(tiles, _TILES)]

    matches = materialize(map_arrow_batches(texts, match_partition, _MATCH_SCHEMA))
    broadcast_index.destroy()
    return matches


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Stream items to the driver one partition at a time, yielding a block whenever it reaches ``block_bytes``."""
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(item.asDict())
        size += len(item.text.encode()) + 16
        if size >= block_bytes:
            yield pa.Table.from_pylist(block, _ITEMS)
            block, size = [], 0
    if block:
        yield pa.Table.from_pylist(block, _ITEMS)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for each benchmark item ``(item_id, text)`` found in a document.

    Full texts are tokenized into lowercase alphanumeric words. A tile is a run of at least ``min_match`` consecutive
    words common to both texts; tiles never overlap. ``coverage`` is the fraction of the item's words covered by
    tiles and must be at least ``min_coverage``. Tile starts are zero-based word offsets.

    Null texts are treated as empty. Items with fewer than ``min_match`` words are too short to indicate contamination
    and never match. Duplicate items count once, and other columns are ignored. The documents are scanned once per
    ``block_bytes`` of benchmark data.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    items = benchmark.select(col("item_id").cast("long"), sanitize_text()).distinct()
    matches = empty_dataframe(docs.sparkSession, _MATCH_SCHEMA)
    for block in _iter_item_blocks(items, block_bytes):
        matches = matches.union(
            _match_block(texts, _build_index(block, min_match, min_coverage), min_match)
        )
    return matches


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage)`` per document, using ``find_benchmark_matches``.

    ``item_id`` is the item with the highest coverage, with ties broken by smallest id. Clean documents, including
    those with null or empty text, have a null item and coverage 0. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    matches_by_doc = find_benchmark_matches(
        docs, benchmark, min_match, min_coverage
    ).groupBy("doc_id")
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "coverage"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the documents that ``flag_contaminated`` reports as clean, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        find_benchmark_matches(docs, benchmark, min_match, min_coverage)
        .select("doc_id")
        .distinct(),
    )
