"""Exact edit distance self-join of lines using segment partitioning (Pass-Join; Li, Deng, Wang and Feng, 2011).

If a line is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Segments are
therefore indexed by line length and segment number, and each line probes the indexes for its own and slightly
shorter lengths with the few substrings that could match such a segment. Lines that share a bucket are then verified.
Only hashes are shuffled until the candidate lines are known.
"""

from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    struct,
    substr,
    xxhash64,
)

from sensorcast.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_indices,
    mix64,
    sizes_to_offsets,
    slices_by_size,
    run_offsets,
)
from sensorcast.llm.neighbours import (
    bucket_weights,
    map_tiles,
    flag_outside_largest_group,
    assign_tiles,
)
from sensorcast.operators.components import EDGE_SCHEMA, connected_components, with_root
from sensorcast.runtime import map_arrow_batches, materialize_with_stats
from sensorcast.sources.files import empty_dataframe

BLOCK_LINES = 1024

# Fixed per-line overhead, added to the character count when sizing blocks.
_LINE_WEIGHT = 4096
_SAMPLE_LINES = 64
_PAIRS_AT_ONCE = 1 << 20
_MEMBER = ("bucket", "id", "active", "n_chars")


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance in code points is at most ``limit`` (Hyyrö, 2003).

    Uses the banded bit-parallel algorithm: bit vectors hold the vertical deltas of the ``2 * limit + 1`` diagonals
    that such an alignment can use, and the band shifts down one row per column.
    """
    distance = abs(len(first) - len(second))
    if distance > limit:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix((first, second)))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    band_mask = (2 << 2 * limit) - 1
    last_diagonal = 1 << (limit + len(first) - len(second))
    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask ^ vertical_neg
    char_masks = {}
    for column in range(-limit, len(second)):
        if column + limit < len(first):
            last_column, row_mask = char_masks.get(first[column + limit], (column, 0))
            char_masks[first[column + limit]] = (
                column,
                row_mask >> (column - last_column) | 1 << 2 * limit,
            )
        if column < 0:
            continue
        last_column, row_mask = char_masks.get(second[column], (column, 0))
        match_mask = row_mask >> (column - last_column)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & last_diagonal
        if distance > limit:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _with_probes(
    lines: DataFrame, max_edits: int, own_segments: bool = False
) -> DataFrame:
    """Explode each line into one row per valid length difference (``shorter_by``), ``segment`` and ``shift``.

    The shift is bounded because some unchanged segment has no more edits than segments on either side of it.
    """
    probes = [
        struct(
            lit(shorter_by).alias("shorter_by"),
            lit(segment).alias("segment"),
            lit(shift).alias("shift"),
        )
        for shorter_by in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= max_edits - segment
        and not (own_segments and (shorter_by or shift))
    ]
    return lines.select("*", inline(array(*probes)))


def _bucket_hash(index_key: Column, start: Column, end: Column) -> Column:
    return xxhash64(
        index_key, "segment", substr("line", start + col("shift") + 1, end - start)
    )


def _bucket_by_equal_segments(
    lines: DataFrame, max_edits: int, own_segments: bool = False
) -> DataFrame:
    """Return the buckets each line probes, using equal-length segments. ``active`` marks those that index the line."""
    length = col("n_chars") - col("shorter_by")
    start, end = (
        ((col("segment") + step).cast("long") * length / (max_edits + 1)).cast("int")
        for step in (0, 1)
    )
    return _with_probes(lines, max_edits, own_segments).select(
        *lines.columns,
        length.alias("indexed_length"),
        _bucket_hash(length, start, end).alias("bucket"),
        expr("shorter_by = 0 AND shift = 0").alias("active"),
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct lines that share a bucket with another line, each with a generated ``id``."""
    hashed = lines.withColumn("hash", xxhash64("line"))
    segments = _bucket_by_equal_segments(hashed, max_edits, own_segments=True)
    index = materialize_with_stats(
        segments.groupBy("bucket").agg(
            F.min("hash").alias("least"), F.max("hash").alias("greatest")
        )
    )
    probe_hits = (
        _bucket_by_equal_segments(hashed, max_edits)
        .select("bucket", "hash")
        .join(index.rows, "bucket")
    )
    candidate_hashes = probe_hits.filter("hash != least OR hash != greatest").select(
        explode(array("hash", "least")).alias("hash")
    )
    candidates = (
        hashed.join(
            materialize_with_stats(candidate_hashes.distinct()).lookup,
            "hash",
            "left_semi",
        )
        .select(*lines.columns)
        .distinct()
    )
    # Generate ids from materialized rows so that they are stable across task retries.
    return materialize_with_stats(
        materialize_with_stats(candidates).rows.withColumn(
            "id", monotonically_increasing_id()
        )
    ).rows


def _balanced_segment_bounds(lines: list[str], n_segments: int) -> list[int]:
    """Return boundaries that split equal-length lines into segments with equal information content."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).reshape(
        len(lines), -1
    )
    match_rate = ((code_points == np.roll(code_points, 1, axis=0)).sum(axis=0) + 1) / (
        len(lines) + 1
    )
    information = np.cumsum(1e-6 - np.log(match_rate))
    inner_bounds = (
        np.searchsorted(
            information, information[-1] * np.arange(1, n_segments) / n_segments
        )
        + 1
    )
    return [0, *inner_bounds.tolist(), code_points.shape[1]]


def _split_skewed_buckets(
    members: DataFrame, skewed_buckets: DataFrame, max_edits: int
) -> DataFrame:
    """Re-segment the lines in skewed buckets, placing the boundaries where the lines differ.

    Lines generated from one template share most of their equal-length segments. Any segmentation leaves at least one
    segment unchanged, so no pair is missed.
    """

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            bounds = [
                _balanced_segment_bounds(lines.as_py(), max_edits + 1)
                for lines in batch["lines"]
            ]
            yield [batch["bucket"], pa.array(bounds, pa.list_(pa.int32()))]

    indexed = members.filter("active").join(skewed_buckets, "bucket")
    n_indexed = floor(col("active_weight") / (col("n_chars") + _LINE_WEIGHT))
    sampled = indexed.filter(pmod(xxhash64("line"), n_indexed) < _SAMPLE_LINES)
    bucket_samples = sampled.groupBy("bucket", "n_chars").agg(
        collect_list("line").alias("lines")
    )
    bucket_bounds = materialize_with_stats(
        map_arrow_batches(
            bucket_samples, compute_bounds, "bucket bigint, cuts array<int>"
        )
    ).lookup
    probes = _with_probes(members.join(bucket_bounds, "bucket"), max_edits).filter(
        "shorter_by = n_chars - indexed_length"
    )
    start, end = (get("cuts", col("segment") + step) for step in (0, 1))
    sub_bucket_columns = {
        "bucket": _bucket_hash(col("bucket"), start, end),
        "active": expr("active AND shift = 0"),
    }
    rebucketed = probes.withColumns(sub_bucket_columns).select(*_MEMBER)
    return rebucketed.join(
        bucket_weights(rebucketed, lit(1)).lookup, "bucket", "left_semi"
    )


def _parity_signatures(lines: list[str]) -> list[np.ndarray]:
    """Return parity signatures of each line's hashed characters and bigrams.

    One edit flips at most two bits of the character signature and four bits of the bigram signature.
    """
    code_points = np.frombuffer(
        ("\n".join(lines) + "\n").encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    starts = sizes_to_offsets(np.array([len(line) + 1 for line in lines]))[:-1]
    bit_positions = (
        code_points * GOLDEN_RATIO_64 >> 58,
        mix64(np.roll(code_points, 1) << 32 | code_points) >> 58,
    )
    return [
        np.bitwise_xor.reduceat(np.uint64(1) << positions, starts)
        for positions in bit_positions
    ]


def _verify_tiles(batch: pa.RecordBatch, max_edits: int) -> Iterator[np.ndarray]:
    """Yield spanning forest edges for the similar lines in these tiles, skipping pairs that are already connected."""
    lines = batch["line"].to_pylist()
    ids = batch["id"].to_numpy()
    is_left, is_right, active = (
        batch[name].to_numpy(False) for name in ("is_left", "is_right", "active")
    )
    offsets = run_offsets(batch["tile"].to_numpy())
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    right_offsets = np.searchsorted(right_rows, offsets)
    left_tiles = np.searchsorted(offsets, left_rows, "right") - 1
    pair_counts = np.diff(right_offsets)[left_tiles]
    char_signatures, bigram_signatures = _parity_signatures(lines)
    parents, edges = {}, []

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for chunk in slices_by_size(pair_counts, _PAIRS_AT_ONCE):
        segments, positions = segment_indices(pair_counts[chunk])
        left = left_rows[chunk][segments]
        right = right_rows[right_offsets[left_tiles[chunk]][segments] + positions]
        is_candidate = (
            np.bitwise_count(bigram_signatures[left] ^ bigram_signatures[right])
            <= 4 * max_edits
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate = (
            np.bitwise_count(char_signatures[left] ^ char_signatures[right])
            <= 2 * max_edits
        )
        is_candidate &= (ids[left] < ids[right]) | ~active[right]
        left = left[is_candidate]
        right = right[is_candidate]
        for left_row, right_row, *id_pair in zip(
            left.tolist(), right.tolist(), ids[left].tolist(), ids[right].tolist()
        ):
            roots = find_root(id_pair[0]), find_root(id_pair[1])
            if roots[0] != roots[1] and within_edit_distance(
                lines[left_row], lines[right_row], max_edits
            ):
                parents[max(roots)] = min(roots)
                edges.append(id_pair)
    yield np.array(edges, np.int64).reshape(-1, 2).T


def _link_sorted_neighbours(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return edges between similar lines that are adjacent when sorted by their text or by their reversed text.

    This connects most of a dense cluster, such as lines that differ only by a counter, with two comparisons per line.
    """

    def compare_adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            is_similar = np.array(
                [
                    within_edit_distance(*pair, max_edits)
                    for pair in pairwise(batch["line"].to_pylist())
                ],
                bool,
            )
            yield [
                batch["id"].to_numpy()[:-1][is_similar],
                batch["id"].to_numpy()[1:][is_similar],
            ]

    def find_adjacent_edges(sort_key: Column) -> DataFrame:
        sorted_lines = (
            lines.select("id", sort_key.alias("line"))
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        return map_arrow_batches(sorted_lines, compare_adjacent, EDGE_SCHEMA)

    return find_adjacent_edges(col("line")).union(find_adjacent_edges(reverse("line")))


def cluster_similar_lines(
    lines: DataFrame, max_edits: int, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return ``(line, family)`` for each distinct ``line`` that is within ``max_edits`` edits of another.

    ``family`` is an arbitrary id for the connected component of similar lines. The result is exact. Buckets with more
    than about ``block_lines`` lines are split again and pre-clustered by comparing neighbours in sort order. Lines
    outside a bucket's largest cluster are then compared with every line in the bucket, in tiles of that size.
    """
    candidates = _find_candidate_lines(
        lines.select("line", F.length("line").alias("n_chars")), max_edits
    )
    probes = _bucket_by_equal_segments(candidates, max_edits)
    members = probes.select(*_MEMBER)
    known_edges = empty_dataframe(lines.sparkSession, EDGE_SCHEMA)
    weight = col("n_chars") + _LINE_WEIGHT
    block_weight = block_lines * _LINE_WEIGHT
    weights = bucket_weights(members, weight)
    skewed_buckets = weights.rows.filter(col("active_weight") > block_weight)
    if not skewed_buckets.isEmpty():
        skewed_buckets = materialize_with_stats(skewed_buckets).lookup
        rebucketed = materialize_with_stats(
            _split_skewed_buckets(probes, skewed_buckets, max_edits)
        ).rows
        components = connected_components(
            _link_sorted_neighbours(
                candidates.join(rebucketed, "id", "left_semi"), max_edits
            )
        )
        flagged = flag_outside_largest_group(
            with_root(rebucketed, components, "id", "family"), "family"
        )
        members = materialize_with_stats(
            members.join(skewed_buckets, "bucket", "left_anti").unionByName(flagged)
        ).rows
        known_edges = components.rows
        weights = bucket_weights(members, weight)
    tiled = assign_tiles(members.drop("n_chars"), weights, block_weight).join(
        candidates, "id"
    )
    components = connected_components(
        known_edges.union(
            map_tiles(tiled, lambda batch: _verify_tiles(batch, max_edits), EDGE_SCHEMA)
        )
    )
    clusters = components.rows.select(
        explode(array("node", "root")).alias("id"), col("root").alias("family")
    )
    return candidates.join(clusters.distinct(), "id").select("line", "family")
