"""Memory-bounded candidate generation for similarity joins: sorted neighbourhood windows and bucket tiling."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sensorcast.llm.arrays import to_matrix, run_offsets
from sensorcast.operators.components import to_star_edges
from sensorcast.runtime import (
    MaterializedRows,
    map_arrow_batches,
    materialize_with_stats,
)

SKETCH_MISS_RATE = 1e-9


def sketch_radius(n_bits: int, flip_rate: float) -> int:
    """Return the Hamming distance exceeded with probability at most ``SKETCH_MISS_RATE`` at this bit flip rate."""
    binomial_pmf = np.ones(1)
    for _ in range(n_bits):
        binomial_pmf = np.convolve(binomial_pmf, (1 - flip_rate, flip_rate))
    return int(
        np.flatnonzero(np.cumsum(binomial_pmf[::-1])[::-1] > SKETCH_MISS_RATE)[-1]
    )


def sorted_neighbourhood_pairs(
    entries: DataFrame, window: int, radius: int
) -> DataFrame:
    """Pair each ``(section, key, id, sketch)`` entry with the next ``window`` entries of its section, in key order.

    Returns the distinct id pairs ``low < high`` whose sketches are within Hamming distance ``radius``.
    ``closeness`` is the length in bits of their keys' common prefix, summed over the sections that paired them.
    Sections are streamed, so they need not fit in memory.
    """

    def find_partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        carryover = []
        for batch in batches:
            n_carryover, batch = sum(map(len, carryover)), pa.concat_batches(
                [*carryover, batch]
            )
            sections, keys, ids = (
                batch[name].to_numpy() for name in ("section", "key", "id")
            )
            sketches = to_matrix(batch["sketch"]).astype(np.uint64)
            pairs_by_lag = []
            for lag in range(1, window + 1):
                right_idx = np.arange(max(n_carryover, lag), len(batch))
                right_idx = right_idx[sections[right_idx] == sections[right_idx - lag]]
                right_idx = right_idx[
                    np.bitwise_count(
                        sketches[right_idx] ^ sketches[right_idx - lag]
                    ).sum(axis=1)
                    <= radius
                ]
                pairs_by_lag.append(np.stack((right_idx - lag, right_idx)))
            pairs = np.concatenate(pairs_by_lag, axis=1)
            _, suffix_bits = np.frexp((keys[pairs[0]] ^ keys[pairs[1]]).view(np.uint64))
            yield [ids[pairs].min(axis=0), ids[pairs].max(axis=0), 64 - suffix_bits]
            carryover = [batch[-window:]]

    partitioned = entries.select(
        "section", "key", col("id").cast("long"), "sketch"
    ).repartition("section")
    section_pairs = map_arrow_batches(
        partitioned.sortWithinPartitions("section", "key", "id"),
        find_partition_pairs,
        "low bigint, high bigint, bits int",
    )
    return section_pairs.groupBy("low", "high").agg(F.sum("bits").alias("closeness"))


def flag_outside_largest_group(members: DataFrame, group_col: str) -> DataFrame:
    """Replace ``group_col`` with an ``active`` flag that marks members outside their bucket's largest group.

    Pairs within a group are already resolved, so every remaining pair has at least one active member.
    """
    group_sizes = members.groupBy("bucket", group_col).count()
    largest_groups = materialize_with_stats(
        group_sizes.groupBy("bucket").agg(
            F.max(struct("count", group_col))[group_col].alias("largest")
        )
    )
    flagged = members.join(largest_groups.lookup, "bucket").withColumn(
        "active", col(group_col) != col("largest")
    )
    return flagged.drop(group_col, "largest")


def bucket_weights(members: DataFrame, weight: Column) -> MaterializedRows:
    """Sum the weights of all members and of active members, for each bucket that has a pair to compare."""
    totals = members.groupBy("bucket").agg(
        count("*").alias("n_members"),
        F.sum(weight).alias("all_weight"),
        F.sum(when(col("active"), weight)).alias("active_weight"),
    )
    return materialize_with_stats(
        totals.filter("n_members > 1 AND active_weight > 0").drop("n_members")
    )


def assign_tiles(
    members: DataFrame, weights: MaterializedRows, block_weight: int
) -> DataFrame:
    """Replicate ``(bucket, id, active, ...)`` rows into tiles, each made of two blocks of about ``block_weight``.

    Every active member (``is_left``) is paired with every member of its bucket (``is_right``) in exactly one
    ``tile``. A small bucket is a single tile; a skewed bucket is split into many, which are spread across tasks.
    """
    n_left, n_right = (
        ceil(col(name) / block_weight) for name in ("active_weight", "all_weight")
    )
    left_block, right_block = (
        pmod(xxhash64("id"), n_blocks) for n_blocks in (n_left, n_right)
    )
    right_cells = sequence(right_block, n_left * n_right - 1, n_right)
    left_or_right_cells = array_union(
        right_cells, sequence(left_block * n_right, (left_block + 1) * n_right - 1)
    )
    cells = explode(when(col("active"), left_or_right_cells).otherwise(right_cells))
    cell = col("cell")
    return (
        members.join(weights.lookup, "bucket")
        .withColumn("cell", cells)
        .select(
            *members.columns,
            xxhash64("bucket", cell).alias("tile"),
            (col("active") & (cell - cell % n_right == left_block * n_right)).alias(
                "is_left"
            ),
            (cell % n_right == right_block).alias("is_right"),
        )
    )


def map_tiles(
    tiled: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to Arrow batches made of complete, contiguous tiles."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffered = []
        for batch in batches:
            last_tile_start = int(run_offsets(batch["tile"].to_numpy())[-2])
            if last_tile_start or (
                buffered and buffered[-1]["tile"][0] != batch["tile"][0]
            ):
                yield from compare(
                    pa.concat_batches([*buffered, batch[:last_tile_start]])
                )
                buffered = []
            buffered.append(batch[last_tile_start:])
        if buffered:
            yield from compare(pa.concat_batches(buffered))

    return map_arrow_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"),
        compare_partition,
        schema,
    )


def iter_tile_sides(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the left and right members of each tile, skipping tiles with an empty side."""
    offsets = run_offsets(batch["tile"].to_numpy())
    for start, end in zip(offsets, offsets[1:]):
        tile = batch[start:end]
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        if len(left) and len(right):
            yield left, right


def spanning_links(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges with the same connected components as a tile's adjacency matrix.

    Rows with the same first matching column are connected through it, so they are merged before listing edges.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    first_matches = adjacency.argmax(axis=1)
    rows = rows[np.argsort(first_matches[rows])]
    hubs, starts = np.unique(first_matches[rows], return_index=True)
    hub_idx, columns = np.nonzero(np.logical_or.reduceat(adjacency[rows], starts))
    return to_star_edges(
        np.append(left_ids[rows], right_ids[hubs[hub_idx]]),
        right_ids[np.append(first_matches[rows], columns)],
    )
