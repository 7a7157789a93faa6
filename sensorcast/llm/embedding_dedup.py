"""Near-duplicate vector detection using sorted-neighbourhood passes over random hyperplane LSH (Charikar, 2002).

Exact duplicates are first collapsed into one representative with a count. Each pass sorts the remaining vectors by
its own sign-bit hash and pairs each vector with the next few in that order. Candidate pairs from all passes are
unioned and verified by cosine similarity. Buckets (vectors sharing a hash prefix) that are too large for the window
are compared exhaustively, in tiles that emit counts and a spanning forest instead of pairs. Dense cores skip those
comparisons: vectors within half the threshold angle of one centroid are all linked and only need to be counted.

A link is therefore guaranteed to be found if the two vectors share a prefix in any pass. With the default config,
this holds for 99.9% of pairs at cosine similarity 0.98 regardless of table size, and the windows add further recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_prepend,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sensorcast.llm.arrays import (
    to_matrix,
    intersection_sizes,
    pack_bits,
    rows_as_lists,
)
from sensorcast.llm.frames import deduplicate_by_id
from sensorcast.llm.neighbours import (
    bucket_weights,
    map_tiles,
    flag_outside_largest_group,
    iter_tile_sides,
    sketch_radius,
    spanning_links,
    assign_tiles,
    sorted_neighbourhood_pairs,
)
from sensorcast.operators.components import connected_components, with_root
from sensorcast.runtime import (
    MaterializedRows,
    map_arrow_batches,
    materialize_with_stats,
)

_KEY_BITS = 48
_SECTION_BITS = 6
_SKETCH_BITS = 256
_VECTORS_AT_ONCE = 2048
_ROUNDING = 1e-12
_FOUND_SCHEMA = "id bigint, other bigint, n_links bigint"


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. ``count``, ``prefix_bits`` and ``window`` control recall; ``block_vectors`` is the tile side length."""

    count: int = 24
    prefix_bits: int = 20
    window: int = 32
    block_vectors: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not _SECTION_BITS <= self.prefix_bits <= _KEY_BITS:
            raise ValueError(
                f"prefix_bits must lie between {_SECTION_BITS} and {_KEY_BITS}."
            )


def _scale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as float64 with their norms, scaled by powers of two to avoid overflow when squaring."""
    matrix = to_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), _VECTORS_AT_ONCE):
                yield same_dim_batch[start : start + _VECTORS_AT_ONCE]


def _build_lsh_entries(vectors: DataFrame, passes: LshConfig) -> DataFrame:
    """Return one row per vector and pass, with its sort ``key``, key range (``section``) and prefix ``bucket``."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _split_by_dimension(batches):
            matrix, _ = _scale_vectors(batch["embedding"])
            shape = (matrix.shape[1], _SKETCH_BITS + passes.count * _KEY_BITS)
            bits = (
                matrix @ np.random.default_rng(passes.seed).standard_normal(shape) > 0
            )
            keys = pack_bits(bits[:, _SKETCH_BITS:].reshape(-1, _KEY_BITS)).reshape(
                len(batch), passes.count
            )
            yield [
                batch["id"],
                batch["scope"],
                rows_as_lists(keys),
                rows_as_lists(pack_bits(bits[:, :_SKETCH_BITS])),
            ]

    scoped = vectors.select(
        "id", xxhash64("label", size("embedding")).alias("scope"), "embedding"
    )
    hashed = materialize_with_stats(
        map_arrow_batches(
            scoped,
            hash_vectors,
            "id bigint, scope bigint, keys array<bigint>, sketch array<bigint>",
        )
    ).rows
    section, bucket = (
        xxhash64("scope", "pass", shiftrightunsigned("key", 64 - bits))
        for bits in (_SECTION_BITS, passes.prefix_bits)
    )
    exploded = hashed.select(
        "id", "scope", "sketch", posexplode("keys").alias("pass", "key")
    )
    return exploded.select(
        "id", "sketch", "key", section.alias("section"), bucket.alias("bucket")
    )


def _filter_by_cosine(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Keep rows whose ``embedding`` and ``partner`` have the same dimension and cosine similarity >= ``min_cosine``.

    Both vector columns are dropped from the result.
    """
    schema = pairs.drop("embedding", "partner").schema

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _split_by_dimension(batches):
            (left_matrix, left_norms), (right_matrix, right_norms) = _scale_vectors(
                batch["embedding"]
            ), _scale_vectors(batch["partner"])
            is_similar = (left_matrix * right_matrix).sum(axis=1) / (
                left_norms * right_norms
            ) >= min_cosine
            yield batch.select(schema.names).filter(is_similar).columns

    return map_arrow_batches(
        pairs.filter("size(embedding) = size(partner)"), filter_batches, schema
    )


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    low_vectors = vectors.selectExpr(
        "id AS low", "label", "embedding", "copies AS low_copies"
    )
    high_vectors = vectors.selectExpr(
        "id AS high", "label", "embedding AS partner", "copies AS high_copies"
    )
    verified = _filter_by_cosine(
        pairs.join(low_vectors, "low")
        .join(high_vectors, ["high", "label"])
        .drop("label"),
        threshold,
    )
    return verified.selectExpr(
        "stack(2, low, high, high_copies, high, low, low_copies) AS (id, other, n_links)"
    )


def _find_dense_cores(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> MaterializedRows:
    """Return ``(id, core, copies)`` for the large-bucket members ``(id, bucket, size)`` that lie in a dense core.

    Near-duplicates fall into many overlapping buckets. Each vector is compared with the centroid of the largest bucket
    that overlaps one of its own, so that near-duplicates all use the same centroid. The choice of centroid does not
    affect correctness.
    """
    largest_by_id = members.groupBy("id").agg(
        F.max(struct("size", "bucket")).alias("largest")
    )
    bucket_cores = (
        members.join(largest_by_id, "id")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    bucket_cores = materialize_with_stats(
        bucket_cores.selectExpr(
            "bucket", "largest.size AS core_size", "largest.bucket AS core"
        )
    )
    candidate_cores = members.join(bucket_cores.lookup, "bucket").groupBy("id")
    candidate_cores = materialize_with_stats(
        candidate_cores.agg(F.max(struct("core_size", "core"))["core"].alias("core"))
    ).rows

    core_bucket_members = members.join(
        bucket_cores.lookup.select(col("core").alias("bucket")), "bucket", "left_semi"
    )
    max_abs = greatest(array_max("embedding"), -array_min("embedding")).alias("peak")
    exploded = (
        core_bucket_members.join(vectors, "id")
        .select("*", max_abs)
        .select("*", posexplode("embedding"))
    )
    means = exploded.groupBy("bucket", "label", "pos").agg(
        avg(col("col") / col("peak")).alias("mean")
    )
    centroids = means.groupBy("bucket", "label").agg(
        array_sort(collect_list(struct("pos", "mean")))["mean"]
    )
    centroids = materialize_with_stats(centroids.toDF("core", "label", "partner"))
    with_centroid = candidate_cores.join(vectors, "id").join(
        centroids.lookup, ["core", "label"]
    )
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING
    return materialize_with_stats(
        _filter_by_cosine(
            with_centroid.select("id", "core", "copies", "embedding", "partner"),
            half_angle_cosine,
        )
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = materialize_with_stats(
        cores.groupBy("core").agg(
            F.min("id").alias("other"), F.sum("copies").alias("total")
        )
    )
    return cores.join(totals.lookup, "core").selectExpr(
        "id", "other", "total - copies AS n_links"
    )


def _verify_large_buckets(
    groups: DataFrame, vectors: DataFrame, threshold: float, passes: LshConfig
) -> DataFrame:
    """Compare all pairs in each large bucket, except those within its largest core.

    ``groups`` lists each vector's core followed by its large buckets. A pair is counted only in the first group that
    both vectors share.
    """

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[list]:
        for left, right in iter_tile_sides(batch):
            (left_matrix, left_norms), (right_matrix, right_norms) = _scale_vectors(
                left["embedding"]
            ), _scale_vectors(right["embedding"])
            left_ids = left["id"].to_numpy()
            right_ids = right["id"].to_numpy()
            adjacency = (
                left_matrix @ right_matrix.T / np.outer(left_norms, right_norms)
                >= threshold
            )
            adjacency &= np.less.outer(left_ids, right_ids) | ~right["active"].to_numpy(
                zero_copy_only=False
            )
            adjacency &= intersection_sizes(left["earlier"], right["earlier"]) == 0
            ids = np.concatenate((left_ids, right_ids))
            counts = np.concatenate(
                (
                    adjacency @ right["copies"].to_numpy(),
                    left["copies"].to_numpy() @ adjacency,
                )
            )
            yield [ids[counts > 0], ids[counts > 0], counts[counts > 0]]
            nodes, roots = spanning_links(adjacency, left_ids, right_ids)
            yield [nodes, roots, np.zeros_like(nodes)]

    exploded = groups.select(
        "*", posexplode("groups").alias("n_earlier", "bucket")
    ).filter("n_earlier > 0")
    exploded = exploded.selectExpr(
        "id", "bucket", "groups[0] AS core", "slice(groups, 1, n_earlier) AS earlier"
    )
    members = materialize_with_stats(flag_outside_largest_group(exploded, "core")).rows
    tiled = assign_tiles(members, bucket_weights(members, lit(1)), passes.block_vectors)
    return map_tiles(
        tiled.join(vectors.drop("label"), "id"), compare_tiles, _FOUND_SCHEMA
    )


def _find_links(vectors: DataFrame, threshold: float, passes: LshConfig) -> DataFrame:
    """Return ``(id, other, n_links)`` edges that connect linked vectors. ``n_links`` sums to each vector's degree."""
    entries = _build_lsh_entries(vectors, passes)
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    large_buckets = materialize_with_stats(
        bucket_sizes.filter(col("size") > passes.window + 1)
    )
    radius = sketch_radius(_SKETCH_BITS, math.acos(threshold) / math.pi)
    pairs = sorted_neighbourhood_pairs(
        entries.join(large_buckets.lookup, "bucket", "left_anti"), passes.window, radius
    )
    if not large_buckets.n_rows:
        return _verify_pairs(pairs.select("low", "high"), vectors, threshold)

    members = materialize_with_stats(
        entries.join(large_buckets.lookup, "bucket").select("id", "bucket", "size")
    ).rows
    cores = _find_dense_cores(members, vectors, threshold)
    buckets_by_id = members.groupBy("id").agg(
        sort_array(collect_list("bucket")).alias("crowds")
    )
    # Treat each vector without a core as a singleton core.
    core_key = xxhash64(col("core").isNull(), coalesce("core", "id"))
    with_core = buckets_by_id.join(cores.lookup, "id", "left")
    groups = materialize_with_stats(
        with_core.select("id", array_prepend("crowds", core_key).alias("groups"))
    )
    cross_group_pairs = (
        pairs.join(groups.lookup.toDF("low", "low_groups"), "low", "left")
        .join(groups.lookup.toDF("high", "high_groups"), "high", "left")
        .filter("arrays_overlap(low_groups, high_groups) IS NOT TRUE")
    )
    links = _verify_pairs(
        cross_group_pairs.select("low", "high"), vectors, threshold
    ).union(_count_core_links(cores.rows))
    return links.union(_verify_large_buckets(groups.rows, vectors, threshold, passes))


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, passes: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each input row ``(vec_id, embedding, label)``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold`` (inclusive). Use a single label to compare all rows. ``n_links`` is the number of other vectors
    linked directly, ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it has a null or non-finite
    element. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    rows = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "label", "embedding"), "vec_id"
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_rows = rows.filter(
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    grouped = valid_rows.groupBy("label", "embedding")
    vectors = materialize_with_stats(
        grouped.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    ).rows
    links = materialize_with_stats(_find_links(vectors, threshold, passes)).rows
    components = connected_components(links.filter("id > other").select("id", "other"))
    with_canonical_id = rows.join(
        materialize_with_stats(vectors.filter("copies > 1")).lookup,
        ["label", "embedding"],
        "left",
    )
    with_canonical_id = with_canonical_id.selectExpr(
        "vec_id", "coalesce(id, vec_id) AS id", "coalesce(copies, 1) AS copies"
    )
    degrees = materialize_with_stats(
        links.groupBy("id").agg(F.sum("n_links").alias("n_others"))
    )
    return with_root(
        with_canonical_id.join(degrees.lookup, "id", "left"),
        components,
        "id",
        "component_id",
    ).selectExpr(
        "vec_id",
        "copies - 1 + zeroifnull(n_others) AS n_links",
        "component_id",
        "vec_id = component_id AS kept",
    )
