"""Near-duplicate document detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are deduplicated.
2. Each tree sorts the documents by its own sequence of MinHash values. A region is a group of documents that share
   a prefix: the root prefix in small buckets, a longer one in large buckets. A document's candidates are its
   neighbours in the region's sort order, which share the longest prefixes with it.
3. Candidate pairs are verified on their full shingle sets, closest first. Pairs already connected are skipped.
4. A large root bucket can contain similar pairs that were never neighbours. Documents in such a bucket that are
   still in different components are compared exactly, in tiles.

A similar pair is therefore missed only if it shares no root prefix in any tree. With the default forest, the false
negative rate is 1 in 300,000 at a similarity of 0.8 and 1 in 50 million at 0.85.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from sensorcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    segment_indices,
    mix64,
    sizes_to_offsets,
    intersection_sizes,
    pack_bits,
    rows_as_lists,
    segment_sums,
)
from sensorcast.llm.frames import map_texts, deduplicate_by_id, exclude_ids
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
from sensorcast.llm.words import WordHashes, ngrams, hash_whitespace_words
from sensorcast.operators.components import EDGE_SCHEMA, connected_components, with_root
from sensorcast.runtime import MaterializedRows, materialize_with_stats

# Number of tree levels below the root prefix. Each is labelled by one byte of an additional MinHash value.
_LEVELS = 8
# Fixed per-document overhead, added to the shingle count when sizing blocks.
_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest settings. ``trees`` and ``root_depth`` determine recall; the rest only affect how work is split."""

    trees: int = 24
    root_depth: int = 4
    neighbours: int = 8
    region_size: int = 256
    block_documents: int = 1024
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.trees * (self.root_depth + _LEVELS)


def shingle_sets(texts: pa.Array, width: int) -> WordHashes:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    words = hash_whitespace_words(texts)
    sizes = np.diff(words.offsets)
    pad_sizes = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = WordHashes(
        np.insert(words.hashes, np.repeat(words.offsets[1:], pad_sizes), 0),
        sizes_to_offsets(sizes + pad_sizes),
    )
    hashes, offsets = ngrams(padded, width)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = (hashes != np.roll(hashes, 1)) | (
        segment_indices(np.diff(offsets))[1] == 0
    )
    return WordHashes(hashes[is_first], sizes_to_offsets(is_first)[offsets])


def _compute_signatures(texts: pa.Array, width: int, forest: LshForestConfig) -> list:
    hashes, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    values = hashes.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    multipliers = (
        mix64(
            np.arange(1, forest.n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + forest.seed
        ).astype(np.uint32)
        | 1
    )
    minhashes = np.zeros((len(texts), forest.n_hashes), np.uint64)
    minhashes[sizes > 0] = np.array(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    ).T
    labels = mix64(minhashes + (np.arange(forest.n_hashes, dtype=np.uint64) << 32))
    labels_by_tree = labels.reshape(len(texts), forest.trees, -1)
    roots = labels_by_tree[:, :, : forest.root_depth].sum(axis=2).view(np.int64)
    paths = (
        labels_by_tree[:, :, forest.root_depth :]
        .astype(np.uint8, order="C")
        .view(">i8")[:, :, 0]
        .astype(np.int64)
    )
    digests = [
        segment_sums(hash_values, offsets).view(np.int64)
        for hash_values in (hashes, mix64(hashes))
    ]
    return [
        sizes,
        *digests,
        *map(rows_as_lists, (roots, paths, pack_bits(labels >> 63 == 1))),
    ]


def _sign_and_group_duplicates(
    docs: DataFrame, width: int, forest: LshForestConfig
) -> DataFrame:
    """Return each document's signature, with ``original`` set to the smallest id that has the same shingle set."""
    schema = "n_shingles bigint, digest bigint, check bigint, root array<bigint>, path array<bigint>, sketch array<bigint>"
    signatures = materialize_with_stats(
        map_texts(docs, lambda texts: _compute_signatures(texts, width, forest), schema)
    ).rows
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest", "check")
    duplicate_groups = materialize_with_stats(
        by_digest.agg(F.min("doc_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = signatures.join(duplicate_groups.lookup, ["digest", "check"], "left")
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _build_forest(signatures: DataFrame) -> DataFrame:
    """Return ``(root, path, id, sketch, root_size)`` for each tree in which a document shares its root prefix."""
    distinct_signatures = signatures.filter("n_shingles > 0 AND doc_id = original")
    nodes = distinct_signatures.select(
        col("doc_id").alias("id"), "sketch", inline(arrays_zip("root", "path"))
    )
    shared_roots = materialize_with_stats(
        nodes.groupBy("root").agg(count("*").alias("root_size")).filter("root_size > 1")
    )
    return materialize_with_stats(nodes.join(shared_roots.lookup, "root")).rows


def _assign_regions(nodes: DataFrame, region_size: int) -> DataFrame:
    """Assign each node its shortest prefix shared by at most ``region_size`` nodes, salting paths that exceed it."""
    sparse_nodes = nodes.filter(col("root_size") <= region_size).select(
        "root", "path", "id", "sketch"
    )
    prefixes = [
        xxhash64("root", lit(level), shiftrightunsigned("path", 56 - 8 * level))
        for level in range(_LEVELS)
    ]
    node_prefixes = nodes.filter(col("root_size") > region_size).select(
        "*", posexplode(array(*prefixes))
    )
    with_counts = node_prefixes.join(
        materialize_with_stats(node_prefixes.groupBy("col").count()).lookup, "col"
    )
    eligible_prefixes = with_counts.filter(
        (col("count") <= region_size) | (col("pos") == _LEVELS - 1)
    )
    salt = pmod(xxhash64("root", "id"), ceil(col("count") / region_size))
    assignment = struct(xxhash64("col", salt), "path", "id", "sketch")
    dense_nodes = (
        eligible_prefixes.groupBy("root", "id")
        .agg(min_by(assignment, "pos").alias("placed"))
        .select("placed.*")
    )
    return sparse_nodes.union(dense_nodes).toDF("section", "key", "id", "sketch")


def _hub_pairs(large_bucket_nodes: DataFrame, radius: int) -> DataFrame:
    """Pair each document in a large root bucket with its hub, the member with the largest total bucket size.

    Variants of a text are closer to that text than to each other, so this connects them with one comparison each.
    """
    centrality = large_bucket_nodes.groupBy("id").agg(F.sum("root_size").alias("reach"))
    most_central = (
        large_bucket_nodes.join(centrality, "id")
        .groupBy("root")
        .agg(F.max(struct("reach", "id", "sketch")).alias("best"))
    )
    hubs = materialize_with_stats(
        most_central.selectExpr("root", "best.id AS hub", "best.sketch AS hub_sketch")
    )
    hamming_distance = expr(
        "aggregate(zip_with(sketch, hub_sketch, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    )
    within_radius = large_bucket_nodes.join(hubs.lookup, "root").filter(
        (col("id") != col("hub")) & (hamming_distance <= radius)
    )
    return within_radius.select(
        least("id", "hub").alias("low"), greatest("id", "hub").alias("high")
    ).distinct()


def _closest_pairs(candidates: DataFrame) -> DataFrame:
    """Return each document's highest-``closeness`` pair among smaller ids and among larger ids."""
    closest_lower = candidates.groupBy("high").agg(
        F.max(struct("closeness", "low"))["low"].alias("low")
    )
    closest_higher = candidates.groupBy("low").agg(
        F.max(struct("closeness", "high"))["high"].alias("high")
    )
    return closest_higher.unionByName(closest_lower)


def _meets_jaccard_threshold(
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Check the Jaccard threshold in integer arithmetic. ``total_size`` is the sum of the two set sizes."""
    return (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    joined = pairs.join(doc_shingles.toDF("low", "one"), "low").join(
        doc_shingles.toDF("high", "other"), "high"
    )
    intersection_size, left_size, right_size = (
        size(c).cast("long") for c in (array_intersect("one", "other"), "one", "other")
    )
    return joined.filter(
        _meets_jaccard_threshold(intersection_size, left_size + right_size, threshold)
    ).select("low", "high")


def _filter_multi_component_roots(members: DataFrame) -> DataFrame:
    """Keep ``(root, id, component)`` rows of roots spanning several components. ``first`` is the root's smallest id."""
    root_stats = members.groupBy("root").agg(
        F.min("id").alias("first"),
        (F.min("component") < F.max("component")).alias("is_divided"),
    )
    return members.join(
        materialize_with_stats(
            root_stats.filter("is_divided").select("root", "first")
        ).lookup,
        "root",
    )


def _filter_by_shared_shingles(
    doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ids of documents that share enough shingles with the others to possibly reach the threshold.

    This prunes documents that only have a passage in common.
    """
    exploded = doc_shingles.select(
        "id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        count("*").alias("n"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    unique_counts = shingle_stats.filter("n = 1").groupBy("id", "size").count()
    below_threshold = unique_counts.filter(
        (col("size") - col("count")) * threshold.denominator
        < col("size") * threshold.numerator
    )
    return doc_shingles.select("id").join(below_threshold, "id", "left_anti")


def _link_large_buckets(
    large_bucket_nodes: DataFrame,
    doc_shingles: DataFrame,
    components: MaterializedRows,
    threshold: Fraction,
    forest: LshForestConfig,
) -> MaterializedRows:
    """Add the missing edges between components that share a large root bucket.

    Overlapping buckets are merged. Documents outside a merged bucket's largest component are then compared with
    all of the bucket's members.
    """

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[tuple]:
        for left, right in iter_tile_sides(batch):
            sizes = [
                side["shingles"].value_lengths().to_numpy().astype(np.int64)
                for side in (left, right)
            ]
            adjacency = _meets_jaccard_threshold(
                intersection_sizes(left["shingles"], right["shingles"]),
                np.add.outer(*sizes),
                threshold,
            )
            yield spanning_links(
                adjacency, left["id"].to_numpy(), right["id"].to_numpy()
            )

    members = with_root(
        large_bucket_nodes.select("root", "id"), components, "id", "component"
    )
    unresolved_ids = materialize_with_stats(
        _filter_multi_component_roots(members).select("id").distinct()
    )
    if not unresolved_ids.n_rows:
        return components
    candidate_ids = materialize_with_stats(
        _filter_by_shared_shingles(
            doc_shingles.join(unresolved_ids.lookup, "id"), threshold
        )
    )
    merged_buckets = connected_components(
        _filter_multi_component_roots(members.join(candidate_ids.lookup, "id")).select(
            "id", "first"
        )
    )
    if not merged_buckets.n_rows:
        return components
    bucket_members = merged_buckets.rows.select(
        explode(array("node", "root")).alias("id"), col("root").alias("bucket")
    )
    bucket_members = with_root(bucket_members.distinct(), components, "id", "component")
    with_shingles = materialize_with_stats(
        flag_outside_largest_group(bucket_members, "component").join(doc_shingles, "id")
    ).rows
    weights = bucket_weights(with_shingles, size("shingles") + _DOCUMENT_WEIGHT)
    edges = map_tiles(
        assign_tiles(with_shingles, weights, forest.block_documents * _DOCUMENT_WEIGHT),
        compare_tiles,
        EDGE_SCHEMA,
    )
    return connected_components(components.rows.union(edges))


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    width: int,
    threshold: Fraction,
    forest: LshForestConfig,
) -> MaterializedRows:
    def compute_shingles(texts: pa.Array) -> list:
        hashes, offsets = shingle_sets(texts, width)
        return [to_list_array(hashes.view(np.int64), offsets)]

    radius = sketch_radius(forest.n_hashes, float(1 - threshold) / 2)
    large_bucket_nodes = nodes.filter(
        col("root_size") > min(forest.neighbours + 1, forest.region_size)
    )
    candidates = materialize_with_stats(
        sorted_neighbourhood_pairs(
            _assign_regions(nodes, forest.region_size), forest.neighbours, radius
        )
    ).rows
    candidate_ids = candidates.select(
        explode(array("low", "high")).alias("doc_id")
    ).union(large_bucket_nodes.select("id"))
    candidate_docs = docs.join(
        materialize_with_stats(candidate_ids.distinct()).lookup, "doc_id", "left_semi"
    )
    doc_shingles = materialize_with_stats(
        map_texts(candidate_docs, compute_shingles, "shingles array<bigint>").toDF(
            "id", "shingles"
        )
    ).rows

    priority_pairs = (
        _closest_pairs(candidates)
        .unionByName(_hub_pairs(large_bucket_nodes, radius))
        .distinct()
    )
    components = connected_components(
        _verify_pairs(priority_pairs, doc_shingles, threshold)
    )
    with_components = with_root(
        with_root(candidates, components, "low", "low_root"),
        components,
        "high",
        "high_root",
    )
    remaining_pairs = materialize_with_stats(
        with_components.filter("low_root != high_root").select("low", "high")
    )
    if remaining_pairs.n_rows:
        components = connected_components(
            components.rows.union(
                _verify_pairs(remaining_pairs.rows, doc_shingles, threshold)
            )
        )
    return _link_large_buckets(
        large_bucket_nodes, doc_shingles, components, threshold, forest
    )


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A document's shingle set holds the distinct
    ``width``-word n-grams of its whole text; a shorter text forms a single shingle. Two documents match if the
    Jaccard similarity of their sets is greater than or equal to ``threshold``. ``component_id`` is the smallest id
    in the document's connected component, and the document with that id is marked ``kept``.

    A text that is null or has no words has an empty set and matches nothing. Rows with a null id are dropped, rows
    are deduplicated by id, and other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1.")
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    signatures = _sign_and_group_duplicates(docs, width, forest)
    components = _find_components(
        docs,
        _build_forest(signatures),
        width,
        Fraction(threshold).limit_denominator(1_000_000),
        forest,
    )
    clustered = with_root(signatures, components, "original", "component_id")
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        find_near_duplicates(docs, width, threshold, forest)
        .filter("NOT kept")
        .select("doc_id"),
    )
