import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sensorcast.llm.arrays import intersection_sizes
from sensorcast.llm.frames import deduplicate_by_id
from sensorcast.llm.neighbours import (
    bucket_weights,
    spanning_links,
    assign_tiles,
    sorted_neighbourhood_pairs,
)
from sensorcast.llm.words import hash_whitespace_words
from sensorcast.operators.components import to_star_edges, connected_components
from sensorcast.runtime import materialize_with_stats
from tests.llm.corpus import documents, split_words, brute_force_components
from tests.support import make_df, collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\t\x00\x1c", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_whitespace_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_intersection_sizes_span_multiple_column_blocks():
    rng = random.Random(0)
    left, right = (
        [rng.sample(range(12_000), size) for size in (0, 5, 9000)] for _ in range(2)
    )
    expected = [[len(set(a) & set(b)) for b in right] for a in left]
    assert intersection_sizes(pa.array(left), pa.array(right)).tolist() == expected


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(1)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (500, 500),
        (7000, 7001),
        (7001, 7000),
    ]
    rng.shuffle(edges)
    roots = brute_force_components(
        {node for edge in edges for node in edge},
        lambda *pair: {pair, pair[::-1]} & set(edges),
    )
    components = connected_components(
        make_df(spark, edges, "a bigint, b bigint").repartition(4), edges_per_task=40
    )
    assert collect_sorted_tuples(components.rows) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_tiles_pair_active_members_with_each_bucket_member_once(spark):
    members = make_df(
        spark,
        [(n % 2, n, n % 3 == 0) for n in range(60)],
        "bucket bigint, id bigint, active boolean",
    )
    tiled = assign_tiles(members, bucket_weights(members, lit(1)), block_weight=4)
    pairs = tiled.filter("is_left").join(
        tiled.filter("is_right").selectExpr("tile", "id AS b"), "tile"
    )
    assert collect_sorted_tuples(pairs, "id", "b") == [
        (a, b) for a in range(0, 60, 3) for b in range(a % 2, 60, 2)
    ]
    assert tiled.groupBy("tile").count().agg(F.max("count")).first()[0] < 16


@pytest.mark.parametrize("density", [0, 0.02, 0.05, 0.9])
def test_spanning_links_preserve_connectivity(density):
    adjacency = np.random.default_rng(0).random((30, 40)) < density
    left, right = np.arange(30), np.arange(20, 60)
    rows, columns = np.nonzero(adjacency)
    assert np.array_equal(
        spanning_links(adjacency, left, right),
        to_star_edges(left[rows], right[columns]),
    )


def test_neighbourhood_windows_span_arrow_batches(spark):
    entries = make_df(
        spark,
        [(0, n, n, [0]) for n in range(20)],
        "section bigint, key bigint, id int, sketch array<int>",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        pairs = collect_sorted_tuples(
            sorted_neighbourhood_pairs(entries, window=3, radius=0), "low", "high"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert pairs == [(a, b) for a in range(20) for b in range(a + 1, min(a + 4, 20))]


def test_deduplicate_keeps_one_row_per_id(spark):
    docs = documents(
        spark,
        [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)],
        clashing=["row", "listed"],
    )
    deduplicated = deduplicate_by_id(docs.select(lit(0).alias("a.b"), "*"))
    assert collect_sorted_tuples(deduplicated) == [
        (0, 1, "a", "row", "listed"),
        (0, 2, None, "row", "listed"),
    ]


def test_broadcasts_only_when_measured_size_is_small(spark):
    materialized = materialize_with_stats(spark.range(10))
    assert materialized.n_rows == 10 and materialized.lookup is not materialized.rows
    assert materialized._replace(n_bytes=1 << 30).lookup is materialized.rows
