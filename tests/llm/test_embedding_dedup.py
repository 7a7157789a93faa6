import math

import numpy as np
import pytest

from sensorcast import runtime
from sensorcast.llm import embedding_dedup
from sensorcast.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tests.llm.corpus import brute_force_components
from tests.support import make_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    "passes, broadcast_bytes",
    [
        (LshConfig(), 1 << 20),
        (LshConfig(count=40, prefix_bits=16, window=3, block_vectors=16), 0),
    ],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, passes, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(0)
    clusters = [
        (150, 0.05),
        (150, 0.1),
        (40, 0.0),
        (30, 0.13),
        *[(3, 0.14)] * 40,
        *[(1, 0.0)] * 100,
    ]
    vectors = np.concatenate(
        [
            rng.normal(size=48) + noise * rng.normal(size=(n, 48))
            for n, noise in clusters
        ]
    )
    vectors = rng.permutation(np.concatenate([vectors, vectors[::9]]))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    roots = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    df = make_df(
        spark, list(zip(roots, vectors.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(df, passes=passes))
        == expected
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    tile_inputs = []
    map_tiles = embedding_dedup.map_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "map_tiles",
        lambda df, *args: tile_inputs.append(df) or map_tiles(df, *args),
    )
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=32) + 0.02 * rng.normal(size=(5000, 32))
    df = make_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    assert set(
        collect_sorted_tuples(
            find_near_duplicate_vectors(df), "n_links", "component_id"
        )
    ) == {(4999, 0)}
    assert tile_inputs[0].isEmpty()


def test_handles_edge_cases_and_ties(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid)] + [
        (7, [3.0, 4.0], None),
        (8, [3.0, 4.0], None),
    ]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (None, [3.0, 4.0], 1),
        (2, [3.0 * 2**900, 4.0 * 2**900], 1),
    ]
    rows += [(3, [4.0, 3.0], 1), (4, [3.0, 4.0, 0.0], 1), (5, [3.0, 4.0], 2)]
    df = make_df(
        spark,
        [(*row, "x", "x") for row in rows],
        f"{VECTORS_SCHEMA}, id string, n_links string",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 7, 8, *range(100, 112))
    ]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(df, threshold=24 / 25))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )
