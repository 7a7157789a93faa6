"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from sensorcast.runtime import (
    MaterializedRows,
    map_arrow_batches,
    materialize_with_stats,
)

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node bigint, root bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest: one edge from each non-root node to the minimum id in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_locally(edges: MaterializedRows, edges_per_task: int) -> MaterializedRows:
    """Contract bounded chunks of edges within each partition, which avoids most distributed iterations."""

    def contract(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        return to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield contract(buffer)
                buffer = []
        if buffer:
            yield contract(buffer)

    n_tasks = math.ceil(edges.n_rows / edges_per_task)
    return materialize_with_stats(
        map_arrow_batches(edges.rows.coalesce(n_tasks), contract_partition, EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(1).alias("leaves")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaves").alias("leaves"), count("*").alias("all")
    )
    return degrees.filter("leaves > 0 AND all > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> MaterializedRows:
    return materialize_with_stats(
        edges.groupBy(col("node").alias("via")).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> MaterializedRows:
    joined = edges.join(
        _min_root_per_node(edges).lookup, col("root") == col("via"), "left"
    )
    return materialize_with_stats(
        joined.select("node", coalesce("lowest", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> MaterializedRows:
    joined = edges.join(_min_root_per_node(edges).lookup, col("node") == col("via"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return materialize_with_stats(
        joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()
    )


def connected_components(
    id_pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedRows:
    """Return ``(node, root)`` for every non-root node of the undirected graph whose edges are ``id_pairs``.

    The root is the minimum id in the component and has no row of its own.
    """
    edges = materialize_with_stats(
        id_pairs.toDF("node", "root").selectExpr(
            "bigint(node) AS node", "bigint(root) AS root"
        )
    )
    while edges.n_rows:
        fits_in_one_task = edges.n_rows <= edges_per_task
        edges = _contract_locally(edges, edges_per_task)
        if fits_in_one_task or _is_star_forest(edges.rows):
            break
        edges = _small_star(_large_star(edges.rows).rows)
    return edges


def with_root(
    df: DataFrame, components: MaterializedRows, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` with the component root of the id in ``node_col``. An isolated node is its own root."""
    joined = df.join(components.lookup.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, coalesce(root_col, node_col))
