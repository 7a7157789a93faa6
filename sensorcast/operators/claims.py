"""Resolve key conflicts between batches. Batches load atomically and in order; a rejected batch claims no keys.

Whether a batch loads can depend on an arbitrarily long chain of earlier batches, so conflicts must be resolved
sequentially. Only which batches conflict matters, so Spark collapses all keys claimed by the same batches into one
conflict set, and the sequential pass processes those sets instead of individual keys.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, size, sort_array, when
from pyspark.sql.types import LongType, StructField, StructType

from sensorcast.operators.components import connected_components, with_root
from sensorcast.runtime import materialize, register_pickle_by_value


def find_conflict_sets(
    claims: DataFrame,
    key_cols: Sequence[str],
    batch_seq_col: str,
    yields: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct sets of two or more batches (``rivals``) claiming one key, with the key columns in ``keep``.

    ``yielding`` lists the batches in each set that skip conflicting keys and are never rejected.
    """
    batch_exprs = {
        "rivals": col(batch_seq_col),
        "yielding": when(yields, col(batch_seq_col)),
    }
    batches_by_key = claims.groupBy(*key_cols).agg(
        *(
            sort_array(collect_set(expr)).alias(name)
            for name, expr in batch_exprs.items()
        )
    )
    return (
        batches_by_key.filter(size("rivals") > 1).select(*keep, *batch_exprs).distinct()
    )


def with_conflict_component(conflict_sets: DataFrame) -> DataFrame:
    """Add ``tangle``, each conflict set's connected component, identified by its lowest batch sequence number."""
    conflict_sets = materialize(conflict_sets).withColumn("first", col("rivals")[0])
    return with_root(
        conflict_sets,
        connected_components(conflict_sets.select(explode("rivals"), "first")),
        "first",
        "tangle",
    ).drop("first")


def find_rejected_batches(conflict_sets: DataFrame, group_col: str) -> DataFrame:
    """Return ``group_col`` and ``turn`` for each batch rejected by a key conflict. Conflicts must not span groups."""

    def resolve_conflicts(table: pa.Table) -> pa.Table:
        sets_by_batch = defaultdict(list)
        claimed_sets = set()
        rejected = []
        for set_id, batch_seqs in enumerate(table["rivals"].to_pylist()):
            for batch_seq in batch_seqs:
                sets_by_batch[batch_seq].append(set_id)
        skip_conflict_batches = set().union(*table["yielding"].to_pylist())
        for batch_seq in sorted(sets_by_batch):
            if batch_seq in skip_conflict_batches or claimed_sets.isdisjoint(
                sets_by_batch[batch_seq]
            ):
                claimed_sets.update(sets_by_batch[batch_seq])
            else:
                rejected.append(batch_seq)
        return pa.table(
            {
                group_col: pa.repeat(table[group_col][0], len(rejected)),
                "turn": pa.array(rejected, pa.int64()),
            }
        )

    register_pickle_by_value()
    return conflict_sets.groupBy(group_col).applyInArrow(
        resolve_conflicts,
        StructType([conflict_sets.schema[group_col], StructField("turn", LongType())]),
    )
