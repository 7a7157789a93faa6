"""As-of joins and surrogate id generation that avoid sorting a whole key or table in one partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    row_number,
    to_date,
    xxhash64,
)

ID_BUCKETS = 4096


def asof_join_max(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block: Callable[[str], Column] = to_date,
) -> DataFrame:
    """Add to each probe row the maximum ``value_col`` among events with the same key at or before its ``time_col``.

    Probes and events are unioned and sorted, which avoids a range join. ``block`` splits each key's timeline,
    by day by default. Each block combines its own running maximum with the maximum of all preceding blocks,
    so a skewed key is still spread over many tasks.
    """
    block_keys = [*keys, "block"]
    events = events.groupBy(*keys, time_col).agg(F.max(value_col).alias(value_col))
    timeline = probes.withColumn("is_probe", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    timeline = timeline.withColumn("block", block(time_col))

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max = timeline.groupBy(block_keys).agg(F.max(value_col).alias(value_col))
    preceding_max = block_max.select(
        *block_keys, F.max(value_col).over(preceding_window).alias("inherited")
    )

    running_max = timeline.withColumn(
        value_col,
        F.max(value_col).over(Window.partitionBy(block_keys).orderBy(time_col)),
    ).filter("is_probe")
    return running_max.join(preceding_max, block_keys).select(
        *probes.columns, greatest(value_col, "inherited").alias(value_col)
    )


def with_surrogate_ids(
    df: DataFrame,
    id_col: str,
    existing: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add unique ids as ``id_col``, greater than any in ``existing`` and increasing by ``order_cols`` within a group.

    Groups are hashed on ``group_cols`` into buckets that are numbered independently and interleaved. The ids
    therefore have gaps, need no global sort, and are deterministic across task retries.
    """
    max_id = existing.agg(greatest(F.max(id_col), lit(0))).first()[0]
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy("lane").orderBy(*group_cols, *order_cols))
        .cast("bigint")
        - 1
    )
    bucketed = df.withColumn("lane", pmod(xxhash64(*group_cols), lit(ID_BUCKETS)))
    return bucketed.withColumn(
        id_col, index_in_bucket * ID_BUCKETS + col("lane") + (max_id + 1)
    ).drop("lane")
