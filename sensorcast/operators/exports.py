"""Typed readings that other sites exported: ``export_id, row_no, replay`` beside the warehouse's columns.

Exports take effect in order of their id. A replay appends the keys that are still free; any other export is
appended whole or refused whole.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    length,
    lit,
    min_by,
    nanvl,
    struct,
    when,
)

from sensorcast.operators.claims import (
    find_rejected_batches,
    find_conflict_sets,
    with_conflict_component,
)
from sensorcast.operators.readings import READING_KEY, deduplicate_by_precedence
from sensorcast.runtime import partition_unless_skewed
from sensorcast.settings import METRICS
from sensorcast.sources.schemas import SENSOR_DATA

_CLAIM_COLUMNS = [*READING_KEY, "export_id", "replay"]


def partition_by_key(exports: DataFrame) -> DataFrame:
    """Partition the exports by reading key, unless skewed, so the downstream per-key steps share one shuffle."""
    projected = exports.select("export_id", "row_no", "replay", *SENSOR_DATA.columns)
    return partition_unless_skewed(projected, READING_KEY).sortWithinPartitions(
        _CLAIM_COLUMNS
    )


def build_key_claims(exports: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Return the first row per export and key, with the row count ``n_rows`` and whether the key ``is_stored``."""
    metric_cols = (nanvl(metric, lit(None)).alias(metric) for metric in METRICS)
    is_too_long = reduce(
        or_, (length(name) > limit for name, limit in SENSOR_DATA.max_lengths.items())
    )
    claims = exports.groupBy(_CLAIM_COLUMNS).agg(
        min_by(struct("row_no", *metric_cols, "source"), "row_no").alias("first"),
        count("*").alias("n_rows"),
        bool_or(is_too_long).alias("too_long"),
    )
    flagged = claims.join(
        stored_readings.select(*READING_KEY, lit(True).alias("is_stored")),
        READING_KEY,
        "left",
    )
    return flagged.select("*", "first.*").drop("first").fillna({"is_stored": False})


def find_invalid_exports(claims: DataFrame) -> DataFrame:
    """Return ``export_id, reason`` for the exports that fail validation independently of other exports."""
    is_not_replay = ~col("replay")
    reason = (
        when(bool_or(col("ts").isNull() | col("city").isNull()), "null_key")
        .when(bool_or("too_long"), "overlong_text")
        .when(bool_or(is_not_replay & (col("n_rows") > 1)), "repeated_key")
        .when(bool_or(is_not_replay & col("is_stored")), "stored_key")
    )
    return claims.groupBy("export_id").agg(reason.alias("reason")).dropna()


def find_conflicting_exports(valid_claims: DataFrame) -> DataFrame:
    """Return ``export_id, reason`` for valid exports rejected because of a key conflict with an earlier export."""
    conflict_sets = with_conflict_component(
        find_conflict_sets(valid_claims, READING_KEY, "export_id", yields=col("replay"))
    )
    return find_rejected_batches(conflict_sets, "tangle").selectExpr(
        "turn AS export_id", "'earlier_export' AS reason"
    )


def first_reading_per_key(accepted_claims: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the reading from the earliest accepted export with its ``export_id`` and ``row_no``."""
    with_precedence = accepted_claims.withColumn("place", struct("export_id", "row_no"))
    return deduplicate_by_precedence(with_precedence, "place").select(
        "place.*", *SENSOR_DATA.columns
    )
