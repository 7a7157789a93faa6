"""Schema alignment, deduplication, upsert change detection and quality checks for warehouse readings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from sensorcast.functions.values import in_range, is_finite
from sensorcast.settings import METRICS
from sensorcast.sources.schemas import SENSOR_DATA

READING_KEY = list(SENSOR_DATA.key)


def conform_to_schema(
    df: DataFrame, source: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Give a feed's rows the warehouse's columns, after those to ``keep``. Absent metrics are null."""
    missing_metrics = {
        metric: lit(None).cast("double")
        for metric in METRICS
        if metric not in df.columns
    }
    return df.withColumns({**missing_metrics, "source": lit(source)}).select(
        *keep, *SENSOR_DATA.columns
    )


def find_key_conflicts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys duplicated within or across ``datasets``, with one row count column per dataset."""
    tagged_keys = (
        df.select(*READING_KEY, lit(i).alias("claimant"))
        for i, df in enumerate(datasets.values())
    )
    count_exprs = (
        count_if(col("claimant") == i).alias(name) for i, name in enumerate(datasets)
    )
    key_counts = (
        reduce(DataFrame.unionByName, tagged_keys)
        .groupBy(READING_KEY)
        .agg(*count_exprs)
    )
    return key_counts.filter(sum(col(name) for name in datasets) > 1)


def deduplicate_by_precedence(readings: DataFrame, precedence_col: str) -> DataFrame:
    """Keep the row with the lowest ``precedence_col`` value for each key."""
    preferred_row = min_by(
        struct(*METRICS, "source", precedence_col), precedence_col
    ).alias("row")
    return (
        readings.groupBy(READING_KEY).agg(preferred_row).select("ts", "city", "row.*")
    )


def compute_upsert_changes(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows an upsert of ``live`` would write, with ``change`` set to ``inserted`` or ``updated``.

    Updates overwrite temperature and humidity, even with nulls, and preserve the other stored columns.
    """
    existing = stored.select(*READING_KEY, struct(*METRICS, "source").alias("old"))
    is_unchanged = struct("temperature", "humidity") == struct(
        "old.temperature", "old.humidity"
    )
    preserved_cols = {
        name: coalesce(col("old")[name], name) for name in ("pm2_5", "pm10", "source")
    }
    change = when(col("old").isNull(), "inserted").when(~is_unchanged, "updated")
    return (
        live.join(existing, READING_KEY, "left")
        .withColumns({**preserved_cols, "change": change})
        .drop("old")
        .dropna(subset=["change"])
    )


def summarise_sources(readings: DataFrame) -> DataFrame:
    """Return the row count, day count, time range and finite value count of each metric per city and source."""
    return readings.groupBy("city", "source").agg(
        count("*").alias("n_rows"),
        count_distinct(to_date("ts")).cast("int").alias("n_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(count_if(is_finite(metric)).alias(f"n_{metric}") for metric in METRICS),
    )


def find_implausible_temperatures(
    readings: DataFrame, keys: Sequence[str] = ("city", "source")
) -> DataFrame:
    """Summarise out-of-range temperatures by ``keys`` and ``likely_unit``, the unit in which they would be valid."""
    temperature = col("temperature")
    conversions = {
        "fahrenheit": (temperature - 32) / 1.8,
        "kelvin": temperature - 273.15,
    }
    candidate_units = (
        when(in_range(celsius, "temperature"), unit)
        for unit, celsius in conversions.items()
    )
    likely_unit = coalesce(*candidate_units, lit("unknown"))
    out_of_range = readings.filter(
        is_finite(temperature) & ~in_range(temperature, "temperature")
    )
    return out_of_range.groupBy(*keys, likely_unit.alias("likely_unit")).agg(
        count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(temperature).alias("min_value"),
        F.max(temperature).alias("max_value"),
    )
