"""Resample readings into gap-free daily series, for any key columns and value column.

A partial aggregate reduces readings to one row per series and day before any grouping by series. Window
and array sizes are therefore bounded by the number of days, regardless of how many readings a city has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)

from sensorcast.functions.arrays import drop
from sensorcast.functions.values import (
    as_column,
    stack_metrics,
    finite_or_null,
    in_range,
    is_finite,
)
from sensorcast.settings import (
    CITY_KEY,
    METRICS,
    MIN_DAYS,
    POOLED_SERIES_NAME,
    TRAIN_FRACTION,
)


def day_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def with_series_name(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``city`` to the series' registry name: its key value, or a JSON array for a composite key."""
    key_parts = [coalesce(col(key).cast("string"), lit("")) for key in keys] or [
        lit(POOLED_SERIES_NAME)
    ]
    series_name = to_json(array(*key_parts)) if len(key_parts) > 1 else key_parts[0]
    return df if tuple(keys) == CITY_KEY else df.withColumn("city", series_name)


def observed(
    readings: DataFrame, value: str = "temperature", time: str = "ts"
) -> DataFrame:
    """Keep readings with a non-null timestamp and a finite value, and add their calendar ``day``."""
    return readings.filter(is_finite(value) & col(time).isNotNull()).withColumn(
        "day", to_date(time)
    )


def daily_means(
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    time: str = "ts",
) -> DataFrame:
    """Compute the unweighted mean and ``n_readings`` for each series and day with readings."""
    by_day = observed(readings, value, time).groupBy(*keys, "day")
    return by_day.agg(avg(value).alias(value), count("*").alias("n_readings"))


def compute_daily_metric_means(
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute daily means with one column per metric, dropping days on which no metric is finite."""
    by_day = readings.groupBy(*keys, to_date("ts").alias("day"))
    return by_day.agg(
        *(avg(finite_or_null(metric)).alias(metric) for metric in metrics)
    ).dropna("all", subset=list(metrics))


def compute_valid_daily_means(
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return daily means within their metric's valid range, in long format (``metric, day, value``)."""
    wide_means = compute_daily_metric_means(readings, keys, metrics).repartition(*keys)
    long_means = wide_means.select(
        *keys, "day", stack_metrics({metric: col(metric) for metric in metrics})
    )
    return long_means.filter(in_range("value", col("metric")))


def with_previous_observation(
    daily: DataFrame, keys: Sequence[str] = CITY_KEY, value: str = "temperature"
) -> DataFrame:
    """Add ``previous_day`` and ``previous_value`` from the preceding row in each series."""
    return daily.withColumns(
        {
            "previous_day": lag("day").over(day_ordered_window(keys)),
            "previous_value": lag(value).over(day_ordered_window(keys)),
        }
    )


def interpolate_from_previous(
    daily: DataFrame,
    value: str = "temperature",
    counts: Sequence[str] = ("n_readings",),
) -> DataFrame:
    """Linearly interpolate the missing days before each row. Requires ``with_previous_observation``."""
    span = coalesce(datediff("day", "previous_day"), lit(1))
    exploded = daily.withColumn("span", span).withColumn(
        "step", explode(sequence(lit(1), "span"))
    )
    span = col("span")
    step = col("step")
    start_value = col("previous_value")
    is_imputed = step < span
    interpolated_cols = {
        "day": date_sub("day", span - step),
        value: when(
            is_imputed, (col(value) - start_value) / span * step + start_value
        ).otherwise(col(value)),
        **{
            count_col: when(is_imputed, 0).otherwise(col(count_col))
            for count_col in counts
        },
        "is_imputed": is_imputed,
    }
    return exploded.withColumns(interpolated_cols).drop(
        "span", "step", "previous_day", "previous_value"
    )


def interpolate_missing_days(
    daily: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    counts: Sequence[str] = ("n_readings",),
) -> DataFrame:
    """Interpolate missing days within each series. Added rows have ``is_imputed`` set and ``counts`` of 0."""
    return interpolate_from_previous(
        with_previous_observation(daily, keys, value), value, counts
    )


def daily_series(
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    time: str = "ts",
) -> DataFrame:
    """Return ``keys, day, value, n_readings, is_imputed`` for every day from a series' first reading to its last.

    Null keys form their own group. If ``keys`` is empty, all readings are pooled into one series.
    """
    return interpolate_missing_days(
        daily_means(readings, keys, value, time), keys, value
    )


def build_pooled_series(readings: DataFrame, value: str = "temperature") -> DataFrame:
    """Build one daily series across all cities, weighted by reading count, with ``n_cities`` per day.

    Only the final interpolation runs in a single task, and it processes one row per calendar day.
    """
    city_totals = (
        observed(readings, value)
        .groupBy("day", "city")
        .agg(F.sum(value).alias("total"), count("*").alias("n"))
    )
    daily = city_totals.groupBy("day").agg(
        (F.sum("total") / F.sum("n")).alias(value),
        F.sum("n").alias("n_readings"),
        count("*").alias("n_cities"),
    )
    return interpolate_missing_days(daily, (), value, counts=("n_readings", "n_cities"))


def gaps(
    daily: DataFrame, keys: Sequence[str] = CITY_KEY, value: str = "temperature"
) -> DataFrame:
    """Return each range of consecutive missing days in ``daily``, with the values before and after it."""
    gap_ranges = with_previous_observation(daily, keys, value).select(
        *keys,
        date_add("previous_day", 1).alias("first_missing"),
        date_sub("day", 1).alias("last_missing"),
        (datediff("day", "previous_day") - 1).alias("n_days"),
        col("previous_value").alias(f"{value}_before"),
        col(value).alias(f"{value}_after"),
    )
    return gap_ranges.filter(col("n_days") > 0)


def compute_gap_coverage(
    gap_ranges: DataFrame, candidates: DataFrame, keys: Sequence[str] = CITY_KEY
) -> DataFrame:
    """For each row from ``gaps``, count the days covered by ``candidates`` and find the first and last uncovered day."""
    day_key = [*keys, "day"]
    missing_days = gap_ranges.withColumn(
        "day", explode(sequence("first_missing", "last_missing"))
    )
    candidate_days = (
        candidates.select(day_key).distinct().withColumn("covered", lit(True))
    )
    uncovered_day = when(col("covered").isNull(), col("day"))
    return (
        missing_days.join(candidate_days, day_key, "left")
        .groupBy(*keys, "first_missing", "last_missing", "n_days")
        .agg(
            count("covered").alias("n_covered"),
            F.min(uncovered_day).alias("first_open"),
            F.max(uncovered_day).alias("last_open"),
        )
    )


def compute_revised_days(
    series: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
) -> DataFrame:
    """Return the rows to write when upserting the daily means in ``updates`` into a daily series.

    These are the upserted days and the interpolated days that depend on them. Each row includes ``old_<value>``
    and ``change``, which is ``inserted`` for a new day and ``updated`` otherwise.
    """
    day_key = [*keys, "day"]
    old_value_col = f"old_{value}"
    existing = series.join(updates.select(*keys).distinct(), list(keys), "left_semi")
    unchanged = (
        existing.filter(~col("is_imputed"))
        .drop("is_imputed")
        .join(updates, day_key, "left_anti")
    )
    merged = updates.withColumn("touched", lit(True)).unionByName(
        unchanged.withColumn("touched", lit(False))
    )
    lagged = with_previous_observation(merged, keys, value).withColumn(
        "follows_touched", lag("touched").over(day_ordered_window(keys))
    )
    affected = interpolate_from_previous(
        lagged.filter(col("touched") | col("follows_touched")), value
    )
    return (
        affected.filter(col("touched") | col("is_imputed"))
        .drop("touched", "follows_touched")
        .join(
            existing.select(*day_key, col(value).alias(old_value_col)), day_key, "left"
        )
        .withColumn(
            "change", when(col(old_value_col).isNull(), "inserted").otherwise("updated")
        )
    )


def _training_day_count(train_fraction: float) -> Column:
    return floor(col("n_days") * train_fraction).cast("int")


def split_chronologically(
    series: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    min_days: int = MIN_DAYS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Keep gap-free series of at least ``min_days`` and add ``n_days``, ``day_no`` and ``split`` (train or test)."""
    series_window = day_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = series.withColumns(
        {
            "day_no": row_number().over(day_ordered_window(keys)),
            "n_days": count("*").over(series_window).cast("int"),
        }
    )
    split = when(
        col("day_no") <= _training_day_count(train_fraction), "train"
    ).otherwise("test")
    return numbered.filter(col("n_days") >= min_days).withColumn("split", split)


def spans(df: DataFrame, keys: Sequence[str] = CITY_KEY) -> DataFrame:
    """Return each series' ``n_days`` (including gaps) and ``last_day``, from any DataFrame with a ``day`` column."""
    n_days = datediff(F.max("day"), F.min("day")) + 1
    return df.groupBy(*keys).agg(n_days.alias("n_days"), F.max("day").alias("last_day"))


def find_short_series(
    df: DataFrame, keys: Sequence[str] = CITY_KEY, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return the ``spans`` of series shorter than ``min_days``, which ``split_chronologically`` drops."""
    return spans(df, keys).filter(col("n_days") < min_days)


def collect_ordered_by_day(value: Column | str) -> Column:
    """Aggregate a series' daily values into an array, oldest first."""
    return sort_array(collect_list(struct("day", as_column(value).alias("value"))))[
        "value"
    ]


def pack_series(
    series: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    value: str = "temperature",
    min_days: int = 1,
) -> DataFrame:
    """Aggregate each gap-free series into one row of ``n_days``, ``last_day`` and ``values`` (3 kB per year)."""
    packed = series.groupBy(*keys).agg(
        count("*").cast("int").alias("n_days"),
        F.max("day").alias("last_day"),
        collect_ordered_by_day(value).alias("values"),
    )
    return packed.filter(col("n_days") >= min_days)


def hold_out_test_days(
    packed: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Truncate ``values`` and ``last_day`` to the training period and move the held-out values to ``new_values``."""
    n_train = _training_day_count(train_fraction)
    return packed.withColumns(
        {
            "values": F.slice("values", 1, n_train),
            "new_values": drop(col("values"), n_train),
            "last_day": date_sub("last_day", col("n_days") - n_train),
        }
    )
