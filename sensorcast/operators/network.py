"""Data quality metrics for the sensor network: device health, coverage and agreement between sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from sensorcast.functions.arrays import drop
from sensorcast.functions.values import stack_metrics, denoise, in_range
from sensorcast.operators.series import day_ordered_window, compute_daily_metric_means

# Approximate quantiles of raw values. This accuracy bounds the relative rank error at 1/2,000.
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
QUANTILE_ACCURACY = 2000

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def _has_three_distinct_timestamps() -> Column:
    """Build an aggregate that checks whether a single day's group has at least three distinct ``ts`` values.

    This holds if and only if the sum of (t - t_min)(t_max - t) is positive. The expanded form needs only exact
    sums, which are partially aggregated before the shuffle; a distinct count would shuffle every timestamp.
    """
    t = (col("ts") - to_date("ts").cast("timestamp_ntz")).cast("decimal(11,6)")
    t_min, t_max = F.min(t), F.max(t)
    n = count("*").cast("decimal(12,0)")
    t_sum = F.sum(t)
    return (t_min + t_max) * t_sum - F.sum(t * t) - n * t_min * t_max > 0


def device_health(measurements: DataFrame) -> DataFrame:
    """Summarise out-of-range values, the longest reporting gap and stuck days per device and metric.

    A day is stuck if it has one constant value across at least three distinct timestamps.
    """
    device_metric_key = ["city", "sensor_id", "metric"]
    daily_stats = measurements.groupBy(
        *device_metric_key, to_date("ts").alias("day")
    ).agg(
        count("*").alias("n"),
        count_if(~in_range("value", col("metric"))).alias("n_outside"),
        ((F.min("value") == F.max("value")) & _has_three_distinct_timestamps()).alias(
            "stuck"
        ),
    )
    gap_days = zeroifnull(
        datediff("day", lag("day").over(day_ordered_window(device_metric_key))) - 1
    )
    return (
        daily_stats.withColumn("silence", gap_days)
        .groupBy(device_metric_key)
        .agg(
            F.sum("n").alias("n_measurements"),
            F.sum("n_outside").alias("n_outside"),
            count("*").cast("int").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count_if("stuck").cast("int").alias("n_stuck_days"),
            F.max("silence").alias("longest_silence"),
        )
    )


def value_quantiles(measurements: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of raw values per city and metric."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return measurements.groupBy("city", "metric").agg(
        count("*").alias("n_measurements"),
        F.min("value").alias("min_value"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        F.max("value").alias("max_value"),
    )


def coverage(measurements: DataFrame) -> DataFrame:
    """Count measurements and approximate distinct devices and cities, per day and per month.

    HyperLogLog sketches are built once per day; monthly estimates come from the union of the daily sketches.
    """
    sketch_inputs = {
        "n_sensors": when(col("sensor_id") != "", xxhash64("city", "sensor_id")),
        "n_cities": xxhash64("city"),
    }
    daily_sketches = measurements.groupBy(to_date("ts").alias("day")).agg(
        count("*").alias("n"),
        *(
            hll_sketch_agg(key_hash, SKETCH_BITS).alias(name)
            for name, key_hash in sketch_inputs.items()
        ),
    )
    with_month = daily_sketches.withColumn("month", trunc("day", "month"))
    periods = with_month.unpivot(
        ["n", *sketch_inputs], ["day", "month"], "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("n").alias("n_measurements"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def source_differences(
    readings: DataFrame, metrics: Sequence[str] = ("temperature", "humidity")
) -> DataFrame:
    """Summarise differences in daily means per city, metric and source pair, over the days both sources cover.

    Each day has at most one mean for each of the three feeds, so it explodes into at most three pairs.
    """
    daily_means = compute_daily_metric_means(
        readings, ["city", "source"], metrics
    ).repartition("city")
    means_by_day = daily_means.groupBy("city", "day").agg(
        sort_array(collect_list(struct("source", *metrics))).alias("means")
    )
    exploded = means_by_day.select("*", posexplode("means").alias("place", "a"))
    pairs = exploded.withColumn("b", explode(drop(col("means"), col("place") + 1)))
    differences = pairs.select(
        "*",
        stack_metrics(
            {metric: col("a")[metric] - col("b")[metric] for metric in metrics}
        ),
    )
    difference = col("value")
    source_cols = (col("a.source").alias("source_a"), col("b.source").alias("source_b"))
    return (
        differences.filter(difference.isNotNull())
        .groupBy("city", "metric", *source_cols)
        .agg(
            count("*").cast("int").alias("n_days"),
            denoise(avg(difference)).alias("mean_difference"),
            denoise(avg(F.abs(difference))).alias("mean_abs_difference"),
            denoise(F.max(F.abs(difference))).alias("max_abs_difference"),
        )
    )
