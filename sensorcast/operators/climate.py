"""Long-term patterns that a weekly model cannot capture: monthly statistics, annual cycles and wet/dry regimes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    datediff,
    hypot,
    lead,
    lit,
    month,
    row_number,
    sin,
    size,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    year,
)

from sensorcast.functions.arrays import mean, regress_out
from sensorcast.functions.values import with_pushdown_barrier, in_range
from sensorcast.operators.series import (
    daily_means,
    compute_daily_metric_means,
    compute_valid_daily_means,
)
from sensorcast.settings import CITY_KEY, MIN_DAYS, NOISE_TOLERANCE

EPOCH = "2024-01-01"
DAYS_PER_YEAR = 365.25


def monthly_summary(readings: DataFrame, keys: Sequence[str] = CITY_KEY) -> DataFrame:
    """Summarize valid daily means per metric and month. ``year_before`` is that month's mean in the previous year."""
    monthly_stats = (
        compute_valid_daily_means(readings, keys)
        .groupBy(*keys, "metric", trunc("day", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("n_days"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    same_month_window = Window.partitionBy(
        *keys, "metric", month("month_start")
    ).orderBy(year("month_start"))
    return monthly_stats.withColumn(
        "year_before", F.max("mean_value").over(same_month_window.rangeBetween(-1, -1))
    )


def fit_annual_cycle(
    readings: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    metric: str = "temperature",
    min_days: int = 365,
) -> DataFrame:
    """Fit an intercept, a linear trend per year and one annual harmonic to the valid daily means by least squares."""
    years = datediff("day", lit(EPOCH).cast("date")) / DAYS_PER_YEAR
    angle = math.tau * years
    regressors = {
        "level": lit(1.0),
        "trend": years,
        "cos_coef": cos(angle),
        "sin_coef": sin(angle),
    }
    variables = [col(name) for name in (*regressors, metric)]
    moments = array(
        *(
            array(*(F.sum(row * column) for column in variables))
            for row in variables[:-1]
        )
    )

    def squared_error(day):
        return (day[metric] - sum(col(name) * day[name] for name in regressors)) ** 2

    return (
        daily_means(readings, keys, metric)
        .filter(in_range(metric, metric))
        .withColumns(regressors)
        .groupBy(*keys)
        .agg(moments.alias("moments"), collect_list(struct(*variables)).alias("days"))
        .filter(size("days") >= min_days)
        .select(
            "*",
            with_pushdown_barrier(
                solution=regress_out(col("moments"), len(regressors))
            ),
        )
        .withColumns(
            {
                name: col("solution")[i][len(regressors)]
                for i, name in enumerate(regressors)
            }
        )
        .select(
            *keys,
            size("days").alias("n_days"),
            *regressors,
            hypot("cos_coef", "sin_coef").alias("amplitude"),
            sqrt(mean(transform("days", squared_error))).alias("rmse"),
        )
    )


def cluster_humidity_regimes(
    readings: DataFrame, keys: Sequence[str] = CITY_KEY, min_days: int = MIN_DAYS
) -> DataFrame:
    """Cluster days into ``dry`` and ``wet`` regimes using k-means (k=2) on humidity, initialized at the min and max.

    In one dimension, a clustering is a split point in the sorted values. K-means moves it monotonically to the
    first position consistent with the midpoint of the two centroids. Cumulative sums give that midpoint for
    every split at once, so the converged split is found without iterating.
    """
    daily = compute_daily_metric_means(
        readings, keys, ["humidity", "temperature"]
    ).filter(in_range("humidity", "humidity"))
    humidity_window = Window.partitionBy(*keys).orderBy("humidity", "day")
    full_window = humidity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = daily.withColumns(
        {
            "n_dry": row_number().over(humidity_window),
            "dry_total": F.sum("humidity").over(
                humidity_window.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
            "next_humidity": lead("humidity", default=math.inf).over(humidity_window),
            "n": count("*").over(full_window),
            "total": F.sum("humidity").over(full_window),
            "driest": F.min("humidity").over(full_window),
            "wettest": F.max("humidity").over(full_window),
        }
    ).filter(col("n") >= min_days)

    n_dry = col("n_dry")
    humidity = col("humidity")
    next_humidity = col("next_humidity")
    wet_centroid = coalesce(
        try_divide(col("total") - col("dry_total"), col("n") - n_dry), "wettest"
    )
    threshold = (col("dry_total") / n_dry + wet_centroid) / 2 + NOISE_TOLERANCE
    initial_threshold = (col("driest") + col("wettest")) / 2 + NOISE_TOLERANCE
    at_or_above_initial = next_humidity > initial_threshold
    at_or_below_initial = humidity <= initial_threshold
    moves_up = next_humidity <= threshold
    moves_down = humidity > threshold
    converged_split = when(
        bool_or(at_or_above_initial & at_or_below_initial & moves_down).over(
            full_window
        ),
        F.max(when(at_or_below_initial & ~moves_down, n_dry)).over(full_window),
    ).otherwise(F.min(when(at_or_above_initial & ~moves_up, n_dry)).over(full_window))

    labelled = candidate_splits.withColumn(
        "regime", when(n_dry <= converged_split, "dry").otherwise("wet")
    )
    return labelled.groupBy(*keys, "regime").agg(
        count("*").cast("int").alias("n_days"),
        avg("humidity").alias("humidity"),
        avg("temperature").alias("temperature"),
    )
