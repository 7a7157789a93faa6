"""Range checks and gap filling for daily data in wide format, with one column per metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    last,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from sensorcast.functions.values import in_range
from sensorcast.operators.series import day_ordered_window
from sensorcast.settings import CITY_KEY, INTERPOLATION_LIMIT, METRICS


def mask_out_of_range(daily: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Replace out-of-range values with null, keeping their rows."""
    return daily.withColumns(
        {metric: when(in_range(metric, metric), col(metric)) for metric in metrics}
    )


def densify_days(
    daily: DataFrame, keys: Sequence[str] = CITY_KEY, values: Sequence[str] = METRICS
) -> DataFrame:
    """Add a row of nulls for each missing day between a series' first and last day."""
    range_start = coalesce(
        date_add(lag("day").over(day_ordered_window(keys)), 1), "day"
    )
    exploded = daily.withColumn("since", range_start).withColumn(
        "each_day", explode(sequence("since", "day"))
    )
    is_original_row = col("each_day") == col("day")
    return exploded.select(
        *keys,
        col("each_day").alias("day"),
        *(when(is_original_row, col(v)).alias(v) for v in values),
    )


def _nearest_non_null(value: str, keys: Sequence[str], order: Column) -> Column:
    """Return the ``(day, value)`` struct of the last non-null value at or before the current row in ``order``.

    To look ahead, reverse the sort order: Spark recomputes an unbounded-following frame for every row.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    observation = when(col(value).isNotNull(), struct("day", col(value).alias("value")))
    return last(observation, ignorenulls=True).over(running_window)


def _with_neighbours(
    daily: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    sort_orders = {"before": asc("day"), "after": desc("day")}
    return daily.withColumns(
        {
            f"{v}_{side}": _nearest_non_null(v, keys, order)
            for side, order in sort_orders.items()
            for v in values
        }
    )


def _linear_interpolation(
    before: Column, after: Column, days_elapsed: Column
) -> Column:
    return (
        try_divide(after.value - before.value, datediff(after.day, before.day))
        * days_elapsed
        + before.value
    )


def interpolate_time(
    daily: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    values: Sequence[str] = METRICS,
    limit: int | None = None,
) -> DataFrame:
    """Interpolate nulls linearly in time, at most ``limit`` days into each gap. Trailing nulls are forward-filled."""

    def interpolate_column(value: str) -> Column:
        before = col(f"{value}_before")
        after = col(f"{value}_after")
        days_elapsed = datediff("day", before.day)
        estimate = coalesce(
            _linear_interpolation(before, after, days_elapsed), before.value
        )
        return estimate if limit is None else when(days_elapsed <= limit, estimate)

    return (
        _with_neighbours(daily, keys, values)
        .withColumns({v: interpolate_column(v) for v in values})
        .select(daily.columns)
    )


def forward_fill(
    daily: DataFrame, keys: Sequence[str] = CITY_KEY, values: Sequence[str] = METRICS
) -> DataFrame:
    return daily.withColumns(
        {value: _nearest_non_null(value, keys, asc("day")).value for value in values}
    )


def backward_fill(
    daily: DataFrame, keys: Sequence[str] = CITY_KEY, values: Sequence[str] = METRICS
) -> DataFrame:
    return daily.withColumns(
        {value: _nearest_non_null(value, keys, desc("day")).value for value in values}
    )


def impute(
    daily: DataFrame,
    keys: Sequence[str] = CITY_KEY,
    values: Sequence[str] = METRICS,
    limit: int = INTERPOLATION_LIMIT,
) -> DataFrame:
    """Combine ``interpolate_time`` with a limit, ``forward_fill`` and ``backward_fill`` in two sorts instead of four.

    ``<value>_method`` records the imputation method: observed, interpolated, carried_forward, carried_back,
    or missing if the series is entirely null.
    """
    imputed_cols = {}
    for value in values:
        before = col(f"{value}_before")
        after = col(f"{value}_after")
        days_elapsed = datediff("day", before.day)
        imputed_cols[value] = coalesce(
            _linear_interpolation(before, after, least(days_elapsed, lit(limit))),
            before.value,
            after.value,
        )
        imputed_cols[f"{value}_method"] = (
            when(days_elapsed == 0, "observed")
            .when(after.isNotNull() & (days_elapsed <= limit), "interpolated")
            .when(before.isNotNull(), "carried_forward")
            .when(after.isNotNull(), "carried_back")
            .otherwise("missing")
        )
    output_cols = dict.fromkeys([*daily.columns, *imputed_cols])
    return (
        _with_neighbours(daily, keys, values)
        .withColumns(imputed_cols)
        .select(*output_cols)
    )


def clean_days(
    daily: DataFrame, keys: Sequence[str] = CITY_KEY, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Mask out-of-range daily means, add missing calendar days and impute the gaps.

    The range check runs after averaging, so a raw outlier biases its daily mean unless it pushes it out of range.
    """
    return impute(
        densify_days(mask_out_of_range(daily, metrics), keys, metrics), keys, metrics
    )


def unpivot_imputed_metrics(
    cleaned: DataFrame, keys: Sequence[str] = CITY_KEY, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot the result of ``clean_days`` to long format: ``keys, metric, day, value, method``."""
    metric_structs = [
        struct(col(m).alias("value"), col(f"{m}_method").alias("method")).alias(m)
        for m in metrics
    ]
    long_df = cleaned.select(*keys, "day", *metric_structs).unpivot(
        [*keys, "day"], list(metrics), "metric", "filled"
    )
    return long_df.select(*keys, "metric", "day", "filled.value", "filled.method")
