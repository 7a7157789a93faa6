"""Validation and formatting helpers for measured values."""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from sensorcast.settings import NOISE_TOLERANCE, VALID_RANGES


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check finiteness with two comparisons that push down to Parquet. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(is_finite(value), value)


def in_range(value: Column | str, metric: Column | str) -> Column:
    """Check whether a value is physically plausible for ``metric``, a metric name or a column of metric names."""
    value = as_column(value)
    if isinstance(metric, str):
        return value.between(*VALID_RANGES[metric])
    return coalesce(
        *(when(metric == name, in_range(value, name)) for name in VALID_RANGES)
    )


def denoise(value: Column | str) -> Column:
    """Replace values within floating-point tolerance of zero with exactly zero."""
    value = as_column(value)
    return when(F.abs(value) <= NOISE_TOLERANCE, 0.0).otherwise(value)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_day(timestamp: Column | str) -> Column:
    """Format the date part of a timestamp as ``YYYY-MM-DD``."""
    return to_date(timestamp).cast("string")


def format_measurement(
    value: Column | str, digits: int = 1, unit: str = "°C"
) -> Column:
    """Format a value for display, such as ``27.0°C``; non-finite values become null."""
    return when(
        is_finite(value), concat(format_string(f"%.{digits}f", value), lit(unit))
    )


def stack_metrics(values: Mapping[str, Column]) -> Column:
    """Build a generator of one ``metric, value`` row per entry. Unlike ``unpivot``, it preserves partitioning."""
    structs = (
        struct(lit(name).alias("metric"), value.alias("value"))
        for name, value in values.items()
    )
    return inline(array(*structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Select expensive named columns through a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that it pushes below the projection. Filters on
    a generator's output are not pushed down, so parsers and solvers selected this way run once per row.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
