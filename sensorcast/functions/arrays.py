"""Vector and matrix arithmetic on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from sensorcast.settings import MIN_VARIANCE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; an expression captured by a lambda would run per element."""
    return transform(array(value), body)[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    return try_divide(total(values), size(values))


def drop(values: Column, n: Column | int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(values, n + 1, size(values))


def dot(weights: Column, values: Column, offset: Column | int = 0) -> Column:
    """Return the dot product of ``weights`` and the equally long slice of ``values`` starting at ``offset``."""
    return total(
        zip_with(
            weights, F.slice(values, offset + 1, size(weights)), lambda w, x: w * x
        )
    )


def changes(values: Column, lag: int = 1) -> Column:
    """Return the lagged differences ``values[i] - values[i - lag]``."""
    lagged = F.slice(values, 1, greatest(size(values) - lag, lit(0)))
    return zip_with(
        drop(values, lag), lagged, lambda current, previous: current - previous
    )


def subtract_mean(values: Column) -> Column:
    return let(mean(values), lambda avg: transform(values, lambda value: value - avg))


def convolve(left: Column, right: Column) -> Column:
    """Multiply two polynomials, each given as coefficients in ascending order of power."""

    def compute_coefficient(power):
        return total(
            transform(
                right,
                lambda weight, i: weight * coalesce(get(left, power - i), lit(0.0)),
            )
        )

    return transform(
        sequence(lit(0), size(left) + size(right) - 2), compute_coefficient
    )


def regress_out(moments: Column, n: int) -> Column:
    """Apply Gauss-Jordan elimination to the first ``n`` variables of a cross-product matrix.

    In the result, ``[i][j]`` for ``i < n <= j`` is the least-squares coefficient of variable ``i`` in the
    regression of variable ``j``, and the block of the remaining variables holds the cross-products of their
    residuals. A variable that is collinear with the earlier ones gets a coefficient of 0.
    """

    def eliminate(matrix, k):
        pivot = matrix[k][k]

        def update_entry(row, i, j):
            ratio = when(pivot > MIN_VARIANCE, matrix[k][j] / pivot).otherwise(0.0)
            return when(i == k, ratio).otherwise(row[j] - row[k] * ratio)

        return transform(
            matrix, lambda row, i: transform(row, lambda _, j: update_entry(row, i, j))
        )

    return aggregate(
        sequence(lit(0), lit(n - 1)), moments.cast("array<array<double>>"), eliminate
    )
