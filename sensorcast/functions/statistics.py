"""Time-series statistics of an array column that holds one value per day, oldest first."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    floor,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from sensorcast.functions.arrays import (
    subtract_mean,
    changes,
    dot,
    drop,
    let,
    regress_out,
    total,
)
from sensorcast.settings import MIN_VARIANCE

# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL = 0.463


def _sum_lagged_products(deviations: Column, lag: Column | int) -> Column:
    return dot(drop(deviations, lag), deviations)


def _indices(values: Column) -> Column:
    return transform(values, lambda _, i: i)


def _dot_by_index(indices: Column, left: Column, right: Column) -> Column:
    """Compute ``dot`` of two already evaluated arrays in one pass over their ``_indices``, without copying them."""
    return aggregate(indices, lit(0.0), lambda acc, i: acc + left[i] * right[i])


def autocorrelations(values: Column, max_lag: int) -> Column:
    """Return the sample autocorrelations at lags 1 to ``max_lag``; all null for a constant series."""
    lags = sequence(lit(0), lit(max_lag))
    products = let(
        subtract_mean(values),
        lambda e: transform(lags, lambda lag: _sum_lagged_products(e, lag)),
    )
    return let(
        products,
        lambda p: transform(drop(p, 1), lambda x: when(p[0] >= MIN_VARIANCE, x / p[0])),
    )


def partial_autocorrelations(correlations: Column) -> Column:
    """Compute partial autocorrelations from ``correlations`` using the Durbin-Levinson recursion."""
    empty = array().cast("array<double>")

    def run_recursion(acf):
        def add_lag(state, correlation):
            reversed_weights = reverse(state.weights)

            def update_state(partial):
                weights = zip_with(
                    state.weights,
                    reversed_weights,
                    lambda w, w_rev: w - partial * w_rev,
                )
                return struct(
                    array_append(weights, partial).alias("weights"),
                    array_append(state.partials, partial).alias("partials"),
                )

            return let(
                try_divide(
                    correlation - dot(reversed_weights, acf),
                    1 - dot(state.weights, acf),
                ),
                update_state,
            )

        return aggregate(
            acf, struct(empty.alias("weights"), empty.alias("partials")), add_lag
        ).partials

    return let(correlations, run_recursion)


def ljung_box(errors: Column, max_lag: int) -> Column:
    """Compute the Ljung-Box (1978) portmanteau statistic; large values mean the errors are not white noise."""
    n = size(errors).cast("double")
    pair_counts = sequence(size(errors) - 1, size(errors) - max_lag)
    terms = zip_with(
        autocorrelations(errors, max_lag),
        pair_counts,
        lambda r, count: try_divide(r * r, count),
    )
    return n * (n + 2) * total(terms)


def kpss_statistic(values: Column) -> Column:
    """Compute the KPSS level-stationarity statistic (Kwiatkowski et al., 1992) with the short Bartlett window."""

    def accumulate(state, deviation):
        partial_sum = state[0] + deviation
        return array(partial_sum, state[1] + partial_sum * partial_sum)

    def compute_statistic(e, indices):
        def sum_products_at_lag(lag):
            return aggregate(
                drop(indices, lag), lit(0.0), lambda acc, i: acc + e[i] * e[i - lag]
            )

        def compute_ratio(sum_squares):
            long_run_sum = sum_squares + 2 * total(weighted_products)
            return when(sum_squares < MIN_VARIANCE * n, 0.0).otherwise(
                try_divide(squared_partial_sums, n * long_run_sum)
            )

        n = size(e).cast("double")
        bandwidth = floor(4 * F.pow(n / 100, 0.25)).cast("int")
        weighted_products = transform(
            sequence(lit(1), bandwidth),
            lambda j: (1 - j / (bandwidth + 1)) * sum_products_at_lag(j),
        )
        squared_partial_sums = aggregate(e, lit([0.0, 0.0]), accumulate)[1]
        return let(_dot_by_index(indices, e, e), compute_ratio)

    return let(
        subtract_mean(values),
        lambda e: let(_indices(e), lambda indices: compute_statistic(e, indices)),
    )


def kpss_differences(values: Column, max_d: int = 2) -> Column:
    """Return the lowest differencing order ``d`` that passes the KPSS test (at most ``max_d``) and its ``statistic``."""

    def build_state(d, statistic, series):
        schema = "struct<d: int, statistic: double, level: array<double>>"
        return struct(
            d.alias("d"), statistic.alias("statistic"), series.alias("level")
        ).cast(schema)

    def update_unless_stationary(state, d):
        differenced = when(d == 0, state.level).otherwise(changes(state.level))
        next_state = let(
            differenced, lambda series: build_state(d, kpss_statistic(series), series)
        )
        return when(state.statistic <= KPSS_CRITICAL, state).otherwise(next_state)

    return aggregate(
        sequence(lit(0), lit(max_d)),
        build_state(lit(0), lit(None), values),
        update_unless_stationary,
        lambda state: struct(state.d.alias("d"), state.statistic.alias("statistic")),
    )


def ocsb_critical(period: int) -> float:
    """Return the 5% critical value of the OCSB test, using Hyndman's curve fitted to simulated values."""
    x = math.log(period) - 0.7656451
    return -0.2937411 * math.exp(-0.2850853 * x - 0.05983644 * x * x) - 1.652202


def ocsb_statistic(values: Column, period: int, lags: int = 3) -> Column:
    """Compute the OCSB seasonal unit-root statistic (Osborn et al., 1988); null if the regression is degenerate.

    The first- and seasonally differenced series is regressed on its own ``lags``, the seasonal difference at
    lag 1 and the first difference at lag ``period``. The statistic is the t-ratio of the last regressor.
    """
    tested_idx, target_idx = lags + 1, lags + 2

    def build_variables(y):
        n = greatest(size(y) - period - 1 - lags, lit(0))

        def build_columns(first_diff, double_diff):
            lag_columns = transform(
                sequence(lit(1), lit(lags)), lambda i: F.slice(double_diff, i, n)
            )
            diff_series = [changes(y, period), first_diff, double_diff]
            return concat(
                lag_columns,
                array(*(F.slice(variable, lags + 1, n) for variable in diff_series)),
            )

        return let(
            changes(y),
            lambda diff: let(
                changes(diff, period),
                lambda double_diff: build_columns(diff, double_diff),
            ),
        )

    def compute_t_ratio(columns):
        dof = size(columns[0]) - target_idx

        def t_ratio_from_residuals(m):
            xx = m[tested_idx][tested_idx]
            xy = m[tested_idx][target_idx]
            yy = m[target_idx][target_idx]
            determinant = xx * yy - xy * xy
            return when(
                (determinant > MIN_VARIANCE) & (dof > 0), xy * sqrt(dof / determinant)
            )

        def build_lower_triangle(indices):
            def build_row(left, i):
                return transform(
                    F.slice(columns, 1, i + 1),
                    lambda right: _dot_by_index(indices, left, right),
                )

            return transform(columns, build_row)

        def symmetrize(m):
            return transform(
                m,
                lambda _, i: transform(m, lambda _, j: m[greatest(i, j)][least(i, j)]),
            )

        moments = let(let(_indices(columns[0]), build_lower_triangle), symmetrize)
        return let(regress_out(moments, tested_idx), t_ratio_from_residuals)

    return let(let(values, build_variables), compute_t_ratio)


def ocsb_differences(values: Column, period: int) -> Column:
    """Return the OCSB ``statistic`` and ``seasonal_d``: 1 if the test fails to reject a seasonal unit root, else 0."""

    def build_result(statistic):
        seasonal_d = when(statistic > ocsb_critical(period), 1).otherwise(0)
        return struct(seasonal_d.alias("seasonal_d"), statistic.alias("statistic"))

    return let(ocsb_statistic(values, period), build_result)
