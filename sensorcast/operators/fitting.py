"""Fit seasonal ARIMA models and search their orders for a table of packed series.

Spark selects the differencing, distributes the series across the cluster, and scores and ranks the results.
The pandas UDFs process one Arrow batch of series at a time and only maximise the likelihoods.
"""

from collections.abc import Sequence
from itertools import product
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    concat,
    inline,
    lit,
    log,
    pandas_udf,
    reverse,
    row_number,
    size,
    struct,
    transform,
    when,
)

from sensorcast.functions.arrays import changes
from sensorcast.functions.sarima import state_length
from sensorcast.functions.statistics import kpss_differences, ocsb_differences
from sensorcast.functions.values import with_pushdown_barrier, is_finite
from sensorcast.operators import rolling
from sensorcast.operators.likelihood import (
    Candidates,
    Fit,
    Orders,
    Study,
    estimate_all,
    only,
)
from sensorcast.operators.series import hold_out_test_days
from sensorcast.runtime import register_pickle_by_value, repartition_for_large_batches
from sensorcast.settings import CITY_KEY, SEASONAL_PERIOD

# Stepwise search space: upper bounds on p, q, P, Q; initial candidates; and offsets to the current best's neighbours.
MAX_TERMS = (3, 3, 2, 2)
INITIAL_TERMS = ((0, 0, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1))
_STEPS = [step for step in product((0, -1, 1), repeat=2) if any(step)]
NEIGHBOUR_MOVES = tuple(
    [(0, 0, *step) for step in _STEPS] + [(*step, 0, 0) for step in _STEPS]
)

# Convergence tolerance for the search: candidates only need enough precision to be compared.
AIC_PRECISION = 0.01

_FIT_SCHEMA = "struct<coef: array<double>, sigma2: double, loglik: double, last_errors: array<double>>"
_TRACE_SCHEMA = "array<struct<step: int, arima_order: array<int>, seasonal_order: array<int>, aic: double>>"


def with_orders(
    packed: DataFrame, order: Sequence[int], seasonal_order: Sequence[int]
) -> DataFrame:
    """Add the same ``arima_order`` and ``seasonal_order`` to every series."""
    return packed.withColumns(
        {"arima_order": lit(list(order)), "seasonal_order": lit(list(seasonal_order))}
    )


def _information_criterion(n_coef: Column, penalty: Column | float) -> Column:
    """Return minus twice the log-likelihood, plus ``penalty`` for each coefficient and for the variance."""
    return (n_coef + 1) * penalty - 2 * col("loglik")


def _is_within_max_terms(terms: tuple) -> bool:
    return all(0 <= n <= limit for n, limit in zip(terms, MAX_TERMS))


def _single_fit_study(
    values: np.ndarray, order: np.ndarray, seasonal: np.ndarray
) -> Study:
    """Build a single-fit study. Orders in the search space share its bounds so they can be optimised as one batch."""
    orders = Orders(*order.tolist(), *seasonal.tolist())
    in_search_space = orders.period == SEASONAL_PERIOD and _is_within_max_terms(
        orders.factor_sizes
    )
    return Study(
        values,
        orders.with_terms(*MAX_TERMS) if in_search_space else orders,
        orders.value_lags,
        only(orders),
    )


def fit_without_repartition(series: DataFrame) -> DataFrame:
    """Fit models as ``fit_models`` does, for series that are already partitioned across the cluster."""

    @pandas_udf(_FIT_SCHEMA)
    def fit_batch(
        values: pd.Series, orders: pd.Series, seasonal_orders: pd.Series
    ) -> pd.DataFrame:
        has_order = orders.notna()
        studies = map(
            _single_fit_study,
            values[has_order],
            orders[has_order],
            seasonal_orders[has_order],
        )
        fits_by_index = dict(zip(orders.index[has_order], estimate_all(studies)))
        return pd.DataFrame(
            [
                fits_by_index.get(idx) or (None, None, None, None)
                for idx in orders.index
            ],
            columns=Fit._fields,
        )

    register_pickle_by_value()
    fitted = series.select(
        "*",
        with_pushdown_barrier(fit=fit_batch("values", "arima_order", "seasonal_order")),
    )
    last_values = when(
        col("coef").isNotNull(), F.slice(reverse("values"), 1, state_length())
    )
    models = fitted.select("*", "fit.*").withColumns(
        {"last_values": last_values, "aic": _information_criterion(size("coef"), 2)}
    )
    return models.drop("fit", "values")


def fit_models(series: DataFrame, keys: Sequence[str] = CITY_KEY) -> DataFrame:
    """Fit each row's ``arima_order`` and ``seasonal_order`` to its ``values`` by maximum likelihood.

    Replaces ``values`` with ``coef, sigma2, loglik, aic`` and the state ``last_values, last_errors``. A failed fit
    yields nulls without affecting other rows. A fit with zero error variance has null ``loglik`` and ``aic``.
    """
    return fit_without_repartition(repartition_for_large_batches(series, keys))


def with_differencing(packed: DataFrame, period: int = SEASONAL_PERIOD) -> DataFrame:
    """Add ``seasonal_d`` from the OCSB test, then ``d`` from KPSS tests run after any seasonal differencing."""
    values = col("values")
    with_seasonal_d = packed.select(
        "*",
        with_pushdown_barrier(seasonal_d=ocsb_differences(values, period).seasonal_d),
    )
    deseasonalised = when(col("seasonal_d") == 1, changes(values, period)).otherwise(
        values
    )
    return with_seasonal_d.select(
        "*", with_pushdown_barrier(d=kpss_differences(deseasonalised).d)
    )


def _has_loglik(fit: Fit | None) -> bool:
    return fit is not None and fit.loglik is not None


def _warm_start_coefficients(
    coef: np.ndarray, old_terms: tuple, new_terms: tuple
) -> list[float]:
    """Return initial coefficients for a neighbouring model by truncating or zero-padding ``coef`` to its orders."""
    initial_coef, remaining = [], coef.tolist()
    for n_old, n_new in zip(old_terms, new_terms):
        initial_coef += (remaining[:n_old] + [0.0] * n_new)[:n_new]
        remaining = remaining[n_old:]
    return initial_coef + remaining


def _stepwise_candidates(bounds: Orders) -> Candidates:
    """Yield candidates by the stepwise search of Hyndman and Khandakar (2008) until no neighbour improves the AIC."""
    trace = {}
    pending = iter(INITIAL_TERMS)
    best_terms = None
    best_coef = None
    best_aic = np.inf
    while terms := next(pending, None):
        if terms in trace or not _is_within_max_terms(terms):
            continue
        orders = bounds.with_terms(*terms)
        fit = yield orders, (
            None
            if terms in INITIAL_TERMS
            else _warm_start_coefficients(best_coef, best_terms, terms)
        )
        aic = 2 * (len(fit.coef) + 1) - 2 * fit.loglik if _has_loglik(fit) else None
        order = list(orders[:3])
        seasonal = list(orders[3:])
        trace[terms] = {
            "step": len(trace) + 1,
            "arima_order": order,
            "seasonal_order": seasonal,
            "aic": aic,
        }
        if aic is not None and aic < best_aic:
            best_terms = terms
            best_coef = fit.coef
            best_aic = aic
            pending = iter(
                [
                    *INITIAL_TERMS,
                    *(tuple(map(add, terms, move)) for move in NEIGHBOUR_MOVES),
                ]
            )
    return list(trace.values())


def _stepwise_study(values: np.ndarray, d: int, seasonal_d: int, period: int) -> Study:
    bounds = Orders(0, d, 0, 0, seasonal_d, 0, period).with_terms(*MAX_TERMS)
    return Study(
        values,
        bounds,
        bounds.value_lags,
        _stepwise_candidates(bounds),
        constant=d + seasonal_d < 2,
    )


def search_orders(
    packed: DataFrame, keys: Sequence[str] = CITY_KEY, period: int = SEASONAL_PERIOD
) -> DataFrame:
    """Add the ``trace`` of a stepwise AIC search, plus the ``chosen_step`` and its orders (null if all fits fail).

    All candidates for a series use the same differencing and are scored on the same days. They include a constant
    term unless the series is differenced twice. Their coefficients are not returned.
    """

    @pandas_udf(_TRACE_SCHEMA)
    def search_batch(
        values: pd.Series, d: pd.Series, seasonal_d: pd.Series
    ) -> pd.Series:
        study_args = zip(values, d.tolist(), seasonal_d.tolist())
        return pd.Series(
            estimate_all(
                (_stepwise_study(*args, period) for args in study_args), AIC_PRECISION
            ),
            dtype=object,
        )

    register_pickle_by_value()
    with_diff_orders = with_differencing(
        repartition_for_large_batches(packed, keys), period
    )
    with_trace = with_diff_orders.select(
        *packed.columns,
        with_pushdown_barrier(trace=search_batch("values", "d", "seasonal_d")),
    )
    scored = F.filter("trace", lambda candidate: candidate.aic.isNotNull())
    best = array_min(
        transform(
            scored, lambda candidate: struct(candidate.aic, candidate.alias("tried"))
        )
    ).tried
    return with_trace.select("*", best.alias("best")).select(
        *with_trace.columns,
        col("best.step").alias("chosen_step"),
        "best.arima_order",
        "best.seasonal_order",
    )


def search_trace(
    search_results: DataFrame, keys: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Explode the ``search_orders`` trace into one row per candidate, flagging the selected one as ``chosen``."""
    candidates = search_results.select(*keys, "chosen_step", inline("trace"))
    return candidates.withColumn(
        "chosen", col("step").eqNullSafe(col("chosen_step"))
    ).drop("chosen_step")


def search_and_forecast(packed: DataFrame, keys: Sequence[str] = CITY_KEY) -> DataFrame:
    """Select orders on each series' training days, refit on the full series and forecast. Failures yield nulls."""
    search_results = search_orders(
        hold_out_test_days(packed.withColumn("series_end", col("last_day"))), keys
    )
    full_series = search_results.withColumns(
        {"values": concat("values", "new_values"), "last_day": col("series_end")}
    )
    is_valid = col("loglik").isNotNull() & is_finite("predicted")
    result_cols = (
        when(is_valid, col(name)).alias(name)
        for name in ("arima_order", "seasonal_order", "predicted")
    )
    return rolling.forecast(fit_without_repartition(full_series)).select(
        *keys, "horizon", "n_days", "forecast_date", *result_cols
    )


def _grid_candidates(bounds: Orders) -> Candidates:
    """Yield grid candidates in ascending order of (p, q).

    A fit with a lower log-likelihood than a nested model missed its optimum, so it is retried with a warm start
    from that model.
    """
    results, valid_fits = [], {}
    for p, q in product(range(bounds.p + 1), range(bounds.q + 1)):
        orders = bounds.with_terms(p, q, 0, 0)
        fit = yield orders, None
        for nested_terms in ((p - 1, q), (p, q - 1)):
            if (
                _has_loglik(fit)
                and nested_terms in valid_fits
                and fit.loglik < valid_fits[nested_terms].loglik
            ):
                fit = yield orders, _warm_start_coefficients(
                    valid_fits[nested_terms].coef, nested_terms, (p, q)
                )
        if _has_loglik(fit):
            valid_fits[p, q] = fit
        results.append({"p": p, "q": q, "loglik": fit.loglik if fit else None})
    return results


def rank_grid(
    packed: DataFrame, keys: Sequence[str] = CITY_KEY, d: int = 1, warmup: int = 5
) -> DataFrame:
    """Fit every non-seasonal (p, d, q) within the search bounds using the same ``warmup``, and rank by AIC and BIC."""
    if warmup < MAX_TERMS[0] + d:
        raise ValueError(
            "The warm-up must cover the longest autoregression, or the fits cannot be compared."
        )

    @pandas_udf("array<struct<p: int, q: int, loglik: double>>")
    def grid_batch(values: pd.Series) -> pd.Series:
        bounds = Orders(MAX_TERMS[0], d, MAX_TERMS[1], 0, 0, 0, SEASONAL_PERIOD)
        return pd.Series(
            estimate_all(
                Study(series, bounds, warmup, _grid_candidates(bounds))
                for series in values
            ),
            dtype=object,
        )

    def rank_by(score_col: str) -> Column:
        score_window = Window.partitionBy(*keys).orderBy(
            asc_nulls_last(score_col), "p", "q"
        )
        return when(col(score_col).isNotNull(), row_number().over(score_window))

    register_pickle_by_value()
    n_coef = col("p") + col("q")
    return (
        repartition_for_large_batches(packed, keys)
        .select(
            *keys,
            (size("values") - warmup).alias("n_scored"),
            inline(grid_batch("values")),
        )
        .select(*keys, "p", "q", "n_scored", "loglik")
        .withColumns(
            {
                "aic": _information_criterion(n_coef, 2),
                "bic": _information_criterion(n_coef, log("n_scored")),
            }
        )
        .withColumns({"aic_rank": rank_by("aic"), "bic_rank": rank_by("bic")})
    )
