"""The seasonal ARIMA equation as column expressions, so stored models can be evaluated without Python UDFs.

With B the one-day backshift operator, s the seasonal period and no constant term, a model is::

    (1 - Σ aᵢBⁱ)(1 - Σ AᵢBˢⁱ)(1 - B)ᵈ(1 - Bˢ)ᴰ y(t) = (1 + Σ mᵢBⁱ)(1 + Σ MᵢBˢⁱ) e(t)

A model row holds ``arima_order`` (p, d, q), ``seasonal_order`` (P, D, Q, s) and ``coef`` (a, m, A, M).
With the polynomials expanded, each prediction is a weighted sum of lagged values and lagged errors. Value
and error histories are arrays ordered newest first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    col,
    concat,
    flatten,
    greatest,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
)

from sensorcast.functions.arrays import convolve, dot, drop, let


def _lag_polynomial(coefficients: Column, sign: float, step: Column) -> Column:
    """Build the lag polynomial 1 + sign · Σ cᵢ B^(i · step)."""
    terms = transform(
        coefficients, lambda c: array_append(array_repeat(lit(0.0), step - 1), sign * c)
    )
    return array_prepend(flatten(terms), 1.0)


def _multiply_polynomials(factors: Column) -> Column:
    return aggregate(factors, lit([1.0]).cast("array<double>"), convolve)


def lag_weights() -> Column:
    """Return a model row's weights as a struct of ``on_values`` (AR) and ``on_errors`` (MA), starting at lag 1."""
    order = col("arima_order")
    seasonal_order = col("seasonal_order")
    coef = col("coef")
    p, d, q = (order[i] for i in range(3))
    seasonal_p, seasonal_d, seasonal_q, period = (seasonal_order[i] for i in range(4))
    unit_lag, unit_coef = lit(1), lit([1.0])
    ar_factors = concat(
        array(
            _lag_polynomial(F.slice(coef, 1, p), -1, unit_lag),
            _lag_polynomial(F.slice(coef, p + q + 1, seasonal_p), -1, period),
        ),
        array_repeat(_lag_polynomial(unit_coef, -1, unit_lag), d),
        array_repeat(_lag_polynomial(unit_coef, -1, period), seasonal_d),
    )
    ma_factors = array(
        _lag_polynomial(F.slice(coef, p + 1, q), 1, unit_lag),
        _lag_polynomial(F.slice(coef, p + q + seasonal_p + 1, seasonal_q), 1, period),
    )
    return struct(
        transform(drop(_multiply_polynomials(ar_factors), 1), lambda c: -c).alias(
            "on_values"
        ),
        drop(_multiply_polynomials(ma_factors), 1).alias("on_errors"),
    )


def state_length() -> Column:
    """Return the number of past values a model row must keep as state."""
    order = col("arima_order")
    seasonal_order = col("seasonal_order")
    return greatest(
        lit(1),
        order[0]
        + order[1]
        + seasonal_order[3] * (seasonal_order[0] + seasonal_order[1]),
    )


def _nonzero_terms(weights: Column) -> Column:
    terms = transform(
        weights, lambda weight, i: struct(i.alias("place"), weight.alias("weight"))
    )
    return F.filter(terms, lambda term: term.weight != 0)


def _sparse_dot(terms: Column, history: Column, offset: Column | int) -> Column:
    """Compute ``dot`` over ``_nonzero_terms`` only, since most of a seasonal model's weights are zero."""
    return aggregate(
        terms,
        lit(0.0),
        lambda acc, term: acc + term.weight * history[offset + term.place],
    )


def update_errors(
    weights: Column,
    values: Column,
    errors: Column,
    n_new: Column,
    keep_all: bool = True,
) -> Column:
    """Prepend the one-step-ahead errors for the latest ``n_new`` of ``values`` to ``errors``.

    If ``keep_all`` is false, the oldest errors are evicted so that the cost per day stays constant.
    """

    def run_recursion(model):
        def prepend_error(history, offset):
            prediction = _sparse_dot(model.ar, model.y, offset + 1) + _sparse_dot(
                model.ma, history, 0
            )
            extended = concat(array(model.y[offset] - prediction), history)
            return extended if keep_all else F.slice(extended, 1, size(history))

        offsets_oldest_first = drop(sequence(n_new, lit(0)), 1)
        return aggregate(
            offsets_oldest_first, errors.cast("array<double>"), prepend_error
        )

    ar = _nonzero_terms(weights.on_values)
    ma = _nonzero_terms(weights.on_errors)
    return let(struct(ar.alias("ar"), ma.alias("ma"), values.alias("y")), run_recursion)


def rolling_origin_forecasts(
    weights: Column, values: Column, errors: Column, n_new: Column, steps: int
) -> Column:
    """Return the ``forecast_path`` from the origin just before each of the latest ``n_new`` days, oldest first.

    Each path reads only values and errors known at its origin, so future values cannot leak in through rounding.
    """

    def forecast_all_origins(model):
        def forecast_from_origin(offset):
            def prepend_forecast(forecasts, step):
                def add_ar_term(acc, term):
                    observed = model.y[offset + 1 + term.place - step]
                    return acc + term.weight * when(
                        term.place < step, forecasts[term.place]
                    ).otherwise(observed)

                known_ma_terms = F.filter(model.ma, lambda term: term.place >= step)
                ma_sum = _sparse_dot(known_ma_terms, model.e, offset + 1 - step)
                return concat(
                    array(aggregate(model.ar, lit(0.0), add_ar_term) + ma_sum),
                    forecasts,
                )

            empty = array().cast("array<double>")
            return reverse(
                aggregate(sequence(lit(0), lit(steps - 1)), empty, prepend_forecast)
            )

        return transform(drop(sequence(n_new, lit(0)), 1), forecast_from_origin)

    ar = _nonzero_terms(weights.on_values)
    ma = _nonzero_terms(weights.on_errors)
    return let(
        struct(ar.alias("ar"), ma.alias("ma"), values.alias("y"), errors.alias("e")),
        forecast_all_origins,
    )


def forecast_path(
    weights: Column, values: Column, errors: Column, steps: int
) -> Column:
    """Forecast the next ``steps`` days in date order, feeding each forecast back as a value with an error of 0."""

    def run_recursion(model):
        def prepend_forecast(history, step):
            prediction = dot(model.w.on_values, history) + dot(
                drop(model.w.on_errors, step), model.e
            )
            return concat(array(prediction), history)

        return aggregate(
            sequence(lit(0), lit(steps - 1)),
            values.cast("array<double>"),
            prepend_forecast,
        )

    if steps < 1:
        raise ValueError("A forecast needs at least one step.")
    return reverse(
        F.slice(
            let(struct(weights.alias("w"), errors.alias("e")), run_recursion), 1, steps
        )
    )


def impulse_response(weights: Column, steps: int) -> Column:
    """Return the effect of a unit shock on the series 0 to ``steps - 1`` days later."""

    def propagate_impulse(w):
        impulse = array_prepend(
            array_repeat(lit(0.0), size(w.on_values) + size(w.on_errors)), 1.0
        )
        return forecast_path(w, impulse, impulse, steps - 1)

    return (
        lit([1.0])
        if steps == 1
        else concat(lit([1.0]), let(weights, propagate_impulse))
    )
