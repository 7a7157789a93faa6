"""Validate each city's model orders and log the results for the training job."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from sensorcast.functions.text import parse_order
from sensorcast.functions.values import timestamp_ntz_literal
from sensorcast.operators import backtests, registry, runs, series, trials
from sensorcast.plans.results import JobResult, finish
from sensorcast.runtime import materialize
from sensorcast.settings import CITY_KEY, MIN_DAYS, MIN_GAIN
from sensorcast.sources.warehouse import Warehouse


class GateFailure(RuntimeError):
    """Raised after all runs are logged if any city failed validation. ``result`` identifies the failed cities."""

    def __init__(self, result: JobResult):
        super().__init__(
            f"{result.counts['failed_gates']} gates failed and {result.counts['errors']} trials broke."
        )
        self.result = result


def require_all_passed(result: JobResult) -> JobResult:
    """Raise ``GateFailure`` unless every trial in the validation result passed."""
    if result.counts["failed_gates"] or result.counts["errors"]:
        raise GateFailure(result)
    return result


def build_trial_result(
    job_name: str, output: DataFrame, decisions: DataFrame, **excluded: DataFrame
) -> JobResult:
    """Build a job result that groups trials by quality check status, using the keys ``require_all_passed`` expects."""
    passes, failures, errors = (
        decisions.filter(col("quality_check") == status)
        for status in (trials.PASSED, trials.FAILED, trials.ERROR)
    )
    return finish(
        job_name,
        output,
        {"failed_gates": failures, "errors": errors, **excluded},
        passes=passes,
    )


def split_series(readings: DataFrame, min_days: int = MIN_DAYS) -> JobResult:
    """Return the train/test split used by ``validate`` and report cities whose series are too short."""
    daily_means = materialize(series.daily_means(readings))
    split = series.split_chronologically(
        series.interpolate_missing_days(daily_means), min_days=min_days
    )
    output = split.select(
        *CITY_KEY, "day", "day_no", "temperature", "is_imputed", "split"
    )
    return finish(
        "split series",
        output,
        {"short_series": series.find_short_series(daily_means, min_days=min_days)},
    )


def load_packed_series(warehouse: Warehouse) -> DataFrame:
    """Each series of the warehouse's model as one row of daily values, computed once for all steps that need it."""
    readings = series.with_series_name(warehouse.readings.read(), warehouse.model.keys)
    value_col = warehouse.model.value
    return materialize(
        series.pack_series(
            series.daily_series(readings, value=value_col), value=value_col
        )
    )


def get_prior_promotions(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return promotions, excluding versions trained at run timestamp ``now`` so a rerun ignores its own output."""
    current_run_versions = runs.filter_by_run_timestamp(
        warehouse.versions.read(), runs.PRODUCTION, now, warehouse.model
    )
    return warehouse.promotions.read().join(
        current_run_versions, registry.VERSION_KEY, "left_anti"
    )


def validate(
    warehouse: Warehouse,
    now: datetime | None = None,
    min_days: int = MIN_DAYS,
    min_gain: float = MIN_GAIN,
    max_mae: float | None = None,
    packed: DataFrame | None = None,
) -> JobResult:
    """Backtest each city's production and newly searched orders, apply the quality gate to the winner and log the run.

    Cities with fewer than ``min_days`` days are skipped. Logging is idempotent for a given ``now``.
    Pass ``packed`` to reuse the output of ``load_packed_series``. The warehouse's ``model`` defines the series
    and the quality gate threshold, which ``max_mae`` overrides.
    """
    now = now or datetime.now()
    max_mae = warehouse.model.max_mae if max_mae is None else max_mae
    warehouse.claim_model_name()
    packed = load_packed_series(warehouse) if packed is None else packed
    held_out = series.hold_out_test_days(packed.filter(col("n_days") >= min_days))
    incumbents = registry.get_production_models(
        warehouse.versions.read(), get_prior_promotions(warehouse, now)
    )
    run_id = runs.run_id(runs.VALIDATION, timestamp_ntz_literal(now), warehouse.model)
    points = materialize(
        backtests.backtest_challenger_and_incumbent(held_out, incumbents).withColumn(
            "run_id", run_id
        )
    )

    trial_key = [*CITY_KEY, "run_id", "series_days"]
    decisions = materialize(
        trials.select_winners(
            trials.score_candidates(points, trial_key), trial_key, min_gain, max_mae
        )
    )
    winner_points = trials.get_winner_backtest_points(
        points, decisions, trial_key
    ).withColumn("trial_id", lit(None))
    warehouse.backtests.append_absent(winner_points, unit=["run_id"])
    warehouse.runs.append_absent(runs.build_validation_runs(decisions, now))

    def build_candidate_columns(name: str) -> list:
        order = parse_order(f"{name}.order_text", 3)
        seasonal = parse_order(f"{name}.seasonal_text", 4)
        return [
            order.alias(f"{name}_order"),
            seasonal.alias(f"{name}_seasonal"),
            f"{name}_mae",
        ]

    output = decisions.select(
        *CITY_KEY,
        col("series_days").alias("n_days"),
        col("new.n_days").alias("n_test"),
        *build_candidate_columns("current"),
        *build_candidate_columns("new"),
        "winner",
        "val_mae",
        "check_mae",
        "quality_check",
    )
    skipped = packed.filter(col("n_days") < min_days).select(*CITY_KEY, "n_days")
    return build_trial_result("validate", output, output, short_series=skipped)


def _with_trial_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run_id", runs.run_id(runs.VALIDATION, col("trial_id")))


def log_trials(
    points: DataFrame, warehouse: Warehouse, now: datetime | None = None
) -> JobResult:
    """Select winners for externally backtested trials, log each trial once and return the stored runs.

    Training reads each city's latest run, so start times are offset by one microsecond per trial, ordered by last
    test day and then trial ID. A city's trials are written together so an interruption cannot log them out of order.
    """
    scores = materialize(trials.score_candidates(points))
    city_window = Window.partitionBy(*CITY_KEY).orderBy("last_day", "trial_id")
    trial_end_dates = scores.groupBy(*trials.TRIAL_KEY).agg(
        F.max("last_day").alias("last_day")
    )
    start_offsets = _with_trial_run_id(trial_end_dates).select(
        "run_id", (row_number().over(city_window) - 1).alias("turn")
    )
    decisions = materialize(_with_trial_run_id(trials.select_winners(scores)))
    validation_runs = runs.build_validation_runs(decisions, now or datetime.now()).join(
        start_offsets, "run_id"
    )
    staggered_runs = validation_runs.withColumn(
        "start_time", expr("start_time + turn * INTERVAL 1 MICROSECOND")
    )
    warehouse.runs.append(
        staggered_runs.join(warehouse.runs.matching(decisions), "run_id", "left_anti"),
        unit=CITY_KEY,
    )
    logged_runs = warehouse.runs.read().join(
        decisions.select("run_id", "trial_id"), "run_id"
    )
    return build_trial_result(
        "log trials", logged_runs, decisions.drop("current", "new")
    )


def save_winner_backtests(points: DataFrame, warehouse: Warehouse) -> JobResult:
    """Idempotently store the winning backtest of each passed trial, using the same run ID as ``log_trials``."""
    decisions = trials.select_winners(trials.score_candidates(points))
    winner_points = materialize(
        _with_trial_run_id(trials.get_winner_backtest_points(points, decisions))
    )
    warehouse.backtests.append_absent(winner_points, unit=["run_id"])
    return finish("keep winning backtests", winner_points, days_kept=winner_points)
