"""Model governance queries over trials, the run log and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import registry, runs, series, serving, trials
from sensorcast.plans import training, validation
from sensorcast.runtime import materialize
from sensorcast.sources.schemas import (
    BACKTEST_POINTS,
    DAILY_FORECASTS,
    MODEL_PROMOTIONS,
    MODEL_VERSIONS,
    SENSOR_DATA,
    TRACKING_RUNS,
)
from sensorcast.sources.snapshot import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
)


def backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial candidate's mean absolute error over the full test period and its last three days."""
    scores = trials.score_candidates(read_table(spark, data_dir, BACKTEST_POINTS))
    score_cols = "n_days", "first_day", "last_day", "n_broken", "mae", "recent_mae"
    return scores.select("trial_id", "candidate", "city", *score_cols)


def select_and_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trial's winner between incumbent and challenger, and apply the quality gate."""
    decisions = trials.select_winners(
        trials.score_candidates(read_table(spark, data_dir, BACKTEST_POINTS))
    )
    return decisions.drop("current", "new", "candidate", "val_mae")


def log_validation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each evaluated trial as a validation run and return the new runs' stored params and metrics."""
    warehouse = create_sandbox_warehouse(spark, data_dir, copy=[TRACKING_RUNS])
    result = validation.log_trials(
        read_table(spark, data_dir, BACKTEST_POINTS), warehouse
    )
    return runs.explode_run_entries(result.rows).select(
        "trial_id", "entry", "city", "run_id", "param_value", "metric_value"
    )


def winner_backtest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the actual and predicted test series of each passing winner so its run can be audited."""
    result = validation.save_winner_backtests(
        read_table(spark, data_dir, BACKTEST_POINTS),
        create_sandbox_warehouse(spark, data_dir),
    )
    return result.rows.select(
        "trial_id", "test_day", "city", "candidate", "actual", "predicted", "error"
    )


def latest_validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated model orders for training each known city, or the reason none are available."""
    run_log, readings = read_tables(spark, data_dir, TRACKING_RUNS, SENSOR_DATA)
    return runs.with_validated_orders(
        run_log.select("city").union(readings.select("city")).distinct(), run_log
    )


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validation runs per city: passes, failures, model order changes and runs since the last pass."""
    return runs.summarise_validations(read_table(spark, data_dir, TRACKING_RUNS))


def model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage of each registered model version: production, archived or never promoted."""
    return registry.get_version_stages(
        *read_tables(spark, data_dir, MODEL_VERSIONS, MODEL_PROMOTIONS)
    )


def resume_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote versions left unpromoted by an interrupted training job, without undoing deliberate rollbacks."""
    return training.resume_promotions(
        create_sandbox_warehouse(
            spark, data_dir, copy=[MODEL_PROMOTIONS], borrow=[MODEL_VERSIONS]
        )
    ).rows


def promotion_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each promoted version traces back to a passed validation run and uses its approved orders."""
    return registry.audit_promotions(
        *read_tables(spark, data_dir, MODEL_PROMOTIONS, MODEL_VERSIONS, TRACKING_RUNS)
    )


def model_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each city's data, model and served forecast, to guide reloads, retraining and reruns."""
    readings, forecasts = read_tables(spark, data_dir, SENSOR_DATA, DAILY_FORECASTS)
    models = registry.get_production_models(
        *read_tables(spark, data_dir, MODEL_VERSIONS, MODEL_PROMOTIONS)
    )
    date_ranges = materialize(series.spans(series.observed(readings)))
    return registry.compute_freshness(
        date_ranges, models, serving.get_latest_forecast_batch(forecasts)
    )
