"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sensorcast import settings
from sensorcast.operators import registry
from sensorcast.plans import (
    cycle,
    dashboard,
    forecasting,
    loading,
    setup,
    training,
    validation,
)
from sensorcast.plans.results import JobResult, log
from sensorcast.queries.catalog import QUERIES
from sensorcast.runtime import get_or_create_session
from sensorcast.sources import feeds, schemas
from sensorcast.sources.warehouse import StoredTable, Warehouse
from sensorcast.streaming import daily, forecasts, observations

EXIT_GATE_FAILED = 3
EXIT_KEY_CONFLICT = 4

# Argument definitions shared by all commands. Each command accepts those named in its function signature.
ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "table": {"help": "folder of the readings table, such as WAREHOUSE/sensor_data"},
    "folder": {"help": "folder to read from"},
    "paths": {"nargs": "+", "help": "CSV files, in the order in which they load"},
    "name": {"choices": schemas.LAYOUTS, "metavar": "name", "help": "name of a table"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "see list-queries"},
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "model_city": {"metavar": "city", "help": "the city whose model it is"},
    "version": {"type": int, "help": "number of a registered version"},
    "--city": {"help": "the city that all the input belongs to"},
    "--database": {"default": "weather", "help": "catalog database for SQL users"},
    "--quarantine": {"help": "folder of a table for invalid responses"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time stamp of the run; repeat it to complete a stopped run",
    },
    "--min-days": {
        "type": int,
        "default": settings.MIN_DAYS,
        "help": "shortest series that is validated",
    },
    "--min-gain": {
        "type": float,
        "default": settings.MIN_GAIN,
        "help": "gain in error that unseats the incumbent",
    },
    "--model": {
        "default": settings.CITY_TEMPERATURE.name,
        "help": "name of the model in the registry",
    },
    "--keys": {
        "nargs": "*",
        "default": settings.CITY_KEY,
        "help": "columns that tell its series apart; none pools all",
    },
    "--value": {
        "choices": settings.METRICS,
        "default": "temperature",
        "help": "what it forecasts",
    },
    "--max-mae": {
        "type": float,
        "default": settings.MAX_RECENT_MAE,
        "help": "greatest recent error that passes",
    },
    "--order": {
        "type": int,
        "nargs": 3,
        "default": [1, 1, 1],
        "metavar": ("p", "d", "q"),
    },
    "--seasonal-order": {
        "type": int,
        "nargs": 4,
        "default": [1, 0, 0, 7],
        "metavar": ("P", "D", "Q", "s"),
    },
    "--steps": {
        "type": int,
        "default": settings.FORECAST_HORIZON,
        "help": "days to forecast",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
    },
    "--max-files": {"type": int, "help": "most files per batch"},
    "--source-format": {"default": "parquet", "help": "any Spark data source"},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "option of the data source",
    },
    "--rename": {
        "action": "append",
        "default": [],
        "metavar": "OLD=NEW",
        "help": "rename an input column",
    },
    "--on-conflict": {
        "choices": ["error", "ignore"],
        "default": "error",
        "help": "what a stored key does",
    },
    "--replay": {
        "action": argparse.BooleanOptionalAction,
        "help": "skip taken keys; by default each export says",
    },
    "--output": {
        "help": "new folder for the full result or reports as Parquet; by default a few rows are shown"
    },
}

# Model commands also accept the model config arguments, and receive a warehouse scoped to that model.
MODEL_ARGUMENTS = ("model", "keys", "value", "max_mae")

COMMANDS: dict[str, Callable] = {}
MODEL_COMMANDS: set[Callable] = set()


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def model_command(function: Callable) -> Callable:
    MODEL_COMMANDS.add(function)
    return command(function)


def _parse_key_values(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


@command
def set_up(warehouse, database):
    """Create the readings and forecast tables if they do not exist, and drop the legacy table."""
    setup.set_up(warehouse, database)


@command
def import_table(
    name, folder, warehouse, source_format, option, rename, city, on_conflict
):
    """Append rows exported from another system to a table."""
    df = warehouse.spark.read.load(
        folder, source_format, **_parse_key_values(option)
    ).withColumnsRenamed(_parse_key_values(rename))
    df = df if city is None else df.withColumn("city", lit(city))
    return loading.append_batch(df, warehouse.table(schemas.LAYOUTS[name]), on_conflict)


@command
def import_readings(folder, table, replay):
    """Append the exports in a Parquet folder in order, rejecting any with a key conflict unless it is a replay."""
    exports_df = table.spark.read.schema(schemas.READING_EXPORTS.schema).parquet(folder)
    return loading.import_readings(exports_df.fillna({"replay": False}), table, replay)


@model_command
def show_table(name, warehouse, city):
    """Show a table, optionally filtered to one city."""
    df = warehouse.table(schemas.LAYOUTS[name]).read()
    return df if city is None else df.filter(col("city") == city)


@command
def compact(name, warehouse):
    """Compact a table by merging its upserts into a new version."""
    warehouse.table(schemas.LAYOUTS[name]).compact()


@command
def load_history(folder, table, city):
    """Load the *.csv sensor logs in FOLDER/city=NAME, or with --city those in FOLDER, as clean daily rows."""
    return loading.load_history(folder, table, city)


@command
def load_gap_fill(paths, table, city):
    """Load one city's CSV files, or without --city a folder of deliveries partitioned as city=NAME/file_id=N."""
    return loading.load_gap_fill(paths, table, city)


@command
def load_observations(folder, table, quarantine):
    """Append readings from the weather-service responses in a landing folder."""
    quarantine_table = (
        StoredTable(table.spark, quarantine, schemas.QUARANTINE) if quarantine else None
    )
    return loading.load_observations(folder, table, quarantine_table)


@command
def upsert_observations(folder, table):
    """Upsert readings from the responses in a landing folder."""
    return loading.upsert_responses(feeds.read_responses(table.spark, folder), table)


@command
def merge_feeds(folder, table):
    """Load FOLDER/logs, FOLDER/gap_fill and FOLDER/responses, skipping only rows whose key already exists."""
    spark = table.spark
    folders = cycle.FeedFolders.under(folder)
    log_lines_df = feeds.read_log_folder(spark, folders.logs)
    responses_df = feeds.read_responses(spark, folders.responses)
    return loading.merge_feeds(log_lines_df, folders.gap_fill, responses_df, table)


@command
def build_series(warehouse):
    """Build and store the gap-filled daily temperature series from all readings."""
    loading.build_series(warehouse.readings, warehouse.table(schemas.DAILY_SERIES))


@command
def refresh_series(folder, warehouse):
    """Load a landing folder and rewrite the affected days of the stored series."""
    responses_df = feeds.read_responses(warehouse.spark, folder)
    return loading.refresh_series(
        responses_df, warehouse.readings, warehouse.table(schemas.DAILY_SERIES)
    )


@model_command
def validate(warehouse, now, min_days, min_gain):
    """Backtest each city's model orders, apply the quality gate and log the runs. Exits with 3 if any city fails."""
    return validation.require_all_passed(
        validation.validate(warehouse, now, min_days, min_gain)
    )


@command
def log_trials(folder, warehouse, now):
    """Evaluate the trials in a Parquet folder of backtest points, save the winning backtests and log the runs."""
    backtest_points_df = warehouse.spark.read.schema(
        schemas.BACKTEST_POINTS.schema
    ).parquet(folder)
    validation.save_winner_backtests(backtest_points_df, warehouse)
    return validation.log_trials(backtest_points_df, warehouse, now)


@model_command
def train(warehouse, now):
    """Refit each city's model with its latest validated orders, then register and promote it."""
    return training.train(warehouse, now)


@model_command
def resume_promotions(warehouse, now):
    """Promote the versions that an interrupted training run registered but did not promote."""
    return training.resume_promotions(warehouse, now)


@model_command
def promote(warehouse, model_city, version, now):
    """Promote a registered version to be its city's production model, for example to roll back."""
    return training.roll_back_to_version(warehouse, model_city, version, now)


@command
def fit_models(warehouse, order, seasonal_order):
    """Fit a model with the given orders for every city, and store the models without registering them."""
    table = warehouse.table(schemas.FITTED_MODELS)
    return training.fit_and_store(
        warehouse.readings.read(), table, order, seasonal_order
    )


@model_command
def forecast(warehouse, now, steps):
    """Update the production models with the latest readings and store a batch of forecasts."""
    return forecasting.forecast(warehouse, now, steps)


@model_command
def backfill_forecasts(warehouse, steps):
    """Backfill missing daily forecast batches, computing each as of its own date."""
    return forecasting.backfill(warehouse, steps)


@model_command
def run_model(warehouse, now):
    """Validate, train and forecast one named model. Resumes an interrupted run."""
    return cycle.run_models(warehouse, [warehouse.model], now)


@command
def show_registry(warehouse):
    """Show the registered versions of all named models."""
    return warehouse.of_all_models(schemas.MODEL_VERSIONS)


@model_command
def roll_forward(warehouse):
    """Roll the production models forward to the latest readings and store their state."""
    return forecasting.save_rolled_models(warehouse)


@command
def refresh_dashboard(warehouse):
    """Publish the dashboard tables."""
    return dashboard.refresh(warehouse)


@command
def run_cycle(folder, warehouse, now):
    """Load FOLDER/logs, FOLDER/gap_fill and FOLDER/responses, then validate, train, forecast and serve. Resumable."""
    return cycle.run_cycle(warehouse, cycle.FeedFolders.under(folder), now)


@command
def stream_observations(folder, warehouse, checkpoint, every, max_files):
    """Append readings as responses arrive in the landing folder."""
    response_stream = feeds.read_response_stream(warehouse.spark, folder, max_files)
    return observations.append_readings(
        response_stream, warehouse.readings, warehouse.quarantine, checkpoint, every
    )


@command
def stream_current_readings(folder, warehouse, checkpoint, every, max_files):
    """Update each city's current reading as responses arrive in the landing folder."""
    response_stream = feeds.read_response_stream(warehouse.spark, folder, max_files)
    return observations.track_current_readings(
        response_stream, warehouse.table(schemas.CURRENT_READINGS), checkpoint, every
    )


@command
def stream_sensor_logs(folder, warehouse, checkpoint, city, every, max_files):
    """Update daily means as log files arrive in the per-city folders."""
    log_stream = feeds.read_log_stream(warehouse.spark, folder, city, max_files)
    tables = warehouse.table(schemas.LOG_INSTANTS), warehouse.table(schemas.LOG_DAYS)
    return daily.track_daily_log_means(log_stream, *tables, checkpoint, every)


@command
def stream_daily_means(warehouse, checkpoint, every, max_files):
    """Keep daily mean temperatures as readings are appended to the warehouse or corrected there."""
    change_stream = feeds.read_change_stream(
        warehouse.readings, max_files, with_upserts=True
    )
    table = warehouse.table(schemas.DAILY_MEANS)
    return daily.track_daily_means(
        change_stream, table, checkpoint, every, warehouse.readings
    )


@command
def stream_forecast_errors(warehouse, checkpoint, every, max_files):
    """Keep the served forecasts' errors as readings are appended to the warehouse or corrected there."""
    change_stream = feeds.read_change_stream(
        warehouse.readings, max_files, with_upserts=True
    )
    forecasts_df = warehouse.forecasts.read()
    table = warehouse.table(schemas.FORECAST_ERRORS)
    return daily.track_forecast_errors(
        change_stream, forecasts_df, table, checkpoint, every, warehouse.readings
    )


@command
def stream_forecasts(warehouse, checkpoint, every, steps):
    """Forecast whenever the readings appended to the warehouse close a city's day."""
    models_df = registry.get_production_models(
        warehouse.versions.read(), warehouse.promotions.read()
    )
    table = warehouse.table(schemas.LIVE_FORECASTS)
    return forecasts.start_forecast_stream(
        feeds.read_change_stream(warehouse.readings),
        models_df,
        table,
        checkpoint,
        every,
        steps,
    )


@command
def list_queries():
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


@command
def run_query(query, folder):
    """Run a named query on a snapshot folder that holds each table as NAME.parquet."""
    return QUERIES[query](get_or_create_session(), folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        model_args = MODEL_ARGUMENTS if function in MODEL_COMMANDS else ()
        for parameter in [
            *inspect.signature(function).parameters,
            *model_args,
            "output",
        ]:
            arg_name = (
                parameter
                if parameter in ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _output_reports(result: JobResult, output: str | None) -> None:
    for name, report_df in result.reports.items():
        print(f"{name.replace('_', ' ')}: {result.counts[name]}")
        if output or result.counts[name]:
            _write_or_show(report_df, output and f"{output}/{name}")


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if "warehouse" in args:
        args["warehouse"] = Warehouse(get_or_create_session(), args["warehouse"])
    if "model" in args:
        args["warehouse"] = args["warehouse"].for_model(
            settings.Model(*map(args.get, MODEL_ARGUMENTS))
        )
    if "table" in args:
        args["table"] = StoredTable(
            get_or_create_session(), args["table"], schemas.SENSOR_DATA
        )
    function, exit_code = COMMANDS[args["command"]], 0
    try:
        result = function(
            **{name: args[name] for name in inspect.signature(function).parameters}
        )
    except validation.GateFailure as exc:
        log.error("%s", exc)
        result, exit_code = exc.result, EXIT_GATE_FAILED
    except loading.KeyConflict as exc:
        log.error("%s", exc)
        return EXIT_KEY_CONFLICT
    if isinstance(result, JobResult):
        _output_reports(result, args["output"])
    elif isinstance(result, DataFrame):
        _write_or_show(result, args["output"])
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    return exit_code
