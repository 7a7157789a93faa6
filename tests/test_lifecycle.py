"""Tests for the persisted output and failure recovery of validation, training, forecasting and the full cycle."""

import re

import numpy as np
import pandas as pd
import pytest

from sensorcast import settings
from sensorcast.operators import registry, rolling, runs, trials
from sensorcast.plans import cycle, forecasting, training, validation
from sensorcast.queries import (
    governance,
    governance_sql,
    loads_sql,
    modelling,
    stored_models,
)
from sensorcast.sources import schemas
from sensorcast.sources.snapshot import read_table, create_sandbox_warehouse
from sensorcast.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import ReferenceModel, build_lag_polynomials, simulate_series
from tests.support import (
    SNAPSHOT_TABLES,
    assert_rows,
    at,
    day,
    run_duckdb_query,
    make_response_json,
    make_df,
    put,
    make_reading,
    collect_dicts,
    stop_before_writing,
    collect_sorted_tuples,
    write_snapshot,
)

SCORES_SCHEMA = "city string, candidate string, order_text string, seasonal_text string, n_days int, mae double, recent_mae double"


def seed(warehouse: Warehouse) -> Warehouse:
    """Seed the warehouse with four test cities.

    Calm passes the quality gate, Stormy fails it and already has a model, Flat cannot be fitted,
    and Young has too little history.
    """
    calm_values = 25 + 0.3 * simulate_series([1, 0, 0], [0, 0, 0, 7], [0.8], 80, seed=1)
    values_by_city = {
        "Calm": calm_values,
        "Stormy": [*calm_values[:-3], 35, 15, 35],
        "Flat": [20] * 80,
        "Young": calm_values[:20],
    }
    rows = [
        make_reading(city, at(n), value)
        for city, values in values_by_city.items()
        for n, value in enumerate(values, start=1)
    ]
    model = (
        "Stormy",
        4,
        "old",
        at(70),
        [0, 1, 0],
        [0, 0, 0, 7],
        [],
        1.0,
        day(70),
        [25.0],
        [],
    )
    warehouse.readings.append(make_df(warehouse.spark, rows, schemas.SENSOR_DATA))
    warehouse.versions.append(make_df(warehouse.spark, [model], schemas.MODEL_VERSIONS))
    warehouse.promotions.append(
        make_df(warehouse.spark, [(9, "Stormy", 4, at(70))], schemas.MODEL_PROMOTIONS)
    )
    return warehouse


def get_model_stages(warehouse: Warehouse):
    stages_df = registry.get_version_stages(
        warehouse.versions.read(), warehouse.promotions.read()
    )
    return collect_sorted_tuples(stages_df, "city", "version_no", "stage")


def test_improvement_and_quality_gate_thresholds_are_strict(spark):
    cases = {
        "alone": (None, 1.0, 2),
        "better": (1.0, 0.94, 2.01),
        "broken": (1.0, None, 1),
        "equal": (1.0, 0.95, 2),
    }
    scores = [
        (city, candidate, candidate, "", 9, mae, recent_mae if mae else None)
        for city, (*maes, recent_mae) in cases.items()
        for candidate, mae in zip(("Current", "New"), maes)
    ]
    decisions_df = trials.select_winners(
        make_df(spark, scores, SCORES_SCHEMA), ["city"]
    )
    assert collect_sorted_tuples(
        decisions_df, "city", "winner", "quality_check", "best_order"
    ) == [
        ("alone", "New (Default)", "PASSED", "New"),
        ("better", "New (New Params)", "FAILED", None),
        ("broken", None, "ERROR", None),
        ("equal", "Current (Retain Old)", "PASSED", "Current"),
    ]


def test_training_requires_passed_validation_and_archives_previous_version(warehouse):
    result = validation.validate(seed(warehouse), at(81))
    assert result.counts == {
        "passes": 1,
        "failed_gates": 1,
        "errors": 1,
        "short_series": 1,
    }
    with pytest.raises(validation.GateFailure):
        validation.require_all_passed(result)
    runs_by_city = {run["city"]: run for run in collect_dicts(warehouse.runs.read())}
    assert {
        city: sorted(dict(run["params"] + run["metrics"]))
        for city, run in runs_by_city.items()
    } == {
        "Calm": [
            "best_order",
            "best_seasonal_order",
            "check_mae",
            "quality_check",
            "val_mae",
            "winner",
        ],
        "Stormy": ["check_mae", "quality_check"],
        "Flat": [],
    }
    backtest_rows = collect_dicts(warehouse.backtests.read())
    assert [row["run_id"] for row in backtest_rows] == [
        runs_by_city["Calm"]["run_id"]
    ] * 16
    assert np.mean([abs(row["error"]) for row in backtest_rows]) == pytest.approx(
        dict(runs_by_city["Calm"]["metrics"])["val_mae"]
    )

    outcomes = collect_sorted_tuples(
        training.train(warehouse, at(82)).rows, "city", "outcome"
    )
    assert outcomes == [
        ("Calm", "promoted"),
        ("Flat", "no_orders"),
        ("Stormy", "no_orders"),
        ("Young", "no_run"),
    ]
    with stop_before_writing("model_promotions"):
        training.train(warehouse, at(83))
    assert get_model_stages(warehouse) == [
        ("Calm", 1, "Production"),
        ("Calm", 2, "None"),
        ("Stormy", 4, "Production"),
    ]
    assert training.resume_promotions(warehouse).counts == {"models_promoted": 1}
    assert training.resume_promotions(warehouse).counts == {"models_promoted": 0}
    assert get_model_stages(warehouse) == [
        ("Calm", 1, "Archived"),
        ("Calm", 2, "Production"),
        ("Stormy", 4, "Production"),
    ]


def test_forecast_is_idempotent_per_run_timestamp(warehouse):
    first_result = forecasting.forecast(seed(warehouse), at(81))
    assert collect_sorted_tuples(first_result.reports["cities_without_model"]) == [
        ("Calm",),
        ("Flat",),
        ("Young",),
    ]
    assert collect_sorted_tuples(forecasting.forecast(warehouse, at(81)).rows) == []
    forecasting.forecast(warehouse, at(82), steps=1)
    stored_forecasts = collect_sorted_tuples(
        warehouse.forecasts.read(),
        "id",
        "created_at",
        "forecast_date",
        "predicted_temperature",
    )
    assert [row[:1] for row in stored_forecasts[:3]] == collect_sorted_tuples(
        first_result.rows, "id"
    )
    assert [row[1:] for row in stored_forecasts] == [
        *((at(81), day(n), 35) for n in (81, 82, 83)),
        (at(82), day(81), 35),
    ]


def test_inactive_city_does_not_widen_scan_range(spark, warehouse, monkeypatch):
    inactive_city_model = (
        "Young",
        1,
        "old",
        at(20),
        [0, 1, 0],
        [0, 0, 0, 7],
        [],
        1.0,
        day(20),
        [25.0],
        [],
    )
    seed(warehouse).versions.append(
        make_df(spark, [inactive_city_model], schemas.MODEL_VERSIONS)
    )
    training.roll_back_to_version(warehouse, "Young", 1)
    scan_start_days = []
    original_read = warehouse.readings.read
    monkeypatch.setattr(
        warehouse.readings,
        "read",
        lambda first_day=None: scan_start_days.append(first_day)
        or original_read(first_day),
    )
    batch_df = forecasting.forecast(warehouse, at(81), steps=1).rows
    assert scan_start_days == [day(70)]
    assert collect_sorted_tuples(batch_df, "city", "forecast_date") == [
        ("Stormy", day(81)),
        ("Young", day(21)),
    ]


def test_backfill_generates_point_in_time_forecasts_for_missed_days(spark, data_dir):
    readings = brute_force.load_finite_readings(data_dir)
    promotions = brute_force.table(data_dir, "model_promotions")
    versions = {
        (row["city"], row["version_no"]): row
        for row in brute_force.table(data_dir, "model_versions")
    }
    stored_forecasts = brute_force.table(data_dir, "daily_forecasts")
    existing_batches = {
        (row["city"], row["created_at"].date()) for row in stored_forecasts
    }
    expected = {}
    for city in {row["city"] for row in promotions} & readings.keys():
        city_promotions = sorted(
            (r["promotion_id"], r["promoted_at"].date(), r["version_no"])
            for r in promotions
            if r["city"] == city
        )
        for run_day in pd.date_range(
            min(promoted_on for _, promoted_on, _ in city_promotions),
            readings[city].index.max(),
        ).date:
            version = versions.get(
                (
                    city,
                    [
                        version_no
                        for _, promoted_on, version_no in city_promotions
                        if promoted_on <= run_day
                    ][-1],
                )
            )
            if (
                version
                and version["last_day"] <= run_day
                and (city, run_day) not in existing_batches
            ):
                expected[city, run_day] = version
    rows = collect_dicts(
        stored_models.backfill_forecasts(spark, data_dir).orderBy(
            "city", "run_day", "horizon"
        )
    )
    assert [(row["city"], row["run_day"]) for row in rows] == sorted([*expected] * 3)
    assert len(ids := {row["id"] for row in rows}) == len(rows) and min(ids) > max(
        existing["id"] for existing in stored_forecasts
    )
    for start in range(0, len(rows), 3 * max(len(expected) // 300, 1)):
        city, run_day = key = rows[start]["city"], rows[start]["run_day"]
        model, readings_as_of = ReferenceModel(expected[key]), {
            city: readings[city][readings[city].index.date <= run_day]
        }
        state_updates = [
            model.absorb(value)
            for _, value, _ in brute_force.new_days(model.row, readings_as_of)
        ]
        for row, predicted in zip(rows[start : start + 3], model.forecast()):
            assert (row["version_no"], row["days_absorbed"]) == (
                model.row["version_no"],
                len(state_updates),
            )
            assert (row["forecast_date"] - model.row["last_day"]).days == len(
                state_updates
            ) + row["horizon"]
            assert row["predicted_temperature"] == pytest.approx(predicted, rel=1e-7)
            assert row["created_at"].date() == run_day


def test_backfill_is_idempotent(spark, warehouse):
    seed(warehouse).promotions.append(
        make_df(spark, [(10, "Stormy", 99, at(79))], schemas.MODEL_PROMOTIONS)
    )
    assert forecasting.backfill(warehouse).counts == {
        "forecasts": 27,
        "days_without_model": 2,
    }
    assert forecasting.backfill(warehouse).counts == {
        "forecasts": 0,
        "days_without_model": 2,
    }


def test_named_models_forecast_from_their_own_series(spark, sample_dir):
    pooled = {"all": pd.concat(brute_force.load_finite_readings(sample_dir).values())}
    readings_by_model = {
        "network_temperature": pooled,
        "city_humidity": brute_force.load_finite_readings(sample_dir, "humidity"),
    }
    rows = collect_dicts(modelling.run_named_models(spark, sample_dir))
    assert {(row["model_name"], row["series"]) for row in rows} == {
        (name, key) for name in readings_by_model for key in readings_by_model[name]
    }
    for row in rows:
        daily_values = (
            readings_by_model[row["model_name"]][row["series"]]
            .resample("D")
            .mean()
            .interpolate()
        )
        assert (row["n_days"], row["last_day"]) == (
            len(daily_values),
            daily_values.index[-1].date(),
        )
        assert (row["quality_check"] == "SKIPPED") == (len(daily_values) < 50)
        if row["check_mae"] is not None:
            max_mae = 5 if row["model_name"] == "city_humidity" else 2
            assert row["quality_check"] == (
                "PASSED" if row["check_mae"] <= max_mae else "FAILED"
            )
        assert row["version_no"] == (1 if row["quality_check"] == "PASSED" else None)
        if row["version_no"]:
            assert row["last_values"] == pytest.approx(
                daily_values.to_numpy()[::-1][: len(row["last_values"])]
            )
            assert row["forecasts"] == pytest.approx(
                ReferenceModel(row).forecast(), rel=1e-9
            )
    assert any(row["version_no"] for row in rows)


def test_named_models_share_registry_and_resume_after_interruption(warehouse):
    configs = [
        settings.Model("pooled", keys=(), max_mae=9),
        settings.Model("by_source", keys=("city", "source")),
    ]
    initial_versions = collect_sorted_tuples(seed(warehouse).versions.read())
    with stop_before_writing("daily_forecasts"):
        cycle.run_models(warehouse, configs)
    served_df = cycle.run_models(warehouse, configs).rows.where("forecasts IS NOT NULL")
    promoted = [("by_source", '["Calm","api"]', 1), ("pooled", "all", 1)]
    assert (
        collect_sorted_tuples(served_df, "model_name", "series", "version_no")
        == promoted
    )
    for layout in (schemas.MODEL_VERSIONS, schemas.MODEL_PROMOTIONS):
        registered = collect_sorted_tuples(
            warehouse.of_all_models(layout), "model_name", "city", "version_no"
        )
        assert registered == sorted([*promoted, ("city_temperature", "Stormy", 4)])
    assert (
        len(
            set(
                collect_sorted_tuples(
                    warehouse.of_all_models(schemas.TRACKING_RUNS), "run_id"
                )
            )
        )
        == 6
    )
    assert warehouse.for_model(configs[0]).forecasts.read().count() == 3
    assert (
        collect_sorted_tuples(warehouse.versions.read()) == initial_versions
        and warehouse.runs.read().isEmpty()
    )
    with pytest.raises(ValueError, match="not of humidity-per-city"):
        warehouse.for_model(settings.Model("pooled", value="humidity"))


def test_forecasts_from_stored_fits_match_reference_model(warehouse):
    table = warehouse.table(schemas.FITTED_MODELS)
    result = training.fit_and_store(
        seed(warehouse).readings.read(), table, (1, 1, 1), (0, 0, 1, 7)
    )
    assert collect_sorted_tuples(result.reports["failed_fits"]) == [("Flat", 80)]
    stored_fits = collect_dicts(table.read())
    expected = [
        (row["city"], h, value)
        for row in stored_fits
        for h, value in enumerate(ReferenceModel(row).forecast(), start=1)
    ]
    assert_rows(
        rolling.forecast(table.read()).select("city", "horizon", "predicted"), expected
    )


def test_repeatedly_interrupted_cycle_matches_uninterrupted_run(spark, tmp_path):
    folders = cycle.FeedFolders.under(str(tmp_path))
    # Synthetic feed data.
    put(tmp_path / "logs/city=Calm/a.csv", f"1;x;x;0;0;{day(81)};temperature;25")
    put(
        tmp_path / "gap_fill/city=Calm/file_id=1/a.csv",
        f"datetime,temp,humidity\n{day(82)},25.2,40",
    )
    put(tmp_path / "responses/a.json", make_response_json(1, "Calm", at(83, 12), 25.1))
    baseline, interrupted = (
        seed(Warehouse(spark, tmp_path / name)) for name in ("unbroken", "stopped")
    )

    summary = collect_sorted_tuples(cycle.run_cycle(baseline, folders, at(84)).rows)
    assert [row[:-1] for row in summary] == [
        ("Calm", 83, day(83), "PASSED", None, 1),
        ("Flat", 80, day(80), "ERROR", None, None),
        ("Stormy", 80, day(80), "FAILED", 4, 4),
        ("Young", 20, day(20), "SKIPPED", None, None),
    ]
    assert [row[-1] for row in summary] == [
        pytest.approx([25] * 3, abs=1),
        None,
        [35] * 3,
        None,
    ]

    with stop_before_writing("tracking_runs"):
        cycle.run_cycle(interrupted, folders, at(84))
    for table_name, write_method in (
        ("model_promotions", "append"),
        ("dashboard_headlines", "replace"),
    ):
        with stop_before_writing(table_name, write_method):
            cycle.run_cycle(interrupted, folders)
    assert collect_sorted_tuples(cycle.run_cycle(interrupted, folders).rows) == summary
    for layout in schemas.LAYOUTS.values():
        assert collect_sorted_tuples(
            interrupted.table(layout).read()
        ) == collect_sorted_tuples(baseline.table(layout).read()), layout.name


def test_cycle_on_sample_data_forecasts_from_all_three_ingested_feeds(
    spark, sample_dir, tmp_path
):
    tables = {
        layout.name: brute_force.table(sample_dir, layout.name)
        for layout in SNAPSHOT_TABLES
    }

    def write_current_snapshot() -> str:
        columns = {name: schemas.LAYOUTS[name].columns for name in tables}
        rows = {
            name: [[row[column] for column in columns[name]] for row in tables[name]]
            for name in tables
        }
        return write_snapshot(tmp_path, **rows)

    for load_query in (
        f"FROM ({loads_sql.LOAD_HISTORY}) WHERE loaded",
        loads_sql.LOAD_GAP_FILL,
        loads_sql.LOAD_OBSERVATIONS,
    ):
        tables["sensor_data"] += run_duckdb_query(load_query, write_current_snapshot())
    snapshot_dir = write_current_snapshot()
    series = brute_force.daily_series(snapshot_dir)
    models = brute_force.load_production_models(snapshot_dir)

    rows = collect_dicts(modelling.run_forecast_cycle(spark, sample_dir))
    expected_spans = {
        city: (len(daily_values), daily_values.index[-1].date())
        for city, daily_values in series.items()
    }
    assert {
        row["city"]: (row["n_days"], row["last_day"]) for row in rows
    } == expected_spans
    assert {"PASSED", "FAILED", "SKIPPED"} <= {row["quality_check"] for row in rows}
    assert any(row["old_version"] and row["quality_check"] == "FAILED" for row in rows)
    for row in rows:
        assert row["old_version"] == models.get(row["city"], {}).get("version_no")
        assert (row["quality_check"] == "SKIPPED") == (row["n_days"] < 50)
        assert (row["quality_check"] == "PASSED") == (
            row["serving_version"] != row["old_version"]
        )
        assert len(row["forecasts"] or []) == (3 if row["serving_version"] else 0)
        if row["old_version"] and row["serving_version"] == row["old_version"]:
            model = ReferenceModel(models[row["city"]])
            for _, value, _ in brute_force.new_days(
                model.row, brute_force.load_finite_readings(snapshot_dir)
            ):
                model.absorb(value)
            assert row["forecasts"] == pytest.approx(model.forecast(), rel=1e-9)


def test_trained_residual_variance_does_not_exceed_differencing_baseline(
    spark, sample_dir
):
    expected = brute_force.daily_series(sample_dir)
    orders = {
        row["city"]: row
        for row in run_duckdb_query(governance_sql.LATEST_VALIDATED_ORDERS, sample_dir)
    }
    registry_rows = brute_force.table(sample_dir, "model_versions") + brute_force.table(
        sample_dir, "model_promotions"
    )
    rows = collect_dicts(modelling.train_production_models(spark, sample_dir))
    assert sorted(row["city"] for row in rows) == sorted(expected)
    assert sum(row["outcome"] == "promoted" for row in rows) >= 9 * sum(
        row["outcome"] == "fit_failed" for row in rows
    )
    for row in rows:
        city = row["city"]
        assert all(
            row[name] == orders[city][name]
            for name in ("arima_order", "seasonal_order")
        )
        if row["outcome"] != "promoted":
            assert row["outcome"] == orders[city]["outcome"].replace("ok", "fit_failed")
            assert [
                row[name] for name in ("version_no", "coef", "sigma2", "loglik", "aic")
            ] == [None] * 5
            continue
        assert row["version_no"] == 1 + max(
            (
                existing["version_no"]
                for existing in registry_rows
                if existing["city"] == city
            ),
            default=0,
        )
        assert row["aic"] == pytest.approx(
            2 * (len(row["coef"]) + 1) - 2 * row["loglik"]
        )
        ar_poly, _ = build_lag_polynomials(
            row["arima_order"], row["seasonal_order"], np.zeros(len(row["coef"]))
        )
        assert (
            row["sigma2"]
            <= np.mean(np.convolve(expected[city], ar_poly, "valid") ** 2) + 1e-9
        )


def test_resume_promotions_preserves_rollbacks(spark, data_dir):
    versions, promotions = (
        brute_force.table(data_dir, name)
        for name in ("model_versions", "model_promotions")
    )
    promotions.sort(key=lambda row: row["promotion_id"])
    expected = []
    for city in {row["city"] for row in versions}:
        registered, promoted = (
            [row["version_no"] for row in rows if row["city"] == city]
            for rows in (versions, promotions)
        )
        old_version = promoted[-1] if promoted else None
        is_pending = max(promoted, default=0) < max(registered)
        serving_version = (
            max(registered)
            if is_pending
            else old_version if old_version in registered else None
        )
        expected.append(
            (city, max(registered), old_version, is_pending, serving_version)
        )
    result_df = governance.resume_promotions(spark, data_dir)
    assert_rows(result_df.drop("promotion_id"), expected)
    new_ids = {
        new_id for (new_id,) in collect_sorted_tuples(result_df, "promotion_id")
    } - {None}
    assert len(new_ids) == sum(row[3] for row in expected)
    assert min(new_ids) > promotions[-1]["promotion_id"]


def test_logged_params_and_metrics_match_trial_decisions(spark, data_dir):
    expected = []
    for trial in run_duckdb_query(governance_sql.SELECT_AND_GATE, data_dir):
        trial["val_mae"] = trial[
            "current_mae" if trial["winner"] == "Current (Retain Old)" else "new_mae"
        ]
        n_params = {"PASSED": 4, "FAILED": 1, "ERROR": 0}[trial["quality_check"]]
        for name in ("quality_check", "winner", "best_order", "best_seasonal_order")[
            :n_params
        ]:
            expected.append((trial["trial_id"], name, trial["city"], trial[name], None))
        for name in ("check_mae", "val_mae")[:n_params]:
            expected.append((trial["trial_id"], name, trial["city"], None, trial[name]))
    entries_df = governance.log_validation_runs(spark, data_dir)
    assert_rows(entries_df.drop("run_id"), expected)
    run_ids = [
        run_id
        for _, run_id in set(collect_sorted_tuples(entries_df, "trial_id", "run_id"))
    ]
    assert len(run_ids) == len(set(run_ids)) == len({row[0] for row in expected})
    assert all(re.fullmatch("[0-9a-f]{32}", run_id) for run_id in run_ids)


def test_overlapping_batches_do_not_duplicate_runs_or_backtests(spark, awkward_dir):
    warehouse = create_sandbox_warehouse(spark, awkward_dir)
    points_df = read_table(spark, awkward_dir, schemas.BACKTEST_POINTS)
    for batch_df in (points_df.where("trial_id < 20"), points_df):
        save_result = validation.save_winner_backtests(batch_df, warehouse)
        validation.log_trials(batch_df, warehouse)
    assert (
        collect_sorted_tuples(warehouse.runs.read(), "experiment", "run_name")
        == [("validation", "Current_vs_New")] * 40
    )
    assert warehouse.backtests.read().count() == save_result.counts["days_kept"]
    passed_df = warehouse.runs.read().where(runs.param("quality_check") == "PASSED")
    assert set(collect_sorted_tuples(warehouse.backtests.read(), "run_id")) == set(
        collect_sorted_tuples(passed_df, "run_id")
    )


def test_training_uses_trial_with_latest_end_date(spark, warehouse):
    def make_backtest_point(trial_id, city, last_day, error):
        return (
            trial_id,
            city,
            "New",
            "(1, 1, 0)",
            "(0, 0, 0, 7)",
            day(last_day),
            20.0,
            20.0 + error,
        )

    points = []
    for n in range(10):
        points += [
            make_backtest_point(10 * n + 2, f"Worse{n}", 5, 0),
            make_backtest_point(10 * n + 1, f"Worse{n}", 6, 9),
        ]
        points += [
            make_backtest_point(10 * n + 3, f"Better{n}", 5, 9),
            make_backtest_point(10 * n + 4, f"Better{n}", 5, 0),
        ]
    logged_df = validation.log_trials(
        make_df(spark, points, schemas.BACKTEST_POINTS), warehouse
    ).rows
    outcomes_df = runs.with_validated_orders(
        logged_df.select("city").distinct(), warehouse.runs.read()
    )
    assert {
        (city[:-1], outcome)
        for city, outcome in collect_sorted_tuples(outcomes_df, "city", "outcome")
    } == {
        ("Worse", "no_orders"),
        ("Better", "ok"),
    }
