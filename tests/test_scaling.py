"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorcast import runtime
from sensorcast.operators import fitting, ordering, series
from sensorcast.queries.catalog import QUERIES
from tests.support import at, make_df, collect_sorted_tuples


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        df = QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_daily_series_uses_pruning_pushdown_partial_aggregation_and_two_shuffles(
    plan_of,
):
    plan = plan_of("daily_temperature_series")
    assert "ReadSchema: struct<ts:timestamp_ntz,city:string,temperature:double>" in plan
    assert "LessThan(temperature,Infinity)" in plan
    assert "partial_avg" in plan
    assert count_plan_nodes(plan, "Exchange") == 2


@pytest.mark.parametrize(
    "name",
    [
        "weekly_decomposition",
        "baseline_backtests",
        "wet_dry_regimes",
        "impute_daily_metrics",
        "monthly_climate",
    ],
)
def test_per_series_queries_reuse_partitioning(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Exchange") == 2


@pytest.mark.parametrize("name", ["latest_readings", "latest_forecast_batch"])
def test_latest_row_queries_apply_window_group_limit_before_shuffle(plan_of, name):
    assert count_plan_nodes(plan_of(name), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    ("name", "parser"),
    [("pivot_sensor_metrics", "split("), ("feed_health", "parseJson")],
)
def test_raw_text_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


@pytest.mark.parametrize(
    "name",
    [
        "forecast_intervals",
        "multi_step_backtest",
        "promotion_gate_audit",
        "accuracy_by_model_version",
        "model_stages",
        "model_freshness",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(name))


def test_model_fitting_is_parallelized_for_small_input(spark, sample_dir):
    packed_df = series.pack_series(
        QUERIES["daily_temperature_series"](spark, sample_dir)
    )
    fits_df = fitting.fit_models(
        fitting.with_orders(packed_df, (0, 1, 0), (0, 0, 0, 7))
    )
    assert len(set(collect_sorted_tuples(fits_df.select(spark_partition_id())))) >= 6


def test_order_search_uses_one_partition_per_core(spark, sample_dir):
    packed_df = series.pack_series(
        QUERIES["daily_temperature_series"](spark, sample_dir)
    )
    assert (
        fitting.search_orders(packed_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_broadcast_join_is_used_only_below_size_threshold(spark, plan_of, monkeypatch):
    large_df = spark.range(10**9)
    small_df = spark.range(10**7).where("id < 1000")
    assert "BroadcastHashJoin" in plan_of(
        large_df.join(runtime.broadcast_if_small(small_df), "id")
    )
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" not in plan_of(
        large_df.join(runtime.broadcast_if_small(small_df), "id")
    )


def test_asof_join_propagates_values_across_time_buckets(spark):
    rng = random.Random(3)

    def sample_city_and_timestamp():
        return rng.choice("AAB"), at(rng.randint(1, 30), rng.choice([0, 12]))

    events = [(*sample_city_and_timestamp(), rng.randrange(1000)) for _ in range(25)]
    probes = [sample_city_and_timestamp() for _ in range(120)] + [("C", at(5))]
    expected = [
        (
            i,
            max(
                (
                    value
                    for event_city, event_ts, value in events
                    if event_city == city and event_ts <= probe_ts
                ),
                default=None,
            ),
        )
        for i, (city, probe_ts) in enumerate(probes)
    ]
    probes_df = make_df(
        spark,
        [(i, *probe) for i, probe in enumerate(probes)],
        "i int, city string, at timestamp_ntz",
    )
    joined_df = ordering.asof_join_max(
        probes_df,
        make_df(spark, events, "city string, at timestamp_ntz, v int"),
        ["city"],
        "at",
        "v",
    )
    assert collect_sorted_tuples(joined_df, "i", "v") == expected


def test_surrogate_ids_do_not_depend_on_partitioning(spark):
    new_df = spark.range(30_000).selectExpr("id div 3 AS unit", "id % 3 AS step")
    existing_df = spark.range(77)
    results = [
        collect_sorted_tuples(
            ordering.with_surrogate_ids(
                new_df.repartition(n), "id", existing_df, ["unit"], ["step"]
            )
        )
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    ids = [row[2] for row in results[0]]
    assert len(set(ids)) == len(ids) and min(ids) > 76
    assert all(ids[i] < ids[i + 1] < ids[i + 2] for i in range(0, len(ids), 3))
