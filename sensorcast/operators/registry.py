"""Model registry: numbered versions per city, with stages derived from an append-only promotion log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    max_by,
    replace,
    sequence,
    shiftright,
    struct,
    to_date,
    when,
    zeroifnull,
)

from sensorcast.functions.text import format_order
from sensorcast.operators.ordering import asof_join_max
from sensorcast.operators.runs import param, validations
from sensorcast.operators.trials import PASSED

VERSION_KEY = ["city", "version_no"]


def get_production_models(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each city's most recently promoted version, omitting the city if that version was deleted."""
    latest_promotions = promotions.groupBy("city").agg(
        max_by("version_no", "promotion_id").alias("version_no")
    )
    return versions.join(latest_promotions, VERSION_KEY)


def get_production_versions_by_day(
    promotions: DataFrame, end_days: DataFrame
) -> DataFrame:
    """Return the version in production at the end of each day as ``city, run_day, version_no``.

    Each city's date range runs from its first promotion through its ``end_day`` in ``end_days``.
    """
    city_window = Window.partitionBy("city").orderBy("since")
    by_day = promotions.groupBy("city", to_date("promoted_at").alias("since"))
    intervals = by_day.agg(
        F.max(struct("promotion_id", "version_no")).alias("latest")
    ).select(
        "city",
        "since",
        F.max("latest").over(city_window)["version_no"].alias("version_no"),
        date_sub(lead("since").over(city_window), 1).alias("until"),
    )
    intervals_in_range = intervals.join(end_days, "city").filter(
        col("since") <= col("end_day")
    )
    run_days = explode(sequence("since", least("until", "end_day")))
    return intervals_in_range.select("city", run_days.alias("run_day"), "version_no")


def get_next_version_numbers(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return ``next_version`` per known city. Promotions are included to avoid reusing a deleted version's number."""
    used_versions = versions.select(VERSION_KEY).unionByName(
        promotions.select(VERSION_KEY)
    )
    return used_versions.groupBy("city").agg(
        (F.max("version_no") + 1).alias("next_version")
    )


def get_version_stages(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each version's ``stage`` (Production, Archived or None) and when it was last promoted and archived."""
    promotion_stats = promotions.groupBy(VERSION_KEY).agg(
        count("*").alias("n_promotions"),
        max_by("promoted_at", "promotion_id").alias("promoted_at"),
        (-F.max("promotion_id") - 1).alias("countdown"),
    )
    # Negate the ids so that the backward as-of join matches the next promotion.
    negated_id = (-col("promotion_id")).alias("countdown")
    promotion_log = promotions.select(
        "city", negated_id, struct(negated_id, "promoted_at").alias("next")
    )
    with_next = asof_join_max(
        promotion_stats,
        promotion_log,
        ["city"],
        "countdown",
        "next",
        block=lambda ids: shiftright(ids, 16),
    )
    never_promoted = col("n_promotions").isNull()
    is_current = col("next").isNull()
    stage = (
        when(never_promoted, "None")
        .when(is_current, "Production")
        .otherwise("Archived")
    )
    return versions.join(with_next, VERSION_KEY, "left").select(
        *VERSION_KEY,
        stage.alias("stage"),
        zeroifnull("n_promotions").alias("n_promotions"),
        "promoted_at",
        col("next.promoted_at").alias("archived_at"),
    )


def get_pending_promotions(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return whether each city's latest version needs to be ``promoted``, and the resulting ``production_version``.

    A promoted version later replaced by an older one was deliberately rolled back and is not promoted again.
    """
    latest_versions = versions.groupBy("city").agg(
        F.max("version_no").alias("newest_version")
    )
    promotion_state = promotions.groupBy("city").agg(
        max_by("version_no", "promotion_id").alias("version_no"),
        F.max("version_no").alias("highest_promoted"),
    )
    promotion_state = promotion_state.join(
        versions.select(*VERSION_KEY, lit(True).alias("registered")),
        VERSION_KEY,
        "left",
    )
    is_pending = coalesce(col("highest_promoted") < col("newest_version"), lit(True))
    production_version = when(is_pending, col("newest_version")).when(
        col("registered"), col("version_no")
    )
    return latest_versions.join(promotion_state, "city", "left").select(
        "city",
        "newest_version",
        col("version_no").alias("old_version"),
        is_pending.alias("promoted"),
        production_version.alias("production_version"),
    )


def compute_freshness(
    spans: DataFrame, models: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute each city's data lag, model lag and forecast lead in days.

    Data lag is relative to the latest day across all cities. The other two are relative to the city's own data.
    """
    data_days = spans.select("city", col("last_day").alias("data_day"))
    model_days = models.select(*VERSION_KEY, col("last_day").alias("model_day"))
    forecast_days = batches.groupBy("city").agg(
        F.max("forecast_date").alias("forecast_day")
    )
    return (
        data_days.join(model_days, "city", "left")
        .join(forecast_days, "city", "left")
        .select(
            "city",
            "data_day",
            datediff(data_days.agg(F.max("data_day")).scalar(), "data_day").alias(
                "days_silent"
            ),
            "version_no",
            "model_day",
            datediff("data_day", "model_day").alias("days_behind"),
            "forecast_day",
            datediff("forecast_day", "data_day").alias("days_ahead"),
        )
    )


def audit_promotions(
    promotions: DataFrame, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Match each promotion to its version's validation run, with a ``verdict`` on whether that run approved it."""

    def normalise_orders(order: Column, seasonal_order: Column) -> Column:
        return array(replace(order, lit(" ")), replace(seasonal_order, lit(" ")))

    approved_orders = normalise_orders(
        param("best_order"), param("best_seasonal_order")
    ).alias("orders")
    validation_runs = validations(runs).select(
        "city",
        col("start_time").alias("at"),
        struct(
            "position", param("quality_check").alias("quality_check"), approved_orders
        ).alias("run"),
    )
    model_orders = normalise_orders(
        format_order("arima_order"), format_order("seasonal_order")
    ).alias("orders")
    builds = asof_join_max(
        versions.select(*VERSION_KEY, col("registered_at").alias("at"), model_orders),
        validation_runs,
        ["city"],
        "at",
        "run",
    )
    verdict = (
        when(col("at").isNull(), "unregistered")
        .when(col("run").isNull(), "no_validation")
        .when(~col("run.quality_check").eqNullSafe(PASSED), "not_passed")
        .when(~col("run.orders").eqNullSafe(col("orders")), "other_orders")
        .otherwise("ok")
    )
    return promotions.join(builds, VERSION_KEY, "left").select(
        "promotion_id",
        *VERSION_KEY,
        col("run.position.run_id").alias("validation_run_id"),
        verdict.alias("verdict"),
    )
