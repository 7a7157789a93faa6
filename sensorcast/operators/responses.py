"""Parse and validate raw weather API responses. Delivery is at-least-once; rows with the same id are identical."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    max_by,
    md5,
    min_by,
    schema_of_variant,
    struct,
    substring_index,
    to_date,
    to_json,
    try_variant_get,
    when,
)

from sensorcast.functions.text import is_single_json_object, parse_json_document
from sensorcast.functions.values import with_pushdown_barrier
from sensorcast.operators.readings import READING_KEY, conform_to_schema
from sensorcast.settings import LIVE_SOURCE
from sensorcast.sources.schemas import API_RESPONSES, SENSOR_DATA

# Maps keys of the response body's `main` object to column names.
BODY_FIELDS = {"temp": "temperature", "humidity": "humidity"}
FIRST_ERROR_STATUS = 400
FAILED_CALL_REASONS = ("no_answer", "http_error")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``temperature``, ``humidity`` and a rejection ``reason``, which is null for valid responses.

    A valid response has a status below 400 and a body that is a single JSON object, whose ``main`` object
    contains both fields as numbers or nulls. Values are not range-checked.
    """
    parsed = responses.select(
        "*", with_pushdown_barrier(document=parse_json_document("body"))
    )
    main = try_variant_get("document", "$[0].main", "variant")
    fields = {
        column: try_variant_get(main, f"$.{key}", "variant")
        for key, column in BODY_FIELDS.items()
    }
    temperature, humidity = fields.values()

    def is_number_or_null(field: Column) -> Column:
        return substring_index(schema_of_variant(field), "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE", "VOID"
        )

    is_valid_city = length("city") <= SENSOR_DATA.max_lengths["city"]
    is_valid_envelope = (
        col("response_id").isNotNull()
        & col("received_at").isNotNull()
        & is_valid_city.eqNullSafe(True)
    )
    missing_field_reason = when(
        schema_of_variant(main).startswith("OBJECT"), "missing_field"
    ).otherwise("no_main")
    reason = (
        when(~is_valid_envelope, "bad_envelope")
        .when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(~is_single_json_object("body", "document"), "bad_json")
        .when(temperature.isNull() | humidity.isNull(), missing_field_reason)
        .when(
            ~(is_number_or_null(temperature) & is_number_or_null(humidity)), "bad_value"
        )
    )
    metric_cols = {column: field.try_cast("double") for column, field in fields.items()}
    return parsed.select(
        *responses.columns, with_pushdown_barrier(reason=reason, **metric_cols)
    )


def valid(classified: DataFrame) -> DataFrame:
    """Return ``response_id, city, ts, temperature, humidity`` for each valid delivery; ``ts`` is the time received."""
    valid_responses = classified.filter(col("reason").isNull())
    return valid_responses.select(
        "response_id", "city", col("received_at").alias("ts"), *BODY_FIELDS.values()
    )


def get_rejected_responses(classified: DataFrame) -> DataFrame:
    """Return distinct invalid responses in raw form, with their ``reason`` and a content hash in ``fingerprint``."""
    rejected = (
        classified.filter(col("reason").isNotNull())
        .select(*API_RESPONSES.columns, "reason")
        .distinct()
    )
    return rejected.withColumn(
        "fingerprint", md5(to_json(struct(*API_RESPONSES.columns)))
    )


def extract_live_readings(
    classified: DataFrame, corrections_win: bool = False
) -> DataFrame:
    """Return one reading per city and timestamp, from the lowest response id (highest if ``corrections_win``)."""
    agg_func = max_by if corrections_win else min_by
    agg_exprs = (
        agg_func(column, "response_id").alias(column)
        for column in ("response_id", *BODY_FIELDS.values())
    )
    return conform_to_schema(
        valid(classified).groupBy(READING_KEY).agg(*agg_exprs),
        LIVE_SOURCE,
        keep=["response_id"],
    )


def summarise_daily_health(classified: DataFrame) -> DataFrame:
    """Return response counts by outcome, the redelivery count and the maximum delay per city and day received."""
    delay = (col("landed_at") - col("received_at")).cast("decimal(18,6)").cast("double")
    delivery_counts = classified.groupBy(
        "response_id",
        "city",
        to_date("received_at").alias("day"),
        col("reason").isNull().alias("valid"),
        col("reason").isin(*FAILED_CALL_REASONS).alias("failed"),
        delay.alias("delay"),
    ).count()
    return delivery_counts.groupBy("city", "day").agg(
        count("*").alias("n_responses"),
        F.sum(col("count") - 1).alias("n_redelivered"),
        count_if("valid").alias("n_valid"),
        count_if("failed").alias("n_failed"),
        count_if(~col("failed")).alias("n_unusable"),
        F.max("delay").alias("max_delay_seconds"),
    )
