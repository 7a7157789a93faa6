"""Parse raw sensor logs (``city, file_name, line``) into typed measurements and audit reports.

A valid line is ``sensor_id;sensor_type;location;lat;lon;timestamp;value_type;value``. It is a measurement
if its timestamp and value parse and its value type is one of the loaded metrics. Duplicates are kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    try_divide,
    when,
)

from sensorcast.functions.text import parse_number, parse_time
from sensorcast.functions.values import with_pushdown_barrier, in_range
from sensorcast.operators.cleaning import clean_days
from sensorcast.operators.readings import conform_to_schema
from sensorcast.runtime import broadcast_if_small
from sensorcast.settings import (
    HISTORY_SOURCE,
    LOG_SUFFIX,
    LOG_VALUE_TYPE_TO_METRIC,
    METRICS,
)

# Zero-based indices of the parsed fields, and the number of fields in a complete line.
SENSOR_FIELD = 0
TIME_FIELD = 5
TYPE_FIELD = 6
VALUE_FIELD = 7
FULL_LINE_FIELDS = 8

FILE_KEY = ["city", "file_name"]


def _is_log_file() -> Column:
    return col("file_name").endswith(LOG_SUFFIX)


def _is_measurement() -> Column:
    return col("ts").isNotNull() & col("metric").isNotNull() & col("value").isNotNull()


def _metric_means() -> list[Column]:
    return [
        avg(when(col("metric") == metric, col("value"))).alias(metric)
        for metric in METRICS
    ]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``is_full, sensor_id, ts, value_type, metric, value``. Unparseable fields are null."""
    with_fields = lines.withColumn("fields", split("line", ";", FULL_LINE_FIELDS + 1))
    parsed_cols = with_pushdown_barrier(
        is_full=size("fields") >= FULL_LINE_FIELDS,
        sensor_id=get("fields", SENSOR_FIELD),
        ts=parse_time(get("fields", TIME_FIELD)),
        value_type=get("fields", TYPE_FIELD),
        value=parse_number(get("fields", VALUE_FIELD)),
    )
    metric = coalesce(
        *(
            when(col("value_type") == value_type, name)
            for value_type, name in LOG_VALUE_TYPE_TO_METRIC.items()
        )
    )
    return (
        with_fields.select("*", parsed_cols)
        .drop("line", "fields")
        .withColumn("metric", metric)
    )


def extract_measurements(lines: DataFrame) -> DataFrame:
    """Return ``city, sensor_id, ts, metric, value``. Measurements require a complete line, so corrupt files yield none."""
    parsed = parse_lines(lines.filter(_is_log_file()))
    return parsed.filter(_is_measurement()).select(
        "city", "sensor_id", "ts", "metric", "value"
    )


def corrupt_files(lines: DataFrame) -> DataFrame:
    """Return the log files that contain no complete line."""
    is_complete = octet_length(
        substring_index("line", ";", FULL_LINE_FIELDS - 1)
    ) < octet_length("line")
    log_files = (
        lines.filter(_is_log_file())
        .groupBy(FILE_KEY)
        .agg(bool_or(is_complete).alias("readable"))
    )
    return log_files.filter(~col("readable")).select(FILE_KEY)


def extract_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Return all parsed lines with a valid timestamp, regardless of value type, excluding corrupt log files."""
    timestamped = parse_lines(lines.filter(_is_log_file())).filter(
        col("ts").isNotNull()
    )
    return timestamped.join(
        broadcast_if_small(corrupt_files(lines)), FILE_KEY, "left_anti"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Classify each file as ``ignored``, ``corrupt`` or ``read``, and count a read file's dropped lines by reason."""
    count_cols = ["n_bad_time", "n_other_metric", "n_bad_value", "n_measurements"]
    drop_reasons = (
        when(col(field).isNull(), i)
        for i, field in enumerate(("ts", "metric", "value"))
    )
    line_category = coalesce(*drop_reasons, lit(count_cols.index("n_measurements")))
    measured_at = when(_is_measurement(), col("ts"))
    file_stats = (
        parse_lines(lines)
        .groupBy(FILE_KEY)
        .agg(
            bool_or("is_full").alias("readable"),
            count("*").alias("n_lines"),
            *(
                count_if(line_category == i).alias(name)
                for i, name in enumerate(count_cols)
            ),
            F.min(measured_at).alias("first_ts"),
            F.max(measured_at).alias("last_ts"),
        )
    )
    is_read = _is_log_file() & col("readable")
    return file_stats.select(
        *FILE_KEY,
        when(is_read, "read")
        .when(_is_log_file(), "corrupt")
        .otherwise("ignored")
        .alias("outcome"),
        "n_lines",
        *(when(is_read, col(name)).otherwise(0).alias(name) for name in count_cols),
        *(when(is_read, col(name)).alias(name) for name in ("first_ts", "last_ts")),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return the files that duplicate measurements from an ``original``: a file of the same city earlier in name order.

    Each file is compared only with the first file containing each measurement, which avoids pairwise comparison.
    """
    measurement_key = ["city", "sensor_id", "ts", "metric", "value"]
    counts_per_file = (
        parse_lines(lines.filter(_is_log_file()))
        .filter(_is_measurement())
        .groupBy(*measurement_key, "file_name")
        .count()
    )
    first_file = F.min("file_name").over(Window.partitionBy(measurement_key))
    is_duplicate = col("first_holder") != col("file_name")
    return (
        counts_per_file.withColumn("first_holder", first_file)
        .groupBy(FILE_KEY)
        .agg(
            F.min("first_holder").alias("original"),
            F.sum("count").alias("n_measurements"),
            F.sum(when(is_duplicate, col("count"))).alias("n_copied"),
        )
        .filter(col("n_copied") > 0)
    )


def pivot_metrics(measurements: DataFrame) -> DataFrame:
    """Pivot to one row per city and timestamp, averaging each metric over all devices."""
    return measurements.groupBy("city", "ts").agg(
        *_metric_means(), count("*").alias("n_measurements")
    )


def digest(lines: DataFrame) -> DataFrame:
    """Aggregate the archive in a single pass into the input for ``build_daily_history`` and ``files_found``.

    Daily values are means of per-timestamp means, so each timestamp has equal weight regardless of device count.
    """
    parsed = parse_lines(lines.filter(_is_log_file())).withColumn(
        "ts", when(_is_measurement(), col("ts"))
    )
    timestamp_and_file_stats = parsed.groupingSets(
        [["city", "ts"], FILE_KEY], *FILE_KEY, "ts"
    ).agg(bool_or("is_full").alias("readable"), *_metric_means())
    return timestamp_and_file_stats.groupBy(*FILE_KEY, to_date("ts").alias("day")).agg(
        bool_or("readable").alias("readable"),
        *(avg(metric).alias(metric) for metric in METRICS),
    )


def files_found(log_digest: DataFrame) -> DataFrame:
    """Return ``city, file_name, readable`` for every log file in the output of ``digest``."""
    return log_digest.filter(col("file_name").isNotNull()).select(*FILE_KEY, "readable")


def build_daily_history(log_digest: DataFrame) -> DataFrame:
    """Build one cleaned reading per day, timestamped at midnight, from each city's first measurement to its last."""
    daily_readings = clean_days(log_digest.filter(col("day").isNotNull()))
    return conform_to_schema(
        daily_readings.withColumn("ts", col("day").cast("timestamp_ntz")),
        HISTORY_SOURCE,
    )


def sum_by_timestamp(measurements: DataFrame) -> DataFrame:
    """Compute the sum ``<metric>`` and count ``n_<metric>`` per city and timestamp, for incremental aggregation."""
    metric_values = {
        metric: when(col("metric") == metric, col("value")) for metric in METRICS
    }
    return measurements.groupBy("city", "ts").agg(
        *(F.sum(value).alias(metric) for metric, value in metric_values.items()),
        *(count(value).alias(f"n_{metric}") for metric, value in metric_values.items()),
    )


def daily_means_from_sums(partial_sums: DataFrame) -> DataFrame:
    """Compute daily means of per-timestamp means from ``sum_by_timestamp`` rows with an added ``day`` column.

    The input may have any number of rows per timestamp.
    """
    per_timestamp = partial_sums.groupBy("city", "day", "ts").agg(
        *(
            try_divide(F.sum(metric), F.sum(f"n_{metric}")).alias(metric)
            for metric in METRICS
        ),
        sum(F.sum(f"n_{metric}") for metric in METRICS).alias("n"),
    )
    means = (avg(metric).alias(metric) for metric in METRICS)
    return per_timestamp.groupBy("city", "day").agg(
        *means, F.sum("n").alias("n_measurements")
    )


def history_keys(measurements: DataFrame) -> DataFrame:
    """Return the ``city, ts`` keys that ``build_daily_history`` would produce, without computing metric values."""
    date_ranges = measurements.groupBy("city").agg(
        sequence(to_date(F.min("ts")), to_date(F.max("ts"))).alias("days")
    )
    return date_ranges.select(
        "city", explode(col("days").cast("array<timestamp_ntz>")).alias("ts")
    )


def _metric_range_stats(metric: str) -> Column:
    """Build a struct of one metric's range statistics from a wide daily row."""
    return struct(
        lit(metric).alias("metric"),
        "day",
        col(f"n_{metric}").alias("n_measurements"),
        col(f"n_outside_{metric}").alias("n_outside"),
        col(metric).alias("daily_mean"),
        (~in_range(metric, metric)).alias("masked"),
        col(f"inside_{metric}").alias("inside_mean"),
    )


def find_days_with_spikes(measurements: DataFrame) -> DataFrame:
    """Return days with out-of-range raw values, the daily mean with and without them, and whether it is masked.

    Devices log several metrics at once, so both shuffles use wide rows: one per timestamp, then one per day.
    The rows count out-of-range rather than in-range values, as that count is almost always zero and compresses well.
    """
    metric_values = {
        metric: when(col("metric") == metric, col("value")) for metric in METRICS
    }
    per_timestamp = measurements.groupBy("city", "ts").agg(
        *(F.sum(value).alias(name) for name, value in metric_values.items()),
        *(
            F.sum(when(in_range(value, name), value)).alias(f"inside_{name}")
            for name, value in metric_values.items()
        ),
        *(count(value).alias(f"n_{name}") for name, value in metric_values.items()),
        *(
            count_if(~in_range(value, name)).alias(f"n_outside_{name}")
            for name, value in metric_values.items()
        ),
    )
    n_in_range = {name: col(f"n_{name}") - col(f"n_outside_{name}") for name in METRICS}
    daily_stats = per_timestamp.groupBy("city", to_date("ts").alias("day")).agg(
        *(avg(try_divide(name, f"n_{name}")).alias(name) for name in METRICS),
        *(
            avg(try_divide(f"inside_{name}", n_in_range[name])).alias(f"inside_{name}")
            for name in METRICS
        ),
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in METRICS),
        *(F.sum(f"n_outside_{name}").alias(f"n_outside_{name}") for name in METRICS),
    )
    return daily_stats.select(
        "city", inline(array(*map(_metric_range_stats, METRICS)))
    ).filter(col("n_outside") > 0)
