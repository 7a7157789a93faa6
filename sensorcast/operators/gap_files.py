"""Parse and validate purchased CSV files that backfill gaps in the readings, from whole-file text or from lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from sensorcast.functions.arrays import drop
from sensorcast.functions.text import (
    split_csv_line,
    is_blank,
    parse_number,
    parse_time,
    unquote,
)
from sensorcast.functions.values import with_pushdown_barrier
from sensorcast.operators.claims import find_rejected_batches, find_conflict_sets
from sensorcast.operators.readings import READING_KEY
from sensorcast.runtime import (
    materialize,
    repartition_for_parallelism,
    materialize_with_stats,
)

# The file id sets the load order within a city; ids are not unique across cities.
DELIVERY_KEY = ["file_id", "city"]
FILE_KEY = [*DELIVERY_KEY, "file_name"]

# CSV header names of the timestamp, temperature and humidity columns.
REQUIRED_COLUMNS = ("datetime", "temp", "humidity")

# Errors that make a file unreadable, in order of reporting priority.
VALIDATION_ERRORS = ("missing_file", "missing_column", "bad_time", "bad_number")


def _column_positions(header: Column) -> Column:
    """Return the zero-based index of each required column in a header line, or -1 if it is missing."""
    header_names = transform(split_csv_line(header), unquote)
    return array(
        *(
            zeroifnull(array_position(header_names, name)).cast("int") - 1
            for name in REQUIRED_COLUMNS
        )
    )


def _record_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per data ``line``, with the header ``positions`` of the required columns."""
    text = regexp_replace("csv_text", "^\N{BYTE ORDER MARK}", "")
    records = posexplode_outer(drop(col("lines"), 1)).alias("record_no", "line")
    return (
        files.withColumn(
            "lines", F.filter(split(text, "[\r\n]+"), lambda line: ~is_blank(line))
        )
        .withColumns(
            {
                "absent": col("csv_text").isNull(),
                "positions": _column_positions(get("lines", 0)),
            }
        )
        .select(*FILE_KEY, "absent", "positions", records)
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse files into rows of ``record_no, ts, temperature, humidity`` and ``flaw``, an index into ``VALIDATION_ERRORS``.

    ``files`` has ``file_id, city, file_name, csv_text``. Each file is parsed using its own header, and large files
    are spread across tasks. A file without records yields one row with a null ``record_no``.
    """
    return _parse_record_lines(
        repartition_for_parallelism(_record_lines(files), ["file_id", "record_no"])
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse records as ``parse_records`` does, for files of any size read line by line by ``sources.feeds``.

    Only the headers are aggregated per file. Record order within a file is ``block_start``, then ``record_no``.
    """
    lines = materialize(lines)
    is_non_blank = ~is_blank(col("line"))
    line_order = when(is_non_blank, struct("block_start", "line_id"))
    first_lines = lines.groupBy(struct(*FILE_KEY).alias("file")).agg(
        (count("line") == 0).alias("absent"),
        (count_if(is_non_blank) > 1).alias("has_records"),
        min_by("line", line_order).alias("header"),
        min_by("line_id", line_order).alias("header_id"),
    )
    headers = materialize_with_stats(
        first_lines.withColumn("positions", _column_positions(col("header")))
        .select("file.*", "*")
        .drop("file")
    )
    header_lookup = headers.lookup.withColumn("file", struct(*FILE_KEY)).drop(*FILE_KEY)
    lines_with_header = lines.filter(is_non_blank).join(
        header_lookup, struct(*FILE_KEY) == col("file")
    )
    records = lines_with_header.filter("line_id != header_id").withColumnRenamed(
        "line_id", "record_no"
    )
    return _parse_record_lines(
        records.unionByName(
            headers.rows.filter("NOT has_records"), allowMissingColumns=True
        ),
        "block_start",
    )


def _parse_record_lines(record_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    parsers = {"ts": parse_time, "temperature": parse_number, "humidity": parse_number}
    raw_fields = {
        f"{name}_text": unquote(get("fields", col("positions")[i]))
        for i, name in enumerate(parsers)
    }

    def is_malformed(name: str) -> Column:
        return col(name).isNull() & ~is_blank(col(f"{name}_text"))

    error_code = (
        when(col("absent"), VALIDATION_ERRORS.index("missing_file"))
        .when(array_min("positions") < 0, VALIDATION_ERRORS.index("missing_column"))
        .when(
            col("record_no").isNotNull() & col("ts").isNull(),
            VALIDATION_ERRORS.index("bad_time"),
        )
        .when(
            is_malformed("temperature") | is_malformed("humidity"),
            VALIDATION_ERRORS.index("bad_number"),
        )
    )
    return (
        record_lines.withColumn("fields", split_csv_line("line"))
        .withColumns(raw_fields)
        .select(
            "*",
            with_pushdown_barrier(
                **{name: parse(f"{name}_text") for name, parse in parsers.items()}
            ),
        )
        .select(
            *FILE_KEY,
            *passthrough_cols,
            "record_no",
            *parsers,
            error_code.alias("flaw"),
        )
    )


def readable_records(records: DataFrame) -> DataFrame:
    """Return the records of files that have no validation errors."""
    invalid_files = (
        records.filter(col("flaw").isNotNull()).select(DELIVERY_KEY).distinct()
    )
    return records.filter(col("ts").isNotNull()).join(
        invalid_files, DELIVERY_KEY, "left_anti"
    )


def validate_files(records: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Validate each file independently of the other files.

    ``verdict`` is its highest-priority validation error, otherwise ``repeated_key``, ``stored_key`` or ``ok``.
    """
    per_timestamp = records.groupBy(*FILE_KEY, "ts").agg(
        count("record_no").alias("n"), F.min("flaw").alias("flaw")
    )
    flagged = per_timestamp.join(
        stored_readings.select(*READING_KEY, lit(True).alias("stored")),
        READING_KEY,
        "left",
    )
    verdict = (
        when(F.min("flaw").isNotNull(), lit(list(VALIDATION_ERRORS))[F.min("flaw")])
        .when(F.max("n") > 1, "repeated_key")
        .when(bool_or("stored"), "stored_key")
        .otherwise("ok")
    )
    return flagged.groupBy(FILE_KEY).agg(
        verdict.alias("verdict"),
        F.sum("n").alias("n_records"),
        when(F.min("flaw").isNull(), F.min("ts")).alias("first_ts"),
        when(F.min("flaw").isNull(), F.max("ts")).alias("last_ts"),
    )


def find_overlapping_files(claims: DataFrame) -> DataFrame:
    """Return ``file_id, city`` for each file that shares a key with an earlier accepted file.

    ``claims`` has ``file_id, city, ts`` for files that passed validation. Rejected files do not block later ones.
    """
    conflict_sets = find_conflict_sets(
        claims, READING_KEY, "file_id", yields=lit(False), keep=["city"]
    )
    return find_rejected_batches(conflict_sets, "city").select(
        col("turn").alias("file_id"), "city"
    )
