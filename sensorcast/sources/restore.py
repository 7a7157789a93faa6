"""Restore feeds that were archived as tables into the folders that ``sensorcast.sources.feeds`` reads.

Logs and deliveries are written as one bundle per task to avoid the small files problem. Creating, committing and
listing a file for each would cost far more than writing the data, and much of that work is single-threaded.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from sensorcast.runtime import repartition_for_parallelism
from sensorcast.sources.feeds import BUNDLES_DIR
from sensorcast.sources.schemas import API_RESPONSES


def _escape_name(column: str) -> Column:
    escaped = coalesce(col(column).cast("string"), lit(""))
    for char in "%\t\r\n\N{BYTE ORDER MARK}":
        escaped = replace(escaped, lit(char), lit(quote(char)))
    return escaped


def _write_bundles(
    df: DataFrame, id_col: str, text: Column, folder: str, compression: str | None
) -> None:
    """Write each line of ``text`` prefixed with its row's city and ``id_col``. A row's lines stay contiguous."""
    prefix = concat(_escape_name("city"), lit("\t"), _escape_name(id_col), lit("\t"))
    prefixed_df = df.select(
        prefix.alias("label"), coalesce(text, lit("")).alias("text")
    )
    prefix, text = col("label"), col("text")
    joined_lines = call_function(
        "array_join", split(text, r"\r\n|\r|\n"), concat(lit("\n"), prefix)
    )
    lines = when(text.contains("\n") | text.contains("\r"), joined_lines).otherwise(
        text
    )
    prefixed_df.select(concat(prefix, lines)).write.mode("append").text(
        f"{folder}/{BUNDLES_DIR}", compression
    )


def write_log_folder(
    lines_df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write raw log lines to bundles without a shuffle. Line order is not guaranteed."""
    _write_bundles(lines_df, "file_name", col("line"), folder, compression)


def write_gap_folder(
    deliveries_df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write each gap-fill delivery to a single bundle, stripping the byte order mark as a file read would."""
    text = regexp_replace("csv_text", "^\N{BYTE ORDER MARK}", "")
    _write_bundles(
        repartition_for_parallelism(deliveries_df, ["city", "file_id"]),
        "file_id",
        text,
        folder,
        compression,
    )


def write_responses(responses_df: DataFrame, folder: str) -> None:
    """Append responses to the landing folder as JSON lines."""
    envelopes_df = responses_df.select(API_RESPONSES.columns)
    envelopes_df.write.mode("append").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(folder)
