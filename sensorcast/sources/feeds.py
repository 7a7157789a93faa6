"""Batch and streaming readers for the three file-based feeds.

* Sensor logs: ``<folder>/city=<name>/*.csv``, or an unpartitioned folder for a single city. A log may also be a
  ``file_name=<name>.csv`` partition folder of part files written by Spark.
* Gap-fill deliveries: ``<folder>/city=<name>/file_id=<number>/<one file>``, or individual files for a single city.
* Weather API responses: JSON lines in a landing folder, one envelope per response.

Multiple logs or deliveries can be bundled into text files in ``<folder>/bundles``, next to the city partitions. Each
bundle line is ``<city> TAB <log name or delivery number> TAB <raw line>``. All lines of a delivery must be in the
same bundle, in order.

Names in bundles and partition values may be percent-encoded. Other subfolders are ignored, and a missing or empty
folder yields an empty DataFrame.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    instr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from sensorcast.runtime import materialize_with_stats
from sensorcast.settings import LOG_SUFFIX
from sensorcast.sources import files
from sensorcast.sources.schemas import API_RESPONSES, Layout
from sensorcast.sources.warehouse import StoredTable

BUNDLES_DIR = "bundles"

_LOG_LINES_SCHEMA = "city string, file_name string, line string"
_GAP_FILE_SCHEMA = "file_id bigint, city string, file_name string"
_GAP_LINES_SCHEMA = (
    f"{_GAP_FILE_SCHEMA}, block_start bigint, line_id bigint, line string"
)
_ENVELOPE_SCHEMA = f"{API_RESPONSES.schema}, unreadable string"
_ENVELOPE_OPTIONS = {"columnNameOfCorruptRecord": "unreadable"}
_FILE_URI_COLUMN = "_metadata.file_path"

# Spark's placeholder for an empty partition value in a folder name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _url_decode(value: Column) -> Column:
    decoded = try_url_decode(replace(value, lit("+"), lit("%2B")))
    return coalesce(when(value.contains("%"), decoded), value)


def _parse_partition_value(folder: Column, key: str) -> Column:
    """Parse a ``<key>=<value>`` URI segment. Decode twice because the URI re-encodes the escaped folder name."""
    value = _url_decode(_url_decode(substr(folder, lit(len(key) + 2))))
    return when(folder == f"{key}={_HIVE_DEFAULT_PARTITION}", "").otherwise(value)


def _relative_path(
    spark: SparkSession, folder: str, uri_col: str = _FILE_URI_COLUMN
) -> Column:
    """Return the file URI relative to ``folder``. Filters on it prune files before Spark opens them."""
    prefix = files.get_uri_path(spark, folder).rstrip("/") + "/"
    return substr(uri_col, instr(uri_col, prefix) + len(prefix))


def _is_bundle_file(spark: SparkSession, folder: str) -> Column:
    return substring_index(_relative_path(spark, folder), "/", 1) == BUNDLES_DIR


def _parse_bundle_lines(lines_df: DataFrame, id_col: str) -> DataFrame:
    """Split each bundle line into ``city``, the log or delivery identifier ``id_col``, and the raw ``line``."""
    city, source_id, line = (get("fields", i) for i in range(3))
    fields_df = lines_df.withColumn("fields", split("line", "\t", 3))
    return fields_df.withColumns(
        {"city": _url_decode(city), id_col: _url_decode(source_id), "line": line}
    ).drop("fields")


def _extract_log_lines(
    text_df: DataFrame, folder: str, city: str | None, uri_col: str = _FILE_URI_COLUMN
) -> DataFrame:
    path = _relative_path(text_df.sparkSession, folder, uri_col)
    suffix = re.escape(LOG_SUFFIX)
    city_pattern = "city=[^/]*/" if city is None else ""
    logs_df = text_df.filter(
        path.rlike(rf"^{city_pattern}([^/]*{suffix}|file_name=[^/]*{suffix}/[^/]+)$")
    )
    segments_df = logs_df.select(
        split(path, "/").alias("steps"), col("value").alias("line")
    )
    depth = int(city is None)
    log_name = get("steps", depth)
    is_part_file = size("steps") > depth + 1
    return segments_df.select(
        (
            _parse_partition_value(get("steps", 0), "city")
            if city is None
            else lit(city)
        ).alias("city"),
        when(is_part_file, _parse_partition_value(log_name, "file_name"))
        .otherwise(_url_decode(log_name))
        .alias("file_name"),
        "line",
    )


def _extract_all_log_lines(
    text_df: DataFrame, folder: str, city: str | None
) -> DataFrame:
    """Extract lines from standalone log files, and also from bundles when ``city`` is None."""
    lines_df = _extract_log_lines(text_df, folder, city)
    if city is not None:
        return lines_df
    bundled_df = text_df.filter(_is_bundle_file(text_df.sparkSession, folder)).select(
        col("value").alias("line")
    )
    is_log = substring_index("line", "\t", 2).endswith(LOG_SUFFIX)
    return lines_df.unionByName(
        _parse_bundle_lines(bundled_df.filter(is_log), "file_name")
    )


def read_log_folder(
    spark: SparkSession, folder: str, city: str | None = None, padded: bool = False
) -> DataFrame:
    """Read logs as ``city, file_name, line`` from a city-partitioned folder, or a single ``city``'s folder.

    ``padded`` adds a blank line per file so that zero-byte files also appear in the result.
    """
    if not files.exists(spark, folder):
        return files.empty_dataframe(spark, _LOG_LINES_SCHEMA)
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    lines_df = _extract_all_log_lines(text_df, folder, city)
    if not padded:
        return lines_df
    return lines_df.union(
        _extract_log_lines(
            files.list_input_files(text_df).withColumn("value", lit("")),
            folder,
            city,
            "uri",
        )
    )


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its file ``uri`` and its sort keys within the file: ``block_start, line_id``."""
    return text_df.select(
        col(_FILE_URI_COLUMN).alias("uri"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
    )


def read_gap_files(spark: SparkSession, paths: Sequence[str], city: str) -> DataFrame:
    """Read one city's gap-fill files in a single scan, assigning ``file_id`` in input order.

    A missing file yields one row with a null line. The schema matches ``read_gap_folder``.
    """
    paths = list(map(str, paths))
    uri_by_path = {
        path: files.uri(spark, path) for path in paths if files.exists(spark, path)
    }
    for path in uri_by_path:
        if files.is_folder(spark, path):
            raise ValueError(f"{path} is a folder; name its files one by one.")
    file_rows = [
        (file_id, city, path, uri_by_path.get(path))
        for file_id, path in enumerate(paths, start=1)
    ]
    # Normalize the join key: Hadoop formats a URI without a host as either file:/a or file:///a.
    normalized_uri = regexp_replace("uri", "^([^:/]+):///", "$1:/")
    manifest = materialize_with_stats(
        spark.createDataFrame(file_rows, f"{_GAP_FILE_SCHEMA}, uri string").withColumn(
            "uri", normalized_uri
        )
    )
    padding_df = manifest.rows.withColumn(
        "line", when(col("uri").isNotNull(), "")
    ).drop("uri")
    lines_df = files.empty_dataframe(spark, _GAP_LINES_SCHEMA)
    if distinct_paths := list(
        {uri: path for path, uri in uri_by_path.items()}.values()
    ):
        indexed_df = _with_line_positions(spark.read.text(distinct_paths)).withColumn(
            "uri", normalized_uri
        )
        lines_df = indexed_df.join(manifest.lookup, "uri").select(lines_df.columns)
    return lines_df.unionByName(padding_df, allowMissingColumns=True)


def read_gap_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read gap-fill deliveries for all cities as ``file_id, city, file_name, block_start, line_id, line``.

    Large files are split into blocks across tasks. A blank line is added per file so that empty files also appear.
    """
    if not files.exists(spark, folder):
        return files.empty_dataframe(spark, _GAP_LINES_SCHEMA)

    def is_delivery_file(uri_col: str) -> Column:
        return _relative_path(spark, folder, uri_col).rlike(
            "^city=[^/]*/file_id=-?[0-9]+/[^/]+$"
        )

    text_df = spark.read.text(folder, recursiveFileLookup=True)
    padding_df = (
        files.list_input_files(text_df)
        .filter(is_delivery_file("uri"))
        .withColumn("line", lit(""))
    )
    lines_df = _with_line_positions(
        text_df.filter(is_delivery_file(_FILE_URI_COLUMN))
    ).unionByName(padding_df, allowMissingColumns=True)
    city, file_id, file_name = (get("steps", i) for i in range(3))
    standalone_df = lines_df.withColumn(
        "steps", split(_relative_path(spark, folder, "uri"), "/")
    ).select(
        _parse_partition_value(file_id, "file_id").try_cast("bigint").alias("file_id"),
        _parse_partition_value(city, "city").alias("city"),
        _url_decode(file_name).alias("file_name"),
        "block_start",
        "line_id",
        "line",
    )
    bundled_df = _parse_bundle_lines(
        _with_line_positions(text_df.filter(_is_bundle_file(spark, folder))), "file_id"
    ).withColumns(
        {
            "file_id": col("file_id").try_cast("bigint"),
            "file_name": _url_decode(substring_index("uri", "/", -1)),
        }
    )
    return standalone_df.union(
        bundled_df.filter(col("file_id").isNotNull()).select(standalone_df.columns)
    )


def read_gap_deliveries(
    spark: SparkSession, paths: str | Sequence[str], city: str | None = None
) -> DataFrame:
    """Call ``read_gap_files`` if ``city`` is given, otherwise ``read_gap_folder`` on a single folder."""
    paths = [paths] if isinstance(paths, str) else paths
    if city is not None:
        return read_gap_files(spark, paths, city)
    if len(paths) != 1:
        raise ValueError("Name the city that these files belong to.")
    return read_gap_folder(spark, paths[0])


def _envelopes_to_responses(envelopes_df: DataFrame) -> DataFrame:
    """Select the response columns, keeping corrupt records for quarantine with a null ID and the raw line as body."""
    return envelopes_df.withColumns(
        {
            "response_id": when(col("unreadable").isNull(), col("response_id")),
            "body": coalesce("unreadable", "body"),
        }
    ).select(API_RESPONSES.columns)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, folder):
        return files.empty_dataframe(spark, API_RESPONSES.schema)
    return _envelopes_to_responses(
        spark.read.schema(_ENVELOPE_SCHEMA).options(**_ENVELOPE_OPTIONS).json(folder)
    )


def _file_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    """Create a file stream reader with an effectively unlimited ``maxFileAge``.

    By default Spark ignores files more than a week older than the newest one, which would skip restored archives.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_log_stream(
    spark: SparkSession,
    folder: str,
    city: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_log_folder``. Each new file is processed once."""
    reader = _file_stream_reader(spark, "value string", max_files)
    return _extract_all_log_lines(
        reader.text(folder, recursiveFileLookup=True), folder, city
    )


def read_response_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Streaming version of ``read_responses``. Each new file is processed once."""
    return _envelopes_to_responses(
        _file_stream_reader(spark, _ENVELOPE_SCHEMA, max_files)
        .options(**_ENVELOPE_OPTIONS)
        .json(folder)
    )


def read_table_stream(
    spark: SparkSession, folder: str, layout: Layout, max_files: int | None = None
) -> DataFrame:
    """Stream the rows appended to a folder of Parquet files."""
    return _file_stream_reader(spark, layout.schema, max_files).parquet(folder)


def read_change_stream(
    table: StoredTable, max_files: int | None = None, with_upserts: bool = False
) -> DataFrame:
    """Stream the rows appended to a warehouse table. Compaction does not cause rows to be reprocessed."""
    reader = _file_stream_reader(table.spark, table.layout.schema, max_files)
    return reader.parquet(table.arrivals(with_upserts), recursiveFileLookup=True)
