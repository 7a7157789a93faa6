"""Load the three feeds into the readings table, keyed by ``(city, ts)``.

Every load first checks for existing keys, then writes each atomic group of rows to a single file.
Imports may be too large for that, so they are fully staged before being appended. An interrupted load is
therefore safe to rerun.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, struct, to_json, when

from sensorcast.operators import exports, gap_files, logs, readings, responses, series
from sensorcast.operators.gap_files import DELIVERY_KEY
from sensorcast.operators.readings import READING_KEY
from sensorcast.plans.results import JobResult, finish
from sensorcast.runtime import cached_on_disk, materialize, materialize_with_stats
from sensorcast.settings import GAP_FILL_SOURCE, HISTORY_SOURCE, LIVE_SOURCE
from sensorcast.sources import feeds, files
from sensorcast.sources.warehouse import StoredTable

_REJECTION_COLUMNS = ["response_id", "city", "received_at", "http_status", "reason"]
_APPENDED_MARKER = "_appended"


class KeyConflict(ValueError):
    """Raised when a batch contains a duplicate key or a key that already exists in the table."""


def _staging_table(table: StoredTable) -> StoredTable:
    """Return the staging table for the latest import. A marker is added to its folder once all rows are appended."""
    layout = replace(table.layout, time=None, key_fixes_time=False, series=())
    return StoredTable(table.spark, f"{table.path}/_imported", layout, table.read_only)


def _append_via_staging(df: DataFrame, table: StoredTable) -> None:
    """Stage and then append rows, so ``_resume_interrupted_import`` can complete a partial multi-file write."""
    (staging := _staging_table(table)).replace(df)
    table.append(df)
    files.make_folder(table.spark, f"{staging.folder}/{_APPENDED_MARKER}")


def _resume_interrupted_import(table: StoredTable) -> DataFrame:
    """Append the missing rows of an interrupted import, if any, and return all of its staged rows."""
    staging = _staging_table(table)
    if staging.folder == staging.path or files.exists(
        table.spark, f"{staging.folder}/{_APPENDED_MARKER}"
    ):
        return files.empty_dataframe(table.spark, table.layout.schema)
    table.append_absent(staging.read())
    files.make_folder(table.spark, f"{staging.folder}/{_APPENDED_MARKER}")
    return staging.read()


def _with_row_json(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "content", to_json(struct("*"), {"timestampNTZFormat": "yyyyMMddHHmmss.SSSSSS"})
    )


def append_batch(
    df: DataFrame, table: StoredTable, on_conflict: str = "error"
) -> JobResult:
    """Append prepared rows, enforcing uniqueness of the table's key.

    With ``error``, any conflict rejects the whole batch. With ``ignore``, existing keys are skipped and exact
    duplicates are dropped, so a batch can be replayed; different rows that share a new key still raise an error.
    If the last import was interrupted, it is completed first and its rows are not treated as conflicts.
    """
    if on_conflict not in ("error", "ignore"):
        raise ValueError(f"on_conflict is 'error' or 'ignore', not {on_conflict!r}.")
    key_columns = list(table.layout.key)
    resumed = _resume_interrupted_import(table)
    typed_rows = df.select(
        [col(name).cast(data_type) for name, data_type in table.layout.types.items()]
    )
    batch = materialize(
        _with_row_json(typed_rows)
        .join(_with_row_json(resumed), "content", "left_anti")
        .drop("content")
    )
    existing_keys = table.matching(batch).select(key_columns)
    if on_conflict == "ignore":
        new_rows = _with_row_json(batch.join(existing_keys, key_columns, "left_anti"))
        batch = materialize(new_rows.dropDuplicates(["content"]).drop("content"))
    conflict = (
        batch.select(key_columns)
        .unionByName(existing_keys)
        .groupBy(key_columns)
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if conflict:
        raise KeyConflict(
            f"{table.layout.name} would hold this key twice: {tuple(conflict)[:-1]}"
        )
    _append_via_staging(batch, table)
    loaded = resumed.unionByName(batch)
    return finish(
        f"append to {table.layout.name}",
        loaded,
        rows_loaded=loaded,
        keys_skipped=existing_keys,
    )


def import_readings(
    export_rows: DataFrame, table: StoredTable, replay: bool | None = None
) -> JobResult:
    """Append exports in ``export_id`` order, and return the appended readings with their export id and row number.

    An entire export is rejected if a row has no timestamp or city or, unless it is a replay, if a key already exists
    or is duplicated. A replay appends its first row for each new key. ``replay`` overrides each export's own replay
    flag. If the last import was interrupted, it is completed first and reported as ``rows_resumed``.
    """
    resumed = _resume_interrupted_import(table)
    export_rows = (
        export_rows if replay is None else export_rows.withColumn("replay", lit(replay))
    )
    with (
        cached_on_disk(exports.partition_by_key(export_rows)) as incoming_rows,
        cached_on_disk(
            exports.build_key_claims(incoming_rows, table.matching(incoming_rows))
        ) as key_claims,
    ):
        invalid_exports = materialize_with_stats(
            exports.find_invalid_exports(key_claims)
        )
        valid_rows = key_claims.join(invalid_exports.lookup, "export_id", "left_anti")
        conflicting_exports = materialize_with_stats(
            exports.find_conflicting_exports(valid_rows.filter("NOT is_stored"))
        )
        accepted_rows = valid_rows.join(
            conflicting_exports.lookup, "export_id", "left_anti"
        )
        loaded = materialize(
            exports.first_reading_per_key(accepted_rows.filter("NOT is_stored"))
        )
    _append_via_staging(loaded, table)
    replayed = export_rows.filter("replay").join(
        invalid_exports.lookup, "export_id", "left_anti"
    )
    skipped = replayed.join(loaded, ["export_id", "row_no"], "left_anti")
    warning_reports = {
        "refused_exports": invalid_exports.rows.union(conflicting_exports.rows)
    }
    return finish(
        "import readings",
        loaded,
        warning_reports,
        rows_loaded=loaded,
        rows_skipped=skipped,
        rows_resumed=resumed,
    )


def load_history(
    archive: str | DataFrame, table: StoredTable, city: str | None = None
) -> JobResult:
    """Load raw sensor logs as clean daily rows. A city with any existing key is fully rejected (``loaded`` is false).

    ``archive`` is a root folder with one subfolder per city, a single ``city``'s folder, or a DataFrame of log lines.
    """
    if not isinstance(archive, DataFrame):
        archive = feeds.read_log_folder(table.spark, archive, city, padded=True)
    log_digest = materialize(logs.digest(archive))
    daily_history = materialize(logs.build_daily_history(log_digest))
    rejected_cities = materialize(
        table.matching(daily_history)
        .groupBy("city")
        .agg(count("*").alias("n_stored_keys"))
    )
    rows = daily_history.join(rejected_cities, "city", "left").select(
        *daily_history.columns, col("n_stored_keys").isNull().alias("loaded")
    )
    table.append(rows.filter("loaded"), unit=["city"])
    log_files = logs.files_found(log_digest)
    warning_reports = {
        "corrupt_files": log_files.filter(~col("readable")).drop("readable"),
        "refused_cities": rejected_cities,
    }
    return finish(
        "load history",
        rows,
        warning_reports,
        files_found=log_files,
        rows_loaded=rows.filter("loaded"),
    )


def _read_gap_records(
    spark: SparkSession, deliveries: str | Sequence[str] | DataFrame, city: str | None
) -> DataFrame:
    """Parse gap-fill records from files on disk, or from a DataFrame in which each file is a single block."""
    if isinstance(deliveries, DataFrame):
        return materialize(gap_files.parse_records(deliveries)).withColumn(
            "block_start", lit(0).cast("bigint")
        )
    return materialize(
        gap_files.parse_lines(feeds.read_gap_deliveries(spark, deliveries, city))
    )


def load_gap_fill(
    deliveries: str | Sequence[str] | DataFrame,
    table: StoredTable,
    city: str | None = None,
) -> JobResult:
    """Load each gap-fill file atomically, in delivery order, without validating its measurement values.

    ``deliveries`` is the delivery folder for all cities, a single ``city``'s file paths, or a DataFrame of files.
    """
    records = _read_gap_records(table.spark, deliveries, city)
    file_statuses = materialize(
        gap_files.validate_files(records, table.matching(records))
    )
    valid_files = file_statuses.filter(col("verdict") == "ok")
    valid_records = records.filter(col("ts").isNotNull()).join(
        valid_files, DELIVERY_KEY, "left_semi"
    )
    overlapping_files = materialize(gap_files.find_overlapping_files(valid_records))
    loaded = materialize(
        readings.conform_to_schema(
            valid_records.join(overlapping_files, DELIVERY_KEY, "left_anti"),
            GAP_FILL_SOURCE,
            ["file_id"],
        )
    )
    table.append(loaded, unit=DELIVERY_KEY)
    overlap_rejections = file_statuses.join(
        overlapping_files, DELIVERY_KEY, "left_semi"
    ).withColumn("verdict", lit("earlier_file"))
    rejected_files = file_statuses.filter(col("verdict") != "ok").unionByName(
        overlap_rejections
    )
    return finish(
        "load gap fill",
        loaded,
        {"refused_files": rejected_files},
        files_found=file_statuses,
        rows_loaded=loaded,
    )


def _parse_responses(raw_responses: DataFrame) -> DataFrame:
    """Parse and materialize the responses, keeping the body only for rows to be quarantined."""
    classified = responses.classify_responses(raw_responses)
    return materialize(
        classified.withColumn("body", when(col("reason").isNotNull(), col("body")))
    )


def _filter_new_readings(live_readings: DataFrame, table: StoredTable) -> DataFrame:
    return materialize(
        live_readings.join(table.matching(live_readings), READING_KEY, "left_anti")
    )


def load_observations(
    raw_responses: str | DataFrame,
    table: StoredTable,
    quarantine: StoredTable | None = None,
) -> JobResult:
    """Append readings from valid responses. Invalid responses and key conflicts are rejected individually.

    ``raw_responses`` is a landing folder of JSON Lines files, or a DataFrame of responses.
    """
    classified = _parse_responses(
        raw_responses
        if isinstance(raw_responses, DataFrame)
        else feeds.read_responses(table.spark, raw_responses)
    )
    loaded = _filter_new_readings(responses.extract_live_readings(classified), table)
    table.append(loaded)
    invalid_responses = responses.get_rejected_responses(classified)
    if quarantine:
        quarantine.append_absent(invalid_responses)
    conflicting_responses = (
        responses.valid(classified).distinct().join(loaded, "response_id", "left_anti")
    )
    rows = loaded.select(table.layout.columns)
    warning_reports = {
        "invalid_responses": invalid_responses.select(_REJECTION_COLUMNS),
        "refused_responses": conflicting_responses,
    }
    return finish("load observations", rows, warning_reports, rows_loaded=rows)


def quarantine_responses(
    raw_responses: DataFrame, quarantine: StoredTable
) -> JobResult:
    """Quarantine each invalid response once, with its original body and rejection reason."""
    invalid_responses = materialize(
        responses.get_rejected_responses(responses.classify_responses(raw_responses))
    )
    quarantine.append_absent(invalid_responses)
    return finish(
        "quarantine responses",
        quarantine.read(),
        {"invalid_responses": invalid_responses.select(_REJECTION_COLUMNS)},
    )


def upsert_responses(raw_responses: DataFrame, table: StoredTable) -> JobResult:
    """Upsert the reading from the latest response for each key. Only changed rows are written and returned."""
    live_readings = materialize(
        responses.extract_live_readings(
            responses.classify_responses(raw_responses), corrections_win=True
        )
    )
    changes = materialize(
        readings.compute_upsert_changes(live_readings, table.matching(live_readings))
    )
    inserted, updated = (
        changes.filter(col("change") == change_type)
        for change_type in ("inserted", "updated")
    )
    table.append(inserted)
    if not updated.isEmpty():
        table.upsert(updated)
    return finish(
        "upsert observations", changes, rows_inserted=inserted, rows_updated=updated
    )


def merge_feeds(
    log_lines: DataFrame,
    deliveries: str | DataFrame,
    raw_responses: DataFrame,
    table: StoredTable,
) -> JobResult:
    """Merge all three feeds at row level: a key conflict drops only that row, not its file or city.

    Precedence is existing rows, then history, then gap-fill records by file and position, then responses by id.
    ``deliveries`` is the delivery folder for all cities, or a DataFrame of files.
    """
    gap_records = gap_files.readable_records(
        _read_gap_records(table.spark, deliveries, city=None)
    )
    feeds_by_source = {
        HISTORY_SOURCE: (logs.build_daily_history(logs.digest(log_lines)), []),
        GAP_FILL_SOURCE: (gap_records, ["file_id", "block_start", "record_no"]),
        LIVE_SOURCE: (
            responses.valid(responses.classify_responses(raw_responses)).distinct(),
            ["response_id"],
        ),
    }
    ranked_feeds = (
        readings.conform_to_schema(
            df.withColumn(
                "place", array(lit(precedence).cast("bigint"), *sort_columns)
            ),
            source,
            ["place"],
        )
        for precedence, (source, (df, sort_columns)) in enumerate(
            feeds_by_source.items()
        )
    )
    incoming_rows = materialize(reduce(DataFrame.unionByName, ranked_feeds))
    new_rows = materialize(
        readings.deduplicate_by_precedence(incoming_rows, "place").join(
            table.matching(incoming_rows), READING_KEY, "left_anti"
        )
    )
    table.append(new_rows)
    rows_by_outcome = {
        "added": new_rows,
        "skipped": incoming_rows.join(new_rows, [*READING_KEY, "place"], "left_anti"),
    }
    reports = {
        f"{source}_rows_{outcome}": df.filter(col("source") == source)
        for source in feeds_by_source
        for outcome, df in rows_by_outcome.items()
    }
    return finish("merge feeds", table.read(), **reports)


def build_series(table: StoredTable, series_table: StoredTable) -> None:
    """Rebuild the daily temperature series from all readings; ``refresh_series`` then updates it incrementally."""
    series_table.replace(series.daily_series(table.read()))


def refresh_series(
    raw_responses: DataFrame, table: StoredTable, series_table: StoredTable
) -> JobResult:
    """Load live responses and upsert only the affected days of the daily series.

    The series is written first, from fully recomputed daily means. If the job is interrupted before the readings
    are appended, a rerun treats them as new and rewrites the same days. Readings loaded by other jobs
    are added to the series only by ``build_series``.
    """
    if series_table.read().isEmpty():
        build_series(table, series_table)
    new_readings = _filter_new_readings(
        materialize(
            responses.extract_live_readings(responses.classify_responses(raw_responses))
        ),
        table,
    )
    observations = series.observed(new_readings)
    affected_day_readings = table.matching(observations, ["city", "day"]).unionByName(
        observations.select(table.layout.columns)
    )
    revised_days = materialize(
        series.compute_revised_days(
            series_table.read(), materialize(series.daily_means(affected_day_readings))
        )
    )
    series_table.upsert(revised_days)
    table.append(new_readings)
    return finish(
        "refresh daily series",
        revised_days,
        rows_loaded=new_readings,
        days_rewritten=revised_days,
    )
