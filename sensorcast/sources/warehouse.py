"""Parquet warehouse with one folder per table, designed so that an interrupted write never corrupts existing data.

Parquet has no keys, updates or transactions, and overwriting a folder in place loses data if the job fails.
Writes therefore only add files:

* ``append`` adds files to the table's folder;
* ``upsert`` writes the changed rows to ``_changes/<n>``, where they supersede older rows with the same key;
* ``replace`` rewrites the whole table to ``_versions/<n>``, which becomes the table's folder.

A numbered folder is committed once it has a ``_SUCCESS`` marker. Each table supports only one writer at a time.

Tables with a time column are partitioned by month, e.g. ``month=2024-03``. Rows that must be written atomically but
span several months share one file in a partition named after the latest month, e.g. ``month=until-2024-03``.
"""

import secrets
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    date_format,
    length,
    lit,
    max_by,
    raise_error,
    struct,
    to_date,
    when,
)

from sensorcast.functions.values import is_finite
from sensorcast.runtime import estimate_byte_size, fits_broadcast
from sensorcast.settings import CITY_TEMPERATURE, Model
from sensorcast.sources import files, schemas
from sensorcast.sources.schemas import Layout

# Tables up to this size are joined directly; estimating the other side's size would cost more than it saves.
SMALL_TABLE_BYTES = 8 << 20

# Spark can skip Parquet row groups by date but not by timestamp_ntz, so files also store each row's date.
_DAY = "stored_day"
_REVISION = "stored_revision"

# ``append`` and ``replace`` use different partition columns so that streams do not reprocess rewritten rows.
_MONTH = "month"
_REWRITTEN_MONTH = "rewritten_month"
_UNTIL, _UNDATED = "until-", "none"

_MAX_SUMMARY_FILES = 64

# Marks a revision that contains the latest rows of all earlier revisions, so reads can skip those.
_MERGED = "_merged"
# Compact a table once its upserts reach this fraction of the base data size in bytes.
_REWRITE_SHARE = 0.1


def _month_partition_value(time: str) -> Column:
    return date_format(to_date(time).cast("timestamp_ntz"), "yyyy-MM")


def _partition_in_range(
    partition: str,
    first_day: date | None,
    last_day: date | None,
    months: Collection[str] | None,
) -> bool:
    partition_value = partition.partition("=")[2]
    first_month, last_month = (
        day.isoformat()[:7] for day in (first_day or date.min, last_day or date.max)
    )
    if len(month := partition_value.removeprefix(_UNTIL)) != len(first_month):
        return True
    if partition_value.startswith(_UNTIL):
        return first_month <= month
    return first_month <= month <= last_month and (months is None or month in months)


class StoredTable:
    """A Parquet table with snapshot reads: a DataFrame read from it is unaffected by later writes."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, read_only: bool = False
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self.read_only = read_only

    @property
    def folder(self) -> str:
        """The current data folder: the latest committed version, or the table root if there is none."""
        return next(self._complete_in(f"{self.path}/_versions"), self.path)

    def arrivals(self, with_upserts: bool = False) -> str:
        """Return a glob matching every file ever appended. These files never move, and rewrites add no matches."""
        patterns = [
            "*.parquet",
            f"{_MONTH}=*",
            *(["_changes/*"] if with_upserts else []),
        ]
        return (
            self.path
            + "/{"
            + ",".join(
                prefix + pattern
                for prefix in ("", "_versions/*/")
                for pattern in patterns
            )
            + "}"
        )

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to an inclusive date range.

        Rows with a null time are kept. Partitions outside the range are pruned before file listing.
        """
        return self._read(first_day, last_day)

    def matching(
        self, batch_df: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``batch_df`` on ``join_keys``, which default to the primary key.

        ``day`` can be used to join on the date of the time column. Large tables are pruned to the batch's months, so
        a late row adds only one month to the scan. A batch estimated to be small is broadcast to avoid shuffling
        the stored rows.
        """
        join_keys = list(join_keys or self.layout.key)
        time_col = self.layout.time
        lookup_cols = (
            [*join_keys, time_col]
            if self.layout.key_fixes_time and set(self.layout.key) <= set(join_keys)
            else join_keys
        )
        lookup_df = batch_df.select(lookup_cols).distinct()
        date_range = (None, None)
        months = None
        if self._is_large():
            date_cols = [
                name for name in (time_col, "day") if time_col and name in lookup_cols
            ][:1]
            bounds = [
                agg_fn(to_date(name)) for name in date_cols for agg_fn in (F.min, F.max)
            ]
            size_bytes, *date_stats = lookup_df.agg(
                estimate_byte_size(lookup_df),
                *bounds,
                *map(collect_set, map(_month_partition_value, date_cols)),
            ).first()
            if date_cols:
                date_range = [day or date.max for day in date_stats[:2]]
                months = set(date_stats[2])
            lookup_df = (
                broadcast(lookup_df) if fits_broadcast(size_bytes) else lookup_df
            )
        stored_df = self._read(*date_range, months)
        if time_col and "day" in join_keys:
            stored_df = stored_df.withColumn("day", to_date(time_col))
        return stored_df.join(lookup_df, join_keys, "left_semi").select(
            self.layout.columns
        )

    def last_days(self, keys: Sequence[str]) -> DataFrame:
        """Return an upper bound on the latest date with a finite value for each measure, grouped by ``keys``.

        If the layout defines ``series``, these dates are recorded before every write, which avoids a table scan.
        """
        if (
            self.read_only
            or not self.layout.series
            or not set(keys) <= set(self.layout.series)
        ):
            return self._last_days_in(self.read(), keys)
        external_paths = [
            path
            for path in self._parts(self.folder)
            if "=" not in path.rpartition("/")[2]
        ]
        summary_df = (
            self._summary()
            .read()
            .drop(*(name for name in self.layout.series if name not in keys))
        )
        last_days_df = summary_df.unionByName(
            self._last_days_in(self._scan(external_paths), keys)
        )
        return last_days_df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in self.layout.measures)
        )

    def append(self, df: DataFrame, unit: Sequence[str] = ()) -> None:
        """Append rows. Rows with the same ``unit`` values share one file, so each group is written atomically."""
        self._write_months(df, self.folder, _MONTH, unit)

    def append_absent(self, df: DataFrame, unit: Sequence[str] = ()) -> None:
        """Idempotently append rows whose ``unit`` values (by default the primary key) are not yet in the table."""
        join_keys = list(unit or self.layout.key)
        self.append(
            df.join(
                self.matching(df, join_keys).select(join_keys), join_keys, "left_anti"
            ),
            unit,
        )

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or update rows by key, without rewriting other rows."""
        changes_dir = f"{self.folder}/_changes"
        revision = self._next_number(changes_dir)
        self._note_last_days(df := self._conformed(df))
        df = df.sortWithinPartitions(_DAY) if self.layout.time else df
        self._write(
            df.withColumn(_REVISION, lit(revision)), f"{changes_dir}/{revision:09d}"
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Readers see the previous version until the write commits."""
        versions_dir = f"{self.path}/_versions"
        self._write_months(
            df,
            f"{versions_dir}/{self._next_number(versions_dir):09d}",
            _REWRITTEN_MONTH,
        )

    def compact(self) -> None:
        """Merge any upserts with the base data into a new table version."""
        if files.list_folder(self.spark, f"{self.folder}/_changes"):
            self.replace(self.read())

    def merge_upserts(self, min_upserts: int) -> None:
        """Merge the upserts into one revision once there are at least ``min_upserts``, to keep reads cheap.

        Only changed rows are rewritten, unless the upserts reach ``_REWRITE_SHARE`` of the base data size, which
        triggers a full compaction.
        """
        folder = self.folder
        revisions = list(self._revisions(folder))
        if len(revisions) < min_upserts:
            return
        base_paths = [
            f"{folder}/{name}"
            for name in files.list_folder(self.spark, folder)
            if not name.startswith("_")
        ]
        upsert_bytes, base_bytes = (
            sum(files.get_size_bytes(self.spark, path) for path in paths)
            for paths in (revisions, base_paths)
        )
        if upsert_bytes >= _REWRITE_SHARE * base_bytes:
            return self.compact()
        self.upsert(self._newest(self._scan(revisions)))
        files.make_folder(self.spark, f"{next(self._revisions(folder))}/{_MERGED}")

    def _read(
        self,
        first_day: date | None,
        last_day: date | None,
        months: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a date range with upserts applied. If ``months`` is given, other months may be pruned."""
        key = list(self.layout.key)
        columns = self.layout.columns
        folder = self.folder
        base_df = self._scan(
            self._parts(folder, first_day, last_day, months), first_day, last_day
        ).select(columns)
        revisions = list(self._revisions(folder))
        if not revisions:
            return base_df
        changes_df = self._scan(revisions, first_day, last_day)
        return self._newest(changes_df).unionByName(
            base_df.join(changes_df, key, "left_anti")
        )

    def _revisions(self, folder: str) -> Iterator[str]:
        """Yield committed upsert folders, newest first, stopping after the latest merged revision."""
        for revision in self._complete_in(f"{folder}/_changes"):
            yield revision
            if files.exists(self.spark, f"{revision}/{_MERGED}"):
                return

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.layout.columns), _REVISION)
        return (
            changes.groupBy(*self.layout.key)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    def _parts(
        self,
        folder: str,
        first_day: date | None = None,
        last_day: date | None = None,
        months: Collection[str] | None = None,
    ) -> list[str]:
        """List the paths to scan for a date range: matching partitions and unpartitioned files from SQL users."""
        if self.read_only or self.layout.time is None:
            return (
                [folder] if self.read_only or files.exists(self.spark, folder) else []
            )
        visible_names = (
            name
            for name in files.list_folder(self.spark, folder)
            if not name.startswith(("_", "."))
        )
        return [
            f"{folder}/{name}"
            for name in visible_names
            if _partition_in_range(name, first_day, last_day, months)
        ]

    def _is_large(self) -> bool:
        folder = self.folder
        sizes = (
            files.get_size_bytes(self.spark, path)
            for path in [*self._parts(folder), f"{folder}/_changes"]
        )
        return any(total > SMALL_TABLE_BYTES for total in accumulate(sizes))

    def _summary(self) -> "StoredTable":
        series = self.layout.series
        types = self.layout.types
        columns = [
            *(f"{name} {types[name]}" for name in series),
            *(f"{name} date" for name in self.layout.measures),
        ]
        layout = Layout("last_days", ", ".join(columns), key=series)
        return StoredTable(
            self.spark, f"{self.path}/_last_days", layout, self.read_only
        )

    def _last_days_in(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        day = to_date(self.layout.time)
        return df.groupBy(*keys).agg(
            *(F.max(when(is_finite(c), day)).alias(c) for c in self.layout.measures)
        )

    def _note_last_days(self, df: DataFrame) -> None:
        if series := self.layout.series:
            summary = self._summary()
            summary.append(self._last_days_in(df, series))
            if len(files.list_folder(self.spark, summary.folder)) > _MAX_SUMMARY_FILES:
                summary.replace(self.last_days(series))

    def _complete_in(self, parent_dir: str) -> Iterator[str]:
        """Yield the committed folders in ``parent_dir``, newest first."""
        for name in reversed(files.list_folder(self.spark, parent_dir)):
            if files.exists(self.spark, f"{parent_dir}/{name}/_SUCCESS"):
                yield f"{parent_dir}/{name}"

    def _next_number(self, parent_dir: str) -> int:
        return 1 + max(
            (
                int(name)
                for name in files.list_folder(self.spark, parent_dir)
                if name.isdigit()
            ),
            default=0,
        )

    def _scan(
        self,
        paths: list[str],
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        schema = f"{self.layout.schema}, {_DAY} date, {_REVISION} int"
        if not paths:
            return files.empty_dataframe(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=not self.read_only
        )
        if first_day is None and last_day is None:
            return df
        date_range = [
            lit(day.isoformat()).cast("date")
            for day in (first_day or date.min, last_day or date.max)
        ]
        pushdown_filter, time_filter = (
            day.isNull() | day.between(*date_range)
            for day in (col(_DAY), to_date(self.layout.time))
        )
        return df.filter(pushdown_filter & time_filter)

    def _checked(self, name: str, sql_type: str) -> Column:
        """Cast and validate a column. A null key or an overlong string fails the write, and nothing is stored."""
        value = col(name).cast(sql_type)
        qualified_name = f"{self.layout.name}.{name}"
        if max_length := self.layout.max_lengths.get(name):
            length_error = raise_error(
                f"{qualified_name} exceeds {max_length} characters"
            )
            value = when(length(value) > max_length, length_error).otherwise(value)
        if name in self.layout.key:
            value = coalesce(value, raise_error(f"{qualified_name} must not be null"))
        return value.alias(name)

    def _conformed(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        df = df.select(
            *(
                self._checked(name, sql_type)
                for name, sql_type in self.layout.types.items()
            ),
            *extra_cols,
        )
        return (
            df.withColumn(_DAY, to_date(self.layout.time)) if self.layout.time else df
        )

    def _write_months(
        self, df: DataFrame, folder: str, partition_col: str, unit: Sequence[str] = ()
    ) -> None:
        if self.layout.time is None:
            return self._write(
                self._conformed(df.repartition(*unit) if unit else df), folder
            )
        self._note_last_days(self._conformed(df))
        month = _month_partition_value(self.layout.time)
        if unit:
            first_month, last_month = (
                agg_fn(month).over(Window.partitionBy(*unit))
                for agg_fn in (F.min, F.max)
            )
            month = when(first_month == last_month, last_month).otherwise(
                concat(lit(_UNTIL), last_month)
            )
        df = self._conformed(df, coalesce(month, lit(_UNDATED)).alias(partition_col))
        df = df if unit else df.hint("rebalance", partition_col)
        self._write(df.sortWithinPartitions(partition_col, _DAY), folder, partition_col)

    def _write(
        self, df: DataFrame, folder: str, partition_col: str | None = None
    ) -> None:
        if self.read_only:
            raise PermissionError(f"{self.path} is read-only.")
        options = {
            "maxRecordsPerFile": 0,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            # With a shared attempt ID, Hadoop would also commit files left behind by a killed write.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
        }
        df.write.options(**options).mode("append").parquet(
            folder, partitionBy=partition_col
        )


class Warehouse:
    """The tables under a root folder, plus any external ``borrowed`` tables, scoped to one ``model``.

    All models share the readings. Tables in ``schemas.PER_MODEL`` store rows for the default city temperature model
    in the table folder, and rows for other models in ``_models/<name>``, where ``city`` holds the series name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        borrowed: Sequence[StoredTable] = (),
        model: Model = CITY_TEMPERATURE,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.model = model
        self._borrowed = {table.layout: table for table in borrowed}
        self._definitions = f"{self.root}/_model_definitions/{model.name}"
        if not model.is_default and (
            conflicts := set(files.list_folder(spark, self._definitions))
            - {model.definition}
        ):
            raise ValueError(
                f"{model.name} is a model of {conflicts.pop()}, not of {model.definition}."
            )
        self.readings = self.table(schemas.SENSOR_DATA)
        self.forecasts = self.table(schemas.DAILY_FORECASTS)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.runs = self.table(schemas.TRACKING_RUNS)
        self.backtests = self.table(schemas.KEPT_BACKTESTS)
        self.versions = self.table(schemas.MODEL_VERSIONS)
        self.promotions = self.table(schemas.MODEL_PROMOTIONS)

    def for_model(self, model: Model) -> "Warehouse":
        return Warehouse(self.spark, self.root, list(self._borrowed.values()), model)

    def claim_model_name(self) -> None:
        """Register the model's key and value columns so later jobs cannot reuse its name for different series."""
        if not self.model.is_default:
            files.make_folder(
                self.spark, f"{self._definitions}/{self.model.definition}"
            )

    def table(self, layout: Layout) -> StoredTable:
        path = f"{self.root}/{layout.name}"
        if layout in schemas.PER_MODEL and not self.model.is_default:
            return StoredTable(
                self.spark,
                f"{path}/_models/{self.model.name}",
                layout.predicting(self.model.value),
            )
        return self._borrowed.get(layout) or StoredTable(self.spark, path, layout)

    def of_all_models(self, layout: Layout) -> DataFrame:
        """Union the runs, versions or promotions of all models, adding a ``model_name`` column."""
        models_dir = f"{self.root}/{layout.name}/_models"
        df = self.for_model(CITY_TEMPERATURE).table(layout).read()
        df = df.withColumn("model_name", lit(CITY_TEMPERATURE.name))
        for name in files.list_folder(self.spark, models_dir):
            model_df = StoredTable(self.spark, f"{models_dir}/{name}", layout).read()
            df = df.union(model_df.withColumn("model_name", lit(name)))
        return df
