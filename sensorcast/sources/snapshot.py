"""Read snapshots: read-only folders that store each table as ``<name>.parquet``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorcast.runtime import scratch_path, run_concurrently
from sensorcast.sources.schemas import Layout
from sensorcast.sources.warehouse import StoredTable, Warehouse


def _table_path(data_dir: str, layout: Layout) -> str:
    return f"{data_dir}/{layout.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return spark.read.schema(layout.schema).parquet(_table_path(data_dir, layout))


def read_tables(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> list[DataFrame]:
    return [read_table(spark, data_dir, layout) for layout in layouts]


def open_read_only_table(
    spark: SparkSession, data_dir: str, layout: Layout
) -> StoredTable:
    """Open a snapshot table as a read-only ``StoredTable``."""
    return StoredTable(spark, _table_path(data_dir, layout), layout, read_only=True)


def create_sandbox_warehouse(
    spark: SparkSession,
    data_dir: str,
    copy: Sequence[Layout] = (),
    borrow: Sequence[Layout] = (),
) -> Warehouse:
    """Create a warehouse in the shared scratch folder.

    Tables in ``copy`` are copied so a job can write to them. Tables in ``borrow`` are opened read-only in place.
    """
    read_only_tables = [
        open_read_only_table(spark, data_dir, layout) for layout in borrow
    ]
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), read_only_tables)
    copy_tasks = (
        partial(warehouse.table(layout).append, read_table(spark, data_dir, layout))
        for layout in copy
    )
    run_concurrently(spark, *copy_tasks)
    return warehouse
