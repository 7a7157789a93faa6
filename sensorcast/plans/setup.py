"""Set up a warehouse and register its readings and forecasts tables in the Spark catalog for SQL users."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from sensorcast.sources import files
from sensorcast.sources.warehouse import Warehouse

# Superseded by the sensor_data table.
LEGACY_TABLE = "temperature"


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def set_up(warehouse: Warehouse, database: str) -> None:
    """Create the readings and forecasts tables if missing and drop the legacy table. Existing rows are unchanged.

    The declared ``varchar`` lengths are enforced for both SQL inserts and jobs. Rerun after compacting
    a table to point the catalog at its new location.
    """
    spark = warehouse.spark
    root = files.qualify_path(spark, warehouse.root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION ?", [root]
    )
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(database, LEGACY_TABLE)}")
    for table in (warehouse.readings, warehouse.forecasts):
        table_name = quote_identifier(database, table.layout.name)
        location = files.qualify_path(spark, table.folder)
        files.make_folder(spark, location)
        storage_clause = "USING parquet OPTIONS (recursiveFileLookup true) LOCATION ?"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.layout.ddl}) {storage_clause}",
            [location],
        )
        if table.folder != table.path:
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION ?", [location])
        spark.catalog.refreshTable(table_name)


def describe_columns(spark: SparkSession, database: str) -> DataFrame:
    """Return the data type, row count and non-null count for every column of every table in a database."""

    def describe_table(table_name: str) -> DataFrame:
        df = spark.table(quote_identifier(database, table_name))
        column_stats = (
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(data_type).alias("data_type"),
                count("*").alias("n_rows"),
                count(quote_identifier(column)).alias("n_filled"),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(array(*column_stats).alias("described")).select(
            inline("described")
        )

    table_names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    return reduce(DataFrame.unionByName, map(describe_table, table_names))
