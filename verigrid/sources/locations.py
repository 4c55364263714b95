"""Resolve table locations to Parquet files, Spark catalog tables or database tables.

A location is plain data, so it can come from a JSON file or the command line:

    "s3a://bucket/obs_raw"                                     a Parquet file or folder
    {"table": "weather.obs_raw"}                               a catalog table
    {"url": "jdbc:...", "schema": "...", "table": "...", ...}  the arguments of `JdbcTable`
"""

from collections.abc import Mapping
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.sources import files
from verigrid.sources.folders import FolderTable
from verigrid.sources.jdbc import JdbcTable
from verigrid.sources.periods import Periods
from verigrid.sources.schemas import TableSchema

Location = str | Mapping[str, Any]

# All input tables: a folder with one NAME.parquet per table, or a mapping from table name to location.
DataSource = str | Mapping[str, Location]


class Table(Protocol):
    """Interface for the target table of an incremental load."""

    def recover(self) -> None: ...

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def latest(self, column: str) -> Any: ...

    def append(self, df: DataFrame) -> Any: ...


class CatalogTable:
    """A Spark catalog table. Whether appends are atomic depends on the table format."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    def recover(self) -> None:
        """Do nothing; recovery from an interrupted append is left to the table format."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.table)

    def read(self) -> DataFrame:
        # Streaming micro-batches write through a separate session, leaving this session's file cache stale.
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def latest(self, column: str) -> Any:
        return self.read().agg(F.max(column)).first()[0]

    def append(self, df: DataFrame) -> None:
        if schema := self.table.rpartition(".")[0]:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": schema}
            )
        df.write.mode("append").saveAsTable(self.table)


def open_table(spark: SparkSession, location: Location) -> Table:
    """Return the `Table` for a location. The table need not exist yet."""
    if not isinstance(location, Mapping):
        return FolderTable(spark, location)
    return (JdbcTable if "url" in location else CatalogTable)(spark, **location)


def read_table(spark: SparkSession, location: Location) -> DataFrame:
    """Read the table at any location using its stored schema."""
    if isinstance(location, Mapping):
        return open_table(spark, location).read()
    return files.strict_reader(spark).parquet(str(location))


def read_layout(
    spark: SparkSession,
    location: Location,
    layout: TableSchema,
    periods: Periods | None = None,
) -> DataFrame:
    """Read a table and conform it to a declared schema. The optional `periods` filter is pushed down for JDBC."""
    table = open_table(spark, location)
    if isinstance(table, JdbcTable):
        source_periods = periods and periods._replace(
            column=layout.stored_names(table.columns)[periods.column]
        )
        source_df = table.read(
            source_periods,
            preferTimestampNTZ=str("timestamp_ntz" in layout.columns.values()),
        )
    else:
        source_df = read_table(spark, location)
    return (
        layout.conform(source_df).where(periods.condition())
        if periods
        else layout.conform(source_df)
    )


def get_table_location(data_source: DataSource, name: str) -> Location:
    """Return the location of the named input table."""
    if not isinstance(data_source, Mapping):
        return f"{str(data_source).rstrip('/')}/{name}.parquet"
    if name not in data_source:
        raise ValueError(f"no location is given for the table {name}")
    return data_source[name]
