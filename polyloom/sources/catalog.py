"""Spark SQL helpers for databases, published tables, parameterised statements and table functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from polyloom.sources.filesystem import Folder, join_path
from polyloom.sources.records import Schema, to_struct_type, from_records
from polyloom.sources.table import Table
from polyloom.sources.versions import parse_partition_values

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DESCRIPTION_SCHEMA = """
    table_name string, column_name string, column_position int, data_type string, is_partition boolean,
    row_count bigint"""


class Database:
    """A Spark catalog database, created if missing, that stores its tables as `Table` folders under its location.

    Published tables are ordinary catalog entries, so SHOW TABLES, DESCRIBE, USE and DROP work on them.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {quote_sql_string(location)}"
        )

    def create_table(
        self,
        name: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Open a Parquet table, creating an empty one if it does not exist."""
        return Table(
            self.spark, join_path(self.location, name), partition_by, sort_by
        ).create(schema)

    def publish(self, name: str, table: Table) -> None:
        """Register the current files of a compacted Parquet table as an external catalog table.

        Only the catalog entry is replaced; data files are untouched. Publishing under a second name creates an alias.
        """
        if table.partitions(more_pieces_than=1):
            raise ValueError("only a compacted Parquet table can be published")
        target = f"{identifier(self.name)}.{identifier(name)}"
        data_dirs = table.pieces()
        partition_cols = ", ".join(map(identifier, table.partition_by))
        location = table.folder.path(
            data_dirs[0].write if data_dirs and not partition_cols else "_no_rows"
        )
        drop_external_table(self.spark, target)
        self.spark.sql(
            f"CREATE TABLE {target} ({table.read().schema.toDDL()}) USING parquet "
            f"{f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} LOCATION {quote_sql_string(location)}"
        )
        if partition_cols and data_dirs:
            partition_clauses = (
                f"{_format_partition_spec(p.partition)} LOCATION {quote_sql_string(table.folder.path(*p))}"
                for p in data_dirs
            )
            self.spark.sql(f"ALTER TABLE {target} ADD {' '.join(partition_clauses)}")


class StagingDatabase:
    """A Spark catalog database that each run loads from scratch in the empty folder `location`.

    Every table and partition is pointed at that folder before it is modified, so TRUNCATE and DROP can only delete
    data loaded by the current run. Files from earlier runs are preserved.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = identifier(name)
        self.location = Folder(spark, location).create_empty()
        self._own: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {quote_sql_string(self.location)}"
        )
        spark.sql(
            f"ALTER DATABASE {self.name} SET LOCATION {quote_sql_string(self.location)}"
        )

    def create_table(
        self, name: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty Parquet table, replacing any existing table with the same name."""
        self.drop_table(name)
        statement = f"CREATE TABLE {self._qualified(name)} ({to_struct_type(schema).toNullable().toDDL()}) USING parquet"
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
        self.spark.sql(statement)
        self._own.add(name)

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.select(*self.read(name).columns).write.insertInto(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self._qualified(name))

    def truncate_table(self, name: str) -> None:
        """Delete all rows from a table created by this run, keeping its schema."""
        if name not in self._own:
            raise ValueError(f"{name} was not created by this run")
        self.spark.sql(f"TRUNCATE TABLE {self._qualified(name)}")

    def drop_table(self, name: str) -> None:
        """Drop a table if it exists, deleting only the data loaded by this run."""
        catalog = self.spark.catalog
        target = self._qualified(name)
        if (
            name not in self._own
            and catalog.tableExists(target)
            and catalog.getTable(target).tableType == "MANAGED"
        ):
            if any(column.isPartition for column in catalog.listColumns(target)):
                for (partition,) in self.spark.sql(
                    f"SHOW PARTITIONS {target}"
                ).collect():
                    location = self._folder(f"{name}/{partition}")
                    self.spark.sql(
                        f"ALTER TABLE {target} {_format_partition_spec(partition)} SET LOCATION {location}"
                    )
            self.spark.sql(f"ALTER TABLE {target} SET LOCATION {self._folder(name)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {target}")
        self._own.discard(name)

    def describe(self) -> DataFrame:
        """Return one row per column of each table in this database, including the table's row count."""
        catalog = self.spark.catalog
        table_names = [
            table.name
            for table in catalog.listTables(self.name)
            if not table.isTemporary
        ]
        columns = [
            (
                name,
                column.name,
                position,
                column.dataType,
                column.isPartition,
                row_count,
            )
            for name, row_count in (
                (name, self.read(name).count()) for name in table_names
            )
            for position, column in enumerate(
                catalog.listColumns(self._qualified(name)), 1
            )
        ]
        return from_records(self.spark, columns, _DESCRIPTION_SCHEMA)

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{identifier(name)}"

    def _folder(self, name: str) -> str:
        return quote_sql_string(join_path(self.location, name))


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")


def run_sql(
    spark: SparkSession,
    text: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
    **views: DataFrame,
) -> DataFrame:
    """Run Spark SQL with `views` registered as temp views. `:name` and `?` parameters are bound, not interpolated."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(
        text,
        args=dict(parameters) if isinstance(parameters, Mapping) else list(parameters),
    )


def create_table_function(
    spark: SparkSession, name: str, parameters: str, query: str, **views: DataFrame
) -> None:
    """Register a query as a temporary SQL table function. `parameters` is a DDL string such as "category STRING"."""
    statement = f"CREATE OR REPLACE TEMPORARY FUNCTION {identifier(name)}({parameters}) RETURNS TABLE RETURN {query}"
    run_sql(spark, statement, {}, **views)


def call_table_function(spark: SparkSession, name: str, *arguments: Any) -> DataFrame:
    """Call a table function with bound arguments and return its result."""
    return run_sql(
        spark,
        f"SELECT * FROM {identifier(name)}({', '.join('?' * len(arguments))})",
        arguments,
    )


def _format_partition_spec(partition: str) -> str:
    values = (
        f"{identifier(column)} = {'NULL' if value == _NULL_PARTITION else quote_sql_string(value)}"
        for column, value in parse_partition_values(partition).items()
    )
    return f"PARTITION ({', '.join(values)})"


def identifier(name: str) -> str:
    """Escape and quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
