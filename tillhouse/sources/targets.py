"""Storage targets for the serving tables: a relational database, or a folder used in place of one."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType

from tillhouse.schemas import ServingTable
from tillhouse.sources.location import Location
from tillhouse.sources.table import Table


class ServingTarget(Protocol):
    """Database interface used by the serving jobs. Columns are always matched by name."""

    def read(self, table: ServingTable) -> DataFrame:
        """Read the table into a DataFrame."""

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating the table if it does not exist."""

    def apply(
        self, table: ServingTable, upserts_df: DataFrame, deleted_keys_df: DataFrame
    ) -> None:
        """Upsert `upserts_df` and delete `deleted_keys_df` by primary key."""


class FolderTarget:
    """Stores serving tables as Parquet tables in a folder."""

    def __init__(self, folder: Location):
        self.folder = folder

    def read(self, table: ServingTable) -> DataFrame:
        parquet_table = Table(self.folder / table.name)
        parquet_table.recover()
        return parquet_table.read()

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        Table(self.folder / table.name).overwrite(df.select(*table.columns))

    def apply(
        self, table: ServingTable, upserts_df: DataFrame, deleted_keys_df: DataFrame
    ) -> None:
        Table(self.folder / table.name).merge(upserts_df, table.key, deleted_keys_df)


class DatabaseTarget:
    """Stores serving tables, with primary keys, in a schema of a JDBC database.

    Executors write to a staging table over at most `connections` connections, then a single transaction
    loads its distinct rows into the target. Readers never see a partial load, and task retries create no
    duplicates. `options` are Spark's JDBC options, such as `user` and `password`. The JDBC driver jar must
    be on Spark's classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str = "gold",
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._schema = schema
        self._options = {**(options or {}), "url": url}
        self._connections = connections
        if not self._is_listed():
            self._execute(f"CREATE SCHEMA {schema}")

    def read(self, table: ServingTable) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first date column."""
        table_name = self._qualified(table)
        date_column = next(
            column
            for column, data_type in table.columns.items()
            if isinstance(data_type, DateType)
        )
        min_date, max_date = self._load(
            query=f"SELECT MIN({date_column}) AS first_day, MAX({date_column}) AS last_day FROM {table_name}"
        ).first()
        partition_options = {
            "partitionColumn": date_column,
            "lowerBound": min_date,
            "upperBound": max_date,
            "numPartitions": self._connections,
        }
        return self._load(
            dbtable=table_name, **(partition_options if min_date else {})
        ).to(table.spark_schema)

    def replace(self, table: ServingTable, df: DataFrame) -> None:
        table_name = self._qualified(table)
        if not self._is_listed(table.name):
            self._execute(
                f"CREATE TABLE {table_name} ({_build_column_ddl(table)}, PRIMARY KEY ({', '.join(table.key)}))"
            )
        with self._staged(table, df.withColumn("removed", lit(0))) as staging_table:
            self._execute(
                f"DELETE FROM {table_name}", self._insert(table, staging_table)
            )

    def apply(
        self, table: ServingTable, upserts_df: DataFrame, deleted_keys_df: DataFrame
    ) -> None:
        table_name = self._qualified(table)
        changes_df = upserts_df.withColumn("removed", lit(0)).unionByName(
            deleted_keys_df.withColumn("removed", lit(1)), allowMissingColumns=True
        )
        key_condition = " AND ".join(
            f"staged.{column} = {table_name}.{column}" for column in table.key
        )
        with self._staged(table, changes_df) as staging_table:
            delete_sql = f"DELETE FROM {table_name} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {key_condition})"
            self._execute(delete_sql, self._insert(table, staging_table))

    def _load(self, **options: object) -> DataFrame:
        return (
            self._spark.read.format("jdbc").options(**self._options, **options).load()
        )

    def _qualified(self, table: ServingTable) -> str:
        return f"{self._schema}.{table.name}"

    def _insert(self, table: ServingTable, staging_table: str) -> str:
        columns = ", ".join(table.columns)
        select_sql = f"SELECT DISTINCT {columns} FROM {staging_table} WHERE removed = 0"
        return f"INSERT INTO {self._qualified(table)} ({columns}) {select_sql}"

    @contextmanager
    def _staged(self, table: ServingTable, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self._qualified(table)}_{uuid4().hex[:8]}"
        self._execute(
            f"CREATE TABLE {staging_table} ({_build_column_ddl(table)}, removed int)"
        )
        try:
            writer = df.write.format("jdbc").options(**self._options)
            writer.options(dbtable=staging_table, numPartitions=self._connections).save(
                mode="append"
            )
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _is_listed(self, table_name: str | None = None) -> bool:
        """Return whether the schema exists or, if `table_name` is given, whether that table exists in it."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            if table_name is None:
                return metadata.getSchemas(None, normalize_case(self._schema)).next()
            return metadata.getTables(
                None, normalize_case(self._schema), normalize_case(table_name), None
            ).next()

    def _execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _connection(self) -> closing:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        return closing(
            java.sql.DriverManager.getConnection(self._options["url"], properties)
        )


def open_target(
    spark: SparkSession, uri: str, **database_kwargs: object
) -> ServingTarget:
    """Return a `DatabaseTarget` configured with `database_kwargs` for a JDBC URL, otherwise a `FolderTarget`."""
    if uri.startswith("jdbc:"):
        return DatabaseTarget(spark, uri, **database_kwargs)
    return FolderTarget(Location(spark, uri))


def _build_column_ddl(table: ServingTable) -> str:
    return ", ".join(
        f"{name} {data_type.simpleString()}{' NOT NULL' if name in table.key else ''}"
        for name, data_type in table.columns.items()
    )
