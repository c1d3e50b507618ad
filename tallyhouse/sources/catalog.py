"""Parquet tables with explicit schemas in a Spark catalog namespace."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import OutputExistsError
from tallyhouse.functions.text import quote_name, quote_text
from tallyhouse.sources.filesystem import ensure_directory
from tallyhouse.workspace import new_scratch_path


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace whose tables store their data files under ``location``.

    The tables are external, and each recreated table uses a new directory. Dropping a table
    therefore deletes no data and does not affect existing readers of the old table.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> "Namespace":
        """Create the namespace if it does not exist."""
        quoted_path = quote_text(ensure_directory(spark, f"{location}/_namespace"))
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_name(name)} LOCATION {quoted_path}"
        )
        return cls(spark, name, location)

    def new_folder(self, table: str) -> str:
        """Return a new unique directory path for a table's data files."""
        return f"{self.location}/{table}/{uuid4().hex[:12]}"

    def recreate_table(
        self, table: str, schema_ddl: str, path: str | None = None
    ) -> None:
        """Drop the table if it exists and create it with the columns in ``schema_ddl``.

        The new table is empty unless ``path`` points to existing Parquet files.
        """
        qualified_name = self._qualify(table)
        catalog = self.spark.catalog
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise OutputExistsError(
                    f"{qualified_name} exists and cannot be dropped without losing data"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        quoted_path = quote_text(
            ensure_directory(self.spark, path or self.new_folder(table))
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet LOCATION {quoted_path}"
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns get the table's default values."""
        statement = f"INSERT INTO {self._qualify(table)} BY NAME SELECT * FROM {{rows}}"
        self.spark.sql(statement, rows=df)

    def replace_table(self, table: str, schema_ddl: str, df: DataFrame) -> DataFrame:
        """Recreate the table, insert ``df`` and return the resulting table."""
        self.recreate_table(table, schema_ddl)
        self.insert(table, df)
        return self.table(table)

    def table(self, table: str) -> DataFrame:
        """Read a table from this namespace."""
        return self.spark.table(self._qualify(table))

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {quote_name(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table in a single query."""
        counts = [
            self.table(name).agg(
                F.lit(name).alias("table_name"), F.expr("count(*) AS row_count")
            )
            for name in self.table_names()
        ]
        empty_df = self.spark.range(0).selectExpr("'' AS table_name", "id AS row_count")
        return reduce(DataFrame.unionByName, counts or [empty_df])

    def _qualify(self, table: str) -> str:
        return f"{quote_name(self.name)}.{quote_name(table)}"


@contextmanager
def scratch_namespace(spark: SparkSession, label: str) -> Iterator[Namespace]:
    """Yield a temporary namespace and drop it from the catalog on exit.

    DataFrames read from its tables remain usable until the application ends.
    """
    namespace = Namespace.create(
        spark, f"{label}_{uuid4().hex[:12]}", new_scratch_path(spark, label)
    )
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {quote_name(namespace.name)} CASCADE")
