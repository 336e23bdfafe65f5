"""Batch scans: tables by name, typed binding, raw text lines and table creation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a table with a predicate and a column selection that reach the parquet scan.

    The filter is applied before the projection so it may use columns that are not
    returned; Catalyst pushes both into the scan (``PushedFilters`` and ``ReadSchema``).
    """
    df = read_table(spark, folder, name)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_typed(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Bind rows to a declared record shape.

    Columns are renamed (``{"added_date": "addedDate"}``) or, with ``by_position``, taken
    in order; then ``DataFrame.to`` checks names, types and nullability against the
    schema at analysis time and reorders the columns to match it. A non-nullable field
    that holds nulls fails when the rows are read.
    """
    if by_position:
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns cannot bind to {len(schema.fields)} fields")
        df = df.toDF(*schema.fieldNames())
    elif renames:
        df = df.withColumnsRenamed(dict(renames))
    return df.to(schema)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as one ``value`` column, with no header or quote handling."""
    return spark.read.text(path)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    reset: bool = False,
    partition_by: Sequence[str] = (),
) -> str:
    """Create a database and a parquet table if absent; drop it first only when ``reset``.

    ``name`` may be ``db.table``. Returns the qualified name.
    """
    if "." in name:
        database, _ = name.split(".", 1)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    return name


def replace_rows(rows: DataFrame, name: str, location: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Give the catalog table ``name`` new rows, which may come from the table itself.

    The rows are written to ``location``, a new folder, and the table then points there. So the
    old rows stay in place until the new ones are complete, and for readers that still use them.
    ``options`` go to the parquet writer.
    """
    spark = rows.sparkSession
    rows.select(spark.table(name).columns).write.mode("errorifexists").options(**(options or {})).parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
