"""Projections and row filters. All are column expressions that Catalyst pushes toward the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import strip_trailing, trim_control

# An optional sign and decimal digits.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"


def project_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Re-key, reshape or attach constants: add or replace the given columns."""
    return df.withColumns(columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; a null never matches."""
    return df.where(F.col(column) == F.lit(value))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def lookup_key(df: DataFrame, key: str, value, column: str, default, keep: Sequence[str] = ()) -> DataFrame:
    """Every ``column`` value of rows whose ``key`` equals ``value``, ``default`` for a null."""
    return df.where(F.col(key) == F.lit(value)).select(
        *keep, F.coalesce(F.col(column), F.lit(default)).alias(column)
    )


def search_text(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` in any case ("river" matches "Driver")."""
    return df.where(F.lower(F.col(column)).contains(needle.lower()))


def filter_has_element(df: DataFrame, column: str, element: str) -> DataFrame:
    """Rows whose array ``column`` holds ``element`` exactly; null arrays never match."""
    return df.where(F.coalesce(F.array_contains(F.col(column), F.lit(element)), F.lit(False)))


def trailing_int(column: Column | str, sep: str = ",") -> Column:
    """The last ``sep`` field of a line, trimmed, as an int; null when it is not a 32-bit integer."""
    col = F.col(column) if isinstance(column, str) else column
    last = trim_control(F.substring_index(strip_trailing(col, sep), sep, -1))
    return F.when(last.rlike(SIGNED_INTEGER), last.try_cast("int"))


def filter_trailing_int(df: DataFrame, column: str, value: int, sep: str = ",") -> DataFrame:
    """Lines such as ``"a title, 1999"`` whose last field is the number ``value``."""
    return df.where(F.coalesce(trailing_int(column, sep) == F.lit(value), F.lit(False)))
