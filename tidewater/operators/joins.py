"""Joins: backfill, anti joins for integrity checks, pairs of distinct values, grouped joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.sinks import latest_per_key


def backfill_columns(
    target: DataFrame,
    source: DataFrame,
    on: str,
    columns: Sequence[str],
    source_on: str | None = None,
    source_unique: bool = True,
) -> DataFrame:
    """Copy ``columns`` from ``source`` onto matching ``target`` rows; others stay as they are.

    A match takes the source's values even when they are null, replacing stale ones,
    so the job is idempotent. One left join with a match marker does it; ``source``
    must be unique on its key, or is reduced to one row per key when ``source_unique``
    is false.
    """
    skey = source_on or on
    src = source.select(F.col(skey).alias("_bk"), *[F.col(c).alias(f"_src_{c}") for c in columns])
    if not source_unique:
        src = latest_per_key(src, ["_bk"], [f"_src_{c}" for c in columns])
    src = src.withColumn("_hit", F.lit(True))
    joined = target.join(src, target[on] == src["_bk"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = [
        (F.when(hit, F.col(f"_src_{c}")).otherwise(target[c]).alias(c) if c in columns else target[c])
        for c in target.columns
    ]
    return joined.select(*out)


def subtract_by_key(left: DataFrame, right: DataFrame, on: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches no ``right`` key (left duplicates are kept).

    The right keys are not made distinct: an anti join never multiplies rows, and both sides
    then come straight from a shuffle, where AQE can split a hot key.
    """
    keys = right.select(F.col(right_on or on).alias("_rk")).where(F.col("_rk").isNotNull())
    return left.join(keys, left[on] == keys["_rk"], "left_anti")


def check_references(
    child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None, orphans_only: bool = True
) -> DataFrame:
    """Referential check. Orphans are child rows whose key is null or has no parent.

    With ``orphans_only=False`` every child row is returned with a ``has_parent`` flag,
    joined to the parent's distinct keys so a repeated parent key cannot duplicate rows.
    """
    keys = parent.select(F.col(parent_on or on).alias("_pk")).where(F.col("_pk").isNotNull())
    if orphans_only:
        return child.join(keys, child[on] == keys["_pk"], "left_anti")
    keys = keys.distinct()
    flagged = child.join(keys.withColumn("_has", F.lit(True)), child[on] == keys["_pk"], "left")
    return flagged.withColumn("has_parent", F.coalesce(F.col("_has"), F.lit(False))).drop("_pk", "_has")


def distinct_pairs(df: DataFrame, column: str, left: str = "a", right: str = "b") -> DataFrame:
    """Every ordered pair of two different distinct values of ``column``.

    The output is n * (n - 1) rows by definition, so the values are reduced to their
    distinct set first; the join is then a nested loop over that set only.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    other = values.select(F.col("v").alias("w"))
    return values.join(other, F.col("v") != F.col("w"), "inner").select(
        F.col("v").alias(left), F.col("w").alias(right)
    )


def join_grouped(
    a: DataFrame,
    b: DataFrame,
    key: str,
    value_a: str,
    value_b: str,
    b_key: str | None = None,
    out_a: str = "values_a",
    out_b: str = "values_b",
) -> DataFrame:
    """For each key on both sides, the sorted list of each side's values (duplicates kept).

    Each side is first reduced to the keys the other side holds (semi joins on the
    distinct keys), so no list is built for a key that the inner join would drop.
    """
    bk = b_key or key
    a_keys = a.select(F.col(key).alias("_k")).distinct()
    b_keys = b.select(F.col(bk).alias("_k")).distinct()
    a_rows = a.join(b_keys, a[key] == b_keys["_k"], "left_semi")
    b_rows = b.join(a_keys, b[bk] == a_keys["_k"], "left_semi")
    ga = a_rows.groupBy(F.col(key).alias(key)).agg(F.sort_array(F.collect_list(value_a)).alias(out_a))
    gb = b_rows.groupBy(F.col(bk).alias(key)).agg(F.sort_array(F.collect_list(value_b)).alias(out_b))
    return ga.join(gb, on=key, how="inner")
