"""Keyed writes without a keyed store: latest row per key, upserts and routed writes.

Parquet has no primary key and no ``MERGE``, and overwriting a path that is being
read destroys it. So an upsert here is a DataFrame (old rows merged with new ones)
that the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order``, then greatest other values.

    This is a grouped ``max_by``, so each task reduces its rows before the shuffle and
    only one candidate per key and task crosses the network. Rows with a null key
    column are dropped, since a key with a null never matches.
    """
    key = list(key)
    values = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    tie_break = [c for c in values if c not in order]
    ordering = F.struct(*[F.col(c) for c in [*order, *tie_break]])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), ordering)
    non_null = F.lit(True)
    for c in key:
        non_null = non_null & F.col(c).isNotNull()
    return (
        df.where(non_null)
        .groupBy(*key)
        .agg(picked.alias("_latest"))
        .select(*key, *[F.col("_latest").getField(c).alias(c) for c in values])
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    order: Sequence[str] | None = None,
    updates_unique: bool = False,
) -> DataFrame:
    """Insert new keys and overwrite ``columns`` of existing keys; other columns survive.

    Within ``updates`` the last row per key by ``order`` wins (then the greatest
    values, so the result never depends on input order). A matched update writes
    its value even when that value is null. Update rows with a null key are rejected.
    With ``updates_unique`` the caller has already reduced the updates to one row per
    key and that step is skipped. Returns the merged table; write it to a new location.
    """
    key = list(key)
    order = list(order or [])
    cols = list(columns) if columns is not None else [c for c in updates.columns if c not in key and c not in order]
    carried = list(dict.fromkeys([*cols, *order]))
    if updates_unique:
        latest = updates.select(*key, *carried)
        for c in key:
            latest = latest.where(F.col(c).isNotNull())
    else:
        latest = latest_per_key(updates.select(*key, *carried), key, order, columns=carried)
    marked = latest.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    merged = target.join(marked, on=key, how="full_outer")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"_new_{c}").alias(c) for c in cols if c not in target.columns]
    return merged.select(*out)


def copy_rows(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert a filtered projection of ``source`` into ``target``."""
    rows = source.where(where) if where is not None else source
    return upsert(target, rows.select(*columns), key, [c for c in columns if c not in key], order)


def upsert_nested(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    sets: Sequence[str] = (),
    structs: Mapping[str, Sequence[str]] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Write set-valued and record-valued columns in two separate partial upserts.

    Set columns are normalised to sorted arrays without duplicates or nulls; each
    entry of ``structs`` builds a struct column from the named update columns. The
    first write touches only the sets, the second only the structs, so each leaves
    the other's columns as they were.
    """
    key = list(key)
    order = list(order or [])
    result = target
    if sets:
        set_rows = updates.select(
            *key, *order,
            *[F.array_sort(F.array_distinct(F.array_compact(F.col(c)))).alias(c) for c in sets],
        )
        result = upsert(result, set_rows, key, list(sets), order)
    if structs:
        struct_rows = updates.select(
            *key, *order,
            *[F.struct(*[F.col(f) for f in fields]).alias(name) for name, fields in structs.items()],
        )
        result = upsert(result, struct_rows, key, list(structs), order)
    return result


def split_by_membership(
    df: DataFrame,
    column: str,
    members: DataFrame | Sequence[str],
    member_column: str | None = None,
    flag: str = "is_member",
) -> DataFrame:
    """Add a boolean ``flag``: whether ``column`` equals one of ``members``.

    A null value is never a member, so every row lands on exactly one side. A list
    becomes an ``IN`` set; a member table joins as distinct values, broadcast only
    when its size is proven small.
    """
    if not isinstance(members, DataFrame):
        return df.withColumn(flag, F.coalesce(F.col(column).isin(list(members)), F.lit(False)))
    mcol = member_column or members.columns[0]
    marks = members.select(F.col(mcol).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    joined = df.join(marks, df[column] == marks["_member"], "left")
    return joined.withColumn(flag, F.col("_member").isNotNull()).drop("_member")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> str:
    """Write ``df`` as parquet to a new location (pass ``mode`` to append or replace);
    ``files`` fixes the number of output files."""
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
