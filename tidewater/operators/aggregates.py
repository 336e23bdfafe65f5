"""Keyed aggregates. Each is one grouped aggregation with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import is_plain_decimal, jvm_split, one_decimal_label, trim_control


def count_by_key(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key; nulls in a key column form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def collect_by_key(
    df: DataFrame, keys: Sequence[str], value: str | Sequence[str], out: str = "values", n: str | None = "n"
) -> DataFrame:
    """Every ``value`` of each key as a sorted list, duplicates kept, with its length.

    ``value`` may name several columns; the list then holds structs of them, sorted field
    by field. The list of a key is one value of the output, so it is built whole for
    that key.
    """
    item = F.col(value) if isinstance(value, str) else F.struct(*[F.col(c) for c in value])
    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias(out))
    if n:
        grouped = grouped.select(*keys, F.size(out).cast("bigint").alias(n), out)
    return grouped


def average_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean in double precision and one-decimal label of non-null ``value`` per key.

    Groups whose values are all null have no row.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("mean_rating"))
        .withColumn("mean_label", one_decimal_label(F.col("mean_rating")))
    )


def best_by_key(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    floor: float = 0.0,
    out_label: str = "best_title",
    out_score: str = "best_rating",
) -> DataFrame:
    """The label with the greatest score strictly above ``floor`` per key; ties take the
    smallest label. A group with no such score gives ``("", floor)``; NaN is never above.
    Rows with a null score are ignored, and all-null groups have no row.
    """
    s = F.col(score)
    above = (s > F.lit(floor)) & ~F.isnan(s)
    return (
        df.where(s.isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(F.col(label), F.when(above, F.struct((-s).alias("neg"), F.col(label).alias("l")))).alias("_l"),
            F.max(F.when(above, s)).alias("_s"),
        )
        .select(
            *keys,
            F.coalesce(F.col("_l"), F.lit("")).alias(out_label),
            F.coalesce(F.col("_s"), F.lit(floor).cast(df.schema[score].dataType)).alias(out_score),
        )
    )


def share_by_key(df: DataFrame, keys: Sequence[str], condition: Column, total: str = "total", matching: str = "matching", pct: str = "pct") -> DataFrame:
    """Rows per key, rows meeting ``condition``, and their percentage (null for no rows)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(condition, F.lit(False))).alias(matching))
        .withColumn(pct, F.try_divide(F.lit(100.0) * F.col(matching).cast("double"), F.col(total).cast("double")))
    )


def mean_of_text(df: DataFrame, column: str) -> DataFrame:
    """Count, sum and mean of numbers stored as text, counting the values that are not numbers.

    A value is trimmed of U+0000 to U+0020 and must then be a plain decimal (optional
    sign, digits, at most one point, no exponent). Nulls are skipped.
    """
    text = trim_control(F.col(column))
    valid = is_plain_decimal(text)
    number = F.when(valid, text.try_cast("double"))
    out = df.where(F.col(column).isNotNull()).agg(
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_bad"),
        F.sum(number).alias("sum_rating"),
    )
    mean = F.when(F.col("n_valid") > 0, F.col("sum_rating") / F.col("n_valid").cast("double"))
    return out.select(
        "n_valid",
        "n_bad",
        F.coalesce(F.col("sum_rating"), F.lit(0.0)).alias("sum_rating"),
        mean.alias("mean_rating"),
        one_decimal_label(mean).alias("mean_label"),
    )


def length_stats(df: DataFrame, column: str, drop_suffix: int = 6) -> DataFrame:
    """Total, count, truncated mean and exact mean of line lengths less a fixed suffix.

    Lengths are in code points; lines shorter than the suffix are skipped.
    """
    length = F.length(F.col(column))
    kept = df.where(length >= drop_suffix).select((length - F.lit(drop_suffix)).cast("bigint").alias("len"))
    agg = kept.agg(F.coalesce(F.sum("len"), F.lit(0)).cast("bigint").alias("total"), F.count(F.lit(1)).alias("n"))
    has = F.col("n") > 0
    return agg.select(
        "total",
        "n",
        F.when(has, F.expr("total div n")).cast("bigint").alias("truncated_mean"),
        F.when(has, F.col("total").cast("double") / F.col("n").cast("double")).alias("mean"),
    )


def count_fields(lines: DataFrame, column: str = "value", sep: str = ",", skip: int = 1, out: str = "field") -> DataFrame:
    """Frequency of each ``sep`` field after the first ``skip``, counted whole and untrimmed."""
    split = jvm_split(F.col(column), sep)
    fields = F.slice(split, F.lit(skip + 1), F.greatest(F.size(split) - F.lit(skip), F.lit(0)))
    return lines.select(F.explode(fields).alias(out)).groupBy(out).agg(F.count(F.lit(1)).alias("n"))


def table_summary(df: DataFrame, column: str, rows: str = "n_rows", total: str = "total") -> DataFrame:
    """Row count and the sum of ``column`` (0 when it has no values)."""
    return df.agg(
        F.count(F.lit(1)).alias(rows),
        F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(total),
    )


def distinct_elements(df: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct elements of an array column; null arrays and null elements add nothing."""
    return df.select(F.explode(F.col(column)).alias(out)).where(F.col(out).isNotNull()).distinct()


def pivot_readings(readings: DataFrame, type_names: Mapping[int, str], value: str = "data_value") -> DataFrame:
    """Long readings to one row per device and sample time with one column per named type.

    ``type_names`` maps reading type codes to column names; other types are left out.
    Readings are unique per device, time and type, so each cell holds one value.
    """
    name_of = F.create_map(*[x for code, name in type_names.items() for x in (F.lit(code), F.lit(name))])
    names = list(type_names.values())
    return (
        readings.withColumn("_name", name_of[F.col("data_type")])
        .where(F.col("_name").isNotNull())
        .groupBy("device_id", "sample_time")
        .pivot("_name", names)
        .agg(F.max(value))
    )


def distinct_by_key(df: DataFrame, keys: Sequence, value: str, out: str = "approx_distinct") -> DataFrame:
    """Number of distinct non-null values of ``value`` per key.

    Pairs of key and value are made distinct first, which spreads a hot key over its values.
    """
    named = [k if isinstance(k, Column) else F.col(k) for k in keys]
    pairs = df.select(*named, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return pairs.groupBy(*[c for c in pairs.columns if c != "_v"]).agg(F.count(F.lit(1)).alias(out))
