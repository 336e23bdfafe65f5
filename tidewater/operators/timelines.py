"""Values carried along ordered rows, without a task that holds all rows of one key.

Rows of a key are handled in buckets of the ordering column. A second step passes on one
summary row per bucket, so a busy key spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def floor_divide(column: str, by: int) -> Column:
    """``floor(column / by)`` of a bigint, exact over its whole range."""
    return F.expr(f"{column} div {by} - if({column} % {by} < 0, 1, 0)")


def carry_forward(rows: DataFrame, key: Sequence[str], at: str, columns: Sequence[str], bucket: int) -> DataFrame:
    """``rows`` with each null in ``columns`` replaced by the key's latest earlier value, if any.

    ``at`` is a bigint that is unique within a key; ``bucket`` is the span of it that one task
    orders at once and does not change the result.
    """
    rows = rows.withColumn(BUCKET, floor_divide(at, bucket))
    within = Window.partitionBy(*key, BUCKET).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumns({c: F.last(c, ignorenulls=True).over(within) for c in columns})
    ends = rows.groupBy(*key, BUCKET).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(at))).alias(c) for c in columns])
    before = Window.partitionBy(*key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*key, BUCKET, *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in columns])
    joined = filled.join(carried, [*key, BUCKET])
    return joined.withColumns({c: F.coalesce(c, f"_{c}") for c in columns}).select(rows.drop(BUCKET).columns)


def with_next(rows: DataFrame, key: Sequence[str], at: str, name: str, bucket: int) -> DataFrame:
    """``rows`` with the key's next higher ``at`` as ``name``, null on its last row."""
    rows = rows.withColumn(BUCKET, floor_divide(at, bucket))
    within = Window.partitionBy(*key, BUCKET).orderBy(at)
    after = Window.partitionBy(*key).orderBy(BUCKET)
    starts = rows.groupBy(*key, BUCKET).agg(F.min(at).alias("_start"))
    starts = starts.select(*key, BUCKET, F.lead("_start").over(after).alias("_start"))
    found = rows.withColumn(name, F.lead(at).over(within)).join(starts, [*key, BUCKET])
    return found.withColumn(name, F.coalesce(name, "_start")).drop("_start", BUCKET)
