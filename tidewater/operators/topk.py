"""Top-k and first rows under an explicit total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_n(df: DataFrame, order: Sequence[Column], n: int, per: Sequence[str] | None = None, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, overall or for each value of ``per``, with a rank.

    Overall: a global top-k (``TakeOrderedAndProject``: each task keeps its best ``n``).
    Per key: ``row_number() <= n``, which Spark plans with a group limit before the
    shuffle, so a hot key sends at most ``n`` rows per task across the network.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order``; give a total order so the result is deterministic."""
    return df.orderBy(*order).limit(1)
