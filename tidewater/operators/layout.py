"""Table layout: co-locate rows by key, resize partitions, and profile partition sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_key(df: DataFrame, keys: Sequence[str], n: int | None = None, cache: bool = False) -> DataFrame:
    """Hash-place rows by ``keys`` into ``n`` partitions (default twice the default parallelism).

    Later groupings and joins on the same keys reuse this partitioning instead of
    shuffling again. With ``cache`` the placed rows are persisted (memory, then disk).
    """
    parts = n or 2 * df.sparkSession.sparkContext.defaultParallelism
    placed = df.repartition(parts, *[F.col(k) for k in keys])
    return placed.persist(StorageLevel.MEMORY_AND_DISK) if cache else placed


def resize_partitions(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Spread (``shuffle``, evenly) or merge (no shuffle) a table into ``n`` partitions."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition, with each partition's share of all rows."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))


def spread(df: DataFrame, min_partitions: int | None = None, per_split: int = 1) -> DataFrame:
    """Round-robin rows over at least ``min_partitions`` partitions (default: the
    default parallelism) when the input arrives in fewer, as a few large unsplittable
    files do; costly per-row work after it then uses every core. An input that is
    already split that finely is returned unchanged, so large tables pay no shuffle.
    With ``per_split`` every partition of the input becomes that many, which bounds what
    a task after it holds however large the input is.
    """
    splits = df.rdd.getNumPartitions()
    target = max(min_partitions or df.sparkSession.sparkContext.defaultParallelism, per_split * splits)
    return df if splits >= target else df.repartition(target)
