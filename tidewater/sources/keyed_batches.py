"""A keyed table kept as one folder per micro-batch, merged on read.

Each micro-batch writes ``writer=Q/batch_id=N`` of the table's current generation, where
``Q`` is the streaming query's id. A checkpoint keeps that id across restarts, so re-running
batch ``N`` after a failure replaces its own output and nothing else: replay is idempotent,
and a query with a new checkpoint adds to the table instead of meeting old batch numbers. A reader takes the latest row per key by an order carried in the rows, so
the table does not depend on how the input was cut into batches. Compaction is the same
read written elsewhere.

A table at ``path`` lives in ``path/generation=G``. Resetting it starts generation
``G + 1``, empty; readers only see the newest generation, so the old rows are dropped
from the table without any file being deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.sources.sinks import latest_per_key

BATCH_COLUMN = "batch_id"
WRITER = "writer"
GENERATION = "generation"


def open_table(spark: SparkSession, path: str, reset: bool = False) -> str:
    """The folder a writer of the table at ``path`` writes its batches to.

    The newest generation, created (empty) when the table does not exist yet; with
    ``reset``, a new empty generation above the newest one.
    """
    newest = _generations(spark, path)
    number = (max(newest) + 1 if reset else max(newest)) if newest else 0
    folder = f"{path.rstrip('/')}/{GENERATION}={number}"
    make_folder(spark, folder)
    return folder


def write_batch(df: DataFrame, folder: str, batch_id: int, sole: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Write the output of one micro-batch in a folder given by :func:`open_table`.

    A replayed batch whose output was committed before (its ``_SUCCESS`` marker exists)
    holds the same rows, so it is left as it is; output of the same batch that never
    committed is replaced. ``sole`` is for tables whose rows are ordered by batch number,
    such as running counts: a second query, with another checkpoint, fails there.
    """
    writer = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    others = set(_numbered(df.sparkSession, folder, WRITER)) - {writer} if sole else ()
    if others:
        raise ValueError(f"{folder} belongs to another checkpoint; continue with that one or reset the table")
    target = f"{folder.rstrip('/')}/{WRITER}={writer}/{BATCH_COLUMN}={batch_id}"
    if _file_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(target)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of all batches of the newest generation, with a ``batch_id`` column;
    empty if nothing was written."""
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType(), True)])
    newest = _generations(spark, path)
    if not newest:
        return spark.createDataFrame([], full)
    folder = f"{path.rstrip('/')}/{GENERATION}={max(newest)}"
    return spark.read.schema(full).option("basePath", folder).parquet(folder).select(*full.fieldNames())


def read_latest(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    order: Sequence[str] = (BATCH_COLUMN,),
) -> DataFrame:
    """The latest row per key over all batches, by ``order``."""
    rows = read_batches(spark, path, schema)
    return latest_per_key(rows, key, order, columns=[f.name for f in schema.fields if f.name not in key])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _file_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _generations(spark: SparkSession, path: str) -> list[int]:
    """Generation numbers present under ``path``."""
    return [int(n) for n in _numbered(spark, path, GENERATION) if n.isdigit()]


def _numbered(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the partition folders ``column=value`` under ``path`` (a listing of one folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]
