"""Streaming sources: tables of rows and raw text lines with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of files that one micro-batch takes from a backlog.
BATCH_BYTES = 64 * 1024**3


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the files of a table folder, or one file, with a declared schema.

    A micro-batch takes files until they hold ``max_bytes_per_trigger``, one at least, so that a
    backlog never becomes a single batch; ``max_files_per_trigger`` sets a number of files instead.
    A single file is read as its folder filtered to that file name, since a file
    stream source needs a directory. Files are taken oldest first.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif "maxfilespertrigger" not in {k.lower() for k in options or {}}:  # a source takes one of both limits
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    folder, _, name = path.rstrip("/").rpartition("/")
    if "." in name and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", name)
        return reader.load(folder)
    return reader.load(path)


def stream_lines(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Unbounded text records from any streaming source, with ``value`` as a string.

    Other columns of the source (offsets, timestamps, keys) are kept. File formats are
    the tested backends; queue and socket sources pass through ``fmt`` and ``options``.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    return df.withColumn("value", F.col("value").cast("string"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
