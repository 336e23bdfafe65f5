"""Checkpointed ingest streams: device telemetry into readings, clicks into a clicks table.

Both write through ``foreachBatch``: every micro-batch replaces its own ``batch_id``
folder of the target table (and of its rejects table), which makes a replay after a
failure idempotent; a restart resumes from the checkpoint. Readers take the latest row
per key by an order carried in the rows, so the table does not depend on batching.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidewater.operators.records import decode_packets, parse_envelopes, stamp_clicks
from tidewater.plans.telemetry import latest_readings, readings_table
from tidewater.operators.layout import spread
from tidewater.sources.keyed_batches import BATCH_COLUMN, WRITER, open_table, read_batches, read_latest, write_batch
from tidewater.sources.sinks import latest_per_key
from tidewater.streaming.runner import DEFAULT_TRIGGER, split_writer, start

#: Tasks that share the records of one file split.
SPLIT_TASKS = 8

# Raw queue records as delivered.
DEVICE_LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)

# Stored readings carry the winning arrival so later batches merge by (received_at, seq).
STORED_READINGS = StructType(
    [
        StructField("device_id", StringType(), True),
        StructField("sample_time", LongType(), True),
        StructField("data_type", IntegerType(), True),
        StructField("value_bits", LongType(), True),
        StructField("data_crc", IntegerType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("seq", LongType(), True),
    ]
)

# A snapshot also names the micro-batch that each reading came from.
SNAPSHOT = StructType([*STORED_READINGS.fields, StructField("source", StringType()), StructField("source_batch", LongType())])

REJECTS = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("value", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

CLICK_FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)

STORED_CLICKS = StructType(
    [
        StructField("video_id", StringType(), True),
        StructField("click_id", StringType(), True),
        StructField("clicked_at", TimestampType(), True),
        StructField("seq", LongType(), True),
    ]
)

CLICK_REJECTS = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)


# ---------------------------------------------------------------- telemetry


def ingest_telemetry(
    stream: DataFrame,
    readings_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    reset: bool = False,
    strict_compat: bool = False,
) -> StreamingQuery:
    """Parse, decode and upsert a stream of raw device records; quarantine the rest.

    Each micro-batch writes its latest reading per (device_id, sample_time, data_type),
    with the winning (received_at, seq), and its rejected records. Read the table with
    :func:`read_readings`.
    """
    spark = stream.sparkSession
    readings_folder = open_table(spark, readings_path, reset)
    rejects_folder = open_table(spark, rejects_path, reset)
    raw = stream.select("seq", "received_at", "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file split unfolds to millions of readings, nearly all with keys of their own: too many to group in one task.
        parsed = parse_envelopes(spread(batch, per_split=SPLIT_TASKS), "value", strict_compat).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            decoded = decode_packets(parsed.where(F.col("error").isNull()), "packet", keep_bits=True)
            write_batch(latest_readings(decoded).select(*STORED_READINGS.fieldNames()), readings_folder, batch_id)
            rejects = parsed.where(F.col("error").isNotNull()).select("seq", "received_at", "value", "error")
            write_batch(rejects, rejects_folder, batch_id)
        finally:
            parsed.unpersist()

    return start(raw, handle, checkpoint, "append", trigger, available_now)


def stream_upsert(
    stream: DataFrame,
    path: str,
    key: list[str],
    order: list[str],
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    reset: bool = False,
) -> StreamingQuery:
    """Apply every micro-batch of a stream to a keyed table at ``path``.

    Each batch writes its latest row per ``key`` (by ``order``) to its own ``batch_id``
    folder; :func:`tidewater.sources.keyed_batches.read_latest` with the same key and order
    gives the table. Replaying a batch rewrites the same folder, so it changes nothing.
    """
    folder = open_table(stream.sparkSession, path, reset)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, key, order), folder, batch_id)

    return start(stream, handle, checkpoint, "append", trigger, available_now)


def compact_readings(spark: SparkSession, readings_path: str, target: str) -> DataFrame:
    """Fold the micro-batches of a readings table into a new snapshot under ``target``, and return it.

    Only batches that came after the newest snapshot are read, and joined with it; without any, that
    snapshot is returned. Earlier snapshots stay for their readers. The stream may go on meanwhile.
    """
    folder = open_table(spark, target)
    snapshots = read_batches(spark, target, SNAPSHOT)
    newest = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
    last = snapshots.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)
    batches = read_batches(spark, readings_path, StructType([*STORED_READINGS.fields, StructField(WRITER, StringType())]))
    batches = batches.withColumnsRenamed({WRITER: "source", BATCH_COLUMN: "source_batch"})
    for row in last.groupBy("source").agg(F.max("source_batch").alias("n")).collect():  # one row per checkpoint
        batches = batches.where((F.col("source") != row["source"]) | (F.col("source_batch") > row["n"]))
    if newest is None or not batches.isEmpty():
        newest = 0 if newest is None else newest + 1
        rows = last.unionByName(batches)
        write_batch(latest_readings(rows, ["source", "source_batch"]).select(SNAPSHOT.fieldNames()), folder, newest)
    return read_batches(spark, target, SNAPSHOT).where(F.col(BATCH_COLUMN) == newest).select(STORED_READINGS.fieldNames())


def read_readings(spark: SparkSession, readings_path: str) -> DataFrame:
    """The readings table: the latest reading per key over all batches, by (received_at, seq),
    picked by the same hash aggregate as the batch ingest."""
    return readings_table(latest_readings(read_batches(spark, readings_path, STORED_READINGS)))


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return read_batches(spark, rejects_path, REJECTS).drop(BATCH_COLUMN)


# ---------------------------------------------------------------- clicks


def stream_log_clicks(
    stream: DataFrame,
    clicks_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    reset: bool = False,
) -> StreamingQuery:
    """Store each valid click once, keyed by (video_id, click_id); quarantine bad lines.

    Click ids are a function of (arrived_at, seq), so a replayed line writes the same
    id and a redelivered copy of a click collapses onto the same key.
    """
    spark = stream.sparkSession
    clicks_folder = open_table(spark, clicks_path, reset)
    rejects_folder = open_table(spark, rejects_path, reset)
    stamped = stamp_clicks(stream.select("seq", "arrived_at", "value"), "value", "arrived_at", "seq")

    def clicks(batch: DataFrame) -> DataFrame:
        valid = batch.where(F.col("error").isNull())
        return valid.select("video_id", "click_id", F.col("arrived_at").alias("clicked_at"), "seq").dropDuplicates(
            ["video_id", "click_id"]
        )

    def rejects(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("error").isNotNull()).select("seq", "arrived_at", "value")

    handler = split_writer([(clicks_folder, clicks), (rejects_folder, rejects)])
    return start(stamped, handler, checkpoint, "append", trigger, available_now)


def read_clicks(spark: SparkSession, clicks_path: str) -> DataFrame:
    """The clicks table: one row per (video_id, click_id)."""
    return read_latest(spark, clicks_path, STORED_CLICKS, ["video_id", "click_id"]).select(
        "seq", "video_id", "click_id", "clicked_at"
    )
