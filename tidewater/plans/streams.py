"""Streaming jobs over a folder of tables, run to completion and read back.

Each job streams a table of the folder (``availableNow``: everything present, in micro-batches
of ``max_files`` files or of the source's default size), keeps its checkpoint and output under
the session's checkpoint folder (or ``out``), and returns the resulting table. Windowed counts
take an optional ``watermark`` that bounds their state in update mode; by default nothing is
dropped. The same functions of :mod:`tidewater.streaming` run unbounded with a processing-time
trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.operators.records import stamp_clicks
from tidewater.plans import clicks, telemetry
from tidewater.session import run_folder
from tidewater.sources.keyed_batches import open_table, read_batches, write_batch
from tidewater.sources.streams import stream_table
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming import counts as C
from tidewater.streaming.ingest import (
    CLICK_FEED_SCHEMA,
    DEVICE_LOG_SCHEMA,
    compact_readings,
    ingest_telemetry,
    read_clicks,
    read_readings,
    stream_log_clicks,
)
from tidewater.streaming.runner import batch_writer, read_last_batch, read_upserted, run_to_end, start

MAIN_CHANNEL = 9999
SECOND_CHANNEL = 9998

FEED_LINES_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("channel", IntegerType(), True),
        StructField("value", StringType(), True),
    ]
)


def _source(spark: SparkSession, folder: str, name: str, schema: StructType, max_files: int | None) -> DataFrame:
    return stream_table(spark, table_path(folder, name), schema, max_files_per_trigger=max_files)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- ingest


def telemetry_stream_ingest(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Stream the device log into the readings table; equals the batch ingest."""
    out = out or run_folder(spark, "telemetry_stream_ingest")
    stream = _source(spark, folder, "device_log", DEVICE_LOG_SCHEMA, max_files)
    query = ingest_telemetry(
        stream, f"{out}/readings", f"{out}/rejects", f"{out}/checkpoint", available_now=True
    )
    run_to_end(query)
    return read_readings(spark, f"{out}/readings")


def readings_compaction(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Stream the device log into per-batch readings, then fold them into one snapshot.

    The snapshot holds the stored columns (key, value bits, check byte and the winning
    arrival) and is returned in the public readings shape; it equals the batch ingest.
    """
    out = out or run_folder(spark, "readings_compaction")
    stream = _source(spark, folder, "device_log", DEVICE_LOG_SCHEMA, max_files)
    run_to_end(ingest_telemetry(stream, f"{out}/readings", f"{out}/rejects", f"{out}/checkpoint", available_now=True))
    snapshot = compact_readings(spark, f"{out}/readings", f"{out}/snapshot")
    return telemetry.readings_table(snapshot)


def click_stream_store(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Stream the click feed into a clicks table keyed by video id and time-based click id."""
    out = out or run_folder(spark, "click_stream_store")
    stream = _source(spark, folder, "click_feed", CLICK_FEED_SCHEMA, max_files)
    run_to_end(stream_log_clicks(stream, f"{out}/clicks", f"{out}/rejects", f"{out}/checkpoint", available_now=True))
    return read_clicks(spark, f"{out}/clicks")


# ---------------------------------------------------------------- running counts


def running_click_counts(stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """All-time clicks per video: valid lines, each seq once across batches.

    Without ``dedupe_horizon`` every seq seen stays in the dedupe state, so a copy of a
    click is dropped however late it comes. With a horizon such as ``"1 day"``, copies are
    only recognised within that much event time, which bounds the state; clicks that come later than
    that behind the newest one are dropped, copies or not.
    """
    clicks = stamp_clicks(stream, "value", "arrived_at", "seq").where(F.col("error").isNull())
    if dedupe_horizon:
        keyed = clicks.select("seq", "video_id", "arrived_at").withWatermark("arrived_at", dedupe_horizon)
        once = keyed.dropDuplicatesWithinWatermark(["seq"]).select("seq", "video_id")
    else:
        once = clicks.select("seq", "video_id").dropDuplicates(["seq"])
    return C.stream_running_counts(once, "video_id")


def _run_complete(spark: SparkSession, result: DataFrame, name: str, schema: StructType, out: str | None) -> DataFrame:
    out = out or run_folder(spark, name)
    run_to_end(start(result, batch_writer(spark, f"{out}/result"), f"{out}/checkpoint", "complete", available_now=True))
    return read_last_batch(spark, f"{out}/result", schema)


def click_running_counts(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    out: str | None = None,
    dedupe_horizon: str | None = None,
) -> DataFrame:
    """Running click count per video over the click stream.

    Each micro-batch writes the new counts of the videos clicked in it; the latest count of a video
    is its current one.
    """
    stream = _source(spark, folder, "click_feed", CLICK_FEED_SCHEMA, max_files)
    return _run_update(
        spark,
        running_click_counts(stream, dedupe_horizon),
        "click_running_counts",
        _schema([("video_id", StringType()), ("n", LongType())]),
        ["video_id"],
        out,
    )


def main_feed(spark: SparkSession, folder: str, max_files: int | None, channel: int = MAIN_CHANNEL) -> DataFrame:
    return _source(spark, folder, "feed_lines", FEED_LINES_SCHEMA, max_files).where(F.col("channel") == channel)


def feed_running_counts(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Running count per line value on the main feed."""
    result = C.stream_running_counts(main_feed(spark, folder, max_files), "value")
    return _run_complete(spark, result, "feed_running_counts", _schema([("value", StringType()), ("n", LongType())]), out)


def feed_running_word_counts(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Running count per word on the main feed."""
    words = C.split_words(main_feed(spark, folder, max_files).select("value"), "value", "word")
    result = C.stream_running_counts(words, "word")
    return _run_complete(spark, result, "feed_running_word_counts", _schema([("word", StringType()), ("n", LongType())]), out)


# ---------------------------------------------------------------- windowed counts (update mode)


def _run_update(
    spark: SparkSession, result: DataFrame, name: str, schema: StructType, key: list[str], out: str | None
) -> DataFrame:
    out = out or run_folder(spark, name)
    run_to_end(start(result, batch_writer(spark, f"{out}/result"), f"{out}/checkpoint", "update", available_now=True))
    return read_upserted(spark, f"{out}/result", schema, key)


WINDOW_VALUE_COUNTS = [("window_start", TimestampType()), ("value", StringType()), ("n", LongType())]


def feed_value_counts(
    spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Occurrences of each line value on the main feed per 4-second window."""
    result = C.stream_count_values(main_feed(spark, folder, max_files), "value", "arrived_at", watermark=watermark)
    return _run_update(spark, result, "feed_value_counts", _schema(WINDOW_VALUE_COUNTS), ["window_start", "value"], out)


def feed_word_counts(
    spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Word counts on the main feed per 4-second window."""
    result = C.stream_word_count(main_feed(spark, folder, max_files), "value", "arrived_at", watermark=watermark)
    schema = _schema([("window_start", TimestampType()), ("word", StringType()), ("n", LongType())])
    return _run_update(spark, result, "feed_word_counts", schema, ["window_start", "word"], out)


def feed_stream_join_counts(
    spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None, watermark: str | None = None
) -> DataFrame:
    """For values on both feeds in one 4-second window, the sum of both counts."""
    a = main_feed(spark, folder, max_files, MAIN_CHANNEL)
    b = main_feed(spark, folder, max_files, SECOND_CHANNEL)
    result = C.stream_join_counts(a, b, "value", "arrived_at", watermark=watermark)
    return _run_update(spark, result, "feed_stream_join_counts", _schema(WINDOW_VALUE_COUNTS), ["window_start", "value"], out)


def feed_enriched_counts(
    spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Video ids on the main feed per 4-second window, with the video's title and year."""
    videos = read_table(spark, folder, "videos")
    result = C.stream_enrich_counts(
        main_feed(spark, folder, max_files),
        videos,
        "value",
        "video_id",
        ["title", "release_year"],
        "arrived_at",
        watermark=watermark,
    )
    schema = _schema(
        [
            ("window_start", TimestampType()),
            ("video_id", StringType()),
            ("title", StringType()),
            ("release_year", IntegerType()),
            ("n", LongType()),
        ]
    )
    return _run_update(spark, result, "feed_enriched_counts", schema, ["window_start", "video_id"], out)


ECHOES = [
    ("seq", LongType()), ("value", StringType()), ("arrived_at", TimestampType()),
    ("echo_seq", LongType()), ("echo_arrived_at", TimestampType()),
]


#: Seconds within which a line of the second feed echoes one of the main feed.
ECHO_WAIT = 4


def feed_echoes(
    spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None, max_late: str = "2 days"
) -> DataFrame:
    """For each main-feed line, the first equal line that follows on the second feed within 4 seconds.

    Each micro-batch stores the first match it found per line; the earliest of them counts. The
    matches and the checkpoint stay under ``out``, where a later call goes on with new lines.
    """
    out = out or run_folder(spark, "feed_echoes")
    lines = [main_feed(spark, folder, max_files, channel) for channel in (MAIN_CHANNEL, SECOND_CHANNEL)]
    folder_of_matches = open_table(spark, f"{out}/result")

    def first(matches: DataFrame) -> DataFrame:
        echo = F.min(F.struct("echo_arrived_at", "echo_seq")).alias("echo")
        return matches.groupBy("seq", "value", "arrived_at").agg(echo).select("seq", "value", "arrived_at", "echo.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(first(C.first_followers(batch, ECHO_WAIT)), folder_of_matches, batch_id)

    reached = C.stream_lines_in_reach(*lines, ECHO_WAIT, max_late)
    run_to_end(start(reached, handle, f"{out}/checkpoint", "update", available_now=True))
    return first(read_batches(spark, f"{out}/result", _schema(ECHOES))).select([name for name, _ in ECHOES])


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_WINDOW_4S = "make_timestamp(epoch_us(arrived_at) // 4000000 * 4000000)"

_WORDS = """
  SELECT arrived_at, unnest(
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM feed_lines WHERE channel = 9999"""

FEED_VALUE_COUNTS_SQL = f"""
SELECT {_WINDOW_4S} AS window_start, value, count(*) AS n FROM feed_lines WHERE channel = 9999 GROUP BY ALL"""

FEED_WORD_COUNTS_SQL = f"""
SELECT {_WINDOW_4S} AS window_start, word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL"""

FEED_RUNNING_COUNTS_SQL = """
SELECT value, count(*) AS n FROM feed_lines WHERE channel = 9999 GROUP BY value"""

FEED_RUNNING_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word"""

FEED_STREAM_JOIN_COUNTS_SQL = f"""
SELECT {_WINDOW_4S} AS window_start, value, count(*) AS n
FROM feed_lines WHERE channel IN (9999, 9998) GROUP BY ALL
HAVING count(*) FILTER (WHERE channel = 9999) > 0 AND count(*) FILTER (WHERE channel = 9998) > 0"""

FEED_ENRICHED_COUNTS_SQL = f"""
SELECT {_WINDOW_4S} AS window_start, f.value AS video_id, v.title, v.release_year, count(*) AS n
FROM feed_lines f JOIN videos v ON f.value = v.video_id WHERE f.channel = 9999 GROUP BY ALL"""

TELEMETRY_STREAM_INGEST_SQL = telemetry.TELEMETRY_BATCH_INGEST_SQL

READINGS_COMPACTION_SQL = telemetry.TELEMETRY_BATCH_INGEST_SQL

CLICK_STREAM_STORE_SQL = clicks.STAMPED_CLICKS_SQL + """
SELECT DISTINCT seq, video_id, click_id, arrived_at AS clicked_at FROM clicks WHERE ok"""

CLICK_RUNNING_COUNTS_SQL = clicks.STAMPED_CLICKS_SQL + """
SELECT video_id, count(DISTINCT seq) AS n FROM clicks WHERE ok GROUP BY video_id"""

FEED_ECHOES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM feed_lines)
SELECT m.seq, m.value, m.arrived_at, e.seq AS echo_seq, e.arrived_at AS echo_arrived_at
FROM lines m JOIN lines e ON e.value = m.value AND e.arrived_at BETWEEN m.arrived_at AND m.arrived_at + INTERVAL 4 SECOND
WHERE m.channel = 9999 AND e.channel = 9998
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY e.arrived_at, e.seq) = 1"""
