"""Click feed jobs: validate video ids, stamp time-based click ids, count and rank clicks.

``click_feed`` rows are raw deliveries (``seq``, ``arrived_at``, ``value``); a redelivered
click repeats its whole row, so one click is one distinct ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timeparts import floor_to_seconds
from tidewater.operators.aggregates import distinct_by_key
from tidewater.operators.records import stamp_clicks
from tidewater.session import run_folder
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table

HOUR = 3600
DAY = 86400


def click_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_feed").select("seq", "arrived_at", "value")


def stamped(feed: DataFrame) -> DataFrame:
    return stamp_clicks(feed, "value", "arrived_at", "seq")


def valid_clicks(feed: DataFrame) -> DataFrame:
    """One row per delivered click (distinct seq) with a well-formed id: seq, arrived_at, video_id."""
    rows = stamped(feed).where(F.col("error").isNull()).select("seq", "arrived_at", "video_id")
    return rows.distinct()


def stamp_click_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every click line with its lower-case video id and version-1 click id, or an error."""
    return stamped(click_feed(spark, folder)).select("seq", "arrived_at", "value", "video_id", "click_id", "error")


def click_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Click lines whose video id is not a canonical UUID, written to ``out``/rejects."""
    rejects = stamped(click_feed(spark, folder)).where(F.col("error").isNotNull()).select("seq", "arrived_at", "value")
    out = out or run_folder(spark, "click_rejects")
    write_table(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def click_counts_by_video_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per video and UTC hour."""
    clicks = valid_clicks(click_feed(spark, folder))
    return (
        clicks.groupBy("video_id", floor_to_seconds("arrived_at", HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def video_click_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, first and last click per catalogue video, with its title and release year.

    Clicks are reduced per video before the join, so the catalogue join sees one row
    per clicked video however hot one video is.
    """
    per_video = valid_clicks(click_feed(spark, folder)).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.min("arrived_at").alias("first_click"),
        F.max("arrived_at").alias("last_click"),
    )
    catalogue = read_table(spark, folder, "videos").select("video_id", "title", "release_year")
    return per_video.join(catalogue, "video_id", "inner").select(
        "video_id", "title", "release_year", "n_clicks", "first_click", "last_click"
    )


def click_sessions(
    spark: SparkSession, folder: str, gap_seconds: int = 1800, bucket_seconds: int = 60
) -> DataFrame:
    """Bursts of clicks per video: a session ends when the next click of that video comes
    more than ``gap_seconds`` later. One row per session with its first and last click and
    its number of clicks (each delivered click once).

    A window over all clicks of the popular video would run in one task, so sessions are
    cut in two levels: within time buckets (a window per video and bucket, bounded by the
    click rate), then across buckets, where a bucket's first session continues the previous
    bucket's last one when the gap between them is small enough (a window over one summary
    row per video and bucket gives each local session its global number).
    """
    clicks = valid_clicks(click_feed(spark, folder)).select(
        "video_id", "seq", "arrived_at", F.unix_micros("arrived_at").alias("t")
    )
    gap = F.lit(gap_seconds * 1_000_000)
    clicks = clicks.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
    within = Window.partitionBy("video_id", "bucket").orderBy("t", "seq")
    starts = F.coalesce((F.col("t") - F.lag("t").over(within)) > gap, F.lit(True)).cast("int")
    local = clicks.withColumn("local", F.sum(starts).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("video_id", "bucket", "local").agg(
        F.min("arrived_at").alias("start"),
        F.max("arrived_at").alias("end"),
        F.min("t").alias("t_first"),
        F.max("t").alias("t_last"),
        F.count(F.lit(1)).alias("n"),
    )
    summary = pieces.groupBy("video_id", "bucket").agg(
        F.max("local").alias("n_local"), F.min("t_first").alias("t_first"), F.max("t_last").alias("t_last")
    )
    across = Window.partitionBy("video_id").orderBy("bucket")
    continues = F.coalesce((F.col("t_first") - F.lag("t_last").over(across)) <= gap, F.lit(False)).cast("int")
    before = Window.partitionBy("video_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("video_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = summary.withColumn("continues", continues).select(
        "video_id",
        "bucket",
        (F.coalesce(F.sum("n_local").over(before), F.lit(0)) - F.sum("continues").over(upto)).alias("offset"),
    )
    numbered = pieces.join(offsets, ["video_id", "bucket"]).withColumn("session", F.col("offset") + F.col("local"))
    return numbered.groupBy("video_id", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").cast("bigint").alias("n_clicks"),
    ).select("video_id", "session_start", "session_end", "n_clicks")


def click_distinct_videos_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct videos clicked per UTC day: exact, though a small error would be allowed.

    Pairs of day and video are made distinct first, so no task holds a whole day.
    """
    clicks = stamped(click_feed(spark, folder)).where(F.col("error").isNull())
    return distinct_by_key(clicks, [floor_to_seconds("arrived_at", DAY).alias("day_start")], "video_id")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

# Valid click lines with their lower-case id and version-1 click id: time fields from
# arrived_at in 100 ns units since 1582-10-15, clock sequence and node from seq.
STAMPED_CLICKS_SQL = """
WITH stamped AS (
  SELECT seq, arrived_at, value,
    regexp_full_match(value, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') AS ok,
    epoch_us(arrived_at) * 10 + 122192928000000000 AS t
  FROM click_feed
), clicks AS (
  SELECT seq, arrived_at, value, ok,
    CASE WHEN ok THEN lower(value) END AS video_id,
    CASE WHEN ok THEN printf('%08x-%04x-1%03x-%04x-%012x',
      t & 4294967295, (t >> 32) & 65535, (t >> 48) & 4095,
      ((seq >> 48) & 16383) | 32768, seq & 281474976710655) END AS click_id
  FROM stamped
)"""

STAMP_CLICK_IDS_SQL = STAMPED_CLICKS_SQL + """
SELECT seq, arrived_at, value, video_id, click_id, CASE WHEN NOT ok THEN 'video_id' END AS error FROM clicks"""

CLICK_REJECTS_SQL = STAMPED_CLICKS_SQL + """
SELECT seq, arrived_at, value FROM clicks WHERE NOT ok"""

CLICK_COUNTS_BY_VIDEO_HOUR_SQL = STAMPED_CLICKS_SQL + """, once AS (
  SELECT DISTINCT seq, arrived_at, video_id FROM clicks WHERE ok
)
SELECT video_id, make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start, count(*) AS n
FROM once GROUP BY ALL"""

VIDEO_CLICK_POPULARITY_SQL = STAMPED_CLICKS_SQL + """, once AS (
  SELECT DISTINCT seq, arrived_at, video_id FROM clicks WHERE ok
)
SELECT o.video_id, v.title, v.release_year, count(*) AS n_clicks,
       min(o.arrived_at) AS first_click, max(o.arrived_at) AS last_click
FROM once o JOIN videos v ON o.video_id = v.video_id GROUP BY o.video_id, v.title, v.release_year"""

CLICK_SESSIONS_SQL = STAMPED_CLICKS_SQL + """, once AS (
  SELECT DISTINCT seq, arrived_at, video_id FROM clicks WHERE ok
), flagged AS (
  SELECT *, CASE WHEN epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER w > 1800000000
                   OR lag(seq) OVER w IS NULL THEN 1 ELSE 0 END AS starts
  FROM once WINDOW w AS (PARTITION BY video_id ORDER BY arrived_at, seq)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY video_id ORDER BY arrived_at, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged
)
SELECT video_id, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS n_clicks
FROM numbered GROUP BY video_id, session"""
