"""Text feed jobs over ``feed_lines``: two channels of raw lines (9999 main, 9998 second).

Batch reports live here; the streaming counts are in :mod:`tidewater.plans.streams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timeparts import floor_to_seconds
from tidewater.operators.aggregates import distinct_by_key
from tidewater.operators.topk import latest_n
from tidewater.sources.tables import read_table

MAIN_CHANNEL = 9999


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines").select("seq", "arrived_at", "channel", "value")


def feed_top_values_per_window(spark: SparkSession, folder: str, k: int = 3, width_seconds: int = 60) -> DataFrame:
    """The ``k`` most frequent line values on the main feed per one-minute window."""
    main = feed_lines(spark, folder).where(F.col("channel") == MAIN_CHANNEL)
    counts = main.groupBy(floor_to_seconds("arrived_at", width_seconds).alias("window_start"), "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = latest_n(counts, [F.col("n").desc(), F.col("value").asc()], k, per=["window_start"])
    return ranked.select("window_start", "rank", "value", "n")


def feed_distinct_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct line values per UTC hour and channel."""
    rows = feed_lines(spark, folder)
    keys = [floor_to_seconds("arrived_at", 3600).alias("hour_start"), "channel"]
    return distinct_by_key(rows, keys, "value")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

FEED_TOP_VALUES_PER_WINDOW_SQL = """
WITH counts AS (
  SELECT make_timestamp(epoch_us(arrived_at) // 60000000 * 60000000) AS window_start, value, count(*) AS n
  FROM feed_lines WHERE channel = 9999 GROUP BY ALL
), ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, value ASC) AS INTEGER) AS rank,
         value, n
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 3"""
