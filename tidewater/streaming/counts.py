"""Streaming counts over a streaming DataFrame.

Windows are tumbling intervals of an event-time column aligned to the epoch (4 seconds
by default), so a replay over the same rows gives the same result however it is cut
into micro-batches. An optional ``watermark`` bounds state for unbounded production
streams; without it nothing is dropped and every window's state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import jvm_split

DEFAULT_WIDTH = "4 seconds"


def _watermarked(stream: DataFrame, ts: str, watermark: str | None) -> DataFrame:
    return stream.withWatermark(ts, watermark) if watermark else stream


def stream_count_values(
    stream: DataFrame, key: str, ts: str, width: str = DEFAULT_WIDTH, watermark: str | None = None, out: str | None = None
) -> DataFrame:
    """Occurrences of each ``key`` value in each window: window_start, key, n."""
    rows = _watermarked(stream, ts, watermark)
    return rows.groupBy(F.window(ts, width).alias("w"), F.col(key).alias(out or key)).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), out or key, "n")


def split_words(stream: DataFrame, column: str, out: str = "word") -> DataFrame:
    """One row per word of ``column``, split at single spaces as the JVM's ``split(" ")`` does."""
    others = [c for c in stream.columns if c != column]
    return stream.select(*others, F.explode(jvm_split(F.col(column), " ")).alias(out))


def stream_word_count(
    stream: DataFrame, column: str, ts: str, width: str = DEFAULT_WIDTH, watermark: str | None = None
) -> DataFrame:
    """Word counts per window (not cumulative): window_start, word, n."""
    return stream_count_values(split_words(stream, column), "word", ts, width, watermark)


def stream_join_counts(
    a: DataFrame, b: DataFrame, key: str, ts: str, width: str = DEFAULT_WIDTH, watermark: str | None = None
) -> DataFrame:
    """For values seen on both streams in the same window, the sum of both counts.

    The two streams are tagged and unioned into one windowed aggregate that counts each
    side; a row qualifies once both counts exceed zero. One stateful operator, and it
    runs in update mode, which a join of two aggregates does not allow.
    """
    tagged = a.select(F.col(ts), F.col(key), F.lit(True).alias("_a")).unionByName(
        b.select(F.col(ts), F.col(key), F.lit(False).alias("_a"))
    )
    rows = _watermarked(tagged, ts, watermark)
    counts = rows.groupBy(F.window(ts, width).alias("w"), F.col(key)).agg(
        F.count_if(F.col("_a")).alias("na"), F.count_if(~F.col("_a")).alias("nb")
    )
    return counts.where((F.col("na") > 0) & (F.col("nb") > 0)).select(
        F.col("w.start").alias("window_start"), key, (F.col("na") + F.col("nb")).alias("n")
    )


def stream_running_counts(stream: DataFrame, key: str, out: str | None = None) -> DataFrame:
    """All-time count per value; in ``complete`` mode every value is emitted each batch."""
    return stream.groupBy(F.col(key).alias(out or key)).agg(F.count(F.lit(1)).alias("n"))


def stream_enrich_counts(
    stream: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    attributes: list[str],
    ts: str,
    width: str = DEFAULT_WIDTH,
    watermark: str | None = None,
) -> DataFrame:
    """Window counts of ``key`` values found in a static table, with that table's attributes.

    Values are counted before the join, so the state holds nothing of the table: a changed
    attribute never splits a window's count, and a hot value is reduced before it is shuffled.
    """
    table = dim.select(F.col(dim_key).alias("_dk"), *attributes)
    counts = stream_count_values(stream.where(F.col(key).isNotNull()), key, ts, width, watermark)
    joined = counts.join(table, counts[key] == table["_dk"], "inner")
    return joined.select("window_start", F.col("_dk").alias(dim_key), *attributes, "n")


def stream_lines_in_reach(left: DataFrame, right: DataFrame, max_wait: int, max_late: str) -> DataFrame:
    """Rows of both streams that have one ``value``, listed where a row of ``right`` may follow one of ``left``.

    Both streams have ``seq``, ``value`` and ``arrived_at``. There is one row per value and interval, with its
    ``lines``; every line of ``left`` is in one interval, which also holds all lines that follow it within
    ``max_wait`` seconds. An interval is given again, with all its lines, when further ones come. It is
    forgotten once only lines more than ``max_late`` behind the newest one could join it.
    """
    lines = left.select("seq", "value", "arrived_at", F.lit(False).alias("follows")).unionByName(
        right.select("seq", "value", "arrived_at", F.lit(True).alias("follows"))
    )
    # Intervals overlap by the wait, so only the lines that arrive in an overlap are held twice.
    step = 4 * max_wait
    reach = F.window("arrived_at", f"{step + max_wait} seconds", f"{step} seconds")
    lines = lines.where("value is not null").withWatermark("arrived_at", max_late).withColumn("reach", reach)
    lines = lines.where(F.col("follows") | (F.col("arrived_at") < F.col("reach.start") + F.expr(f"interval {step} seconds")))
    return lines.groupBy("reach", "value").agg(F.collect_list(F.struct("arrived_at", "follows", "seq")).alias("lines"))


def first_followers(reached: DataFrame, max_wait: int) -> DataFrame:
    """The first follower of each line given by :func:`stream_lines_in_reach`: ``echo_seq``, ``echo_arrived_at``.

    Lines are read once from the latest to the earliest, so the work grows with their number and
    not with that of their pairs.
    """
    lines = reached.select("reach", "value", F.inline("lines"))
    backwards = Window.partitionBy("reach", "value").orderBy(F.desc("arrived_at"), F.desc("follows"), F.desc("seq"))
    follower = F.when(F.col("follows"), F.struct("arrived_at", "seq"))
    nearest = F.last(follower, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = lines.withColumn("echo", nearest).where(~F.col("follows"))
    found = found.where(F.col("echo.arrived_at") <= F.col("arrived_at") + F.expr(f"interval {max_wait} seconds"))
    return found.select(
        "seq", "value", "arrived_at", F.col("echo.seq").alias("echo_seq"), F.col("echo.arrived_at").alias("echo_arrived_at")
    )
