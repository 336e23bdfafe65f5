"""Small worked examples: title lines, genre tags and pairs, and 4-second stream windows."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.operators import aggregates as A
from tidewater.operators import filters as P
from tidewater.operators import joins as J
from tidewater.sources.keyed_batches import read_latest
from tidewater.sources.streams import stream_table
from tidewater.streaming import counts as C
from tidewater.streaming.runner import batch_writer, read_last_batch, run_to_end, start

MOVIE_LINES = [
    "Salt Road, 2010", "Ash, Bone, 2010", "Ninth Lock, 1987", "Tin, 2011", "Marsh Light, 20100",
]


def test_title_lines_year_tags_pairs_and_lengths(spark):
    lines = spark.createDataFrame([(v,) for v in MOVIE_LINES], "value string")
    kept = P.filter_trailing_int(lines, "value", 2010)
    assert sorted(r.value for r in kept.collect()) == ["Ash, Bone, 2010", "Salt Road, 2010"]
    tagged = P.project_rows(kept, genres=F.array(F.lit("Family"), F.lit("Animation")))
    genres = A.distinct_elements(tagged, "genres", "genre")
    assert sorted(r.genre for r in genres.collect()) == ["Animation", "Family"]
    pairs = J.distinct_pairs(genres, "genre", "a", "b")
    assert sorted(tuple(r) for r in pairs.collect()) == [("Animation", "Family"), ("Family", "Animation")]
    stats = A.length_stats(lines, "value").collect()[0]
    assert (stats.total, stats.n, stats.truncated_mean, stats.mean) == (43, 5, 8, 43 / 5)


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = StructType([StructField("t", TimestampType()), StructField("k", StringType())])
# Stream A and B, one file per batch, times in seconds after T0.
STREAM_A = [[(0, "x"), (1, "x"), (2, "y")], [(5, "x")], [(100, "z")]]
STREAM_B = [[(1, "x"), (3, "w")], [(6, "y")], [(100, "z")]]


def _files(batches) -> str:
    folder = tempfile.mkdtemp(prefix="stream-fixture-")
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i}.parquet")
        times = [T0 + dt.timedelta(seconds=s) for s, _ in rows]
        pq.write_table(pa.table({"t": pa.array(times, pa.timestamp("us", tz="UTC")), "k": [k for _, k in rows]}), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def _run_update(spark, result, key):
    out = tempfile.mkdtemp(prefix="stream-fixture-out-")
    run_to_end(start(result, batch_writer(spark, f"{out}/r"), f"{out}/c", "update", available_now=True))
    return read_latest(spark, f"{out}/r", result.schema, key)


def _offset(ts: dt.datetime) -> int:
    """Seconds after T0 of a timestamp collected in the tests' UTC session."""
    return int((ts - T0.replace(tzinfo=None)).total_seconds())


def _by_window(rows):
    return sorted((_offset(r.window_start), r.k, r.n) for r in rows)


def test_window_counts_and_stream_join(spark):
    a = stream_table(spark, _files(STREAM_A), SCHEMA, max_files_per_trigger=1)
    counts = _run_update(spark, C.stream_count_values(a, "k", "t"), ["window_start", "k"])
    assert _by_window(counts.collect()) == [(0, "x", 2), (0, "y", 1), (4, "x", 1), (100, "z", 1)]
    a = stream_table(spark, _files(STREAM_A), SCHEMA, max_files_per_trigger=1)
    b = stream_table(spark, _files(STREAM_B), SCHEMA, max_files_per_trigger=1)
    joined = _run_update(spark, C.stream_join_counts(a, b, "k", "t"), ["window_start", "k"])
    assert _by_window(joined.collect()) == [(0, "x", 3), (100, "z", 2)]


def test_running_counts_and_enrichment(spark):
    a = stream_table(spark, _files(STREAM_A), SCHEMA, max_files_per_trigger=1)
    out = tempfile.mkdtemp(prefix="stream-fixture-out-")
    result = C.stream_running_counts(a, "k")
    run_to_end(start(result, batch_writer(spark, f"{out}/r"), f"{out}/c", "complete", available_now=True))
    final = read_last_batch(spark, f"{out}/r", StructType([StructField("k", StringType()), StructField("n", LongType())]))
    assert sorted(tuple(r) for r in final.collect()) == [("x", 3), ("y", 1), ("z", 1)]
    a = stream_table(spark, _files(STREAM_A), SCHEMA, max_files_per_trigger=1)
    dim = spark.createDataFrame([("x", "X title")], "id string, title string")
    enriched = _run_update(spark, C.stream_enrich_counts(a, dim, "k", "id", ["title"], "t"), ["window_start", "id"])
    rows = sorted((_offset(r.window_start), r.id, r.title, r.n) for r in enriched.collect())
    assert rows == [(0, "x", "X title", 2), (4, "x", "X title", 1)]
