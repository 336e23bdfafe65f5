"""Streaming jobs: the result does not depend on batching and survives a restart."""

import tempfile
import time

import pytest

from tests.helpers import add_parts, assert_same_bag, copy_table, duck, duck_rows, split_table, spark_rows
from tidewater.plans import streams as S

# (job, SQL statement of its result, table streamed, extra tables)
CASES = {
    "telemetry_stream_ingest": (S.telemetry_stream_ingest, S.TELEMETRY_STREAM_INGEST_SQL, "device_log", []),
    "readings_compaction": (S.readings_compaction, S.READINGS_COMPACTION_SQL, "device_log", []),
    "click_stream_store": (S.click_stream_store, S.CLICK_STREAM_STORE_SQL, "click_feed", []),
    "click_running_counts": (S.click_running_counts, S.CLICK_RUNNING_COUNTS_SQL, "click_feed", []),
    "feed_value_counts": (S.feed_value_counts, S.FEED_VALUE_COUNTS_SQL, "feed_lines", []),
    "feed_word_counts": (S.feed_word_counts, S.FEED_WORD_COUNTS_SQL, "feed_lines", []),
    "feed_running_counts": (S.feed_running_counts, S.FEED_RUNNING_COUNTS_SQL, "feed_lines", []),
    "feed_running_word_counts": (S.feed_running_word_counts, S.FEED_RUNNING_WORD_COUNTS_SQL, "feed_lines", []),
    "feed_stream_join_counts": (S.feed_stream_join_counts, S.FEED_STREAM_JOIN_COUNTS_SQL, "feed_lines", []),
    "feed_enriched_counts": (S.feed_enriched_counts, S.FEED_ENRICHED_COUNTS_SQL, "feed_lines", ["videos"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_many_micro_batches(spark, sf_dir, name):
    job, sql, table, extra = CASES[name]
    folder = tempfile.mkdtemp(prefix="stream-src-")
    split_table(sf_dir, table, folder, parts=4)
    for t in extra:
        copy_table(sf_dir, t, folder)
    result = job(spark, folder, max_files=1)
    assert_same_bag(spark_rows(result), duck_rows(duck(sf_dir), sql), name)


@pytest.mark.parametrize("name", ["telemetry_stream_ingest", "click_running_counts", "feed_value_counts", "feed_running_word_counts"])
def test_restart_from_checkpoint(spark, sf_dir, name):
    job, sql, table, extra = CASES[name]
    folder = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    split_table(sf_dir, table, folder, parts=4, first=2)
    for t in extra:
        copy_table(sf_dir, t, folder)
    job(spark, folder, max_files=1, out=out).collect()
    add_parts(sf_dir, table, folder, parts=4, start=2)
    result = job(spark, folder, max_files=1, out=out)
    assert_same_bag(spark_rows(result), duck_rows(duck(sf_dir), sql), name)
    again = job(spark, folder, max_files=1, out=out)
    assert_same_bag(spark_rows(again), duck_rows(duck(sf_dir), sql), name + " after a run with no new input")


def test_stream_upsert_keeps_latest_row_per_key(spark):
    import os

    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tidewater.sources.keyed_batches import read_latest
    from tidewater.sources.streams import stream_table
    from tidewater.streaming.ingest import stream_upsert
    from tidewater.streaming.runner import run_to_end

    schema = StructType([StructField("k", StringType()), StructField("v", StringType()), StructField("o", LongType())])
    src = tempfile.mkdtemp(prefix="upsert-src-")
    out = tempfile.mkdtemp(prefix="upsert-out-")
    batches = [[("a", "1", 1), ("b", "1", 2)], [("a", "2", 3)], [("b", None, 4), ("c", "9", 5)]]
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(os.path.join(src, "all"))
    for i, rows in enumerate(batches):
        target = os.path.join(src, "all", f"part-{i}.parquet")
        columns = list(zip(*rows))
        pq.write_table(pa.table({"k": columns[0], "v": columns[1], "o": pa.array(columns[2], pa.int64())}), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    stream = stream_table(spark, os.path.join(src, "all"), schema, max_files_per_trigger=1)
    run_to_end(stream_upsert(stream, f"{out}/t", ["k"], ["o"], f"{out}/c", available_now=True))
    table = read_latest(spark, f"{out}/t", schema, ["k"], order=["o"])
    assert sorted(tuple(r) for r in table.select("k", "v").fillna("null").collect()) == [("a", "2"), ("b", "null"), ("c", "9")]


def test_reset_starts_an_empty_generation_without_deleting(spark):
    import os

    from pyspark.sql.types import LongType, StructField, StructType

    from tidewater.sources.keyed_batches import open_table, read_batches, write_batch

    schema = StructType([StructField("k", LongType())])
    path = os.path.join(tempfile.mkdtemp(prefix="generations-"), "table")
    first = open_table(spark, path)
    write_batch(spark.createDataFrame([(1,), (2,)], schema), first, 0)
    assert open_table(spark, path) == first
    assert read_batches(spark, path, schema).count() == 2
    second = open_table(spark, path, reset=True)
    assert read_batches(spark, path, schema).count() == 0
    write_batch(spark.createDataFrame([(3,)], schema), second, 0)
    assert [r.k for r in read_batches(spark, path, schema).collect()] == [3]
    assert os.path.isdir(first)


def test_bounded_state_options_keep_results_on_ordered_input(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    split_table(sf_dir, "click_feed", folder, parts=3)
    result = S.click_running_counts(spark, folder, max_files=1, dedupe_horizon="1 day")
    assert_same_bag(spark_rows(result), duck_rows(duck(sf_dir), S.CLICK_RUNNING_COUNTS_SQL), "dedupe horizon")
    split_table(sf_dir, "feed_lines", folder, parts=3)
    counts = S.feed_value_counts(spark, folder, max_files=1, watermark="1 hour")
    assert_same_bag(spark_rows(counts), duck_rows(duck(sf_dir), S.FEED_VALUE_COUNTS_SQL), "watermark")


@pytest.mark.parametrize("name", ["telemetry_stream_ingest", "click_running_counts", "feed_stream_join_counts"])
def test_many_micro_batches_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql, table, extra = CASES[name]
    folder = tempfile.mkdtemp(prefix="stream-src-")
    split_table(odd, table, folder, parts=5)
    for t in extra:
        copy_table(odd, t, folder)
    assert_same_bag(spark_rows(job(spark, folder, max_files=2)), duck_rows(duck(odd), sql), name)


def test_echoes_of_one_very_frequent_line(spark, tmp_path):
    # Made-up lines: one value 40,000 times within four seconds, so that comparing all pairs would take minutes.
    rows = spark.range(40_000).selectExpr(
        "id seq", "timestamp_micros(1740787201000000 + id * 90) arrived_at", "if(id % 2 = 0, 9999, 9998) channel", "'beta' value"
    )
    rows.coalesce(1).write.parquet(str(tmp_path / "feed_lines.parquet"))
    began = time.monotonic()
    found = S.feed_echoes(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert found.where("echo_seq = seq + 1").count() == found.count() == 20_000
    assert time.monotonic() - began < 45
