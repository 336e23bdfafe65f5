"""Second checkpoints on one table, and sample times at the edges of their range."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater.operators.joins import subtract_by_key
from tidewater.operators.setops import union_shared_keys
from tidewater.plans.telemetry import floor_divide, sample_seconds
from tidewater.sources.keyed_batches import read_latest
from tidewater.sources.streams import stream_table
from tidewater.streaming.counts import stream_enrich_counts, stream_running_counts
from tidewater.streaming.ingest import stream_upsert
from tidewater.streaming.runner import batch_writer, read_last_batch, run_to_end, start


def source(spark, rows):
    folder = tempfile.mkdtemp(prefix="restart-src-")
    frame = spark.createDataFrame(rows, "k string, o long")
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    return f"{folder}/in", frame.schema


def test_a_new_checkpoint_adds_to_an_upserted_table(spark):
    out = tempfile.mkdtemp(prefix="restart-out-")
    for name, rows in (("first", [("a", 1), ("b", 1)]), ("second", [("b", 2), ("c", 1)])):
        path, schema = source(spark, rows)
        run_to_end(stream_upsert(stream_table(spark, path, schema), f"{out}/t", ["k"], ["o"], f"{out}/{name}", available_now=True))
    assert sorted(map(tuple, read_latest(spark, f"{out}/t", schema, ["k"], ["o"]).select("k", "o").collect())) == [("a", 1), ("b", 2), ("c", 1)]


def test_a_new_checkpoint_is_refused_where_batches_are_ordered(spark):
    out = tempfile.mkdtemp(prefix="restart-out-")
    path, schema = source(spark, [("a", 1), ("a", 2)])

    def run(checkpoint):
        counts = stream_running_counts(stream_table(spark, path, schema), "k")
        run_to_end(start(counts, batch_writer(spark, f"{out}/t"), f"{out}/{checkpoint}", "complete", available_now=True))

    run("first")
    spark.createDataFrame([("a", 3)], schema).write.mode("append").parquet(path)
    run("first")
    with pytest.raises(Exception, match="another checkpoint"):
        run("second")
    counts = spark.createDataFrame([], "k string, n long").schema
    assert [tuple(r) for r in read_last_batch(spark, f"{out}/t", counts).collect()] == [("a", 3)]


def test_a_changed_title_does_not_split_a_window(spark):
    out = tempfile.mkdtemp(prefix="restart-out-")
    path, schema = source(spark, [("a", 1)])
    for title in ("Old", "New"):
        dim = spark.createDataFrame([("a", title)], "id string, title string")
        stream = stream_table(spark, path, schema).withColumn("t", F.timestamp_seconds("o"))
        counts = stream_enrich_counts(stream, dim, "k", "id", ["title"], "t")
        run_to_end(start(counts, batch_writer(spark, f"{out}/t"), f"{out}/c", available_now=True))
        spark.createDataFrame([("a", 2)], schema).write.mode("append").parquet(path)
    written = spark.createDataFrame([], "id string, title string, n long").schema
    assert [tuple(r) for r in read_last_batch(spark, f"{out}/t", written).collect()] == [("a", "New", 2)]


def test_days_and_seconds_of_any_sample_time(spark):
    times = [-(2**63), -86401, -86400, -1, 0, 86399, 86400, 1741354970, 1741354970123, 2**63 - 1]
    rows = spark.createDataFrame([(t,) for t in times], "t long")
    got = rows.select(floor_divide("t", 86400), sample_seconds("t")).collect()
    assert [r[0] for r in got] == [t // 86400 for t in times]
    assert [r[1] for r in got][-3:-1] == [1741354970, 1741354970]


def test_hot_keys_are_split(spark):
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {n: spark.conf.get(n, None) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("k"), "id").repartition(8)
        orphans = subtract_by_key(rows, spark.range(5, 100).select(F.col("id").alias("k")).repartition(2), "k")
        assert len(orphans.collect()) == 60_000 - len([i for i in range(5, 100) if i % 3 == 0])
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
        shared = union_shared_keys(rows, spark.createDataFrame([(1, 7)], "k long, id long"), "k")
        spread = shared.where("id <> 7").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in spread) == 40_000 - 1 and len(spread) > 3
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
