"""Sources and sinks: raw text, text streams, catalog tables, copies into keyed tables."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidewater.sources.sinks import copy_rows, write_table
from tidewater.sources.streams import stream_lines, stream_table
from tidewater.sources.tables import ensure_table, scan_table, scan_text
from tidewater.streaming.runner import run_to_end


def test_scan_text_keeps_raw_lines(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "catalog.csv"), "w") as fh:
        fh.write("video_id,title,genres\n1,a, a,,b,,\n\n,,,\n")
    lines = [r.value for r in scan_text(spark, folder).collect()]
    assert lines == ["video_id,title,genres", "1,a, a,,b,,", "", ",,,"]


def test_stream_lines_reads_text_files(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("last line has no end\n\n two  blanks \r\nécru")
    out = tempfile.mkdtemp(prefix="lines-out-")
    stream = stream_lines(spark, "text", path=folder)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start(f"{out}/t")
    run_to_end(query)
    assert sorted(r.value for r in spark.read.parquet(f"{out}/t").collect()) == ["", " two  blanks ", "last line has no end", "écru"]


def test_ensure_table_is_idempotent(spark):
    schema = StructType([StructField("n_nationkey", IntegerType()), StructField("n_name", StringType())])
    location = tempfile.mkdtemp(prefix="table-")
    name = ensure_table(spark, "tidewater_test.nation", schema, location=location + "/nation")
    ensure_table(spark, "tidewater_test.nation", schema, location=location + "/nation")
    spark.createDataFrame([(1, "A"), (2, "B")], schema).write.insertInto(name)
    assert spark.table(name).count() == 2
    managed = ensure_table(spark, "tidewater_test.scratch_nation", schema, reset=True)
    spark.createDataFrame([(3, "C")], schema).write.insertInto(managed)
    ensure_table(spark, managed, schema, reset=True)
    assert spark.table(managed).count() == 0


def test_scan_table_pushes_predicate(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    write_table(spark.createDataFrame([("x", 1), ("y", 2)], "actor string, v int"), os.path.join(folder, "t.parquet"))
    df = scan_table(spark, folder, "t", columns=["v"], where=F.col("actor") == "x")
    assert [r.v for r in df.collect()] == [1]
    assert "EqualTo(actor,x)" in df._jdf.queryExecution().executedPlan().toString()


def test_copy_rows_keeps_other_columns(spark):
    target = spark.createDataFrame([("T", "2001", "PG", None, None)], "title string, release_date string, mpaa string, added_date string, description string")
    listing = spark.createDataFrame(
        [("A", "T", "2020-01-01", None), ("A", "T", "2021-01-01", "d"), ("B", "U", "2020-01-01", "e")],
        "actor string, title string, added_date string, description string",
    )
    merged = copy_rows(listing, target, ["title"], ["title", "added_date", "description"], where=F.col("actor") == "A", order=["added_date", "description"])
    assert [tuple(r) for r in merged.collect()] == [("T", "2001", "PG", "2021-01-01", "d")]


def test_a_backlog_is_taken_in_bounded_batches(spark, tmp_path):
    rows = spark.range(9)
    write_table(rows, str(tmp_path / "log"), files=3)
    stream = stream_table(spark, str(tmp_path / "log"), rows.schema, max_bytes_per_trigger=1)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c"))
    query = writer.trigger(availableNow=True).start(str(tmp_path / "t"))
    run_to_end(query)
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "t")).collect()) == list(range(9))
    assert len([f for f in os.listdir(tmp_path / "c" / "commits") if f.isdigit()]) == 3
