"""Spells of low charge, revised while readings arrive late or corrected.

Every micro-batch stores its charge readings by day. Then the days of the devices it touched are
read again and cut into runs of low and sufficient charge, which replace those days' earlier
runs. Readers join low runs that meet where a day ends. A batch therefore costs as much as the
device days it touches, and the alerts depend neither on batching nor on restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, FloatType, LongType, StringType, StructField, StructType

from tidewater.functions.packets import float32_from_bits
from tidewater.operators.layout import spread
from tidewater.operators.timelines import floor_divide
from tidewater.plans.telemetry import latest_readings, valid_records, whole_seconds
from tidewater.sources.keyed_batches import BATCH_COLUMN, open_table, read_batches, read_latest, write_batch
from tidewater.streaming.ingest import STORED_READINGS
from tidewater.streaming.runner import DEFAULT_TRIGGER, start

CHARGE_TYPE = 5
DAY = 86_400
STORED_CHARGE = StructType([*STORED_READINGS.fields]).add("day", LongType())
_RUN = StructType([
    *[StructField(c, LongType()) for c in ("started", "last", "n")],
    StructField("lowest", FloatType()), StructField("low", BooleanType()), StructField("first", BooleanType()),
    StructField("next", LongType()),
])
DEVICE_DAYS = StructType().add("device_id", StringType()).add("day", LongType()).add("runs", ArrayType(_RUN))
_DEVICE_DAY = ["device_id", "day"]


def charge_runs(readings: DataFrame, low: Column) -> DataFrame:
    """Longest runs of equal ``low`` per device and day, as one array per device and day.

    ``first`` marks the day's first run; ``next`` is the start of the run that follows on the
    same day. Runs of sufficient charge are kept only at both ends of a day.
    """
    order = Window.partitionBy(*_DEVICE_DAY).orderBy("sample_time")
    rows = readings.withColumn("low", low)
    rows = rows.withColumn("turn", F.coalesce(F.lag("low").over(order) != F.col("low"), F.lit(False)).cast("int"))
    runs = rows.withColumn("run", F.sum("turn").over(order)).groupBy(*_DEVICE_DAY, "run").agg(
        F.min("sample_time").alias("started"), F.max("sample_time").alias("last"), F.count("*").alias("n"),
        F.min("soc").alias("lowest"), F.bool_and("low").alias("low"),
    )
    following = F.lead("started").over(Window.partitionBy(*_DEVICE_DAY).orderBy("run"))
    runs = runs.withColumn("first", F.col("run") == 0).withColumn("next", following)
    runs = runs.where(F.col("low") | F.col("first") | F.col("next").isNull())
    fields = F.struct("started", "last", "n", "lowest", "low", "first", "next")
    return runs.groupBy(*_DEVICE_DAY).agg(F.sort_array(F.collect_list(fields)).alias("runs"))


def stream_low_charge(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    min_soc: float = 20.0,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the low-charge alerts of a stream of raw device records under ``path``.

    The tables are created if absent and take one checkpoint. Read the alerts with
    :func:`read_low_charge`.
    """
    spark = stream.sparkSession
    readings_folder, runs_folder = open_table(spark, f"{path}/readings"), open_table(spark, f"{path}/runs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = valid_records(spread(batch)).where(F.col("data_type") == CHARGE_TYPE)
        latest = latest_readings(records.withColumn("sample_time", whole_seconds("sample_time")))
        latest = latest.withColumn("day", floor_divide("sample_time", DAY)).select(*STORED_CHARGE.fieldNames())
        latest = latest.repartition("day", F.pmod(F.xxhash64("device_id"), F.lit(16)))  # few files a day, none with all of it
        write_batch(latest, readings_folder, batch_id, sole=True, partition_by=["day"])
        stored = read_batches(spark, f"{path}/readings", STORED_CHARGE)
        touched = stored.where(F.col(BATCH_COLUMN) == batch_id).select(*_DEVICE_DAY).distinct()
        readings = latest_readings(stored.join(touched, _DEVICE_DAY, "left_semi"))
        readings = readings.withColumn("day", floor_divide("sample_time", DAY)).withColumn("soc", float32_from_bits(F.col("value_bits")))
        runs = charge_runs(readings.where(~F.isnan("soc")), F.col("soc") < min_soc)
        # A day whose readings have all become NaN replaces its earlier runs by none.
        write_batch(touched.join(runs, _DEVICE_DAY, "left"), runs_folder, batch_id, sole=True)

    return start(stream.select("seq", "received_at", "value"), handle, checkpoint, "append", trigger, available_now)


def read_low_charge(spark: SparkSession, path: str) -> DataFrame:
    """The alerts as they stand: one row per device and longest unbroken run of low readings.

    Only the first and last run of each day are ordered over a device's whole history.
    """
    runs = read_latest(spark, f"{path}/runs", DEVICE_DAYS, _DEVICE_DAY).select("device_id", F.inline("runs"))
    edge = F.col("first") | F.col("next").isNull()
    order = Window.partitionBy("device_id").orderBy("started")
    open_end = F.col("low") & F.col("next").isNull()
    edges = runs.where(edge).select(
        "*",
        F.coalesce(F.lag(open_end).over(order) & F.col("low"), F.lit(False)).alias("goes_on"),
        F.coalesce("next", F.lead("started").over(order)).alias("recovered"),
    )
    edges = edges.withColumn("alert", F.sum((~F.col("goes_on")).cast("int")).over(order)).where("low")
    joined = edges.groupBy("device_id", "alert").agg(
        F.min("started").alias("started_second"), F.max("last").alias("last_second"), F.sum("n").alias("n_readings"),
        F.min("lowest").alias("lowest_soc"), F.max_by("recovered", "started").alias("recovered_second"),
    )
    inner = runs.where(~edge & F.col("low")).select(
        "device_id", F.col("started").alias("started_second"), F.col("last").alias("last_second"), F.col("n").alias("n_readings"),
        F.col("lowest").alias("lowest_soc"), F.col("next").alias("recovered_second"),
    )
    return joined.drop("alert").unionByName(inner)
