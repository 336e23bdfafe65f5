"""Devices over time: their state at every sample, daily energy, faulty readings and clocks, and spells of low charge.

All start from the same readings: sample times are brought to whole seconds, and the
record that arrived last counts for each device, second and reading type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.packets import float32_from_bits
from tidewater.functions.timeparts import epoch_seconds_floor
from tidewater.operators.aggregates import pivot_readings
from tidewater.operators.timelines import carry_forward, floor_divide, with_next
from tidewater.plans.telemetry import _records_sql, device_log, latest_readings, valid_records, whole_seconds
from tidewater.session import run_folder
from tidewater.sources.sinks import write_table
from tidewater.sources.streams import stream_table
from tidewater.sources.tables import read_table, table_path
from tidewater.streaming.alerts import read_low_charge, stream_low_charge
from tidewater.streaming.ingest import DEVICE_LOG_SCHEMA
from tidewater.streaming.runner import run_to_end

DAY = 86_400


def _states(spark: SparkSession, folder: str, bucket_seconds: int) -> tuple[DataFrame, list[str]]:
    """Value bits of every reading type at every second with a sample, and the types' columns.

    The samples are written once, since carrying values forward reads them several times.
    """
    types = read_table(spark, folder, "reading_types").orderBy("data_type").collect()  # a small lookup: one row per column
    codes = {int(r["data_type"]): r["column_name"] for r in types}
    records = valid_records(device_log(spark, folder)).where(F.col("data_type").isin(list(codes)))
    latest = latest_readings(records.withColumn("sample_time", whole_seconds("sample_time")))
    names = list(codes.values())
    wide = pivot_readings(latest, codes, value="value_bits").withColumnRenamed("sample_time", "sample_second")
    path = run_folder(spark, "device_samples")
    write_table(wide, path)
    wide = spark.read.schema(wide.schema).parquet(path)
    return carry_forward(wide, ["device_id"], "sample_second", names, bucket_seconds), names


def device_state_timeline(spark: SparkSession, folder: str, bucket_seconds: int = DAY) -> DataFrame:
    """All readings of a device at every second with a sample, missing ones carried forward.

    One row per device and second. A reading that was not sampled then is the latest earlier one,
    however old; NaN is a value like any other.
    """
    states, names = _states(spark, folder, bucket_seconds)
    return states.select("device_id", "sample_second", *[float32_from_bits(F.col(n)).alias(n) for n in names])


def device_daily_energy(
    spark: SparkSession, folder: str, max_gap_seconds: int = DAY, bucket_seconds: int = DAY
) -> DataFrame:
    """Energy per device and day, charged and discharged apart, with the seconds that were measured.

    A device's power holds until its next sample. It is unknown while voltage or current is
    missing or not finite, and over silences longer than ``max_gap_seconds``. Intervals are split
    where a day ends.
    """
    states, _ = _states(spark, folder, bucket_seconds)
    rows = with_next(states, ["device_id"], "sample_second", "until", bucket_seconds)
    values = [float32_from_bits(F.col(c)).cast("double") for c in ("voltage_b", "current_b")]
    rows = rows.select("device_id", "sample_second", "until", values[0].alias("volts"), values[1].alias("amperes"))
    finite = (F.abs("volts") < float("inf")) & (F.abs("amperes") < float("inf"))  # NaN is above infinity
    rows = rows.where(finite & (F.try_subtract("until", "sample_second") <= max_gap_seconds))
    days = F.sequence(floor_divide("sample_second", DAY), floor_divide("(until - 1)", DAY))
    parts = rows.select("*", F.explode(days).alias("day"))
    seconds = F.least("until", (F.col("day") + 1) * DAY) - F.greatest("sample_second", F.col("day") * DAY)
    parts = parts.select("device_id", "day", seconds.alias("seconds"), (F.col("volts") * F.col("amperes") * seconds / 3600).alias("wh"))
    return parts.groupBy("device_id", "day").agg(
        F.sum("seconds").alias("measured_seconds"),
        F.sum(F.greatest("wh", F.lit(0.0))).alias("positive_wh"),
        F.sum(F.least("wh", F.lit(0.0))).alias("negative_wh"),
    )


def reading_anomalies(
    spark: SparkSession, folder: str, days: int = 7, min_readings: int = 20, deviations: float = 4.0
) -> DataFrame:
    """Readings far from what the device reported for that reading type over the ``days`` before.

    A reading is far if it lies more than ``deviations`` standard deviations from the mean of at
    least ``min_readings`` readings; its own day is left out. Readings are summed up by day, and
    these few figures are combined, so no task orders or holds a device's history.
    """
    records = valid_records(device_log(spark, folder)).join(read_table(spark, folder, "reading_types"), "data_type", "left_semi")
    latest = latest_readings(records.withColumn("sample_time", whole_seconds("sample_time")))
    value = float32_from_bits(F.col("value_bits"))
    rows = latest.select("device_id", "data_type", F.col("sample_time").alias("sample_second"), value.alias("data_value"))
    rows = rows.where(F.abs("data_value") < float("inf")).withColumn("day", floor_divide("sample_second", DAY))
    exact = F.col("data_value").cast("double")
    key = ["device_id", "data_type", "day"]
    daily = rows.groupBy(*key).agg(F.count("*").alias("n"), F.avg(exact).alias("mean"), F.var_pop(exact).alias("variance"))
    before = Window.partitionBy("device_id", "data_type").orderBy("day").rangeBetween(-days, -1)
    known = daily.select(*key, F.collect_list(F.struct("n", "mean", "variance")).over(before).alias("past"))

    def total(term):
        return F.aggregate("past", F.lit(0.0), lambda found, day: found + day["n"] * term(day))

    known = known.withColumn("n_baseline", total(lambda day: F.lit(1)).cast("long")).where(F.col("n_baseline") >= min_readings)
    known = known.withColumn("baseline_mean", total(lambda day: day["mean"]) / F.col("n_baseline"))
    spread = total(lambda day: day["variance"] + F.pow(day["mean"] - F.col("baseline_mean"), F.lit(2)))
    known = known.select(*key, "n_baseline", "baseline_mean", F.sqrt(spread / F.col("n_baseline")).alias("baseline_sd"))
    found = rows.join(known, key).where(F.abs(exact - F.col("baseline_mean")) > deviations * F.col("baseline_sd"))
    return found.select(
        "device_id", "sample_second", F.col("data_type").cast("int"), "data_value", "n_baseline", "baseline_mean", "baseline_sd"
    )


def device_clock_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far each device's clock lags behind the arrival of its records, per day of arrival (since 1970).

    A delivery can only add to the delay of a record, so the smallest one of a day,
    ``lag_seconds``, shows the clock: it is negative if the clock runs ahead. ``change_seconds`` is the
    difference from the device's last day with records, null on its first: a clock that drifts changes a
    little every day, and one that was reset changes at once. Devices have one row a day before any
    of them are put in order.
    """
    records = valid_records(device_log(spark, folder)).withColumn("received", epoch_seconds_floor("received_at"))
    delay = F.try_subtract("received", whole_seconds("sample_time"))
    daily = records.groupBy("device_id", floor_divide("received", DAY).alias("day")).agg(F.min(delay).alias("lag_seconds"))
    days = Window.partitionBy("device_id").orderBy("day")
    change = F.try_subtract("lag_seconds", F.lag("lag_seconds").over(days))
    return daily.where("lag_seconds is not null").withColumn("change_seconds", change)


def low_charge_alerts(spark: SparkSession, folder: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Stream the device log and return every spell of low charge: start, depth and recovery.

    The alerts and the checkpoint stay under ``out``; a later call with the same folder goes on
    with new records, and revises alerts that late or corrected ones change.
    """
    out = out or run_folder(spark, "low_charge_alerts")
    log = stream_table(spark, table_path(folder, "device_log"), DEVICE_LOG_SCHEMA, max_files_per_trigger=max_files)
    run_to_end(stream_low_charge(log, f"{out}/alerts", f"{out}/checkpoint", available_now=True))
    return read_low_charge(spark, f"{out}/alerts")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_CURRENT_SQL = _records_sql() + """, seconds AS (
  SELECT *, CASE WHEN sample_time > 2147483647 THEN sample_time // 1000 ELSE sample_time END AS sample_second
  FROM records
), readings AS (
  SELECT * FROM seconds
  QUALIFY row_number() OVER (PARTITION BY device_id, sample_second, data_type ORDER BY received_at DESC, seq DESC) = 1
)"""

_STATES_SQL = _CURRENT_SQL + """, wide AS (
  SELECT device_id, sample_second,
    max(data_value) FILTER (data_type = 1) AS voltage_a, max(data_value) FILTER (data_type = 2) AS voltage_b,
    max(data_value) FILTER (data_type = 3) AS current_b, max(data_value) FILTER (data_type = 4) AS temperature,
    max(data_value) FILTER (data_type = 5) AS soc
  FROM readings WHERE data_type BETWEEN 1 AND 5 GROUP BY ALL
), states AS (
  SELECT device_id, sample_second,
    last_value(voltage_a IGNORE NULLS) OVER w AS voltage_a, last_value(voltage_b IGNORE NULLS) OVER w AS voltage_b,
    last_value(current_b IGNORE NULLS) OVER w AS current_b, last_value(temperature IGNORE NULLS) OVER w AS temperature,
    last_value(soc IGNORE NULLS) OVER w AS soc
  FROM wide WINDOW w AS (PARTITION BY device_id ORDER BY sample_second)
)"""

DEVICE_STATE_TIMELINE_SQL = _STATES_SQL + """
SELECT * FROM states"""

DEVICE_DAILY_ENERGY_SQL = _STATES_SQL + """, spans AS (
  SELECT device_id, sample_second AS a, lead(sample_second) OVER (PARTITION BY device_id ORDER BY sample_second) AS b,
    voltage_b::DOUBLE * current_b::DOUBLE AS watts, isfinite(voltage_b) AND isfinite(current_b) AS known
  FROM states
), parts AS (
  SELECT *, unnest(generate_series(floor(a / 86400)::BIGINT, floor((b - 1) / 86400)::BIGINT)) AS day
  FROM spans WHERE known AND b - a <= 86400
), cut AS (
  SELECT device_id, day, watts, least(b, (day + 1) * 86400) - greatest(a, day * 86400) AS seconds FROM parts
)
SELECT device_id, day, sum(seconds)::BIGINT AS measured_seconds,
  coalesce(sum(watts * seconds / 3600) FILTER (watts > 0), 0) AS positive_wh,
  coalesce(sum(watts * seconds / 3600) FILTER (watts < 0), 0) AS negative_wh
FROM cut GROUP BY ALL"""

READING_ANOMALIES_SQL = _CURRENT_SQL + """, finite AS (
  SELECT device_id, sample_second, data_type, data_value, floor(sample_second / 86400) AS day FROM readings
  WHERE isfinite(data_value) AND data_type IN (SELECT data_type FROM reading_types)
), days AS (
  SELECT DISTINCT device_id, data_type, day FROM finite
), baselines AS (
  SELECT d.*, count(*) AS n_baseline, avg(CAST(b.data_value AS DOUBLE)) AS baseline_mean,
    stddev_pop(CAST(b.data_value AS DOUBLE)) AS baseline_sd
  FROM days d JOIN finite b ON b.device_id = d.device_id AND b.data_type = d.data_type AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT device_id, sample_second, data_type, data_value, n_baseline, baseline_mean, baseline_sd
FROM finite JOIN baselines USING (device_id, data_type, day)
WHERE abs(CAST(data_value AS DOUBLE) - baseline_mean) > 4 * baseline_sd"""

DEVICE_CLOCK_ERRORS_SQL = _CURRENT_SQL + """, delays AS (
  SELECT device_id, epoch_us(received_at) // 86400000000 AS day,
    TRY_CAST((epoch_us(received_at) // 1000000)::HUGEINT - sample_second AS BIGINT) AS delay
  FROM seconds
), daily AS (
  SELECT device_id, day, min(delay) AS lag_seconds FROM delays WHERE delay IS NOT NULL GROUP BY ALL
)
SELECT *, TRY_CAST(lag_seconds::HUGEINT - lag(lag_seconds) OVER (PARTITION BY device_id ORDER BY day) AS BIGINT) AS change_seconds
FROM daily"""

LOW_CHARGE_ALERTS_SQL = _CURRENT_SQL + """, charge AS (
  SELECT device_id, sample_second AS s, data_value AS v FROM readings WHERE data_type = 5 AND NOT isnan(data_value)
), runs AS (
  SELECT *, lead(s) OVER w AS next_s,
    row_number() OVER w - row_number() OVER (PARTITION BY device_id, v < 20 ORDER BY s) AS run
  FROM charge WINDOW w AS (PARTITION BY device_id ORDER BY s)
)
SELECT device_id, min(s) AS started_second, max(s) AS last_second, count(*) AS n_readings, min(v) AS lowest_soc,
  CASE WHEN count(next_s) = count(*) THEN max(next_s) END AS recovered_second
FROM runs WHERE v < 20 GROUP BY device_id, run"""
