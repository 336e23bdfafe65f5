"""Device telemetry: parse raw queue records, decode packets, keep the latest reading per key.

The live pipeline reads raw records such as ``[u'pump-u12', u'1741354970', u'AA55...F6']``,
decodes each hex packet into a signed reading type, a float32 value and a check byte,
and upserts readings keyed on ``(device_id, sample_time, data_type)``. The jobs here
are its batch form plus the reports built on the same decoded records.

Bit-exact values: decoded rows carry ``value_bits``, the 32 raw bits of the float.
Groupings that compare values use the bits, because Spark treats -0.0 and 0.0 as one
key; the float is rebuilt from the bits at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.packets import float32_from_bits
from tidewater.functions.timeparts import epoch_seconds_floor, floor_to_seconds, instant_sequence_order
from tidewater.operators.aggregates import pivot_readings
from tidewater.operators.layout import spread
from tidewater.operators.records import decode_packets, parse_envelopes
from tidewater.operators.timelines import floor_divide
from tidewater.session import run_folder
from tidewater.sources.sinks import upsert, write_table
from tidewater.sources.tables import read_table

READING_KEY = ["device_id", "sample_time", "data_type"]
ARRIVAL_ORDER = ["received_at", "seq"]
READING_COLUMNS = ["device_id", "sample_time", "data_type", "data_value", "data_crc"]

# Split point of the incremental merge: records received before it form the target.
MERGE_CUTOFF = dt.datetime(2025, 3, 16, tzinfo=dt.timezone.utc)


def device_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log, spread over the cores when it arrives in fewer files than cores:
    parsing and decoding are the costly per-row steps of every telemetry job."""
    return spread(read_table(spark, folder, "device_log").select("seq", "received_at", "value"))


def valid_records(log: DataFrame, strict_compat: bool = False) -> DataFrame:
    """Valid records, decoded: seq, received_at, device_id, sample_time, data_type,
    value_bits, data_value, data_crc. Repeated rows stay repeated."""
    parsed = parse_envelopes(log, "value", strict_compat).where(F.col("error").isNull())
    decoded = decode_packets(parsed, "packet", keep_bits=True)
    return decoded.select(
        "seq", "received_at", "device_id", "sample_time", "data_type", "value_bits", "data_value", "data_crc"
    )


def with_value_from_bits(df: DataFrame) -> DataFrame:
    return df.withColumn("data_value", float32_from_bits(F.col("value_bits")))


def latest_readings(records: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per reading key, from the record with the greatest (received_at, seq).

    Returns the key, ``value_bits``, ``data_crc``, the winning ``received_at``/``seq`` and its
    ``carried`` columns.
    Every aggregate is a ``max_by`` over one fixed-width ordering (the pair packed into a
    decimal), so Spark runs a hash aggregate with a partial step before the shuffle.
    """
    order = instant_sequence_order("received_at", "seq")
    return records.groupBy(*READING_KEY).agg(
        *[F.max_by(c, order).alias(c) for c in ["value_bits", "data_crc", *ARRIVAL_ORDER, *carried]]
    )


def readings_table(latest: DataFrame) -> DataFrame:
    """The public readings shape: device_id, sample_time, data_type, data_value, data_crc."""
    return with_value_from_bits(latest).select(*READING_COLUMNS)


def current_readings(spark: SparkSession, folder: str, strict_compat: bool = False) -> DataFrame:
    """Latest decoded reading per key over the whole device log, with ``value_bits``."""
    return latest_readings(valid_records(device_log(spark, folder), strict_compat))


def rejected_records(log: DataFrame, strict_compat: bool = False) -> DataFrame:
    parsed = parse_envelopes(log, "value", strict_compat)
    return parsed.where(F.col("error").isNotNull()).select("seq", "received_at", "value", "error")


# ---------------------------------------------------------------- record-level jobs


def parse_log_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every device log row split into device id, sample time and packet, or an error."""
    parsed = parse_envelopes(device_log(spark, folder), "value")
    return parsed.select("seq", "received_at", "device_id", "sample_time", "packet", "error")


def decode_packet_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid device record with its decoded reading type, value and check byte."""
    records = valid_records(device_log(spark, folder))
    return records.select("seq", "device_id", "sample_time", "data_type", "data_value", "data_crc")


def telemetry_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine: unparsable records with their reason, written to ``out``/rejects."""
    out = out or run_folder(spark, "telemetry_rejects")
    write_table(rejected_records(device_log(spark, folder)), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def telemetry_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per UTC arrival day and reason, with the first and last sequence
    number: a daily quality report on the raw feed."""
    rejects = rejected_records(device_log(spark, folder))
    return rejects.groupBy(floor_to_seconds("received_at", 86400).alias("day_start"), "error").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


# ---------------------------------------------------------------- ingest


def ingest_batch(log: DataFrame, readings_path: str, rejects_path: str, strict_compat: bool = False) -> None:
    """Batch ingest: write the latest reading per key and, separately, the rejects."""
    readings = readings_table(latest_readings(valid_records(log, strict_compat)))
    write_table(readings, readings_path)
    write_table(rejected_records(log, strict_compat), rejects_path)


def telemetry_batch_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Latest decoded reading per device, sample time and type; writes ``out``/readings and ``out``/rejects."""
    out = out or run_folder(spark, "telemetry_batch_ingest")
    ingest_batch(device_log(spark, folder), f"{out}/readings", f"{out}/rejects")
    return spark.read.parquet(f"{out}/readings")


def telemetry_strict_compat_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest with the original clean-up that deletes every bracket, quote and 'u'."""
    return readings_table(current_readings(spark, folder, strict_compat=True))


def merge_readings(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert decoded update records into a readings table keyed on device, time and type.

    ``target`` has the key, ``value_bits`` and ``data_crc``; ``updates`` are decoded
    records. The newest update per key by (received_at, seq) wins; it is picked by the
    same hash aggregate as the readings themselves before the merge join.
    """
    return upsert(
        target.select(*READING_KEY, "value_bits", "data_crc"),
        latest_readings(updates).select(*READING_KEY, "value_bits", "data_crc"),
        READING_KEY,
        columns=["value_bits", "data_crc"],
        updates_unique=True,
    )


def readings_incremental_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge records received from the cutoff on into the readings built before it, as ``out``/readings."""
    records = valid_records(device_log(spark, folder))
    cutoff = F.lit(MERGE_CUTOFF)
    target = latest_readings(records.where(F.col("received_at") < cutoff))
    updates = records.where(F.col("received_at") >= cutoff)
    out = out or run_folder(spark, "readings_incremental_merge")
    write_table(readings_table(merge_readings(target, updates)), f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


# ---------------------------------------------------------------- reports on current readings


def readings_wide_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device and sample time with one column per mapped reading type."""
    types = read_table(spark, folder, "reading_types")
    # The names of this small lookup become columns, so the driver reads it.
    mapping = types.orderBy("data_type").collect()
    names = [r["column_name"] for r in mapping]
    codes = {int(r["data_type"]): r["column_name"] for r in mapping}
    wide = pivot_readings(current_readings(spark, folder), codes, value="value_bits")
    return wide.select("device_id", "sample_time", *[float32_from_bits(F.col(n)).alias(n) for n in names])


def device_daily_reading_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, min, max and mean of current readings per device and type, NaN ignored."""
    readings = with_value_from_bits(current_readings(spark, folder))
    value = F.when(F.isnan("data_value"), F.lit(None)).otherwise(F.col("data_value"))
    return (
        readings.withColumn("day", floor_divide("sample_time", 86400))
        .withColumn("v", value)
        .groupBy("device_id", "day", "data_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
            F.avg(F.col("v").cast("double")).alias("mean_value"),
        )
    )


def reading_value_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of current values per type, NaN ignored.

    ``percentile_approx`` keeps a mergeable sketch per group, so it needs one pass and
    partial aggregation; its rank error is about ``1 / accuracy`` of the count.
    """
    readings = with_value_from_bits(current_readings(spark, folder)).where(~F.isnan("data_value"))
    q = F.percentile_approx("data_value", [0.5, 0.95], accuracy)
    return (
        readings.groupBy("data_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("data_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def sample_seconds(column: str) -> Column:
    """A sample time in seconds: some devices send milliseconds, which are 10^11 and more."""
    return F.expr(f"if({column} >= 100000000000, {column} div 1000, {column})")


def whole_seconds(column: str) -> Column:
    """A sample time in seconds, where values above the 32-bit range are taken as milliseconds."""
    return F.expr(f"if({column} > 2147483647, {column} div 1000, {column})")


def device_reading_gaps(spark: SparkSession, folder: str, bucket_seconds: int = 86400) -> DataFrame:
    """Per device and reading type: samples, first and last sample time, and the longest gap
    between consecutive current sample times (null with fewer than two samples).

    A window over a whole (device, type) would put a hot device's history in one task, so
    the gaps are found in two levels: within time buckets (a window per device, type and
    bucket, bounded by the device's sampling rate) and between consecutive buckets (a
    window over one summary row per bucket). The longest gap is the larger of the two.
    Sample times of 10^11 and more are epoch milliseconds and are brought to seconds first.
    """
    readings = current_readings(spark, folder).select("device_id", "data_type", "sample_time")
    readings = readings.withColumn("sample_time", sample_seconds("sample_time"))
    t = F.col("sample_time")
    readings = readings.withColumn("bucket", floor_divide("sample_time", bucket_seconds))
    group = ["device_id", "data_type"]
    within = Window.partitionBy(*group, "bucket").orderBy("sample_time")
    gaps = readings.withColumn("gap", F.try_subtract(t, F.lag(t).over(within)))
    buckets = gaps.groupBy(*group, "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sample_time").alias("first"),
        F.max("sample_time").alias("last"),
        F.max("gap").alias("inner_gap"),
    )
    across = Window.partitionBy(*group).orderBy("bucket")
    buckets = buckets.withColumn("cross_gap", F.try_subtract(F.col("first"), F.lag("last").over(across)))
    return buckets.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("n_samples"),
        F.min("first").alias("first_sample_time"),
        F.max("last").alias("last_sample_time"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap_seconds"),
    )


# ---------------------------------------------------------------- reports on valid records


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: valid records, distinct readings, newest sample time and arrival."""
    records = valid_records(device_log(spark, folder))
    return records.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("sample_time", "data_type").alias("n_readings"),
        F.max("sample_time").alias("last_sample_time"),
        F.max("received_at").alias("last_received_at"),
    )


def late_readings(spark: SparkSession, folder: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Valid records that arrived more than ``max_lag_seconds`` after their sample time."""
    records = valid_records(device_log(spark, folder))
    lag = F.try_subtract(epoch_seconds_floor("received_at"), F.col("sample_time"))
    late = records.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > F.lit(max_lag_seconds))
    return late.select("seq", "device_id", "sample_time", "data_type", "received_at", "lag_seconds").distinct()


def reading_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Readings (key and bit-exact value) delivered under more than one sequence number."""
    records = valid_records(device_log(spark, folder))
    reading = [*READING_KEY, "value_bits", "data_crc"]
    # Copies share a seq, so one row per (reading, seq) first; the skewed device spreads
    # over this wider key before the narrower grouping.
    deliveries = records.select(*reading, "seq").distinct()
    grouped = deliveries.groupBy(*reading).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return with_value_from_bits(grouped.where(F.col("n_deliveries") > 1)).select(
        *READING_KEY, "data_value", "data_crc", "n_deliveries", "first_seq", "last_seq"
    )


def reading_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys whose deliveries carry two or more versions, and the version kept."""
    records = valid_records(device_log(spark, folder))
    versions = records.groupBy(*READING_KEY, "value_bits", "data_crc").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(instant_sequence_order("received_at", "seq")).alias("newest"),
    )
    per_key = versions.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("n").alias("n_records"),
        F.max_by("value_bits", "newest").alias("kept_bits"),
        F.max_by("data_crc", "newest").alias("kept_crc"),
    )
    return per_key.where(F.col("n_versions") >= 2).select(
        *READING_KEY,
        "n_versions",
        "n_records",
        float32_from_bits(F.col("kept_bits")).alias("kept_value"),
        "kept_crc",
    )


def readings_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every insert and every correction of a reading, with its old and new value.

    A reading's records are taken in order of (received_at, seq). One that repeats the value
    and check byte before it, bit for bit, changes nothing and gives no row.
    """
    columns = ["seq", *READING_KEY, "received_at", "value_bits", "data_crc"]
    records = valid_records(device_log(spark, folder)).select(*columns).distinct()
    history = Window.partitionBy(*READING_KEY).orderBy(*ARRIVAL_ORDER)
    steps = records.select(
        "*", F.lag("value_bits").over(history).alias("old_bits"), F.lag("data_crc").over(history).alias("old_crc")
    )
    first = F.col("old_bits").isNull()
    changed = steps.where(first | (F.col("old_bits") != F.col("value_bits")) | (F.col("old_crc") != F.col("data_crc")))
    return changed.select(
        "seq", "received_at", *READING_KEY,
        F.when(first, "insert").otherwise("update").alias("change"),
        float32_from_bits(F.col("old_bits")).alias("old_value"), "old_crc",
        float32_from_bits(F.col("value_bits")).alias("new_value"), F.col("data_crc").alias("new_crc"),
    )


def top_devices_by_records(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most valid records and their share of all valid records."""
    parsed = parse_envelopes(device_log(spark, folder), "value").where(F.col("error").isNull())
    counts = parsed.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    # The total comes from the per-device counts, so the scalar subquery reuses their
    # shuffle instead of parsing the log a second time.
    total = counts.select(F.sum("n")).scalar()
    # orderBy + limit plans as a distributed top-k; the window ranks only the k kept rows.
    top = counts.orderBy(F.col("n").desc(), F.col("device_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("device_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "device_id",
        "n",
        (F.col("n").cast("double") / total.cast("double")).alias("share"),
    )


# ---------------------------------------------------------------- layout


def device_log_compacted(spark: SparkSession, folder: str, files: int | None = None, out: str | None = None) -> DataFrame:
    """Rewrite the raw log into ``files`` evenly sized files in ``out``/device_log; rows are unchanged."""
    n = files or max(1, spark.sparkContext.defaultParallelism)
    out = out or run_folder(spark, "device_log_compacted")
    write_table(device_log(spark, folder), f"{out}/device_log", files=n)
    return spark.read.parquet(f"{out}/device_log")


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-empty partition of the device log as it is read."""
    from tidewater.operators.layout import partition_profile as profile

    return profile(read_table(spark, folder, "device_log"))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the jobs above return, for DuckDB over the same tables
# registered as views under their own names. The tests compare each job with its SQL.


def _records_sql(strict_compat: bool = False) -> str:
    """CTEs ``checked`` (every row with its fields and error) and ``records`` (valid, decoded)."""
    if strict_compat:
        cleaned = r"regexp_replace(value, '[\[\]''u]', '', 'g')"
        field = r"regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    else:
        cleaned = "replace(replace(value, '[', ''), ']', '')"
        field = (
            r"regexp_replace(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), "
            r"'^u?''(.*)''$', '\1', 's')"
        )
    return f"""
WITH cleaned AS (
  SELECT seq, received_at, value, {cleaned} AS v FROM device_log
), split AS (
  SELECT seq, received_at, value,
    list_transform(
      CASE WHEN v = '' THEN ['']
           WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(v, ',+$', ''), ',') END,
      lambda f: {field}) AS fields
  FROM cleaned
), checked AS (
  SELECT seq, received_at, value, fields,
    CASE WHEN len(fields) <> 3 THEN 'field_count'
         WHEN fields[1] = '' THEN 'device_id'
         WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') OR TRY_CAST(fields[2] AS BIGINT) IS NULL
           THEN 'sample_time'
         WHEN NOT regexp_full_match(fields[3], '([0-9A-Fa-f]{{2}}){{10,}}') THEN 'packet'
    END AS error
  FROM split
), hexed AS (
  SELECT seq, received_at, fields[1] AS device_id, CAST(fields[2] AS BIGINT) AS sample_time,
    CAST('0x' || substr(fields[3], 9, 2) AS INTEGER) AS type_byte,
    CAST('0x' || substr(fields[3], 17, 2) || substr(fields[3], 15, 2)
              || substr(fields[3], 13, 2) || substr(fields[3], 11, 2) AS UBIGINT) AS bits,
    CAST('0x' || substr(fields[3], 19, 2) AS INTEGER) AS data_crc
  FROM checked WHERE error IS NULL
), records AS (
  SELECT seq, received_at, device_id, sample_time,
    CASE WHEN type_byte >= 128 THEN type_byte - 256 ELSE type_byte END AS data_type,
    bits, CAST(CAST(CAST(bits AS UINTEGER) AS BIT) AS FLOAT) AS data_value, data_crc
  FROM hexed
)"""


def _readings_sql(strict_compat: bool = False) -> str:
    return _records_sql(strict_compat) + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, sample_time, data_type
                               ORDER BY received_at DESC, seq DESC) AS rn
  FROM records
), readings AS (
  SELECT device_id, sample_time, data_type, bits, data_value, data_crc FROM ranked WHERE rn = 1
)"""


PARSE_LOG_ENVELOPES_SQL = _records_sql() + """
SELECT seq, received_at,
  CASE WHEN error IS NULL THEN fields[1] END AS device_id,
  CASE WHEN error IS NULL THEN CAST(fields[2] AS BIGINT) END AS sample_time,
  CASE WHEN error IS NULL THEN fields[3] END AS packet,
  error
FROM checked"""

DECODE_PACKETS_SQL = _records_sql() + """
SELECT seq, device_id, sample_time, data_type, data_value, data_crc FROM records"""

TELEMETRY_REJECTS_SQL = _records_sql() + """
SELECT seq, received_at, value, error FROM checked WHERE error IS NOT NULL"""

TELEMETRY_BATCH_INGEST_SQL = _readings_sql() + """
SELECT device_id, sample_time, data_type, data_value, data_crc FROM readings"""

TELEMETRY_STRICT_COMPAT_INGEST_SQL = _readings_sql(strict_compat=True) + """
SELECT device_id, sample_time, data_type, data_value, data_crc FROM readings"""

READINGS_INCREMENTAL_MERGE_SQL = _records_sql() + """, target AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, sample_time, data_type
                                 ORDER BY received_at DESC, seq DESC) AS rn
    FROM records WHERE received_at < TIMESTAMPTZ '2025-03-16 00:00:00+00') WHERE rn = 1
), updates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, sample_time, data_type
                                 ORDER BY received_at DESC, seq DESC) AS rn
    FROM records WHERE received_at >= TIMESTAMPTZ '2025-03-16 00:00:00+00') WHERE rn = 1
)
SELECT coalesce(u.device_id, t.device_id) AS device_id,
       coalesce(u.sample_time, t.sample_time) AS sample_time,
       coalesce(u.data_type, t.data_type) AS data_type,
       CASE WHEN u.device_id IS NOT NULL THEN u.data_value ELSE t.data_value END AS data_value,
       CASE WHEN u.device_id IS NOT NULL THEN u.data_crc ELSE t.data_crc END AS data_crc
FROM target t FULL OUTER JOIN updates u
  ON t.device_id = u.device_id AND t.sample_time = u.sample_time AND t.data_type = u.data_type"""

READINGS_WIDE_PIVOT_SQL = _readings_sql() + """
SELECT r.device_id, r.sample_time,
  max(CASE WHEN t.column_name = 'voltage_a' THEN r.data_value END) AS voltage_a,
  max(CASE WHEN t.column_name = 'voltage_b' THEN r.data_value END) AS voltage_b,
  max(CASE WHEN t.column_name = 'current_b' THEN r.data_value END) AS current_b,
  max(CASE WHEN t.column_name = 'temperature' THEN r.data_value END) AS temperature,
  max(CASE WHEN t.column_name = 'soc' THEN r.data_value END) AS soc
FROM readings r JOIN reading_types t ON r.data_type = t.data_type
GROUP BY r.device_id, r.sample_time"""

DEVICE_DAILY_READING_STATS_SQL = _readings_sql() + """
SELECT device_id,
  CAST((sample_time - (((sample_time % 86400) + 86400) % 86400)) // 86400 AS BIGINT) AS day,
  data_type, count(*) AS n,
  min(CASE WHEN isnan(data_value) THEN NULL ELSE data_value END) AS min_value,
  max(CASE WHEN isnan(data_value) THEN NULL ELSE data_value END) AS max_value,
  avg(CASE WHEN isnan(data_value) THEN NULL ELSE CAST(data_value AS DOUBLE) END) AS mean_value
FROM readings GROUP BY ALL"""

DEVICE_LAST_SEEN_SQL = _records_sql() + """
SELECT device_id, count(*) AS n_records, count(DISTINCT (sample_time, data_type)) AS n_readings,
       max(sample_time) AS last_sample_time, max(received_at) AS last_received_at
FROM records GROUP BY device_id"""

LATE_READINGS_SQL = _records_sql() + """
SELECT DISTINCT seq, device_id, sample_time, data_type, received_at,
  CAST(CAST(floor(epoch_us(received_at) / 1000000) AS HUGEINT) - sample_time AS BIGINT) AS lag_seconds
FROM records
WHERE CAST(floor(epoch_us(received_at) / 1000000) AS HUGEINT) - sample_time > 3600"""

READING_RESENDS_SQL = _records_sql() + """
SELECT device_id, sample_time, data_type, any_value(data_value) AS data_value, data_crc,
       count(DISTINCT seq) AS n_deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM records GROUP BY device_id, sample_time, data_type, bits, data_crc
HAVING count(DISTINCT seq) > 1"""

READING_KEY_CONFLICTS_SQL = _records_sql() + """, keyed AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, sample_time, data_type
                               ORDER BY received_at DESC, seq DESC) AS rn
  FROM records
)
SELECT device_id, sample_time, data_type,
  count(DISTINCT (bits, data_crc)) AS n_versions, count(*) AS n_records,
  max(CASE WHEN rn = 1 THEN data_value END) AS kept_value,
  max(CASE WHEN rn = 1 THEN data_crc END) AS kept_crc
FROM keyed GROUP BY device_id, sample_time, data_type
HAVING count(DISTINCT (bits, data_crc)) >= 2"""

TOP_DEVICES_BY_RECORDS_SQL = _records_sql() + """, counts AS (
  SELECT fields[1] AS device_id, count(*) AS n FROM checked WHERE error IS NULL GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, device_id ASC) AS INTEGER) AS rank, device_id, n,
         n / (SELECT CAST(sum(n) AS DOUBLE) FROM counts) AS share
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

DEVICE_LOG_COMPACTED_SQL = "SELECT seq, received_at, value FROM device_log"

DEVICE_READING_GAPS_SQL = _readings_sql() + """, seconds AS (
  SELECT device_id, data_type,
    CASE WHEN sample_time >= 100000000000 THEN sample_time // 1000 ELSE sample_time END AS sample_time
  FROM readings
), gaps AS (
  SELECT device_id, data_type, sample_time,
    CAST(sample_time AS HUGEINT) - lag(sample_time) OVER (PARTITION BY device_id, data_type ORDER BY sample_time) AS gap
  FROM seconds
)
SELECT device_id, data_type, count(*) AS n_samples, min(sample_time) AS first_sample_time,
       max(sample_time) AS last_sample_time, CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM gaps GROUP BY device_id, data_type"""

TELEMETRY_REJECT_SUMMARY_SQL = _records_sql() + """
SELECT make_timestamp(epoch_us(received_at) // 86400000000 * 86400000000) AS day_start, error,
       count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq
FROM checked WHERE error IS NOT NULL GROUP BY ALL"""

READINGS_CHANGE_LOG_SQL = _records_sql() + """, once AS (
  SELECT DISTINCT seq, received_at, device_id, sample_time, data_type, bits, data_value, data_crc FROM records
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, sample_time, data_type ORDER BY received_at, seq) AS step
  FROM once
)
SELECT n.seq, n.received_at, n.device_id, n.sample_time, n.data_type,
  CASE WHEN n.step = 1 THEN 'insert' ELSE 'update' END AS change,
  o.data_value AS old_value, o.data_crc AS old_crc, n.data_value AS new_value, n.data_crc AS new_crc
FROM numbered n LEFT JOIN numbered o
  ON o.device_id = n.device_id AND o.sample_time = n.sample_time AND o.data_type = n.data_type AND o.step = n.step - 1
WHERE n.step = 1 OR o.bits <> n.bits OR o.data_crc <> n.data_crc"""
