"""Telemetry jobs on a small device log built here, with odd rows: -0.0 next to 0.0, NaN,
resends, copies, late and millisecond sample times. All records are made up for the test."""

import datetime as dt
import math
import os
import struct
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import telemetry as T

BASE = dt.datetime(2025, 3, 10, 12, 0, tzinfo=dt.timezone.utc)


def packet(kind: int, bits: int, crc: int) -> str:
    return "AA550102" + struct.pack("<bIB", kind, bits, crc).hex().upper()


def record(device: str, sample_time: int, kind: int, bits: int, crc: int) -> str:
    return f"[u'{device}', u'{sample_time}', u'{packet(kind, bits, crc)}']"


NEG_ZERO, NAN, ONE = 0x80000000, 0x7FC00000, 0x3F800000
T0 = int(BASE.timestamp())
ROWS = [
    (1, BASE, record("dev-a", T0, 1, 0x00000000, 1)),
    (2, BASE + dt.timedelta(minutes=1), record("dev-a", T0, 1, NEG_ZERO, 1)),
    (3, BASE + dt.timedelta(minutes=2), record("dev-a", T0, 1, NEG_ZERO, 1)),
    (3, BASE + dt.timedelta(minutes=2), record("dev-a", T0, 1, NEG_ZERO, 1)),
    (4, BASE + dt.timedelta(minutes=3), record("dev-b", T0, 3, ONE, 7)),
    (5, BASE + dt.timedelta(minutes=4), record("dev-b", T0 + 60, 3, NAN, 8)),
    (6, BASE + dt.timedelta(hours=3), record("dev-b", T0 - 7200, 2, ONE, 9)),
    (7, BASE + dt.timedelta(minutes=5), record("dev-b", T0 * 1000, 2, ONE, 9)),
    (8, BASE + dt.timedelta(minutes=6), "PING"),
    (9, BASE + dt.timedelta(minutes=7), ""),
]


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="telemetry-cases-")
    seq, received, value = zip(*ROWS)
    table = pa.table({"seq": pa.array(seq, pa.int64()), "received_at": pa.array(received, pa.timestamp("us", tz="UTC")), "value": value})
    pq.write_table(table, os.path.join(path, "device_log.parquet"))
    types = pa.table({"data_type": pa.array([1, 2, 3, 4, 5], pa.int64()), "column_name": ["voltage_a", "voltage_b", "current_b", "temperature", "soc"]})
    pq.write_table(types, os.path.join(path, "reading_types.parquet"))
    return path


def test_latest_reading_keeps_negative_zero(spark, folder):
    rows = {(r.device_id, r.sample_time, r.data_type): r for r in T.telemetry_batch_ingest(spark, folder).collect()}
    kept = rows[("dev-a", T0, 1)].data_value
    assert kept == 0.0 and math.copysign(1.0, kept) == -1.0
    assert len(rows) == 5


def test_conflicts_and_resends_compare_bits(spark, folder):
    conflicts = T.reading_key_conflicts(spark, folder).collect()
    assert [(c.device_id, c.n_versions, c.n_records) for c in conflicts] == [("dev-a", 2, 4)]
    assert math.copysign(1.0, conflicts[0].kept_value) == -1.0
    resends = T.reading_resends(spark, folder).collect()
    assert [(r.n_deliveries, r.first_seq, r.last_seq) for r in resends] == [(2, 2, 3)]


def test_daily_stats_ignore_nan_but_count_it(spark, folder):
    stats = {(r.device_id, r.data_type): r for r in T.device_daily_reading_stats(spark, folder).collect()}
    b = stats[("dev-b", 3)]
    assert (b.n, b.min_value, b.max_value, b.mean_value) == (2, 1.0, 1.0, 1.0)


def test_late_records_and_millisecond_times(spark, folder):
    late = T.late_readings(spark, folder).collect()
    assert [(r.seq, r.lag_seconds) for r in late] == [(6, 3 * 3600 + 7200)]


def test_rejects_and_last_seen(spark, folder):
    rejects = sorted((r.seq, r.error) for r in T.telemetry_rejects(spark, folder).collect())
    assert rejects == [(8, "field_count"), (9, "field_count")]
    seen = {r.device_id: r for r in T.device_last_seen(spark, folder).collect()}
    assert (seen["dev-a"].n_records, seen["dev-a"].n_readings) == (4, 1)
    assert seen["dev-b"].last_sample_time == T0 * 1000


def test_wide_pivot_and_quantiles(spark, folder):
    wide = {(r.device_id, r.sample_time): r for r in T.readings_wide_pivot(spark, folder).collect()}
    assert wide[("dev-b", T0)].current_b == 1.0 and wide[("dev-b", T0)].voltage_a is None
    assert math.isnan(wide[("dev-b", T0 + 60)].current_b)
    q = {r.data_type: r for r in T.reading_value_quantiles_approx(spark, folder).collect()}
    assert q[3].n == 1 and q[3].p50 == 1.0
