"""Device timelines, energy and alerts: worked-out cases, batching, restarts and hot devices."""

import datetime as dt
import os
import struct

import pytest

from tests.helpers import assert_same_bag, copy_table, duck, duck_rows, spark_rows
from tidewater.operators.timelines import carry_forward, with_next
from tidewater.plans import devices as D

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
TYPES = {"voltage_a": 1, "voltage_b": 2, "current_b": 3, "temperature": 4, "soc": 5}


def write_log(spark, folder, records, seq=0):
    """Add made-up queue records (device, sample time, reading, value) as one file, in order of arrival."""
    rows = []
    for i, (device, second, name, value) in enumerate(records, seq):
        packet = "AA550102" + struct.pack("<bfB", TYPES[name], value, 7).hex()
        rows.append((i, START + dt.timedelta(seconds=i), f"[u'{device}', u'{second}', u'{packet}']"))
    spark.createDataFrame(rows, "seq long, received_at timestamp, value string").coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "device_log.parquet")
    )


@pytest.fixture
def folder(tmp_path, sf_dir):
    copy_table(sf_dir, "reading_types", str(tmp_path))
    return str(tmp_path)


def test_energy_is_split_at_midnight_and_stops_in_silence(spark, folder):
    volts = [("a", 86_400 - 3600, "voltage_b", 10.0), ("a", 86_400 - 3600, "current_b", 2.0)]
    # Two hours at 20 W over midnight, an hour at -10 W, then a silence of over a day, then NaN.
    later = [("a", 86_400 + 3600, "current_b", -1.0), ("a", 86_400 + 7200, "soc", 50.0), ("a", 86_400 * 3, "voltage_b", float("nan")), ("a", 86_400 * 3 + 9, "soc", 1.0)]
    write_log(spark, folder, volts + later)
    got = {r.day: (r.measured_seconds, r.positive_wh, r.negative_wh) for r in D.device_daily_energy(spark, folder).collect()}
    assert got == {0: (3600, 20.0, 0.0), 1: (7200, 20.0, -10.0)}


def test_before_the_epoch_and_milliseconds(spark, folder):
    write_log(spark, folder, [("a", -1800, "voltage_b", 1.0), ("a", -1800, "current_b", 1.0), ("a", 1800, "soc", 5.0), ("a", 1741354970999, "soc", 6.0)])
    got = {r.day: r.measured_seconds for r in D.device_daily_energy(spark, folder).collect()}
    assert got == {-1: 1800, 0: 1800}
    assert {r.sample_second for r in D.device_state_timeline(spark, folder).collect()} == {-1800, 1800, 1741354970}


@pytest.mark.parametrize("bucket", [7, 3600, 10**9])
def test_the_bucket_changes_nothing(spark, sf_dir, bucket):
    got = D.device_state_timeline(spark, sf_dir, bucket_seconds=bucket)
    assert_same_bag(spark_rows(got), duck_rows(duck(sf_dir), D.DEVICE_STATE_TIMELINE_SQL), f"bucket {bucket}")


def test_one_busy_key_is_ordered_bucket_by_bucket(spark):
    rows = spark.range(1000).selectExpr("string(id div 100000) k", "id at", "if(id % 100 = 0, id, null) v")
    plan = carry_forward(with_next(rows, ["k"], "at", "n", 10), ["k"], "at", ["v"], 10)
    assert plan.where("v = at div 100 * 100 and coalesce(n, 1000) = at + 1").count() == 1000
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if " Window " in line or line.startswith("Window ")]
    assert len(windows) == 4 and sum("_bucket" in line.split("], [")[-2] for line in windows) == 2


def test_the_log_is_decoded_once(spark, folder):
    write_log(spark, folder, [("a", 0, "voltage_b", 1.0), ("a", 0, "current_b", 1.0), ("a", 3600, "soc", 5.0)])
    energy = D.device_daily_energy(spark, folder)
    # Later steps read the decoded samples, not the log again.
    assert not [f for f in energy.inputFiles() if "device_log" in f]
    assert [tuple(r) for r in energy.collect()] == [("a", 0, 3600, 1.0, 0.0)]


def alerts(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_late_and_corrected_readings_revise_alerts(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    write_log(spark, folder, [("a", 86_390, "soc", 10.0), ("a", 86_410, "soc", 12.0), ("a", 86_500, "soc", 30.0)])
    assert alerts(D.low_charge_alerts(spark, folder, out=out)) == [("a", 86_390, 86_410, 2, 10.0, 86_500)]
    write_log(spark, folder, [("a", 86_400, "soc", 25.0)], seq=10)  # late: splits the alert at midnight
    assert alerts(D.low_charge_alerts(spark, folder, out=out)) == [("a", 86_390, 86_390, 1, 10.0, 86_400), ("a", 86_410, 86_410, 1, 12.0, 86_500)]
    write_log(spark, folder, [("a", 86_400, "soc", 5.0), ("a", 86_500, "soc", 19.5)], seq=20)  # corrected: joins, and has no end
    assert alerts(D.low_charge_alerts(spark, folder, out=out)) == [("a", 86_390, 86_500, 4, 5.0, None)]
    nothing = float("nan")
    write_log(spark, folder, [("a", s, "soc", nothing) for s in (86_390, 86_400, 86_410, 86_500)], seq=30)
    assert alerts(D.low_charge_alerts(spark, folder, out=out)) == []


def test_clock_errors_of_a_reset_clock(spark, tmp_path):
    # Made-up records of one device: its clock is 5 seconds behind, then runs ahead by an hour from the third day on.
    day, rows = 1_741_305_600, []
    for n, (at, behind) in enumerate([(day, 5), (day + 60, 90), (day + 3 * 86_400, -3600), (day + 3 * 86_400 + 9, -3000)]):
        rows.append((n, at, f"[u'pump', u'{at - behind}', u'AA5501020592901C42F6']"))
    log = spark.createDataFrame(rows, "seq long, at long, value string")
    log.selectExpr("seq", "timestamp_seconds(at) as received_at", "value").write.parquet(str(tmp_path / "device_log.parquet"))
    got = D.device_clock_errors(spark, str(tmp_path)).orderBy("day").collect()
    assert [tuple(r) for r in got] == [("pump", day // 86_400, 5, None), ("pump", day // 86_400 + 3, -3600, -3605)]
