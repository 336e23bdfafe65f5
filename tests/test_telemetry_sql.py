"""Telemetry jobs against independent DuckDB statements of their results."""

import pytest

from tests.helpers import assert_same_bag, duck, duck_rows, spark_rows
from tidewater.plans import telemetry as T

CASES = {
    "parse_log_envelopes": (T.parse_log_envelopes, T.PARSE_LOG_ENVELOPES_SQL),
    "decode_packets": (T.decode_packet_records, T.DECODE_PACKETS_SQL),
    "telemetry_rejects": (T.telemetry_rejects, T.TELEMETRY_REJECTS_SQL),
    "telemetry_batch_ingest": (T.telemetry_batch_ingest, T.TELEMETRY_BATCH_INGEST_SQL),
    "telemetry_strict_compat_ingest": (T.telemetry_strict_compat_ingest, T.TELEMETRY_STRICT_COMPAT_INGEST_SQL),
    "readings_incremental_merge": (T.readings_incremental_merge, T.READINGS_INCREMENTAL_MERGE_SQL),
    "readings_wide_pivot": (T.readings_wide_pivot, T.READINGS_WIDE_PIVOT_SQL),
    "device_daily_reading_stats": (T.device_daily_reading_stats, T.DEVICE_DAILY_READING_STATS_SQL),
    "device_last_seen": (T.device_last_seen, T.DEVICE_LAST_SEEN_SQL),
    "late_readings": (T.late_readings, T.LATE_READINGS_SQL),
    "reading_resends": (T.reading_resends, T.READING_RESENDS_SQL),
    "reading_key_conflicts": (T.reading_key_conflicts, T.READING_KEY_CONFLICTS_SQL),
    "readings_change_log": (T.readings_change_log, T.READINGS_CHANGE_LOG_SQL),
    "top_devices_by_records": (T.top_devices_by_records, T.TOP_DEVICES_BY_RECORDS_SQL),
    "device_log_compacted": (T.device_log_compacted, T.DEVICE_LOG_COMPACTED_SQL),
    "telemetry_reject_summary": (T.telemetry_reject_summary, T.TELEMETRY_REJECT_SUMMARY_SQL),
    "device_reading_gaps": (T.device_reading_gaps, T.DEVICE_READING_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same_bag(spark_rows(job(spark, sf_dir)), duck_rows(duck(sf_dir), sql), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same_bag(spark_rows(job(spark, odd)), duck_rows(duck(odd), sql), name)


@pytest.mark.parametrize("bucket_seconds", [600, 3600 * 7])
def test_reading_gaps_do_not_depend_on_the_bucket(spark, sf_dir, bucket_seconds):
    got = T.device_reading_gaps(spark, sf_dir, bucket_seconds=bucket_seconds)
    assert_same_bag(spark_rows(got), duck_rows(duck(sf_dir), T.DEVICE_READING_GAPS_SQL), "gaps")
