"""Streams that stop and go on with new input end with the result of one pass over all of it."""

import pytest

from tests.helpers import add_parts, assert_same_bag, copy_table, duck, duck_rows, spark_rows, split_table
from tidewater.plans import devices as D
from tidewater.plans import streams as S

CASES = {
    "low_charge_alerts": (D.low_charge_alerts, "device_log", D.LOW_CHARGE_ALERTS_SQL),
    "feed_echoes": (S.feed_echoes, "feed_lines", S.FEED_ECHOES_SQL),
    "click_stream_store": (S.click_stream_store, "click_feed", S.CLICK_STREAM_STORE_SQL),
    "click_running_counts": (S.click_running_counts, "click_feed", S.CLICK_RUNNING_COUNTS_SQL),
    "feed_word_counts": (S.feed_word_counts, "feed_lines", S.FEED_WORD_COUNTS_SQL),
    "feed_running_counts": (S.feed_running_counts, "feed_lines", S.FEED_RUNNING_COUNTS_SQL),
    "feed_stream_join_counts": (S.feed_stream_join_counts, "feed_lines", S.FEED_STREAM_JOIN_COUNTS_SQL),
    "feed_enriched_counts": (S.feed_enriched_counts, "feed_lines", S.FEED_ENRICHED_COUNTS_SQL),
    "readings_compaction": (S.readings_compaction, "device_log", S.READINGS_COMPACTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_goes_on_after_a_stop(spark, small_dir, tmp_path, name):
    job, table, sql = CASES[name]
    folder, out = str(tmp_path), str(tmp_path / "out")
    copy_table(small_dir, "videos", folder)
    split_table(small_dir, table, folder, 4, order="value", first=2)  # not in order of arrival
    job(spark, folder, max_files=1, out=out).count()
    add_parts(small_dir, table, folder, 4, 2, order="value")
    assert_same_bag(spark_rows(job(spark, folder, max_files=1, out=out)), duck_rows(duck(small_dir), sql), name)
