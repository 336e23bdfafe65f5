"""Jobs whose output has no single right answer, checked against brute force:
approximate counts and quantiles within their stated error, layout reports and nested
writes against the rows they came from."""

import math

import pytest

from tests.helpers import duck, duck_rows, spark_rows
from tidewater.plans import activity, catalog, clicks, feeds, telemetry


def _check_distinct(approx: dict, exact: dict):
    assert approx.keys() == exact.keys()
    for key, want in exact.items():
        got = approx[key]
        if want < 100:
            assert got == want, (key, got, want)
        else:
            assert abs(got - want) <= 0.05 * want, (key, got, want)


def test_click_distinct_videos_approx(spark, sf_dir):
    got = {r.day_start: r.approx_distinct for r in clicks.click_distinct_videos_approx(spark, sf_dir).collect()}
    sql = clicks.STAMPED_CLICKS_SQL + """
    SELECT make_timestamp(epoch_us(arrived_at) // 86400000000 * 86400000000) AS day_start,
           count(DISTINCT video_id) AS n FROM clicks WHERE ok GROUP BY 1"""
    _check_distinct(got, dict(duck(sf_dir).execute(sql).fetchall()))


def test_feed_distinct_values_approx(spark, sf_dir):
    got = {(r.hour_start, r.channel): r.approx_distinct for r in feeds.feed_distinct_values_approx(spark, sf_dir).collect()}
    sql = """SELECT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000), channel, count(DISTINCT value)
             FROM feed_lines GROUP BY 1, 2"""
    _check_distinct(got, {(h, c): n for h, c, n in duck(sf_dir).execute(sql).fetchall()})


def test_reading_value_quantiles_within_one_percent_of_rank(spark, sf_dir):
    got = {r.data_type: r for r in telemetry.reading_value_quantiles_approx(spark, sf_dir).collect()}
    sql = telemetry._readings_sql() + """
    SELECT data_type, list_sort(list(data_value)) FROM readings WHERE NOT isnan(data_value) GROUP BY data_type"""
    for data_type, values in duck(sf_dir).execute(sql).fetchall():
        row = got[data_type]
        n = len(values)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            r = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (data_type, q, value)
            assert ranks[0] <= r + 0.01 * n and ranks[-1] >= r - 0.01 * n, (data_type, q, value)


def test_partition_profile_counts_every_row(spark, sf_dir):
    rows = telemetry.partition_profile(spark, sf_dir).collect()
    total = duck(sf_dir).execute("SELECT count(*) FROM device_log").fetchone()[0]
    assert sum(r.n for r in rows) == total and all(r.n > 0 for r in rows)
    assert math.isclose(sum(r.share for r in rows), 1.0)


def test_favorite_nested_upsert_round_trip(spark, sf_dir):
    got = {r.title: r for r in catalog.favorite_nested_upsert(spark, sf_dir).collect()}
    sql = """
    SELECT title, list_sort(list_distinct(list_filter(genres, g -> g IS NOT NULL))), type, mpaa_rating, release_date
    FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY video_id DESC) AS rn
          FROM videos WHERE title IN (SELECT title FROM featured_titles)) WHERE rn = 1"""
    want = duck(sf_dir).execute(sql.replace("g -> g IS NOT NULL", "lambda g: g IS NOT NULL")).fetchall()
    if not want:
        pytest.skip("no featured titles in this sample")
    assert set(got) == {w[0] for w in want}
    for title, genres, kind, mpaa, release_date in want:
        row = got[title]
        assert (row.genres or None) == (genres or None) or (row.genres == [] and genres is None)
        assert (row.details_type, row.details_mpaa_rating, row.details_release_date) == (kind, mpaa, release_date)


def test_genre_reach_is_near_the_exact_count_and_grows_by_day(spark, sf_dir, tmp_path):
    exact = {tuple(r[:3]): r[3] for r in duck_rows(duck(sf_dir), activity.GENRE_REACH_EXACT_SQL)}

    def check(frame):
        got = {tuple(r[:3]): r[3] for r in spark_rows(frame)}
        assert got.keys() == exact.keys()
        assert all(got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n for k, n in exact.items())

    check(activity.genre_reach_approx(spark, sf_dir))
    rated, videos, out = activity.ratings(spark, sf_dir), spark.read.parquet(f"{sf_dir}/videos.parquet"), str(tmp_path / "daily")
    for part in ("rated_at < '2024-06-15 12:00:00'", "rated_at >= '2024-06-15 12:00:00'", "rated_at > '2025-01-01'"):
        activity.daily_genre_raters(rated.where(part), videos).write.mode("append").parquet(out)
    check(activity.genre_reach(spark.read.parquet(out)))
