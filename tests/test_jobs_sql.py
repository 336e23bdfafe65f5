"""Catalogue, activity, line, click and feed jobs against DuckDB statements of their results."""

import os

import pytest

from tests.conftest import data_root
from tests.helpers import assert_same_bag, duck, duck_rows, spark_rows
from tidewater.plans import activity as V
from tidewater.plans import catalog as K
from tidewater.plans import clicks as C
from tidewater.plans import devices as D
from tidewater.plans import discovery as W
from tidewater.plans import feeds as F
from tidewater.plans import lines as L
from tidewater.plans import streams as S

CASES = {
    "videos_of_year": (K.videos_of_year, K.VIDEOS_OF_YEAR_SQL),
    "videos_with_genre": (K.videos_with_genre, K.VIDEOS_WITH_GENRE_SQL),
    "catalog_export_merge": (K.catalog_export_merge, K.CATALOG_EXPORT_MERGE_SQL),
    "movie_titles_lookup": (K.movie_titles_lookup, K.MOVIE_TITLES_LOOKUP_SQL),
    "rated_actor_titles": (K.rated_actor_titles, K.RATED_ACTOR_TITLES_SQL),
    "actor_title_search_labels": (K.actor_title_search_labels, K.ACTOR_TITLE_SEARCH_LABELS_SQL),
    "format_video_labels": (K.format_video_labels, K.FORMAT_VIDEO_LABELS_SQL),
    "actor_rows_typed": (K.actor_rows_typed, K.ACTOR_ROWS_TYPED_SQL),
    "comedy_share_by_year": (K.comedy_share_by_year, K.COMEDY_SHARE_BY_YEAR_SQL),
    "catalog_mean_rating_text": (K.catalog_mean_rating_text, K.CATALOG_MEAN_RATING_TEXT_SQL),
    "videos_per_release_date": (K.videos_per_release_date, K.VIDEOS_PER_RELEASE_DATE_SQL),
    "videos_grouped_by_release_date": (K.videos_grouped_by_release_date, K.VIDEOS_GROUPED_BY_RELEASE_DATE_SQL),
    "duplicate_titles": (K.duplicate_titles, K.DUPLICATE_TITLES_SQL),
    "distinct_genres": (K.distinct_genres, K.DISTINCT_GENRES_SQL),
    "distinct_genre_pairs": (K.distinct_genre_pairs, K.DISTINCT_GENRE_PAIRS_SQL),
    "actor_titles_per_added_date": (K.actor_titles_per_added_date, K.ACTOR_TITLES_PER_ADDED_DATE_SQL),
    "actor_yearly_mean_rating": (K.actor_yearly_mean_rating, K.ACTOR_YEARLY_MEAN_RATING_SQL),
    "all_actors_yearly_mean_rating": (K.all_actors_yearly_mean_rating, K.ALL_ACTORS_YEARLY_MEAN_RATING_SQL),
    "actor_yearly_best_title": (K.actor_yearly_best_title, K.ACTOR_YEARLY_BEST_TITLE_SQL),
    "all_actors_yearly_best_title": (K.all_actors_yearly_best_title, K.ALL_ACTORS_YEARLY_BEST_TITLE_SQL),
    "actor_latest_five": (K.actor_latest_five, K.ACTOR_LATEST_FIVE_SQL),
    "latest_five_per_actor": (K.latest_five_per_actor, K.LATEST_FIVE_PER_ACTOR_SQL),
    "featured_title_split": (K.featured_title_split, K.FEATURED_TITLE_SPLIT_SQL),
    "actor_favorites_copy": (K.actor_favorites_copy, K.ACTOR_FAVORITES_COPY_SQL),
    "videos_clustered_by_release_date": (K.videos_clustered_by_release_date, K.VIDEOS_CLUSTERED_BY_RELEASE_DATE_SQL),
    "rating_orphans": (V.rating_orphans, V.RATING_ORPHANS_SQL),
    "playlist_orphans": (V.playlist_orphans, V.PLAYLIST_ORPHANS_SQL),
    "playlist_genre_backfill": (V.playlist_genre_backfill, V.PLAYLIST_GENRE_BACKFILL_SQL),
    "ratings_per_video_mean": (V.ratings_per_video_mean, V.RATINGS_PER_VIDEO_MEAN_SQL),
    "ratings_table_summary": (V.ratings_table_summary, V.RATINGS_TABLE_SUMMARY_SQL),
    "ratings_first_row": (V.ratings_first_row, V.RATINGS_FIRST_ROW_SQL),
    "actor_listing_store": (K.actor_listing_store, K.ACTOR_LISTING_STORE_SQL),
    "related_videos": (V.related_videos, V.RELATED_VIDEOS_SQL),
    "favorite_movies_refresh": (K.favorite_movies_refresh, K.FAVORITE_MOVIES_REFRESH_SQL),
    "device_state_timeline": (D.device_state_timeline, D.DEVICE_STATE_TIMELINE_SQL),
    "device_daily_energy": (D.device_daily_energy, D.DEVICE_DAILY_ENERGY_SQL),
    "low_charge_alerts": (D.low_charge_alerts, D.LOW_CHARGE_ALERTS_SQL),
    "reading_anomalies": (D.reading_anomalies, D.READING_ANOMALIES_SQL),
    "device_clock_errors": (D.device_clock_errors, D.DEVICE_CLOCK_ERRORS_SQL),
    "viewer_retention": (V.viewer_retention, V.VIEWER_RETENTION_SQL),
    "genre_charts": (W.genre_charts, W.GENRE_CHARTS_SQL),
    "trending_videos": (W.trending_videos, W.TRENDING_VIDEOS_SQL),
    "catalog_search_index": (W.catalog_search_index, W.CATALOG_SEARCH_INDEX_SQL),
    "feed_echoes": (S.feed_echoes, S.FEED_ECHOES_SQL),
    "video_activity_union_all": (V.video_activity_union_all, V.VIDEO_ACTIVITY_UNION_ALL_SQL),
    "video_activity_shared_keys": (V.video_activity_shared_keys, V.VIDEO_ACTIVITY_SHARED_KEYS_SQL),
    "video_activity_grouped_join": (V.video_activity_grouped_join, V.VIDEO_ACTIVITY_GROUPED_JOIN_SQL),
    "playlist_name_variants": (V.playlist_name_variants, V.PLAYLIST_NAME_VARIANTS_SQL),
    "playlist_merge": (V.playlist_merge, V.PLAYLIST_MERGE_SQL),
    "title_lines_of_year": (L.title_lines_of_year, L.TITLE_LINES_OF_YEAR_SQL),
    "year_genre_pairs": (L.year_genre_pairs, L.YEAR_GENRE_PAIRS_SQL),
    "title_length_stats": (L.title_length_stats, L.TITLE_LENGTH_STATS_SQL),
    "catalog_field_counts": (L.catalog_field_counts, L.CATALOG_FIELD_COUNTS_SQL),
    "stamp_click_ids": (C.stamp_click_ids, C.STAMP_CLICK_IDS_SQL),
    "click_rejects": (C.click_rejects, C.CLICK_REJECTS_SQL),
    "click_counts_by_video_hour": (C.click_counts_by_video_hour, C.CLICK_COUNTS_BY_VIDEO_HOUR_SQL),
    "video_click_popularity": (C.video_click_popularity, C.VIDEO_CLICK_POPULARITY_SQL),
    "click_sessions": (C.click_sessions, C.CLICK_SESSIONS_SQL),
    "feed_top_values_per_window": (F.feed_top_values_per_window, F.FEED_TOP_VALUES_PER_WINDOW_SQL),
    "feed_value_counts": (S.feed_value_counts, S.FEED_VALUE_COUNTS_SQL),
    "feed_word_counts": (S.feed_word_counts, S.FEED_WORD_COUNTS_SQL),
    "feed_running_counts": (S.feed_running_counts, S.FEED_RUNNING_COUNTS_SQL),
    "feed_running_word_counts": (S.feed_running_word_counts, S.FEED_RUNNING_WORD_COUNTS_SQL),
    "feed_stream_join_counts": (S.feed_stream_join_counts, S.FEED_STREAM_JOIN_COUNTS_SQL),
    "feed_enriched_counts": (S.feed_enriched_counts, S.FEED_ENRICHED_COUNTS_SQL),
    "telemetry_stream_ingest": (S.telemetry_stream_ingest, S.TELEMETRY_STREAM_INGEST_SQL),
    "click_stream_store": (S.click_stream_store, S.CLICK_STREAM_STORE_SQL),
    "click_running_counts": (S.click_running_counts, S.CLICK_RUNNING_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same_bag(spark_rows(job(spark, sf_dir)), duck_rows(duck(sf_dir), sql), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same_bag(spark_rows(job(spark, odd)), duck_rows(duck(odd), sql), name)


@pytest.mark.parametrize("bucket_seconds", [600, 86400])
def test_click_sessions_do_not_depend_on_the_bucket(spark, sf_dir, bucket_seconds):
    got = C.click_sessions(spark, sf_dir, bucket_seconds=bucket_seconds)
    assert_same_bag(spark_rows(got), duck_rows(duck(sf_dir), C.CLICK_SESSIONS_SQL), "sessions")


def test_export_merge_reads_text_files_and_keeps_rejects(spark, sf_dir, tmp_path):
    added = "AAAAAAAA-0000-4000-8000-000000000001"
    lines = [f"{added}, Made up title ,Drama,,Action,Drama", "video_id,title,genres", "no id,Lost", ""]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "lines.txt").write_text("\n".join(lines) + "\n")
    merged = K.catalog_export_merge(spark, sf_dir, str(tmp_path / "export"), str(tmp_path / "out"))
    row = merged.where(f"video_id = '{added.lower()}'").collect()
    assert [(r.title, r.genres, r.type) for r in row] == [("Made up title", ["Action", "Drama"], None)]
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()) == ["", "no id,Lost"]


def test_merging_playlists_again_changes_nothing(spark, sf_dir):
    once = V.playlist_merge(spark, sf_dir)
    assert_same_bag(spark_rows(V.merged_playlists(once)), spark_rows(once), "merged twice")
