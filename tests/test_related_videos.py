"""Related videos: ties, users with many ratings, and tasks that do not grow with the ratings."""

import datetime as dt

from tidewater.plans import activity as V


def test_ties_go_by_id_and_pairing_keeps_its_tasks(spark, tmp_path):
    # Made-up ratings: two users who rated the same videos, so that all pairs are alike.
    names = ["é", "b", "B", "a-1", "a", "10", "9"]
    at = dt.datetime(2025, 3, 1)
    rows = [(v, u, 1, at) for v in names for u in ("u1", "u2")]
    schema = "video_id string, user_id string, rating int, rated_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "ratings_by_video.parquet"))
    spark.createDataFrame([(n,) for n in names], "video_id string").write.parquet(str(tmp_path / "videos.parquet"))
    found = V.related_videos(spark, str(tmp_path), k=3)
    expected = {(v, i + 1, r, 2, 1.0) for v in names for i, r in enumerate(sorted(set(names) - {v})[:3])}
    assert {tuple(r) for r in found.collect()} == expected
    # Both sides of the pairing are dealt over a given number of tasks, which are not merged into a few.
    assert found._jdf.queryExecution().toString().count("REPARTITION_BY_NUM") >= 2
