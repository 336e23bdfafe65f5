"""Recommendations, links between actors and the word index, against brute force and worked-out cases."""

import os
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tidewater.plans import discovery as W


def separation(rows, start):
    """Steps and next actor by plain breadth-first search over (actor, title, year)."""
    films = defaultdict(set)
    for actor, *film in rows:
        if film[1] is not None:
            films[tuple(film)].add(actor)
    linked = defaultdict(set)
    for actors in films.values():
        for actor in actors:
            linked[actor] |= actors - {actor}
    steps, front = {a: 0 for a, *_ in rows if a == start}, {start}
    while front:
        front = {b for a in front for b in linked[a] if b not in steps} if start in steps else set()
        steps |= {b: min(steps[a] for a in linked[b] if a in steps) + 1 for b in front}
    return {
        a: (steps.get(a), min((b for b in linked[a] if steps.get(b) == steps[a] - 1), default=None) if steps.get(a) else None)
        for a, *_ in rows
    }


def test_actor_separation_equals_a_plain_search(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/videos_by_actor.parquet").select("actor", "title", "release_year").collect()]
    got = {r.actor: (r.steps, r.next_actor) for r in W.actor_separation(spark, sf_dir).collect()}
    assert got == separation(rows, W.FEATURED_ACTOR)


def test_actor_separation_on_a_long_chain(spark, tmp_path):
    # Made-up actors: each shares a film with the next; two stand alone, one of them by a missing year.
    rows = [(f"a{i + j:02}", f"film {i}", 2000) for i in range(12) for j in (0, 1)]
    rows += [("alone", "film 0", 2001), ("no year", "film 0", None), ("a00", "film 0", None), rows[0]]
    spark.createDataFrame(rows, "actor string, title string, release_year int").write.parquet(str(tmp_path / "videos_by_actor.parquet"))
    for start in ("a00", "a05", "unknown"):
        found = W.actor_separation(spark, str(tmp_path), start).collect()
        assert {r.actor: (r.steps, r.next_actor) for r in found} == separation(rows, start)
        assert len(found) == 15


def check_recommendations(spark, folder, out):
    found = W.video_recommendations(spark, folder, out=out).collect()
    rows = spark.read.parquet(f"{folder}/ratings_by_video.parquet").collect()
    videos = {r.video_id for r in spark.read.parquet(f"{folder}/videos.parquet").select("video_id").collect()}
    valid = [r for r in rows if r.rating is not None and r.video_id in videos]
    known, seen, lists = {r.video_id for r in valid}, defaultdict(set), defaultdict(list)
    for r in rows:
        seen[r.user_id].add(r.video_id)
    for r in sorted(found, key=lambda r: r["rank"]):
        lists[r.user_id].append(r)
    assert lists.keys() == {r.user_id for r in valid if len(known - seen[r.user_id])}
    for user, best in lists.items():
        ids = {r.video_id for r in best}
        assert [r["rank"] for r in best] == list(range(1, min(10, len(known - seen[user])) + 1))
        assert len(ids) == len(best) and ids <= known - seen[user]
        scores = [r.predicted_rating for r in best]
        assert scores == sorted(scores, reverse=True) and all(0 < s < 7 for s in scores)
    return spark.read.parquet(os.path.join(out, "error")).first()


def test_recommendations_are_new_to_the_user_and_the_model_is_sound(spark, sf_dir, tmp_path):
    error = check_recommendations(spark, sf_dir, str(tmp_path))
    assert error.n_ratings > 100 and error.model_error <= 1.05 * error.mean_error


def test_recommendations_follow_tastes(spark, tmp_path):
    # Made-up ratings: even users like even videos; one user has rated nearly everything, one row has no rating.
    rows = [(f"v{v:02}", f"u{u:02}", 5 if u % 2 == v % 2 else 1, u * 60 + v) for u in range(40) for v in range(60) if (u * 7 + v * 3) % 5 < 3]
    rows += [(f"v{v:02}", "busy", 3, v) for v in range(55)] + [("v58", "u00", None, 0), ("gone", "u01", 5, 0), ("v01", "silent", None, 0)]
    table = spark.createDataFrame(rows, "video_id string, user_id string, rating int, at long")
    table.selectExpr("video_id", "user_id", "rating", "timestamp_seconds(at) AS rated_at").write.parquet(str(tmp_path / "ratings_by_video.parquet"))
    spark.createDataFrame([(f"v{v:02}",) for v in range(60)], "video_id string").write.parquet(str(tmp_path / "videos.parquet"))
    error = check_recommendations(spark, str(tmp_path), str(tmp_path / "out"))
    assert error.model_error < 0.5 * error.mean_error
    best = W.video_recommendations(spark, str(tmp_path)).where("user_id like 'u%' and rank <= 5").collect()
    assert all(int(r.user_id[1:]) % 2 == int(r.video_id[1:]) % 2 for r in best)


def test_best_unseen_items_are_found_without_scoring_every_item(spark, tmp_path):
    # Made-up factors, most of them short; the last user has seen nearly all items, and the one before has no taste.
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(40, 4)).astype("float32"), rng.normal(size=(3000, 4)).astype("float32")
    items, users[38] = items * rng.uniform(size=(3000, 1)).astype("float32") ** 4, 0
    seen = {(u, int(i)) for u in range(39) for i in rng.integers(0, 3000, size=u)} | {(39, i) for i in range(2995)}

    def factors(rows):
        return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")

    def found(some, path):
        model = SimpleNamespace(userFactors=factors(users).where(some), itemFactors=factors(items))
        lists = defaultdict(list)
        for r in W.unseen_best(model, spark.createDataFrame(sorted(seen), "user int, item int"), 10, str(path), shell=50).orderBy("user", "rank").collect():
            lists[r.user].append(r.item)
        return lists

    lists = found("true", tmp_path / "all")
    for user, scores in enumerate(users @ items.T):
        left = [i for i in np.argsort(-scores, kind="stable").tolist() if (user, i) not in seen]
        assert len(lists[user]) == len(set(lists[user])) == min(10, len(left)) and set(lists[user]) <= set(left)
        assert user == 38 or lists[user] == left[:10]
    few = found("id < 38", tmp_path / "few")
    assert few == {user: best for user, best in lists.items() if user < 38}
    assert len(list((tmp_path / "all" / "scores").iterdir())) == 4 and len(list((tmp_path / "few" / "scores").iterdir())) < 4


def test_no_ratings_give_no_recommendations(spark, sf_dir, tmp_path):
    spark.read.parquet(f"{sf_dir}/ratings_by_video.parquet").limit(0).write.parquet(str(tmp_path / "ratings_by_video.parquet"))
    spark.read.parquet(f"{sf_dir}/videos.parquet").write.parquet(str(tmp_path / "videos.parquet"))
    assert W.video_recommendations(spark, str(tmp_path)).count() == 0


def test_a_search_for_one_word_skips_most_of_the_index(spark, sf_dir, tmp_path):
    index = W.catalog_search_index(spark, sf_dir, str(tmp_path), row_group_bytes=2048)
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in index.inputFiles()]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.num_row_groups)]
    word = index.groupBy("word").count().where("count = 1").first()["word"]
    held = [g for g in groups if g.column(0).statistics.min <= word <= g.column(0).statistics.max]
    assert len(groups) > 8 and len(held) <= 2


def test_counting_videos_per_word_does_not_move_the_entries(spark, tmp_path):
    # Made-up entries: more than the planner would send to every task, of few words.
    rows = spark.range(600_000).selectExpr("concat('w', id % 50) AS word", "sha2(string(id), 256) AS video_id")
    rows.write.parquet(str(tmp_path / "entries"))
    entries = spark.read.parquet(str(tmp_path / "entries"))
    counted = W.with_word_counts(entries, str(tmp_path / "counts"))
    assert "hashpartitioning" not in counted._jdf.queryExecution().executedPlan().toString()
    assert counted.where("n_videos = 12000").count() == 600_000
