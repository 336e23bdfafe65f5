"""Ways to find a video: recommendations, charts, trends, a word index, and links between actors.

Tables: ``videos``, ``videos_by_actor``, ``ratings_by_video`` and ``click_feed``.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.activity import ratings
from tidewater.plans.catalog import FEATURED_ACTOR
from tidewater.plans.clicks import CLICK_COUNTS_BY_VIDEO_HOUR_SQL, HOUR, click_counts_by_video_hour
from tidewater.session import run_folder
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

#: A word of the search index: a run of letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
FILM = ["title", "release_year"]


def _written(rows: DataFrame, path: str) -> DataFrame:
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- recommendations


def numbered(rows: DataFrame, column: str, name: str, path: str) -> DataFrame:
    """The distinct values of ``column`` with numbers from 0 without gaps, as int ``name``.

    Values are numbered within the partitions that write them to ``path``; only the partitions'
    sizes are added up in one place.
    """
    values = _written(rows.select(column).distinct().withColumn("at", F.monotonically_increasing_id()), path)
    values = values.select(column, F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("at"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("part").agg(F.count("*").alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return values.join(starts, "part").select(column, (F.col("start") + F.col("at")).cast("int").alias(name))


def taste_model(rated: DataFrame, rank: int = 8, penalty: float = 0.3) -> tuple[ALSModel, float]:
    """Factors that explain how ratings (``user``, ``item``, ``rating``) depart from their mean, and the mean."""
    mean = rated.agg(F.avg("rating")).first()[0]
    als = ALS(userCol="user", itemCol="item", ratingCol="above", rank=rank, regParam=penalty, seed=7, coldStartStrategy="drop")
    return als.fit(rated.withColumn("above", (F.col("rating") - mean).cast("float"))), mean


def held_back_error(rated: DataFrame) -> DataFrame:
    """Root-mean-square error on a fifth of the ratings, held back from training.

    One row: ``model_error``, ``mean_error`` of always predicting the training mean, and
    ``n_ratings`` compared, which are those of users and items that training has seen. The
    errors are null if there are none.
    """
    fold = F.pmod(F.xxhash64("user", "item", "rated_at"), F.lit(5))
    training, held = rated.where(fold > 0), rated.where(fold == 0)
    if training.isEmpty():
        return rated.sparkSession.sql("SELECT double(null) AS model_error, double(null) AS mean_error, 0L AS n_ratings")
    model, mean = taste_model(training)
    found = model.transform(held)

    def error(expected):
        return F.sqrt(F.avg(F.pow(F.col("rating") - expected, 2)))

    return found.agg(
        error(F.lit(mean) + F.col("prediction")).alias("model_error"), error(F.lit(mean)).alias("mean_error"), F.count("*").alias("n_ratings")
    )


def _best_scores(users: pa.Table, items: pa.Table) -> pa.Table:
    """For each user the ``need`` highest scores among ``items``, as far as they are above the user's ``floor``."""

    def factors(table: pa.Table) -> np.ndarray:
        return table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    found = [(np.empty(0, "int32"), np.empty(0, "int32"), np.empty(0, "float32"))]
    if users.num_rows and items.num_rows:
        users = users.sort_by("need")
        user, need, floor, item = (t[c].to_numpy() for t, c in ((users, "user"), (users, "need"), (users, "floor"), (items, "item")))
        left, right, need = factors(users), factors(items).T, np.minimum(need, len(item))
        for start in range(0, len(user), 256):
            some = slice(start, start + 256)
            scores, most = left[some] @ right, need[some][-1]
            best = np.argpartition(scores, -most, axis=1)[:, -most:]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, axis=1), axis=1), axis=1)
            scores = np.take_along_axis(scores, best, axis=1)
            row, rank = np.nonzero((np.arange(most) < need[some, None]) & (scores > floor[some, None]))
            column = best[row, rank]
            # Products of matrices are rounded by the shape of the blocks, so the final scores are added up in order.
            found.append((user[some][row], item[column], sum(left[some][row].T * right[:, column])))
    return pa.table(dict(zip(("user", "item", "rating"), map(np.concatenate, zip(*found)))))


def _blocks(rows: DataFrame, key: str, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number ``name`` of a block of about ``size`` rows, and how many blocks there are."""
    n = max(1, math.ceil(rows.count() / size))
    return rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")), n


def unseen_best(model: ALSModel, seen: DataFrame, k: int, path: str, shell: int = 1 << 14) -> DataFrame:
    """The ``k`` best items of each user of ``model`` that ``seen`` (distinct ``user``, ``item``) does not hold.

    A user who has seen n items has k unseen ones among the best k + n. No score exceeds the product
    of both factors' lengths, so items are scored from the longest factors down, in shells that grow
    fourfold from about ``shell`` items, and a user is done once no further item can be among the best.
    Intermediate tables are written to ``path``.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("length")
    counts = seen.groupBy("user").agg(F.count("*").alias("n"))
    users = model.userFactors.select(F.col("id").alias("user"), "features", length).join(counts, "user", "left")
    users = users.select("user", "features", "length", (F.coalesce("n", F.lit(0)) + k).alias("need"), F.lit(-math.inf).alias("floor"))
    users = _written(users, f"{path}/users/shell=0")
    items = _written(model.itemFactors.select(F.col("id").alias("item"), "features", length), f"{path}/items")
    size, shares = items.count(), []
    while shell < size:
        shares, shell = [*shares, shell / size], 4 * shell
    edges = items.approxQuantile("length", [1 - share for share in shares], shares[0] / 8) if shares else []
    order, top, found = Window.partitionBy("user").orderBy(F.desc("rating"), "item"), math.inf, None
    for step, edge in enumerate([*edges, -1.0], 1):
        left, n_left = _blocks(users, "user", 1 << 13, "a")
        right, n_right = _blocks(items.where((F.col("length") <= top) & (F.col("length") > edge)), "item", 1 << 15, "b")
        left = left.withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))))
        right = right.withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))))
        pairs = left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
        scores = _written(pairs.applyInArrow(_best_scores, "user int, item int, rating float"), f"{path}/scores/shell={step}")
        found, top = scores if found is None else found.unionAll(scores), edge
        if edge < 0:
            break
        ranked = found.join(users.select("user", "need"), "user").withColumn("rank", F.row_number().over(order))
        floors = ranked.where("rank = need").select("user", F.col("rating").cast("double").alias("floor"))
        users = users.drop("floor").join(floors, "user", "left").fillna(-math.inf, ["floor"])
        # A little more than the product, as scores are rounded.
        users = _written(users.where(F.col("length") * edge * (1 + 1e-5) > F.col("floor")), f"{path}/users/shell={step}")
        if users.isEmpty():
            break
    unseen = found.join(seen, ["user", "item"], "left_anti").withColumn("rank", F.row_number().over(order))
    return unseen.where(F.col("rank") <= k)


def video_recommendations(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Ten videos for every user who rated one: those with the highest expected rating that the user has not rated.

    A factor model learns tastes from all ratings of catalogue videos. Before that, it is trained
    without a fifth of them; its error on that fifth is logged and written to ``error`` under
    ``out``, beside the error of always expecting the mean rating. Without ratings the result
    is empty.
    """
    out = out or run_folder(spark, "video_recommendations")
    rows = ratings(spark, folder).join(read_table(spark, folder, "videos").select("video_id"), "video_id", "left_semi")
    valid = rows.where("rating is not null and user_id is not null")
    users, items = numbered(valid, "user_id", "user", f"{out}/users"), numbered(valid, "video_id", "item", f"{out}/items")
    # Also rows without a rating: their videos are known to the user.
    rows = rows.join(users, "user_id").join(items, "video_id").select("user", "item", F.col("rating").cast("float"), "rated_at")
    rows = _written(rows, f"{out}/ratings")
    rated = rows.where("rating is not null")
    if rated.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, video_id string, predicted_rating double")
    error = _written(held_back_error(rated), f"{out}/error").first()
    log.info("error on %d held-back ratings: %s, of the mean: %s", error["n_ratings"], error["model_error"], error["mean_error"])
    model, mean = taste_model(rated)
    best = unseen_best(model, rows.select("user", "item").distinct(), k, f"{out}/best")
    best = best.join(users, "user").join(items, "item")
    return best.select("user_id", "rank", "video_id", (F.col("rating").cast("double") + mean).alias("predicted_rating"))


# ---------------------------------------------------------------- charts


def genre_charts(spark: SparkSession, folder: str, k: int = 10, weight: int = 10) -> DataFrame:
    """The ``k`` best videos of each genre by a rating that is drawn towards the overall mean.

    Each user has one vote per video, the latest. A video's score is the mean of its votes and
    ``weight`` further ones at the overall mean. Votes are added up per video before the catalogue
    is joined.
    """
    latest = F.max(F.struct("rated_at", "rating"))["rating"].alias("vote")
    votes = ratings(spark, folder).where("rating is not null").groupBy("video_id", "user_id").agg(latest)
    catalogue = read_table(spark, folder, "videos").select("video_id", "title", "genres")
    tallies = votes.groupBy("video_id").agg(F.count("*").alias("n_votes"), F.sum("vote").alias("total")).join(catalogue, "video_id")
    overall = tallies.agg(F.sum("total") / F.sum("n_votes")).scalar()
    scored = tallies.select(
        "video_id", "title", "n_votes", (F.col("total") / F.col("n_votes")).alias("mean_vote"),
        F.round((F.col("total") + weight * overall) / (F.col("n_votes") + weight), 6).alias("score"),
        F.explode(F.array_distinct("genres")).alias("genre"),
    )
    order = Window.partitionBy("genre").orderBy(F.desc("score"), F.desc("n_votes"), "video_id")
    ranked = scored.where("genre is not null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("genre", "rank", "video_id", "title", "n_votes", "mean_vote", "score")


def trending_videos(spark: SparkSession, folder: str, k: int = 10, hours: int = 24) -> DataFrame:
    """Per hour the ``k`` videos whose clicks rose most above their hourly mean of the ``hours`` before.

    Clicks are counted per video and hour first, so a popular video has one row an hour from then on.
    """
    second = F.unix_seconds("hour_start")
    before = Window.partitionBy("video_id").orderBy(second).rangeBetween(-hours * HOUR, -HOUR)
    counts = click_counts_by_video_hour(spark, folder).withColumnRenamed("n", "n_clicks")
    counts = counts.withColumn("n_before", F.coalesce(F.sum("n_clicks").over(before), F.lit(0)))
    counts = counts.withColumn("rise", F.col("n_clicks") - F.col("n_before") / hours).where("rise > 0")
    known = counts.join(read_table(spark, folder, "videos").select("video_id", "title"), "video_id")
    order = Window.partitionBy("hour_start").orderBy(F.desc("rise"), F.desc("n_clicks"), "video_id")
    ranked = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "video_id", "title", "n_clicks", "n_before", "rise")


# ---------------------------------------------------------------- search


def with_word_counts(entries: DataFrame, path: str) -> DataFrame:
    """``entries`` with ``n_videos``, the number of rows of their word.

    The counts are written to ``path`` first: with their size known, the entries stay where they are
    unless there are too many words to send to every task.
    """
    counts = _written(entries.groupBy("word").agg(F.count("*").alias("n_videos")), path)
    return entries.join(counts, "word")


def catalog_search_index(spark: SparkSession, folder: str, out: str | None = None, row_group_bytes: int = 8 * 1024 * 1024) -> DataFrame:
    """Which videos a lower-case word finds, and whether by title, genre or cast.

    The cast of a video are the actors listed under its exact title. The index is written to
    ``out`` in the order of its words, in small row groups, most of which a search for one word
    skips.
    """
    out = out or run_folder(spark, "catalog_search_index")
    videos = read_table(spark, folder, "videos").select("video_id", "title", "genres")

    def words(text: str):
        return F.explode(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)).alias("word")

    genres = videos.select("video_id", F.explode("genres").alias("genre"))
    cast = read_table(spark, folder, "videos_by_actor").select("title", words("actor")).distinct()
    found = videos.select(words("title"), "video_id", F.lit("title").alias("kind"))
    found = found.unionAll(genres.select(words("genre"), "video_id", F.lit("genre")))
    found = found.unionAll(videos.join(cast, "title").select("word", "video_id", F.lit("cast")))
    flags = [F.bool_or(F.col("kind") == kind).alias(f"in_{kind}") for kind in ("title", "genre", "cast")]
    entries = _written(found.groupBy("word", "video_id").agg(*flags), f"{out}/entries")
    index = with_word_counts(entries, f"{out}/counts")
    index = index.repartitionByRange("word", "video_id").sortWithinPartitions("word", "video_id")
    index.write.option("parquet.block.size", row_group_bytes).parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


# ---------------------------------------------------------------- actors


def actor_separation(spark: SparkSession, folder: str, start: str = FEATURED_ACTOR) -> DataFrame:
    """The fewest shared films between ``start`` and every actor, and the next actor on the way.

    Actors go to their films and films to their actors, so no pairs of actors are formed. Each
    step is a written table; there are as many as the longest chain has links. Films are told
    apart by title and year, and those without a year link nobody.
    """
    out = run_folder(spark, "actor_separation")
    listing = read_table(spark, folder, "videos_by_actor").select("actor", *FILM)
    cast = _written(listing.dropna().distinct(), f"{out}/cast")
    found, step = listing.where(F.col("actor") == start).select("actor").distinct(), 0
    while True:
        latest = _written(found, f"{out}/reached/steps={step}")
        reached = spark.read.schema("actor string, steps int").parquet(f"{out}/reached")
        if latest.isEmpty():
            break
        films = cast.join(latest, "actor", "left_semi").select(FILM).distinct()
        found = cast.join(films, FILM, "left_semi").select("actor").distinct().join(reached, "actor", "left_anti")
        step += 1
    linked = cast.join(reached, "actor")
    nearest = linked.groupBy(FILM).agg(F.min(F.struct("steps", "actor")).alias("near"))
    towards = linked.join(nearest, FILM).where("near.steps = steps - 1").groupBy("actor").agg(F.min("near.actor").alias("next_actor"))
    return listing.select("actor").distinct().join(reached, "actor", "left").join(towards, "actor", "left").select("actor", "steps", "next_actor")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

GENRE_CHARTS_SQL = """
WITH votes AS (
  SELECT video_id, user_id, rating FROM ratings_by_video
  WHERE rating IS NOT NULL AND video_id IN (SELECT video_id FROM videos)
  QUALIFY row_number() OVER (PARTITION BY video_id, user_id ORDER BY rated_at DESC, rating DESC) = 1
), tallies AS (
  SELECT video_id, count(*) AS n_votes, avg(rating) AS mean_vote FROM votes GROUP BY video_id
), scored AS (
  SELECT *, round((n_votes * mean_vote + 10 * (SELECT avg(rating) FROM votes)) / (n_votes + 10), 6) AS score FROM tallies
), placed AS (
  SELECT DISTINCT unnest(genres) AS genre, video_id, title, n_votes, mean_vote, score FROM scored JOIN videos USING (video_id)
)
SELECT genre, row_number() OVER w AS rank, video_id, title, n_votes, mean_vote, score FROM placed WHERE genre IS NOT NULL
WINDOW w AS (PARTITION BY genre ORDER BY score DESC, n_votes DESC, video_id) QUALIFY rank <= 10"""

TRENDING_VIDEOS_SQL = f"""
WITH counts AS ({CLICK_COUNTS_BY_VIDEO_HOUR_SQL}), risen AS (
  SELECT hour_start, video_id, n AS n_clicks, CAST(coalesce(sum(n) OVER (
    PARTITION BY video_id ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
  ), 0) AS BIGINT) AS n_before FROM counts
)
SELECT hour_start, row_number() OVER w AS rank, video_id, title, n_clicks, n_before, n_clicks - n_before / 24 AS rise
FROM risen JOIN videos USING (video_id) WHERE n_clicks - n_before / 24 > 0
WINDOW w AS (PARTITION BY hour_start ORDER BY n_clicks - n_before / 24 DESC, n_clicks DESC, video_id) QUALIFY rank <= 10"""

CATALOG_SEARCH_INDEX_SQL = r"""
WITH texts AS (
  SELECT video_id, 'title' AS kind, title AS text FROM videos
  UNION ALL SELECT video_id, 'genre', unnest(genres) FROM videos
  UNION ALL SELECT video_id, 'cast', actor FROM videos JOIN (SELECT DISTINCT title, actor FROM videos_by_actor) USING (title)
), words AS (
  SELECT video_id, kind, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'))) AS word FROM texts
)
SELECT word, video_id, bool_or(kind = 'title') AS in_title, bool_or(kind = 'genre') AS in_genre,
  bool_or(kind = 'cast') AS in_cast, count(*) OVER (PARTITION BY word) AS n_videos
FROM words GROUP BY word, video_id"""
