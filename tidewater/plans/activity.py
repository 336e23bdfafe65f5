"""Ratings and playlists: integrity checks, backfill, per-video aggregates and set operations.

Tables: ``ratings_by_video`` (one row per rating, repeats possible), ``playlists_by_user``
(one row per user, playlist and movie), ``movies`` and ``videos`` (unique ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import trim_control
from tidewater.operators import aggregates as A
from tidewater.operators import joins as J
from tidewater.operators import setops as U
from tidewater.operators.timelines import floor_divide
from tidewater.operators.topk import first_row
from tidewater.session import run_folder
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table

#: Binary logarithm of a sketch's registers: its estimates are within 2 % in all but freak cases.
SKETCH_BITS = 15
PLAYLIST_COLUMNS = ["user_id", "playlist_name", "movie_id", "release_year", "title", "genres", "rating"]


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings_by_video")


def playlists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "playlists_by_user")


def rating_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder).select("video_id", "user_id", F.lit("rating").alias("source"))


def playlist_activity(spark: SparkSession, folder: str) -> DataFrame:
    return playlists(spark, folder).select(
        F.col("movie_id").alias("video_id"), "user_id", F.lit("playlist").alias("source")
    )


# ---------------------------------------------------------------- integrity


def rating_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings whose video is not in the catalogue."""
    return J.subtract_by_key(ratings(spark, folder), read_table(spark, folder, "videos"), "video_id")


def playlist_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Playlist entries whose movie is missing (a null movie id counts as missing)."""
    orphans = J.check_references(playlists(spark, folder), read_table(spark, folder, "movies"), "movie_id")
    return orphans.select("user_id", "playlist_name", "movie_id", "release_year", "title")


# ---------------------------------------------------------------- backfill


def backfill_playlists(playlists_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Playlist entries with genres and rating taken from their movie; others unchanged."""
    return J.backfill_columns(
        playlists_df.select(*PLAYLIST_COLUMNS), movies_df, "movie_id", ["genres", "rating"], source_on="movie_id"
    )


def playlist_genre_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fill genres and rating onto playlists from movies and write the table to ``out``/playlists_by_user."""
    filled = backfill_playlists(playlists(spark, folder), read_table(spark, folder, "movies"))
    out = out or run_folder(spark, "playlist_genre_backfill")
    write_table(filled, f"{out}/playlists_by_user")
    return spark.read.parquet(f"{out}/playlists_by_user")


# ---------------------------------------------------------------- aggregates


def ratings_per_video_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per catalogue video.

    Ratings are reduced to one row per video before the join with the catalogue, so
    the popular video's rows never meet the join; unknown ids drop out at the join.
    """
    per_video = ratings(spark, folder).groupBy("video_id").agg(
        F.count("rating").alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    catalogue = read_table(spark, folder, "videos").select("video_id", "title")
    return per_video.join(catalogue, "video_id", "inner").select("video_id", "title", "n_ratings", "mean_rating")


def ratings_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and rating sum of the ratings table."""
    return A.table_summary(ratings(spark, folder), "rating", rows="n_rows", total="rating_sum")


def ratings_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """The first rating row by video_id, user_id, rated_at, then rating (nulls first)."""
    order = [F.col("video_id").asc(), F.col("user_id").asc(), F.col("rated_at").asc(), F.col("rating").asc_nulls_first()]
    return first_row(ratings(spark, folder), order).select("video_id", "user_id", "rating", "rated_at")


def playlist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Playlists of one user whose names differ only in case or outer spaces.

    Names are normalised by trimming U+0000 to U+0020 and lower-casing; one row per
    (user_id, normalised name) spelled in two or more ways, with the sorted spellings and
    the number of entries under them. Grouping by user and name keeps a user with many
    entries spread over their playlists, and only distinct spellings are collected.
    """
    rows = playlists(spark, folder).select(
        "user_id", "playlist_name", F.lower(trim_control(F.col("playlist_name"))).alias("normalized_name")
    )
    per_spelling = rows.groupBy("user_id", "normalized_name", "playlist_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy("user_id", "normalized_name").agg(
        F.sort_array(F.collect_list("playlist_name")).alias("variants"), F.sum("n").alias("n_entries")
    )
    return grouped.where(F.size("variants") >= 2).select(
        "user_id", "normalized_name", "variants", F.col("n_entries").cast("bigint").alias("n_entries")
    )


def merged_playlists(rows: DataFrame) -> DataFrame:
    """One playlist for a user's playlist names that differ only in case or outer spaces.

    It takes the spelling with the most entries (ties: the smallest). A movie that stands on
    several of them is kept once, from the playlist whose stored name is smallest.
    """
    spelling = trim_control(F.col("playlist_name"))
    rows = rows.withColumn("spelling", spelling).withColumn("name", F.lower("spelling"))
    spellings = rows.groupBy("user_id", "name", "spelling").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), "spelling"))["spelling"]
    names = spellings.groupBy("user_id", "name").agg(best.alias("playlist_name")).alias("names")
    entry = F.min(F.struct("playlist_name", "release_year", "title", "genres", "rating"))
    movies = rows.groupBy("user_id", "name", "movie_id").agg(entry.alias("entry")).alias("movies")
    same = [F.col(f"movies.{c}").eqNullSafe(F.col(f"names.{c}")) for c in ("user_id", "name")]
    return movies.join(names, same).select(
        "movies.user_id", "names.playlist_name", "movie_id",
        *[F.col(f"entry.{c}").alias(c) for c in ("release_year", "title", "genres", "rating")],
    )


def playlist_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Playlists merged by :func:`merged_playlists`, written to the new location ``out``."""
    out = out or f"{run_folder(spark, 'playlist_merge')}/playlists"
    write_table(merged_playlists(playlists(spark, folder)), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- set operations


def video_activity_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and playlist activity as one bag of (video_id, user_id, source) rows."""
    return U.union_all(rating_activity(spark, folder), playlist_activity(spark, folder))


def video_activity_shared_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows of both sides for videos that occur on both sides."""
    return U.union_shared_keys(rating_activity(spark, folder), playlist_activity(spark, folder), "video_id")


def video_activity_grouped_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per video on both sides: sorted rating users next to sorted playlist users."""
    return J.join_grouped(
        ratings(spark, folder),
        playlists(spark, folder),
        "video_id",
        "user_id",
        "user_id",
        b_key="movie_id",
        out_a="rating_users",
        out_b="playlist_users",
    )


def daily_genre_raters(rated: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One summary per genre and UTC day of the users who rated a video of the genre."""
    genres = catalogue.select("video_id", F.explode("genres").alias("genre")).where("genre is not null")
    day = floor_divide("unix_seconds(rated_at)", 86_400).cast("int")
    daily = rated.select("video_id", "user_id", day.alias("day")).join(genres, "video_id")
    return daily.groupBy("genre", "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"))


def genre_reach(daily: DataFrame) -> DataFrame:
    """Different raters per genre for each day, each month and overall, from daily summaries alone.

    A genre and day may have several summaries, as when a day's later ratings were added.
    """
    date = F.date_from_unix_date("day")
    periods = [("day", date), ("month", F.trunc(date, "MM").cast("date")), ("all", F.lit(None).cast("date"))]
    period = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in periods]))
    found = daily.select("genre", "raters", period.alias("p")).groupBy("genre", "p.period", "p.start").agg(F.hll_union_agg("raters").alias("raters"))
    start = F.timestamp_seconds(F.unix_date("start").cast("long") * 86_400)
    return found.select("genre", "period", start.alias("period_start"), F.hll_sketch_estimate("raters").alias("approx_raters"))


def genre_reach_approx(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unique raters per genre for each day, each month and overall.

    Daily summaries are appended to the table at ``out``; months and the overall figure come from all
    that are stored there, so a call with further days does not read earlier ratings again.
    Summaries of the same ratings may be added twice without effect.
    """
    out = out or run_folder(spark, "genre_reach_approx")
    write_table(daily_genre_raters(ratings(spark, folder), read_table(spark, folder, "videos")), out, mode="append")
    return genre_reach(spark.read.parquet(out))


def viewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who first rated in a month rate again in each later one.

    One row per ``first_month`` (``2024-03``, UTC) and number of months since then with any of its
    users: ``n_active`` of the ``n_users`` and their ``share``. Ratings are reduced to one row per user
    and month before a user's months are compared.
    """
    date = F.date_from_unix_date(floor_divide("second", 86_400).cast("int"))
    rated = ratings(spark, folder).where("user_id is not null").withColumn("second", F.unix_seconds("rated_at"))
    active = rated.select("user_id", (F.year(date) * 12 + F.month(date) - 1).alias("month")).distinct()
    active = active.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    later = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("n_active"))
    # All users of a cohort are active in its first month.
    sized = later.withColumn("n_users", F.max("n_active").over(Window.partitionBy("first")))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return sized.select(name.alias("first_month"), "months_later", "n_active", "n_users", (F.col("n_active") / F.col("n_users")).alias("share"))


#: Tasks over which the pairs of one user's videos are dealt.
PAIR_PARTS = 8


def related_videos(spark: SparkSession, folder: str, k: int = 10, min_common: int = 2) -> DataFrame:
    """For each video the ``k`` others whose raters overlap most with its own.

    Similarity is the number of users who rated both videos over the number who rated either.
    Videos are paired user by user, so a popular video's raters are spread over all tasks, and
    its pairs are counted before they are brought together. Pairs hold numbers in place of ids, and
    those of one user are dealt over several tasks, which keeps the counts that a task holds few.
    """
    known = read_table(spark, folder, "videos").select("video_id")
    rated = ratings(spark, folder).select("video_id", "user_id").where("user_id is not null").distinct()
    rated = rated.join(known, "video_id", "left_semi")
    raters = rated.groupBy("video_id").agg(F.count("*").alias("raters")).where(F.col("raters") >= min_common)
    # Numbers rise with the ids, so they also decide ties.
    path = run_folder(spark, "rated_videos")
    write_table(raters.orderBy("video_id").withColumn("number", F.monotonically_increasing_id()), path)
    videos = spark.read.schema("video_id string, raters long, number long").parquet(path)
    rated = rated.join(videos, "video_id").select("user_id", F.struct("number", "raters").alias("video"))
    part = F.pmod(F.xxhash64("video.number"), F.lit(PAIR_PARTS)).cast("int")
    other = rated.select("user_id", F.col("video").alias("related"), F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))).alias("part"))
    # A given number of tasks is not merged into one per core, each of which would count more pairs the more ratings there are.
    tasks, key = int(spark.conf.get("spark.sql.shuffle.partitions")), ["user_id", "part"]
    pairs = rated.withColumn("part", part).repartition(tasks, *key).join(other.repartition(tasks, *key), key).where("video.number < related.number")
    pairs = pairs.groupBy("video", "related").agg(F.count("*").alias("n_common")).where(F.col("n_common") >= min_common)
    both = pairs.select("n_common", F.explode(F.array(F.struct("video", "related"), F.struct(F.col("related").alias("video"), F.col("video").alias("related")))).alias("pair"))
    either = F.col("pair.video.raters") + F.col("pair.related.raters") - F.col("n_common")
    both = both.select(
        F.col("pair.video.number").alias("video"), F.col("pair.related.number").alias("related"),
        "n_common", (F.col("n_common") / either).alias("similarity"),
    )
    order = Window.partitionBy("video").orderBy(F.desc("similarity"), F.desc("n_common"), "related")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = ranked.join(videos.select("video_id", F.col("number").alias("video")), "video")
    named = named.join(videos.select(F.col("video_id").alias("related_id"), F.col("number").alias("related")), "related")
    return named.select("video_id", "rank", "related_id", "n_common", "similarity")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

RATING_ORPHANS_SQL = """
SELECT r.video_id, r.user_id, r.rating, r.rated_at FROM ratings_by_video r
WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = r.video_id)"""

PLAYLIST_ORPHANS_SQL = """
SELECT p.user_id, p.playlist_name, p.movie_id, p.release_year, p.title FROM playlists_by_user p
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = p.movie_id)"""

PLAYLIST_GENRE_BACKFILL_SQL = """
SELECT p.user_id, p.playlist_name, p.movie_id, p.release_year, p.title,
  CASE WHEN m.movie_id IS NOT NULL THEN m.genres ELSE p.genres END AS genres,
  CASE WHEN m.movie_id IS NOT NULL THEN m.rating ELSE p.rating END AS rating
FROM playlists_by_user p LEFT JOIN movies m ON p.movie_id = m.movie_id"""

RATINGS_PER_VIDEO_MEAN_SQL = """
SELECT r.video_id, v.title, count(r.rating) AS n_ratings, avg(CAST(r.rating AS DOUBLE)) AS mean_rating
FROM ratings_by_video r JOIN videos v ON r.video_id = v.video_id GROUP BY r.video_id, v.title"""

RATINGS_TABLE_SUMMARY_SQL = """
SELECT count(*) AS n_rows, CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum FROM ratings_by_video"""

RATINGS_FIRST_ROW_SQL = """
SELECT video_id, user_id, rating, rated_at FROM ratings_by_video
ORDER BY video_id, user_id, rated_at, rating NULLS FIRST LIMIT 1"""

_ACTIVITY = """
  SELECT video_id, user_id, 'rating' AS source FROM ratings_by_video
  UNION ALL
  SELECT movie_id AS video_id, user_id, 'playlist' AS source FROM playlists_by_user"""

VIDEO_ACTIVITY_UNION_ALL_SQL = _ACTIVITY

VIDEO_ACTIVITY_SHARED_KEYS_SQL = f"""
WITH activity AS ({_ACTIVITY})
SELECT * FROM activity
WHERE video_id IN (SELECT video_id FROM ratings_by_video)
  AND video_id IN (SELECT movie_id FROM playlists_by_user)"""

VIDEO_ACTIVITY_GROUPED_JOIN_SQL = """
WITH r AS (SELECT video_id, list_sort(list(user_id)) AS rating_users FROM ratings_by_video GROUP BY video_id),
     p AS (SELECT movie_id AS video_id, list_sort(list(user_id)) AS playlist_users
           FROM playlists_by_user GROUP BY movie_id)
SELECT r.video_id, r.rating_users, p.playlist_users FROM r JOIN p ON r.video_id = p.video_id"""

PLAYLIST_NAME_VARIANTS_SQL = r"""
WITH rows AS (
  SELECT user_id, playlist_name,
         lower(regexp_replace(playlist_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS normalized_name
  FROM playlists_by_user
)
SELECT user_id, normalized_name, list_sort(list(DISTINCT playlist_name)) AS variants, count(*) AS n_entries
FROM rows GROUP BY user_id, normalized_name HAVING count(DISTINCT playlist_name) >= 2"""

PLAYLIST_MERGE_SQL = r"""
WITH spelled AS (
  SELECT *, regexp_replace(playlist_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS spelling FROM playlists_by_user
), names AS (
  SELECT user_id, lower(spelling) AS name, spelling,
    row_number() OVER (PARTITION BY user_id, lower(spelling) ORDER BY count(*) DESC, spelling) AS place
  FROM spelled GROUP BY user_id, spelling
), entries AS (
  SELECT *, lower(spelling) AS name, row_number() OVER (
    PARTITION BY user_id, lower(spelling), movie_id
    ORDER BY playlist_name NULLS FIRST, release_year NULLS FIRST, title NULLS FIRST, genres NULLS FIRST, rating NULLS FIRST
  ) AS place
  FROM spelled
)
SELECT e.user_id, n.spelling AS playlist_name, e.movie_id, e.release_year, e.title, e.genres, e.rating
FROM entries e JOIN names n
  ON e.user_id IS NOT DISTINCT FROM n.user_id AND e.name IS NOT DISTINCT FROM n.name AND n.place = 1
WHERE e.place = 1"""

GENRE_REACH_EXACT_SQL = """
WITH rated AS (
  SELECT DISTINCT user_id, rated_at, unnest(genres) AS genre FROM ratings_by_video JOIN videos USING (video_id)
), periods AS (
  SELECT genre, user_id, 'day' AS period, date_trunc('day', rated_at) AS period_start FROM rated
  UNION ALL SELECT genre, user_id, 'month', date_trunc('month', rated_at) FROM rated
  UNION ALL SELECT genre, user_id, 'all', NULL FROM rated
)
SELECT genre, period, period_start::TIMESTAMPTZ AS period_start, count(DISTINCT user_id) AS raters
FROM periods WHERE genre IS NOT NULL GROUP BY ALL"""

VIEWER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', make_timestamp(epoch_us(rated_at))) AS month FROM ratings_by_video WHERE user_id IS NOT NULL
), cohorts AS (
  SELECT user_id, min(month) AS first FROM active GROUP BY ALL
), sizes AS (
  SELECT first, count(*) AS n_users FROM cohorts GROUP BY ALL
)
SELECT strftime(first, '%Y-%m') AS first_month, date_diff('month', first, month)::INTEGER AS months_later,
  count(*) AS n_active, any_value(n_users) AS n_users, count(*) / any_value(n_users) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (first) GROUP BY first, month"""

RELATED_VIDEOS_SQL = """
WITH rated AS (
  SELECT DISTINCT video_id, user_id FROM ratings_by_video
  WHERE user_id IS NOT NULL AND video_id IN (SELECT video_id FROM videos)
), raters AS (
  SELECT video_id, count(*) AS n FROM rated GROUP BY video_id
), pairs AS (
  SELECT a.video_id, b.video_id AS related_id, count(*) AS n_common
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.video_id <> b.video_id
  GROUP BY ALL HAVING count(*) >= 2
), scored AS (
  SELECT p.*, n_common / (x.n + y.n - n_common) AS similarity
  FROM pairs p JOIN raters x ON x.video_id = p.video_id JOIN raters y ON y.video_id = p.related_id
)
SELECT video_id, row_number() OVER w AS rank, related_id, n_common, similarity FROM scored
WINDOW w AS (PARTITION BY video_id ORDER BY similarity DESC, n_common DESC, related_id) QUALIFY rank <= 10"""
