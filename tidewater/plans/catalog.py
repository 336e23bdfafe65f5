"""Video catalogue jobs: filters, keyed aggregates, routed writes and table layout.

Tables: ``videos`` (one row per video), ``videos_by_actor`` (per-actor listing) and
``featured_titles`` (a small set of titles). Parameters that select one actor, year,
genre or type are arguments with the catalogue's usual values as defaults.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.functions.text import trim_control
from tidewater.functions.uuids import is_uuid
from tidewater.operators import aggregates as A
from tidewater.operators import filters as P
from tidewater.operators import joins as J
from tidewater.operators.layout import cluster_by_key
from tidewater.operators.records import format_labels
from tidewater.operators.topk import latest_n
from tidewater.session import run_folder
from tidewater.sources.sinks import copy_rows, latest_per_key, split_by_membership, upsert, upsert_nested, write_table
from tidewater.sources.tables import ensure_table, read_table, replace_rows, scan_table, scan_text, scan_typed

FEATURED_ACTOR = "Marlow Quennick"
VIDEO_COLUMNS = ["video_id", "title", "release_year", "release_date", "type", "genres", "avg_rating", "mpaa_rating"]


def newest_first() -> list:
    """Listing order: added_date descending as text, then title ascending."""
    return [F.col("added_date").desc(), F.col("title").asc()]

# The shape actor listing rows bind to: addedDate is renamed from added_date.
ACTOR_RECORD = StructType(
    [
        StructField("addedDate", StringType(), True),
        StructField("title", StringType(), True),
        StructField("description", StringType(), True),
    ]
)


def videos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "videos")


def actor_rows(spark: SparkSession, folder: str, actor: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One actor's listing rows; the predicate and projection reach the parquet scan."""
    return scan_table(spark, folder, "videos_by_actor", columns=columns, where=F.col("actor") == F.lit(actor))


# ---------------------------------------------------------------- export merge


def export_fields(lines: DataFrame) -> DataFrame:
    """Lines ``video_id,title,genre,...`` with their trimmed ``fields``; quotes mean nothing."""
    return lines.select("value", F.transform(F.split("value", ",", -1), trim_control).alias("fields"))


def merge_export(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """``stored`` videos with missing titles and genres filled from export lines, and missing videos added.

    Of several lines that name a video, the greatest counts. What a line lacks stays as stored.
    """
    valid = export_fields(lines).where(is_uuid(F.col("fields")[0]))
    newest = valid.groupBy(F.lower(F.col("fields")[0]).alias("video_id")).agg(F.max("value").alias("value"))
    fields = F.transform(F.split("value", ",", -1), trim_control)
    newest = newest.select("video_id", fields.alias("fields"))
    genres = F.filter(F.slice("fields", 3, F.greatest(F.size("fields"), F.lit(1))), lambda g: g != "")
    given = newest.select(
        "video_id",
        F.nullif(F.get("fields", F.lit(1)), F.lit("")).alias("given_title"),
        F.sort_array(F.array_distinct(genres)).alias("given_genres"),
    )
    fill = (F.col("genres").isNull() | (F.size("genres") == 0)) & (F.size("given_genres") > 0)
    merged = {
        "title": F.coalesce("title", "given_title"),
        "genres": F.when(fill, F.col("given_genres")).otherwise(F.col("genres")),
    }
    joined = stored.join(given, "video_id", "full")
    return joined.select(*[merged.get(c, F.col(c)).alias(c) for c in VIDEO_COLUMNS])


def catalog_export_merge(
    spark: SparkSession, folder: str, export: str | None = None, out: str | None = None
) -> DataFrame:
    """The catalogue merged with its text export, written to ``out``/videos.

    ``export`` names a folder of plain text files; without it the lines come from the table
    ``catalog_csv``. Invalid lines other than the header go to ``out``/rejects.
    """
    out = out or run_folder(spark, "catalog_export_merge")
    lines = scan_text(spark, export) if export else read_table(spark, folder, "catalog_csv")
    first = F.col("fields")[0]
    rejects = export_fields(lines).where(~F.coalesce(is_uuid(first) | (first == "video_id"), F.lit(False)))
    write_table(rejects.select("value"), f"{out}/rejects")
    write_table(merge_export(videos(spark, folder), lines), f"{out}/videos")
    return spark.read.parquet(f"{out}/videos")


# ---------------------------------------------------------------- filters and lookups


def videos_of_year(spark: SparkSession, folder: str, year: int = 2014) -> DataFrame:
    """Videos whose release_year equals ``year``."""
    return P.filter_equals(videos(spark, folder), "release_year", year).select(*VIDEO_COLUMNS)


def videos_with_genre(spark: SparkSession, folder: str, genre: str = "Comedy") -> DataFrame:
    """Videos whose genre set holds ``genre`` exactly."""
    return P.filter_has_element(videos(spark, folder), "genres", genre).select(
        "video_id", "title", "release_year", "genres"
    )


def movie_titles_lookup(spark: SparkSession, folder: str, kind: str = "Movie", default: str = "0.0") -> DataFrame:
    """Every title of videos of one type, ``default`` for a missing title."""
    return P.lookup_key(videos(spark, folder), "type", kind, "title", default, keep=["video_id"])


def rated_actor_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows that carry a rating."""
    rows = read_table(spark, folder, "videos_by_actor")
    return P.drop_missing(rows, ["rating"]).select("actor", "added_date", "title", "release_year", "rating")


def actor_title_search_labels(
    spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR, needle: str = "river"
) -> DataFrame:
    """One actor's titles containing ``needle`` in any case, as display labels."""
    rows = actor_rows(spark, folder, actor, ["title", "added_date", "description"])
    return format_labels(P.search_text(rows, "title", needle)).select("title", "added_date", "label")


def format_video_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``title (added date) [description]`` for every listing row."""
    rows = read_table(spark, folder, "videos_by_actor")
    return format_labels(rows).select("actor", "added_date", "title", "label")


def actor_rows_typed(spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR) -> DataFrame:
    """One actor's rows bound to the record shape (addedDate, title, description)."""
    rows = actor_rows(spark, folder, actor, ["added_date", "title", "description"])
    return scan_typed(rows, ACTOR_RECORD, renames={"added_date": "addedDate"})


# ---------------------------------------------------------------- keyed aggregates


def comedy_share_by_year(spark: SparkSession, folder: str, years: Sequence[int] = (2014, 2013), genre: str = "Comedy") -> DataFrame:
    """Videos, comedies and comedy percentage for each listed release year."""
    rows = videos(spark, folder).where(F.col("release_year").isin(list(years)))
    out = A.share_by_key(
        rows, ["release_year"], F.array_contains("genres", genre), total="total", matching="comedies", pct="pct"
    )
    return out.select("release_year", "total", "comedies", "pct")


def catalog_mean_rating_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum and mean of the text average ratings, with the count of bad values."""
    return A.mean_of_text(videos(spark, folder), "avg_rating")


def videos_per_release_date(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Videos per stored release_date value, grouped over the release-date layout."""
    placed = cluster_by_key(videos(spark, folder).select("release_date"), ["release_date"], partitions)
    return A.count_by_key(placed, ["release_date"])


def videos_grouped_by_release_date(spark: SparkSession, folder: str) -> DataFrame:
    """All video ids of each release_date value as a sorted list."""
    return A.collect_by_key(videos(spark, folder), ["release_date"], "video_id", out="video_ids")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by two or more videos, with their sorted video ids."""
    rows = videos(spark, folder).where(F.col("title").isNotNull())
    grouped = A.collect_by_key(rows, ["title"], "video_id", out="video_ids")
    return grouped.where(F.col("n") >= 2)


def distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct genre of the catalogue's genre sets."""
    return A.distinct_elements(videos(spark, folder), "genres", "genre")


def distinct_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered pairs of two different catalogue genres."""
    return J.distinct_pairs(distinct_genres(spark, folder), "genre", "genre_a", "genre_b")


def actor_titles_per_added_date(spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR) -> DataFrame:
    """Listing rows of one actor per added date."""
    return A.count_by_key(actor_rows(spark, folder, actor, ["added_date"]), ["added_date"])


def actor_yearly_mean_rating(spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR) -> DataFrame:
    """Mean rating of one actor's titles per release year."""
    rows = actor_rows(spark, folder, actor, ["release_year", "rating"])
    return A.average_by_key(rows, ["release_year"], "rating")


def actor_yearly_best_title(spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR) -> DataFrame:
    """One actor's top-rated title per release year, floor 0."""
    rows = actor_rows(spark, folder, actor, ["release_year", "title", "rating"])
    return A.best_by_key(rows, ["release_year"], "title", "rating")


def all_actors_yearly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per actor and release year."""
    rows = read_table(spark, folder, "videos_by_actor").select("actor", "release_year", "rating")
    return A.average_by_key(rows, ["actor", "release_year"], "rating")


def all_actors_yearly_best_title(spark: SparkSession, folder: str) -> DataFrame:
    """Top-rated title per actor and release year, floor 0."""
    rows = read_table(spark, folder, "videos_by_actor").select("actor", "release_year", "title", "rating")
    return A.best_by_key(rows, ["actor", "release_year"], "title", "rating")


# ---------------------------------------------------------------- top-k


def actor_latest_five(spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR, n: int = 5) -> DataFrame:
    """One actor's five most recently added titles."""
    rows = actor_rows(spark, folder, actor, ["title", "added_date"])
    return latest_n(rows, newest_first(), n).select("rank", "title", "added_date")


def latest_five_per_actor(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each actor's five most recently added titles."""
    rows = read_table(spark, folder, "videos_by_actor").select("actor", "title", "added_date")
    return latest_n(rows, newest_first(), n, per=["actor"]).select("actor", "rank", "title", "added_date")


# ---------------------------------------------------------------- routed and keyed writes


def route_featured(videos_df: DataFrame, featured: DataFrame) -> DataFrame:
    """Every video with ``side`` 'favorite' (title in the featured set) or 'other'."""
    flagged = split_by_membership(videos_df, "title", featured, "title", flag="_featured")
    return flagged.withColumn("side", F.when(F.col("_featured"), "favorite").otherwise("other")).drop("_featured")


def write_by_title(rows: DataFrame, path: str) -> None:
    """Write rows keyed by title: one row per title, that of the greatest video_id."""
    keyed = latest_per_key(rows, ["title"], ["video_id"])
    write_table(keyed.select("title", "release_date", "mpaa_rating", "genres"), path)


def featured_title_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Route every video to favourites or others by featured title, and write both tables.

    Favourites and others are keyed by title; a title on several videos keeps the row of
    the greatest video_id. They are written to ``out``/favorite_movies and ``out``/other_movies, and the
    ids of videos without a title to ``out``/untitled_videos.
    """
    routed = route_featured(videos(spark, folder), read_table(spark, folder, "featured_titles"))
    out = out or run_folder(spark, "featured_title_split")
    titled = routed.where(F.col("title").isNotNull())
    write_by_title(titled.where(F.col("side") == "favorite"), f"{out}/favorite_movies")
    write_by_title(titled.where(F.col("side") == "other"), f"{out}/other_movies")
    write_table(routed.where(F.col("title").isNull()).select("video_id"), f"{out}/untitled_videos")
    return routed.select("video_id", "title", "side")


FAVORITES = StructType(
    [
        StructField("title", StringType(), True),
        StructField("added_date", StringType(), True),
        StructField("description", StringType(), True),
    ]
)


def copy_actor_favorites(listing: DataFrame, favorites: DataFrame, actor: str) -> DataFrame:
    """Upsert one actor's titles, with added date and description, into favourites by title.

    Per title the row with the greatest added_date, then description, is written;
    other columns of existing favourites survive.
    """
    return copy_rows(
        listing,
        favorites,
        key=["title"],
        columns=["title", "added_date", "description"],
        where=F.col("actor") == F.lit(actor),
        order=["added_date", "description"],
    )


def actor_favorites_copy(spark: SparkSession, folder: str, actor: str = FEATURED_ACTOR, out: str | None = None) -> DataFrame:
    """Copy one actor's titles into a new favourites table keyed by title, ``out``/favorite_movies."""
    favorites = spark.createDataFrame([], FAVORITES)
    merged = copy_actor_favorites(read_table(spark, folder, "videos_by_actor"), favorites, actor)
    out = out or run_folder(spark, "actor_favorites_copy")
    write_table(merged, f"{out}/favorite_movies")
    return spark.read.parquet(f"{out}/favorite_movies").select("title", "added_date", "description")


_DETAILS = StructType().add("country", StringType()).add("language", StringType()).add("runtime", IntegerType())
FAVORITE_MOVIES = StructType([
    *[StructField(c, StringType()) for c in ("title", "added_date", "description", "release_date", "mpaa_rating")],
    StructField("genres", ArrayType(StringType())),
    StructField("details", _DETAILS),
])


def favorite_movies_refresh(
    spark: SparkSession, folder: str, table: str | None = None, actor: str = FEATURED_ACTOR
) -> DataFrame:
    """Bring the catalog table ``table`` of favourite movies up to date in three partial writes.

    The table is created if absent; without a name, a new one is made. The first write sets
    ``added_date`` and ``description`` from an actor's listing. The second sets ``release_date``,
    ``mpaa_rating`` and ``genres`` of featured titles, and the third ``details`` of all titles that
    have any, both from the video with the greatest id of a title. Each write adds missing titles
    and leaves all other columns alone, so a second run changes nothing.
    """
    table = table or f"favorite_movies_{uuid.uuid4().hex}"
    out = run_folder(spark, "favorite_movies_refresh")
    ensure_table(spark, table, FAVORITE_MOVIES, location=f"{out}/created")

    def video_of(titles: DataFrame, columns: Sequence[str]) -> DataFrame:
        found = videos(spark, folder).join(titles.select("title"), "title", "left_semi")
        return latest_per_key(found, ["title"], ["video_id"], ["video_id", *columns])

    listing = read_table(spark, folder, "videos_by_actor")
    replace_rows(copy_actor_favorites(listing, spark.table(table), actor), table, f"{out}/listed")
    described = ["release_date", "mpaa_rating", "genres"]
    featured = video_of(read_table(spark, folder, "featured_titles"), described).drop("video_id")
    replace_rows(upsert(spark.table(table), featured, ["title"], described, updates_unique=True), table, f"{out}/featured")
    details = video_of(spark.table(table), []).join(read_table(spark, folder, "video_details"), "video_id")
    details = details.select("title", "details")
    return replace_rows(upsert(spark.table(table), details, ["title"], ["details"], updates_unique=True), table, f"{out}/detailed")


ACTOR_LISTING = StructType([
    StructField("actor", StringType()), StructField("position", LongType()),
    *[StructField(c, StringType()) for c in ("added_date", "title", "description")],
    StructField("release_year", IntegerType()), StructField("rating", FloatType()),
])


def positioned_listing(listing: DataFrame) -> DataFrame:
    """Rows of the actor listing with their ``position`` on the actor's page: newest first, then by title.

    Equal dates and titles share a position. Rows are ordered within one date of an actor, and
    dates by their number of rows, so no task orders all rows of a busy actor.
    """
    page = Window.partitionBy("actor").orderBy(F.desc_nulls_last("added_date"))
    newer = F.sum("n").over(page.rowsBetween(Window.unboundedPreceding, -1))
    dates = listing.groupBy("actor", "added_date").agg(F.count("*").alias("n"))
    dates = dates.select(F.col("actor").alias("_actor"), F.col("added_date").alias("_date"), F.coalesce(newer, F.lit(0)).alias("newer"))
    within = F.rank().over(Window.partitionBy("actor", "added_date").orderBy(F.asc_nulls_last("title")))
    same = F.col("actor").eqNullSafe(F.col("_actor")) & F.col("added_date").eqNullSafe(F.col("_date"))
    placed = listing.withColumn("within", within).join(dates, same)
    return placed.withColumn("position", F.col("newer") + F.col("within")).select(ACTOR_LISTING.fieldNames())


def actor_listing_store(
    spark: SparkSession, folder: str, table: str | None = None, row_group_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Store the actor listing so that one actor's page is read without the other actors' rows.

    The rows go to the catalog table ``table``, which is created if absent; without a name, a new
    one is made. They are sorted by actor and position over all files and lie in small row groups,
    most of which a read of one actor skips by their range of actors. Storing the same listing
    again leaves the same rows. Read a page with :func:`actor_page`.
    """
    table = table or f"actor_listing_{uuid.uuid4().hex}"
    out = run_folder(spark, "actor_listing_store")
    ensure_table(spark, table, ACTOR_LISTING, location=f"{out}/created")
    rows = positioned_listing(read_table(spark, folder, "videos_by_actor"))
    order = ["actor", "position"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return replace_rows(ordered, table, f"{out}/stored", {"parquet.block.size": str(row_group_bytes)})


def actor_page(stored: DataFrame, actor: str, first: int = 1, rows: int = 20) -> DataFrame:
    """Rows of an actor's page from position ``first`` on: ``rows`` positions, in order."""
    page = stored.where((F.col("actor") == actor) & F.col("position").between(first, first + rows - 1))
    return page.orderBy("position")


def favorite_nested_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write genre sets and a details record into favourites in two partial writes.

    Favourites are the featured videos keyed by title (greatest video_id per title).
    The first write sets ``genres`` (sorted, distinct); the second sets ``details``, a
    record of (type, mpaa_rating, release_date), leaving ``genres`` as written. The table is
    ``out``/favorite_movies.
    """
    routed = route_featured(videos(spark, folder), read_table(spark, folder, "featured_titles"))
    featured = routed.where((F.col("side") == "favorite") & F.col("title").isNotNull())
    base = spark.createDataFrame(
        [], "title string, genres array<string>, details struct<type:string,mpaa_rating:string,release_date:string>"
    )
    updates = featured.select("title", "video_id", "genres", "type", "mpaa_rating", "release_date")
    out = out or run_folder(spark, "favorite_nested_upsert")
    write_table(upsert_nested(base, updates, ["title"], sets=["genres"], order=["video_id"]), f"{out}/genres_written")
    details = {"details": ["type", "mpaa_rating", "release_date"]}
    written = spark.read.parquet(f"{out}/genres_written")
    write_table(upsert_nested(written, updates, ["title"], structs=details, order=["video_id"]), f"{out}/favorite_movies")
    return spark.read.parquet(f"{out}/favorite_movies").select(
        "title",
        "genres",
        F.col("details.type").alias("details_type"),
        F.col("details.mpaa_rating").alias("details_mpaa_rating"),
        F.col("details.release_date").alias("details_release_date"),
    )


# ---------------------------------------------------------------- layout


def videos_clustered_by_release_date(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The catalogue hash-placed by release_date and cached for repeated grouping and joining."""
    return cluster_by_key(videos(spark, folder), ["release_date"], partitions, cache=True).select(*VIDEO_COLUMNS)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the jobs above return, for DuckDB over the same tables.

_ACTOR = "'Marlow Quennick'"
_LABEL = "title || ' (' || added_date || ') [' || coalesce(description, 'No description') || ']'"

VIDEOS_OF_YEAR_SQL = """
SELECT video_id, title, release_year, release_date, type, genres, avg_rating, mpaa_rating
FROM videos WHERE release_year = 2014"""

VIDEOS_WITH_GENRE_SQL = """
SELECT video_id, title, release_year, genres FROM videos WHERE list_contains(genres, 'Comedy')"""

MOVIE_TITLES_LOOKUP_SQL = """
SELECT video_id, coalesce(title, '0.0') AS title FROM videos WHERE type = 'Movie'"""

RATED_ACTOR_TITLES_SQL = """
SELECT actor, added_date, title, release_year, rating FROM videos_by_actor WHERE rating IS NOT NULL"""

ACTOR_TITLE_SEARCH_LABELS_SQL = f"""
SELECT title, added_date, {_LABEL} AS label
FROM videos_by_actor WHERE actor = {_ACTOR} AND contains(lower(title), 'river')"""

FORMAT_VIDEO_LABELS_SQL = f"""
SELECT actor, added_date, title, {_LABEL} AS label FROM videos_by_actor"""

ACTOR_ROWS_TYPED_SQL = f"""
SELECT added_date AS addedDate, title, description FROM videos_by_actor WHERE actor = {_ACTOR}"""

COMEDY_SHARE_BY_YEAR_SQL = """
SELECT release_year, count(*) AS total,
  count(*) FILTER (WHERE coalesce(list_contains(genres, 'Comedy'), false)) AS comedies,
  CAST(100 AS DOUBLE) * count(*) FILTER (WHERE coalesce(list_contains(genres, 'Comedy'), false)) / count(*) AS pct
FROM videos WHERE release_year IN (2014, 2013) GROUP BY release_year"""

CATALOG_MEAN_RATING_TEXT_SQL = r"""
WITH trimmed AS (
  SELECT regexp_replace(avg_rating, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM videos WHERE avg_rating IS NOT NULL
), checked AS (
  SELECT t, regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS ok FROM trimmed
), totals AS (
  SELECT count(*) FILTER (WHERE ok) AS n_valid, count(*) FILTER (WHERE NOT ok) AS n_bad,
         coalesce(sum(CASE WHEN ok THEN CAST(t AS DOUBLE) END), 0) AS sum_rating
  FROM checked
)
SELECT n_valid, n_bad, sum_rating,
  CASE WHEN n_valid > 0 THEN sum_rating / n_valid END AS mean_rating,
  CASE WHEN n_valid > 0 THEN printf('%.1f', round(sum_rating / n_valid, 1)) END AS mean_label
FROM totals"""

VIDEOS_PER_RELEASE_DATE_SQL = """
SELECT release_date, count(*) AS n FROM videos GROUP BY release_date"""

VIDEOS_GROUPED_BY_RELEASE_DATE_SQL = """
SELECT release_date, count(*) AS n, list_sort(list(video_id)) AS video_ids FROM videos GROUP BY release_date"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n, list_sort(list(video_id)) AS video_ids
FROM videos WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2"""

DISTINCT_GENRES_SQL = """
SELECT DISTINCT g AS genre FROM (SELECT unnest(genres) AS g FROM videos) WHERE g IS NOT NULL"""

DISTINCT_GENRE_PAIRS_SQL = """
WITH g AS (SELECT DISTINCT g AS genre FROM (SELECT unnest(genres) AS g FROM videos) WHERE g IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b FROM g a JOIN g b ON a.genre <> b.genre"""

ACTOR_TITLES_PER_ADDED_DATE_SQL = f"""
SELECT added_date, count(*) AS n FROM videos_by_actor WHERE actor = {_ACTOR} GROUP BY added_date"""


def _mean_rating_sql(keys: str, where: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n, avg(CAST(rating AS DOUBLE)) AS mean_rating,
  printf('%.1f', round(avg(CAST(rating AS DOUBLE)), 1)) AS mean_label
FROM videos_by_actor WHERE rating IS NOT NULL {where} GROUP BY {keys}"""


def _best_title_sql(keys: list[str], where: str) -> str:
    cols = ", ".join(keys)
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    return f"""
WITH rated AS (
  SELECT {cols}, title, rating FROM videos_by_actor WHERE rating IS NOT NULL {where}
), candidates AS (
  SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY rating DESC, title ASC) AS rn
  FROM rated WHERE rating > 0 AND NOT isnan(rating)
), groups AS (SELECT DISTINCT {cols} FROM rated)
SELECT {", ".join(f"g.{k}" for k in keys)}, coalesce(c.title, '') AS best_title,
       coalesce(c.rating, CAST(0 AS FLOAT)) AS best_rating
FROM groups g LEFT JOIN candidates c ON {on} AND c.rn = 1"""


ACTOR_YEARLY_MEAN_RATING_SQL = _mean_rating_sql("release_year", f"AND actor = {_ACTOR}")
ALL_ACTORS_YEARLY_MEAN_RATING_SQL = _mean_rating_sql("actor, release_year", "")
ACTOR_YEARLY_BEST_TITLE_SQL = _best_title_sql(["release_year"], f"AND actor = {_ACTOR}")
ALL_ACTORS_YEARLY_BEST_TITLE_SQL = _best_title_sql(["actor", "release_year"], "")

ACTOR_LATEST_FIVE_SQL = f"""
SELECT rank, title, added_date FROM (
  SELECT title, added_date, CAST(row_number() OVER (ORDER BY added_date DESC, title ASC) AS INTEGER) AS rank
  FROM videos_by_actor WHERE actor = {_ACTOR}) WHERE rank <= 5"""

LATEST_FIVE_PER_ACTOR_SQL = """
SELECT actor, rank, title, added_date FROM (
  SELECT actor, title, added_date,
    CAST(row_number() OVER (PARTITION BY actor ORDER BY added_date DESC, title ASC) AS INTEGER) AS rank
  FROM videos_by_actor) WHERE rank <= 5"""

FEATURED_TITLE_SPLIT_SQL = """
SELECT video_id, title,
  CASE WHEN title IN (SELECT title FROM featured_titles) THEN 'favorite' ELSE 'other' END AS side
FROM videos"""

ACTOR_FAVORITES_COPY_SQL = f"""
SELECT title, added_date, description FROM (
  SELECT title, added_date, description,
    row_number() OVER (PARTITION BY title ORDER BY added_date DESC, description DESC NULLS LAST) AS rn
  FROM videos_by_actor WHERE actor = {_ACTOR}) WHERE rn = 1"""

ACTOR_LISTING_STORE_SQL = """
SELECT actor, rank() OVER (PARTITION BY actor ORDER BY added_date DESC NULLS LAST, title NULLS LAST) AS position,
  added_date, title, description, release_year, rating
FROM videos_by_actor"""

FAVORITE_MOVIES_REFRESH_SQL = f"""
WITH listed AS ({ACTOR_FAVORITES_COPY_SQL}
), titled AS (
  SELECT * FROM videos WHERE title IS NOT NULL QUALIFY row_number() OVER (PARTITION BY title ORDER BY video_id DESC) = 1
), featured AS (
  SELECT title, release_date, mpaa_rating, genres FROM titled WHERE title IN (SELECT title FROM featured_titles)
), named AS (
  SELECT title FROM listed UNION SELECT title FROM featured
)
SELECT n.title, l.added_date, l.description, f.release_date, f.mpaa_rating, f.genres, d.details
FROM named n LEFT JOIN listed l USING (title) LEFT JOIN featured f USING (title)
LEFT JOIN titled t USING (title) LEFT JOIN video_details d ON d.video_id = t.video_id"""

VIDEOS_CLUSTERED_BY_RELEASE_DATE_SQL = """
SELECT video_id, title, release_year, release_date, type, genres, avg_rating, mpaa_rating FROM videos"""

CATALOG_EXPORT_MERGE_SQL = r"""
WITH parsed AS (
  SELECT value, list_transform(string_split(value, ','),
    lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
  FROM catalog_csv
), named AS (
  SELECT lower(fields[1]) AS video_id, nullif(fields[2], '') AS title,
    list_sort(list_distinct(list_filter(fields[3:], lambda g: g <> ''))) AS genres,
    row_number() OVER (PARTITION BY lower(fields[1]) ORDER BY value DESC) AS place
  FROM parsed
  WHERE regexp_full_match(fields[1], '[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}')
), given AS (SELECT * FROM named WHERE place = 1)
SELECT coalesce(v.video_id, g.video_id) AS video_id, coalesce(v.title, g.title) AS title, v.release_year,
  v.release_date, v.type,
  CASE WHEN coalesce(len(v.genres), 0) = 0 AND len(g.genres) > 0 THEN g.genres ELSE v.genres END AS genres,
  v.avg_rating, v.mpaa_rating
FROM videos v FULL JOIN given g ON v.video_id = g.video_id"""
