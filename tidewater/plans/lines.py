"""Jobs over raw text lines: ``title_lines`` ('TITLE, YEAR') and the ``catalog_csv`` export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import aggregates as A
from tidewater.operators import filters as P
from tidewater.operators import joins as J
from tidewater.sources.tables import read_table

# Genre tags attached to the lines of the chosen year.
YEAR_GENRES = ("Family", "Animation")


def lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw lines of a line table: one ``value`` column, no header or quote handling."""
    return read_table(spark, folder, name).select("value")


def title_lines_of_year(spark: SparkSession, folder: str, year: int = 2010) -> DataFrame:
    """'title, year' lines whose last comma field is ``year``."""
    return P.filter_trailing_int(lines(spark, folder, "title_lines"), "value", year)


def year_genre_pairs(spark: SparkSession, folder: str, year: int = 2010) -> DataFrame:
    """Tag the year's lines with a genre set, flatten it and pair different genres."""
    tagged = P.project_rows(title_lines_of_year(spark, folder, year), genres=F.array(*[F.lit(g) for g in YEAR_GENRES]))
    genres = A.distinct_elements(tagged, "genres", "genre")
    return J.distinct_pairs(genres, "genre", "genre_a", "genre_b")


def title_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total, count and means of title lengths after removing the 6-character year suffix."""
    return A.length_stats(lines(spark, folder, "title_lines"), "value", drop_suffix=6)


def catalog_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each comma field after the first in the raw catalogue export."""
    return A.count_fields(lines(spark, folder, "catalog_csv"), "value", ",", skip=1, out="field")


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_KEPT_LINES = r"""
WITH parts AS (
  SELECT value, regexp_replace(value, ',+$', '') AS stripped FROM title_lines
), last_field AS (
  SELECT value, regexp_replace(regexp_extract(stripped, '[^,]*$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM parts WHERE stripped <> '' OR value = ''
)
SELECT value FROM last_field
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) = 2010"""

TITLE_LINES_OF_YEAR_SQL = _KEPT_LINES

YEAR_GENRE_PAIRS_SQL = f"""
SELECT genre_a, genre_b FROM (VALUES ('Family', 'Animation'), ('Animation', 'Family')) AS t(genre_a, genre_b)
WHERE EXISTS ({_KEPT_LINES})"""

TITLE_LENGTH_STATS_SQL = """
SELECT CAST(coalesce(sum(length(value) - 6), 0) AS BIGINT) AS total, count(*) AS n,
  CASE WHEN count(*) > 0 THEN CAST(sum(length(value) - 6) // count(*) AS BIGINT) END AS truncated_mean,
  CASE WHEN count(*) > 0 THEN CAST(sum(length(value) - 6) AS DOUBLE) / count(*) END AS mean
FROM title_lines WHERE length(value) >= 6"""

CATALOG_FIELD_COUNTS_SQL = """
WITH split AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
  FROM catalog_csv
)
SELECT field, count(*) AS n FROM (SELECT unnest(fields[2:]) AS field FROM split) GROUP BY field"""
