"""Catalog tables that exist already: refreshed while being read, and stored for reads of one key."""

import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, duck, duck_rows, spark_rows
from tidewater.plans.catalog import (
    ACTOR_LISTING_STORE_SQL,
    FAVORITE_MOVIES,
    FAVORITE_MOVIES_REFRESH_SQL,
    FEATURED_ACTOR,
    actor_listing_store,
    actor_page,
    featured_title_split,
    favorite_movies_refresh,
)
from tidewater.sources.tables import ensure_table, replace_rows


def test_an_existing_table_is_updated_and_a_second_run_changes_nothing(spark, sf_dir, tmp_path):
    name = f"favorites_{uuid.uuid4().hex}"
    ensure_table(spark, name, FAVORITE_MOVIES, location=str(tmp_path / "favorites"))
    own = [("Title made up for this test", None, "kept", "2001", "PG", ["Drama"], ("X", "en", 90))]
    spark.createDataFrame(own, FAVORITE_MOVIES).write.insertInto(name)
    before = spark.table(name)
    once = spark_rows(favorite_movies_refresh(spark, sf_dir, name))
    want = duck_rows(duck(sf_dir), FAVORITE_MOVIES_REFRESH_SQL)
    assert_same_bag(once, want + spark_rows(spark.createDataFrame(own, FAVORITE_MOVIES)), "refreshed")
    assert len(before.collect()) == 1  # a reader that started earlier still has its rows
    assert_same_bag(spark_rows(favorite_movies_refresh(spark, sf_dir, name)), once, "refreshed twice")
    assert_same_bag(spark_rows(spark.table(name)), once, "by name")


def test_rows_may_come_from_the_table_itself(spark, tmp_path):
    name = f"numbers_{uuid.uuid4().hex}"
    ensure_table(spark, name, spark.range(1).schema, location=str(tmp_path / "a"))
    replace_rows(spark.range(5), name, str(tmp_path / "b"))
    assert replace_rows(spark.table(name).where("id > 2"), name, str(tmp_path / "c")).count() == 2


def test_a_read_of_one_actor_skips_most_row_groups(spark, sf_dir):
    name = f"listing_{uuid.uuid4().hex}"
    stored = actor_listing_store(spark, sf_dir, name, row_group_bytes=2048)
    groups = [
        pq.ParquetFile(file.removeprefix("file:")).metadata.row_group(i).column(0).statistics
        for file in stored.inputFiles() for i in range(pq.ParquetFile(file.removeprefix("file:")).num_row_groups)
    ]
    actor = stored.where(f"actor > '{FEATURED_ACTOR}'").first()["actor"]
    assert len(groups) > 8 and sum(g.min <= actor <= g.max for g in groups) <= 2
    page = actor_page(spark.table(name), FEATURED_ACTOR, 3, 5)
    assert "PushedFilters: [IsNotNull(actor), IsNotNull(position), EqualTo(actor" in page._jdf.queryExecution().toString()
    rows = duck_rows(duck(sf_dir), f"{ACTOR_LISTING_STORE_SQL} QUALIFY actor = '{FEATURED_ACTOR}' AND position BETWEEN 3 AND 7")
    assert_same_bag(spark_rows(page), rows, "page")
    assert_same_bag(spark_rows(actor_listing_store(spark, sf_dir, name)), duck_rows(duck(sf_dir), ACTOR_LISTING_STORE_SQL), "stored again")


def test_routed_titles_are_found_where_the_caller_wants_them(spark, small_dir, tmp_path):
    out = str(tmp_path / "routed")
    routed = featured_title_split(spark, small_dir, out=out)
    for side in ("favorite", "other"):
        titles = routed.where((F.col("side") == side) & F.col("title").isNotNull()).select("title").distinct()
        assert spark.read.parquet(f"{out}/{side}_movies").select("title").exceptAll(titles).isEmpty()
        assert titles.exceptAll(spark.read.parquet(f"{out}/{side}_movies").select("title")).isEmpty()
