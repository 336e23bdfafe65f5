"""Operators on small hand-made tables, with the edge cases each one must handle."""

from pyspark.sql import functions as F

from tidewater.operators import aggregates as A
from tidewater.operators import filters as P
from tidewater.operators import joins as J
from tidewater.operators import setops as U
from tidewater.operators.layout import cluster_by_key, partition_profile, resize_partitions, spread
from tidewater.operators.topk import first_row, latest_n
from tidewater.sources.sinks import latest_per_key, split_by_membership, upsert, upsert_nested
from tidewater.sources.tables import scan_typed


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def rows(*items):
    return sorted(items, key=_key)


def test_upsert_writes_nulls_and_keeps_other_columns(spark):
    target = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "k int, x string, y string")
    updates = spark.createDataFrame([(1, None), (3, "e")], "k int, x string")
    merged = upsert(target, updates, ["k"], ["x"])
    assert bag(merged) == [(1, None, "b"), (2, "c", "d"), (3, "e", None)]
    assert bag(upsert(merged, updates, ["k"], ["x"])) == bag(merged)


def test_upsert_latest_update_wins_and_null_keys_are_rejected(spark):
    target = spark.createDataFrame([(1, "old")], "k int, x string")
    updates = spark.createDataFrame([(1, "first", 1), (1, "second", 2), (None, "lost", 3)], "k int, x string, o int")
    assert bag(upsert(target, updates, ["k"], ["x"], order=["o"])) == [(1, "second")]


def test_latest_per_key_ties_break_on_values(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 7), ("b", 2, 1)], "k string, o int, v int")
    assert bag(latest_per_key(df, ["k"], ["o"])) == [("a", 1, 7), ("b", 2, 1)]


def test_upsert_nested_two_partial_writes(spark):
    kind = "title string, genres array<string>, details struct<country:string,runtime:int>"
    target = spark.createDataFrame([("Salt Harbour", ["Old"], ("SE", 70)), ("Untouched", None, None)], kind)
    updates = spark.createDataFrame(
        [("Salt Harbour", ["Noir", None, "Comedy", "Noir"], None, 95), ("Nine Kites", None, "PT", None)],
        "title string, genres array<string>, country string, runtime int",
    )
    merged = upsert_nested(target, updates, ["title"], sets=["genres"], structs={"details": ["country", "runtime"]})
    got = {r.title: (r.genres, tuple(r.details) if r.details else None) for r in merged.collect()}
    assert got == {
        "Salt Harbour": (["Comedy", "Noir"], (None, 95)), "Nine Kites": (None, ("PT", None)), "Untouched": (None, None),
    }


def test_split_by_membership_sends_null_to_other(spark):
    df = spark.createDataFrame([("b",), ("b ",), ("B",), (None,), ("b",), ("c",)], "title string")
    members = spark.createDataFrame([("b",), ("b",), (None,), ("c",), ("absent",)], "title string")
    flagged = split_by_membership(df, "title", members, "title")
    assert bag(flagged) == rows(("b", True), ("b", True), ("c", True), ("b ", False), ("B", False), (None, False))
    assert bag(split_by_membership(df, "title", ["c"])) == rows(
        ("c", True), ("b", False), ("b", False), ("b ", False), ("B", False), (None, False)
    )


def test_filters(spark):
    df = spark.createDataFrame(
        [
            (1, "Old lamp road", ["Noir", None], "x", "One, two, 1999"), (2, "LAMPS", None, "x", "1999, 2000,,"),
            (3, None, ["noir"], None, "n, 01999 "), (4, "Lam p", [], "y", "n, 1999x"),
        ],
        "id int, title string, genres array<string>, k string, line string",
    )
    assert [r.id for r in P.search_text(df, "title", "lamp").orderBy("id").collect()] == [1, 2]
    assert [r.id for r in P.filter_has_element(df, "genres", "Noir").collect()] == [1]
    assert bag(P.lookup_key(df, "k", "x", "title", "untitled")) == [("LAMPS",), ("Old lamp road",)]
    assert bag(P.lookup_key(df, "k", "y", "genres", None)) == [([],)]
    assert [r.id for r in P.filter_trailing_int(df, "line", 1999).orderBy("id").collect()] == [1, 3]
    assert P.drop_missing(df, ["title", "genres"]).count() == 2


def test_joins(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert bag(J.subtract_by_key(child, parent, "k")) == rows((2,), (2,), (None,))
    assert bag(J.check_references(child, parent, "k")) == rows((2,), (2,), (None,))
    flagged = J.check_references(child, parent, "k", orphans_only=False)
    assert flagged.where("has_parent").count() == 1 and flagged.count() == 4


def test_backfill_keeps_unmatched_rows(spark):
    target = spark.createDataFrame([("p1", "m1", None), ("p2", "missing", 3.0)], "pl string, movie_id string, rating double")
    source = spark.createDataFrame([("m1", 4.5)], "movie_id string, rating double")
    assert bag(J.backfill_columns(target, source, "movie_id", ["rating"])) == [("p1", "m1", 4.5), ("p2", "missing", 3.0)]


def test_pairs_and_grouped_join(spark):
    genres = spark.createDataFrame([("Family",), ("Animation",), ("Family",)], "g string")
    assert bag(J.distinct_pairs(genres, "g")) == [("Animation", "Family"), ("Family", "Animation")]
    a = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(1, 5)] + [("k5", "v5")], "key string, v string")
    b = spark.createDataFrame([(f"k{i}", f"w{i}") for i in range(1, 5)], "key string, v string")
    assert U.union_all(a, b).count() == 9
    assert U.union_shared_keys(a, b, "key").count() == 8
    grouped = J.join_grouped(a, b, "key", "v", "v")
    assert grouped.count() == 4


def test_aggregates(spark):
    rated = spark.createDataFrame(
        [(2001, "b", 7.0), (2001, "a", 7.5), (2001, "c", None), (2002, "z", None)], "y int, t string, r double"
    )
    assert [(r.y, r.mean_label) for r in A.average_by_key(rated, ["y"], "r").collect()] == [(2001, "7.3")]
    best_in = spark.createDataFrame([(2001, "b", 7.0), (2001, "a", 7.0), (2002, "z", 0.0), (2003, "n", float("nan"))], "y int, t string, r float")
    assert bag(A.best_by_key(best_in, ["y"], "t", "r")) == rows((2001, "a", 7.0), (2002, "", 0.0), (2003, "", 0.0))
    four = spark.createDataFrame([(2014, ["Comedy"]), (2014, ["Drama"]), (2014, None), (2014, ["comedy"])], "y int, g array<string>")
    assert A.share_by_key(four, ["y"], F.array_contains("g", "Comedy")).collect()[0]["pct"] == 25.0
    text = spark.createDataFrame([("4.0",), ("5.0",), ("",), (None,)], "v string")
    row = A.mean_of_text(text, "v").collect()[0]
    assert (row.n_valid, row.n_bad, row.mean_rating, row.mean_label) == (2, 1, 4.5, "4.5")
    empty = spark.createDataFrame([], "value string")
    row = A.length_stats(empty, "value").collect()[0]
    assert (row.total, row.n, row.truncated_mean, row.mean) == (0, 0, None, None)
    lines = spark.createDataFrame([("1,a, a,,b,,",)], "value string")
    assert bag(A.count_fields(lines)) == rows(("", 1), (" a", 1), ("a", 1), ("b", 1))
    assert A.table_summary(empty.withColumn("n", F.lit(1)), "n").collect()[0][1] == 0
    orders = spark.createDataFrame([(1, 20, "b"), (1, 10, "a"), (2, 5, "c"), (1, 10, "a")], "c int, k int, s string")
    lists = {r.c: (r.n, [tuple(v) for v in r["values"]]) for r in A.collect_by_key(orders, ["c"], ["k", "s"]).collect()}
    assert lists == {1: (3, [(10, "a"), (10, "a"), (20, "b")]), 2: (1, [(5, "c")])}


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [("small", f"v{i % 99}") for i in range(500)] + [("big", f"w{i}") for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.approx_distinct for r in A.distinct_by_key(df, ["g"], "v").collect()}
    assert got["small"] == 99
    assert abs(got["big"] - 20000) <= 0.05 * 20000


def test_top_k(spark):
    df = spark.createDataFrame(
        [("x", "2020-01-06", "f"), ("x", "2020-01-05", "e"), ("x", "2020-01-04", "d"), ("x", "2020-01-03", "c"),
         ("x", "2020-01-02", "b"), ("x", "2020-01-02", "a"), ("y", "2020-01-01", "z")],
        "actor string, added_date string, title string",
    )
    order = [F.col("added_date").desc(), F.col("title").asc()]
    top = latest_n(df.where("actor = 'x'"), order, 5).orderBy("rank").collect()
    assert [r.title for r in top] == ["f", "e", "d", "c", "a"]
    per = latest_n(df, order, 5, per=["actor"])
    assert per.count() == 6
    assert first_row(df, [F.col("title").asc()]).collect()[0].title == "a"


def test_layout_keeps_rows(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "k int, v int")
    placed = cluster_by_key(df, ["k"], 5)
    tagged = placed.withColumn("p", F.spark_partition_id())
    per_key = tagged.groupBy("k").agg(F.count_distinct("p").alias("parts"))
    assert per_key.where("parts > 1").count() == 0 and bag(placed) == bag(df)
    assert bag(resize_partitions(df, 1, shuffle=False)) == bag(df)
    assert partition_profile(df).agg(F.sum("n")).collect()[0][0] == 200
    assert spread(df.coalesce(1), 4).rdd.getNumPartitions() == 4
    assert spread(df.repartition(5), 4, per_split=3).rdd.getNumPartitions() == 15


def test_scan_typed_renames_and_checks(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    shape = StructType([StructField("addedDate", StringType()), StructField("title", StringType())])
    df = spark.createDataFrame([("t", "2020-01-01")], "title string, added_date string")
    typed = scan_typed(df, shape, renames={"added_date": "addedDate"})
    assert typed.columns == ["addedDate", "title"] and typed.collect()[0].addedDate == "2020-01-01"
    tuples = scan_typed(df.select("added_date", "title"), shape, by_position=True)
    assert tuple(tuples.collect()[0]) == ("2020-01-01", "t")
