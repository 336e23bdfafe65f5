"""Property tests: JVM split semantics, upsert idempotence, routing completeness."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import jvm_split, trim_control
from tidewater.sources.sinks import split_by_membership, upsert


def java_split(text: str, sep: str) -> list[str]:
    """String.split(sep) with a literal one-character separator: trailing empty fields are
    dropped, and an input with no separator is returned whole (so '' gives [''])."""
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


TEXT = st.text(alphabet=st.sampled_from(list("ab ,\t\n\x00é")), max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_jvm_split_and_trim_match_the_jvm(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(jvm_split(F.col("s"), ","), jvm_split(F.col("s"), " "), trim_control("s")).collect()
    for text, row in zip(texts, got):
        assert row[0] == java_split(text, ","), text
        assert row[1] == java_split(text, " "), text
        assert row[2] == java_trim(text), text


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None])), max_size=8),
    st.lists(st.tuples(st.integers(0, 7), st.sampled_from(["x", "y", None]), st.integers(0, 3)), max_size=8),
)
def test_upsert_twice_equals_once(spark, target_rows, update_rows):
    target = spark.createDataFrame(
        list({k: (k, v) for k, v in target_rows}.values()), "k int, v string"
    )
    updates = spark.createDataFrame(update_rows, "k int, v string, o int")
    once = upsert(target, updates, ["k"], ["v"], order=["o"])
    twice = upsert(once, updates, ["k"], ["v"], order=["o"])
    def key(r):
        return (r[0], r[1] is None, r[1] or "")

    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, twice.collect()), key=key)
    assert once.select("k").distinct().count() == once.count()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["A", "B", "C", None]), max_size=12))
def test_membership_split_covers_every_row(spark, titles):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string")
    members = spark.createDataFrame([("A",), ("C",)], "title string")
    flagged = split_by_membership(df, "title", members, "title")
    inside = flagged.where("is_member").count()
    outside = flagged.where("NOT is_member").count()
    assert inside + outside == len(titles)
    assert inside == sum(t in ("A", "C") for t in titles)
