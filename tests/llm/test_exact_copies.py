import hashlib
import re

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.exact_copies import copy_groups, drop_copies


def expected(rows):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    out = {}
    for i, t in texts.items():
        same = [j for j, u in texts.items() if u == t]
        out[i] = (min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest())
    return out


def test_matches_brute_force(spark):
    texts = ODD_TEXTS + ["one\ttwo", "hot text " * 50] + ["hot text " * 50] * 200 + ["unique"]
    got = copy_groups(docs(spark, texts, keep_id="clash", digest="clash").repartition(7)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(enumerate(texts))


def test_dropping_keeps_whole_rows_once(spark):
    table = docs(spark, ["b", "a ", "a\n", None, "", "b"], kept="x")
    table = table.union(table.where("doc_id = 0")).union(spark.createDataFrame([(None, "b", "en", "s", 1, "x")], table.schema))
    kept = drop_copies(table)
    assert kept.columns == table.columns
    assert sorted(kept.collect()) == sorted(table.where("doc_id in (0, 1, 3)").distinct().collect())


def test_repeated_rows_and_missing_ids(spark):
    table = spark.createDataFrame([(4, "x"), (4, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    got = sorted(str(tuple(r)[:4]) for r in copy_groups(table).collect())
    assert got == ["(4, 4, 3, True)", "(4, 4, 3, True)", "(None, 4, 3, False)", "(None, None, 1, True)"]


def test_empty_table_and_plan_without_python(spark):
    assert copy_groups(docs(spark, [])).count() == 0 == drop_copies(docs(spark, [])).count()
    plan = copy_groups(docs(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
