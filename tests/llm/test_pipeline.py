import random

import corpus_pipeline as pipeline
from tests.llm.rows import docs


def stages(spark, table):
    """The documents after each stage that removes copies, by the stage's name."""
    found = {}
    for name, stage in pipeline.STAGES[1:-1]:
        table = pipeline.stored(stage(spark, table, ""), "pipeline_test")
        found[name] = {r.doc_id: r for r in table.collect()}
        assert table.columns[:2] == ["doc_id", "text"]
    return found


def test_each_stage_removes_its_kind_of_copy(spark):
    # Made-up texts: random words, so that only the planted copies resemble each other.
    rng = random.Random(12)
    base = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(4)]
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(60))
    texts = [
        base[0], base[1] + " " + passage, base[0].replace(" ", "  "), base[0] + " end", None, "", base[2] + " " + passage + " " + base[3],
    ]
    table = docs(spark, texts, late="clash", row="clash")
    found = stages(spark, table.union(table.limit(2)))
    assert set(found["exact dedup"]) == {0, 1, 3, 4, 6}
    assert set(found["near dedup"]) == {0, 1, 4, 6}
    left = found["passage dedup"]
    assert set(left) == {0, 1, 4, 6} and left[0].text == texts[0] and left[1].text == texts[1]
    assert passage not in left[6].text and left[6].text.startswith(base[2]) and left[6].text.endswith(base[3])
    assert all(r.late == r.row == "clash" for r in left.values())


def test_no_documents(spark):
    assert all(not rows for rows in stages(spark, docs(spark, [])).values())
