import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.quality import KEEP_FROM, drop_poor_documents, document_grades, features, fit_grades, grade_documents, ratings, train_grades


def graded_texts(n, seed):
    """Made-up texts: symbols (grade 0), an insult in plain prose (1), plain prose (2)."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        grade = rng.choice((0, 1, 2, 2))
        words = [rng.choice("the river and stone of green hill or a long day".split()) for _ in range(rng.randrange(20, 200))]
        if grade == 0:
            words = [w + "%%%" for w in words]
        if grade == 1:
            words[rng.randrange(len(words))] = rng.choice(("nitwit", "oaf"))
        rows.append((" ".join(words), grade))
    return rows


def test_held_out_accuracy_and_order():
    train, test = graded_texts(600, 1), graded_texts(300, 2)
    model = fit_grades([features(t) for t, _ in train], np.array([g for _, g in train]), 3)
    assert (np.diff(model.thresholds) > 0).all()
    above = model.above(np.array([model.weights[features(t)].sum() for t, _ in test]))
    assert (above[:, 0] >= above[:, 1]).all()
    assert np.mean((above > 0.5).sum(1) == [g for _, g in test]) > 0.97


def test_labelled_documents_are_told_apart(spark, sf_dir):
    grades = {r.doc_id: r.grade for r in ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")).collect()}
    got = {r.doc_id: r for r in document_grades(spark, sf_dir).collect()}
    assert len(got) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    kept = {g: np.mean([got[i].selected for i, own in grades.items() if own == g and i in got]) for g in (0, 2)}
    assert kept[0] < 0.05 and kept[2] > 0.95
    for r in got.values():
        assert 0 <= r.top_probability <= 1 and r.expected_grade <= 2 and r.selected == (r.top_probability >= KEEP_FROM)


def test_odd_rows_and_missing_labels(spark, sf_dir):
    table = docs(spark, ODD_TEXTS, graded="clash", row="clash")
    rated = spark.createDataFrame([(0, 2), (0, 1), (None, 1), (3, None), (4, 9), (99, 1)], "doc_id long, grade int")
    for labels in (rated, rated.limit(0)):
        model = train_grades(table, labels, 3)
        out = grade_documents(table, model)
        assert out.count() == len(ODD_TEXTS) and set(out.columns) == set(table.columns)
        assert all(0 <= r.graded.top_probability <= 1 for r in out.collect())
    kept = drop_poor_documents(table, sf_dir)
    assert kept.columns == table.columns and kept.count() <= len(ODD_TEXTS)
    assert drop_poor_documents(docs(spark, []), sf_dir).count() == 0
