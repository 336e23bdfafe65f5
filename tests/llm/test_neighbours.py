import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.neighbours import Codebooks, blocks_of_cells, embedding_neighbours, nearest


def test_cells_are_visited_in_order_of_distance():
    rng = np.random.default_rng(4)
    books = Codebooks(rng.normal(size=(5, 3)), rng.normal(size=(4, 3)))
    query, sizes = rng.normal(size=6), rng.integers(0, 9, 20)
    near = (books.first @ query[:3])[:, None] + books.second @ query[3:]
    order = np.argsort(-near.ravel())
    for wanted in (1, 20, 50, sizes.sum()):
        n = np.searchsorted(np.cumsum(sizes[order]), wanted) + 1
        assert set(np.flatnonzero(books.visited(query, sizes, wanted))) == set(order[:n])


def test_blocks_are_bounded_and_hold_neighbouring_cells():
    sizes = np.array([3, 4, 0, 5, 25, 1, 0, 10, 11, 2, 2])
    first, count = blocks_of_cells(sizes, 10)
    assert count.tolist() == [1, 1, 1, 1, 3, 1, 1, 1, 2, 1, 1]
    assert first.tolist() == [0, 0, 0, 1, 2, 5, 5, 6, 7, 9, 9]


def test_repeated_vectors_tie(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(30, 24))
    rows = [(i, base[i % 30].tolist()) for i in range(300)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 30, k=9, share=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query, near in got.items():
        score = np.repeat((base @ base[query])[None], 10, 0).round(9).ravel()
        score[query] = -np.inf
        assert near == np.lexsort((np.arange(300), -score))[:9].tolist()


def test_recall_and_exact_scores(spark, sf_dir):
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf_dir}/../sf0.1/embeddings.parquet").collect()}
    ids, matrix = np.array(list(rows)), np.stack(list(rows.values()))
    found = {}
    for r in embedding_neighbours(spark, f"{sf_dir}/../sf0.1").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in rows if i % 20 == 0}
    hits = []
    for query, near in found.items():
        assert [r.rank for r in near] == list(range(1, 21))
        assert all(abs(r.score - rows[query] @ rows[r.vec_id]) < 1e-12 for r in near)
        assert near == sorted(near, key=lambda r: (-r.score, r.vec_id))
        score = np.where(ids == query, -np.inf, matrix @ rows[query])
        hits.append(len({r.vec_id for r in near} & set(ids[np.argsort(-score)[:20]])) / 20)
    assert np.mean(hits) >= 0.9


def test_ties_odd_vectors_and_few_rows(spark):
    bad = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], []]
    rows = [(i, [1.0, 0.5], 1) for i in range(60)] + [(100 + i, v, 1) for i, v in enumerate(bad)]
    rows += [(None, [1.0, 1.0], 1), (7, [1.0, 0.5], 1), (60, [-1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = nearest(table, F.col("vec_id").isin(0, 60, 100, 103), k=5, share=1.0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(1, 6)] + [(60, i) for i in range(5)]
    few = nearest(table.where("vec_id in (3, 60)"), F.lit(True), k=5).orderBy("query_id").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few] == [(3, 1, 60, 0.0), (60, 1, 3, 0.0)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
