import math
from fractions import Fraction

import numpy as np
import pytest

from tidewater.llm.whitening import _squares, whiten, whitened_embeddings


def table(spark, vectors, **extra):
    """An embeddings table made up for a test."""
    rows = [(i, v, *extra.values()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>" + "".join(f", {k} string" for k in extra))


def usable(v):
    return v is not None and all(c is not None and math.isfinite(c) for c in v)


def check(got, rows):
    """Compare with whole-number moments and the covariance of all rows, worked out at once."""
    ids = [i for i, v in rows if usable(v)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows if usable(v)], object)
    n, sums = len(x), x.sum(0)
    centred = n * x - sums
    deviation = [d if d < 2**63 else None for d in (centred**2).sum(1)]
    covariance = np.array([[float(Fraction(int(v), n**3)) for v in row] for row in centred.T @ centred])
    values = np.linalg.eigvalsh(covariance)[::-1]
    order = sorted(got, key=lambda r: (r.component, ids.index(r.vec_id)))
    kept = len(order) // n
    assert len(order) == kept * n and kept == min(32, (values > values[0] * 1e-11).sum())
    assert {r.n for r in got} == {n}
    assert [r.deviation for r in order] == deviation * kept
    white = np.array([r.whitened for r in order]).reshape(kept, n)
    assert np.abs(white @ white.T / n - np.eye(kept)).max() < 1e-6
    # Undoing the scaling must give projections whose products follow the covariance.
    projected = white * np.sqrt(values[:kept])[:, None]
    axes = np.linalg.lstsq((centred / n).astype(float), projected.T, rcond=None)[0]
    assert np.allclose(covariance @ axes, axes * values[:kept], atol=1e-6 * values[0])
    assert np.allclose([r.explained for r in order[::n]], values[:kept] / values.sum(), rtol=1e-6)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-6


@pytest.mark.parametrize("scale", [1.0, 1e6, 1e12])  # distances no longer fit into a bigint at the end
def test_equals_moments_of_whole_table(spark, scale):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) * scale).tolist()
    vectors += [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [0.0] * 5, vectors[0]]
    got = whiten(table(spark, vectors, x="clash", component="clash").repartition(7)).collect()
    check(got, list(enumerate(vectors)))


def test_dependent_dimensions_have_no_component(spark):
    random = np.random.default_rng(2)
    vectors = [[float(a), float(b), float(a + b), 3.0] for a, b in random.integers(-9, 9, (100, 2))]
    got = whiten(table(spark, vectors)).collect()
    assert {r.component for r in got} == {1, 2}
    check(got, list(enumerate(vectors)))


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 9])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_other_lengths_take_no_part(spark):
    got = whiten(table(spark, [[1.0], [2.0], [4.0], [1.0, 2.0], []])).collect()
    assert sorted({r.vec_id for r in got}) == [0, 1, 2]


def test_squares_are_exact():
    values = np.random.default_rng(3).integers(-(1 << 47), 1 << 47, (4096, 3))
    assert _squares(values) == [sum(v * v for v in c) for c in values.T.tolist()] == _squares(values.astype(object))


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    check(whitened_embeddings(spark, small_dir).collect(), [tuple(r) for r in rows])
