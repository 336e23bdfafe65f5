"""Whitened embeddings, from exact covariances found by polarisation.

The covariance of two dimensions follows from three variances: that of their sum, less those of
each. So only squares are added up: of every centred dimension, and of the sum of every pair.
Components are rounded to fixed-point integers first, and centred ones are scaled by the number
of vectors, so every square and sum is an integer and the result does not depend on how the rows
are spread. The covariance matrix then gives the principal axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stored

#: Fixed point: steps to one, and what is added to keep usual values positive.
STEPS, SHIFT = 64, 1_000_000
#: Most components kept.
COMPONENTS = 32
#: Vectors handled together.
_ROWS = 4096
#: Largest component that stays exact as a 64-bit integer and as a double.
_REACH = 2.0**45
_LIMB = 32


class Whitening(NamedTuple):
    """What turns a fixed-point vector into whitened components."""

    n: int
    sums: list[int]
    variances: np.ndarray  # of the kept components, falling
    axes: np.ndarray  # one column for each of them
    explained: np.ndarray  # their shares of the whole variance

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact: 64-bit integers where they suffice, else Python's."""
        largest = max(int(np.abs(x).max(initial=0)) * self.n, *map(abs, self.sums), 0)
        kind = np.int64 if largest < 1 << 61 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x).astype(np.float64) / self.n @ self.axes / np.sqrt(self.variances)


def _squares(values: np.ndarray) -> list[int]:
    """Exact sum of squares of each column."""
    if values.dtype == object or np.abs(values).max(initial=0) >= 1 << 48:
        return [sum(v * v for v in column) for column in values.T.tolist()]
    high, low = values >> 24, values & (1 << 24) - 1  # products of halves stay below 2**48, their sums below 2**60
    parts = [np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(a << 48) + (b << 25) + c for a, b, c in zip(*parts)]


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            some = batch.slice(at, _ROWS)
            yield some, some["x"].flatten().to_numpy().reshape(-1, width)


def _fixed_point(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and fixed-point ``x`` of all usable vectors, and their number of dimensions."""
    c = F.col("embedding").cast("array<double>")
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < _REACH))
    x = F.transform(c, lambda v: F.floor(v * STEPS).cast("long") + SHIFT)
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0))
    rows = stored(rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")), "fixed_point")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    return rows.where(F.size("x") == width), width


def _products(rows: DataFrame, centre: Whitening, width: int) -> np.ndarray:
    """Exact sums of products of every two centred dimensions, from squares of their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (width * (width + 1))
        for _, x in _matrices(batches, width):
            d = centre.centred(x)
            found = _squares(d)
            for i in range(width):
                found += _squares(d[:, i : i + 1] + d[:, i:])
            total = [a + b for a, b in zip(total, found)]
        # Whole numbers of any size, in parts that Spark can add up.
        limbs = [(place, i, v >> _LIMB * i & (1 << _LIMB) - 1) for place, v in enumerate(total) for i in range(-(-v.bit_length() // _LIMB))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*limbs)] if limbs else [pa.array([], pa.int64())] * 3, ["place", "limb", "value"])

    parts = rows.mapInArrow(run, "place long, limb long, value long").groupBy("place", "limb").agg(F.sum("value").alias("value"))
    squares = [0] * (width * (width + 1))
    for row in parts.collect():  # a few rows for every pair of dimensions
        squares[row["place"]] += row["value"] << _LIMB * row["limb"]
    found = np.zeros((width, width), object)
    at = width
    for i in range(width):
        for j in range(i, width):
            found[i, j] = found[j, i] = (squares[at] - squares[i] - squares[j]) // 2
            at += 1
    return found


def fit_whitening(rows: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Principal axes of all fixed-point vectors ``x``; nothing if they have no variance.

    Axes without variance, which repeated or dependent dimensions give, are left out.
    """
    sums = rows.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s"), F.count("*").alias("n"))
    held = {row["at"]: row for row in sums.collect()}  # one row for each dimension
    if not held:
        return None
    n = held[0]["n"]
    nothing = np.zeros(0)
    centre = Whitening(n, [int(held[i]["s"]) for i in range(width)], nothing, nothing, nothing)
    covariance = np.array([[p / n**3 for p in row] for row in _products(rows, centre, width).tolist()])
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = min(components, int((variances > variances[0] * width * 1e-13).sum())) if variances[0] > 0 else 0
    if not kept:
        return None
    return centre._replace(variances=variances[:kept], axes=axes[:, :kept], explained=variances[:kept] / np.trace(covariance))


def identity_error(rows: DataFrame, model: Whitening, width: int) -> float:
    """Largest absolute difference between the covariance of all whitened vectors and the identity."""
    kept = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for _, x in _matrices(batches, width):
            white = model.whitened(x)
            total += white.T @ white
        yield pa.record_batch([pa.array(range(kept * kept), pa.int64()), pa.array(total.ravel())], ["place", "value"])

    sums = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    found = np.zeros(kept * kept)
    found[sums["place"]] = sums["value"]
    return float(np.abs(found.reshape(kept, kept) / model.n - np.eye(kept)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``embedding``: one row per row of ``vectors`` and component.

    Returns ``vec_id``, ``component`` from 1 by falling variance, ``n`` vectors fitted on,
    ``deviation`` (squared distance of the vector from the mean, in fixed point, times ``n``
    squared; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, which is the same everywhere and near zero.

    Vectors that are null, empty or not of the most common length, or that hold null, non-finite or
    huge components (2**45 and more), take no part. Repeated rows and rows without an id count
    like any other. Components without variance have no rows, so equal vectors, a single
    vector or an empty table give an empty result. Other columns are ignored.
    """
    rows, width = _fixed_point(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(rows, width, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, kept = identity_error(rows, model, width), len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, width):
            far = [sum(v * v for v in row) for row in model.centred(x).tolist()]
            each = np.repeat(np.arange(len(x)), kept)
            columns = {
                "vec_id": batch["vec_id"].take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), model.n)),
                "deviation": pa.array([v if v < 1 << 63 else None for v in far], pa.int64()).take(pa.array(each)),
                "whitened": pa.array(model.whitened(x).ravel()),
                "explained": pa.array(np.tile(model.explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
