"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Both halves of every vector are quantised on their own, so two small codebooks make a fine
grid of cells. A query visits the cells in order of their summed distance, which a heap yields
from the two sorted lists of centroids, until they hold the wanted share of all vectors. Only the
vectors in those cells are scored, and ranked by their exact score: vectors are stored in blocks of
neighbouring cells, and a query goes only to the blocks that it visits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import ragged, stored

#: Centroids of each half, and most vectors they are fitted on.
CENTROIDS, SAMPLE = 64, 20_000
#: Share of all vectors in the cells that a query visits. Recall depends on it, see the tests.
SHARE = 0.5
#: Most vectors and queries compared in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 4_096


class Codebooks(NamedTuple):
    """Centroids of the first and the second half of a vector."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the cell nearest to each vector."""
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visited(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
        """Flags of the nearest cells that together hold ``wanted`` vectors."""
        half = self.first.shape[1]
        a, b = -self.first @ query[:half], -self.second @ query[half:]
        rows, columns = np.argsort(a, kind="stable").tolist(), np.argsort(b, kind="stable").tolist()
        a, b = np.sort(a).tolist(), np.sort(b).tolist()
        found, held, heap = np.zeros(len(sizes), bool), 0, [(a[0] + b[0], 0, 0)]
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * len(columns) + columns[j]
            found[cell] = True
            held += sizes[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return found


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(1) / 2, axis=1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, started from distinct points."""
    points = np.asarray(points, np.float64)
    start = np.unique(points, axis=0)
    found = start[np.random.default_rng(3).permutation(len(start))[:count]]
    for _ in range(rounds):
        own = _nearest(points, found)
        sums = np.stack([np.bincount(own, column, len(found)) for column in points.T], 1)
        held = np.bincount(own, minlength=len(found))[:, None]
        found = np.where(held > 0, sums / np.maximum(held, 1), found)
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def blocks_of_cells(sizes: np.ndarray, most: int = BLOCK_VECTORS) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every cell.

    Small cells share a block with their neighbours, and large ones are split, so that blocks
    hold about ``most`` vectors at the highest.
    """
    first, count = np.zeros(len(sizes), np.int64), np.maximum(-(-sizes // most), 1)
    block, held = 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            block, held = block + 1, 0
        first[cell] = block
        if count[cell] > 1:
            block += int(count[cell])
        else:
            held += size
    return first, count


def _scores(queries: np.ndarray, vectors: np.ndarray, cell: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """Inner products of queries with the vectors of the cells they visit, else minus infinity.

    ``vectors`` are sorted by ``cell``. Every product is added up in the same order, so that equal
    vectors tie.
    """
    found = np.full((len(queries), len(vectors)), -np.inf)
    starts = np.flatnonzero(np.diff(cell, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(cell)]):
        asking = np.flatnonzero(visited[:, cell[start]])
        if len(asking):
            found[asking, start:end] = np.einsum("qd,vd->qv", queries[asking], vectors[start:end])
    return found


def _search(k: int, width: int, n_cells: int):
    def run(key: tuple, block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(block) and len(queries):
            block = block.sort_by("cell").combine_chunks()
            ids, cell = block["vec_id"].to_numpy(), block["cell"].to_numpy()
            vectors = _matrix(block["vector"].combine_chunks(), width)
            for at in range(0, len(queries), 512):
                some = queries.slice(at, 512).combine_chunks()
                own = some["query_id"].to_numpy()
                flags = np.frombuffer(b"".join(some["cells"].to_pylist()), np.uint8).reshape(len(some), -1)
                score = _scores(_matrix(some["vector"].combine_chunks(), width), vectors, cell, np.unpackbits(flags, axis=1, count=n_cells))
                score[own[:, None] == ids] = -np.inf
                if len(ids) > k:  # all that reach the k-th score, then the smallest ids of them
                    least = np.partition(score, len(ids) - k, axis=1)[:, -k]
                    row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
                else:
                    row, column = np.nonzero(score > -np.inf)
                order = np.lexsort((ids[column], -score[row, column], row))
                row, column = row[order], column[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[best], column[best]
                for part, values in zip(out, (own[row], ids[column], score[row, column])):
                    part.append(values)
        return pa.table([np.concatenate(x) for x in out], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` that ``queries`` selects.

    ``vectors`` holds ``vec_id`` and ``embedding``. Nearness is the inner product in double
    precision; ties go to the smaller vec_id. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, and fewer rows where there are fewer other vectors. Rows without an id, and
    vectors that are null, zero, not finite or not of the most common length, take no part.
    Repeated rows count once; of several vectors with one id, the smallest is the query. The
    codebooks are fitted on at most ``SAMPLE`` vectors, but every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).distinct()
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 2
    rows = rows.where(F.size("vector") == width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    points = _matrix(sample["vector"].combine_chunks(), width) if len(sample) else np.zeros((1, width))
    books = Codebooks(_centroids(points[:, : width // 2], CENTROIDS), _centroids(points[:, width // 2 :], CENTROIDS))
    n_cells = len(books.first) * len(books.second)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = books.cells(_matrix(batch["vector"], width)) if len(batch) else np.zeros(0, np.int64)
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(cells)], ["vec_id", "vector", "cell"])

    index = stored(rows.mapInArrow(assign, "vec_id long, vector array<double>, cell long"), "multi_index")
    sizes = np.zeros(n_cells, np.int64)
    for row in index.groupBy("cell").count().collect():  # one row per cell of the grid
        sizes[row["cell"]] = row["count"]

    first, count = blocks_of_cells(sizes)
    cell_of = np.repeat(np.arange(n_cells), count)  # one entry for each block of each cell
    owners = ragged(first, count)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [books.visited(q, sizes, share * sizes.sum() + k + 1) & (sizes > 0) for q in _matrix(batch["vector"], width)]
            cells = pa.array([np.packbits(flags).tobytes() for flags in found], pa.binary())
            blocks = pa.array([np.unique(owners[flags[cell_of]]) for flags in found], pa.list_(pa.int64()))
            yield pa.record_batch([batch["query_id"], batch["vector"], cells, blocks], ["query_id", "vector", "cells", "blocks"])

    asked = index.where(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    asked = stored(asked.mapInArrow(visit, "query_id long, vector array<double>, cells binary, blocks array<long>"), "visits")
    parts = asked.count() // BLOCK_QUERIES + 1
    # One row per cell of the grid, whatever the number of vectors.
    layout = spark.createDataFrame(pa.table([np.arange(n_cells), first, count], ["cell", "first", "count"]))
    left = index.join(F.broadcast(layout), "cell").select(
        "vec_id", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "count")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    right = asked.select(
        "query_id", "vector", "cells", F.explode("blocks").alias("block"),
        F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"),
    )
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    found = found.applyInArrow(_search(k, width, n_cells), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector of ``embeddings``, among all of them."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
