"""Document quality as an ordinal grade, learnt from rated documents.

A cumulative-link (proportional odds) regression gives every document one score, the sum of
the weights of its hashed text features, and cuts the score at ordered thresholds into the
grades: P(grade > k) = sigmoid(score - threshold[k]). One set of weights serves all grades.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import documents

#: Size of the hashed feature space.
BUCKETS = 1 << 20
#: Most rated documents a model is fitted on, chosen by a hash of their id.
SAMPLE = 16_000
#: A document stays if its probability of the top grade reaches this.
KEEP_FROM = 0.5
_EDGE = re.compile(r"[^\w\s]{2,}$|^\W$")


class GradeModel(NamedTuple):
    """Weights by feature bucket, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def features(text: str | None) -> np.ndarray:
    """Distinct feature buckets of a text: its words, their stems and the shape of its writing.

    Shape features tell how much of the text repeats, is in capitals or ends in symbols, in
    steps of a factor of two, and do not depend on the text's length.
    """
    words = (text or "").split()
    distinct = set(words)
    n = max(1, len(words))
    shape = {
        "repeated": sum(a == b for a, b in zip(words, words[1:])) / n,
        "capitals": sum(w.isupper() and len(w) > 1 for w in words) / n,
        "symbols": sum(_EDGE.search(w) is not None for w in words) / n,
    }
    found = {w.lower().strip(".,;:!?\"'()") for w in distinct}
    found |= {f"{w[:4]}-" for w in found}
    found |= {f"\n{name} {int(np.log2(share + 1 / 512))}" for name, share in shape.items()}
    return np.unique(np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in found], np.int64) % BUCKETS)


def _telling(index: np.ndarray, grades: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Buckets clearly more frequent (four standard deviations) in some grade below the top one.

    What good texts have in common is left out: a long text has more of it, which would
    outweigh its faults.
    """
    total = np.bincount(index, minlength=BUCKETS)
    found = np.zeros(BUCKETS, bool)
    for grade, share in enumerate(shares[:-1]):
        count = np.bincount(index[grades == grade], minlength=BUCKETS)
        found |= count - total * share > 4 * np.sqrt(total * share * (1 - share) + 0.25)
    return found


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 2000) -> GradeModel:
    """Fit weights and thresholds by gradient ascent with adaptive moments.

    Only features that tell against a text take part. Thresholds start at the grades' own
    frequencies and are kept in order by fitting the logarithms of the gaps.
    """
    weights = np.zeros(BUCKETS)
    shares = np.array([(grades > k).sum() + 1 for k in range(n_grades - 1)]) / (len(grades) + 2)
    start = -np.log(shares / (1 - shares))
    knots = np.concatenate((start[:1], np.log(np.maximum(np.diff(start), 0.05))))
    if len(rows):
        index, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        telling = _telling(index, grades[doc], np.bincount(grades, minlength=n_grades) / len(rows))
        index, doc = index[telling[index]], doc[telling[index]]
        used, index = np.unique(index, return_inverse=True)
        w, params = np.zeros(len(used)), knots
        mean, spread = np.zeros(len(w) + len(params)), np.zeros(len(w) + len(params))
        for step in range(1, rounds + 1):
            gaps = np.exp(params[1:])
            cuts = params[0] + np.concatenate(([0], np.cumsum(gaps)))
            score = np.bincount(doc, w[index], len(rows))
            upper = np.concatenate((np.ones((len(rows), 1)), GradeModel(w, cuts).above(score), np.zeros((len(rows), 1))), 1)
            at = np.arange(len(rows))
            high, low = upper[at, grades], upper[at, grades + 1]
            chance = np.maximum(high - low, 1e-9)
            slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
            by_doc = (slope_high - slope_low) / len(rows)
            grad_w = np.bincount(index, by_doc[doc], len(used)) - 2e-5 * w
            by_cut = np.array([(slope_low[grades == k].sum() - slope_high[grades == k + 1].sum()) / len(rows) for k in range(n_grades - 1)])
            later = np.cumsum(by_cut[::-1])[::-1]
            grad_p = np.concatenate((later[:1], later[1:] * gaps))
            grad = np.concatenate((grad_w, grad_p))
            mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
            move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            w, params = w + move[: len(w)], params + move[len(w) :]
        weights[used], knots = w, params
    return GradeModel(weights, knots[0] + np.concatenate(([0], np.cumsum(np.exp(knots[1:])))))


def train_grades(docs: DataFrame, rated: DataFrame, n_grades: int, sample: int = SAMPLE) -> GradeModel:
    """Fit a model on at most ``sample`` documents of ``rated`` (``doc_id``, ``grade`` from 0).

    Only the sample's feature numbers reach the driver. Rows without an id or a grade in
    range take no part; without any rated document every score is zero.
    """
    rated = rated.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
    rated = rated.groupBy("doc_id").agg(F.min("grade").cast("long").alias("grade"))
    chosen = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype("<i4").tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["grade"], pa.array(found, pa.binary())], ["grade", "features"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("grade", "text")
    found = rows.mapInArrow(run, "grade long, features binary").toArrow()
    grades = np.array(found["grade"].to_pylist(), np.int64)
    return fit_grades([np.frombuffer(x.as_py(), "<i4") for x in found["features"]], grades, n_grades)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with a struct column ``graded`` of ``expected_grade`` and ``top_probability``.

    The other columns are kept as they are; a column named ``graded`` is replaced. Null and
    blank texts are graded by their lack of any word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        scores = np.array([found.weights[features(t)].sum() for t in texts])
        above = found.above(scores)
        return pd.DataFrame({"expected_grade": above.sum(1), "top_probability": above[:, -1]})

    return docs.withColumn("graded", grade(F.col("text").cast("string")))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 poor writing, 1 good writing but toxic, 2 good and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def _model(docs: DataFrame, folder: str) -> GradeModel:
    labels = docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return train_grades(docs, ratings(labels), 3)


def drop_poor_documents(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` likely to be of the top grade, judged by the folder's ``labels``."""
    graded = grade_documents(docs.select(F.struct("*").alias("row"), "text"), _model(docs, folder))
    return graded.where(F.col("graded.top_probability") >= KEEP_FROM).select("row.*")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    docs = documents(spark, folder)
    graded = grade_documents(docs.select("doc_id", "text"), _model(docs, folder))
    return graded.select("doc_id", "graded.*", (F.col("graded.top_probability") >= KEEP_FROM).alias("selected"))
