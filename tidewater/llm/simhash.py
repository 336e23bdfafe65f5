"""Near-duplicate documents by 64-bit fingerprints of word shingles.

Candidates come from fuzzy keys of the binary Golay code. A fingerprint is cut into three
segments; two fingerprints that differ in at most two bits agree in one segment and differ
in at most two bits in the next. That next segment gets one key for every codeword within
four bits of it, one to six in all: two words at most two bits apart both lie within four
bits of the codeword nearest to a word halfway between them, so they share a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.staging import documents, stored

#: Generator polynomial of the (23, 12) Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Bit offset and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SHINGLE_WORDS = 3


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text: a bit is set if most shingle hashes (XXH64, seed 42) set it.

    Words are runs of anything but ASCII white space, lower-cased in A-Z only. Fewer words than
    a shingle holds make one shingle; no words at all give zero.
    """
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(data)]))
    n = max(1, len(starts) - words + 1)
    last = ends[words - 1 :] if len(ends) >= words else ends[-1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # bounds the memory a very long text takes
        spans = zip(starts[at : min(n, at + 65536)].tolist(), last[at : at + 65536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _nearest_errors() -> np.ndarray:
    """For every remainder, the one error of at most three bits that leaves it."""
    bits = np.concatenate(([0], 1 << np.arange(23)))
    errors = np.unique(bits[:, None, None] | bits[None, :, None] | bits[None, None, :])
    table = np.zeros(2048, np.int64)
    table[_remainders(errors)] = errors
    return table


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each word, a row of 24 with -1 for repeats."""
    errors = _nearest_errors()
    around = words[:, None] ^ np.concatenate(([0], 1 << np.arange(23)))
    found = np.sort((around ^ errors[_remainders(around)]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 20_000):
            values = whole.slice(at, 20_000)["fingerprint"].to_numpy()
            parts = [values >> shift & (1 << width) - 1 for shift, width in SEGMENTS]
            for i, exact in enumerate(parts):
                keys = codeword_keys(parts[(i + 1) % 3])
                row, column = np.nonzero(keys >= 0)
                key = (i << 36) | (exact[row] << 12) | keys[row, column]
                yield pa.record_batch([pa.array(key), pa.array(values[row])], ["key", "fingerprint"])


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints at most two bits apart.

    ``distinct`` holds each ``fingerprint`` once. Those alone under all their fuzzy keys drop
    out. The others are verified by the values one bit away from both ends of a link: such a
    value has at most 65 fingerprints around it, which are joined to the smallest, so a
    crowd of near copies gives links in proportion to its size and not to its square.
    """
    keyed = distinct.mapInArrow(_fuzzy_keys, "key long, fingerprint long")
    shared = keyed.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    keyed = keyed.join(shared.where("low < high").select("key"), "key", "left_semi")
    flips = F.expr("transform(sequence(-1, 63), i -> if(i < 0, fingerprint, fingerprint ^ shiftleft(1L, i)))")
    around = keyed.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("between"))
    groups = around.groupBy("between").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return groups.select(F.array_min("near").alias("u"), F.explode("near").alias("v")).where("u <> v").distinct()


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most two bits; ``component_id``
    is the smallest doc_id reachable over such links. Null and blank texts have fingerprint
    zero and are linked like any other. A null doc_id is never a component_id unless its
    whole component lacks one. An empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(close_pairs(distinct.select("fingerprint")))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    linked = rooted.where(F.col("root").isNotNull())
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = linked.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    single = rooted.where(F.col("root").isNull()).select("fingerprint", F.col("first").alias("component_id"))
    groups = stored(linked.union(single), "components")
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest doc_id of its near-copy group.

    Rows without a doc_id stay only if their whole group has none.
    """
    first = near_copy_groups(docs, words).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return near_copy_groups(documents(spark, folder))
