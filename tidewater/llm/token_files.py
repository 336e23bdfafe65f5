"""Token ids in compact files, and back.

Ids are written in canonical Huffman codes of limited length, made from the ids' counts over
the whole corpus. A file row holds a block of whole documents that can be decoded without any
other. Within a block, the bit offset of every 256th id is noted: decoding starts at all of
these at once and looks up one code of each per step in a table.

Layout of a folder: ``code`` holds the length of every id's code, which fixes the codes;
``blocks`` holds the documents in ascending order of doc_id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import documents, stored
from tidewater.llm.word_tokens import blocks, encoded, texts_by_id, word_tokens
from tidewater.session import run_folder

#: Bits of the longest code. Rare ids of a large vocabulary need more than 16.
LONGEST = 20
#: Ids between two noted bit offsets.
STEP = 256
#: Ids after which a block ends, at the end of a document.
BLOCK_IDS = 1 << 20
_BLOCKS = "part int, first long, n_ids long, doc_ids array<long>, sizes array<long>, offsets binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each symbol: the shortest text for these counts with no code over ``longest`` bits.

    Symbols that never occur have length zero. Pairs of the lightest symbols and packages are
    merged once per bit; a symbol's length is the number of merges that use it.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit into codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    merged, levels = single, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((single, pairs))
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < len(used))
    taken = 2 * len(used) - 2
    for is_single in reversed(levels):
        found = int(is_single[:taken].sum())
        lengths[used[:found]] += 1
        taken = 2 * (taken - found)
    return lengths


class HuffmanCode:
    """Canonical code given by its lengths: shorter codes first, equal lengths in order of id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(lengths.max(initial=0)))
        self.ids = np.flatnonzero(lengths)
        self.ids = self.ids[np.argsort(lengths[self.ids], kind="stable")]
        self.shares = 1 << (self.longest - self.lengths[self.ids])  # entries of the table that start with a code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.ids] = (np.cumsum(self.shares) - self.shares) >> (self.longest - self.lengths[self.ids])

    @cached_property
    def table(self) -> np.ndarray:
        """The id that any ``longest`` bits start with."""
        found = np.repeat(self.ids, self.shares)
        return np.pad(found, (0, (1 << self.longest) - len(found)), mode="edge").astype(np.int32)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bits of all ids in order, and the bit offset of every ``STEP``-th."""
        sizes = self.lengths[ids]
        starts = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        word, left = starts >> 6, 64 - (starts & 63) - sizes  # bits left free in the code's 64-bit word
        codes = self.codes[ids]
        over = left < 0
        value = np.where(over, codes >> np.maximum(-left, 0).astype(np.uint64), codes << np.maximum(left, 0).astype(np.uint64))
        out = np.zeros(total // 64 + 2, np.uint64)
        edges = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[edges]] = np.bitwise_or.reduceat(value, edges) if len(edges) else 0
        out[word[over] + 1] |= codes[over] << (64 + left[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: -(-total // 8)], starts[::STEP]

    def decode(self, bits: bytes, offsets: np.ndarray, n_ids: int) -> np.ndarray:
        """The ``n_ids`` ids of :meth:`encode`."""
        data = np.frombuffer(bits + bytes(STEP * self.longest // 8 + 8), np.uint8)
        words = np.ndarray(len(data) - 3, ">u4", data, strides=(1,))
        out = np.empty((STEP, len(offsets)), np.int32)
        at = offsets.astype(np.int64)
        for row in out:
            found = words[at >> 3].astype(np.int64) >> (32 - self.longest - (at & 7)) & (1 << self.longest) - 1
            row[:] = self.table[found]
            at += self.lengths[row]
        return out.T.ravel()[:n_ids]


def _id_counts(packed: DataFrame) -> DataFrame:
    """``id`` and ``n`` of all ids in the ``ids`` column, added up per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _unpacked(batch):
                more = np.bincount(ids, minlength=len(total))
                more[: len(total)] += total
                total = more
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["id", "n"])

    return packed.select("n_tokens", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    for packed, tokens in zip(batch["ids"], batch["n_tokens"].to_pylist()):
        data = unpack(packed.as_py())
        yield np.frombuffer(data, f"<u{len(data) // tokens}")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode all texts and write their ids, each document's followed by ``end_id``, to a new folder.

    Null and empty texts are ``end_id`` alone. Documents ascend by doc_id, those without one
    first; rows that share a doc_id are all kept, in an order that their ids decide. An empty
    table gives files without blocks. Other columns are ignored.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pack = word_tokens(tokenizer_file), zstandard.ZstdCompressor(level=1).compress
        for batch in blocks(batches):
            ids = encoded(words, batch, end_id)
            packed = pa.array([pack(x.tobytes()) for x in ids], pa.binary())
            yield pa.record_batch([batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()), packed], ["doc_id", "n_tokens", "ids"])

    packed = stored(texts_by_id(docs).mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary"), "token_ids")
    counted = _id_counts(packed).toPandas()  # at most one row per id of the vocabulary
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    rows = [(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()]
    spark.createDataFrame(rows, "id int, length int").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, first = HuffmanCode(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            bits, offsets = code.encode(ids)
            values = (part, first, len(ids), doc_ids, [len(x) for x in held], offsets.astype("<i8").tobytes(), bits)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
            names = [field.split()[0] for field in _BLOCKS.split(", ")]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], names)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _unpacked(batch)):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    first, size, doc_ids, held = first + size, 0, [], []
        if held:
            yield block()

    order = ["doc_id", "mark"]
    ordered = packed.withColumn("mark", F.xxhash64("ids")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "n_tokens", "ids").mapInArrow(write, _BLOCKS).write.parquet(f"{path}/blocks", compression="none")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian 32-bit integers.
    """
    lengths = {row["id"]: row["length"] for row in spark.read.parquet(f"{path}/code").collect()}
    table = np.zeros(max(lengths, default=0) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(shared.value)
        for batch in batches:
            for start, n_ids, doc_ids, sizes, offsets, bits in zip(*batch.columns):
                ids = code.decode(bits.as_py(), np.frombuffer(offsets.as_py(), "<i8"), n_ids.as_py())
                counts = sizes.values.to_numpy()
                ends = np.cumsum(counts)
                edges = pa.array(np.concatenate(([0], ends)) * 4, pa.int64())
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, edges.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                columns = [doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(counts), data.cast(pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = rows.join(parts, "part").select((F.col("base") + F.col("first")).alias("start"), "n_ids", "doc_ids", "sizes", "offsets", "bits")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` to token files and read every document's place and checksum from them."""
    path = run_folder(spark, "token_files")
    write_token_files(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
