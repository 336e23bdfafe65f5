"""Training sequences packed from neighbouring documents along a space-filling curve.

Each document's hashed term vector is projected to a few dimensions, whose Hilbert index
orders the corpus so that similar documents lie close together. The corpus is range-sorted by
that index and cut into sequences of a fixed length, so documents share a sequence with their
neighbours on the curve.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.staging import documents, stored
from tidewater.llm.word_tokens import blocks, encoded, texts_by_id, word_tokens

#: Hilbert curve: dimensions, and bits of each.
DIMENSIONS, BITS = 4, 12
#: Buckets of the hashed term vector.
TERMS = 256
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer ``points`` (n x d, below ``2**bits``).

    Consecutive positions are cells that touch. ``d * bits`` may be at most 63.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turn) >> bit & 1
    return index


def curve_positions(ids: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """Hilbert index of each document's hashed, damped and normalised term vector."""
    random = np.random.default_rng(11)
    bucket = random.integers(0, TERMS, vocabulary)
    axes = random.normal(size=(TERMS, DIMENSIONS))
    terms = np.stack([np.bincount(bucket[x], minlength=TERMS) for x in ids])
    terms = np.log1p(terms)
    terms -= terms.mean(axis=1, keepdims=True)
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    cells = ((terms @ axes + 4) / 8 * (1 << BITS)).clip(0, (1 << BITS) - 1)
    return hilbert_index(cells.astype(np.int64), BITS)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``curve`` position, number of ``tokens`` and compressed ``ids`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_file)
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in blocks(batches):
            ids = encoded(words, batch, end_id)
            for at in range(0, len(ids), 1000):
                some = ids[at : at + 1000]
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(at, 1000),
                        pa.array(curve_positions(some, max(len(words.last), end_id + 1))),
                        pa.array([len(x) for x in some], pa.int64()),
                        pa.array([pack(x.tobytes()) for x in some], pa.binary()),
                    ],
                    ["doc_id", "curve", "tokens", "ids"],
                )

    return texts_by_id(docs).mapInArrow(run, "doc_id long, curve long, tokens long, ids binary")


class _Sequences:
    """Lays the documents of one partition end to end and cuts them into sequences."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.offset = length, first_id, 0
        self.open: list[tuple] = []  # pieces of the sequence being filled
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.length - self.offset]
            self.open.append((doc_id, start, len(ids), piece))
            start += len(piece)
            self.offset += len(piece)
            if self.offset == self.length:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc_id, start, total, ids in self.open:
            self.done.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.open, self.offset, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """Split what is left into sequences as long as powers of two, which need no padding."""
        rest, left = self.open, self.offset
        self.open, self.offset, full = [], 0, self.length
        for doc_id, start, total, ids in rest:
            while len(ids):
                self.length = 1 << left.bit_length() - 1
                piece, ids = ids[: self.length - self.offset], ids[self.length - self.offset :]
                self.open.append((doc_id, start, total, piece))
                start += len(piece)
                self.offset += len(piece)
                if self.offset == self.length:
                    left -= self.length
                    self._close()
        self.length = full


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into training sequences of ``length`` tokens along the curve.

    A document is its token ids followed by ``end_id``; null and blank texts are that id alone.
    It may be cut anywhere, and every id lies in exactly one piece. Only the last tokens of a
    partition fall short of a full sequence; they form sequences whose lengths are powers of
    two, so nothing needs padding. Returns one row per piece: ``doc_id``, ``start`` in its
    document, ``length``, ``ids_crc32`` of its ids as little-endian 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Repeated rows are packed
    each; an empty table gives an empty result.
    """
    ids = stored(tokenized(docs, tokenizer_file, end_id), "token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(length, TaskContext.get().partitionId() << 40)
        unpack = zstandard.ZstdDecompressor().decompress
        schema = pa.schema([(name.split()[0], pa.int64()) for name in PIECES.split(", ")])

        def ready() -> Iterator[pa.RecordBatch]:
            done, sequences.done = sequences.done, []
            if done:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*done)], schema=schema)

        for batch in batches:
            for doc_id, tokens, packed in zip(*(batch[c] for c in ("doc_id", "tokens", "ids"))):
                data = unpack(packed.as_py())
                sequences.add(doc_id.as_py(), np.frombuffer(data, f"<u{len(data) // tokens.as_py()}"))
            yield from ready()
        sequences.finish()
        yield from ready()

    ordered = ids.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "tokens")
    return ordered.mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` in sequences of 2048 tokens of the word-level vocabulary in TOKENIZER_DIR."""
    return pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
