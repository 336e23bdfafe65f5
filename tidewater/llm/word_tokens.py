"""Token ids of many texts by a word-level tokenizer, computed once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.staging import ragged

#: Bytes of text tokenised together; a larger block repeats more words.
BLOCK_BYTES = 10_000_000
#: Distinct pieces whose ids are remembered. Beyond that the memory starts afresh.
REMEMBERED = 450_000
#: Characters whose normal form is their lower case, whatever stands beside them.
_PLAIN = re.compile(r"[\t\n\r !-~À-ÖØ-öø-ÿ]*")
#: Pieces of plain text that the tokenizer encodes on their own, and the blank between words.
_PIECE = re.compile(r" |'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


class _Pieces(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__({" ": 0})
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = len(self)
        return len(self) - 1


class WordTokens:
    """Token ids of texts for a tokenizer that lower-cases and treats white space as a separator.

    Words of plain letters, digits and ASCII signs are cut into pieces that are encoded once each.
    Words with other characters, or with what could be a special token, go to the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a piece
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.ends = _Pieces(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text (null: none)."""
        split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        ids, starts, counts = self._distinct(words.dictionary.to_pylist())
        lengths = counts[codes]
        before = np.concatenate(([0], np.cumsum(lengths)))
        edges = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids[ragged(starts[codes], lengths)], np.diff(before[edges])

    def _distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, and where those of each word start and how many there are."""
        whole = " ".join(words)
        odd: list[int] = []
        if "<|" in whole or not _PLAIN.fullmatch(whole):
            odd = [i for i, word in enumerate(words) if "<|" in word or not _PLAIN.fullmatch(word)]
            others = words.copy()
            for i in odd:
                others[i] = ""
            whole = " ".join(others)
        found = np.fromiter(map(self.pieces.__getitem__, _PIECE.findall(whole.lower() + " ")), np.int32)
        self._learn()
        sizes = np.diff(self.ends, prepend=0)[found]
        ids = [self.ids[ragged(self.ends[found] - sizes, sizes)]]
        ends = np.cumsum(sizes)[found == 0][: len(words)]
        counts = np.diff(ends, prepend=0)
        starts = ends - counts
        at = len(ids[0])
        for i in odd:
            ids.append(np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.int32))
            starts[i], counts[i] = at, len(ids[-1])
            at += len(ids[-1])
        if len(self.pieces) > REMEMBERED:
            self._forget()
        return np.concatenate(ids), starts, counts

    def _learn(self) -> None:
        """Encode the pieces met for the first time."""
        new, self.pieces.new = self.pieces.new, []
        parts = [self.tokenizer.encode(" ".join(new[i : i + 256]), add_special_tokens=False).ids for i in range(0, len(new), 256)]
        ids = np.array([i for part in parts for i in part], np.int32)
        self.ends = np.concatenate((self.ends, np.flatnonzero(self.last[ids]) + 1 + len(self.ids)))
        self.ids = np.concatenate((self.ids, ids))


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The :class:`WordTokens` of a tokenizer file, which a worker process keeps for its next tasks."""
    return WordTokens(path)


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes."""
    held, bytes_held = [], 0
    for batch in batches:
        rows = max(1, int(len(batch) * size / max(1, batch.nbytes)))
        for at in range(0, len(batch), rows):
            held.append(batch.slice(at, rows))
            bytes_held += held[-1].nbytes
            if bytes_held >= size:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, bytes_held = [], 0
                pa.default_memory_pool().release_unused()  # a worker process is reused, and its memory limited
    if bytes_held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def texts_by_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a documents table, in the types that the tokenizing tasks take."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encoded(words: WordTokens, batch: pa.RecordBatch, end_id: int) -> list[np.ndarray]:
    """Ids of each text of a batch, with ``end_id`` behind them, in as few bytes as they need."""
    width = np.dtype("<u2" if max(len(words.last), end_id + 1) <= 65536 else "<u4")
    flat, counts = words.encode(batch["text"])
    spread = np.full(len(flat) + len(counts), end_id, width)
    ends = np.cumsum(counts + 1)
    inside = np.ones(len(spread), bool)
    inside[ends - 1] = False
    spread[inside] = flat
    return np.split(spread, ends[:-1])
