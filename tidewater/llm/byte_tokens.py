"""Byte-level BPE token ids of texts, and texts of token ids.

A rank file lists byte strings in the order in which they are merged. The tokenizers library
works on characters, so every byte is written as one printable character, and the merges are
rebuilt from the ranks: any two ranked strings may merge if the joined string is ranked.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tidewater.llm.staging import documents, ragged

#: Contractions, words, numbers and symbols with a space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside a run of white space: only there does the text around a space matter.
_WIDE = re.compile(r"\s (?:\s|\Z)")
#: Bytes of text tokenised together.
BLOCK_BYTES = 3_000_000
#: Distinct words whose ids are remembered, eight ids each on average. Beyond that the memory starts afresh.
REMEMBERED = 600_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 string and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges by rank; a piece that is itself ranked is one token."""
    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(SPLIT), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(False, use_regex=False)])
    return tokenizer


class SpacedWords(dict):
    """Numbers words in the order in which they are first looked up, and holds their ids.

    The ids are those of the word with a space before it. Each distinct word is tokenised once.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.forget()

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = len(self)
        return len(self) - 1

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self) -> None:
        """Tokenise the words met for the first time, many in one text."""
        new, self.new = self.new, []
        if not new:
            return
        # White space behind a space changes how both are split: such words stand alone.
        alone = [i for i, word in enumerate(new) if not word or word[0].isspace()]
        cuts = sorted({*range(0, len(new), 256), len(new), *alone, *(i + 1 for i in alone)})
        texts = [" " + " ".join(new[a:b]) for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        last = np.cumsum(pc.binary_length(pa.array(new, pa.large_string())).to_numpy() + 1)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), last) + 1
        self.ends = np.concatenate((self.ends, ends + len(self.ids)))
        self.ids = np.concatenate((self.ids, ids))


@lru_cache(1)
def _spaced_words(ranks: tuple[tuple[bytes, int], ...]) -> SpacedWords:
    """The :class:`SpacedWords` of some ranks, which a worker process keeps for its next tasks."""
    return SpacedWords(byte_tokenizer(dict(ranks)))


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, words: SpacedWords | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All ids in order, and the number of ids of each text (null: none).

    A text is cut before its spaces and each distinct part tokenised once: the split pattern
    never looks across a space between two other characters. Texts with wider white space,
    where it does, are tokenised whole. ``words`` remembers parts from one call to the next.
    """
    words = SpacedWords(tokenizer) if words is None else words
    whole = texts.cast(pa.large_string()).fill_null("")
    listed = whole.to_pylist()
    wide = [bool(_WIDE.search(t)) for t in listed]
    pieces = pc.split_pattern(pc.if_else(pa.array(wide, pa.bool_()), "", whole), " ")
    parts = pieces.flatten().dictionary_encode()
    edges = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    codes, distinct = parts.indices.to_numpy(), parts.dictionary.to_pylist()
    firsts = [t if w else distinct[c] for t, w, c in zip(listed, wide, codes[edges[:-1]])]
    codes = np.fromiter(map(words.__getitem__, distinct), np.int64, len(distinct))[codes]
    words.learn()
    codes[edges[:-1]] = len(words) + np.arange(len(firsts))  # no space before these
    found = [e.ids for e in tokenizer.encode_batch_fast(firsts, add_special_tokens=False)]
    ids = np.concatenate((words.ids, np.fromiter((i for x in found for i in x), np.int32)))
    ends = np.concatenate((words.ends, len(words.ids) + np.cumsum([len(x) for x in found], dtype=np.int64)))
    if max(len(words), len(words.ids) // 8) > REMEMBERED:
        words.forget()
    counts = np.diff(ends, prepend=0)
    lengths = counts[codes]
    before = np.concatenate(([0], np.cumsum(lengths)))
    return ids[ragged((ends - counts)[codes], lengths)], np.diff(before[edges])


def _token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def decode_ids(table: pa.Array, lists: pa.ListArray) -> pa.Array:
    """The bytes of each list of ids, by the table of token bytes (null: none)."""
    ids = lists.fill_null([]) if lists.null_count else lists
    found = table.take(ids.flatten())  # the bytes of all tokens lie one behind the other
    edges = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset + edges] if len(found) else np.zeros(len(edges), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), found.buffers()[2]])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], check: bool = False) -> DataFrame:
    """``doc_id``, token ``ids`` and ``offsets`` of every row's text.

    An offset is the position of the character that the token starts in, so tokens that share
    a split character share it too. Null and empty texts have no ids. With ``check``, a column
    ``decoded`` holds the bytes that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        words, table = _spaced_words(tuple(shared.value.items())), _token_bytes(shared.value)
        begun = np.array([sum(b & 0xC0 != 0x80 for b in t) for t in table.to_pylist()])
        inside = np.array([t[:1] >= b"\x80" and t[:1] < b"\xc0" for t in table.to_pylist()])
        for batch in batches:
            rows = max(1, len(batch) * BLOCK_BYTES // max(1, batch.nbytes))
            for at in range(0, len(batch), rows):
                block = batch.slice(at, rows)
                ids, counts = encode_texts(words.tokenizer, block["text"], words)
                edges = np.concatenate(([0], np.cumsum(counts)))
                before = np.concatenate(([0], np.cumsum(begun[ids])))
                offsets = before[:-1] - np.repeat(before[edges[:-1]], counts) - inside[ids]
                lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32())) for x in (ids, offsets)]
                columns = {"doc_id": block["doc_id"], "ids": lists[0], "offsets": lists[1]}
                yield pa.record_batch(columns | ({"decoded": decode_ids(table, lists[0])} if check else {}))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, offsets array<int>" + ", decoded binary" * check)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes of its ``ids`` in place of ``offsets``, as ``decoded``.

    Bytes and not text, since ids may start or end within a character; ``decode(decoded,
    'UTF-8')`` gives the text with a replacement character for such a part.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(shared.value)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decode_ids(table, batch["ids"])})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    Uses the multilingual byte-level vocabulary in TOKENIZER_DIR.
    """
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_documents(documents(spark, folder), ranks, check=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
