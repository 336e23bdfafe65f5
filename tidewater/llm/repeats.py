"""Removal of passages that an earlier document already holds, exact to the byte.

Every window of 50 bytes is compared with those of all other documents by suffix sorting, but
only where a match is possible. Each window names an anchor, the 20-byte string with the
lowest hash inside it, so equal windows name equal anchors at equal offsets. One pass over the
corpus finds the anchors that several documents hold. The text around those is then gathered
by anchor, and its windows are sorted by bucket-pointer refinement: the first buckets hold
equal 8-byte strings, and buckets of twice the length come from sorting on the bucket numbers
of two neighbouring offsets, again and again.

Documents are handled in chunks of bounded size. A passage repeated within a chunk leaves it
once, with its smallest doc_id, however many documents of the chunk repeat it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import documents, ragged

#: Bytes of the shortest passage that is removed, and of an anchor.
SPAN, ANCHOR = 50, 20
#: Most windows that share one anchor, and bytes they cover.
WINDOWS = SPAN - ANCHOR + 1
WIDTH = SPAN + WINDOWS - 1
#: Bytes of text handled together.
CHUNK_BYTES = 2_000_000
#: Stretches of text sorted together, which bounds the memory of a task.
SORTED = 16_384
#: Window starts handled at once in the search for anchors: few enough for a processor's cache.
_BLOCK = 1 << 14
_LAST = np.iinfo(np.int64).max
_ODD = np.random.default_rng(5).integers(0, 1 << 62, 16).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def equal_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Bucket numbers of the ``length``-byte windows at ``starts``: equal for equal windows only.

    ``length`` is at least 8. Bucket numbers follow the windows' order among those of equal
    length, so sorting by them gives the suffix array cut at ``length`` bytes.
    """
    grams = np.ndarray(len(text) - 7, ">u8", text, strides=(1,)).astype(np.uint64)
    bucket, reach = np.unique(grams, return_inverse=True)[1].astype(np.uint64), 8
    while reach < length:
        step = min(reach, length - reach)
        pairs = bucket[:-step] << np.uint64(32) | bucket[step:]
        bucket, reach = np.unique(pairs, return_inverse=True)[1].astype(np.uint64), reach + step
    return bucket[starts]


def _mixed(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of unsigned 64-bit columns."""
    found = np.zeros(len(columns[0]), np.uint64)
    for column, odd in zip(columns, _ODD):
        found ^= column
        found *= odd
        found ^= found >> np.uint64(29)
    return found


def _anchors(data: np.ndarray) -> np.ndarray:
    """For each window start, the offset of the anchor that its ``SPAN`` bytes name."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(data) - SPAN + 1, _BLOCK):
        block = data[at : at + _BLOCK + SPAN - 1]
        words = np.ndarray(len(block) - 7, "<u8", np.ascontiguousarray(block), strides=(1,)).astype(np.uint64)
        n = len(block) - ANCHOR + 1
        low = _mixed([words[:n], words[8 : n + 8], words[12 : n + 12]])
        low &= ~np.uint64((1 << 20) - 1)
        low |= np.arange(n, dtype=np.uint64)
        for step in (1, 2, 4, 8, WINDOWS - 16):
            low = np.minimum(low[:-step], low[step:])
        found.append((low & np.uint64((1 << 20) - 1)).astype(np.int64) + at)
    return np.concatenate(found)


class _Chunk:
    """The documents of one chunk, cut into stretches of windows that name the same anchor."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.doc_ids = self.table["doc_id"].fill_null(_LAST).to_numpy()
        texts = pa.concat_arrays(self.table["text"].chunks) if len(self.table) else pa.array([], pa.binary())
        self.offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[self.offsets[0] : self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        anchor = _anchors(self.data)
        whole = np.ones(len(anchor) + 2, bool)  # windows that lie in one document, with an edge on both sides
        whole[[0, -1]] = False
        last = np.minimum(np.diff(self.offsets), SPAN - 1)
        outside = ragged(self.offsets[1:] - last, last)
        whole[outside[outside < len(anchor)] + 1] = False
        new = np.concatenate(([True], anchor[1:] != anchor[:-1], [True]))
        self.starts = np.flatnonzero(whole[1:-1] & (new[:-1] | ~whole[:-2]))
        self.counts = np.flatnonzero(whole[1:-1] & (new[1:] | ~whole[2:])) - self.starts + 1
        self.doc = np.searchsorted(self.offsets, self.starts, "right") - 1
        padded = np.concatenate((self.data, np.zeros(WIDTH, np.uint8)))
        words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        at = anchor[self.starts]
        self.anchor = _mixed([words[at], words[at + 8], words[at + 12]])
        self.inside = (at - self.starts).astype(np.uint8)
        self.padded = padded
        self.by_anchor = np.argsort(self.anchor, kind="stable")  # and by document, as the stretches are

    def stretches(self, which: np.ndarray) -> np.ndarray:
        """Bytes of some stretches, one row each, filled up with zeros."""
        rows = np.lib.stride_tricks.sliding_window_view(self.padded, WIDTH)[self.starts[which]]
        return np.where(np.arange(WIDTH) < (self.counts[which] + SPAN - 1)[:, None], rows, 0).astype(np.uint8)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """For each stretch, the equal one with the smallest doc_id; and all those."""
        first = np.arange(len(self.starts))
        # Equal stretches have the same anchor, so those with one of their own are left out.
        anchor = self.anchor[self.by_anchor]
        same = np.concatenate(([False], anchor[1:] == anchor[:-1], [False]))
        some = np.sort(self.by_anchor[(same[1:] | same[:-1])[: len(first)]])
        if not len(some):
            return first, first
        group = np.concatenate([_hashed(self.stretches(x), self.counts[x]) for x in np.split(some, range(50_000, len(some), 50_000))])
        by_group = np.argsort(group, kind="stable")  # documents are in order of doc_id
        order, group = some[by_group], group[by_group]
        new = np.concatenate(([True], group[1:] != group[:-1]))
        for i in range(0, len(order) - 1, 50_000):  # equal hashes must hold equal bytes
            a, b = order[i : i + 50_000], order[i + 1 : i + 50_001]
            same = np.flatnonzero(~new[i + 1 : i + 1 + len(b)])
            new[i + 1 + same] = (self.stretches(a[: len(b)][same]) != self.stretches(b[same])).any(1)
        first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        return first, np.flatnonzero(first == np.arange(len(first)))


def _hashed(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _mixed([*np.ascontiguousarray(rows).view("<u8").T, counts.astype(np.uint64)])


def _packed(values: np.ndarray) -> bytes:
    """Compressed array, its bytes grouped by significance."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(blob: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _parts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _table(columns: dict[str, list], schema: dict[str, pa.DataType]) -> pa.Table:
    return pa.table([pa.array(columns[name], kind) for name, kind in schema.items()], list(schema))


_HELD = {"bucket": pa.int64(), "chunk": pa.int64(), "hashes": pa.binary()}
_SHARED = {"chunk": pa.int64(), "bucket": pa.int64(), "shared": pa.binary()}
_TEXTS = {n: pa.int64() if n in ("bucket", "chunk") else pa.binary() for n in ("bucket", "chunk", "rows", "counts", "anchors", "doc_ids", "places")}
_HITS = {"chunk": pa.int64(), "places": pa.binary(), "windows": pa.binary()}


def _spark_schema(schema: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in schema.items())


def _distinct_anchors(chunk: _Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's anchors in order, and whether several of its documents hold each."""
    anchor, doc = chunk.anchor[chunk.by_anchor], chunk.doc[chunk.by_anchor]
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))[: len(anchor)])
    last = np.append(first[1:], len(anchor))[: len(first)] - 1
    return anchor[first], doc[first] != doc[last]


def _send_anchors(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        anchors, several = _distinct_anchors(_Chunk(table))
        sent = anchors >> np.uint64(1) << np.uint64(1) | several.astype(np.uint64)
        parts, at = np.unique(_parts(anchors, buckets), return_index=True)
        blobs = [_packed(np.diff(x, prepend=np.uint64(0))) for x in np.split(sent, at[1:])] if len(parts) else []
        return _table({"bucket": parts, "chunk": [key[0].as_py()] * len(parts), "hashes": blobs}, _HELD)

    return run


def _find_shared(table: pa.Table) -> pa.Table:
    """Answer every chunk which of its anchors another document holds too."""
    parts = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in table["hashes"]]
    sent = np.concatenate(parts)
    _, group, counts = np.unique(sent >> np.uint64(1), return_inverse=True, return_counts=True)
    several = np.bincount(group, sent & np.uint64(1)) + counts > 1
    flags = np.split(several[group], np.cumsum([len(p) for p in parts])[:-1])
    return _table({"chunk": table["chunk"].to_pylist(), "bucket": table["bucket"].to_pylist(), "shared": [np.packbits(f).tobytes() for f in flags]}, _SHARED)


def _send_texts(buckets: int):
    def run(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        anchors, _ = _distinct_anchors(chunk)
        parts, sizes = np.unique(_parts(anchors, buckets), return_counts=True)
        answer = dict(zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist()))
        flags = [np.unpackbits(np.frombuffer(answer[p], np.uint8), count=n) for p, n in zip(parts.tolist(), sizes.tolist())]
        shared = anchors[np.concatenate(flags).astype(bool)] if flags else anchors
        _, kept = chunk.merged()
        kept = kept[np.isin(chunk.anchor[kept], shared)]
        kept = kept[np.argsort(chunk.anchor[kept], kind="stable")]
        out: dict[str, list] = {name: [] for name in _TEXTS}
        parts, at = np.unique(_parts(chunk.anchor[kept], buckets), return_index=True)
        for part, some in zip(parts, np.split(kept, at[1:])):
            rows = chunk.stretches(some)
            sizes = chunk.counts[some]
            values = (part, key[0].as_py(), _packed(rows[np.arange(WIDTH) < (sizes + SPAN - 1)[:, None]]), _packed(sizes.astype(np.uint8)))
            values += (_packed(chunk.inside[some]), _packed(chunk.doc_ids[chunk.doc[some]]), _packed(some.astype(np.int32)))
            for name, value in zip(_TEXTS, values):
                out[name].append(value)
        return _table(out, _TEXTS)

    return run


def _earliest(rows: np.ndarray, counts: np.ndarray, anchor: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """For every window of some stretches, the smallest doc_id among the equal ones.

    All stretches around an anchor must be given together.
    """
    # Equal stretches are compared once, for their smallest doc_id.
    whole = np.concatenate((rows, counts[:, None].astype(np.uint8)), 1).view(f"V{WIDTH + 1}").ravel()
    _, one, group = np.unique(whole, return_index=True, return_inverse=True)
    least = np.full(len(one), _LAST)
    np.minimum.at(least, group, doc_id)
    windows = counts[one]
    earliest = np.repeat(least, windows)
    # Only anchors around which the text differs need sorting.
    _, by_anchor, uses = np.unique(anchor[one], return_inverse=True, return_counts=True)
    unclear = uses[by_anchor] > 1
    if unclear.any():
        part = np.repeat(unclear, windows)
        starts = ragged(np.arange(unclear.sum()) * WIDTH, windows[unclear])
        _, equal = np.unique(equal_windows(rows[one[unclear]].ravel(), starts, SPAN), return_inverse=True)
        lowest = np.full(equal.max() + 1, _LAST)
        np.minimum.at(lowest, equal, earliest[part])
        earliest[part] = lowest[equal]
    return earliest[ragged((np.cumsum(windows) - windows)[group], counts)]


def _compare_texts(table: pa.Table) -> pa.Table:
    """Answer every chunk which windows of its stretches a smaller doc_id holds too."""

    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([_unpacked(x, kind) for x in table[name]])

    places = [_unpacked(x, np.int32) for x in table["places"]]
    counts, inside, doc_id = column("counts", np.uint8).astype(np.int64), column("anchors", np.uint8), column("doc_ids", np.int64)
    text = np.concatenate((column("rows", np.uint8), np.zeros(WIDTH, np.uint8)))
    sizes = counts + SPAN - 1
    starts = np.cumsum(sizes) - sizes
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    anchor = _mixed([words[starts + inside + i] for i in (0, 8, 12)])
    order = np.argsort(anchor, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], np.diff(anchor[order]) != 0)))
    edges = first[np.searchsorted(first, np.arange(SORTED, len(order), SORTED)) - 1]
    bits = np.zeros(len(counts), np.uint32)
    for some in np.split(order, np.unique(edges)):
        if len(some):
            rows = np.lib.stride_tricks.sliding_window_view(text, WIDTH)[starts[some]]
            rows = np.where(np.arange(WIDTH) < sizes[some, None], rows, 0).astype(np.uint8)
            owner = np.repeat(np.arange(len(some)), counts[some])
            hit = _earliest(rows, counts[some], anchor[some], doc_id[some]) < doc_id[some][owner]
            step = ragged(np.zeros(len(some), np.int64), counts[some])
            bits[some] = np.bincount(owner, hit * 2.0**step, len(some)).astype(np.uint32)
    out: dict[str, list] = {name: [] for name in _HITS}
    for chunk, place, found in zip(table["chunk"].to_pylist(), places, np.split(bits, np.cumsum([len(p) for p in places])[:-1])):
        if found.any():
            out["chunk"].append(chunk)
            out["places"].append(place[found > 0].tobytes())
            out["windows"].append(found[found > 0].tobytes())
    return _table(out, _HITS)


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` extended to all bytes of each UTF-8 character that it touches."""
    character = np.cumsum(data & 0xC0 != 0x80)
    touched = np.zeros(len(data) + 1, bool)
    touched[character[gone]] = True
    return touched[character]


def _cut(table: pa.Table, hits: pa.Table, characters: bool) -> pa.Table:
    chunk = _Chunk(table)
    first, _ = chunk.merged()
    bits = np.zeros(len(first), np.uint32)
    for places, windows in zip(hits["places"], hits["windows"]):
        bits[np.frombuffer(places.as_py(), np.int32)] = np.frombuffer(windows.as_py(), np.uint32)
    bits = bits[first]
    ids = chunk.doc_ids[chunk.doc]
    bits[ids > ids[first]] = (1 << 32) - 1  # a smaller doc_id of this chunk holds all of it
    hit = np.flatnonzero(bits)
    owner = np.repeat(hit, chunk.counts[hit])
    step = ragged(np.zeros(len(hit), np.int64), chunk.counts[hit])
    found = (chunk.starts[owner] + step)[(bits[owner] >> step.astype(np.uint32) & 1).astype(bool)]
    change = np.zeros(len(chunk.data) + 1, np.int32)
    change[found] += 1
    change[found + SPAN] -= 1
    gone = np.cumsum(change)[:-1] > 0
    if characters:
        gone = _whole_characters(chunk.data, gone)
    kept, spans = [], []
    removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[chunk.offsets])
    for a, b, some in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), removed.tolist()):
        if not some:
            kept.append(chunk.data[a:b].tobytes())
            spans.append([])
            continue
        cut = gone[a:b]
        kept.append(chunk.data[a:b][~cut].tobytes())
        edge = np.flatnonzero(np.diff(np.concatenate(([0], cut.view(np.int8), [0])))).tolist()
        spans.append([{"start": x, "end": y} for x, y in zip(edge[::2], edge[1::2])])
    pair = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    columns = [chunk.table["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pair))]
    return pa.table(columns, ["row", "kept_text", "n_removed", "removed"])


def cut_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, characters: bool = False) -> DataFrame:
    """Remove from every text the bytes inside 50-byte strings that a smaller doc_id also holds.

    Texts are compared as UTF-8 bytes and as given, not as cut; matches may overlap but never
    cross documents. Returns one row per input row: ``row`` (its columns without ``text``),
    ``kept_text`` (the bytes that are left), ``n_removed`` and ``removed`` (spans of byte
    offsets). With ``characters``, the rest of a character that is cut goes too.
    Null texts are empty. A missing doc_id counts as larger than all others; rows
    that repeat a doc_id do not cut each other. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
        rest.alias("row"),
    )
    held = rows.groupBy("chunk").applyInArrow(_send_anchors(chunks), _spark_schema(_HELD))
    shared = held.groupBy("bucket").applyInArrow(_find_shared, _spark_schema(_SHARED))
    texts = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(_send_texts(chunks), _spark_schema(_TEXTS))
    hits = texts.groupBy("bucket").applyInArrow(_compare_texts, _spark_schema(_HITS))
    kept = f"row {rows.schema['row'].dataType.simpleString()}, kept_text binary, n_removed long, removed array<struct<start:long,end:long>>"
    return rows.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(lambda table, found: _cut(table, found, characters), kept)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from their texts, and ``n_chars`` to match if there.

    A cut can fall inside a character; what is left of that character goes too.
    """
    cut = cut_repeats(docs, characters=True).select("row", F.col("kept_text").cast("string").alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes, removed spans and digest of what is left of every document."""
    cut = cut_repeats(documents(spark, folder).select("doc_id", "text"))
    return cut.select(
        "row.doc_id",
        (F.octet_length("kept_text") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
