import hashlib
import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.repeats import _Chunk, cut_repeats, equal_windows, repeated_passages, without_repeats


def plain(texts):
    """Kept bytes and removed flags of each text, by brute force over all 50-byte strings."""
    data = [(t or "").encode() for t in texts]
    seen, out = set(), []
    for text in data:
        own = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = np.zeros(len(text), bool)
        for i, window in enumerate(own):
            if window in seen:
                gone[i : i + 50] = True
        seen.update(own)
        out.append((bytes(b for b, g in zip(text, gone) if not g), gone))
    return out


def made_up_texts():
    rng = random.Random(8)
    words = ["ä", "the", "of", "river", "stone", "grün", "and", "a", "x"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = [text(n) for n in (8, 9, 10, 11, 12, 40, 300)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        texts.append(text(rng.randrange(30)) + rng.choice(shared) + text(rng.randrange(5)) + rng.choice(shared)[rng.randrange(30) :])
    for _ in range(10):  # near copies that differ in one letter
        at = rng.randrange(len(shared[-1]))
        texts.append(shared[-1][:at] + "#" + shared[-1][at + 1 :])
    return texts + texts[-30:-20] + ["b" * 49, "b" * 49, "b" * 50, "b" * 51, "na " * 3000]


def test_windows_are_ranked_like_sorted_strings():
    text = np.frombuffer(b"banana bandana banana banana cabana banana bandana " * 3, np.uint8)
    starts = np.arange(len(text) - 20 + 1)
    windows = [text[i : i + 20].tobytes() for i in starts]
    ranks = {w: i for i, w in enumerate(sorted(set(windows)))}
    got = np.unique(equal_windows(text, starts, 20), return_inverse=True)[1]
    assert got.tolist() == [ranks[w] for w in windows]


def test_matches_brute_force_at_any_chunk_size(spark):
    texts = made_up_texts()
    table = docs(spark, texts, chunk="clash", row="clash", removed="clash").repartition(5)
    for chunk_bytes in (3_000, 10_000_000):
        got = {r.row.doc_id: r for r in cut_repeats(table, chunk_bytes).collect()}
        assert len(got) == len(texts)
        for i, (kept, gone) in enumerate(plain(texts)):
            assert bytes(got[i].kept_text) == kept and got[i].n_removed == gone.sum()
            again = np.zeros(len(gone), bool)
            for a, b in got[i].removed:
                again[a:b] = True
            assert (again == gone).all()


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    got = {r.doc_id: tuple(r[1:]) for r in repeated_passages(spark, small_dir).collect()}
    for row, (kept, gone) in zip(rows, plain([r.text for r in rows])):
        edges = np.diff(np.concatenate(([0], gone.astype(int))))
        assert got[row.doc_id] == (len(gone), gone.sum(), (edges > 0).sum(), hashlib.sha256(kept).hexdigest())


def test_texts_are_cut_in_place_and_odd_rows_pass(spark):
    copy = "é" * 60
    table = docs(spark, [copy, "x" + copy + "y", None], row="kept")
    got = {r.doc_id: r for r in without_repeats(table).collect()}
    assert without_repeats(table).columns == table.columns
    assert (got[1].text, got[1].n_chars, got[1].row, got[0].text, got[2].text) == ("xy", 2, "kept", copy, "")
    halved = without_repeats(docs(spark, ["x" * 49 + "é", "y" + "x" * 49 + "è!"])).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in halved] == [("x" * 49 + "é", 50), ("y!", 2)]
    genuine = without_repeats(docs(spark, ["x" * 49 + "é", "\ufffd" + "x" * 49 + "è!\ufffd"])).orderBy("doc_id").collect()
    assert genuine[1].text == "\ufffd!\ufffd"
    assert cut_repeats(docs(spark, [])).count() == 0
    loose = spark.createDataFrame([(None, copy), (None, copy), (3, copy), (3, copy)], "doc_id long, text string")
    assert sorted(r.n_removed for r in cut_repeats(loose).collect()) == [0, 0, 120, 120]


def test_only_passages_around_one_anchor_are_compared_within_a_chunk(monkeypatch):
    # Made-up texts: a passage that two documents share, between random letters.
    rng = random.Random(3)
    noise = ["".join(rng.choices("abcdefghij ", k=5000)) for _ in range(4)]
    texts = [noise[0], noise[1] + noise[3][:200], noise[3][:200] + noise[2]]
    chunk = _Chunk(pa.table({"doc_id": pa.array([1, 2, 3], pa.int64()), "text": pa.array([t.encode() for t in texts], pa.binary())}))
    compared, stretches = [], chunk.stretches
    monkeypatch.setattr(chunk, "stretches", lambda which: compared.extend(np.arange(len(chunk.starts))[which]) or stretches(which))
    first, heads = chunk.merged()
    later = np.flatnonzero(first != np.arange(len(first)))
    assert len(later) and set(chunk.doc[later]) == {2} and set(chunk.doc[first[later]]) == {1}
    assert len(heads) + len(later) == len(first)
    assert len(set(compared)) < len(first) / 10
