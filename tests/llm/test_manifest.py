import zlib
from hashlib import sha256

import pytest

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.manifest import leaf_digest, prove_documents, tampered_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def grow(nodes):
    """Root of a list of digests, and for each the siblings on its path as (before, after)."""
    sides, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, at in zip(sides, where):
            run = runs[at // 8]
            path.append((run[: at % 8], run[at % 8 + 1 :]))
        nodes, where = [digest(*run) for run in runs], [at // 8 for at in where]
    return nodes[0], sides


def expected(rows, change):
    """Brute force over (doc_id, source, lang, n_chars, text) rows."""
    out, subroots, proofs = [], [], []
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, sides = grow([leaf(r) for r in own])
        proofs.append(list(zip(own, sides)))
        subroots.append(subroot)
    root, upper = grow(subroots)
    for subroot, held, above in zip(subroots, proofs, upper):
        for row, sides in held:
            node = leaf(change(row))
            for before, after in sides + above:
                node = digest(*before, node, *after)
            siblings = [x for before, after in sides + above for x in before + after]
            out.append((row[0], leaf(row), subroot, root, digest(*siblings), node, node == root))
    return out


def tamper(row):
    if row[0] is None or zlib.crc32(str(row[0]).encode()) % 3 or row[4] is None:
        return row
    return (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.mark.parametrize("height", [4, 1])  # low superblocks give small tables several levels above them
def test_odd_rows_equal_brute_force(spark, height):
    table = docs(spark, ODD_TEXTS * 9, tree="clash", position="clash", root="clash", leaf="clash")
    lang = "case when doc_id % 50 = 0 then null when doc_id = 7 then '' when doc_id < 90 then 'EN' else 'ß' end"
    table = table.selectExpr("if(doc_id % 11 = 3, null, doc_id) doc_id", "source", f"{lang} lang", "if(doc_id = 5, null, n_chars) n_chars", "text", "tree", "position", "root", "leaf")
    table = table.unionAll(table.where("doc_id in (1, 60)")).repartition(5)
    got = prove_documents(table, leaf_digest(text=table["text"]), height).collect()
    assert all(r.verified for r in got)
    want = expected([tuple(r) for r in table.select(COLUMNS).collect()], lambda r: r)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("size", [0, 1, 8, 65])
def test_small_trees(spark, size):
    table = docs(spark, [f"text {i}" for i in range(size)])
    got = prove_documents(table, height=1).collect()
    want = expected([tuple(r) for r in table.select(COLUMNS).collect()], lambda r: r) if size else []
    assert sorted(map(tuple, got)) == sorted(want)


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select(COLUMNS).collect()
    got = tampered_documents(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == sorted(expected([tuple(r) for r in rows], tamper))
    assert {r.verified for r in got} == {True, False}
