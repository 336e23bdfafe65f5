import random

import numpy as np
import xxhash

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.components import connected_components
from tidewater.llm.simhash import _nearest_errors, _remainders, close_pairs, codeword_keys, drop_near_copies, fingerprint, near_copy_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    """Smallest reachable position of every node, by brute force."""
    label = list(range(len(nodes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(nodes):
            for j, b in enumerate(nodes):
                if label[i] > label[j] and linked(a, b):
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_plain_python():
    for text in ODD_TEXTS + ["A b C d e f G"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_golay_code_is_perfect_and_close_words_share_a_key():
    errors = _nearest_errors()
    assert len(set(_remainders(errors).tolist())) == 2048 and max(int(e).bit_count() for e in errors) == 3
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 500)
    other = words ^ (1 << rng.integers(0, 23, 500)) ^ (1 << rng.integers(0, 23, 500))
    for a, b in zip(codeword_keys(words), codeword_keys(other)):
        assert (set(a) & set(b)) - {-1}
        assert sum(a >= 0) in (1, 6)


def test_all_links_within_two_bits_are_found(spark):
    # Made-up fingerprints: clouds around a few centres, and loners.
    rng = random.Random(3)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        values |= {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64)) * rng.randrange(2) for _ in range(40)}
    values = sorted((values | {rng.getrandbits(64) for _ in range(50)}))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(close_pairs(frame)).collect()}
    label = reachable(values, lambda a, b: (a ^ b).bit_count() <= 2)
    groups = {}
    for v, l in zip(signed, label):
        groups.setdefault(l, []).append(v)
    for members in groups.values():
        assert len({roots.get(v) for v in members}) == 1
        assert (roots.get(members[0]) is None) == (len(members) == 1)
    assert len(set(roots.values())) == sum(len(m) > 1 for m in groups.values())


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id u", "id + 1 v").union(spark.createDataFrame([(500, 501), (7, 7)], "u long, v long"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert len({roots[i] for i in range(301)}) == 1 and roots[500] == roots[501] != roots[0] and len(roots) == 303


def test_documents_and_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = ODD_TEXTS + [base, base.upper(), base + " tail", "something else entirely here"]
    table = docs(spark, texts, fingerprint="clash", component_id="clash", first_id="clash")
    got = {r.doc_id: r for r in near_copy_groups(table).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    label = reachable(marks, lambda a, b: (a ^ b).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    kept = drop_near_copies(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(label)
    assert near_copy_groups(docs(spark, [])).count() == 0
    loose = spark.createDataFrame([(None, "x y z"), (3, "x y z"), (3, "x y z"), (None, "q r s t")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in near_copy_groups(loose).collect()) == ["3", "3", "3", "None"]
