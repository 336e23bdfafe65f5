import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.token_files import HuffmanCode, code_lengths, read_token_files, token_file_digests, write_token_files


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_lengths_without_a_limit_are_huffmans():
    # Worked out by hand: 1+1=2, 2+2=4, 4+4=8, 8+8=16.
    assert code_lengths(np.array([8, 4, 2, 1, 1])).tolist() == [1, 2, 3, 4, 4]
    # With three bits at most, the two frequent symbols share what is left.
    assert code_lengths(np.array([8, 4, 2, 1, 1]), 3).tolist() == [1, 3, 3, 3, 3]
    assert code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9), 3)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=40), st.integers(6, 20), st.integers(0, 3000))
def test_code_is_complete_limited_and_reversible(counts, longest, size):
    counts = np.array(counts)
    lengths = code_lengths(counts, longest)
    assert ((lengths > 0) == (counts > 0)).all() and lengths.max() <= longest
    if (counts > 0).sum() > 1:
        assert (0.5 ** lengths[lengths > 0]).sum() == 1
    code = HuffmanCode(lengths)
    if counts.any():
        ids = np.random.default_rng(size).choice(np.flatnonzero(counts), size)
        bits, offsets = code.encode(ids)
        assert len(bits) == -(-lengths[ids].sum() // 8)
        assert code.decode(bits, offsets, size).tolist() == ids.tolist()


def expected(rows):
    plain, out, start = Tokenizer.from_file(tokenizer_file()), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_files_give_back_all_ids_in_order(spark, tmp_path):
    texts = ODD_TEXTS + ["long text " * 300_000] + [f"copy number {i % 5}" for i in range(500)]
    table = docs(spark, texts, first=-3, ids="clash", part="clash", start="clash").repartition(7)
    write_token_files(table, str(tmp_path / "files"), tokenizer_file())
    got = read_token_files(spark, str(tmp_path / "files"))
    rows = [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got.collect()]
    assert sorted(rows) == expected(enumerate(texts, -3))


def test_repeated_and_missing_ids(spark, tmp_path):
    rows = [(None, "x"), (4, "same"), (4, "same"), (4, "other text"), (2, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "files"), tokenizer_file())
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 2, 4, 4, 4]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_empty_table(spark, tmp_path):
    write_token_files(docs(spark, []), str(tmp_path / "files"), tokenizer_file())
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0


def test_whole_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, token_file_digests(spark, small_dir).collect())) == expected(map(tuple, table))
