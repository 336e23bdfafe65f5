import hashlib
import os

import numpy as np
import pyarrow as pa
import tiktoken

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.byte_tokens import SPLIT, SpacedWords, byte_characters, byte_tokenizer, decode_documents, encode_documents, encode_texts, read_ranks, token_digests


def ranks(spark):
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def plain(table):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


WIDE = ["a  b", "a   b", "a\n  b", "a \n b\n \nc", " lead", "  lead", "trail ", "trail  ", "x  y", "don't  I'll 12,345.6 \t\t z", "a\x1c b", "<|endoftext|>"]


def test_every_byte_has_its_own_character():
    assert len(set(byte_characters())) == 256 and byte_characters()[ord("a")] == "a"


def test_ids_equal_those_of_the_rank_library(spark, sf_dir):
    texts = ODD_TEXTS + WIDE + [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    table = ranks(spark)
    ids, counts = encode_texts(byte_tokenizer(table), pa.array(texts))
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == plain(table).encode_ordinary(text or ""), text


def test_round_trip_offsets_and_odd_rows(spark):
    table = ranks(spark)
    texts = ODD_TEXTS + WIDE
    encoded = encode_documents(docs(spark, texts, ids="clash", offsets="clash"), table)
    names = {rank: token for token, rank in table.items()}
    for row in encoded.collect():
        data, at = (texts[row.doc_id] or "").encode(), 0
        for token, offset in zip(row.ids, row.offsets):
            inside = data[:at].decode(errors="ignore")
            assert offset == len(inside)
            at += len(names[token])
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in decode_documents(encoded, table).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
    assert encode_documents(docs(spark, []), table).count() == 0
    split = spark.createDataFrame([(1, [table["é".encode()[:1]]]), (2, None)], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in decode_documents(split, table).orderBy("doc_id").collect()] == [b"\xc3", b""]


def test_digests_of_the_whole_table(spark, small_dir):
    rows = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    encoding = plain(ranks(spark))
    got = token_digests(spark, small_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = encoding.encode_ordinary(rows[r.doc_id])
        sha = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha, hashlib.sha256(rows[r.doc_id].encode()).hexdigest())


def test_each_word_is_tokenised_once(spark):
    # Made-up words; some follow white space other than a space, where they are split differently.
    texts = [*WIDE, *ODD_TEXTS, "one\n two \nthree\t four", "end\n  x y  z", *(f"start word{i % 40} word{i}\nword{i % 7} end" for i in range(700))]
    table = ranks(spark)
    words = SpacedWords(byte_tokenizer(table))
    expected = [plain(table).encode_ordinary(text or "") for text in texts]
    for again in range(2):
        tokenised = words.ids
        ids, counts = encode_texts(words.tokenizer, pa.array(texts), words)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
        assert (words.ids is tokenised) == bool(again)
