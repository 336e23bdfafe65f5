import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, docs
from tidewater.llm.packing import hilbert_index, pack_documents, packed_sequences
from tidewater.llm.word_tokens import WordTokens


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_hilbert_neighbours_touch():
    for d, bits in ((2, 5), (3, 3), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * d), -1).reshape(-1, d)
        order = np.argsort(hilbert_index(points, bits))
        assert sorted(hilbert_index(points, bits)) == list(range(len(points)))
        assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


#: Made up: letters that only compose in upper case, special tokens, contractions and odd signs.
CASED_TEXTS = [
    "J\u030c", "a W\u030a b", "\u03aa\u0301", "x <|ENDOFTEXT|> y", "x <|endoftext|> y", "ΟΔΟΣ ΣΑΣ.",
    "Größe ßß%% STRASSE", "''ll 'dd 'tt's IT'S", "a×b÷c 12³ µº", "a\x1cb \x85 c\xa0d"]


def test_word_tokens_equal_the_library(spark, small_dir):
    texts = ODD_TEXTS + CASED_TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    flat, counts = WordTokens(tokenizer_file()).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_file())
    for got, text in zip(np.split(flat, np.cumsum(counts)[:-1]), texts):
        assert got.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def check(pieces, texts):
    plain = Tokenizer.from_file(tokenizer_file())
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.length == len(part) > 0 and p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(part.tobytes())
    for spans, totals in ((by_doc, {i: len(x) for i, x in enumerate(ids)}), (by_sequence, None)):
        for key, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == totals[key] if totals else at <= 2048 and at & at - 1 == 0
    assert len(by_doc) == len(ids)


def test_every_id_is_packed_once(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()]
    check(packed_sequences(spark, small_dir).collect(), texts)


def test_odd_rows(spark):
    table = docs(spark, ODD_TEXTS, curve="clash", tokens="clash")
    check(pack_documents(table, tokenizer_file()).collect(), ODD_TEXTS)
    assert pack_documents(docs(spark, []), tokenizer_file()).count() == 0
    twice = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert sum(r.length for r in pack_documents(twice, tokenizer_file()).collect()) == 6
