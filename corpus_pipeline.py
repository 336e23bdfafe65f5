"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables; its result is written and read again before the next stage starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.exact_copies import drop_copies
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import drop_poor_documents
from tidewater.llm.repeats import without_repeats
from tidewater.llm.simhash import drop_near_copies
from tidewater.llm.staging import documents, stored


def good_writing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier learnt from the folder's labels finds good and clean."""
    return drop_poor_documents(docs, folder)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that an earlier one holds."""
    return without_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_writing),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("passage dedup", distinct_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``.

    Returns the pieces of the packed sequences. Null and empty texts count as copies of each other,
    so at most one of them is left, and it becomes a lone end token. Of repeated rows one stays. An
    empty table gives no sequences. Every stage but the last keeps all columns of the documents.
    """
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
