"""Exact deduplication of texts that stays even when one text fills a third of the corpus.

Equal texts are merged in three stages, each grouping on the whole normalised text next to
its digest: within an input partition, within a salted part of the digest's group, and over
all parts. A text repeated everywhere therefore reaches the last stage as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import documents

#: Runs of ASCII white space other than a lone space, which needs no replacement.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
SALTS = 64


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ")


def _merged(rows: DataFrame, first: Column, rest: Column) -> DataFrame:
    """One row per distinct ``content``: ``first`` merged by ``rest``, and the group's size."""
    salted = rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    parts = salted.groupBy("digest", "salt", "content").agg(first.alias("kept"), F.count("*").alias("size"))
    return parts.groupBy("digest", "content").agg(rest.alias("kept"), F.sum("size").alias("size"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: which copy of its text stays.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``keep_id`` (smallest doc_id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null
    texts are empty texts; repeated rows of one doc_id are all kept or all dropped; a null
    doc_id is never preferred. An empty table gives an empty result, and other columns are
    ignored.
    """
    rows = docs.select("doc_id", normal_text(F.col("text")).alias("content"))
    rows = rows.select("doc_id", "content", F.sha2("content", 256).alias("digest"))
    groups = _merged(rows, F.min("doc_id"), F.min("kept")).where("size > 1")
    groups = groups.select(
        "digest", F.col("kept").alias("keep_id"), F.col("size").alias("group_size"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("slot"),
    )
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("slot")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        rows.select("doc_id", "digest", slot)
        .join(groups, ["digest", "slot"], "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group of equal texts, with all its columns.

    Of repeated rows one stays. Null texts count as empty, and a row without a doc_id stays
    only if no copy has one.
    """
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.xxhash64("row.text")).alias("order")
    rows = docs.select(F.struct("*").alias("row"), normal_text(F.col("text")).alias("content"))
    rows = rows.select("content", F.sha2("content", 256).alias("digest"), F.struct(order, "row").alias("best"))
    merged = _merged(rows, F.min_by("best", "best.order"), F.min_by("kept", "kept.order"))
    return merged.select("kept.row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of the whole ``documents`` table."""
    return copy_groups(documents(spark, folder))
