"""Bag union and union restricted to keys present on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are spread over.
SALTS = 16


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return a.unionByName(b)


def _with_key_in(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs in ``other``. The distinct keys are repeated once per salt, so
    the rows of a hot key meet them in several tasks."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    keys = other.select(F.col(key).alias("_k")).distinct().select("_k", salts)
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS))
    return rows.join(keys, (rows[key] == keys["_k"]) & (salt == keys["_salt"]), "left_semi")


def union_shared_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of both sides whose ``key`` occurs on both sides; duplicates are kept."""
    return _with_key_in(a, b, key).unionByName(_with_key_in(b, a, key))
