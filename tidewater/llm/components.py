"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored


def _links(a: str, b: str) -> list:
    return [F.least(a, b).alias("u"), F.greatest(a, b).alias("v")]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (bigint ``u``, ``v``) to the ``root`` of its component.

    Every node moves to its first neighbour in a hashed order, which merges neighbourhoods
    into single nodes; this repeats on the links that remain until none do. The hashed order
    keeps the number of passes logarithmic, long chains included. Each pass is a written
    table, and only the question whether links remain reaches the driver. A root is a label,
    not a node. Nodes linked to no other node are absent.
    """
    links = stored(edges.where("u <> v").select("u", "v").distinct(), "links")
    roots = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    roots = roots.withColumn("root", F.xxhash64("node"))
    left = links.select(*_links(F.xxhash64("u"), F.xxhash64("v"))).distinct()
    while not left.isEmpty():
        both = left.union(left.select("v", "u"))
        moves = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("to")), "moves")
        roots = stored(
            roots.join(moves, roots["root"] == moves["u"], "left").select("node", F.coalesce("to", "root").alias("root")),
            "roots",
        )
        moved = left.join(moves.withColumnRenamed("to", "a"), "u").join(
            moves.select(F.col("u").alias("v"), F.col("to").alias("b")), "v"
        )
        left = stored(moved.where("a <> b").select(*_links("a", "b")).distinct(), "links")
    return roots
