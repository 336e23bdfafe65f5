"""A Merkle manifest of a corpus: one root digest, and a proof for every document.

Every document is a leaf. Runs of eight neighbours are hashed into one node, level by level:
first within each language, in order of doc_id, up to the language's subroot, then over the
subroots. Whoever holds the root can check one document with the nodes beside its path alone.

A language's leaves are cut into superblocks a few levels high. The few nodes above superblocks
are built first. Then each superblock gets the outer nodes that its proofs need, and one grouped
task builds its inner nodes again, joins the proofs and folds leaves up to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import documents, stored

#: Nodes hashed into one, and levels within a superblock.
FAN, HEIGHT = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, or ``-`` where it is null."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``position`` in their tree, from 0, and the tree's ``total`` of rows.

    The rows are sorted over all tasks; only a count per task and tree is added up in order.
    """
    by = [tree, *order]
    numbered = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    numbered = stored(numbered, "manifest_rows").withColumn("part", F.shiftrightunsigned("at", 33))
    runs = numbered.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy(tree)
    before = F.sum("n").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(tree, "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"), F.sum("n").over(every).alias("total"))
    return numbered.join(runs, [tree, "part"]).withColumn("position", F.col("at") - F.col("shift")).drop("part", "at", "shift")


def _parents(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and all levels above them, each until its tree has one node.

    A level has ``tree``, ``position``, ``total``, ``digest`` and, above the first, the ``run`` of
    digests that the node was made from.
    """
    levels = [nodes]
    while not (left := levels[-1].where("total > 1")).isEmpty():
        run = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"].alias("run")
        place = F.expr(f"position div {FAN}").alias("position")
        total = F.expr(f"(total + {FAN - 1}) div {FAN}").alias("total")
        levels.append(stored(left.groupBy("tree", place, total).agg(run).withColumn("digest", F.sha2(F.array_join("run", ""), 256)), "manifest_nodes"))
    return levels


def _tops(levels: Sequence[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    found = levels[0].where("total = 1").select("tree", "digest")
    for level in levels[1:]:
        found = found.unionAll(level.where("total = 1").select("tree", "digest"))
    return found


def _outer_nodes(levels: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """For each node of the first level, what stands ``before`` and ``after`` its path, level by level.

    ``above`` gives the same for the last node of every tree, and columns that all its nodes keep.
    """
    found = None
    for i in reversed(range(len(levels))):
        ended = levels[i].where("total = 1").select("tree", "position").join(above, "tree")
        if found is not None:
            held = levels[i + 1].select("tree", "position", "run").join(found, ["tree", "position"])
            split = held.select("*", F.posexplode("run").alias("place", "digest"))
            beside = {
                "position": F.col("position") * FAN + F.col("place"),
                "before": F.concat(F.array(F.array_join(F.slice("run", F.lit(1), F.col("place")), "")), "before"),
                "after": F.concat(F.array(F.array_join(F.slice("run", F.col("place") + 2, F.lit(FAN)), "")), "after"),
            }
            ended = ended.unionByName(split.withColumns(beside).drop("run", "place", "digest"))
        found = ended
    return found


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _inner_nodes(leaves: Sequence[str], total: int, height: int) -> list[list[str]]:
    """The levels of one superblock of a tree with ``total`` leaves, from its leaves up."""
    levels = [list(leaves)]
    while len(levels) <= height and total > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        total = -(-total // FAN)
    return levels


def _block_roots(height: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("position"), FAN**height
        first = block.iloc[0]
        node = _inner_nodes(block["leaf"], first["total"], height)[-1][0]
        row = (first["tree"], first["position"] // size, -(-first["total"] // size), node)
        return pd.DataFrame([row], columns=["tree", "position", "total", "digest"])

    return run


def _prove(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proof and folded root of every leaf of a superblock; ``outer`` is one row."""
    block, beyond = block.sort_values("position"), outer.iloc[0]
    levels = _inner_nodes(block["leaf"], block["total"].iloc[0], height)
    before, after = list(beyond["before"]), list(beyond["after"])
    rest = ["".join(a + b for a, b in zip(before, after))]  # siblings from a node's level up
    sides: list[list[tuple[str, str]]] = []
    for level in reversed(levels[:-1]):
        runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
        sides.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        rest = [a + b + rest[i // FAN] for i, (a, b) in enumerate(sides[-1])]
    sides.reverse()
    folded = []
    for i, node in enumerate(block["changed"].where(block["changed"].notna(), block["leaf"])):
        for side in sides:
            node, i = _hash(side[i][0] + node + side[i][1]), i // FAN
        for a, b in zip(before, after):
            node = _hash(a + node + b)
        folded.append(node)
    found = {"subroot": beyond["subroot"], "root": beyond["root"], "proof_sha256": [_hash(x) for x in rest], "folded_root": folded}
    return block[["doc_id", "leaf"]].assign(**found)


def prove_documents(docs: DataFrame, changed: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per row of ``docs``: ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``changed`` is the leaf digest that each document is checked with, null for its own, as if the
    document had been received from elsewhere: ``folded_root`` is the root that this leaf and the
    siblings in its proof lead to, and ``verified`` says whether it is ``root``. ``proof_sha256``
    is the digest of those siblings. Documents are in order of doc_id, a missing one first, then
    of their leaves, so repeated rows are leaves of their own. Superblocks are
    ``height`` levels high, which changes no digest. A missing language comes first and
    is one of its own. An empty table gives an empty result; columns beyond ``FIELDS`` are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree")
    changed = F.lit(None) if changed is None else changed
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree, leaf_digest().alias("leaf"), changed.cast("string").alias("changed"))
    leaves = _placed(stored(leaves, "manifest_leaves"), "tree", ["doc_id", "leaf"])
    leaves = stored(leaves.withColumn("block", F.expr(f"position div {FAN**height}")), "manifest_places")
    groups = leaves.groupBy("tree", "block")
    roots = groups.applyInPandas(_block_roots(height), "tree string, position long, total long, digest string")
    levels = _parents(stored(roots, "manifest_nodes"))
    languages = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), "digest")
    languages = stored(_placed(languages, "tree", ["lang_tree"]), "manifest_languages")
    upper = _parents(languages.drop("lang_tree"))
    none = F.array().cast("array<string>")
    root = _tops(upper).select("tree", F.col("digest").alias("root"), none.alias("before"), none.alias("after"))
    above = _outer_nodes(upper, root).drop("tree").join(languages.drop("tree", "total"), "position")
    above = above.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "before", "after")
    outer = stored(_outer_nodes(levels, above).withColumnRenamed("position", "block"), "manifest_outer_nodes")
    proofs = groups.cogroup(outer.groupBy("tree", "block")).applyInPandas(lambda block, outer: _prove(block, outer, height), _PROOFS)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all ``documents``, about a third of which are received with their text in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate("text", capitals, capitals.lower())
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(text=lower))
    return prove_documents(documents(spark, folder), received)
