"""A Merkle manifest of a documents table, and the check of a copy against it.

Every row is a leaf. The leaves of a language, in order of doc_id, are hashed in
runs of `ARITY`, the resulting nodes likewise, until one node is left: the
language's subroot. The subroots form a last tree, whose node is the root. A
row's proof are the other nodes of its run on every level.

A superblock of `ARITY ** LOCAL_LEVELS` consecutive nodes is reduced in one task, so a tree of any size takes
a few passes, each over the tops of the last one's superblocks. On the way back,
every superblock is cogrouped with the nodes outside it that its proofs need.
One call then finishes its local levels, joins the proofs and folds the copy's
leaves up to the root. No row travels more than three times, and only as hashes.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tables import written

ARITY = 8
#: Levels that one task reduces.
LOCAL_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree string, index bigint, size bigint, hash string"
_OUTER = "tree string, index bigint, before array<string>, after array<string>, subroot string"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(columns: Mapping[str, Column]) -> Column:
    """The hash of a row's fields, each written with its length, null as a dash."""
    parts = []
    for name in FIELDS:
        text = columns[name].cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each tree from 0 in the given order: adds index and size.

    The rows are dealt out by ranges, so that no tree has to fit a task. Only the
    counts per range are summed up.
    """
    placed = written(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id()),
        "manifest-order",
    ).withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select(
        "tree",
        "range",
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return placed.join(ranges, ["tree", "range"]).withColumn("index", F.col("place") + F.col("shift")).drop(
        "place", "range", "shift"
    )


def _levels(hashes: list[str], size: int, local: int) -> list[list[str]]:
    """A superblock's nodes, level by level, from its own up to its top, in a tree of `size` nodes."""
    levels = [hashes]
    while size > 1 and len(levels) <= local:
        below, size = levels[-1], -(-size // ARITY)
        levels.append([_digest("".join(below[k : k + ARITY])) for k in range(0, len(below), ARITY)])
    return levels


def _siblings(level: list[str]) -> list[tuple[str, str]]:
    """The nodes before and after each node in its run, concatenated."""
    found = []
    for start in range(0, len(level), ARITY):
        run = level[start : start + ARITY]
        found += [("".join(run[:k]), "".join(run[k + 1 :])) for k in range(len(run))]
    return found


def _paths(block: pd.DataFrame, outer: pd.DataFrame, local: int) -> list[list[tuple[str, str]]]:
    """For each node of a sorted superblock its siblings on every level up to the root."""
    above = outer.iloc[0]
    around = [_siblings(level) for level in _levels(list(block["hash"]), int(block["size"].iloc[0]), local)[:-1]]
    paths = [list(zip(above["before"], above["after"]))]
    for level in reversed(around):
        paths = [[pair, *paths[k // ARITY]] for k, pair in enumerate(level)]
    return paths


def _top(block: pd.DataFrame, local: int) -> pd.DataFrame:
    block = block.sort_values("index")
    tree, index, size = block[["tree", "index", "size"]].iloc[0]
    top, width = _levels(list(block["hash"]), size, local)[-1][0], ARITY**local
    return pd.DataFrame({"tree": [tree], "index": [index // width], "size": [-(-size // width)], "hash": [top]})


def _outer_nodes(block: pd.DataFrame, outer: pd.DataFrame, local: int) -> pd.DataFrame:
    block = block.sort_values("index")
    paths = _paths(block, outer, local)
    return block[["tree", "index"]].assign(
        before=[[b for b, _ in p] for p in paths], after=[[a for _, a in p] for p in paths], subroot=outer["subroot"].iloc[0]
    )


def _proofs(block: pd.DataFrame, outer: pd.DataFrame, local: int) -> pd.DataFrame:
    block = block.sort_values("index")
    proofs, folded = [], []
    for node, path in zip(block["copied"], _paths(block, outer, local)):
        proofs.append(_digest("".join(before + after for before, after in path)))
        for before, after in path:
            node = _digest(before + node + after)
        folded.append(node)
    return pd.DataFrame(
        {
            "doc_id": block["doc_id"],
            "leaf": block["hash"],
            "subroot": outer["subroot"].iloc[0],
            "root": outer["root"].iloc[0],
            "proof_sha256": proofs,
            "folded_root": folded,
        }
    )


def _by_superblock(nodes: DataFrame, local: int):
    return nodes.groupBy("tree", F.floor(F.col("index") / ARITY**local).alias("superblock"))


def _tops(nodes: DataFrame, local: int) -> DataFrame:
    """The top node of each superblock, as the nodes of a smaller tree."""
    blocks = _by_superblock(nodes.select("tree", "index", "size", "hash"), local)
    return written(blocks.applyInPandas(lambda block: _top(block, local), _NODE), "manifest-nodes")


def _outer(nodes: DataFrame, local: int) -> DataFrame:
    """For each node the siblings above it, and its tree's last node."""
    if nodes.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return nodes.select("tree", "index", none.alias("before"), none.alias("after"), F.col("hash").alias("subroot"))
    above = _outer(_tops(nodes, local), local).groupBy("tree", F.col("index").alias("superblock"))
    joined = _by_superblock(nodes, local).cogroup(above)
    return written(joined.applyInPandas(lambda block, outer: _outer_nodes(block, outer, local), _OUTER), "manifest-outer-nodes")


def verify_copy(docs: DataFrame, copied: Mapping[str, str] | None = None, local_levels: int = LOCAL_LEVELS) -> DataFrame:
    """The manifest of `docs`, and whether each row of a copy belongs to it.

    `docs` has doc_id, source, lang, n_chars and text; other columns are ignored.
    `copied` names, for each field that the copy holds anew, the column with the
    copy's value; by default the rows are checked against themselves. `local_levels`
    sets how many levels one task reduces; it doesn't change the result.

    Returns doc_id, leaf, subroot, root, proof_sha256 (hash of the row's proof),
    folded_root (the root that the copy's leaf and the proof give) and verified.
    Null fields and empty texts are told apart. Rows without doc_id come first in
    their language, and rows that share one are ordered by their leaves, so equal
    rows may swap places without a change. An empty table has no rows and no root.
    """
    own = {name: F.col(name) for name in FIELDS}
    other = own | {name: F.col(column) for name, column in (copied or {}).items()}
    leaves = docs.select(
        # Null languages sort first and are told from empty ones.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        "doc_id",
        leaf_hash(own).alias("hash"),
        (leaf_hash(other) if copied else F.lit(None).cast("string")).alias("copied"),
    ).withColumn("copied", F.coalesce("copied", "hash"))
    leaves = written(_numbered(leaves, ["doc_id", "hash", "copied"]), "manifest-leaves")
    blocks = _outer(_tops(leaves, local_levels), local_levels)
    languages = _numbered(
        blocks.where(F.col("index") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("subroot").alias("hash")),
        ["language"],
    )
    languages = written(languages, "manifest-subroots")
    top = _outer(languages.select("tree", "index", "size", "hash"), local_levels).join(languages.select("index", "language"), "index")
    outer = blocks.join(
        top.select(
            F.col("language").alias("tree"), F.col("before").alias("b"), F.col("after").alias("a"), F.col("subroot").alias("root")
        ),
        "tree",
    ).select("tree", "index", F.concat("before", "b").alias("before"), F.concat("after", "a").alias("after"), "subroot", "root")
    joined = _by_superblock(leaves, local_levels).cogroup(outer.groupBy("tree", F.col("index").alias("superblock")))
    proved = joined.applyInPandas(
        lambda block, above: _proofs(block, above, local_levels),
        "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
