"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every document becomes the set of its distinct five-word shingles, and the set
a signature of `COORDINATES` minimum hashes. Documents are posted under their
(coordinate, value) pairs; two sets of Jaccard similarity s agree on about a
share s of the coordinates, so the number of collisions tells near-duplicates
from the rest. Two signatures with at least `MIN_COLLISIONS` collisions share
one of any `COORDINATES - MIN_COLLISIONS + 1` pairs of each, so only that many
pairs per document, the rarest ones, are posted: a passage that many documents
share then fills no posting list. Pairs that pass the collision count are
confirmed on their full shingle sets.

Equal sets are one node. A posting list of n nodes gives n - 1 pairs with its
most central node, the hub, first. After that, only nodes unlike the hub meet
others of the list, and of those only the ones that share enough of what both
differ in from the hub. Nodes that links join already, over any number of hubs,
don't meet again, nor do those whose signatures can't collide often enough.

A similarity of 0.85 is missed with a chance of about one in 100,000 (fewer
than 42 of 64 collisions), a higher one practically never.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import release, texts, written
from forecourt.llm.word_hashes import shingle_hashes, word_hashes
from forecourt.operators.spatial import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 85
COORDINATES = 64
MIN_COLLISIONS = 42
#: Bits kept of each coordinate's value, to tell most of those that differ without the signature.
BITS = 4
#: Similar sets differ in at most this share of the sum of their sizes (and a rounding error).
_FAR = (100 - MIN_SIMILARITY_PCT) / (100 + MIN_SIMILARITY_PCT) + 1e-9

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 14


def shingle_set(text: str) -> np.ndarray:
    """The sorted distinct shingle hashes of a whole text."""
    return np.unique(shingle_hashes(word_hashes(text, lower=True), SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a non-empty set.

    The coordinate's number stands in the top six bits, so that values of
    different coordinates never meet.
    """
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        np.minimum(least, (_FACTORS[:, None] * shingles[at : at + _BLOCK]).min(axis=1), out=least)
    return (least >> np.uint64(6)) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(58))


def _fingerprint(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _bits(tokens: np.ndarray) -> np.ndarray:
    """`BITS` signed 64-bit numbers, each with one bit of every coordinate's value, taken after mixing."""
    mixed = tokens * np.uint64(0x9E3779B97F4A7C15)
    places = np.arange(63, 63 - BITS, -1, dtype=np.uint64)[:, None]
    return np.packbits(((mixed >> places) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64).ravel()


def _differing(a: str, b: str) -> Column:
    """How many coordinates are seen to differ by their bits; at most as many as do."""
    return F.bit_count(reduce(Column.bitwiseOR, [F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(BITS)]))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, tokens, bits = [], [], [], []
        for text in texts(batch.column(1)):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            prints.append(_fingerprint(shingles) if len(shingles) else None)
            signed = signature(shingles) if len(shingles) else None
            tokens.append(None if signed is None else signed.view(np.int64))
            bits.append(None if signed is None else _bits(signed))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(prints, pa.binary()),
                pa.array(tokens, pa.list_(pa.int64())),
                pa.array(bits, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "print", "tokens", "bits"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(text) for text in texts(batch.column(0))]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([_fingerprint(s) for s in found], pa.binary()),
                pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
            ],
            names=["print", "shingles"],
        )


def _postings(nodes: DataFrame) -> DataFrame:
    """(token, node, weight): the rarest tokens of each node that another node shares.

    A token of one node alone collides with nothing, but takes its place among
    the node's rarest. `weight` sums how often the node's tokens occur: the
    most central node of a group of copies has the largest.
    """
    each = nodes.select("node", F.explode("tokens").alias("token"))
    shared = each.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    ranked = each.join(shared, "token").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("n", "token"))).alias("rarest"), F.sum("n").alias("weight")
    )
    posted = F.size("rarest") + F.lit(1 - MIN_COLLISIONS)
    return ranked.where(posted > 0).select(
        "node", "weight", F.explode(F.slice("rarest", F.lit(1), posted)).alias("r")
    ).select(F.col("r.token").alias("token"), "node", "weight")


def _both_sides(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add a column of both nodes of each pair, as <column>_a and <column>_b."""
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) with enough collisions, compared on their full sets.

    Adds `similar`, `size` (of a's set) and `differences`: the shingles that only one side has.
    """
    collisions = F.size(F.array_intersect("tokens_a", "tokens_b"))
    likely = written(
        _both_sides(pairs, nodes, "tokens").where(collisions >= MIN_COLLISIONS).select("a", "b"), "similar-signatures"
    )
    needed = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct().join(nodes, "node")
    sets = (
        docs.join(needed.select("doc_id").distinct(), "doc_id")
        .select("text")
        .mapInArrow(_sets, "print binary, shingles array<bigint>")
        .join(needed.select("node", "print"), "print")
        .dropDuplicates(["node"])
    )
    sets = written(sets.select("node", "shingles"), "shingle-sets")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return _both_sides(likely, sets, "shingles").select(
        "a",
        "b",
        (100 * common >= MIN_SIMILARITY_PCT * union).alias("similar"),
        F.size("shingles_a").alias("size"),
        F.concat(
            F.array_except("shingles_a", "shingles_b"), F.array_except("shingles_b", "shingles_a")
        ).alias("differences"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    `docs` has doc_id and text; other columns are ignored. `component_id` is
    the least doc_id that links lead to, the document's own included, and the
    document with that id is kept. Documents without words (null, empty or
    blank text) have no shingles and no links. Rows without doc_id are linked
    with nothing, have a null component_id and are kept. Rows that share a
    doc_id are each classed by their own text.
    """
    docs = docs.select("doc_id", "text")
    signed = written(
        docs.mapInArrow(
            _signatures, "doc_id bigint, n_shingles bigint, print binary, tokens array<bigint>, bits array<bigint>"
        ),
        "signatures",
    )
    nodes = written(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("print")
        .agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"), F.first("bits").alias("bits"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )
    postings = written(_postings(nodes), "postings")
    hubs = postings.groupBy("token").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    stars = postings.join(hubs, "token").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    stars = written(_compared(stars.distinct(), nodes, docs), "compared-with-hubs")
    release(docs.sparkSession)
    links = stars.where("similar").select("a", "b")
    placed = written(_placed(nodes, links), "placed")
    release(docs.sparkSession)
    rest = _far_pairs(postings, hubs, placed, stars).union(_sharing_differences(stars, placed)).distinct()
    more = written(_compared(rest, nodes, docs).where("similar").select("a", "b"), "further-links")
    release(docs.sparkSession)
    links = links.union(more)
    graph = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    components = nodes.join(graph, "node", "left").select(
        "print", "doc_id", F.coalesce("component", "node").alias("component")
    )
    least = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = components.join(least, "component").select("print", "component_id")
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("print")).alias("print"))
        .join(found, "print", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _placed(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node with its signature bits and the component that the links so far put it in.

    Nodes of one component need not meet again.
    """
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return nodes.select("node", "bits").join(found, "node", "left").select(
        "node", "bits", F.coalesce("component", "node").alias("component")
    )


def _far_pairs(postings: DataFrame, hubs: DataFrame, placed: DataFrame, stars: DataFrame) -> DataFrame:
    """Pairs of a posting list with a node whose signature is unlike the hub's.

    Such nodes meet every node of another component, but for those whose bits
    alone show too few collisions.
    """
    near = stars.select(F.col("a").alias("node"), F.col("b").alias("hub"), F.lit(True).alias("near"))
    members = written(
        postings.join(hubs, "token")
        .join(near, ["node", "hub"], "left")
        .join(placed, "node")
        .select("token", "node", "bits", "component", (F.col("near").isNull() & (F.col("node") != F.col("hub"))).alias("far")),
        "members",
    )
    far = members.where("far").select(*[F.col(c).alias(f"far_{c}") for c in ("token", "node", "bits", "component")])
    met = members.join(
        far,
        (F.col("token") == F.col("far_token"))
        & (F.col("component") != F.col("far_component"))
        & (~F.col("far") | (F.col("node") < F.col("far_node")))
        & (_differing("bits", "far_bits") <= COORDINATES - MIN_COLLISIONS),
    )
    return met.select(F.col("far_node").alias("a"), F.col("node").alias("b"))


def _sharing_differences(stars: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs around one hub that may be similar although one of them isn't similar to the hub.

    The sets around a hub are told apart by their differences from a common
    centre: the hub's set, with every change that most of them share. Two sets
    with d and e differences, c of them common, differ in d + e - 2c shingles,
    and similar sets in at most `_FAR` of both sizes. So c has a least value, and
    the rarest of the common differences stands early enough in both lists,
    sorted by how often each occurs, for that many to follow. The smaller list
    needs only the first half of what the larger one does.

    Sets that are similar without a common difference are both similar to the
    set with the fewest differences, which therefore meets all others.
    """
    around = stars.join(stars.where("not similar").select("b").distinct(), "b").join(
        placed.select(F.col("node").alias("a"), "component"), "a"
    )
    around = written(around, "surroundings")
    sizes = around.groupBy("b").agg(F.count("*").alias("around"))
    usual = around.select("b", F.explode("differences").alias("shingle")).groupBy("b", "shingle").agg(F.count("*").alias("n"))
    usual = usual.join(sizes, "b").where("2 * n > around").groupBy("b").agg(F.collect_list("shingle").alias("usual"))
    around = around.join(usual, "b", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    around = around.withColumn(
        "differences", F.concat(F.array_except("differences", "usual"), F.array_except("usual", "differences"))
    ).drop("usual")
    around = written(around.withColumn("d", F.size("differences")), "differences")
    each = around.select("b", "a", F.explode("differences").alias("shingle"))
    often = each.groupBy("b", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = each.join(often, ["b", "shingle"]).groupBy("b", "a").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    )
    # Differences of one set alone are the rarest: they stand before the shared ones.
    posted = (
        around.drop("differences").join(ranked, ["b", "a"])
        .select("*", F.posexplode("shared").alias("k", "r"))
        .select("b", "a", "d", "size", "similar", "component", F.col("r.shingle").alias("shingle"), (F.size("shared") - F.col("k")).alias("left"))
        .where(F.col("d") - F.col("left") <= F.col("size") * (100 - MIN_SIMILARITY_PCT) / MIN_SIMILARITY_PCT)
    )
    smaller = posted.where(2 * (F.col("d") - F.col("left")) <= F.col("size") * (100 - MIN_SIMILARITY_PCT) / MIN_SIMILARITY_PCT)
    smaller = smaller.select("b", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("a", "d", "size", "similar", "component", "left")])
    least = F.col("d") + F.col("other_d") - _FAR * (F.col("size") + F.col("other_size"))
    met = posted.join(smaller, ["b", "shingle"]).where(
        (F.struct("other_d", "other_a") < F.struct("d", "a"))
        & (F.col("component") != F.col("other_component"))
        & ~(F.col("similar") & F.col("other_similar"))
        & (2 * F.least("left", "other_left") >= least)
    )
    fewest = around.groupBy("b").agg(F.min(F.struct("d", "a", "component")).alias("f"))
    central = around.join(fewest, "b").where("component <> f.component").select("a", F.col("f.a").alias("b"))
    return met.select("a", F.col("other_a").alias("b")).union(central)
