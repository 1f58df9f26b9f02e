"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

A document's fingerprint has a 64-bit majority vote over the hashes of all its
three-word shingles. Documents whose fingerprints differ in at most
`MAX_DISTANCE` bits are linked, and links lead from one document to the next.

The trees partition distinct fingerprints by Hamming distance. Fingerprints that
differ in at most three bits agree in at least one of four slices, so each slice
has a forest of its own, with one tree per value of the slice: distance 0 there.
In a tree, a shard with too many fingerprints is split at a vantage point, one of
its own: those within the median distance go to the inner shard, the others to
the outer one. By the triangle inequality, two linked fingerprints lie at most
three bits further from the vantage point than each other. Those that near the
boundary are therefore also looked up in the other shard, and no others need be.
Shards split until they are small, however many fingerprints a group of copies
holds. Each shard then compares its own fingerprints with all that it was sent.

A shard reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import written
from forecourt.operators.spatial import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
SLICES = MAX_DISTANCE + 1
SLICE_BITS = 64 // SLICES
#: A shard with more fingerprints of its own is split.
SHARD_SIZE = 4096

_BLOCK = 1 << 14


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number, 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[SHINGLE_WORDS - 1 :] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        hashes = [
            xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
            for s, e in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends)).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t or b"") for t in batch.column(1).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
        )


def _rooted(distinct: DataFrame) -> DataFrame:
    """Each fingerprint in the tree of each of its slices: shard, fingerprint, own.

    Shards are numbered like a heap: the children of shard s are 2s and 2s + 1.
    """
    mask = (1 << SLICE_BITS) - 1
    roots = [
        F.shiftrightunsigned("fingerprint", k * SLICE_BITS).bitwiseAND(F.lit(mask)) + F.lit((SLICES + k) << SLICE_BITS)
        for k in range(SLICES)
    ]
    return distinct.select(F.explode(F.array(*roots)).alias("shard"), "fingerprint", F.lit(True).alias("own"))


def _small_shards(members: DataFrame) -> DataFrame:
    """Split shards at vantage points until each has at most `SHARD_SIZE` fingerprints of its own."""
    finished = []
    while True:
        members = written(members, "fingerprint-shards")
        large = written(
            members.groupBy("shard")
            .agg(F.count_if("own").alias("n"), F.expr("min_by(fingerprint, hash(fingerprint)) filter (where own)").alias("vantage"))
            .where(F.col("n") > SHARD_SIZE)
            .drop("n"),
            "large-shards",
        )
        if large.isEmpty():
            break
        finished.append(members.join(large, "shard", "left_anti"))
        placed = members.join(large, "shard").withColumn(
            "distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        )
        # Both sides get fingerprints: the vantage point is at distance 0, the farthest one beyond the radius.
        radii = placed.where("own").groupBy("shard").agg(
            F.least(F.percentile_approx("distance", 0.5), F.max("distance") - 1).alias("radius")
        )
        inner, own = F.col("distance") <= F.col("radius"), F.col("own")
        # Near the boundary, an outer fingerprint visits the inner shard. An inner one need not visit
        # the outer shard as well, unless it is a visitor here, which has to meet both.
        to_inner = F.when(F.col("distance") <= F.col("radius") + MAX_DISTANCE, F.struct(2 * F.col("shard"), own & inner))
        to_outer = F.when(
            ~inner | (~own & (F.col("distance") > F.col("radius") - MAX_DISTANCE)),
            F.struct(2 * F.col("shard") + 1, own & ~inner),
        )
        members = (
            placed.join(radii, "shard")
            .select("fingerprint", F.explode(F.array_compact(F.array(to_inner, to_outer))).alias("to"))
            .select(F.col("to.col1").alias("shard"), "fingerprint", F.col("to.col2").alias("own"))
        )
    for part in finished:
        members = members.unionByName(part)
    return members


def linked(fingerprints: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each fingerprint the index of one it is linked with, directly or through others.

    Compares each fingerprint of `own` with all; a fingerprint that nothing links has its own index.
    """
    label = np.arange(len(fingerprints))
    for at in np.flatnonzero(own):
        near = np.bitwise_count(fingerprints ^ fingerprints[at]) <= MAX_DISTANCE
        found = np.unique(label[near])
        if len(found) > 1:
            renamed = np.arange(len(label))
            renamed[found] = found[0]
            label = renamed[label]
    return label


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and own flags of one shard after the other, from rows sorted by shard."""
    rest = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)]

    def cut(columns: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shards, prints, own = columns
        bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                yield prints[start:end], own[start:end]

    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        columns = [np.concatenate([old, c.astype(old.dtype)]) for old, c in zip(rest, new)]
        last = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
        yield from cut([c[:last] for c in columns])
        rest = [c[last:] for c in columns]
    yield from cut(rest)


def _shard_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for prints, own in _whole_shards(batches):
        label = linked(prints, own)
        moved = np.flatnonzero(label != np.arange(len(label)))
        if len(moved):
            ends = (prints[moved].view(np.int64), prints[label[moved]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["src", "dst"])


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    `docs` has doc_id and text; other columns are ignored. `component_id` is the
    least doc_id that links lead to, the document's own included. Texts without
    words (null, empty or blank) have fingerprint 0 and are linked like any other.
    Rows without doc_id keep their fingerprint, but have a null component_id and
    link nothing. Rows that share a doc_id are each linked by their own text.
    """
    signed = written(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            _fingerprints, "doc_id bigint, fingerprint bigint"
        ),
        "fingerprints",
    )
    distinct = written(
        signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints"
    )
    shards = _small_shards(_rooted(distinct)).repartition("shard").sortWithinPartitions("shard")
    links = connected_components(shards.mapInArrow(_shard_links, "src bigint, dst bigint").distinct())
    groups = distinct.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = written(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return signed.join(found, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
