"""Nearest vectors by collision counting on single projections.

Each block of vectors keeps one sorted array per random projection. A query
opens a window around its own value in every array and counts how often a
vector falls into the windows. Vectors that collide with the query in at least
`MIN_COLLISIONS` projections are verified with their exact cosine. The windows
widen together (virtual rehashing) until they reach `REACH` times as far as the
k-th best verified vector. A vector's projection differs from the query's by
about its distance, so whatever is nearer than that one has then collided too,
however many vectors a block has. Queries go to all blocks, and the best of each
block are merged.

Equal vectors are searched once and stand for all their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import written

PROJECTIONS = 48
MIN_COLLISIONS = 30
#: A window of this many distances to each side holds 80 % of a vector's projections;
#: fewer than MIN_COLLISIONS of PROJECTIONS are then inside once in about 700 vectors.
REACH = 1.2816
NARROWEST = 0.25
BLOCK_VECTORS = 16_384
QUERY_VECTORS = 1_024


class Block:
    """The sorted projections of up to BLOCK_VECTORS unit vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        lines = np.random.Generator(np.random.PCG64(11)).normal(size=(PROJECTIONS, vectors.shape[1]))
        self._lines, self._vectors = lines, vectors
        self._width = NARROWEST
        values = lines @ vectors.T
        self._order = np.argsort(values, axis=1)
        self._values = np.take_along_axis(values, self._order, axis=1)

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k best verified vectors."""
        n, at, width = len(self._vectors), self._lines @ query, self._width
        while True:
            windows = [(o, np.searchsorted(v, a - width), np.searchsorted(v, a + width, "right")) for o, v, a in zip(self._order, self._values, at, strict=True)]
            if 2 * sum(end - begin for _, begin, end in windows) < PROJECTIONS * n:
                collisions = np.bincount(np.concatenate([o[begin:end] for o, begin, end in windows]), minlength=n)
            else:  # fewer lie outside the windows, so those are counted
                outside = [part for o, begin, end in windows for part in (o[:begin], o[end:])]
                collisions = PROJECTIONS - np.bincount(np.concatenate(outside), minlength=n)
            found = np.flatnonzero(collisions >= MIN_COLLISIONS)
            if len(found) < min(n, k):
                width *= 1.2
                continue
            cosines = self._vectors[found] @ query
            best = np.argpartition(-cosines, min(n, k) - 1)[:k]
            best = best[np.argsort(-cosines[best], kind="stable")]
            needed = max(NARROWEST, REACH * np.sqrt(max(0.0, 2 - 2 * cosines[best[-1]])))
            if len(found) == n or width >= needed:
                break
            width = needed
        self._width = needed  # the next query likely needs a similar width
        return found[best], cosines[best]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a usable vector, under the hash of its numbers."""
    for batch in batches:
        rows = []
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
                data = (np.array(v, "<f8") + 0.0).tobytes()
                rows.append((i, hashlib.md5(data).digest(), data))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["id", "hash", "vector"])


def _in_chunks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Gather rows of (hash, vector) into rows of at most `size`, numbered by `name`."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[bytes, bytes]] = []
        for batch in batches:
            kept += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            while len(kept) >= size:
                yield one(kept[:size])
                kept = kept[size:]
        if kept:
            yield one(kept)

    def one(rows: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([[r[0] for r in rows]]), pa.array([[r[1] for r in rows]])], names=["hashes", "vectors"])

    chunks = vectors.select("hash", "vector").mapInArrow(gather, "hashes array<binary>, vectors array<binary>")
    return written(chunks.withColumn(name, F.monotonically_increasing_id()), name)


def _unit(vectors: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Unit vectors and their positions, by number of dimensions."""
    sizes = np.array([len(v) for v in vectors])
    found = {}
    for size in np.unique(sizes):
        where = np.flatnonzero(sizes == size)
        rows = np.frombuffer(b"".join(vectors[k] for k in where), "<f8").reshape(len(where), -1)
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        found[int(size)] = where, rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return found


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k nearest other rows of each query: query_id, rank (from 1), vec_id and score (cosine).

    `vectors` has vec_id and embedding; other columns are ignored. Queries are the
    rows whose vec_id is divisible by `every`. Of equal scores the smaller vec_id
    comes first. Rows without vec_id, and vectors that are null, empty, zero or
    hold a null or non-finite number, take no part. Vectors meet only those of
    as many dimensions. Repeated rows count as one.
    """
    rows = written(vectors.select("vec_id", "embedding").mapInArrow(_usable, "id bigint, hash binary, vector binary"), "vectors")
    ids = rows.select("hash", "id").distinct()
    # The smallest ids of each vector: first of each of many shares of its rows, then of all.
    few = lambda name: F.slice(F.array_sort(name), 1, k + 1)
    shares = ids.groupBy("hash", F.pmod(F.xxhash64("id"), F.lit(256))).agg(few(F.collect_list("id")).alias("ids"))
    copies = written(shares.groupBy("hash").agg(few(F.flatten(F.collect_list("ids"))).alias("ids")), "copies")
    distinct = rows.groupBy("hash").agg(F.first("vector").alias("vector"))
    asked = ids.where(F.col("id") % every == 0)
    n = -(-copies.count() // BLOCK_VECTORS) or 1
    blocks = _in_chunks(distinct.repartition(n), BLOCK_VECTORS, "block")
    queries = _in_chunks(distinct.join(asked.select("hash").distinct(), "hash", "left_semi"), QUERY_VECTORS, "queries")
    every_block = blocks.agg(F.collect_list("block").alias("b"))
    tasks = queries.select(F.col("hashes").alias("q_hashes"), F.col("vectors").alias("q_vectors")).join(every_block).withColumn("block", F.explode("b")).drop("b")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in whole.to_pylist():
                wanted, built, found = _unit(row["q_vectors"]), _unit(row["vectors"]), []
                for size in wanted.keys() & built.keys():
                    (asked_at, asks), (at, units) = wanted[size], built[size]
                    block = Block(units)
                    for q, query in zip(asked_at, asks, strict=True):
                        near, scores = block.nearest(query, k + 1)
                        found += [(row["q_hashes"][q], row["hashes"][at[p]], float(s)) for p, s in zip(near, scores, strict=True)]
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.float64()), strict=True)], names=["query", "hash", "score"])

    near = tasks.join(blocks, "block").select("q_hashes", "q_vectors", "hashes", "vectors").mapInArrow(search, "query binary, hash binary, score double")
    best = near.join(copies, "hash").groupBy("query").agg(
        F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("vec_id"))))).alias("near")
    )
    best = best.select(F.col("query").alias("hash"), F.slice(F.array_sort("near"), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return asked.join(best, "hash").select(F.col("id").alias("query_id"), F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.far")).alias("score")
    )
