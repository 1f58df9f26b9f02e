"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

The codebooks are learnt from all vectors in whole numbers, so the same table gives
the same codes on any number of machines. The nearest entry is found by slicing
and intersecting bitmasks. Each dimension of a codebook is sorted, and every place
in that order carries the mask of the entries before it. A range of values is then
the difference of two masks, and the ranges around a vector, ANDed over all
dimensions, are the entries in a box around it. A first radius finds a near entry;
the box as wide as that entry is far holds the nearest one for certain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26

_ROWS = 1 << 9


class Codebook:
    """The entries of one part, with prefix masks over each sorted dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.values = np.take_along_axis(entries, order, axis=0)
        words = -(-len(entries) // 64)
        self.masks = np.zeros((entries.shape[1], len(entries) + 1, words), np.uint64)
        bits = np.uint64(1) << (order % 64).astype(np.uint64)
        for d in range(entries.shape[1]):
            single = np.zeros((len(entries), words), np.uint64)
            single[np.arange(len(entries)), order[:, d] // 64] = bits[:, d]
            self.masks[d, 1:] = np.bitwise_or.accumulate(single, axis=0)
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        apart = apart[apart > 0]
        #: Half the usual distance between entries.
        self.first_radius = int(np.sqrt(np.median(apart))) // 2 + 1 if len(apart) else 1

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries differ from each vector by at most its radius in every dimension."""
        masks = ~np.zeros((len(vectors), self.masks.shape[2]), np.uint64)
        for d in range(vectors.shape[1]):
            start = np.searchsorted(self.values[:, d], vectors[:, d] - radius, "left")
            end = np.searchsorted(self.values[:, d], vectors[:, d] + radius, "right")
            masks &= self.masks[d, end] ^ self.masks[d, start]
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].astype(bool)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector, the first of equally near ones, and its squared distance."""
        index, error = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), _ROWS):
            index[at : at + _ROWS], error[at : at + _ROWS] = self._nearest(vectors[at : at + _ROWS])
        return index, error

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = np.iinfo(np.int64).max
        distance = np.full((len(vectors), len(self.entries)), far)
        radius = np.full(len(vectors), self.first_radius, np.int64)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            todo = self.within(vectors[open_rows], radius[open_rows]) & (distance[open_rows] == far)
            row, entry = np.nonzero(todo)
            row = open_rows[row]
            distance[row, entry] = ((vectors[row] - self.entries[entry]) ** 2).sum(axis=1)
            best = distance[open_rows].min(axis=1)
            reach = np.where(best == far, 2 * radius[open_rows], np.ceil(np.sqrt(best.astype(float))).astype(np.int64) + 1)
            unsure = reach > radius[open_rows]
            radius[open_rows] = reach
            open_rows = open_rows[unsure]
        index = distance.argmin(axis=1)
        return index, distance[np.arange(len(vectors)), index]


def _parts(batch: pa.RecordBatch) -> list[np.ndarray]:
    vectors = batch.column("coordinates").flatten().to_numpy().reshape(batch.num_rows, PARTS, -1)
    return [vectors[:, p] for p in range(PARTS)]


def _sums(codebooks: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count and add up the vectors of each entry over all batches of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros_like(c.entries) for c in codebooks]
        counts = [np.zeros(len(c.entries), np.int64) for c in codebooks]
        for batch in batches:
            for part, codebook, total, count in zip(_parts(batch), codebooks, totals, counts):
                index, _ = codebook.nearest(part)
                np.add.at(total, index, part)
                count += np.bincount(index, minlength=len(count))
        for p, (total, count) in enumerate(zip(totals, counts)):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(used), p, np.int32)),
                    pa.array(used.astype(np.int32)),
                    pa.array(count[used]),
                    pa.array(list(total[used]), pa.list_(pa.int64())),
                ],
                names=["part", "entry", "n", "total"],
            )

    return run


def _codes(codebooks: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codebook.nearest(part) for part, codebook in zip(_parts(batch), codebooks)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(error for _, error in found)),
                ],
                names=["vec_id", "label", "code", "error"],
            )

    return run


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and coordinates in whole numbers, of vectors with finite components only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    limit = F.lit(LARGEST).cast("bigint")
    whole = F.transform("embedding", lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * SCALE))))
    return vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", "label", whole.alias("coordinates"))


def learn_codebooks(vectors: DataFrame, first: np.ndarray) -> list[np.ndarray]:
    """The codebooks after `ROUNDS` rounds over all whole-number vectors, starting from the vectors `first`.

    Only the codebooks' sums reach the driver, at most `PARTS * ENTRIES` rows a round.
    """
    books = [np.ascontiguousarray(part) for part in np.split(first, PARTS, axis=1)]
    width = books[0].shape[1]
    for _ in range(ROUNDS):
        sums = vectors.select("coordinates").mapInArrow(
            _sums([Codebook(b) for b in books]), "part int, entry int, n bigint, total array<bigint>"
        )
        added = [F.sum(F.col("total")[k]) for k in range(width)]
        for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*added).alias("total")).collect():
            books[row["part"]][row["entry"]] = np.array(row["total"]) // row["n"]
    return books


def compress(vectors: DataFrame) -> DataFrame:
    """One row per usable vector: vec_id, code, error, label_error and codebooks_sha256.

    `vectors` has vec_id, embedding and label; other columns are ignored. `code` has
    two hex digits per part, `error` is the squared distance between the vector and its
    entries, and `label_error` its sum over all vectors of the label, nulls being one
    label. Vectors that are null or empty or hold null or non-finite components get no
    row, nor do those of another length than the first. Repeated rows each count. The
    length has to be a multiple of `PARTS`.
    """
    whole = written(whole_vectors(vectors), "whole-vectors")
    first = whole.orderBy("vec_id", "coordinates").select("coordinates").limit(ENTRIES).collect()
    width = len(first[0][0]) if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    whole = whole.where(F.size("coordinates") == width)
    start = np.array([r[0] for r in first if len(r[0]) == width], np.int64).reshape(-1, width)
    books = learn_codebooks(whole, start) if first else []
    label = vectors.schema["label"].dataType.simpleString()
    coded = written(
        whole.mapInArrow(_codes([Codebook(b) for b in books]), f"vec_id bigint, label {label}, code string, error bigint"),
        "vector-codes",
    )
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    text = ",".join(str(x) for book in books for x in book.ravel())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256")
    )
