"""Mixture-controlled packing of tokenised documents into fixed-length sequences.

Documents queue by source. Deficit round-robin serves the queues window by
window: each window of `window_sequences` sequences takes from every queue its
target share of tokens, and the fraction of a token that a window can't give
is carried to the next, so that no queue is ever off its share by more than a
token. Because the carried deficits are known in closed form, a document's
place follows from the tokens before it in its queue alone. Partitions count
their tokens, the counts are summed up, and every document is then placed by
itself: no task sees a whole queue, and no window waits for the one before.

When a queue runs dry before the others, the rest keep their relative shares.
Documents are cut where windows or sequences end; every token is placed once,
and only the last sequence is padded.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tables import texts, written

SEQUENCE_TOKENS = 4096
WINDOW_SEQUENCES = 16
#: Words whose ids a worker remembers; it starts anew when they are more.
REMEMBERED_WORDS = 1_000_000

#: Separators that Python takes for white space and the tokenizers' patterns don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: How the tokenizer file parts words, and the same for lower-case Latin-1 words.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
_LATIN = "[!-~¡-ÿ]+"


class PartEncoder:
    """Merges the parts of Latin-1 words, many in one call.

    The vocabulary marks tokens that end a part. Here a zero byte, which no such
    word holds, stands for that mark, so that a plain byte-pair encoder does the
    merging and the marked tokens tell where each part ends.
    """

    def __init__(self, model: dict) -> None:
        import tiktoken

        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printed}))}
        suffix = model["end_of_word_suffix"]
        ranks, ends = {}, np.zeros(max(model["vocab"].values()) + 1, bool)
        for token, i in model["vocab"].items():
            stem = token.removesuffix(suffix)
            if all(c in byte_of for c in stem):
                ends[i] = stem != token
                ranks.setdefault(bytes(byte_of[c] for c in stem) + b"\0" * bool(ends[i]), i)
        self._ends = ends
        self._encoding = tiktoken.Encoding("parts", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> list[bytes]:
        ids = np.array(self._encoding.encode_ordinary("\0".join([*parts, ""])), "<u4")
        ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembered by word.

    For tokenizers that drop white space and never join what it parts. Where
    the file lower-cases words and parts them by `_PARTS`, new Latin-1 words are
    put together from their parts, which recur far more often than whole words
    with their capitals and punctuation do. The tokenizer itself encodes all others.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[str, bytes] = {}
        self._known_parts: dict[str, bytes] = {}
        added = [(t.content, i, t.special) for i, t in self._tokenizer.get_added_tokens_decoder().items()]
        self._mark, self._mark_id = next(((t, i) for t, i, special in added if special), (None, None))
        settings = json.loads(tokenizer_json)
        kinds = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        splits = [p.get("pattern") for p in (settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self._parts = self._latin = None
        if kinds == ["NFC", "Replace", "Lowercase"] and splits == [{"Regex": _PARTS}, None] and settings["model"]["end_of_word_suffix"]:
            self._parts = PartEncoder(settings["model"])
            unlike = "".join(f"(?!.*{re.escape(t)})" for t, _, _ in added)
            self._latin = re.compile(unlike + _LATIN).fullmatch

    def _encoded(self, parts: list[str]) -> list[bytes]:
        """Ids of each part. A special token between them allows one call for all."""
        if self._mark is None or any(self._mark in p for p in parts):
            found = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
            return [np.array(e.ids, "<u4").tobytes() for e in found]
        joined = self._tokenizer.encode(self._mark.join([*parts, ""]), add_special_tokens=False)
        ids = np.array(joined.ids, "<u4")
        ends = (4 * np.flatnonzero(ids == self._mark_id)).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends, strict=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        if self._parts:
            latin = list(filter(self._latin, words))
            parts = [_LATIN_PARTS.findall(w.lower()) for w in latin]
            new = list(set().union(*parts).difference(self._known_parts))
            self._known_parts.update(zip(new, self._parts.encode(new), strict=True))
            ids = self._known_parts.__getitem__
            self._known.update((w, b"".join(map(ids, each))) for w, each in zip(latin, parts, strict=True))
            words = words.difference(latin)
        if words:
            others = list(words)
            self._known.update(zip(others, self._encoded(others), strict=True))

    def encode(self, batch: list[str]) -> list[bytes]:
        for known in (self._known, self._known_parts):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        whole = [_SEPARATORS.search(text) for text in batch]
        words = [[] if w else text.split() for text, w in zip(batch, whole, strict=True)]
        self._learn(set().union(*words).difference(self._known))
        ids = self._known.__getitem__
        return [
            self._encoded([text])[0] if w else b"".join(map(ids, each))
            for text, w, each in zip(batch, whole, words, strict=True)
        ]


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """One row per document with its ids, and its place among its task's tokens of the same queue."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(tokenizer_json), np.array([end_id], "<u4").tobytes()
        block, before = TaskContext.get().partitionId(), Counter()
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                queues = texts(batch.column(1))
                ids = [x + end for x in tokenizer.encode(texts(batch.column(2)))]
                starts = []
                for queue, x in zip(queues, ids, strict=True):
                    starts.append(before[queue])
                    before[queue] += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(queues, pa.string()),
                        pa.array([block] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "queue", "block", "place", "doc_tokens", "ids"],
                )

    return docs.mapInArrow(run, "doc_id bigint, queue string, block int, place bigint, doc_tokens bigint, ids binary")


class Layout:
    """Where the tokens of each queue go.

    `tokens` has the size of each queue. `shares` gives relative target shares;
    without them each queue's share is its size, so all run dry together. A
    queue that `shares` leaves out or gives nothing is served after the others.
    """

    def __init__(self, tokens: Mapping[str, int], shares: Mapping[str, float] | None, window: int) -> None:
        self.window = window
        self._phases: dict[str, list[tuple[int, int, int, int, int, int]]] = {q: [] for q in tokens}
        left, start = {q: n for q, n in sorted(tokens.items()) if n}, 0
        while left:
            want = {q: Fraction(shares.get(q, 0) if shares else tokens[q]) for q in left}
            want = {q: w for q, w in want.items() if w > 0} or {q: Fraction(tokens[q]) for q in left}
            rounds = min(left[q] / w for q, w in want.items())
            served = {q: int(rounds * w) for q, w in want.items()}
            size, below = sum(served.values()), 0
            for q, n in served.items():
                if n:
                    self._phases[q].append((tokens[q] - left[q], n, below, size, start))
                below += n
                left[q] -= n
            left = {q: n for q, n in left.items() if n}
            start += size

    def runs(self, queue: str, at: int, length: int) -> Iterator[tuple[int, int]]:
        """(position in the packed stream, length) of a queue's tokens from `at` on."""
        phases, end = self._phases[queue], at + length
        k = bisect_right(phases, at, key=lambda p: p[0]) - 1
        while at < end:
            first, served, below, size, start = phases[k]
            due = lambda b: b * (below + served) // size - b * below // size
            w = (at - first) * size // (served * self.window)
            while due(min(w * self.window, size)) > at - first:
                w -= 1
            while due(min((w + 1) * self.window, size)) <= at - first:
                w += 1
            here, there = min(w * self.window, size), min((w + 1) * self.window, size)
            lower = there * below // size - here * below // size
            n = min(end, first + due(there)) - at
            yield start + here + lower + at - first - due(here), n
            at += n
            k += at == first + served


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    shares: Mapping[str, float] | None = None,
    queue: str = "source",
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    `docs` has doc_id, text and the queue column; other columns are ignored.
    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset. A document's ids end with `end_id`; a null or empty text has that id
    alone. A null queue is a queue of its own, shared with the empty name. Rows
    that repeat a document are packed each. No rows give no pieces.

    One number per queue comes to the driver; queues are the sources of a mix.
    """
    columns = [F.col(c).cast(t).alias(a) for c, t, a in (("doc_id", "long", "doc_id"), (queue, "string", "queue"), ("text", "string", "text"))]
    tokens = written(tokenized(docs.select(*columns), tokenizer_json, end_id), "tokens")
    blocks = tokens.groupBy("queue", "block").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(blocks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "blocks")
    totals = {r["queue"]: r["n"] for r in blocks.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    layout = Layout(totals, shares, sequence_tokens * window_sequences)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, name, at, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start = 0
                for place, length in layout.runs(name, at, n):
                    while length:
                        offset = place % sequence_tokens
                        piece = min(length, sequence_tokens - offset)
                        rows.append((doc, start, piece, ids[4 * start : 4 * (start + piece)], n, place // sequence_tokens, offset))
                        start, place, length = start + piece, place + piece, length - piece
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema(
        [(c, pa.binary() if c == "ids" else pa.int64()) for c in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
    )
    placed = tokens.join(blocks.select("queue", "block", "earlier"), ["queue", "block"]).select(
        "doc_id", "queue", (F.col("earlier") + F.col("place")).alias("at"), "doc_tokens", "ids"
    )
    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def sequences(pieces: DataFrame, pad_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences: sequence_id, ids (array, padded with `pad_id`) and the doc_id of each piece."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(parts), "<u4").astype(np.int32) for parts in batch.column(1).to_pylist()]
            padded = [np.pad(x, (0, sequence_tokens - len(x)), constant_values=pad_id) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(padded, pa.list_(pa.int32())), batch.column(2)], names=["sequence_id", "ids", "doc_ids"]
            )

    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("p"))
        .select("sequence_id", F.col("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"))
        .mapInArrow(joined, "sequence_id long, ids array<int>, doc_ids array<long>")
    )
