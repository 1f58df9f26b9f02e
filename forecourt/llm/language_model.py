"""A quality filter by the perplexity of an interpolated modified Kneser-Ney model of words.

The model predicts each word of a text, and its end, from the word before it. It
is trained on all trusted text: word pairs are counted, and joins with the totals
of their first and second words turn the counts into discounted shares.

The negative log probability of a text is a sum over its words and word pairs:
each word costs what it costs as an unseen continuation and what it passes on as a
context, and each pair that the model knows gives back a gain. So documents are
scored by a join with the model, which neither side leaves as a whole: the grams of
many texts are packed together, each gram once with the texts that hold it, and
dealt with the model's entries over shards, whose sums are added up per document.
What moves is compressed, goes in turns, and is dropped before the next step, so
that the disk never holds much more than the documents take.

A document is rejected when its perplexity lies beyond the limit of its
language, taken from the quantiles of the trusted documents. For these, words and
pairs that no other trusted document holds count as unseen, as they would in new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tables import release, temporary, texts, written
from forecourt.llm.word_hashes import mixed, word_hashes

#: Stands before and after each text.
EDGE = 1
#: The limit of a language lies this many times the distance between the median
#: and the upper quantile above that quantile.
UPPER_QUANTILE = 0.95
SPREADS = 6
QUANTILE_ACCURACY = 10_000

#: Words and pairs have as many shards each. Within its shard, a gram is known by 32 bits of its hash.
SHARDS = 512
#: The model is joined with its words, and the texts with the model, one part after the other.
TURNS = 3
#: Texts are packed together up to about this many words, and at most this many texts.
_PACK_WORDS, _PACK_TEXTS = 1 << 20, 1 << 14
#: Words are hashed in stretches of about this many characters.
_STRETCH = 1 << 22

_PACKED = "shard int, pack long, grams binary, times binary, places binary, size int, ids array<bigint>, langs array<string>"
_SUMS = "pack long, ids array<bigint>, langs array<string>, costs binary, marks binary"
_COSTS = "doc_id bigint, lang string, length int, mark bigint, cost double, cost_as_new double"
_ZSTD = pa.Codec("zstd", 3)


def squeezed(values: np.ndarray) -> bytes:
    """The compressed bytes of an array, all first bytes before all second ones: these are more alike."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return data.nbytes.to_bytes(4, "little") + _ZSTD.compress(data, asbytes=True)


def opened(data: bytes, dtype: type) -> np.ndarray:
    plain = _ZSTD.decompress(data[4:], int.from_bytes(data[:4], "little"), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _squeezed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [squeezed(np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)) if t else None for t in texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], names=["doc_id", "text"])


def _opened_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [t and opened(t, np.uint8).tobytes().decode("utf-8", "surrogatepass") for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(data, pa.string())], names=["text"])


def word_ids(text: str) -> np.ndarray:
    """A 32-bit number per word of the whole text, with the edge before the first."""
    found, at = [np.array([EDGE], np.int64)], 0
    while at < len(text):
        end = at + _STRETCH
        if end < len(text):
            end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
        found.append(np.maximum(word_hashes(text[at:end]) >> np.uint64(32), EDGE + 1).astype(np.int64))
        at = end
    return np.concatenate(found)


def pairs(words: np.ndarray) -> np.ndarray:
    """Each word, the edge included, with the next one; the edge also follows the last."""
    return words << 32 | np.append(words[1:], EDGE)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counts() -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    held, size = [], 0
    for batch in batches:
        for text in texts(batch.column(0)):
            held.append(pairs(word_ids(text)))
            size += len(held[-1])
            if size >= 2 * _PACK_WORDS:
                yield counts()
                held, size = [], 0
    if held:
        yield counts()


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What to take off each count `n` of one, of two, and of more.

    They follow from how many grams occur once to four times.
    """
    seen = {r["n"]: r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n1, n2, n3, n4 = (max(1, seen.get(k, 0)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _taken_off(discounts: tuple[float, float, float]) -> Column:
    one, two, more = discounts
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def train(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The model of the column text: its words and pairs, packed by shard, and what an unknown word costs.

    A word's value is what it costs where its pairs are unseen, a pair's what is saved
    where it is known. With them stands how often they occur.
    """
    first, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    found = trusted.select("text").mapInArrow(_counted, "pair long, n long").withColumn("first", first)
    counts = found.repartition("first").groupBy("first", "pair").agg(F.sum("n").alias("n"))
    # All pairs of a first word are in one place here, so its totals need no join.
    context = Window.partitionBy("first")
    seen = [F.count_if(F.col("n") == k).over(context).alias(f"n{k}") for k in (1, 2)]
    counts = counts.select("pair", "n", *seen, F.count("*").over(context).alias("followers"), F.sum("n").over(context).alias("total"))
    with temporary(counts, "word-pairs") as counted:
        release(trusted.sparkSession)
        less = _discounts(counted)
        more = F.col("followers") - F.col("n1") - F.col("n2")
        spared = F.col("n1") * less[0] + F.col("n2") * less[1] + more * less[2]
        known = counted.select("pair", first.alias("first"), second.alias("second"), "n", "total", spared.alias("spared"))
        contexts = known.groupBy(F.col("first").alias("word")).agg(F.any_value("total").alias("total"), F.any_value("spared").alias("spared"))
        # As a continuation, a word counts once for each word that it follows.
        with temporary(known.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("n")), "word-continuations") as ends:
            less_ends = _taken_off(_discounts(ends))
            whole = ends.agg(F.sum("n").alias("n"), F.sum(less_ends).alias("spared"), F.count("*").alias("words")).first()
            unknown = (whole["spared"] or 1) / (whole["n"] or 1) / (whole["words"] + 1)
            share = (F.col("n") - less_ends) / F.lit(whole["n"] or 1) + F.lit(unknown)
            # Every word is followed by another or by the edge, and so is a context too.
            words = written(ends.select("word", share.alias("share")).join(contexts, "word"), "word-shares")
        cost = -F.log("share") - F.log(F.col("spared") / F.col("total"))
        costs = words.select("word", F.col("total").alias("n"), cost.cast("float").alias("value"))
        model = written(costs.mapInArrow(_packed_model(0), _PACKED), "language-model")
        shares = words.select(F.col("word").alias("second"), F.col("share").cast("float"))
        saved = F.log1p((F.col("n") - _taken_off(less)) / F.col("spared") / F.col("share"))
        for turn in range(TURNS):
            release(trusted.sparkSession)
            part = known.where(F.pmod("second", F.lit(TURNS)) == turn).select("pair", "second", "n", F.col("spared").cast("float"))
            gains = part.join(shares.hint("merge"), "second").select("pair", "n", (-saved).cast("float").alias("value"))
            model = model.union(written(gains.mapInArrow(_packed_model(1), _PACKED), "language-model"))
    return model, float(-np.log(unknown))


def _hashed(grams: np.ndarray, kind: int) -> np.ndarray:
    return mixed(grams.astype(np.uint64) + np.uint64(kind))


def _by_shard(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the hashes by shard and value, their 32-bit forms in it, and where each shard begins and the last ends."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.searchsorted(hashes >> np.uint64(55), np.arange(SHARDS + 1, dtype=np.uint64))
    return order, (hashes >> np.uint64(23)).astype(np.uint32), starts


def _steps(rising: np.ndarray) -> bytes:
    """Steps between values are mostly small, and so compress well."""
    return squeezed(np.diff(rising, prepend=rising.dtype.type(0)))


def _values(steps: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(opened(steps, dtype), dtype=dtype)


def _packed_model(kind: int):
    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        gram, n, value = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        order, hashes, starts = _by_shard(_hashed(gram, kind))
        n, value = np.minimum(n[order], 2**31 - 1).astype(np.int32), value[order]
        return _rows(
            [
                (2 * k + kind, -1, _steps(hashes[a:b]), squeezed(n[a:b]), squeezed(value[a:b]), 0, None, None)
                for k, (a, b) in enumerate(zip(starts[:-1], starts[1:]))
                if b > a
            ]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _PACK_WORDS:
                yield packed(held)
                held = []
        if any(b.num_rows for b in held):
            yield packed(held)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 3, pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string())]
    names = [column.split()[0] for column in _PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _packed_texts(turn: int):
    """The grams of many texts by shard, each once, with how often it occurs and in which texts; and one row that lists the texts.

    Only every `TURNS`-th shard has its turn.
    """

    def packed(pack: int, held: list[np.ndarray], ids: list, langs: list, empty: list[bool]) -> pa.RecordBatch:
        lengths = np.array([len(w) for w in held], np.int32)
        place = np.repeat(np.arange(len(held), dtype=np.uint16), lengths)
        hashed = [_hashed(np.concatenate(held), 0), _hashed(np.concatenate([pairs(w) for w in held]), 1)]
        # Texts with the same pairs have the same mark.
        marks = np.add.reduceat(hashed[1], np.cumsum(lengths) - lengths)
        listed = np.where(empty, 0, lengths).astype(np.int32).tobytes()
        # Negative shards hold no grams, and spread these rows over the tasks.
        rows = [(-1 - pack % 997, pack, listed, marks.tobytes(), None, len(held), ids, langs)]
        for kind, hashes in enumerate(hashed):
            due = (hashes >> np.uint64(55)) % np.uint64(TURNS) == turn
            order, hashes, starts = _by_shard(hashes[due])
            places = place[due][order]
            for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                if b > a:
                    first = np.flatnonzero(np.concatenate(([True], hashes[a + 1 : b] != hashes[a : b - 1])))
                    times = np.diff(np.append(first, b - a)).astype(np.int32)
                    rows.append((2 * k + kind, pack, _steps(hashes[a:b][first]), squeezed(times), _steps(places[a:b]), len(held), None, None))
        return _rows(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, size, held, ids, langs, empty = TaskContext.get().partitionId() << 32, 0, [], [], [], []
        for batch in batches:
            for doc_id, lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch.column(2))):
                held.append(word_ids(text))
                ids.append(doc_id)
                langs.append(lang)
                empty.append(not text)
                size += len(held[-1])
                if size >= _PACK_WORDS or len(held) == _PACK_TEXTS:
                    yield packed(pack, held, ids, langs, empty)
                    pack, size, held, ids, langs, empty = pack + 1, 0, [], [], [], []
        if held:
            yield packed(pack, held, ids, langs, empty)

    return run


def _costs(model: tuple, grams: np.ndarray, times: np.ndarray, places: np.ndarray, size: int, unseen: float) -> np.ndarray:
    """Per text, the sum of its grams' values, and the same with grams unseen that occur in no other trusted text."""
    known, n, value = model
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    hit = known[at] == grams
    n, value = np.where(hit, n[at], 0), np.where(hit, value[at], unseen)
    gram = np.repeat(np.arange(len(grams)), times)
    first = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (places[1:] != places[:-1]))))
    own = np.diff(np.append(first, len(gram)))
    gram, places = gram[first], places[first]
    alone = np.where(n[gram] <= own, unseen, value[gram])
    return np.stack([np.bincount(places, own * v, size) for v in (value[gram], alone)])


def _summed(unknown: float):
    """Sum what each shard's model says of each text. Rows come by shard, the model's first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, shard, parts, model = {}, None, [], None
        names = [column.split()[0] for column in _SUMS.split(", ")]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.binary(), pa.binary()]

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                unseen = 0.0 if row["shard"] % 2 else unknown
                if row["shard"] < 0:
                    yield rows([(row["pack"], row["ids"], row["langs"], row["grams"], row["times"])])
                    continue
                if row["shard"] != shard:
                    shard, model = row["shard"], None
                    parts = [(np.zeros(1, np.uint32), np.zeros(1, np.int32), np.full(1, unseen, np.float32))]
                grams, times = _values(row["grams"], np.uint32), opened(row["times"], np.int32)
                if row["pack"] < 0:
                    parts.append((grams, times, opened(row["places"], np.float32)))
                    continue
                if model is None:
                    model = [np.concatenate(column) for column in zip(*parts)]
                    order = np.argsort(model[0], kind="stable")
                    model = tuple(c[order] for c in model)
                places = _values(row["places"], np.uint16)
                costs = _costs(model, grams, times, places, row["size"], unseen)
                if row["pack"] in sums:
                    sums[row["pack"]] += costs
                else:
                    sums[row["pack"]] = costs.astype(np.float32)
        for pack, costs in sums.items():
            yield rows([(pack, None, None, costs.tobytes(), None)])

    return run


def _costs_of_texts(found: pa.Table) -> pa.Table:
    rows = found.to_pylist()
    listed = next(r for r in rows if r["ids"] is not None)
    costs = np.zeros((2, len(listed["ids"])))
    for r in rows:
        if r["ids"] is None:
            costs += np.frombuffer(r["costs"], np.float32).reshape(2, -1)
    lengths, marks = np.frombuffer(listed["costs"], np.int32), np.frombuffer(listed["marks"], np.int64)
    columns = [pa.array(listed["ids"], pa.int64()), pa.array(listed["langs"], pa.string()), *map(pa.array, (lengths, marks, *costs))]
    return pa.table(columns, names=[column.split()[0] for column in _COSTS.split(", ")])


def perplexities(docs: DataFrame, model: tuple[DataFrame, float]) -> DataFrame:
    """doc_id, lang, `perplexity` over the whole text, and `as_new`; both null for null and empty texts.

    `as_new` is the perplexity of a trusted text if what only this one holds were unseen.
    """
    entries, unknown = model
    docs, turns = docs.select(F.col("doc_id").cast("long"), "lang", "text"), []
    for turn in range(TURNS):
        release(docs.sparkSession)
        due = entries.where(F.pmod(F.shiftright("shard", 1), F.lit(TURNS)) == turn)
        dealt = docs.mapInArrow(_packed_texts(turn), _PACKED).union(due).repartition("shard").sortWithinPartitions("shard", "pack")
        costs = dealt.mapInArrow(_summed(unknown), _SUMS).groupBy("pack").applyInArrow(_costs_of_texts, _COSTS)
        turns.append(written(costs, "text-costs"))
    # Rows that share all of these cost the same, so the mean of each turn's rows is the cost of one.
    copies = (F.count("*") / TURNS).cast("int")
    together = reduce(DataFrame.union, turns).groupBy("doc_id", "lang", "length", "mark").agg(
        copies.alias("copies"), *[(TURNS * F.avg(c)).alias(c) for c in ("cost", "cost_as_new")]
    )
    each = together.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    perplexity = [F.when(F.col("length") > 0, F.exp(F.col(c) / F.col("length"))) for c in ("cost", "cost_as_new")]
    return each.select("doc_id", "lang", perplexity[0].alias("perplexity"), perplexity[1].alias("as_new"))


def classify(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, perplexity, most (its language's limit) and kept.

    `docs` has doc_id, text and lang, `trusted_ids` the doc_id of trusted
    documents; other columns are ignored. A document without text is rejected.
    A null language is one of its own. A language without trusted documents
    takes the limit of all trusted documents; without any, all texts are kept.
    """
    docs = docs.select("doc_id", "lang", "text")
    trusted_ids = trusted_ids.select("doc_id").distinct()
    moved = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_squeezed_texts, "doc_id long, text binary")
    with temporary(moved.join(trusted_ids.hint("merge"), "doc_id", "left_semi").select("text"), "trusted-texts") as trusted:
        release(docs.sparkSession)
        model = train(trusted.mapInArrow(_opened_texts, "text string"))
    scored = written(perplexities(docs, model), "perplexities")
    release(docs.sparkSession)
    quantiles = F.percentile_approx("as_new", [0.5, UPPER_QUANTILE], QUANTILE_ACCURACY)
    limit = quantiles[1] + SPREADS * (quantiles[1] - quantiles[0])
    known = scored.join(trusted_ids, "doc_id", "left_semi")
    by_language = known.groupBy(F.col("lang").alias("language")).agg(limit.alias("own"))
    return (
        scored.join(by_language, F.col("lang").eqNullSafe(F.col("language")), "left")
        .join(known.agg(limit.alias("general")))
        .select("doc_id", "lang", "perplexity", F.coalesce("own", "general").alias("most"))
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("most"), F.col("perplexity").isNotNull()))
    )
