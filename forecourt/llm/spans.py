"""Positions of pattern matches in whole texts, with SQL functions alone.

Positions count characters (code points); ends are exclusive. The patterns must
not match the empty string. To stay linear on long texts they repeat single
characters, not groups, and begin only where a run of their characters begins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


SPAN = "struct<start:int,end:int,kind:string,match:string,before:string,after:string>"
#: Results are appended to arrays of at most this size, since each append copies its array.
BLOCK = 128


def scan(items: Column, first: Column, result_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The results of `step` along an array, each step given the state that the one before left.

    `step` takes (state, item) and returns (next state, result); `first` is the
    state at the start, `result_type` the SQL type of a result.
    """
    nothing = F.array().cast(f"array<{result_type}>")

    def add(done: Column, item: Column) -> Column:
        state, result = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["results"], F.array(result)).alias("results"))

    def over(whole: Column) -> Column:
        def add_block(done: Column, at: Column) -> Column:
            return F.aggregate(
                F.slice(whole, at + 1, F.lit(BLOCK)),
                F.struct(done["state"].alias("state"), nothing.alias("results")),
                add,
                lambda block: F.struct(
                    block["state"].alias("state"), F.concat(done["blocks"], F.array(block["results"])).alias("blocks")
                ),
            )

        start = F.struct(first.alias("state"), F.array().cast(f"array<array<{result_type}>>").alias("blocks"))
        starts = F.sequence(F.lit(0), F.size(whole), F.lit(BLOCK))
        return F.aggregate(starts, start, add_block, lambda done: F.flatten(done["blocks"]))

    # The array goes in as a lambda's argument, so that it is computed once and not for each block.
    return F.transform(F.array(items), over)[0]


def find_spans(text: Column, kind: str, pattern: str, context: int = 0, sign: str | None = None) -> Column:
    """Leftmost matches that don't overlap, as an array of (start, end, kind, match, before, after).

    `before` and `after` have up to `context` characters around the match, but
    none of the neighbouring matches. `sign` is a cheaper pattern that every
    match contains: texts without it aren't searched for the costly one.
    """
    searched = text if sign is None else F.when(text.rlike(sign), text).otherwise("")

    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        # The last piece, after the last match, meets a null match.
        pairs = F.zip_with(
            between, found, lambda b, m: F.struct(F.length(b).alias("gap"), F.right(b, F.lit(context)).alias("before"), m.alias("match"))
        )
        if context:
            following = F.transform(F.slice(between, F.lit(2), F.size(between)), lambda b: F.left(b, F.lit(context)))
        else:
            following = F.array().cast("array<string>")
        items = F.zip_with(pairs, following, lambda pair, after: F.struct(pair.alias("pair"), F.coalesce(after, F.lit("")).alias("after")))
        return scan(F.filter(items, lambda item: item["pair"]["match"].isNotNull()), F.lit(0), SPAN, place)

    def place(at: Column, item: Column) -> tuple[Column, Column]:
        pair = item["pair"]
        begin = at + pair["gap"]
        end = begin + F.length(pair["match"])
        return end, F.struct(
            begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
            pair["match"].alias("match"), pair["before"].alias("before"), item["after"].alias("after"),
        )

    # As a lambda's argument the matches are found once; only texts that have any are split.
    found = F.array(F.regexp_extract_all(searched, F.lit(pattern), F.lit(0)))
    return F.transform(found, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(F.array().cast(f"array<{SPAN}>")))[0]


def n_digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by kind in the given order, then by end."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return F.array_sort(keyed)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, _is(kind))).cast("long")


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind
