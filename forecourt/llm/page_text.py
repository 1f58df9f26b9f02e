"""The main text of web pages, by wrappers inferred for each host.

A page is a stream of tags and text slots. A host's wrapper is a regular
expression without unions that all its pages match: it starts as one page's
stream and is aligned with the others one by one. What repeats side by side
becomes a repeated group, what some pages lack becomes an optional group.
Pages reduce to their folded streams first, and a host has few different ones,
so only those are gathered by host, in two steps.

The wrapper tells which slots can hold the article. All pages are then read with
their host's wrapper; each page has its article in its own article or main
element, or else in all such slots.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import texts

#: Comments, elements whose content is no text, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|select|svg)\b[^>]*>.*?(?:</\1\s*>|$)|<!?(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
_ASIDE = frozenset("head nav header footer aside form button dialog menu iframe title".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu nav navbar navigation notice notices popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)
_MAIN = frozenset(("article", "main"))
_SHARDS = 16


def slots(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(open block elements, raw text) of each block of text, in page order.

    Elements with a telling class, id or role bear it as tag.name. A paragraph
    ends where the next block begins, closed or not.
    """
    path: list[str] = []
    text: list[str] = []
    at = 0
    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if not tag or tag in _INLINE:
            text.append(" " if tag == "br" else "")
            continue
        if any(t.strip() for t in text):
            yield tuple(path), "".join(text)
        text = []
        if path and path[-1].partition(".")[0] == "p" and not (closing and tag == "p"):
            path.pop()
        if closing:
            for k in range(len(path) - 1, -1, -1):
                if path[k].partition(".")[0] == tag:
                    del path[k:]
                    break
        elif tag not in _EMPTY and not m[4].rstrip().endswith("/"):
            names = {n.lower() for found in _NAMED.findall(m[4]) for n in re.split(r"[\s_-]+", "".join(found))}
            path.append(".".join([tag, *sorted(names & _ASIDE_NAMES)]))
    text.append(page[at:])
    if any(t.strip() for t in text):
        yield tuple(path), "".join(text)


def fold(stream: list) -> list:
    """Turn groups that repeat side by side into repeated groups: ["+", item, ...]."""
    size = 1
    while size <= len(stream) // 2:
        k, out = 0, []
        while k < len(stream):
            group, n = stream[k : k + size], 1
            while len(group) == size and stream[k + n * size : k + (n + 1) * size] == group:
                n += 1
            if n > 1:
                out.append(group[0] if size == 1 and group[0][0] == "+" else ["+", *group])
                k += n * size
            else:
                out.append(stream[k])
                k += 1
        stream, size = out, size + 1 if len(out) == len(stream) else 1
    return stream


def align(wrapper: list, stream: list) -> list:
    """The wrapper, generalised to match the stream too: what only one side has becomes optional."""
    bare = lambda item: item[1:] if item[0] == "?" else [item]
    once = lambda item: item[1:] if item[0] == "+" else [item]
    keys = [[json.dumps([once(x) for x in bare(i)]) for i in side] for side in (wrapper, stream)]
    out: list = []
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            for one, other in zip(wrapper[a:b], stream[c:d], strict=True):
                inner = max(bare(one), bare(other), key=lambda x: sum(i[0] == "+" for i in x))
                out += [["?", *inner]] if "?" in (one[0], other[0]) else inner
        else:
            out += [i if i[0] == "?" else ["?", i] for i in (*wrapper[a:b], *stream[c:d])]
    return out


def _slot_paths(wrapper: list) -> Iterator[str]:
    for item in wrapper:
        if item[0] in ("?", "+"):
            yield from _slot_paths(item[1:])
        else:
            yield item[1]


def article_slots(wrapper: list) -> tuple[set[str], set[str]]:
    """The paths of the wrapper's slots that can hold the article: those in an article or main element, and all.

    Slots inside menus, headers, footers, adverts and the like are left out.
    """
    def aside(path: str) -> bool:
        inner = re.split("/", path)
        first = next((k for k, e in enumerate(inner) if e.partition(".")[0] in _MAIN), len(inner))
        named = lambda e: "." in e or e.partition(".")[0] in _ASIDE
        return any(named(e) and not (k > first and e == "header") for k, e in enumerate(inner))

    left = {p for p in _slot_paths(wrapper) if not aside(p)}
    main = {p for p in left if any(e.partition(".")[0] in _MAIN for e in p.split("/"))}
    return main, left


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [json.dumps(fold([["#", "/".join(path)] for path, _ in slots(page)])) for page in texts(batch.column(1))]
        rows = pd.DataFrame({"host": texts(batch.column(0)), "stream": found}).drop_duplicates()
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper, *others = (json.loads(s) for s in sorted(rows["stream"].unique(), key=lambda s: (-len(s), s)))
    for stream in others:
        wrapper = fold(align(wrapper, stream))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "stream": [json.dumps(wrapper)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, stream): the wrapper of each host as JSON, from the columns host and html."""
    streams = pages.select("host", "html").mapInArrow(_streams, "host string, stream string").distinct()
    shard = F.pmod(F.xxhash64("stream"), F.lit(_SHARDS))
    partial = streams.groupBy("host", shard.alias("shard")).applyInPandas(_merged, "host string, stream string")
    return partial.groupBy("host").applyInPandas(_merged, "host string, stream string")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars.

    `pages` has page_id, url and html; other columns are ignored. Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by a line break. Pages without an article, null and empty
    ones included, have an empty text. Null and broken URLs share a host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[set[str], set[str]]] = {}
        for batch in batches:
            found = []
            for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if wrapper not in known:
                    known[wrapper] = article_slots(json.loads(wrapper))
                main, left = known[wrapper]
                slotted = (("/".join(path), text) for path, text in slots(page))
                blocks = [(path, " ".join(html.unescape(text).split())) for path, text in slotted if path in left]
                found.append("\n".join([b for path, b in blocks if b and path in main] or [b for _, b in blocks if b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return (
        pages.join(infer_wrappers(pages), "host")
        .select("page_id", "url", "html", "stream")
        .mapInArrow(read, "page_id bigint, url string, text string, n_chars bigint")
    )
