"""Secrets in texts, told apart by how many owners have them.

Assignments to names such as `password`, access keys and long hexadecimal
numbers always count as secrets. Further candidates, such as provider tokens,
signed web tokens and private keys, count only if they look live. For that, the
hashes of all candidates are counted over the corpus by distinct repositories
and owners: a value that several owners have is an example that people copy, a
value of one owner is likely a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.spans import count_of, find_spans, in_order, listed
from forecourt.llm.tables import written
from forecourt.sources.raw_zone import evaluate_once

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}"
#: Prefixes of common providers' tokens, and signed web tokens.
PROVIDER = r"(?<![A-Za-z0-9])(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza|eyJ[A-Za-z0-9_-]{8,}\.)[A-Za-z0-9_.-]{16,}"
#: What stands between the lines of a key, also of one quoted in code.
_BREAK = r"""(?:\\[nrt]|[\s\\"'+,>#*|])*+"""
#: A private key from its first line to its last one, or as far as it goes. Without a key, the first line alone.
PRIVATE = (
    r"-----BEGIN [A-Z\x20]{0,30}PRIVATE KEY-----"
    rf"(?:(?:{_BREAK}[A-Za-z-]{{2,40}}:\x20[^\n\r\\\"]{{1,200}})*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}})++"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]*+{_BREAK}(?:-----END [A-Z\x20]{{0,30}}PRIVATE KEY-----|\z))?)?"
)

KINDS = ("assign", "access", "hex")
MORE_KINDS = ("provider", "private")
MIN_ASSIGNED = 8
#: A value that more owners than this have is a copied example.
LIVE_OWNERS = 1


def _candidates(text: Column) -> Column:
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 1)
    return F.concat(
        F.filter(find_spans(text, "assign", ASSIGN, sign="[:=]"), lambda s: F.length(value(s)) >= MIN_ASSIGNED),
        find_spans(text, "access", ACCESS),
        find_spans(text, "hex", HEX),
        find_spans(text, "provider", PROVIDER),
        find_spans(text, "private", PRIVATE),
    )


def _hash(span: Column) -> Column:
    """The hash of the secret itself, without the name that it is assigned to or the way that a key is broken into lines."""
    key = F.regexp_replace(span["match"], r"-----END.*|\\[nrt]|[^A-Za-z0-9+/=]", "")
    secret = F.when(span["kind"] == "assign", F.regexp_extract(span["match"], ASSIGN, 1)).when(span["kind"] == "private", key)
    return F.sha2(secret.otherwise(span["match"]), 256)


def scan_secrets(docs: DataFrame, owner: str = "owner", repository: str = "repository") -> DataFrame:
    """One row per document: its secrets and how widely they are copied.

    `docs` has doc_id, text and the two given columns; others are ignored.
    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the listed spans
    of these kinds), spans (all, as kind:start:end), n_live and n_copied (spans
    of one owner, and of several). Null and empty texts have no spans. A null
    owner or repository counts as one of its own. Repeated rows give a row each.
    """
    found = written(
        evaluate_once(
            docs.select(
                "doc_id",
                F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                F.coalesce("text", F.lit("")).alias("text"),
            ),
            found=_candidates(F.col("text")),
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "owner",
            "repository",
            F.transform(
                "found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), _hash(s).alias("hash"))
            ).alias("found"),
        ),
        "secret-candidates",
    )
    each = found.select("row", "doc_id", "owner", "repository", F.inline("found"))
    spread = (
        each.groupBy("hash", "owner", "repository").agg(F.lit(1))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = F.col("owners") <= LIVE_OWNERS
    span = F.struct("start", "end", "kind", live.alias("live"), "repositories")
    judged = each.join(spread, "hash").where(F.col("kind").isin(*KINDS) | live)
    judged = judged.groupBy("row").agg(F.collect_list(span).alias("judged"))
    spans = F.coalesce("judged", F.array().cast("array<struct<start:int,end:int,kind:string,live:boolean,repositories:bigint>>"))
    base = F.filter("judged", lambda s: s["kind"].isin(*KINDS))
    return (
        found.select("row", "doc_id").join(judged, "row", "left").withColumn("judged", spans)
        .select(
            "doc_id",
            *[count_of(F.col("judged"), kind).alias(f"n_{kind}") for kind in KINDS],
            F.sha2(listed(in_order(base, KINDS)), 256).alias("base_sha256"),
            listed(in_order(F.col("judged"), KINDS + MORE_KINDS)).alias("spans"),
            F.size(F.filter("judged", lambda s: s["live"])).cast("long").alias("n_live"),
            F.size(F.filter("judged", lambda s: ~s["live"])).cast("long").alias("n_copied"),
        )
    )
