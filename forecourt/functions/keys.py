"""Retailer names, raw object keys and station ids derived from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.timeparse import utc_instant, parse_iso_stamp

# Host labels that end the retailer name in a feed URL.
RETAILER_STOP_LABELS = ("com", "co", "uk")
UNKNOWN_RETAILER = "unknown_retailer"

# Between retailer and stamp, a raw object key has an infix of two words.
INFIX_PATTERN = "_[a-z]+_[a-z]+_"
# The infix of a raw zone that has no object yet.
FIRST_INFIX = "_station_snapshot_"

# A raw object key: retailer, the infix, a yyyy-MM-ddTHH:mm:ss stamp, `.json`.
SNAPSHOT_KEY_PATTERN = (
    r"^(.*?)" + INFIX_PATTERN + r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\.json\z"
)


def stored_infix(raw: DataFrame) -> str:
    """The infix that the keys of a raw zone (path, ...) use, so that new keys match them.

    Only whole snapshot keys count, and the infix that most of them share wins, so
    that other objects of the zone can't change how new keys are written.
    """
    found = F.regexp_extract("path", f"^.*?({INFIX_PATTERN})[0-9]{{4}}-", 1)
    keys = raw.where(F.col("path").rlike(SNAPSHOT_KEY_PATTERN)).groupBy(found.alias("infix")).count()
    row = keys.orderBy(F.desc("count"), "infix").first()
    return row["infix"] if row else FIRST_INFIX


def url_host(url: Column) -> Column:
    """Text between the first `//` and the next `/`, port kept; NULL without `//`."""
    after = url.substr(F.instr(url, "//") + 2, F.length(url))
    return F.when(F.instr(url, "//") > 0, F.substring_index(after, "/", 1))


def retailer_from_url(url: Column) -> Column:
    """The host label before the first `com`, `co` or `uk` label.

    A match on the first label wraps round to the last label, as negative
    indexing does; no match gives `unknown_retailer`.
    """
    labels = F.split(url_host(url), r"\.")
    stop = F.array(*[F.lit(x) for x in RETAILER_STOP_LABELS])
    hit = F.array_position(F.transform(labels, lambda x: F.array_contains(stop, x)), True)
    return (
        F.when(url_host(url).isNull(), F.lit(None).cast("string"))
        .when(hit == 0, F.lit(UNKNOWN_RETAILER))
        .when(hit == 1, F.try_element_at(labels, F.lit(-1)))
        .otherwise(F.try_element_at(labels, (hit - 1).cast("int")))
    )


def snapshot_key(retailer: Column, stamp: Column, infix: str) -> Column:
    """`{retailer}{infix}{yyyy-MM-ddTHH:mm:ss}.json` for a normalised stamp."""
    return F.concat(retailer, F.lit(infix), F.regexp_replace(stamp, " ", "T"), F.lit(".json"))


def retailer_from_path(path: Column) -> Column:
    """The part of a raw object key before the infix, or the whole key."""
    before = f"^(.*?){INFIX_PATTERN}[0-9]"
    return F.when(path.rlike(before), F.regexp_extract(path, before, 1)).otherwise(path)


def key_retailer(path: Column) -> Column:
    """Retailer of a well-formed snapshot key with a real time, else NULL."""
    return F.when(key_time(path).isNotNull(), F.regexp_extract(path, SNAPSHOT_KEY_PATTERN, 1))


def key_time(path: Column) -> Column:
    """The stamp of a well-formed snapshot key read as a UTC instant, else NULL."""
    stamp = F.concat_ws(
        " ",
        F.regexp_extract(path, SNAPSHOT_KEY_PATTERN, 2),
        F.regexp_extract(path, SNAPSHOT_KEY_PATTERN, 3),
    )
    return F.when(path.rlike(SNAPSHOT_KEY_PATTERN), utc_instant(parse_iso_stamp(stamp)))


def site_id_from_url(url: Column) -> Column:
    """Text after the last `/`, query string included; `''` after a trailing `/`."""
    return F.substring_index(url, "/", -1)
