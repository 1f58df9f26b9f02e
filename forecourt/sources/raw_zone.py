"""Reading the raw zone: stored snapshot objects as JSON documents.

The raw zone is a set of objects with a key (`path`), a store time
(`modified_at`) and a body. Bodies are single-line JSON snapshots; a declared
schema replaces per-file inference, so a field that is missing or oddly shaped
in one object nulls that field instead of failing the object or the run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import SNAPSHOT_TYPE

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object.

    The object is followed by a number inside an array: text behind the object,
    or a second one, then makes the array invalid or longer than two. The text is
    only read through for this. Only a text with an apostrophe is parsed strictly as
    well, since the reading takes single quotes for double ones.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    strict = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    quoted = F.when(F.instr(text, "'") == 0, True).otherwise(strict)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & alone & quoted, F.lit(False))


def parse_snapshot(text: Column) -> Column:
    """Parse a snapshot document with the declared schema, keeping partial fields."""
    return F.from_json(text, SNAPSHOT_TYPE, {"mode": "PERMISSIVE"})


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions (such as a JSON parse) run once per row.

    The columns come out of a one-element outer generate. A condition on
    them cannot be moved below a generate that produces them, so the
    optimizer never copies the expressions into filters lower in the plan
    (inferred null checks of join keys, filters on derived dates), where the
    parse would run a second time. Conditions on the other columns still
    reach the scan.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline_outer(F.array(packed)))


def parse_objects(raw: DataFrame) -> DataFrame:
    """Every raw object with its body parsed once: path, modified_at, body, last_updated, stations, corrupt.

    `corrupt` is true when the body is not one JSON object.
    """
    parsed = evaluate_once(
        raw.select("path", "modified_at", "body"),
        _ok=is_json_object(F.col("body")),
        _doc=parse_snapshot(F.col("body")),
    )
    return parsed.select(
        "path",
        "modified_at",
        "body",
        F.when(F.col("_ok"), F.col("_doc.last_updated")).alias("last_updated"),
        F.when(F.col("_ok"), F.col("_doc.stations")).alias("stations"),
        (~F.col("_ok")).alias("corrupt"),
    )


def scan_raw_json(raw: DataFrame) -> DataFrame:
    """One parsed snapshot per non-empty raw object.

    Columns: path, modified_at, last_updated, stations, n_stations, corrupt.
    `corrupt` is true when the body is not one JSON object; `n_stations`
    counts null elements and is NULL when `stations` is absent or not an array.
    """
    return (
        parse_objects(raw.where(F.trim(F.col("body")) != ""))
        .drop("body")
        .withColumn(
            "n_stations",
            F.when(F.col("stations").isNotNull(), F.size("stations")).cast("int"),
        )
    )


def list_new_files(raw: DataFrame, after=EPOCH, until=None) -> DataFrame:
    """Objects stored in the window (after, until]; no upper bound when until is None."""
    cond = F.col("modified_at") > F.lit(after)
    if until is not None:
        cond = cond & (F.col("modified_at") <= F.lit(until))
    return raw.where(cond)


def read_raw_zone_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of stored objects as (path, modified_at, body).

    Every file below the folder is one object; its key is its file name and its
    store time the file's modification time.
    """
    return (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("body"),
        )
    )
