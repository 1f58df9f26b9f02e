"""JSON feed responses: acceptance, decoding, stamp normalisation and restamping.

Feeds are decoded on the executors with Spark's own JSON parser. A body is a
document when it is exactly one JSON object; its stamp is accepted only as a
real day-first time, which is rewritten as `yyyy-MM-dd HH:mm:ss` in the stored
document while every other field is kept as received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.keys import retailer_from_url, snapshot_key
from forecourt.functions.timeparse import normalize_timestamp
from forecourt.sources.raw_zone import evaluate_once, is_json_object

FEED = "feed"
PAGE = "page"


def feed_accepted(status: Column, error: Column) -> Column:
    """A feed fetch passes with no transport error and a status below 400."""
    return error.isNull() & status.isNotNull() & (status < 400)


def page_accepted(status: Column, error: Column) -> Column:
    """A page fetch passes only with no transport error and status exactly 200."""
    return error.isNull() & (status == 200)


def filter_responses(responses: DataFrame) -> DataFrame:
    """Keep the fetches each source kind accepts, every column unchanged."""
    status, error, kind = F.col("status"), F.col("error"), F.col("kind")
    ok = ((kind == FEED) & feed_accepted(status, error)) | (
        (kind == PAGE) & page_accepted(status, error)
    )
    return responses.where(F.coalesce(ok, F.lit(False)))


# A field name with its colon; a quote inside a string would have a backslash before it.
STAMP_NAME = r'(?<!\\)"last_updated"[ \t\r\n]*:[ \t\r\n]*'
JSON_STRING = r'"(?:[^"\\]|\\.)*+"'


def parse_feed_json(feeds: DataFrame) -> DataFrame:
    """Decode feed bodies: `doc_ok`, `last_updated_raw` and `n_stations`.

    `last_updated_raw` is set only when the top-level stamp is a JSON string;
    `n_stations` counts null elements and is NULL unless `stations` is an array.
    """
    # Only the two fields are read, so nothing in the others can fail the document.
    top = F.from_json(F.col("body"), "last_updated variant, stations array<string>")
    parsed = evaluate_once(feeds, _ok=is_json_object(F.col("body")), _top=top)
    ok, stamp, as_array = F.col("_ok"), F.col("_top.last_updated"), F.col("_top.stations")
    is_string = F.schema_of_variant(stamp) == "STRING"
    return parsed.withColumn("doc_ok", ok).withColumn(
        "last_updated_raw",
        F.when(ok & is_string, F.try_variant_get(stamp, "$", "string")),
    ).withColumn(
        "n_stations", F.when(ok & as_array.isNotNull(), F.size(as_array)).cast("int")
    ).drop("_ok", "_top")


def restamp_document(body: Column, stamp: Column) -> Column:
    """The body with only its top-level `last_updated` text replaced by `stamp`.

    Everything else stays as received, character by character. Nested fields of
    that name are told by the braces open before them: only the document's own is
    open before a top-level field.
    """
    pieces = F.split(body, STAMP_NAME)

    def opened(text: Column) -> Column:
        bare = F.regexp_replace(text, JSON_STRING, "")
        return F.length(F.regexp_replace(bare, r"[^{]", "")) - F.length(F.regexp_replace(bare, r"[^}]", ""))

    def add(done: Column, piece: Column) -> Column:
        value = F.when(done["depth"] == 1, F.regexp_replace(piece, "^" + JSON_STRING, "")).otherwise(piece)
        quoted = F.when(done["depth"] == 1, F.concat(F.lit('"'), stamp, F.lit('"'))).otherwise(F.lit(""))
        return F.struct(
            F.concat(done["text"], F.lit('"last_updated":'), quoted, value).alias("text"),
            (done["depth"] + opened(piece)).alias("depth"),
        )

    first = F.struct(pieces[0].alias("text"), opened(pieces[0]).alias("depth"))
    return F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), first, add, lambda done: done["text"])


def feed_candidates(responses: DataFrame, infix: str) -> DataFrame:
    """Usable feed fetches with retailer, normalised stamp, key (with `infix`) and document.

    A fetch is usable when it passes, its body is one JSON object and its
    top-level stamp is a real day-first time; `stations` is not checked.
    """
    feeds = filter_responses(responses.where(F.col("kind") == FEED))
    parsed = parse_feed_json(feeds).withColumn(
        "last_updated", normalize_timestamp(F.col("last_updated_raw"))
    )
    usable = parsed.where(F.col("doc_ok") & F.col("last_updated").isNotNull())
    return usable.withColumn("retailer", retailer_from_url(F.col("url"))).withColumn(
        "snapshot_key", snapshot_key(F.col("retailer"), F.col("last_updated"), infix)
    ).withColumn("document", restamp_document(F.col("body"), F.col("last_updated")))


def feed_reject_reason() -> Column:
    """First reason a feed fetch is rejected, NULL when usable; needs parsed columns."""
    return (
        F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(F.col("status").isNull() | (F.col("status") >= 400), F.lit("http_status"))
        .when(~F.col("doc_ok"), F.lit("bad_json"))
        .when(F.col("last_updated").isNull(), F.lit("bad_timestamp"))
    )


# Reference SQL (DuckDB) of the feed steps, used by the tests.

PASSING_FEEDS_WHERE_SQL = "kind = 'feed' AND error IS NULL AND status IS NOT NULL AND status < 400"

FILTER_RESPONSES_SQL = """
SELECT fetch_id, run_ts, source_pos, url, kind, retailer, brand, status, body, error
FROM responses
WHERE (""" + PASSING_FEEDS_WHERE_SQL + """)
   OR (kind = 'page' AND error IS NULL AND status = 200)"""

RETAILER_SQL = """CASE WHEN strpos({url}, '//') = 0 THEN NULL
  WHEN list_position(list_transform(string_split(split_part(split_part({url}, '//', 2), '/', 1), '.'),
                     lambda l: l IN ('com', 'co', 'uk')), true) IS NULL THEN 'unknown_retailer'
  WHEN list_position(list_transform(string_split(split_part(split_part({url}, '//', 2), '/', 1), '.'),
                     lambda l: l IN ('com', 'co', 'uk')), true) = 1
    THEN string_split(split_part(split_part({url}, '//', 2), '/', 1), '.')[-1]
  ELSE string_split(split_part(split_part({url}, '//', 2), '/', 1), '.')[
    list_position(list_transform(string_split(split_part(split_part({url}, '//', 2), '/', 1), '.'),
                  lambda l: l IN ('com', 'co', 'uk')), true) - 1] END"""

DAY_FIRST_SQL = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"

PARSED_FEEDS_SQL = """WITH valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS v
  FROM responses WHERE kind = 'feed'
),
objects AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
  FROM valid
),
parsed AS (
  SELECT * EXCLUDE (v, j),
    ok AS doc_ok,
    CASE WHEN json_type(json_extract(j, '$.last_updated')) = 'VARCHAR'
         THEN json_extract_string(j, '$.last_updated') END AS last_updated_raw,
    CASE WHEN json_type(json_extract(j, '$.stations')) = 'ARRAY'
         THEN CAST(json_array_length(json_extract(j, '$.stations')) AS INTEGER) END AS n_stations
  FROM objects
),
fields AS (
  SELECT *,
    CAST(regexp_extract(last_updated_raw, """ + DAY_FIRST_SQL + """, 1) AS INTEGER) AS d,
    CAST(regexp_extract(last_updated_raw, """ + DAY_FIRST_SQL + """, 2) AS INTEGER) AS mo,
    CAST(regexp_extract(last_updated_raw, """ + DAY_FIRST_SQL + """, 3) AS INTEGER) AS y,
    CAST(regexp_extract(last_updated_raw, """ + DAY_FIRST_SQL + """, 4) AS INTEGER) AS h,
    CAST(regexp_extract(last_updated_raw, """ + DAY_FIRST_SQL + """, 5) AS INTEGER) AS mi,
    CAST(regexp_extract(last_updated_raw, """ + DAY_FIRST_SQL + """, 6) AS INTEGER) AS s
  FROM parsed WHERE regexp_matches(coalesce(last_updated_raw, ''), """ + DAY_FIRST_SQL + """)
),
normalized AS (
  SELECT p.*, CASE WHEN f.h <= 23 AND f.mi <= 59 AND f.s <= 59
      AND TRY_CAST(printf('%04d-%02d-%02d', f.y, f.mo, f.d) AS DATE) IS NOT NULL
    THEN printf('%04d-%02d-%02d %02d:%02d:%02d', f.y, f.mo, f.d, f.h, f.mi, f.s) END AS normalized
  FROM parsed p LEFT JOIN fields f USING (fetch_id)
),
candidates AS (
  SELECT *, """ + RETAILER_SQL.format(url="url") + """ AS retailer_key,
    """ + RETAILER_SQL.format(url="url") + """ || (SELECT any_value(regexp_extract(path, '^.*?(_[a-z]+_[a-z]+_)[0-9]{4}-', 1)) FROM raw_files
       WHERE regexp_matches(path, '_[a-z]+_[a-z]+_[0-9]{4}-')) || replace(normalized, ' ', 'T') || '.json'
      AS snapshot_key
  FROM normalized
  WHERE """ + PASSING_FEEDS_WHERE_SQL + """ AND doc_ok AND normalized IS NOT NULL
)"""

PARSE_FEED_JSON_SQL = PARSED_FEEDS_SQL + """
SELECT fetch_id, doc_ok, last_updated_raw, n_stations FROM parsed
WHERE """ + PASSING_FEEDS_WHERE_SQL

NORMALIZE_TIMESTAMP_SQL = PARSED_FEEDS_SQL + """
SELECT fetch_id, last_updated_raw, normalized FROM normalized
WHERE """ + PASSING_FEEDS_WHERE_SQL + " AND doc_ok"

RETAILER_FROM_URL_SQL = (
    "SELECT source_pos, url, " + RETAILER_SQL.format(url="url") + " AS retailer_key FROM price_sources"
)

SNAPSHOT_KEY_SQL = PARSED_FEEDS_SQL + "\nSELECT fetch_id, snapshot_key FROM candidates"

SKIP_EXISTING_SNAPSHOTS_SQL = PARSED_FEEDS_SQL + """,
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_key ORDER BY run_ts, source_pos, fetch_id) AS rn
  FROM candidates WHERE snapshot_key NOT IN (SELECT path FROM raw_files)
)
SELECT snapshot_key, fetch_id FROM fresh WHERE rn = 1"""
