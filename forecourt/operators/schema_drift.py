"""Which fields and value types the retailers' documents carry, and since when.

Documents have no known shape and any depth, which no fixed number of columns or
explodes can walk through. Each is read once in a task and reported as its distinct
(field, type) pairs; counting and dating them is left to Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.keys import retailer_from_path
from forecourt.sources.raw_zone import is_json_object

TYPE_NAMES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", tuple: "object"}


def field_types(text: str) -> set[tuple[str, str]]:
    """The path and type of every value below the top-level object; repeated names all count."""
    # Objects become tuples of pairs, which tells them from arrays and keeps repeated names.
    document = json.loads(text, object_pairs_hook=tuple, parse_int=float)
    found, todo = set(), [(name, value) for name, value in document]
    while todo:
        path, value = todo.pop()
        found.add((path, TYPE_NAMES[type(value)]))
        if isinstance(value, list):
            todo += [(f"{path}[]", item) for item in value]
        elif isinstance(value, tuple):
            todo += [(f"{path}.{name}", item) for name, item in value]
    return found


def _fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per object and distinct (field, type) pair."""
    for batch in batches:
        pairs = batch["body"].map(lambda text: list(field_types(text)))
        batch = batch.drop(columns="body").assign(pair=pairs).explode("pair").dropna(subset="pair")
        yield batch[["retailer", "modified_at"]].assign(field=batch["pair"].str[0], type=batch["pair"].str[1])


def feed_schema_drift(raw: DataFrame) -> DataFrame:
    """Per retailer, field and type: the number of objects with it, and when the first and last were stored."""
    objects = raw.where(is_json_object(F.col("body"))).select(retailer_from_path(F.col("path")).alias("retailer"), "modified_at", "body")
    fields = objects.mapInPandas(_fields, "retailer string, modified_at timestamp, field string, type string")
    return fields.groupBy("retailer", "field", "type").agg(
        F.count("*").alias("n_objects"), F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen")
    )


# Reference SQL (DuckDB), used by the tests.

FEED_SCHEMA_DRIFT_SQL = r"""
WITH objects AS (
  SELECT CASE WHEN regexp_matches(path, '^.*?_[a-z]+_[a-z]+_[0-9]') THEN regexp_extract(path, '^(.*?)_[a-z]+_[a-z]+_[0-9]', 1)
              ELSE path END AS retailer, path, modified_at, CAST(body AS JSON) AS body
  FROM raw_files WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
),
fields AS (
  SELECT DISTINCT retailer, o.path, modified_at, regexp_replace(substr(t.fullkey, 3), '\[[0-9]+\]', '[]', 'g') AS field,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS type
  FROM objects o, json_tree(o.body) t WHERE t.fullkey <> '$'
)
SELECT retailer, field, type, count(*) AS n_objects, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM fields GROUP BY retailer, field, type"""
