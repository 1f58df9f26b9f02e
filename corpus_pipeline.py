"""The training corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which `run`
writes as Parquet and reads again for the next stage. All but the last return
the columns of the documents table. Decisions are made by doc_id: rows without
one are never rejected, and rows that share one are kept or rejected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import jobs, language_model, near_duplicates, personal_data, quality_rules
from forecourt.llm.tables import release, written


def _without_rejected(docs: DataFrame, judged: DataFrame) -> DataFrame:
    return docs.join(judged.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too unlikely."""
    release(spark)
    return _without_rejected(docs, language_model.classify(docs, jobs.trusted_ids(spark, data_dir)))


def keep_well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-ridden documents."""
    release(spark)
    return _without_rejected(docs, quality_rules.apply_rules(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each repeated row."""
    release(spark)
    return _without_rejected(docs, near_duplicates.near_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in place of each span of it."""
    release(spark)
    redacted = personal_data.redact(personal_data.find_personal_data(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, every window with the corpus's mix of sources."""
    release(spark)
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_fluent),
    ("quality rules", keep_well_formed),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data set folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
