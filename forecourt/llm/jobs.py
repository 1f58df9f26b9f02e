"""The operators applied to the whole tables of a data set folder.

Each function takes (spark, data_dir); `data_dir` holds documents, labels, pages
and embeddings as Parquet. Tokenizer files come from the folder TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    byte_bpe,
    fingerprint_trees,
    language_model,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_rules,
    secret_scan,
    vector_codes,
    vector_search,
    web_archive,
)
from forecourt.plans.workspace import new_workspace
from forecourt.sources.tables import read_table

#: The id that ends each packed document.
END_ID = 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def packed_pieces(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json").decode(), END_ID)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packed_pieces(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document; a source owns one repository per language."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository")
    )
    return secret_scan.scan_secrets(docs)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page."""
    return page_text.extract_text(read_table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.summarise(personal_data.find_personal_data(docs))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's byte-level BPE ids and of the text that they decode to."""
    found = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, and read every capture back."""
    folder = new_workspace(spark, "web-archive")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/archives")
    web_archive.write_index(spark, f"{folder}/archives", f"{folder}/index")
    return web_archive.read_all(spark, f"{folder}/archives", f"{folder}/index")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of each document and whether its language's limit keeps it."""
    return language_model.classify(read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of each document and whether the rules keep it."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"))


def group_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group that its near copies form."""
    return fingerprint_trees.group_by_fingerprint(read_table(spark, data_dir, "documents"))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector and what it loses."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))
