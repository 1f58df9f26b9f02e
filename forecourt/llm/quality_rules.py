"""Quality rules whose limits adapt to each language and source.

Every document is measured over its whole text. Mergeable quantile sketches of
the measures, one per language and source, give each group its own limits in
place of fixed cut-offs, and the documents are filtered by joining them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import texts, written
from forecourt.llm.word_hashes import shingle_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
REPEAT_WORDS = 3

#: A measure's limit lies this many times the distance between the median and an
#: upper quantile above that quantile. The margins only cover ties and rounding.
SPREADS = 4
UPPER = {"symbols": 0.75, "word_length": 0.75, "repeats": 0.9, "dup_lines": 0.9}
MARGINS = {"symbols": 0.1, "word_length": 0.5, "repeats": 0.02, "dup_lines": 0.05}
#: Most texts repeat nothing at all, so these limits come from the texts that do.
ONLY_ABOVE_ZERO = ("repeats", "dup_lines")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_WHITE = " \t\n\v\f\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measures(text: str) -> tuple[int, ...]:
    """The counts named in MEASURES for a whole text.

    Words are runs of characters other than space and tab to carriage return.
    Duplicate lines have a word and equal an earlier line. Repeated words stand
    in a window of three words that occurs more than once, first one included.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = word_hashes(text)
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    repeated = 0
    if len(words) >= REPEAT_WORDS:
        _, which, n = np.unique(shingle_hashes(words, REPEAT_WORDS), return_inverse=True, return_counts=True)
        again = np.concatenate((n[which] > 1, np.zeros(REPEAT_WORDS - 1, bool)))
        covered = again.copy()
        for k in range(1, REPEAT_WORDS):
            covered[k:] |= again[:-k]
        repeated = int(covered.sum())
    chars = int(np.count_nonzero(~_SPACE[data] & ((data & 0xC0) != 0x80)))
    return len(words), chars, int(_SYMBOL[data].sum()), len(lines), len(lines) - len(set(lines)), repeated


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the measures of each document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(text) for text in texts(batch.column(3))], np.int64).reshape(-1, len(MEASURES))
            columns = [*batch.columns[:3], *(pa.array(found[:, k]) for k in range(len(MEASURES)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "source", *MEASURES])

    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{m} bigint" for m in MEASURES)
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(run, schema)


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, base_failed, failed_rules and kept.

    `docs` has doc_id, text, lang and source; other columns are ignored. Texts
    of under 50 words, null and empty ones included, and texts of which more
    than half repeats fail at once. The others are held against the limits of
    their language and source, where null counts as a value. Limits come from
    the documents that didn't fail at once.
    """
    per_word = {"symbols": "n_symbols", "repeats": "n_repeat_words", "word_length": "word_chars"}
    rates = {name: F.col(c) / F.greatest("n_words", F.lit(1)) for name, c in per_word.items()}
    rates["dup_lines"] = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    rows = written(measured(docs).withColumns(rates).withColumn("base_failed", failed), "measures")
    sketched = {name: F.when(F.col(name) > 0, F.col(name)) if name in ONLY_ABOVE_ZERO else F.col(name) for name in rates}
    sketches = rows.where("not base_failed").groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(value).alias(name) for name, value in sketched.items()]
    )
    limits = sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[
        _limit(name).alias(f"most_{name}") for name in rates
    ])
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    over = F.filter(
        F.array(*[F.when(F.col(name) > F.col(f"most_{name}"), F.lit(name)) for name in rates]), lambda rule: rule.isNotNull()
    )
    return (
        rows.join(limits, same_group, "left")
        .withColumn("failed_rules", over)
        .select("doc_id", *MEASURES, "base_failed", "failed_rules", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))
    )


def _limit(name: str):
    """The limit from a group's sketch; null, which rejects nothing, if the sketch is empty."""
    middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, UPPER[name]))
    return F.when(F.kll_sketch_get_n_double(name) > 0, upper + SPREADS * (upper - middle) + MARGINS[name])
