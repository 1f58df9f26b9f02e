"""Column functions that clean text and read numbers out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or scientific decimal number, as JSON and the feeds write them.
SCIENTIFIC_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal number without exponent, as store pages print prices and coordinates.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


# The characters that count as surrounding white space around a number.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, new line, CR, FF, VT)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def lenient_double(col: Column, pattern: str = SCIENTIFIC_NUMBER) -> Column:
    """Text to double when, once stripped, it is a number; NULL otherwise.

    Never fails, whatever the session's ANSI setting, so one odd value cannot
    abort a whole load.
    """
    text = strip_space(col)
    return F.when(text.rlike(pattern), text.try_cast("double"))


def normalize_brand(col: Column) -> Column:
    """Trim spaces, then capitalise each space-separated word.

    `  QX ` gives `Qx`, `co-op` gives `Co-op`; tabs and inner double spaces
    are kept as they are.
    """
    return F.initcap(F.trim(col))


def normalized_postcode(col: Column) -> Column:
    """Upper case with every white space removed; NULL when nothing is left."""
    text = F.upper(F.regexp_replace(col, r"\s+", ""))
    return F.when(text != "", text)


def postcode_area(col: Column) -> Column:
    """The leading letters of a postcode: `qx12 3ab` gives `QX`; NULL if none."""
    area = F.regexp_extract(F.upper(F.trim(col)), r"^([A-Z]+)", 1)
    return F.when(area != "", area)
