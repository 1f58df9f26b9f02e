"""Wall-clock time parsing without any time-zone or clock-change shift.

Session-zone functions such as `to_timestamp` or `date_format` move times that
fall in a daylight-saving gap, so stamps are parsed field by field and built
with zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss exactly, as snapshots store their stamp.
ISO_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
# Day-first d/M/yyyy H:m:s with one or two digits per field, as feeds publish it.
DAY_FIRST_STAMP = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
)
# Either order of the date, with or without seconds.
_LOOSE_TIME = r"\s+([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?\z"
LOOSE_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _LOOSE_TIME
LOOSE_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _LOOSE_TIME
# yyyy-MM-ddTHH:mm:ss inside a raw object key.
KEY_STAMP = r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"


def _fields(col: Column, pattern: str, order: tuple[int, ...]) -> list[Column]:
    return [F.regexp_extract(col, pattern, i).try_cast("int") for i in order]


def _wall_clock(y, mo, d, h, mi, s) -> Column:
    valid = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_iso_stamp(col: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text to TIMESTAMP_NTZ; NULL unless a real time."""
    matched = col.rlike(ISO_STAMP)
    y, mo, d, h, mi, s = _fields(col, ISO_STAMP, (1, 2, 3, 4, 5, 6))
    return F.when(matched, _wall_clock(y, mo, d, h, mi, s))


def parse_day_first_stamp(col: Column) -> Column:
    """Day-first `d/M/yyyy H:m:s` text to TIMESTAMP_NTZ; NULL unless a real time."""
    matched = col.rlike(DAY_FIRST_STAMP)
    d, mo, y, h, mi, s = _fields(col, DAY_FIRST_STAMP, (1, 2, 3, 4, 5, 6))
    return F.when(matched, _wall_clock(y, mo, d, h, mi, s))


def format_wall_clock(ntz: Column) -> Column:
    """TIMESTAMP_NTZ to `yyyy-MM-dd HH:mm:ss`, dropping any fraction."""
    return F.substring(ntz.cast("string"), 1, 19)


def normalize_timestamp(col: Column) -> Column:
    """Rewrite a day-first stamp as `yyyy-MM-dd HH:mm:ss`, or NULL."""
    return format_wall_clock(parse_day_first_stamp(col))


def parse_loose_stamp(col: Column) -> Column:
    """Day-first or year-first text, seconds optional, as `yyyy-MM-dd HH:mm:ss`; NULL unless a real time."""
    d, mo, y, h, mi, s = _fields(col, LOOSE_DAY_FIRST, (1, 2, 3, 4, 5, 6))
    day_first = _wall_clock(y, mo, d, h, mi, F.coalesce(s, F.lit(0)))
    y, mo, d, h, mi, s = _fields(col, LOOSE_YEAR_FIRST, (1, 2, 3, 4, 5, 6))
    year_first = _wall_clock(y, mo, d, h, mi, F.coalesce(s, F.lit(0)))
    return format_wall_clock(F.when(col.rlike(LOOSE_DAY_FIRST), day_first).when(col.rlike(LOOSE_YEAR_FIRST), year_first))


def stamp_date(col: Column) -> Column:
    """Date part of a valid `yyyy-MM-dd HH:mm:ss` stamp, else NULL."""
    return parse_iso_stamp(col).cast("date")


def stamp_time(col: Column) -> Column:
    """`HH:mm:ss` of a valid `yyyy-MM-dd HH:mm:ss` stamp, else NULL."""
    return F.when(parse_iso_stamp(col).isNotNull(), F.substring(col, 12, 8))


def utc_instant(ntz: Column) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as UTC and return the instant."""
    parts = (F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), F.second(ntz))
    return F.make_timestamp(*parts, F.lit("UTC"))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock text `yyyy-MM-dd HH:mm:ss` of an instant."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ntz = epoch + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
    return format_wall_clock(ntz)


def key_stamp(path: Column) -> Column:
    """The UTC instant written in a raw object key, or NULL."""
    y, mo, d, h, mi, s = _fields(path, KEY_STAMP, (1, 2, 3, 4, 5, 6))
    return F.when(path.rlike(KEY_STAMP), utc_instant(_wall_clock(y, mo, d, h, mi, s)))
