"""Tolerant parsing of the text dates in the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_T = "yyyy-MM-dd'T'HH:mm:ss"
ISO_SPACE = "yyyy-MM-dd HH:mm:ss"
#: Text of either form.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_t(col: Column) -> Column:
    # Accept a space between date and time by rewriting it to the ISO 'T'.
    return F.regexp_replace(col, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")


def parse_timestamp(c: Column | str, strict: bool = False) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` (or with a space) to a zone-less timestamp.

    Malformed or impossible text (``31/12/2022``, ``2023-02-30T00:00:00``)
    becomes NULL so that a quality rule can reject the row.  ``strict=True``
    raises on such text instead.
    """
    if strict:
        return F.to_timestamp(_iso_t(_col(c)), ISO_T).cast("timestamp_ntz")
    # Casting text of the right form takes a fraction of the time that parsing by a pattern does.
    return F.when(_col(c).rlike(ISO_SHAPE), _col(c).try_cast("timestamp_ntz"))


def parse_date(c: Column | str, pattern: str) -> Column:
    """Text to a date with ``pattern``; text that does not match gives NULL."""
    return F.try_to_date(_col(c), pattern)
