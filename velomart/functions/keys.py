"""Surrogate keys and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def surrogate_key(namespace: str, *parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``namespace|part1|part2...``.

    NULL parts hash as the empty string.  Timestamps must be passed through
    :func:`key_time` so that they render as ``yyyy-MM-dd HH:mm:ss``.
    """
    return F.sha2(F.concat_ws("|", F.lit(namespace), *[_text(p) for p in parts]), 256)


def key_time(c: Column | str) -> Column:
    """A timestamp rendered the way surrogate keys expect it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, TIME_TEXT)


def date_key(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyyMMdd").cast("int")

