"""Display labels for reporting: defaults for missing values and full names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def display_default(c: Column | str, default: str = UNKNOWN) -> Column:
    """The value as text, or ``default`` when it is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(default))


def display_name(*parts: Column | str, default: str = UNKNOWN) -> Column:
    """Parts joined by single spaces, skipping NULLs; ``default`` when empty."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    name = F.trim(F.concat_ws(" ", *cols))
    return F.when(name != "", name).otherwise(F.lit(default))
