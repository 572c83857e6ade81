"""Ratios that are NULL instead of failing on a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column | str, den: Column | str, as_double: bool = True) -> Column:
    """``num / den``, NULL when ``den`` is zero or NULL.

    With ``as_double`` both sides are converted to double first, so exact
    decimal sums give the same quotient on any engine.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    if as_double:
        n, d = n.cast("double"), d.cast("double")
    return F.when(d != 0, F.try_divide(n, d))
