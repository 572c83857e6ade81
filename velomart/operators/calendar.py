"""A daily calendar that grows with the dates it has to cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.keys import date_key


def covered_days(df: DataFrame, cols: list[str]) -> tuple[int, int] | None:
    """First and last day in any of ``cols``, counted from 1970-01-01; None without dates."""
    days = F.array_compact(F.array(*[F.unix_date(F.to_date(c)) for c in cols]))
    first, last = df.agg(F.min(F.array_min(days)), F.max(F.array_max(days))).first()
    return None if first is None else (first, last)


def day_rows(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per day from day number ``first`` to ``last``.

    ``date_key`` is the int ``yyyyMMdd``, ``month_name`` English, Sunday is
    ``day_of_week`` 1 and ``week_of_year`` follows ISO.
    """
    day = spark.range(first, last + 1, numPartitions=1).select(F.date_from_unix_date(F.col("id").cast("int")).alias("date"))
    parts = {
        "year": F.year("date"), "quarter": F.quarter("date"), "month": F.month("date"), "month_name": F.date_format("date", "MMMM"),
        "day": F.dayofmonth("date"), "day_of_week": F.dayofweek("date"), "week_of_year": F.weekofyear("date"),
    }
    return day.select(date_key("date").alias("date_key"), "date", *[value.alias(name) for name, value in parts.items()])


def calendar(df: DataFrame, cols: list[str], pad_days: int = 365, known: DataFrame | None = None) -> DataFrame:
    """Every day that ``cols`` span, and ``pad_days`` more on each side.

    With the calendar ``known`` so far, ``df`` need only hold new rows: the
    result has the known days and those that are missing around them.
    """
    spark, span = df.sparkSession, covered_days(df, cols)
    have = None if known is None else covered_days(known, ["date"])
    if span is None:
        return known if have else day_rows(spark, 0, -1)
    first, last = span[0] - pad_days, span[1] + pad_days
    if have is None:
        return day_rows(spark, first, last)
    before, after = day_rows(spark, first, have[0] - 1), day_rows(spark, have[1] + 1, last)
    return known.unionByName(before).unionByName(after)
