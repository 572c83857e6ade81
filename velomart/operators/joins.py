"""Key lookups: point-in-time (as-of) joins, Type 1 lookups and missing keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.operators.scd import VALID_FROM, VALID_TO, first_version_start


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: str,
    at: Column,
    take: dict[str, str],
    extend_first: bool = True,
) -> DataFrame:
    """Left join each fact to the dimension version valid at ``at``.

    A version matches when ``valid_from <= at < valid_to`` (NULL ``valid_to``
    is open).  With ``extend_first`` the key's first version also matches
    facts dated before it, so early facts resolve instead of dropping.  A fact
    dated in a gap between versions finds no match.  ``take`` maps dimension
    columns to output names.

    The join is an equi-join on the business key with a range residual, so
    Spark hashes or sorts on the key and checks the interval per candidate;
    the candidates per fact are the key's versions, a number bounded by the
    snapshot count.  Small dimensions are broadcast by Spark's own size
    check; large ones are shuffled, and adaptive execution splits hot keys.
    """
    d = first_version_start(dim, [dim_key]).select(
        F.col(dim_key).alias("_pit_key"),
        F.col(VALID_FROM).alias("_pit_from"),
        F.col(VALID_TO).alias("_pit_to"),
        F.col("_first_from").alias("_pit_first"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    started = F.col("_pit_from") <= at
    if extend_first:
        started = started | (F.col("_pit_from") == F.col("_pit_first"))
    not_ended = F.col("_pit_to").isNull() | (at < F.col("_pit_to"))
    cond = (fact_key == F.col("_pit_key")) & started & not_ended
    return facts.join(d, cond, "left").drop("_pit_key", "_pit_from", "_pit_to", "_pit_first")


def lookup(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, take: dict[str, str]) -> DataFrame:
    """Left join on a business key, ignoring time (Type 1 lookup)."""
    d = dim.select(F.col(dim_key).alias("_lk_key"), *[F.col(s).alias(t) for s, t in take.items()])
    return facts.join(d, fact_key == F.col("_lk_key"), "left").drop("_lk_key")


def missing_keys(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Distinct non-NULL fact keys with no dimension row."""
    dk = dim_key or fact_key
    wanted = facts.select(F.col(fact_key).alias("_mk")).where("_mk IS NOT NULL").distinct()
    have = dim.select(F.col(dk).alias("_mk"))
    return wanted.join(have, "_mk", "left_anti").withColumnRenamed("_mk", fact_key)
