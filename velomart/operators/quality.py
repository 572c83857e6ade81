"""Named data-quality rules: keep, quarantine, count and gate.

A rule is a name and a SQL predicate.  Only TRUE passes: a rule that
evaluates to NULL fails, so kept and rejected rows always partition the
input exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


class QualityGateError(RuntimeError):
    """Raised when a gate finds rows or checks that violate a rule."""


def _passes(expr: str) -> Column:
    return F.coalesce(F.expr(expr), F.lit(False))


def all_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for expr in rules.values():
        cond = cond & _passes(expr)
    return cond


def expect_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows satisfying every rule."""
    return df.where(all_pass(rules)) if rules else df


def failed_rules(rules: Rules) -> Column:
    """Sorted array of the names of the rules a row breaks."""
    names = [F.when(~_passes(expr), F.lit(name)) for name, expr in sorted(rules.items())]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def expect_quarantine(df: DataFrame, rules: Rules, column: str = "failed_rules") -> DataFrame:
    """Rows breaking at least one rule, with the names of the broken rules."""
    return df.withColumn(column, failed_rules(rules)).where(F.size(column) > 0)


def expect_metrics(df: DataFrame, rules: Rules, source: str, by: str | None = None) -> DataFrame:
    """Passed and failed row counts per rule, in one scan of ``df``.

    Returns ``source_table, rule_name, passed_rows, failed_rows``; with ``by``,
    one set of counts for each value of that column, which comes second.
    """
    groups = [by] if by else []
    aggs = []
    for i, expr in enumerate(rules.values()):
        aggs.append(F.count_if(_passes(expr)).alias(f"p{i}"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    counts = df.groupBy(*groups).agg(*aggs)
    stacked = ", ".join(
        f"'{name.replace(chr(39), '')}', p{i}" for i, name in enumerate(rules.keys())
    )
    return counts.select(
        F.lit(source).alias("source_table"),
        *groups,
        F.expr(f"stack({len(rules)}, {stacked}) as (rule_name, passed_rows)"),
        "n",
    ).select(
        "source_table",
        *groups,
        "rule_name",
        F.col("passed_rows").cast("bigint").alias("passed_rows"),
        (F.col("n") - F.col("passed_rows")).cast("bigint").alias("failed_rows"),
    )


def gate(checks: DataFrame, violation_cols: Iterable[str], name: str) -> DataFrame:
    """Raise :class:`QualityGateError` when any violation column is non-zero or NULL.

    ``checks`` is a small summary (a few rows); only it reaches the driver.
    Returns ``checks`` unchanged so the gate can sit inside a chain.
    """
    cols = list(violation_cols)
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.coalesce(F.col(c) != 0, F.lit(True))
    offending = checks.where(bad).limit(20).collect()
    if offending:
        raise QualityGateError(f"{name}: {[r.asDict() for r in offending]}")
    return checks


def assert_unique(df: DataFrame, keys: list[str], name: str) -> None:
    """Raise when a key is NULL or held by more than one row."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    nulls = df.where(null_key).limit(1).count()
    dupes = df.groupBy(*keys).count().where("count > 1").limit(1).count()
    if nulls or dupes:
        raise QualityGateError(
            f"{name}: {'NULL key' if nulls else ''} {'duplicate key' if dupes else ''}".strip()
        )
