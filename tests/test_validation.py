"""Rule counts kept per delivery, and verdicts on audits."""

from __future__ import annotations

import datetime as dt

import pytest

from velomart.operators.quality import QualityGateError
from velomart.plans.validation import record_rule_counts, validate

RAW = "ProductCategoryID long, Name string, rowguid string, ModifiedDate string, extract_file string, extracted_at timestamp_ntz"
FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _rows(spark, *rows):
    """Categories made up for the test."""
    return spark.createDataFrame([(key, "Cycles", "g", "2023-01-01T00:00:00", "f", at) for key, at in rows], RAW)


def _counts(df):
    return sorted((r.extracted_at, r.rule_name, r.passed_rows, r.failed_rows) for r in df.collect())


def test_rule_counts_of_a_repeated_delivery_replace_the_old_ones(spark, tmp_path):
    first, second = _rows(spark, (1, FIRST), (None, FIRST)), _rows(spark, (2, SECOND))
    record_rule_counts({"product_category": first}, f"{tmp_path}/steps")
    record_rule_counts({"product_category": second}, f"{tmp_path}/steps")
    in_steps = _counts(record_rule_counts({"product_category": first}, f"{tmp_path}/steps"))
    assert in_steps == _counts(record_rule_counts({"product_category": first.union(second)}, f"{tmp_path}/once"))
    assert (FIRST, "product_category_id_required", 1, 1) in in_steps and len(in_steps) == 4


def test_verdicts_fail_on_figures_that_are_not_zero_or_null(spark, tmp_path):
    audits = {
        "audit_clean": spark.sql("SELECT 'a' AS name, 5L AS fact_rows, 0L AS difference"),
        "audit_broken": spark.sql("SELECT * FROM VALUES (0L), (2L), (CAST(NULL AS BIGINT)) AS t(difference)"),
        "audit_fact_count": spark.sql("SELECT 3L AS difference"),
    }
    found = {r.audit_name: (r.checked_rows, r.failed_rows, r.stops_run) for r in validate(spark, audits, f"{tmp_path}/free").collect()}
    assert found == {"audit_clean": (1, 0, False), "audit_broken": (3, 2, True), "audit_fact_count": (1, 1, False)}
    with pytest.raises(QualityGateError, match="audit_broken"):
        validate(spark, audits, f"{tmp_path}/gated", gated=True)
    assert spark.read.parquet(f"{tmp_path}/gated").count() == 3
