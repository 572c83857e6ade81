"""The whole model over the small tables: audits, replay, incremental loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from velomart import jobs
from velomart.plans.warehouse import SalesWarehouse
from velomart.session import new_run_folder

ZERO_AUDITS = {
    "audit_fact_grain": ["duplicate_grain_keys", "excess_rows"],
    "audit_foreign_keys": ["orphan_rows"],
    "audit_scd2_overlap": ["reference_overlaps", "strict_overlaps"],
    "audit_measures": ["max_abs_difference", "unmatched_rows"],
    "audit_calendar_coverage": ["missing_dates"],
    "audit_rates": ["formula_mismatches", "zero_divisor_non_null", "null_with_divisor"],
    "audit_display_fields": ["null_rows"],
    "audit_group_labels": ["null_label_rows"],
    "audit_reports": ["difference"],
    "audit_aggregate_totals": [
        "line_count_difference", "quantity_difference", "gross_difference", "net_difference", "discount_difference"
    ],
}


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", [n for n in ZERO_AUDITS if ZERO_AUDITS[n]])
def test_audits_are_zero(spark, small_root, name):
    for row in getattr(jobs, name)(spark, small_root).collect():
        for col in ZERO_AUDITS[name]:
            assert row[col] in (0, None), (name, row.asDict())


def test_business_keys_unique_and_staging_consistent(spark, small_root):
    for row in jobs.audit_unique_keys(spark, small_root).collect():
        assert row.duplicate_keys == 0
    for row in jobs.audit_staging(spark, small_root).collect():
        assert row.staged_rows == row.distinct_keys and row.unresolved_keys == 0


def test_mart_rows_exceed_fact_only_by_repeated_surrogate_keys(spark, small_root):
    wh = jobs.warehouse(spark, small_root)
    fact = wh.fact_internet_sales()
    extra = 0
    for dim, key in [
        (wh.dim_product(), "product_key"),
        (wh.dim_customer(), "customer_key"),
        (wh.dim_sales_territory(), "sales_territory_key"),
        (wh.dim_currency(), "currency_key"),
    ]:
        mult = dim.groupBy(key).agg(F.count(F.lit(1)).alias(f"_m_{key}"))
        fact = fact.join(mult, key, "left").fillna(1, [f"_m_{key}"])
    product = F.lit(1)
    for key in ["product_key", "customer_key", "sales_territory_key", "currency_key"]:
        product = product * F.col(f"_m_{key}")
    expected = fact.agg(F.sum(product)).first()[0]
    extra = jobs.audit_mart_count(spark, small_root).first()
    assert extra.mart_rows == expected


def test_fact_only_online_lines_with_valid_measures(spark, small_root):
    fact = jobs.fact_internet_sales(spark, small_root)
    assert fact.where("order_quantity <= 0 OR sales_amount < 0 OR discount_amount < 0").count() == 0
    count = jobs.audit_fact_count(spark, small_root).first()
    assert count.fact_rows + count.difference == count.source_lines
    rejected = jobs.warehouse(spark, small_root).rejected_fact_lines().count()
    assert count.difference == rejected


def test_odd_tables_run_and_keep_keys_unique(spark, data_dir):
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    wh = SalesWarehouse(spark, odd, store=new_run_folder(spark, "test_odd"))
    assert wh.mart_monthly().count() > 0
    for row in wh.audit("audit_unique_keys").collect():
        assert row.duplicate_keys == 0
    for row in wh.audit("audit_fact_grain").collect():
        assert row.duplicate_grain_keys == 0
