"""Named rules: only TRUE passes, quarantine and kept rows partition the input."""

from __future__ import annotations

from velomart.operators.quality import QualityGateError, expect_drop, expect_metrics, expect_quarantine, gate
from velomart.plans.cleanse import SPECS, clean, quarantine, rule_metrics

import pytest

RULES = {
    "quantity_positive": "q > 0",
    "discount_in_range": "d BETWEEN 0 AND 1",
    "price_non_negative": "p >= 0",
    "weight_null_or_non_negative": "w IS NULL OR w >= 0",
}


def _df(spark):
    rows = [(0, 0.1, 1.0, None), (1, 1.01, 1.0, None), (1, 0.1, None, None), (1, 0.1, 1.0, None), (1, 0.0, 2.0, 3.0)]
    return spark.createDataFrame(rows, "q int, d double, p double, w double")


def test_null_rule_fails_and_null_optional_passes(spark):
    kept = expect_drop(_df(spark), RULES).collect()
    assert len(kept) == 2 and all(r.q == 1 and r.p is not None for r in kept)


def test_quarantine_names_rules_and_partitions_input(spark):
    df = _df(spark)
    bad = expect_quarantine(df, RULES).collect()
    assert sorted(tuple(r.failed_rules) for r in bad) == [
        ("discount_in_range",),
        ("price_non_negative",),
        ("quantity_positive",),
    ]
    assert len(bad) + expect_drop(df, RULES).count() == df.count()


def test_metrics_count_per_rule(spark):
    got = {r.rule_name: (r.passed_rows, r.failed_rows) for r in expect_metrics(_df(spark), RULES, "t").collect()}
    assert got == {
        "quantity_positive": (4, 1),
        "discount_in_range": (4, 1),
        "price_non_negative": (4, 1),
        "weight_null_or_non_negative": (5, 0),
    }


def test_gate_raises_on_violation(spark):
    ok = spark.createDataFrame([("a", 0)], "name string, bad bigint")
    gate(ok, ["bad"], "ok")
    with pytest.raises(QualityGateError):
        gate(spark.createDataFrame([("a", 2)], "name string, bad bigint"), ["bad"], "bad")


def test_order_detail_cleansing_on_dirty_rows(spark):
    # Made-up raw order lines covering each kind of defect.
    cols = (
        "SalesOrderID bigint, SalesOrderDetailID bigint, CarrierTrackingNumber string, OrderQty bigint, "
        "ProductID bigint, SpecialOfferID bigint, UnitPrice double, UnitPriceDiscount double, LineTotal double, "
        "rowguid string, ModifiedDate string, extract_file string, extracted_at timestamp_ntz"
    )
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 2)
    rows = [
        (1, 1, None, 2, 5, 1, 10.0, 0.0, 20.0, "g", "2023-12-01T00:00:00", "f", t),
        (1, 2, None, 0, 5, 1, 10.0, 0.0, 0.0, "g", "2023-12-01T00:00:00", "f", t),
        (1, 3, None, 2, 5, 1, 10.0, 15.0, 20.0, "g", "2023-12-01T00:00:00", "f", t),
        (1, 4, None, 2, 5, 1, None, 0.0, None, "g", "2023-12-01T00:00:00", "f", t),
        (1, 5, None, 2, None, 99, 10.0, 0.0, 20.0, "g", "2023-12-01 00:00:00", "f", t),
        (1, 6, None, 2, 5, 1, 10.0, 0.0, 20.0, "g", "2023-02-30T00:00:00", "f", t),
        (1, 1, None, 2, 5, 1, 10.0, 0.0, 20.0, "g", "2023-12-01T00:00:00", "f", t),
    ]
    raw = spark.createDataFrame(rows, cols)
    kept = clean(raw, "order_detail").collect()
    assert [r.sales_order_detail_id for r in kept] == [1, 1]
    bad = {r.sales_order_detail_id: tuple(r.failed_rules) for r in quarantine(raw, "order_detail").collect()}
    assert bad == {
        2: ("quantity_positive",),
        3: ("discount_in_range",),
        4: ("line_total_non_negative", "unit_price_non_negative"),
        5: ("product_id_required",),
        6: ("modified_at_required",),
    }
    metrics = rule_metrics(raw, "order_detail").collect()
    assert len(metrics) == len(SPECS["order_detail"].rules) == 9
    assert all(m.passed_rows + m.failed_rows == 7 for m in metrics)


def test_strict_mode_raises_on_bad_text(spark):
    raw = spark.createDataFrame([("x", "2023-01-01T00:00:00", "f")], "ProductCategoryID string, ModifiedDate string, extract_file string")
    assert clean(raw, "product_category").count() == 0
    with pytest.raises(Exception):
        clean(raw, "product_category", strict=True).collect()
