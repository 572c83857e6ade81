"""Calendar attributes, sales metrics and re-aggregation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from velomart.operators.calendar import calendar
from velomart.operators.metrics import reaggregate, sales_metrics


def test_calendar_span_and_attributes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1), None, dt.datetime(2024, 1, 7))], "o timestamp_ntz, d timestamp_ntz, s timestamp_ntz"
    )
    cal = {r.date: r for r in calendar(df, ["o", "d", "s"], pad_days=365).collect()}
    assert min(cal) == dt.date(2020, 1, 2) and max(cal) == dt.date(2025, 1, 6)
    d = cal[dt.date(2021, 1, 1)]
    assert (d.date_key, d.year, d.week_of_year, d.month_name, d.quarter) == (20210101, 2021, 53, "January", 1)
    assert cal[dt.date(2024, 1, 7)].day_of_week == 1


def test_calendar_grows_by_the_missing_days(spark):
    rows = [(dt.datetime(2023, 12, 30), 1), (dt.datetime(2024, 1, 2), 1), (dt.datetime(2024, 1, 5), 2), (dt.datetime(2023, 12, 1), 3), (None, 4)]
    df = spark.createDataFrame(rows, "d timestamp_ntz, run int")
    known = None
    for run in range(1, 5):
        known = calendar(df.where(df.run == run), ["d"], 2, known)
        whole = calendar(df.where(df.run <= run), ["d"], 2)
        assert sorted(known.collect()) == sorted(whole.collect())
    assert calendar(df.where("d is null"), ["d"], 2).count() == 0


def _lines(spark):
    rows = [
        (1, 10, "Bikes", "A", 1, Decimal("10.0000"), Decimal("9.0000"), Decimal("1.000000")),
        (1, 10, "Bikes", "B", 1, Decimal("20.0000"), Decimal("20.0000"), Decimal("0.000000")),
        (2, None, "Bikes", "A", 2, Decimal("0.0000"), Decimal("0.0000"), Decimal("0.000000")),
    ]
    schema = (
        "sales_order_id bigint, customer_id bigint, category string, product string, order_quantity int, "
        "gross_sales_amount decimal(29,4), net_sales_amount decimal(18,4), discount_amount decimal(38,6)"
    )
    return spark.createDataFrame(rows, schema)


def test_sales_metrics_exact_counts_and_ratios(spark):
    r = sales_metrics(_lines(spark), ["category"]).first()
    assert (r.order_line_count, r.order_count, r.customer_count, r.order_quantity) == (3, 2, 1, 4)
    assert r.average_order_value == 29.0 / 2 and r.discount_rate == 1.0 / 30.0


def test_ratios_null_on_zero_divisor(spark):
    r = sales_metrics(_lines(spark).where("sales_order_id = 2"), ["category"]).first()
    assert r.discount_rate is None


def test_reaggregate_sums_order_counts(spark):
    per_product = sales_metrics(_lines(spark), ["category", "product"])
    rolled = reaggregate(per_product, ["category"]).first()
    exact = sales_metrics(_lines(spark), ["category"]).first()
    assert rolled.order_count == 3 and exact.order_count == 2
