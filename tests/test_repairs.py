"""Quarantined rows released once, and placeholder keys replaced in the stored fact.  All rows are made up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from velomart.plans.cleanse import SPECS
from velomart.plans.repairs import RetriedQuarantine, percentages_as_shares, repair_stored_fact, replaced_keys
from velomart.session import new_run_folder

RULES = SPECS["order_detail"].rules
LINE = (
    "sales_order_id bigint, sales_order_detail_id bigint, product_id bigint, special_offer_id bigint, order_quantity int, "
    "unit_price decimal(18,4), unit_price_discount decimal(18,4), line_total decimal(18,4), modified_at timestamp_ntz"
)


def _line(order: int, quantity, price, discount, total="5") -> tuple:
    money = [None if value is None else Decimal(value) for value in (price, discount, total)]
    return (order, 1, 7, 1, quantity, *money, None)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE).withColumn("modified_at", F.lit("2024-01-01").cast("timestamp_ntz"))


FIRST = [
    _line(1, 1, "5", "0"),  # clean
    _line(2, 3, "9.9999", "15"),  # a percentage
    _line(2, 3, "9.9999", "15"),  # the same row again
    _line(3, 0, "10", "15"),  # a percentage, but no quantity
]
SECOND = [
    _line(4, 2, "10", "100", None),  # free of charge
    _line(5, 2, "10", "100.5"),  # no percentage
    _line(6, 2, None, "20"),  # no price
    _line(7, 2, "10", None),
    _line(8, 2_000_000_000, "99999999999999", "2"),  # the total has no room
]


def _store(spark):
    lines = _lines(spark, FIRST)
    return RetriedQuarantine(spark, new_run_folder(spark, "quarantine"), lines.schema, RULES, percentages_as_shares)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_repaired_row_is_released_once(spark):
    often, once = _store(spark), _store(spark)
    assert often.held().count() == once.clean().count() == 0
    often.receive(_lines(spark, FIRST))
    released = _rows(often.retry())
    assert [(r[0], r[6], r[7]) for r in released] == [(2, Decimal("0.15"), Decimal("25.4997"))] * 2
    often.receive(_lines(spark, SECOND))
    released += _rows(often.retry())
    assert [(r[0], r[6], r[7]) for r in released[2:]] == [(4, Decimal(1), Decimal(0))]
    assert often.retry().count() == 0

    once.receive(_lines(spark, FIRST + SECOND))
    assert _rows(once.retry()) == sorted(released, key=str)
    for store in (often, once):
        assert sorted(r.sales_order_id for r in store.clean().collect()) == [1, 2, 2, 4]
        assert _rows(store.held()) == _rows(_lines(spark, [FIRST[3], *SECOND[1:]]))


def test_row_that_passes_changed_rules_is_released_as_it_was(spark):
    store = _store(spark)
    store.receive(_lines(spark, SECOND))
    store.rules = {**RULES, "discount_in_range": "unit_price_discount BETWEEN 0 AND 1 OR unit_price_discount > 100"}
    assert {r.sales_order_id: r.unit_price_discount for r in store.retry().collect()} == {4: Decimal(1), 5: Decimal("100.5")}


def test_step_that_was_not_logged_leaves_both_tables_as_they_were(spark):
    store = _store(spark)
    store.receive(_lines(spark, FIRST))
    _, path = store.steps.next_version()
    _lines(spark, FIRST).withColumn("held", F.lit(False)).write.partitionBy("held").parquet(path)
    assert (store.clean().count(), store.held().count()) == (1, 3)
    assert store.retry().count() == 2


def _history(spark, member: str, key: str, rows):
    schema = f"{key} string, {member} bigint, is_late_arriving boolean, valid_from string, valid_to string"
    times = {name: F.col(name).cast("timestamp_ntz") for name in ["valid_from", "valid_to"]}
    return spark.createDataFrame(rows, schema).withColumns(times)
