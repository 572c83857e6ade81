"""Audits on small rows with planted defects."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from velomart.plans import audits
from velomart.plans.audits import audit_foreign_keys, audit_reports
from velomart.plans.marts import DISPLAY_COLUMNS


def test_foreign_keys_count_every_orphan_row(spark):
    days = ", order_date_key int, due_date_key int, ship_date_key int"
    rows = [("a", 1, 1, 1), ("a", 1, 2, None), ("gone", 1, 9, 9), ("gone", None, 1, 1), (None, 1, 1, 1)]
    fact = spark.createDataFrame(rows, "customer_key string" + days)
    customer = spark.createDataFrame([("a",), ("a",), ("b",)], "key string")
    calendar = spark.createDataFrame([(1,), (2,)], "date_key int")
    found = audit_foreign_keys(fact, {"customer_key": (customer, "key")}, calendar)
    assert {r.key_name: r.orphan_rows for r in found.collect()} == {
        "customer_key": 3, "order_date_key": 1, "due_date_key": 1, "ship_date_key": 1
    }
    empty = audit_foreign_keys(fact.limit(0), {"customer_key": (customer, "key")}, calendar)
    assert [r.orphan_rows for r in empty.collect()] == [0, 0, 0, 0]


def test_reports_differ_from_the_marts_by_what_they_miss(spark):
    figures = ["net_sales_amount", "gross_sales_amount", "discount_amount", "order_quantity", "order_count"]
    monthly = spark.range(2).select(*[F.lit(5).cast("bigint").alias(c) for c in figures])
    kpi = spark.range(1).select(
        F.lit(10).alias("net_sales_amount"),
        F.lit(None).cast("int").alias("gross_sales_amount"),
        F.lit(9).alias("discount_amount"),
        F.lit(10).alias("order_quantity"),
        F.lit(10).alias("order_count"),
        F.lit(3).alias("customer_count"),
    )
    lines = spark.range(3).select(F.col("id").alias("customer_id"))
    found = audit_reports(kpi, monthly, lines, {"full": lines, "empty": lines.limit(0)})
    assert {r.check_name: int(r.difference) for r in found.collect()} == {
        "kpi_net": 0, "kpi_gross": -10, "kpi_discount": -1, "kpi_quantity": 0, "kpi_orders": 0, "kpi_customers": 0, "empty_reports": 1
    }


def _only(df) -> dict:
    (row,) = df.collect()
    return row.asDict()


def _by_name(df) -> dict:
    """The other columns of each row by its first one."""
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def _history(spark, rows):
    schema = "key string, id int, valid_from string, valid_to string"
    return spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ["valid_from", "valid_to"]})


SOUND = [("a", 1, "2024-01-01", "2024-02-01"), ("b", 1, "2024-02-01", None), ("c", 2, "2024-01-01", None)]


def test_key_audits_find_repeated_members(spark):
    sound = _history(spark, SOUND)
    twice_open = _history(spark, [*SOUND, ("a", 2, "2024-03-01", None)])
    unique = {"sound": (sound, ["id"], "key", True), "twice": (twice_open, ["id"], "key", True), "days": (twice_open, ["id"], None, False)}
    assert _by_name(audits.audit_unique_keys(unique)) == {"sound": (0, 0), "twice": (1, 1), "days": (2, 2)}
    current = {"sound": (sound, "id", True), "twice": (twice_open, "id", True), "none": (sound.limit(0), "id", True)}
    assert _by_name(audits.audit_current_rows(current)) == {"sound": (2, 0), "twice": (3, 1), "none": (0, 0)}


def test_overlap_audit_finds_long_and_open_versions(spark):
    late_end = _history(spark, [("a", 1, "2024-01-01", "2024-02-02"), *SOUND[1:]])
    never_closed = _history(spark, [("a", 1, "2024-01-01", None), *SOUND[1:]])
    found = audits.audit_scd2_overlap({"sound": (_history(spark, SOUND), "id"), "late": (late_end, "id"), "open": (never_closed, "id")})
    assert _by_name(found) == {"sound": (0, 0), "late": (1, 1), "open": (0, 1)}


LINES = "sales_order_id int, sales_order_detail_id int, order_quantity int, unit_price decimal(18,4), amount decimal(18,4), discount_amount decimal(18,4)"


def _lines(spark, rows, net: str, gross: str):
    """Order lines of a price of 5 each, with their amount as ``net`` and ``gross``."""
    made = spark.createDataFrame([(order, line, quantity, Decimal(5), Decimal(amount), Decimal(0)) for order, line, quantity, amount in rows], LINES)
    return made.withColumn(net, F.col("amount")).withColumnRenamed("amount", gross)


def test_line_audits_find_repeated_missing_and_changed_lines(spark):
    source = _lines(spark, [(1, 1, 1, 5), (1, 2, 2, 10), (2, 1, 1, 5)], "line_total", "gross")
    source = source.withColumn("modified_at", F.lit("2024-01-01")).withColumn("extracted_at", F.lit("2024-01-01"))
    headers = source.select("sales_order_id", "modified_at", "extracted_at", F.lit(True).alias("online_order_flag")).distinct()
    # One line twice, one with another amount, one that no source has, and one missing.
    fact = _lines(spark, [(1, 1, 1, 5), (1, 1, 1, 5), (1, 2, 2, 7), (3, 1, 1, 5)], "sales_amount", "sales_amount_before_discount")
    mart = _lines(spark, [(1, 1, 1, 5), (1, 1, 1, 5), (1, 2, 3, 8)], "net_sales_amount", "gross_sales_amount")
    assert _only(audits.audit_fact_grain(fact)) == {"duplicate_grain_keys": 1, "excess_rows": 1}
    assert _by_name(audits.audit_measures(fact, source)) == {"order_quantity": (3, 0, 1), "unit_price": (3, 0, 1), "sales_amount": (3, 3, 1)}
    assert _only(audits.audit_fact_count(fact.limit(2), source, headers)) == {"source_lines": 3, "fact_rows": 2, "difference": 1}
    assert _only(audits.audit_mart_count(fact, mart)) == {"fact_rows": 4, "mart_rows": 3, "difference": -1}
    assert _only(audits.audit_mart_grain(mart)) == {"duplicate_grain_keys": 1}
    totals = _only(audits.audit_mart_totals(fact, mart))
    assert totals == {"gross_difference": 4, "net_difference": 4, "discount_difference": 0, "quantity_difference": 0}


def test_mart_audits_find_wrong_totals_ratios_and_labels(spark):
    lines = _lines(spark, [(1, 1, 1, 5), (2, 1, 1, 5)], "net_sales_amount", "gross_sales_amount")
    schema = "territory_group string, order_line_count int, order_quantity int, gross_sales_amount int, net_sales_amount int, discount_amount int, order_count int, average_order_value double, discount_rate double"
    rows = {
        "sound": [("a", 2, 2, 10, 10, 0, 2, 5.0, 0.0)],
        "short": [("a", 1, 1, 5, 4, 1, 1, 4.0, 0.2)],
        "rates": [("a", 2, 2, 10, 10, 0, 2, 6.0, 0.0), (None, 0, 0, 0, 0, 0, 0, None, 0.0), ("c", 0, 0, 0, 0, 0, 1, None, None)],
    }
    marts = {name: spark.createDataFrame(values, schema) for name, values in rows.items()}
    assert _by_name(audits.audit_aggregate_totals(lines, marts)) == {"sound": (0,) * 5, "short": (-1, -1, -5, -6, 1), "rates": (0,) * 5}
    assert _by_name(audits.audit_rates(marts)) == {"sound": (0, 0, 0), "short": (0, 0, 0), "rates": (1, 1, 1)}
    territory = marts["rates"].withColumns({"territory_name": F.lit("x"), "territory_country_region_code": F.lit("x")})
    assert _by_name(audits.audit_group_labels({"mart_territory": territory})) == {"mart_territory": (1,)}


def test_display_audit_counts_missing_labels_by_column(spark):
    lines = spark.range(3).select(*[F.when(F.col("id") >= (1 if c == "product_name" else 0), F.lit("x")).alias(c) for c in DISPLAY_COLUMNS])
    assert _by_name(audits.audit_display_fields(lines)) == {c: (int(c == "product_name"),) for c in DISPLAY_COLUMNS}


def test_calendar_audit_finds_missing_days_by_role(spark):
    days = [("2024-01-01", "2024-01-02", None), ("2024-01-01", "2024-01-09", "2024-01-08"), ("2024-01-02", "2024-01-09", "2024-01-07")]
    headers = spark.createDataFrame(days, "order_date string, due_date string, ship_date string")
    calendar = spark.createDataFrame([("2024-01-01",), ("2024-01-02",)], "date string").select(F.col("date").cast("date"))
    assert _by_name(audits.audit_calendar_coverage(headers, calendar)) == {"order": (0,), "due": (1,), "ship": (2,)}


def test_staging_audit_finds_multiplied_rows_and_unresolved_keys(spark):
    staged = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 2)], "id int, until_seq int")
    finished = spark.createDataFrame([(1,), (2,)], "id int")
    used = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id int")
    found = audits.audit_staging({"product": (staged, "id")}, {"product": (finished, "id")}, {"product": used})
    assert _by_name(found) == {"product": (3, 2, 1)}
