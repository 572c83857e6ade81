"""Large tables are shuffled no more often than their joins need."""

from pathlib import Path

from pyspark.sql import functions as F

from velomart.functions.parse import ISO_T, parse_timestamp
from velomart.plans.fact import stage_fact
from velomart.plans.refresh import changed_rows
from velomart.session import new_run_folder
from velomart.sources.files import export_json, read_json_folder


def history(spark, member, key):
    interval = ["timestamp_ntz'2020-01-01' AS valid_from", "CAST(NULL AS timestamp_ntz) AS valid_to"]
    return spark.range(5).selectExpr(f"id AS {member}", f"CAST(id AS string) AS {key}", *interval)


def test_order_lines_are_dealt_out_once(spark):
    when = "timestamp_ntz'2021-02-03'"
    lines = spark.range(20).selectExpr(
        "id DIV 4 AS sales_order_id", "id AS sales_order_detail_id", "id % 5 AS product_id", "id % 5 AS special_offer_id", "1 AS order_quantity",
        "2.0D AS unit_price", "0.0D AS unit_price_discount", "2.0D AS line_total", f"{when} AS modified_at", f"{when} AS extracted_at",
    )
    headers = spark.range(5).selectExpr(
        "id AS sales_order_id", "'SO' AS sales_order_number", "id AS customer_id", "id AS territory_id", "id AS currency_rate_id", "true AS online_order_flag",
        *[f"{when} AS {name}" for name in ("order_date", "due_date", "ship_date", "modified_at", "extracted_at")],
    )
    staged = stage_fact(
        lines, headers, history(spark, "product_id", "product_key"), history(spark, "customer_id", "customer_key"),
        history(spark, "territory_id", "sales_territory_key"), history(spark, "currency_rate_id", "currency_key"),
        spark.range(5).selectExpr("id AS special_offer_id", "CAST(id AS string) AS promotion_key"),
    )
    plan = staged._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("hashpartitioning(sales_order_id" in line for line in dealt)
    assert not any("sales_order_detail_id" in line.split("hashpartitioning")[1] for line in dealt)
    assert staged.count() == 20 and staged.where("product_key IS NULL OR customer_key IS NULL").count() == 0


def test_timestamps_parse_as_by_their_pattern(spark):
    texts = [
        "2022-01-31T10:20:30", "2022-01-31 10:20:30", "2023-02-30T00:00:00", "31/12/2022", "2022-01-31", "2022-01-31T24:00:00", "2022-01-31T10:20:60",
        "0000-01-01T00:00:00", "0001-01-01T00:00:00", "9999-12-31T23:59:59", " 2022-01-31T10:20:30", "2022-01-31T10:20:30Z", "2022-01-31T10:20:30\n",
        "2022-1-31T10:20:30", "1500-02-29T00:00:00", "2024-02-29T00:00:00", "2022-01-31T10:20:30.5", "", None,
    ]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    text = F.regexp_replace("text", r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    by_pattern = F.try_to_timestamp(text, F.lit(ISO_T)).cast("timestamp_ntz")
    found = rows.select("text", parse_timestamp("text").cast("string").alias("found"), by_pattern.cast("string").alias("expected")).collect()
    assert [r["text"] for r in found if r["found"] != r["expected"]] == []
    assert sum(r["found"] is not None for r in found) == 6


def test_exported_json_is_no_larger_than_the_table(spark):
    rows = spark.range(20_000).selectExpr("id AS a_rather_long_column_name", "CAST(NULL AS string) AS missing")
    root = new_run_folder(spark, "export")
    rows.write.parquet(f"{root}/table")
    path = export_json({"rows": rows}, root)["rows"]

    def size(folder):
        return sum(file.stat().st_size for file in Path(folder).glob("part-*"))

    assert size(path) < 1.5 * size(f"{root}/table")
    back = read_json_folder(spark, path)
    assert back.columns == ["a_rather_long_column_name"] and back.count() == back.distinct().count() == 20_000
    assert back.select("_metadata.file_path").distinct().count() == 10


def test_changed_rows_are_counted_without_dealing_out_whole_rows(spark):
    schema = "a string, b string, n double"
    before = spark.createDataFrame([("x", None, 1.0), ("x", None, 1.0), ("y", "z", 0.0), (None, None, None), ("k", "k", 2.0)], schema)
    after = spark.createDataFrame([(None, "x", 1.0), ("x", None, 1.0), ("y", "z", -0.0), (None, None, None), ("k", "k", 3.0), ("k", "k", 3.0)], schema)
    found = changed_rows(before, after)
    assert found.first().asDict() == {"rows_added": 3, "rows_removed": 2}
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not any("a#" in line or "b#" in line for line in dealt)
    first = changed_rows(None, after)
    assert first.first().asDict() == {"rows_added": 6, "rows_removed": 0}
    assert "hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()
    assert changed_rows(before, after.limit(0)).first().asDict() == {"rows_added": 0, "rows_removed": 5}
