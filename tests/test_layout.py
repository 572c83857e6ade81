"""Tables stored for filters on several columns.  All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from velomart.session import new_run_folder
from velomart.sources.files import clustered
from velomart.sources.layout import files_read, interleaved

BY = ["day", "product", "customer"]


def _stored(spark, df):
    path = new_run_folder(spark, "layout")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_filters_on_every_column_skip_files(spark):
    product = F.when(F.col("id") % 3 > 0, F.md5(F.hash("id", F.lit(1)).cast("string")))  # a third is NULL
    rows = spark.range(20_000).select(
        "id", F.pmod(F.hash("id"), F.lit(365)).alias("day"), F.substring(product, 1, 2).alias("product"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("customer")
    )
    laid_out = _stored(spark, interleaved(rows, BY, files=64))
    assert laid_out.columns == rows.columns
    assert laid_out.exceptAll(rows).count() == 0 and laid_out.count() == 20_000
    found = {r.column_name: r for r in files_read(laid_out, BY).collect()}
    assert {name: r.filters for name, r in found.items()} == dict.fromkeys(BY, 100)
    assert all(r.share_read < 0.45 for r in found.values())
    by_day = _stored(spark, clustered(rows, BY).repartitionByRange(64, "day"))
    assert {r.column_name: r.share_read > 0.9 for r in files_read(by_day, BY).collect()} == {"day": False, "product": True, "customer": True}


def test_empty_table_and_single_values(spark):
    rows = spark.range(10).select(F.lit(1).alias("day"), F.lit("p").alias("product"), F.lit(None).cast("int").alias("customer"))
    assert interleaved(rows, BY).count() == 10
    assert interleaved(rows.limit(0), BY).count() == 0


def test_filters_are_measured_reading_one_column_at_a_time(spark):
    path = new_run_folder(spark, "layout")
    spark.range(50).selectExpr("id AS day", "CAST(id % 7 AS string) AS product", "id % 5 AS customer").write.parquet(path)
    found = files_read(spark.read.parquet(path), ["day", "product", "customer"])
    read = [line.split("ReadSchema: ")[1].count(":") for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema: " in line]
    assert sorted(read) == [1, 1, 1, 3]
    assert {r.column_name: r.filters for r in found.collect()} == {"day": 50, "product": 7, "customer": 5}
