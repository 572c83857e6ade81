"""Sales metrics at any grain, re-aggregation of marts and audit counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions.ratio import safe_ratio

MEASURES = ["order_quantity", "gross_sales_amount", "net_sales_amount", "discount_amount"]


def metric_columns(
    order_id: str = "sales_order_id",
    customer_id: str = "customer_id",
) -> list[Column]:
    """The seven additive and distinct metrics over order lines."""
    return [
        F.count(F.lit(1)).alias("order_line_count"),
        F.countDistinct(order_id).alias("order_count"),
        F.countDistinct(customer_id).alias("customer_count"),
        F.sum("order_quantity").cast("bigint").alias("order_quantity"),
        F.sum("gross_sales_amount").alias("gross_sales_amount"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
        F.sum("discount_amount").alias("discount_amount"),
    ]


def with_ratios(df: DataFrame, order_count: str = "order_count") -> DataFrame:
    """Average order value (net / orders) and discount rate (discount / gross)."""
    return df.withColumn(
        "average_order_value", safe_ratio("net_sales_amount", order_count)
    ).withColumn("discount_rate", safe_ratio("discount_amount", "gross_sales_amount"))


def sales_metrics(lines: DataFrame, by: list[str]) -> DataFrame:
    """The nine sales metrics of order lines grouped ``by`` (exact counts).

    NULL group values form their own group.  With no ``by`` the result is a
    single row, also over no lines.
    """
    grouped = lines.groupBy(*by) if by else lines.groupBy()
    return with_ratios(grouped.agg(*metric_columns()))


def sum_keeping_type(df: DataFrame, column: str) -> Column:
    """Sum of a decimal column in the column's own precision.

    Spark widens a decimal sum by ten digits; re-aggregated mart amounts keep
    the mart's type (totals of a mart cannot exceed it).
    """
    return F.sum(column).cast(df.schema[column].dataType).alias(column)


def reaggregate(mart: DataFrame, by: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Sum a mart to a coarser grain and recompute the ratios from the sums.

    Order counts are summed, so an order present in two finer groups counts
    twice; that is the documented meaning of these roll-ups.
    """
    aggs = [
        sum_keeping_type(mart, "net_sales_amount"),
        F.sum("gross_sales_amount").alias("gross_sales_amount"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("order_quantity").cast("bigint").alias("order_quantity"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
    ] + list(extra or [])
    grouped = mart.groupBy(*by) if by else mart.groupBy()
    return with_ratios(grouped.agg(*aggs))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).count().where("count > 1")


def count_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``duplicate_keys`` (values held twice or more) and ``excess_rows``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"),
    )
