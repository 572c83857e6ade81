"""Dashboard datasets. Each reads marts only.

Roll-ups (by year, category, territory group, income band...) sum the finer
mart's order counts and customer counts: an order spanning two groups counts
in both, as the dashboards always showed.  :func:`velomart.operators.metrics.sales_metrics`
over the wide mart gives exact distinct counts at any grain when needed.
Top-k reports break ties on their group columns so that the cut is
deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.ratio import safe_ratio
from velomart.operators.metrics import reaggregate, sales_metrics, sum_keeping_type
from velomart.plans.marts import PRODUCT_KEYS, SEGMENT_KEYS, TERRITORY_KEYS

TOTALS = [
    "net_sales_amount",
    "gross_sales_amount",
    "discount_amount",
    "order_quantity",
    "order_count",
    "average_order_value",
    "discount_rate",
]
TREND = [
    "order_year",
    "order_month",
    "order_month_name",
    "order_month_start_date",
    "net_sales_amount",
    "gross_sales_amount",
    "discount_amount",
    "order_quantity",
    "order_count",
    "customer_count",
    "average_order_value",
    "discount_rate",
]
TOTALS_WITH_CUSTOMERS = [
    "net_sales_amount",
    "gross_sales_amount",
    "discount_amount",
    "order_quantity",
    "order_count",
    "customer_count",
    "average_order_value",
    "discount_rate",
]
DISCOUNT_VIEW = ["gross_sales_amount", "discount_amount", "net_sales_amount", "discount_rate"]


def _month_start(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month_start_date", F.make_date("order_year", "order_month", F.lit(1)))


def kpi_summary(monthly: DataFrame, lines: DataFrame) -> DataFrame:
    """Headline totals from the monthly mart with the true distinct customer count."""
    totals = reaggregate(monthly, [])
    customers = lines.agg(F.countDistinct("customer_id").alias("customer_count"))
    # Both sides are single-row aggregates; the join on a constant pairs them.
    joined = totals.withColumn("_one", F.lit(1)).join(customers.withColumn("_one", F.lit(1)), "_one")
    return joined.select(*TOTALS_WITH_CUSTOMERS)


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly metrics with a month-start date, in time order."""
    return _month_start(monthly).select(*TREND).orderBy("order_year", "order_month")


def yearly_summary(monthly: DataFrame) -> DataFrame:
    """Totals per order year."""
    return reaggregate(monthly, ["order_year"]).select("order_year", *TOTALS).orderBy("order_year")


def monthly_discount_impact(monthly: DataFrame) -> DataFrame:
    """Gross, discount, net and discount rate by month."""
    return (
        _month_start(monthly)
        .select("order_year", "order_month", "order_month_name", "order_month_start_date", *DISCOUNT_VIEW)
        .orderBy("order_year", "order_month")
    )


def category_performance(product: DataFrame) -> DataFrame:
    """Totals and distinct products per category, largest net first."""
    by = ["product_category_name"]
    return (
        reaggregate(product, by, [F.countDistinct("product_id").alias("product_count")])
        .select(*by, *TOTALS, "product_count")
        .orderBy(F.col("net_sales_amount").desc_nulls_last(), *by)
    )


def subcategory_performance(product: DataFrame) -> DataFrame:
    """Totals and distinct products per category and subcategory."""
    by = ["product_category_name", "product_subcategory_name"]
    return (
        reaggregate(product, by, [F.countDistinct("product_id").alias("product_count")])
        .select(*by, *TOTALS, "product_count")
        .orderBy(F.col("net_sales_amount").desc_nulls_last(), *by)
    )


def top_products(product: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` product rows with the largest net sales."""
    return (
        product.orderBy(
            F.col("net_sales_amount").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in PRODUCT_KEYS]
        )
        .limit(k)
        .select(*PRODUCT_KEYS, *TOTALS_WITH_CUSTOMERS)
    )


def high_discount_products(product: DataFrame, min_orders: int = 10, k: int = 25) -> DataFrame:
    """Among product rows with at least ``min_orders`` orders, the ``k`` most discounted."""
    return (
        product.where(F.col("order_count") >= min_orders)
        .orderBy(
            F.col("discount_rate").desc_nulls_last(),
            F.col("net_sales_amount").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in PRODUCT_KEYS],
        )
        .limit(k)
        .select(
            "product_category_name",
            "product_subcategory_name",
            "product_id",
            "product_name",
            "net_sales_amount",
            "gross_sales_amount",
            "discount_amount",
            "order_count",
            "discount_rate",
        )
    )


def territory_group_performance(territory: DataFrame) -> DataFrame:
    """Totals per territory group with summed territory customer counts."""
    by = ["territory_group"]
    return (
        reaggregate(territory, by, [F.sum("customer_count").cast("bigint").alias("territory_customer_count_sum")])
        .select(*by, *TOTALS, "territory_customer_count_sum")
        .orderBy(F.col("net_sales_amount").desc_nulls_last(), *by)
    )


def territory_ranking(territory: DataFrame) -> DataFrame:
    """All territories by net sales, largest first."""
    return territory.select(*TERRITORY_KEYS, *TOTALS_WITH_CUSTOMERS).orderBy(
        F.col("net_sales_amount").desc_nulls_last(), *TERRITORY_KEYS
    )


def territory_discounts(territory: DataFrame) -> DataFrame:
    """Territories by discount rate, then net sales."""
    return territory.select(
        "territory_country_region_code", "territory_group", "territory_name", *DISCOUNT_VIEW
    ).orderBy(F.col("discount_rate").desc_nulls_last(), F.col("net_sales_amount").desc_nulls_last())


def income_segments(segments: DataFrame) -> DataFrame:
    """Totals per yearly-income band."""
    by = ["yearly_income"]
    return (
        reaggregate(segments, by, [F.sum("customer_count").cast("bigint").alias("segment_customer_count_sum")])
        .select(*by, *TOTALS, "segment_customer_count_sum")
        .orderBy(F.col("net_sales_amount").desc_nulls_last(), *by)
    )


def education_occupation(segments: DataFrame) -> DataFrame:
    """Totals per education and occupation pair."""
    by = ["education", "occupation"]
    return (
        reaggregate(segments, by, [F.sum("customer_count").cast("bigint").alias("segment_customer_count_sum")])
        .select(*by, *TOTALS, "segment_customer_count_sum")
        .orderBy(F.col("net_sales_amount").desc_nulls_last(), *by)
    )


def top_segments(segments: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` demographic segments with the largest net sales."""
    return (
        segments.orderBy(
            F.col("net_sales_amount").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in SEGMENT_KEYS]
        )
        .limit(k)
        .select(*SEGMENT_KEYS, *TOTALS_WITH_CUSTOMERS)
    )


def segment_comparison(segments: DataFrame) -> DataFrame:
    """Summed sales by income, education and occupation, without ratios."""
    by = ["yearly_income", "education", "occupation"]
    return segments.groupBy(*by).agg(
        sum_keeping_type(segments, "net_sales_amount"),
        F.sum("gross_sales_amount").alias("gross_sales_amount"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("order_quantity").cast("bigint").alias("order_quantity"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("customer_count").cast("bigint").alias("customer_count"),
    )


def product_discount_ranking(product: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` product rows with the highest discount rate among those with gross sales."""
    return (
        product.where(F.col("gross_sales_amount") > 0)
        .orderBy(
            F.col("discount_rate").desc_nulls_last(),
            F.col("discount_amount").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in PRODUCT_KEYS],
        )
        .limit(k)
        .select(*PRODUCT_KEYS, *DISCOUNT_VIEW)
    )


def territory_discount_ranking(territory: DataFrame) -> DataFrame:
    """Territories with gross sales, by discount rate then discount amount."""
    return (
        territory.where(F.col("gross_sales_amount") > 0)
        .select(*TERRITORY_KEYS, *DISCOUNT_VIEW)
        .orderBy(F.col("discount_rate").desc_nulls_last(), F.col("discount_amount").desc_nulls_last())
    )


def average_selling_price(lines: DataFrame) -> DataFrame:
    """Net sales per unit sold, by product category."""
    return (
        lines.groupBy("product_category_name")
        .agg(
            F.sum("net_sales_amount").cast("decimal(28,4)").alias("net_sales_amount"),
            F.sum("order_quantity").cast("bigint").alias("order_quantity"),
        )
        .withColumn("average_selling_price", safe_ratio("net_sales_amount", "order_quantity"))
    )


def discounted_sales(lines: DataFrame, high_rate: float = 0.15) -> DataFrame:
    """Sales metrics of discounted lines and of high-discount lines (rate >= ``high_rate``)."""
    named = {
        "discounted": F.col("discount_amount") > 0,
        "high_discount": F.col("discount_rate") >= F.lit(high_rate),
    }
    parts = [
        sales_metrics(lines.where(cond), []).select(F.lit(name).alias("filter_name"), "*")
        for name, cond in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "filter_name",
        "order_line_count",
        "order_count",
        "customer_count",
        "order_quantity",
        "gross_sales_amount",
        "net_sales_amount",
        "discount_amount",
        "average_order_value",
        "discount_rate",
    )


def filtered_report(report: DataFrame, filters: Mapping[str, Iterable]) -> DataFrame:
    """Apply shared dashboard filters, skipping those whose column the report lacks.

    A row passes a filter when its value is in the allowed set; NULL never
    passes.  With no applicable filter the report is returned whole.
    """
    out = report
    for column, allowed in filters.items():
        if column in report.columns:
            out = out.where(F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))
    return out


def sales_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year net sales growth.

    The prior periods come from a self-join on the month index, so a month
    without sales is absent rather than zero.
    """
    m = monthly.select(
        "order_year",
        "order_month",
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("_idx"),
        "net_sales_amount",
    )
    prev_month = m.select((F.col("_idx") + 1).alias("_idx"), F.col("net_sales_amount").alias("prior_month_net_sales_amount"))
    prev_year = m.select((F.col("_idx") + 12).alias("_idx"), F.col("net_sales_amount").alias("prior_year_net_sales_amount"))
    j = m.join(prev_month, "_idx", "left").join(prev_year, "_idx", "left")

    def growth(prior: str):
        return safe_ratio(F.col("net_sales_amount") - F.col(prior), F.col(prior))

    return j.select(
        "order_year",
        "order_month",
        "net_sales_amount",
        "prior_month_net_sales_amount",
        growth("prior_month_net_sales_amount").alias("month_over_month_growth"),
        "prior_year_net_sales_amount",
        growth("prior_year_net_sales_amount").alias("year_over_year_growth"),
    ).orderBy("order_year", "order_month")


def high_discount_low_sales(product: DataFrame, min_rate: float = 0.10, max_net: float = 10000) -> DataFrame:
    """Product rows with a discount rate of at least ``min_rate`` but net sales below ``max_net``."""
    return product.where(
        (F.col("discount_rate") >= F.lit(min_rate)) & (F.col("net_sales_amount") < F.lit(max_net))
    ).select(*PRODUCT_KEYS, *DISCOUNT_VIEW)
