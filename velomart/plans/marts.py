"""Reporting marts: the wide order-line table and four aggregates of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.labels import display_default, display_name
from velomart.functions.ratio import safe_ratio
from velomart.operators.metrics import sales_metrics

MONTH_KEYS = ["order_year", "order_month", "order_month_name"]
PRODUCT_KEYS = [
    "product_category_name",
    "product_subcategory_name",
    "product_id",
    "product_name",
    "product_line",
    "product_class",
    "product_style",
    "product_color",
]
TERRITORY_KEYS = ["territory_country_region_code", "territory_group", "territory_id", "territory_name"]
SEGMENT_KEYS = [
    "yearly_income",
    "education",
    "occupation",
    "gender",
    "marital_status",
    "home_owner_flag",
    "commute_distance",
]
METRICS = [
    "order_line_count",
    "order_count",
    "customer_count",
    "order_quantity",
    "gross_sales_amount",
    "net_sales_amount",
    "discount_amount",
    "average_order_value",
    "discount_rate",
]

# The wide table's display columns; a missing value displays as 'Unknown'.
DISPLAY_COLUMNS = [
    "product_name",
    "product_category_name",
    "product_subcategory_name",
    "product_line",
    "product_class",
    "product_style",
    "product_color",
    "customer_name",
    "yearly_income",
    "education",
    "occupation",
    "gender",
    "marital_status",
    "home_owner_flag",
    "commute_distance",
    "customer_city",
    "customer_state_province",
    "territory_name",
    "territory_group",
]


def _dim(df: DataFrame, alias: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{alias}_{c}") for c in cols])


def mart_order_line(
    fact: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    promotion: DataFrame,
    currency: DataFrame,
    territory: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Each fact row with product, customer, promotion, currency, territory and date labels.

    Dimensions join on their surrogate key, so labels are those of the version
    current at the sale; a key carried by two versions yields two rows, which
    the mart audits report.  The calendar is broadcast: it has one row per day
    of the order span, independent of the data volume.  The other dimensions
    are broadcast or shuffled by Spark's own size check.
    """
    p = _dim(
        product,
        "p",
        ["product_key", "product_id", "product_name", "product_category_name", "product_subcategory_name",
         "product_line", "class", "style", "color"],
    )
    c = _dim(
        customer,
        "c",
        ["customer_key", "customer_id", "first_name", "middle_name", "last_name", *SEGMENT_KEYS, "city",
         "state_province_name"],
    )
    pr = _dim(promotion, "pr", ["promotion_key", "special_offer_id", "description", "promotion_type",
                                "promotion_category"])
    cu = _dim(currency, "cu", ["currency_key", "currency_rate_id", "from_currency_code", "to_currency_code"])
    t = _dim(territory, "t", ["sales_territory_key", "territory_id", "territory_name", "territory_group",
                              "country_region_code"])
    od = F.broadcast(_dim(calendar, "od", ["date_key", "date", "year", "quarter", "month", "month_name"]))
    dd = F.broadcast(_dim(calendar, "dd", ["date_key", "date"]))
    sd = F.broadcast(_dim(calendar, "sd", ["date_key", "date"]))
    j = (
        # Customers first: where they are too many to broadcast, rows are shuffled before they take other labels.
        fact.join(c, fact.customer_key == c.c_customer_key, "left")
        .join(p, fact.product_key == p.p_product_key, "left")
        .join(pr, fact.promotion_key == pr.pr_promotion_key, "left")
        .join(cu, fact.currency_key == cu.cu_currency_key, "left")
        .join(t, fact.sales_territory_key == t.t_sales_territory_key, "left")
        .join(od, fact.order_date_key == od.od_date_key, "left")
        .join(dd, fact.due_date_key == dd.dd_date_key, "left")
        .join(sd, fact.ship_date_key == sd.sd_date_key, "left")
    )
    return j.select(
        "sales_order_id",
        "sales_order_detail_id",
        "sales_order_number",
        "product_key",
        F.col("p_product_id").alias("product_id"),
        display_default("p_product_name").alias("product_name"),
        display_default("p_product_category_name").alias("product_category_name"),
        display_default("p_product_subcategory_name").alias("product_subcategory_name"),
        display_default("p_product_line").alias("product_line"),
        display_default("p_class").alias("product_class"),
        display_default("p_style").alias("product_style"),
        display_default("p_color").alias("product_color"),
        "customer_key",
        F.col("c_customer_id").alias("customer_id"),
        display_name("c_first_name", "c_middle_name", "c_last_name").alias("customer_name"),
        *[display_default(f"c_{k}").alias(k) for k in SEGMENT_KEYS],
        display_default("c_city").alias("customer_city"),
        display_default("c_state_province_name").alias("customer_state_province"),
        "promotion_key",
        F.col("pr_special_offer_id").alias("special_offer_id"),
        display_default("pr_description").alias("promotion_description"),
        display_default("pr_promotion_type").alias("promotion_type"),
        display_default("pr_promotion_category").alias("promotion_category"),
        "currency_key",
        F.col("cu_currency_rate_id").alias("currency_rate_id"),
        display_default("cu_from_currency_code", "Base").alias("from_currency_code"),
        display_default("cu_to_currency_code", "Base").alias("to_currency_code"),
        "sales_territory_key",
        F.col("t_territory_id").alias("territory_id"),
        display_default("t_territory_name").alias("territory_name"),
        display_default("t_territory_group").alias("territory_group"),
        display_default("t_country_region_code").alias("territory_country_region_code"),
        "order_date_key",
        F.col("od_date").alias("order_date"),
        F.col("od_year").alias("order_year"),
        F.col("od_quarter").alias("order_quarter"),
        F.col("od_month").alias("order_month"),
        F.col("od_month_name").alias("order_month_name"),
        "due_date_key",
        F.col("dd_date").alias("due_date"),
        "ship_date_key",
        F.col("sd_date").alias("ship_date"),
        "order_quantity",
        "unit_price",
        F.col("sales_amount_before_discount").alias("gross_sales_amount"),
        F.col("sales_amount").alias("net_sales_amount"),
        "discount_amount",
        safe_ratio("discount_amount", "sales_amount_before_discount").alias("discount_rate"),
    )


def _aggregate(lines: DataFrame, keys: list[str]) -> DataFrame:
    return sales_metrics(lines, keys).select(*keys, *METRICS)


def mart_monthly(lines: DataFrame) -> DataFrame:
    """Nine sales metrics by order year, month and month name."""
    return _aggregate(lines, MONTH_KEYS)


def mart_product(lines: DataFrame) -> DataFrame:
    """Nine sales metrics by product hierarchy and attributes (one row per label set)."""
    return _aggregate(lines, PRODUCT_KEYS)


def mart_territory(lines: DataFrame) -> DataFrame:
    """Nine sales metrics by sales territory."""
    return _aggregate(lines, TERRITORY_KEYS)


def mart_customer_segments(lines: DataFrame) -> DataFrame:
    """Nine sales metrics by customer demographic segment."""
    return _aggregate(lines, SEGMENT_KEYS)
