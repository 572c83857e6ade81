"""The internet sales fact: online order lines with keys resolved at order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.keys import date_key
from velomart.operators.joins import lookup, point_in_time_join
from velomart.operators.latest import latest_per_key
from velomart.operators.quality import expect_drop, expect_quarantine
from velomart.plans.dimensions import BASE_CURRENCY_ID

GRAIN = ["sales_order_id", "sales_order_detail_id"]

FACT_COLUMNS = [
    "sales_order_id",
    "sales_order_detail_id",
    "sales_order_number",
    "product_key",
    "customer_key",
    "promotion_key",
    "currency_key",
    "sales_territory_key",
    "order_date_key",
    "due_date_key",
    "ship_date_key",
    "order_quantity",
    "unit_price",
    "sales_amount",
    "sales_amount_before_discount",
    "discount_amount",
    "modified_at",
]

FACT_RULES = {
    **{
        f"{c}_required": f"{c} IS NOT NULL"
        for c in [
            "sales_order_id",
            "sales_order_detail_id",
            "product_key",
            "customer_key",
            "promotion_key",
            "currency_key",
            "sales_territory_key",
            "order_date_key",
            "due_date_key",
            "modified_at",
        ]
    },
    "quantity_positive": "order_quantity > 0",
    **{
        f"{c}_non_negative": f"{c} >= 0"
        for c in ["unit_price", "sales_amount", "sales_amount_before_discount", "discount_amount"]
    },
}


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(
        df, keys, [F.col("modified_at").desc_nulls_last(), F.col("extracted_at").desc_nulls_last()]
    )


def newest_lines(lines: DataFrame) -> DataFrame:
    """The newest delivered row of every order line (re-sent or corrected lines)."""
    return _newest(lines, GRAIN)


def newest_headers(headers: DataFrame) -> DataFrame:
    """The newest delivered row of every order header."""
    return _newest(headers, ["sales_order_id"])


def resolved_headers(
    headers: DataFrame, customer: DataFrame, territory: DataFrame, currency: DataFrame
) -> DataFrame:
    """Online headers with customer, territory and currency keys as of the order date.

    Keys are resolved once per order rather than once per line; lines join the
    result afterwards.  Orders are dealt out by id before they take the keys of
    the small dimensions, which then need not be shuffled.
    """
    h = newest_headers(headers).where(F.col("online_order_flag")).select(
        "sales_order_id",
        "sales_order_number",
        "customer_id",
        "territory_id",
        F.coalesce("currency_rate_id", F.lit(BASE_CURRENCY_ID).cast("bigint")).alias("_rate_id"),
        "order_date",
        "due_date",
        "ship_date",
        F.col("modified_at").alias("_header_modified"),
    )
    at = F.col("order_date")
    h = point_in_time_join(h, customer, F.col("customer_id"), "customer_id", at, {"customer_key": "customer_key"})
    h = h.drop("customer_id").repartition("sales_order_id")
    h = point_in_time_join(
        h, territory, F.col("territory_id"), "territory_id", at, {"sales_territory_key": "sales_territory_key"}
    )
    h = point_in_time_join(h, currency, F.col("_rate_id"), "currency_rate_id", at, {"currency_key": "currency_key"})
    return h.drop("territory_id", "_rate_id")


def stage_fact(
    lines: DataFrame,
    headers: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    territory: DataFrame,
    currency: DataFrame,
    promotion: DataFrame,
) -> DataFrame:
    """Every online order line with keys and measures, before the drop rules."""
    h = resolved_headers(headers, customer, territory, currency)
    # Dealing lines out by order once serves both the choice of the newest and the join.
    l = newest_lines(lines.repartition("sales_order_id")).select(
        *GRAIN,
        "product_id",
        "special_offer_id",
        "order_quantity",
        "unit_price",
        "unit_price_discount",
        "line_total",
        F.col("modified_at").alias("_line_modified"),
    )
    staged = l.join(h, "sales_order_id")
    staged = point_in_time_join(
        staged, product, F.col("product_id"), "product_id", F.col("order_date"), {"product_key": "product_key"}
    )
    staged = lookup(staged, promotion, F.col("special_offer_id"), "special_offer_id", {"promotion_key": "promotion_key"})
    gross = F.col("unit_price") * F.col("order_quantity")
    return staged.select(
        *GRAIN,
        "sales_order_number",
        "product_key",
        "customer_key",
        "promotion_key",
        "currency_key",
        "sales_territory_key",
        date_key("order_date").alias("order_date_key"),
        date_key("due_date").alias("due_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        "order_quantity",
        "unit_price",
        F.col("line_total").alias("sales_amount"),
        gross.alias("sales_amount_before_discount"),
        (gross * F.col("unit_price_discount")).alias("discount_amount"),
        F.greatest("_line_modified", "_header_modified").alias("modified_at"),
    )


def fact_internet_sales(staged: DataFrame) -> DataFrame:
    """Staged lines that pass every fact rule."""
    return expect_drop(staged, FACT_RULES).select(*FACT_COLUMNS)


def rejected_fact_lines(staged: DataFrame) -> DataFrame:
    """Staged lines the fact rules drop, with the names of the broken rules."""
    return expect_quarantine(staged, FACT_RULES)


def merge_changes(current: DataFrame | None, staged: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """Classify each grain key of a load: inserted, updated, deleted or unchanged.

    A load applies the complete restaged fact: new lines are inserted,
    changed lines overwritten and lines no longer staged deleted, so the
    table after the load equals ``staged``.  This returns ``keys`` and
    ``change`` for reporting what the load did.
    """
    values = [c for c in staged.columns if c not in keys]
    new = staged.select(*keys, F.struct(*values).alias("_new"))
    if current is None:
        return new.select(*keys, F.lit("inserted").alias("change"))
    old = current.select(*keys, F.struct(*values).alias("_old"))
    joined = old.join(new, keys, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(*keys, change.alias("change"))
