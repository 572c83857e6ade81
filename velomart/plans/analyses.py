"""Analyses of the sales model: exact metrics, restated months, contacts, retention and baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions.ratio import safe_ratio
from velomart.operators.metrics import sales_metrics

#: Reports that add up a mart's counts: their groups and that mart.
SUMMED_REPORTS = {
    "kpi_summary": ([], "mart_monthly"),
    "yearly_summary": (["order_year"], "mart_monthly"),
    "category_performance": (["product_category_name"], "mart_product"),
    "subcategory_performance": (["product_category_name", "product_subcategory_name"], "mart_product"),
    "territory_group_performance": (["territory_group"], "mart_territory"),
    "income_segments": (["yearly_income"], "mart_customer_segments"),
    "education_occupation": (["education", "occupation"], "mart_customer_segments"),
    "segment_comparison": (["yearly_income", "education", "occupation"], "mart_customer_segments"),
}
EXACT = [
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
GROUPS = ["group_1", "group_2", "group_3"]


def exact_report_metrics(lines: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct counts at each report's grain, beside the counts the report adds up.

    An order or customer found in several rows of a mart counts once here and
    several times in the report.  Group values come as text, unused ones NULL.
    """

    def labelled(df: DataFrame, report: str, by: list[str]) -> list[Column]:
        groups = [F.col(c).cast("string") for c in by] + [F.lit(None).cast("string")] * (len(GROUPS) - len(by))
        return [F.lit(report).alias("report_name"), *[g.alias(name) for g, name in zip(groups, GROUPS)]]

    exact, summed = [], []
    for report, (by, mart) in SUMMED_REPORTS.items():
        own = sales_metrics(lines, by)
        exact.append(own.select(*labelled(own, report, by), *EXACT))
        totals = marts[mart].groupBy(*by).agg(
            F.coalesce(F.sum("order_count"), F.lit(0)).alias("summed_order_count"),
            F.coalesce(F.sum("customer_count"), F.lit(0)).alias("summed_customer_count"),
        )
        summed.append(totals.select(*labelled(totals, report, by), "summed_order_count", "summed_customer_count"))
    # One row of each kind per group: grouping pairs them, NULL group values included.
    both = reduce(DataFrame.unionByName, exact).unionByName(reduce(DataFrame.unionByName, summed), allowMissingColumns=True)
    paired = both.groupBy("report_name", *GROUPS).agg(*[F.max(c).alias(c) for c in both.columns[1 + len(GROUPS):]])
    return paired.withColumn("summed_average_order_value", safe_ratio("net_sales_amount", "summed_order_count"))


def _versions(rows: DataFrame, keys: list[str], ranked_by: list[str], values: list[str]) -> DataFrame:
    """The newest row per key after each delivery month that changed it, with the month that replaced it.

    Rows are reduced to one per key and month first, so work per key grows with
    the months in which the key was delivered.
    """
    packed = F.struct(*ranked_by, *[F.col(v).alias(f"_{v}") for v in values])
    monthly = rows.groupBy(*keys, F.trunc("extracted_at", "month").alias("since")).agg(F.max(packed).alias("newest"))
    deliveries = F.array_sort(F.collect_list(F.struct("since", "newest")))
    history = F.aggregate(
        deliveries,
        F.array().cast(f"array<struct<since:date,newest:{monthly.schema['newest'].dataType.simpleString()}>>"),
        lambda kept, new: F.when(
            (F.size(kept) == 0) | (new["newest"] > F.element_at(kept, -1)["newest"]), F.concat(kept, F.array(new))
        ).otherwise(kept),
    )
    per_key = monthly.groupBy(*keys).agg(history.alias("history"))
    each = per_key.select(*keys, "history", F.posexplode("history").alias("place", "version"))
    return each.select(
        *keys,
        F.col("version.since").alias("since"),
        F.get("history", F.col("place") + 1)["since"].alias("until"),
        *[F.col(f"version.newest._{v}").alias(v) for v in values],
    )


def sales_restatement(lines: DataFrame, headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Online sales per order month as known after each delivery month.

    ``lines`` and ``headers`` are cleansed rows, ``deliveries`` holds every
    ``extracted_at``.  Nothing is restaged per delivery: each version of a line
    under a version of its header adds to its order month when it appears and
    takes the same away when it is replaced, and running totals of those
    changes give every month's figures.
    """
    line = _versions(
        lines, ["sales_order_id", "sales_order_detail_id"], ["modified_at", "extracted_at", "line_total"], ["line_total"]
    )
    order = _versions(
        headers,
        ["sales_order_id"],
        ["modified_at", "extracted_at", "online_order_flag", "order_date"],
        ["online_order_flag", "order_date"],
    ).where("online_order_flag")
    order = order.select("sales_order_id", F.trunc("order_date", "month").alias("order_month"),
                         F.col("since").alias("_since"), F.col("until").alias("_until"))
    spans = line.join(order, "sales_order_id").select(
        "order_month", "line_total", F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until")
    ).where("until IS NULL OR since < until")
    steps = F.array(F.struct(F.col("since").alias("delivery_month"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("delivery_month"), F.lit(-1).alias("sign")))
    changes = (
        spans.select("order_month", "line_total", F.inline(steps))
        .where("delivery_month IS NOT NULL")
        .groupBy("order_month", "delivery_month")
        .agg(F.sum("sign").alias("lines"), F.sum(F.when(F.col("sign") > 0, F.col("line_total")).otherwise(-F.col("line_total"))).alias("amount"))
    )
    # From here on there is one row per pair of months.
    months = deliveries.select(F.trunc("extracted_at", "month").alias("m")).distinct().agg(F.collect_list("m")).scalar()
    grid = changes.groupBy("order_month").agg(F.min("delivery_month").alias("first")).withColumn("months", months)
    grid = grid.select("order_month", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("delivery_month"))
    known = grid.join(changes, ["order_month", "delivery_month"], "left")
    running = "OVER (PARTITION BY order_month ORDER BY delivery_month)"
    return known.select(
        "order_month",
        "delivery_month",
        F.expr(f"sum(coalesce(lines, 0)) {running}").cast("bigint").alias("order_line_count"),
        F.expr(f"sum(coalesce(amount, 0)) {running}").cast("decimal(28,4)").alias("net_sales_amount"),
        F.coalesce("amount", F.lit(0)).cast("decimal(29,4)").alias("change_amount"),
    )


def _latest_delivery(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    return cleaned.where(F.col("extracted_at") == raw.agg(F.max("extracted_at")).scalar())


def customer_contacts(
    customer: DataFrame, emails: DataFrame, raw_emails: DataFrame, countries: DataFrame, raw_countries: DataFrame
) -> DataFrame:
    """Current personal customers with name, newest email address and last ship-to city and country.

    Addresses and country names are those of the latest delivery of their
    source; a person's highest address id counts, even without an address.
    """
    current = customer.where("valid_to IS NULL AND person_id IS NOT NULL")
    email = _latest_delivery(emails, raw_emails).groupBy(F.col("business_entity_id").alias("person_id")).agg(
        F.max(F.struct("email_address_id", "email_address")).alias("newest")
    )
    country = _latest_delivery(countries, raw_countries).groupBy("country_region_code").agg(
        F.max("country_region_name").alias("country_region_name")
    )
    return current.join(email, "person_id", "left").join(country, "country_region_code", "left").select(
        "customer_id",
        "account_number",
        "title",
        "first_name",
        "last_name",
        F.col("newest.email_address").alias("email_address"),
        "email_promotion",
        "city",
        "postal_code",
        "country_region_code",
        "country_region_name",
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase: customers who order again in later months, and what they spend."""
    # An order has one customer and one date, so its count adds up over customers.
    monthly = lines.where("customer_id IS NOT NULL").groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.countDistinct("sales_order_id").alias("orders"), F.sum("net_sales_amount").alias("net")
    )
    cohorts = monthly.withColumn("cohort_month", F.expr("min(month) OVER (PARTITION BY customer_id)"))
    apart = F.months_between("month", "cohort_month").cast("int")
    active = cohorts.groupBy("cohort_month", apart.alias("months_since_first")).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("order_count"), F.sum("net").cast("decimal(28,4)").alias("net_sales_amount")
    )
    # Every customer of a cohort is active in its first month.
    whole = active.withColumn(
        "cohort_customers", F.expr("max(if(months_since_first = 0, active_customers, NULL)) OVER (PARTITION BY cohort_month)")
    )
    return whole.select(
        "cohort_month", "months_since_first", "cohort_customers", "active_customers", "order_count", "net_sales_amount",
        safe_ratio("active_customers", "cohort_customers").alias("retention_rate"),
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in one order, and how much more often than chance (``lift``).

    Orders with the same products are counted together first, so pairs are
    formed once per distinct basket and not once per order.
    """
    baskets = (
        lines.where("product_id IS NOT NULL")
        .groupBy("sales_order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(F.count("*").alias("orders"))
    )
    single = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    first = baskets.select("products", "orders", F.posexplode("products").alias("place", "product_id_a"))
    pairs = first.select("product_id_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_id_b"), "orders")
    pairs = pairs.groupBy("product_id_a", "product_id_b").agg(F.sum("orders").alias("order_count"))
    count_of = lambda side: single.select(F.col("product").alias(f"product_id_{side}"), F.col("orders").alias(f"order_count_{side}"))
    both = pairs.join(count_of("a"), "product_id_a").join(count_of("b"), "product_id_b")
    everything = baskets.agg(F.sum("orders")).scalar().cast("double")
    by_chance = F.col("order_count_a").cast("double") * F.col("order_count_b")
    return both.select(
        "product_id_a", "product_id_b", "order_count", "order_count_a", "order_count_b",
        (F.col("order_count") * everything / by_chance).alias("lift"),
    )
