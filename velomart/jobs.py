"""Runnable jobs: each takes a session and the folder of raw extracts.

Every function here has the signature ``(spark, raw_root) -> DataFrame`` and
returns the named table of the sales model computed over every row of the
raw tables in ``raw_root`` (one ``<source>.parquet`` per source).

Jobs over the same folder in one session share one :class:`SalesWarehouse`,
whose layers are persisted under the shared checkpoint folder the first
time a job needs them; reports then read stored marts instead of recomputing
the star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.scd import resolve_late_members as with_real_members
from velomart.plans import analyses, repairs, reports
from velomart.plans.history import replay_product
from velomart.plans.incremental import FactLoader, store_by_month
from velomart.plans.refresh import bi_refresh as refresh_bi
from velomart.plans.validation import record_rule_counts
from velomart.plans.warehouse import SalesWarehouse, open_warehouse
from velomart.session import new_run_folder
from velomart.sources.files import export_json as write_json
from velomart.sources.files import export_summary
from velomart.sources.layout import files_read, interleaved
from velomart.plans.cleanse import SPECS, typed

_OPEN: dict[tuple[str, str], SalesWarehouse] = {}


def warehouse(spark: SparkSession, raw_root: str) -> SalesWarehouse:
    """The session's warehouse over ``raw_root``, opened on first use."""
    key = (spark.sparkContext.applicationId, raw_root.rstrip("/"))
    wh = _OPEN.get(key)
    if wh is None:
        wh = open_warehouse(spark, raw_root)
        _OPEN[key] = wh
    return wh


# ---------------------------------------------------------------- cleansing


def clean_order_header(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("order_header")


def clean_order_detail(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("order_detail")


def clean_person(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("person")


def clean_address(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("address")


def clean_product(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("product")


def clean_product_subcategory(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("product_subcategory")


def clean_product_category(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("product_category")


def clean_sales_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("sales_customer")


def clean_state_province(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("state_province")


def clean_sales_territory(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("sales_territory")


def clean_special_offer(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("special_offer")


def clean_currency_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("currency_rate")


def clean_email_address(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("email_address")


def clean_country_region(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("country_region")


def clean_special_offer_product(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).clean("special_offer_product")


QUARANTINE_COLUMNS = [
    "sales_order_id",
    "sales_order_detail_id",
    "order_quantity",
    "product_id",
    "special_offer_id",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "modified_at",
    "source_file",
    "extracted_at",
    "failed_rules",
]


def expect_quarantine(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rejected order lines with the names of the rules they broke."""
    return warehouse(spark, raw_root).quarantine("order_detail").select(*QUARANTINE_COLUMNS)


def expect_metrics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Passed and failed rows per rule for every cleansing job."""
    return warehouse(spark, raw_root).rule_metrics()


def expect_metrics_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Passed and failed rows per rule for every delivery of every source."""
    wh = warehouse(spark, raw_root)
    return record_rule_counts({s: wh.raw(s) for s in SPECS}, new_run_folder(spark, "rule_counts"))


def preview_order_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Ten raw order lines for a quick look (which ten is unspecified)."""
    return warehouse(spark, raw_root).raw("order_detail").limit(10)


# ---------------------------------------------------------------- star


def dim_product(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).dim_product()


def dim_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).dim_customer()


def dim_sales_territory(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).dim_sales_territory()


def dim_currency(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).dim_currency()


def dim_promotion(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).dim_promotion()


def dim_date(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).dim_date()


def fact_internet_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).fact_internet_sales()


def resolve_late_members(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).resolved_customer()


# ---------------------------------------------------------------- marts


def mart_order_line(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).mart_order_line()


def mart_monthly(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).mart_monthly()


def mart_product(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).mart_product()


def mart_territory(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).mart_territory()


def mart_customer_segments(spark: SparkSession, raw_root: str) -> DataFrame:
    return warehouse(spark, raw_root).mart_customer_segments()


# ---------------------------------------------------------------- reports


def _report(name: str):
    def job(spark: SparkSession, raw_root: str) -> DataFrame:
        return warehouse(spark, raw_root).report(name)

    job.__name__ = name
    job.__doc__ = getattr(reports, name).__doc__
    return job


kpi_summary = _report("kpi_summary")
monthly_trend = _report("monthly_trend")
yearly_summary = _report("yearly_summary")
monthly_discount_impact = _report("monthly_discount_impact")
category_performance = _report("category_performance")
subcategory_performance = _report("subcategory_performance")
top_products = _report("top_products")
high_discount_products = _report("high_discount_products")
territory_group_performance = _report("territory_group_performance")
territory_ranking = _report("territory_ranking")
territory_discounts = _report("territory_discounts")
income_segments = _report("income_segments")
education_occupation = _report("education_occupation")
top_segments = _report("top_segments")
segment_comparison = _report("segment_comparison")
product_discount_ranking = _report("product_discount_ranking")
territory_discount_ranking = _report("territory_discount_ranking")
average_selling_price = _report("average_selling_price")
discounted_sales = _report("discounted_sales")
sales_growth = _report("sales_growth")
high_discount_low_sales = _report("high_discount_low_sales")

# The dashboard's shared filters in their example setting.
EXAMPLE_FILTERS = {
    "order_year": [2023],
    "territory_group": ["Continental"],
    "product_category_name": ["Cycles"],
}


def filtered_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """The monthly trend under the example dashboard filters."""
    return reports.filtered_report(warehouse(spark, raw_root).report("monthly_trend"), EXAMPLE_FILTERS)


# ---------------------------------------------------------------- analyses


def mart_order_line_exact_metrics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Exact order and customer counts at each report's grain, beside the report's summed counts."""
    wh = warehouse(spark, raw_root)
    return analyses.exact_report_metrics(wh.mart_order_line(), wh.aggregate_marts())


def sales_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each order month's online sales as known after each delivery month."""
    wh = warehouse(spark, raw_root)
    deliveries = wh.raw("order_detail").select("extracted_at").union(wh.raw("order_header").select("extracted_at"))
    return analyses.sales_restatement(wh.clean("order_detail"), wh.clean("order_header"), deliveries)


def customer_contacts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Contact list of current personal customers."""
    wh = warehouse(spark, raw_root)
    return analyses.customer_contacts(
        wh.dim_customer(),
        wh.clean("email_address"),
        wh.raw("email_address"),
        wh.clean("country_region"),
        wh.raw("country_region"),
    )


def customer_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers who order again in the months after their first purchase."""
    return analyses.customer_retention(warehouse(spark, raw_root).mart_order_line())


def products_bought_together(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pairs of products bought in one order, with their lift."""
    return analyses.products_bought_together(warehouse(spark, raw_root).mart_order_line())


# ---------------------------------------------------------------- one step at a time


def scd2_replay_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """Product history built snapshot by snapshot, stored after each, last one replayed."""
    wh = warehouse(spark, raw_root)
    return replay_product(
        spark,
        wh.clean("product"),
        wh.clean("product_subcategory"),
        wh.clean("product_category"),
        wh.clean("order_detail"),
        new_run_folder(spark, "replay_product"),
    )


def fact_incremental_upsert(spark: SparkSession, raw_root: str) -> DataFrame:
    """The fact loaded delivery by delivery, upserted at line grain, last load rerun."""
    wh = warehouse(spark, raw_root)
    loader = FactLoader(spark, wh, new_run_folder(spark, "fact_loads"))
    loader.run()
    last = loader.table.last()
    if last is not None:
        loader.run_load(last["applied_at"])
    return loader.table.current()


def export_json(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each raw table dumped to its own folder of ten JSON files, then counted back."""
    wh = warehouse(spark, raw_root)
    folders = write_json({s: wh.raw(s) for s in SPECS}, new_run_folder(spark, "export"), files=10)
    return export_summary(spark, folders)


def bi_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Marts and dashboard datasets rebuilt from the stored star; rows per written table."""
    counts, _audits = refresh_bi(spark, warehouse(spark, raw_root), new_run_folder(spark, "bi"))
    return counts


def fact_rule_metrics(spark: SparkSession, raw_root: str) -> DataFrame:
    """Passed and failed staged lines per fact rule (why lines leave the fact)."""
    from velomart.operators.quality import expect_metrics
    from velomart.plans.fact import FACT_RULES

    return expect_metrics(warehouse(spark, raw_root).staged_fact(), FACT_RULES, "fact_internet_sales")


def quarantine_retry(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order lines released from quarantine once their discount percentage is read as a share.

    Clean and rejected lines are stored; the released ones move from one to the other.
    """
    lines = typed(warehouse(spark, raw_root).raw("order_detail"), "order_detail")
    store = repairs.RetriedQuarantine(
        spark, new_run_folder(spark, "quarantine"), lines.schema, SPECS["order_detail"].rules, repairs.percentages_as_shares
    )
    store.receive(lines)
    return store.retry().select(*QUARANTINE_COLUMNS[:-1])


def clustered_fact(spark: SparkSession, raw_root: str) -> DataFrame:
    """The fact stored so that filters on date, product and customer all skip files; how much such filters read."""
    filtered = ["order_date_key", "product_key", "customer_key"]
    path = f"{new_run_folder(spark, 'clustered')}/fact_internet_sales"
    interleaved(warehouse(spark, raw_root).fact_internet_sales(), filtered).write.parquet(path)
    return files_read(spark.read.parquet(path), filtered)


def late_member_fact_repair(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fact lines that change from a placeholder's key to the real member's, once it has arrived.

    The repaired histories and the fact, of which only affected months are rewritten, are stored.
    """
    wh, root = warehouse(spark, raw_root), new_run_folder(spark, "late_members")
    histories = {name: getattr(wh, name)() for name in repairs.LATE_DIMENSIONS}
    for name, (member, _, _) in repairs.LATE_DIMENSIONS.items():
        with_real_members(histories[name], [member]).write.parquet(f"{root}/{name}")
    table = store_by_month(spark, wh.fact_internet_sales(), f"{root}/fact_internet_sales")
    repairs.replaced_keys(wh.fact_internet_sales(), wh.clean("order_detail"), wh.clean("order_header"), histories).write.parquet(f"{root}/replaced_keys")
    replaced = spark.read.parquet(f"{root}/replaced_keys")
    repairs.repair_stored_fact(table, replaced)
    return replaced


# ---------------------------------------------------------------- audits


def _audit(name: str):
    def job(spark: SparkSession, raw_root: str) -> DataFrame:
        return warehouse(spark, raw_root).audit(name)

    job.__name__ = name
    return job


audit_unique_keys = _audit("audit_unique_keys")
audit_current_rows = _audit("audit_current_rows")
audit_scd2_overlap = _audit("audit_scd2_overlap")
audit_fact_grain = _audit("audit_fact_grain")
audit_foreign_keys = _audit("audit_foreign_keys")
audit_measures = _audit("audit_measures")
audit_fact_count = _audit("audit_fact_count")
audit_mart_count = _audit("audit_mart_count")
audit_mart_grain = _audit("audit_mart_grain")
audit_mart_totals = _audit("audit_mart_totals")
audit_aggregate_totals = _audit("audit_aggregate_totals")
audit_rates = _audit("audit_rates")
audit_display_fields = _audit("audit_display_fields")
audit_group_labels = _audit("audit_group_labels")
audit_calendar_coverage = _audit("audit_calendar_coverage")
audit_reports = _audit("audit_reports")
audit_staging = _audit("audit_staging")

__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]
