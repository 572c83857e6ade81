"""The sales warehouse: every layer from raw extracts to reports, built on demand.

:class:`SalesWarehouse` reads the twelve raw sources from one folder and
exposes each table of the model as a method.  Layers are built lazily and,
when the warehouse has a storage folder, persisted there as Parquet the first
time they are needed and read back afterwards.  Persisting cuts the lineage
between layers (a lost executor recomputes from the stored layer, not from
the raw files), gives the optimizer exact sizes for its broadcast decisions,
and lets every report read the stored marts, as dashboards do.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.latest import number_snapshots
from velomart.operators.scd import resolve_late_members, scd2_backfill
from velomart.plans import audits, dimensions, fact, marts, reports
from velomart.plans.cleanse import MODEL_SOURCES, STAMPS, quarantine, rule_metrics, stored_form
from velomart.session import new_run_folder, prepare
from velomart.sources.files import clustered

MARTS = ["mart_monthly", "mart_product", "mart_territory", "mart_customer_segments"]

#: Audits over the warehouse's own tables.
AUDITS = [
    "audit_unique_keys",
    "audit_current_rows",
    "audit_scd2_overlap",
    "audit_fact_grain",
    "audit_foreign_keys",
    "audit_measures",
    "audit_fact_count",
    "audit_mart_count",
    "audit_mart_grain",
    "audit_mart_totals",
    "audit_aggregate_totals",
    "audit_rates",
    "audit_display_fields",
    "audit_group_labels",
    "audit_calendar_coverage",
    "audit_reports",
    "audit_staging",
]


class SalesWarehouse:
    """Lazily built, optionally persisted, layers of the sales model.

    ``raw_root`` holds one Parquet table per raw source
    (``<raw_root>/<source>.parquet``); pass ``sources`` to read other
    DataFrames (for example landed bronze tables) instead.  ``store`` is the
    folder persisted layers go to; None keeps everything lazy.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str | None = None,
        store: str | None = None,
        sources: dict[str, DataFrame] | None = None,
    ):
        self.spark = prepare(spark)
        self.raw_root = raw_root.rstrip("/") if raw_root else None
        self.store = store.rstrip("/") if store else None
        self._sources = dict(sources or {})
        self._layers: dict[str, DataFrame] = {}
        # Layers may be requested from several threads (concurrent loads);
        # each is built and written by exactly one of them.
        self._lock = threading.RLock()

    # ------------------------------------------------------------------ plumbing

    def raw(self, source: str) -> DataFrame:
        if source in self._sources:
            return self._sources[source]
        if self.raw_root is None:
            raise KeyError(f"no input for {source}")
        return self.spark.read.parquet(f"{self.raw_root}/{source}.parquet")

    def _layer(
        self, name: str, build: Callable[[], DataFrame], layout: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        with self._lock:
            if name in self._layers:
                return self._layers[name]
            df = build()
            if self.store:
                path = f"{self.store}/{name}"
                out = layout(df) if layout else df
                out.write.mode("overwrite").parquet(path)
                df = self.spark.read.parquet(path)
            self._layers[name] = df
            return df

    def use_layer(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (for example a stored table) instead of building it."""
        self._layers[name] = df

    # ------------------------------------------------------------------ silver

    def clean(self, source: str) -> DataFrame:
        """Cleansed rows of ``source`` (stored with their ingestion and processing times)."""
        return self._layer(f"clean_{source}", lambda: stored_form(self.raw(source), source)).drop(*STAMPS)

    def quarantine(self, source: str) -> DataFrame:
        return quarantine(self.raw(source), source)

    def rule_metrics(self, sources: list[str] | None = None) -> DataFrame:
        parts = [rule_metrics(self.raw(s), s) for s in (sources or MODEL_SOURCES)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------------ gold

    def staged_product(self) -> DataFrame:
        return self._layer(
            "stage_product",
            lambda: dimensions.stage_product(
                self.clean("product"),
                self.clean("product_subcategory"),
                self.clean("product_category"),
                self.clean("order_detail"),
            ),
        )

    def product_snapshots(self) -> DataFrame:
        return number_snapshots(self.clean("product"), "extracted_at")

    def dim_product(self) -> DataFrame:
        def build():
            snaps = self.product_snapshots()
            history = scd2_backfill(
                self.staged_product(),
                ["product_id"],
                [*dimensions.PRODUCT_ATTRS, "modified_at"],
                ["product_key", dimensions.LATE],
                snaps,
            )
            return history.select(*dimensions.PRODUCT_COLUMNS)

        return self._layer("dim_product", build)

    def staged_customer(self) -> DataFrame:
        return self._layer(
            "stage_customer",
            lambda: dimensions.stage_customer(
                self.clean("sales_customer"),
                self.clean("person"),
                self.clean("order_header"),
                self.clean("address"),
                self.clean("state_province"),
            ),
        )

    def dim_customer(self) -> DataFrame:
        def build():
            snaps = number_snapshots(self.clean("sales_customer"), "extracted_at")
            history = scd2_backfill(
                self.staged_customer(),
                ["customer_id"],
                [*dimensions.CUSTOMER_ATTRS, "modified_at"],
                ["customer_key", dimensions.LATE],
                snaps,
            )
            return history.select(*dimensions.CUSTOMER_COLUMNS)

        return self._layer("dim_customer", build)

    def staged_territory(self) -> DataFrame:
        return self._layer(
            "stage_territory",
            lambda: dimensions.stage_territory(self.clean("sales_territory"), self.clean("order_header")),
        )

    def dim_sales_territory(self) -> DataFrame:
        def build():
            snaps = number_snapshots(self.clean("sales_territory"), "extracted_at")
            history = scd2_backfill(
                self.staged_territory(),
                ["territory_id"],
                [*dimensions.TERRITORY_ATTRS, "modified_at"],
                ["sales_territory_key", dimensions.LATE],
                snaps,
            )
            return history.select(*dimensions.TERRITORY_COLUMNS)

        return self._layer("dim_sales_territory", build)

    def dim_currency(self) -> DataFrame:
        return self._layer(
            "dim_currency",
            lambda: dimensions.dim_currency(self.clean("currency_rate"), self.clean("order_header")),
        )

    def dim_promotion(self) -> DataFrame:
        return self._layer("dim_promotion", lambda: dimensions.dim_promotion(self.clean("special_offer")))

    def dim_date(self) -> DataFrame:
        return self._layer("dim_date", lambda: dimensions.dim_date(self.clean("order_header")))

    def staged_fact(self) -> DataFrame:
        return fact.stage_fact(
            self.clean("order_detail"),
            self.clean("order_header"),
            self.dim_product(),
            self.dim_customer(),
            self.dim_sales_territory(),
            self.dim_currency(),
            self.dim_promotion(),
        )

    def fact_internet_sales(self) -> DataFrame:
        # Laid out by order date so date-bounded reads skip files and row groups.
        return self._layer(
            "fact_internet_sales",
            lambda: fact.fact_internet_sales(self.staged_fact()),
            layout=lambda df: clustered(df, ["order_date_key", "sales_order_id"]),
        )

    def rejected_fact_lines(self) -> DataFrame:
        return fact.rejected_fact_lines(self.staged_fact())

    def resolved_customer(self) -> DataFrame:
        return resolve_late_members(self.dim_customer(), ["customer_id"])

    # ------------------------------------------------------------------ marts

    def mart_order_line(self) -> DataFrame:
        return self._layer(
            "mart_order_line",
            lambda: marts.mart_order_line(
                self.fact_internet_sales(),
                self.dim_product(),
                self.dim_customer(),
                self.dim_promotion(),
                self.dim_currency(),
                self.dim_sales_territory(),
                self.dim_date(),
            ),
        )

    def mart_monthly(self) -> DataFrame:
        return self._layer("mart_monthly", lambda: marts.mart_monthly(self.mart_order_line()))

    def mart_product(self) -> DataFrame:
        return self._layer("mart_product", lambda: marts.mart_product(self.mart_order_line()))

    def mart_territory(self) -> DataFrame:
        return self._layer("mart_territory", lambda: marts.mart_territory(self.mart_order_line()))

    def mart_customer_segments(self) -> DataFrame:
        return self._layer(
            "mart_customer_segments", lambda: marts.mart_customer_segments(self.mart_order_line())
        )

    def aggregate_marts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name)() for name in MARTS}

    # ------------------------------------------------------------------ reports

    def report(self, name: str) -> DataFrame:
        """A dashboard dataset by name; it reads marts only."""
        monthly, product = self.mart_monthly, self.mart_product
        territory, segments, lines = self.mart_territory, self.mart_customer_segments, self.mart_order_line
        builders: dict[str, Callable[[], DataFrame]] = {
            "kpi_summary": lambda: reports.kpi_summary(monthly(), lines()),
            "monthly_trend": lambda: reports.monthly_trend(monthly()),
            "yearly_summary": lambda: reports.yearly_summary(monthly()),
            "monthly_discount_impact": lambda: reports.monthly_discount_impact(monthly()),
            "category_performance": lambda: reports.category_performance(product()),
            "subcategory_performance": lambda: reports.subcategory_performance(product()),
            "top_products": lambda: reports.top_products(product()),
            "high_discount_products": lambda: reports.high_discount_products(product()),
            "territory_group_performance": lambda: reports.territory_group_performance(territory()),
            "territory_ranking": lambda: reports.territory_ranking(territory()),
            "territory_discounts": lambda: reports.territory_discounts(territory()),
            "income_segments": lambda: reports.income_segments(segments()),
            "education_occupation": lambda: reports.education_occupation(segments()),
            "top_segments": lambda: reports.top_segments(segments()),
            "segment_comparison": lambda: reports.segment_comparison(segments()),
            "product_discount_ranking": lambda: reports.product_discount_ranking(product()),
            "territory_discount_ranking": lambda: reports.territory_discount_ranking(territory()),
            "average_selling_price": lambda: reports.average_selling_price(lines()),
            "discounted_sales": lambda: reports.discounted_sales(lines()),
            "sales_growth": lambda: reports.sales_growth(monthly()),
            "high_discount_low_sales": lambda: reports.high_discount_low_sales(product()),
        }
        return builders[name]()

    # ------------------------------------------------------------------ audits

    def dimension_tables(self) -> dict:
        """Each dimension with its business key, surrogate key and whether it keeps versions."""
        return {
            "dim_date": (self.dim_date(), ["date_key"], None, False),
            "dim_promotion": (self.dim_promotion(), ["special_offer_id"], "promotion_key", False),
            "dim_product": (self.dim_product(), ["product_id"], "product_key", True),
            "dim_customer": (self.dim_customer(), ["customer_id"], "customer_key", True),
            "dim_currency": (self.dim_currency(), ["currency_rate_id"], "currency_key", True),
            "dim_sales_territory": (self.dim_sales_territory(), ["territory_id"], "sales_territory_key", True),
        }

    def gold_tables(self) -> dict:
        return {**self.dimension_tables(), "fact_internet_sales": (self.fact_internet_sales(), fact.GRAIN, None, False)}

    def audit(self, name: str) -> DataFrame:
        """An audit by name; violation columns are zero for a faithful load."""
        f = self.fact_internet_sales
        lines = self.mart_order_line

        def type2() -> dict:
            return {
                "dim_customer": (self.dim_customer(), "customer_id"),
                "dim_product": (self.dim_product(), "product_id"),
                "dim_currency": (self.dim_currency(), "currency_rate_id"),
                "dim_sales_territory": (self.dim_sales_territory(), "territory_id"),
            }

        builders: dict[str, Callable[[], DataFrame]] = {
            "audit_unique_keys": lambda: audits.audit_unique_keys(self.gold_tables()),
            "audit_current_rows": lambda: audits.audit_current_rows(
                {
                    "dim_customer": (self.dim_customer(), "customer_id", True),
                    "dim_product": (self.dim_product(), "product_id", True),
                    "dim_promotion": (self.dim_promotion(), "special_offer_id", False),
                    "dim_currency": (self.dim_currency(), "currency_rate_id", True),
                    "dim_sales_territory": (self.dim_sales_territory(), "territory_id", True),
                }
            ),
            "audit_scd2_overlap": lambda: audits.audit_scd2_overlap(type2()),
            "audit_fact_grain": lambda: audits.audit_fact_grain(f()),
            "audit_foreign_keys": lambda: audits.audit_foreign_keys(
                f(),
                {
                    "product_key": (self.dim_product(), "product_key"),
                    "customer_key": (self.dim_customer(), "customer_key"),
                    "promotion_key": (self.dim_promotion(), "promotion_key"),
                    "currency_key": (self.dim_currency(), "currency_key"),
                    "sales_territory_key": (self.dim_sales_territory(), "sales_territory_key"),
                },
                self.dim_date(),
            ),
            "audit_measures": lambda: audits.audit_measures(f(), self.clean("order_detail")),
            "audit_fact_count": lambda: audits.audit_fact_count(
                f(), self.clean("order_detail"), self.clean("order_header")
            ),
            "audit_mart_count": lambda: audits.audit_mart_count(f(), lines()),
            "audit_mart_grain": lambda: audits.audit_mart_grain(lines()),
            "audit_mart_totals": lambda: audits.audit_mart_totals(f(), lines()),
            "audit_aggregate_totals": lambda: audits.audit_aggregate_totals(lines(), self.aggregate_marts()),
            "audit_rates": lambda: audits.audit_rates(self.aggregate_marts()),
            "audit_display_fields": lambda: audits.audit_display_fields(lines()),
            "audit_group_labels": lambda: audits.audit_group_labels(self.aggregate_marts()),
            "audit_calendar_coverage": lambda: audits.audit_calendar_coverage(
                self.clean("order_header"), self.dim_date()
            ),
            "audit_reports": lambda: audits.audit_reports(
                self.report("kpi_summary"),
                self.mart_monthly(),
                lines(),
                {n: self.report(n) for n in REPORTED},
            ),
            "audit_staging": lambda: self._audit_staging(),
        }
        return builders[name]()

    def _audit_staging(self) -> DataFrame:
        lines = self.clean("order_detail")
        headers = self.clean("order_header")
        online = fact.newest_headers(headers).where(F.col("online_order_flag"))
        online_lines = lines.join(online.select("sales_order_id"), "sales_order_id", "left_semi")
        currency_refs = online.select(
            F.coalesce("currency_rate_id", F.lit(dimensions.BASE_CURRENCY_ID).cast("bigint")).alias(
                "currency_rate_id"
            )
        )
        currency_staged = self.dim_currency().where(F.col("valid_to").isNull()).withColumn(
            "until_seq", F.lit(1)
        )
        return audits.audit_staging(
            {
                "product": (self.staged_product(), "product_id"),
                "customer": (self.staged_customer(), "customer_id"),
                "sales_territory": (self.staged_territory(), "territory_id"),
                "currency": (currency_staged, "currency_rate_id"),
            },
            {
                "product": (self.dim_product(), "product_id"),
                "customer": (self.dim_customer(), "customer_id"),
                "sales_territory": (self.dim_sales_territory(), "territory_id"),
                "currency": (self.dim_currency(), "currency_rate_id"),
            },
            {
                "product": online_lines.select("product_id"),
                "customer": online.select("customer_id"),
                "sales_territory": online.select("territory_id"),
                "currency": currency_refs,
            },
        )


# Reports whose emptiness the report audit checks.
REPORTED = [
    "kpi_summary",
    "monthly_trend",
    "yearly_summary",
    "category_performance",
    "subcategory_performance",
    "top_products",
    "territory_group_performance",
    "territory_ranking",
    "income_segments",
    "education_occupation",
    "top_segments",
]


def open_warehouse(spark: SparkSession, raw_root: str, persist: bool = True) -> SalesWarehouse:
    """A warehouse over ``raw_root`` persisting into a fresh folder of the shared root."""
    store = new_run_folder(spark, "warehouse") if persist else None
    return SalesWarehouse(spark, raw_root, store=store)
