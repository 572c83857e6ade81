"""The recurring warehouse refresh, the BI refresh and the full rebuild.

:class:`RecurringRefresh` runs the layers in order on what is new: land
deliveries (bronze), cleanse, apply snapshots to the dimensions, load the fact
and rebuild the marts.  Two gates stop it before publishing: delivered rows
must all have landed, and every gold table must hold one current row per
business key.  A rerun with no new file publishes nothing and reports the
tables as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.quality import assert_unique, gate
from velomart.plans import audits, dimensions, fact
from velomart.plans.cleanse import MODEL_SOURCES, rule_metrics, stored_form
from velomart.plans.history import _exists
from velomart.plans.incremental import FactLoader, MonthlyTable
from velomart.plans.warehouse import MARTS, REPORTED, SalesWarehouse
from velomart.session import prepare
from velomart.sources.ingest import ingest_source, landed_summary, landing_paths, read_landed

PUBLISHED = [
    "dim_date",
    "dim_promotion",
    "dim_product",
    "dim_customer",
    "dim_currency",
    "dim_sales_territory",
    "fact_internet_sales",
    "mart_order_line",
    *MARTS,
]

REPORT_DATASETS = [
    *REPORTED,
    "monthly_discount_impact",
    "high_discount_products",
    "territory_discounts",
    "segment_comparison",
    "product_discount_ranking",
    "territory_discount_ranking",
    "average_selling_price",
    "discounted_sales",
    "sales_growth",
    "high_discount_low_sales",
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _each(work: Callable, items: Iterable) -> list:
    """``work`` on every item, a few at a time: each is a small Spark job of its own."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(work, items))


def ingest_all(
    spark: SparkSession, landing_root: str, state_root: str, sources: list[str] = MODEL_SOURCES
) -> dict[str, DataFrame]:
    """Land every source's new deliveries; returns the landed tables."""
    paths = _each(lambda source: ingest_source(spark, landing_root, state_root, source), sources)
    return {source: read_landed(spark, where) for source, where in zip(sources, paths)}


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


#: One row per finished run: what had been landed by then, and the last fact load it published.
RUN_LOG = "run int, ingested_until timestamp_ntz, fact_load int"


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that stand for a whole row, nulls included."""
    # A null leaves the hash as it is, so which columns are null is hashed as well.
    parts = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*parts).alias("_first"), F.xxhash64(F.lit(1), *parts).alias("_second")]


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row with ``rows_added`` and ``rows_removed`` between two states of a table.

    Rows are compared on all columns, nulls being equal, and repeated rows count each time.
    Only 128-bit digests of the rows are shuffled, as the wide mart would take many times that.
    """
    if before is None:
        return after.agg(F.count("*").alias("rows_added"), F.lit(0).cast("bigint").alias("rows_removed"))
    digest = row_digest(after.columns)
    both = after.select(*digest, F.lit(1).alias("_n")).unionAll(before.select(*digest, F.lit(-1).alias("_n")))
    counts = both.groupBy("_first", "_second").agg(F.sum("_n").alias("_n"))
    added, removed = F.greatest("_n", F.lit(0)), F.greatest(-F.col("_n"), F.lit(0))
    return counts.agg(F.coalesce(F.sum(added), F.lit(0)).alias("rows_added"), F.coalesce(F.sum(removed), F.lit(0)).alias("rows_removed"))


class RecurringRefresh:
    """The recurring run over successive deliveries, kept under ``state_root``.

    A run lands new files, cleanses their rows only, applies new snapshots to
    the stored histories, rewrites the fact's affected months and rebuilds the
    marts.  It writes into folders named by its number and is logged last, so
    readers never see half a run, and a stopped run is done again from the state
    the last finished one left.
    """

    #: Type 2 dimensions: the source of their snapshots, and the others they look up.
    HISTORIES = {
        "dim_product": ("product", ["product_subcategory", "product_category", "order_detail"]),
        "dim_customer": ("sales_customer", ["person", "order_header", "address", "state_province"]),
        "dim_sales_territory": ("sales_territory", ["order_header"]),
    }

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark, self.root = prepare(spark), state_root.rstrip("/")
        path = f"{self.root}/runs/log"
        # One row per run.
        self.log = spark.read.schema(RUN_LOG).parquet(path).orderBy("run").collect() if _exists(spark, path) else []

    def table(self, run: int, name: str) -> DataFrame:
        """A published table as ``run`` left it."""
        if name == "fact_internet_sales":
            loads = MonthlyTable(self.spark, f"{self.root}/fact")
            return loads.read([row for row in loads.log if row["load"] <= self.log[run - 1]["fact_load"]])
        return self.spark.read.parquet(f"{self.root}/gold/run={run}/{name}")

    def changes(self, run: int) -> DataFrame:
        """``table_name, row_count, rows_added, rows_removed`` of a finished run."""
        return self.spark.read.parquet(f"{self.root}/runs/changes/run={run}")

    def run(self, landing_root: str) -> bool:
        """Process what was delivered since the last finished run; False if nothing was."""
        landed = ingest_all(self.spark, landing_root, self.root)
        last = self.log[-1] if self.log else None
        new = landed if last is None else {s: rows.where(F.col("ingested_at") > F.lit(last["ingested_until"])) for s, rows in landed.items()}
        parts = [rows.agg(F.max("ingested_at").alias("until"), F.min("extracted_at").alias("oldest")).select(F.lit(s).alias("source"), "*") for s, rows in new.items()]
        found = {row["source"]: row for row in _union(parts).collect()}
        until = max((row["until"] for row in found.values() if row["until"] is not None), default=None)
        if until is None:
            return False
        number = len(self.log) + 1
        wh = SalesWarehouse(self.spark, store=f"{self.root}/gold/run={number}", sources=landed)
        self._cleanse(wh, number, new)
        oldest = {s: row["oldest"] for s, row in found.items()}
        for name, history in zip(self.HISTORIES, _each(lambda name: self._advanced(wh, number, name, oldest), self.HISTORIES)):
            if history is not None:
                wh.use_layer(name, history)
        wh.use_layer("dim_date", self._store(number, "dim_date", self._calendar(wh, number)))
        gate(audits.audit_unique_keys(wh.dimension_tables()), ["duplicate_keys"], "audit_unique_keys")
        # The grain is checked on what a load wrote, before that load is logged.
        loader = FactLoader(self.spark, wh, f"{self.root}/fact", check=lambda written: assert_unique(written, fact.GRAIN, "fact grain"))
        if loader.unread():
            loader.run_load(loader.pending()[-1])
        wh.use_layer("fact_internet_sales", loader.table.current())
        self._publish(wh, number, until, loader.table)
        return True

    def _store(self, number: int, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/gold/run={number}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _cleanse(self, wh: SalesWarehouse, number: int, new: dict[str, DataFrame]) -> None:
        """Add the new rows' cleansed form to the stored ones, and count what each rule rejects."""

        def store(source: str) -> None:
            path = f"{self.root}/silver/{source}"
            stored_form(new[source], source).write.mode("overwrite").parquet(f"{path}/run={number}")
            rows = self.spark.read.parquet(path).where(F.col("run") <= number)
            wh.use_layer(f"clean_{source}", rows)

        _each(store, new)
        counts = _union([rule_metrics(rows, source) for source, rows in new.items()])
        counts.write.mode("overwrite").parquet(f"{self.root}/rule_counts/run={number}")

    def _advanced(self, wh: SalesWarehouse, number: int, name: str, oldest: dict[str, dt.datetime | None]) -> DataFrame | None:
        """The history that the run before stored, with the run's snapshots applied.

        None in the first run, or if a row is older than a snapshot applied
        before; the history is then built from all snapshots.
        """
        main, lookups = self.HISTORIES[name]
        snapshots = wh.clean(main).select("extracted_at").distinct().orderBy("extracted_at")
        times = [row[0] for row in snapshots.where("extracted_at is not null").collect()]
        arrived = [oldest[source] for source in [main, *lookups] if oldest[source] is not None]
        due = [ts for ts in times if oldest[main] is not None and ts >= oldest[main]]
        applied = [ts for ts in times if ts not in due]
        if number == 1 or not applied or (arrived and min(arrived) <= applied[-1]):
            return None
        history = self.table(number - 1, name)
        for ts in due:
            step = f"{name}_{ts:%Y%m%d%H%M%S}"
            staged, apply = self._staged(wh, name, main, ts)
            # Stored first, as it is checked and then joined.
            members = self._store(number, f"{step}_members", staged)
            history = self._store(number, name if ts == due[-1] else step, apply(history, members, ts))
        return history if due else self._store(number, name, history)

    def _staged(self, wh: SalesWarehouse, name: str, main: str, ts: dt.datetime) -> tuple[DataFrame, Callable]:
        """The members of one snapshot, and how they are applied."""
        at = F.col("extracted_at") == F.lit(ts).cast("timestamp_ntz")
        members = wh.clean(main).where(at)
        if name == "dim_product":
            lookups = [wh.clean(s) for s in ("product_subcategory", "product_category", "order_detail")]
            return dimensions.stage_product(members, *lookups), dimensions.apply_product_snapshot
        if name == "dim_customer":
            lookups = [wh.clean("person").where(at), *[wh.clean(s) for s in ("order_header", "address", "state_province")]]
            return dimensions.stage_customer(members, *lookups), dimensions.apply_customer_snapshot
        return dimensions.stage_territory(members, wh.clean("order_header")), dimensions.apply_territory_snapshot

    def _calendar(self, wh: SalesWarehouse, number: int) -> DataFrame:
        """The stored calendar, extended for the run's headers."""
        if number == 1:
            return dimensions.dim_date(wh.clean("order_header"))
        headers = self.spark.read.parquet(f"{self.root}/silver/order_header/run={number}")
        return dimensions.dim_date(headers, self.table(number - 1, "dim_date"))

    def _publish(self, wh: SalesWarehouse, number: int, until: dt.datetime, loads: MonthlyTable) -> None:
        """Store the marts and what changed in every table, then log the run."""
        before = self.log[-1]["fact_load"] if self.log else 0
        months = sorted({month for row in loads.log if row["load"] > before for month in row["months"]})
        loaded = [row for row in loads.log if row["load"] <= before]

        def compared(name: str) -> DataFrame:
            now = getattr(wh, name)()
            if name == "fact_internet_sales":
                found = changed_rows(loads.read(loaded, months), loads.read(loads.log, months))
            else:
                found = changed_rows(self.table(number - 1, name) if number > 1 else None, now)
            count = now.agg(F.count("*").alias("row_count"))
            return count.join(found, F.lit(True)).select(F.lit(name).alias("table_name"), "row_count", "rows_added", "rows_removed")

        _union([compared(name) for name in PUBLISHED]).write.mode("overwrite").parquet(f"{self.root}/runs/changes/run={number}")
        entry = self.spark.createDataFrame([(number, until, loads.last()["load"] if loads.last() else 0)], RUN_LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/runs/log")
        self.log.append(entry.first())


def warehouse_refresh(spark: SparkSession, landing_root: str, state_root: str) -> DataFrame:
    """Run the daily refresh; returns ``table_name, row_count`` per published table."""
    refresh = RecurringRefresh(spark, state_root)
    refresh.run(landing_root)
    return refresh.changes(len(refresh.log)).select("table_name", "row_count")


def bi_refresh(spark: SparkSession, wh: SalesWarehouse, out_root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild the wide mart, the aggregate marts and the report datasets.

    The marts are built from ``wh``'s stored star and written under
    ``out_root``; the reports are then built from the stored marts only.
    Returns ``table_name, row_count`` per written table, and the mart audits
    computed beside them.
    """
    out_root = out_root.rstrip("/")
    bi = SalesWarehouse(spark, store=out_root)
    for name in [
        "dim_product",
        "dim_customer",
        "dim_promotion",
        "dim_currency",
        "dim_sales_territory",
        "dim_date",
        "fact_internet_sales",
    ]:
        bi.use_layer(name, getattr(wh, name)())
    written = {"mart_order_line": bi.mart_order_line(), **bi.aggregate_marts()}
    for name in REPORT_DATASETS:
        path = f"{out_root}/reports/{name}"
        bi.report(name).write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    mart_audits = {
        name: bi.audit(name)
        for name in ["audit_mart_count", "audit_mart_totals", "audit_aggregate_totals", "audit_rates"]
    }
    return _counts(written), mart_audits


def full_refresh(spark: SparkSession, landing_root: str, new_state_root: str) -> DataFrame:
    """Rebuild every landed table and all layers from the current deliveries.

    ``new_state_root`` must be a new folder: the landed tables, checkpoints,
    schemas and published runs all start empty there, so every delivered
    file is read again.  Returns ``source_table, source_file, landed_rows``.
    """
    if _exists(spark, f"{new_state_root.rstrip('/')}/runs"):
        raise ValueError(f"{new_state_root} already holds a warehouse; a full refresh needs a new folder")
    warehouse_refresh(spark, landing_root, new_state_root)
    landed = {s: read_landed(spark, landing_paths(landing_root, new_state_root, s)) for s in MODEL_SOURCES}
    return landed_summary(spark, landed)
