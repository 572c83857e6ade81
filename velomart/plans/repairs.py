"""Repairs of stored tables: rejected rows released once, and placeholder keys replaced by real ones."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomart.operators.joins import point_in_time_join
from velomart.operators.quality import Rules, all_pass
from velomart.operators.scd import resolve_late_members
from velomart.plans.fact import GRAIN, newest_headers, newest_lines
from velomart.plans.history import VersionedTable
from velomart.plans.incremental import MonthlyTable

MONEY = "decimal(18,4)"


def percentages_as_shares(lines: DataFrame) -> DataFrame:
    """Order lines with a discount above 1 and up to 100 read as a percentage, and the line total that follows.

    Other lines are left as they are.  A total too large for its column becomes NULL.
    """
    share = F.round(F.col("unit_price_discount") / 100, 4).cast("decimal(5,4)")
    percentage = (F.col("unit_price_discount") > 1) & (F.col("unit_price_discount") <= 100)
    # Narrow types keep every digit of the product, so it is rounded once.
    paid = (F.lit(1).cast("decimal(1,0)") - F.col("_share")).cast("decimal(5,4)")
    total = F.round(F.col("unit_price") * paid * F.col("order_quantity").cast("decimal(10,0)"), 4).try_cast(MONEY)
    changed = F.col("_share").isNotNull()
    return lines.withColumn("_share", F.when(percentage, share)).withColumns(
        {
            "unit_price_discount": F.when(changed, F.col("_share").cast(MONEY)).otherwise(F.col("unit_price_discount")),
            "line_total": F.when(changed, total).otherwise(F.col("line_total")),
        }
    ).drop("_share")


class RetriedQuarantine:
    """A clean table and the rows that its rules hold back, which a repair may release later.

    Each step (a delivery or a retry) writes one folder: the rows it adds to the
    clean table, and every row still held after it.  The log entry that follows
    publishes both at once, so a row is always in exactly one of the two, and a
    stopped step is simply written again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, rules: Rules, repair: Callable[[DataFrame], DataFrame]):
        self.spark, self.schema, self.rules, self.repair = spark, schema, rules, repair
        self.steps = VersionedTable(spark, root)

    def _read(self, paths: list[str], held: bool) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType(self.schema.fields).add("held", "boolean")
        rows = [self.spark.read.schema(schema).parquet(path) for path in paths]
        return reduce(DataFrame.unionByName, rows).where(F.col("held") == held).drop("held")

    def held(self) -> DataFrame:
        """Rows in quarantine."""
        last = self.steps.last()
        return self._read([last["path"]] if last else [], True)

    def clean(self) -> DataFrame:
        """Rows that passed on arrival or after a repair."""
        log = self.steps.log()
        # One path per step.
        return self._read([] if log is None else [row["path"] for row in log.orderBy("version").collect()], False)

    def _step(self, rows: DataFrame) -> DataFrame:
        """Write and publish a step's rows, which say whether they are ``held``; returns those it adds to the clean table."""
        version, path = self.steps.next_version()
        rows.write.mode("overwrite").partitionBy("held").parquet(path)
        self.steps.record(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), version, path)
        return self._read([path], False)

    def receive(self, rows: DataFrame) -> DataFrame:
        """Add a delivery: rows that pass every rule become clean, the others are held."""
        return self._step(rows.select(*self.schema.names, (~all_pass(self.rules)).alias("held")).unionByName(self.held().withColumn("held", F.lit(True))))

    def retry(self) -> DataFrame:
        """Repair the held rows and release those that then pass every rule; the others stay as they were."""
        before = F.struct(*[F.col(f"`{name}`") for name in self.schema.names])
        repaired = self.repair(self.held().withColumn("_before", before)).withColumn("held", ~all_pass(self.rules))
        values = [F.when(F.col("held"), F.col("_before")[name]).otherwise(F.col(f"`{name}`")).alias(name) for name in self.schema.names]
        return self._step(repaired.select(*values, "held"))


#: Dimensions whose members may arrive late: business key, surrogate key, and the table naming the member of a fact line.
LATE_DIMENSIONS = {
    "dim_customer": ("customer_id", "customer_key", "header"),
    "dim_product": ("product_id", "product_key", "line"),
    "dim_sales_territory": ("territory_id", "sales_territory_key", "header"),
}


def replaced_keys(fact: DataFrame, lines: DataFrame, headers: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Fact lines booked on a placeholder whose member has arrived since, with the old and the new key.

    ``histories`` maps the names of :data:`LATE_DIMENSIONS` to their histories
    as first built.  Only lines that hold a replaced placeholder's key are
    looked up again, by the version valid on their order date.
    """
    found = []
    for name, (member, key, source) in LATE_DIMENSIONS.items():
        history = histories[name]
        resolved = resolve_late_members(history, [member])
        late = history.where("is_late_arriving").select(member, "valid_from", F.col(key).alias("placeholder_key"))
        arrived = late.join(resolved.select(member, "valid_from", key), [member, "valid_from"]).where(F.col(key) != F.col("placeholder_key"))
        booked = fact.select(*GRAIN, F.col(key).alias("placeholder_key")).join(arrived.select("placeholder_key"), "placeholder_key", "left_semi")
        orders = booked.select("sales_order_id").distinct()
        dated = newest_headers(headers.join(orders, "sales_order_id", "left_semi"))
        if source == "header":
            booked = booked.join(dated.select("sales_order_id", "order_date", member), "sales_order_id")
        else:
            bought = newest_lines(lines.join(orders, "sales_order_id", "left_semi")).select(*GRAIN, member)
            booked = booked.join(dated.select("sales_order_id", "order_date"), "sales_order_id").join(bought, GRAIN)
        keyed = point_in_time_join(booked, resolved, F.col(member), member, F.col("order_date"), {key: "member_key"})
        found.append(
            keyed.where("member_key != placeholder_key").select(
                *GRAIN, F.lit(name).alias("dimension_name"), F.col(member).alias("member_id"), "placeholder_key", "member_key"
            )
        )
    return reduce(DataFrame.unionByName, found)


def repair_stored_fact(table: MonthlyTable, replaced: DataFrame) -> list[int]:
    """Put the new keys of :func:`replaced_keys` into the stored fact; returns the order months it rewrote.

    Months without such a line are not read beyond their keys nor written.
    """
    fact, last = table.current(), table.last()
    if fact is None:
        return []
    month = F.floor(F.col("order_date_key") / 100).cast("int")
    touched = fact.select(*GRAIN, month.alias("month")).join(replaced, GRAIN, "left_semi")
    # One number per month.
    months = sorted(row["month"] for row in touched.select("month").distinct().collect())
    if not months:
        return []
    keys = {key: name for name, (_, key, _) in LATE_DIMENSIONS.items()}
    new = replaced.groupBy(*GRAIN).agg(
        *[F.max(F.when(F.col("dimension_name") == name, F.col("member_key"))).alias(f"_{key}") for key, name in keys.items()]
    )
    rows = table.read(table.log, months).join(new, GRAIN, "left")
    rows = rows.withColumns({key: F.coalesce(f"_{key}", key) for key in keys}).select(*fact.columns, month.alias("order_month"))
    load = last["load"] + 1
    table.publish(load, last["applied_at"], months, [], table.write(load, rows))
    return months
