"""Reconciliation audits. Each returns a small DataFrame whose violation
columns are zero for a faithful load; :func:`velomart.operators.quality.gate`
turns any of them into a hard stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.operators.metrics import count_duplicate_keys
from velomart.operators.scd import current_versions
from velomart.plans.fact import GRAIN, newest_headers, newest_lines
from velomart.plans.marts import DISPLAY_COLUMNS, MONTH_KEYS, SEGMENT_KEYS

SUMMED = ["order_line_count", "order_quantity", "gross_sales_amount", "net_sales_amount", "discount_amount"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _one(df: DataFrame) -> DataFrame:
    """Attach a constant join column to a one-row aggregate."""
    return df.withColumn("_one", F.lit(1))


def _pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side."""
    return _one(a).join(_one(b), "_one").drop("_one")


def _stacked(row: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Rows made from the columns of a one-row aggregate, which is computed once."""
    return row.select(F.inline(F.array(*[F.struct(*[c.alias(name) for name, c in r.items()]) for r in rows])))


def audit_unique_keys(tables: dict[str, tuple[DataFrame, list[str], str | None, bool]]) -> DataFrame:
    """Duplicate business keys (open versions only) and surrogate-key repeats per table.

    ``tables`` maps a name to ``(df, business_keys, surrogate_key, type2)``.
    For tables without a separate surrogate key the surrogate count equals the
    business-key count.
    """
    parts = []
    for name, (df, keys, surrogate, type2) in tables.items():
        current = current_versions(df) if type2 else df
        bk = count_duplicate_keys(current, keys).select(F.col("duplicate_keys"))
        if surrogate:
            sk = count_duplicate_keys(df, [surrogate]).select(F.col("duplicate_keys").alias("duplicate_surrogate_keys"))
            row = _pair(bk, sk)
        else:
            row = bk.withColumn("duplicate_surrogate_keys", F.col("duplicate_keys"))
        parts.append(row.select(F.lit(name).alias("table_name"), "duplicate_keys", "duplicate_surrogate_keys"))
    return _union(parts)


def audit_current_rows(dims: dict[str, tuple[DataFrame, str, bool]]) -> DataFrame:
    """Current-row counts and business keys with more than one current row."""
    parts = []
    for name, (df, key, type2) in dims.items():
        current = current_versions(df) if type2 else df
        per_key = current.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("current_rows"),
                F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_current_keys"),
            ).select(F.lit(name).alias("dimension"), "current_rows", "duplicate_current_keys")
        )
    return _union(parts)


def audit_scd2_overlap(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Versions whose interval runs past the start of the next version.

    ``reference_overlaps`` counts closed versions ending after the next one
    starts; ``strict_overlaps`` also counts an open version followed by
    another.
    """
    parts = []
    for name, (df, key) in dims.items():
        w = Window.partitionBy(key).orderBy("valid_from")
        nxt = F.lead("valid_from").over(w)
        marked = df.select("valid_from", "valid_to", nxt.alias("_next"))
        has_next = F.col("_next").isNotNull()
        ref = has_next & F.col("valid_to").isNotNull() & (F.col("valid_to") > F.col("_next"))
        strict = ref | (has_next & F.col("valid_to").isNull())
        parts.append(
            marked.agg(
                F.count_if(ref).cast("bigint").alias("reference_overlaps"),
                F.count_if(strict).cast("bigint").alias("strict_overlaps"),
            ).select(F.lit(name).alias("dimension"), "reference_overlaps", "strict_overlaps")
        )
    return _union(parts)


def audit_fact_grain(fact: DataFrame) -> DataFrame:
    """Order-line keys held by more than one fact row, and the excess rows."""
    return count_duplicate_keys(fact, GRAIN).select(
        F.col("duplicate_keys").alias("duplicate_grain_keys"), "excess_rows"
    )


def audit_foreign_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]], calendar: DataFrame) -> DataFrame:
    """Fact rows whose key is NULL or matches no dimension row (NULL ship date allowed).

    The fact is read once and counted per key before the join, so a key that
    most rows share is one row there.
    """
    members = {**dims, **{fk: (calendar, "date_key") for fk in ["order_date_key", "due_date_key", "ship_date_key"]}}
    key = lambda fk, column: [F.lit(fk).alias("key_name"), F.col(column).cast("string").alias("_k")]
    known = _union([dim.select(*key(fk, dk)) for fk, (dim, dk) in members.items()]).distinct().withColumn("_hit", F.lit(True))
    used = fact.select(F.inline(F.array(*[F.struct(*key(fk, fk)) for fk in members])))
    counted = used.groupBy("key_name", "_k").agg(F.count(F.lit(1)).alias("_rows")).join(known, ["key_name", "_k"], "left")
    orphan = F.col("_hit").isNull() & (F.col("_k").isNotNull() | (F.col("key_name") != "ship_date_key"))
    orphans = lambda fk: F.coalesce(F.sum(F.when(orphan & (F.col("key_name") == fk), F.col("_rows"))), F.lit(0))
    totals = counted.agg(*[orphans(fk).alias(fk) for fk in members])
    return _stacked(totals, [{"key_name": F.lit(fk), "orphan_rows": F.col(fk)} for fk in members])


def audit_measures(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Largest differences between fact measures and the newest source line."""
    measures = ["order_quantity", "unit_price", "sales_amount"]
    src = newest_lines(lines).select(
        *GRAIN,
        F.col("order_quantity").alias("_src_order_quantity"),
        F.col("unit_price").alias("_src_unit_price"),
        F.col("line_total").alias("_src_sales_amount"),
        F.lit(True).alias("_found"),
    )
    j = fact.select(*GRAIN, *measures).join(src, GRAIN, "left")
    found = F.col("_found").isNotNull()
    diff = lambda measure: F.abs(F.col(measure) - F.col(f"_src_{measure}")).cast("decimal(18,4)")
    totals = j.agg(
        F.count_if(found).alias("compared_rows"),
        F.count_if(~found).alias("unmatched_rows"),
        *[F.max(F.when(found, diff(measure))).alias(measure) for measure in measures],
    )
    return _stacked(
        totals,
        [
            {
                "measure_name": F.lit(measure),
                "compared_rows": F.col("compared_rows"),
                "max_abs_difference": F.col(measure),
                "unmatched_rows": F.col("unmatched_rows"),
            }
            for measure in measures
        ],
    )


def audit_fact_count(fact: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct online source lines against fact rows."""
    online = newest_headers(headers).where(F.col("online_order_flag")).select("sales_order_id")
    source = lines.select(*GRAIN).join(online, "sales_order_id", "left_semi").distinct()
    s = source.agg(F.count(F.lit(1)).alias("source_lines"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return _pair(s, f).select(
        "source_lines", "fact_rows", (F.col("source_lines") - F.col("fact_rows")).alias("difference")
    )


def audit_mart_count(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact rows against wide-mart rows."""
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    m = lines.agg(F.count(F.lit(1)).alias("mart_rows"))
    return _pair(f, m).select("fact_rows", "mart_rows", (F.col("mart_rows") - F.col("fact_rows")).alias("difference"))


def audit_mart_grain(lines: DataFrame) -> DataFrame:
    """Order-line keys held by more than one wide-mart row."""
    return count_duplicate_keys(lines, GRAIN).select(F.col("duplicate_keys").alias("duplicate_grain_keys"))


def audit_mart_totals(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Measure totals of the fact minus those of the wide mart."""
    f = fact.agg(
        F.sum("sales_amount_before_discount").alias("_fg"),
        F.sum("sales_amount").alias("_fn"),
        F.sum("discount_amount").alias("_fd"),
        F.sum("order_quantity").cast("bigint").alias("_fq"),
    )
    m = lines.agg(
        F.sum("gross_sales_amount").alias("_mg"),
        F.sum("net_sales_amount").alias("_mn"),
        F.sum("discount_amount").alias("_md"),
        F.sum("order_quantity").cast("bigint").alias("_mq"),
    )
    return _pair(f, m).select(
        (F.col("_fg") - F.col("_mg")).cast("decimal(38,4)").alias("gross_difference"),
        (F.col("_fn") - F.col("_mn")).cast("decimal(28,4)").alias("net_difference"),
        (F.col("_fd") - F.col("_md")).cast("decimal(38,6)").alias("discount_difference"),
        (F.col("_fq") - F.col("_mq")).alias("quantity_difference"),
    )


def _totals(df: DataFrame, line_count: Column, prefix: str) -> DataFrame:
    return df.agg(
        line_count.cast("bigint").alias(f"{prefix}_lines"),
        F.sum("order_quantity").cast("bigint").alias(f"{prefix}_qty"),
        F.sum("gross_sales_amount").alias(f"{prefix}_gross"),
        F.sum("net_sales_amount").alias(f"{prefix}_net"),
        F.sum("discount_amount").alias(f"{prefix}_disc"),
    )


def audit_aggregate_totals(lines: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Each aggregate mart's totals minus the wide mart's."""
    base = _totals(lines, F.count(F.lit(1)), "b")
    parts = []
    for name, mart in marts.items():
        m = _totals(mart, F.sum("order_line_count"), "m")
        parts.append(
            _pair(m, base).select(
                F.lit(name).alias("mart_name"),
                (F.coalesce("m_lines", F.lit(0)) - F.col("b_lines")).cast("bigint").alias("line_count_difference"),
                (F.col("m_qty") - F.col("b_qty")).cast("bigint").alias("quantity_difference"),
                (F.col("m_gross") - F.col("b_gross")).cast("decimal(38,4)").alias("gross_difference"),
                (F.col("m_net") - F.col("b_net")).cast("decimal(28,4)").alias("net_difference"),
                (F.col("m_disc") - F.col("b_disc")).cast("decimal(38,6)").alias("discount_difference"),
            )
        )
    return _union(parts)


def audit_rates(marts: dict[str, DataFrame], tolerance: float = 1e-9) -> DataFrame:
    """Stored ratios against their formulas, and their NULL handling."""
    parts = []
    for name, mart in marts.items():
        checks = []
        for ratio, num, den in [
            ("average_order_value", "net_sales_amount", "order_count"),
            ("discount_rate", "discount_amount", "gross_sales_amount"),
        ]:
            d = F.col(den).cast("double")
            expected = F.try_divide(F.col(num).cast("double"), d)
            nonzero = F.coalesce(d != 0, F.lit(False))
            mismatch = nonzero & F.col(ratio).isNotNull() & (
                F.abs(F.col(ratio) - expected) > F.lit(tolerance) * F.greatest(F.abs(expected), F.lit(1e-300))
            )
            checks.append((mismatch, ~nonzero & F.col(ratio).isNotNull(), nonzero & F.col(ratio).isNull()))
        mism = reduce(lambda a, b: a | b, [c[0] for c in checks])
        zero = reduce(lambda a, b: a | b, [c[1] for c in checks])
        null = reduce(lambda a, b: a | b, [c[2] for c in checks])
        parts.append(
            mart.agg(
                F.count_if(mism).cast("bigint").alias("formula_mismatches"),
                F.count_if(zero).cast("bigint").alias("zero_divisor_non_null"),
                F.count_if(null).cast("bigint").alias("null_with_divisor"),
            ).select(F.lit(name).alias("mart_name"), "formula_mismatches", "zero_divisor_non_null", "null_with_divisor")
        )
    return _union(parts)


def audit_display_fields(lines: DataFrame) -> DataFrame:
    """NULL counts of the wide mart's display columns, in one scan."""
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in DISPLAY_COLUMNS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in DISPLAY_COLUMNS)
    return counts.select(F.expr(f"stack({len(DISPLAY_COLUMNS)}, {stacked}) as (column_name, null_rows)"))


GROUP_LABELS = {
    "mart_monthly": MONTH_KEYS,
    "mart_product": ["product_category_name", "product_subcategory_name", "product_name"],
    "mart_territory": ["territory_group", "territory_name", "territory_country_region_code"],
    "mart_customer_segments": SEGMENT_KEYS,
}


def audit_group_labels(marts: dict[str, DataFrame]) -> DataFrame:
    """Aggregate rows with a NULL required label."""
    parts = []
    for name, mart in marts.items():
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in GROUP_LABELS[name]])
        parts.append(
            mart.agg(F.count_if(missing).cast("bigint").alias("null_label_rows")).select(
                F.lit(name).alias("mart_name"), "null_label_rows"
            )
        )
    return _union(parts)


def audit_calendar_coverage(headers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct header dates per role with no calendar row."""
    days = F.broadcast(calendar.select("date").withColumn("_hit", F.lit(True)))
    parts = []
    for role in ["order", "due", "ship"]:
        d = headers.select(F.to_date(f"{role}_date").alias("date")).where("date IS NOT NULL").distinct()
        parts.append(
            d.join(days, "date", "left")
            .agg(F.count_if(F.col("_hit").isNull()).cast("bigint").alias("missing_dates"))
            .select(F.lit(role).alias("role"), "missing_dates")
        )
    return _union(parts)


def audit_reports(
    kpi: DataFrame, monthly: DataFrame, lines: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    """KPI figures against mart totals, and how many reports are empty."""
    m = monthly.agg(
        F.sum("net_sales_amount").alias("m_net"),
        F.sum("gross_sales_amount").alias("m_gross"),
        F.sum("discount_amount").alias("m_disc"),
        F.sum("order_quantity").alias("m_qty"),
        F.sum("order_count").alias("m_orders"),
    )
    c = lines.agg(F.countDistinct("customer_id").alias("m_customers"))
    flags = [
        r.limit(1).agg(F.count(F.lit(1)).alias("_n")).select(F.when(F.col("_n") == 0, 1).otherwise(0).alias("_e"))
        for r in reports.values()
    ]
    empty = _union(flags).agg(F.sum("_e").alias("_e"))
    row = _pair(_pair(_pair(kpi, m), c), empty)
    dec = "decimal(38,6)"
    # A missing figure counts as zero, so it differs from a total that is not.
    against = lambda figure, total: F.coalesce(F.col(figure), F.lit(0)) - F.coalesce(F.col(total), F.lit(0))
    checks = [
        ("kpi_net", against("net_sales_amount", "m_net")),
        ("kpi_gross", against("gross_sales_amount", "m_gross")),
        ("kpi_discount", against("discount_amount", "m_disc")),
        ("kpi_quantity", against("order_quantity", "m_qty")),
        ("kpi_orders", against("order_count", "m_orders")),
        ("kpi_customers", against("customer_count", "m_customers")),
        ("empty_reports", F.col("_e")),
    ]
    return _stacked(
        row, [{"check_name": F.lit(name), "difference": F.coalesce(expr.cast(dec), F.lit(0).cast(dec))} for name, expr in checks]
    )


def audit_staging(
    staged: dict[str, tuple[DataFrame, str]],
    finished: dict[str, tuple[DataFrame, str]],
    referenced: dict[str, DataFrame],
) -> DataFrame:
    """Latest staged snapshot: rows against distinct keys; referenced keys left unresolved."""
    parts = []
    for name, (df, key) in staged.items():
        last = df.agg(F.max("until_seq").alias("until_seq"))
        latest = df.join(F.broadcast(last), "until_seq")
        counts = latest.agg(
            F.count(F.lit(1)).cast("bigint").alias("staged_rows"),
            F.countDistinct(key).cast("bigint").alias("distinct_keys"),
        )
        dim, dkey = finished[name]
        refs = referenced[name].select(F.col(dkey).alias("_k")).where("_k IS NOT NULL").distinct()
        unresolved = refs.join(dim.select(F.col(dkey).alias("_k")), "_k", "left_anti").agg(
            F.count(F.lit(1)).cast("bigint").alias("unresolved_keys")
        )
        parts.append(
            _pair(counts, unresolved).select(
                F.lit(name).alias("dimension"), "staged_rows", "distinct_keys", "unresolved_keys"
            )
        )
    return _union(parts)
