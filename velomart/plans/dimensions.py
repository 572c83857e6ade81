"""The star's dimensions, staged from cleansed tables.

Type 2 dimensions (product, customer, sales territory) are built from
complete snapshots: the distinct delivery times of their main source.  At
each snapshot every member keeps one row (newest ``modified_at``, then the
greatest source file) and is enriched with the state of its lookup tables
*as delivered by then*.  Keys referenced by transactions delivered by a
snapshot but absent from it get placeholder rows, so facts never lose their
member.  The history then follows :mod:`velomart.operators.scd`.

Currency rates arrive monthly and are never withdrawn, so their history is
the running newest row per rate id; promotions are overwritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.keys import key_time, surrogate_key
from velomart.operators.calendar import calendar
from velomart.operators.latest import (
    FIRST,
    UNTIL,
    as_of_snapshots,
    carry_forward,
    join_runs,
    latest_per_key,
    merge_runs,
    number_snapshots,
    visible_from,
)
from velomart.operators.joins import missing_keys
from velomart.operators.scd import VALID_FROM, VALID_TO, infer_members, scd2_apply, scd2_backfill

PLACEHOLDER_TIME = dt.datetime(1900, 1, 1)
LATE = "is_late_arriving"

PRODUCT_ATTRS = [
    "product_number",
    "product_name",
    "make_flag",
    "finished_goods_flag",
    "color",
    "safety_stock_level",
    "reorder_point",
    "standard_cost",
    "list_price",
    "size",
    "size_unit_measure_code",
    "weight_unit_measure_code",
    "weight",
    "days_to_manufacture",
    "product_line",
    "class",
    "style",
    "product_subcategory_id",
    "product_model_id",
    "sell_start_date",
    "sell_end_date",
    "product_subcategory_name",
    "product_category_id",
    "product_category_name",
]
PRODUCT_COLUMNS = ["product_key", "product_id", *PRODUCT_ATTRS, "modified_at", LATE, VALID_FROM, VALID_TO]

PERSON_ATTRS = [
    "person_type",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
    "email_promotion",
    "birth_date",
    "marital_status",
    "yearly_income",
    "gender",
    "total_children",
    "number_children_at_home",
    "education",
    "occupation",
    "home_owner_flag",
    "number_cars_owned",
    "commute_distance",
]
CUSTOMER_ATTRS = [
    "person_id",
    "store_id",
    "territory_id",
    "account_number",
    *PERSON_ATTRS,
    "address_id",
    "address_line_1",
    "address_line_2",
    "city",
    "postal_code",
    "state_province_id",
    "state_province_code",
    "state_province_name",
    "country_region_code",
]
CUSTOMER_COLUMNS = ["customer_key", "customer_id", *CUSTOMER_ATTRS, "modified_at", LATE, VALID_FROM, VALID_TO]

TERRITORY_ATTRS = [
    "territory_name",
    "country_region_code",
    "territory_group",
    "sales_ytd",
    "sales_last_year",
    "cost_ytd",
    "cost_last_year",
]
TERRITORY_COLUMNS = [
    "sales_territory_key",
    "territory_id",
    *TERRITORY_ATTRS,
    "modified_at",
    LATE,
    VALID_FROM,
    VALID_TO,
]

CURRENCY_ATTRS = [
    "currency_rate_date",
    "from_currency_code",
    "to_currency_code",
    "average_rate",
    "end_of_day_rate",
]
CURRENCY_COLUMNS = ["currency_key", "currency_rate_id", *CURRENCY_ATTRS, "modified_at", LATE, VALID_FROM, VALID_TO]

PROMOTION_COLUMNS = [
    "promotion_key",
    "special_offer_id",
    "description",
    "discount_pct",
    "promotion_type",
    "promotion_category",
    "start_date",
    "end_date",
    "min_qty",
    "max_qty",
    "modified_at",
]

BASE_CURRENCY_ID = -1


def _newest_first() -> list[Column]:
    return [F.col("modified_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]


def member_runs(clean: DataFrame, key: str, values: list[str], snapshots: DataFrame) -> DataFrame:
    """Runs of snapshots over which a member's ``values`` stay the same.

    A snapshot's row for a key is its newest by ``modified_at``, then source
    file.  Dealing rows out by key once serves both steps.
    """
    one = latest_per_key(clean.repartition(key), [key, "extracted_at"], _newest_first())
    times = F.broadcast(snapshots.select(F.col("snapshot_ts").alias("extracted_at"), FIRST))
    return merge_runs(one.join(times, "extracted_at"), [key], values)


def referenced_by_snapshot(refs: DataFrame, key_col: str, ts_col: str, snapshots: DataFrame) -> DataFrame:
    """One run for each key: the snapshots at or after its first reference.

    The references (order lines, headers) are reduced to distinct keys per
    delivery time before anything else, so hot keys collapse map-side.
    """
    distinct = refs.select(key_col, ts_col).where(F.col(key_col).isNotNull()).distinct()
    first = (
        visible_from(distinct, ts_col, snapshots)
        .where(F.col("visible_seq").isNotNull())
        .groupBy(key_col)
        .agg(F.min("visible_seq").alias("visible_seq"))
        .withColumn("_seen", F.lit(True))
    )
    return carry_forward(first, [key_col], ["_seen"], snapshots).drop("_seen")


def placeholders(
    members: DataFrame,
    wanted: DataFrame,
    key: str,
    namespace: str,
    key_col: str,
    attrs: list[str],
    types: dict[str, str],
) -> DataFrame:
    """Rows for referenced keys missing from a snapshot: NULL attributes, late flag."""
    fill = {
        **{a: F.lit(None).cast(types[a]) for a in attrs},
        "modified_at": F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"),
        key_col: surrogate_key(namespace, F.col(key), F.lit("inferred")),
        LATE: F.lit(True),
    }
    return infer_members(members, wanted, key, fill)


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def _finish_real(staged: DataFrame, key: str, namespace: str, key_col: str) -> DataFrame:
    return staged.withColumn(key_col, surrogate_key(namespace, F.col(key), key_time("modified_at"))).withColumn(
        LATE, F.lit(False)
    )


# --------------------------------------------------------------------------- product


def stage_product(
    product: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    lines: DataFrame,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Staged product members: one row per product and run of unchanged snapshots, with placeholders."""
    snaps = snapshots if snapshots is not None else number_snapshots(product, "extracted_at")
    own = [c for c in PRODUCT_ATTRS if c in product.columns]
    prod = member_runs(product, "product_id", [*own, "modified_at"], snaps)
    sub = as_of_snapshots(
        subcategory,
        ["product_subcategory_id"],
        "extracted_at",
        ["modified_at", "extracted_at"],
        snaps,
        ["product_category_id", "product_subcategory_name", "modified_at"],
    ).withColumnRenamed("modified_at", "_sub_modified")
    cat = as_of_snapshots(
        category,
        ["product_category_id"],
        "extracted_at",
        ["modified_at", "extracted_at"],
        snaps,
        ["product_category_name", "modified_at"],
    ).withColumnRenamed("modified_at", "_cat_modified")
    staged = (
        join_runs(join_runs(prod, sub, "product_subcategory_id"), cat, "product_category_id")
        .withColumn("modified_at", F.greatest("modified_at", "_sub_modified", "_cat_modified"))
        .select("product_id", FIRST, UNTIL, *PRODUCT_ATTRS, "modified_at")
    )
    real = _finish_real(staged, "product_id", "dim_product", "product_key")
    wanted = referenced_by_snapshot(lines, "product_id", "extracted_at", snaps)
    fake = placeholders(prod, wanted, "product_id", "dim_product", "product_key", PRODUCT_ATTRS, _types(real))
    return real.unionByName(fake)


def dim_product(
    product: DataFrame, subcategory: DataFrame, category: DataFrame, lines: DataFrame
) -> DataFrame:
    """Type 2 product dimension over every product snapshot."""
    snaps = number_snapshots(product, "extracted_at")
    staged = stage_product(product, subcategory, category, lines, snaps)
    history = scd2_backfill(
        staged, ["product_id"], [*PRODUCT_ATTRS, "modified_at"], ["product_key", LATE], snaps
    )
    return history.select(*PRODUCT_COLUMNS)


# --------------------------------------------------------------------------- customer


def _header_state(headers: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per customer and snapshot: ship-to address of the highest order and latest header time.

    Headers are reduced to one row per customer and visible snapshot before
    the running maximum, so customers with thousands of orders cost no more
    than others after the map-side partial aggregation.
    """
    top = F.struct("sales_order_id", "modified_at", "extracted_at", "ship_to_address_id")
    per_bucket = (
        visible_from(
            headers.select("customer_id", "sales_order_id", "modified_at", "extracted_at", "ship_to_address_id"),
            "extracted_at",
            snaps,
        )
        .where(F.col("visible_seq").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "visible_seq")
        .agg(F.max(top).alias("_top"), F.max("modified_at").alias("_hdr_modified"))
    )
    state = carry_forward(per_bucket, ["customer_id"], ["_top", "_hdr_modified"], snaps)
    return state.select(
        "customer_id",
        FIRST,
        UNTIL,
        F.col("_top.ship_to_address_id").alias("address_id"),
        "_hdr_modified",
    )


def stage_customer(
    customer: DataFrame,
    person: DataFrame,
    headers: DataFrame,
    address: DataFrame,
    state: DataFrame,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Staged customer members: account, person, latest ship-to geography, placeholders."""
    snaps = snapshots if snapshots is not None else number_snapshots(customer, "extracted_at")
    cust = member_runs(
        customer, "customer_id", ["person_id", "store_id", "territory_id", "account_number", "modified_at"], snaps
    )
    pers = member_runs(person, "business_entity_id", [*PERSON_ATTRS, "modified_at"], snaps).withColumnsRenamed(
        {"business_entity_id": "person_id", "modified_at": "_person_modified"}
    )
    hdr = _header_state(headers, snaps)
    addr = as_of_snapshots(
        address,
        ["address_id"],
        "extracted_at",
        ["modified_at", "extracted_at"],
        snaps,
        ["address_line_1", "address_line_2", "city", "postal_code", "state_province_id", "modified_at"],
    ).withColumnRenamed("modified_at", "_address_modified")
    prov = as_of_snapshots(
        state,
        ["state_province_id"],
        "extracted_at",
        ["modified_at", "extracted_at"],
        snaps,
        ["state_province_code", "state_province_name", "country_region_code", "modified_at"],
    ).withColumnRenamed("modified_at", "_state_modified")
    # The widest table comes last, so its columns are shuffled once.
    staged = join_runs(join_runs(cust, hdr, "customer_id"), addr, "address_id")
    staged = join_runs(join_runs(staged, prov, "state_province_id", small=True), pers, "person_id")
    staged = (
        staged.withColumn(
            "modified_at",
            F.greatest(
                "modified_at", "_person_modified", "_hdr_modified", "_address_modified", "_state_modified"
            ),
        )
        .select("customer_id", FIRST, UNTIL, *CUSTOMER_ATTRS, "modified_at")
    )
    real = _finish_real(staged, "customer_id", "dim_customer", "customer_key")
    wanted = referenced_by_snapshot(headers, "customer_id", "extracted_at", snaps)
    fake = placeholders(cust, wanted, "customer_id", "dim_customer", "customer_key", CUSTOMER_ATTRS, _types(real))
    return real.unionByName(fake)


def dim_customer(
    customer: DataFrame, person: DataFrame, headers: DataFrame, address: DataFrame, state: DataFrame
) -> DataFrame:
    """Type 2 customer dimension over every customer snapshot."""
    snaps = number_snapshots(customer, "extracted_at")
    staged = stage_customer(customer, person, headers, address, state, snaps)
    history = scd2_backfill(
        staged, ["customer_id"], [*CUSTOMER_ATTRS, "modified_at"], ["customer_key", LATE], snaps
    )
    return history.select(*CUSTOMER_COLUMNS)


# --------------------------------------------------------------------------- territory


def stage_territory(territory: DataFrame, headers: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Staged territories per snapshot, with placeholders for header references."""
    snaps = snapshots if snapshots is not None else number_snapshots(territory, "extracted_at")
    staged = member_runs(territory, "territory_id", [*TERRITORY_ATTRS, "modified_at"], snaps)
    real = _finish_real(staged, "territory_id", "dim_sales_territory", "sales_territory_key")
    wanted = referenced_by_snapshot(headers, "territory_id", "extracted_at", snaps)
    fake = placeholders(
        staged, wanted, "territory_id", "dim_sales_territory", "sales_territory_key", TERRITORY_ATTRS, _types(real)
    )
    return real.unionByName(fake)


def dim_sales_territory(territory: DataFrame, headers: DataFrame) -> DataFrame:
    """Type 2 sales territory dimension over every territory snapshot."""
    snaps = number_snapshots(territory, "extracted_at")
    staged = stage_territory(territory, headers, snaps)
    history = scd2_backfill(
        staged, ["territory_id"], [*TERRITORY_ATTRS, "modified_at"], ["sales_territory_key", LATE], snaps
    )
    return history.select(*TERRITORY_COLUMNS)


# --------------------------------------------------------------------------- currency


def dim_currency(rates: DataFrame, headers: DataFrame) -> DataFrame:
    """Type 2 currency dimension: one member per exchange-rate id, plus the base currency.

    The state after each monthly delivery is, per rate id, the newest row
    delivered so far.  A version opens when that newest row's values change;
    ids are never withdrawn.  Member -1 stands for orders in the base currency
    (no rate id), and rate ids referenced by headers without any valid rate
    row get placeholders, all valid from the first delivery.
    """
    snaps = number_snapshots(rates, "extracted_at")
    packed = F.struct("modified_at", "extracted_at", *[F.col(c) for c in CURRENCY_ATTRS])
    per_bucket = (
        rates.join(F.broadcast(snaps.select(F.col("snapshot_ts").alias("extracted_at"), "snapshot_seq")), "extracted_at")
        .groupBy("currency_rate_id", F.col("snapshot_seq").alias("visible_seq"))
        .agg(F.max(packed).alias("_newest"))
    )
    w = Window.partitionBy("currency_rate_id").orderBy("visible_seq")
    running = per_bucket.withColumn(
        "_newest", F.max("_newest").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).select(
        "currency_rate_id",
        "visible_seq",
        *[F.col(f"_newest.{c}").alias(c) for c in CURRENCY_ATTRS],
        F.col("_newest.modified_at").alias("modified_at"),
    )
    tracked = [*CURRENCY_ATTRS, "modified_at"]
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    versions = (
        running.withColumn("_open", F.lag("visible_seq").over(w).isNull() | changed)
        .where("_open")
        .join(F.broadcast(snaps.select(F.col("snapshot_seq").alias("visible_seq"), "snapshot_ts")), "visible_seq")
        .withColumn(VALID_FROM, F.col("snapshot_ts"))
        .withColumn(VALID_TO, F.lead(VALID_FROM).over(Window.partitionBy("currency_rate_id").orderBy(VALID_FROM)))
    )
    real = versions.select(
        surrogate_key("dim_currency", F.col("currency_rate_id"), key_time("modified_at")).alias("currency_key"),
        "currency_rate_id",
        *CURRENCY_ATTRS,
        "modified_at",
        F.lit(False).alias(LATE),
        VALID_FROM,
        VALID_TO,
    )
    first_delivery = F.broadcast(
        snaps.where("snapshot_seq = 1").select("snapshot_seq", F.col("snapshot_ts").alias(VALID_FROM))
    )
    base = headers.sparkSession.range(1).select(F.lit(BASE_CURRENCY_ID).cast("bigint").alias("currency_rate_id"))
    missing = missing_keys(headers.select("currency_rate_id").unionByName(base), rates, "currency_rate_id")
    types = _types(real)
    fake = missing.withColumn("snapshot_seq", F.lit(1)).join(first_delivery, "snapshot_seq", "left").select(
        surrogate_key("dim_currency", F.col("currency_rate_id"), F.lit("inferred")).alias("currency_key"),
        "currency_rate_id",
        *[F.lit(None).cast(types[a]).alias(a) for a in CURRENCY_ATTRS],
        F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz").alias("modified_at"),
        F.lit(True).alias(LATE),
        VALID_FROM,
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )
    return real.unionByName(fake).select(*CURRENCY_COLUMNS)


# --------------------------------------------------------------------------- promotion


def dim_promotion(offers: DataFrame) -> DataFrame:
    """Type 1 promotions: the latest offer snapshot, one row per offer.

    Offers missing from that snapshot are deleted and changed ones show their
    latest values; there are no placeholders.
    """
    latest = offers.agg(F.max("extracted_at").alias("extracted_at"))
    snap = offers.join(F.broadcast(latest), "extracted_at")
    one = latest_per_key(snap, ["special_offer_id"], _newest_first())
    return one.withColumn("promotion_key", surrogate_key("dim_promotion", F.col("special_offer_id"))).select(
        *PROMOTION_COLUMNS
    )


# --------------------------------------------------------------------------- date


def dim_date(headers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Calendar over every order, due and ship date, padded a year; ``known`` covers earlier headers."""
    return calendar(headers, ["order_date", "due_date", "ship_date"], pad_days=365, known=known)


# --------------------------------------------------------------------------- one snapshot at a time


def apply_territory_snapshot(history: DataFrame | None, staged_snapshot: DataFrame, snapshot_ts) -> DataFrame:
    """Apply one staged territory snapshot (see :func:`stage_territory`) to a stored history."""
    return scd2_apply(
        history,
        staged_snapshot,
        ["territory_id"],
        [*TERRITORY_ATTRS, "modified_at"],
        ["sales_territory_key", LATE],
        snapshot_ts,
    ).select(*TERRITORY_COLUMNS)


def apply_product_snapshot(history: DataFrame | None, staged_snapshot: DataFrame, snapshot_ts) -> DataFrame:
    """Apply one staged product snapshot (see :func:`stage_product`) to a stored history."""
    return scd2_apply(
        history,
        staged_snapshot,
        ["product_id"],
        [*PRODUCT_ATTRS, "modified_at"],
        ["product_key", LATE],
        snapshot_ts,
    ).select(*PRODUCT_COLUMNS)


def apply_customer_snapshot(history: DataFrame | None, staged_snapshot: DataFrame, snapshot_ts) -> DataFrame:
    """Apply one staged customer snapshot (see :func:`stage_customer`) to a stored history."""
    return scd2_apply(
        history,
        staged_snapshot,
        ["customer_id"],
        [*CUSTOMER_ATTRS, "modified_at"],
        ["customer_key", LATE],
        snapshot_ts,
    ).select(*CUSTOMER_COLUMNS)
