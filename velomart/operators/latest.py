"""Newest row per key, and state "as of" a series of snapshot times.

State over a series of snapshots is kept as *runs*: one row for the snapshots
``snapshot_seq`` to ``until_seq`` (both included) over which a key's values
stay the same.  Tables therefore grow with the changes, not with the number of
snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: First and last snapshot of a run.
FIRST, UNTIL = "snapshot_seq", "until_seq"
_FOREVER = 2**31 - 2


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (newest first).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so at most one row per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def number_snapshots(times: DataFrame, col: str) -> DataFrame:
    """Distinct snapshot times numbered 1, 2, ... with the following time.

    Returns ``snapshot_ts, snapshot_seq, next_ts, last_seq``.  The input holds one row
    per delivery (a handful per year), so the single-partition window here is
    bounded by the delivery calendar, not by the data.
    """
    w = Window.orderBy("snapshot_ts")
    return (
        times.select(F.col(col).alias("snapshot_ts"))
        .where(F.col("snapshot_ts").isNotNull())
        .distinct()
        .withColumn("snapshot_seq", F.row_number().over(w))
        .withColumn("next_ts", F.lead("snapshot_ts").over(w))
        .withColumn("last_seq", F.count(F.lit(1)).over(Window.partitionBy()))
    )


def visible_from(df: DataFrame, ts_col: str, snapshots: DataFrame) -> DataFrame:
    """Add ``visible_seq``: the first snapshot whose time is at or after ``ts_col``.

    Rows delivered after the last snapshot get NULL.  The mapping is computed
    on the distinct delivery times (a small table) and joined back on the
    delivery time, so the range comparison never touches the data rows.
    """
    deliveries = df.select(F.col(ts_col).alias("_delivered")).distinct()
    mapping = (
        deliveries.join(
            snapshots.select("snapshot_ts", "snapshot_seq"),
            F.col("snapshot_ts") >= F.col("_delivered"),
            "left",
        )
        .groupBy("_delivered")
        .agg(F.min("snapshot_seq").alias("visible_seq"))
    )
    # One row per delivery time: bounded by the delivery calendar.
    mapping = F.broadcast(mapping)
    return df.join(mapping, df[ts_col].eqNullSafe(mapping["_delivered"]), "left").drop("_delivered")


def merge_runs(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One run for neighbouring snapshots in which a key has the same ``values``.

    ``rows`` holds one row per key and ``snapshot_seq``.  A snapshot without the
    key ends its run.
    """
    w = Window.partitionBy(*keys).orderBy(FIRST)
    state = F.struct(*[F.col(c) for c in values])
    follows = (F.lag(FIRST).over(w) == F.col(FIRST) - 1) & F.lag(state).over(w).eqNullSafe(state)
    numbered = rows.select(*keys, FIRST, *values, F.when(follows, 0).otherwise(1).alias("_starts")).withColumn(
        "_run", F.sum("_starts").over(w)
    )
    runs = numbered.groupBy(*keys, "_run").agg(
        F.min(FIRST).alias(FIRST), F.max(FIRST).alias(UNTIL), F.any_value(state).alias("_state")
    )
    return runs.select(*keys, FIRST, UNTIL, *[F.col(f"_state.{c}").alias(c) for c in values])


def carry_forward(
    per_bucket: DataFrame,
    keys: list[str],
    running_max: list[str],
    snapshots: DataFrame,
) -> DataFrame:
    """Runs of the running maximum over per-snapshot partial maxima.

    ``per_bucket`` holds one row per ``keys`` and ``visible_seq`` (the snapshot
    at which its rows become visible) with the columns ``running_max``, each a
    maximum over those rows (structs compare field by field).  Each key's runs
    reach from its first visible snapshot to the last one without a gap.
    """
    w = Window.partitionBy(*keys).orderBy("visible_seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct(*[F.col(c) for c in running_max])
    running = per_bucket.select(*keys, "visible_seq", *[F.max(c).over(upto).alias(c) for c in running_max])
    changes = running.withColumn("_same", F.lag(state).over(w).eqNullSafe(state)).where("not _same")
    last = F.broadcast(snapshots.select(F.col("snapshot_seq").alias("visible_seq"), F.col("last_seq").alias("_last")))
    return changes.withColumn("_next", F.lead("visible_seq").over(w)).join(last, "visible_seq").select(
        *keys, F.col("visible_seq").alias(FIRST), F.coalesce(F.col("_next") - 1, "_last").cast("int").alias(UNTIL), *running_max
    )


def fill_gaps(runs: DataFrame, key: str) -> DataFrame:
    """``runs`` with NULL values for the snapshots before, between and after each key's own."""
    values = [c for c in runs.columns if c not in (key, FIRST, UNTIL)]
    w = Window.partitionBy(key).orderBy(FIRST)
    around = runs.withColumns(
        {"_free": F.coalesce(F.lag(UNTIL).over(w), F.lit(0)) + 1, "_final": F.lead(FIRST).over(w).isNull()}
    )

    def piece(first: Column, until: Column, present: bool) -> Column:
        return F.struct(first.cast("int").alias(FIRST), until.cast("int").alias(UNTIL), F.lit(present).alias("_present"))

    first, until, free = F.col(FIRST), F.col(UNTIL), F.col("_free")
    pieces = F.array(
        piece(first, until, True),
        F.when(free < first, piece(free, first - 1, False)),
        F.when(F.col("_final"), piece(until + 1, F.lit(_FOREVER), False)),
    )
    spread = around.select(key, *values, F.array_compact(pieces).alias("_pieces")).select(key, *values, F.inline("_pieces"))
    return spread.select(key, FIRST, UNTIL, *[F.when(F.col("_present"), F.col(c)).alias(c) for c in values])


def join_runs(left: DataFrame, right: DataFrame, key: str, small: bool = False) -> DataFrame:
    """Left join of two tables of runs on ``key``: each left run is split where the right side changes.

    Snapshots in which ``right`` lacks the key keep their row, with NULLs.  A
    ``small`` right side, such as a list of regions, is sent to every task.
    """
    values = [c for c in right.columns if c not in (key, FIRST, UNTIL)]
    other = fill_gaps(right.where(F.col(key).isNotNull()), key).select(
        F.col(key).alias("_key"), F.col(FIRST).alias("_first"), F.col(UNTIL).alias("_until"), *values
    )
    other = F.broadcast(other) if small else other
    meets = (F.col(key) == F.col("_key")) & (F.col(FIRST) <= F.col("_until")) & (F.col(UNTIL) >= F.col("_first"))
    return left.join(other, meets, "left").withColumns(
        {FIRST: F.greatest(FIRST, "_first"), UNTIL: F.least(UNTIL, "_until")}
    ).drop("_key", "_first", "_until")


def runs_without(wanted: DataFrame, present: DataFrame, key: str) -> DataFrame:
    """The parts of the runs in ``wanted`` during which ``present`` has no row for the key."""
    seen = present.select(key, FIRST, UNTIL, F.lit(True).alias("_seen"))
    return join_runs(wanted, seen, key).where(F.col("_seen").isNull()).drop("_seen")


def as_of_snapshots(
    df: DataFrame,
    keys: list[str],
    ts_col: str,
    order: list[str],
    snapshots: DataFrame,
    value_cols: list[str],
) -> DataFrame:
    """For every snapshot, the newest row per key among rows delivered by then.

    ``order`` names the columns that rank rows, newest being greatest (for
    example ``modified_at`` then the delivery time).  Returns runs of
    ``value_cols`` from the key's first delivery to the last snapshot.

    Rows are first reduced to one per key and visible snapshot, then a running
    maximum per key carries the newest row forward.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_cols])
    per_bucket = (
        visible_from(df, ts_col, snapshots)
        .where(F.col("visible_seq").isNotNull())
        .groupBy(*keys, "visible_seq")
        .agg(F.max(packed).alias("_newest"))
    )
    runs = carry_forward(per_bucket, keys, ["_newest"], snapshots)
    return runs.select(*keys, FIRST, UNTIL, *[F.col(f"_newest._v_{c}").alias(c) for c in value_cols])
