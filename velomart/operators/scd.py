"""Slowly changing dimensions from complete snapshots.

A Type 2 history holds versions valid over ``[valid_from, valid_to)``; a NULL
``valid_to`` marks the open version.  Each snapshot is the full set of
members at its time:

* a key seen for the first time, or returning after being absent, opens a
  version at the snapshot time;
* a key whose *tracked* columns differ (NULL-safely) from its open version
  closes that version at the snapshot time and opens a new one;
* a key whose tracked columns are unchanged keeps its version, while its
  *untracked* columns (surrogate key, late-arrival flag) take the new values;
* an open key absent from the snapshot is closed at the snapshot time.

:func:`scd2_backfill` builds the history of a whole series of snapshots in one
pass of window functions; :func:`scd2_apply` applies one snapshot to a stored
history.  Applying the snapshots one by one gives the same rows as the
backfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.operators.latest import FIRST, UNTIL, runs_without
from velomart.operators.quality import QualityGateError, assert_unique

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _same(cols: list[str], left: str | None = None, right: str | None = None) -> Column:
    """NULL-safe equality of ``cols`` between two row aliases (or lagged values)."""
    cond = F.lit(True)
    for c in cols:
        lcol = F.col(f"{left}.{c}") if left else F.col(c)
        rcol = F.col(f"{right}.{c}")
        cond = cond & lcol.eqNullSafe(rcol)
    return cond


def scd2_backfill(
    staged: DataFrame,
    keys: list[str],
    tracked: list[str],
    untracked: list[str],
    snapshots: DataFrame,
) -> DataFrame:
    """History of a series of snapshots.

    ``staged`` holds one row per key and run of snapshots (``snapshot_seq`` to
    ``until_seq``), or one per key and snapshot if it has no ``until_seq``;
    ``snapshots`` is the numbered snapshot table (``snapshot_ts``,
    ``snapshot_seq``, ``next_ts``).  Returns ``keys + tracked + untracked``
    plus ``valid_from`` and ``valid_to``.

    Each key's rows are ordered by snapshot; a row starts a version when it is
    the key's first, follows a gap, or differs from the previous row.  A
    running sum numbers the versions; the version then spans from its first
    snapshot to the snapshot after its last one.
    """
    rows = staged if UNTIL in staged.columns else staged.withColumn(UNTIL, F.col(FIRST))
    w = Window.partitionBy(*keys).orderBy(FIRST)
    previous = F.lag(UNTIL).over(w)
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = previous.isNull() | (previous != F.col(FIRST) - 1) | differs
    numbered = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    latest = F.struct(UNTIL, *[F.col(c) for c in tracked + untracked])
    versions = numbered.groupBy(*keys, "_version").agg(F.min(FIRST).alias(FIRST), F.max(latest).alias("_last"))
    # One row per snapshot.
    opened = F.broadcast(snapshots.select(FIRST, F.col("snapshot_ts").alias(VALID_FROM)))
    closed = F.broadcast(snapshots.select(F.col(FIRST).alias(UNTIL), F.col("next_ts").alias(VALID_TO)))
    return versions.join(opened, FIRST).withColumn(UNTIL, F.col(f"_last.{UNTIL}")).join(closed, UNTIL).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in tracked + untracked], VALID_FROM, VALID_TO
    )


def scd2_apply(
    history: DataFrame | None,
    snapshot: DataFrame,
    keys: list[str],
    tracked: list[str],
    untracked: list[str],
    snapshot_ts,
    validate: bool = True,
) -> DataFrame:
    """Apply one complete snapshot taken at ``snapshot_ts`` to ``history``.

    ``history`` may be None for the first snapshot.  ``snapshot`` must hold at
    most one row per key and no NULL key (checked when ``validate``).  The
    caller is responsible for refusing snapshots older than the last one
    applied (see :class:`velomart.plans.history.VersionedTable`).
    """
    cols = keys + tracked + untracked
    snap = snapshot.select(*cols)
    if validate:
        assert_unique(snap, keys, "snapshot")
    ts = F.lit(snapshot_ts).cast("timestamp_ntz")
    if history is None:
        return snap.select(*cols, ts.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO))

    closed = history.where(F.col(VALID_TO).isNotNull())
    open_ = history.where(F.col(VALID_TO).isNull()).alias("o")
    s = snap.alias("s")
    key_match = F.lit(True)
    for k in keys:
        key_match = key_match & (F.col(f"o.{k}") == F.col(f"s.{k}"))
    joined = open_.join(s, key_match, "full_outer")
    in_open = F.col(f"o.{VALID_FROM}").isNotNull()
    in_snap = F.col(f"s.{keys[0]}").isNotNull()
    same = in_open & in_snap & _same(tracked, "o", "s")

    def version(side: str, values: str, start: Column, end: Column) -> Column:
        own = [F.col(f"{side}.{c}").alias(c) for c in keys + tracked]
        return F.struct(*own, *[F.col(f"{values}.{c}").alias(c) for c in untracked], start.alias(VALID_FROM), end.alias(VALID_TO))

    never, since = F.lit(None).cast("timestamp_ntz"), F.col(f"o.{VALID_FROM}")
    versions = F.array(
        # Unchanged: keep the interval, take the snapshot's untracked values.
        F.when(same, version("o", "s", since, never)),
        # Changed or absent: close the open version.
        F.when(in_open & ~same, version("o", "o", since, ts)),
        # Changed or new: open a version.
        F.when(in_snap & ~same, version("s", "s", ts, never)),
    )
    applied = joined.select(F.inline(F.array_compact(versions)))
    return closed.select(*cols, VALID_FROM, VALID_TO).unionByName(applied)


def scd1_apply(current: DataFrame | None, snapshot: DataFrame, keys: list[str], complete: bool = True) -> DataFrame:
    """Overwrite-in-place dimension.

    With a ``complete`` snapshot the result is the snapshot itself: new keys
    are inserted, changed keys overwritten and missing keys deleted.  With a
    partial feed (``complete=False``) keys missing from it are kept.
    """
    if complete or current is None:
        return snapshot
    return current.join(snapshot.select(*keys), keys, "left_anti").unionByName(snapshot)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key (NULL ``valid_to``)."""
    return history.where(F.col(VALID_TO).isNull())


def first_version_start(dim: DataFrame, keys: list[str], column: str = "_first_from") -> DataFrame:
    """Add the earliest ``valid_from`` of each key."""
    return dim.withColumn(column, F.min(VALID_FROM).over(Window.partitionBy(*keys)))


def infer_members(present: DataFrame, wanted: DataFrame, key: str, fill: dict[str, Column]) -> DataFrame:
    """Placeholder rows for the snapshots in which ``present`` lacks a ``wanted`` key.

    Both tables hold runs of snapshots, ``wanted`` one for each referenced key.
    ``fill`` gives the placeholder's other columns (NULL attributes, a fixed
    time, a late flag).  Returns only the placeholders.
    """
    missing = runs_without(wanted, present, key)
    return missing.select(key, FIRST, UNTIL, *[c.alias(name) for name, c in fill.items()])


def resolve_late_members(history: DataFrame, keys: list[str], flag: str = "is_late_arriving") -> DataFrame:
    """Give each placeholder version the attributes of the real version after it.

    A version flagged late that is followed (by ``valid_from``) by a real
    version of the same key takes every column of that version except its
    interval, so facts dated inside the placeholder's interval resolve to real
    attributes.  Other rows are unchanged and the row count is kept.
    """
    others = [c for c in history.columns if c not in keys + [VALID_FROM, VALID_TO]]
    w = Window.partitionBy(*keys).orderBy(VALID_FROM)
    nxt = F.lead(F.struct(*[F.col(c) for c in others])).over(w)
    marked = history.withColumn("_next", nxt)
    repair = F.col(flag) & F.col("_next").isNotNull() & ~F.col(f"_next.{flag}")
    return marked.select(
        *[
            F.when(repair, F.col(f"_next.{c}")).otherwise(F.col(c)).alias(c)
            if c in others
            else F.col(c)
            for c in history.columns
        ]
    )


__all__ = [
    "QualityGateError",
    "VALID_FROM",
    "VALID_TO",
    "current_versions",
    "first_version_start",
    "infer_members",
    "resolve_late_members",
    "scd1_apply",
    "scd2_apply",
    "scd2_backfill",
]
