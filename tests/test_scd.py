"""Type 2 history: backfill equals one-by-one application; point-in-time lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velomart.operators.joins import point_in_time_join
from velomart.operators.latest import number_snapshots
from velomart.operators.quality import QualityGateError
from velomart.operators.scd import resolve_late_members, scd2_apply, scd2_backfill

T1, T2, T3 = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)
SCHEMA = "k bigint, a string, sk string, snap timestamp_ntz"

# Snapshots: key 1 unchanged; 2 tracked change; 3 null to value; 4 untracked change;
# 5 removed at T2; 6 removed at T2 and returned at T3; 7 new at T3.
SNAPSHOTS = [
    (1, "x", "s1", T1), (2, "x", "s2", T1), (3, None, "s3", T1), (4, "x", "s4", T1), (5, "x", "s5", T1), (6, "x", "s6", T1),
    (1, "x", "s1", T2), (2, "y", "s2b", T2), (3, "v", "s3b", T2), (4, "x", "s4b", T2),
    (1, "x", "s1", T3), (2, "y", "s2b", T3), (3, "v", "s3b", T3), (4, "x", "s4b", T3), (6, "x", "s6", T3), (7, "n", "s7", T3),
]


def _rows(df):
    rows = [tuple(r) for r in df.select("k", "a", "sk", "valid_from", "valid_to").collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def _backfill(spark):
    raw = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    snaps = number_snapshots(raw, "snap")
    staged = raw.join(snaps.select(F.col("snapshot_ts").alias("snap"), "snapshot_seq"), "snap")
    return scd2_backfill(staged, ["k"], ["a"], ["sk"], snaps)


def test_backfill_cases(spark):
    got = _rows(_backfill(spark))
    assert got == [
        (1, "x", "s1", T1, None),
        (2, "x", "s2", T1, T2),
        (2, "y", "s2b", T2, None),
        (3, None, "s3", T1, T2),
        (3, "v", "s3b", T2, None),
        (4, "x", "s4b", T1, None),
        (5, "x", "s5", T1, T2),
        (6, "x", "s6", T1, T2),
        (6, "x", "s6", T3, None),
        (7, "n", "s7", T3, None),
    ]


def test_applying_one_by_one_equals_backfill_and_replay_is_noop(spark):
    raw = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    history = None
    for t in (T1, T2, T3):
        snap = raw.where(F.col("snap") == F.lit(t)).drop("snap")
        applied = scd2_apply(history, snap, ["k"], ["a"], ["sk"], t)
        # Store each history before the next snapshot, as a job would.
        history = spark.createDataFrame(applied.collect(), applied.schema)
    assert _rows(history) == _rows(_backfill(spark))
    again = scd2_apply(history, raw.where(F.col("snap") == F.lit(T3)).drop("snap"), ["k"], ["a"], ["sk"], T3)
    assert _rows(again) == _rows(history)


def test_snapshot_with_duplicate_or_null_key_is_rejected(spark):
    dup = spark.createDataFrame([(1, "x", "s"), (1, "y", "s")], "k bigint, a string, sk string")
    with pytest.raises(QualityGateError):
        scd2_apply(None, dup, ["k"], ["a"], ["sk"], T1)
    null = spark.createDataFrame([(None, "x", "s")], "k bigint, a string, sk string")
    with pytest.raises(QualityGateError):
        scd2_apply(None, null, ["k"], ["a"], ["sk"], T1)


def test_point_in_time_join(spark):
    dim = spark.createDataFrame(
        [(1, "v1", T1, T2), (1, "v2", T2, None), (2, "w1", T1, T2), (2, "w2", T3, None)],
        "k bigint, sk string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [
            (1, dt.datetime(2020, 6, 1)),  # before the first version
            (1, T2),  # exactly on a boundary
            (1, dt.datetime(2030, 1, 1)),  # after the last start
            (2, dt.datetime(2022, 6, 1)),  # in a gap
            (3, T2),  # unknown key
        ],
        "k bigint, at timestamp_ntz",
    )
    out = point_in_time_join(facts, dim, F.col("k"), "k", F.col("at"), {"sk": "sk"})
    got = sorted((r.k, r.at, r.sk) for r in out.collect())
    assert got == [
        (1, dt.datetime(2020, 6, 1), "v1"),
        (1, T2, "v2"),
        (1, dt.datetime(2030, 1, 1), "v2"),
        (2, dt.datetime(2022, 6, 1), None),
        (3, T2, None),
    ]
    assert out.count() == facts.count()


def test_resolve_late_members(spark):
    hist = spark.createDataFrame(
        [(1, "ph", None, True, T1, T2), (1, "real", "n", False, T2, None), (2, "only", "m", False, T1, None)],
        "k bigint, sk string, name string, is_late_arriving boolean, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    got = sorted((tuple(r) for r in resolve_late_members(hist, ["k"]).collect()), key=lambda r: (r[0], r[4]))
    assert got == [
        (1, "real", "n", False, T1, T2),
        (1, "real", "n", False, T2, None),
        (2, "only", "m", False, T1, None),
    ]
