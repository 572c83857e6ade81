"""Runs of snapshots: merging, joining and subtracting them equals doing so snapshot by snapshot."""

from __future__ import annotations

import random

from velomart.operators.latest import join_runs, merge_runs, runs_without

LAST = 6


def _random_rows(seed: int, keys: int) -> dict[tuple[int, int], str | None]:
    """Made-up values per key and snapshot, with gaps, repeats and NULLs."""
    draw = random.Random(seed)
    return {(k, s): draw.choice(["a", "b", None]) for k in range(keys) for s in range(1, LAST + 1) if draw.random() < 0.7}


def _runs(spark, rows, value):
    table = spark.createDataFrame([(k, s, v) for (k, s), v in rows.items()], f"k int, snapshot_seq int, {value} string")
    return merge_runs(table, ["k"], [value])


def _spread(rows, *values):
    found = [((r["k"], s), *[r[v] for v in values]) for r in rows for s in range(r["snapshot_seq"], r["until_seq"] + 1)]
    assert len({place for place, *_ in found}) == len(found)
    return {place: tuple(rest) for place, *rest in found}


def test_runs_hold_every_snapshot_in_as_few_rows_as_possible(spark):
    rows = _random_rows(1, 40)
    got = _runs(spark, rows, "v").collect()
    assert _spread(got, "v") == {place: (v,) for place, v in rows.items()}
    starts = [(k, s) for (k, s), v in rows.items() if (k, s - 1) not in rows or rows[k, s - 1] != v]
    assert sorted((r.k, r.snapshot_seq) for r in got) == sorted(starts)


def test_join_and_difference_equal_those_of_single_snapshots(spark):
    left, right = _random_rows(2, 40), _random_rows(3, 30)
    one, other = _runs(spark, left, "v"), _runs(spark, right, "w")
    joined = join_runs(one, other, "k").collect()
    assert _spread(joined, "v", "w") == {place: (v, right.get(place)) for place, v in left.items()}
    missing = runs_without(one.select("k", "snapshot_seq", "until_seq"), other, "k").collect()
    assert set(_spread(missing)) == set(left) - set(right)
