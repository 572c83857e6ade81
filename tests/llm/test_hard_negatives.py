"""Hard negatives against a search through all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velomart.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_search(rows, is_anchor):
    """Every anchor's windows, by looking at all rows."""
    whole = {i: (label, np.floor(256 * np.array(vector, np.float32).astype(np.float64))) for i, vector, label, _ in rows}
    found = set()
    for anchor in filter(is_anchor, whole):
        score = {i: int(vector @ whole[anchor][1]) for i, (_, vector) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        same = [i for i in order if whole[i][0] == whole[anchor][0] and i != anchor][:5]
        for positive in same:
            goal = score[positive]
            fits = [i for i in order if whole[i][0] != whole[anchor][0] and 30 * goal <= 100 * score[i] <= 90 * goal][:10]
            found |= {(anchor, positive, place + 1, i, goal, score[i]) for place, i in enumerate(fits)}
    return found


@pytest.mark.parametrize("scale", [1.0, 3000.0, 1e6])
def test_every_window_equals_a_full_search(spark, scale, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 32)
    monkeypatch.setattr(hn, "PACK_ROWS", 3)
    dice = random.Random(5)
    rows = [(i, [scale * round(dice.uniform(-0.2, 0.5), 1) for _ in range(4)], dice.randrange(3), "x") for i in range(300)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(rows, lambda i: i % 10 == 0)


def test_unusable_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.5, 0.0], 2, "")]
    odd = [(3, None, 2, ""), (4, [0.5, None], 2, ""), (5, [float("nan"), 1.0], 2, ""), (6, [0.5, float("inf")], 2, ""), (7, [0.5, 0.0], None, ""), (None, [0.5, 0.0], 2, "")]
    vectors = spark.createDataFrame(good + odd + good, SCHEMA)
    assert [tuple(row) for row in hn.hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hn.hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_neighbours_on_the_curve_differ_in_one_cell():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    order = np.argsort(np.array([key.ljust(1, b"\0") for key in hn.curve_keys(cells * 2 - 3, 3)]))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
