"""Balanced shards.  All texts are made up for the tests."""

from collections import Counter, defaultdict

import pytest

from velomart.llm.balanced_shards import balanced_shards, propagated


def seats(spark, texts, shards):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, shard string")
    return balanced_shards(docs, shards).collect()


@pytest.mark.parametrize("linked", [0, 30, 90])
def test_shards_are_even_and_keep_copies_together(spark, linked):
    texts = [f"copy {i % (linked // 3)}" for i in range(linked)] + [f"text {i}" for i in range(97 - linked)]
    rows = seats(spark, texts, 5)
    sizes = Counter(row["shard"] for row in rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(97)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(range(size))
    places = defaultdict(set)
    for row in rows:
        places[texts[row["doc_id"]]].add(row["shard"])
    cut = sum(len(found) > 1 for found in places.values())
    assert cut == 0 if linked < 90 else cut < 15


def test_a_group_larger_than_a_shard_takes_few_shards(spark):
    rows = seats(spark, ["same"] * 50 + [f"text {i}" for i in range(50)], 10)
    assert Counter(Counter(row["shard"] for row in rows).values()) == {10: 10}
    assert len({row["shard"] for row in rows if row["doc_id"] < 50}) == 5


def test_odd_rows_each_take_a_seat(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (1, ""), (1, ""), (2, "é" * 50_000)], "doc_id long, text string")
    rows = balanced_shards(docs, 2).collect()
    assert Counter(row["shard"] for row in rows) == {0: 3, 1: 2}
    assert sorted(row["size"] for row in rows) == [8, 8, 8, 8, 100_008]
    assert len({(row["shard"], row["slot"]) for row in rows}) == 5
    assert balanced_shards(docs.limit(0), 2).count() == 0


def test_quotas_hold_while_documents_move(spark):
    places = spark.createDataFrame([(bytes([g]), s, 4) for g in range(6) for s in range(3)], "group binary, shard int, n long")
    moved = propagated(places, 3, quota=40).collect()
    loads = Counter()
    for row in moved:
        loads[row["shard"]] += row["n"]
    assert sum(loads.values()) == 72 and max(loads.values()) <= 40
    assert len(moved) < 18
