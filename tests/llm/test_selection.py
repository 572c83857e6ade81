"""Which rows stay after duplicates are dropped.  All texts are made up for the tests."""

import random

from velomart.llm import simhash
from velomart.llm.exact_dedup import without_copies

SCHEMA = "doc_id long, text string, _key string"


def test_repeated_and_null_ids_leave_one_copy_each(spark):
    rows = [(5, "a", "1"), (5, "b", "2"), (9, "a", "3"), (None, "c", "4"), (None, "d", "5"), (None, "c", "6"), (7, "d", "7"), (8, None, "8"), (3, "", "9"), (8, "", "x")]
    left = without_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "_key"]
    assert sorted((row["doc_id"] or 0, row["text"] or "") for row in left.collect()) == [(0, "c"), (5, "b"), (7, "d"), (8, ""), (9, "a")]


def test_near_copies_leave_one_row_whatever_their_ids(spark):
    rows = [(5, "one two three", ""), (5, "four five six", ""), (9, "One two  three", ""), (None, "seven eight nine", ""), (None, "ten eleven twelve", ""), (None, "Seven eight nine", "")]
    left = simhash.without_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(row["text"].lower()[:3] for row in left) == ["fou", "one", "sev", "ten"]


def test_components_equal_a_plain_search_through_links_without_ids(spark, monkeypatch):
    """Fingerprints in chains, some of which only documents without id hold."""
    dice = random.Random(2)
    codes = [dice.getrandbits(63) for _ in range(20)]
    for _ in range(100):
        codes.append(dice.choice(codes) ^ 1 << dice.randrange(63) ^ 1 << dice.randrange(63))
    ids = [None if dice.random() < 0.4 else i for i in range(len(codes))]
    coded = spark.createDataFrame(list(zip(ids, codes)), "doc_id long, code long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words_each: coded)
    part = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= 2 and part[a] != part[b]:
                old = part[a]
                part = [part[b] if p == old else p for p in part]
    least = {p: min((i for i, q in zip(ids, part) if q == p and i is not None), default=None) for p in part}
    found = simhash.near_duplicate_groups(coded).collect()
    expected = sorted((i if i is not None else -1, f"{code:016x}", least[p]) for i, code, p in zip(ids, codes, part))
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["fingerprint"], r["component_id"]) for r in found) == expected
