"""Different passages stay, even where their fixed hashes were made to agree."""

from __future__ import annotations

import random

from velomart.llm.suffix_dedup import without_repeats

WORD = 2**64


def _mix(value: int) -> int:
    value = value * 0x9E3779B97F4A7C15 % WORD
    return value ^ (value >> 32)


def _colliding_pair(draw: random.Random) -> tuple[str, str]:
    """Two made-up texts of 50 bytes that a chain of ``_mix`` over eight bytes at a time cannot tell apart."""
    text = bytes(draw.randrange(33, 127) for _ in range(50))
    first, second = (int.from_bytes(text[i : i + 8], "little") for i in (0, 8))
    while True:
        other = bytes(draw.randrange(33, 127) for _ in range(8))
        follows = (second + _mix(50 + first) - _mix(50 + int.from_bytes(other, "little"))) % WORD
        tail = follows.to_bytes(8, "little")
        if tail.isascii():
            return text.decode(), (other + tail + text[16:]).decode()


def test_texts_made_to_collide_keep_their_bytes(spark):
    draw = random.Random(5)
    texts = [text for _ in range(30) for text in _colliding_pair(draw)]
    assert len(set(texts)) == 60
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[0])], "doc_id long, text string")
    left = {row["doc_id"]: bytes(row["data"]) for row in without_repeats(docs).collect()}
    assert left == {**{i: text.encode() for i, text in enumerate(texts)}, 100: b""}
