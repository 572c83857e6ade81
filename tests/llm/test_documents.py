"""Text operators against plain versions of what they compute.  All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from velomart.llm import byte_bpe, exact_dedup, language_id, simhash, suffix_dedup, toxicity

LONG = "many words in one very long text " * 6000
ODD = [(1, None), (2, ""), (3, "same text"), (4, "same text"), (5, "Same text"), (5, "Same text"), (None, "same text"), (6, LONG), (7, LONG)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, very long and repeated texts, and columns named like the operators' own."""
    named = F.lit("x")
    more = {name: named for name in ("score", "lang_pred", "recipe", "component_id", "code", "token_ids", "spans", "language")}
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"lang": F.lit("en"), **more})


def test_equal_texts_keep_the_largest_id(odd):
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.duplicate_groups(odd).collect()}
    assert found == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False), (5, 5, 2, True),
        (6, 7, 2, False), (7, 7, 2, True),
    }
    left = exact_dedup.without_copies(odd)
    assert left.columns == odd.columns and sorted(r["doc_id"] for r in left.collect()) == [2, 4, 5, 7]


def test_chunks_join_to_the_text(spark):
    texts = spark.createDataFrame([(1, LONG), (2, "ü\n" * 9000), (3, "x" * 20000), (4, "🎉. " * 5000)], "doc_id long, text string")
    for r in exact_dedup.chunked(texts).join(texts, "doc_id").collect():
        assert "".join(r["chunks"]) == r["text"] and max(map(len, r["chunks"])) <= 8192


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    parts = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(odd):
    for text in ("", "One", "a B", "a b c d\te", "A b c d e f a b c"):
        assert int.from_bytes(simhash.fingerprint(text), "big") == plain_fingerprint(text)
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(odd).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (None, 3), (6, 6), (7, 6)}


def test_close_pairs_match_all_pairs(spark):
    random_bits = np.random.default_rng(0)
    base = random_bits.integers(0, 2**63, 20, dtype=np.uint64)
    codes = np.unique(np.concatenate([base ^ (np.uint64(1) << random_bits.integers(0, 64, 20, dtype=np.uint64)) for _ in range(40)]))
    apart = np.bitwise_count(codes[:, None] ^ codes[None])
    wanted = {(i, j) for i, j in zip(*np.nonzero(apart <= 2)) if i < j}
    found = simhash.close_pairs(codes, 2)
    assert {(min(pair), max(pair)) for pair in zip(*found)} == wanted and len(found[0]) == len(wanted)
    table = spark.createDataFrame([(int(code.view(np.int64)), i) for i, code in enumerate(codes)], "code long, rep long")
    for limit in (4096, 16):  # the small limit makes nodes split
        pairs = {(min(r), max(r)) for r in simhash.close_codes(table, 2, limit).collect()}
        assert pairs == wanted


def test_token_ids_equal_the_public_encoder(odd):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, letters = byte_bpe.Encoder(ranks), random.Random(1)
    for _ in range(2000):
        text = "".join(letters.choice("abetinoshr  \n\t'sd19é漢🎉=- \x1c") for _ in range(letters.randint(0, 60)))
        assert encoder.encode(text) == public.encode_ordinary(text)
    for r in byte_bpe.decode_texts(byte_bpe.encode_texts(odd, ranks), ranks).collect():
        assert r["token_ids"] == public.encode_ordinary(r["text"] or "") and r["decoded"].decode() == (r["text"] or "")


def test_edits_leave_the_table_of_the_new_text():
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    letters = random.Random(2)
    for _ in range(200):
        data = bytes(letters.choice(b"abetinoshr =") for _ in range(letters.randint(0, 400)))
        start = letters.randint(0, len(data))
        stop, new = letters.randint(start, len(data)), bytes(letters.choice(b"aethe") for _ in range(letters.randint(0, 5)))
        table = byte_bpe.PrefixTable(vocabulary, data)
        table.replace(start, stop, new)
        assert table.last == byte_bpe.PrefixTable(vocabulary, data[:start] + new + data[stop:]).last


def plain_removal(rows):
    first, found = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = b"\1" * 50
        found[doc_id] = bytes(byte for byte, out in zip(data, gone) if not out), len(re.findall(b"\1+", bytes(gone)))
    return found


def test_repeated_passages(spark, odd):
    letters = random.Random(3)
    pool = ["".join(letters.choice("ab ") for _ in range(letters.choice([30, 55, 80, 200]))) for _ in range(20)]
    rows = [(i, "".join(letters.choice([letters.choice(pool), "x" * letters.randint(0, 120)]) for _ in range(i % 6))) for i in range(120)]
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (bytes(r["data"]), r["n_spans"]) for r in found} == plain_removal(rows)
    left = {r["doc_id"]: len(r["data"]) for r in suffix_dedup.without_repeats(odd).where("doc_id > 5").collect()}
    assert left == {6: len(LONG), 7: 0}


WORDS = {"aa": "bado kelu mira tovo sani", "bb": "schrug ponft welch gritz dorn", "cc": "ião nhosa lhequé mção ãobra"}


def spoken(language, seed, more=()):
    letters = random.Random(seed)
    return " ".join(letters.choice([*WORDS[language].split(), *more]) for _ in range(30))


def test_language_of_held_out_texts(spark):
    rows = [(i, language, spoken(language, i)) for i, language in enumerate(list(WORDS) * 60)] + [(900, "aa", None), (901, "aa", "12 34 !")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_id.identify(docs, language_id.learn_languages(docs, F.col("doc_id") < 90)).collect()
    for r in found:
        assert r["language"]["lang_pred"] == ("und" if r["doc_id"] >= 900 else r["lang"])
        assert 0 <= r["language"]["score"] <= 1 and r["language"]["rejected"] == (r["doc_id"] >= 900)


def test_toxic_words_are_learned(spark):
    rows = [(i, "aa", spoken("aa", i, ["zkrot"] if i % 4 == 0 else [])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = docs.select("doc_id", F.col("text").contains("zkrot").cast("int").alias("toxic"))
    languages = language_id.learn_languages(docs, F.col("doc_id") < 300)
    network = toxicity.learn_toxicity(docs, labels, F.col("doc_id") < 300, languages)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 300"), network, languages).join(labels, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored) >= 97
