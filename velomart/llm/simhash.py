"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits share a block of bits exactly, whichever
way the bits are cut into one block more than that.  Those shared masked
patterns are the index's upper nodes, and Spark deals fingerprints out by them.
A node with too many fingerprints is factored again over its free bits.  Inside
a node the fingerprints are sorted by Gray rank, so neighbours share most bits;
groups of neighbours get parents that hold the bits they share, and a search
adds up differences from the top and drops a whole group once they exceed the
limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.common import documents, only_rows, row_key, stored
from velomart.llm.components import connected_components

BITS = 64
#: Shingles of three words, and two fingerprints are linked at two or fewer differing bits.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Fingerprints that one node may hold before it is factored again.
NODE_LIMIT = 4096
#: Neighbours in Gray order that share a parent.
FANOUT = 8


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes: a bit is set if more than half of the shingles' hashes set it.

    Words lie between ASCII white space and A-Z count as a-z.  A text of fewer
    words than a shingle is one shingle; one without words gives all zeros.
    """
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    shifted = [words[i:] for i in range(words_each)] if len(words) >= words_each else [[word] for word in words]
    hashed = b"".join([xxhash.xxh64_digest(b" ".join(shingle), 42) for shingle in zip(*shifted)])
    rows = np.frombuffer(hashed, np.uint8).reshape(-1, 8)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(rows), 1 << 16):
        set_bits += np.unpackbits(rows[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * set_bits > len(rows)).tobytes()


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the text's fingerprint as a signed 64-bit number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = b"".join([fingerprint(text or "", words_each) for text in batch.column("text").to_pylist()])
            found = np.frombuffer(codes, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "code"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, code long")


def _blocks(free: int, count: int) -> list[int]:
    """``free``'s set bits cut into ``count`` masks of about equal size."""
    bits = [1 << i for i in range(BITS) if free >> i & 1]
    return [sum(bits[i * len(bits) // count : (i + 1) * len(bits) // count]) for i in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``codes`` that differ in at most ``max_bits`` bits, each pair once."""
    order = np.argsort(gray_rank(codes), kind="stable")
    pattern, shared = codes[order], np.full(len(codes), ~np.uint64(0))
    levels = [(pattern, shared)]
    while len(pattern) > FANOUT:
        starts = np.arange(0, len(pattern), FANOUT)
        ones, any_one = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~(ones ^ any_one)
        pattern = ones & shared
        levels.append((pattern, shared))
    left, right = [], []
    for start in range(0, len(codes), 1024):
        asked = np.arange(start, min(start + 1024, len(codes)))
        query, node = np.repeat(asked, len(pattern)), np.tile(np.arange(len(pattern)), len(asked))
        differ, above = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            patterns, masks = levels[depth]
            differ = differ + np.bitwise_count((levels[0][0][query] ^ patterns[node]) & masks[node] & ~above)
            close = differ <= max_bits
            query, node, differ = query[close], node[close], differ[close]
            if depth:
                above = np.repeat(masks[node], FANOUT)
                query, differ = np.repeat(query, FANOUT), np.repeat(differ, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(levels[depth - 1][0])
                query, node, differ, above = query[inside], node[inside], differ[inside], above[inside]
        once = query < node
        left.append(order[query[once]])
        right.append(order[node[once]])
    return np.concatenate(left), np.concatenate(right)


def _links_in_nodes(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Close pairs within each run of rows with equal ``mask`` and ``pattern``."""

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
        found = []
        for start, stop in zip([0, *edges], [*edges, len(rows)]):
            codes = rows[start:stop, 2].view(np.uint64)
            if stop - start == 2:
                if int(codes[0] ^ codes[1]).bit_count() <= max_bits:
                    found.append(rows[start:stop, 3][None])
            elif stop - start > 2:
                a, b = close_pairs(np.ascontiguousarray(codes), max_bits)
                found.append(np.stack([rows[start + a, 3], rows[start + b, 3]], axis=1))
        pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    rest = np.empty((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)])
        if not len(rows):
            continue
        last = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield from linked(rows[:cut])
        rest = rows[cut:]
    if len(rest):
        yield from linked(rest)


def close_codes(codes: DataFrame, max_bits: int = MAX_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Pairs ``a``, ``b`` of ``rep`` whose ``code`` differ in 1 to ``max_bits`` bits; some pairs repeat.

    ``codes`` has one row per distinct ``code``.  Every pair shares the bits of
    at least one of ``max_bits + 1`` blocks, and the same holds again for the
    free bits of a node that is factored, so no pair is lost.
    """
    links, free = None, {0: (1 << BITS) - 1}
    rows = codes.select("code", "rep", F.lit(0).cast("long").alias("mask"))
    while True:
        finer = {mask: [mask | block for block in _blocks(open_bits, max_bits + 1)] for mask, open_bits in free.items()}
        masks = F.create_map(
            *[x for mask, found in finer.items() for x in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)) for m in found]))]
        )
        rows = rows.withColumn("mask", F.explode(masks[F.col("mask")]))
        if links is not None:
            rows = rows.distinct()  # nodes factored differently may have a finer one in common
        rows = rows.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        sizes = stored(rows.groupBy("mask", "pattern").agg(F.count("*").alias("size")).where("size > 1"), "nodes")
        free = {mask: ((1 << BITS) - 1) & ~mask for found in finer.values() for mask in found}
        last = min(bin(open_bits).count("1") for open_bits in free.values()) <= max_bits + 1
        fits = F.lit(True) if last else F.col("size") <= node_limit
        leaves = rows.join(sizes.where(fits).drop("size"), ["mask", "pattern"], "left_semi")
        ordered = leaves.select("mask", "pattern", "code", "rep").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
        found = ordered.mapInArrow(lambda batches: _links_in_nodes(batches, max_bits), "a long, b long")
        links = found if links is None else links.union(found)
        large = sizes.where(~fits).drop("size")
        if last or large.isEmpty():
            return links
        rows = stored(rows.join(large, ["mask", "pattern"], "left_semi").select("code", "rep", "mask"), "large-nodes")


def near_duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Null and empty texts
    have fingerprint zero and are linked like any other.  A row with a null
    ``doc_id`` gets its fingerprint's component but names none, so it is null
    only if no linked document has an id.  Repeated rows get equal results.
    """
    coded = stored(fingerprints(docs, words_each), "fingerprints")
    # Fingerprints are linked, not documents, so one whose documents have no id still joins others.
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    links = stored(close_codes(codes.select("code", F.col("code").alias("rep")), max_bits), "links")
    parts = connected_components(links)
    joined = codes.join(parts, codes["code"] == parts["node"], "left")
    joined = joined.select(F.col("code").alias("_code"), F.coalesce("component", "code").alias("part"), "first_id")
    smallest = joined.groupBy("part").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(smallest, "part").select("_code", "component_id")
    hexed = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return coded.join(groups, F.col("code") == F.col("_code")).select("doc_id", hexed.alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(documents(spark, root))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns as they were."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return only_rows(docs, near_duplicate_groups(keyed).where("doc_id = component_id").select(F.col("doc_id").alias("key")))
