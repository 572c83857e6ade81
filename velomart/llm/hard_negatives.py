"""Hard negatives from labelled vectors, with candidates in Hilbert-ordered blocks.

Candidates are ordered by label and by their place on a Hilbert curve, so that
neighbours are alike, and written as Parquet rows of a few thousand vectors
each.  Every block carries its zone map: the smallest and largest value of each
dimension.  Interval arithmetic on a zone map bounds an anchor's scores with all
vectors of the block, and only blocks that may hold a score inside one of the
anchor's windows are joined to it.  All scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.common import stored

#: Vectors become whole numbers: each component times this, rounded down.
SCALE = 256
#: Candidates in a block, anchors in a pack, and blocks whose zone maps are looked at together.
BLOCK_ROWS, PACK_ROWS, ZONES = 4096, 256, 32
#: Bits of each dimension that place a vector on the curve.
CURVE_BITS = 2
#: Rows with a block in them reach Python a few at a time.
FEW = 8
NONE = np.iinfo(np.int64).min
BLOCK = (
    "count int, label_from long, label_to long, low binary, high binary, ids binary, labels binary, vectors binary, goals binary, goal_ids binary"
)
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


@dataclass(frozen=True)
class Shape:
    """Dimensions and largest absolute component of all vectors, which decide how to compute exactly."""

    dims: int
    peak: int

    @property
    def number(self) -> type:
        """A type in which every inner product is exact: floats multiply fastest."""
        largest = self.dims * self.peak * self.peak
        return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else object

    @property
    def whole(self) -> type:
        """A whole-number type that holds a score and a place in a block together."""
        return np.int64 if self.dims * self.peak * self.peak < 1 << 50 else object


def curve_keys(vectors: np.ndarray, peak: int) -> list[bytes]:
    """Each vector's place on a Hilbert curve through all dimensions, as bytes that sort."""
    cells = np.clip((vectors + peak) * (1 << CURVE_BITS) // (2 * peak + 1), 0, (1 << CURVE_BITS) - 1).astype(np.uint8)
    first = cells[:, 0]
    for bit in range(CURVE_BITS - 1, 0, -1):
        lower = np.uint8((1 << bit) - 1)
        for axis in range(cells.shape[1]):
            turned = (cells[:, axis] >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (first ^ cells[:, axis]) & lower).astype(np.uint8)
            first ^= np.where(turned, lower, swapped)
            if axis:
                cells[:, axis] ^= swapped
    np.bitwise_xor.accumulate(cells, axis=1, out=cells)
    flips = np.zeros(len(cells), np.uint8)
    for bit in range(CURVE_BITS - 1, 0, -1):
        flips ^= np.where(cells[:, -1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    cells ^= flips[:, None]
    bits = [cells >> bit & 1 for bit in range(CURVE_BITS - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(bits, axis=1), axis=1)]


def _matrix(column: pa.ListArray, width: int, fill: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows of ``width``, with ``fill`` after short ones."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.full((len(column), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _placed(shape: Shape) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curve_keys(_matrix(batch.column("vector"), shape.dims), shape.peak) if len(batch) else []
            yield batch.append_column("curve", pa.array(keys, pa.binary()))

    return run


def _packed(shape: Shape, size: int, goals: int) -> Callable:
    """Consecutive rows as blocks of ``size``, in order of id, with their zone maps."""

    def block(ids, labels, vectors, wanted, wanted_ids) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        parts = [vectors.min(axis=0), vectors.max(axis=0), ids[order], labels[order], vectors[order], wanted[order], wanted_ids[order]]
        values = [len(ids), labels.min(), labels.max(), *[part.tobytes() for part in parts]]
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * len(parts)]
        names = [field.split()[0] for field in BLOCK.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            new = [
                batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"), shape.dims),
                _matrix(batch.column("goals"), goals, NONE), _matrix(batch.column("goal_ids"), goals, NONE),
            ]
            rest = new if rest is None else [np.concatenate(pair) for pair in zip(rest, new)]
            while len(rest[0]) >= size:
                yield block(*[part[:size] for part in rest])
                rest = [part[size:] for part in rest]
        if rest is not None and len(rest[0]):
            yield block(*rest)

    return run


def _blocks(rows: DataFrame, shape: Shape, size: int, goals: int, purpose: str) -> DataFrame:
    """``rows`` in curve order as stored blocks, numbered by ``block``."""
    parts = max(1, rows.count() // (8 * size))
    ordered = rows.repartitionByRange(parts, "label", "curve", "vec_id").sortWithinPartitions("label", "curve", "vec_id")
    packed = ordered.select("vec_id", "label", "vector", "goals", "goal_ids").mapInArrow(_packed(shape, size, goals), BLOCK)
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), purpose)


def _windows(goals: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest score within ``low`` to ``high`` percent of each goal; an empty window where there is none."""

    def percent(share: int, of: np.ndarray) -> np.ndarray:
        return of // 100 * share + of % 100 * share // 100

    some = goals != NONE
    known = np.where(some, goals, -1)
    return -percent(low, -known), np.where(some, percent(high, known), NONE)


def _needed(shape: Shape, limits: tuple[int, int] | None) -> Callable:
    """Leave in each pack only the anchors that must read the block beside it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(-1, shape.dims)
                labels = np.frombuffer(row["labels"], np.int64)
                if limits is None:
                    read = (row["label_from"] <= labels) & (labels <= row["label_to"])
                else:
                    below, above = [np.frombuffer(row[side], np.int64).astype(shape.number) for side in ("low", "high")]
                    up, down = np.maximum(vectors, 0).astype(shape.number), np.minimum(vectors, 0).astype(shape.number)
                    least, most = up @ below + down @ above, up @ above + down @ below
                    first, last = _windows(np.frombuffer(row["goals"], np.int64).reshape(len(labels), -1), *limits)
                    meets = (first <= last) & (first <= most[:, None]) & (last >= least[:, None])
                    read = meets.any(axis=1) & ((row["label_from"] != labels) | (row["label_to"] != labels))
                if read.any():
                    parts = {name: np.frombuffer(row[name], np.int64).reshape(len(labels), -1)[read].tobytes() for name in ("ids", "labels", "vectors", "goals", "goal_ids")}
                    kept.append({"block": row["block"], **parts})
            yield pa.RecordBatch.from_pylist(kept, pa.schema([("block", pa.int64()), *[(name, pa.binary()) for name in ("ids", "labels", "vectors", "goals", "goal_ids")]]))

    return run


def _scored(shape: Shape, count: int, limits: tuple[int, int] | None) -> Callable:
    """Of each block, every anchor's ``count`` best rows of its label, or of other labels in each of its windows."""

    def best(row: dict) -> list[np.ndarray]:
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        others, other_labels = np.frombuffer(row["other_ids"], np.int64), np.frombuffer(row["other_labels"], np.int64)
        anchors, rows = [np.frombuffer(row[name], np.int64).reshape(-1, shape.dims).astype(shape.number) for name in ("vectors", "other_vectors")]
        same = labels[:, None] == other_labels
        allowed = same & (ids[:, None] != others) if limits is None else ~same
        size = len(others)
        # One number orders rows by score and then by id, as a block's rows come in order of id.
        keys = (anchors @ rows.T).astype(shape.whole) * size + np.arange(size - 1, -1, -1)
        keys = np.sort(np.where(allowed, keys, NONE), axis=1)
        if limits is None:
            goals = goal_ids = np.full((len(ids), 1), NONE)
            first, ends = np.full(goals.shape, NONE), np.full(goals.shape, size)
        else:
            goals, goal_ids = [np.frombuffer(row[name], np.int64).reshape(len(ids), -1) for name in ("goals", "goal_ids")]
            first, last = _windows(goals, *limits)
            last = np.where(first <= last, last, NONE // size).astype(shape.whole)
            first = first.astype(shape.whole) * size
            ends = np.stack([(keys < ((last[:, i] + 1) * size)[:, None]).sum(axis=1) for i in range(last.shape[1])], axis=1)
        places = ends[:, :, None] - 1 - np.arange(count)
        taken = keys[np.arange(len(ids))[:, None, None], np.maximum(places, 0)]
        anchor, goal, place = np.nonzero((places >= 0) & (taken != NONE) & (taken >= first[:, :, None]))
        taken = taken[anchor, goal, place]
        return [ids[anchor], goal_ids[anchor, goal], goals[anchor, goal], others[(size - 1 - taken % size).astype(np.int64)], (taken // size).astype(np.int64)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in FOUND.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in best(row)], names)

    return run


def _best_in_blocks(
    packs: DataFrame, blocks: DataFrame, shape: Shape, count: int, limits: tuple[int, int] | None, purpose: str
) -> DataFrame:
    """Each pack is shown every zone map, then joined to the blocks it needs."""
    spark = packs.sparkSession
    groups = max(1, blocks.count() // ZONES)
    zones = blocks.select("block", "label_from", "label_to", "low", "high", F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group"))
    shown = packs.select("ids", "labels", "vectors", "goals", "goal_ids", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    parts = "block long, ids binary, labels binary, vectors binary, goals binary, goal_ids binary"
    needed = shown.join(zones, "group").drop("group").mapInArrow(_needed(shape, limits), parts)
    # Few bytes take much computing here, so the number of tasks is fixed and not left to their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = blocks.select("block", *[F.col(name).alias(f"other_{name}") for name in ("ids", "labels", "vectors")])
    joined = needed.repartition(tasks, "block").join(others.repartition(tasks, "block"), "block")
    return stored(joined.mapInArrow(_scored(shape, count, limits), FOUND), purpose, FEW)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Rows of other labels that score between ``low`` and ``high`` percent of an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; scores are inner
    products of components times 256, rounded down.  An anchor's positives are
    the best ``positives`` other rows of its label; for each, the best
    ``negatives`` rows in its window are returned, ranked from 1, with ties in
    order of ``vec_id``.  A positive that scores below zero has an empty window.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part.  Of rows that share a ``vec_id`` the smallest by label
    and vector counts.  Shorter vectors count as if filled up with zeros.
    Scores must fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    peak = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    found = rows.agg(F.max(F.size("vector")), F.max(peak)).first()
    shape = Shape(max(1, found[0] or 0), max(1, found[1] or 0))

    none = F.array().cast("array<long>")
    placed = rows.mapInArrow(_placed(shape), "vec_id long, label long, vector array<long>, curve binary")
    placed = stored(placed.withColumn("goals", none).withColumn("goal_ids", none), "curve-order")
    blocks = _blocks(placed, shape, BLOCK_ROWS, 1, "candidate-blocks")
    anchors = placed.where(is_anchor)
    packs = _blocks(anchors, shape, PACK_ROWS, 1, "anchor-packs")
    best = _first(_best_in_blocks(packs, blocks, shape, positives, None, "positives"), ["anchor_id"], positives)
    goals = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score", "found_id"))).alias("best"))
    aimed = anchors.drop("goals", "goal_ids").join(goals, "vec_id").withColumn("goals", F.col("best.score")).withColumn("goal_ids", F.col("best.found_id"))
    packs = _blocks(aimed, shape, PACK_ROWS, positives, "anchor-windows")
    mined = _first(_best_in_blocks(packs, blocks, shape, negatives, (low, high), "negatives"), ["anchor_id", "positive_id"], negatives)
    return mined.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
