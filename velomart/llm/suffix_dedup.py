"""Repeated passages removed across documents, found by sorting suffixes.

A passage counts as repeated from 50 bytes on.  Sorting the suffix at every
byte would move the corpus many times over.  Instead, each run of neighbouring
starting bytes whose 50-byte strings share their lowest 24-byte hash forms one
entry, led by that hash: equal strings have equal leads, wherever they stand.
Entries are dealt out by lead and sorted by lead, then by the bytes they cover,
then by document.  Neighbours in that order tell which entries an earlier
document holds in full.  Where leads agree but the bytes differ, the 50-byte
strings themselves are compared in the same way.

Bytes are compared by hashes with multipliers that each run draws anew.  Two
different strings then agree with a chance of at most 2**-64, whatever the
texts, so nobody can write a text that takes a passage from another.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.common import documents, stored

#: Bytes of a repeated string, and of the part that leads an entry.
LENGTH, LEAD = 50, 24
#: Starting bytes in one entry, at most; a span is a start times this, plus the starts that follow it.
RUN = 32
#: Bytes of text looked at together.
BLOCK = 1 << 21
_ENTRY = ["lead", "body", "doc_id", "span"]


def _mix(value: np.ndarray) -> np.ndarray:
    value = value * np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(32))


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as numbers; the text's end is padded."""
    padded = np.frombuffer(data + bytes(16), np.uint8)
    found = np.empty(len(data) + 8 - len(data) % 8, np.uint64)
    for shift in range(8):
        found[shift::8] = padded[shift : shift + len(found)].view(np.uint64)
    return found[: len(data)]


def _new_key() -> np.ndarray:
    """Random multipliers for three hashes of 32 bits."""
    return np.frombuffer(secrets.token_bytes(3 * 32 * 8), np.uint64).reshape(3, 32)


def _words(eights: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The 50-byte strings that start ``at`` these positions, as numbers of eight bytes."""
    return [eights[at + offset] for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8)]


def _keyed(words: list[np.ndarray], key: np.ndarray) -> list[np.ndarray]:
    """For each row of ``key``, 32-bit hashes of the rows of ``words``: sums of their 32-bit halves times random multipliers, of which the upper halves count."""
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    sums = [np.full(len(words[0]), multipliers[0]) for multipliers in key]
    for i, word in enumerate(words):
        lower, upper = word & low, word >> half
        for total, multipliers in zip(sums, key):
            total += lower * multipliers[2 * i + 1]
            total += upper * multipliers[2 * i + 2]
    return [total >> half for total in sums]


def _joined(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return ((upper << np.uint64(32)) | lower).view(np.int64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of ``width`` values from each position on."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _parts(ids: list[int], texts: list[str]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of text with, for each part of a document: its id, its place in the block, and in the document.

    Neighbouring parts of a long document overlap, so no 50-byte string is cut.
    """
    data, found = bytearray(), []
    for doc_id, text in zip(ids, texts):
        whole = (text or "").encode()
        for start in range(0, len(whole) - LENGTH + 1, BLOCK):
            if len(data) > BLOCK:
                yield bytes(data), *np.array([*found, (0, len(data), 0)], np.int64).T
                data, found = bytearray(), []
            found.append((doc_id, len(data), start))
            data += whole[start : start + BLOCK + LENGTH - 1]
    if found:
        yield bytes(data), *np.array([*found, (0, len(data), 0)], np.int64).T


def _batch(rows: np.ndarray, names: list[str], **more: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(rows[:, i]) for i in range(len(names))]
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, more.values())], [*names, *more])


def _without_known(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted, split into those that stay open and those that an earlier document in them settles."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    fresh = np.concatenate([[True], np.any(rows[1:, :2] != rows[:-1, :2], axis=1)]) if len(rows) else np.empty(0, bool)
    settled = rows[:, 2] > rows[fresh, 2][np.cumsum(fresh) - 1] if len(rows) else fresh
    return rows[~settled], rows[settled]


def _entries(batches: Iterable[pa.RecordBatch], key: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Entries of all texts.  Those that the same block settles have a null lead's stand-in: ``settled``."""
    for batch in batches:
        for data, ids, places, starts in _parts(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            eights = _eights(data)
            leads = _mix(_mix(_mix(eights[:-16]) + eights[8:-8]) + eights[16:])
            lowest = _lowest(leads[: len(data) - LEAD + 1], LENGTH - LEAD + 1)
            edges = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
            edges = np.union1d(edges, places[:-1])
            sizes = np.diff(np.append(edges, len(lowest)))
            more = -(-sizes // RUN)  # a long run of one lead is cut into entries
            first = np.repeat(edges, more) + RUN * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
            owner = np.searchsorted(places, first, side="right") - 1
            stop = np.minimum(np.append(first[1:], len(lowest)), places[owner + 1] - LENGTH + 1)
            inside = stop > first
            first, last, owner = first[inside], stop[inside] - 1, owner[inside]
            # An entry's first and last string together cover all its bytes.
            body = _joined(*_keyed([*_words(eights, first), *_words(eights, last), (last - first).astype(np.uint64)], key[:2]))
            spans = (first - places[owner] + starts[owner]) * RUN + last - first
            rows = np.stack([lowest[first].view(np.int64), body, ids[owner], spans], axis=1)
            for found, settled in zip(_without_known(rows), (False, True)):
                yield _batch(found, _ENTRY, settled=np.full(len(found), settled))


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted entries to ``doc_id``, ``span`` and ``sure``: an earlier document has all of it, or may have some.

    What the next batch needs of this one is the current lead's first rows, and
    the first row of the current body.
    """
    held, told = np.empty((0, 4), np.int64), np.empty(0, bool)
    for batch in batches:
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        rows = np.stack([batch.column(name).to_numpy() for name in _ENTRY], axis=1)
        if settled.any():
            yield _batch(rows[settled, 2:], ["doc_id", "span"], sure=np.ones(settled.sum(), bool))
        rows = np.concatenate([held, rows[~settled]])
        done = np.concatenate([told, np.zeros(len(rows) - len(told), bool)])
        if not len(rows):
            continue
        new_lead = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        new_body = new_lead | np.concatenate([[True], rows[1:, 1] != rows[:-1, 1]])
        lead, body = np.cumsum(new_lead) - 1, np.cumsum(new_body) - 1
        sure = rows[:, 2] > rows[new_body, 2][body]
        several = (np.bincount(lead[new_body]) > 1)[lead]
        out = (sure | several) & ~done
        yield _batch(rows[out, 2:], ["doc_id", "span"], sure=sure[out])
        current = lead == lead[-1]
        if several[-1]:
            keep = np.unique([np.flatnonzero(current)[0], np.flatnonzero(new_body)[-1]])
            held, told = rows[keep], np.ones(len(keep), bool)
        else:
            keep = current & ~sure
            held, told = rows[keep], done[keep]


def _compare(entries: DataFrame) -> DataFrame:
    """Deal entries out by lead and compare neighbours; settled ones pass through, spread evenly."""
    dealt = entries.repartition(F.when(F.col("settled"), F.xxhash64("doc_id", "span")).otherwise(F.col("lead")))
    return dealt.sortWithinPartitions("lead", "body", "doc_id").mapInArrow(_compared, "doc_id long, span long, sure boolean")


def _open_strings(batches: Iterable[pa.RecordBatch], key: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An entry for each 50-byte string that starts in one of the document's ``spans``."""
    for batch in batches:
        kept, size = [], 0
        for doc_id, text, spans in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "spans"))):
            spans = np.array(spans, np.int64)
            counts = spans % RUN + 1
            at = np.repeat(spans // RUN, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            data = (text or "").encode()
            at = np.unique(at[at <= len(data) - LENGTH])
            upper, lower, body = _keyed(_words(_eights(data), at), key)
            kept.append(np.stack([_joined(upper, lower), body.view(np.int64), np.full_like(at, doc_id), at * RUN], axis=1))
            size += len(at)
            if size > BLOCK:
                for rows, settled in zip(_without_known(np.concatenate(kept)), (False, True)):
                    yield _batch(rows, _ENTRY, settled=np.full(len(rows), settled))
                kept, size = [], 0
        if kept:
            for rows, settled in zip(_without_known(np.concatenate(kept)), (False, True)):
                yield _batch(rows, _ENTRY, settled=np.full(len(rows), settled))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of the 50-byte strings that a document with a smaller ``doc_id`` also has."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    entry, key = "lead long, body long, doc_id long, span long, settled boolean", _new_key()
    compared = stored(_compare(texts.mapInArrow(lambda batches: _entries(batches, key), entry)), "compared-suffixes")
    unsure = compared.where("not sure").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    strings = texts.join(unsure, "doc_id").mapInArrow(lambda batches: _open_strings(batches, key), entry)
    sure = compared.where("sure").union(stored(_compare(strings).where("sure"), "compared-strings"))
    return sure.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _cut(data: bytes, spans: list[int] | None) -> tuple[bytes, int]:
    """What is left of ``data`` without the strings that start in ``spans``, and the number of gaps."""
    if not spans:
        return data, 0
    spans = np.array(spans, np.int64)
    first, stop = spans // RUN, spans // RUN + spans % RUN + LENGTH
    depth = np.cumsum(np.bincount(first[stop <= len(data)], minlength=len(data) + 1) - np.bincount(stop[stop <= len(data)], minlength=len(data) + 1))
    gone = depth[:-1] > 0
    gaps = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), gaps


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``data`` (bytes left of the text), ``n_bytes`` before, and ``n_spans`` removed.

    Each byte covered by a 50-byte string that also starts in a document with a
    smaller ``doc_id`` goes; strings are judged on the texts as they came.  A
    null text counts as empty.  A document with a null ``doc_id`` stays whole
    and takes nothing from others.  Rows that share a ``doc_id`` count as one
    document: what goes from one of them goes from the same place in all.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
            left = [_cut(text, spans) for text, spans in zip(texts, batch.column("spans").to_pylist())]
            columns = [pa.array([data for data, _ in left], pa.binary()), pa.array([len(text) for text in texts], pa.int64())]
            gaps = pa.array([gaps for _, gaps in left], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, gaps], ["doc_id", "data", "n_bytes", "n_spans"])

    joined = docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, data binary, n_bytes long, n_spans long")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its repeated passages removed, as counts and a digest of what is left."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("data")).alias("n_removed"), "n_spans", F.sha2("data", 256).alias("kept_sha256")
    )
