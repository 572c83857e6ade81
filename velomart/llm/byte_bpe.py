"""Byte-level BPE encoding and decoding by prefix dynamic programming.

A token sequence is what BPE makes of its bytes exactly when every two
neighbouring tokens are, taken alone, what BPE makes of *their* bytes.  So each
prefix of a piece has one valid last token: the one that fits the last token of
the prefix before it.  ``PrefixTable`` keeps that token per prefix.  Appending
bytes only adds entries, and after an edit the old entries hold again as soon
as one token length of them agrees.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.llm.common import documents

#: How the vocabulary's texts are split into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries a worker remembers before it starts afresh.
MEMO_ENTRIES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (base64, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks, an automaton that finds every token in a text, and the fit of token pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.known_fits: dict[tuple[int, int], bool] = {}
        # The automaton takes text: Latin-1 has one character for each byte.
        self.found_in = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.found_in.add_word(token.decode("latin-1"), (len(token), rank))
        self.found_in.make_automaton()

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE: join the lowest-ranked neighbours until none is a token."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE keeps these two tokens apart when they stand alone."""
        if len(self.known_fits) >= MEMO_ENTRIES:
            self.known_fits.clear()
        found = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        self.known_fits[left, right] = found
        return found


class PrefixTable:
    """One piece of text with the valid last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, start: int, stop: int) -> None:
        """Work out the entries after ``start`` up to ``stop``."""
        last, fits, check = self.last, self.vocabulary.known_fits.get, self.vocabulary.fits
        first = max(0, start + 1 - self.vocabulary.longest)
        last += [-1] * (stop - start)
        for at, (length, token) in self.vocabulary.found_in.iter(self.data[first:stop].decode("latin-1")):
            end = first + at + 1
            if last[end] < 0 and end > start:
                before = last[end - length]
                if end == length or (fit := fits((before, token))) or fit is None and check(before, token):
                    last[end] = token
        if min(last[start + 1 :], default=0) < 0:
            raise ValueError("the vocabulary has no token for some byte of the text")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries so far stay as they are."""
        start = len(self.data)
        self.data += more
        self._extend(start, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many entries were worked out.

        Once as many entries in a row as the longest token has bytes equal the
        old ones, all later entries depend on equal bytes and equal entries only.
        """
        old, moved = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1]
        edited = start + len(new)
        self._extend(start, edited)
        same = 0
        for end in range(edited + 1, len(self.data) + 1):
            self._extend(end - 1, end)
            same = same + 1 if self.last[end] == old[end - moved] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - moved + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The piece's tokens, read from its end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder:
    """Whole texts to token ids; remembers the words it has met."""

    #: A space between two other characters starts a new piece, whatever the text around it.
    WORD_START = re.compile(r" (?=\S)(?<=\S )")

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary, self.pieces = Vocabulary(ranks), regex.compile(pattern).findall
        self._words: dict[str, list[int]] = {}

    def _encode(self, text: str) -> list[int]:
        found: list[int] = []
        for piece in self.pieces(text):
            # A word's piece is the same with and without a mark after it.
            own = self._words.get(piece[1:]) if piece[0] == " " else None
            if own is None:
                data = piece.encode()
                whole = self.vocabulary.ranks.get(data)
                own = [whole] if whole is not None else PrefixTable(self.vocabulary, data).ids()
                if piece[0] == " " and len(piece) <= 64:
                    self._words[piece[1:]] = own
            found += own
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; its pieces are encoded separately."""
        first, *words = self.WORD_START.split(text)
        ids = self._encode(first)
        for word in words:
            found = self._words.get(word)
            if found is None:
                found = self._encode(" " + word)
                if len(self._words) >= MEMO_ENTRIES:
                    self._words.clear()
                if len(word) <= 64:
                    self._words[word] = found
            ids += found
        return ids


@lru_cache(maxsize=1)
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> Encoder:
    """One encoder for a worker's tasks, so what it remembers serves them all."""
    return Encoder(dict(ranks))


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text`` in a new array column; null counts as empty.

    A column of that name is replaced.
    """
    df = df.drop(ids)

    entries = tuple(ranks.items())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(entries)
        for batch in batches:
            at, found = [0], []
            for value in batch.column(text).to_pylist():
                found += encoder.encode(value or "")
                at.append(len(found))
            column = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_texts(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``df`` with the bytes that its token ids stand for in a new binary column; null stays null.

    A column of that name is replaced.
    """
    df = df.drop(data)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        for batch in batches:
            column = batch.column(ids)
            starts = pc.subtract(column.offsets, column.offsets[0])
            parts = pa.ListArray.from_arrays(starts, tokens.take(column.flatten()), mask=column.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(parts, b"")], [*batch.schema.names, data])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(data, T.BinaryType())]))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of the ids and of the decoded bytes.

    ``ids_sha256`` hashes the decimal ids joined by one space.  A null or empty
    text has no tokens.  Repeated rows are encoded each.  The vocabulary is
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(documents(spark, root).select("doc_id", "text"), ranks).drop("text")
    return decode_texts(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
