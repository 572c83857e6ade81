"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model of four-character strings.
All languages share sorted arrays of string hashes, one per length, with a
column of log probabilities for each language.  The language with the lowest
cross-entropy per character wins.  A text that fits even the winner worse than
any labelled text did, its length considered, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.llm.common import crc_fold, documents, first_by_hash, free_name, stored

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Labelled documents per language that a model learns from, at most.
SAMPLE_DOCUMENTS = 2000
#: Characters scored at once; a longer text is scored in parts.
BLOCK = 1 << 20


def _hashed(columns: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of character codes; strings of other lengths hash otherwise."""
    found = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        found += column
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _padded(text: str) -> str:
    return " " * (ORDER - 1) + text.lower()


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Sorted string hashes by length, with log probabilities and back-off weights per language."""

    languages: list[str]
    strings: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: np.ndarray
    usual: np.ndarray
    limit: np.ndarray

    def log_probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each row's last character after the others, per language."""
        found = np.tile(self.floor, (len(columns[0]), 1))
        for length in range(1, ORDER + 1):
            keys, weights = self.contexts[length - 1]
            at, known = _find(keys, _hashed(columns[ORDER - length : ORDER - 1]) if length > 1 else np.zeros(len(found), np.uint64))
            found += np.where(known[:, None], weights[at], 0)
            keys, values = self.strings[length - 1]
            at, known = _find(keys, _hashed(columns[ORDER - length :]))
            own = values[at]
            found = np.where(known[:, None] & ~np.isnan(own), own, found)
        return found.astype(np.float32)


class Scorer:
    """Cross-entropy of texts under a model; remembers the strings it has met."""

    SLOTS = 1 << 19

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._keys = np.zeros(self.SLOTS, np.uint64)
        self._values = np.zeros((self.SLOTS, len(model.languages)), np.float32)

    def _block(self, codes: np.ndarray) -> np.ndarray:
        """Log probabilities of every character that has a full context in ``codes``."""
        codes = codes.astype(np.uint64)
        columns = [codes[i : len(codes) - ORDER + 1 + i] for i in range(ORDER)]
        keys = _hashed(columns)
        slots = (keys >> np.uint64(40)).astype(np.int64) % self.SLOTS
        values = self._values[slots]
        missing = np.flatnonzero(self._keys[slots] != keys)
        if len(missing):
            _, first, again = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            fresh = self.model.log_probabilities([column[at] for column in columns])
            values[missing] = fresh[again]
            self._keys[slots[at]], self._values[slots[at]] = keys[at], fresh
            # Two new strings may want one slot: the last one written owns both arrays' entry.
        return values

    def totals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probabilities per text and language, and the characters in each text."""
        sums = np.zeros((len(texts), len(self.model.languages)))
        lengths = np.array([len(text) for text in texts], np.int64) - (ORDER - 1)
        waiting: list[tuple[int, str]] = []
        size = 0

        def score() -> None:
            values = self._block(_codes("".join(part for _, part in waiting)))
            start = 0
            for i, part in waiting:
                sums[i] += values[start : start + len(part) - ORDER + 1].sum(axis=0, dtype=np.float64)
                start += len(part)

        for i, text in enumerate(texts):
            for start in range(0, max(1, len(text) - ORDER + 1), BLOCK):
                part = text[start : start + BLOCK + ORDER - 1]
                if len(part) < ORDER:
                    continue
                if size + len(part) > BLOCK + ORDER and waiting:
                    score()
                    waiting, size = [], 0
                waiting.append((i, part))
                size += len(part)
        if waiting:
            score()
        return sums, lengths

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character, by text and language, and the characters in each text."""
        sums, lengths = self.totals([_padded(text) for text in texts])
        return -sums / np.maximum(lengths, 1)[:, None], lengths

    def excess(self, entropy: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much worse than usual the winner fits; a short text may stray further."""
        return (entropy.min(axis=1) - self.model.usual[entropy.argmin(axis=1)]) * np.sqrt(np.clip(lengths, 1, 100))

    def best(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Winning language's position (-1: no letter), its share from 0 to 1, and whether the text is rejected."""
        lettered = np.array([text is not None and any(map(str.isalpha, text)) for text in texts], bool)
        if not self.model.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, lengths = self.entropies([text or "" for text in texts])
        won = entropy.argmin(axis=1)
        lead = (entropy - entropy.min(axis=1, keepdims=True)) * np.clip(lengths, 1, 30)[:, None]
        share = 1 / np.exp(-lead).sum(axis=1)
        excess = self.excess(entropy, lengths)
        return np.where(lettered, won, -1), np.where(lettered, share, 0.0), ~lettered | (excess > self.model.limit[won])


def _count_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for language in sorted(set(languages)):
            parts = [_codes(_padded(texts[i])).astype(np.int64) for i in np.flatnonzero(languages == language)]
            pairs = [np.stack([p[:-3] << 21 | p[1:-2], p[2:-1] << 21 | p[3:]], axis=1) for p in parts]
            found, counts = np.unique(np.concatenate(pairs), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found)), pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(counts)],
                ["lang", "first", "second", "uses"],
            )


def _smoothed(columns: list[np.ndarray], uses: np.ndarray, letters: int) -> list[tuple[np.ndarray, ...]]:
    """Kneser-Ney tables of one language by string length: hashes, log probabilities, contexts, log weights."""
    tables = []
    for length in range(ORDER, 0, -1):
        own = _hashed(columns[-length:])
        if length < ORDER:  # how many characters the string follows stands for how often it is used
            own, first, uses = np.unique(own, return_index=True, return_counts=True)
            columns = [column[first] for column in columns]
        context = _hashed(columns[-length:-1]) if length > 1 else np.zeros(len(own), np.uint64)
        known, group, kinds = np.unique(context, return_inverse=True, return_counts=True)
        total = np.bincount(group, uses)
        tables.append([own, np.maximum(uses - DISCOUNT, 0) / total[group], known, DISCOUNT * kinds / total, columns])
    done, lower = [], None
    for own, direct, known, weight, columns in reversed(tables):
        context = _hashed(columns[-len(done) - 1 : -1]) if done else np.zeros(len(own), np.uint64)
        shorter = lower[1][np.searchsorted(lower[0], _hashed(columns[-len(done) :]))] if done else 1 / letters
        order = np.argsort(own)
        value = (direct + weight[np.searchsorted(known, context)] * shorter)[order]
        lower = own[order], value
        done.append((own[order], np.log(value), known, np.log(weight)))
    return done


def _merged(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted array of hashes with a column of values for each part."""
    keys = np.unique(np.concatenate([key for key, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, np.float32)
    for i, (key, value) in enumerate(parts):
        values[np.searchsorted(keys, key), i] = value
    return keys, values


def learn_languages(docs: DataFrame, usable: Column, per_language: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """A model of the languages in ``lang``, from at most ``per_language`` of the ``usable`` documents each.

    The documents are those with the lowest hash of ``doc_id``.  Rows without
    text or language teach nothing.  Without any, the model knows no language.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    chosen = first_by_hash(labelled.select("doc_id", "lang"), "lang", per_language)
    sample = stored(labelled.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").repartition(8), "labelled-texts")
    counted = sample.mapInArrow(_count_strings, "lang string, first long, second long, uses long")
    table = counted.groupBy("lang", "first", "second").agg(F.sum("uses").alias("uses")).toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([], [], [], *[np.empty(0)] * 3)
    packed, low = table[["first", "second"]].to_numpy(np.uint64), np.uint64((1 << 21) - 1)
    columns = [packed[:, 0] >> np.uint64(21), packed[:, 0] & low, packed[:, 1] >> np.uint64(21), packed[:, 1] & low]
    letters = len(np.unique(columns[-1])) + 1
    each = [table["lang"].to_numpy() == language for language in languages]
    smoothed = [_smoothed([column[own] for column in columns], table["uses"].to_numpy()[own], letters) for own in each]
    model = LanguageModel(
        languages,
        [_merged([tables[i][:2] for tables in smoothed], np.nan) for i in range(ORDER)],
        [_merged([tables[i][2:] for tables in smoothed], 0.0) for i in range(ORDER)],
        np.full(len(languages), -np.log(letters)),
        np.zeros(len(languages)),
        np.full(len(languages), np.inf),
    )

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            entropy, lengths = scorer.entropies(batch.column("text").to_pylist())
            columns = entropy.argmin(axis=1), entropy.min(axis=1), lengths, scorer.excess(entropy, lengths)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["won", "nats", "n", "excess"])

    seen = sample.mapInArrow(fit, "won long, nats double, n long, excess double").toPandas()
    for i, own in seen.groupby("won"):
        model.usual[i] = np.average(own["nats"], weights=own["n"])
        # ``excess`` was taken from zero; three times the worst labelled text is still accepted.
        shifted = own["excess"] - model.usual[i] * np.sqrt(own["n"].clip(1, 100))
        model.limit[i] = 3 * max(1.0, shifted.max())
    return model


def identify(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang_pred``, ``score`` and ``rejected``.

    Only ``text`` is looked at, all of it.  A text that is null or has no letter
    is ``und``, score 0, and rejected.  ``score`` is the winner's share among
    the languages, taken over 30 characters at most.
    """
    kind = T.StructType.fromDDL("lang_pred string, score double, rejected boolean")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            won, share, rejected = scorer.best(batch.column("text").to_pylist())
            column = pa.StructArray.from_arrays([pa.array(names[won], pa.string()), pa.array(share), pa.array(rejected)], kind.names)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, into])

    docs = docs.drop(into)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, kind)]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, root)
    held_out = crc_fold("doc_id", 4) == 2
    found = identify(docs.select("doc_id", "text"), learn_languages(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "language.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language that the table's labels teach."""
    into = free_name(docs, "_language")
    return identify(docs, learn_languages(docs, F.lit(True)), into).where(~F.col(into)["rejected"]).drop(into)
