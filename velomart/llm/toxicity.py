"""Toxic documents found by a small convolutional network over hashed words.

A word's vector is the sum of the vectors its spelling and its first letters
hash to, so inflected forms share most of it.  Filters of one to three words
slide over the whole text, the strongest response of each filter is kept, and
a weighted sum of those decides.  The threshold is set per language; a text's
language is found from the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.llm.common import crc_fold, documents, first_by_hash, stored
from velomart.llm.language_id import LanguageModel, Scorer, learn_languages

BUCKETS, SIZE = 1 << 19, 8
#: First letters that a word's vector is summed from, beside the whole word.
STEMS = (4, 5, 6)
WIDTHS, FILTERS = (1, 2, 3), 8
#: Labelled documents of each label that the network learns from, at most.
SAMPLE_DOCUMENTS = 3000
EPOCHS, BATCH, RATE = 8, 32, 0.1
#: Words scored at once; a longer text is scored in parts.
BLOCK = 1 << 18
MEMO_WORDS = 1_000_000
_EDGES = ".,;:!?\"'()[]{}*#$%&|-_"


def features(word: str) -> list[int]:
    """Rows of the vector table for a word; punctuation around it does not count."""
    word = word.strip(_EDGES)
    if not word:
        return [0] * (1 + len(STEMS))
    return [1 + crc32(part.encode("utf-8", "replace"), i) % (BUCKETS - 1) for i, part in enumerate([word, *(word[:n] for n in STEMS)])]


@dataclass
class Network:
    """Weights: word vectors, filters by width, and the output layer; thresholds by language."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    thresholds: np.ndarray

    @staticmethod
    def fresh(languages: int) -> Network:
        """Random filters over word vectors of zero: words never learned from stay silent."""
        random = np.random.default_rng(7)
        filters = [random.normal(0, 0.5, (width * SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        output = random.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32)
        return Network(np.zeros((BUCKETS, SIZE), np.float32), filters, output, -1.0, np.zeros(languages + 1))

    def responses(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Each width's filter responses at every word, for word vectors that end in padding."""
        ahead = max(WIDTHS) - 1
        for width, weights in zip(WIDTHS, self.filters):
            stop = len(words) - ahead
            yield sum(words[i : stop + i] @ weights[i * SIZE : (i + 1) * SIZE] for i in range(width))


class Words:
    """Rows of the vector table for words, remembered by word."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.rows: list[list[int]] = []

    def numbers(self, text: str) -> list[int]:
        """One number for each word of ``text``: its place in ``rows``."""
        found = []
        for word in text.lower().split():
            number = self.known.get(word)
            if number is None:
                number = self.known[word] = len(self.rows)
                self.rows.append(features(word))
            found.append(number)
        return found


def train(texts: list[str], toxic: np.ndarray, network: Network) -> None:
    """Fit ``network`` in place by gradient steps on the strongest responses."""
    words = Words()
    numbered = [np.array(words.numbers(text), np.int64) for text in texts]
    rows = np.array([*words.rows, [0] * (1 + len(STEMS))], np.int64)
    ahead = np.full(max(WIDTHS) - 1, len(rows) - 1)
    random, squares = np.random.default_rng(11), np.full(BUCKETS, 1e-3, np.float32)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
    for epoch in range(EPOCHS):
        order, rate = random.permutation(len(texts)), RATE / (1 + epoch)
        for start in range(0, len(order), BATCH):
            batch = order[start : start + BATCH]
            steps = [np.zeros_like(weights) for weights in network.filters]
            out_step, bias_step = np.zeros_like(network.output), 0.0
            touched, moves = [], []
            for i in batch:
                own = rows[np.concatenate([numbered[i], ahead]) if len(numbered[i]) else np.append(ahead, ahead[0])]
                vectors = network.vectors[own].sum(axis=1)
                at = [response.argmax(axis=0) for response in network.responses(vectors)]
                best = np.concatenate([r[a, range(FILTERS)] for r, a in zip(network.responses(vectors), at)])
                slope = (1 / (1 + np.exp(-(best @ network.output + network.bias))) - toxic[i]) * weight[i]
                out_step += slope * best
                bias_step += slope
                back = (slope * network.output).astype(np.float32).reshape(len(WIDTHS), FILTERS)
                for width, places, pull, weights, step in zip(WIDTHS, at, back, network.filters, steps):
                    for k in range(width):
                        part = slice(k * SIZE, (k + 1) * SIZE)
                        step[part] += vectors[places + k].T * pull
                        touched.append(own[places + k])
                        moves.append((weights[part] * pull).T)
            at, move = np.concatenate(touched), np.concatenate(moves)
            at, move = at.ravel(), np.repeat(move, at.shape[1], axis=0)
            move = move[at > 0] / len(batch)
            at, group = np.unique(at[at > 0], return_inverse=True)
            total = np.zeros((len(at), SIZE), np.float32)
            np.add.at(total, group, move)
            squares[at] += (total**2).sum(axis=1)
            network.vectors[at] -= rate * total / np.sqrt(squares[at])[:, None]
            for weights, step in zip(network.filters, steps):
                weights -= rate * step / len(batch)
            network.output -= rate * out_step / len(batch)
            network.bias -= rate * bias_step / len(batch)


class Judge:
    """Scores whole texts; remembers the words it has met."""

    def __init__(self, network: Network, languages: LanguageModel) -> None:
        self.network, self.scorer = network, Scorer(languages)
        self._clear()

    def _clear(self) -> None:
        self.words = Words()
        self.vectors = np.zeros((0, SIZE), np.float32)

    def _strongest(self, numbers: list[int], starts: list[int]) -> np.ndarray:
        fresh = self.words.rows[len(self.vectors) :]
        if fresh:
            self.vectors = np.concatenate([self.vectors, self.network.vectors[np.array(fresh)].sum(axis=1)])
        vectors = self.vectors[np.array([*numbers, *[0] * (max(WIDTHS) - 1)])]
        return np.concatenate([np.maximum.reduceat(r, starts, axis=0) for r in self.network.responses(vectors)], axis=1)

    def sums(self, texts: list[str]) -> np.ndarray:
        """The network's output for each text, before thresholds."""
        if len(self.words.rows) > MEMO_WORDS:
            self._clear()
        blank = self.words.numbers("|")
        best = np.full((len(texts), len(self.network.output)), -np.inf, np.float32)
        numbers: list[int] = []
        starts: list[int] = []
        owners: list[int] = []

        def close() -> None:
            np.maximum.at(best, owners, self._strongest(numbers, starts))
            numbers.clear(), starts.clear(), owners.clear()

        gap = blank * (max(WIDTHS) - 1)
        for i, text in enumerate(texts):
            own = self.words.numbers(text) or blank
            for start in range(0, len(own), BLOCK):
                starts.append(len(numbers))
                owners.append(i)
                numbers += own[start : start + BLOCK + len(gap)] + gap
                if len(numbers) > BLOCK:
                    close()
        if owners:
            close()
        return best @ self.network.output + self.network.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1; one half is the threshold of the text's own language."""
        own = self.network.thresholds[self.scorer.best(texts)[0]]
        return 1 / (1 + np.exp(np.clip(own - self.sums(texts), -30, 30)))


def _threshold(sums: np.ndarray, toxic: np.ndarray, clean_weight: float) -> float:
    """The middle of the gap between scores where the fewest documents fall on the wrong side."""
    order = np.argsort(sums)
    sums, toxic = sums[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)])
    wrong = missed + clean_weight * ((~toxic).sum() - np.concatenate([[0], np.cumsum(~toxic)]))
    cut = np.flatnonzero(wrong == wrong.min())
    low, high = cut[0], cut[-1]
    edges = np.concatenate([[sums[0] - 2], sums, [sums[-1] + 2]])
    return float((edges[low] + edges[high + 1]) / 2)


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, languages: LanguageModel, per_label: int = SAMPLE_DOCUMENTS) -> Network | None:
    """A network from at most ``per_label`` toxic and as many clean documents, those with the lowest hash of ``doc_id``.

    A third of them sets the thresholds, the others the weights.  Labels other
    than 0 and 1 are left out; without both kinds there is no network.
    """
    labelled = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = stored(first_by_hash(labelled, "toxic", per_label), "toxicity-labels")
    counts = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").toPandas()
    toxic = sample["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    texts, check = sample["text"].tolist(), sample["place"].to_numpy() % 3 == 0
    network = Network.fresh(len(languages.languages))
    train([text for text, held in zip(texts, check) if not held], toxic[~check], network)
    judge = Judge(network, languages)
    check = check if toxic[check].any() and not toxic[check].all() else np.ones(len(toxic), bool)
    tested = [text for text, held in zip(texts, check) if held]
    sums, spoken, toxic = judge.sums(tested), judge.scorer.best(tested)[0], toxic[check]
    weight = (counts[0] / counts[1]) / ((~toxic).sum() / toxic.sum())
    network.thresholds[:] = _threshold(sums, toxic, weight)
    for i in range(len(languages.languages)):
        own = spoken == i
        if min(toxic[own].sum(), (~toxic[own]).sum()) >= 20:
            network.thresholds[i] = _threshold(sums[own], toxic[own], weight)
    return network


def score_toxicity(docs: DataFrame, network: Network | None, languages: LanguageModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null counts as empty.

    Only ``text`` is looked at, all of it.  Without a network every score is 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(network, languages) if network else None
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            scores = judge.scores(texts) if judge and texts else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = crc_fold("doc_id", 5) == 0
    languages = learn_languages(docs, ~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels, ~held_out, languages), languages)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
