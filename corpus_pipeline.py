"""A training corpus from raw documents, in stages.

Each stage takes the Spark session, the documents as the stage before left
them, and the folder with the other tables.  ``run`` writes each stage's result
to the cluster's shared folder and hands the next stage what it reads there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from velomart.llm.byte_bpe import encode_texts, read_ranks
from velomart.llm.common import documents, prepare, stored
from velomart.llm.exact_dedup import without_copies
from velomart.llm.language_id import in_known_language
from velomart.llm.simhash import without_near_copies
from velomart.llm.template_leaks import without_leaks


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return in_known_language(docs)


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``token_ids``."""
    prepare(spark)
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("known language", known_language),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("benchmark leaks", free_of_benchmark),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
