"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own content says so, and each chunk gets an identifier
that is verified: chunks that share an identifier are compared as text.  Two
documents are equal exactly when their ordered identifiers are.  A long text
crosses the cluster once, as chunks; every later step moves identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.common import documents, only_rows, row_key, stored

#: A chunk ends at the first sentence or line end past 1,024 characters, or at 8,192.
CHUNK_PATTERN = r"(?s).{1024,8192}?(?<=[.!?\n]\s)|.{1,8192}"


def chunked(docs: DataFrame) -> DataFrame:
    """``doc_id``, text digest, text (null as empty) and its ``chunks`` in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(CHUNK_PATTERN), F.lit(0)).alias("chunks"),
    )


def shared_identifiers(docs: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one text: hash collisions, so nearly always none."""
    chunks = chunked(docs).select(F.explode("chunks").alias("chunk"))
    texts = chunks.groupBy(F.xxhash64("chunk").alias("identifier"), "chunk").agg(F.count("*").alias("uses"))
    return texts.groupBy("identifier").agg(F.count("*").alias("texts")).where("texts > 1").select("identifier")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: its group of equal texts and the row of the group that stays.

    Columns: ``doc_id``, ``keep_id`` (largest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  A null text equals an empty
    one.  Rows with a null ``doc_id`` count, and stay only if the whole group
    has none.  Rows that repeat a ``doc_id`` are marked alike.  An empty table
    gives an empty result.
    """
    recipes = stored(
        chunked(docs).select(
            "doc_id", "text_sha256", F.transform("chunks", lambda chunk: F.xxhash64(chunk)).alias("identifiers")
        ),
        "recipes",
    )
    unsure = recipes.select("doc_id", F.explode("identifiers").alias("identifier"))
    unsure = unsure.join(shared_identifiers(docs), "identifier", "left_semi").select("doc_id", F.lit(True).alias("_unsure")).distinct()
    # A recipe with an identifier that is not unique is told apart by its digest as well.
    named = recipes.join(unsure, "doc_id", "left").select(
        "doc_id",
        "text_sha256",
        F.concat_ws(" ", F.col("identifiers").cast("array<string>"), F.when(F.col("_unsure"), F.col("text_sha256"))).alias("recipe"),
    )
    groups = named.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return duplicate_groups(documents(spark, root))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns as they were."""
    return only_rows(docs, duplicate_groups(docs).where("kept").select(row_key(F.col("text_sha256")).alias("key")))
