"""Reading, storing and selecting documents, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.session import new_run_folder

#: Rows per Arrow batch.  Texts run to hundreds of kilobytes, so batches stay short.
BATCH_ROWS = 500


def prepare(spark: SparkSession, batch_rows: int = BATCH_ROWS) -> None:
    """Session settings for long texts: short Arrow batches, and no shuffle files kept after a step."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    prepare(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, purpose: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    and nothing that follows repeats the work before it.
    """
    prepare(df.sparkSession)
    path = f"{new_run_folder(df.sparkSession, 'llm')}/{purpose}"
    df.write.parquet(path)
    prepare(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_fold(doc_id: Column | str, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a document: CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def first_by_hash(rows: DataFrame, group: str, count: int, parts: int = 200) -> DataFrame:
    """The ``count`` rows of each ``group`` with the lowest hash of ``doc_id``, numbered by ``place``.

    They are chosen in ``parts`` of a group first, so one task ranks at most
    ``parts * count`` rows, however many a group has.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    within = Window.partitionBy(group, F.pmod(F.hash("doc_id"), F.lit(parts))).orderBy(*order)
    early = rows.withColumn("place", F.row_number().over(within)).where(F.col("place") <= count)
    return early.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("place") <= count)


def row_key(text_sha256: Column | None = None) -> Column:
    """A row's ``doc_id`` and text as one short string; keys sort by id if ids are whole and not negative.

    Ids may repeat or be null, so the text's digest is part of it.  A null text is an empty one.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256) if text_sha256 is None else text_sha256
    return F.concat(F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none")), F.lit(":"), digest)


def only_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each :func:`row_key` in the column ``key``, every column as it was."""
    name = free_name(docs, "_key")
    kept = docs.withColumn(name, row_key()).join(keys.select(F.col("key").alias(name)).distinct(), name, "left_semi")
    return kept.dropDuplicates([name]).select(*[F.col(f"`{column}`") for column in docs.columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
