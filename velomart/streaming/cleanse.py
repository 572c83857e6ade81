"""Cleanse a source incrementally as its files are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velomart.plans.cleanse import STAMPS, stored_form
from velomart.sources.ingest import source_schema, landing_paths, stream_deliveries


def stream_cleanse(
    spark: SparkSession,
    landing_root: str,
    state_root: str,
    source: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Append the cleansed rows of every new delivery of ``source``; returns the table path.

    The query reads new files only (its checkpoint lists those committed),
    applies the same projection and rules as the batch job, and appends to a
    Parquet table, then stops.  Running it again after more deliveries
    continues where it stopped; a retried micro-batch is rewritten by the
    file sink's commit protocol, never duplicated.
    """
    paths = landing_paths(landing_root, state_root, source)
    schema = source_schema(spark, paths)
    table = f"{state_root.rstrip('/')}/silver/{source}"
    query = (
        stored_form(stream_deliveries(spark, paths.deliveries, schema, max_files_per_trigger), source)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoints/silver_{source}")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return table


def read_cleansed(spark: SparkSession, table: str) -> DataFrame:
    """The appended cleansed rows, without their ingestion and processing times."""
    return spark.read.option("mergeSchema", "true").parquet(table).drop(*STAMPS)
