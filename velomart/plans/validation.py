"""Records of data quality: rule counts per delivery, and one verdict per audit and run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.operators.quality import QualityGateError, expect_metrics
from velomart.plans.cleanse import SPECS, typed

#: Audit columns that count what was looked at; every other number should be zero.
MEASURED = {
    "raw_rows", "bronze_rows", "current_rows", "source_lines", "fact_rows", "mart_rows", "compared_rows", "staged_rows",
    "distinct_keys", "duplicate_surrogate_keys",
}
#: Audits that report and never stop a run.
REPORT_ONLY = {"audit_current_rows", "audit_display_fields", "audit_fact_count", "audit_group_labels"}


def record_rule_counts(sources: dict[str, DataFrame], path: str) -> DataFrame:
    """Count passed and failed rows per rule and delivery of ``sources``, and keep them under ``path``.

    The counts of a delivery replace those kept for it before, and other
    deliveries stay, so a repeated run adds nothing.  ``sources`` must hold a
    delivery's rows whole.  Returns everything kept.
    """
    counts = [expect_metrics(typed(raw, name), SPECS[name].rules, name, by="extracted_at") for name, raw in sources.items()]
    table = reduce(DataFrame.unionByName, counts)
    table = table.withColumn("table", F.col("source_table")).withColumn("delivery", F.date_format("extracted_at", "yyyyMMdd-HHmmss-SSSSSS"))
    writer = table.repartition("table", "delivery").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("table", "delivery").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).drop("table", "delivery")


def verdict(name: str, audit: DataFrame) -> DataFrame:
    """One row: how many rows ``audit`` returns, how many fail, and whether that stops a run.

    A row fails if a figure that should be zero is not, or is NULL.
    """
    figures = [f.name for f in audit.schema if isinstance(f.dataType, T.NumericType) and f.name not in MEASURED]
    fails = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(0) for c in figures], F.lit(False))
    if {"staged_rows", "distinct_keys"} <= set(audit.columns):
        fails = fails | ~F.col("staged_rows").eqNullSafe(F.col("distinct_keys"))
    return audit.agg(F.count("*").alias("checked_rows"), F.count_if(fails).alias("failed_rows")).select(
        F.lit(name).alias("audit_name"), "checked_rows", "failed_rows",
        ((F.col("failed_rows") > 0) & F.lit(name not in REPORT_ONLY)).alias("stops_run"),
    )


def validate(spark: SparkSession, audits: dict[str, DataFrame], path: str, gated: bool = False) -> DataFrame:
    """Run ``audits``, store their verdicts in the new folder ``path`` and return them.

    With ``gated``, the run ends with :class:`QualityGateError` if a gate
    failed, after all verdicts are stored.
    """
    reduce(DataFrame.unionByName, [verdict(name, audit) for name, audit in audits.items()]).write.parquet(path)
    found = spark.read.parquet(path)
    if gated:
        failed = [row.audit_name for row in found.where("stops_run").orderBy("audit_name").collect()]
        if failed:
            raise QualityGateError(f"failed audits: {', '.join(failed)}")
    return found
