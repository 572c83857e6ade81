"""JSON file sources and sinks: export tables, infer delivered schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns that describe a delivered file rather than its rows.
FILE_COLUMNS = ("extract_file", "extracted_at")


def export_json(tables: dict[str, DataFrame], root: str, files: int = 10, compression: str = "gzip") -> dict[str, str]:
    """Write each table to ``<root>/<name>`` as ``files`` JSON files, replacing it.

    Rows are spread round-robin over the files; NULL fields are omitted, as
    the JSON writer does by default.  Plain JSON takes many times the table's
    own size, so files are compressed; JSON readers see that by the ending.
    Returns the folder of each table.
    """
    out = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.repartition(files).write.mode("overwrite").json(path, compression=compression)
        out[name] = path
    return out


def clustered(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows laid out for data skipping on ``by``: range-partitioned, then sorted.

    Each output file covers a narrow range of ``by``, so Parquet min/max
    statistics let range filters on those columns skip whole files and row
    groups.
    """
    return df.repartitionByRange(*by).sortWithinPartitions(*by)


def read_json_folder(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every JSON file under ``path`` (sub-folders included)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def export_summary(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Files and rows found in each exported folder, read back with Spark."""
    parts = []
    for name, path in folders.items():
        back = read_json_folder(spark, path)
        parts.append(
            back.agg(
                F.countDistinct(F.col("_metadata.file_path")).cast("bigint").alias("file_count"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
            ).select(F.lit(name).alias("table_name"), "file_count", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Schema the delivered JSON files infer to, without the file-level columns.

    All rows are read, so a column that few rows have is not missed.
    """
    inferred = spark.read.option("recursiveFileLookup", "true").json(path).schema
    return StructType([f for f in inferred.fields if f.name not in FILE_COLUMNS])


def schema_rows(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """``source_table, column_name, data_type`` for stored schemas (metadata only)."""
    rows = [(src, f.name, f.dataType.simpleString()) for src, s in schemas.items() for f in s.fields]
    return spark.createDataFrame(rows, "source_table string, column_name string, data_type string")


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Store a schema as one JSON document next to the data it describes."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> StructType:
    text = spark.read.text(path).first()[0]
    return StructType.fromJson(json.loads(text))
