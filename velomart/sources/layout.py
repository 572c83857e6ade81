"""File layouts for tables that are filtered by several columns."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges that a column's values are divided into, as a power of two.
BITS = 6
#: Rows of a file at most, about, and files at least.
FILE_ROWS, LEAST_FILES = 5_000_000, 64


def _as_number(df: DataFrame, column: str, value: Column | None = None) -> Column:
    """A number in the order of the column's values: a text's first six bytes, NULL before all others.

    ``value`` stands for the column's own values if it is not given.
    """
    value = F.col(f"`{column}`") if value is None else value
    if df.schema[column].dataType.simpleString() == "string":
        value = F.conv(F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), 1, 6)), 12, "0"), 16, 10)
    return F.coalesce(value.cast("double"), F.lit(-1e300))


def interleaved(df: DataFrame, by: list[str], files: int | None = None) -> DataFrame:
    """Rows laid out so that a filter on any column of ``by`` (numbers or text) skips most files.

    Sorting by several columns in turn helps only filters on the first.  Here
    each column's values are divided into ranges with about equally many rows,
    and the bits of the range numbers are interleaved into one sort key, so
    every file covers a narrow part of each column.  ``df`` should be a stored
    table, as it is read for the ranges first.  Columns and rows are unchanged,
    and an empty table is returned as it is.
    """
    if df.isEmpty():
        return df
    files = files or max(LEAST_FILES, df.count() // FILE_ROWS)
    numbers, ranges = [f"_number_{i}" for i in range(len(by))], [f"_range_{i}" for i in range(len(by))]
    numbered = df.withColumns({number: _as_number(df, column) for number, column in zip(numbers, by)})
    divided = QuantileDiscretizer(inputCols=numbers, outputCols=ranges, numBuckets=2**BITS, relativeError=0.002).fit(numbered).transform(numbered)
    bits = [
        F.shiftleft(F.shiftright(F.col(name).cast("bigint"), bit).bitwiseAND(1), bit * len(by) + place)
        for place, name in enumerate(ranges)
        for bit in range(BITS)
    ]
    placed = divided.withColumn("_place", reduce(lambda a, b: a.bitwiseOR(b), bits))
    return placed.repartitionByRange(files, "_place", *by).sortWithinPartitions("_place", *by).select(*df.columns)


def _most_frequent(stored: DataFrame, column: str, count: int) -> DataFrame:
    """The ``count`` most frequent values of a column as text, each with its number."""
    counted = stored.select(F.col(f"`{column}`").alias("key")).where("key is not null").groupBy("key").count()
    value, place = F.col("key").cast("string").alias("value"), _as_number(stored, column, F.col("key")).alias("place")
    return counted.select(F.lit(column).alias("column_name"), value, place, "count").orderBy(F.desc("count"), "value").limit(count)


def files_read(stored: DataFrame, by: list[str], filters: int = 100) -> DataFrame:
    """How many files of a ``stored`` table an equality filter on each column of ``by`` has to read.

    Measured over the ``filters`` most frequent values of each column, against
    the lowest and highest value of every file: ``column_name``, ``files``,
    ``filters``, ``mean_files_read`` and ``share_read``.
    """
    # The numbers rise with the values, so only each file's lowest and highest value and each distinct value need one.
    ends = [end(f"`{c}`").alias(f"{name}_{i}") for i, c in enumerate(by) for name, end in (("low", F.min), ("high", F.max))]
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"low_{i}").isNotNull().alias("filled"),
            *[_as_number(stored, c, F.col(f"{name}_{i}")).alias(name) for name in ("low", "high")],
        )
        for i, c in enumerate(by)
    ]
    spans = files.select("file", F.inline(F.array(*cells))).where("filled")
    common = reduce(DataFrame.unionByName, [_most_frequent(stored, c, filters) for c in by])
    # At most ``filters`` values a column.
    probes = F.broadcast(common.select("column_name", "value", "place"))
    read = spans.join(probes, "column_name").groupBy("column_name").agg(
        F.countDistinct("file").alias("files"),
        F.countDistinct("value").alias("filters"),
        F.count_if(F.col("place").between(F.col("low"), F.col("high"))).alias("hits"),
    )
    mean = F.col("hits") / F.col("filters")
    return read.select("column_name", "files", "filters", mean.alias("mean_files_read"), (mean / F.col("files")).alias("share_read"))
