"""Select, rename and type raw columns in one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions.parse import parse_timestamp


@dataclass(frozen=True)
class Field:
    """One output column: ``source`` raw column, ``target`` name, ``kind`` type.

    ``kind`` is a Spark SQL type name (``bigint``, ``int``, ``decimal(18,4)``,
    ``boolean``, ``string``), ``timestamp`` for ISO text times, or ``keep``
    to pass a column through untouched.  Casts never
    raise: text that does not convert becomes NULL for the rules to decide.
    """

    source: str
    target: str
    kind: str = "string"


def typed(source: Column, kind: str, strict: bool = False) -> Column:
    if kind == "keep":
        return source
    if kind == "timestamp":
        return parse_timestamp(source, strict=strict)
    if kind == "string":
        return source.cast("string")
    return source.cast(kind) if strict else source.try_cast(kind)


def conform_columns(df: DataFrame, fields: list[Field], strict: bool = False) -> DataFrame:
    """One ``select`` producing ``fields`` in order; missing sources read as NULL."""
    present = set(df.columns)
    cols = []
    for f in fields:
        src = F.col(f.source) if f.source in present else F.lit(None)
        cols.append(typed(src, f.kind, strict).alias(f.target))
    return df.select(*cols)
