"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = [
    "order_header",
    "order_detail",
    "person",
    "address",
    "product",
    "product_subcategory",
    "product_category",
    "sales_customer",
    "state_province",
    "sales_territory",
    "special_offer",
    "currency_rate",
    "email_address",
    "country_region",
    "special_offer_product",
]


def duckdb_rows(raw_root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> list:
    a, b = bag(spark_rows), bag(duck_rows)
    only_spark = list((a - b).items())[:limit]
    only_duck = list((b - a).items())[:limit]
    return [("spark_only", only_spark), ("reference_only", only_duck)] if only_spark or only_duck else []
