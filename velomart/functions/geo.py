"""Decode base64 geographic points into latitude and longitude, natively.

A point is base64 text whose bytes are: a little-endian 4-byte spatial
reference id that must equal 4326 (WGS 84), two ignored flag bytes, then
latitude and longitude as little-endian IEEE-754 doubles.  Anything shorter
than 22 bytes, with another reference id, not valid base64, or whose double is
infinite or NaN decodes to NULL.

The double is rebuilt bit-exactly from its hex digits with integer arithmetic,
so the work stays in generated JVM code instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WGS84_LE_HEX = "E6100000"  # 4326 as a little-endian 32-bit integer
_MANTISSA_MASK = (1 << 52) - 1


def _le_bits(hex_digits: Column) -> Column:
    """The 64-bit pattern of 8 little-endian bytes given as 16 hex digits.

    Reversing the digits and then swapping each pair reverses the byte order.
    """
    big_endian = F.regexp_replace(F.reverse(hex_digits), "(.)(.)", "$2$1")
    return F.conv(big_endian, 16, -10).cast("long")


def _bits_to_double(bits: Column) -> Column:
    """IEEE-754 double from its bit pattern; NULL for infinities and NaN."""
    exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF)
    mantissa = bits.bitwiseAND(_MANTISSA_MASK)
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    normal = (mantissa + F.lit(1 << 52)).cast("double") * F.pow(F.lit(2.0), exponent - 1075)
    subnormal = mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-1074))
    return (
        F.when(exponent == 2047, F.lit(None).cast("double"))
        .when(exponent == 0, sign * subnormal)
        .otherwise(sign * normal)
    )


def with_point(df: DataFrame, source: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``lat`` and ``lon`` decoded from the base64 point in ``source``.

    The decoding runs as a few small projections (bytes, hex digits, bit
    patterns, doubles); the optimizer keeps them apart because each
    intermediate is used several times, so every step stays compiled.
    """
    staged = (
        df.withColumn("_pt_bin", F.try_to_binary(F.col(source), F.lit("base64")))
        .withColumn(
            "_pt_ok",
            F.col("_pt_bin").isNotNull()
            & (F.octet_length("_pt_bin") >= 22)
            & (F.hex(F.substring("_pt_bin", 1, 4)) == WGS84_LE_HEX),
        )
        .withColumn("_pt_lat_hex", F.hex(F.substring("_pt_bin", 7, 8)))
        .withColumn("_pt_lon_hex", F.hex(F.substring("_pt_bin", 15, 8)))
        .withColumn("_pt_lat_bits", F.when(F.col("_pt_ok"), _le_bits(F.col("_pt_lat_hex"))))
        .withColumn("_pt_lon_bits", F.when(F.col("_pt_ok"), _le_bits(F.col("_pt_lon_hex"))))
        .withColumn("_pt_lat", _bits_to_double(F.col("_pt_lat_bits")))
        .withColumn("_pt_lon", _bits_to_double(F.col("_pt_lon_bits")))
    )
    both = F.col("_pt_lat").isNotNull() & F.col("_pt_lon").isNotNull()
    decoded = F.struct(F.when(both, F.col("_pt_lat")).alias(lat), F.when(both, F.col("_pt_lon")).alias(lon))
    keep = [c for c in df.columns if c not in (lat, lon)]
    # The one-row generator keeps later filters on the coordinates from being
    # rewritten into the decoding expression (filters are not pushed through
    # a generator's output), so the decoding is evaluated once per row.
    return staged.select(*keep, F.inline(F.array(decoded)))
