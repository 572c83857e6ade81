"""Column functions: keys, parsing, survey XML, points, ratios, labels."""

from __future__ import annotations

import base64
import datetime as dt
import struct

from pyspark.sql import functions as F

from velomart.functions import (
    date_key,
    display_name,
    parse_timestamp,
    safe_ratio,
    surrogate_key,
    survey_fields,
    with_point,
)
from velomart.functions.keys import key_time


def test_surrogate_key_matches_documented_example(spark):
    df = spark.createDataFrame([(7, dt.datetime(2020, 1, 2, 3, 4, 5))], "id bigint, t timestamp_ntz")
    key = df.select(surrogate_key("dim_product", F.col("id"), key_time("t"))).first()[0]
    assert key == "ebe59d96ac4e21c13ef2ec25de716ecb3a678cb237e69efb49d11606df716fc6"


def test_surrogate_key_null_part_hashes_as_empty(spark):
    df = spark.createDataFrame([(None, "")], "a string, b string")
    a, b = df.select(surrogate_key("ns", "a"), surrogate_key("ns", "b")).first()
    assert a == b


def test_parse_timestamp_rejects_malformed_and_impossible(spark):
    rows = [("2022-01-05T10:11:12",), ("2022-01-05 10:11:12",), ("31/12/2022",), ("2023-02-30T00:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2022, 1, 5, 10, 11, 12), dt.datetime(2022, 1, 5, 10, 11, 12), None, None, None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(date_key("t")).collect()] == [20240107, None]


def test_survey_fields_namespaces_blanks_root_and_malformed(spark):
    docs = [
        ('<IndividualSurvey xmlns="urn:x"><Gender> F </Gender><Gender>M</Gender></IndividualSurvey>',),
        ('<q:IndividualSurvey xmlns:q="urn:x"><q:Gender>M</q:Gender></q:IndividualSurvey>',),
        ("<IndividualSurvey><Gender>   </Gender></IndividualSurvey>",),
        ("<StoreSurvey><Gender>F</Gender></StoreSurvey>",),
        ("<IndividualSurvey><Gender>F</Gender",),
        ("<a>1</a><b>2</b>",),
        (None,),
    ]
    df = spark.createDataFrame(docs, "d string")
    got = [r[0] for r in df.select(survey_fields("d", "IndividualSurvey", ["Gender"])["Gender"]).collect()]
    assert got == ["F", "M", None, None, None, None, None]


def _point(srid: int, lat: float, lon: float) -> str:
    return base64.b64encode(struct.pack("<IH", srid, 0x0C01) + struct.pack("<dd", lat, lon)).decode()


def test_points_decode_exactly_and_reject_bad_payloads(spark):
    rows = [
        ("5hAAAAEMrov8KLzkR0BnqJGJiYpewA==",),
        ("5hAAAAEMrkfhehTuQMBmZmZmZuZiQA==",),
        (_point(4326, 5e-320, -0.0),),
        (_point(0, 1.0, 2.0),),
        (base64.b64encode(struct.pack("<IH", 4326, 1) + b"\x00" * 15).decode(),),
        ("not base64!",),
        (_point(4326, float("inf"), 1.0),),
        (None,),
    ]
    got = [(r.latitude, r.longitude) for r in with_point(spark.createDataFrame(rows, "s string"), "s").collect()]
    assert got[0] == (47.7869921906598, -122.164644615406)
    assert got[1] == (-33.86, 151.2)
    assert got[2] == (5e-320, -0.0)
    assert got[3:] == [(None, None)] * 5


def test_safe_ratio_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_ratio("n", "d")).collect()] == [None, None, 1.5]


def test_display_name(spark):
    df = spark.createDataFrame([(" Ana", None, "Lo "), (None, None, None)], "a string, b string, c string")
    assert [r[0] for r in df.select(display_name("a", "b", "c")).collect()] == ["Ana Lo", "Unknown"]
