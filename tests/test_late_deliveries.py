"""Late files, split snapshots, gates and malformed surveys; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from velomart.functions.xml import survey_fields
from velomart.operators.quality import QualityGateError, gate


def deliver(root, name, rows, days):
    os.makedirs(root, exist_ok=True)
    path = f"{root}/{name}"
    with open(path, "w") as f:
        f.writelines(f'{{"k": {k}}}\n' for k in rows)
    stamp = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() + days * 86400
    os.utime(path, (stamp, stamp))


def test_an_unknown_difference_does_not_pass_a_gate(spark):
    gate(spark.sql("SELECT 0 AS difference"), ["difference"], "zero")
    with pytest.raises(QualityGateError):
        gate(spark.sql("SELECT CAST(NULL AS INT) AS difference"), ["difference"], "null")


@pytest.mark.parametrize(
    "doc, value",
    [
        ("<S><A>1</A></S>", "1"),
        ("<!-- x --><S><!-- <A>0</A> --><A>1</A></S><!-- y -->", "1"),
        ("<p:S xmlns:p='u'><p:A>1</p:A><p:B/></p:S>", "1"),
        ("<p:S xmlns:p='u'><q:A xmlns:q='v'>1</q:A></p:S>", "1"),
        ("<p:S><p:A>1</p:A></q:S>", None),
        ("<S><A>1</A></S><S><A>2</A></S>", None),
        ("<S><A>1</A>", None),
        (None, None),
    ],
)
def test_survey_xml(spark, doc, value):
    row = spark.createDataFrame([(doc,)], "doc string").select(survey_fields(F.col("doc"), "S", ["A"])["A"].alias("a")).first()
    assert row["a"] == value
