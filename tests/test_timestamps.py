import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.timestamps import parse_event_time

CASES = [
    ("2020-03-27T21:32:51.48098-04:00", dt.datetime(2020, 3, 28, 1, 32, 51, 480980)),
    ("2020-03-27T21:32:51-04:00", dt.datetime(2020, 3, 28, 1, 32, 51)),
    ("2020-03-27T21:32:51.5Z", dt.datetime(2020, 3, 27, 21, 32, 51, 500000)),
    ("2020-03-27T21:32:51.123456+0530", dt.datetime(2020, 3, 27, 16, 2, 51, 123456)),
    ("2020-03-27T21:32:51+05:30:15", dt.datetime(2020, 3, 27, 16, 2, 36)),
    ("2020-3-7T1:2:3Z", dt.datetime(2020, 3, 7, 1, 2, 3)),
    ("2020-03-27t21:32:51Z", dt.datetime(2020, 3, 27, 21, 32, 51)),
    ("2020-03-27T21:32:51+20:00", dt.datetime(2020, 3, 27, 1, 32, 51)),
    ("2020-03-27T21:32:51.1234567Z", None),
    ("2020-03-27T21:32:51", None),
    ("2020-03-27 21:32:51Z", None),
    ("2020-03-27T21:32:51+05", None),
    ("2020-03-27T21:32:51z", None),
    ("2020-02-30T00:00:00Z", None),
    ("2020-03-27T24:00:00Z", None),
    (" 2020-03-27T21:32:51Z", None),
    ("2020-03-27T21:32:51Z ", None),
    ("2020-03-27T21:32:51Z\n", None),
    ("0000-03-27T21:32:51Z", None),
    ("2020-03-27T21:32:51+24:00", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    rows = df.select("i", parse_event_time(F.col("t")).alias("ts")).collect()
    return {r["i"]: r["ts"] for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_grammar(parsed, i):
    assert parsed[i] == CASES[i][1], CASES[i][0]
