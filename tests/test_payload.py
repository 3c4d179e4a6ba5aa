import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sessionflow.functions import payload
from sessionflow.plans import ingest, oracle
from sessionflow.schemas import ENVELOPE

SAMPLE = {
    "ride_id": "328bec4b-0126-42d4-9381-cb1dbf0e2432",
    "point_idx": 305,
    "latitude": 40.776270000000004,
    "longitude": -73.99111,
    "timestamp": "2020-03-27T21:32:51.48098-04:00",
    "meter_reading": 9.403651,
    "meter_increment": 0.030831642,
    "ride_status": "enroute",
    "passenger_count": 1,
}


def _with(**changes):
    d = dict(SAMPLE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up payloads: each changes the sample message in one way.
MESSAGES = [
    (json.dumps(SAMPLE), None),
    (_with(source="gw-1"), None),
    (_with(passenger_count=None), None),
    (_with(passenger_count=KeyError), "missing_field"),
    (json.dumps(SAMPLE)[:-5], "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    (json.dumps(SAMPLE).replace('"', "'"), "malformed"),
    ("[" + json.dumps(SAMPLE) + "]", "malformed"),
    ("plain text", "malformed"),
    (_with(point_idx="305"), "malformed"),
    (_with(point_idx=1.5), "malformed"),
    (_with(point_idx=2**64), "malformed"),
    (_with(latitude="40.7"), "malformed"),
    (_with(ride_id=12), "malformed"),
    (json.dumps(SAMPLE) + " trailing", "malformed"),
    (json.dumps(SAMPLE) + "}", "malformed"),
    (json.dumps(SAMPLE) + "]", "malformed"),
    (json.dumps(SAMPLE)[:-1] + ', "ride_id": "x"}', "malformed"),
    (json.dumps(SAMPLE).replace("9.403651", "NaN"), "malformed"),
    (_with(timestamp=None), "bad_timestamp"),
    (_with(timestamp="2020-03-27T21:32:51"), "bad_timestamp"),
    (_with(ride_id=None), "null_key"),
    (_with(ride_id=" 328BEC4B "), None),
    (json.dumps(SAMPLE, indent=2) + "\n", None),
    (json.dumps(dict(reversed(list(SAMPLE.items())))), None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, str(i), None, None, v) for i, (v, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, ENVELOPE)
    return {r["arrival_seq"]: r for r in ingest.decode_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(MESSAGES)))
def test_reason(decoded, i):
    assert decoded[i]["reason"] == MESSAGES[i][1], MESSAGES[i][0]


def test_fields_are_looked_up_once(spark):
    """The payload's time is taken out of the document by one expression, whatever reads it."""
    plan = ingest.decode_messages(spark.createDataFrame([], ENVELOPE)).where("reason IS NULL")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("$.x,") == 1 and plan.count("timestamp, $") == 1, plan


def test_typed_values(decoded):
    r = decoded[0]
    assert r["point_idx"] == 305 and r["latitude"] == 40.776270000000004
    assert r["timestamp"].isoformat() == "2020-03-28T01:32:51.480980"
    assert decoded[23]["ride_id"] == " 328BEC4B "


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ride_messages AS SELECT * FROM '{d}/ride_messages.parquet'")
    expected = {r[0]: r[2] for r in con.execute(oracle.CLASSIFY_RIDE_MESSAGES_SQL).fetchall()}
    got = {r["arrival_seq"]: r["reason"] for r in ingest.classify_ride_messages(spark, d).collect()}
    assert got == expected
    n_parsed = ingest.parse_ride_messages(spark, d).count()
    n_rejected = ingest.rejected_messages(ingest.tables.ride_messages(spark, d)).count()
    assert n_parsed + n_rejected == len(expected)


def test_plain_payloads_read_like_others(spark):
    """A payload of plain values is read as typed columns, one with a further key as VARIANT; both give the same."""
    # Made-up values at the borders of what the two ways of reading agree on.
    changes = [("latitude", "-0.0"), ("latitude", "0." + "123456789" * 5), ("meter_reading", "9" * 40), ("point_idx", "9" * 19),
               ("passenger_count", "-0"), ("ride_status", '"a{b}"'), ("ride_id", "12"), ("point_idx", "1.0"), ("longitude", '"NaN"')]
    payloads = []
    for name, value in changes:
        pairs = ",".join(f'"{k}":{value if k == name else json.dumps(v)}' for k, v in SAMPLE.items())
        payloads += ["{" + pairs + "}", "{" + pairs + ',"source":"gw-1"}']
    df = spark.createDataFrame([(i, str(i), None, None, v) for i, v in enumerate(payloads)], ENVELOPE)
    columns = ["timestamp", "reason", *SAMPLE]
    rows = [repr(r[1:]) for r in payload.with_decoded(df).select("arrival_seq", *columns).orderBy("arrival_seq").collect()]
    assert rows[::2] == rows[1::2]
    plain = df.select(F.col("value").rlike(payload.PLAIN_OBJECT).alias("plain"), "arrival_seq").orderBy("arrival_seq").collect()
    assert [r.plain for r in plain] == [True, False] * 6 + [False] * 6
