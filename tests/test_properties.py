"""Property tests: the Spark sessionizer against the row-by-row model."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionflow.operators.sessionize import label_sessions, message_rule, session_rows, summarize
from sessionflow.plans import ingest
from tests.model import sessions_by_walk

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("ride_id string, publish_time timestamp, arrival_seq bigint, timestamp timestamp, "
          "ride_status string, meter_reading double, passenger_count bigint")

# Made-up rows: small integer times make ties, repeats and exact-deadline rows common.
row = st.tuples(
    st.sampled_from(["a", "b", "A "]),
    st.integers(0, 1500),
    st.integers(-400, 40),
    st.sampled_from(["enroute", "enroute", "dropoff", "pickup", "DROPOFF", None]),
    st.one_of(st.none(), st.integers(0, 9)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([1, 60, 3600]))
def test_sessions_match_the_row_model(spark, rows, chunk_seconds):
    data = []
    for seq, (ride, pub, lag, status, meter) in enumerate(rows, start=1):
        data.append((ride, T0 + dt.timedelta(seconds=pub), seq, T0 + dt.timedelta(seconds=pub + lag), status,
                     None if meter is None else float(meter), 1))
    rule = message_rule(300).with_chunks(chunk_seconds)
    got = session_rows(summarize(label_sessions(spark.createDataFrame(data, SCHEMA), rule), rule), rule).collect()
    by_ride = {}
    for r in data:
        by_ride.setdefault(r[0], []).append({"clock": (r[1] - T0).total_seconds(), "seq": r[2],
                                             "ts": (r[3] - T0).total_seconds(), "status": r[4],
                                             "meter": r[5], "pax": r[6]})
    want = [
        (k, s["n"], s["reason"], s["start"], s["end"], s["last"]["meter"])
        for k, rs in by_ride.items()
        for s in sessions_by_walk(rs, 300, lambda r: (r["clock"], r["seq"]))
    ]

    def secs(t):
        return (t.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()

    mine = [(r["ride_id"], r["number_of_ride_events"], r["session_reason"], secs(r["session_start_time"]),
             secs(r["session_end_time"]), r["total_meter_reading"]) for r in got]
    assert sorted(mine, key=_nulls_last) == sorted(want, key=_nulls_last)
    assert sum(r["number_of_ride_events"] for r in got) == len(data)
    assert len({r["session_id"] for r in got}) == len(got)


def _nulls_last(x):
    return tuple((v is None, v) for v in x)


def test_strict_mode_fails_on_the_first_reject(spark, data_dir):
    with pytest.raises(Exception, match="rejected message"):
        ingest.quarantine_bad_messages(spark, os.path.join(data_dir, "odd"), strict=True)
