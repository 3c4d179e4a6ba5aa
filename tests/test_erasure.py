"""Rides erased from stored tables, down to their files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sessionflow.plans import erasure
from sessionflow.schemas import RAW_TABLE, REJECT_TABLE_BY_DAY, SESSION_TABLE
from sessionflow.sources.sinks import DayPartitionedTable

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3)]
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _files(folder):
    return {os.path.join(root, f) for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_no_file_keeps_an_erased_ride(spark, tmp_path):
    raw = DayPartitionedTable(spark, str(tmp_path / "raw"), RAW_TABLE, "event_date")
    sessions = DayPartitionedTable(spark, str(tmp_path / "sessions"), SESSION_TABLE, "session_date")
    rejects = DayPartitionedTable(spark, str(tmp_path / "rejects"), REJECT_TABLE_BY_DAY, "publish_date")
    rides = [("Ab ", 0), ("ab", 0), ("other", 0), ("aB", 1), ("other", 2), ("abc", 2), (None, 2)]
    event = lambda ride, d: (ride, 1, 1.0, 1.0, T0, 1.0, 1.0, "pickup", 1, DAYS[d])
    raw.append(spark.createDataFrame([event(*r) for r in rides], RAW_TABLE))
    raw.rewrite(lambda rows: rows.distinct())  # leaves an older version in the folder
    # Made-up payloads that no parser accepts.
    values = ["{'ride_id': 'AB'", "junk", None, "x ab x", "a b"]
    bad = [(i, str(i), T0, v, "malformed", DAYS[i % 3]) for i, v in enumerate(values)]
    rejects.append(spark.createDataFrame(bad, REJECT_TABLE_BY_DAY))
    before = _files(tmp_path)
    requests = spark.createDataFrame([("AB",), (" ab",), (" ",), (None,)], "ride_id string")
    found = {r.table_name: r[1:] for r in erasure.erase_rides(requests, raw, sessions, rejects).collect()}
    assert found == {"raw_events": (7, 3, 4), "sessions": (0, 0, 0), "rejects": (5, 2, 3)}
    assert len(raw.versions()) == 2
    for version in raw.versions():
        assert raw.read(version).filter(F.lower(F.trim("ride_id")) == "ab").isEmpty()
    assert sorted(r.ride_id or "" for r in raw.read().collect()) == ["", "abc", "other", "other"]
    assert sorted(r.arrival_seq for r in rejects.read().collect()) == [1, 2, 4]
    untouched = {f for f in before if "event_date=2026-03-03" in f or "publish_date=2026-03-02" in f or "publish_date=2026-03-03" in f}
    assert untouched and untouched <= _files(tmp_path)
    again = {r.table_name: r.rows_erased for r in erasure.erase_rides(requests, raw, sessions, rejects).collect()}
    assert set(again.values()) == {0}


def test_ids_are_looked_for_in_passes(spark):
    rows = spark.createDataFrame([(i, f"<{i}>") for i in range(30)], "arrival_seq long, value string")
    ids = spark.createDataFrame([(f"<{i}>",) for i in range(0, 30, 3)], "id string")
    found = erasure.mentioning(rows, "value", ids, ids_per_pass=4)
    assert sorted(r.arrival_seq for r in found.collect()) == list(range(0, 30, 3))
