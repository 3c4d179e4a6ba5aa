"""Jobs that run again: after new input, for a day that lost its rows, and with far dates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sessionflow.plans import backfill, ingest


@pytest.fixture()
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def growing(spark, sf, tmp_path):
    """A tables folder that holds half of the rows, and a function that adds the others."""
    def write(half: int) -> str:
        for name, key in (("ride_messages", "arrival_seq"), ("ride_points", "point_idx")):
            rows = spark.read.parquet(os.path.join(sf, f"{name}.parquet"))
            rows.filter(F.col(key) % 2 == half).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write(0), lambda: write(1)


def _rows(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def test_reruns_after_new_input_write_nothing_twice(spark, growing, tmp_path):
    folder, add_rest = growing
    jobs = {
        "raw": lambda target: ingest.append_raw_events_by_day(spark, folder, target),
        "rejects": lambda target: ingest.quarantine_bad_messages(spark, folder, target),
        "messages": lambda target: backfill.batch_sessions_from_messages(spark, folder, 300.0, target, f"{target}-bad"),
        "points": lambda target: backfill.backfill_sessions_from_points(spark, folder, 300.0, target),
    }
    first = {name: _rows(job(str(tmp_path / name))) for name, job in jobs.items()}
    assert all(_rows(jobs[name](str(tmp_path / name))) == rows for name, rows in first.items())
    add_rest()
    for name, job in jobs.items():
        again, fresh = _rows(job(str(tmp_path / name))), _rows(job(str(tmp_path / f"{name}-fresh")))
        assert again == fresh and again != first[name]


def test_a_day_recomputed_to_nothing_ends_up_empty(spark, sf, tmp_path):
    target = str(tmp_path / "sessions")
    sessions = backfill.backfill_sessions_from_points(spark, sf, session_target=target)
    day = sessions.agg(F.min("session_date")).first()[0]
    others = _rows(sessions.filter(F.col("session_date") != day))
    assert len(others) < sessions.count()
    points = spark.read.parquet(os.path.join(sf, "ride_points.parquet"))
    later = points.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 4000 DAYS"))
    later.write.parquet(str(tmp_path / "later" / "ride_points.parquet"))
    assert backfill.sessions_for_day(spark, str(tmp_path / "later"), day, session_target=target).isEmpty()
    table = spark.read.parquet(*[str(p) for p in (tmp_path / "sessions").glob("v-*")])
    assert table.count() == len(others)


def test_overlaps_with_an_event_dated_far_ahead(spark, sf, tmp_path, monkeypatch):
    """Made-up sessions of one ride: the first ends in the year 9000, so it overlaps all others."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("r", i, start + dt.timedelta(hours=5 * i), start + dt.timedelta(hours=5 * i + 1), 2, True) for i in range(300)]
    rows[0] = ("r", 0, start, dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc), 2, True)
    rows[7] = ("r", 7, start, start + dt.timedelta(hours=29), 2, False)
    made = spark.createDataFrame(rows, f"ride_id string, {backfill.SEQ} long, start timestamp, end timestamp, n long, has_terminal boolean")
    monkeypatch.setattr(backfill, "summarize", lambda *a, **k: made)
    got = {(r.session_start_time, r.session_end_time): r.overlapped_sessions for r in backfill.late_reopened_sessions(spark, sf).collect()}
    ends = made.orderBy(backfill.SEQ).select("start", "end").collect()
    expected = {(s.start, s.end): sum(e.end >= s.start for e in ends[:i]) for i, s in enumerate(ends)}
    assert got == {k: n for k, n in expected.items() if n}
