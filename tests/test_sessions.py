import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from sessionflow.operators import sessionize
from sessionflow.operators.sessionize import label_sessions, message_rule, points_rule, session_rows, summarize
from sessionflow.plans import backfill, oracle

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up rides: (case, [(event_s, publish_s, status, meter, passengers)]) in
# arrival order, and the expected sessions (start, end, events, reason, meter, passengers).
GOLDEN = {
    "complete": ([(0, 0, "pickup", 0, 1), (60, 60, "enroute", 2.5, 1), (120, 120, "dropoff", 5, 2)],
                 [(0, 120, 3, "DROPOFF", 5, 2)]),
    "timeout": ([(0, 0, "pickup", 0, 1), (100, 100, "enroute", 3, 1)], [(0, 100, 2, "GC", 3, 1)]),
    "gap": ([(0, 0, "pickup", 0, 1), (10, 10, "enroute", 1, 1), (400, 400, "enroute", 4, 1), (410, 410, "dropoff", 5, 1)],
            [(0, 10, 2, "GC", 1, 1), (400, 410, 2, "DROPOFF", 5, 1)]),
    "boundary": ([(0, 0, "pickup", 0, 1), (300, 300, "enroute", 1, 1), (601, 601, "enroute", 2, 1)],
                 [(0, 300, 2, "GC", 1, 1), (601, 601, 1, "GC", 2, 1)]),
    "whole_seconds": ([(0.9, 0.9, "pickup", 0, 1), (300.5, 300.5, "enroute", 1, 1)],
                      [(0.9, 0.9, 1, "GC", 0, 1), (300.5, 300.5, 1, "GC", 1, 1)]),
    "out_of_order": ([(50, 50, "enroute", 2, 1), (0, 51, "pickup", 0, 1), (90, 90, "dropoff", 4, 1)],
                     [(0, 90, 3, "DROPOFF", 4, 1)]),
    "no_extension": ([(100, 100, "enroute", 2, 1), (50, 390, "enroute", 1, 1), (401, 401, "enroute", 3, 1)],
                     [(50, 100, 2, "GC", 2, 1), (401, 401, 1, "GC", 3, 1)]),
    "early_dropoff": ([(0, 0, "pickup", 0, 1), (100, 100, "enroute", 6, 3), (90, 101, "dropoff", 5, 1)],
                      [(0, 100, 3, "DROPOFF", 6, 3)]),
    "straggler": ([(0, 0, "pickup", 0, 1), (60, 60, "dropoff", 3, 1), (30, 61, "enroute", 1.5, 1)],
                  [(0, 60, 2, "DROPOFF", 3, 1), (30, 30, 1, "GC", 1.5, 1)]),
    "very_late": ([(0, 1000, "enroute", 1, 1), (10, 1001, "enroute", 2, 1)],
                  [(0, 0, 1, "GC", 1, 1), (10, 10, 1, "GC", 2, 1)]),
    "tie": ([(0, 0, "pickup", 0, 1), (60, 60, "enroute", 2, 1), (60, 61, "dropoff", 2.5, 2)],
            [(0, 60, 3, "DROPOFF", 2, 1)]),
    "lone_dropoff": ([(0, 0, "dropoff", 7, 1)], [(0, 0, 1, "DROPOFF", 7, 1)]),
    "duplicates": ([(0, 0, "pickup", 0, 1), (0, 1, "pickup", 0, 1), (60, 60, "dropoff", 3, 1), (60, 61, "dropoff", 3, 1)],
                   [(0, 60, 3, "DROPOFF", 3, 1), (60, 60, 1, "DROPOFF", 3, 1)]),
    "status_case": ([(0, 0, "pickup", 0, 1), (10, 10, "DROPOFF", 1, 1)], [(0, 10, 2, "GC", 1, 1)]),
    "nulls": ([(0, 0, None, 1, 1), (10, 10, "dropoff", None, None)], [(0, 10, 2, "DROPOFF", None, None)]),
    "midnight": ([(86390, 86390, "pickup", 0, 1), (86410, 86410, "dropoff", 1, 1)], [(86390, 86410, 2, "DROPOFF", 1, 1)]),
}

SCHEMA = ("ride_id string, publish_time timestamp, arrival_seq bigint, timestamp timestamp, "
          "ride_status string, meter_reading double, passenger_count bigint")


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _golden_df(spark):
    rows, seq = [], 0
    for case, (inputs, _) in GOLDEN.items():
        for ev, pub, status, meter, pax in inputs:
            seq += 1
            rows.append((case, _at(pub), seq, _at(ev), status, None if meter is None else float(meter), pax))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("chunk_seconds", [3600, 1])
def test_golden_cases(spark, chunk_seconds):
    rule = message_rule(300, chunk_seconds=chunk_seconds)
    got = session_rows(summarize(label_sessions(_golden_df(spark), rule), rule), rule).collect()
    by_case = {}
    for r in got:
        by_case.setdefault(r["ride_id"], []).append(r)
    for case, (_, expected) in GOLDEN.items():
        rows = sorted(by_case[case], key=lambda r: (r["session_start_time"], r["number_of_ride_events"]))
        want = sorted(expected, key=lambda e: (e[0], e[2]))
        assert len(rows) == len(want), case
        for r, (start, end, n, reason, meter, pax) in zip(rows, want):
            assert r["session_start_time"] == _at(start).replace(tzinfo=None), case
            assert r["session_end_time"] == _at(end).replace(tzinfo=None), case
            assert r["number_of_ride_events"] == n, case
            assert r["session_reason"] == ("DROPOFF" if reason == "DROPOFF" else "GARBAGE_COLLECTION"), case
            assert r["total_meter_reading"] == meter and r["passenger_count"] == pax, case
            assert abs(r["journey_length_seconds"] - (end - start)) < 1e-6, case
    midnight = [r for r in got if r["ride_id"] == "midnight"][0]
    assert midnight["session_date"] == dt.date(2024, 1, 2)
    assert len({r["session_id"] for r in got}) == len(got)


def _random_rides(seed: int, n: int = 3000):
    """Made-up rides: one hot ride with most rows, bursts, silences, stragglers, repeats."""
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for ride in range(25):
        key = "hot" if ride == 0 else f"r{ride}"
        count = n // 2 if ride == 0 else n // 50
        t = rnd.uniform(0, 3600)
        for _ in range(count):
            t += rnd.choice([3, 10, 45, 200, 299, 301, 900, 7200])
            ev = t - (rnd.uniform(0, 4000) if rnd.random() < 0.05 else rnd.uniform(0, 2))
            pub = t + (rnd.uniform(0, 600) if rnd.random() < 0.05 else 0)
            status = rnd.choices(["enroute", "dropoff", "pickup", "DROPOFF", None], [80, 8, 8, 2, 2])[0]
            meter = None if rnd.random() < 0.02 else round(rnd.uniform(0, 50), 3)
            seq += 1
            rows.append((key, _at(round(pub, 6)), seq, _at(round(ev, 6)), status, meter, rnd.choice([1, 2, None])))
            if rnd.random() < 0.03:
                seq += 1
                rows.append(rows[-1][:2] + (seq,) + rows[-1][3:])
    return rows


def _model(rows, gap):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(
            {"clock": (r[1] - T0).total_seconds(), "seq": r[2], "ts": (r[3] - T0).total_seconds(),
             "status": r[4], "meter": r[5], "pax": r[6]}
        )
    from tests.model import sessions_by_walk

    for key, rs in by_key.items():
        for s in sessions_by_walk(rs, gap, lambda r: (r["clock"], r["seq"])):
            out.append((key, round(s["start"], 6), round(s["end"], 6), s["n"], s["reason"],
                        s["last"]["meter"], s["last"]["pax"]))
    return sorted(out, key=lambda x: tuple((v is None, v) for v in x))


@pytest.mark.parametrize("seed,chunk_seconds,target_rows", [(1, 3600, None), (2, 600, None), (3, 86400, None),
                                                             (4, 86400, 40), (5, 3600, 7)])
def test_matches_row_model(spark, seed, chunk_seconds, target_rows):
    rows = _random_rides(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    rule = message_rule(300).with_chunks(chunk_seconds, target_rows)
    got = session_rows(summarize(label_sessions(df, rule), rule), rule).collect()
    mine = sorted(
        [
            (r["ride_id"], round((r["session_start_time"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), 6),
             round((r["session_end_time"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), 6),
             r["number_of_ride_events"], r["session_reason"], r["total_meter_reading"], r["passenger_count"])
            for r in got
        ],
        key=lambda x: tuple((v is None, v) for v in x),
    )
    assert mine == _model(rows, 300)
    assert sum(r["number_of_ride_events"] for r in got) == len(rows)


def test_message_sessions_match_reference_sql(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ride_messages AS SELECT * FROM '{d}/ride_messages.parquet'")
    cols = ["session_id", "ride_id", "number_of_ride_events", "session_reason", "total_meter_reading", "passenger_count"]
    expected = {r[0]: r for r in con.execute(
        f"SELECT {', '.join(cols)} FROM ({oracle.BATCH_SESSIONS_FROM_MESSAGES_SQL})").fetchall()}
    got = {r[0]: tuple(r) for r in backfill.message_sessions(spark, d).select(*cols).collect()}
    assert got == expected


def test_point_sessions_match_row_model(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    pts = spark.read.parquet(f"{d}/ride_points.parquet").filter(F.col("ride_id").isNotNull()).collect()
    from tests.model import sessions_by_walk

    by_key = {}
    for r in pts:
        by_key.setdefault(r["ride_id"], []).append(
            {"clock": r["timestamp"].timestamp(), "ts": r["timestamp"].timestamp(), "status": r["ride_status"],
             "meter": r["meter_reading"], "pax": r["passenger_count"], "idx": r["point_idx"]}
        )

    def walk(r):
        return (r["clock"], r["idx"] is not None, r["idx"] or 0, r["status"] == "dropoff",
                r["meter"] is not None, r["meter"] or 0, r["pax"] is not None, r["pax"] or 0)

    want = [
        (k, s["n"], s["reason"], s["last"]["meter"], s["last"]["pax"])
        for k, rs in by_key.items()
        for s in sessions_by_walk(rs, 300, walk, last_ties="latest")
    ]
    rows = backfill.point_sessions(spark, d).collect()
    got = [(r["ride_id"], r["number_of_ride_events"], r["session_reason"], r["total_meter_reading"],
            r["passenger_count"]) for r in rows]
    assert sorted(got, key=_nulls_last) == sorted(want, key=_nulls_last)
    assert len({r["session_id"] for r in rows}) == len(rows)


def _nulls_last(x):
    return tuple((v is None, v) for v in x)


def test_points_rule_walks_terminal_last(spark):
    rule = points_rule(300)
    rows = [("a", _at(0), 1, "dropoff", 1.0, 1), ("a", _at(0), 1, "enroute", 2.0, 1)]
    df = spark.createDataFrame(rows, "ride_id string, timestamp timestamp, point_idx bigint, ride_status string, "
                                     "meter_reading double, passenger_count bigint")
    got = session_rows(summarize(label_sessions(df, rule), rule), rule).collect()
    assert [(r["number_of_ride_events"], r["session_reason"]) for r in got] == [(2, "DROPOFF")]


def test_hot_keys_get_narrow_chunks(spark):
    from sessionflow.operators.chunks import CHUNK, with_chunks

    df = spark.createDataFrame(_random_rides(6), SCHEMA)
    chunked = with_chunks(df, "ride_id", "publish_time", chunk_seconds=86400 * 30, target_rows=100)
    per_key = {r["ride_id"]: r["n"] for r in chunked.groupBy("ride_id").agg(F.countDistinct(CHUNK).alias("n")).collect()}
    assert per_key["hot"] >= 10
    assert all(n == 1 for k, n in per_key.items() if k != "hot")
    biggest = chunked.groupBy("ride_id", CHUNK).count().agg(F.max("count")).first()[0]
    assert biggest < 1500 // 4


@pytest.mark.parametrize("lookback_days", [1.0, 0.01])
def test_sessions_for_day_equal_full_backfill(spark, data_dir, lookback_days, tmp_path):
    d = os.path.join(data_dir, "sf0.01")
    day = dt.date(2026, 3, 8)
    full = backfill.point_sessions(spark, d).filter(F.col("session_date") == F.lit(day))
    one = backfill.sessions_for_day(spark, d, day=day, lookback_days=lookback_days,
                                    session_target=str(tmp_path / "t"))
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in full.collect())
    assert one.count() > 0


def test_plan_shape(spark, data_dir):
    """No Python in the batch plan, and no second shuffle of the rows by (ride, chunk)."""
    s = backfill.message_sessions(spark, os.path.join(data_dir, "sf0.001"))
    s.write.format("noop").mode("overwrite").save()
    plan = s._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "Bucketed: true" in plan
    reshuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(ride_id" in line and "_s_chunk" in line]
    assert reshuffles == []


def test_one_file_per_bucket_and_never_too_many_buckets(spark, data_dir, monkeypatch):
    written = []
    store = sessionize.materialize_bucketed

    def remember(rows, cols, buckets):
        stored = store(rows, cols, buckets)
        written.append((buckets, len(stored.inputFiles())))
        return stored

    monkeypatch.setattr(sessionize, "materialize_bucketed", remember)
    monkeypatch.setattr(sessionize, "ROWS_PER_BUCKET", 40)
    folder = os.path.join(data_dir, "sf0.001")
    before = backfill.message_sessions(spark, folder).count()
    spark.conf.set(sessionize.MAX_BUCKETS, 7)
    try:
        assert backfill.message_sessions(spark, folder).count() == before
    finally:
        spark.conf.unset(sessionize.MAX_BUCKETS)
    (many, files), (most, few) = written
    assert many > 10 and files <= many and most == 7 and few <= 7
