"""Queries without exact SQL, checked against brute-force computations."""

import calendar
import json
import math
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from sessionflow.plans import backfill, ingest, points, session_reports
from sessionflow.schemas import PAYLOAD_FIELDS


def _rank_ok(value, sorted_values, q, tol_share=0.001):
    n = len(sorted_values)
    exact = max(1, math.ceil(q * n))
    tol = max(1, tol_share * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= tol


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_journey_length_percentiles(spark, sf):
    con = duckdb.connect()
    got = session_reports.approx_journey_length_percentiles(spark, sf).collect()
    for r in got:
        vals = sorted(x[0] for x in con.execute(
            f"SELECT journey_length_seconds FROM (SELECT DISTINCT * FROM '{sf}/trip_sessions.parquet') "
            "WHERE session_reason = ?", [r["session_reason"]]).fetchall())
        assert r["sessions"] == len(vals) and r["max_seconds"] == vals[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(r[col], vals, q), (r["session_reason"], col)


def test_publish_lag_percentiles(spark, sf):
    events = ingest.parse_ride_messages(spark, sf).collect()
    lags = sorted((e["publish_time"] - e["timestamp"]).total_seconds() for e in events)
    r = ingest.approx_publish_lag_percentiles(spark, sf).first()
    assert r["messages"] == len(lags)
    assert abs(r["min_lag"] - lags[0]) < 1e-6 and abs(r["max_lag"] - lags[-1]) < 1e-6
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
        assert any(abs(r[col] - v) < 1e-6 for v in lags)
        assert _rank_ok(min(lags, key=lambda v: abs(v - r[col])), lags, q), col


def test_gap_quantiles(spark, sf):
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH w AS (SELECT epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY ride_id ORDER BY
          "timestamp", point_idx NULLS FIRST, coalesce(ride_status = 'dropoff', false), meter_reading NULLS FIRST,
          passenger_count NULLS FIRST) AS d FROM '{sf}/ride_points.parquet' WHERE ride_id IS NOT NULL)
        SELECT d / 1e6 FROM w WHERE d IS NOT NULL""").fetchall()
    iv = sorted(x[0] for x in rows)
    r = points.gap_tuning_quantiles(spark, sf).first()
    assert r["intervals"] == len(iv)
    assert r["over_300"] == sum(1 for v in iv if v > 300) and r["over_43200"] == sum(1 for v in iv if v > 43200)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
        assert _rank_ok(r[col], iv, q), col


def test_distinct_rides_within_five_percent(spark, sf):
    con = duckdb.connect()
    exact = dict(con.execute(f"""SELECT CAST(timezone('UTC', "timestamp") AS DATE), count(DISTINCT ride_id)
        FROM '{sf}/ride_points.parquet' GROUP BY 1""").fetchall())
    for r in points.approx_distinct_rides_per_day(spark, sf).collect():
        assert abs(r["approx_rides"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]


def test_extra_key_inventory(spark, data_dir):
    d = os.path.join(data_dir, "odd")

    class Pairs(list):
        pass

    def reject(_):
        raise ValueError

    expected = {}
    for v in pq.read_table(f"{d}/ride_messages.parquet").column("value").to_pylist():
        try:
            doc = json.loads(v, object_pairs_hook=Pairs, parse_constant=reject)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, Pairs) or len({k for k, _ in doc}) != len(doc):
            continue

        def plain(o):
            return {k: plain(x) for k, x in o} if isinstance(o, Pairs) else o

        for k, x in doc:
            if k not in PAYLOAD_FIELDS:
                n, m = expected.get(k, (0, 0))
                expected[k] = (n + 1, max(m, len(json.dumps(plain(x), separators=(",", ":"), ensure_ascii=False))))
    got = {r["key_name"]: (r["messages"], r["max_value_chars"]) for r in ingest.extra_key_inventory(spark, d).collect()}
    assert got == expected


def test_attribute_time_check_classes(spark, sf):
    rows = ingest.decode_messages(ingest.tables.ride_messages(spark, sf)).filter("reason IS NULL").select(
        "attr_ts", "timestamp_text", "timestamp").collect()
    got = {r["attr_class"]: r["messages"] for r in ingest.attribute_time_check(spark, sf).collect()}
    assert sum(got.values()) == len(rows)
    assert got.get("missing", 0) == sum(1 for r in rows if r["attr_ts"] is None)
    assert got.get("same_text", 0) == sum(1 for r in rows if r["attr_ts"] is not None and r["attr_ts"] == r["timestamp_text"])


def test_forecast_beats_majority_on_held_out(spark, sf):
    rows = session_reports.session_end_forecast(spark, sf).collect()
    test_n = sum(r["test_sessions"] for r in rows)
    correct = sum(r["test_correct"] for r in rows)
    train_n = sum(r["train_sessions"] for r in rows)
    dropoff_share = sum(r["train_sessions"] * (r["dropoff_rate"] or 0) for r in rows) / train_n
    assert test_n > 0 and correct / test_n >= max(dropoff_share, 1 - dropoff_share) - 0.02


def test_session_tables_agree(spark, sf):
    """Every raw event lands in exactly one backfilled session."""
    rec = backfill.raw_vs_session_reconciliation(spark, sf).collect()
    assert all(r["matched"] for r in rec if r["ride_id"] is not None)


def test_ride_latest_position_is_last_in_walk(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    expected = dict(con.execute(f"""SELECT ride_id, max(epoch_us("timestamp")) FROM '{d}/ride_points.parquet'
        WHERE ride_id IS NOT NULL GROUP BY ride_id""").fetchall())
    counts = dict(con.execute(f"""SELECT ride_id, count(*) FROM '{d}/ride_points.parquet'
        WHERE ride_id IS NOT NULL GROUP BY ride_id""").fetchall())
    got = points.ride_latest_position(spark, d).collect()
    assert len(got) == len(expected)
    for r in got:
        t = r["last_time"]
        micros = calendar.timegm(t.timetuple()) * 1_000_000 + t.microsecond
        assert micros == expected[r["ride_id"]]
        assert r["events"] == counts[r["ride_id"]]


def test_idle_time_between_sessions(spark, sf):
    con = duckdb.connect()
    from sessionflow.plans import oracle

    con.execute(f"CREATE VIEW ride_messages AS SELECT * FROM '{sf}/ride_messages.parquet'")
    rows = con.execute(
        "WITH s AS (" + oracle._session_summary_sql() + """ SELECT * FROM summary)
        SELECT (epoch_us(b.start_ts) - epoch_us(a.end_ts)) / 1e6 FROM s a JOIN s b
        ON a.ride_id = b.ride_id AND b.seq = a.seq + 1""").fetchall()
    idle = sorted(r[0] for r in rows)
    r = backfill.idle_time_between_sessions(spark, sf).first()
    assert r["pairs"] == len(idle)
    assert r["overlapping_pairs"] == sum(1 for v in idle if v < 0)
    assert r["within_hour_pairs"] == sum(1 for v in idle if 0 <= v <= 3600)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert _rank_ok(min(idle, key=lambda v: abs(v - r[col])), idle, q), col
