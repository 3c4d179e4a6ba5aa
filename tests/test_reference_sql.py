"""Compare jobs with the reference SQL in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from sessionflow.plans import backfill, fleet, ingest, oracle, points, report_oracle, session_reports, trip_sql, trips

TABLES = ("ride_messages", "ride_points", "trip_sessions", "session_appends", "events")

CASES = {
    "purchase_journeys": (trips.purchase_journeys, trip_sql.PURCHASE_JOURNEYS_SQL),
    "stitch_split_sessions": (trips.stitch_split_sessions, trip_sql.STITCH_SPLIT_SESSIONS_SQL),
    "trip_distance_vs_meter": (trips.trip_distance_vs_meter, trip_sql.TRIP_DISTANCE_VS_METER_SQL),
    "trip_flows_between_areas": (trips.trip_flows_between_areas, trip_sql.TRIP_FLOWS_BETWEEN_AREAS_SQL),
    "traffic_speed_by_area": (fleet.traffic_speed_by_area, trip_sql.TRAFFIC_SPEED_BY_AREA_SQL),
    "next_pickup_near_dropoff": (fleet.next_pickup_near_dropoff, trip_sql.NEXT_PICKUP_NEAR_DROPOFF_SQL),
    "daily_session_report": (session_reports.daily_session_report, report_oracle.DAILY_SESSION_REPORT_SQL),
    "daily_speed_stats": (session_reports.daily_speed_stats, report_oracle.DAILY_SPEED_STATS_SQL),
    "hourly_demand": (session_reports.hourly_demand, report_oracle.HOURLY_DEMAND_SQL),
    "passenger_mix": (session_reports.passenger_mix, report_oracle.PASSENGER_MIX_SQL),
    "longest_sessions": (session_reports.longest_sessions, report_oracle.LONGEST_SESSIONS_SQL),
    "zero_length_session_share": (session_reports.zero_length_session_share, report_oracle.ZERO_LENGTH_SESSION_SHARE_SQL),
    "ride_session_history": (session_reports.ride_session_history, report_oracle.RIDE_SESSION_HISTORY_SQL),
    "sessions_per_ride_histogram": (session_reports.sessions_per_ride_histogram, report_oracle.SESSIONS_PER_RIDE_HISTOGRAM_SQL),
    "sessions_crossing_midnight": (session_reports.sessions_crossing_midnight, report_oracle.SESSIONS_CROSSING_MIDNIGHT_SQL),
    "session_table_duplicates": (session_reports.session_table_duplicates, report_oracle.SESSION_TABLE_DUPLICATES_SQL),
    "events_by_status_per_day": (points.events_by_status_per_day, report_oracle.EVENTS_BY_STATUS_PER_DAY_SQL),
    "raw_duplicate_rows": (points.raw_duplicate_rows, report_oracle.RAW_DUPLICATE_ROWS_SQL),
    "column_null_profile": (points.column_null_profile, report_oracle.COLUMN_NULL_PROFILE_SQL),
    "meter_regressions": (points.meter_regressions, oracle.METER_REGRESSIONS_SQL),
    "status_value_inventory": (ingest.status_value_inventory, oracle.STATUS_VALUE_INVENTORY_SQL),
    "terminal_events_per_ride": (ingest.terminal_events_per_ride, oracle.TERMINAL_EVENTS_PER_RIDE_SQL),
    "point_idx_gaps": (ingest.point_idx_gaps, oracle.POINT_IDX_GAPS_SQL),
    "late_messages_by_hour": (ingest.late_messages_by_hour, oracle.LATE_MESSAGES_BY_HOUR_SQL),
    "reject_reasons_by_hour": (ingest.reject_reasons_by_hour, oracle.REJECT_REASONS_BY_HOUR_SQL),
    "redelivery_audit": (ingest.redelivery_audit, oracle.REDELIVERY_AUDIT_SQL),
    "top_rides_by_events": (ingest.top_rides_by_events, oracle.TOP_RIDES_BY_EVENTS_SQL),
    "label_events_with_sessions": (backfill.label_events_with_sessions, oracle.LABEL_EVENTS_WITH_SESSIONS_SQL),
    "session_deadlines": (backfill.session_deadlines, oracle.SESSION_DEADLINES_SQL),
    "session_speeds": (backfill.session_speeds, oracle.SESSION_SPEEDS_SQL),
    "speed_distribution": (backfill.speed_distribution, oracle.SPEED_DISTRIBUTION_SQL),
    "session_first_last_events": (backfill.session_first_last_events, oracle.SESSION_FIRST_LAST_EVENTS_SQL),
    "session_counts_by_clock": (backfill.session_counts_by_clock, oracle.SESSION_COUNTS_BY_CLOCK_SQL),
    "late_reopened_sessions": (backfill.late_reopened_sessions, oracle.LATE_REOPENED_SESSIONS_SQL),
    "backfill_sessions_from_points": (backfill.point_sessions, oracle.BACKFILL_SESSIONS_FROM_POINTS_SQL),
    "session_counts_by_gap": (backfill.session_counts_by_gap, oracle.SESSION_COUNTS_BY_GAP_SQL),
    "raw_vs_session_reconciliation": (backfill.raw_vs_session_reconciliation, oracle.RAW_VS_SESSION_RECONCILIATION_SQL),
    "batch_sessions_from_messages": (backfill.message_sessions, oracle.BATCH_SESSIONS_FROM_MESSAGES_SQL),
    "parse_ride_messages": (ingest.parse_ride_messages, oracle.PARSE_RIDE_MESSAGES_SQL),
    "parse_event_timestamps": (ingest.parse_event_timestamps, oracle.PARSE_EVENT_TIMESTAMPS_SQL),
    "quarantine_bad_messages": (ingest.quarantine_bad_messages, oracle.QUARANTINE_BAD_MESSAGES_SQL),
    "append_raw_events_by_day": (ingest.append_raw_events_by_day, oracle.RAW_EVENT_ROWS_SQL),
    "open_sessions_at_end": (backfill.open_sessions_at_end, oracle.OPEN_SESSIONS_AT_END_SQL),
    "run_metrics": (backfill.run_metrics, oracle.RUN_METRICS_SQL),
    "sessions_for_day": (backfill.sessions_for_day, oracle.SESSIONS_FOR_DAY_SQL),
    "attribute_time_check": (ingest.attribute_time_check, oracle.ATTRIBUTE_TIME_CHECK_SQL),
    "session_opening_status": (backfill.session_opening_status, oracle.SESSION_OPENING_STATUS_SQL),
    "extra_key_inventory": (ingest.extra_key_inventory, oracle.EXTRA_KEY_INVENTORY_SQL),
    "ride_latest_position": (points.ride_latest_position, report_oracle.RIDE_LATEST_POSITION_SQL),
    "concurrent_sessions_per_hour": (session_reports.concurrent_sessions_per_hour,
                                     report_oracle.CONCURRENT_SESSIONS_PER_HOUR_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, str(v))


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, folder, t)}.parquet'")
            cons[folder] = con
        return cons[folder]

    return get


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_matches_sql(spark, duck, data_dir, name, folder):
    fn, sql = CASES[name]
    got = fn(spark, os.path.join(data_dir, folder))
    res = duck(folder).execute(sql)
    cols = [c[0] for c in res.description]
    expected = res.fetchall()
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(expected)
