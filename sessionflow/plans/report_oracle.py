"""Reference SQL (DuckDB dialect) for the reports over stored tables.

Each statement runs over the Parquet tables registered as views under their
table names (trip_sessions, ride_points, ...). Times are UTC.
"""

DISTINCT_SESSIONS = "(SELECT DISTINCT * FROM trip_sessions)"


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


DAILY_SESSION_REPORT_SQL = f"""
SELECT {_utc_date('session_end_time')} AS session_date, session_reason,
  count(*) AS sessions, sum(number_of_ride_events) AS events,
  avg(journey_length_seconds) AS mean_journey_seconds, sum(total_meter_reading) AS meter_total,
  count(*) FILTER (WHERE journey_length_seconds = 0) AS zero_length_sessions,
  avg(passenger_count) AS mean_passengers
FROM {DISTINCT_SESSIONS} GROUP BY ALL
"""

DAILY_SPEED_STATS_SQL = f"""
WITH s AS (
  SELECT {_utc_date('session_end_time')} AS session_date,
    CASE WHEN journey_length_seconds <> 0 THEN total_meter_reading / journey_length_seconds END AS speed
  FROM {DISTINCT_SESSIONS}
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE speed IS NULL) AS null_speed_sessions,
  count(speed) AS speed_count, sum(speed) AS speed_sum, min(speed) AS speed_min, max(speed) AS speed_max,
  sum(speed) / nullif(count(speed), 0) AS speed_mean
FROM s GROUP BY session_date
"""

HOURLY_DEMAND_SQL = f"""
SELECT CAST(hour(timezone('UTC', session_start_time)) AS INTEGER) AS start_hour, count(*) AS trips,
  avg(passenger_count) AS mean_passengers, avg(journey_length_seconds) AS mean_journey_seconds,
  sum(total_meter_reading) AS meter_total
FROM {DISTINCT_SESSIONS} WHERE session_reason = 'DROPOFF' GROUP BY ALL
"""

PASSENGER_MIX_SQL = f"""
SELECT passenger_count, count(*) AS sessions,
  count(*) / sum(count(*)) OVER () AS share,
  count(*) FILTER (WHERE session_reason = 'DROPOFF') / count(*) AS dropoff_share
FROM {DISTINCT_SESSIONS} GROUP BY passenger_count
"""

LONGEST_SESSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY journey_length_seconds DESC, session_id) AS INTEGER) AS position,
  session_id, ride_id, journey_length_seconds, number_of_ride_events, session_reason, session_start_time
FROM {DISTINCT_SESSIONS}
ORDER BY journey_length_seconds DESC, session_id LIMIT 100
"""

ZERO_LENGTH_SESSION_SHARE_SQL = f"""
SELECT {_utc_date('session_end_time')} AS session_date, count(*) AS sessions,
  count(*) FILTER (WHERE journey_length_seconds = 0) AS zero_length,
  count(*) FILTER (WHERE journey_length_seconds = 0 AND session_reason = 'DROPOFF') AS zero_length_dropoff,
  count(*) FILTER (WHERE journey_length_seconds = 0) / count(*) AS zero_length_share
FROM {DISTINCT_SESSIONS} GROUP BY ALL
"""

RIDE_SESSION_HISTORY_SQL = f"""
SELECT ride_id, count(*) AS sessions,
  count(*) FILTER (WHERE session_reason = 'DROPOFF') AS dropoff_sessions,
  count(*) FILTER (WHERE session_reason = 'GARBAGE_COLLECTION') AS gc_sessions,
  sum(number_of_ride_events) AS events, min(session_start_time) AS first_start, max(session_end_time) AS last_end
FROM {DISTINCT_SESSIONS} GROUP BY ride_id
"""

SESSIONS_PER_RIDE_HISTOGRAM_SQL = f"""
WITH r AS (
  SELECT ride_id, count(*) AS n, bool_or(session_reason = 'DROPOFF') AS has_dropoff
  FROM {DISTINCT_SESSIONS} WHERE ride_id IS NOT NULL GROUP BY ride_id
)
SELECT n AS sessions_per_ride, count(*) AS rides, count(*) FILTER (WHERE NOT has_dropoff) AS rides_without_dropoff
FROM r GROUP BY n
"""

SESSIONS_CROSSING_MIDNIGHT_SQL = f"""
SELECT session_id, ride_id, {_utc_date('session_start_time')} AS start_date,
  {_utc_date('session_end_time')} AS session_date, journey_length_seconds
FROM {DISTINCT_SESSIONS}
WHERE {_utc_date('session_start_time')} < {_utc_date('session_end_time')}
"""

SESSION_TABLE_DUPLICATES_SQL = f"""
SELECT session_id, count(*) AS copies, any_value(ride_id) AS ride_id,
  {_utc_date('max(session_end_time)')} AS session_date
FROM trip_sessions GROUP BY session_id HAVING count(*) > 1
"""

APPROX_JOURNEY_LENGTH_PERCENTILES_EXACT_SQL = f"""
SELECT session_reason, count(*) AS sessions, max(journey_length_seconds) AS max_seconds,
  quantile_disc(journey_length_seconds, 0.5) AS p50, quantile_disc(journey_length_seconds, 0.9) AS p90,
  quantile_disc(journey_length_seconds, 0.99) AS p99
FROM {DISTINCT_SESSIONS} GROUP BY session_reason
"""

EVENTS_BY_STATUS_PER_DAY_SQL = f"""
SELECT {_utc_date('"timestamp"')} AS event_date, ride_status, count(*) AS events, count(DISTINCT ride_id) AS rides
FROM ride_points GROUP BY ALL
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT ride_id, point_idx, latitude, longitude, "timestamp", meter_reading, meter_increment, ride_status,
  passenger_count, count(*) AS copies
FROM ride_points GROUP BY ALL HAVING count(*) > 1
"""

COLUMN_NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE ride_id IS NULL) AS ride_id,
    count(*) FILTER (WHERE point_idx IS NULL) AS point_idx,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
    count(*) FILTER (WHERE meter_reading IS NULL) AS meter_reading,
    count(*) FILTER (WHERE meter_increment IS NULL) AS meter_increment,
    count(*) FILTER (WHERE ride_status IS NULL) AS ride_status,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count
  FROM ride_points
)
SELECT column_name, n AS "rows", null_rows, null_rows / n AS null_share
FROM c UNPIVOT (null_rows FOR column_name IN (ride_id, point_idx, latitude, longitude, "timestamp",
  meter_reading, meter_increment, ride_status, passenger_count))
"""

CONCURRENT_SESSIONS_PER_HOUR_SQL = f"""
WITH s AS {DISTINCT_SESSIONS},
b AS (
  SELECT date_trunc('hour', timezone('UTC', min(session_start_time))) AS lo,
    date_trunc('hour', timezone('UTC', max(session_end_time))) AS hi FROM s
),
h AS (SELECT timezone('UTC', unnest(generate_series(lo, hi, INTERVAL 1 HOUR))) AS hour_start FROM b)
SELECT h.hour_start, count(s.session_id) AS active_sessions, count(DISTINCT s.ride_id) AS active_rides,
  count(s.session_id) FILTER (WHERE s.session_start_time >= h.hour_start
    AND s.session_start_time < h.hour_start + INTERVAL 1 HOUR) AS started_sessions
FROM h LEFT JOIN s ON s.session_start_time < h.hour_start + INTERVAL 1 HOUR AND s.session_end_time >= h.hour_start
GROUP BY h.hour_start
"""

_SESSION_COLS = ("ride_id, session_id, total_meter_reading, passenger_count, journey_length_seconds, "
                 "number_of_ride_events, session_reason, session_start_time, session_end_time")

APPEND_SESSIONS_BY_DAY_SQL = f"""
SELECT {_SESSION_COLS}, {_utc_date('session_end_time')} AS session_date
FROM (SELECT * FROM trip_sessions UNION ALL SELECT * FROM session_appends)
"""

MERGE_SESSION_BATCH_SQL = f"""
SELECT {_SESSION_COLS}, {_utc_date('session_end_time')} AS session_date
FROM (
  SELECT * FROM trip_sessions
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM session_appends)
  WHERE session_id NOT IN (SELECT session_id FROM trip_sessions WHERE session_id IS NOT NULL)
)
"""

DEDUPE_SESSION_TABLE_SQL = f"""
SELECT session_id, ride_id, total_meter_reading, passenger_count, journey_length_seconds, number_of_ride_events,
  session_reason, session_start_time, session_end_time, {_utc_date('session_end_time')} AS session_date
FROM {DISTINCT_SESSIONS}
"""

COMPACT_SESSION_PARTITIONS_SQL = f"""
SELECT {_SESSION_COLS}, {_utc_date('session_end_time')} AS session_date FROM trip_sessions
"""

# The stored-event walk, then (among rows tied in it, where any may be
# reported) latitude, longitude and status, nulls lowest.
_POINTS_WALK = ("(epoch_us(\"timestamp\"), point_idx IS NOT NULL, coalesce(point_idx, 0), "
                "coalesce(ride_status = 'dropoff', false), meter_reading IS NOT NULL, coalesce(meter_reading, 0), "
                "passenger_count IS NOT NULL, coalesce(passenger_count, 0), latitude IS NOT NULL, "
                "coalesce(latitude, 0), longitude IS NOT NULL, coalesce(longitude, 0), ride_status IS NOT NULL, "
                "coalesce(ride_status, ''))")

RIDE_LATEST_POSITION_SQL = f"""
WITH last AS (
  SELECT ride_id, arg_max({{'t': "timestamp", 'p': point_idx, 'lat': latitude, 'lon': longitude,
    's': ride_status, 'm': meter_reading}}, {_POINTS_WALK}) AS r, count(*) AS events
  FROM ride_points WHERE ride_id IS NOT NULL GROUP BY ride_id
)
SELECT ride_id, r.t AS last_time, r.p AS point_idx, r.lat AS latitude, r.lon AS longitude, r.s AS ride_status,
  r.m AS meter_reading, events
FROM last
"""
