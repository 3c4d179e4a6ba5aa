"""Reference SQL (DuckDB dialect) stating what several jobs return.

The tests run each statement over the same Parquet tables, registered as views
under their table names, and compare the rows with the Spark job. The SQL is a
specification, written for clarity over one machine, not for scale.
"""

from pathlib import Path

_HERE = Path(__file__).parent

DECODED_MESSAGES_SQL = (_HERE / "decoded_messages.sql").read_text()


def _with_decoded(body: str) -> str:
    return f"WITH decoded AS (\n{DECODED_MESSAGES_SQL}\n),\n{body}"


def _uuid(expr: str) -> str:
    h = f"md5({expr})"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


def labeled_messages_sql(gap_seconds: int = 300, clock: str = "publish_time") -> str:
    """CTEs ``accepted`` and ``labeled``: accepted messages with session ``seq``."""
    order = "publish_time, arrival_seq" if clock == "publish_time" else '"timestamp", publish_time, arrival_seq'
    gap_us = int(gap_seconds) * 1_000_000
    return f"""accepted AS (
  SELECT arrival_seq, message_id, publish_time, ride_id, point_idx, latitude, longitude, "timestamp",
    meter_reading, meter_increment, ride_status, passenger_count, {clock} AS clock
  FROM decoded WHERE reason IS NULL
), legs AS (
  SELECT *, coalesce(count(*) FILTER (WHERE ride_status = 'dropoff') OVER (
    PARTITION BY ride_id ORDER BY {order}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS leg
  FROM accepted
), marked AS (
  SELECT *, max("timestamp") OVER (PARTITION BY ride_id, leg ORDER BY {order}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM legs
), opened AS (
  SELECT *, CASE WHEN prev_max IS NOT NULL AND epoch_us(clock) <=
    (epoch_us(prev_max) - epoch_us(prev_max) % 1000000) + {gap_us} THEN 0 ELSE 1 END AS opens
  FROM marked
), labeled AS (
  SELECT *, sum(opens) OVER (PARTITION BY ride_id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS seq
  FROM opened
)"""


def message_sessions_sql(gap_seconds: int = 300, clock: str = "publish_time") -> str:
    """Sessions of accepted messages (the session table's columns)."""
    order = "publish_time, arrival_seq" if clock == "publish_time" else '"timestamp", publish_time, arrival_seq'
    body = labeled_messages_sql(gap_seconds, clock) + f""",
sessions AS (
  SELECT ride_id,
    {_uuid("ride_id || '/' || epoch_us(first(publish_time ORDER BY " + order + ")) || '/' || first(arrival_seq ORDER BY " + order + ")")} AS session_id,
    first(meter_reading ORDER BY "timestamp" DESC, {order}) AS total_meter_reading,
    first(passenger_count ORDER BY "timestamp" DESC, {order}) AS passenger_count,
    (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS journey_length_seconds,
    count(*) AS number_of_ride_events,
    CASE WHEN bool_or(ride_status = 'dropoff') THEN 'DROPOFF' ELSE 'GARBAGE_COLLECTION' END AS session_reason,
    min("timestamp") AS session_start_time,
    max("timestamp") AS session_end_time,
    CAST(timezone('UTC', max("timestamp")) AS DATE) AS session_date
  FROM labeled GROUP BY ride_id, seq
)"""
    return _with_decoded(body) + "\nSELECT * FROM sessions"


BATCH_SESSIONS_FROM_MESSAGES_SQL = message_sessions_sql(300)

CLASSIFY_RIDE_MESSAGES_SQL = _with_decoded("x AS (SELECT 1)\nSELECT arrival_seq, message_id, reason FROM decoded")

PARSE_RIDE_MESSAGES_SQL = _with_decoded(
    """x AS (SELECT 1)
SELECT arrival_seq, message_id, publish_time, ride_id, point_idx, latitude, longitude, "timestamp",
  meter_reading, meter_increment, ride_status, passenger_count
FROM decoded WHERE reason IS NULL"""
)

QUARANTINE_BAD_MESSAGES_SQL = _with_decoded(
    "x AS (SELECT 1)\nSELECT arrival_seq, message_id, publish_time, value, reason FROM decoded WHERE reason IS NOT NULL"
)


def _accepted_body(extra: str) -> str:
    return _with_decoded(
        "accepted AS (SELECT * FROM decoded WHERE reason IS NULL)" + (",\n" + extra if extra else "")
    )


STATUS_VALUE_INVENTORY_SQL = _accepted_body("") + """
SELECT ride_status, count(*) AS messages, count(DISTINCT ride_id) AS rides,
  coalesce(ride_status = 'dropoff', false) AS is_terminal
FROM accepted GROUP BY ride_status"""

TERMINAL_EVENTS_PER_RIDE_SQL = _accepted_body("") + """
SELECT ride_id, count(*) AS events,
  count(*) FILTER (WHERE ride_status = 'dropoff') AS dropoff_events,
  count(*) FILTER (WHERE ride_status <> 'dropoff' AND lower(trim(ride_status)) = 'dropoff') AS near_dropoff_events,
  min("timestamp") AS first_event_time, max("timestamp") AS last_event_time
FROM accepted GROUP BY ride_id"""

POINT_IDX_GAPS_SQL = _accepted_body("") + """
SELECT ride_id, count(*) AS messages,
  CASE WHEN count(point_idx) > 0 THEN count(DISTINCT point_idx) END AS distinct_points,
  min(point_idx) AS min_point_idx, max(point_idx) AS max_point_idx,
  CASE WHEN count(point_idx) > 0 THEN max(point_idx) - min(point_idx) + 1 - count(DISTINCT point_idx) END AS missing_points,
  count(point_idx) - count(DISTINCT point_idx) AS repeated_points
FROM accepted GROUP BY ride_id"""

LATE_MESSAGES_BY_HOUR_SQL = _accepted_body("") + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', publish_time))) AS publish_hour, count(*) AS messages,
  count(*) FILTER (WHERE epoch_us(publish_time) > epoch_us("timestamp") + 60000000) AS late_messages,
  max((epoch_us(publish_time) - epoch_us("timestamp")) / 1e6) AS max_lag_seconds
FROM accepted GROUP BY ALL"""

REJECT_REASONS_BY_HOUR_SQL = _with_decoded("""h AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', publish_time))) AS publish_hour, reason FROM decoded
)""") + """
SELECT publish_hour, reason, count(*) AS messages,
  count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY publish_hour) AS total FROM h)
WHERE reason IS NOT NULL GROUP BY publish_hour, reason"""

REDELIVERY_AUDIT_SQL = """
SELECT message_id, count(*) AS deliveries, min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq,
  count(DISTINCT (publish_time, attr_ts, value)) = 1 AS same_content
FROM ride_messages GROUP BY message_id HAVING count(*) > 1"""

TOP_RIDES_BY_EVENTS_SQL = _accepted_body("") + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ride_id) AS INTEGER) AS position, ride_id,
  count(*) AS events, count(*) / sum(count(*)) OVER () AS share,
  count(*) FILTER (WHERE ride_status = 'dropoff') AS dropoff_events
FROM accepted GROUP BY ride_id ORDER BY events DESC, ride_id LIMIT 20"""


def _labeled(gap_seconds: int = 300, clock: str = "publish_time") -> str:
    return _with_decoded(labeled_messages_sql(gap_seconds, clock))


def _session_summary_sql(gap_seconds: int = 300) -> str:
    return _labeled(gap_seconds) + """,
summary AS (
  SELECT ride_id, seq, min(arrival_seq) FILTER (WHERE opens = 1) AS opening_arrival_seq,
    count(*) AS n, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
    bool_or(ride_status = 'dropoff') AS dropoff,
    first(meter_reading ORDER BY "timestamp" DESC, publish_time, arrival_seq) AS total_meter_reading,
    first(arrival_seq ORDER BY "timestamp", publish_time, arrival_seq) AS first_arrival_seq,
    first(arrival_seq ORDER BY "timestamp" DESC, publish_time, arrival_seq) AS last_arrival_seq
  FROM labeled GROUP BY ride_id, seq
)"""


LABEL_EVENTS_WITH_SESSIONS_SQL = _labeled() + """
SELECT arrival_seq, ride_id, "timestamp", seq AS session_seq,
  CASE WHEN bool_or(ride_status = 'dropoff') OVER (PARTITION BY ride_id, seq) THEN 'DROPOFF'
       ELSE 'GARBAGE_COLLECTION' END AS session_reason
FROM labeled"""

SESSION_DEADLINES_SQL = _labeled() + """,
run AS (
  SELECT *, max("timestamp") OVER (PARTITION BY ride_id, seq ORDER BY publish_time, arrival_seq
    ROWS UNBOUNDED PRECEDING) AS running_max_time
  FROM labeled
)
SELECT arrival_seq, ride_id, running_max_time,
  CASE WHEN ride_status = 'dropoff' THEN NULL
       ELSE make_timestamptz(epoch_us(running_max_time) - epoch_us(running_max_time) % 1000000 + 300000000) END AS deadline,
  opens = 1 AS opens
FROM run"""

SESSION_SPEEDS_SQL = _session_summary_sql() + """
SELECT opening_arrival_seq, ride_id, total_meter_reading,
  (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS journey_length_seconds,
  CASE WHEN epoch_us(end_ts) <> epoch_us(start_ts)
    THEN total_meter_reading / ((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) END AS speed
FROM summary"""

SPEED_DISTRIBUTION_SQL = _session_summary_sql() + """,
sp AS (
  SELECT CASE WHEN epoch_us(end_ts) <> epoch_us(start_ts)
    THEN total_meter_reading / ((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) END AS speed FROM summary
)
SELECT count(*) AS sessions, count(*) FILTER (WHERE speed IS NULL) AS null_speed_sessions,
  count(speed) AS speed_count, sum(speed) AS speed_sum, min(speed) AS speed_min, max(speed) AS speed_max,
  sum(speed) / nullif(count(speed), 0) AS speed_mean
FROM sp"""

SESSION_COUNTS_BY_CLOCK_SQL = (
    "WITH p AS (" + message_sessions_sql(300, "publish_time") + "), e AS ("
    + message_sessions_sql(300, "timestamp") + """)
SELECT 'publish' AS clock, count(*) AS sessions, count(*) FILTER (WHERE session_reason = 'DROPOFF') AS dropoff_sessions,
  count(*) FILTER (WHERE session_reason = 'GARBAGE_COLLECTION') AS gc_sessions,
  count(*) FILTER (WHERE number_of_ride_events = 1) AS single_event_sessions, sum(number_of_ride_events) AS events
FROM p
UNION ALL
SELECT 'event', count(*), count(*) FILTER (WHERE session_reason = 'DROPOFF'),
  count(*) FILTER (WHERE session_reason = 'GARBAGE_COLLECTION'),
  count(*) FILTER (WHERE number_of_ride_events = 1), sum(number_of_ride_events)
FROM e"""
)

LATE_REOPENED_SESSIONS_SQL = _session_summary_sql() + """
SELECT s.ride_id, s.start_ts AS session_start_time, s.end_ts AS session_end_time, s.n AS number_of_ride_events,
  CASE WHEN s.dropoff THEN 'DROPOFF' ELSE 'GARBAGE_COLLECTION' END AS session_reason, count(*) AS overlapped_sessions
FROM summary s JOIN summary e ON e.ride_id = s.ride_id AND e.seq < s.seq AND e.end_ts >= s.start_ts
GROUP BY s.ride_id, s.seq, s.start_ts, s.end_ts, s.n, s.dropoff"""

SESSION_FIRST_LAST_EVENTS_SQL = _labeled() + """
SELECT min(arrival_seq) FILTER (WHERE opens = 1) AS opening_arrival_seq, ride_id,
  first(arrival_seq ORDER BY "timestamp", publish_time, arrival_seq) AS first_arrival_seq,
  first(arrival_seq ORDER BY "timestamp" DESC, publish_time, arrival_seq) AS last_arrival_seq,
  first(ride_status ORDER BY "timestamp", publish_time, arrival_seq) AS first_status,
  first(ride_status ORDER BY "timestamp" DESC, publish_time, arrival_seq) AS last_status,
  first(latitude ORDER BY "timestamp", publish_time, arrival_seq) AS first_latitude,
  first(longitude ORDER BY "timestamp", publish_time, arrival_seq) AS first_longitude,
  first(latitude ORDER BY "timestamp" DESC, publish_time, arrival_seq) AS last_latitude,
  first(longitude ORDER BY "timestamp" DESC, publish_time, arrival_seq) AS last_longitude
FROM labeled GROUP BY ride_id, seq"""


def point_sessions_sql(gap_seconds: int = 300) -> str:
    """Sessions of ride_points (event time as the only clock), session table columns."""
    gap_us = int(gap_seconds) * 1_000_000
    order = ('"timestamp", point_idx NULLS FIRST, coalesce(ride_status = \'dropoff\', false), '
             "meter_reading NULLS FIRST, passenger_count NULLS FIRST")
    return f"""WITH pts AS (SELECT * FROM ride_points WHERE ride_id IS NOT NULL),
walk AS (
  SELECT *, lag("timestamp") OVER w AS prev_ts, lag(ride_status) OVER w AS prev_status FROM pts
  WINDOW w AS (PARTITION BY ride_id ORDER BY {order})
), opened AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR prev_status = 'dropoff'
    OR epoch_us("timestamp") > epoch_us(prev_ts) - epoch_us(prev_ts) % 1000000 + {gap_us} THEN 1 ELSE 0 END AS opens
  FROM walk
), labeled AS (
  SELECT *, sum(opens) OVER (PARTITION BY ride_id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS seq FROM opened
)
SELECT ride_id,
  {_uuid("ride_id || '/' || epoch_us(min(\"timestamp\")) || '/' || row_number() OVER (PARTITION BY ride_id, min(\"timestamp\") ORDER BY seq)")} AS session_id,
  last(meter_reading ORDER BY {order}) AS total_meter_reading,
  last(passenger_count ORDER BY {order}) AS passenger_count,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS journey_length_seconds,
  count(*) AS number_of_ride_events,
  CASE WHEN bool_or(ride_status = 'dropoff') THEN 'DROPOFF' ELSE 'GARBAGE_COLLECTION' END AS session_reason,
  min("timestamp") AS session_start_time, max("timestamp") AS session_end_time,
  CAST(timezone('UTC', max("timestamp")) AS DATE) AS session_date
FROM labeled GROUP BY ride_id, seq"""


BACKFILL_SESSIONS_FROM_POINTS_SQL = point_sessions_sql(300)

SESSION_COUNTS_BY_GAP_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({g} AS BIGINT) AS gap_seconds, count(*) AS sessions,
  count(*) FILTER (WHERE session_reason = 'DROPOFF') AS dropoff_sessions,
  count(*) FILTER (WHERE session_reason = 'GARBAGE_COLLECTION') AS gc_sessions,
  count(*) FILTER (WHERE number_of_ride_events = 1) AS single_event_sessions,
  sum(number_of_ride_events) AS events
FROM ({point_sessions_sql(g)})"""
    for g in (60, 300, 900, 3600, 43200)
)

RAW_VS_SESSION_RECONCILIATION_SQL = f"""WITH s AS ({point_sessions_sql(300)}),
raw AS (SELECT ride_id, count(*) AS raw_events FROM ride_points GROUP BY ride_id),
ses AS (SELECT ride_id, sum(number_of_ride_events) AS session_events, count(*) AS sessions,
  count(*) FILTER (WHERE session_reason = 'DROPOFF') AS dropoff_sessions FROM s GROUP BY ride_id)
SELECT raw.ride_id, raw_events, coalesce(session_events, 0) AS session_events, coalesce(sessions, 0) AS sessions,
  coalesce(dropoff_sessions, 0) AS dropoff_sessions, raw_events = coalesce(session_events, 0) AS matched
FROM raw LEFT JOIN ses ON raw.ride_id = ses.ride_id"""

METER_REGRESSIONS_SQL = """WITH walk AS (
  SELECT *, lag(meter_reading) OVER w AS previous_meter_reading, lag("timestamp") OVER w AS previous_timestamp
  FROM ride_points WHERE ride_id IS NOT NULL
  WINDOW w AS (PARTITION BY ride_id ORDER BY "timestamp", point_idx NULLS FIRST,
    coalesce(ride_status = 'dropoff', false), meter_reading NULLS FIRST, passenger_count NULLS FIRST)
)
SELECT ride_id, "timestamp", point_idx, meter_reading, previous_meter_reading, previous_timestamp
FROM walk WHERE meter_reading < previous_meter_reading"""

PARSE_EVENT_TIMESTAMPS_SQL = _with_decoded("x AS (SELECT 1)") + """
SELECT arrival_seq, timestamp_text, event_time FROM decoded
WHERE one_object AND timestamp_text IS NOT NULL"""

RAW_EVENT_ROWS_SQL = _accepted_body("") + """
SELECT ride_id, point_idx, latitude, longitude, "timestamp", meter_reading, meter_increment, ride_status,
  passenger_count, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM accepted"""

OPEN_SESSIONS_AT_END_SQL = (
    "WITH s AS (" + message_sessions_sql(300) + "),\n"
    + "lp AS (SELECT max(publish_time) AS last_publish FROM (" + DECODED_MESSAGES_SQL + ") WHERE reason IS NULL)\n"
    + """SELECT ride_id, session_start_time, session_end_time, number_of_ride_events,
  make_timestamptz(epoch_us(session_end_time) - epoch_us(session_end_time) % 1000000 + 300000000) AS deadline
FROM s, lp
WHERE session_reason = 'GARBAGE_COLLECTION'
  AND epoch_us(session_end_time) - epoch_us(session_end_time) % 1000000 + 300000000 >= epoch_us(last_publish)"""
)

RUN_METRICS_SQL = (
    "WITH s AS (" + message_sessions_sql(300) + "),\n"
    + "d AS (" + DECODED_MESSAGES_SQL + "),\n"
    + """lp AS (SELECT max(publish_time) AS last_publish FROM d WHERE reason IS NULL),
still_open AS (
  SELECT s.* FROM s, lp WHERE session_reason = 'GARBAGE_COLLECTION'
    AND epoch_us(session_end_time) - epoch_us(session_end_time) % 1000000 + 300000000 >= epoch_us(last_publish)
)
SELECT (SELECT count(*) FROM d) AS messages,
  (SELECT count(*) FROM d WHERE reason IS NOT NULL) AS rejected_messages,
  (SELECT count(*) FROM d WHERE reason IS NULL) AS events_received,
  (SELECT count(*) FROM s) - (SELECT count(*) FROM still_open) AS sessions_processed,
  (SELECT sum(number_of_ride_events) FROM s) - (SELECT coalesce(sum(number_of_ride_events), 0) FROM still_open)
    AS events_processed,
  (SELECT coalesce(sum(number_of_ride_events), 0) FROM still_open) AS open_events"""
)

EVENTS_PER_MINUTE_SQL = _accepted_body("") + """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS window_start, count(*) AS events,
  count(*) FILTER (WHERE ride_status = 'dropoff') AS dropoff_events, count(DISTINCT ride_id) AS rides
FROM accepted GROUP BY ALL"""

MESSAGE_THROUGHPUT_SQL = _with_decoded("x AS (SELECT 1)") + """
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', publish_time))) AS window_start, count(*) AS messages,
  sum(coalesce(strlen(value), 0)) AS payload_bytes, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  max(coalesce(strlen(value), 0)) AS max_payload_bytes
FROM decoded GROUP BY ALL"""

SESSIONS_FOR_DAY_SQL = (
    "WITH s AS (" + point_sessions_sql(300) + "),\n"
    + """d AS (SELECT CAST(timezone('UTC', min("timestamp")) AS DATE) + 7 AS day FROM ride_points)
SELECT s.* FROM s, d WHERE s.session_date = d.day"""
)

_TS_PATTERN = (
    r"^(\d{4}-\d{1,2}-\d{1,2})[Tt](\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,6})?)"
    r"(?:Z|([+-])(\d\d):?([0-5]\d)(?::?([0-5]\d))?)$"
)


def timestamp_parse_sql(col: str) -> str:
    """A DuckDB expression giving the UTC instant of an offset timestamp text, or null."""

    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_TS_PATTERN}', {i})"

    def part(i: int, sep: str, k: int) -> str:
        return f"split_part({g(i)}, '{sep}', {k})"

    offset = (
        f"(CASE WHEN {g(3)} = '-' THEN -1 ELSE 1 END) * (coalesce(TRY_CAST(nullif({g(4)}, '') AS INT), 0) * 3600"
        f" + coalesce(TRY_CAST(nullif({g(5)}, '') AS INT), 0) * 60 + coalesce(TRY_CAST(nullif({g(6)}, '') AS INT), 0))"
    )
    wall = f"try_cast({g(1)} || ' ' || {g(2)} AS TIMESTAMP)"
    return (
        f"CASE WHEN regexp_matches({col}, '{_TS_PATTERN}') AND {part(1, '-', 1)} <> '0000'"
        f" AND TRY_CAST({part(2, ':', 1)} AS INT) < 24 AND TRY_CAST({part(2, ':', 2)} AS INT) < 60"
        f" AND TRY_CAST(split_part({part(2, ':', 3)}, '.', 1) AS INT) < 60"
        f" AND coalesce(TRY_CAST(nullif({g(4)}, '') AS INT), 0) < 24"
        f" THEN timezone('UTC', {wall} - to_seconds({offset})) END"
    )


ATTRIBUTE_TIME_CHECK_SQL = _accepted_body("") + f"""
SELECT CASE WHEN attr_ts IS NULL THEN 'missing'
            WHEN attr_ts = timestamp_text THEN 'same_text'
            WHEN {timestamp_parse_sql('attr_ts')} = "timestamp" THEN 'same_instant'
            ELSE 'different' END AS attr_class,
  count(*) AS messages
FROM accepted GROUP BY ALL"""

SESSION_OPENING_STATUS_SQL = _labeled() + """
SELECT first_status, count(*) AS sessions, count(*) FILTER (WHERE dropoff) AS dropoff_sessions,
  avg(n) AS mean_events
FROM (
  SELECT first(ride_status ORDER BY "timestamp", publish_time, arrival_seq) AS first_status,
    bool_or(ride_status = 'dropoff') AS dropoff, count(*) AS n
  FROM labeled GROUP BY ride_id, seq
) GROUP BY first_status"""

EXTRA_KEY_INVENTORY_SQL = _with_decoded("x AS (SELECT 1)") + """
SELECT key_name, count(*) AS messages,
  max(length(CAST(json_extract(value, '$."' || key_name || '"') AS VARCHAR))) AS max_value_chars
FROM (SELECT value, unnest(json_keys(value)) AS key_name FROM decoded WHERE one_object)
WHERE key_name NOT IN ('ride_id', 'point_idx', 'latitude', 'longitude', 'timestamp', 'meter_reading',
  'meter_increment', 'ride_status', 'passenger_count')
GROUP BY key_name"""
