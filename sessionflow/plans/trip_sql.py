"""Reference SQL (DuckDB dialect) for the trip and journey jobs."""

_WALK = (
    '"timestamp", point_idx NULLS FIRST, coalesce(ride_status = \'dropoff\', false), meter_reading NULLS FIRST, '
    "passenger_count NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST"
)
_PLACED = "coalesce({0}latitude BETWEEN -90 AND 90 AND {0}longitude BETWEEN -180 AND 180, false)"

PURCHASE_JOURNEYS_SQL = """
WITH walk AS (
  SELECT *, lag(ts) OVER w AS before, lag(event_type) OVER w AS type_before FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, coalesce(event_type = 'purchase', false), event_type NULLS FIRST)
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR type_before IS NOT DISTINCT FROM 'purchase'
      OR epoch_us(ts) > epoch_us(before) - epoch_us(before) % 1000000 + 43200000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts, event_id, coalesce(event_type = 'purchase', false), event_type NULLS FIRST
      ROWS UNBOUNDED PRECEDING) AS seq
  FROM walk
)
SELECT user_id, seq AS journey_seq, min(ts) AS start_time, max(ts) AS end_time,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS length_seconds, count(*) AS events,
  first(event_type ORDER BY ts, event_id, coalesce(event_type = 'purchase', false), event_type NULLS FIRST) AS entry_event_type,
  coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM numbered GROUP BY user_id, seq
"""

STITCH_SPLIT_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM trip_sessions),
marked AS (
  SELECT *, max(session_end_time) OVER (PARTITION BY ride_id ORDER BY session_start_time, session_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM s
), numbered AS (
  SELECT *, sum(CASE WHEN ride_id IS NOT NULL AND session_start_time <= latest_before THEN 0 ELSE 1 END)
    OVER (PARTITION BY ride_id ORDER BY session_start_time, session_id ROWS UNBOUNDED PRECEDING) AS trip FROM marked
)
SELECT ride_id, min(session_start_time) AS trip_start_time, max(session_end_time) AS trip_end_time,
  (epoch_us(max(session_end_time)) - epoch_us(min(session_start_time))) / 1e6 AS journey_length_seconds,
  count(*) AS sessions, sum(number_of_ride_events) AS number_of_ride_events,
  CASE WHEN bool_or(session_reason = 'DROPOFF') THEN 'DROPOFF' ELSE 'GARBAGE_COLLECTION' END AS session_reason,
  first(total_meter_reading ORDER BY session_end_time DESC, session_start_time DESC, session_id) AS total_meter_reading,
  first(passenger_count ORDER BY session_end_time DESC, session_start_time DESC, session_id) AS passenger_count
FROM numbered GROUP BY ride_id, trip
"""

TRIP_DISTANCE_VS_METER_SQL = f"""
WITH walk AS (
  SELECT *, row_number() OVER w AS place, lag("timestamp") OVER w AS before, lag(ride_status) OVER w AS status_before
  FROM ride_points WHERE ride_id IS NOT NULL WINDOW w AS (PARTITION BY ride_id ORDER BY {_WALK})
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR status_before IS NOT DISTINCT FROM 'dropoff'
      OR epoch_us("timestamp") > epoch_us(before) - epoch_us(before) % 1000000 + 300000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY ride_id ORDER BY place ROWS UNBOUNDED PRECEDING) AS seq FROM walk
), placed AS (
  SELECT ride_id, seq, radians(latitude) AS lat, radians(longitude) AS lon,
    lag(radians(latitude)) OVER w AS lat0, lag(radians(longitude)) OVER w AS lon0
  FROM numbered WHERE {_PLACED.format("")} WINDOW w AS (PARTITION BY ride_id, seq ORDER BY place)
), paths AS (
  SELECT ride_id, seq, sum(km) AS path_km, max(km) AS longest_step_km FROM (
    SELECT *, 2 * 6371.0088 * asin(sqrt(pow(sin((lat - lat0) / 2), 2) + cos(lat0) * cos(lat) * pow(sin((lon - lon0) / 2), 2))) AS km
    FROM placed) GROUP BY ALL
), ends AS (
  SELECT ride_id, seq, count(*) AS n, last(meter_reading ORDER BY place) - first(meter_reading ORDER BY place) AS gain
  FROM numbered GROUP BY ALL
)
SELECT ride_id, seq AS session_seq, n AS number_of_ride_events, path_km, longest_step_km, gain AS meter_gain,
  CASE WHEN gain <> 0 THEN path_km / gain END AS km_per_meter_unit
FROM ends LEFT JOIN paths USING (ride_id, seq)
"""

TRIP_FLOWS_BETWEEN_AREAS_SQL = f"""
WITH walk AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {_WALK}) AS place
  FROM (SELECT DISTINCT * FROM ride_points WHERE ride_id IS NOT NULL)
), numbered AS (
  SELECT *, coalesce(count(*) FILTER (WHERE ride_status = 'dropoff') OVER (PARTITION BY ride_id ORDER BY place
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS trip FROM walk
), trips AS (
  SELECT arg_min(p, place) AS a, arg_max(p, place) AS b FROM (
    SELECT ride_id, trip, place, ride_status,
      {{'latitude': latitude, 'longitude': longitude, 't': epoch_us("timestamp")}} AS p FROM numbered)
  GROUP BY ride_id, trip HAVING count(*) > 1 AND bool_or(ride_status = 'dropoff')
)
SELECT CAST(floor(a.latitude * 100) AS INTEGER) AS from_lat, CAST(floor(a.longitude * 100) AS INTEGER) AS from_lon,
  CAST(floor(b.latitude * 100) AS INTEGER) AS to_lat, CAST(floor(b.longitude * 100) AS INTEGER) AS to_lon,
  count(*) AS trips, avg((b.t - a.t) / 1e6) AS mean_trip_seconds
FROM trips WHERE {_PLACED.format("a.")} AND {_PLACED.format("b.")} GROUP BY ALL
"""

TRAFFIC_SPEED_BY_AREA_SQL = f"""
WITH walk AS (
  SELECT *, row_number() OVER w AS place, lag("timestamp") OVER w AS before, lag(ride_status) OVER w AS status_before
  FROM ride_points WHERE ride_id IS NOT NULL WINDOW w AS (PARTITION BY ride_id ORDER BY {_WALK})
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR status_before IS NOT DISTINCT FROM 'dropoff'
      OR epoch_us("timestamp") > epoch_us(before) - epoch_us(before) % 1000000 + 300000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY ride_id ORDER BY place ROWS UNBOUNDED PRECEDING) AS seq FROM walk
), steps AS (
  SELECT ride_id, latitude AS lat0, longitude AS lon0, epoch_us("timestamp") AS t0,
    lead(latitude) OVER w AS lat, lead(longitude) OVER w AS lon, lead(epoch_us("timestamp")) OVER w AS t
  FROM numbered WHERE {_PLACED.format("")} WINDOW w AS (PARTITION BY ride_id, seq ORDER BY place)
), measured AS (
  SELECT *, 2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))) AS km
  FROM steps WHERE t > t0
)
SELECT CAST(floor(lat0 * 100) AS INTEGER) AS area_lat, CAST(floor(lon0 * 100) AS INTEGER) AS area_lon,
  CAST(t0 // 3600000000 % 24 AS INTEGER) AS hour, count(*) AS steps, count(DISTINCT ride_id) AS rides,
  sum(km) AS km, sum(km) / (sum(t - t0) / 3.6e9) AS speed_kmh
FROM measured GROUP BY 1, 2, 3
"""

NEXT_PICKUP_NEAR_DROPOFF_SQL = f"""
WITH points AS (SELECT DISTINCT * FROM ride_points WHERE ride_id IS NOT NULL AND {_PLACED.format("")}),
dropoffs AS (SELECT *, row_number() OVER () AS id FROM points WHERE ride_status = 'dropoff'),
pairs AS (
  SELECT d.id, p.ride_id AS next_ride_id, p."timestamp" AS next_pickup_time,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(p.latitude - d.latitude) / 2), 2)
      + cos(radians(d.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - d.longitude) / 2), 2)))) AS km
  FROM dropoffs d JOIN points p ON p.ride_status = 'pickup' AND p.ride_id <> d.ride_id
    AND p."timestamp" BETWEEN d."timestamp" AND d."timestamp" + INTERVAL 15 MINUTE
), nearest AS (
  SELECT id, count(*) AS candidates, first({{'r': next_ride_id, 't': next_pickup_time, 'km': km}}
    ORDER BY km, next_pickup_time, next_ride_id) AS n
  FROM pairs WHERE km <= 5 GROUP BY id
)
SELECT ride_id, "timestamp" AS dropoff_time, latitude, longitude, coalesce(candidates, 0) AS candidates,
  n.r AS next_ride_id, n.t AS next_pickup_time, n.km AS next_km
FROM dropoffs LEFT JOIN nearest USING (id)
"""
