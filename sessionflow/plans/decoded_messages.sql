-- Every delivered message with its reject reason (null when accepted) and its
-- typed payload fields, in DuckDB SQL over the table ride_messages.
WITH valid AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM ride_messages
), obj AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM valid
), doc AS (
  SELECT * REPLACE (CASE WHEN len(json_keys(o)) = len(list_distinct(json_keys(o)))
      AND NOT regexp_matches(o, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]') THEN o END AS o)
  FROM obj
), doc2 AS (
  SELECT *, o IS NOT NULL AS one_object FROM doc
), typed AS (
  SELECT *,
    coalesce(json_type(o, '$.ride_id') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(o, '$.timestamp') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(o, '$.ride_status') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(o, '$.point_idx') = 'NULL' OR (json_type(o, '$.point_idx') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(o, '$.point_idx') AS BIGINT) IS NOT NULL), true)
    AND coalesce(json_type(o, '$.passenger_count') = 'NULL' OR (json_type(o, '$.passenger_count') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(o, '$.passenger_count') AS BIGINT) IS NOT NULL), true)
    AND coalesce(json_type(o, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(o, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(o, '$.meter_reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(o, '$.meter_increment') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AS types_ok,
    json_extract(o, '$.ride_id') IS NOT NULL AND json_extract(o, '$.point_idx') IS NOT NULL
    AND json_extract(o, '$.latitude') IS NOT NULL AND json_extract(o, '$.longitude') IS NOT NULL
    AND json_extract(o, '$.timestamp') IS NOT NULL AND json_extract(o, '$.meter_reading') IS NOT NULL
    AND json_extract(o, '$.meter_increment') IS NOT NULL AND json_extract(o, '$.ride_status') IS NOT NULL
    AND json_extract(o, '$.passenger_count') IS NOT NULL AS present,
    CASE WHEN one_object AND json_type(o, '$.timestamp') = 'VARCHAR'
      THEN json_extract_string(o, '$.timestamp') END AS timestamp_text
  FROM doc2
), ts AS (
  SELECT *, regexp_extract(timestamp_text,
    '^(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2}(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):?([0-5]\d)(?::?([0-5]\d))?)$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'sign', 'oh', 'om', 'os']) AS p
  FROM typed
), parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(timestamp_text,
        '^(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2}(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):?([0-5]\d)(?::?([0-5]\d))?)$')
      AND p.y <> '0000' AND TRY_CAST(p.h AS INT) < 24 AND TRY_CAST(p.mi AS INT) < 60
      AND TRY_CAST(split_part(p.s, '.', 1) AS INT) < 60
      AND coalesce(TRY_CAST(nullif(p.oh, '') AS INT), 0) < 24
    THEN timezone('UTC', try_cast(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s AS TIMESTAMP)
      - (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END) * to_seconds(
          coalesce(TRY_CAST(nullif(p.oh, '') AS INT), 0) * 3600 + coalesce(TRY_CAST(nullif(p.om, '') AS INT), 0) * 60
          + coalesce(TRY_CAST(nullif(p.os, '') AS INT), 0)))
    END AS event_time
  FROM ts
)
SELECT arrival_seq, message_id, publish_time, attr_ts, value, timestamp_text, one_object, event_time,
  CASE WHEN NOT one_object OR NOT types_ok THEN 'malformed'
       WHEN NOT present THEN 'missing_field'
       WHEN event_time IS NULL THEN 'bad_timestamp'
       WHEN json_extract_string(o, '$.ride_id') IS NULL THEN 'null_key' END AS reason,
  json_extract_string(o, '$.ride_id') AS ride_id,
  TRY_CAST(json_extract(o, '$.point_idx') AS BIGINT) AS point_idx,
  TRY_CAST(json_extract(o, '$.latitude') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract(o, '$.longitude') AS DOUBLE) AS longitude,
  event_time AS "timestamp",
  TRY_CAST(json_extract(o, '$.meter_reading') AS DOUBLE) AS meter_reading,
  TRY_CAST(json_extract(o, '$.meter_increment') AS DOUBLE) AS meter_increment,
  json_extract_string(o, '$.ride_status') AS ride_status,
  TRY_CAST(json_extract(o, '$.passenger_count') AS BIGINT) AS passenger_count
FROM parsed
