"""Fixed table schemas and column lists."""

from pyspark.sql import types as T

PAYLOAD_FIELDS = (
    "ride_id",
    "point_idx",
    "latitude",
    "longitude",
    "timestamp",
    "meter_reading",
    "meter_increment",
    "ride_status",
    "passenger_count",
)

ENVELOPE = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attr_ts", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

RIDE_EVENT = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("point_idx", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("meter_reading", T.DoubleType()),
        T.StructField("meter_increment", T.DoubleType()),
        T.StructField("ride_status", T.StringType()),
        T.StructField("passenger_count", T.LongType()),
    ]
)

RAW_TABLE = T.StructType(RIDE_EVENT.fields + [T.StructField("event_date", T.DateType())])

SESSION = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("total_meter_reading", T.DoubleType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("journey_length_seconds", T.DoubleType()),
        T.StructField("number_of_ride_events", T.LongType()),
        T.StructField("session_reason", T.StringType()),
        T.StructField("session_start_time", T.TimestampType()),
        T.StructField("session_end_time", T.TimestampType()),
    ]
)

SESSION_TABLE = T.StructType(SESSION.fields + [T.StructField("session_date", T.DateType())])

REJECT_TABLE = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

REJECT_TABLE_BY_DAY = T.StructType(REJECT_TABLE.fields + [T.StructField("publish_date", T.DateType())])

#: Events that the session stream dropped because they came too far behind its watermark.
LATE_ROW_TABLE = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("seconds_behind_watermark", T.DoubleType()),
        T.StructField("publish_date", T.DateType()),
    ]
)

#: What the session stream counts in a micro-batch, and from its start to there (``total_``, ``rides_held``).
_COUNTS = ("events_received", "events_processed", "events_dropped", "sessions_processed", "speed_count")
_SPEEDS = ("speed_sum", "speed_min", "speed_max")
BATCH_REPORT = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("processing_ms", T.LongType()),
        T.StructField("busiest_ride_id", T.StringType()),
        T.StructField("busiest_rows", T.LongType()),
        T.StructField("rides_held", T.LongType()),
    ]
    + [T.StructField(f"{prefix}{c}", T.LongType()) for prefix in ("", "total_") for c in _COUNTS]
    + [T.StructField(f"{prefix}{c}", T.DoubleType()) for prefix in ("", "total_") for c in _SPEEDS]
)

#: ``message_id`` of the message that marks the end of a bounded input.
END_OF_INPUT = "__end_of_input__"

DROPOFF = "DROPOFF"
GARBAGE_COLLECTION = "GARBAGE_COLLECTION"


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
