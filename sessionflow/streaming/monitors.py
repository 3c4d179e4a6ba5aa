"""Streaming monitors of the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.aggregates import count_if
from .job import decode_stream, read_message_stream


def start_events_per_minute(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "36 hours",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Accepted events, dropoffs and distinct rides per one-minute window of event time.

    Two chained streaming aggregations: per (minute, ride), then per minute,
    which makes the distinct ride count exact. Each minute is appended to
    ``target`` once, when the event-time watermark has passed it.
    """
    d = decode_stream(read_message_stream(spark, source, max_files_per_trigger))
    accepted = d.filter(F.col("reason").isNull() | F.col("is_marker")).withWatermark("timestamp", lateness)
    per_ride = accepted.groupBy(F.window("timestamp", "1 minute").alias("w"), "ride_id").agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.coalesce(F.col("ride_status") == "dropoff", F.lit(False))).alias("dropoff_events"),
    )
    per_minute = per_ride.groupBy("w").agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("dropoff_events").cast("long").alias("dropoff_events"),
        F.count(F.lit(1)).alias("rides"),
    )
    return (
        per_minute.select(F.col("w.start").alias("window_start"), "events", "dropoff_events", "rides")
        .writeStream.queryName("events_per_minute")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .trigger(availableNow=True)
        .start()
    )


def read_events_per_minute(spark: SparkSession, target: str) -> DataFrame:
    """The finalized per-minute rows written by :func:`start_events_per_minute`."""
    return spark.read.parquet(target)


def start_message_throughput(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "7 days",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Messages, payload bytes and rejects per minute of publish time.

    Each minute is appended once, when no message published in it can be more than
    ``lateness`` behind the newest; messages later than that are not counted. To
    count every message of a bounded input, give a lateness longer than its history.
    """
    d = decode_stream(read_message_stream(spark, source, max_files_per_trigger))
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    w = (
        d.withWatermark("publish_time", lateness)
        .groupBy(F.window("publish_time", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(size).alias("payload_bytes"),
            count_if(F.col("reason").isNotNull() & ~F.col("is_marker")).alias("rejected"),
            F.max(size).alias("max_payload_bytes"),
        )
        .select(F.col("w.start").alias("window_start"), "messages", "payload_bytes", "rejected", "max_payload_bytes")
    )
    return (
        w.writeStream.queryName("message_throughput")
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .trigger(availableNow=True)
        .start()
    )
