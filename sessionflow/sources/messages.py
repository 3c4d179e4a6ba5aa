"""Message stream sources, projected to the envelope columns.

The jobs read any streaming DataFrame with ``arrival_seq``, ``message_id``,
``publish_time``, ``attr_ts`` and ``value``. Files of those columns work out of
the box (:func:`sessionflow.streaming.job.read_message_stream`); a Kafka topic
works when Spark's Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import END_OF_INPUT

# Kafka partitions per topic stay below 2^16, so offset and partition pack
# into one unique, per-partition increasing sequence number.
_PARTITION_BITS = 16


def read_kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    ts_header: str = "ts",
) -> DataFrame:
    """A Kafka topic as the message envelope.

    ``publish_time`` is the broker timestamp, ``message_id`` the topic, partition
    and offset (many records share a key), ``attr_ts`` the ``ts`` header,
    and ``arrival_seq`` the offset and partition packed together: unique, and
    increasing within a partition, which is where one ride's messages live
    when the topic is keyed by ride.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_to_envelope(reader.load(), ts_header)


def kafka_to_envelope(raw: DataFrame, ts_header: str = "ts") -> DataFrame:
    """Project Kafka records (key, value, topic, partition, offset, timestamp, headers)
    to the envelope columns. A record with the key :data:`END_OF_INPUT` marks the end of the topic."""
    header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(ts_header))
    return raw.select(
        F.shiftleft(F.col("offset"), _PARTITION_BITS).bitwiseOR(F.col("partition").cast("long")).alias("arrival_seq"),
        F.when(F.col("key").cast("string") == END_OF_INPUT, END_OF_INPUT)
        .otherwise(F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")))
        .alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.try_element_at(header, F.lit(1))["value"].cast("string").alias("attr_ts"),
        F.col("value").cast("string").alias("value"),
    )
