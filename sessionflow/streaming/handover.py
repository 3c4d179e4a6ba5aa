"""Start the session stream on top of a long history.

The history is sessionized as a batch. Whatever a later message can still change is
left to the stream: rides' open sessions, and events that are not yet behind the
watermark the history ends with. These become the stream's initial state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND, floor_to_second, micros, utc_date
from ..operators.sessionize import label_sessions, message_rule, session_rows, summarize
from ..plans.ingest import decode_messages
from ..runtime import materialize
from .job import reject_table, session_table
from .sessionizer import SUMMARY, with_flags

EVENT = ("ride_id", "publish_time", "arrival_seq", "timestamp", "ride_status", "meter_reading", "passenger_count")


def backfill_history(
    spark: SparkSession,
    messages: DataFrame,
    session_target: str,
    checkpoint_dir: str,
    gap_seconds: float = 300.0,
    lateness: str = "1 hour",
    reject_target: str | None = None,
) -> DataFrame:
    """Write the finished sessions of ``messages`` and return what the stream has to go on with.

    Give the result to :func:`sessionflow.streaming.job.start_session_job` as ``initial``,
    with the same ``checkpoint_dir``, gap and lateness and only later messages as source.
    A rerun for the same ``checkpoint_dir`` writes nothing twice.
    """
    decoded = materialize(
        decode_messages(messages).select("message_id", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason", *EVENT)
    )
    name = f"history-{hashlib.md5(checkpoint_dir.encode()).hexdigest()}"
    if reject_target:
        rejects = decoded.where("reason IS NOT NULL").withColumn("publish_date", utc_date("publish_time"))
        reject_table(spark, reject_target).append_once(rejects, name)

    events = decoded.where("reason IS NULL").select(*EVENT)
    newest = events.agg(micros(F.max("publish_time") - F.expr(f"INTERVAL {lateness}"))).first()[0]
    # Spark's watermark is in whole milliseconds.
    watermark_us = F.lit(newest if newest is None else newest // 1000 * 1000).cast("long")
    passed = micros("publish_time") < watermark_us
    rule = message_rule(gap_seconds)
    sessions = materialize(summarize(label_sessions(events.where(passed), rule), rule))
    deadline_us = micros(floor_to_second(F.col("end"))) + int(gap_seconds * MICROS_PER_SECOND)
    # A session that a later event of its ride has closed is behind its deadline, too.
    finished = F.col("has_terminal") | (deadline_us < watermark_us)
    session_table(spark, session_target).append_once(session_rows(sessions.where(finished), rule), name)

    # Both kinds of rows have the columns of an event and of a session.
    waiting = events.where(~passed).select(
        *EVENT, micros("publish_time").alias("clock_us"), F.lit(False).alias("is_open"), *(F.lit(0).cast("long").alias(c) for c in SUMMARY)
    )
    opened = sessions.where(~finished).select(
        "ride_id", "opening.publish_time", "opening.arrival_seq", F.col("last.k0").alias("timestamp"), F.lit(None).cast("string").alias("ride_status"),
        "last.meter_reading", "last.passenger_count", micros("opening.publish_time").alias("clock_us"), F.lit(True).alias("is_open"),
        micros("start").alias("start_us"), micros("end").alias("end_us"), F.col("n").alias("events"),
    )
    return materialize(with_flags(waiting.unionByName(opened), more=("is_open", *SUMMARY)))
