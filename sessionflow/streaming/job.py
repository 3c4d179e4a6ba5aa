"""The session job on Structured Streaming.

``start_session_job`` reads the message stream (files with the envelope
schema), decodes and validates every message, and starts up to three
streaming queries, each with its own checkpoint:

* ``sessions``: the stateful sessionizer, appending each micro-batch once to
  the session table that backfills and maintenance jobs also use;
* ``rejects``: rejected messages with their reason, by ``publish_date``;
* ``raw_events`` (only with ``raw_events=True``): every parsed event, by
  ``event_date``.

Every output is written exactly once: a restart replays the last unfinished
micro-batch without adding rows twice, and the sessionizer's state carries open
sessions across the restart. With every micro-batch the job adds a row of counters
(events received, processed and dropped as late, sessions, speeds) to its report.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.payload import with_decoded
from ..functions.time import utc_date
from ..plans.ingest import raw_event_rows
from ..schemas import DROPOFF, END_OF_INPUT, ENVELOPE, LATE_ROW_TABLE, REJECT_TABLE_BY_DAY, RIDE_EVENT, SESSION, SESSION_TABLE
from ..sources.sinks import DayPartitionedTable
from . import report
from .sessionizer import END_KEY, closed_sessions, keyed_state_store, walk_stream

#: Files that a micro-batch reads at most, so that a backlog never passes through state at once.
MAX_FILES = 1000
#: Folder of the job's report (:class:`sessionflow.streaming.report.JobReport`), beside its checkpoints.
REPORT = "report"


def read_message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """The message stream: new Parquet files of the envelope schema in ``source``."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def decode_stream(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``reason`` and ``is_marker`` (the end-of-input marker)."""
    d = with_decoded(messages)
    marker = F.coalesce(F.col("message_id") == END_OF_INPUT, F.lit(False))
    return d.withColumn("is_marker", marker).withColumn(
        "timestamp", F.when(marker, F.col("publish_time")).otherwise(F.col("timestamp"))
    )


def session_input(decoded: DataFrame) -> DataFrame:
    """Accepted events plus the end-of-input marker, keyed for the sessionizer."""
    return decoded.filter(F.col("reason").isNull() | F.col("is_marker")).withColumn(
        "ride_id", F.when(F.col("is_marker"), F.lit(END_KEY)).otherwise(F.col("ride_id"))
    )


def await_all(queries) -> None:
    """Wait until all ``queries`` have ended; the first that fails stops the others and raises its error."""
    queries = list(queries)
    try:
        while any([q.isActive for q in queries]):
            for q in queries:
                q.awaitTermination(1)
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def session_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """The session table that the stream, backfills and maintenance share."""
    return DayPartitionedTable(spark, path, SESSION_TABLE, "session_date")


def reject_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """The reject table that the stream and backfills share."""
    return DayPartitionedTable(spark, path, REJECT_TABLE_BY_DAY, "publish_date")


def late_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """The table of events that the stream dropped as late."""
    return DayPartitionedTable(spark, path, LATE_ROW_TABLE, "publish_date")


def _batch_name(batch: DataFrame, number: int) -> str:
    # The query's id stays the same over restarts and changes with a new checkpoint.
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}"


def write_sessions(
    walked: DataFrame, path: str, checkpoint: str, name: str, report_target: str | None = None, late_target: str | None = None
) -> DataStreamWriter:
    """A writer that appends each micro-batch's sessions once to the session table at ``path``.

    ``walked`` is the output of :func:`walk_stream`. Rows dropped as late go to
    ``late_target``, and each micro-batch's counts to the report at ``report_target``.
    """
    spark = walked.sparkSession
    table = session_table(spark, path)
    table.create_if_missing()
    late = late_table(spark, late_target) if late_target else None
    if late:
        late.create_if_missing()
    counted = report.JobReport(spark, report_target) if report_target else None

    def append(batch: DataFrame, number: int) -> None:
        started, name = time.monotonic(), _batch_name(batch, number)
        # Stored, so that the session operator runs once for all outputs.
        batch = batch.persist()
        try:
            table.append_once(closed_sessions(batch), name)
            if late:
                late.append_once(report.late_rows(batch), name)
            if counted:
                counted.add(batch, number, int(1000 * (time.monotonic() - started)))
        finally:
            batch.unpersist()

    return walked.writeStream.queryName(name).foreachBatch(append).option("checkpointLocation", checkpoint)


def start_session_job(
    spark: SparkSession,
    source: str | DataFrame,
    session_target: str,
    checkpoint_dir: str,
    gap_seconds: float = 300.0,
    lateness: str = "1 hour",
    raw_events: bool = False,
    raw_target: str | None = None,
    reject_target: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES,
    late_target: str | None = None,
    initial: DataFrame | None = None,
) -> dict[str, StreamingQuery]:
    """Start the session job's streaming queries and return them by name.

    ``source`` is a folder of envelope files, or a streaming DataFrame with the
    envelope columns (for example :func:`sessionflow.sources.messages.read_kafka_messages`).
    ``initial`` holds the rides that a backfill has left open
    (:func:`sessionflow.streaming.handover.backfill_history`); a restart ignores it.
    """
    if raw_events and not raw_target:
        raise ValueError("raw_events needs a raw_target")

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "10 seconds")

    def messages() -> DataFrame:
        if isinstance(source, DataFrame):
            return source
        return read_message_stream(spark, source, max_files_per_trigger)

    queries: dict[str, StreamingQuery] = {}
    walked = walk_stream(session_input(decode_stream(messages())), gap_seconds, lateness, initial=initial)
    writer = write_sessions(walked, session_target, f"{checkpoint_dir}/sessions", "sessions", f"{checkpoint_dir}/{REPORT}", late_target)
    with keyed_state_store(spark):
        queries["sessions"] = trigger(writer).start()

    if reject_target:
        rejects = decode_stream(messages()).filter(F.col("reason").isNotNull() & ~F.col("is_marker"))
        table = reject_table(spark, reject_target)
        table.create_if_missing()
        rejects = rejects.withColumn("publish_date", utc_date("publish_time")).select(*table.schema.names)
        queries["rejects"] = trigger(
            rejects.writeStream.queryName("rejects")
            .foreachBatch(lambda batch, number: table.append_once(batch, _batch_name(batch, number)) and None)
            .option("checkpointLocation", f"{checkpoint_dir}/rejects")
        ).start()

    if raw_events:
        raw = decode_stream(messages()).filter(F.col("reason").isNull() & ~F.col("is_marker"))
        queries["raw_events"] = trigger(
            raw_event_rows(raw)
            .writeStream.queryName("raw_events")
            .format("parquet")
            .partitionBy("event_date")
            .option("checkpointLocation", f"{checkpoint_dir}/raw_events")
            .option("path", raw_target)
        ).start()
    return queries


def read_points_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    reader = spark.readStream.schema(RIDE_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_points_session_job(
    spark: SparkSession,
    source: str,
    session_target: str,
    checkpoint_dir: str,
    gap_seconds: float = 300.0,
    lateness: str = "1 hour",
    max_files_per_trigger: int | None = MAX_FILES,
) -> StreamingQuery:
    """Sessionize new files of the raw event table, event time being the only clock.

    Rows with a null ride id are rejected. A row whose ``ride_status`` is
    :data:`END_OF_INPUT` marks the end of input.
    """
    points = read_points_stream(spark, source, max_files_per_trigger)
    marker = F.coalesce(F.col("ride_status") == END_OF_INPUT, F.lit(False))
    rows = points.filter(F.col("ride_id").isNotNull() | marker).withColumn(
        "ride_id", F.when(marker, F.lit(END_KEY)).otherwise(F.col("ride_id"))
    )
    walked = walk_stream(
        rows, gap_seconds, lateness, clock="timestamp", tie="point_idx", last_ties="latest", id_from_opening=False
    )
    writer = write_sessions(walked, session_target, f"{checkpoint_dir}/sessions", "point_sessions")
    with keyed_state_store(spark):
        return writer.trigger(availableNow=True).start()


def start_finished_trips(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    checkpoint: str,
    gap_seconds: float = 300.0,
    lateness: str = "1 hour",
    max_files_per_trigger: int | None = MAX_FILES,
) -> StreamingQuery:
    """Write each trip in the micro-batch that reads its dropoff, with the dropoff's ``closing_arrival_seq``.

    Rows of a ride are walked in order of arrival and none waits for stragglers, which
    join or open a later session. Sessions without a dropoff time out and are not written.
    """
    messages = source if isinstance(source, DataFrame) else read_message_stream(spark, source, max_files_per_trigger)
    trips = closed_sessions(walk_stream(session_input(decode_stream(messages)), gap_seconds, lateness, at_once=True))
    trips = trips.filter(F.col("session_reason") == DROPOFF)
    columns = [f.name for f in SESSION.fields if f.name != "session_reason"]
    with keyed_state_store(spark):
        return (
            trips.select(F.col("closing_tie").alias("closing_arrival_seq"), *columns)
            .writeStream.queryName("finished_trips").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", target).trigger(availableNow=True).start()
        )
