"""Message validation and parsing jobs."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import DOC, is_single_object, with_decoded, with_document
from ..functions.time import MICROS_PER_SECOND, micros, seconds_between, utc_date, utc_hour
from ..functions.timestamps import parse_event_time
from ..operators.aggregates import approx_quantiles
from ..runtime import materialize, spread, work_dir
from ..schemas import ENVELOPE, PAYLOAD_FIELDS, RAW_TABLE, REJECT_TABLE_BY_DAY
from ..sources import tables
from ..sources.sinks import DayPartitionedTable, conform

ENVELOPE_COLS = ("arrival_seq", "message_id", "publish_time")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its reject ``reason`` (null if accepted) and typed fields."""
    return with_decoded(spread(messages))


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed ride events, with the envelope columns."""
    d = decode_messages(messages)
    return d.filter(F.col("reason").isNull()).select(*ENVELOPE_COLS, *PAYLOAD_FIELDS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages, unchanged, with their reason."""
    d = decode_messages(messages)
    return d.filter(F.col("reason").isNotNull()).select(
        "arrival_seq", "message_id", "publish_time", "value", "reason"
    )


def classify_ride_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivered message: the first reason it is invalid, or null."""
    d = decode_messages(tables.ride_messages(spark, tables_dir))
    return d.select("arrival_seq", "message_id", "reason")


def parse_ride_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted message as a typed ride event with its UTC event time."""
    return accepted_events(tables.ride_messages(spark, tables_dir))


def parse_event_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload timestamp text of every JSON-object message, parsed to UTC or null."""
    m = spread(tables.ride_messages(spark, tables_dir))
    d = with_document(m)
    text = F.try_variant_get(F.col(DOC), "$.x.timestamp", "string")
    is_text = F.schema_of_variant(F.variant_get(F.col(DOC), "$.x.timestamp", "variant")) == "STRING"
    return (
        d.filter(is_single_object(F.col("value"), F.col(DOC)) & F.coalesce(is_text, F.lit(False)))
        .select("arrival_seq", text.alias("timestamp_text"))
        .withColumn("event_time", parse_event_time(F.col("timestamp_text")))
    )


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_events(tables.ride_messages(spark, tables_dir))


def extra_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys beyond the nine known fields, with their frequency.

    ``max_value_chars`` is the longest value written as compact JSON text.
    """
    m = spread(tables.ride_messages(spark, tables_dir))
    d = with_document(m).filter(is_single_object(F.col("value"), F.col(DOC)))
    obj = F.try_variant_get(F.col(DOC), "$.x", "map<string,variant>")
    keys = d.select(F.explode(obj).alias("key_name", "_v"))
    return (
        keys.filter(~F.col("key_name").isin(*PAYLOAD_FIELDS))
        .groupBy("key_name")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.max(F.length(F.to_json(F.col("_v")))).cast("long").alias("max_value_chars"),
        )
    )


def status_value_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per exact ride_status text, and whether it closes a session."""
    e = _accepted(spark, tables_dir)
    return e.groupBy("ride_status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("ride_id").alias("rides"),
    ).withColumn("is_terminal", F.coalesce(F.col("ride_status") == "dropoff", F.lit(False)))


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids delivered more than once, and whether all deliveries agree."""
    m = tables.ride_messages(spark, tables_dir)
    g = m.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.max("arrival_seq").alias("last_arrival_seq"),
        F.min(F.struct("publish_time", "attr_ts", "value")).alias("_lo"),
        F.max(F.struct("publish_time", "attr_ts", "value")).alias("_hi"),
    )
    return g.filter(F.col("deliveries") > 1).select(
        "message_id",
        "deliveries",
        "first_arrival_seq",
        "last_arrival_seq",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
    )


def attribute_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the ts attribute could serve as event time: per class of agreement."""
    m = decode_messages(tables.ride_messages(spark, tables_dir)).filter(F.col("reason").isNull())
    attr_instant = parse_event_time(F.col("attr_ts"))
    cls = (
        F.when(F.col("attr_ts").isNull(), F.lit("missing"))
        .when(F.col("attr_ts") == F.col("timestamp_text"), F.lit("same_text"))
        .when(F.coalesce(attr_instant == F.col("timestamp"), F.lit(False)), F.lit("same_instant"))
        .otherwise(F.lit("different"))
    )
    return m.groupBy(cls.alias("attr_class")).agg(F.count(F.lit(1)).alias("messages"))


def reject_reasons_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC publish hour and reject reason: rejected messages and their share of the hour."""
    d = decode_messages(tables.ride_messages(spark, tables_dir)).select(
        utc_hour("publish_time").alias("publish_hour"), "reason"
    )
    # One pass: per (hour, reason) counts, null reason included, then the hour
    # totals by a window over the few reasons of each hour.
    g = d.groupBy("publish_hour", "reason").agg(F.count(F.lit(1)).alias("messages"))
    g = g.withColumn("_hour_total", F.sum("messages").over(Window.partitionBy("publish_hour")))
    return g.filter(F.col("reason").isNotNull()).select(
        "publish_hour", "reason", "messages", (F.col("messages") / F.col("_hour_total")).alias("share")
    )


def late_messages_by_hour(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Per UTC publish hour: accepted messages, those published late, and the worst lag."""
    e = _accepted(spark, tables_dir)
    lag = seconds_between(F.col("timestamp"), F.col("publish_time"))
    late = micros("publish_time") > micros("timestamp") + F.lit(int(threshold_seconds * MICROS_PER_SECOND))
    return e.groupBy(utc_hour("publish_time").alias("publish_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(late.cast("long")).alias("late_messages"),
        F.max(lag).alias("max_lag_seconds"),
    )


def approx_publish_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish lag of accepted messages: exact count and extremes, approximate quantiles."""
    e = _accepted(spark, tables_dir)
    lag = seconds_between(F.col("timestamp"), F.col("publish_time"))
    return e.select(lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        *approx_quantiles("lag", [0.5, 0.9, 0.99, 0.999], ["p50", "p90", "p99", "p999"]),
    )


def point_idx_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ride: lost position reports (holes in the point index) and repeats.

    Distinct point indexes are counted exactly with a two-level aggregation
    (per ride and index, then per ride), which pre-aggregates on the map side
    so a hot ride does not pile its rows into one task.
    """
    e = _accepted(spark, tables_dir)
    per_point = e.groupBy("ride_id", "point_idx").agg(F.count(F.lit(1)).alias("_n"))
    g = per_point.groupBy("ride_id").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.count("point_idx").alias("distinct_points"),
        F.min("point_idx").alias("min_point_idx"),
        F.max("point_idx").alias("max_point_idx"),
        F.sum(F.when(F.col("point_idx").isNotNull(), F.col("_n"))).cast("long").alias("_with_idx"),
    )
    has = F.col("distinct_points") > 0
    return g.select(
        "ride_id",
        "messages",
        F.when(has, F.col("distinct_points")).alias("distinct_points"),
        "min_point_idx",
        "max_point_idx",
        F.when(has, F.col("max_point_idx") - F.col("min_point_idx") + 1 - F.col("distinct_points")).alias(
            "missing_points"
        ),
        F.coalesce(F.col("_with_idx") - F.col("distinct_points"), F.lit(0)).cast("long").alias("repeated_points"),
    )


def terminal_events_per_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ride: events, exact dropoffs, and near-dropoff spellings the exact test ignores."""
    e = _accepted(spark, tables_dir)
    exact = F.coalesce(F.col("ride_status") == "dropoff", F.lit(False))
    near = ~exact & F.coalesce(F.lower(F.regexp_replace("ride_status", r"^\s+|\s+$", "")) == "dropoff", F.lit(False))
    return e.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(exact.cast("long")).alias("dropoff_events"),
        F.sum(near.cast("long")).alias("near_dropoff_events"),
        F.min("timestamp").alias("first_event_time"),
        F.max("timestamp").alias("last_event_time"),
    )


def top_rides_by_events(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k rides with the most accepted events: the hot keys of the stream.

    The per-ride counts are materialized once; the total of accepted events is
    observed while they are computed, so the input is decoded only once.
    """
    obs = Observation("accepted")
    e = _accepted(spark, tables_dir).observe(obs, F.count(F.lit(1)).alias("events"))
    per_ride = materialize(
        e.groupBy("ride_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(F.coalesce(F.col("ride_status") == "dropoff", F.lit(False)).cast("long")).alias("dropoff_events"),
        )
    )
    total = obs.get["events"]
    order = [F.col("events").desc(), F.col("ride_id").asc()]
    top = per_ride.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "ride_id",
        "events",
        F.try_divide(F.col("events"), F.lit(total).cast("double")).alias("share"),
        "dropoff_events",
    )


def quarantine_bad_messages(
    spark: SparkSession, tables_dir: str, reject_target: str | None = None, strict: bool = False
) -> DataFrame:
    """Append every rejected message, unchanged, with its reason to a reject table.

    The reject table is partitioned by the UTC day of publish time. With
    ``strict`` the run fails at the first rejected message instead.
    Returns the reject table's content.
    """
    decoded = decode_messages(tables.ride_messages(spark, tables_dir))
    if strict:
        decoded = decoded.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("rejected message "), F.col("arrival_seq").cast("string"),
                                       F.lit(": "), F.col("reason"))),
            ).cast("string"),
        )
    rejects = decoded.filter(F.col("reason").isNotNull()).select(
        "arrival_seq", "message_id", "publish_time", "value", "reason", utc_date("publish_time").alias("publish_date")
    )
    table = DayPartitionedTable(
        spark, reject_target or work_dir(spark, "rejects"), REJECT_TABLE_BY_DAY, "publish_date"
    )
    add_rejects(table, rejects)
    return table.read().drop("publish_date")


def add_rejects(table: DayPartitionedTable, rejects: DataFrame) -> None:
    """Append the rejected deliveries that the table does not hold yet."""
    table.append(rejects.join(table.read().select("arrival_seq"), "arrival_seq", "left_anti"))


def raw_event_rows(events: DataFrame) -> DataFrame:
    """Parsed events in the raw table's shape, with their UTC event day."""
    return events.select(*PAYLOAD_FIELDS, utc_date("timestamp").alias("event_date"))


def append_raw_events_by_day(spark: SparkSession, tables_dir: str, raw_target: str | None = None) -> DataFrame:
    """Append every parsed event (each delivery) to the raw event table by UTC day.

    Spark's file source notes in the table's ``_progress`` folder which input
    files it has read, and each of its batches is appended once. A rerun after a
    stop or a crash therefore writes no delivery twice, and a rerun after new
    files came in adds only theirs. Returns the raw table's content.
    """
    table = DayPartitionedTable(spark, raw_target or work_dir(spark, "raw-events"), RAW_TABLE, "event_date")
    table.create_if_missing()
    path = tables.table_path(tables_dir, "ride_messages")
    # The source takes folders and patterns, so a single file is named by a pattern.
    files = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")

    def add(batch: DataFrame, number: int) -> None:
        table.append_once(raw_event_rows(accepted_events(conform(batch, ENVELOPE))), f"raw-events-{number}")

    writer = files.writeStream.foreachBatch(add).option("checkpointLocation", f"{table.path}/_progress")
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read()
