"""Reports over the stored session table.

Every report first reduces the table to one row per session id: rows sharing
an id are copies left by retried appends.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date, utc_hour, utc_hour_of_day
from ..operators.aggregates import (
    approx_quantiles,
    count_if,
    speed,
    speed_stats,
    with_grand_total,
)
from ..runtime import materialize
from ..schemas import DROPOFF, GARBAGE_COLLECTION
from ..sources import tables


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.distinct_sessions(tables.trip_sessions(spark, tables_dir))


def approx_journey_length_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closing reason: sessions, longest journey, and approximate p50/p90/p99."""
    s = _sessions(spark, tables_dir)
    return s.groupBy("session_reason").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("journey_length_seconds").alias("max_seconds"),
        *approx_quantiles("journey_length_seconds", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]),
    )


def concurrent_sessions_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: sessions and rides active during it, and sessions started in it.

    Each session is expanded into the hours it overlaps (bounded by its own
    length in hours), then counted per hour; hours with no session are filled
    from the full hour range with zeros.
    """
    s = _sessions(spark, tables_dir).select("session_id", "ride_id", "session_start_time", "session_end_time")
    one_hour = F.expr("INTERVAL 1 HOUR")
    spans = s.select(
        "session_id",
        "ride_id",
        utc_hour("session_start_time").alias("start_hour"),
        F.explode(F.sequence(utc_hour("session_start_time"), utc_hour("session_end_time"), one_hour)).alias(
            "hour_start"
        ),
    )
    active = spans.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("active_sessions"),
        count_if(F.col("hour_start") == F.col("start_hour")).alias("started_sessions"),
    )
    rides = (
        spans.filter(F.col("ride_id").isNotNull())
        .select("hour_start", "ride_id")
        .distinct()
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("active_rides"))
    )
    bounds = s.agg(
        F.min(utc_hour("session_start_time")).alias("lo"), F.max(utc_hour("session_end_time")).alias("hi")
    )
    hours = bounds.select(F.explode(F.sequence("lo", "hi", one_hour)).alias("hour_start"))
    return (
        hours.join(active, "hour_start", "left")
        .join(rides, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("active_sessions", F.lit(0)).cast("long").alias("active_sessions"),
            F.coalesce("active_rides", F.lit(0)).cast("long").alias("active_rides"),
            F.coalesce("started_sessions", F.lit(0)).cast("long").alias("started_sessions"),
        )
    )


def daily_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the session end and closing reason: counts, events, means, totals."""
    s = _sessions(spark, tables_dir).withColumn("session_date", utc_date("session_end_time"))
    return s.groupBy("session_date", "session_reason").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("number_of_ride_events").cast("long").alias("events"),
        F.avg("journey_length_seconds").alias("mean_journey_seconds"),
        F.sum("total_meter_reading").alias("meter_total"),
        count_if(F.col("journey_length_seconds") == 0).alias("zero_length_sessions"),
        F.avg("passenger_count").alias("mean_passengers"),
    )


def daily_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: the distribution of session speeds, undefined speeds counted apart."""
    s = _sessions(spark, tables_dir).select(
        utc_date("session_end_time").alias("session_date"),
        speed(F.col("total_meter_reading"), F.col("journey_length_seconds")).alias("speed"),
    )
    return s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("speed").isNull()).alias("null_speed_sessions"),
        *speed_stats(F.col("speed")),
    )


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed (dropoff) trips by UTC hour of day of their start."""
    s = _sessions(spark, tables_dir).filter(F.col("session_reason") == DROPOFF)
    return s.groupBy(utc_hour_of_day("session_start_time").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("passenger_count").alias("mean_passengers"),
        F.avg("journey_length_seconds").alias("mean_journey_seconds"),
        F.sum("total_meter_reading").alias("meter_total"),
    )


def passenger_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions per passenger count, and the dropoff share within each."""
    s = _sessions(spark, tables_dir)
    g = s.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("sessions"), count_if(F.col("session_reason") == DROPOFF).alias("_dropoffs")
    )
    g = with_grand_total(g, "sessions", "_all")
    return g.select(
        "passenger_count",
        "sessions",
        (F.col("sessions") / F.col("_all")).alias("share"),
        (F.col("_dropoffs") / F.col("sessions")).alias("dropoff_share"),
    )


def longest_sessions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k longest sessions; ties by session id. A top-k: each task keeps k rows."""
    s = _sessions(spark, tables_dir)
    order = [F.col("journey_length_seconds").desc(), F.col("session_id").asc()]
    top = s.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "session_id",
        "ride_id",
        "journey_length_seconds",
        "number_of_ride_events",
        "session_reason",
        "session_start_time",
    )


def zero_length_session_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: sessions of zero length (single events, stragglers) and their share."""
    s = _sessions(spark, tables_dir)
    zero = F.col("journey_length_seconds") == 0
    g = s.groupBy(utc_date("session_end_time").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(zero).alias("zero_length"),
        count_if(zero & (F.col("session_reason") == DROPOFF)).alias("zero_length_dropoff"),
    )
    return g.withColumn("zero_length_share", F.col("zero_length") / F.col("sessions"))


def ride_session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ride: sessions, how they ended, events, first start and last end."""
    s = _sessions(spark, tables_dir)
    return s.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("session_reason") == DROPOFF).alias("dropoff_sessions"),
        count_if(F.col("session_reason") == GARBAGE_COLLECTION).alias("gc_sessions"),
        F.sum("number_of_ride_events").cast("long").alias("events"),
        F.min("session_start_time").alias("first_start"),
        F.max("session_end_time").alias("last_end"),
    )


def sessions_per_ride_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides produced 1, 2, ... sessions, and how many of those never dropped off."""
    s = _sessions(spark, tables_dir).filter(F.col("ride_id").isNotNull())
    per_ride = s.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("sessions_per_ride"),
        F.max((F.col("session_reason") == DROPOFF).cast("int")).alias("_has_dropoff"),
    )
    return per_ride.groupBy("sessions_per_ride").agg(
        F.count(F.lit(1)).alias("rides"), count_if(F.col("_has_dropoff") == 0).alias("rides_without_dropoff")
    )


def sessions_crossing_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that start on one UTC day and end on a later one."""
    s = _sessions(spark, tables_dir)
    return s.select(
        "session_id",
        "ride_id",
        utc_date("session_start_time").alias("start_date"),
        utc_date("session_end_time").alias("session_date"),
        "journey_length_seconds",
    ).filter(F.col("start_date") < F.col("session_date"))


def session_table_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids written more than once, with their number of copies."""
    s = tables.trip_sessions(spark, tables_dir)
    return (
        s.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("ride_id").alias("ride_id"),
            utc_date(F.max("session_end_time")).alias("session_date"),
        )
        .filter(F.col("copies") > 1)
    )


def session_end_forecast(spark: SparkSession, tables_dir: str, holdout_share: float = 0.2) -> DataFrame:
    """Dropoff likelihood of a session from what is known while it is open.

    Sessions are cut off after 1, 2, 4, 8, ... events, as long as they were still
    open then: one that times out is open after its last event, one that ends in a
    dropoff is not. What is known at a cut is the number of events so far and the
    UTC hour in which the session began.

    Each row holds the dropoff rate of one such state, learned on a training split
    of the session ids, with its prediction, and how many cut sessions of the
    held-out split were in that state and were predicted rightly. States without
    training sessions predict by the overall rate.
    """
    s = _sessions(spark, tables_dir)
    n, dropped = F.col("number_of_ride_events"), F.coalesce(F.col("session_reason") == DROPOFF, F.lit(False))
    open_until = n - dropped.cast("int")
    groups = s.filter(open_until >= 1).groupBy(
        F.floor(F.log2(open_until)).cast("int").alias("last_cut"),
        utc_hour_of_day("session_start_time").alias("start_hour"),
        dropped.alias("dropped"),
        (F.pmod(F.xxhash64("session_id"), F.lit(1000)) < int(holdout_share * 1000)).alias("held_out"),
    ).agg(F.count(F.lit(1)).alias("n"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    train, test, dropoff = ~F.col("held_out"), F.col("held_out"), F.col("dropped")
    states = materialize(
        groups.withColumn("cut", F.explode(F.sequence(F.lit(0), F.col("last_cut"))))
        .groupBy("cut", "start_hour")
        .agg(
            total(train).alias("train_sessions"), total(train & dropoff).alias("train_dropoffs"),
            total(test).alias("test_sessions"), total(test & dropoff).alias("test_dropoffs"),
        )
    )
    overall = states.agg(F.try_divide(F.sum("train_dropoffs"), F.sum("train_sessions"))).first()[0]
    rate = F.try_divide(F.col("train_dropoffs"), F.col("train_sessions"))
    expects_dropoff = F.coalesce(rate, F.lit(overall), F.lit(0.0)) >= 0.5
    return states.select(
        F.pow(F.lit(2.0), "cut").cast("long").alias("events_so_far"),
        "start_hour",
        "train_sessions",
        rate.alias("dropoff_rate"),
        F.when(expects_dropoff, DROPOFF).otherwise(GARBAGE_COLLECTION).alias("predicted_reason"),
        "test_sessions",
        F.when(expects_dropoff, F.col("test_dropoffs")).otherwise(F.col("test_sessions") - F.col("test_dropoffs")).alias("test_correct"),
    )
