"""Whole trips and journeys: sessions joined, measured along their path, and counted by area."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import micros, seconds_between, utc_date
from ..operators.intervals import GROUP_START, with_group_start
from ..operators.sequence import with_previous
from ..operators.sessionize import SEQ, TERM, SessionRule, label_sessions, points_rule
from ..runtime import materialize, work_dir
from ..schemas import DROPOFF, GARBAGE_COLLECTION
from ..sources import tables

EARTH_RADIUS_KM = 6371.0088
#: Longer than all time that a timestamp can span, so silence never closes a trip.
NO_GAP_SECONDS = 1e12


def journey_rule(gap_seconds: float = 12 * 3600, closing: str = "purchase") -> SessionRule:
    """The session rule for a shop's event log: a user's journey ends with a purchase or with silence."""
    return SessionRule(
        key="user_id", event_time="ts", clock="ts", walk=("ts", "event_id", TERM, "event_type"), last_ties="latest",
        status="event_type", terminal=closing, gap_seconds=float(gap_seconds), chunk_seconds=86400, id_cols=(),
    )


def purchase_journeys(
    spark: SparkSession, tables_dir: str, gap_seconds: float = 12 * 3600, closing: str = "purchase"
) -> DataFrame:
    """Journeys of a shop's users: their events up to a purchase or a silence of ``gap_seconds``.

    Events without a user or time are left out; repeated rows count.
    """
    rule = journey_rule(gap_seconds, closing)
    events = tables.shop_events(spark, tables_dir).filter(F.col("ts").isNotNull())
    return (
        label_sessions(events, rule).groupBy("user_id", F.col(SEQ).alias("journey_seq"))
        .agg(
            F.min("ts").alias("start_time"), F.max("ts").alias("end_time"), F.count(F.lit(1)).alias("events"),
            F.min(F.struct(*rule.walk)).alias("_first"), F.max(TERM).alias("purchased"),
        )
        .select(
            "user_id", "journey_seq", "start_time", "end_time", seconds_between("start_time", "end_time").alias("length_seconds"),
            "events", F.col("_first.event_type").alias("entry_event_type"), "purchased",
        )
    )


def stitch_split_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole trips: stored sessions of a ride whose time spans overlap or touch become one.

    Meter reading and passengers are those of the session that ends last. Sessions
    without a ride id stay as they are.
    """
    sessions = materialize(tables.distinct_sessions(tables.trip_sessions(spark, tables_dir)))
    grouped = with_group_start(sessions, "ride_id", "session_start_time", "session_end_time").withColumn("_alone", F.lit(None).cast("string"))
    alone = sessions.filter(F.col("ride_id").isNull()).withColumns({GROUP_START: F.col("session_start_time"), "_alone": F.col("session_id")})
    last = F.min(
        F.struct(
            (-micros("session_end_time")).alias("e"), (-micros("session_start_time")).alias("s"), "session_id",
            "total_meter_reading", "passenger_count",
        )
    )
    trips = grouped.unionByName(alone).groupBy("ride_id", GROUP_START, "_alone").agg(
        F.min("session_start_time").alias("trip_start_time"),
        F.max("session_end_time").alias("trip_end_time"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("number_of_ride_events").alias("number_of_ride_events"),
        F.max(F.col("session_reason") == DROPOFF).alias("_dropoff"),
        last.alias("_last"),
    )
    return trips.select(
        "ride_id", "trip_start_time", "trip_end_time",
        seconds_between("trip_start_time", "trip_end_time").alias("journey_length_seconds"),
        "sessions", "number_of_ride_events",
        F.when(F.col("_dropoff"), DROPOFF).otherwise(GARBAGE_COLLECTION).alias("session_reason"),
        "_last.total_meter_reading", "_last.passenger_count",
    )


def positioned_rule(gap_seconds: float) -> SessionRule:
    """The stored events' rule, with position as the last resort in the walk."""
    rule = points_rule(gap_seconds)
    return replace(rule, walk=(*rule.walk, "latitude", "longitude"))


def has_position(latitude: str | Column = "latitude", longitude: str | Column = "longitude") -> Column:
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance between two positions in degrees, along a great circle (haversine formula)."""
    north, east = F.radians(F.col(lat2) - F.col(lat1)), F.radians(F.col(lon2) - F.col(lon1))
    half = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def trip_distance_vs_meter(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Per session of the stored events: the distance along its positions and what its meter gained.

    Rows without a valid position are passed over. A session with fewer than two
    positions has no distance.
    """
    rule = positioned_rule(gap_seconds)
    points = tables.ride_points(spark, tables_dir).select(
        "ride_id", "timestamp", "point_idx", "ride_status", "meter_reading", "passenger_count", "latitude", "longitude"
    )
    rows = materialize(label_sessions(points, rule))
    ends = rows.groupBy("ride_id", SEQ).agg(
        F.count(F.lit(1)).alias("number_of_ride_events"),
        (F.max(F.struct(*rule.walk))["meter_reading"] - F.min(F.struct(*rule.walk))["meter_reading"]).alias("meter_gain"),
    )
    located = with_previous(rows.filter(has_position()), "ride_id", list(rule.walk), [SEQ, "latitude", "longitude"], chunked=True)
    step = F.when(F.col(f"prev_{SEQ}") == F.col(SEQ), great_circle_km("prev_latitude", "prev_longitude", "latitude", "longitude"))
    paths = located.groupBy("ride_id", SEQ).agg(F.sum(step).alias("path_km"), F.max(step).alias("longest_step_km"))
    return ends.join(paths, ["ride_id", SEQ], "left").select(
        "ride_id", F.col(SEQ).alias("session_seq"), "number_of_ride_events", "path_km", "longest_step_km", "meter_gain",
        F.when(F.col("meter_gain") != 0, F.try_divide("path_km", "meter_gain")).alias("km_per_meter_unit"),
    )


def trip_flows_between_areas(spark: SparkSession, tables_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Trips and their mean duration from area to area, an area being a hundredth of a degree each way.

    A trip is all rows of a ride up to a dropoff, however long it is silent. Repeated
    rows count once; trips of one row or without a valid position at either end are left out.
    """
    rule = positioned_rule(NO_GAP_SECONDS)
    points = tables.ride_points(spark, tables_dir).filter(F.col("ride_id").isNotNull()).distinct()
    trips = label_sessions(points, rule).groupBy("ride_id", SEQ).agg(
        F.count(F.lit(1)).alias("n"), F.max(TERM).alias("ended"),
        F.min(F.struct(*rule.walk)).alias("a"), F.max(F.struct(*rule.walk)).alias("b"),
    )
    whole = trips.filter(
        F.col("ended") & (F.col("n") > 1) & has_position("a.latitude", "a.longitude") & has_position("b.latitude", "b.longitude")
    )
    cell = lambda c: F.floor(F.col(c) * cells_per_degree).cast("int")
    return whole.groupBy(
        cell("a.latitude").alias("from_lat"), cell("a.longitude").alias("from_lon"),
        cell("b.latitude").alias("to_lat"), cell("b.longitude").alias("to_lon"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg(seconds_between("a.timestamp", "b.timestamp")).alias("mean_trip_seconds"))


#: Off: a join by ride and session id may use buckets by ride alone.
BUCKETED_JOIN = "spark.sql.requireAllClusterKeysForCoPartition"


def add_to_ride_buckets(sessions: DataFrame, table: str, buckets: int, path: str) -> None:
    """Append sessions to a catalog table bucketed by ride id, creating it at ``path`` if it is missing.

    Stored rows stay where they are. Before the write, rows are gathered by ride so that
    a bucket gets few files; adaptive execution splits the rows of a ride that is too large for a task.
    """
    rows = sessions.withColumn("session_date", utc_date("session_end_time")).hint("rebalance", "ride_id")
    rows.write.mode("append").bucketBy(buckets, "ride_id").option("path", path).saveAsTable(table)


def new_for_ride_buckets(sessions: DataFrame, table: str, buckets: int) -> DataFrame:
    """The ``sessions`` whose ids the bucketed table does not hold yet, one row each.

    Copies of a session have the same ride. So the batch is dealt by ride into as many
    parts as there are buckets, and the stored rows are joined where they are (see
    :data:`BUCKETED_JOIN`).
    """
    stored = sessions.sparkSession.table(table)
    by_ride = sessions.repartition(buckets, "ride_id").dropDuplicates(["ride_id", "session_id"])
    known = by_ride.where("ride_id IS NOT NULL").join(stored.select("ride_id", "session_id"), ["ride_id", "session_id"], "left_anti")
    without = by_ride.where("ride_id IS NULL").join(stored.where("ride_id IS NULL").select("session_id"), "session_id", "left_anti")
    return known.select(sessions.columns).unionByName(without.select(sessions.columns))


def merge_into_ride_buckets(sessions: DataFrame, table: str, buckets: int, path: str) -> None:
    """Add the sessions whose ids the bucketed table does not hold yet, one row each."""
    conf = sessions.sparkSession.conf
    before = conf.get(BUCKETED_JOIN)
    conf.set(BUCKETED_JOIN, "false")
    try:
        new = materialize(new_for_ride_buckets(sessions, table, buckets))
    finally:
        conf.set(BUCKETED_JOIN, before)
    add_to_ride_buckets(new, table, buckets, path)


def read_ride_buckets(spark: SparkSession, table: str, buckets: int) -> DataFrame:
    """The bucketed table with the number of each row's ``bucket``; grouping by ride needs no shuffle."""
    return spark.table(table).withColumn("bucket", F.pmod(F.hash("ride_id"), F.lit(buckets)))


def session_table_by_ride_bucket(
    spark: SparkSession, tables_dir: str, buckets: int | None = None, table: str | None = None, path: str | None = None
) -> DataFrame:
    """Store the session table bucketed by ride id and read it back.

    By default there are as many buckets as shuffle partitions (two at least), in a new table.
    """
    buckets = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = table or f"sessions_by_ride_{uuid.uuid4().hex}"
    add_to_ride_buckets(tables.trip_sessions(spark, tables_dir), table, buckets, path or work_dir(spark, table))
    return read_ride_buckets(spark, table, buckets)
