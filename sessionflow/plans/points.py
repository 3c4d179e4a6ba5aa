"""Reports over the stored raw event table (typed ride events)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import seconds_between, utc_date
from ..operators.aggregates import approx_quantiles, count_if
from ..operators.sequence import with_previous
from ..operators.sessionize import TERM, points_rule, terminal_flag
from ..schemas import PAYLOAD_FIELDS
from ..sources import tables


def approx_distinct_rides_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: events (exact), events without a ride id, approximate distinct rides."""
    p = tables.ride_points(spark, tables_dir)
    return p.groupBy(utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col("ride_id").isNull()).alias("null_ride_events"),
        # HyperLogLog++ with 1% relative standard deviation.
        F.approx_count_distinct("ride_id", 0.01).alias("approx_rides"),
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share of every column of the raw event table (NaN is not null)."""
    p = tables.ride_points(spark, tables_dir)
    counts = p.agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_if(F.col(c).isNull()).alias(c) for c in PAYLOAD_FIELDS],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in PAYLOAD_FIELDS)
    long = counts.selectExpr("rows", f"stack({len(PAYLOAD_FIELDS)}, {stack}) AS (column_name, null_rows)")
    return long.select(
        "column_name",
        "rows",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.try_divide(F.col("null_rows"), F.col("rows").cast("double")).alias("null_share"),
    )


def events_by_status_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and status as written: events and distinct rides."""
    p = tables.ride_points(spark, tables_dir)
    return p.groupBy(utc_date("timestamp").alias("event_date"), "ride_status").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("ride_id").alias("rides")
    )


def raw_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw event table loaded more than once, with their number of copies."""
    p = tables.ride_points(spark, tables_dir)
    return (
        p.groupBy(*PAYLOAD_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def _walk(p: DataFrame) -> DataFrame:
    return p.filter(F.col("ride_id").isNotNull()).withColumn(TERM, terminal_flag(points_rule()))


def ride_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known position and status of every ride, by the stored-event walk order."""
    p = _walk(tables.ride_points(spark, tables_dir))
    key = F.struct(*[F.col(c) for c in points_rule().walk])
    last = F.max(F.struct(key.alias("k"), "latitude", "longitude", "ride_status"))
    g = p.groupBy("ride_id").agg(last.alias("_last"), F.count(F.lit(1)).alias("events"))
    return g.select(
        "ride_id",
        F.col("_last.k.timestamp").alias("last_time"),
        F.col("_last.k.point_idx").alias("point_idx"),
        F.col("_last.latitude").alias("latitude"),
        F.col("_last.longitude").alias("longitude"),
        F.col("_last.ride_status").alias("ride_status"),
        F.col("_last.k.meter_reading").alias("meter_reading"),
        "events",
    )


def _previous_rows(p: DataFrame) -> DataFrame:
    """Each stored event with the meter reading and time of the row before it in
    its ride's walk (event time, point index, terminal last, meter, passengers)."""
    rows = with_previous(
        _walk(p), "ride_id", list(points_rule().walk), ["meter_reading", "timestamp"]
    )
    return rows.withColumnRenamed("prev_meter_reading", "previous_meter_reading").withColumnRenamed(
        "prev_timestamp", "previous_timestamp"
    )


def meter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose cumulative meter reading drops below the ride's previous reading."""
    r = _previous_rows(tables.ride_points(spark, tables_dir))
    return r.filter(F.col("meter_reading") < F.col("previous_meter_reading")).select(
        "ride_id", "timestamp", "point_idx", "meter_reading", "previous_meter_reading", "previous_timestamp"
    )


def gap_tuning_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive events of a ride: exact counts over thresholds and quantiles."""
    r = _previous_rows(tables.ride_points(spark, tables_dir)).filter(F.col("has_previous"))
    iv = r.select(seconds_between(F.col("previous_timestamp"), F.col("timestamp")).alias("interval"))
    return iv.agg(
        F.count(F.lit(1)).alias("intervals"),
        count_if(F.col("interval") > 300).alias("over_300"),
        count_if(F.col("interval") > 43200).alias("over_43200"),
        *approx_quantiles("interval", [0.5, 0.9, 0.99, 0.999], ["p50", "p90", "p99", "p999"]),
    )

