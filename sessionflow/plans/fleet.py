"""Reports for running a fleet: congestion, the next passenger near a dropoff, and tomorrow's demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import seconds_between, utc_date, utc_hour_of_day
from ..operators.sequence import with_previous
from ..operators.sessionize import SEQ, label_sessions
from ..runtime import materialize
from ..sources import tables
from .trips import EARTH_RADIUS_KM, great_circle_km, has_position, positioned_rule

#: Days' worth of observations that an area's usual level may weigh in the forecast; 0 trusts the hour's own mean alone.
PRIOR_DAYS = (0, 1, 3, 10, 30)


def _cell(c: str, cells_per_degree: int) -> Column:
    return F.floor(F.col(c) * cells_per_degree).cast("int")


def traffic_speed_by_area(
    spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0, cells_per_degree: int = 100
) -> DataFrame:
    """Driving speed by area and UTC hour of day, an area being a hundredth of a degree each way.

    A step leads from one position of a session to the next at a later time and belongs
    to the area and hour where it begins. Rows without a valid position are passed over.
    """
    rule = positioned_rule(gap_seconds)
    rows = materialize(label_sessions(tables.ride_points(spark, tables_dir), rule))
    place = ["timestamp", "latitude", "longitude"]
    located = with_previous(rows.filter(has_position()), "ride_id", list(rule.walk), [SEQ, *place], chunked=True)
    steps = located.filter((F.col(f"prev_{SEQ}") == F.col(SEQ)) & (F.col("prev_timestamp") < F.col("timestamp"))).select(
        "ride_id",
        _cell("prev_latitude", cells_per_degree).alias("area_lat"),
        _cell("prev_longitude", cells_per_degree).alias("area_lon"),
        utc_hour_of_day("prev_timestamp").alias("hour"),
        great_circle_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"),
        seconds_between("prev_timestamp", "timestamp").alias("seconds"),
    )
    # By ride first: so rides are counted without a distinct over all steps of a busy area.
    by_ride = steps.groupBy("area_lat", "area_lon", "hour", "ride_id").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("km").alias("km"), F.sum("seconds").alias("seconds")
    )
    return by_ride.groupBy("area_lat", "area_lon", "hour").agg(
        F.sum("steps").alias("steps"),
        F.count(F.lit(1)).alias("rides"),
        F.sum("km").alias("km"),
        (F.sum("km") / (F.sum("seconds") / 3600)).alias("speed_kmh"),
    )


def _on_globe(latitude: str, longitude: str) -> dict[str, Column]:
    """A position as kilometres from the earth's centre, so that neither poles nor the date line are special."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def next_pickup_near_dropoff(
    spark: SparkSession, tables_dir: str, wait_seconds: int = 900, radius_km: float = 5.0
) -> DataFrame:
    """For every dropoff: how many pickups of other rides follow within the wait and radius, and the nearest.

    Positions fall into cubes and times into slots, both twice as wide as what a dropoff reaches.
    A pickup lies in one of them, and a dropoff looks into those that its reach touches,
    so rows meet by equal keys and every pair at most once. Repeated rows count once;
    rows without a ride or a valid position are left out.
    """
    points = tables.ride_points(spark, tables_dir).filter(
        F.col("ride_id").isNotNull() & F.col("ride_status").isin("pickup", "dropoff") & has_position()
    ).distinct()
    # A little more than the radius, so that rounding loses no pair; the exact distance decides.
    reach, wait = radius_km * 1.0001 + 0.001, wait_seconds * 1_000_000
    cube, slot = 4 * reach, 2 * wait + 1
    us = F.unix_micros("timestamp")
    pickups = points.filter(F.col("ride_status") == "pickup").select(
        F.col("ride_id").alias("next_ride_id"), F.col("timestamp").alias("next_pickup_time"),
        F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"),
        F.floor(us / slot).alias("slot"),
        *(F.floor(c / cube).alias(n) for n, c in _on_globe("latitude", "longitude").items()),
    )
    # Dropoffs that differ only in other columns have the same candidates.
    dropoffs = points.filter(F.col("ride_status") == "dropoff").groupBy("ride_id", "timestamp", "latitude", "longitude").agg(
        F.count(F.lit(1)).cast("int").alias("copies")
    )
    looking = dropoffs.withColumn("slot", F.explode(F.sequence(F.floor(us / slot), F.floor((us + wait) / slot))))
    for name, c in _on_globe("latitude", "longitude").items():
        looking = looking.withColumn(name, F.explode(F.sequence(F.floor((c - reach) / cube), F.floor((c + reach) / cube))))
    km = great_circle_km("latitude", "longitude", "to_lat", "to_lon")
    later = F.unix_micros("next_pickup_time") - us
    keys = ["slot", "x", "y", "z"]
    here, there = looking.alias("d"), pickups.alias("p")
    near = [F.col(f"d.{k}") == F.col(f"p.{k}") for k in keys]
    near += [F.col("ride_id") != F.col("next_ride_id"), later.between(0, wait), km <= radius_km]
    found = here.join(there, near, "left").groupBy("ride_id", "timestamp", "latitude", "longitude", "copies").agg(
        F.count("next_ride_id").alias("candidates"),
        F.min(F.when(F.col("next_ride_id").isNotNull(), F.struct(km.alias("km"), "next_pickup_time", "next_ride_id"))).alias("next"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "ride_id", F.col("timestamp").alias("dropoff_time"), "latitude", "longitude", "candidates",
        "next.next_ride_id", "next.next_pickup_time", F.col("next.km").alias("next_km"),
    )


def _held_out_error(prior_days: int) -> Column:
    """Squared error of forecasting each past day of an area's hour from the other days.

    With ``n`` days, their sum ``s`` and sum of squares ``q``, the sum over days needs no row for each.
    """
    n, s, q = F.col("days"), F.col("seen"), F.col("squares")
    known = s + prior_days * F.col("usual")
    spread = F.pow(n + prior_days, F.lit(2)) * q - 2 * (n + prior_days) * known * s + n * known * known
    return F.try_divide(spread, F.pow(n - 1 + prior_days, F.lit(2)))


def pickup_demand_forecast(spark: SparkSession, tables_dir: str, cells_per_degree: int = 10) -> DataFrame:
    """Expected and actual pickups by area and hour for the last day with a pickup, learned from the days before.

    An hour's own mean is drawn towards the area's usual level, which is its daily mean
    shared out like the whole fleet's day. How strongly is learned, too: by the weight of
    :data:`PRIOR_DAYS` that forecasts the past days best, each from the others.
    """
    pickups = tables.ride_points(spark, tables_dir).filter((F.col("ride_status") == "pickup") & has_position()).distinct()
    counts = materialize(
        pickups.groupBy(
            _cell("latitude", cells_per_degree).alias("area_lat"), _cell("longitude", cells_per_degree).alias("area_lon"),
            utc_date("timestamp").alias("day"), utc_hour_of_day("timestamp").alias("hour"),
        ).agg(F.count(F.lit(1)).alias("n"))
    )
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days if last else 0
    past = counts.filter(F.col("day") < F.lit(last))
    area, key = ["area_lat", "area_lon"], ["area_lat", "area_lon", "hour"]
    own = past.groupBy(*key).agg(F.sum("n").alias("seen"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    hours = past.groupBy("hour").agg(F.sum("n").alias("fleet"))
    total = past.agg(F.sum("n")).first()[0] or 0
    grid = past.groupBy(*area).agg(F.sum("n").alias("area_total")).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    cells = materialize(
        grid.join(F.broadcast(hours), "hour", "left").join(own, key, "left").na.fill(0, ["fleet", "seen", "squares"])
        .withColumn("days", F.lit(days))
        .withColumn("usual", F.try_divide(F.col("area_total") * F.col("fleet"), F.lit(float(days * total))))
    )
    errors = cells.agg(*(F.sum(_held_out_error(k)) for k in PRIOR_DAYS)).first()
    _, weight = min(((e, k) for e, k in zip(errors, PRIOR_DAYS) if e is not None), default=(0.0, 0))
    actual = counts.filter(F.col("day") == F.lit(last)).select(*key, F.col("n").alias("actual_pickups"))
    return cells.join(actual, key, "left").select(
        *key,
        F.try_divide(F.col("seen") + weight * F.col("usual"), F.lit(float(days + weight))).alias("expected_pickups"),
        F.coalesce("actual_pickups", F.lit(0)).cast("long").alias("actual_pickups"),
    )
