"""Readers for the stored tables.

Each reader projects the table to its fixed schema, so later projections and
filters still prune columns and push predicates into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE, RIDE_EVENT, SESSION


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    p = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(p):
        return p
    return os.path.join(tables_dir, name)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ride_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered messages: envelope columns plus the raw payload."""
    return _read(spark, table_path(tables_dir, "ride_messages"), ENVELOPE)


def ride_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw event table (typed ride events)."""
    return _read(spark, table_path(tables_dir, "ride_points"), RIDE_EVENT)


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored session table."""
    return _read(spark, table_path(tables_dir, "trip_sessions"), SESSION)


def session_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch of sessions waiting to be added to the session table."""
    return _read(spark, table_path(tables_dir, "session_appends"), SESSION)


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shop's event log; times without a zone are UTC, whatever the session's zone is."""
    df = spark.read.parquet(table_path(tables_dir, "events"))
    ts = F.col("ts")
    if df.schema["ts"].dataType.typeName() == "timestamp_ntz":
        ts = F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp")
    return df.select("event_id", "user_id", "event_type", ts.alias("ts"))


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id; copies left by retried appends are equal rows.

    Because copies are equal in every column, a plain ``distinct`` keeps one
    per session. It runs as a hash aggregate with a map-side partial step, so
    a session written many times costs one row per map task, not one per copy.
    """
    return sessions.distinct()

