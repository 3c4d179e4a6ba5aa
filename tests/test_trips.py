"""Joined sessions on slices of any size, and the table bucketed by ride."""

import datetime as dt
import os
import random
import uuid

from pyspark.sql import functions as F

from sessionflow.operators.intervals import GROUP_START, with_group_start
from sessionflow.plans import trips
from sessionflow.sources import tables

T0 = dt.datetime(2026, 3, 1)


def test_overlaps_join_across_slices(spark):
    rnd = random.Random(5)
    spans = []
    for _ in range(300):
        start = rnd.randrange(0, 40_000)
        spans.append(("hot" if rnd.random() < 0.7 else "b", start, start + rnd.choice([0, 0, 30, 200, 6000 if rnd.random() < 0.1 else 90])))
    expected, last = {}, {}
    for ride, start, end in sorted(spans):
        group, until = last.get(ride, (None, -1))
        if start > until:
            group = start
        last[ride] = (group, max(until, end))
        expected[ride, group] = expected.get((ride, group), 0) + 1
    df = spark.createDataFrame(
        [(r, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b)) for r, a, b in spans], "ride string, a timestamp, b timestamp"
    )
    for seconds, rows in ((600, 1_000_000), (86400, 7), (86400, 1_000_000)):
        found = with_group_start(df, "ride", "a", "b", seconds, rows).groupBy("ride", GROUP_START).count().collect()
        assert {(r.ride, int((r[GROUP_START] - T0).total_seconds())): r["count"] for r in found} == expected


def test_rides_keep_their_bucket(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    table, path = f"by_ride_{uuid.uuid4().hex}", str(tmp_path / "by-ride")
    stored = trips.session_table_by_ride_bucket(spark, folder, 4, table, path)
    source = tables.trip_sessions(spark, folder)
    assert stored.drop("bucket", "session_date").exceptAll(source).isEmpty() and stored.count() == source.count()
    plan = stored.groupBy("ride_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    batch = tables.session_appends(spark, folder)
    settings = {trips.BUCKETED_JOIN: "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    plan = trips.new_for_ride_buckets(batch, table, 4)._jdf.queryExecution().executedPlan().toString()
    for name in settings:
        spark.conf.unset(name)
    by_ride = plan[:plan.index("SortMergeJoin [session_id")]  # sessions without a ride are compared apart
    assert by_ride.count("Bucketed: true") == 1 and "hashpartitioning(session_id" not in by_ride
    trips.merge_into_ride_buckets(batch, table, 4, path)
    merged = trips.read_ride_buckets(spark, table, 4)
    n = merged.count()
    assert merged.groupBy("ride_id").agg(F.countDistinct("bucket").alias("n")).filter("n > 1").isEmpty()
    ids = source.select("session_id").union(batch.select("session_id")).distinct().count()
    assert merged.select("session_id").distinct().count() == ids
    spark.catalog.refreshTable(table)
    trips.merge_into_ride_buckets(batch, table, 4, path)
    assert trips.read_ride_buckets(spark, table, 4).count() == n
    spark.sql(f"DROP TABLE {table}")
