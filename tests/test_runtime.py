import os

from pyspark.sql import functions as F

from sessionflow import runtime


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = runtime.checkpoint_root(spark)
    a, b = runtime.work_dir(spark, "x"), runtime.work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_materialize_round_trip_and_count(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    m, n = runtime.materialize_counted(df)
    assert n == 1000 and sorted(r["id"] for r in m.collect()) == list(range(1000))


def test_bucketed_materialization_avoids_a_shuffle(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") % 7).cast("string"))
    b = runtime.materialize_bucketed(df, ["k"], 4)
    plan = b.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert b.count() == 1000
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("sessionflow_scan_")]


def test_spread_only_small_inputs(spark, data_dir):
    small = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ride_messages.parquet"))
    assert runtime.spread(small, 8).rdd.getNumPartitions() == 8
    many = spark.range(0, 100, 1, 16)
    assert runtime.spread(many, 8) is many
