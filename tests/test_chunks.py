"""Chunks of clock time stay near their target size."""

from pyspark.sql import functions as F

from sessionflow.functions.time import utc_date
from sessionflow.operators.chunks import CHUNK, with_chunks


def test_one_far_row_does_not_widen_the_chunks_of_a_busy_ride(spark):
    busy = spark.range(20_000).select(F.lit("hot").alias("ride"), F.timestamp_micros(F.lit(1_772_323_200_000_000) + F.col("id") * 4_000_000).alias("at"))
    far = spark.range(1).select(F.lit("hot").alias("ride"), F.timestamp_micros(F.lit(0)).alias("at"))
    rows = with_chunks(busy.union(far), "ride", "at", chunk_seconds=3600, target_rows=100)
    sizes = [r["count"] for r in rows.groupBy(CHUNK).count().collect()]
    assert sum(sizes) == 20_001 and max(sizes) <= 101
    order = rows.groupBy(CHUNK).agg(F.min("at").alias("a"), F.max("at").alias("b")).orderBy(CHUNK).collect()
    assert all(x["b"] < y["a"] for x, y in zip(order, order[1:]))


def test_the_last_microsecond_of_a_far_day_is_that_day(spark):
    last = spark.sql("SELECT TIMESTAMP '2400-06-30 23:59:59.999999' AS t")
    assert str(last.select(utc_date("t")).first()[0]) == "2400-06-30"
