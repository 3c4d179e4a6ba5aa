"""Maintenance jobs on a day-partitioned session table.

Each job takes a :class:`DayPartitionedTable` and does its work with Spark; a
rewrite commits a new version atomically.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..sources.sinks import DayPartitionedTable

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def with_session_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("session_date", utc_date("session_end_time"))


def append_sessions(table: DayPartitionedTable, batch: DataFrame) -> None:
    """Plain append: every row of the batch, repeats kept, into its end-day partition."""
    table.append(with_session_date(batch))


def merge_sessions(table: DayPartitionedTable, batch: DataFrame) -> int:
    """Idempotent upsert: add one row per batch session id not yet in the table.

    Only the day partitions that the batch touches are read and written: its
    distinct days, one value each, filter the scan of the table.
    Merging the same batch again adds nothing. Returns the rows added.
    """
    table.create_if_missing()
    new = with_session_date(batch).dropDuplicates(["session_id"])
    days = [r.session_date for r in new.select("session_date").distinct().collect()]
    existing = table.read().filter(F.col("session_date").isin(days)).select("session_date", "session_id")
    to_add = new.join(existing, ["session_date", "session_id"], "left_anti")
    to_add = to_add.persist()
    try:
        added = to_add.count()
        if added:
            table.append(to_add)
    finally:
        to_add.unpersist()
    return added


def dedupe_sessions(table: DayPartitionedTable) -> None:
    """Rewrite the table with one row per session id (copies are equal rows)."""
    table.rewrite(lambda rows: rows.distinct())


def compact(table: DayPartitionedTable, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> dict[str, int]:
    """Rewrite each day partition into as few files as its size needs.

    Partition sizes come from the file listing. Rows of a day are spread over
    ``ceil(bytes / target)`` buckets by a hash of the session id; the shuffle
    on (day, bucket) gives each task one bucket, so each bucket becomes one
    file. The new layout is committed as a new version. Returns the planned
    file count per day.
    """
    sizes = table.files_by_partition()
    plan = {d: max(1, math.ceil(b / target_file_bytes)) for d, (_, b) in sizes.items()}
    spark = table.spark
    buckets = spark.createDataFrame([(d, n) for d, n in plan.items()], "session_date string, _files int")

    def arranged(rows: DataFrame) -> DataFrame:
        day = rows["session_date"].cast("string") == buckets["session_date"]
        rows = rows.join(F.broadcast(buckets), day, "left").drop(buckets["session_date"])
        # Days that are not in the listing, such as those without a date, get one file.
        rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("session_id"), F.coalesce("_files", F.lit(1))))
        return rows.repartition(max(1, sum(plan.values())), "session_date", "_bucket").drop("_files", "_bucket")

    table.rewrite(arranged)
    return plan
