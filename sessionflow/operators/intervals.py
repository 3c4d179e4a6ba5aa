"""Join overlapping intervals of a key, without one task per key.

Rows are scanned in slices of time (:mod:`sessionflow.operators.chunks`); a small table
with a row per slice carries the greatest end and the last opened group into later slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .chunks import CHUNK, DEFAULT_TARGET_ROWS, with_chunks

GROUP_START = "group_start"


def _carried(rows: DataFrame, key: str, value: str, to: str) -> DataFrame:
    """``rows`` with the greatest ``value`` of the key's earlier slices in ``to``."""
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(key, CHUNK).agg(F.max(value).alias("_most")).withColumn(to, F.max("_most").over(earlier))
    return rows.join(carry.select(key, CHUNK, to), [key, CHUNK])


def with_group_start(
    df: DataFrame, key: str, start: str, end: str, chunk_seconds: int = 86400, chunk_target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Add ``group_start``: the least start of the intervals that overlap or touch, directly or through others.

    It names the group within its key. ``df`` is read more than once, so callers
    store an expensive input first. Rows with a null key are left out.
    """
    rows = with_chunks(df.filter(F.col(key).isNotNull()), key, start, chunk_seconds, chunk_target_rows)
    in_slice = Window.partitionBy(key, CHUNK).orderBy(start)
    rows = rows.withColumn("_end_here", F.max(end).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)))
    rows = _carried(rows, key, end, "_end_before")
    before = F.greatest("_end_here", "_end_before")
    rows = rows.withColumn("_opened", F.when(before.isNull() | (F.col(start) > before), F.col(start)))
    # Rows that start together belong together, whichever of them came first.
    rows = rows.withColumn("_group_here", F.max("_opened").over(in_slice.rangeBetween(Window.unboundedPreceding, 0)))
    rows = _carried(rows, key, "_opened", "_group_before")
    return rows.withColumn(GROUP_START, F.coalesce("_group_here", "_group_before")).drop(
        CHUNK, "_end_here", "_end_before", "_opened", "_group_here", "_group_before"
    )
