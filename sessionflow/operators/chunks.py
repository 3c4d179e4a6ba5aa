"""Time chunks that split each key's rows into bounded slices.

The chunked scans partition rows by (key, chunk of clock time). A chunk is an
interval of ``chunk_seconds``; where a key has more than ``target_rows`` rows in
one, that interval alone is cut into slices of about ``target_rows`` rows. The
crowded intervals come from an exact count, a map-side partial aggregate, so
rows far away in time do not change how a busy hour is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND
from ..runtime import materialize

CHUNK = "_s_chunk"
DEFAULT_TARGET_ROWS = 1_000_000
#: Crowded intervals that are broadcast (under 100 bytes each); more are joined by a shuffle.
BROADCAST_INTERVALS = 1_000_000


def crowded_intervals(df: DataFrame, key: str, interval: str, clock_us: str, target_rows: int) -> DataFrame:
    """(key, interval, _from_us, _width_us): where to start cutting, and into what, for each interval with too many rows."""
    counts = df.groupBy(key, interval).agg(
        F.count(F.lit(1)).alias("_n"), F.min(clock_us).alias("_from_us"), F.max(clock_us).alias("_to_us")
    )
    span = F.col("_to_us") - F.col("_from_us") + 1
    width = F.greatest(F.lit(1).cast("long"), F.ceil(span * F.lit(float(target_rows)) / F.col("_n")).cast("long"))
    return counts.filter(F.col("_n") > target_rows).select(key, interval, "_from_us", width.alias("_width_us"))


def with_chunks(
    df: DataFrame,
    key: str,
    clock: str,
    chunk_seconds: int = 3600,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``_s_chunk``: the start of the row's slice of clock time, in microseconds.

    Chunks of a key rise with time. ``df`` is read twice (the counts and the
    rows), so callers materialize an expensive input first.
    """
    us, interval = "_s_clock_us", "_s_interval"
    chunk_us = F.lit(int(chunk_seconds) * MICROS_PER_SECOND)
    rows = df.withColumn(us, F.unix_micros(F.col(clock))).withColumn(interval, F.col(us) - F.pmod(F.col(us), chunk_us))
    crowded = materialize(crowded_intervals(rows, key, interval, us, target_rows))
    if crowded.count() <= BROADCAST_INTERVALS:
        crowded = F.broadcast(crowded)
    since = F.col(us) - F.col("_from_us")
    slice_start = F.col("_from_us") + since - F.pmod(since, F.col("_width_us"))
    rows = rows.join(crowded, [key, interval], "left")
    return rows.withColumn(CHUNK, F.coalesce(slice_start, F.col(interval))).drop(us, interval, "_from_us", "_width_us")
