"""What the session job reports about itself: a table that gains a row with every micro-batch.

The row is written before Spark commits the micro-batch, in a folder named for it. A
micro-batch that is replayed after a failure replaces its row by an equal one, so totals
are the same with and without restarts. Each row also carries the totals up to its
micro-batch: the newest one says it all, and older ones may be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import seconds_between, utc_date
from ..operators.aggregates import speed
from ..runtime import materialize, ship_package
from ..schemas import BATCH_REPORT
from ..sources.sinks import conform
from .sessionizer import unpack_rows

#: Counts of a micro-batch that are also summed up from the start, as ``total_<name>``.
SUMMED = ("events_received", "events_processed", "events_dropped", "sessions_processed", "speed_count", "speed_sum")


def measure(walked: DataFrame) -> DataFrame:
    """One row of counts over a micro-batch's output of the session operator."""
    pace = speed(F.col("total_meter_reading").cast("double"), F.col("journey_length_seconds"))
    # One row per ride: the busiest has most rows; of several, the least id counts.
    busiest = F.min(F.when(F.col("received") > 0, F.struct((-F.col("received")).alias("rows"), "ride_id")))
    none = F.lit(0).cast("long")
    return walked.agg(
        F.coalesce(F.sum("received"), none).alias("events_received"),
        F.coalesce(F.sum("number_of_ride_events"), none).alias("events_processed"),
        F.count("watermark_us").alias("events_dropped"),
        F.count("session_id").alias("sessions_processed"),
        F.coalesce(F.sum("held"), none).alias("held"),
        F.count(pace).alias("speed_count"),
        F.sum(pace).alias("speed_sum"),
        F.min(pace).alias("speed_min"),
        F.max(pace).alias("speed_max"),
        busiest.alias("busiest"),
    )


def late_rows(walked: DataFrame) -> DataFrame:
    """The rows that a micro-batch dropped as late, in the late table's columns."""
    at, behind = F.timestamp_micros("late_clock_us"), F.timestamp_micros("watermark_us")
    return walked.where("watermark_us IS NOT NULL").select(
        "ride_id", F.col("late_tie").alias("arrival_seq"), at.alias("publish_time"), F.timestamp_micros("late_ts_us").alias("timestamp"),
        behind.alias("watermark"), seconds_between(at, behind).alias("seconds_behind_watermark"), utc_date(at).alias("publish_date"),
    )


class JobReport:
    """The report table in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.latest: tuple[int, dict] | None = None

    def read(self) -> DataFrame:
        """One row per micro-batch so far, by ``batch``."""
        self.spark.createDataFrame([], BATCH_REPORT).write.mode("append").parquet(f"{self.path}/batch=-1")
        return conform(self.spark.read.schema(BATCH_REPORT).parquet(self.path), BATCH_REPORT).where("batch >= 0")

    def totals(self, before: int | None = None) -> dict:
        """The newest row (before a micro-batch), empty if there is none."""
        rows = self.read() if before is None else self.read().where(F.col("batch") < before)
        newest = rows.orderBy(F.col("batch").desc()).first()
        return newest.asDict() if newest else {}

    def add(self, walked: DataFrame, batch: int, processing_ms: int) -> None:
        """Write the row of micro-batch ``batch``, whose output of the session operator is ``walked``."""
        row = measure(walked).first().asDict()
        before = self.latest[1] if self.latest and self.latest[0] == batch - 1 else self.totals(batch)
        busiest = row.pop("busiest")
        row["busiest_rows"], row["busiest_ride_id"] = (-busiest.rows, busiest.ride_id) if busiest else (None, None)
        row["rides_held"] = before.get("rides_held", 0) + row.pop("held")
        for name in SUMMED:
            known = [v for v in (before.get(f"total_{name}"), row[name]) if v is not None]
            row[f"total_{name}"] = sum(known) if known else None
        for name, pick in (("speed_min", min), ("speed_max", max)):
            known = [v for v in (before.get(f"total_{name}"), row[name]) if v is not None]
            row[f"total_{name}"] = pick(known) if known else None
        row |= {"batch": batch, "processing_ms": processing_ms}
        one = self.spark.createDataFrame([tuple(row[f.name] for f in BATCH_REPORT.fields)], BATCH_REPORT)
        one.drop("batch").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        self.latest = (batch, row)


def job_totals(report: JobReport) -> DataFrame:
    """One row of totals: events received, processed and dropped as late, sessions, and their speeds."""
    newest = report.read().agg(F.max_by(F.struct("*"), "batch").alias("r"))
    counts = ("events_received", "events_processed", "events_dropped", "sessions_processed", "speed_count")
    row = newest.select(
        *(F.coalesce(F.col(f"r.total_{c}"), F.lit(0)).alias(c) for c in counts),
        *(F.col(f"r.total_{c}").alias(c) for c in ("speed_sum", "speed_min", "speed_max")),
    )
    return row.withColumn("speed_mean", F.try_divide("speed_sum", F.col("speed_count").cast("double")))


def open_sessions_gauge(report: JobReport) -> DataFrame:
    """Per micro-batch: rides held in state, sessions closed, and events received, processed, late and still open so far."""
    total = lambda name: F.col(f"total_{name}")
    return report.read().select(
        F.col("batch").alias("batch_id"), F.col("rides_held").alias("rides_in_state"), F.col("sessions_processed").alias("sessions_closed"),
        total("events_received").alias("events_received"), total("events_processed").alias("events_processed"),
        total("events_dropped").alias("events_dropped_late"),
        (total("events_received") - total("events_processed") - total("events_dropped")).alias("open_events"),
    )


def hot_ride_lag(report: JobReport) -> DataFrame:
    """Per micro-batch with events: the busiest ride's rows and share, and how long the micro-batch took."""
    return report.read().where("events_received > 0").select(
        "batch", F.col("events_received").alias("ride_rows"), "busiest_ride_id", "busiest_rows",
        (F.col("busiest_rows") / F.col("events_received")).alias("busiest_share"), "processing_ms",
    )


def _clocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ride and clock of every row in blocks of waiting rows."""
    for batch in blocks:
        for block in batch.column(0):
            rows = unpack_rows(block.as_py())
            yield from pa.table({"ride_id": rows["ride_id"].cast(pa.string()), "clock_us": rows["clock_us"]}).to_batches()


def waiting_rows_by_ride(spark: SparkSession, checkpoint: str, batch: int | None = None, top: int = 20) -> DataFrame:
    """The rides with the most waiting rows in the session job's state after a micro-batch (the newest, unless given).

    ``checkpoint`` is the session query's checkpoint folder, which Spark reads as a table;
    it keeps the state of the last hundred micro-batches, unless set otherwise.
    ``slices`` is the number of minutes of the clock in which a ride's waiting rows lie.
    """
    reader = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "waiting")
    state = (reader if batch is None else reader.option("batchId", batch)).load()
    ship_package(spark)
    rows = state.select("user_map_value.rows").mapInArrow(_clocks, "ride_id string, clock_us bigint")
    minutes = rows.groupBy("ride_id", F.floor(F.col("clock_us") / 60_000_000).alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    # Stored, as both the top and the sum over all rides read it.
    waiting = materialize(minutes.groupBy("ride_id").agg(F.sum("n").alias("waiting_rows"), F.count(F.lit(1)).alias("slices")))
    whole = waiting.agg(F.sum("waiting_rows").alias("all_rows"))
    shares = waiting.orderBy(F.col("waiting_rows").desc(), "ride_id").limit(top).join(F.broadcast(whole))
    return shares.select("ride_id", "waiting_rows", "slices", (F.col("waiting_rows") / F.col("all_rows")).alias("share"))
