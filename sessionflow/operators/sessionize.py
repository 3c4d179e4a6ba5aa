"""Batch sessionization as a chunked scan.

The session rule, per key, walking rows in a fixed order (the *walk*):

1. If a session is open and the row's clock is later than its deadline, the
   session closes as ``GARBAGE_COLLECTION``.
2. The row joins the open session, or opens one.
3. If the row is terminal (status exactly ``dropoff``), the session closes as
   ``DROPOFF``; otherwise the deadline becomes the greatest event time in the
   session, truncated to the second, plus the gap.

Sessions still open at the end close as ``GARBAGE_COLLECTION``.

A *leg* is the run of rows between terminal rows. Within a leg the greatest
event time only grows, and a row opens a session exactly when its clock is
later than the deadline set by the rows before it in the leg. So the rule is a
set of prefix scans (count of terminal rows, running maximum, count of opens),
and prefix scans split: rows are partitioned by (key, chunk), where a chunk is
a fixed slice of clock time. Each task scans its chunk with window functions,
small per-chunk tables carry the totals of earlier chunks, and one join brings
them back. No task ever holds a whole key, so one key with a third of all rows
still spreads over as many tasks as it has chunks, and the only full shuffle of
the rows is the one that partitions them by (key, chunk).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import uuid_text
from ..functions.time import MICROS_PER_SECOND, floor_to_second, micros, seconds_between, utc_date
from ..runtime import materialize_bucketed, materialize_counted
from .chunks import CHUNK, DEFAULT_TARGET_ROWS, with_chunks
from ..schemas import DROPOFF, GARBAGE_COLLECTION

TERM = "_s_term"
LEG = "_s_leg"
OPENS = "_s_opens"
SEQ = "_s_seq"
RUN_MAX = "_s_run_max"
_LOCAL_LEG = "_s_local_leg"
_LOCAL_PREV_MAX = "_s_local_prev_max"
_LOCAL_OPENS = "_s_local_opens"
_SEG_MAX = "_s_seg_max"


@dataclass(frozen=True)
class SessionRule:
    """Parameters of the session rule.

    ``walk`` lists the columns that order a key's rows, ascending with nulls
    first; the first must be the clock. ``last_ties`` says which row counts as
    the last event when several share the greatest event time: the one
    ``earliest`` or ``latest`` in the walk. ``id_cols`` name columns of the
    opening row that make the session id; when empty the id comes from the
    session's ordinal within its key. ``chunk_seconds`` is the default slice
    of clock time scanned by one task; slices in which a
    key has more than ``chunk_target_rows`` rows are cut further (see
    :mod:`sessionflow.operators.chunks`).
    """

    key: str = "ride_id"
    event_time: str = "timestamp"
    clock: str = "publish_time"
    walk: tuple[str, ...] = ("publish_time", "arrival_seq")
    last_ties: str = "earliest"
    status: str = "ride_status"
    terminal: str = "dropoff"
    gap_seconds: float = 300.0
    chunk_seconds: int = 3600
    id_cols: tuple[str, ...] = field(default=("publish_time", "arrival_seq"))
    chunk_target_rows: int = DEFAULT_TARGET_ROWS

    def with_gap(self, gap_seconds: float) -> "SessionRule":
        return SessionRule(**{**self.__dict__, "gap_seconds": float(gap_seconds)})

    def with_chunks(self, chunk_seconds: int, chunk_target_rows: int | None = None) -> "SessionRule":
        return SessionRule(
            **{
                **self.__dict__,
                "chunk_seconds": int(chunk_seconds),
                "chunk_target_rows": chunk_target_rows or self.chunk_target_rows,
            }
        )


def message_rule(gap_seconds: float = 300.0, chunk_seconds: int = 3600) -> SessionRule:
    """Messages walked in delivery order: publish time, then arrival sequence."""
    return SessionRule(gap_seconds=float(gap_seconds), chunk_seconds=chunk_seconds)


def event_clock_message_rule(gap_seconds: float = 300.0, chunk_seconds: int = 3600) -> SessionRule:
    """Messages with event time as the only clock (publish time ignored)."""
    return SessionRule(
        clock="timestamp",
        walk=("timestamp", "publish_time", "arrival_seq"),
        gap_seconds=float(gap_seconds),
        chunk_seconds=chunk_seconds,
        id_cols=("publish_time", "arrival_seq"),
    )


def points_rule(gap_seconds: float = 300.0, chunk_seconds: int = 3600) -> SessionRule:
    """Stored events: event time is the clock; ties by point index, terminal
    rows last, then meter reading and passenger count."""
    return SessionRule(
        clock="timestamp",
        walk=("timestamp", "point_idx", TERM, "meter_reading", "passenger_count"),
        last_ties="latest",
        gap_seconds=float(gap_seconds),
        chunk_seconds=chunk_seconds,
        id_cols=(),
    )


def terminal_flag(rule: SessionRule) -> Column:
    """Exact, case-sensitive test for the closing status; false on null."""
    return F.coalesce(F.col(rule.status) == F.lit(rule.terminal), F.lit(False))


def _walk_order(rule: SessionRule) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in rule.walk]


def _neg(c: str) -> Column:
    col = F.col(c)
    if c in ("publish_time", "timestamp"):
        return -F.unix_micros(col)
    if c == TERM:
        return -col.cast("int")
    return -col


def last_event_key(rule: SessionRule) -> list[Column]:
    """Sort key whose maximum is the session's last event."""
    ts = F.col(rule.event_time)
    if rule.last_ties == "latest":
        return [ts] + [F.col(c) for c in rule.walk]
    return [ts] + [_neg(c) for c in rule.walk]


def first_event_key(rule: SessionRule) -> list[Column]:
    """Sort key whose minimum is the session's first event (earliest in walk on ties)."""
    return [F.col(rule.event_time)] + [F.col(c) for c in rule.walk]


def _struct(cols: list[Column], names: list[str]) -> Column:
    return F.struct(*[c.alias(n) for c, n in zip(cols, names)])


ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"


def _bucket_count(spark, n_rows: int) -> int:
    """Buckets for the scanned rows: about a million rows each, at least one per core.

    There are never more than Spark allows; beyond, buckets grow, and sorting them spills.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(max(cores, -(-n_rows // ROWS_PER_BUCKET)), int(spark.conf.get(MAX_BUCKETS)))


def _chunk_carry(per_chunk: DataFrame, key: str, before_name: str, carry_name: str) -> DataFrame:
    """Carry totals across a key's chunks (a segmented scan over a small table).

    ``per_chunk`` has one row per (key, chunk) with ``_n`` (how many segment
    starts, such as terminal rows or opened sessions, the chunk holds) and
    ``_tail_max`` (the greatest event time after the chunk's last segment
    start, or over the whole chunk when it has none). Returns, per chunk,
    ``before_name``: the ``_n`` of all earlier chunks, and ``carry_name``: the
    greatest ``_tail_max`` over the earlier chunks back to and including the
    last one with a segment start, i.e. of the segment still open when the
    chunk begins. The table has one row per chunk, not per event.
    """
    unbounded = Window.unboundedPreceding
    per_key = Window.partitionBy(key).orderBy(CHUNK)
    return (
        per_chunk.withColumn(
            before_name, F.coalesce(F.sum("_n").over(per_key.rowsBetween(unbounded, -1)), F.lit(0).cast("long"))
        )
        .withColumn("_grp", F.sum((F.col("_n") > 0).cast("long")).over(per_key.rowsBetween(unbounded, 0)))
        .withColumn(
            "_grp_max",
            F.max("_tail_max").over(Window.partitionBy(key, "_grp").orderBy(CHUNK).rowsBetween(unbounded, 0)),
        )
        .withColumn(carry_name, F.lag("_grp_max").over(per_key))
        .select(key, CHUNK, before_name, carry_name)
    )


def label_sessions(
    df: DataFrame, rule: SessionRule, checkpoint: bool = True, input_materialized: bool = False
) -> DataFrame:
    """Label every row with its session.

    Adds ``_s_seq`` (the session's ordinal within its key, in opening order,
    from 1), ``_s_opens`` (the row opened its session), ``_s_leg`` (terminal
    rows before it), ``_s_term`` (the row is terminal) and ``_s_run_max`` (the
    greatest event time in the row's session up to and including the row).
    Rows with a null key are left out.

    With ``checkpoint`` the input is materialized in the checkpoint folder
    (it is read twice: per-key counts and rows), and the rows after the first
    scan are written as a table bucketed by (key, chunk), so the carries and
    the final rows neither recompute the input (for messages, a JSON decode)
    nor shuffle the rows again. With ``input_materialized`` the input is
    already a stored table and is only counted, not copied.
    """
    key, ts = rule.key, rule.event_time
    gap_us = int(round(rule.gap_seconds * MICROS_PER_SECOND))
    unbounded = Window.unboundedPreceding

    rows = df.filter(F.col(key).isNotNull()).withColumn(TERM, terminal_flag(rule))
    n_rows = None
    if checkpoint and input_materialized:
        n_rows = rows.count()
    elif checkpoint:
        # The input is read twice below (per-key counts and the rows).
        rows, n_rows = materialize_counted(rows)
    rows = with_chunks(rows, key, rule.clock, rule.chunk_seconds, rule.chunk_target_rows)
    if checkpoint:
        # The windows' shuffle deals rows just as the buckets below do, so a task writes one bucket.
        buckets = _bucket_count(df.sparkSession, n_rows)
        rows = rows.repartition(buckets, key, CHUNK)
    in_chunk = Window.partitionBy(key, CHUNK).orderBy(*_walk_order(rule))
    before = in_chunk.rowsBetween(unbounded, -1)
    upto = in_chunk.rowsBetween(unbounded, Window.currentRow)

    # Scan 1, inside each chunk: terminal rows before the row, and the
    # greatest event time before it in the same leg.
    rows = rows.withColumn(
        _LOCAL_LEG, F.coalesce(F.sum(F.col(TERM).cast("long")).over(before), F.lit(0).cast("long"))
    )
    prev = F.max(_struct([F.col(_LOCAL_LEG), F.col(ts)], ["l", "t"])).over(before)
    rows = rows.withColumn("_s_prev", prev).withColumn(
        _LOCAL_PREV_MAX, F.when(F.col("_s_prev.l") == F.col(_LOCAL_LEG), F.col("_s_prev.t"))
    ).drop("_s_prev")
    if checkpoint:
        rows = materialize_bucketed(rows, [key, CHUNK], buckets)

    # Carry 1, per chunk: terminal rows in earlier chunks, and the greatest
    # event time of the leg still open when the chunk starts.
    tail = F.max(_struct([F.col(_LOCAL_LEG), F.col(ts)], ["l", "t"]))
    legs = rows.groupBy(key, CHUNK).agg(F.sum(F.col(TERM).cast("long")).alias("_n"), tail.alias("_tail"))
    legs = legs.withColumn("_tail_max", F.when(F.col("_tail.l") == F.col("_n"), F.col("_tail.t")))
    legs = _chunk_carry(legs, key, "_legs_before", "_carry_max")

    rows = rows.join(legs, [key, CHUNK])
    prev_max = F.when(
        F.col(_LOCAL_LEG) == 0, F.greatest(F.col("_carry_max"), F.col(_LOCAL_PREV_MAX))
    ).otherwise(F.col(_LOCAL_PREV_MAX))
    deadline_us = micros(floor_to_second(prev_max)) + F.lit(gap_us)
    rows = (
        rows.withColumn(LEG, F.col("_legs_before") + F.col(_LOCAL_LEG))
        .withColumn(OPENS, prev_max.isNull() | (micros(rule.clock) > deadline_us))
        .drop("_legs_before", "_carry_max", _LOCAL_PREV_MAX)
    )

    # Scan 2, inside each chunk: opens so far, and the running maximum of
    # event time within the current local session segment.
    rows = rows.withColumn(_LOCAL_OPENS, F.sum(F.col(OPENS).cast("long")).over(upto))
    seg = F.max(_struct([F.col(_LOCAL_OPENS), F.col(ts)], ["o", "t"])).over(upto)
    rows = rows.withColumn(_SEG_MAX, seg.getField("t"))

    # Carry 2, per chunk: sessions opened in earlier chunks, and the greatest
    # event time of the session still open when the chunk starts.
    opens = rows.groupBy(key, CHUNK).agg(
        F.sum(F.col(OPENS).cast("long")).alias("_n"),
        F.max(_struct([F.col(_LOCAL_OPENS), F.col(ts)], ["o", "t"])).getField("t").alias("_tail_max"),
    )
    opens = _chunk_carry(opens, key, "_opens_before", "_carry_smax")
    rows = rows.join(opens, [key, CHUNK])
    run_max = F.when(
        F.col(_LOCAL_OPENS) == 0, F.greatest(F.col("_carry_smax"), F.col(_SEG_MAX))
    ).otherwise(F.col(_SEG_MAX))
    return (
        rows.withColumn(SEQ, F.col("_opens_before") + F.col(_LOCAL_OPENS))
        .withColumn(RUN_MAX, run_max)
        .drop("_opens_before", "_carry_smax", _LOCAL_OPENS, _SEG_MAX, _LOCAL_LEG)
    )


def summarize(
    labeled: DataFrame,
    rule: SessionRule,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per session of labelled rows.

    Columns: the key, ``_s_seq``, ``n`` (rows), ``start`` and ``end`` (least
    and greatest event time), ``has_terminal``, ``last`` (a struct holding
    ``meter_reading`` and ``passenger_count`` of the last event), ``opening``
    (the walk columns of the row that opened the session), and, when
    ``carry`` names columns, ``first_row`` and ``last_row`` structs holding
    them for the first and last event.

    Everything is a min or max over structs, so the aggregation has a
    map-side partial step and a session of any length costs one partial row
    per map task.
    """
    key, ts = rule.key, rule.event_time
    lk = last_event_key(rule)
    lk_names = [f"k{i}" for i in range(len(lk))]
    last = F.max(
        F.struct(*[c.alias(n) for c, n in zip(lk, lk_names)], F.col("meter_reading"), F.col("passenger_count"))
    )
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min(ts).alias("start"),
        F.max(ts).alias("end"),
        F.max(F.col(TERM)).alias("has_terminal"),
        last.alias("last"),
        F.min(F.struct(*[F.col(c) for c in rule.walk])).alias("opening"),
    ]
    if carry:
        fk = first_event_key(rule)
        fk_names = [f"k{i}" for i in range(len(fk))]
        aggs.append(
            F.min(F.struct(*[c.alias(n) for c, n in zip(fk, fk_names)], *[F.col(c) for c in carry])).alias(
                "first_row"
            )
        )
        aggs.append(
            F.max(F.struct(*[c.alias(n) for c, n in zip(lk, lk_names)], *[F.col(c) for c in carry])).alias(
                "last_row"
            )
        )
    return labeled.groupBy(key, SEQ).agg(*aggs)


def session_id(rule: SessionRule) -> Column:
    """Deterministic UUID text from the key and the opening row.

    Without id columns (stored events have no message id), the id hashes the
    key, the session's start and the session's rank among the key's sessions
    with that same start (only repeated rows share one), so any computation
    that sees a session whole gives it the same id.
    """
    if rule.id_cols:
        parts = [F.col(rule.key)] + [
            F.unix_micros(F.col(f"opening.{c}")) if c in ("publish_time", "timestamp") else F.col(f"opening.{c}")
            for c in rule.id_cols
        ]
    else:
        same_start = Window.partitionBy(rule.key, "start").orderBy(SEQ)
        parts = [F.col(rule.key), F.unix_micros(F.col("start")), F.row_number().over(same_start)]
    return uuid_text(*parts)


def session_rows(summary: DataFrame, rule: SessionRule) -> DataFrame:
    """The session table's columns from a summary (plus ``session_date``)."""
    return summary.select(
        F.col(rule.key).alias("ride_id"),
        session_id(rule).alias("session_id"),
        F.col("last.meter_reading").cast(T.DoubleType()).alias("total_meter_reading"),
        F.col("last.passenger_count").cast(T.LongType()).alias("passenger_count"),
        seconds_between(F.col("start"), F.col("end")).alias("journey_length_seconds"),
        F.col("n").cast(T.LongType()).alias("number_of_ride_events"),
        F.when(F.col("has_terminal"), F.lit(DROPOFF)).otherwise(F.lit(GARBAGE_COLLECTION)).alias("session_reason"),
        F.col("start").alias("session_start_time"),
        F.col("end").alias("session_end_time"),
        utc_date(F.col("end")).alias("session_date"),
    )


def sessionize(events: DataFrame, rule: SessionRule) -> DataFrame:
    """Sessions of a DataFrame of ride events, in the session table's shape."""
    needed = {rule.key, rule.event_time, rule.status, "meter_reading", "passenger_count"}
    needed |= {c for c in rule.walk if c != TERM}
    needed |= set(rule.id_cols)
    slim = events.select(*sorted(needed))
    return session_rows(summarize(label_sessions(slim, rule), rule), rule)
