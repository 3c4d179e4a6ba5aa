"""Batch sessionization jobs over stored messages and stored events, and the
reports built from their sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND, floor_to_second, micros, seconds_between, utc_date
from ..operators.aggregates import approx_quantiles, count_if, speed, speed_stats
from ..operators.chunks import with_chunks
from ..operators.sequence import with_previous
from ..operators.sessionize import (
    RUN_MAX,
    SEQ,
    TERM,
    OPENS,
    SessionRule,
    event_clock_message_rule,
    label_sessions,
    message_rule,
    points_rule,
    session_rows,
    summarize,
    terminal_flag,
)
from ..runtime import materialize, work_dir
from ..schemas import DROPOFF, GARBAGE_COLLECTION, REJECT_TABLE_BY_DAY, SESSION_TABLE
from ..sources import tables
from ..sources.sinks import DayPartitionedTable, conform
from .ingest import accepted_events, add_rejects, decode_messages

SESSION_COLUMNS = [f.name for f in SESSION_TABLE.fields]
_SLIM = ("ride_id", "timestamp", "ride_status", "meter_reading", "passenger_count")


def _accepted_slim(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    e = accepted_events(tables.ride_messages(spark, tables_dir))
    return e.select(*dict.fromkeys(("publish_time", "arrival_seq") + _SLIM + extra))


def message_sessions(
    spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0, rule: SessionRule | None = None
) -> DataFrame:
    """Sessions of the accepted stored messages, walked in delivery order."""
    rule = rule or message_rule(gap_seconds)
    return session_rows(summarize(label_sessions(_accepted_slim(spark, tables_dir), rule), rule), rule)


def point_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Sessions of the stored raw event table, event time being the only clock."""
    rule = points_rule(gap_seconds)
    slim = tables.ride_points(spark, tables_dir).select("point_idx", *_SLIM)
    return session_rows(summarize(label_sessions(slim, rule), rule), rule)


def batch_sessions_from_messages(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = 300.0,
    session_target: str | None = None,
    reject_target: str | None = None,
) -> DataFrame:
    """Backfill from stored messages: rejects to the reject table, sessions appended by day.

    Returns the session table's content after the run.
    """
    session_target = session_target or work_dir(spark, "sessions")
    reject_target = reject_target or work_dir(spark, "rejects")
    messages = tables.ride_messages(spark, tables_dir)
    # Decode once: rejected rows keep their payload for the reject table,
    # accepted rows keep the typed fields the sessionizer needs.
    decoded = materialize(
        decode_messages(messages).select(
            "arrival_seq",
            "message_id",
            "publish_time",
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
            "reason",
            *_SLIM,
        )
    )
    rejects = DayPartitionedTable(spark, reject_target, REJECT_TABLE_BY_DAY, "publish_date")
    bad = decoded.filter(F.col("reason").isNotNull()).withColumn("publish_date", utc_date("publish_time"))
    add_rejects(rejects, bad)
    rule = message_rule(gap_seconds)
    accepted = decoded.filter(F.col("reason").isNull()).select("publish_time", "arrival_seq", *_SLIM)
    sessions = session_rows(summarize(label_sessions(accepted, rule, input_materialized=True), rule), rule)
    table = DayPartitionedTable(spark, session_target, SESSION_TABLE, "session_date")
    put_sessions(table, sessions)
    return table.read()


def put_sessions(table: DayPartitionedTable, sessions: DataFrame) -> None:
    """Add rebuilt sessions, in place of all earlier ones of the same rides.

    A backfill computes every session of a ride, so running it again, also
    after new input, leaves no session twice. Readers see the old content until
    the new one is complete.
    """
    if table.current_version() is None:
        return table.replace(sessions)
    sessions = materialize(conform(sessions, table.schema))
    rides = sessions.select("ride_id").distinct()
    table.rewrite(lambda stored: stored.join(rides, "ride_id", "left_anti").unionByName(sessions))


def backfill_sessions_from_points(
    spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0, session_target: str | None = None
) -> DataFrame:
    """Rebuild sessions from the stored events and append them to a session table by day."""
    session_target = session_target or work_dir(spark, "sessions")
    table = DayPartitionedTable(spark, session_target, SESSION_TABLE, "session_date")
    put_sessions(table, point_sessions(spark, tables_dir, gap_seconds))
    return table.read()


def sessions_for_day(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    gap_seconds: float = 300.0,
    session_target: str | None = None,
    lookback_days: float = 1.0,
) -> DataFrame:
    """Recompute one UTC day's sessions and replace only that day's partition.

    The day's sessions are those of the whole backfill that end on the day.
    For stored events a row opens a session or not from its previous row
    alone, so they are computed from a window of rows (``lookback_days``
    before the day up to its end plus the gap) plus each ride's last row
    before the window, if it is near enough to share a session with it. A session that still contains that earlier row began
    before the window; only its rides are recomputed from their whole history.
    Sessions are therefore whole and equal to the full backfill's, ids
    included, while the sessionizer only sees about the window's rows.
    """
    points = tables.ride_points(spark, tables_dir)
    if day is None:
        first = points.agg(F.min("timestamp").alias("t")).select(utc_date("t").alias("d")).first()
        day = first["d"] + dt.timedelta(days=7)
    rule = points_rule(gap_seconds)
    day_us = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * MICROS_PER_SECOND
    lo = day_us - int(lookback_days * 86400 * MICROS_PER_SECOND)
    reach = int(round(gap_seconds * MICROS_PER_SECOND)) + MICROS_PER_SECOND
    hi = day_us + 86400 * MICROS_PER_SECOND + reach
    keyed = points.filter(F.col("ride_id").isNotNull()).select("point_idx", *_SLIM)

    def at(us: int) -> Column:
        return F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us))

    # Plain comparisons on the column, so the Parquet scan skips row groups.
    window = keyed.filter((F.col("timestamp") >= at(lo)) & (F.col("timestamp") <= at(hi))).withColumn(
        "_context", F.lit(False)
    )
    walk_cols = [c for c in rule.walk if c != TERM]
    last_before = (
        keyed.filter((F.col("timestamp") < at(lo)) & (F.col("timestamp") >= at(lo - reach)))
        .withColumn(TERM, terminal_flag(rule))
        .groupBy("ride_id")
        .agg(F.max(F.struct(*[F.col(c) for c in rule.walk], "ride_status")).alias("_last"))
        .select("ride_id", *[F.col(f"_last.{c}").alias(c) for c in walk_cols + ["ride_status"]])
        .withColumn("_context", F.lit(True))
    )
    labeled = label_sessions(window.unionByName(last_before), rule)
    summary = summarize(labeled, rule)
    began_earlier = labeled.filter(F.col("_context")).select("ride_id", SEQ)
    whole = summary.join(began_earlier, ["ride_id", SEQ], "left_anti")
    on_day = F.col("session_date") == F.lit(day)
    sessions = session_rows(whole, rule).filter(on_day)
    partial_rides = (
        summary.join(began_earlier, ["ride_id", SEQ], "left_semi")
        .filter(utc_date("end") == F.lit(day))
        .select("ride_id")
        .distinct()
    )
    if not partial_rides.isEmpty():
        rest = keyed.join(partial_rides, "ride_id", "left_semi")
        sessions = sessions.unionByName(session_rows(summarize(label_sessions(rest, rule), rule), rule).filter(on_day))
    table = DayPartitionedTable(spark, session_target or work_dir(spark, "sessions"), SESSION_TABLE, "session_date")
    table.replace_partition(day, sessions)
    return table.read().filter(on_day)


def _session_counts() -> list:
    return [
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("session_reason") == DROPOFF).alias("dropoff_sessions"),
        count_if(F.col("session_reason") == GARBAGE_COLLECTION).alias("gc_sessions"),
        count_if(F.col("number_of_ride_events") == 1).alias("single_event_sessions"),
        F.sum("number_of_ride_events").cast("long").alias("events"),
    ]


def session_counts_by_gap(
    spark: SparkSession, tables_dir: str, gaps: tuple[int, ...] = (60, 300, 900, 3600, 43200)
) -> DataFrame:
    """Session counts of the stored events for several inactivity gaps, in one pass.

    Stored events are walked by event time, so a row opens a session exactly
    when it has no previous row, the previous row is a dropoff, or it is later
    than the previous row's time (truncated to the second) plus the gap. With
    the previous row's values every gap is evaluated on the same rows:
    sessions are rows that open, dropoff sessions are dropoff rows (each
    closes one session), and a session has more than one event exactly when
    its second row does not open while the row before it did.
    """
    rule = points_rule()
    p = tables.ride_points(spark, tables_dir).filter(F.col("ride_id").isNotNull())
    p = p.select("ride_id", "timestamp", "point_idx", "ride_status", "meter_reading", "passenger_count").withColumn(
        TERM, terminal_flag(rule)
    )
    walk = list(rule.walk)
    p = with_chunks(p, "ride_id", "timestamp")
    r = with_previous(p, "ride_id", walk, ["timestamp", TERM], position_col="_pos", chunked=True)
    prev_second = micros("prev_timestamp") - F.pmod(micros("prev_timestamp"), F.lit(MICROS_PER_SECOND))
    for g in gaps:
        r = r.withColumn(
            f"_open_{g}",
            ~F.col("has_previous")
            | F.col(f"prev_{TERM}")
            | (micros("timestamp") > prev_second + F.lit(g * MICROS_PER_SECOND)),
        )
    r = r.drop("prev_timestamp", f"prev_{TERM}", "has_previous")
    r = with_previous(r, "ride_id", walk + ["_pos"], [f"_open_{g}" for g in gaps], chunked=True)
    counts = r.agg(
        F.count(F.lit(1)).alias("events"),
        count_if(F.col(TERM)).alias("dropoffs"),
        *[count_if(F.col(f"_open_{g}")).alias(f"s{g}") for g in gaps],
        *[count_if(~F.col(f"_open_{g}") & F.col(f"prev__open_{g}")).alias(f"m{g}") for g in gaps],
    )
    stack = ", ".join(f"{g}L, s{g}, m{g}" for g in gaps)
    long = counts.selectExpr("events", "dropoffs", f"stack({len(gaps)}, {stack}) AS (gap_seconds, s, m)")
    return long.select(
        F.col("gap_seconds").cast("long").alias("gap_seconds"),
        F.col("s").alias("sessions"),
        F.col("dropoffs").alias("dropoff_sessions"),
        (F.col("s") - F.col("dropoffs")).alias("gc_sessions"),
        (F.col("s") - F.col("m")).alias("single_event_sessions"),
        F.col("events"),
    )


def session_counts_by_clock(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Sessions with publish time as the progress clock versus event time alone.

    The messages are decoded once; both sessionings read the stored result.
    """
    accepted = materialize(_accepted_slim(spark, tables_dir))
    out = None
    for name, rule in (("publish", message_rule(gap_seconds)), ("event", event_clock_message_rule(gap_seconds))):
        sessions = session_rows(summarize(label_sessions(accepted, rule, input_materialized=True), rule), rule)
        counts = sessions.agg(*_session_counts()).select(F.lit(name).alias("clock"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def raw_vs_session_reconciliation(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Per ride: stored events versus events counted in its backfilled sessions."""
    raw = tables.ride_points(spark, tables_dir).groupBy("ride_id").agg(F.count(F.lit(1)).alias("raw_events"))
    sess = point_sessions(spark, tables_dir, gap_seconds).groupBy("ride_id").agg(
        F.sum("number_of_ride_events").cast("long").alias("session_events"),
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("session_reason") == DROPOFF).alias("dropoff_sessions"),
    )
    # Null ride ids never form sessions; an outer join on a null key keeps them apart.
    j = raw.join(sess, raw["ride_id"].eqNullSafe(sess["ride_id"]), "full")
    return j.select(
        F.coalesce(raw["ride_id"], sess["ride_id"]).alias("ride_id"),
        F.coalesce("raw_events", F.lit(0)).cast("long").alias("raw_events"),
        F.coalesce("session_events", F.lit(0)).cast("long").alias("session_events"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("dropoff_sessions", F.lit(0)).cast("long").alias("dropoff_sessions"),
        (F.coalesce("raw_events", F.lit(0)) == F.coalesce("session_events", F.lit(0))).alias("matched"),
    )


def _labeled_messages(spark: SparkSession, tables_dir: str, gap_seconds: float, extra=()) -> tuple:
    rule = message_rule(gap_seconds)
    return label_sessions(_accepted_slim(spark, tables_dir, extra), rule), rule


def label_events_with_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Every accepted event with its ride's session number and how that session closed."""
    labeled, rule = _labeled_messages(spark, tables_dir, gap_seconds)
    reasons = labeled.groupBy("ride_id", SEQ).agg(F.max(TERM).alias("_dropoff"))
    j = labeled.join(reasons, ["ride_id", SEQ])
    return j.select(
        "arrival_seq",
        "ride_id",
        "timestamp",
        F.col(SEQ).cast("long").alias("session_seq"),
        F.when(F.col("_dropoff"), F.lit(DROPOFF)).otherwise(F.lit(GARBAGE_COLLECTION)).alias("session_reason"),
    )


def session_deadlines(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """After each accepted event: the running maximum event time of its session and
    the inactivity deadline then in force (null once a dropoff closed the session)."""
    labeled, rule = _labeled_messages(spark, tables_dir, gap_seconds)
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    deadline = F.timestamp_micros(micros(floor_to_second(F.col(RUN_MAX))) + F.lit(gap_us))
    return labeled.select(
        "arrival_seq",
        "ride_id",
        F.col(RUN_MAX).alias("running_max_time"),
        F.when(~F.col(TERM), deadline).alias("deadline"),
        F.col(OPENS).alias("opens"),
    )


def _summary_with_rows(spark: SparkSession, tables_dir: str, gap_seconds: float) -> tuple:
    carry = ("arrival_seq", "ride_status", "latitude", "longitude")
    labeled, rule = _labeled_messages(spark, tables_dir, gap_seconds, ("latitude", "longitude"))
    return summarize(labeled, rule, carry=carry), rule


def session_first_last_events(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Per session: its opening, first and last events, with where and in what status."""
    s, _ = _summary_with_rows(spark, tables_dir, gap_seconds)
    return s.select(
        F.col("opening.arrival_seq").alias("opening_arrival_seq"),
        "ride_id",
        F.col("first_row.arrival_seq").alias("first_arrival_seq"),
        F.col("last_row.arrival_seq").alias("last_arrival_seq"),
        F.col("first_row.ride_status").alias("first_status"),
        F.col("last_row.ride_status").alias("last_status"),
        F.col("first_row.latitude").alias("first_latitude"),
        F.col("first_row.longitude").alias("first_longitude"),
        F.col("last_row.latitude").alias("last_latitude"),
        F.col("last_row.longitude").alias("last_longitude"),
    )


def _speeds(spark: SparkSession, tables_dir: str, gap_seconds: float) -> DataFrame:
    rule = message_rule(gap_seconds)
    s = summarize(label_sessions(_accepted_slim(spark, tables_dir), rule), rule)
    jls = (micros("end") - micros("start")) / F.lit(float(MICROS_PER_SECOND))
    return s.select(
        F.col("opening.arrival_seq").alias("opening_arrival_seq"),
        "ride_id",
        F.col("last.meter_reading").alias("total_meter_reading"),
        jls.alias("journey_length_seconds"),
    ).withColumn("speed", speed(F.col("total_meter_reading"), F.col("journey_length_seconds")))


def session_speeds(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Per session: last meter reading over journey length; null where undefined."""
    return _speeds(spark, tables_dir, gap_seconds)


def speed_distribution(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """The job's speed distribution metric over all sessions, null speeds counted apart."""
    s = _speeds(spark, tables_dir, gap_seconds)
    return s.agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("speed").isNull()).alias("null_speed_sessions"),
        *speed_stats(F.col("speed")),
    )


def _open_at_end(sessions: DataFrame, last_publish: DataFrame, gap_seconds: float) -> DataFrame:
    gap_us = int(round(gap_seconds * MICROS_PER_SECOND))
    deadline = F.timestamp_micros(micros(floor_to_second(F.col("session_end_time"))) + F.lit(gap_us))
    one = F.broadcast(last_publish.withColumn("_one", F.lit(1)))
    return (
        sessions.withColumn("deadline", deadline)
        .withColumn("_one", F.lit(1))
        .join(one, "_one")
        .filter((F.col("session_reason") == GARBAGE_COLLECTION) & (F.col("deadline") >= F.col("_last_publish")))
    )


def open_sessions_at_end(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Sessions a live stream would still hold open when its input stops.

    The messages are decoded once; the last publish time and the sessions
    both read the stored result.
    """
    accepted = materialize(_accepted_slim(spark, tables_dir))
    last_publish = accepted.agg(F.max("publish_time").alias("_last_publish"))
    rule = message_rule(gap_seconds)
    sessions = session_rows(summarize(label_sessions(accepted, rule, input_materialized=True), rule), rule)
    return _open_at_end(sessions, last_publish, gap_seconds).select(
        "ride_id", "session_start_time", "session_end_time", "number_of_ride_events", "deadline"
    )


def run_metrics(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """The job's counters after reading the whole input.

    Message and reject counts are observed on the decode that feeds the
    sessionizer (``DataFrame.observe``), so they cost no extra pass; the
    session counters aggregate the sessions.
    """
    obs = Observation("messages")
    decoded = decode_messages(tables.ride_messages(spark, tables_dir)).observe(
        obs,
        F.count(F.lit(1)).alias("messages"),
        count_if(F.col("reason").isNotNull()).alias("rejected_messages"),
        # A number: Python would turn a timestamp into local time, which repeats an hour each autumn.
        F.max(F.when(F.col("reason").isNull(), micros("publish_time"))).alias("last_publish_us"),
    )
    accepted = decoded.filter(F.col("reason").isNull()).select(
        *dict.fromkeys(("publish_time", "arrival_seq") + _SLIM)
    )
    rule = message_rule(gap_seconds)
    labeled = label_sessions(accepted, rule)  # the checkpoint runs the observed pass
    m = obs.get
    sessions = session_rows(summarize(labeled, rule), rule)
    last = spark.range(1).select(F.timestamp_micros(F.lit(m["last_publish_us"]).cast("long")).alias("_last_publish"))
    still_open = _open_at_end(sessions, last, gap_seconds)
    totals = sessions.agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("number_of_ride_events").cast("long").alias("_events")
    )
    open_totals = still_open.agg(
        F.count(F.lit(1)).alias("_open_sessions"),
        F.coalesce(F.sum("number_of_ride_events"), F.lit(0)).cast("long").alias("_open_events"),
    )
    received = m["messages"] - m["rejected_messages"]
    both = totals.withColumn("_one", F.lit(1)).join(F.broadcast(open_totals.withColumn("_one", F.lit(1))), "_one")
    return both.select(
        F.lit(m["messages"]).cast("long").alias("messages"),
        F.lit(m["rejected_messages"]).cast("long").alias("rejected_messages"),
        F.lit(received).cast("long").alias("events_received"),
        (F.col("_sessions") - F.col("_open_sessions")).cast("long").alias("sessions_processed"),
        (F.coalesce(F.col("_events"), F.lit(0)) - F.col("_open_events")).cast("long").alias("events_processed"),
        F.col("_open_events").alias("open_events"),
    )


def late_reopened_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Sessions opened by stragglers: an earlier-opened session of the same ride
    ends at or after their start.
    """
    rule = message_rule(gap_seconds)
    s = summarize(label_sessions(_accepted_slim(spark, tables_dir), rule), rule).select(
        "ride_id",
        F.col(SEQ).alias("seq"),
        F.col("start").alias("session_start_time"),
        F.col("end").alias("session_end_time"),
        F.col("n").cast("long").alias("number_of_ride_events"),
        F.when(F.col("has_terminal"), F.lit(DROPOFF)).otherwise(F.lit(GARBAGE_COLLECTION)).alias("session_reason"),
    )
    s = materialize(s)
    return s.join(count_overlaps(s), ["ride_id", "seq"]).drop("seq")


def count_overlaps(sessions: DataFrame) -> DataFrame:
    """``ride_id``, ``seq`` and ``overlapped_sessions``, the ride's sessions with a lower ``seq`` that end at or
    after the session's start; only sessions with any.

    A counting tree: the sessions before one are at most one block of 1, 2, 4, 8, ...
    sessions each, aligned to their size. Every block's ends and the starts that ask for
    it are sorted together once, and a running count answers them. Work grows with the
    sessions times the depth of the tree, however many of them overlap.
    """
    depth = (sessions.agg(F.max("seq")).first()[0] or 0).bit_length()
    if not depth:
        return sessions.select("ride_id", "seq", F.lit(0).cast("long").alias("overlapped_sessions")).limit(0)

    def blocks(asked: bool, time: str) -> DataFrame:
        # Starts ask for the left neighbour of each right-hand block around them; ends are in the left-hand ones.
        number = [F.shiftright("seq", k) for k in range(depth)]
        side = [F.when(n % 2 == int(asked), F.struct(F.lit(k).alias("level"), (n - int(asked)).alias("number"))) for k, n in enumerate(number)]
        found = F.explode(F.array_compact(F.array(*side)))
        return sessions.select("ride_id", "seq", F.lit(asked).alias("asked"), F.col(time).alias("time"), found.alias("block"))

    in_block = Window.partitionBy("ride_id", "block").orderBy(F.col("time").desc(), "asked")
    ends = F.sum(F.when(~F.col("asked"), 1).otherwise(0)).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    both = blocks(False, "session_end_time").unionByName(blocks(True, "session_start_time"))
    counts = both.withColumn("n", ends).where("asked").groupBy("ride_id", "seq").agg(F.sum("n").alias("overlapped_sessions"))
    return counts.where("overlapped_sessions > 0")


def session_opening_status(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """How sessions begin: per status of each session's first event (least event
    time, earliest in the walk on ties), the sessions, how many end in a dropoff
    and their mean number of events. Sessions that do not begin with a pickup
    are rides split by silence or reopened by stragglers."""
    labeled, rule = _labeled_messages(spark, tables_dir, gap_seconds)
    s = summarize(labeled, rule, carry=("ride_status",))
    return s.groupBy(F.col("first_row.ride_status").alias("first_status")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count_if(F.col("has_terminal")).alias("dropoff_sessions"),
        F.avg("n").alias("mean_events"),
    )


def idle_time_between_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 300.0) -> DataFrame:
    """Idle time between consecutive sessions of a ride, in opening order: from one
    session's end to the next one's start, in seconds (negative when a straggler
    session overlaps the one before). Reports the pairs, the overlapping pairs,
    those idle for at most an hour, and approximate quantiles.

    Consecutive sessions are paired by an equi-join on (ride, ordinal) and
    (ride, ordinal + 1), so a ride with very many sessions spreads over many
    join keys instead of one window partition.
    """
    labeled, rule = _labeled_messages(spark, tables_dir, gap_seconds)
    s = materialize(summarize(labeled, rule).select("ride_id", F.col(SEQ).alias("seq"), "start", "end"))
    nxt = s.select(
        "ride_id", (F.col("seq") - 1).alias("seq"), F.col("start").alias("next_start")
    )
    pairs = s.join(nxt, ["ride_id", "seq"])
    idle = seconds_between(F.col("end"), F.col("next_start"))
    return pairs.select(idle.alias("idle")).agg(
        F.count(F.lit(1)).alias("pairs"),
        count_if(F.col("idle") < 0).alias("overlapping_pairs"),
        count_if((F.col("idle") >= 0) & (F.col("idle") <= 3600)).alias("within_hour_pairs"),
        *approx_quantiles("idle", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]),
    )
