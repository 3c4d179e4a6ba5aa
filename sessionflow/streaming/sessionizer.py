"""The session rule as a stateful streaming operator.

``transformWithState`` keeps, for each ride, a fixed-size summary of the open session and the
rows that are not yet behind the watermark. Rows are walked only once the watermark (on
the progress clock, publish time by default) has passed them: no row that is not late can
still arrive before them, so the walk order is the batch backfill's order and the
stream's sessions equal the backfill's, redeliveries and slightly late rows included.
A session closes on a dropoff as soon as the watermark passes it, and on inactivity when
the watermark passes its deadline (an event-time timer).

Rides are dealt over a fixed number of groups, and each group's state is read and written
once per micro-batch for all its rides: with a call of the operator for every ride, most of
the time would go into calls. Waiting rows are held in blocks by clock, so a micro-batch
reads and writes only the blocks that it adds or walks, however many rows are waiting. A
block is one Arrow table: the state store would convert every value of every row. Rows also
reach the operator in such blocks, since Spark hands rows to it one at a time.

The state can start from sessions and rows that a backfill has left open (see
:mod:`sessionflow.streaming.handover`).

End of input: a message whose ``message_id`` is ``__end_of_input__``, with a
far-future publish time (before 2262, the end of pandas' nanosecond range), moves the watermark past every deadline so the next
micro-batch closes every open session. It produces no session.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.time import utc_date
from ..runtime import ship_package
from ..schemas import DROPOFF, GARBAGE_COLLECTION, SESSION_TABLE

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A micro-batch stores what it changed, not a whole copy of every partition's state.
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"

END_KEY = "\u0000end-of-input"
#: A watermark beyond the year 2150 can only come from the end of input; it closes every session.
END_WATERMARK_US = int(datetime(2150, 1, 1, tzinfo=UTC).timestamp()) * 1_000_000

#: Columns of the operator's input, with a flag for each that can be null: pandas would turn a
#: column of integers with nulls into rounded floats.
IN_COLUMNS = ("clock_us", "tie", "ts_us", "term", "meter", "pax", "no_tie", "no_meter", "no_pax", "ride_id")
_KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.float64(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_(), pa.dictionary(pa.int32(), pa.string()))
IN_SCHEMA = pa.schema(list(zip(IN_COLUMNS, _KINDS)))

#: The initial state has waiting rows in the columns above and, where ``is_open``, a ride's open session:
#: its opening row's clock and tie-break, its last event, and these columns.
SUMMARY = ("start_us", "end_us", "events")

#: Groups of rides that share state: each costs some calls in every micro-batch, and is one task's work at most.
#: A stream's checkpoint is bound to their number.
GROUPS = 256
GROUP = "ride_group"

#: Column with blocks of arriving rows, and the rows from which a task makes a block for each group.
PACKED = "packed_rows"
PACKED_ROWS = 200_000

#: Waiting rows are held in blocks of at most this many.
BLOCK_ROWS = 10_000
BLOCK = T.StructType([T.StructField("block", T.LongType())])
ROWS = T.StructType([T.StructField("rows", T.BinaryType())])

#: A ride with waiting rows or an open session, whose columns are null where there is none.
HELD = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("waiting", T.LongType()),
        T.StructField("has_open", T.BooleanType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("has_term", T.BooleanType()),
        T.StructField("last_ts_us", T.LongType()),
        T.StructField("last_meter", T.DoubleType()),
        T.StructField("last_pax", T.LongType()),
        T.StructField("open_clock_us", T.LongType()),
        T.StructField("open_tie", T.LongType()),
        T.StructField("open_rank", T.LongType()),
    ]
)

STATE = T.StructType(
    [
        # The timer that is set, each block of waiting rows with the least clock in it, and the rides.
        T.StructField("wake_ms", T.LongType()),
        T.StructField("blocks", T.ArrayType(T.LongType())),
        T.StructField("firsts_us", T.ArrayType(T.LongType())),
        T.StructField("rides", T.ArrayType(HELD)),
    ]
)

TIMES = ("session_start_time", "session_end_time")
#: The session table's columns as they leave pandas, which cannot hold dates after 2262 and takes a
#: reading that is not a number for a missing one: times as epoch microseconds, readings as text.
AS_SENT = {**dict.fromkeys(TIMES, T.LongType()), "total_meter_reading": T.StringType()}
#: Beside sessions (``closing_tie`` is the tie-break of the row that closed one), the operator reports per
#: micro-batch and ride how many rows it ``received`` and whether state is now ``held`` for it (1) or no
#: longer (-1), and each row that came too late to be walked, with the watermark it was behind.
REPORTED = ("closing_tie", "received", "held", "late_tie", "late_clock_us", "late_ts_us", "watermark_us")
OUTPUT = T.StructType(
    [T.StructField(f.name, AS_SENT.get(f.name, f.dataType)) for f in SESSION_TABLE.fields if f.name != "session_date"]
    + [T.StructField(name, T.LongType()) for name in REPORTED]
)


def _uuid_text(*parts) -> str:
    h = hashlib.md5("/".join(str(p) for p in parts).encode("utf-8")).hexdigest()
    return f"{h[0:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


@dataclass
class _OpenSession:
    """The fixed-size summary of a ride's open session (times in epoch microseconds)."""

    start_us: int
    end_us: int
    events: int
    has_terminal: bool
    last_ts_us: int
    last_meter: float | None
    last_passengers: int | None
    opening_clock_us: int
    opening_tie: int | None
    opening_rank: int

    def as_state(self) -> tuple:
        return (
            self.start_us, self.end_us, self.events, self.has_terminal, self.last_ts_us,
            self.last_meter, self.last_passengers, self.opening_clock_us, self.opening_tie, self.opening_rank,
        )


def _deadline_us(end_us: int, gap_us: int) -> int:
    return end_us - (end_us % 1_000_000) + gap_us


def _opening_rows(ride: np.ndarray, clock: np.ndarray, ts: np.ndarray, term: np.ndarray, gap_us: int) -> np.ndarray:
    """Positions of the rows that open a session; rows are in walk order, ride after ride."""
    opening, current, end, deadline = [], None, 0, 0
    for start in range(0, len(ride), BLOCK_ROWS):
        part = slice(start, start + BLOCK_ROWS)
        rows = zip(ride[part].tolist(), clock[part].tolist(), ts[part].tolist(), term[part].tolist())
        for i, (row_ride, row_clock, row_ts, row_term) in enumerate(rows, start):
            if row_ride != current or row_clock > deadline:
                opening.append(i)
                current, end = row_ride, row_ts
                deadline = _deadline_us(end, gap_us)
            elif row_ts > end:
                end = row_ts
                deadline = _deadline_us(end, gap_us)
            if row_term:
                current = None
    return np.array(opening, np.int64)


def _column(parts: list[dict], field: T.StructField) -> pd.api.extensions.ExtensionArray | np.ndarray:
    # Values and nulls apart: pandas would round large numbers in a column with nulls.
    text = field.dataType == T.StringType()
    array, number = (pd.arrays.IntegerArray, "int64") if field.dataType == T.LongType() else (pd.arrays.FloatingArray, "float64")
    values, nulls = [], []
    for part in parts:
        n = len(part["ride_id"])
        known = part.get(field.name, (np.full(n, None, object) if text else np.zeros(n, number), np.ones(n, bool)))
        value, null = known if isinstance(known, tuple) else (known, np.zeros(n, bool))
        values.append(np.asarray(value, object if text else number))
        nulls.append(null)
    return np.concatenate(values) if text else array(np.concatenate(values), np.concatenate(nulls))


def _to_frame(parts: list[dict]) -> pd.DataFrame:
    """Rows for :data:`OUTPUT`: each part has ``ride_id`` and further columns, as values or as a pair of values and nulls."""
    return pd.DataFrame({f.name: _column(parts, f) for f in OUTPUT.fields})


def as_rows(frames: list[pd.DataFrame]) -> pa.Table:
    """Rows with :data:`IN_COLUMNS`, each ride's id being held once; frames have these columns, or whole blocks of rows."""
    rows = [IN_SCHEMA.empty_table()]
    for frame in frames:
        if PACKED in frame:
            rows += [unpack_rows(block) for block in frame[PACKED]]
        else:
            rows.append(pa.Table.from_pandas(frame, IN_SCHEMA, preserve_index=False))
    return pa.concat_tables(rows).unify_dictionaries()


def pack_rows(rows: pa.Table) -> bytes:
    """Rows with :data:`IN_COLUMNS` as a block of waiting rows."""
    block = pa.BufferOutputStream()
    with pa.ipc.new_stream(block, IN_SCHEMA) as stream:
        stream.write_table(rows.combine_chunks())
    return block.getvalue().to_pybytes()


def unpack_rows(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(block)).read_all()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each group of rides as blocks, without the marker of the end of input."""
    held, n = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            n += len(batch)
        if held and (batch is None or n >= PACKED_ROWS):
            rows = pa.Table.from_batches(held)
            rows = rows.filter(pc.not_equal(rows["ride_id"], END_KEY)).sort_by(GROUP).combine_chunks()
            groups, starts = np.unique(rows[GROUP].to_numpy(), return_index=True)
            blocks = []
            for start, end in itertools.pairwise([*starts.tolist(), len(rows)]):
                block = rows.slice(start, end - start).select(IN_COLUMNS)
                ride = block["ride_id"].combine_chunks().cast(pa.string()).dictionary_encode()
                blocks.append(pack_rows(block.set_column(len(IN_COLUMNS) - 1, "ride_id", ride).cast(IN_SCHEMA)))
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(blocks, pa.binary())], [GROUP, PACKED])
            held, n = [], 0


def _rides(rows: pa.Table) -> tuple[np.ndarray, list[str]]:
    """Each row's ride as a position in the list of ride ids."""
    ride = rows["ride_id"].unify_dictionaries().combine_chunks()
    ride = ride.chunk(0) if isinstance(ride, pa.ChunkedArray) else ride
    return ride.indices.to_numpy(zero_copy_only=False), ride.dictionary.to_pylist()


def _rows_by_ride(rows: pa.Table) -> dict[str, int]:
    ride, names = _rides(rows)
    return {name: n for name, n in zip(names, np.bincount(ride, minlength=len(names)).tolist()) if n}


class _GroupState:
    """What is held for a group of rides: the timer, blocks with their least clock, waiting rows and open sessions by ride."""

    def __init__(self, held: tuple | None):
        self.wake_ms, blocks, firsts, rides = held or (None, (), (), ())
        self.blocks: dict[int, int] = dict(zip(blocks, firsts))
        self.waiting: dict[str, int] = {ride[0]: ride[1] for ride in rides if ride[1]}
        self.open: dict[str, _OpenSession] = {ride[0]: _OpenSession(*ride[3:]) for ride in rides if ride[2]}

    def holds(self, ride: str) -> bool:
        return ride in self.waiting or ride in self.open

    def count(self, ride: str, rows: int) -> None:
        self.waiting[ride] = self.waiting.get(ride, 0) + rows
        if not self.waiting[ride]:
            del self.waiting[ride]

    def as_state(self) -> tuple:
        rides = [
            (ride, self.waiting.get(ride, 0), ride in self.open, *(self.open[ride].as_state() if ride in self.open else (None,) * 10))
            for ride in self.waiting.keys() | self.open.keys()
        ]
        return self.wake_ms, list(self.blocks), list(self.blocks.values()), rides


class SessionProcessor(StatefulProcessor):
    """Walks the rows behind the watermark of each ride of a group and returns the closed sessions.

    With ``at_once`` rows are walked as they arrive, ordered by the tie-break, and none waits.
    """

    def __init__(self, gap_seconds: float, last_ties: str = "earliest", id_from_opening: bool = True, at_once: bool = False):
        self.rule = (int(round(gap_seconds * 1_000_000)), last_ties, id_from_opening)
        self.at_once = at_once

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", STATE)
        self.waiting = handle.getMapState("waiting", BLOCK, ROWS)

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        yield from self._advance(as_rows(list(rows)), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(IN_SCHEMA.empty_table(), timerValues.getCurrentWatermarkInMs())

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        state = _GroupState(self.group.get())
        # A column with nulls only in the session's row would come as floats, so none has any.
        for r in initialState[initialState.is_open].to_dict("records"):
            state.open[r["ride_id"]] = _OpenSession(
                r["start_us"], r["end_us"], r["events"], False, r["ts_us"], None if r["no_meter"] else r["meter"],
                None if r["no_pax"] else r["pax"], r["clock_us"], None if r["no_tie"] else r["tie"], 1,
            )
        self._wait(as_rows([initialState[~initialState.is_open]]), state)
        self._save(state, timerValues.getCurrentWatermarkInMs())

    def _wait(self, rows: pa.Table, state: _GroupState) -> None:
        """Add rows to the waiting ones, in blocks of their own."""
        rows = rows.take(np.argsort(rows["clock_us"].to_numpy(), kind="stable"))
        for start in range(0, len(rows), BLOCK_ROWS):
            block, number = rows.slice(start, BLOCK_ROWS), max(state.blocks, default=-1) + 1
            self.waiting.updateValue((number,), (pack_rows(block),))
            state.blocks[number] = block["clock_us"][0].as_py()
        for ride, n in _rows_by_ride(rows).items():
            state.count(ride, n)

    def _passed(self, state: _GroupState, watermark_us: int) -> pa.Table:
        """Take the waiting rows that are behind the watermark out of their blocks."""
        passed = [IN_SCHEMA.empty_table()]
        for number in [n for n, first in state.blocks.items() if first < watermark_us]:
            rows = unpack_rows(self.waiting.getValue((number,))[0])
            # Rows of a block are in order of the clock.
            split = int(rows["clock_us"].to_numpy().searchsorted(watermark_us))
            passed.append(rows.slice(0, split))
            left = rows.slice(split)
            if len(left):
                self.waiting.updateValue((number,), (pack_rows(left),))
                state.blocks[number] = left["clock_us"][0].as_py()
            else:
                self.waiting.removeKey((number,))
                del state.blocks[number]
        rows = pa.concat_tables(passed).unify_dictionaries()
        for ride, n in _rows_by_ride(rows).items():
            state.count(ride, -n)
        return rows

    def _walk(self, rows: pa.Table, state: _GroupState, watermark_us: int) -> dict:
        """Walk ``rows`` and return the sessions that close; the others stay open in ``state``.

        An open session is walked before its ride's rows, as a row that stands for several events.
        """
        gap_us, last_ties, id_from_opening = self.rule
        opened = list(state.open.items())
        state.open = {}
        resumed = as_rows([pd.DataFrame(
            [(s.opening_clock_us, s.opening_tie or 0, s.last_ts_us, False, s.last_meter or 0.0, s.last_passengers or 0,
              s.opening_tie is None, s.last_meter is None, s.last_passengers is None, ride) for ride, s in opened],
            columns=IN_COLUMNS,
        )])
        n, m = len(opened), len(rows)
        ride, names = _rides(pa.concat_tables([resumed, rows]))
        column = {c: np.concatenate([resumed[c].to_numpy(), rows[c].to_numpy()]) for c in IN_COLUMNS[:-1]}
        column["start_us"] = np.concatenate([np.array([s.start_us for _, s in opened], np.int64), column["ts_us"][n:]])
        column["events"] = np.concatenate([np.array([s.events for _, s in opened], np.int64), np.ones(m, np.int64)])
        column["rank"] = np.concatenate([np.array([s.opening_rank for _, s in opened], np.int64), np.ones(m, np.int64)])
        fresh = np.arange(n + m) >= n
        by = ("tie",) if self.at_once else ("pax", "no_pax", "meter", "no_meter", "term", "tie", "no_tie", "clock_us")
        # Nulls come first.
        order = np.lexsort([*(~column[c] if c.startswith("no_") else column[c] for c in by), fresh, ride])
        ride, column = ride[order], {c: values[order] for c, values in column.items()}
        ts, term = column["ts_us"], column["term"]

        first = _opening_rows(ride, column["clock_us"], ts, term, gap_us)
        if not len(first):
            return {"ride_id": []}
        final = np.append(first[1:], len(ride)) - 1
        of_ride, start, end = ride[first], np.minimum.reduceat(column["start_us"], first), np.maximum.reduceat(ts, first)
        events, rank, opening = np.add.reduceat(column["events"], first), column["rank"][first], column["start_us"][first]
        # Sessions of a ride that share a start (only repeated rows do) are told apart by their rank.
        for i in np.flatnonzero((of_ride[1:] == of_ride[:-1]) & (opening[1:] == opening[:-1])).tolist():
            rank[i + 1] = rank[i] + 1
        # The last event: of several at that time, the first or the last one walked.
        session = np.repeat(np.arange(len(first)), final - first + 1)
        latest = np.flatnonzero(ts == end[session])
        changes = session[latest][1:] != session[latest][:-1]
        last = latest[np.append(changes, True) if last_ties == "latest" else np.insert(changes, 0, True)]

        dropoff, goes_on = term[final], np.append(of_ride[1:] != of_ride[:-1], True)
        # Progress has passed the deadline: no row that is not late can still
        # join the session, so it closes now.
        due = np.minimum(_deadline_us(end, gap_us), END_WATERMARK_US) < watermark_us
        still_open = goes_on & ~dropoff & ~due
        text = lambda values, nulls: [None if null else value for value, null in zip(values.tolist(), nulls.tolist())]
        meter, passengers = text(column["meter"][last], column["no_meter"][last]), text(column["pax"][last], column["no_pax"][last])
        clock, tie = column["clock_us"][first].tolist(), text(column["tie"][first], column["no_tie"][first])
        for i in np.flatnonzero(still_open).tolist():
            state.open[names[of_ride[i]]] = _OpenSession(
                int(start[i]), int(end[i]), int(events[i]), False, int(end[i]), meter[i], passengers[i], clock[i], tie[i], int(rank[i])
            )
        done = np.flatnonzero(~still_open)
        keys = [names[i] for i in of_ride[done].tolist()]
        openings = ((clock[i], tie[i]) for i in done.tolist()) if id_from_opening else zip(start[done].tolist(), rank[done].tolist())
        return dict(
            ride_id=keys,
            session_id=[_uuid_text(key, *opening) for key, opening in zip(keys, openings)],
            passenger_count=(column["pax"][last][done], column["no_pax"][last][done]),
            total_meter_reading=[None if meter[i] is None else repr(meter[i]) for i in done.tolist()],
            journey_length_seconds=(end[done] - start[done]) / 1e6,
            number_of_ride_events=events[done],
            session_reason=np.where(dropoff[done], DROPOFF, GARBAGE_COLLECTION),
            session_start_time=start[done],
            session_end_time=end[done],
            closing_tie=(column["tie"][final][done], ~dropoff[done] | column["no_tie"][final][done]),
        )

    def _advance(self, arrived: pa.Table, watermark_ms: int) -> Iterator[pd.DataFrame]:
        watermark_us = watermark_ms * 1000
        state = _GroupState(self.group.get())
        received, held = _rows_by_ride(arrived), state.waiting.keys() | state.open.keys()
        late = IN_SCHEMA.empty_table()
        if self.at_once:
            ready = arrived
        else:
            ready = self._passed(state, watermark_us)
            behind = arrived["clock_us"].to_numpy() < watermark_us
            late = arrived.filter(behind)
            self._wait(arrived.filter(~behind), state)
        out = [self._walk(ready, state, watermark_us)]
        out.append(dict(
            ride_id=late["ride_id"].to_pylist(), late_tie=(late["tie"].to_numpy(), late["no_tie"].to_numpy()), late_clock_us=late["clock_us"].to_numpy(),
            late_ts_us=late["ts_us"].to_numpy(), watermark_us=np.full(len(late), watermark_us),
        ))
        changes = [(ride, received.get(ride, 0), int(state.holds(ride)) - int(ride in held)) for ride in received.keys() | held]
        changes = [c for c in changes if c[1] or c[2]]
        out.append(dict(ride_id=[c[0] for c in changes], received=[c[1] for c in changes], held=[c[2] for c in changes]))
        self._save(state, watermark_ms)
        if any(len(part["ride_id"]) for part in out):
            yield _to_frame(out)

    def _save(self, state: _GroupState, watermark_ms: int) -> None:
        """Store the group's state and set its timer."""
        # Wake up when the watermark passes the next waiting row or deadline.
        wake = [first // 1000 for first in state.blocks.values()]
        wake += [min(_deadline_us(session.end_us, self.rule[0]), END_WATERMARK_US) // 1000 for session in state.open.values()]
        before, state.wake_ms = state.wake_ms, max(min(wake), watermark_ms + 1) if wake else None
        if state.wake_ms != before:
            if before is not None:
                self.handle.deleteTimer(before)
            if state.wake_ms is not None:
                self.handle.registerTimer(state.wake_ms)
        if state.wake_ms is not None:
            self.group.update(state.as_state())
        elif before is not None:
            self.group.clear()


def with_flags(rows: DataFrame, tie: str = "arrival_seq", more: tuple[str, ...] = ()) -> DataFrame:
    """``ride_id``, :data:`IN_COLUMNS` and ``more`` of ``rows``, which have ``clock_us`` and a ride event's columns."""
    return rows.select(
        "ride_id",
        "clock_us",
        F.coalesce(F.col(tie).cast("long"), F.lit(0)).alias("tie"),
        F.unix_micros(F.col("timestamp")).alias("ts_us"),
        F.coalesce(F.col("ride_status") == "dropoff", F.lit(False)).alias("term"),
        F.coalesce(F.col("meter_reading").cast("double"), F.lit(0.0)).alias("meter"),
        F.coalesce(F.col("passenger_count").cast("long"), F.lit(0)).alias("pax"),
        F.col(tie).isNull().alias("no_tie"),
        F.col("meter_reading").isNull().alias("no_meter"),
        F.col("passenger_count").isNull().alias("no_pax"),
        *more,
    )


def walk_stream(
    events: DataFrame,
    gap_seconds: float = 300.0,
    lateness: str = "1 hour",
    clock: str = "publish_time",
    tie: str = "arrival_seq",
    last_ties: str = "earliest",
    id_from_opening: bool = True,
    at_once: bool = False,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Sessions of a stream of ride events as they close, and the operator's reports (:data:`OUTPUT`).

    ``events`` needs ``ride_id``, the clock, the tie-break column, ``timestamp``,
    ``ride_status``, ``meter_reading`` and ``passenger_count``. Rows whose
    clock is more than ``lateness`` behind the greatest clock seen are reported as late
    and not walked. Session ids hash the key with the opening row's clock
    and tie-break (``id_from_opening``), or with the session's start and its
    rank among the key's sessions with that start, as the batch backfill of
    stored events does. ``initial`` has ``ride_id``,
    :data:`IN_COLUMNS`, ``is_open`` and :data:`SUMMARY` for rides that are open before the first row.

    With ``at_once`` a session closes in the micro-batch that reads its dropoff: rows
    are walked by the tie-break as they arrive, and a straggler joins or opens a later
    session.
    """
    ship_package(events.sparkSession)
    # Only a number of the clock goes on: the operator itself decides which rows are late, and reports them.
    rows = with_flags(events.withWatermark(clock, lateness).withColumn("clock_us", F.unix_micros(F.col(clock))), tie)
    grouped = lambda df: df.withColumn(GROUP, F.pmod(F.xxhash64("ride_id"), F.lit(GROUPS)))
    packed = grouped(rows).mapInArrow(_packed, f"{GROUP} bigint, {PACKED} binary")
    return packed.groupBy(GROUP).transformWithStateInPandas(
        SessionProcessor(gap_seconds, last_ties, id_from_opening, at_once), OUTPUT, "Append", "EventTime",
        grouped(initial).groupBy(GROUP) if initial is not None else None,
    )


def closed_sessions(walked: DataFrame) -> DataFrame:
    """The sessions in the output of :func:`walk_stream`, with the session table's columns and ``closing_tie``."""
    typed = {**{c: F.timestamp_micros(c) for c in TIMES}, "total_meter_reading": F.col("total_meter_reading").cast("double")}
    sessions = walked.filter(F.col("session_id").isNotNull()).drop(*REPORTED[1:]).withColumns(typed)
    return sessions.withColumn("session_date", utc_date("session_end_time"))


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Stream queries started inside keep their state in RocksDB, which the session operator needs.

    Each partition of state is opened and stored by every micro-batch, and opened again by whoever
    reads it, so there are no more of them than two for each core.
    """
    partitions = min(int(spark.conf.get(PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    wanted = {STATE_STORE: ROCKSDB, CHANGES_ONLY: "true", PARTITIONS: str(partitions)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
