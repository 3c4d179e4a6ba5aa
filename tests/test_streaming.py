"""The stream job against the batch backfill on rides built here."""

import datetime as dt
import json
import os
import random
import time
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionflow.plans import backfill
from sessionflow.schemas import END_OF_INPUT, ENVELOPE
from sessionflow.streaming import handover, job, report, sessionizer

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


def _messages(seed: int = 7, rides: int = 12, per_ride: int = 60):
    """Made-up messages: bursts, silences, stragglers, redeliveries and a few bad payloads."""
    rnd = random.Random(seed)
    msgs = []
    for ride in range(rides):
        t = rnd.uniform(0, 600)
        for i in range(per_ride):
            t += rnd.choice([5, 20, 40, 250, 320, 900])
            status = rnd.choices(["enroute", "dropoff", "pickup"], [85, 10, 5])[0]
            ev = T0 + dt.timedelta(seconds=t)
            pub = ev + dt.timedelta(seconds=rnd.choice([0.5, 1, 1, 1, 90, 1200]))
            body = {"ride_id": f"ride-{ride}", "point_idx": i, "latitude": 40.7, "longitude": -73.9,
                    "timestamp": ev.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z", "meter_reading": i * 0.1,
                    "meter_increment": 0.1, "ride_status": status, "passenger_count": 1 + i % 3}
            msgs.append([pub, json.dumps(body)])
    msgs.append([T0 + dt.timedelta(seconds=100), "{'not': 'json'}"])
    msgs.sort(key=lambda m: m[0])
    out = []
    for m in msgs:
        out.append(m)
        if rnd.random() < 0.03:
            out.append(list(m))  # a redelivery: same publish time and body, later arrival
    return [(i + 1, str(1000 + i), m[0], None, m[1]) for i, m in enumerate(out)]


def _write_files(spark, rows, folder, files):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // files)
    base = time.time() - 1000
    for i in range(files):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        tmp = f"{folder}-tmp-{i}"
        spark.createDataFrame(chunk, ENVELOPE).coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:04d}.parquet")
                os.replace(os.path.join(tmp, name), target)
                os.utime(target, (base + i, base + i))


def _marker(spark, folder):
    """The end-of-input message, in the newest file of the source folder."""
    _write_files(spark, [(None, END_OF_INPUT, END, None, None)], folder + "-end", 1)
    for name in os.listdir(folder + "-end"):
        target = os.path.join(folder, "zz-end.parquet")
        os.replace(os.path.join(folder + "-end", name), target)
        now = time.time()
        os.utime(target, (now, now))


COLS = ["ride_id", "session_id", "number_of_ride_events", "session_reason", "session_start_time",
        "session_end_time", "total_meter_reading", "passenger_count", "session_date"]


def _batch(spark, rows, tmp_path):
    tables = tmp_path / "tables"
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(tables / "ride_messages.parquet"))
    return sorted(tuple(r) for r in backfill.message_sessions(spark, str(tables)).select(*COLS).collect())


@pytest.fixture(scope="module")
def rows():
    return _messages()


def _totals(spark, tmp_path) -> dict:
    return report.job_totals(report.JobReport(spark, str(tmp_path / "cp" / job.REPORT))).first().asDict()


def _check_report(spark, tmp_path, rows, files: int) -> None:
    """The busiest ride of each micro-batch, one file each; nothing is left open at the end."""
    found = report.JobReport(spark, str(tmp_path / "cp" / job.REPORT))
    size, expected = -(-len(rows) // files), []
    for batch in range(files):
        rides = Counter(json.loads(r[4])["ride_id"] for r in rows[batch * size:(batch + 1) * size] if r[4].startswith('{"ride_id"'))
        ride, most = min(rides.items(), key=lambda item: (-item[1], item[0]))
        expected.append((batch, rides.total(), ride, most, most / rides.total()))
    lag = sorted(tuple(r) for r in report.hot_ride_lag(found).collect())
    assert [r[:5] for r in lag] == expected and all(r[5] >= 0 for r in lag)
    gauge = sorted(report.open_sessions_gauge(found).collect())
    assert gauge[0].open_events > 0 and gauge[0].rides_in_state == 12
    assert (gauge[-1].open_events, gauge[-1].rides_in_state) == (0, 0)


def test_stream_equals_batch(spark, rows, tmp_path):
    source = str(tmp_path / "source")
    _write_files(spark, rows, source, 6)
    _marker(spark, source)
    queries = job.start_session_job(
        spark, source, str(tmp_path / "sessions"), str(tmp_path / "cp"),
        reject_target=str(tmp_path / "rejects"), raw_events=True, raw_target=str(tmp_path / "raw"),
        max_files_per_trigger=1,
    )
    job.await_all(queries.values())
    stream = sorted(tuple(r) for r in job.session_table(spark, str(tmp_path / "sessions")).read().select(*COLS).collect())
    assert stream == _batch(spark, rows, tmp_path)
    assert job.reject_table(spark, str(tmp_path / "rejects")).read().count() == 1
    assert spark.read.parquet(str(tmp_path / "raw")).count() == len(rows) - 1
    totals = _totals(spark, tmp_path)
    assert (totals["events_received"], totals["events_processed"]) == (len(rows) - 1, len(rows) - 1)
    assert totals["sessions_processed"] == len(stream)
    _check_report(spark, tmp_path, rows, files=6)


def test_far_dates_and_large_numbers_survive(spark, tmp_path):
    """Made-up messages: events dated in the year 3000, and a passenger count beyond 2^53 beside a null."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    events = [
        ("a", "3000-01-01T00:00:00Z", "dropoff", 1), ("b", "3000-01-01T00:00:00Z", "enroute", 1),
        ("c", "2026-03-01T00:00:00Z", "enroute", None), ("c", "2026-03-01T00:00:01Z", "dropoff", 9007199254740993),
    ]
    rows = []
    for i, (ride, ts, status, passengers) in enumerate(events):
        body = dict(ride_id=ride, point_idx=i, latitude=1.0, longitude=2.0, timestamp=ts, meter_reading=0.5,
                    meter_increment=0.5, ride_status=status, passenger_count=passengers)
        rows.append((i + 1, str(i), start + dt.timedelta(seconds=i), None, json.dumps(body)))
    source = str(tmp_path / "source")
    _write_files(spark, rows, source, 2)
    _marker(spark, source)
    for q in job.start_session_job(spark, source, str(tmp_path / "sessions"), str(tmp_path / "cp"), max_files_per_trigger=1).values():
        q.awaitTermination()
    found = job.session_table(spark, str(tmp_path / "sessions")).read()
    as_text = [F.col(c).cast("string") for c in COLS]  # Python has no local time for the year 3000 everywhere
    stream = sorted(tuple(r) for r in found.select(*as_text).collect())
    tables = tmp_path / "tables"
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(tables / "ride_messages.parquet"))
    assert stream == sorted(tuple(r) for r in backfill.message_sessions(spark, str(tables)).select(*as_text).collect())
    assert len(stream) == 3 and "9007199254740993" in stream[2]


def test_restart_continues_open_sessions(spark, rows, tmp_path):
    source = str(tmp_path / "source")
    half = len(rows) // 2
    _write_files(spark, rows[:half], source, 3)
    args = (spark, source, str(tmp_path / "sessions"), str(tmp_path / "cp"))
    job.await_all(job.start_session_job(*args).values())
    # While sessions are open, Spark's state table shows who has rows waiting.
    published = [r[2] for r in rows[:half] if r[4].startswith('{"ride_id"')]
    waiting = sum(p >= max(published) - dt.timedelta(hours=1) for p in published)
    held = report.waiting_rows_by_ride(spark, str(tmp_path / "cp" / "sessions"), top=100).collect()
    assert sum(r.waiting_rows for r in held) == waiting and abs(sum(r.share for r in held) - 1) < 1e-9
    _write_files(spark, rows[half:], source + "-rest", 3)
    for name in sorted(os.listdir(source + "-rest")):
        os.replace(os.path.join(source + "-rest", name), os.path.join(source, "b-" + name))
    _marker(spark, source)
    job.await_all(job.start_session_job(*args).values())
    totals = _totals(spark, tmp_path)
    assert totals["events_received"] == totals["events_processed"] == len(rows) - 1
    stream = sorted(tuple(r) for r in job.session_table(spark, str(tmp_path / "sessions")).read().select(*COLS).collect())
    assert stream == _batch(spark, rows, tmp_path)


class _Held(dict):
    """State of one key in memory, which counts the calls it gets."""

    calls = 0

    def _counted(self, result=None):
        self.calls += 1
        return result

    def getValueState(self, name, *schemas):
        return self

    getMapState = getValueState
    get = lambda self: self._counted(dict.get(self, "value"))
    update = lambda self, value: self._counted(self.__setitem__("value", value))
    clear = lambda self: self._counted(self.pop("value"))
    getValue = lambda self, key: self._counted(self[key])
    updateValue = lambda self, key, value: self._counted(self.__setitem__(key, value))
    removeKey = lambda self, key: self._counted(self.pop(key))
    registerTimer = deleteTimer = lambda self, at: self._counted()


def test_calls_of_the_state_store_do_not_grow_with_rides_or_minutes():
    minute = 60_000_000
    rows = [(m * minute, m, m * minute, m == 9, 1.0, 1, False, False, False, f"ride-{i}") for i in range(300) for m in range(10)]
    state, processor = _Held(), sessionizer.SessionProcessor(300.0)
    processor.init(state)
    out = []
    for arrived, watermark_ms in (([pd.DataFrame(rows, columns=sessionizer.IN_COLUMNS)], 0), ([], 5 * 60_000), ([], 10 * 60_000)):
        times = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark_ms)
        out += processor.handleInputRows((1,), iter(arrived), times)
    sessions = pd.concat(out).dropna(subset="session_id")
    assert sorted(sessions.ride_id) == sorted({r[-1] for r in rows}) and set(sessions.number_of_ride_events) == {10}
    assert not state and state.calls <= 20


def test_waiting_rows_are_stored_as_whole_blocks():
    """Rows that wait come back as they were, large numbers included, from one value per block."""
    rows = [(m, m, 2**53 + m, False, 0.5, 2**53 + 1, False, False, m == 3, f"ride-{m % 7}") for m in range(25_000)]
    state, processor = _Held(), sessionizer.SessionProcessor(300.0)
    processor.init(state)
    times = SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)
    list(processor.handleInputRows((1,), iter([pd.DataFrame(rows, columns=sessionizer.IN_COLUMNS)]), times))
    blocks = [value[0] for name, value in state.items() if name != "value"]
    assert len(blocks) == 3 and all(isinstance(block, bytes) for block in blocks)
    assert [tuple(r.values()) for block in blocks for r in sessionizer.unpack_rows(block).to_pylist()] == rows


def test_rows_reach_the_operator_in_one_block_per_group():
    """However many rows a group has, Spark hands over one; the marker of the end of input is left out."""
    rows = [(m, m, 2**53 + m, False, 0.5, 1, False, m == 5, False, f"ride-{m % 4}", m % 2) for m in range(1000)]
    rows.append((9, 9, 9, False, 0.0, 0, True, True, True, sessionizer.END_KEY, 7))
    kinds = [pa.string() if name == "ride_id" else kind for name, kind in zip(sessionizer.IN_COLUMNS, sessionizer.IN_SCHEMA.types)]
    names = [*sessionizer.IN_COLUMNS, sessionizer.GROUP]
    table = pa.table({name: pa.array(column, kind) for name, kind, column in zip(names, [*kinds, pa.int64()], zip(*rows))})
    packed = pa.Table.from_batches(sessionizer._packed(iter(table.to_batches(max_chunksize=100)))).to_pandas()
    assert packed[sessionizer.GROUP].tolist() == [0, 1]
    for group, frame in packed.groupby(sessionizer.GROUP):
        assert [tuple(r.values()) for r in sessionizer.as_rows([frame]).to_pylist()] == [r[:-1] for r in rows[:-1] if r[-1] == group]


def test_state_store_settings_are_put_back(spark):
    """Inside, a micro-batch stores only its changes to the state."""
    names = (sessionizer.STATE_STORE, sessionizer.CHANGES_ONLY)
    before = [spark.conf.get(name, None) for name in names]
    with sessionizer.keyed_state_store(spark):
        assert [spark.conf.get(name) for name in names] == [sessionizer.ROCKSDB, "true"]
    assert [spark.conf.get(name, None) for name in names] == before


def test_state_has_no_more_partitions_than_cores_can_use(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        with sessionizer.keyed_state_store(spark):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 2 * spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_late_rows_are_dropped_not_misplaced(spark, tmp_path):
    """A row far behind the watermark is dropped; the rest still equals batch without it."""
    rows = _messages(seed=11, rides=3, per_ride=30)
    late = (len(rows) + 1, "late", T0, None, json.dumps({
        "ride_id": "ride-0", "point_idx": 999, "latitude": 0.0, "longitude": 0.0,
        "timestamp": "2024-01-01T00:00:00Z", "meter_reading": 0.0, "meter_increment": 0.0,
        "ride_status": "enroute", "passenger_count": 1}))
    source = str(tmp_path / "source")
    _write_files(spark, rows + [late], source, 4)
    _marker(spark, source)
    queries = job.start_session_job(spark, source, str(tmp_path / "sessions"), str(tmp_path / "cp"), max_files_per_trigger=1,
                                    late_target=str(tmp_path / "late"))
    job.await_all(queries.values())
    dropped = job.late_table(spark, str(tmp_path / "late")).read().collect()
    assert [(r.ride_id, r.arrival_seq, r.publish_time.timestamp()) for r in dropped] == [("ride-0", late[0], T0.timestamp())]
    assert dropped[0].seconds_behind_watermark == (dropped[0].watermark - dropped[0].publish_time).total_seconds() > 0
    stream = sorted(tuple(r) for r in job.session_table(spark, str(tmp_path / "sessions")).read().select(*COLS).collect())
    assert stream == _batch(spark, rows, tmp_path)
    totals = _totals(spark, tmp_path)
    assert totals["events_dropped"] == 1 and totals["events_received"] == totals["events_processed"] + 1
    speeds = [r.total_meter_reading / r.journey_length_seconds
              for r in job.session_table(spark, str(tmp_path / "sessions")).read().collect() if r.journey_length_seconds]
    assert totals["speed_count"] == len(speeds)
    assert (totals["speed_min"], totals["speed_max"]) == (min(speeds), max(speeds))


def test_finished_trips_do_not_wait(spark, tmp_path):
    """Every dropoff is written without any later message; sessions are those of a walk in arrival order."""
    rows = _messages(seed=5, rides=4, per_ride=40)
    source = str(tmp_path / "source")
    _write_files(spark, rows, source, 3)
    job.start_finished_trips(spark, source, str(tmp_path / "trips"), str(tmp_path / "cp"), max_files_per_trigger=1).awaitTermination()
    found = {r.closing_arrival_seq: (r.ride_id, r.number_of_ride_events) for r in spark.read.parquet(str(tmp_path / "trips")).collect()}
    expected, held = {}, {}
    for seq, _, published, _, value in rows:
        if not value.startswith('{"ride_id"'):
            continue
        body = json.loads(value)
        ride, at = body["ride_id"], dt.datetime.fromisoformat(body["timestamp"])
        n, latest = held.get(ride, (0, None))
        if latest and published > latest.replace(microsecond=0) + dt.timedelta(seconds=300):
            n, latest = 0, None
        held[ride] = (n + 1, max(latest or at, at))
        if body["ride_status"] == "dropoff":
            expected[seq] = (ride, held.pop(ride)[0])
    assert found == expected


@pytest.mark.parametrize("share", [0.1, 0.7])
def test_stream_goes_on_from_a_backfill(spark, rows, tmp_path, share):
    """Wherever the history ends, no session is lost, doubled or split, and its ids stay."""
    cut, source = int(len(rows) * share), str(tmp_path / "source")
    targets = dict(session_target=str(tmp_path / "sessions"), checkpoint_dir=str(tmp_path / "cp"), reject_target=str(tmp_path / "rejects"))
    history = spark.createDataFrame(rows[:cut], ENVELOPE)
    for _ in range(2):  # a repeated backfill writes nothing twice
        initial = handover.backfill_history(spark, history, **targets)
    written = job.session_table(spark, targets["session_target"]).read().count()
    assert (written > 0) == (share > 0.5) and initial.select("ride_id").distinct().count() <= 12
    _write_files(spark, rows[cut:], source, 3)
    _marker(spark, source)
    job.await_all(job.start_session_job(spark, source, initial=initial, max_files_per_trigger=1, **targets).values())
    stream = sorted(tuple(r) for r in job.session_table(spark, targets["session_target"]).read().select(*COLS).collect())
    assert stream == _batch(spark, rows, tmp_path)
    assert job.reject_table(spark, targets["reject_target"]).read().count() == 1


def test_command_line_runs_the_job(spark, rows, tmp_path):
    from sessionflow.streaming.__main__ import main, parse_args

    assert parse_args(["--source", "s", "--session-target", "t", "--checkpoint-dir", "c"]).raw_events is False
    source = str(tmp_path / "source")
    _write_files(spark, rows, source, 2)
    _marker(spark, source)
    code = main(["--source", source, "--session-target", str(tmp_path / "sessions"), "--checkpoint-dir",
                 str(tmp_path / "cp"), "--raw-events", "--raw-target", str(tmp_path / "raw"), "--available-now"])
    assert code == 0
    stream = sorted(tuple(r) for r in job.session_table(spark, str(tmp_path / "sessions")).read().select(*COLS).collect())
    assert stream == _batch(spark, rows, tmp_path)
    assert spark.read.parquet(str(tmp_path / "raw")).count() == len(rows) - 1
