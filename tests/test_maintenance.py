"""Session table maintenance: plain append, idempotent merge, de-duplication, compaction."""

import datetime as dt
import os

import pytest

from sessionflow.plans import maintenance
from sessionflow.schemas import SESSION, SESSION_TABLE
from sessionflow.sources.sinks import DayPartitionedTable

T0 = dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


def _session(i: int, hours: float = 0.0):
    start = T0 + dt.timedelta(hours=hours)
    end = start + dt.timedelta(minutes=90)
    return (f"ride-{i % 3}", f"id-{i}", 1.5 * i, 1, 5400.0, 10, "DROPOFF", start, end)


@pytest.fixture()
def table(spark, tmp_path):
    return DayPartitionedTable(spark, str(tmp_path / "sessions"), SESSION_TABLE, "session_date")


def test_append_keeps_repeats_and_partitions_by_end_day(spark, table):
    rows = [_session(i) for i in range(4)]
    maintenance.append_sessions(table, spark.createDataFrame(rows + rows[:1], SESSION))
    got = table.read().collect()
    assert len(got) == 5
    assert {r["session_date"] for r in got} == {dt.date(2024, 1, 2)}


def test_merge_is_idempotent_and_adds_each_new_session_once(spark, table):
    existing = [_session(i, i * 30) for i in range(6)]
    maintenance.append_sessions(table, spark.createDataFrame(existing + existing[:2], SESSION))
    batch = existing[3:] + [_session(10, 5), _session(10, 5), _session(11, 60)]
    assert maintenance.merge_sessions(table, spark.createDataFrame(batch, SESSION)) == 2
    after = sorted(tuple(r) for r in table.read().collect())
    assert maintenance.merge_sessions(table, spark.createDataFrame(batch, SESSION)) == 0
    assert sorted(tuple(r) for r in table.read().collect()) == after
    assert len(after) == 8 + 2


def test_dedupe_replaces_content_atomically(spark, table):
    rows = [_session(i, i * 10) for i in range(5)]
    maintenance.append_sessions(table, spark.createDataFrame(rows + rows + rows[:1], SESSION))
    before = table.current_version()
    maintenance.dedupe_sessions(table)
    assert table.current_version() != before
    got = table.read()
    assert got.count() == 5 and got.select("session_id").distinct().count() == 5


def test_compaction_writes_one_file_per_small_day(spark, table):
    rows = [_session(i, i * 7) for i in range(40)]
    for i in range(5):
        maintenance.append_sessions(table, spark.createDataFrame(rows[i::5], SESSION))
    before = sorted(tuple(r) for r in table.read().collect())
    layout = table.files_by_partition()
    assert max(n for n, _ in layout.values()) > 1
    maintenance.compact(table)
    assert all(n == 1 for n, _ in table.files_by_partition().values())
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_compaction_splits_large_days(spark, table):
    rows = [_session(i, (i % 20) * 0.5) for i in range(400)]
    maintenance.append_sessions(table, spark.createDataFrame(rows, SESSION))
    sizes = table.files_by_partition()
    biggest = max(b for _, b in sizes.values())
    plan = maintenance.compact(table, target_file_bytes=max(1, biggest // 3))
    files = table.files_by_partition()
    for day, n in plan.items():
        assert files[day][0] <= n
    assert table.read().count() == 400
    assert os.path.isdir(table.path)


def test_append_once_survives_a_crash_between_staging_and_commit(spark, table):
    rows = [_session(i, i * 5) for i in range(12)]
    df = spark.createDataFrame(rows, SESSION)
    # A crashed run: the staging folder is complete but nothing was moved.
    maintenance.with_session_date(df).write.mode("overwrite").partitionBy("session_date").parquet(
        f"{table.path}/_staging/run-1"
    )
    assert table.append_once(maintenance.with_session_date(df), "run-1")
    assert table.read().count() == 12
    assert not table.append_once(maintenance.with_session_date(df), "run-1")
    assert table.read().count() == 12


def test_rerun_of_backfill_writes_nothing_twice(spark, data_dir, tmp_path):
    from sessionflow.plans import backfill, ingest

    d = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "sessions")
    first = backfill.backfill_sessions_from_points(spark, d, session_target=target).count()
    assert backfill.backfill_sessions_from_points(spark, d, session_target=target).count() == first
    raw = str(tmp_path / "raw")
    n = ingest.append_raw_events_by_day(spark, d, raw_target=raw).count()
    assert ingest.append_raw_events_by_day(spark, d, raw_target=raw).count() == n


def test_rows_appended_during_a_rewrite_are_kept(spark, table):
    maintenance.append_sessions(table, spark.createDataFrame([_session(1), _session(1)], SESSION))

    def change(rows):
        maintenance.append_sessions(table, spark.createDataFrame([_session(2), _session(3, 48)], SESSION))
        return rows.distinct()

    table.rewrite(change)
    assert sorted(r.session_id for r in table.read().collect()) == ["id-1", "id-2", "id-3"]
