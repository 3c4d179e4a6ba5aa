"""Erase rides on request from the stored tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from ..sources.sinks import DayPartitionedTable

#: Ids that are looked for in one pass over the rejected payloads.
IDS_PER_PASS = 200_000


def plain_id(ride_id: str | Column) -> Column:
    """A ride id without surrounding spaces and with A-Z in lower case."""
    return F.translate(F.trim(ride_id), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def requested_ids(rides: DataFrame) -> DataFrame:
    """The distinct ids of the column ``ride_id``, as :func:`plain_id` writes them; empty and missing ones are ignored."""
    return rides.select(plain_id("ride_id").alias("id")).filter("id <> ''").distinct()


def mentioning(rows: DataFrame, text: str, ids: DataFrame, ids_per_pass: int = IDS_PER_PASS) -> DataFrame:
    """Rows whose ``text`` holds one of the ids anywhere; a row may come once for each pass.

    All ids of a pass are looked for at once, in time that grows with the text alone.
    """

    names = rows.columns

    def search(block: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for word in block:
                automaton.add_word(word, True)
            automaton.make_automaton()
            for batch in batches:
                texts = batch.column(batch.num_columns - 1).to_pylist()
                hit = [t is not None and next(automaton.iter(t), None) is not None for t in texts]
                yield pa.RecordBatch.from_arrays(batch.filter(pa.array(hit, pa.bool_())).columns[:-1], names=names)

        return run

    found = rows.limit(0)
    remaining = (r.id for r in ids.toLocalIterator())
    while block := list(islice(remaining, ids_per_pass)):
        found = found.unionByName(rows.withColumn("_plain", plain_id(text)).mapInArrow(search(block), rows.schema))
    return found


def erase_rows(table: DayPartitionedTable, key: Column, keys: DataFrame) -> tuple[int, int]:
    """Take the rows whose ``key`` is in the only column of ``keys`` out of the table's files.

    Only days with such a row are written again, in every version that the table's folder
    holds; each is swapped when its new files are complete. So a run that broke off can
    be repeated. Nothing else may write to the table meanwhile, and appends that broke off
    must be finished first. Returns the rows before
    and the rows erased, both of the current version.
    """
    day = table.partition_col
    keys = keys.toDF("_key")
    counts = (0, 0)
    for version in table.versions():
        rows = table.read(version).withColumn("_key", key)
        by_day = {r[day]: r["n"] for r in rows.join(keys, "_key", "left_semi").groupBy(day).agg(F.count(F.lit(1)).alias("n")).collect()}
        if version == table.current_version():
            counts = (rows.count(), sum(by_day.values()))
        if by_day:
            kept = rows.filter(F.col(day).isin(list(by_day))).join(keys, "_key", "left_anti").drop("_key")
            table.replace_partitions(list(by_day), kept, version)
    return counts


def erase_rides(rides: DataFrame, raw_events: DayPartitionedTable, sessions: DayPartitionedTable, rejects: DayPartitionedTable) -> DataFrame:
    """Erase the rides of the column ``ride_id`` from everything stored about them.

    Ids are compared without surrounding spaces and without regard to the case of A-Z.
    Raw events and sessions go by their ride id, rejected messages if their payload
    mentions a requested id anywhere. Gives a row per table: ``table_name``,
    ``rows_before``, ``rows_erased``, ``rows_left``.
    """
    spark = rides.sparkSession
    ids = materialize(requested_ids(rides))
    report = []
    for name, table in (("raw_events", raw_events), ("sessions", sessions)):
        report.append((name, *erase_rows(table, plain_id("ride_id"), ids)))
    rejects.create_if_missing()
    bad = reduce(DataFrame.unionByName, map(rejects.read, rejects.versions())).select("arrival_seq", "value")
    hits = materialize(mentioning(bad, "value", ids).select("arrival_seq").distinct())
    report.append(("rejects", *erase_rows(rejects, F.col("arrival_seq"), hits)))
    counted = spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long")
    return counted.withColumn("rows_left", F.col("rows_before") - F.col("rows_erased"))
