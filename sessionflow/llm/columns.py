"""Shared plumbing: append columns that Python computes from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from sessionflow.runtime import ship_package

#: Bytes of a batch that are worked on at once, so that long texts never pile up.
CHUNK_BYTES = 8 << 20


def chunks(batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of about ``chunk_bytes`` each, one row at least."""
    rows = max(1, int(batch.num_rows * chunk_bytes / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_python_columns(
    df: DataFrame,
    inputs: list[str],
    fields: list[StructField],
    make: Callable[[], Callable[..., list[pa.Array]]],
) -> DataFrame:
    """``df`` with ``fields`` appended, computed from the columns ``inputs``.

    ``make`` runs once per task and returns a function that takes the input
    columns of a slice as Arrow arrays and returns one array per field. All
    other columns pass through. A column of ``df`` that has the name of a new
    one (in any case) is replaced.
    """
    ship_package(df.sparkSession)
    names = [c.lower() for c in df.columns]
    new = {f.name.lower() for f in fields}
    used = [names.index(c.lower()) for c in inputs]
    kept = [i for i, c in enumerate(names) if c not in new]
    schema = StructType([df.schema.fields[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in chunks(batch):
                arrays = [part.column(i) for i in kept] + compute(*(part.column(i) for i in used))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


class Remembered(dict):
    """Results of ``compute`` by key, in bounded memory.

    Once ``size`` results are held, the next misses start a new generation;
    keys seen again are taken over from the one before, so frequent keys stay.
    """

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size, self.before = compute, size // 2, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value
