"""Previous-row values along a key's walk, without one task per key.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key in one task.
Here rows are partitioned by (key, time chunk) instead: ``lag`` inside the
chunk serves every row but the first of each chunk, and the first row takes
the last row of the key's previous non-empty chunk from a small per-chunk
table. The walk must start with the time column, so chunks follow the walk;
hot keys get narrower chunks (:mod:`sessionflow.operators.chunks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .chunks import CHUNK, DEFAULT_TARGET_ROWS, with_chunks


def with_previous(
    df: DataFrame,
    key: str,
    walk: list[str],
    cols: list[str],
    prefix: str = "prev_",
    chunk_seconds: int = 3600,
    position_col: str | None = None,
    chunk_target_rows: int = DEFAULT_TARGET_ROWS,
    chunked: bool = False,
) -> DataFrame:
    """Add ``<prefix><col>`` for each of ``cols``: the value on the row just
    before in the key's walk (ascending, nulls first), and ``has_previous``.
    Rows with a null key are left out.

    With ``chunked`` the rows already carry ``_s_chunk`` (from
    :func:`with_chunks`), so several passes can share one per-key count.

    Rows tied in the walk are ordered arbitrarily. With ``position_col`` the
    row's position within its chunk is kept under that name; adding it to the
    walk of a later pass makes that pass order tied rows the same way.
    """
    order: list[Column] = [F.col(c).asc_nulls_first() for c in walk]
    rows = df.filter(F.col(key).isNotNull())
    if not chunked:
        rows = with_chunks(rows, key, walk[0], chunk_seconds, chunk_target_rows)
    rows = rows.withColumn("_chunk", F.col(CHUNK))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    for c in cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(in_chunk))
    rows = rows.withColumn("_rn", F.row_number().over(in_chunk)).withColumn("_first", F.col("_rn") == 1)
    # The last row by the same row numbering as ``lag``: rows tied in the walk
    # can differ in ``cols``, and the carry must agree with the in-chunk order.
    last = rows.groupBy(key, "_chunk").agg(
        F.max(F.struct(F.col("_rn"), *[F.col(c) for c in cols])).alias("_last")
    )
    last = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))).select(
        key, "_chunk", "_before"
    )
    rows = rows.join(last, [key, "_chunk"])
    for c in cols:
        rows = rows.withColumn(
            f"{prefix}{c}", F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    rows = rows.withColumn("has_previous", ~F.col("_first") | F.col("_before").isNotNull())
    if position_col:
        rows = rows.withColumn(position_col, F.col("_rn"))
    dropped = ["_chunk", "_rn", "_first", "_before", *[f"_lag_{c}" for c in cols]]
    if not chunked:
        dropped.append(CHUNK)
    return rows.drop(*dropped)
