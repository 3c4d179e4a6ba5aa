"""Day-partitioned Parquet tables with atomic rewrites.

A table lives in a folder. Its rows are the Parquet files of one *version*
folder, named by the newest pointer file in ``_pointers`` (files numbered
1, 2, ...). Appends add files to the current version. Rewrites
(de-duplication, compaction) write a complete new version and then publish a
new pointer with a file-system rename to a fresh name, so a reader sees
either the old files or the new ones, never a mix, and nothing is deleted. Files that an
append adds while a rewrite runs are moved into the new version, by the rewrite
or by the append, whichever notices first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTERS = "_pointers"
#: File of a version that names the data files its rewrite has read.
REWRITTEN = "_rewritten"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def exists(self, p) -> bool:
        return self.fs.exists(p)

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine().strip()
        finally:
            stream.close()

    def write_text(self, p, text: str) -> None:
        out = self.fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()


class DayPartitionedTable:
    """A Parquet table partitioned by a date column, with versioned rewrites."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col
        self._fs = _FS(spark, self.path)

    # -- versions -------------------------------------------------------
    def _pointer_numbers(self) -> list[int]:
        folder = self._fs.child(POINTERS)
        if not self._fs.exists(folder):
            return []
        return sorted(int(st.getPath().getName()) for st in self._fs.fs.listStatus(folder)
                      if st.getPath().getName().isdigit())

    def current_version(self) -> str | None:
        numbers = self._pointer_numbers()
        if not numbers:
            return None
        return self._fs.read_text(self._fs.child(f"{POINTERS}/{numbers[-1]:012d}"))

    def _version_path(self, version: str) -> str:
        return f"{self.path}/{version}"

    def _point_to(self, version: str) -> None:
        numbers = self._pointer_numbers()
        nxt = (numbers[-1] + 1) if numbers else 1
        tmp = self._fs.child(f".pointer-{uuid.uuid4().hex}")
        self._fs.write_text(tmp, version + "\n")
        self._fs.fs.mkdirs(self._fs.child(POINTERS))
        # Renaming to a name that does not exist yet is atomic; a concurrent
        # rewrite that took the same number makes this one fail loudly.
        if not self._fs.fs.rename(tmp, self._fs.child(f"{POINTERS}/{nxt:012d}")):
            raise RuntimeError(f"another rewrite of {self.path} committed version {nxt} first")

    def create_if_missing(self) -> None:
        """Create the table, empty, with its fixed schema."""
        if self.current_version() is not None:
            return
        version = f"v-{uuid.uuid4().hex}"
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("overwrite").partitionBy(self.partition_col).parquet(self._version_path(version))
        self._point_to(version)

    # -- reads ------------------------------------------------------------
    def versions(self) -> list[str]:
        """All versions whose files are still in the table's folder."""
        if not self._fs.exists(self._fs.path):
            return []
        names = (s.getPath().getName() for s in self._fs.fs.listStatus(self._fs.path) if s.isDirectory())
        return sorted(name for name in names if name.startswith("v-"))

    def read(self, version: str | None = None) -> DataFrame:
        """The table's rows; those of an older ``version`` if one is named."""
        version = version or self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self._version_path(version))
        return conform(df, self.schema)

    def files_by_partition(self) -> dict[str, tuple[int, int]]:
        """Per partition value: (number of data files, total bytes)."""
        version = self.current_version()
        out: dict[str, tuple[int, int]] = {}
        if version is None:
            return out
        root = self._fs._jvm.org.apache.hadoop.fs.Path(self._version_path(version))
        for status in self._fs.fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or "=" not in name:
                continue
            files = [s for s in self._fs.fs.listStatus(status.getPath()) if s.getPath().getName().endswith(".parquet")]
            out[name.split("=", 1)[1]] = (len(files), sum(s.getLen() for s in files))
        return out

    # -- writes -----------------------------------------------------------
    def append(self, df: DataFrame) -> None:
        """Append rows (conformed to the schema) into their day partitions."""
        self.append_once(df, f"append-{uuid.uuid4().hex}")

    def append_once(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` exactly once for ``batch_id``; returns whether it wrote.

        The rows are first written to a staging folder of the table; then each
        file is moved into its partition (a rename, atomic per file) and a
        commit marker is written. A rerun after a crash reuses a complete
        staging folder and moves only the files still there; a rerun after
        the commit does nothing. A restart therefore writes no row twice. The
        emptied staging folder is left in place.
        """
        self.create_if_missing()
        fs = self._fs
        marker = fs.child(f"_commits/{batch_id}")
        if fs.exists(marker):
            return False
        staging = f"{self.path}/_staging/{batch_id}"
        jvm = fs._jvm
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(staging, "_SUCCESS")):
            conform(df, self.schema).write.mode("overwrite").partitionBy(self.partition_col).parquet(staging)
        version = self.current_version()
        self._move_files(staging, version)
        while (now := self.current_version()) != version:  # rewritten meanwhile
            self._carry_over(version)
            version = now
        fs.write_text(marker, batch_id + "\n")
        return True

    def _data_files(self, folder: str) -> list[str]:
        """Data files below ``folder``, as paths relative to it."""
        root = self._fs._jvm.org.apache.hadoop.fs.Path(folder)
        base = self._fs.fs.makeQualified(root).toUri().getPath()
        files, found = self._fs.fs.listFiles(root, True), []
        while files.hasNext():
            path = files.next().getPath()
            relative = path.toUri().getPath()[len(base):].lstrip("/")
            if path.getName().endswith(".parquet") and not relative.startswith("_temporary"):
                found.append(relative)
        return found

    def _move_files(self, folder: str, version: str, but: set[str] = frozenset()) -> None:
        """Move the data files of ``folder`` into a version; one that someone else moved first is left alone."""
        path, fs = self._fs._jvm.org.apache.hadoop.fs.Path, self._fs.fs
        for relative in self._data_files(folder):
            if relative in but:
                continue
            source, target = path(f"{folder}/{relative}"), path(f"{self._version_path(version)}/{relative}")
            fs.mkdirs(target.getParent())
            if not fs.rename(source, target) and fs.exists(source):
                raise RuntimeError(f"could not move {source} to {target}; run the job again to finish the batch")

    def _carry_over(self, old: str) -> None:
        """Move what was appended to a rewritten version after its rewrite had read it."""
        read = self._fs.child(f"{old}/{REWRITTEN}")
        if self._fs.exists(read):
            self._move_files(self._version_path(old), self.current_version(), but=set(self._fs.read_text(read).split("\t")))

    def replace_partition(self, day: dt.date, df: DataFrame) -> None:
        """Overwrite the partition of one day with ``df``, which has rows of that day only."""
        self.create_if_missing()
        self.replace_partitions([day], df)

    def replace_partitions(self, days: list[dt.date], df: DataFrame, version: str | None = None) -> None:
        """Overwrite the partitions of ``days`` with ``df``, which has rows of those days only; days without rows end up empty.

        Spark writes the new files aside and swaps the partitions when all are complete,
        so ``df`` may read the rows that it replaces.
        """
        path, day_col = self._version_path(version or self.current_version()), self.partition_col
        rows = conform(df, self.schema).persist()
        try:
            filled = {r[day_col] for r in rows.select(day_col).distinct().collect()}
            if filled:
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)
        finally:
            rows.unpersist()
        nothing = self.spark.createDataFrame([], self.schema).drop(day_col)
        for day in set(days) - filled:
            nothing.write.mode("overwrite").parquet(f"{path}/{day_col}={day.isoformat()}")

    def replace(self, df: DataFrame) -> None:
        """Replace the whole content atomically with a new version."""
        version = f"v-{uuid.uuid4().hex}"
        conform(df, self.schema).write.mode("overwrite").partitionBy(self.partition_col).parquet(
            self._version_path(version)
        )
        self._point_to(version)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the content by ``change`` of it; rows that others append meanwhile are kept."""
        self.create_if_missing()
        old = self.current_version()
        rows = self.read()
        files = [name.rsplit(f"/{old}/", 1)[-1] for name in rows.inputFiles()]
        self._fs.write_text(self._fs.child(f"{old}/{REWRITTEN}"), "\t".join(files) + "\n")
        self.replace(change(rows))
        self._carry_over(old)
