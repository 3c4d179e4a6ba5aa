"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs assume: UTC, adaptive execution and skew handling.

    Sizes, such as the number of shuffle partitions, are the cluster's to set.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str | None = None, app_name: str = "sessionflow", **conf: str) -> SparkSession:
    """A SparkSession with ``recommended_conf`` plus any overrides.

    Without ``master`` the one given by ``spark-submit`` is used (or
    ``local[*]`` when there is none).
    """
    from pyspark import SparkConf

    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    elif SparkSession.getActiveSession() is None and not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    for k, v in {**recommended_conf(), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder). A local session without one gets a fresh folder of
    its own; a cluster without one is an error, because a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="sessionflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage: write ``df`` as Parquet in the checkpoint folder and
    read it back.

    Used where a plan would otherwise recompute an expensive input once per
    branch. Parquet is columnar and compressed, so the copy is small and
    reads only the columns each branch needs; it survives the loss of
    executors because it lives in shared storage.
    """
    spark = df.sparkSession
    path = work_dir(spark, "materialized")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_bucketed(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table bucketed by ``cols`` in the checkpoint
    folder and read it back.

    Unlike a checkpoint, the result keeps its partitioning: aggregates,
    windows and joins on ``cols`` read the buckets in place instead of
    shuffling the rows again. The catalog entry is dropped as soon as the
    table is read (the table is external, so its files stay for this
    DataFrame); nothing is left in the user's catalog.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"sessionflow_scan_{uuid.uuid4().hex}"
    path = work_dir(spark, name)
    df.write.mode("overwrite").bucketBy(buckets, *cols).option("path", path).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize`, also returning the row count observed while writing."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation("rows")
    out = materialize(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return out, int(obs.get["n"])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a CPU-heavy step over the cores when the input has few splits.

    Large inputs already have many splits and are returned unchanged, so the
    extra shuffle only happens for small inputs. Rows are hash-partitioned on
    the first column with an explicit partition count: unlike a round-robin
    repartition this needs no sort to stay deterministic on retries, and
    adaptive execution keeps the requested count.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n, df.columns[0])
    return df


def ship_package(spark: SparkSession) -> None:
    """Make ``sessionflow`` importable in the Python workers (``addPyFile``).

    Stateful stream operators run this package's code in Python workers, which
    do not see a package that is only on the driver's path. The package is
    zipped once per SparkContext, next to the job's work files, and shipped
    like ``--py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_sessionflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = work_dir(spark, "python")
    if "://" in folder and not folder.startswith("file:"):
        folder = tempfile.mkdtemp(prefix="sessionflow-python-")
    folder = folder.replace("file:", "", 1)
    archive = os.path.join(folder, "sessionflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    z.write(path, os.path.join("sessionflow", os.path.relpath(path, package_dir)))
    sc.addPyFile(archive)
    sc._sessionflow_shipped = True
