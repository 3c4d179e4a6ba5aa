"""Draw the documents that look most like a target collection.

Importance resampling on hashed word runs: every run of consecutive words falls in one
of a fixed number of buckets, and a bucket's gain is the logarithm of how much more often
the target uses it than the documents do. A document's weight is the mean gain of its
runs. Adding Gumbel noise to the weights and keeping the highest sums draws without
replacement, in proportion to the exponentials of the weights.

Texts are cut and coded by Arrow kernels, a batch at a time; only the counts per bucket,
whose number is a parameter, ever leave the tasks as a whole.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from sessionflow.llm.columns import chunks, with_python_columns
from sessionflow.runtime import materialize, ship_package

#: What separates words once A-Z are lower-cased: ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Gains and noise are whole thousandths.
SCALE = 1000


def word_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words per text, and for each length up to ``longest`` the runs' text numbers and buckets, in text order.

    A run's bucket is the CRC-32 of its words, joined by spaces, modulo ``buckets``. It is
    computed once for every distinct run.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.string())), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    index, owner = coded.indices.to_numpy().astype(np.int64), owner.filter(real).to_numpy().astype(np.int64)
    spelled = [word.encode() for word in coded.dictionary.to_pylist()]

    def runs():
        run, sums = index, np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
        yield owner, sums[run] % buckets
        for length in range(2, longest + 1):
            ends = len(index) - length + 1
            if ends <= 0:
                return
            # A run one word longer: the code of all but its last word, and that word's index.
            pairs, run = np.unique(run[:ends] * len(spelled) + index[length - 1 :], return_inverse=True)
            before, last = sums[pairs // len(spelled)].tolist(), (pairs % len(spelled)).tolist()
            sums = np.fromiter((zlib.crc32(b" " + spelled[w], s) for s, w in zip(before, last)), np.int64, len(pairs))
            whole = owner[:ends] == owner[length - 1 :]
            yield owner[:ends][whole], sums[run[whole]] % buckets

    return np.bincount(owner, minlength=len(texts)), runs()


def bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall in each bucket."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in chunks(batch):
                for _, found in word_runs(part.column(0), longest, buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, one being added to every count."""
    s, t, size = documents.tolist(), target.tolist(), len(documents)
    all_s, all_t = float(sum(s) + size), float(sum(t) + size)
    return np.array([math.floor(SCALE * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def with_weights(df: DataFrame, text: str, gains: np.ndarray, longest: int) -> DataFrame:
    """``df`` with ``n_words``, ``n_features`` (word runs) and ``weight``, the mean gain of the runs, rounded down; 0 without any."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            n_words, runs = word_runs(texts, longest, len(gains))
            number, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for owner, found in runs:
                size = np.bincount(owner, minlength=len(texts))
                summed = np.concatenate([[0], np.cumsum(gains[found])])
                ends = np.cumsum(size)
                number += size
                total += summed[ends] - summed[ends - size]
            return [pa.array(a, pa.int64()) for a in (n_words, number, total // np.maximum(number, 1))]

        return compute

    return with_python_columns(df, [text], [StructField(c, LongType()) for c in ("n_words", "n_features", "weight")], make)


def gumbel_noise(key: str, seed: str) -> Column:
    """Thousandths of a standard Gumbel draw that depends on ``seed`` and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-float(SCALE) * F.log(-F.log(uniform))).cast("long")


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place, from 1, in the order over the whole table; stored.

    Tasks sort ranges of rows; the places follow from how many rows the tasks before hold.
    """
    at = F.monotonically_increasing_id()  # the task's number above 33 bits of the row's
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at))
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.shiftleft("_task", 33) + 1
    return placed.join(F.broadcast(tasks), "_task").withColumn(name, place).drop("_task", "_at", "_before")


def rank_by_target(
    df: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: str = "2024",
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``df``.

    The drawn ``percent`` (rounded down) of the documents with at least ``least_words``
    words have ranks from 1 by falling score, ties by rising key; others have none. Null
    texts have no words and weight 0. Rows with equal keys are documents of their own with
    the same noise; a null key counts as an empty one and comes last among ties. Without
    any text in ``df`` or ``target``, gains follow from the other's counts alone.
    """
    gains = bucket_gains(bucket_counts(df, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    docs = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    scored = with_weights(docs, "_text", gains, longest).drop("_text").withColumn("score", F.col("weight") + gumbel_noise("_key", seed))
    eligible = F.col("n_words") >= least_words
    ranked = numbered(scored, [(~eligible).asc(), F.col("score").desc(), F.col("_key").asc_nulls_last()], "rank")
    drawn = ranked.where(eligible).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.select(F.col("_key").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def resample(df: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``df`` that :func:`rank_by_target` draws, with all their columns.

    Rows with equal keys come together, if one of them is drawn.
    """
    drawn = rank_by_target(df, target, key, **options).where("rank IS NOT NULL").select(F.col(key).alias("_drawn"))
    return df.join(drawn, df[key].eqNullSafe(F.col("_drawn")), "left_semi")


def resampling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document by its single words' likeness to the benchmark, and the rank of the tenth that is drawn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rank_by_target(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), longest=1)
