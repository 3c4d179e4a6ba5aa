"""Near-duplicate documents by 64-bit fingerprints, searched with vantage-point trees.

A text's fingerprint (SimHash) has the bits that are set in most of its shingles'
hashes, so similar texts differ in few bits. Texts whose fingerprints differ in at most
``radius`` bits are linked.

A vantage point splits a set of fingerprints by their Hamming distance from it. By the
triangle inequality, whatever is within ``radius`` of a fingerprint at distance ``d``
lies between ``d - radius`` and ``d + radius``. So the near half also takes the far ones
just beyond the boundary, and each half can then be searched by itself: no link is lost.
Spark splits shards this way until one fits in a task, and the task goes on in memory
down to sets that are compared exhaustively. Only what connects is returned, at most a
link per fingerprint and set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from sessionflow.llm.columns import with_python_columns
from sessionflow.llm.components import connected_components
from sessionflow.llm.near_duplicates import meetings
from sessionflow.runtime import materialize, ship_package

SEED = 42
#: Fingerprints of a task, and of a set that is compared exhaustively.
SHARD = 100_000
LEAF = 512
#: A split is worth its copies if neither half has more than this share of the set.
WORTH = 0.8


def fingerprint(text: bytes | None, width: int) -> int:
    """Bits set in over half of the hashes of the text's windows of ``width`` words, as a signed integer.

    A-Z count as a-z, words are cut at ASCII white space; all words are one window if
    there are fewer, and a text without words has no bits.
    """
    import xxhash

    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(width, len(words))
    windows = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in windows), np.uint64, len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def with_fingerprints(df: DataFrame, text: str, width: int) -> DataFrame:
    """``df`` with the column ``fingerprint``."""

    def make():
        return lambda texts: [pa.array([fingerprint(t, width) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())]

    return with_python_columns(df, [text], [StructField("fingerprint", LongType())], make)


def linked_in_set(found: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a small set, the position of the first one that links connect it with."""
    near = np.bitwise_count(found[:, None] ^ found[None, :]) <= radius
    first = near.argmax(axis=1)
    if (first == np.arange(len(found))).all():
        return first
    while True:
        # The neighbours' own first ones, then whatever those have come to.
        lower = np.where(near, first[None, :], len(found)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def split_at(sizes: np.ndarray, radius: int) -> int | None:
    """The distance after which to split a set, given its ``sizes`` by distance; None if no split is worth it.

    The near half holds distances up to ``radius`` beyond the boundary.
    """
    upto = np.cumsum(sizes)
    near = np.concatenate([upto[radius:], np.full(radius, upto[-1])])
    larger = np.maximum(near, upto[-1] - upto)
    best = int(larger.argmin())
    return best if larger[best] <= WORTH * upto[-1] else None


def links(found: np.ndarray, radius: int, leaf: int = LEAF) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the distinct ``found`` as all pairs within ``radius`` bits do."""
    sets = [found]
    while sets:
        found = sets.pop()
        if len(found) > leaf:
            # A vantage point in the middle of the list; its neighbours need no other link among themselves.
            distance = np.bitwise_count(found ^ found[len(found) // 2]).astype(np.int64)
            boundary = split_at(np.bincount(distance, minlength=65), radius)
            if boundary is not None:
                sets += [found[distance <= boundary + radius], found[distance > boundary]]
                continue
            close = distance <= radius
            yield np.full(close.sum(), found[len(found) // 2]), found[close]
            # Of the linked ones, only those go on that can have a neighbour that is not.
            rest = distance[~close]
            found = found[~close | (distance + radius >= rest.min())] if len(rest) else found[:0]
            for start in range(0, len(found), leaf):
                for other in range(start, len(found), leaf):
                    both = np.concatenate([found[start : start + leaf], found[other : other + leaf] if other > start else found[:0]])
                    first = linked_in_set(both, radius)
                    yield both[first], both
        else:
            first = linked_in_set(found, radius)
            yield found[first], found


def _links_in_shard(radius: int):
    def run(shard: pa.Table) -> pa.Table:
        found = np.unique(shard.column("id").to_numpy()).view(np.uint64)
        ends = [(a[a != b], b[a != b]) for a, b in links(found, radius)]
        pairs = np.unique(np.array([np.concatenate(side) for side in zip(*ends)] or [[], []], np.uint64).T, axis=0)
        return pa.table([pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)], names=["a", "b"])

    return run


def shards(found: DataFrame, radius: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Shards (``leaf``, ``id``) of the distinct fingerprints ``id``, of about ``limit`` at most, and links found on the way.

    Every pair within ``radius`` meets in a shard or is connected by the links.
    """
    open_sets, done = materialize(found.select(F.lit(0).cast("long").alias("leaf"), "id")), None
    near = found.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    while True:
        large = materialize(open_sets.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("leaf", "id"), "id")).alias("one")).where(F.col("n") > limit))
        small = open_sets.join(large.select("leaf"), "leaf", "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done, near
        vantage = large.select("leaf", "n", F.col("one.id").alias("vantage"))
        distance = F.bit_count(F.col("id").bitwiseXOR(F.col("vantage")))
        placed = materialize(open_sets.join(vantage, "leaf").withColumn("distance", distance))
        # One row per set and distance, 65 at most: where the larger half is smallest.
        by_distance = Window.partitionBy("leaf").orderBy("distance")
        sizes = placed.groupBy("leaf", "n", "distance").agg(F.count(F.lit(1)).alias("size"))
        sizes = sizes.withColumn("near", F.sum("size").over(by_distance.rangeBetween(Window.unboundedPreceding, radius)))
        sizes = sizes.withColumn("far", F.col("n") - F.sum("size").over(by_distance.rangeBetween(Window.unboundedPreceding, 0)))
        best = sizes.groupBy("leaf", "n").agg(
            F.min(F.struct(F.greatest("near", "far").alias("larger"), "distance")).alias("best"),
            F.min(F.when(F.col("distance") > radius, F.col("distance"))).alias("next"),
        )
        best = materialize(best.select("leaf", "next", F.when(F.col("best.larger") <= WORTH * F.col("n"), F.col("best.distance")).alias("boundary")))
        placed = placed.join(best, "leaf")
        halves = F.array_compact(F.array(
            F.when(F.col("distance") <= F.col("boundary") + radius, F.lit(0)), F.when(F.col("distance") > F.col("boundary"), F.lit(1)),
        ))
        split = placed.where("boundary IS NOT NULL").select("leaf", "id", F.explode(halves).alias("half"))
        open_sets = materialize(split.select(F.xxhash64("leaf", "half").alias("leaf"), "id"))
        # A dense set: its vantage point links most of it, and what is left meets in blocks.
        dense = placed.where("boundary IS NULL")
        near = near.unionByName(dense.where(F.col("distance") <= radius).select(F.col("vantage").alias("a"), F.col("id").alias("b")))
        rest = dense.where(F.col("distance") + radius >= F.col("next"))
        rest = rest.select(F.col("leaf").alias("root"), "id", F.lit(1).alias("weight"), (F.col("distance") > radius).alias("loose"))
        done = done.unionByName(meetings(rest, limit // 2).select("leaf", "id"))


def find_near_fingerprints(
    df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, radius: int = 3, shard: int = SHARD
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component`` for every row of ``df``.

    ``component`` is the smallest key that links reach. Null texts and texts without words
    have the fingerprint zero and are linked like any other. Rows with equal keys are
    documents of their own, null keys come last in the order, and other columns of ``df``
    are not used.
    """
    ship_package(df.sparkSession)
    prints = materialize(with_fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", width).drop("text"))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("own")))
    sets, near = shards(classes.select(F.col("fingerprint").alias("id")), radius, shard)
    found = sets.groupBy("leaf").applyInArrow(_links_in_shard(radius), "a long, b long")
    linked = connected_components(near.unionByName(found))
    named = materialize(linked.join(classes, linked.node == classes.fingerprint).select("fingerprint", "root", "own"))
    names = named.groupBy("root").agg(F.min("own").alias("component"))
    classes = classes.join(named.join(names, "root").select("fingerprint", "component"), "fingerprint", "left")
    return prints.join(classes, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.coalesce("component", "own", "key").alias("component")
    )


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint by shingles of three words, and group, of every stored document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_near_fingerprints(docs, width=3).withColumnRenamed("component", "component_id")
