"""Near-duplicate documents by a chosen-path set similarity join.

Documents with equal sets of word shingles are one class from the start. For the
classes, random trees are grown: in every node a document follows the smallest of its
shingles under the node's hash function, so similar documents tend to stay together.
Nodes that are small enough are compared exhaustively. In a larger node all are compared
with one member first, and only those unlike it, with whatever may be like them, go on:
a few meet the rest of the node in blocks, many branch again. Every branching makes
several children under hash functions of their own, so that a pair at the threshold is
not lost with depth, and enough trees are grown for the wanted recall.

The trees work on sketches of 128 bytes and propose groups with a margin below the
threshold. Within each group the full shingle sets then decide. Groups too large for
one task are compared in blocks: a few members with all others, then whatever is still
unconnected with the whole group. Only links that connect something new are kept, so a
group of copies costs a row per copy, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from sessionflow.llm.columns import with_python_columns
from sessionflow.llm.components import connected_components
from sessionflow.llm.ngram_model import mixed
from sessionflow.runtime import materialize, ship_package

#: Hash functions of a sketch; its first half holds their low bytes, the second their high bytes.
FUNCTIONS = 128
#: Low bytes that nodes and leaves compare: all.
COMPARED = FUNCTIONS
#: How far below the threshold a sketch may estimate a pair that is still looked at. A pair
#: with 80 % in common is estimated lower with a chance of 8 in 100 million.
MARGIN = 0.2
#: Documents that a leaf compares by sketch, and shingles that a task compares in full.
LEAF_DOCUMENTS = 512
LEAF_SHINGLES = 4_000_000
#: Members of a large group that are compared with all others first.
FIRST_MEMBERS = 8
#: Chance that a pair at the threshold is missed by all trees.
MISS = 1e-7
#: Documents whose keys are broadcast to fetch their texts; beyond, a shuffle join does it.
BROADCAST_ROWS = 2_000_000
FACTORS = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
OFFSETS = mixed(np.arange(1001, FUNCTIONS + 1001, dtype=np.uint64))


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's windows of ``width`` words; all words as one if there are fewer.

    A-Z count as a-z, words are cut at ASCII white space.
    """
    import xxhash

    words = text.lower().split() if text else ()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    value = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        value = mixed(value + hashes[k : k + len(value)])
    return np.unique(value)


def set_hash(found: np.ndarray) -> int | None:
    """What stands for the set in the graph of classes."""
    import xxhash

    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def sketch(found: np.ndarray) -> bytes:
    """Two bytes of the smallest shingle under each hash function."""
    smallest = np.full(FUNCTIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096]
        np.minimum(smallest, ((part[None, :] ^ OFFSETS[:, None]) * FACTORS[:, None]).min(axis=1), out=smallest)
    return mixed(smallest).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :2].T.tobytes()


def with_sketches(df: DataFrame, text: str, width: int) -> DataFrame:
    """``df`` with ``n_shingles``, ``set_id`` (a hash of the set; null for an empty one) and ``sketch``."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = [shingles(t, width) for t in texts.cast(pa.binary()).to_pylist()]
            return [
                pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_hash, sets), pa.int64()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
            ]

        return compute

    fields = [StructField("n_shingles", LongType()), StructField("set_id", LongType()), StructField("sketch", BinaryType())]
    return with_python_columns(df, [text], fields, make)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal first column, two or more; they arrive sorted by it, over any number of batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and keys[a] != last:
                if len(held) > 1 or held[0].num_rows > 1:
                    yield pa.Table.from_batches(held)
                held = []
            if b < len(keys) and not held:
                if b - a > 1:
                    yield pa.Table.from_batches([batch.slice(a, b - a)])
                continue
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held and (len(held) > 1 or held[0].num_rows > 1):
        yield pa.Table.from_batches(held)


def connecting_links(component: np.ndarray, first: int, similar: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``similar`` (true for each member like the given one) connects.

    ``component`` has equal numbers for members that are connected already; it is updated.
    Compares ``first`` with all members, then every member that is not yet connected
    with it. Two members that are never compared therefore both belong to its component.
    """
    links: list[tuple[int, int]] = []
    compared = np.zeros(len(component), bool)
    at = first
    while True:
        compared[at] = True
        like = np.flatnonzero(similar(at))
        like = like[component[like] != component[at]]
        others, one = np.unique(component[like], return_index=True)
        links += [(at, int(i)) for i in like[one]]
        component[np.isin(component, others)] = component[at]
        rest = np.flatnonzero((component != component[first]) & ~compared)
        if not len(rest):
            return links
        at = int(rest[0])


def _links_by_sketch(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in grouped(batches):
            ids, own = np.unique(group.column(1).to_numpy(), return_index=True)
            rows = np.frombuffer(b"".join(group.column(2).to_pylist()), np.uint8).reshape(group.num_rows, -1)[own]
            for i, j in connecting_links(np.arange(len(ids)), 0, lambda i: (rows == rows[i]).sum(axis=1) >= least):
                a.append(ids[i])
                b.append(ids[j])
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links_by_set(percent: int, width: int):
    """Exact links: 100 times the intersection is at least ``percent`` times the union.

    Rows are ``leaf``, ``id``, ``text`` and ``part``, which is equal for members that are connected already.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches):
            texts = group.column(2).cast(pa.binary()).to_pylist()
            # Where a key is repeated, texts of other classes come along; their sets tell them apart.
            own_sets = {i: s for i, t in zip(group.column(1).to_pylist(), texts) if set_hash(s := shingles(t, width)) == i}
            if len(own_sets) < 2:
                continue
            ids, sets = np.array([*own_sets]), [*own_sets.values()]
            parts = dict(zip(group.column(1).to_pylist(), group.column(3).to_pylist()))
            component = np.unique([parts[i] for i in own_sets], return_inverse=True)[1]
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            _, flat, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            central = int(np.argmax(np.add.reduceat(common[flat], starts) / sizes))

            def similar(i: int) -> np.ndarray:
                own = np.zeros(len(common), np.int32)
                own[flat[starts[i] : starts[i] + sizes[i]]] = 1
                shared = np.add.reduceat(own[flat], starts)
                return 100 * shared >= percent * (sizes + sizes[i] - shared)

            links = connecting_links(component, central, similar)
            if links:
                i, j = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

    return run


def _by_leaf(df: DataFrame) -> DataFrame:
    return df.repartition("leaf").sortWithinPartitions("leaf")


def meetings(rows: DataFrame, limit: int) -> DataFrame:
    """Leaves in which every ``loose`` row meets all rows of its ``root``, with the other columns of ``rows``.

    Rows are dealt to blocks of about ``limit`` by ``weight``; a heavy one has a block of
    its own. A leaf is a block of all rows with a block of loose ones, so a row can be in
    it twice.
    """

    def placed(part: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        sizes = materialize(part.groupBy("root").agg(F.ceil(F.sum("weight") / limit).alias("blocks")))
        block = F.when(4 * F.col("weight") > limit, F.col("id")).otherwise(F.pmod(F.xxhash64("id"), "blocks"))
        dealt = part.join(sizes, "root").withColumn(name, block).drop("blocks", "weight", "loose")
        return dealt, materialize(dealt.select("root", name).distinct())

    everyone, blocks = placed(rows, "block")
    loose, loose_blocks = placed(rows.where("loose"), "loose_block")
    met = everyone.join(loose_blocks, "root").unionByName(loose.join(blocks, "root"))
    return met.withColumn("leaf", F.xxhash64("root", "block", "loose_block")).drop("root", "block", "loose_block")


def _token(place: Column) -> Column:
    """The sketch's token for one hash function."""
    at = F.pmod(place, F.lit(FUNCTIONS)).cast("int") + 1
    return F.concat(F.substring("sketch", at, F.lit(1)), F.substring("sketch", at + FUNCTIONS, F.lit(1)))


def tree_plan(similar: float) -> tuple[int, int]:
    """Number of trees, and of children of a branching node, that leave a pair as ``similar`` apart with the chance ``MISS``.

    A pair stays together in each child with the chance ``similar``. With more than one
    such child on average, it has a chance to meet at any depth.
    """
    children = int(1 / similar) + 1
    lost = 0.0
    for _ in range(1000):
        lost = (1 - similar + similar * lost) ** children
    return math.ceil(math.log(MISS) / math.log(1 - similar**2 * (1 - lost))), children


def _with_agreement(rows: DataFrame) -> DataFrame:
    """``rows`` with ``agree``, the number of compared bytes that ``sketch`` has in common with ``its``, which is dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sketch", "its"))
                agree = (a[:, :COMPARED] == b[:, :COMPARED]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("leaf", "id", "sketch", "one")), pa.array(agree, pa.int64())], names=["leaf", "id", "sketch", "one", "agree"])

    return rows.select("leaf", "id", "sketch", "one", "its").mapInArrow(run, "leaf long, id long, sketch binary, one long, agree long")


def grow_trees(rows: DataFrame, trees: int, children: int, limit: int, least: int, levels: int = 40) -> tuple[DataFrame, DataFrame]:
    """Leaves (``leaf``, ``id``, ``sketch``) of ``trees`` trees over ``rows`` (``id``, ``sketch``), and links found on the way.

    In a node of more than ``limit`` rows, all are compared with one of them. Those that
    agree in ``least`` bytes are linked with it. A linked row goes on only if a row that is
    not linked can agree with it in as many. What is left after ``levels`` meets in blocks.
    """
    two = F.xxhash64("tree", F.lit("first")), F.xxhash64("tree", F.lit("first")) + 1 + F.pmod(F.xxhash64("tree", F.lit("step")), F.lit(FUNCTIONS - 1))
    # Stored without sketches: most rows are alone in their node and never need them there.
    open_rows = materialize(
        rows.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).select(F.xxhash64("tree", *map(_token, two)).alias("leaf"), "id")
    )
    leaves, links = None, rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    for level in range(levels):
        nodes = materialize(open_rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        placed = open_rows.join(nodes, "leaf")
        if not level:
            placed = materialize(placed.join(rows, "id"))
        small = placed.where(F.col("n") <= limit).select("leaf", "id", "sketch")
        leaves = small if leaves is None else leaves.unionByName(small)
        if nodes.where(F.col("n") > limit).isEmpty():
            break
        inner = placed.where(F.col("n") > limit).select("leaf", "id", "sketch")
        ones = inner.groupBy("leaf").agg(F.min(F.struct(F.xxhash64("leaf", "id").alias("order"), "id", "sketch")).alias("one"))
        ones = materialize(ones.select("leaf", F.col("one.id").alias("one"), F.col("one.sketch").alias("its")))
        compared = materialize(_with_agreement(inner.join(ones, "leaf")))
        links = links.unionByName(compared.where((F.col("agree") >= least) & (F.col("id") != F.col("one"))).select(F.col("one").alias("a"), F.col("id").alias("b")))
        unlike = compared.where(F.col("agree") < least).groupBy("leaf")
        unlike = materialize(unlike.agg(F.count(F.lit(1)).alias("n"), F.max("agree").alias("nearest")))
        # Two rows that agree in ``least`` bytes differ from a third in numbers at most COMPARED - least apart.
        rest = compared.join(unlike, "leaf").where(F.col("agree") <= F.col("nearest") + COMPARED - least)
        few = F.col("n") <= (limit if level < levels - 1 else F.lit(1 << 62))
        meeting = rest.where(few).select(F.col("leaf").alias("root"), "id", "sketch", F.lit(1).alias("weight"), (F.col("agree") < least).alias("loose"))
        leaves = leaves.unionByName(meetings(meeting, limit).select("leaf", "id", "sketch"))
        branches = rest.where(~few).select("leaf", "id", "sketch", F.explode(F.sequence(F.lit(1), F.lit(children))).alias("child"))
        open_rows = materialize(branches.select(F.xxhash64("leaf", "child", _token(F.xxhash64("leaf", "child"))).alias("leaf"), "id", "sketch"))
    return leaves, links


def _links_in_large_groups(groups: DataFrame, compare: Callable[[DataFrame], DataFrame], limit: int) -> DataFrame:
    """Links within ``groups`` (``root``, ``id``, ``weight``) that do not fit in one task; no pair is left out.

    A few members meet all others, which connects most of a group of copies. Then every
    member outside the largest component of its group meets the whole group.
    """
    counts = materialize(groups.groupBy("root").agg(F.count(F.lit(1)).alias("n")))
    chosen = F.pmod(F.xxhash64("id", F.lit("first")), "n") < FIRST_MEMBERS
    few = groups.join(counts, "root").withColumn("loose", chosen).drop("n").withColumn("part", F.col("id"))
    links = materialize(compare(meetings(few, limit // 2)))
    linked = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("part"))
    parts = materialize(groups.join(linked, "id", "left").withColumn("part", F.coalesce("part", "id")))
    weights = parts.groupBy("root", "part").agg(F.sum("weight").alias("weight"))
    largest = materialize(weights.groupBy("root").agg(F.max_by("part", F.struct("weight", "part")).alias("largest")))
    rest = parts.join(largest, "root").withColumn("loose", F.col("part") != F.col("largest")).drop("largest")
    return links.unionByName(compare(meetings(rest, limit // 2)))


def find_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    leaf_documents: int = LEAF_DOCUMENTS,
    leaf_shingles: int = LEAF_SHINGLES,
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` (the smallest key of the group) for every row of ``df``.

    Two documents are linked if ``percent`` of their joint shingles of ``width`` words
    are common to both; groups are what links connect. A text with fewer words is one
    shingle. Null texts and texts without words have no shingles and no group but
    their own key. Rows with equal keys are documents of their own. Null keys come last
    in the order. Other columns of ``df`` are not used.
    """
    found = _groups(df, key, text, width, percent, leaf_documents, leaf_shingles)
    return found.select(F.col("key").alias(key), "n_shingles", "component")


def _groups(
    df: DataFrame, key: str, text: str, width: int = 5, percent: int = 80,
    leaf_documents: int = LEAF_DOCUMENTS, leaf_shingles: int = LEAF_SHINGLES,
) -> DataFrame:
    """``key``, ``n_shingles``, ``set_id``, ``group`` and the group's smallest key ``component`` for every row."""
    spark = df.sparkSession
    ship_package(spark)
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = materialize(with_sketches(docs, "text", width).drop("text"))
    classes = materialize(
        sets.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("key").alias("key"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n"))
    )
    least = math.ceil((percent / 100 - MARGIN) * COMPARED)
    leaves, near = grow_trees(classes.select(F.col("set_id").alias("id"), "sketch"), *tree_plan(percent / 100), leaf_documents, least)
    leaves = leaves.withColumn("sketch", F.substring("sketch", 1, COMPARED))
    proposed = connected_components(near.unionByName(_by_leaf(leaves).mapInArrow(_links_by_sketch(least), "a long, b long")))
    groups = materialize(
        proposed.join(classes, proposed.node == classes.set_id).select("root", F.col("node").alias("id"), "key", F.col("n").alias("weight"))
    )
    sizes = groups.groupBy("root").agg(F.sum("weight").alias("size"))
    large = materialize(sizes.where(F.col("size") > leaf_shingles).select("root"))
    texts = _texts_of(docs, groups)

    def compare(tasks: DataFrame) -> DataFrame:
        found = _by_leaf(tasks.join(texts, "id").select("leaf", "id", "text", "part"))
        return found.mapInArrow(_links_by_set(percent, width), "a long, b long")

    links = compare(groups.join(large, "root", "left_anti").select(F.col("root").alias("leaf"), "id", F.col("id").alias("part")))
    if not large.isEmpty():
        split = groups.join(large, "root", "left_semi").select("root", "id", "weight")
        links = links.unionByName(_links_in_large_groups(split, compare, leaf_shingles))
    linked = connected_components(links)
    named = linked.join(classes, linked.node == classes.set_id).select("node", "root", "key")
    names = named.groupBy("root").agg(F.min("key").alias("component"))
    return (
        sets.join(classes.select("set_id", F.col("key").alias("own")), "set_id", "left")
        .join(named.select("node", "root").join(names, "root").select(F.col("node").alias("set_id"), "root", "component"), "set_id", "left")
        .select("key", "n_shingles", "set_id", F.coalesce("root", "set_id").alias("group"), F.coalesce("component", "own", "key").alias("component"))
    )


def _texts_of(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``id`` and a text of every class in ``groups``."""
    wanted = groups.select("id", "key")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, docs.key.eqNullSafe(wanted.key)).select("id", "text")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``df`` for each group of near-duplicates, one with the smallest key, with all its columns.

    Rows without words are no duplicates of each other and stay.
    """
    found = materialize(_groups(df, key, text, width, percent))
    kept = found.where(F.col("key").eqNullSafe(F.col("component")))
    repeated = materialize(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    once = kept.join(repeated, kept.key.eqNullSafe(repeated.key), "left_anti").select("key")
    rows = df.join(once, df[key].eqNullSafe(once.key), "left_semi")
    if repeated.isEmpty():
        return rows
    # A repeated key does not tell which of its rows is meant: their shingle sets do.
    packed = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    packed = with_sketches(packed.join(repeated, packed.key.eqNullSafe(repeated.key), "left_semi"), "text", width)
    sets = kept.where("set_id IS NOT NULL").select(F.col("key").alias("k"), F.col("set_id").alias("s"), "group").distinct()
    chosen = packed.join(sets, packed.key.eqNullSafe(sets.k) & (packed.set_id == sets.s)).dropDuplicates(["key", "group"])
    return rows.unionByName(chosen.select("row.*")).unionByName(packed.where("set_id IS NULL").select("row.*"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates, by shingles of four words, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_near_duplicates(docs, width=4).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    )
