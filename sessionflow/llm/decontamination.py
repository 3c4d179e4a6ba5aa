"""Benchmark decontamination: find passages of evaluation items in training documents.

The word windows of the benchmark are broadcast in blocks of bounded size. A
document's words are mapped to the block's vocabulary, rolling hashes of the window
length point out candidate places, and each candidate is compared word by word.
Any number of blocks works: every block is one more scan step over the same rows,
without a shuffle of the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sessionflow.llm.columns import with_python_columns

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WINDOW = 10
#: UTF-8 bytes of benchmark text that are broadcast at once.
BLOCK_BYTES = 32 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)

#: Columns that :func:`find_contamination` adds.
ADDED = ("word_count", "hit_spans", "hit_items")
Span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


def folded_words(text: bytes) -> list[bytes]:
    """Normalised words, in order; works on UTF-8, in which characters beyond ASCII have no ASCII bytes."""
    return text.translate(FOLD).split()


def _rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` ids."""
    value = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        value = (value + ids[k : k + len(value)].astype(np.uint64)) * STEP
        value ^= value >> np.uint64(29)
    return value


class WindowIndex:
    """The word windows of some benchmark items: all windows of ``width`` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = folded_words(text)
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            size = min(width, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.items[size][ids[i : i + size].tobytes()].add(item)
        self.hashes = {
            size: np.unique([_rolling(np.frombuffer(w, np.int32), size)[0] for w in windows])
            for size, windows in self.items.items()
        }

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Start, length and items of every window that occurs in ``ids`` (0: a word of no item)."""
        for size, hashes in self.hashes.items():
            if len(ids) < size:
                continue
            known = np.concatenate([[0], np.cumsum(ids > 0)])
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(starts):
                continue
            found = _rolling(ids, size)[starts]
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for start in starts[hashes[place] == found].tolist():
                if items := self.items[size].get(ids[start : start + size].tobytes()):
                    yield start, size, items


def blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of at most ``block_bytes`` of text (or one item), never all at once."""
    held, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.coalesce(F.col(text), F.lit("")))
    for name, content in rows.toLocalIterator():
        data = content.encode("utf-8")
        if held and size + len(data) > block_bytes:
            yield held
            held, size = [], 0
        held.append((name, data))
        size += len(data)
    if held:
        yield held


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with ``word_count``, ``hit_spans`` (word positions, end exclusive) and ``hit_items``.

    A span covers words that lie in an occurrence of a benchmark window. Null and
    empty texts have no words and no hits, and neither does an empty benchmark.
    Repeated items are one item; an item without id counts under the name ``null``.
    Columns of ``df`` with the names of the new ones are replaced.
    """
    fields = [
        StructField("word_count", LongType()),
        StructField("hit_spans", ArrayType(Span)),
        StructField("hit_items", ArrayType(StringType())),
    ]
    df = df.drop(*(c for c in df.columns if c.lower() in ADDED))
    df = df.withColumn("hit_spans", F.lit(None).cast(ArrayType(Span))).withColumn("hit_items", F.lit(None).cast("array<string>"))
    scans = 0
    for block in blocks(benchmark, item, item_text, block_bytes):
        df = with_python_columns(df, [text, "hit_spans", "hit_items"], fields, _scanner(df, block, width))
        scans += 1
    return df if scans else with_python_columns(df, [text, "hit_spans", "hit_items"], fields, _scanner(df, [], width))


def _scanner(df: DataFrame, block: list[tuple[str, bytes]], width: int):
    sent = df.sparkSession.sparkContext.broadcast(block)

    def make():
        index = WindowIndex([(name or "null", data) for name, data in sent.value], width)
        known = index.vocabulary.get

        def compute(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
            counts, all_spans, all_items = [], spans.to_pylist(), items.to_pylist()
            for row, data in enumerate(texts.cast(pa.binary()).to_pylist()):
                words = folded_words(data or b"")
                counts.append(len(words))
                ids = np.fromiter((x or 0 for x in map(known, words)), np.int32, len(words))
                hits = [*index.matches(ids)]
                before = [(s["start"], s["end"]) for s in all_spans[row] or ()]
                merged: list[list[int]] = []
                for start, end in sorted([*before, *((s, s + n) for s, n, _ in hits)]) if hits else before:
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                all_spans[row] = [{"start": a, "end": b} for a, b in merged]
                all_items[row] = sorted({*(all_items[row] or ()), *(i for *_, found in hits for i in found)})
            return [
                pa.array(counts, pa.int64()),
                pa.array(all_spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array(all_items, pa.list_(pa.string())),
            ]

        return compute

    return make


def hit_words() -> Column:
    """Words inside the spans of :func:`find_contamination`."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` without any benchmark window, with their columns unchanged."""
    clash = {c: f"kept {c}" for c in df.columns if c.lower() in ADDED}
    found = find_contamination(df.withColumnsRenamed(clash), benchmark, clash.get(text, text))
    return found.where(F.size("hit_spans") == 0).drop(*ADDED).withColumnsRenamed({v: k for k, v in clash.items()})


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    n_hit = hit_words()
    return find_contamination(docs, benchmark).select(
        "doc_id",
        F.col("word_count").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
