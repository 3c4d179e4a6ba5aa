"""Interpolated modified Kneser-Ney bigram model, counted by Spark.

Words are 64-bit hashes. Bigrams are sorted by 64-bit keys; those that share a key are told
apart by their words when they are counted. Map tasks count their part and send
packed arrays, one per key range, so that every range is counted by one task however
frequent a word is: the followers of a word are spread over 16 ranges. The counts are
stored as sorted key arrays, one file per range, in the job's shared folder. Workers
map one range after the other into memory to look up the n-grams of the texts that they
score, so a model of any number of ranges needs few open files.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField

from sessionflow.llm.columns import chunks, with_python_columns
from sessionflow.runtime import ship_package, work_dir

#: Hashes of the two tokens that are no words: the end of a text, and what comes before its first word.
END, START = np.uint64(1), np.uint64(0)
#: UTF-8 bytes of text whose bigrams are counted by one task.
RANGE_BYTES = 24 << 20
#: Bigrams that a map task holds before it merges them.
HELD = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Totals of a word: occurrences, distinct words before it, and its followers seen once, twice and more often.
TOTALS = ("count", "before", "once", "twice", "often")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def bigram_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys whose upper 36 bits come from the first word and 4 bits of the second, the rest from the second."""
    low = np.uint64((1 << 28) - 1)
    return (mixed(first + ((second & np.uint64(15)) << np.uint64(60))) & ~low) | (mixed(second) & low)


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def token_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, each text followed by its end, and the texts' token counts."""
    import xxhash

    digest, hashes, sizes = xxhash.xxh3_64_intdigest, [], []
    for text in texts:
        words = text.lower().split() if text else ()  # of bytes: A-Z only, and only ASCII white space
        part = np.empty(len(words) + 1, np.uint64)
        part[:-1] = np.maximum(np.fromiter(map(digest, words), np.uint64, len(words)), np.uint64(2))
        part[-1] = END
        hashes.append(part)
        sizes.append(len(part))
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.array(sizes, np.int64)


def before_each(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each token; texts begin after START."""
    previous = np.empty_like(tokens)
    previous[1:] = tokens[:-1]
    previous[np.cumsum(sizes) - sizes] = START
    return previous


def merge(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with the sums of the columns."""
    if not len(keys):
        return keys, *columns
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], *(np.add.reduceat(c[order], starts) for c in columns)


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest unsigned type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max())) if counts.size else np.uint8)


def _from_narrow(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // size}").astype(np.int64) if size else np.empty(0, np.int64)


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u8")


class _Bigrams:
    """Distinct bigrams with counts, sorted by key."""

    def __init__(self, first=(), second=(), counts=()):
        self.first, self.second = np.asarray(first, np.uint64), np.asarray(second, np.uint64)
        self.counts = np.asarray(counts, np.int64)

    def plus(self, others: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> _Bigrams:
        first, second, counts = (np.concatenate(x) for x in zip((self.first, self.second, self.counts), *others))
        keys = bigram_keys(first, second)
        order = np.argsort(keys, kind="stable")
        changes = lambda x: x[order[1:]] != x[order[:-1]]
        by_key = changes(keys)
        by_word = changes(first) | changes(second)
        if (by_word & ~by_key).any():  # different bigrams share a key: bring the equal ones together
            order = np.lexsort((second, first, keys))
            by_word = changes(first) | changes(second)
        starts = np.flatnonzero(np.concatenate([[len(keys) > 0], by_word])[: len(keys)])
        out = _Bigrams(first[order[starts]], second[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else [])
        out.keys = keys[order[starts]]
        return out


def _count_bigrams(ranges: int):
    """Map side: (range, packed bigrams). Equal first words are stored once with the length of their run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = _Bigrams(), [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            merged = total.plus(held)
            at = np.searchsorted(range_of(merged.keys, ranges), np.arange(ranges + 1))
            for r in range(ranges):
                a, b = at[r], at[r + 1]
                if a < b:
                    first = merged.first[a:b]
                    starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
                    runs = np.diff(np.append(starts, b - a))
                    row = {"range": r, "first": first[starts].tobytes(), "runs": runs.astype(np.uint32).tobytes(),
                           "second": merged.second[a:b].tobytes(), "counts": _narrow(merged.counts[a:b]).tobytes()}
                    yield pa.RecordBatch.from_pylist([row], PACKED)

        for batch in batches:
            for part in chunks(batch):
                tokens, sizes = token_hashes(part.column(0).cast(pa.binary()).to_pylist())
                held.append((before_each(tokens, sizes), tokens, np.ones(len(tokens), np.int64)))
                size += len(tokens)
                if size >= HELD:
                    total, held, size = total.plus(held), [], 0
                    if len(total.counts) > 2 * HELD:
                        yield from packed()
                        total = _Bigrams()
        yield from packed()

    return run


PACKED = pa.schema([("range", pa.int64())] + [(c, pa.binary()) for c in ("first", "runs", "second", "counts")])
WORDS = pa.schema([("range", pa.int64()), ("hashes", pa.binary()), ("totals", pa.binary()), ("histogram", pa.list_(pa.int64()))])


def _write(folder: str, name: str, *arrays: np.ndarray) -> None:
    """One file per array; a task that is run again replaces them as a whole."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    for i, array in enumerate(arrays):
        temporary = f"{path}/.{name}.{i}-{os.getpid()}-{os.urandom(4).hex()}"
        with store.open_output_stream(temporary) as out:
            out.write(np.ascontiguousarray(array).tobytes())
        store.move(temporary, f"{path}/{name}.{i}")


class _StoredArrays:
    """Sorted keys with their values, by range: files of a shared folder, or one local copy of remote files."""

    def __init__(self, folder: str, name: str, ranges: int):
        remote = "://" in folder or folder.startswith("file:")
        self.store, path = fs.FileSystem.from_uri(folder) if remote else (fs.LocalFileSystem(), folder)
        self.files = [[f"{path}/{name}-{r}.{i}" for i in (0, 1)] for r in range(ranges)]

    @cached_property
    def copied(self) -> tuple[np.ndarray, dict[str, tuple[int, int]]]:
        """All files one after the other in an unlinked local file, and where each begins and ends."""
        names = [file for pair in self.files for file in pair]
        spans, at = {}, 0
        with tempfile.TemporaryFile() as copy:
            for info in self.store.get_file_info(names):
                if info.size:
                    with self.store.open_input_stream(info.path) as source:
                        while data := source.read(16 << 20):
                            copy.write(data)
                    spans[info.path] = at, at + info.size
                    at += info.size + -info.size % 8
                    copy.seek(at)
            copy.truncate(at)
            copy.flush()
            return np.memmap(copy, np.uint8, "r") if at else np.empty(0, np.uint8), spans

    def of_range(self, r: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values of a range, empty where it has none. They stay mapped only while the caller holds them."""
        if isinstance(self.store, fs.LocalFileSystem):
            raw = [np.memmap(file, np.uint8, "r") if os.path.exists(file) else np.empty(0, np.uint8) for file in self.files[r]]
        else:
            data, spans = self.copied
            raw = [data[slice(*spans.get(file, (0, 0)))] for file in self.files[r]]
        return raw[0].view("<u8"), raw[1]


def _store_bigrams(folder: str, ranges: int):
    """Reduce side: writes the sorted counts of one key range; passes on totals by word."""

    def run(table: pa.Table) -> pa.Table:
        rows = [
            (np.repeat(_from_bytes(r["first"]), np.frombuffer(r["runs"], np.uint32)), _from_bytes(r["second"]),
             _from_narrow(r["counts"], len(r["second"]) // 8))
            for r in table.to_pylist()
        ]
        merged = _Bigrams().plus(rows)
        _write(folder, f"bigrams-{table.column('range')[0].as_py()}", merged.keys, _narrow(merged.counts))
        n, one = merged.counts, np.ones(len(merged.counts), np.int64)
        none = np.zeros(len(n), np.int64)
        as_second = merge(merged.second, n, one)
        as_first = merge(merged.first, one * (n == 1), one * (n == 2), one * (n > 2))
        pad = lambda k, m: [none[:m]] * k
        words = merge(
            np.concatenate([as_second[0], as_first[0]]),
            *(np.concatenate(x) for x in zip(
                (*as_second[1:], *pad(3, len(as_second[0]))), (*pad(2, len(as_first[0])), *as_first[1:]))),
        )
        histogram = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        return _by_range(words, ranges, histogram)

    return run


def _by_range(words: tuple[np.ndarray, ...], ranges: int, histogram: list[int]) -> pa.Table:
    """Rows of packed totals, cut by the range of the word's hash; the first row carries the histogram."""
    place = range_of(words[0], ranges)
    at = np.searchsorted(place, np.arange(ranges + 1))
    rows = [
        {"range": r, "hashes": words[0][a:b].tobytes(), "totals": _narrow(np.stack([c[a:b] for c in words[1:]])).tobytes(), "histogram": None}
        for r, (a, b) in enumerate(zip(at, at[1:])) if a < b
    ]
    rows[0]["histogram"] = histogram
    return pa.Table.from_pylist(rows, WORDS)


def _store_words(folder: str):
    """Merges the totals of one range of words, writes them and returns sums for the whole model."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [_from_bytes(r["hashes"]) for r in rows]
        totals = np.concatenate([_from_narrow(r["totals"], len(TOTALS) * len(h)).reshape(len(TOTALS), -1) for r, h in zip(rows, hashes)], axis=1)
        keys, *columns = merge(np.concatenate(hashes), *totals)
        _write(folder, f"words-{rows[0]['range']}", keys, _narrow(np.stack(columns, axis=1)))
        count, before = columns[0], columns[1]
        seen = [r["histogram"] for r in rows if r["histogram"]]
        sums = [int(count.sum()), int((count > 0).sum()), int(before.sum()), int((before > 2).sum())]
        sums += [int((before == k).sum()) for k in (1, 2, 3, 4)] + np.sum(seen or [[0] * 4], axis=0).tolist()
        return pa.table({"sums": pa.array([sums], pa.list_(pa.int64()))})

    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two and more; fixed values where counts of counts are missing."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


@dataclass(frozen=True)
class NgramModel:
    """A stored model: where its arrays lie, and its totals."""

    folder: str
    ranges: int
    tokens: int
    types: int
    bigrams: int
    types_after_many: int
    word_histogram: tuple[int, int, int, int]
    bigram_histogram: tuple[int, int, int, int]

    @cached_property
    def words(self) -> _StoredArrays:
        return _StoredArrays(self.folder, "words", self.ranges)

    @cached_property
    def pairs(self) -> _StoredArrays:
        return _StoredArrays(self.folder, "bigrams", self.ranges)

    def _find(self, arrays: _StoredArrays, keys: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Stored values of sorted ``keys``, whose ranges are ``places``; zeros where a key is missing."""
        out = np.zeros((len(keys), width), np.int64)
        cuts = np.searchsorted(places, np.arange(self.ranges + 1))
        for r in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[r], cuts[r + 1]
            stored, values = arrays.of_range(r)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = stored[at] == keys[a:b]
                values = values.view(f"<u{len(values) // (len(stored) * width)}").reshape(len(stored), width)
                out[a:b][hit] = values[at[hit]]
        return out

    def word_totals(self, words: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(words, return_inverse=True)
        return self._find(self.words, distinct, range_of(distinct, self.ranges), len(TOTALS))[back]

    def pair_counts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = bigram_keys(first, second)
        order = np.argsort(keys)
        out = np.empty(len(keys), np.int64)
        out[order] = self._find(self.pairs, keys[order], range_of(keys[order], self.ranges), 1)[:, 0]
        return out

    def logs(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count, its log10 probability by add-one counts, and by the model."""
        previous = before_each(tokens, sizes)
        totals = self.word_totals(np.append(tokens, START))
        own = totals[:-1]
        context = np.roll(own, 1, axis=0)
        context[np.cumsum(sizes) - sizes] = totals[-1]
        base = np.log10((own[:, 0] + 1) / (self.tokens + self.types + 1))
        d1, d2, d3 = discounts(*self.word_histogram)
        taken = np.array([0.0, d1, d2, d3])
        before = own[:, 1]
        n1, n2 = self.word_histogram[:2]
        rest = d1 * n1 + d2 * n2 + d3 * self.types_after_many
        chance = (before - taken[np.minimum(before, 3)] + rest / (self.types + 1)) / self.bigrams if self.bigrams else np.ones(len(tokens))
        d1, d2, d3 = discounts(*self.bigram_histogram)
        taken = np.array([0.0, d1, d2, d3])
        pairs = self.pair_counts(previous, tokens)
        # A word is followed as often as it occurs; only START has no count of its own.
        followed = np.where(previous == START, self.texts, context[:, 0])
        rest = context[:, 2:] @ np.array([d1, d2, d3])
        known = followed > 0
        better = (pairs - taken[np.minimum(pairs, 3)] + rest * chance) / np.maximum(followed, 1)
        return own[:, 0], base, np.log10(np.where(known, better, chance))

    @cached_property
    def texts(self) -> int:
        return int(self.word_totals(np.array([END]))[0, 0])


def count_ngrams(df: DataFrame, text: str = "text", range_bytes: int = RANGE_BYTES) -> NgramModel:
    """Count all whole texts of ``df`` and store the model in a new shared folder.

    A-Z count as a-z, words are cut at ASCII white space, and every text ends with an
    end token. Null texts are empty. An empty table gives a model without counts.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "ngrams")
    texts = df.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // range_bytes))
    binary = lambda *names: [StructField(n, BinaryType()) for n in names]
    packed = texts.mapInArrow(_count_bigrams(ranges), "range long, first binary, runs binary, second binary, counts binary")
    words = packed.groupBy("range").applyInArrow(
        _store_bigrams(folder, ranges), "range long, hashes binary, totals binary, histogram array<long>"
    )
    sums = words.groupBy("range").applyInArrow(_store_words(folder), "sums array<long>")
    total = sums.agg(*(F.sum(F.get("sums", F.lit(i))) for i in range(12))).first()
    n = [int(x or 0) for x in total]
    return NgramModel(folder, ranges, n[0], n[1], n[2], n[3], tuple(n[4:8]), tuple(n[8:12]))


def score_texts(df: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities) of each whole text.

    ``base_score`` is that of add-one word counts. Null texts are empty and have one
    token, the end. Columns of ``df`` with the names of the new ones are replaced.
    """

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            tokens, sizes = token_hashes(texts.cast(pa.binary()).to_pylist())
            counts, base, logs = model.logs(tokens, sizes)
            starts = np.cumsum(sizes) - sizes
            total = lambda x: pa.array(np.add.reduceat(x, starts) if len(starts) else x)
            return [pa.array(sizes), total((counts > 0).astype(np.int64)), total(base), total(logs)]

        return compute

    fields = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    return with_python_columns(df, [text], fields, make)


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity per token from a text's log10 probability."""
    return F.pow(F.lit(10.0), -score / n_tokens)


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of every document, counted on the documents outside the held-out seventh."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = count_ngrams(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
