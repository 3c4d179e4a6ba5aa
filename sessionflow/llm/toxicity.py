"""Toxicity scores from weak supervision.

Labelled rows show which words and word beginnings mark toxic texts. Entries that
begin alike form a lexicon, and every lexicon is a voter; further voters look for
patterns of hits, and the given label votes too. A generative model of the votes
estimates by expectation maximisation how often each voter fires on toxic and on
other texts, and how far voters merely repeat each other. Its posterior labels train
a linear classifier, which alone scores the texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from sessionflow.llm.columns import Remembered, with_python_columns

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7)
#: Labelled texts that are learned from, at most.
SAMPLE_TEXTS = 8000
#: Entries of the lexicons, and of the classifier, at most.
MAX_ENTRIES = 800
#: Lexicons that vote, the most telling ones.
MAX_LEXICONS = 40
BUCKETS = 1 << 22


def word_entries(word: str) -> list[str]:
    """The word itself and its beginnings, which are marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)]


def bucket(entry: str) -> int:
    """Where an entry is counted; the same in every process, so equal input gives equal scores."""
    return crc32(entry.encode("utf-8", "surrogatepass")) % BUCKETS


def find_entries(texts: list[str], toxic: np.ndarray, most: int = MAX_ENTRIES) -> list[str]:
    """Entries that occur in toxic texts far more often than in others, the most telling first.

    Occurrences are counted by hash first, so that only promising entries are held as text.
    """
    counts = np.zeros((2, BUCKETS), np.int32)
    buckets = Remembered(lambda w: [bucket(e) for e in word_entries(w)], 200_000)
    for text, label in zip(texts, toxic):
        found = set(chain.from_iterable(buckets[w] for w in set(WORD.findall(text.lower()))))
        hashed = np.fromiter(found, np.int64, len(found))
        counts[int(label), hashed] += 1
    n_toxic, n_other = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    odds = np.log((counts[1] + 0.5) / (n_toxic + 1)) - np.log((counts[0] + 0.5) / (n_other + 1))
    telling = (counts[1] >= 3) & (odds > 1.5)
    weight = np.where(telling, odds * np.sqrt(counts[1]), 0)
    held: Counter[str] = Counter()
    for text, label in zip(texts, toxic):
        if label:
            words = set(WORD.findall(text.lower()))
            held.update({e for w in words for e in word_entries(w) if telling[bucket(e)]})
    ranked = sorted((e for e, n in held.items() if n >= 3), key=lambda e: (-weight[bucket(e)], e))
    return ranked[:most]


def entry_counts(texts: Iterable[str], entries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each entry by text, and the number of words of each text."""
    place = {e: i for i, e in enumerate(entries)}
    hits = Remembered(lambda w: tuple(place[e] for e in word_entries(w) if e in place), 200_000)
    rows, sizes = [], []
    for text in texts:
        words = WORD.findall(text.lower())
        rows.append(np.bincount(np.fromiter(chain.from_iterable(map(hits.__getitem__, words)), np.int64), minlength=len(entries)))
        sizes.append(len(words))
    return np.array(rows, np.float32).reshape(len(rows), len(entries)), np.array(sizes)


def cast_votes(counts: np.ndarray, sizes: np.ndarray, entries: list[str]) -> np.ndarray:
    """One column per voter, 1 where it fires: a lexicon per common beginning, then the patterns."""
    groups: dict[str, list[int]] = {}
    for i, entry in enumerate(entries):
        groups.setdefault(entry[:4], []).append(i)
    lexicons = [counts[:, members].sum(axis=1) for members in list(groups.values())[:MAX_LEXICONS]]
    if not lexicons:
        return np.zeros((len(counts), 0))
    fired = np.array(lexicons).T > 0
    total = counts.sum(axis=1)
    patterns = [fired.sum(axis=1) >= 2, fired.sum(axis=1) >= 4, total >= 3, 50 * total > sizes]
    return np.column_stack([fired, *patterns]).astype(float)


def label_model(votes: np.ndarray, given: np.ndarray, trust: float = 0.97, rounds: int = 15) -> np.ndarray:
    """Posterior chance that a text is toxic, from the votes and the given labels.

    Each voter has a rate of firing for either hidden label. The given label is a
    voter too, expected to be right at the rate ``trust``; that expectation weighs as
    much as the data and keeps the hidden label from drifting to something else that
    voters have in common. Voters that fire together more often than the hidden label
    explains share their weight.
    """
    given = given.astype(float)
    chance = np.clip(given, 1 - trust, trust)
    fires = votes[:, votes.mean(axis=0) > 0] if votes.size else votes
    for _ in range(rounds):
        sides = np.array([1 - chance, chance])
        mass = sides.sum(axis=1)
        rates = (sides @ fires + 0.5) / (mass[:, None] + 1)
        right = (np.array([sides[0] @ (1 - given), sides[1] @ given]) + trust * mass + 0.5) / (2 * mass + 1)
        left = fires - sides.T @ rates
        spread = np.sqrt((left**2).mean(axis=0)) + 1e-9
        alike = np.abs(left.T @ left) / len(fires) / np.outer(spread, spread)
        share = 1 / np.maximum(1, np.where(alike > 0.05, alike, 0).sum(axis=0))
        evidence = fires * np.log(rates[1] / rates[0]) + (1 - fires) * np.log((1 - rates[1]) / (1 - rates[0]))
        label = np.where(given > 0, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        logit = np.clip(evidence @ share, -6, 6) + label + np.log((mass[1] + 1) / (mass[0] + 1))
        chance = 1 / (1 + np.exp(-logit))
    return chance


def inputs(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Classifier inputs: what an entry adds shrinks with its repeats and with the length of the text."""
    return np.log1p(counts) / np.sqrt(1 + sizes[:, None] / 300)


@dataclass
class Classifier:
    """Weights by entry, and the score of a text without any."""

    entries: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> list[float]:
        place = {e: i for i, e in enumerate(self.entries)}
        if not hasattr(self, "hits"):
            self.hits = Remembered(lambda w: tuple(place[e] for e in word_entries(w) if e in place), 400_000)
        out = []
        for text in texts:
            words = WORD.findall(text.lower())
            found = Counter(chain.from_iterable(map(self.hits.__getitem__, words)))
            total = sum(math.log1p(n) * self.weights[i] for i, n in found.items())
            z = self.bias + total / math.sqrt(1 + len(words) / 300)
            out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
        return out


def fit(texts: list[str], toxic: list[bool], ridge: float = 1.0, steps: int = 12) -> Classifier:
    """Lexicons, label model and classifier from labelled texts; without toxic ones every score is low."""
    labels = np.array(toxic, bool)
    entries = find_entries(texts, labels)
    if not entries:
        return Classifier([], np.zeros(0), math.log((labels.sum() + 0.5) / ((~labels).sum() + 1)))
    counts, sizes = entry_counts(texts, entries)
    target = label_model(cast_votes(counts, sizes, entries), labels)
    return Classifier(entries, *fit_logistic(inputs(counts, sizes), target, ridge, steps))


def fit_logistic(x: np.ndarray, target: np.ndarray, ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - chance) - penalty * weights
        curve = (x * np.maximum(chance * (1 - chance), 1e-3)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def train(df: DataFrame, labels: DataFrame, key: str, text: str = "text", label: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> Classifier:
    """Fit on at most ``sample_texts`` rows of ``labels``, chosen by the hash of their key.

    Rows without a key or label are left out, null texts are empty.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("k"), (F.col(label) > 0).alias("y"))
        .dropDuplicates(["k"]).orderBy(F.xxhash64("k"), "k").limit(sample_texts)
    )
    rows = df.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t")).join(F.broadcast(chosen), "k")
    texts, toxic = [], []
    for row in rows.orderBy("k").select("t", "y").toLocalIterator():
        texts.append(row.t)
        toxic.append(row.y)
    return fit(texts, toxic)


def score(df: DataFrame, classifier: Classifier, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``df`` with the chance that each whole text is toxic in ``to``; null texts score as empty ones.

    A column that is already called ``to`` is replaced; all others stay.
    """
    sent = df.sparkSession.sparkContext.broadcast((classifier.entries, classifier.weights.tolist(), classifier.bias))

    def make():
        own = Classifier(*sent.value)
        return lambda texts: [pa.array(own.scores([t or "" for t in texts.to_pylist()]), pa.float64())]

    return with_python_columns(df, [text], [StructField(to, DoubleType())], make)


def held_out(key: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a row belongs to the part that is never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    classifier = train(docs, labels, "doc_id")
    return score(docs, classifier, to="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
