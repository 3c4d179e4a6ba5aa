"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual forms. The field finds the same kinds in forms that the patterns miss, such as
a phone number without its plus sign or an address written with "(at)". It scores whole
candidate spans by their shape, their digits and what stands around them, and dynamic
programming over each run of suspicious words chooses borders and kinds together. A
span has at most ``MAX_TOKENS`` tokens, so the time is linear in the text.

The field learns from the patterns' own finds in a bounded sample of texts, part of
them rewritten into the less usual forms.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from sessionflow.llm.columns import Remembered, with_python_columns

KINDS = ("email", "ip", "card", "phone")
#: A match of numbers can only begin where the digits begin, which keeps long runs of digits linear.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An e-mail address is its at sign with what stands before and after it.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
#: Words in a row that hold a digit or an at sign; only these are searched by the field.
SUSPICIOUS = re.compile(r"(?<!\S)[^\s0-9@]*(?:[0-9@]|[(\[]at[)\]])\S*(?:[ \t](?:[^\s0-9@]*[0-9@]\S*|[(\[]at[)\]]\S*))*")
TOKEN = re.compile(r"[^\W_]+|\S|\s+")
ADDRESS = re.compile(r"[\w.%+-]+(?:@|[(\[]at[)\]])[\w-]+(?:\.[\w-]+)+")
MAX_TOKENS = 16
#: Texts that the field learns from, and passes over what they hold.
SAMPLE_TEXTS = 2000
PASSES = 30

Found = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_spans(text: str) -> Iterable[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+`` that do not overlap, in linear time."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = m.end()


def _valid(kind: str, span: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in span.split("."))
    digits = re.sub(r"[^0-9]", "", span)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Found]:
    """Kind, start and end of the patterns' matches, by kind, then start."""
    numbers = [(k, *m.span()) for k, pattern in PATTERNS.items() for m in pattern.finditer(text) if _valid(k, m[0])]
    return [*(("email", *span) for span in email_spans(text)), *numbers]


def span_features(span: str, left: str, right: str) -> tuple[str, ...]:
    """What the field sees of a candidate: the span as a whole and the characters beside it."""
    digits = re.sub(r"[^0-9]", "", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: "9" * min(len(m[0]), 5), span))
    coarse = re.sub(r"9+", "9", shape)
    at = "@" in span or "(at)" in span or "[at]" in span
    side = lambda c: "none" if not c or c.isspace() else "word" if c.isalnum() else "mark"
    return (
        f"shape {shape}" if len(shape) <= 40 else "long",
        f"coarse {coarse}" if len(coarse) <= 24 and not at else f"at {at} {span[-1:].isalnum()} {'.' in span.rpartition('@')[2]}",
        f"digits {min(len(digits), 20)} {at}",
        f"address {at and bool(ADDRESS.fullmatch(span))}",
        f"card {16 <= len(digits) <= 19 and luhn(digits)} {at}",
        f"octets {coarse == '9.9.9.9' and _valid('ip', span)}",
        f"left {side(left)} {left == '+'}",
        f"right {side(right)}",
        f"ends {span[:1].isalnum()} {span[-1:].isalnum()}",
    )


class SpanField:
    """A semi-Markov field over the tokens of a run: spans of a kind, or single tokens outside."""

    def __init__(self, weights: dict[tuple[str, str], float]):
        self.weights = weights
        self.scores = Remembered(self._score, 50_000)

    def _score(self, key: tuple[str, str, str]) -> list[float]:
        features = span_features(*key)
        return [sum(self.weights.get((k, f), 0.0) for f in features) - 4.0 for k in KINDS]

    def best(self, run: str, left: str = "", right: str = "") -> list[Found]:
        """The best set of spans in ``run``, which stands between ``left`` and ``right``."""
        ends = [0, *(m.end() for m in TOKEN.finditer(run))]
        size = len(ends) - 1
        value, back = [0.0] * (size + 1), [(0, "")] * (size + 1)
        for j in range(1, size + 1):
            value[j], back[j] = value[j - 1], (j - 1, "")
            for i in range(max(0, j - MAX_TOKENS), j):
                a, b = ends[i], ends[j]
                for kind, score in zip(KINDS, self.scores[run[a:b], run[a - 1 : a] or left, run[b : b + 1] or right]):
                    if score > 0 and value[i] + score > value[j]:
                        value[j], back[j] = value[i] + score, (i, kind)
        spans, j = [], size
        while j:
            i, kind = back[j]
            if kind:
                spans.append((kind, ends[i], ends[j]))
            j = i
        return spans[::-1]


def _runs(text: str) -> Iterable[tuple[str, int, str, str]]:
    for m in SUSPICIOUS.finditer(text):
        yield m[0], m.start(), text[max(0, m.start() - 1) : m.start()], text[m.end() : m.end() + 1]


def rewritten(run: str, spans: list[Found]) -> tuple[str, list[Found]]:
    """The run with its e-mail and phone spans in a less usual form, and where they are then."""
    out, moved, at = "", [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        span = run[start:end]
        span = span.replace("@", "(at)") if kind == "email" else span.removeprefix("+") if kind == "phone" else span
        out += run[at:start]
        moved.append((kind, len(out), len(out) + len(span)))
        out, at = out + span, end
    return out + run[at:], moved


def learn_field(texts: Iterable[str], passes: int = PASSES, rate: float = 0.3, decay: float = 0.002) -> SpanField:
    """Fit the field by gradient ascent on the likelihood of the patterns' finds.

    Runs of equal shape count once. Without any find, the field finds nothing.
    """
    examples: dict[tuple, tuple[str, str, str, list[Found]]] = {}
    for text in texts:
        found = [s for s in pattern_spans(text or "")]
        for run, start, left, right in _runs(text or ""):
            if len(run) > 200:
                continue
            gold = [(k, a - start, b - start) for k, a, b in found if start <= a and b <= start + len(run)]
            taken: list[Found] = []
            for s in gold:
                if all(s[2] <= t[1] or s[1] >= t[2] for t in taken):
                    taken.append(s)
            for version, spans in ((run, taken), rewritten(run, taken)):
                shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", version))
                examples.setdefault((shape, tuple(k for k, *_ in spans)), (version, left, right, spans))
    weights: dict[tuple[str, str], float] = defaultdict(float)
    if not any(spans for *_, spans in examples.values()):
        return SpanField({})
    prepared = [_segments(*example) for example in list(examples.values())[:SAMPLE_TEXTS]]
    for _ in range(passes):
        for size, segments, gold in prepared:
            scores = np.array([[sum(weights[k, f] for f in features) - 4.0 for k in KINDS] for _, _, features in segments])
            chance = _marginals(size, segments, scores)
            for row, (i, j, features) in enumerate(segments):
                for column, kind in enumerate(KINDS):
                    change = ((i, j, kind) in gold) - chance[row, column]
                    if abs(change) > 1e-3:
                        for f in features:
                            weights[kind, f] += rate * (change - decay * weights[kind, f])
    return SpanField(dict(weights))


def _segments(run: str, left: str, right: str, spans: list[Found]):
    ends = [0, *(m.end() for m in TOKEN.finditer(run))]
    place = {end: i for i, end in enumerate(ends)}
    segments = [
        (i, j, span_features(run[ends[i] : ends[j]], run[ends[i] - 1 : ends[i]] or left, run[ends[j] : ends[j] + 1] or right))
        for j in range(1, len(ends))
        for i in range(max(0, j - MAX_TOKENS), j)
    ]
    gold = {(place[a], place[b], k) for k, a, b in spans if a in place and b in place}
    return len(ends) - 1, segments, gold


def _marginals(size: int, segments: list, scores: np.ndarray) -> np.ndarray:
    """Chance of each segment and kind under the field (forward and backward sums)."""
    total = np.logaddexp.reduce(scores, axis=1)
    before, after = np.zeros(size + 1), np.zeros(size + 1)
    by_end, by_start = defaultdict(list), defaultdict(list)
    for row, (i, j, _) in enumerate(segments):
        by_end[j].append((i, total[row]))
        by_start[i].append((j, total[row]))
    for j in range(1, size + 1):
        before[j] = np.logaddexp.reduce([before[j - 1], *(before[i] + s for i, s in by_end[j])])
    for i in range(size - 1, -1, -1):
        after[i] = np.logaddexp.reduce([after[i + 1], *(after[j] + s for j, s in by_start[i])])
    sides = np.array([before[i] + after[j] for i, j, _ in segments]) - before[size]
    return np.exp(np.minimum(scores + sides[:, None], 0.0))


def all_spans(text: str, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """Pattern matches, and the field's spans that touch none of them; the last item tells them apart."""
    base = pattern_spans(text)
    spans = [(*s, True) for s in base]
    taken = sorted((a, b) for _, a, b in base)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for run, start, left, right in _runs(text):
        for kind, a, b in field.best(run, left, right):
            a, b = a + start, b + start
            before = bisect_left(starts, b)  # pattern matches that start before this span ends
            if not before or reach[before - 1] <= a:
                spans.append((kind, a, b, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("by_pattern", BooleanType()),
]))


def train(df: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> SpanField:
    """Learn the field from at most ``sample_texts`` texts with digits or at signs, chosen by their hash."""
    texts = df.select(F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    usable = F.col("t").rlike("[@+][A-Za-z0-9]|[0-9]{4}|[0-9][.][0-9]")
    # Only hashes are compared across tasks; then the chosen texts are fetched, repeated ones once.
    hashes = texts.where(usable).select("h").distinct().orderBy("h").limit(sample_texts)
    last = hashes.agg(F.max("h")).first()[0]
    if last is None:
        return learn_field([])
    chosen = texts.where((F.col("h") <= last) & usable).groupBy("h").agg(F.min("t").alias("t"))
    return learn_field(r.t for r in chosen.orderBy("h").toLocalIterator())


def find_personal_data(df: DataFrame, field: SpanField, text: str = "text", to: str = "pii_spans") -> DataFrame:
    """``df`` with the spans of each whole text in ``to``: kind, start, end (characters, exclusive), by_pattern.

    Null and empty texts have none. A column that is already called ``to`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(field.weights)

    def make():
        own = SpanField(sent.value)
        names = ("kind", "start", "end", "by_pattern")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))
        return lambda texts: [pa.array([[dict(zip(names, s)) for s in all_spans(t or "", own)] for t in texts.to_pylist()], kind)]

    return with_python_columns(df, [text], [StructField(to, SPANS)], make)


def redact(df: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """``df`` with every span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Null texts stay null; texts without personal data and all other columns stay as they are.
    """
    sent = df.sparkSession.sparkContext.broadcast(field.weights)

    def clean(value: str | None, own: SpanField) -> str | None:
        at, parts = 0, []
        for kind, start, end, _ in sorted(all_spans(value or "", own), key=lambda s: s[1:3]):
            if start >= at:
                parts += (value[at:start], f"<{kind.upper()}>")
            at = max(at, end)
        return "".join((*parts, value[at:])) if parts else value

    def make():
        own = SpanField(sent.value)
        return lambda texts: [pa.array([clean(t, own) for t in texts.to_pylist()], pa.string())]

    columns = df.columns
    name = next(c for c in columns if c.lower() == text.lower())
    return with_python_columns(df, [text], [StructField(name, StringType())], make).select(*(F.col(f"`{c}`") for c in columns))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by kind and digests of the places of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs)).drop("text")
    base = F.filter("pii_spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("pii_spans").alias("spans")
    )
