"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects a document on a few counts of its whole text. Before the run,
every rule is tried on a small sample: how long it takes and how many documents it
rejects. Rules then run in order of rejections per second, and a document that one
rule rejects is never looked at by the next. The verdict does not depend on the
order, only the time does.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE), "")


def repeated_words(text: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text."""

    def covered(found: Column) -> Column:
        def repeats(windows: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1))
            places = F.transform(twice, lambda x: F.array(*(x["i"] + j for j in range(width))))
            return F.size(F.array_distinct(F.flatten(places)))

        window = lambda i: F.struct(F.xxhash64(*(F.get(found, i + j) for j in range(width))).alias("h"), i.alias("i"))
        starts = F.sequence(F.lit(0), F.size(found) - width)
        return F.when(F.size(found) <= width, 0).otherwise(bind(F.sort_array(F.transform(starts, window)), repeats))

    return bind(words(text), covered)


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, WHITE, "")) > 0)


def characters(text: Column, among: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{among}]+", ""))


#: What the rules count, by name, from a text that is not null.
COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda t: F.size(words(t)),
    "word_chars": lambda t: F.length(F.regexp_replace(t, WHITE, "")),
    "n_symbols": lambda t: characters(t, SYMBOLS),
    "n_dup_lines": lambda t: bind(lines(t), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": repeated_words,
    "n_lines": lambda t: F.size(lines(t)),
    "n_capitals": lambda t: characters(t, r"\p{Lu}"),
    "n_letters": lambda t: characters(t, r"\p{L}"),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``rejects`` holds; it gets a function from count name to column."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda n: n("n_words") < 50),
    Rule("repetitive", lambda n: 100 * n("n_repeat_words") > 50 * n("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda n: 10 * n("n_symbols") > n("n_words")),
    Rule("repeated_lines", lambda n: 2 * n("n_dup_lines") > n("n_lines")),
    Rule("shouting", lambda n: 10 * n("n_capitals") > 3 * n("n_letters")),
    Rule("word_length", lambda n: (n("word_chars") < 3 * n("n_words")) | (n("word_chars") > 12 * n("n_words"))),
)


def from_text(text: str = "text") -> Callable[[str], Column]:
    """Counts computed from the text column, each only where a rule asks for it; null counts as empty."""
    return lambda name: COUNTS[name](F.coalesce(F.col(text), F.lit("")))


def order_by_yield(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """``rules`` with the most rejections per second first, measured on about ``sample_rows`` rows.

    The sample only sets the order. A rule that rejects nothing there comes last, cheapest first.
    """
    total = df.count()
    if not total:
        return list(rules)
    sample = df.select(text).sample(fraction=min(1.0, sample_rows / total), seed=7).persist()
    try:
        sample.count()
        figures = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects(from_text(text)))).first()[0]
            figures[rule.name] = (rejected, time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: (-figures[r.name][0] / figures[r.name][1], figures[r.name][1]))


def rejected_by(rules: list[Rule], counts: Callable[[str], Column]) -> Column:
    """Name of the first rule that rejects the row, null if none does; later rules are not evaluated."""
    first, *rest = rules
    found = F.when(first.rejects(counts), first.name)
    for rule in rest:
        found = found.when(rule.rejects(counts), rule.name)
    return found


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` that no rule rejects, with all their columns unchanged.

    Null and empty texts are too short and go. Equal rows get equal verdicts; an empty table stays empty.
    """
    return df.where(rejected_by(order_by_yield(df, rules, text), from_text(text)).isNull())


#: Counts that the report returns for every document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document.

    The rules find the reported counts ready; what else they need is counted from the
    text of documents that no earlier rule has rejected.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ordered = order_by_yield(docs)
    counted = docs.select("doc_id", "text", *(from_text()(name).cast("long").alias(name) for name in REPORTED))
    count = lambda name: F.col(name) if name in REPORTED else from_text()(name)
    failed = F.lit(False)
    for rule in BASE_RULES:
        failed = failed | rule.rejects(count)
    return counted.select("doc_id", *REPORTED, failed.alias("base_failed"), rejected_by(ordered, count).isNull().alias("kept"))
