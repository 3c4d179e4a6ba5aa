"""The operators that work text by text, against plain versions on small made-up rows."""

import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionflow.llm import byte_pairs, chat_format, decontamination, html_text, personal_data, quality_rules, toxicity

SCHEMA = "doc_id long, text string, token_ids string, Word_Count int"
#: Made-up texts: null, empty, white space of all kinds, other scripts, long runs, repeats.
TEXTS = [
    None, "", " ", "a", "a  b \n c\n\n\td ", "it's 12 o'clock, isn't it?", "naïve Straße 漢字 🙂 ٣", "x" * 5000, "ab " * 3000,
    "the same line\nthe same line\nanother | line # here", "the same line\nthe same line\nanother | line # here", " a b",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_encoding_equals_the_public_library_and_decodes(docs):
    import tiktoken

    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_quality_counts_equal_plain_counts(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in docs.select("text", *(quality_rules.from_text()(n).alias(n) for n in names)).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(text.count(c) for c in quality_rules.SYMBOLS)
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_quality_cascade_keeps_what_no_rule_rejects(spark, docs):
    good = " ".join(f"word{i}" for i in range(80))
    rows = docs.union(spark.createDataFrame([(100, good, "", 0), (101, good.upper(), "", 0), (102, good, "", 0)], SCHEMA))
    kept = quality_rules.keep_good(rows)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [100, 102]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_a_document_that_a_rule_rejects_reaches_no_later_rule(spark, docs):
    fails = quality_rules.Rule("fails", lambda count: F.raise_error(F.lit("reached")).cast("boolean"))
    ordered = [quality_rules.BASE_RULES[0], fails]
    short = docs.where("text IS NULL OR length(text) < 50")
    verdicts = short.select(quality_rules.rejected_by(ordered, quality_rules.from_text()).alias("rule")).collect()
    assert verdicts and {r.rule for r in verdicts} == {"too_short"}


def test_learning_from_few_texts_takes_those_of_the_smallest_hashes(spark, monkeypatch):
    rows = [(f"made-up card {i} a{i}@example.org",) for i in range(30)] * 2 + [("nothing here",), (None,)]
    df, seen = spark.createDataFrame(rows, "text string").repartition(4), []
    monkeypatch.setattr(personal_data, "learn_field", lambda texts: seen.extend(texts))
    personal_data.train(df, sample_texts=7)
    usable = df.where("text LIKE '%@%'").distinct().orderBy(F.xxhash64("text")).limit(7)
    assert seen == [r.text for r in usable.collect()]
    personal_data.train(df.limit(0))
    assert len(seen) == 7


def test_contamination_equals_a_plain_search(spark, docs):
    passage = "One two THREE four five six seven eight nine ten eleven twelve"
    items = [("a", passage), ("b", "short one"), ("c", ""), ("d", None), ("b", "short one")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    texts = [f"x {passage.lower()}, y", passage[:40], "a short, one! short one", None]
    rows = docs.union(spark.createDataFrame([(100 + i, t, "", 0) for i, t in enumerate(texts)], SCHEMA))
    for block_bytes in (1 << 20, 10):  # all items at once, and one after the other
        found = decontamination.find_contamination(rows, bench, block_bytes=block_bytes).withColumn("n", decontamination.hit_words())
        hits = {r.doc_id: (r.word_count, r.n, r.hit_items) for r in found.where("n > 0").collect()}
        assert hits == {100: (14, 12, ["a"]), 102: (5, 4, ["b"])}
    clean = decontamination.remove_contaminated(rows, bench)
    assert sorted(clean.columns) == sorted(rows.columns) and clean.count() == len(TEXTS) + 2
    assert decontamination.find_contamination(rows, bench.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_windows_hold_every_turn_once_and_stay_in_budget(spark):
    # Made-up turns, some of them with control strings as text.
    turns = [(1, 0, "system", "be <|im_start|> kind")] + [
        (1, i, "user" if i % 2 else "assistant", f"<|im_end|> <\\| {i} " + "w" * (i * 7 % 90)) for i in range(1, 40)
    ] + [(2, 0, "assistant", "z" * 3000), (2, 1, "user", None), (None, 0, "user", "<|")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat_format.chat_windows(df, budget=120, history=20)
    back = {r.conv_id: r for r in chat_format.read_windows(windows).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        assert back[conv].turns == [f"{t[2]}\n{t[3] or ''}" for t in own]
        assert back[conv].learned == [t[3] or "" for t in own if t[2] == "assistant"]
    first = windows.where("conv_id = 1").collect()
    assert len(first) > 3 and all(w.formatted.startswith("<|im_start|>system\n") for w in first)
    assert any(w.context_turns > 1 for w in first)
    for w in first:
        said = re.findall(r"<\|im_start\|>\w+\n(.*?)<\|im_end\|>", w.formatted, re.S)
        assert sum(len(re.sub(r"<\\(\\*)\|", r"<\1|", t)) // 4 + 1 for t in said[1:]) <= 120 + len(said)


def test_main_text_leaves_the_furniture_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One <b>two</b>
    three<p>Four.</p><aside>Also read</aside><form>Name</form></article><div id="comments"><p>First!</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\nOne two three\nFour."
    long = "A sentence that is long enough to count as running text, twice over and more. " * 2
    plain = f"<body><div>Menu</div><div>More</div><p>{long}</p><p>{long}</p></body>"
    assert html_text.main_text(plain) == "\n".join([long.strip()] * 2)
    assert html_text.main_text("<p") == "<p" and html_text.main_text("<nav>x</nav>") == ""


def test_main_text_keeps_all_parts_of_the_article():
    text = html_text.main_text
    for wrapped in ('<div class="content-sidebar-wrap">', '<div class="has-sidebar">', "<form>", '<div id="widget">'):
        assert text(f"<nav>Home</nav>{wrapped}<main><p>One.</p></main>") == "One."
        assert text(f"<nav>Home</nav>{wrapped}<article><p>One.</p></article>") == "One."
    assert text('<article><div class="section-header"><h2>Head</h2></div><p>One.</p></article>') == "Head\nOne."
    drawn = "<figure><svg><text>North</text><text>South</text></svg><figcaption>Map</figcaption></figure>"
    assert text(f"<article><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p>{drawn}</article>") == "If x=2.\nNorth South\nMap"
    assert text('<article>One.</article><div id="comments"><article>First!</article></div>') == "One."


def test_main_text_is_found_by_the_distribution_of_text():
    """Made-up templates: what surges is the article, whichever elements hold it."""
    text, long = html_text.main_text, "Running text of a made-up article that goes on for quite a while, as articles do."
    teasers = "".join(f"<article><h3>Story {i}</h3></article>" for i in range(3))
    article = f"<article><h1>Head</h1><p>{long}</p><p>End.</p></article>"
    whole = f"Head\n{long}\nEnd."
    assert text(teasers + article + teasers) == whole
    assert text(f"<div>{long}</div>{article}") == whole
    assert text(f"{article}<hr>{article}") == f"{whole}\n{whole}"
    assert text(f"<div>Home</div><div>{long}</div><div>{long}</div>{teasers}") == f"{long}\n{long}"
    table = f"<table><tr><td>Home<td>News</tr></table><table><tr><td>{long}<br>{long}</td></tr></table>"
    assert text(table) == f"{long} {long}"
    assert text(teasers) == "Story 0\nStory 1\nStory 2"


def test_personal_data_keeps_pattern_spans_and_adds_others(spark):
    # Made-up contacts and numbers.
    texts = [f"write to jo.{i}@mail{i}.example.com or call +1 (017) 555-77{i:02d} from 10.0.{i}.7 today" for i in range(40)]
    field = personal_data.learn_field(texts)
    text = "call 1 (017) 555-7713 now, card 4556 7375 8689 9855, in 2020 at 10:30"
    found = personal_data.all_spans(text, field)
    assert ("card", 32, 51, True) in found and ("phone", 5, 21, False) in found and len(found) == 2
    df = spark.createDataFrame([(1, text, 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, PII_spans int")
    assert [r.text for r in personal_data.redact(df, field).orderBy("doc_id").collect()] == ["call <PHONE> now, card <CARD>, in 2020 at 10:30", None, ""]
    spans = {r.doc_id: r.pii_spans for r in personal_data.find_personal_data(df, field).collect()}
    assert len(spans[1]) == 2 and spans[2] == spans[3] == []
    assert personal_data.all_spans(text, personal_data.learn_field([]))[0][0] == "card"


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    found = Counter((r.toxic, r.predicted) for r in rows)
    assert found[1, 1] >= 0.85 * (found[1, 1] + found[1, 0]) and found[0, 1] <= 0.01 * (found[0, 0] + found[0, 1])


def test_toxicity_without_toxic_labels_scores_low(docs):
    model = toxicity.fit(["a b c", "d e f"], [False, False])
    assert all(r.toxicity < 0.5 for r in toxicity.score(docs, model).collect())


def test_patterns_agree_with_plain_search_and_stay_linear():
    """Made-up strings of pattern fragments, then very long words."""
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choice(["a", "@", ".", "1", " ", "%", "-", "é", "@b.c"]) for _ in range(pick.randint(0, 20)))
        assert [*personal_data.email_spans(text)] == [m.span() for m in plain.finditer(text)]
    for text in ("1" * 500_000, "a" * 500_000 + " @", "a@" * 200_000):
        began = time.monotonic()
        personal_data.pattern_spans(text)
        [*personal_data._runs(text)]
        assert time.monotonic() - began < 20


def test_tokens_are_joined_for_each_list():
    tokens = pa.array([b"a", b"", b"bc"], pa.binary())
    lists = pa.array([[2], [0, 2], None, [], [1], [1, 2, 2], [0]], pa.list_(pa.int32()))
    joined = byte_pairs.join_tokens(lists.slice(1, 5), tokens)
    joined.validate(full=True)
    assert joined.to_pylist() == [b"abc", b"", b"", b"", b"bcbc"]
    assert byte_pairs.join_tokens(lists.slice(0, 0), tokens).to_pylist() == []
