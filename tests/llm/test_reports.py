"""The reports over whole tables, against plain versions, on small made-up tables with odd rows."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from sessionflow.llm import byte_pairs, chat_format, decontamination, ngram_model, personal_data, quality_rules, web_archives

_rnd = random.Random(11)
_word = lambda: "".join(_rnd.choice("abcdefghijk") for _ in range(6))
PASSAGE = [_word() for _ in range(14)]
PROSE = [" ".join(_word() for _ in range(90)) for _ in range(12)]
#: Made-up personal data: no address, number or card in it belongs to anyone.
PERSONAL = (
    "Write to jo.doe@mail.example.org or a@b.c, call +49 (30) 1234-5678 or +1 2, host 10.0.0.255 not 10.0.0.256, "
    "card 4111 1111 1111 1111, no card 4111 1111 1111 1112. é🙂 x@y.z1"
)
TEXTS = [
    None, "", " \n", "One", *PROSE, PROSE[0], PROSE[1] + " more", f"{PROSE[2]} {' '.join(PASSAGE).upper()} end", PERSONAL,
    f"{PROSE[3]} {PERSONAL}", "same line here\n" * 40, " ".join(PASSAGE[:10]), "one two three", "| # $ " * 30, "word " * 3000,
]
ITEMS = [("q2", " ".join(PASSAGE)), ("q10", "one, Two three"), ("q1", None), ("q3", ""), ("q4", "never seen " * 8)]
sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://site.example/{i}", h) for i, h in enumerate(["<p>é</p>", None, "<p>é</p>", "", "<b>x</b>"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_encoding_digests(spark, corpus):
    import tiktoken

    ranks = byte_pairs.parse_ranks(byte_pairs.read_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_pairs.encoding_digests(spark, corpus))
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[i][1:4] == (len(ids), sha(",".join(map(str, ids))), sha(text or ""))


def test_quality_report(spark, corpus):
    found = by_id(quality_rules.quality_report(spark, corpus))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (*counts, failed)
        assert not (failed and r.kept)
    assert all(found[i].kept for i, text in enumerate(TEXTS) if text in PROSE)


def test_contamination_report(spark, corpus):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in ITEMS:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    found = by_id(decontamination.contamination_report(spark, corpus))
    for i, text in enumerate(TEXTS):
        own, hit, items = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= holders
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert sum(r.contaminated for r in found.values()) == 3


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_report(spark, corpus):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    found = by_id(personal_data.personal_data_report(spark, corpus))
    for i, text in enumerate(TEXTS):
        spans = {k: [m.span() for m in re.finditer(p, text or "") if good(m[0])] for k, (p, good) in kinds.items()}
        listed = [f"{k}:{a}:{b}" for k, own in spans.items() for a, b in own]
        r = found[i]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, spans.values()))
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}


def test_archived_pages(spark, corpus):
    found = by_id(web_archives.archived_pages(spark, corpus), "page_id")
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    e, b = "<p>é</p>", "<b>x</b>"
    expected = [(e, "response", None), ("", "response", None), (e, "revisit", 0), ("", "revisit", 1), (b, "response", None)]
    for i, (payload, kind, first) in enumerate(expected):
        r = found[i]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (len(payload.encode()), digest(payload), kind, first)


def test_language_model_report(spark, corpus):
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(t for i, text in enumerate(TEXTS) if not held(i) for t in tokens(text))
    found = by_id(ngram_model.language_model_report(spark, corpus))
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known) == (held(i), len(tokens(text)), sum(t in counts for t in tokens(text)))
        assert r.train_tokens == counts.total() and r.score <= 0


def test_conversation_digests(spark):
    # Made-up turns: control strings as text, a role of two lines, nulls, a conversation without an assistant.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|im_end|>\n"), (1, 2, "assistant", "<|im_start|>ok <\\|x|> 🙂"),
        (1, 3, "two\nlines", "<|newline|>"), (1, 4, "assistant", None), (2, 0, "user", ""), (3, 0, None, "x" * 20000), (3, 1, "assistant", "é" * 9000),
    ]
    found = by_id(chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")), "conv_id")
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


@pytest.mark.parametrize("system", [0, 30, 95, 99, 100, 400])
def test_no_window_exceeds_its_budget(spark, system):
    rnd = random.Random(system)
    lengths = [system] + [rnd.choice([0, 1, 5, 20, 60, 130]) for _ in range(80)]
    roles = ["system" if system else "user"] + ["user", "assistant"] * 40
    rows = [(1, i, role, "four" * n) for i, (role, n) in enumerate(zip(roles, lengths))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    fresh = 0
    for w in chat_format.chat_windows(df, budget=100, history=20).orderBy("window").collect():
        said = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>", w.formatted, re.S)
        assert (said[0][0] == "system") == (system > 0)
        others = len(said) - (system > 0)
        assert sum(len(t) // 4 for _, t in said) <= 100 or others == 1
        fresh += len(said) - w.context_turns
    assert fresh == len(rows)


def test_pipeline_keeps_clean_documents_once(spark, corpus, tmp_path):
    out = by_id(corpus_pipeline.run(spark, corpus))
    masked = TEXTS.index(f"{PROSE[3]} {PERSONAL}")
    assert set(out) == {TEXTS.index(t) for t in PROSE} | {masked}
    assert all(r.text == TEXTS[i] for i, r in out.items() if i != masked)
    assert out[masked].text.startswith(PROSE[3]) and not re.search("jo.doe|1234|10.0.0.255|4111 1111 1111 1111", out[masked].text)
    empty = str(tmp_path)
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
