"""The operators that compare or count a whole corpus, against plain versions on small made-up rows."""

import base64
import hashlib
import math
import os
import random
import resource
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sessionflow.llm import near_duplicates, ngram_model, web_archives
from sessionflow.llm.components import connected_components


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = chain + [(1, i) for i in range(2, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    random.Random(3).shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 40)}, 50: 50, 51: 50, 52: 50}


def _corpus() -> list[tuple[int | None, str | None]]:
    """Made-up texts: groups of near copies of several kinds, exact copies, a passage that many share."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    shared, texts = [word() for _ in range(40)], []
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([3, 30, 120]))] + (shared if rnd.random() < 0.5 else [])
        for _ in range(rnd.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = list(enumerate(texts + texts[:9] + [None, "", "  ", "One", "one", "ONE two"]))
    rnd.shuffle(rows)
    return rows


def _groups(rows, width: int) -> dict:
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: (len(s), top(k)) for k, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rows = _corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("sketch", F.lit("other"))
    # Once as usual, and once with limits so low that nodes branch and groups are split.
    for width, limits in ((4, {}), (5, {"leaf_documents": 4, "leaf_shingles": 300})):
        found = near_duplicates.find_near_duplicates(df, width=width, **limits).collect()
        assert {r.doc_id: (r.n_shingles, r.component) for r in found} == _groups(rows, width)
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, (_, top) in _groups(rows, 5).items() if k == top)


def test_sketches_hardly_ever_miss_a_pair_at_the_threshold():
    n = near_duplicates.COMPARED
    least = math.ceil((0.8 - near_duplicates.MARGIN) * n)
    assert sum(math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(least)) < near_duplicates.MISS


def test_additions_to_a_crowded_template_are_found(spark):
    template = [f"t{i}" for i in range(195)]
    rows = [(i, " ".join(template + [f"{i}-{k}" for k in range(5)])) for i in range(1500)]
    # Each adds words of its own, and is like the copies in 81 % of its words.
    rows += [(i, " ".join(template + [f"{i}-{k}" for k in range(40)])) for i in range(1500, 1540)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert len(found) == 1540 and {r.component for r in found} == {0}


def test_groups_too_large_for_a_task_are_compared_whole(spark):
    words = [f"w{i}" for i in range(400)]
    # Two long texts at a time share 81 to 83 % of their words; each is too large for a task.
    rows = []
    for k in range(40):
        own = [f"{k}-{w}" for w in words]
        rows += [(2 * k, " ".join(own[: 362 + k % 5])), (2 * k + 1, " ".join(own[36 - k % 5 :]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.find_near_duplicates(df, width=1, leaf_shingles=100).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == _groups(rows, 1)
    assert all(r.component == r.doc_id // 2 * 2 for r in found)


def test_repeated_and_missing_keys_leave_one_row_of_each_group(spark):
    text, other = " ".join(map(str, range(50))), " ".join(map(str, range(100, 150)))
    rows = [(1, text), (1, text), (1, other), (2, text), (None, other), (3, None), (3, None), (None, "x y")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(df).collect())
    assert kept == {(1, text): 1, (1, other): 1, (3, None): 2, (None, "x y"): 1}
    assert near_duplicates.drop_near_duplicates(df.limit(0)).count() == 0


def test_model_equals_plain_kneser_ney(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice("abcdefghijklmnop") * rnd.choice([1, 1, 2]) for _ in range(rnd.randrange(60))) for _ in range(60)]
    texts += [None, "", "A\tb c \n B"]
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    tokens = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["</s>"]
    learned = texts[:40]
    words, pairs = Counter(), Counter()
    for t in learned:
        words.update(tokens(t))
        pairs.update(zip(["<s>", *tokens(t)], tokens(t)))
    before, followers = Counter(w for _, w in pairs), defaultdict(Counter)
    for (u, _), n in pairs.items():
        followers[u][min(n, 3)] += 1
        followers[u]["all"] += n
    taken = [[0, *ngram_model.discounts(*(Counter(c.values())[k] for k in (1, 2, 3, 4)))] for c in (before, pairs)]

    def chance(u, w):
        rest = sum(taken[0][min(n, 3)] for n in before.values())
        p = (before[w] - taken[0][min(before[w], 3)] + rest / (len(words) + 1)) / len(pairs)
        if u not in followers:
            return p
        rest = sum(taken[1][k] * followers[u][k] for k in (1, 2, 3))
        return (pairs[u, w] - taken[1][min(pairs[u, w], 3)] + rest * p) / followers[u]["all"]

    model = ngram_model.count_ngrams(df.where("doc_id < 40"), range_bytes=500)
    assert model.ranges > 1
    for r in ngram_model.score_texts(df, model).collect():
        own = tokens(r.text)
        assert r.n_tokens == len(own) and r.n_known == sum(w in words for w in own)
        assert math.isclose(r.base_score, sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in own))
        assert math.isclose(r.score, sum(math.log10(chance(u, w)) for u, w in zip(["<s>", *own], own)))
    assert all(r.score == 0 for r in ngram_model.score_texts(df, ngram_model.count_ngrams(df.limit(0))).collect())


def test_model_of_many_ranges_needs_few_open_files(spark):
    rnd = random.Random(3)
    texts = [" ".join(str(rnd.randrange(300)) for _ in range(60)) for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ngram_model.count_ngrams(df), ngram_model.count_ngrams(df, range_bytes=1)
    assert one.ranges == 1 and many.ranges > 10_000
    tokens, sizes = ngram_model.token_hashes([t.encode() for t in texts])
    expected = one.logs(tokens, sizes)
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    in_use = max(map(int, os.listdir("/proc/self/fd")))
    resource.setrlimit(resource.RLIMIT_NOFILE, (in_use + 20, limits[1]))
    try:
        found = many.logs(tokens, sizes)
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert all(np.allclose(a, b) for a, b in zip(expected, found))


def test_model_keeps_counts_beyond_32_bits(tmp_path):
    a, b, _ = ngram_model.token_hashes([b"a b"])[0]
    counts = np.array([6_000_000_000], np.uint64)
    packed = {"range": 0, "first": np.array([a]).tobytes(), "runs": np.array([1], np.uint32).tobytes(),
              "second": np.array([b]).tobytes(), "counts": counts.tobytes()}
    words = ngram_model._store_bigrams(str(tmp_path), 1)(pa.Table.from_pylist([packed], ngram_model.PACKED))
    sums = ngram_model._store_words(str(tmp_path))(words)
    model = ngram_model.NgramModel(str(tmp_path), 1, 0, 0, 0, 0, (0,) * 4, (0,) * 4)
    assert model.pair_counts(np.array([a]), np.array([b])).tolist() == [6_000_000_000]
    assert model.word_totals(np.array([b]))[0, 0] == sums.column(0)[0].as_py()[0] == 6_000_000_000


def test_bigrams_that_share_a_key_are_counted_apart():
    words = np.unique(np.random.default_rng(1).integers(2, 1 << 63, 400_000, np.uint64))
    first, second = np.zeros(2 * len(words), np.uint64), np.tile(words, 2)
    assert len(np.unique(ngram_model.bigram_keys(first, second))) < len(words)
    counted = ngram_model._Bigrams().plus([(first, second, np.ones(len(second), np.int64))])
    assert np.array_equal(np.sort(counted.second), words) and (counted.counts == 2).all()


def test_archives_keep_each_payload_once(spark, tmp_path):
    html = ["<p>a\r\n\r\nb</p>", None, "", "é🙂", "<p>a\r\n\r\nb</p>", "é🙂", "single"]
    rows = [(i % 6, f"http://x/{i}\n", h, "r") for i, h in enumerate(html)] + [(9, None, "twice", "r")] * 3 + [(None, "u", "single", "r")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archives")
    web_archives.write_archives(df, folder, records_per_file=2)
    records = web_archives.read_archives(spark, folder).collect()
    pages = defaultdict(list)
    for page, _, text, _ in rows:
        pages[(text or "").encode()].append(page)
    expected = Counter()
    for payload, ids in pages.items():
        first, *others = sorted(ids, key=lambda i: (i is None, i))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        name = lambda i: None if i is None else str(i)
        expected[name(first), len(payload), digest, "response", None, payload] += 1
        for other in others:
            expected[name(other), len(payload), digest, "revisit", name(first), None] += 1
    found = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in records
    )
    assert found == expected
