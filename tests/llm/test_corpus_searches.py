"""Resampling, source audits and fingerprint searches against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sessionflow.llm import fingerprint_trees, importance_resampling, source_divergence

#: Made-up texts with odd content: nothing, no words, control characters, mixed scripts, one very long.
ODD = [None, "", " \n\t", "...", "ONE one", "Ünï cødé ǅ 東京 東京\x00nul", "x" * 5000, "a b " * 20_000]


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    rnd = random.Random(seed)
    words = ["The", "taxi", "ride", "ends", "Здесь", "naïve", "42", "x1", "of", "a", "I"] + [f"w{i}" for i in range(60)]
    texts = [rnd.choice([" ", ", ", "\n"]).join(rnd.choices(words, range(len(words), 0, -1), k=rnd.choice([3, 25, 80]))) for _ in range(n)]
    return texts + texts[:5] + ODD


# -- drawing documents like a target ---------------------------------------------------


def plain_runs(text: str | None, longest: int) -> tuple[int, list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain_ranks(docs, target, longest: int, buckets: int, least_words: int, percent: int) -> Counter:
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (Counter(bucket(r) for _, text in rows for r in plain_runs(text, longest)[1]) for rows in (docs, target))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for key, text in docs:
        n_words, runs = plain_runs(text, longest)
        weight = sum(gain(bucket(r)) for r in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, n_words, len(runs), weight, score))
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = len(able) * percent // 100
    ranks = defaultdict(list)
    for rank, row in enumerate(able[:drawn], 1):
        ranks[row].append(rank)
    return Counter((r[0], r[2], r[3], r[4], ranks[r].pop(0) if ranks[r] else None) for r in rows)


@pytest.mark.parametrize("longest, buckets", [(1, 50), (3, 997)])
def test_drawn_documents_equal_those_of_a_plain_version(spark, longest, buckets):
    docs = list(enumerate(made_up_texts(150))) + [(7, "a repeated key " * 9), (None, "no key at all " * 9)]
    target = [(i, t) for i, t in enumerate(made_up_texts(9, 2) + ["taxi ride ends " * 30])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("Weight", F.lit("other")).repartition(5)
    options = dict(longest=longest, buckets=buckets, least_words=10, percent=30)
    found = importance_resampling.rank_by_target(df, spark.createDataFrame(target, "item_id long, text string"), **options)
    assert Counter(map(tuple, found.collect())) == plain_ranks(docs, target, **options)


def test_resampling_returns_whole_rows_and_takes_empty_tables(spark):
    df = spark.createDataFrame([(i, f"taxi {i} " * 20, "kept") for i in range(40)], "doc_id long, text string, rank string")
    drawn = importance_resampling.resample(df, df.limit(0), percent=25)
    assert drawn.count() == 10 and {r.rank for r in drawn.collect()} == {"kept"}
    assert importance_resampling.resample(df.limit(0), df).count() == 0


# -- differences between sources --------------------------------------------------------


def plain_audit(rows, least_documents: int, top: int) -> set:
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in langs:
        kept = [t for t, n in docs[lang].items() if n >= least_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, own = shares(langs[lang]), {s: shares(c) for (one, s), c in counts.items() if one == lang}
        for source, p in own.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), peer) for peer, q in own.items() if peer != source]
            terms = [(p[t] - usual[t], t) for t in kept if counts[lang, source][t] and p[t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


@pytest.mark.parametrize("block_postings", [7, 500_000])
def test_source_differences_equal_those_of_a_plain_version(spark, block_postings):
    rnd = random.Random(4)
    rows = [(rnd.choice(["en", "fr", None]), rnd.choice(["hot", "hot", "web", "news", None, "ß"]), t) for t in made_up_texts(120)]
    rows += [("xx", "only", "rare words"), ("xx", "other", None), ("en", "silent", None), ("fr", "digits", "1 2 3")]
    df = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1)).repartition(5)
    found = source_divergence.audit_sources(df, least_documents=4, top=6, block_postings=block_postings).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_audit(rows, 4, 6)
    assert source_divergence.audit_sources(df.limit(0)).count() == 0


# -- fingerprints within a few bits -----------------------------------------------------


def plain_fingerprint(text: str | None, width: int) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: np.ndarray, radius: int) -> np.ndarray:
    """Smallest position that links reach from each."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    first = np.arange(len(prints))
    while True:
        lower = np.where(near, first[None, :], len(prints)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def test_fingerprints_and_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts(60)
    texts += [t.replace("taxi", "cab", 1) for t in texts[:40] if t]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit(1)).repartition(3)
    prints = np.array([plain_fingerprint(t, 3) for t in texts], np.uint64)
    expected = {(i, f"{p:016x}", int(c)) for i, (p, c) in enumerate(zip(prints.tolist(), plain_components(prints, 3)))}
    assert {tuple(r) for r in fingerprint_trees.find_near_fingerprints(df, width=3).collect()} == expected
    assert fingerprint_trees.find_near_fingerprints(df.limit(0)).count() == 0


def made_up_fingerprints() -> np.ndarray:
    """Spread ones, chains of close ones, and a dense ball that no vantage point splits well."""
    rnd = np.random.default_rng(3)
    spread = rnd.integers(0, 1 << 63, 1500, np.uint64)
    flip = lambda prints, bits: prints ^ np.bitwise_or.reduce(np.uint64(1) << rnd.integers(0, 64, (bits, len(prints)), np.uint64), axis=0)
    chain = [spread[:60]]
    for _ in range(5):
        chain.append(flip(chain[-1], 3))
    ball = flip(np.repeat(spread[:1], 900), 3)
    return np.unique(np.concatenate([spread, *chain, ball, flip(spread[100:400], 4)]))


def joined(n: int, ends) -> np.ndarray:
    first = np.arange(n)
    for a, b in ends:
        x, y = first[a], first[b]
        first[(first == x) | (first == y)] = min(x, y)
    return first


def test_links_within_a_shard_connect_what_all_pairs_connect():
    prints = made_up_fingerprints()
    at = {p: i for i, p in enumerate(prints.tolist())}
    for leaf in (16, 200):
        ends = [(at[x], at[y]) for a, b in fingerprint_trees.links(prints, 3, leaf) for x, y in zip(a.tolist(), b.tolist())]
        assert (joined(len(prints), ends) == plain_components(prints, 3)).all()


def test_shards_lose_no_link(spark):
    prints = made_up_fingerprints()
    at = {p: i for i, p in enumerate(prints.view(np.int64).tolist())}
    found, near = fingerprint_trees.shards(spark.createDataFrame([(p,) for p in at], "id long"), 3, 400)
    members = defaultdict(set)
    for row in found.collect():
        members[row.leaf].add(at[row.id])
    assert len(members) > 4 and max(map(len, members.values())) <= 500
    ends = [(at[r.a], at[r.b]) for r in near.collect()]
    for shard in members.values():
        inside = np.array(sorted(shard))
        ends += [(inside[i], inside[j]) for i, j in enumerate(plain_components(prints[inside], 3))]
    assert (joined(len(prints), ends) == plain_components(prints, 3)).all()
