"""How far the vocabulary of each source departs from the other sources of its language.

Terms are counted per language and source, and every source gives every common term of
its language a smoothed share, also those it never uses. Two sources differ by the sum of
the differences of their shares.

Those sums are a product of a sparse matrix with itself, computed row by row: a source
scatters the terms it uses through the term-major index into one dense row with a cell
for every peer, so that no pair of postings is ever written out. Cells start from what
the sources would differ by if neither used any term, and are corrected for every term
that one of them uses. A language's terms are dealt to blocks of bounded size, each a
task's work, and the blocks' rows are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.columns import chunks
from sessionflow.runtime import materialize, ship_package

#: Bytes of terms, A-Z lower-cased, all others as blanks: letters and whatever is not ASCII are terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Shares are whole billionths, and every term counts as used this many times more.
SHARES = 1_000_000_000
SMOOTHING = 5
#: Postings of a task.
BLOCK_POSTINGS = 500_000


def term_counts(df: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it) for all terms of the texts."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                occurrences, documents = defaultdict(Counter), defaultdict(Counter)
                langs, sources, texts = part.column(0), part.column(1), part.column(2).cast(pa.binary())
                for group, body in zip(zip(langs.to_pylist(), sources.to_pylist()), texts.to_pylist()):
                    words = body.translate(TERM_BYTES).split()
                    occurrences[group].update(words)
                    documents[group].update(set(words))
                for (one_lang, one_source), found in occurrences.items():
                    terms, docs = list(found), documents[one_lang, one_source]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.repeat(pa.scalar(one_lang, pa.string()), len(terms)), pa.repeat(pa.scalar(one_source, pa.string()), len(terms)),
                            pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64()),
                        ],
                        ["lang", "source", "term", "n", "docs"],
                    )

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (lang, source, text)]
    found = df.select(*columns).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, plus one; exact for any counts. Null without terms."""
    wide = lambda c: c.cast("decimal(20,0)")
    whole = wide(total) + SMOOTHING * wide(terms)
    return F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * (wide(count) + SMOOTHING), F.nullif(whole, F.lit(0))) + 1


def block_distances(index: pa.Table) -> Iterator[tuple[str, str, int]]:
    """Pairs of sources and their difference, summed over the terms of one block.

    ``index`` has ``source``, ``base`` (the source's share of a term that it does not use),
    and ``term`` and ``share`` for each term it uses; a row without a term only names a source.

    The difference of two shares is their sum less twice the smaller one, so a row adds up
    the smaller shares. Rows go by rising base: a source's own shares are then the only ones
    that can lie below a later peer's base.
    """
    coded = index.column("source").combine_chunks().dictionary_encode()
    row, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    base = np.zeros(len(names), np.int64)
    base[row] = index.column("base").to_numpy()
    order = np.array(sorted(range(len(names)), key=lambda i: (base[i], names[i])))
    base, names, row = base[order], [names[i] for i in order], np.argsort(order)[row]

    used = index.column("term").is_valid().to_numpy()
    terms = index.column("term").combine_chunks().drop_null().dictionary_encode()
    term, row, share_of = terms.indices.to_numpy(), row[used], index.column("share").drop_null().to_numpy()
    n_terms = len(terms.dictionary)
    total = base * n_terms
    np.add.at(total, row, share_of - base[row])

    by_term, by_row = np.argsort(term, kind="stable"), np.argsort(row, kind="stable")
    peer, peer_share = row[by_term], share_of[by_term]
    postings = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    rows = np.searchsorted(row[by_row], np.arange(len(names) + 1))
    for i in range(len(names) - 1):
        own, shares = term[by_row[rows[i] : rows[i + 1]]], share_of[by_row[rows[i] : rows[i + 1]]]
        # Against a peer that uses none of the row's terms, its base is the other share.
        rising, later = np.sort(shares), base[i + 1 :]
        summed, below = np.concatenate([[0], np.cumsum(rising)]), np.searchsorted(rising, later)
        smaller = base[i] * (n_terms - len(own)) + summed[below] + later * (len(own) - below)
        # Peers that do use them correct their cells.
        sizes = postings[own + 1] - postings[own]
        at = np.repeat(postings[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at, mine = at[peer[at] > i], np.repeat(shares, sizes)[peer[at] > i]
        np.add.at(smaller, peer[at] - i - 1, np.minimum(peer_share[at], mine) - np.minimum(base[peer[at]], mine))
        for j, distance in enumerate((total[i] + total[i + 1 :] - 2 * smaller).tolist(), i + 1):
            yield names[i], names[j], distance


def source_distances(index: DataFrame, sources: DataFrame, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """``lang``, ``source``, ``item`` (a peer) and ``value`` for every pair of ``sources``, in both directions.

    ``index`` has ``lang``, ``source``, ``term``, ``base`` and ``share``; ``sources`` has
    ``lang``, ``source`` and ``base`` for all sources, also those without terms.
    """
    ship_package(index.sparkSession)
    sizes = index.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / block_postings).alias("blocks"))
    sizes = materialize(sources.select("lang").distinct().join(sizes, "lang", "left").select("lang", F.coalesce("blocks", F.lit(1)).alias("blocks")))
    dealt = index.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "base", "term", "share")
    named = sources.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", "base",
        F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("share"),
    )

    def measure(key: tuple, block: pa.Table) -> pa.Table:
        found = list(zip(*block_distances(block))) or [(), (), ()]
        return pa.table(
            [pa.array([key[0].as_py()] * len(found[0]), pa.string()), pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())],
            names=["lang", "source", "item", "value"],
        )

    blocks = dealt.unionByName(named).groupBy("lang", "block").applyInArrow(measure, "lang string, source string, item string, value long")
    # A pair's order follows the bases, which are the same in all blocks.
    summed = blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return summed.select("lang", "value", ways.alias("way")).select("lang", "way.source", "way.item", "value")


def audit_sources(
    df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
    least_documents: int = 30, top: int = 50, block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` has the source's difference from each other source of its language, part
    ``term`` the ``top`` terms that it uses more than its language does, and by how much;
    both in billionths of all terms, largest first, ties by item. Only terms in
    ``least_documents`` documents of a language count. Null languages, sources and texts
    are empty ones. A language without such terms has differences of 0. Repeated rows count
    each time; other columns of ``df`` are not used.
    """
    counts = materialize(term_counts(df, lang, source, text))
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    common = materialize(common.where(F.col("docs") >= least_documents).drop("docs"))
    used = materialize(counts.join(common, ["lang", "term"]))
    names = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).distinct()
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = (
        names.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
        .withColumn("total", F.coalesce("total", F.lit(0))).withColumn("terms", F.coalesce("terms", F.lit(0)))
    )
    none = share(F.lit(0), F.col("total"), F.col("terms"))
    sources = materialize(sources.withColumn("base", F.coalesce(none, F.lit(0)).cast("long")))
    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "base", share(F.col("n"), F.col("total"), F.col("terms")).cast("long").alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).cast("long").alias("usual"),
    )
    of_source = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    more = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    more = more.withColumn("rank", F.row_number().over(of_source)).where(F.col("rank") <= top)
    pairs = source_distances(shares.drop("usual"), sources.select("lang", "source", "base"), block_postings)
    pairs = pairs.withColumn("rank", F.row_number().over(of_source))
    columns = [F.col(c) for c in ("item", "value", "rank")]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).unionByName(
        more.select("lang", "source", F.lit("term").alias("part"), *columns)
    )


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of each language of the stored documents."""
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "source", "text"))
