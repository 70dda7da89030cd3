"""How far the sources of each language differ in their words, and which words set a source apart.

Every kept term has a smoothed price in each source: its share of the source's
words in billionths. Two sources differ by the sum of the price gaps over all
terms. A price depends only on how often the term occurs there, its count level,
so the terms matter only through joint tables: how many terms have level a in one
source and level b in the other. With an indicator column for each (source,
level), the product of the columns' transpose with the columns holds every joint
table at once. Terms and sources are cut into blocks of bounded size; each task
multiplies one block exactly and prices its joint tables, and the prices add up.

Texts are counted inside the tasks that read them, so words shared by all
documents are shuffled once per task, not once per occurrence.

Defined results: null texts, languages and sources count as empty strings;
repeated rows are documents of their own; a source without terms is still
compared; without kept terms every distance is 0; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.plans.common import kept_table
from basketflow.session import work_dir

SLICE_BYTES = 32 << 20
TERMS_PER_BLOCK = 500
SOURCES_PER_BLOCK = 32

#: A-Z in lower case; every other ASCII character that is no letter becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``keys`` in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.r_[starts, len(keys)])


def _words(texts: pa.Array) -> pa.ListArray:
    """The terms of each text, with empty strings between some of them."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(WORD_BYTES))
    return pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset))


def _count_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, term, docs, n, sources) of some documents; a null term lists the sources of each language."""
    lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
    words = _words(rows.column("text"))
    terms = words.flatten().dictionary_encode()
    doc = pc.list_parent_indices(words).to_numpy().astype(np.int64)
    codes = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.index(terms.dictionary, pa.scalar("", terms.dictionary.type)).as_py()
    doc, codes = doc[codes != blank], codes[codes != blank]
    n_langs, n_sources = len(lang.dictionary), len(source.dictionary)
    lang_of, source_of = (x.indices.to_numpy().astype(np.int64) for x in (lang, source))
    # Keys sort by term, language and source; the first two make a row, the last its list.
    keys, n = _runs((codes * n_langs + lang_of[doc]) * n_sources + source_of[doc])
    once, _ = _runs(codes * len(rows) + doc)
    held, docs = _runs(once // len(rows) * n_langs + lang_of[once % len(rows)])
    _, length = _runs(keys // n_sources)
    seen = np.unique(lang_of * n_sources + source_of)
    present, groups = _runs(seen // n_sources)
    offsets = np.r_[0, np.cumsum(np.r_[length, groups])].astype(np.int32)
    counts = np.r_[n, np.zeros(len(seen), np.int64)]
    total = np.add.reduceat(counts, offsets[:-1])
    item = pa.StructArray.from_arrays([source.dictionary.take(pa.array(np.r_[keys, seen] % n_sources)), pa.array(counts)], ["source", "n"])
    return pa.RecordBatch.from_arrays(
        [
            lang.dictionary.take(pa.array(np.r_[held % n_langs, present])),
            pa.concat_arrays([terms.dictionary.take(pa.array(held // n_langs)), pa.nulls(len(present), terms.dictionary.type)]),
            pa.array(np.r_[docs, np.zeros(len(present), np.int64)]), pa.array(total), pa.ListArray.from_arrays(pa.array(offsets), item),
        ],
        ["lang", "term", "docs", "n", "sources"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(batch)]):
            if last > first:
                yield _count_slice(batch.slice(int(first), int(last - first)))


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, term, docs, n, sources): in how many documents a term occurs, how often, and how often in each source.

    Each task gives rows of its own, which still have to be added up. Rows with a
    null term list every source of a language, with or without terms.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()])
    return plain.mapInArrow(_count_words, "lang string, term string, docs long, n long, sources array<struct<source:string,n:long>>")


def price(count: Column, total: Column, terms: Column, smoothing: int, scale: int) -> Column:
    """1 + floor(scale * (count + smoothing) / (total + smoothing * terms)), in exact decimals."""
    top = (count + smoothing).cast("decimal(20,0)") * F.lit(scale).cast("decimal(12,0)")
    whole = F.call_function("div", top, F.greatest(total + terms * smoothing, F.lit(1)).cast("decimal(20,0)"))
    return whole + 1


def _indicator(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (values[:, None] == levels).astype(np.float32)


def price_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Price gaps between the sources of one block or of two, over some of the terms.

    ``rows`` holds (source, side, zero_price, terms) once for each source with a null
    term, and (source, term, n, price) for each term that occurs there. In a task of two
    blocks, the sources of side 0 are compared with those of side 1.
    """
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    marks = rows[rows["term"].isna()].drop_duplicates("source").sort_values("side", kind="stable")
    names, zero, side = marks["source"].to_numpy(), marks["zero_price"].to_numpy(), marks["side"].to_numpy()
    held = rows[rows["term"].notna()]
    term, distinct = pd.factorize(held["term"])
    where = pd.Index(names).get_indexer(held["source"])
    counts = np.zeros((len(distinct), len(names)), np.int64)
    counts[term, where] = held["n"]
    prices, columns, starts = [], [], [0]
    for s in range(len(names)):
        mine = where == s
        levels, first = np.unique(held["n"].to_numpy()[mine], return_index=True)
        prices.append(np.r_[zero[s], held["price"].to_numpy()[mine][first]].astype(np.int64))
        columns.append(_indicator(np.r_[0, levels], counts[:, s]))
        starts.append(starts[-1] + len(levels) + 1)
    out = []
    if len(names):
        indicators, price_of = np.concatenate(columns, axis=1), np.concatenate(prices)
        for s in range(len(names) - 1):
            other = s + 1 if within else int(np.searchsorted(side, 1))
            if side[s] == 1 or other == len(names):
                break
            begin = starts[other]
            # Entries count at most TERMS_PER_BLOCK-odd terms, which 32-bit floats hold exactly.
            joint = (columns[s].T @ indicators[:, begin:]).astype(np.int64)
            gaps = (joint * np.abs(prices[s][:, None] - price_of[begin:])).sum(axis=0)
            value = np.add.reduceat(gaps, np.array(starts[other:-1]) - begin)
            for o, v in zip(range(other, len(names)), value):
                gap = abs(int(zero[s]) - int(zero[o]))
                out += [(names[s], names[o], int(v), len(distinct), gap), (names[o], names[s], int(v), len(distinct), gap)]
    found = pd.DataFrame(out, columns=["source", "item", "value", "seen", "zero_gap"])
    return found.assign(lang=rows["lang"].iloc[0], terms=rows["terms"].iloc[0])


def source_gaps(prices: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, both ways.

    ``prices`` holds (lang, source, term, n, price), ``groups`` (lang, source, terms, zero_price).
    """
    many = F.ceil(F.col("terms") / TERMS_PER_BLOCK).cast("int")
    blocks = groups.groupBy("lang").agg(
        F.greatest(F.lit(1), F.max(many)).alias("term_blocks"), F.ceil(F.count(F.lit(1)) / SOURCES_PER_BLOCK).cast("int").alias("source_blocks")
    )
    marks = groups.join(blocks, "lang")
    held = prices.join(marks, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), "term_blocks").cast("int"))
    everywhere = marks.select(
        "*", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), F.col("zero_price").alias("price"),
        F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("block"),
    )
    own = F.pmod(F.xxhash64("source"), "source_blocks").cast("int")
    dealt = (
        held.unionByName(everywhere)
        .withColumn("own", own)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
        .withColumn("low", F.least("own", "partner"))
        .withColumn("high", F.greatest("own", "partner"))
        .withColumn("side", (F.col("own") > F.col("partner")).cast("int"))
    )
    partial = dealt.groupBy("lang", "block", "low", "high").applyInPandas(
        price_block, "lang string, source string, item string, value long, seen long, zero_gap long, terms long"
    )
    # Terms that neither source of a block holds are worth the gap between the two prices of a missing term.
    unseen = (F.max("terms") - F.sum("seen")) * F.max("zero_gap")
    return partial.groupBy("lang", "source", "item").agg((F.sum("value") + unseen).alias("value"))


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 30,
    top_terms: int = 50,
    smoothing: int = 5,
    scale: int = 1_000_000_000,
) -> DataFrame:
    """(lang, source, part, item, value, rank): other sources by distance, and the terms a source uses most above its language.

    Terms are kept where at least ``min_docs`` documents of the language hold them.
    """
    folder = work_dir(docs.sparkSession, "source-divergence")
    counts = kept_table(term_counts(docs, lang_col, source_col, text_col), f"{folder}/counts")
    kept = (
        counts.where(F.col("term").isNotNull()).groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
        .where(F.col("docs") >= min_docs).drop("docs")
    )
    # A term has one row for each task at most, so no term weighs on the join.
    found = counts.select("lang", "term", "sources").join(kept, ["lang", "term"]).select("lang", "term", "lang_n", F.inline("sources"))
    held = kept_table(found.groupBy("lang", "source", "term", "lang_n").agg(F.sum("n").alias("n")), f"{folder}/kept")
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = held.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = (
        counts.where(F.col("term").isNull()).select("lang", F.explode("sources.source").alias("source")).distinct()
        .join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("zero_price", price(F.lit(0), F.col("total"), F.col("terms"), smoothing, scale))
    )
    groups = kept_table(groups, f"{folder}/groups")
    priced = held.join(groups.select("lang", "source", "total", "lang_total", "terms"), ["lang", "source"]).select(
        "lang", "source", "term", "n",
        price(F.col("n"), F.col("total"), F.col("terms"), smoothing, scale).alias("price"),
        price(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing, scale).alias("lang_price"),
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("price") - F.col("lang_price")).alias("value"))
    terms = above.where("value > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    gaps = source_gaps(priced.drop("lang_price"), groups.select("lang", "source", "terms", "zero_price"))
    pairs = gaps.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(terms)
