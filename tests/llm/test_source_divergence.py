"""Source divergence against a plain loop over terms, on rows made up here."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from basketflow.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, value int, rank int"


def plain_divergence(rows, min_docs, top):
    """The same result straight from the definition."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        kept = {w for w, n in docs[lang].items() if n >= min_docs}
        prices = {}
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        for source, c in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            total = sum(c[w] for w in kept)
            prices[source] = {w: 1 + 10**9 * (c[w] + 5) // (total + 5 * len(kept)) for w in kept}
        for s in groups:
            pairs = [(o, sum(abs(prices[s][w] - prices[o][w]) for w in kept)) for o in groups if o != s]
            terms = [(w, prices[s][w] - prices[None][w]) for w in kept if groups[s][w] and prices[s][w] > prices[None][w]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def made_up_documents():
    rng = random.Random(5)
    words = ["The", "the", "été", "ÉTÉ", "x1y", "漢字", "a_b", "don't", "😀", *(f"w{c}{d}" for c in "abcdef" for d in "ghij")]
    rows = [(None, None, None), ("", "en", "a"), (" 12 _ ", "en", "quiet"), ("the " * 5000, "en", "a"), ("solo", "xx", "a"), ("solo", "xx", None)]
    for _ in range(400):
        text = rng.choice([" ", "\t", ", ", "\x00"]).join(rng.choices(words, k=rng.randrange(40)))
        rows.append((text, rng.choice(["en", "en", "fr", None]), rng.choice("aaaaabcdefgh")))
    return rows + rows[-20:]


@pytest.mark.parametrize("blocks", [None, (3, 2)])
def test_divergence_equals_a_loop_over_terms(spark, monkeypatch, blocks):
    """Also with blocks so small that terms and sources are spread over many of them."""
    if blocks:
        monkeypatch.setattr(sd, "TERMS_PER_BLOCK", blocks[0])
        monkeypatch.setattr(sd, "SOURCES_PER_BLOCK", blocks[1])
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, *r, "x", "y", None, None) for i, r in enumerate(rows)], SCHEMA)
    found = sd.source_divergence(docs, min_docs=10, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 10, 7)


def test_long_texts_are_counted_in_slices(spark, monkeypatch):
    monkeypatch.setattr(sd, "SLICE_BYTES", 200)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, *r, "x", "y", None, None) for i, r in enumerate(rows)], SCHEMA)
    want = Counter()
    for text, lang, source in rows:
        want.update((lang or "", source or "", w) for w in (text or "").encode().translate(sd.WORD_BYTES).decode().split())
    got = Counter()
    for r in sd.term_counts(docs).where("term is not null").collect():
        got.update({(r.lang, s.source, r.term): s.n for s in r.sources})
    assert got == want


def test_an_empty_table_has_no_sources(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_price_floors_exactly(spark):
    from pyspark.sql import functions as F

    cases = [(c, n, v) for c, n, v in itertools.product([0, 7, 10**12], [0, 10**12, 10**13 + 7], [1, 10**7]) if c <= n]
    df = spark.createDataFrame(cases, "c long, n long, v long")
    got = [r.p for r in df.select(sd.price(F.col("c"), F.col("n"), F.col("v"), 5, 10**9).alias("p")).collect()]
    assert got == [1 + 10**9 * (c + 5) // (n + 5 * v) for c, n, v in cases]
