"""The corpus operators against brute-force versions, on rows made up here.

ODD holds what breaks operators most often: null, empty and blank texts, repeated
rows, ties, a very long text, and columns named like the operators' own.
"""

import hashlib
import itertools
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import corpus_jobs, language_id, packed_sequences, packing, personal_data, repeated_text, simhash, stateful_dedup, toxicity, unigram, winnowing
from basketflow.llm.token_ids import WordIds

SCHEMA = "doc_id long, text string, id string, row int, digest string, simhash double"
WORDS = "river stone lamp quiet morning table green window paper cloud seven bridge".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(n))


BASE = prose(1, 120)
TEXTS = [
    (1, None), (2, ""), (3, "  \n "), (4, BASE), (5, BASE), (6, BASE.replace("river", "RIVER", 1)), (7, "one"), (8, "é漢字 😀 two  words"),
    (9, prose(2, 20_000)), (10, prose(3, 40) + " " + BASE[100:400]), (11, "ab" * 300), (12, "mail a.b@c.org or +1 (264) 555-5961"), (12, "mail a.b@c.org or +1 (264) 555-5961"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", None, None, None) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name, mode):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as f:
        return f.read()


@pytest.mark.parametrize("bits", [256, 1])
def test_exact_duplicates_match_grouping_by_text(odd, bits):
    """With a digest of one bit almost all texts clash, and the full-byte check tells them apart."""
    digest = stateful_dedup.sha256_digest if bits == 256 else lambda t: F.encode((F.crc32(t.cast("binary")) % 2).cast("string"), "utf-8")
    got = sorted((r.id, r.held.id, r.copies) for r in stateful_dedup.exact_duplicates(odd, digest=digest).collect())
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(t or "", []).append(i)
    assert got == sorted((i, max(groups[t or ""]), len(groups[t or ""])) for i, t in TEXTS)


def test_one_row_of_each_text_stays(odd, empty):
    kept = stateful_dedup.drop_exact_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9, 10, 11, 12]
    assert stateful_dedup.drop_exact_copies(empty).count() == 0


def test_simhash_components_match_all_pairs(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(30)] + [0]
    for _ in range(300):  # chains of near fingerprints
        prints.append(prints[rng.randrange(len(prints))] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))))
    signed = [int(np.uint64(p).view(np.int64)) for p in set(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "simhash long"), block=20)
    from basketflow.llm.components import connected_components

    got = {r.node: r.component for r in connected_components(links).collect()}
    label = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(signed, 2):
            if label[a] != label[b] and bin((a ^ b) & (2**64 - 1)).count("1") <= 3:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    assert {p: got.get(p, p) for p in signed} == label


def test_fingerprint_variants_are_never_broadcast(spark):
    links = simhash.fingerprint_links(spark.createDataFrame([(1,), (3,), (1 << 40,)], "simhash long"))
    assert {frozenset(r) for r in links.collect()} >= {frozenset((1, 3))}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_keep_the_smallest_document(odd, empty):
    found = {r.id: r.component for r in simhash.near_duplicates(odd).collect()}
    assert found[4] == found[5] == found[6] == 4 and found[1] == found[2] == found[3] == 1
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {4, 1} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id IN (2, 3, 5, 6)").isEmpty()
    assert simhash.near_duplicates(empty).count() == 0


def without_repeats(texts):
    """What removal of repeated 100-byte strings gives, by a plain walk over all texts."""
    seen, expected = set(), {}
    for i, text in sorted(texts, key=lambda x: x[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        expected[i] = (len(data), sum(covered), len(re.findall(b"\1+", covered)), hashlib.sha256(kept).hexdigest())
    return expected


def removed(docs):
    return {r.id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeated_text.remove_repeats(docs).collect()}


def test_repeated_strings_match_brute_force(odd, empty):
    got = removed(odd.dropDuplicates(["doc_id"]))
    assert got == without_repeats(TEXTS[:-1]) and got[5][1] == len(BASE)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_shared_passages_match_brute_force(spark):
    """Passages between ever-changing neighbours, cut at both ends, runs of one byte, and a row without an identifier."""
    draw = random.Random(3)
    passage = prose(7, 60)
    texts = []
    for i in range(300):
        low, high = draw.randrange(40), len(passage) - draw.randrange(40)
        texts.append((i, prose(1000 + i, 12) + passage[low:high] + prose(2000 + i, 12) + ("=" * draw.randrange(300) if i % 9 == 0 else "")))
    rows = texts + [(None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = removed(docs)
    assert got.pop(None) == (len(passage), 0, 0, hashlib.sha256(passage.encode()).hexdigest())
    assert got == without_repeats(texts)


def test_winnowing_keeps_the_rightmost_minimum(spark):
    text = prose(5, 60) + "aaaa" * 20
    rows = spark.createDataFrame([(text,), (None,), ("short",)], "text string").select(winnowing.fingerprint("text").alias("p")).collect()
    data = text.encode()
    grams = [r[0] for r in spark.createDataFrame([(i, bytearray(data[i : i + 16])) for i in range(len(data) - 15)], "i int, g binary").orderBy("i").select(F.xxhash64("g").bitwiseAND(F.lit(2147483647))).collect()]
    expected = []
    for at in range(len(grams) - 31):
        best = min(range(at, at + 32), key=lambda i: (grams[i], -i))
        if not expected or expected[-1] != (grams[best], best):
            expected.append((grams[best], best))
    assert [(p >> 32, 4294967294 - (p & 4294967295)) for p in rows[0].p] == expected
    assert len(rows[1].p) == len(rows[2].p) == 1


def test_next_document_wraps_round(spark):
    ids = [0, 5, 127, 128, 4000, 900_000, 900_001]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string")
    assert {r.id: r.next for r in winnowing.with_next(docs).collect()} == {i: f"t{ids[k - 1]}" for k, i in enumerate(ids)}


def test_joined_texts_reuse_the_prints_of_both(spark):
    rng = random.Random(11)
    rows = [(a, b, rng.randint(0, len(a)), rng.randint(0, len(b))) for a, b in ((prose(i, 200) + "a" * (i % 90), "a" * (i % 70) + prose(i + 500, 150)) for i in range(150))]
    rows += [(a, b, i, j) for a, b, i, j in rows[:1] for i in range(150, 170) for j in range(150, 170)]
    texts = spark.createDataFrame([(a, b, a[:i] + b[:j], i) for a, b, i, j in rows], "a string, b string, joined string, cut int")
    prints = texts.select("*", winnowing.fingerprint("a").alias("pa"), winnowing.fingerprint("b").alias("pb"), winnowing.fingerprint("joined").alias("plain"))
    assert prints.where(winnowing.joined_fingerprint("joined", "cut", "pa", "pb") != F.col("plain")).count() == 0


def test_base_spans_match_the_plain_patterns():
    email, address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choice("ab@@..1234 -+()") for _ in range(40))
        spans = personal_data.rule_spans(text)
        assert [s for s in spans if s[1] == 0] == [(m.start(), 0, m.end()) for m in email.finditer(text)]
        assert [s for s in spans if s[1] == 1] == [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_tagger_learns_spans_and_text_is_redacted(spark, odd, empty):
    """Contact data here is made up for the test."""
    rng = random.Random(7)
    texts = [f"{prose(i, 12)} {rng.choice('abc')}x.{i}@mail{i % 9}.org {prose(i + 999, 12)} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} end" for i in range(400)]
    tagger = personal_data.train(*personal_data.training_windows(texts[:300]), rounds=6)
    found = personal_data.tagger_spans(tagger, texts[300:])
    truth = [set(personal_data.rule_spans(t)) for t in texts[300:]]
    assert sum(len(t & set(f)) for t, f in zip(truth, found)) >= 0.9 * sum(map(len, truth))
    redacted = {r.doc_id: r.t for r in odd.select("doc_id", personal_data.redact_column(tagger).alias("t")).collect()}
    assert redacted[12] == "mail [email] or [phone]" and redacted[1] is None and redacted[4] == BASE
    assert empty.select(personal_data.span_column(personal_data.fit_tagger(empty))).count() == 0


def test_packing_is_optimal_on_small_cases():
    def fewest(items, size):
        best = [len(items)]

        def go(i, bins):
            if len(bins) >= best[0]:
                return
            if i == len(items):
                best[0] = len(bins)
                return
            for j in range(len(bins)):
                if bins[j] >= items[i]:
                    go(i + 1, bins[:j] + [bins[j] - items[i]] + bins[j + 1 :])
            go(i + 1, [*bins, size - items[i]])

        go(0, [])
        return best[0]

    rng = random.Random(8)
    for _ in range(100):
        items = sorted((rng.randrange(1, 31) for _ in range(rng.randrange(1, 9))), reverse=True)
        assert sum(p.bins for p in packing.plan_bins(np.bincount(items, minlength=31), 30)) == fewest(items, 30)


def test_packing_finds_what_best_fit_misses():
    """Best fit starts with 1360 + 3 x 816 and needs a third bin."""
    counts = np.bincount([1360] + 4 * [680] + 5 * [816], minlength=4097)
    assert sum(p.bins for p in packing.plan_bins(counts, 4096)) == 2


@pytest.mark.parametrize("n,seed", [(60, 1), (600, 2), (6000, 3)])
def test_packing_of_mixed_lengths_meets_the_volume_bound(n, seed):
    rng = random.Random(seed)
    items = [min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(n)]
    patterns = packing.plan_bins(np.bincount(items, minlength=4097), 4096)
    packed = [length for p in patterns for length in p.lengths for _ in range(p.bins)]
    assert sorted(packed) == sorted(items) and all(sum(p.lengths) <= 4096 for p in patterns)
    assert sum(p.bins for p in patterns) == max(-(-sum(items) // 4096), sum(i > 2048 for i in items))


def test_undominated_fillings_equal_the_definition():
    def packs(big, small):
        return not small or any(b >= small[0] and packs([*big[:i], b - small[0], *big[i + 1 :]], small[1:]) for i, b in enumerate(big))

    rng = random.Random(6)
    for _ in range(60):
        items, room = [rng.randrange(1, 12) for _ in range(rng.randrange(1, 8))], 14
        every = {tuple(sorted(c, reverse=True)) for k in range(len(items) + 1) for c in itertools.combinations(items, k) if sum(c) <= room}
        # One that another can take in is left out, unless both hold the same pieces.
        want = {f for f in every if not any(g != f and packs(list(g), list(f)) for g in every)}
        got = [f for f in packing.undominated(np.bincount(items, minlength=room + 1), room, room) if f is not None]
        assert want <= set(got) and len(got) == len(set(got))


def test_packed_sequences_hold_every_piece_without_gaps(odd, empty):
    spec = tokenizer("word_bpe_49k.json", "r")
    pieces = packed_sequences.place_pieces(packed_sequences.token_pieces(odd, spec)).collect()
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for rows in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(rows)))
        assert [o for o, _ in sorted(rows)] == [0, *ends[:-1]] and ends[-1] <= 4096
    words = WordIds(spec)
    assert sum(p.length for p in pieces) == sum(len(words.encode(t)) // 4 + 1 for _, t in TEXTS)
    joined = {}
    for p in sorted(pieces, key=lambda p: (p.id, p.piece)):
        assert len(p.ids) == 4 * p.length
        joined[p.id] = joined.get(p.id, b"") + p.ids
    end = b"\1\0\0\0"
    assert joined == {i: (words.encode(t) + end) * (2 if i == 12 else 1) for i, t in TEXTS}  # document 12 occurs twice
    assert packed_sequences.place_pieces(packed_sequences.token_pieces(empty, spec)).count() == 0


def test_packing_job_digests_the_ids_it_packs(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd.write.parquet(f"{folder}/documents.parquet")
    words = WordIds(tokenizer("word_bpe_49k.json", "r"))
    digests = {r.doc_id: r.ids_crc32 for r in corpus_jobs.packed_documents(spark, folder).where("start = 0 AND length < 4096").collect()}
    assert digests == {i: zlib.crc32(words.encode(t) + b"\1\0\0\0") for i, t in TEXTS if i != 9}  # document 9 is longer than a sequence


def test_word_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    spec = tokenizer("word_bpe_49k.json", "r")
    whole, words = Tokenizer.from_str(spec), WordIds(spec)
    whole.encode_special_tokens = True
    for text in [BASE, "it's I'll 12a3 foo,bar!! <|endoftext|>", "a\x1cb É İstanbul ΑΣ ß ½ ª x² y", "漢字 😀!", " "]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_unigram_counts_and_n_best(odd, empty):
    import sentencepiece
    from tokenizers import Tokenizer, models

    model = tokenizer("piece_bpe_32k.model", "rb")
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    exact = Tokenizer(models.Unigram([(source.id_to_piece(i), source.get_score(i)) for i in range(source.vocab_size())], 0, True))
    vocabulary = unigram.Vocabulary(model)
    counts = {r.id: r.n_tokens for r in unigram.token_counts(odd, model).collect()}
    for i, text in TEXTS[3:]:
        ids = exact.encode("▁" + text.replace(" ", "▁")).ids
        assert counts[i] == len(ids) and np.frombuffer(vocabulary.n_best(text)[0][1], "<u4").tolist() == ids
    scores = {source.id_to_piece(i): source.get_score(i) for i in range(source.vocab_size()) if not source.is_byte(i)}

    def all_scores(text):
        return [0.0] if not text else [scores[text[:n]] + s for n in range(1, len(text) + 1) if text[:n] in scores for s in all_scores(text[n:])]

    for text in ["the table", "on a in", "aaaa aa"]:
        assert [s for s, _ in vocabulary.n_best(text, 5)] == sorted(all_scores("▁" + text.replace(" ", "▁")), reverse=True)[:5]
    assert all(r.round_trip for r in unigram.encodings(odd, model).collect()) and unigram.encodings(empty, model).count() == 0


def test_encodings_hold_ids_that_decode_to_the_text(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(unigram, "BATCH_BYTES", 100)
    model = tokenizer("piece_bpe_32k.model", "rb")
    vocabulary = unigram.Vocabulary(model)
    found = unigram.encodings(odd, model)
    got = sorted((r.id, [(e.score, e.n_tokens, e.ids) for e in r.encodings]) for r in found.collect())
    assert got == [(i, [(score, len(ids) // 4, np.frombuffer(ids, "<u4").tolist()) for score, ids in vocabulary.n_best(t)]) for i, t in TEXTS]
    each = found.select("id", F.explode("encodings.ids").alias("ids"))
    texts = each.select("id", unigram.decode_column(model, "ids").alias("text")).collect()
    assert len(texts) > 2 * len(TEXTS) and all(r.text == (dict(TEXTS)[r.id] or "") for r in texts)
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert nothing.select(unigram.decode_column(model, "ids").alias("text")).first().text is None


def test_words_are_solved_together_not_one_by_one(monkeypatch):
    rng = random.Random(12)
    words = list({"".join(rng.choice("thea én漢😀.7") for _ in range(rng.randrange(1, 90))).replace(" ", "") or "x" for _ in range(400)})
    vocabulary = unigram.Vocabulary(tokenizer("piece_bpe_32k.model", "rb"))
    best = {w: vocabulary.n_best_part("▁" + w, 2) for w in words}
    searched, search = [], vocabulary.n_best_part
    monkeypatch.setattr(vocabulary, "n_best_part", lambda part, n: searched.append(part) or search(part, n))
    short = [w for w in words if len(w) < unigram.LONG_PART]
    found = vocabulary.n_best(" ".join(short))
    assert len(searched) <= 2 < len(short)
    assert found[0] == (sum(best[w][0][0] for w in short), np.array([i for w in short for i in best[w][0][1]], "<u4").tobytes())
    assert found[0][0] - found[1][0] == min(best[w][0][0] - best[w][1][0] for w in short if len(best[w]) > 1)
    assert [r[0][1] for r in vocabulary.n_best_of_all(words)] == [np.array(best[w][0][1], "<u4").tobytes() for w in words]


def test_toxicity_on_held_out_texts(spark, odd, empty):
    """The insults are made up for the test."""
    rng = random.Random(9)
    texts = [prose(i, 30) + (" " + rng.choice(["zorgface", "blimhead"]) if i % 4 == 0 else "") for i in range(600)]
    toxic = np.array([i % 4 == 0 for i in range(600)], float)
    model = toxicity.fit(texts[:400], toxic[:400])
    right = [(model.score(t) >= 0.5) == bool(y) for t, y in zip(texts[400:], toxic[400:])]
    assert np.mean(right) >= 0.97
    scores = {r.doc_id: r.s for r in odd.select("doc_id", toxicity.score_column(model, "text").alias("s")).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit_sample(empty, labels, "doc_id", "text", "toxic").score("any") < 1e-9


def test_toxicity_learns_from_twelve_thousand_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: len(texts))
    docs = spark.range(12_500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), (F.col("id") % 2).alias("toxic"))
    assert toxicity.fit_sample(docs, docs, "doc_id", "text", "toxic") == 12_000


def test_language_on_held_out_texts(odd, empty):
    rng = random.Random(10)
    kinds = {"aa": "ka lo mi ret sun".split(), "bb": "xö yü zä qué wán".split()}
    rows = [(" ".join(rng.choice(kinds[k]) for _ in range(60)), k) for k in ("aa", "bb") for _ in range(150)]
    rng.shuffle(rows)
    net = language_id.train([t for t, _ in rows[:200]], [k for _, k in rows[:200]])
    names, scores = language_id.predict(net, [t for t, _ in rows[200:]])
    assert np.mean([a == b for a, (_, b) in zip(names, rows[200:])]) >= 0.95 and ((scores >= 0) & (scores <= 1)).all()
    found = {r.doc_id: r.f.lang for r in odd.select("doc_id", language_id.language_column(net).alias("f")).collect()}
    assert found[1] == found[2] == found[3] == "und" != found[4]
    untrained = language_id.fit_sample(empty.withColumn("lang", F.lit(None).cast("string")))
    assert language_id.predict(untrained, ["text"])[0] == ["und"]
