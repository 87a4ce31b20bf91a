"""Language, quality and likelihood models on made-up texts."""

import math
import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from citygrid.llm import language, lattice, quality
from citygrid.llm.texts import is_fold
from citygrid.llm.training_order import default_vocabulary, load_ranks
from pyspark.sql import functions as F

SYLLABLES = {"en": ["th", "er", "ing", "wh", "on"], "de": ["sch", "ung", "ein", "kei", "ü"], "el": ["της", "και", "ου", "λο"]}


def invented(lang, seed, words=60):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, invented(x, i), x, "s") for i, x in enumerate(list(SYLLABLES) * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_languages_of_held_out_texts(labelled):
    held_out = is_fold(F.col("doc_id"), 3)
    profiles = language.train_profiles(labelled.filter(~held_out))
    got = language.predict(labelled.filter(held_out), profiles, "lang").collect()
    assert got and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in got)


def test_languages_of_odd_rows(odd_docs, no_docs):
    profiles = language.train_profiles(odd_docs)
    assert set(profiles) == {"en", "fr"}
    got = language.predict(odd_docs, profiles).collect()
    assert len(got) == odd_docs.count()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {40, 41, 42}
    assert language.train_profiles(no_docs) == {}
    assert {r.lang_pred for r in language.predict(odd_docs, {}).collect()} == {"und"}


def test_long_texts_bundle_like_their_parts(monkeypatch):
    text = invented("en", 1, 400)
    whole = language.Bundler().vectors([text])[0]
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 100)
    monkeypatch.setattr(language, "GRAMS_AT_ONCE", 16)
    assert language.Bundler().vectors([None, text])[1] @ whole > 0.97


def test_kneser_ney_sums_to_one(spark):
    counts = np.random.default_rng(1).poisson(0.7, (6, 6, 6))
    rows = [(a << quality.BITS | b, c, int(n)) for (a, b, c), n in np.ndenumerate(counts)]
    model = quality.kneser_ney(spark.createDataFrame(rows, "context long, last int, n long"), 3, 6)
    sums = [r.total for r in model.groupBy("context").agg(F.sum("prob").alias("total")).collect()]
    assert sums == pytest.approx(np.ones(36))


def test_rare_characters_are_told_apart(spark, labelled):
    """Trusted texts that quote a word in rare letters do not vouch for other scripts."""
    pick = random.Random(2)
    quoted = F.concat("text", F.lit(" " + "".join(map(chr, range(0x1E00, 0x1E50)))))
    trusted = labelled.withColumn("text", quoted)
    strange = ["".join(pick.choices(letters, k=300)) for letters in ("0123456789", "天地玄黄宇宙洪荒", "бгджз")]
    rows = [(1000 + i, text, "en", "s") for i, text in enumerate(strange)]
    labels = labelled.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    got = quality.classify(trusted.union(spark.createDataFrame(rows, labelled.schema)), labels)
    assert not [r for r in got.collect() if r.doc_id >= 1000 and r.keep]


def test_small_languages_have_limits_of_their_own(spark, labelled):
    labels = labelled.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    got = quality.classify(labelled, labels).collect()
    assert len({r.threshold for r in got}) == len(SYLLABLES)


def test_noise_is_rejected_and_clean_text_kept(spark, labelled):
    noise = spark.createDataFrame([(1000 + i, "### $$ %% " * 9 + invented("en", i, 5), "en", "s") for i in range(20)], labelled.schema)
    labels = labelled.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).filter("doc_id % 2 = 0")
    got = quality.classify(labelled.union(noise), labels).collect()
    kept = {r.doc_id for r in got if r.keep}
    assert not any(i >= 1000 for i in kept) and len(kept) >= 75


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (2, 1, 0), (3, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = quality.classify(odd_docs, labels).collect()
    assert len(got) == odd_docs.count()
    assert all((r.log_perplexity is None) == (r.doc_id in (40, 41)) for r in got)
    assert not any(r.keep for r in got if r.doc_id in (40, 41))
    unlabelled = quality.classify(odd_docs, labels.limit(0)).collect()
    assert {r.doc_id for r in unlabelled if not r.keep} == {40, 41}
    assert quality.classify(no_docs, labels).count() == 0


def all_cuts(text, scores):
    total = 0.0
    for k in range(len(text)):
        for cuts in combinations(range(1, len(text)), k):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            total += math.prod(10 ** scores[p] if p in scores else 0 for p in parts)
    return math.log10(total)


def test_lattice_sums_every_way_to_cut():
    scores = {p: math.log10(w) for p, w in ((b"a", .2), (b"b", .1), (b"ab", .3), (b"ba", .05), (b"aba", .15))}
    for text in (b"a", b"abab", b"babaab"):
        assert lattice.lattice_log10(text, scores, 3) == pytest.approx(all_cuts(text, scores))


def test_lattice_sums_many_words_together():
    """Neither many words nor long ones beside long pieces take time for each word and piece length."""
    pick = random.Random(3)
    scores = {bytes([b]): -3.0 for b in range(256)} | {b"ab": -2.5, b"ba": -4.0, b"aba": -1.5, b"ab" * 64: -9.0}
    words = [bytes(pick.choices(b"ab\0\xff", k=pick.choice(sizes))) for sizes in [range(12)] * 20_000 + [[2000]] * 300]
    model = lattice.Lattice(scores, 128)
    start = time.process_time()
    got = model.log10(pa.array(words, pa.binary()), model.tree())
    assert time.process_time() - start < 3
    assert got[:50] == pytest.approx([all_cuts(word, scores) if word else 0 for word in words[:50]])
    assert got[-1] == pytest.approx(lattice.lattice_log10(words[-1], scores, 128))


def test_word_counts_add_up_over_many_batches(spark, monkeypatch):
    monkeypatch.setattr(lattice, "WORDS_AT_ONCE", 4)
    rows = [(f" Ab\tc{i % 5} É\x1fx  ab\n", i % 3 == 0) for i in range(40)] + [("held", True), (None, False), ("", False)]
    docs = spark.createDataFrame(rows, "text string, held_out boolean")
    want = Counter()
    for text, held_out in rows:
        for word in (text or "").encode().lower().split():
            want[word] += not held_out
    assert {bytes(r.word): r.n for r in lattice.word_counts(docs).collect()} == dict(want)


@pytest.mark.parametrize("common", [lattice.COMMON_WORDS, 3])
def test_document_scores_of_odd_rows(odd_docs, monkeypatch, common):
    monkeypatch.setattr(lattice, "COMMON_WORDS", common)
    docs = odd_docs.withColumn("held_out", is_fold(F.col("doc_id"), 5))
    got = lattice.score_documents(docs, load_ranks(default_vocabulary())).collect()
    rows = [((r.text or "").encode().lower().split() + ["end"], r.held_out, r.doc_id) for r in docs.collect()]
    seen = Counter(w for words, held_out, _ in rows if not held_out for w in words)
    total, distinct = sum(seen.values()), len(seen)
    want = Counter((i, len(words), sum(w in seen for w in words), total, round(sum(
        math.log10((seen[w] + .5) / (total + .5 * (distinct + 1))) for w in words), 3)) for words, _, i in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_scoring_nothing(no_docs):
    docs = no_docs.withColumn("held_out", F.lit(False))
    assert lattice.score_documents(docs, load_ranks(default_vocabulary())).count() == 0
