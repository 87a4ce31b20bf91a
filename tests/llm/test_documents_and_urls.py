"""Fingerprints, benchmark leaks, training order and address templates."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from citygrid.llm import decontamination, merkle, training_order, url_templates
from pyspark.sql import functions as F


def plain_fingerprint(text):
    """The fingerprint by a plain loop, for text whose words do not start leaves by their hash."""
    sections = [[p for p in re.split(r"(?<=[.!?] )", line)] for line in re.split(r"(?<=\n)", text)]
    digests = [[hashlib.sha256(p.encode()).hexdigest() for p in section] for section in sections]
    branches = [hashlib.sha256("".join(d).encode()).hexdigest() for d in digests]
    root = hashlib.sha256("".join(branches).encode()).hexdigest()
    return root + ":" + "/".join(".".join(leaf[:12] for leaf in d) for d in digests)


def test_fingerprint_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(merkle, "WORDS_PER_LEAF", 1 << 40)
    texts = ["One two. Three.\nFour? Fivé! six", "", "x", "\n\n", "a. b. c. ", "no end\nhere"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", merkle.fingerprint(F.col("text"))).collect()
    assert {t: p for t, p in rows} == {t: plain_fingerprint(t) for t in texts}


def test_branches_locate_an_edit(spark):
    row = spark.createDataFrame([("a. b.\nc. d.\ne.", "a. b.\nc. X.\ne.")], "a string, b string").select(
        merkle.edited_sections(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).alias("s"),
        merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))).alias("l")).first()
    assert row.s == [1] and row.l == pytest.approx(0.8)
    longer = merkle.edited_sections(merkle.fingerprint(F.lit("a.\nnew\nb.\nc.")), merkle.fingerprint(F.lit("a.\nb.\nc.")))
    assert spark.range(1).select(longer).first()[0] == [1]


def test_edits_are_located_without_punctuation(spark):
    words = " ".join(f"word{i}" for i in range(60))
    letters = "".join(chr(0x4E00 + 37 * i % 2000) for i in range(200))
    for text in (words, letters, "x" * 2000):
        a, b = (merkle.fingerprint(F.lit(t)) for t in (text, text[:len(text) * 3 // 4] + "another end"))
        unlike = merkle.fingerprint(F.lit("none of this stands in the other text " * 5))
        near, far = spark.range(1).select(merkle.likeness(a, b), merkle.likeness(a, unlike)).first()
        assert near >= 0.3 and far == 0


def test_fingerprints_of_odd_rows(odd_docs):
    rows = odd_docs.select("text", merkle.fingerprint(F.col("text"))).collect()
    assert len(set(rows)) == len({t for t, _ in rows})
    assert len({p for _, p in rows}) == len({t or "" for t, _ in rows})


# A made-up question, and documents that copy or re-parameterise it.
QUESTION = ("A farmer named Anna sells 12 kg of apples and 7 kg of pears at the market, then Anna buys 3 crates "
            "for the next day and asks how much fruit is left in the old barn.")


def test_leaks_are_found_also_with_other_values(spark):
    changed = QUESTION.replace("Anna", "Jonas").replace("12", "450").replace("kg", "lbs")
    repeated = "Today Anna walks home and later Anna eats soup while Anna reads until Anna sleeps in the house."
    mixed_up = repeated
    for name in ("Jonas", "Maria", "Klaus", "Petra"):
        mixed_up = mixed_up.replace("Anna", name, 1)
    docs = [(1, f"Some words before. {QUESTION} And after."), (2, f"Intro text here. {changed}"), (3, mixed_up),
            (4, "A farmer sells apples and pears at the market every day of the year."), (5, None), (6, ""), (7, QUESTION[:60]),
            (8, repeated.replace("Anna", "Jonas"))]
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (4, "1 2 3 4 5 6 7"), (1, QUESTION), (5, repeated)], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (8, 5)}


def test_leaks_are_found_in_any_case_and_with_names_that_start_sentences(spark):
    # Made-up word problems.
    many = ("Tom has 12 red apples. Tom buys 7 more apples from Anna. Tom gives 3 apples to Maria. "
            "How many apples does Tom have now?")
    docs = [(1, many.lower()), (2, many.replace("Tom", "Ben")), (3, many.upper()), (4, "Tom likes apples. " * 9)]
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(1, many)], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == {1, 2, 3}


def test_leaks_in_odd_rows(spark, odd_docs, no_docs):
    items = odd_docs.filter("doc_id = 7").select(F.lit(1).alias("item_id"), "text")
    assert {r.doc_id for r in decontamination.contaminated(odd_docs, items).collect()} == {7}
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.contaminated(odd_docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_keyed_order_is_a_permutation(size):
    order = training_order.feistel(np.arange(size), size, 7)
    assert sorted(order) == list(range(size))
    assert size < 1000 or (order != training_order.feistel(np.arange(size), size, 8)).any()


def test_training_order_round_trip(odd_docs, no_docs, scratch_dir):
    ranks = training_order.load_ranks(training_order.default_vocabulary())
    docs = odd_docs.coalesce(2)
    total = training_order.write_training_order(docs, f"{scratch_dir}/a", ranks, length=32, shard_sequences=100)
    rows = training_order.read_training_order(odd_docs.sparkSession, f"{scratch_dir}/a", 32, 100).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    assert all(r.slot == r.shard * 100 + r.record for r in rows)
    by_slot = {r.slot: r.tokens for r in rows}
    packed = odd_docs.sparkSession.read.parquet(f"{scratch_dir}/a/packed").orderBy("part", "place").collect()
    slots = training_order.feistel(np.arange(total), total, training_order.KEY)
    assert all(by_slot[s] == r.tokens for s, r in zip(slots, packed))
    coder = tiktoken.Encoding("t", pat_str=training_order.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = np.frombuffer(b"".join(bytes(r.tokens) for r in packed), "<u2").tolist()
    texts, start = [], 0
    for at, token in enumerate(tokens):
        if token == len(ranks):
            texts.append(coder.decode(tokens[start:at]))
            start = at + 1
    want = [r.text for r in odd_docs.select("text").collect() if r.text]
    assert sorted(t for t in texts if t) == sorted(want)
    assert training_order.write_training_order(no_docs, f"{scratch_dir}/b", ranks) == 0


def test_rules_decide_and_templates_fill_in(spark):
    urls = {1: "http://Shop.Example.org/es/1?x", 2: "https://example.org/en/15", 3: "https://a.org/en/1", 4: "http://a.com/fr/9#t",
            5: "http://a.com/de/9", 6: None, 7: "no address", 8: "http://", 9: "http://a.org", 10: "http://notexample.org/es/"}
    urls |= {100 + i: f"http://b.com/de/{i}" for i in range(60)} | {200 + i: f"http://b.com/fr/{i}" for i in range(30)}
    urls |= {300 + i: f"http://b.com/x/{i}" for i in range(30)}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: r for r in url_templates.judge_urls(pages.union(pages.filter("page_id = 5"))).collect()}
    assert set(got) == set(urls)
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("shop.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].rule for i in range(2, 11)] == ["example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None, "org/"]
    assert (got[6].host, got[6].path, got[7].host) == ("", "", "")
    assert (got[300].template, got[300].evidence, got[300].verdict) == ("/x/*", 0, "allow")
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def plain_templates(paths):
    """Templates of (host, path) pairs by a plain loop over all levels."""
    grown = {pair: "" for pair in paths}
    pages = Counter(paths)
    for level in range(1, max(path.count("/") for _, path in paths) + 1):
        open_paths = {pair: pair[1].split("/")[level] for pair in pages if pair[1].count("/") >= level}
        counts = defaultdict(Counter)
        for (host, path), segment in open_paths.items():
            for branch in ((host, grown[host, path]), grown[host, path]):
                counts[branch][segment] += pages[host, path]
        stays = {(branch, segment) for branch, found in counts.items() for segment, n in found.items()
                 if n >= url_templates.MIN_PAGES and n >= url_templates.MIN_SHARE * sum(found.values())}
        for (host, path), segment in open_paths.items():
            branch = grown[host, path]
            literal = not segment or ((host, branch), segment) in stays or (branch, segment) in stays
            grown[host, path] = f"{branch}/{segment if literal else '*'}"
    return grown


def test_templates_equal_a_plain_loop(spark):
    pick = random.Random(2)
    paths = [(pick.choice("aab"), "".join("/" + pick.choice(["x", "y", "", str(pick.randrange(500))]) for _ in range(pick.randrange(9))))
             for _ in range(1500)] + [("c", "/deep" * 300), ("c", ""), ("c", "/" + "long" * 5000)]
    pages = spark.createDataFrame(paths, "host string, path string").groupBy("host", "path").agg(F.count("*").alias("pages"))
    got = {(r.host, r.path): r.template for r in url_templates.grow_templates(pages).collect()}
    assert got == plain_templates(paths)


def test_templates_are_judged_by_labelled_pages_of_their_own(spark):
    deep = "/a/b/c/d/e"
    urls = [f"http://one.com/{kind}{deep}/{kind}/{i}" for kind in ("de", "fr") for i in range(40)]
    urls += [f"http://two.net/{kind}{deep}/{kind}/{i}" for kind in ("de", "fr", "en") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.host, r.template[:3], r.verdict, r.evidence) for r in url_templates.judge_urls(pages).collect()}
    assert verdicts == {("one.com", "/de", "block", 40), ("one.com", "/fr", "allow", 40), ("two.net", "/de", "block", 40),
                        ("two.net", "/fr", "allow", 40), ("two.net", "/en", "allow", 0)}


def test_branches_that_differ_in_the_seventh_segment_differ_in_verdict(spark):
    rows = [("h", f"/a/b/c/d/e/f/{kind}/*", 60 * (kind == "good"), 60 * (kind == "bad")) for kind in ("good", "bad")]
    judged = url_templates.judge_templates(spark.createDataFrame(rows, "host string, template string, allowed long, blocked long"))
    assert {r.template.split("/")[7]: r.rejected for r in judged.collect()} == {"good": False, "bad": True}
