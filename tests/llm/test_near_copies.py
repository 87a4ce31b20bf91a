"""Near-duplicate groups against brute force over all pairs."""

import random
from itertools import combinations

import pytest
import xxhash
from citygrid.llm import simhash
from citygrid.llm.components import connected_components


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, links):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == reachable({n for link in links for n in link}, links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def family_of_prints(size, seed=1):
    """Random fingerprints and a dense family around one of them."""
    pick = random.Random(seed)
    base = pick.getrandbits(64)
    family = {base ^ sum(1 << b for b in pick.sample(range(24), pick.randrange(5))) for _ in range(size)}
    return sorted(family | {pick.getrandbits(64) for _ in range(50)})


def check_links(spark, prints, max_bits):
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    got = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, first_id long"), max_bits).collect()
    found = {tuple(sorted((r.a, r.b))) for r in got}
    assert found == {(i, j) for i, j in combinations(range(len(prints)), 2)
                     if (prints[i] ^ prints[j]).bit_count() <= max_bits}


@pytest.mark.parametrize("max_bits", range(6))
def test_links_are_those_of_all_pairs(spark, max_bits):
    check_links(spark, family_of_prints(120), max_bits)


def test_three_differing_bytes_anywhere_are_found_through_14_lists(spark, monkeypatch):
    # One base fingerprint, and a copy for every set of three bytes with one bit changed in each.
    base, lists = random.Random(5).getrandbits(64), []
    prints = [base] + [base ^ sum(1 << 8 * byte + byte % 3 for byte in changed) for changed in combinations(range(8), 3)]
    postings = simhash._postings
    monkeypatch.setattr(simhash, "_postings", lambda prints, masks: lists.append(len(masks)) or postings(prints, masks))
    check_links(spark, prints, 3)
    assert lists == [14]


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LONG_POSTING", 20)
    check_links(spark, family_of_prints(120), 3)


def test_odd_rows_match_brute_force(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == len(rows)
    prints = {r.doc_id: plain_simhash(r.text) for r in rows if r.doc_id is not None}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = reachable(prints, links)
    for r in got:
        if r.doc_id is None:
            assert r.component_id == want[3]
        else:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(map(str, range(500)))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.simhash(text) == whole == plain_simhash(text)


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
