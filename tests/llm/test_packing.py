"""Packing of documents: an exact round trip, and counts against the least possible."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from citygrid.llm.packing import cheapest_mix, pack, pack_lengths
from citygrid.llm.training_order import default_vocabulary, load_ranks


def check_places(lengths, capacity):
    """No gaps, no overlaps, no overflow; returns the number of sequences."""
    sequence, offset = pack_lengths(lengths, capacity)
    used = {}
    for at, number, length in sorted(zip(offset.tolist(), sequence.tolist(), lengths)):
        assert used.get(number, 0) == at
        used[number] = at + length
    assert max(used.values()) <= capacity and sorted(used) == list(range(len(used)))
    return len(used)


def fewest(lengths, capacity):
    """The least number of sequences, by trying every place for every item."""
    best = len(lengths)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for room in sorted(set(rooms)):
            if room >= left[0]:
                rest = list(rooms)
                rest.remove(room)
                place(left[1:], [*rest, room - left[0]])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_small_cases_are_nearly_optimal():
    rng = np.random.default_rng(2)
    cases = [rng.integers(1, 41, rng.integers(1, 11)).tolist() for _ in range(60)]
    counts = [(check_places(case, 40), fewest(case, 40)) for case in cases]
    assert all(ours <= least + 1 for ours, least in counts)
    assert sum(ours == least for ours, least in counts) >= 55


@pytest.mark.parametrize("low, high, waste", [(1, 700, 0.002), (20, 1200, 0.005), (1, 2049, 0.02)])
def test_large_cases_waste_little(low, high, waste):
    lengths = np.random.default_rng(high).integers(low, high, 4000).tolist()
    assert check_places(lengths, 2048) <= np.ceil(sum(lengths) / 2048) * (1 + waste) + 1


def test_configurations_hold_what_is_wanted():
    # Two of 5 and one of 10, or four of 5, fill 20: 30 tens and 40 fives need 25 sequences.
    assert sum(times for _, times in cheapest_mix([10, 5], [30, 40], 20)) == 25


def test_round_trip(spark, odd_docs):
    # Made-up texts; one holds the vocabulary's own marker, which counts as that one token.
    extra = spark.createDataFrame([(100, "stop <|endoftext|> here"), (101, "a\u0085 b c\r\n\t ")], "doc_id long, text string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(default_vocabulary()), "byte_bpe_50k.json"))
    expected = sorted((r.doc_id if r.doc_id is not None else -1, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0])
                      for r in docs.select("doc_id", "text").collect())
    ids, pieces = {}, []
    for row in pack(docs, load_ranks(default_vocabulary()), 256).collect():
        tokens = np.frombuffer(row.tokens, "<u4")
        assert len(tokens) == sum(p.length for p in row.pieces) <= 256
        for p in row.pieces:
            pieces.append((p.doc_id if p.doc_id is not None else -1, p.piece, p.start, tokens[p.offset:p.offset + p.length].tolist()))
    for doc_id, piece, start, tokens in pieces:
        ids.setdefault((doc_id, piece), []).append((start, tokens))
        assert len(tokens) == 256 or piece == 0
    # Repeated rows give equal pieces, so any of them may follow each other.
    got = []
    for (doc_id, piece), copies in ids.items():
        if piece == 0:
            for copy in sorted(copies):
                whole, number = list(copy[1]), 1
                while any(start == len(whole) for start, _ in ids.get((doc_id, number), [])):
                    whole += next(t for start, t in ids[doc_id, number] if start == len(whole))
                    number += 1
                got.append((doc_id, whole))
    assert sorted(got) == expected


def test_no_documents(no_docs):
    assert pack(no_docs, load_ranks(default_vocabulary())).count() == 0
