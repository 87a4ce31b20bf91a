"""Periodic runs of words against a plain search over all periods."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from citygrid.llm.repeats import collapse_runs, find_runs, summarize_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_plain_search():
    rng = np.random.default_rng(5)
    found = 0
    for _ in range(120):
        pieces = [np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 30)), rng.integers(1, 8))
                  for _ in range(rng.integers(1, 5))]
        document = np.repeat(np.arange(len(pieces)) // 2, [len(p) for p in pieces])
        words = np.concatenate(pieces)
        expected = []
        for number in range(document[-1] + 1):
            first = np.flatnonzero(document == number)[0]
            expected += [(first + s, n, p) for s, n, p in plain_runs(words[document == number].tolist())]
        assert [tuple(run) for run in find_runs(words, document).tolist()] == expected
        found += len(expected)
    assert found > 90


def plain_summary(text):
    words = (text or "").encode().split()
    runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    figures = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
    return (len(runs), *figures, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


# Texts made up for the test: loops in junk pages, odd white space, runs that touch and overlap.
LOOPS = ["buy now " * 30, "x " * 24, "x " * 23, "a b a b c " * 9 + "end", "one\ttwo\x0bthree\n" * 8 + "four " * 30,
         "start " + "é è ü " * 12, "a a a b " * 6 + "a a a " * 9, " \n ", "", None, "word " * 50_000 + "tail"]


def test_figures_of_documents(spark):
    rows = [(i, text, i) for i, text in enumerate(LOOPS[:-1])]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, runs int")
    got = sorted(tuple(r) for r in summarize_runs(collapse_runs(docs)).collect())
    assert got == sorted((i, *plain_summary(text)) for i, text, _ in rows + rows[:2])


def test_very_long_run(spark):
    docs = spark.createDataFrame([(1, LOOPS[-1])], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 50_000, 1)] and row.collapsed == "word tail"


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_odd_tables(table, request):
    docs = request.getfixturevalue(table)
    rows = collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.collapsed == " ".join(r.collapsed.split(" ")) for r in rows)
