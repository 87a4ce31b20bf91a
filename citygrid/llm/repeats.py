"""Find stretches of text that repeat the same words over and over, and collapse them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygrid.llm.texts import slices

MIN_WORDS = 24
MIN_PERIODS = 3
# Every window of so many words inside a run occurs twice in that run: a run has at least 24 words
# and three periods, which leaves room for a second copy of any such window.
WINDOW = 8
SLICE_BYTES = 4 << 20
RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _repeating(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Marks the words covered by a window that occurs more than once in its part of the text.

    Windows are compared by hash; a collision only marks words that later steps discard.
    """
    marked = np.zeros(len(words) + 1, np.int64)
    last = len(words) - WINDOW + 1
    if last < 2:
        return marked[:-1] > 0
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = part[:last].astype(np.uint64)
    for k in range(WINDOW):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:last + k]
    inside = np.flatnonzero(part[:last] == part[WINDOW - 1:])
    order = inside[np.argsort(hashes[inside])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(last, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    marked[at] += 1
    marked[at + WINDOW] -= 1
    return np.cumsum(marked)[:-1] > 0


def _suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, .. symbols, until no two are equal."""
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    while (size := len(symbols)) > 1 and ranks[-1].max() < size - 1:
        ahead = 1 << len(ranks) - 1
        later = np.zeros(size, np.int64)
        later[:-ahead] = ranks[-1][ahead:] + 1
        keys = ranks[-1] * (size + 1) + later
        order = np.argsort(keys)
        rank = np.zeros(size, np.int64)
        rank[order[1:]] = np.cumsum(np.diff(keys[order]) > 0)
        ranks.append(rank)
    return ranks


def _common_prefixes(ranks: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in the suffix array."""
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(len(suffixes), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < len(suffixes)
        equal = np.zeros(len(a), bool)
        equal[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        for moved in (a, b, shared[1:]):
            moved[equal] += 1 << level
    return shared


def _smaller_children(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """All children of all LCP intervals but the largest of each: ``start, end`` of the child,
    ``left, right`` of its interval and the interval's ``depth``, as places in the suffix array."""
    size = len(shared)
    left, right = np.zeros(size, np.int64), np.full(size, size, np.int64)
    depths, open_ = shared.tolist(), [0]
    for place in range(1, size):
        depth = depths[place]
        while depths[open_[-1]] > depth:
            right[open_.pop()] = place
        # An equal depth belongs to the same interval, which stays open under its latest border.
        top = open_[-1]
        if top and depths[top] == depth:
            left[place] = left[top]
            right[top] = -place
            open_[-1] = place
        else:
            left[place] = top
            open_.append(place)
    borders = np.flatnonzero(shared > 0)
    # Borders of one interval point to their successor; the last one knows where the interval ends.
    for border in borders[::-1][right[borders[::-1]] < 0].tolist():
        right[border] = right[-right[border]]
    borders = borders[np.lexsort((borders, shared[borders], left[borders]))]
    lefts, depth = left[borders], shared[borders]
    first = np.r_[True, (np.diff(lefts) != 0) | (np.diff(depth) != 0)][:len(borders)]
    final = np.r_[first[1:], True][:len(borders)]
    interval = np.cumsum(first) - 1
    start = np.r_[np.where(first, lefts, np.r_[0, borders[:-1]][:len(borders)]), borders[final]]
    end = np.r_[borders, right[borders[final]]]
    owner = np.r_[interval, interval[final]]
    order = np.lexsort((start - end, owner))  # the largest child of each interval comes first
    rest = order[np.r_[False, np.diff(owner[order]) == 0][:len(order)]]
    lead = np.flatnonzero(first)[owner[rest]]
    return start[rest], end[rest], lefts[lead], right[borders][lead], depth[lead]


def _squares(symbols: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``place, period`` of every square whose next word breaks the period.

    Two copies of a stretch of ``depth`` words that follow each other are two suffixes of one LCP
    interval of that depth, ``depth`` apart. If they lie in different children, one of them is in a
    child other than the largest, so looking from there finds every pair.
    """
    rank = ranks[-1]
    suffixes = np.argsort(rank)
    start, end, left, right, depth = _smaller_children(_common_prefixes(ranks, suffixes))
    sizes = end - start
    own = np.repeat(np.arange(len(sizes)), sizes)
    here = suffixes[np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[own]]
    found = []
    for step in (depth, -depth):
        there = here + step[own]
        known = np.flatnonzero((there >= 0) & (there < len(rank)))
        other = rank[there[known]]
        known = known[(other >= left[own[known]]) & (other < right[own[known]])]
        found.append((np.minimum(here, there)[known], depth[own[known]]))
    place, period = (np.concatenate(side) for side in zip(*found))
    breaks = symbols[place + period] != symbols[np.minimum(place + 2 * period, len(symbols) - 1)]
    return place[breaks], period[breaks]


def find_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """``start, length, period`` of each run in ``words``, one row each, in order.

    ``words`` holds the word numbers of several documents in a row and ``document`` the number of
    each word's document; no run crosses documents. A run has at least ``MIN_WORDS`` words and
    ``MIN_PERIODS`` times its smallest period, and no neighbouring word continues it.
    """
    at, part = np.arange(len(words)), document
    for _ in range(2):  # the second pass drops lines that merely occur twice in a document
        at = at[_repeating(words[at], part)]
        part = np.cumsum(np.r_[False, (np.diff(at) != 1) | (np.diff(document[at]) != 0)])[:len(at)]
    keep = np.bincount(part, minlength=1)[part] >= MIN_WORDS
    at, part = at[keep], part[keep]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # One symbol of its own closes each part, and parts share no symbols.
    ends = np.flatnonzero(np.r_[np.diff(part) != 0, True]) + 1
    symbols = np.insert(part * (words.max() + 2) + words[at] + 1, ends, part[ends - 1] * (words.max() + 2))
    places = np.insert(at, ends, at[ends - 1] + 1)
    ranks = _suffix_ranks(symbols)
    square, period = _squares(symbols, ranks)
    start = square.copy()
    for level in range(len(ranks) - 1, -1, -1):  # rotate to the left as long as the period holds
        before = start - (1 << level)
        inside = np.flatnonzero(before >= 0)
        same = inside[ranks[level][before[inside]] == ranks[level][before[inside] + period[inside]]]
        start[same] = before[same]
    length = square + 2 * period - start
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.stack([places[start[long]], length[long], period[long]], 1)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # Multiples of the smallest period describe the same stretch again. Of two runs with one start
    # the longer one has the larger period, so this order is also that by start and period.
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][:len(runs)]]


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text with each run cut down to its first period."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
    first = np.cumsum(sizes) - sizes
    document = np.repeat(np.arange(len(sizes)), sizes)
    runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), document)
    start, length, period = runs.T
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    offsets = np.r_[0, np.cumsum(kept)][np.r_[0, np.cumsum(sizes)]]
    left = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)))
    owner = document[start]
    spans = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), pa.array(period)],
                                       ["start", "length", "period"])
    ends = np.searchsorted(owner, np.arange(len(sizes) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and collapse each to its first period.

    Returns ``doc_id, runs, collapsed`` per row: each run's first word (from zero), number of words
    and smallest period, by start and then period; and the words outside repetitions, joined by
    one space. A word goes if any run holds it after that run's first period. Null, empty and blank
    texts have no words, no runs and an empty collapsed text. Other columns are not read.

    Each text is searched on its own with a suffix array over its words. Only stretches whose
    windows recur nearby enter the array, so ordinary prose costs little more than splitting it.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            runs, collapsed = _collapsed(batch["text"])
            yield pa.record_batch([batch["doc_id"], runs, collapsed], ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInArrow(collapse, f"doc_id long, {RUNS}, collapsed string"))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row of figures per document from the result of :func:`collapse_runs`.

    Returns ``doc_id, n_runs``, the ``start, length, period`` and ``exponent_milli`` (thousandths of
    length by period) of the run that repeats most often, and digests of the list of runs
    (``start,length,period`` lines) and of the collapsed text. Ties go to the smaller start, then
    the smaller period. Without a run the four figures are null.
    """
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))),
                                                     F.lit("\n")))
    return (collapsed.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
