"""Pack tokenised documents into as few sequences of fixed size as possible."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.training_order import SPLIT_PATTERN, default_vocabulary, load_ranks
from citygrid.llm.texts import read_documents

SEQUENCE_TOKENS = 2048
END = 0
# Lengths above this share of a sequence are large, so a sequence holds at most three of them.
LARGE = 1 / 4
GROUPS = 32
# Documents are packed in parts of so many bytes of text, some thousand sequences each.
PART_BYTES = 16 << 20
PIECE = "doc_id: long, piece: int, start: long, length: long, offset: long"


class Stock:
    """Items by size; ``largest`` and ``smallest`` find the nearest size in stock by its bits."""

    def __init__(self, sizes: Iterator[int] = ()):
        self.items: dict[int, list[int]] = {}
        self.sizes = 0
        for item, size in enumerate(sizes):
            self.add(size, item)

    def add(self, size: int, item: int) -> None:
        self.items.setdefault(size, []).append(item)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        item = self.items[size].pop()
        if not self.items[size]:
            self.sizes ^= 1 << size
        return item

    def largest(self, limit: int) -> int:
        """The largest size up to ``limit``, or -1."""
        return (self.sizes & (2 << limit) - 1).bit_length() - 1

    def smallest(self, limit: int) -> int:
        """The smallest size from ``limit`` on, or -1."""
        above = self.sizes >> limit
        return limit + (above & -above).bit_length() - 1 if above else -1


def _configurations(sizes: list[int], capacity: int, first: int = 0) -> Iterator[tuple[int, ...]]:
    """All ways to fill a sequence with items of these sizes, as places in ``sizes``."""
    for place in range(first, len(sizes)):
        if sizes[place] <= capacity:
            yield (place,)
            for more in _configurations(sizes, capacity - sizes[place], place):
                yield (place, *more)


def cheapest_mix(sizes: list[int], wanted: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each configuration to hold ``wanted`` items of each size in the fewest sequences.

    Solves the linear relaxation with the simplex method and rounds down, so a few items are left.
    """
    ways = list(_configurations(sizes, capacity))
    holds = np.zeros((len(sizes), len(ways)))
    for column, way in enumerate(ways):
        np.add.at(holds[:, column], list(way), 1)
    used = [ways.index((place,)) for place in range(len(sizes))]
    uses = np.array(wanted, float)
    for _ in range(100 * len(sizes)):  # every step has a valid answer, so the limit is safe
        worth = np.linalg.solve(holds[:, used].T, np.ones(len(sizes))) @ holds
        best = int(worth.argmax())
        if worth[best] < 1 + 1e-9:
            break
        change = np.linalg.solve(holds[:, used], holds[:, best])
        limits = np.divide(uses, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        used[int(limits.argmin())] = best
        uses = np.maximum(np.linalg.solve(holds[:, used], wanted), 0)
    return [(ways[column], math.floor(n + 1e-9)) for column, n in zip(used, uses)]


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """``sequence, offset`` of each item, with as few sequences as possible.

    Linear grouping: the large lengths are sorted, dealt into groups of equal number and rounded up
    to the largest of their group. For so few sizes the best mix of configurations is computed.
    Real items then take the places: each the largest that fits the rounded size, and the last of a
    sequence the largest that fits what is really left. All others follow by best fit, longest first.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock, room, opened = Stock(lengths), Stock(), 0
    large = sorted((n for n in lengths if capacity * LARGE < n < capacity), reverse=True)
    # Groups of equally long items share a size.
    wanted: dict[int, int] = {}
    for group in np.array_split(large, GROUPS):
        if len(group):
            wanted[int(group[0])] = wanted.get(int(group[0]), 0) + len(group)
    sizes = list(wanted)
    mix = cheapest_mix(sizes, list(wanted.values()), capacity) if sizes else []

    def put(item: int, size: int, number: int, free: int) -> int:
        sequence[item], offset[item] = number, capacity - free
        return free - size

    for way, times in sorted(mix):
        # A configuration that leaves room for another large item comes from rounding up; best fit
        # knows the real lengths and may fill it.
        if capacity - sum(sizes[place] for place in way) > capacity * LARGE:
            continue
        for _ in range(times):
            free = capacity
            for place in way[:-1]:
                size = stock.largest(sizes[place])
                if size > capacity * LARGE:
                    free = put(stock.take(size), size, opened, free)
            size = stock.largest(min(free, capacity - 1))
            if size > capacity * LARGE:
                free = put(stock.take(size), size, opened, free)
            if free < capacity:
                room.add(free, opened)
                opened += 1
    while (size := stock.largest(capacity)) >= 0:
        item = stock.take(size)
        free = room.smallest(size)
        if free < 0:
            number, free, opened = opened, capacity, opened + 1
        else:
            number = room.take(free)
        room.add(put(item, size, number, free), number)
    return sequence, offset


def _pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """``document, piece, start, length`` of all pieces; only a document's first may be shorter."""
    count = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), count)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
    first = sizes - (count - 1) * capacity
    start = np.where(piece > 0, first[document] + (piece - 1) * capacity, 0)
    return document, piece, start, np.where(piece > 0, capacity, first[document])


def pack(docs: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Each document ends with token ``END``. Only documents longer than a sequence are cut. Returns one
    row per sequence: ``sequence_id``; ``tokens``, its ids as little-endian 32-bit numbers; and
    ``pieces``, an array of ``doc_id, piece, start, length, offset``: which part of which document
    lies where. Null and empty texts hold the end token only. Repeated rows are packed each.

    Documents are dealt by id into parts that fit one task, and each part is packed on its own.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1

    def packed(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={"<|endoftext|>": len(ranks)})
        part = part.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = [np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
               for text in part["text"]]
        document, piece, start, length = _pieces(np.array([len(i) for i in ids], np.int64), capacity)
        sequence, offset = pack_lengths(length.tolist(), capacity)
        order = np.lexsort((offset, sequence))
        tokens = np.concatenate([ids[d][s:s + n] for d, s, n in zip(document[order], start[order], length[order])])
        firsts = np.flatnonzero(np.r_[True, np.diff(sequence[order]) != 0])
        bounds = np.r_[0, np.cumsum(length[order])][np.r_[firsts, len(order)]]
        spans = pa.StructArray.from_arrays(
            [part["doc_id"].combine_chunks().take(pa.array(document[order])), pa.array(piece[order], pa.int32()),
             *(pa.array(column[order]) for column in (start, length, offset))],
            ["doc_id", "piece", "start", "length", "offset"])
        return pa.table({
            "sequence_id": pa.array((key[0].as_py() << 32) + sequence[order][firsts]),
            "tokens": pa.array([tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            "pieces": pa.ListArray.from_arrays(pa.array(np.r_[firsts, len(order)], pa.int32()), spans)})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
            .applyInArrow(packed, f"sequence_id long, tokens binary, pieces array<struct<{PIECE}>>"))


def run_pack(spark: SparkSession, folder: str) -> DataFrame:
    """In which sequence, and where in it, does each piece of each document lie?"""
    tokens = F.substring("tokens", (F.col("offset") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return (pack(read_documents(spark, folder), load_ranks(default_vocabulary()))
            .select("sequence_id", "tokens", F.inline("pieces"))
            .select("doc_id", "piece", "start", "length", F.crc32(tokens).alias("ids_crc32"), "sequence_id", "offset"))
