"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.components import connected_components
from citygrid.llm.texts import read_documents, slices
from citygrid.session import materialize

BYTES = 8
# Posting lists longer than this are indexed again by half bytes.
LONG_POSTING = 1000
SHINGLES_AT_ONCE = 1 << 16
HASH_SEED = 42


def simhash(text: str | None, width: int = 3) -> int:
    """The 64-bit SimHash of a text's ``width``-word shingles, repeats included.

    Words are lower-cased (A-Z) runs of non-space characters. A bit is set when more than half of
    the shingles' XXH64 values have it. A text with fewer words is one shingle; without any, zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, count - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            prints = np.array([simhash(t.as_py(), width) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))],
                                  ["doc_id", "fingerprint"])

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return kept.mapInArrow(hashed, "doc_id long, fingerprint long")


def _masks(choices: Iterable[Iterable[int]]) -> list[int]:
    """Choices of bit groups as signed 64-bit masks."""
    masks = [sum(chosen) for chosen in choices]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _choices_avoiding(units: list[int], kept: int, differing: int) -> list[set[int]]:
    """A few choices of ``kept`` of the bit groups ``units``: whichever ``differing`` groups are
    picked, one choice has none of them. Each step takes the choice that settles most open cases."""
    choices = [set(chosen) for chosen in combinations(units, kept)]
    cases = [set(picked) for picked in combinations(units, differing)]
    found = []
    while cases:
        found.append(max(choices, key=lambda chosen: sum(map(chosen.isdisjoint, cases))))
        cases = [picked for picked in cases if not found[-1].isdisjoint(picked)]
    return found


def _postings(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask: the masked bits are the key of a posting list."""
    mask = F.explode(F.array(*map(F.lit, masks))).alias("mask")
    return (prints.select("fingerprint", "first_id", mask)
            .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def _shared_bytes(differing: Column) -> Column:
    """How many of the eight byte positions two fingerprints share, from their XOR."""
    return reduce(lambda a, b: a + b, [
        (differing.bitwiseAND(F.lit(m)) == 0).cast("int") for m in _masks([0xFF << 8 * i] for i in range(BYTES))])


def _pairs(postings: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    """Fingerprints that meet in a posting list, share enough bytes and differ in few bits."""
    a, b = postings.alias("a"), postings.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    same_list = reduce(and_, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys])
    return (a.join(b, same_list & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (_shared_bytes(differing) >= BYTES - max_bits)
                   & (F.bit_count(differing) <= max_bits))
            .select(F.col("a.first_id").alias("a"), F.col("b.first_id").alias("b")))


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a, b`` of ``first_id`` whose ``fingerprint`` values differ in at most ``max_bits``.

    ``prints`` holds each fingerprint once. Two fingerprints within ``max_bits`` share at least
    ``8 - max_bits`` of their eight positional bytes. Posting lists are keyed by sets of one byte
    fewer, chosen so that some set avoids the differing bytes wherever they are: a pair must meet in
    one. For three bits, 14 of the 70 sets of four bytes are enough. Pairs that meet have their
    shared bytes tallied, those below the guaranteed minimum are dropped, and the rest are verified
    bit by bit.

    A list of more than ``LONG_POSTING`` fingerprints, such as a large family of near copies, is
    split again by sets of the half bytes still free, again exact by the same count. What then
    meets differs in a bounded number of bit places, so lists stay short however large the family.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5")
    byte_masks = _masks(_choices_avoiding([0xFF << 8 * i for i in range(BYTES)], BYTES - 1 - max_bits, max_bits))
    keys = ["mask", "part"]
    postings = _postings(prints, byte_masks)
    long_lists = materialize(postings.groupBy(*keys).count().filter(F.col("count") > LONG_POSTING)
                             .select(*keys))
    if long_lists.isEmpty():
        return _pairs(postings, keys, max_bits).distinct()
    half_masks = _masks(combinations([0xF << 4 * i for i in range(2 * BYTES)], 2 * BYTES - max_bits))
    crowded = (postings.join(long_lists, keys, "left_semi")
               .select("fingerprint", "first_id").distinct())
    short = postings.join(long_lists, keys, "left_anti")
    return (_pairs(short, keys, max_bits)
            .union(_pairs(_postings(crowded, half_masks), keys, max_bits)).distinct())


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over such links, the document's own included.
    Texts without words share fingerprint zero and are linked like any others. A row without an
    id links nothing; it gets the component of its fingerprint, or null when no row with an id
    has it. Only distinct fingerprints are compared, so exact copies cost one row each.
    """
    prints = materialize(fingerprints(docs, width))
    distinct = materialize(prints.filter("doc_id is not null").groupBy("fingerprint")
                           .agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(distinct, max_bits))
    labelled = (distinct.join(components, F.col("first_id") == F.col("node"), "left")
                .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(labelled, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_duplicates(read_documents(spark, folder))
