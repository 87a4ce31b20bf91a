"""Write a tokenised corpus in training order, as shards of fixed-size records."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.llm.running import shuffle_files_released
from citygrid.llm.texts import read_documents, slices
from citygrid.session import fresh_subdir

# How the byte-pair vocabulary expects a text to be cut before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
# The shards are written in so many passes; each keeps its share of the corpus in shuffle files.
PASSES = 2
KEY = 20_240_229
ROUNDS = 4
TOKEN = np.dtype("<u2")
# Spark's text writer ends each record with this; it takes the place of one more token.
RECORD_END = "\n\n"


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def feistel(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. size - 1, chosen by ``key``, applied to ``index``.

    A balanced Feistel network permutes the smallest range of 4**k numbers that holds ``size``;
    a result outside 0 .. size - 1 is permuted again until it falls inside (cycle walking).
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64(xxhash.xxh64_intdigest(bytes([r]), key)) for r in range(ROUNDS)]

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << half | right

    slot = permute(index.astype(np.uint64))
    while (outside := slot >= size).any():
        slot[outside] = permute(slot[outside])
    return slot.astype(np.int64)


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise the texts and pack them into sequences of ``length`` tokens.

    Every document ends with an end token. Documents follow each other without gaps within one
    input partition, whose last sequence is filled up with end tokens. Null texts hold no document.
    Returns ``part, place, tokens``: the partition, the place in it, and 16-bit little-endian ids.
    """
    end = len(ranks)
    if end > np.iinfo(TOKEN).max:
        raise ValueError("token ids must fit 16 bits")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        part, place = TaskContext.get().partitionId(), 0
        rest = np.zeros(0, TOKEN)

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            records = [r.tobytes() for r in tokens.reshape(-1, length)]
            place += len(records)
            return pa.record_batch([pa.array([part] * len(records), pa.int32()),
                                    pa.array(range(place - len(records), place), pa.int64()),
                                    pa.array(records, pa.binary())], ["part", "place", "tokens"])

        for batch in slices(batches, "text", 4 << 20):
            ids = [np.array([*encoding.encode_ordinary(t), end], TOKEN) for t in batch["text"].drop_null().to_pylist()]
            stream = np.concatenate([rest, *ids])
            whole = len(stream) // length * length
            rest = stream[whole:]
            yield rows(stream[:whole])
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end, TOKEN)))

    return docs.select(F.col("text").cast("string")).mapInArrow(packed, "part int, place long, tokens binary")


def write_training_order(docs: DataFrame, folder: str, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> int:
    """Write all sequences under ``folder/shards`` in an order chosen by ``key``; return their number.

    The packed sequences are stored once under ``folder/packed`` and numbered. A keyed permutation
    gives each a slot in 0 .. n - 1. Slot s is record s % shard_sequences of the file in
    ``shard=<s // shard_sequences>``, and every record takes ``record_bytes(length)`` bytes, so a
    reader goes through the files in sequence and finds the place to resume by arithmetic.
    The shards are written in ``PASSES`` ranges, and the shuffle files of one range are gone before
    the next begins.
    """
    spark = docs.sparkSession
    packed_path = f"{folder}/packed"
    pack(docs, ranks, length).write.option("compression", "zstd").parquet(packed_path)
    packed = spark.read.parquet(packed_path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (packed.groupBy("part").agg(F.count("*").alias("n"))  # one row per input partition
             .select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    total = packed.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(feistel(index.to_numpy(), total, key))

    placed = (packed.join(F.broadcast(parts), "part")
              .select(slot(F.col("first") + F.col("place")).alias("slot"), "tokens")
              .withColumn("shard", F.expr(f"slot div {shard_sequences}")))
    shards = max(1, -(-total // shard_sequences))
    with shuffle_files_released(spark):
        for range_number in range(PASSES):
            (placed.filter(F.expr(f"shard * {PASSES} div {shards} = {range_number}"))
             .repartition("shard").sortWithinPartitions("shard", "slot")
             .select("shard", F.col("tokens").cast("string").alias("value"))
             .write.mode("append").partitionBy("shard").option("lineSep", RECORD_END).text(f"{folder}/shards"))
    return total


def record_bytes(length: int = SEQUENCE_TOKENS) -> int:
    return length * TOKEN.itemsize + len(RECORD_END)


def read_training_order(spark: SparkSession, folder: str, length: int = SEQUENCE_TOKENS,
                        shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot, shard, record, tokens`` of every sequence under ``folder/shards``."""
    size = record_bytes(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                data = content.as_buffer()
                records = [data[at:at + size - len(RECORD_END)].to_pybytes() for at in range(0, data.size, size)]
                places = np.arange(len(records))
                yield pa.record_batch([pa.array(shard * shard_sequences + places), pa.array(np.full(len(records), shard)),
                                       pa.array(places), pa.array(records, pa.binary())],
                                      ["slot", "shard", "record", "tokens"])

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
             .load(f"{folder}/shards"))
    return (files.select(F.regexp_extract("path", r"shard=(\d+)", 1).try_cast("long").alias("shard"), "content")
            .filter("shard is not null").mapInArrow(cut, "slot long, shard long, record long, tokens binary"))


def run_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the corpus in training order and list every sequence with its checksum."""
    target = fresh_subdir(spark, "training-order")
    write_training_order(read_documents(spark, folder), target, load_ranks(default_vocabulary()))
    return (read_training_order(spark, target)
            .select("slot", "shard", "record", F.crc32("tokens").alias("tokens_crc32")))
