"""Mix sources to target weights in blocks of equal size, apportioned by Sainte-Laguë."""

from __future__ import annotations

import heapq
import math
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.llm.running import hash_piece, running_total
from citygrid.llm.texts import read_documents, word_count
from citygrid.session import materialize

BLOCK_WORDS = 64
MAX_REPEATS = 3
SHARDS = 16
SEED = 17
# A mix is set source by source, so its plan is small; more sources than this is an error.
MAX_SOURCES = 100_000


def apportion(weights: list[float], seats: int) -> list[int]:
    """Deal ``seats`` to weights by the Sainte-Laguë method: each seat goes to the highest
    quotient weight / (2 * seats held + 1), ties to the earlier weight.

    Starts from the rounded shares, which are themselves such an allocation for a nearby number
    of seats, and then adds or takes back single seats, so the work does not grow with ``seats``.
    """
    total = sum(weights)
    if not total:
        return [0] * len(weights)
    held = [math.floor(seats * w / total + 0.5) for w in weights]
    missing = seats - sum(held)
    if missing > 0:
        best = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(weights, held))]
        heapq.heapify(best)
        for _ in range(missing):
            i = best[0][1]
            held[i] += 1
            heapq.heapreplace(best, (-weights[i] / (2 * held[i] + 1), i))
    elif missing < 0:
        worst = [(weights[i] / (2 * h - 1), -i) for i, h in enumerate(held) if h]
        heapq.heapify(worst)
        for _ in range(-missing):
            i = -heapq.heappop(worst)[1]
            held[i] -= 1
            if held[i]:
                heapq.heappush(worst, (weights[i] / (2 * held[i] - 1), -i))
    return held


def capped_targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by ``weights``, no target above ``max_repeats`` times its size.

    What a cap cuts off is shared again by weight among the sources below theirs, until none is above.
    """
    targets: list[float] = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), list(range(len(sizes)))
    while open_sources:
        per_weight = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if per_weight * weights[i] > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else per_weight * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def source_plan(sizes: dict[str | None, int], weights: dict[str | None, float], shards: int = SHARDS,
                block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> list[tuple]:
    """Per source: ``source, source_size, target, wanted, shard_ends``.

    The mix has as many equal blocks as the targets fill. For the first one, two, .. ``shards``
    shares of those blocks, seats are apportioned by target; since the method never takes a seat
    back as the house grows, the steps are each shard's integer quotas and every shard carries
    the mix. ``shard_ends`` counts a source's blocks up to the end of each shard and ``wanted``
    the words in all of them.
    """
    names = list(sizes)
    targets = capped_targets([sizes[s] for s in names], [weights[s] for s in names], max_repeats)
    blocks = round(sum(targets) / block_words)
    ends = zip(*(apportion(targets, blocks * (k + 1) // shards) for k in range(shards)))
    return [(s, sizes[s], t, min(e[-1] * block_words, max_repeats * sizes[s]), list(e))
            for s, t, e in zip(names, targets, ends)]


def cyclic_weights(sources: list[str | None], steps: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, .. to the sources in code-point order, the null source last."""
    return dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle(steps)))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, shards: int = SHARDS,
        block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes from each document.

    A source's documents stand in an order set by ``seed`` and the document's id, and that line of
    words is cut into blocks of ``block_words``. The source's quota of blocks is taken from the
    front, starting over at most ``max_repeats`` times, so the choice is random but the same in
    every run, and only the document at the cut is taken in part. Returns per row ``doc_id,
    size`` (words), ``source_size, target, taken`` and ``shard``, the output shard of the block in
    which the document first starts (null when nothing is taken). Null and empty texts have size
    zero. Sources missing from ``weights`` are an error; without ``weights`` see
    :func:`cyclic_weights`.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                    word_count(F.col("text")).alias("size"))
                        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size")))
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    sizes = {r["source"]: r["size"] for r in sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))}
    plan = source_plan(sizes, weights or cyclic_weights(list(sizes)), shards, block_words, max_repeats)
    schema = T.StructType([
        T.StructField("number", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
        T.StructField("wanted", T.LongType()), T.StructField("shard_ends", T.ArrayType(T.LongType()))])
    table = F.broadcast(spark.createDataFrame([(i, *row) for i, row in enumerate(plan)], schema))
    numbered = (sized.join(table.select("number", "name"), F.col("source").eqNullSafe(F.col("name")))
                .select("doc_id", "size", "key", "number", hash_piece(F.col("key")).alias("piece")))
    placed = running_total(numbered, "number", "piece", ["key", "doc_id"], "size", "start").join(table, "number")
    rounds = F.when(F.col("source_size") > 0, F.expr("wanted div source_size")).otherwise(F.lit(0))
    last = F.when(F.col("source_size") > 0, F.expr("wanted % source_size")).otherwise(F.lit(0))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last - F.col("start")))
    shard = F.size(F.filter("shard_ends", lambda end: end <= F.floor(F.col("start") / block_words)))
    return (placed.withColumn("taken", taken.cast("long"))
            .select("doc_id", "size", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0, F.least(shard, F.lit(shards - 1))).alias("shard")))


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix of sources by weight?"""
    return mix(read_documents(spark, folder))
