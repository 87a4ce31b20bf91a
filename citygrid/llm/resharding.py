"""Move a sharded corpus to new shard sizes with the fewest bytes moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygrid.llm.running import hash_piece, running_total
from citygrid.llm.texts import read_documents
from citygrid.session import fresh_subdir, materialize

SHARDS = 16
SHARDS_BEFORE = 12
# Parts of one size class, see ``_piece``.
CLASS_PARTS = 128
KEYS = ["doc_id", "size", "text_crc32"]
# The order of an old shard's documents, which the cuts follow.
ORDER = ["piece", "key", *KEYS]


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def solve_transfers(sizes: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int]]:
    """The cheapest flow ``(old shard, new shard, bytes)`` from shard sizes to capacities.

    Bytes that stay under their shard's number cost nothing and every other byte costs the same,
    whichever shard takes it. A shard must lose what exceeds its capacity, and a flow that moves
    only those bytes, from any surplus to any free capacity, costs no more than that bound. So
    the optimum needs no search: keep what fits, then match surplus with free capacity in order.
    The capacities must add up to the sizes.
    """
    if sum(sizes.values()) != sum(capacities):
        raise ValueError("capacities must add up to the shards' sizes")
    flows, free = [], dict(enumerate(capacities))
    surplus = {}
    for old, size in sorted(sizes.items()):
        stays = min(size, free.get(old, 0))
        if stays:
            flows.append((old, old, stays))
            free[old] -= stays
        surplus[old] = size - stays
    takers = iter([new for new, room in free.items() if room])
    new = next(takers, None)
    for old, left in surplus.items():
        while left:
            moved = min(left, free[new])
            flows.append((old, new, moved))
            left -= moved
            free[new] -= moved
            if not free[new]:
                new = next(takers, None)
    return flows


def _piece(size: Column, key: Column) -> Column:
    """Part of a shard's order: large documents first, so that cuts fall between small ones."""
    size_class = 64 - F.length(F.bin(size))
    return (size_class * CLASS_PARTS + F.shiftrightunsigned(key, 57)).cast("int")


def _keyed(docs: DataFrame, old_shard: Column, *columns: Column) -> DataFrame:
    """``columns`` beside ``old_shard`` and ``ORDER``: rows equal in these are copies of one document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(*columns, F.col("doc_id").cast("long").alias("doc_id"),
                        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
            .withColumn("key", F.xxhash64(*KEYS)).withColumn("piece", _piece(F.col("size"), F.col("key"))))


def place(docs: DataFrame, old_shard: Column, shards: int = SHARDS) -> DataFrame:
    """Give every document one of ``shards`` shards of nearly equal bytes, moving the fewest.

    ``old_shard`` is the number of the shard that holds a row now. Each old shard's documents stand
    in a fixed order; the flows of :func:`solve_transfers` cut that order into blocks, and a
    document follows the block that holds its middle byte. Returns one stored row per distinct
    document, without its text: ``doc_id, size`` (UTF-8 bytes of the text and one separator),
    ``text_crc32, key, piece, old_shard, copies, shard``. A null text counts as empty, a null old
    shard as shard zero.
    """
    rows = materialize(_keyed(docs, old_shard).groupBy(*ORDER, "old_shard").agg(F.count("*").alias("copies"))
                       .withColumn("bytes", F.col("size") * F.col("copies")))
    sizes = {r["old_shard"]: r["bytes"] for r in rows.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    cuts: dict[int, tuple[list[int], list[int]]] = {old: ([], []) for old in sizes}
    for old, new, moved in solve_transfers(sizes, equal_capacities(sum(sizes.values()), shards)):
        ends, takers = cuts[old]
        ends.append((ends[-1] if ends else 0) + moved)
        takers.append(new)
    schema = T.StructType([T.StructField("old_shard", T.IntegerType()), T.StructField("ends", T.ArrayType(T.LongType())),
                           T.StructField("takers", T.ArrayType(T.IntegerType()))])
    table = F.broadcast(docs.sparkSession.createDataFrame([(old, *cut) for old, cut in cuts.items()], schema))
    middle = F.col("start") + F.expr("bytes div 2")
    block = F.size(F.filter("ends", lambda end: end <= middle))
    return materialize(running_total(rows, "old_shard", "piece", ORDER, "bytes", "start").join(table, "old_shard")
                       .select(*ORDER, "old_shard", "copies", F.get("takers", block).alias("shard")))


def _lay_out(docs: DataFrame, old_shard: Column, placed: DataFrame) -> DataFrame:
    """The rows of ``docs``, led by ``old_shard, shard, slot``, as :func:`place` has placed them.

    A row finds its shard from the first document of each block of its old shard, and its slot
    from the number of rows in the parts of the shard before its own. Both tables are bounded by
    the number of shards and sent to every task, so texts are shuffled once, into the order in
    which they are written.
    """
    order = F.struct(*ORDER)
    blocks = (placed.groupBy("old_shard", "shard").agg(F.min(order).alias("first"))
              .groupBy("old_shard").agg(F.array_sort(F.collect_list(F.struct("first", "shard"))).alias("blocks")))
    part = hash_piece(F.col("key")).alias("part")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("shard", part).agg(F.sum("copies").alias("rows"))
             .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    shard = F.element_at(F.filter("blocks", lambda block: block["first"] <= order), -1)["shard"]
    rows = (_keyed(docs, old_shard, F.struct("*").alias("row")).join(F.broadcast(blocks), "old_shard")
            .select("row", *ORDER, "old_shard", shard.alias("shard"), part)
            .join(F.broadcast(parts), ["shard", "part"]).repartitionByRange("shard", "part"))
    within = Window.partitionBy("shard", "part").orderBy("key", *KEYS, "old_shard")
    return (rows.withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
            .select("old_shard", "shard", "slot",
                    *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("old_shard", "shard", "slot"))))


def reshard_rows(docs: DataFrame, old_shard: Column, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` with all their columns, led by ``old_shard, shard, slot``.

    A shard's slots run from zero without gaps. Columns of ``docs`` that have one of these names
    are left out.
    """
    return _lay_out(docs, old_shard, place(docs, old_shard, shards))


def shard_of_source(source: Column, shards: int = SHARDS_BEFORE) -> Column:
    """The layout of a crawl as it lands: all documents of a source in the shard of its hash."""
    return F.pmod(F.xxhash64(source), F.lit(shards))


def rewrite_shards(docs: DataFrame, old_shard: Column, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write the shards whose rows change, and only those, to ``folder``; return the new layout.

    Each changed shard becomes one Parquet folder ``shard=N`` in slot order. Shards that neither
    give nor take keep their present files. The result has the rows of :func:`reshard_rows`, read
    from the written files and, for unchanged shards, from ``docs``.
    """
    placed = place(docs, old_shard, shards)
    moves = {(r["old_shard"], r["shard"]) for r in placed.select("old_shard", "shard").distinct().collect()}
    changed = {shard for old, new in moves if old != new for shard in (old, new)}
    rows = _lay_out(docs, old_shard, placed)
    rows.filter(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    if {new for _, new in moves} <= changed:
        return written
    return written.union(rows.filter(~F.col("shard").isin(changed)))


def run_reshard(spark: SparkSession, folder: str) -> DataFrame:
    """Even out a corpus sharded by source: write its changed shards and tell where each document is."""
    rows = rewrite_shards(read_documents(spark, folder), shard_of_source(F.col("source")), fresh_subdir(spark, "shards"))
    return (_keyed(rows, F.col("old_shard"), F.col("shard"), F.col("slot"))
            .select(*KEYS, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
                    "old_shard"))
