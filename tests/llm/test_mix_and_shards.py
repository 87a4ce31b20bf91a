"""Source mixing and resharding against their definitions."""

import random
from collections import Counter, defaultdict

import pytest
from citygrid.llm import mixing, resharding
from citygrid.llm.running import hash_piece, running_total
from pyspark.sql import functions as F


def seat_by_seat(weights, seats):
    held = [0] * len(weights)
    for _ in range(seats if sum(weights) else 0):
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * held[i] + 1), -i))
        held[best] += 1
    return held


@pytest.mark.parametrize("seed", range(20))
def test_apportionment_gives_each_seat_to_the_highest_quotient(seed):
    pick = random.Random(seed)
    weights = [pick.randrange(1, 1000) + pick.random() for _ in range(pick.randrange(1, 12))]
    for seats in (0, 1, 7, 100):
        assert mixing.apportion(weights, seats) == seat_by_seat(weights, seats)


def test_targets_share_by_weight_below_their_caps():
    targets = mixing.capped_targets([10, 1000, 1000], [3, 1, 1])
    assert targets[0] == 30 and targets[1] == targets[2] == pytest.approx(990)
    assert mixing.capped_targets([0, 0], [1, 2]) == [0, 0]


def test_shard_quotas_carry_the_mix():
    plan = mixing.source_plan({"a": 64_000, "b": 64_000}, {"a": 1, "b": 3}, shards=4)
    ends = {row[0]: row[4] for row in plan}
    quotas = {s: [b - a for a, b in zip([0, *e], e)] for s, e in ends.items()}
    assert all(abs(b - 3 * a) <= 4 for a, b in zip(quotas["a"], quotas["b"]))


def test_mix_of_odd_rows_comes_near_its_targets(odd_docs):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    words = Counter(len((r.text or "").split()) for r in odd_docs.collect())
    assert Counter(r["size"] for r in rows) == words
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
    for (size, target), words in taken.items():
        assert abs(words - target) <= mixing.BLOCK_WORDS
    assert sorted(rows, key=str) == sorted(mixing.mix(odd_docs.repartition(5)).collect(), key=str)


def test_unknown_source_is_an_error(odd_docs):
    with pytest.raises(KeyError):
        mixing.mix(odd_docs, {"s0": 1.0})


def test_running_totals_match_a_plain_loop(spark):
    pick = random.Random(4)
    rows = [(pick.randrange(2), pick.getrandbits(64) - (1 << 63), pick.randrange(50)) for _ in range(500)]
    df = (spark.createDataFrame(rows, "g int, k long, v long").withColumn("piece", hash_piece(F.col("k")))
          .withColumn("unsigned", F.col("k").bitwiseXOR(F.lit(-1 << 63))))
    got = running_total(df, "g", "piece", ["unsigned"], "v", "before").collect()
    totals = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.g, r.piece, r.unsigned)):
        assert r.before == totals[r.g]
        totals[r.g] += r.v


@pytest.mark.parametrize("seed", range(20))
def test_transfers_fill_capacities_and_move_the_fewest_bytes(seed):
    pick = random.Random(seed)
    sizes = {i: pick.randrange(1000) for i in range(pick.randrange(1, 8))}
    capacities = resharding.equal_capacities(sum(sizes.values()), pick.randrange(1, 8))
    flows = resharding.solve_transfers(sizes, capacities)
    out, into = Counter(), Counter()
    for old, new, moved in flows:
        out[old] += moved
        into[new] += moved
    assert all(out[i] == s for i, s in sizes.items()) and all(into[i] == c for i, c in enumerate(capacities))
    surplus = sum(max(0, s - dict(enumerate(capacities)).get(i, 0)) for i, s in sizes.items())
    assert sum(m for old, new, m in flows if old != new) == surplus


def test_capacities_must_add_up():
    with pytest.raises(ValueError):
        resharding.solve_transfers({0: 5}, [4])


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("source"))
    rows = resharding.reshard_rows(docs, resharding.shard_of_source(F.col("source"))).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len(r.text) + 1
    assert len(rows) == 2000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 91


def test_resharding_keeps_odd_rows_and_their_columns(odd_docs, no_docs, scratch_dir):
    placed = resharding.reshard_rows(odd_docs, resharding.shard_of_source(F.col("source")), 3).cache()
    kept = [c for c in odd_docs.columns if c != "shard"]
    count = lambda df: Counter(map(tuple, df.select(*kept).collect()))
    assert count(placed) == count(odd_docs)
    for shard in range(3):
        slots = sorted(r.slot for r in placed.filter(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots)))
    written = resharding.rewrite_shards(odd_docs, resharding.shard_of_source(F.col("source")), f"{scratch_dir}/new", 3)
    assert count(written) == count(odd_docs)
    assert resharding.reshard_rows(no_docs, F.lit(0)).count() == 0 and mixing.mix(no_docs).count() == 0
    assert resharding.rewrite_shards(no_docs, F.lit(0), f"{scratch_dir}/none").count() == 0


def test_only_changed_shards_are_written(spark, scratch_dir):
    # Shards 0 and 1 trade, shard 2 is as large as it should be.
    docs = spark.createDataFrame([(i, "x" * 9, 2 if i < 20 else int(i > 50)) for i in range(60)], "doc_id long, text string, held int")
    rows = resharding.rewrite_shards(docs, F.col("held"), f"{scratch_dir}/new", 3)
    assert Counter(r.shard for r in rows.collect()) == {0: 20, 1: 20, 2: 20}
    assert sum(r.old_shard != r.shard for r in rows.collect()) == 11
    assert {r.doc_id for r in rows.collect() if r.shard == 2} == set(range(20))
    assert {r.shard for r in spark.read.parquet(f"{scratch_dir}/new").select("shard").distinct().collect()} == {0, 1}
    slots = sorted((r.shard, r.slot) for r in rows.collect())
    assert slots == [(shard, slot) for shard in range(3) for slot in range(20)]
