"""Text quality by the perplexity of an interpolated modified Kneser-Ney model."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.running import shuffle_files_released
from citygrid.llm.texts import is_fold, read_documents, slices
from citygrid.session import fresh_subdir, materialize

# An n-gram is its last character and, in one long, the ones before: three of 21 bits each.
ORDER = 4
BITS = 21
# Every character of Unicode is a symbol of the model; one more marks the edges of a text.
EDGE = 0x110000
SYMBOLS = EDGE + 1
# Documents share one list of n-grams per so many bytes of text.
PART_BYTES = 16 << 20
SLICE_BYTES = 1 << 20
TRUSTED_SHARE_KEPT = 0.99
# One in so many trusted documents sets the thresholds and is kept out of the model, which would
# otherwise know them too well.
THRESHOLD_FOLDS = 3
# The spread of scores over all languages counts for so many of a language's own.
PRIOR_DOCUMENTS = 100


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and last characters of the n-grams of all texts in a row, and each text's number.

    Edges lead each text, so that each character ends one n-gram, and one more edge closes it.
    """
    pad = ORDER - 1
    points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4") for t in texts.to_pylist()]
    sizes = np.array([len(p) + 1 for p in points], np.int64)
    symbols = np.full(sizes.sum() + pad * len(points), EDGE, np.int64)
    inside = np.ones(len(symbols), bool)
    start = 0
    for p in points:
        symbols[start + pad:start + pad + len(p)] = p
        inside[start:start + pad] = False
        start += len(p) + pad + 1
    ends = np.flatnonzero(inside)
    context = np.zeros(len(ends), np.int64)
    for back in range(pad, 0, -1):
        context = context << BITS | symbols[ends - back]
    return context, symbols[ends].astype(np.int32), sizes


def _listed(key: tuple[pa.Scalar, ...], docs: pa.Table, trained: pa.Table) -> pa.Table:
    """The distinct n-grams of one part's documents, with their number in those of ``trained``."""
    found = [pa.table({"context": pa.array([], pa.int64()), "last": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})]
    for batch in slices(docs.to_batches(), "text", SLICE_BYTES):
        context, last, sizes = _grams(batch["text"])
        known = pc.is_in(batch["doc_id"], value_set=trained["doc_id"].combine_chunks())
        times = np.repeat(known.to_numpy(zero_copy_only=False).astype(np.int64), sizes)
        found.append(_summed(pa.table({"context": context, "last": last, "n": times})))
    grams = _summed(pa.concat_tables(found))
    return grams.append_column("part", pa.array(np.full(len(grams), key[0].as_py(), np.int32)))


def _summed(grams: pa.Table) -> pa.Table:
    return (grams.group_by(["context", "last"], use_threads=False).aggregate([("n", "sum")])
            .select(["context", "last", "n_sum"]).rename_columns(["context", "last", "n"]))


def kneser_ney(counts: DataFrame, order: int = ORDER, symbols: int = SYMBOLS) -> DataFrame:
    """``context, last, prob`` of an interpolated modified Kneser-Ney model from n-gram counts.

    ``counts`` holds ``context, last, n`` once per n-gram: those of the training text and, with
    ``n = 0``, any others whose probability is asked for. Lower orders use continuation counts (in
    how many contexts an n-gram occurs); each order has three discounts, for counts of one, two and
    more, and hands what they free to the next lower order, down to a uniform distribution.
    """
    counts = materialize(counts.select("context", "last", "n"))
    seen = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(1, k) for k in seen)
    share = n1 / (n1 + 2 * n2)
    discounts = np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3],
                        [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
    taken = F.get(F.array(*(F.lit(float(d)) for d in discounts)), F.least("n", F.lit(3)).cast("int"))
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum(taken).alias("freed"))
    used = (counts.join(contexts, "context")
            .withColumn("own", F.when(F.col("total") > 0, (F.col("n") - taken) / F.col("total")).otherwise(0.0))
            .withColumn("freed", F.when(F.col("total") > 0, F.col("freed") / F.col("total")).otherwise(1.0)))
    if order == 1:
        return used.select("context", "last", (F.col("own") + F.col("freed") / symbols).alias("prob"))
    shorter = F.col("context").bitwiseAND(F.lit((1 << BITS * (order - 2)) - 1))
    lower = kneser_ney(counts.groupBy(shorter.alias("context"), "last").agg(F.count_if(F.col("n") > 0).alias("n")),
                       order - 1, symbols).withColumnsRenamed({"context": "shorter", "prob": "lower"})
    return (used.withColumn("shorter", shorter).join(lower, ["shorter", "last"])
            .select("context", "last", (F.col("own") + F.col("freed") * F.col("lower")).alias("prob")))


def _scored(docs: pa.Table, grams: pa.Table) -> pa.Table:
    """Mean negative log probability per character, the closing edge included, of one part's texts."""
    contexts = pc.unique(grams["context"])
    pairs = lambda context, last: pa.array(
        pc.index_in(context, value_set=contexts).to_numpy().astype(np.int64) << BITS | last)
    known = pairs(grams["context"].combine_chunks(), grams["last"].to_numpy())
    log_prob = grams["log_prob"].to_numpy()
    found = [pa.table({"doc_id": pa.array([], pa.int64()), "lang": pa.array([], pa.string()),
                       "log_perplexity": pa.array([], pa.float64())})]
    for batch in slices(docs.to_batches(), "text", SLICE_BYTES):
        context, last, sizes = _grams(batch["text"])
        scores = log_prob[pc.index_in(pairs(pa.array(context), last), value_set=known).to_numpy()]
        empty = pc.equal(pc.fill_null(pc.binary_length(batch["text"]), 0), 0).to_numpy(zero_copy_only=False)
        means = -np.add.reduceat(scores, np.cumsum(sizes) - sizes, dtype=np.float64) / sizes
        found.append(pa.table({"doc_id": batch["doc_id"], "lang": batch["lang"],
                               "log_perplexity": pa.array(means, mask=empty)}))
    return pa.concat_tables(found)


def score(docs: DataFrame, trained: DataFrame) -> DataFrame:
    """``doc_id, lang, log_perplexity`` per row; null for a text that is null or empty.

    The model learns from the documents whose ids are in ``trained``. It has no size limit, so no
    task holds it: documents are dealt into parts by id, each part lists its distinct n-grams once,
    these are joined with the counts, and each part gets back the probabilities of its own list.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1

    def part(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    kept = (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
            .withColumn("part", part(F.coalesce("doc_id", F.xxhash64("text")))))
    ids = trained.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct()
    stored = fresh_subdir(spark, "text-grams")
    with shuffle_files_released(spark):
        (kept.drop("lang").groupBy("part")
         .cogroup(ids.withColumn("part", part(F.col("doc_id"))).groupBy("part"))
         .applyInArrow(_listed, "context long, last int, n long, part int").write.parquet(stored))
    grams = spark.read.parquet(stored)
    model = kneser_ney(grams.groupBy("context", "last").agg(F.sum("n").alias("n")))
    asked = (grams.join(model, ["context", "last"])
             .select("part", "context", "last", F.log("prob").cast("float").alias("log_prob")))
    return (kept.groupBy("part").cogroup(asked.groupBy("part"))
            .applyInArrow(_scored, "doc_id long, lang string, log_perplexity double"))


def classify(docs: DataFrame, labels: DataFrame, share_kept: float = TRUSTED_SHARE_KEPT) -> DataFrame:
    """Judge every document by how well a model of trusted text predicts it.

    Trusted text is that of documents labelled ``quality = 1`` and ``toxic = 0``: two thirds train
    the model, the others set the thresholds. A document is kept when its perplexity is within the
    ``share_kept`` quantile of the latter in its language. The fewer of them a language has, the
    more that limit leans on its median and the distance from the median to the limit over all
    languages. A null language, or one without any of them, takes the quantile over all.
    Returns ``doc_id, lang, log_perplexity, threshold, keep`` per row of ``docs``. Null and empty
    texts have no perplexity and are not kept. Without any trusted text nothing can be judged and
    every text that is not empty is kept.
    """
    good = labels.filter("quality = 1 and toxic = 0").select("doc_id").distinct()
    measured = is_fold(F.col("doc_id"), THRESHOLD_FOLDS)
    scores = materialize(score(docs, good.filter(~measured)))
    trusted = scores.join(good.filter(measured), "doc_id", "left_semi").filter("log_perplexity is not null")

    def quantile(score: Column, share: float) -> Column:
        return F.percentile_approx(score, share, 10_000)

    value = F.col("log_perplexity")
    overall = trusted.agg(quantile(value, share_kept).alias("limit")).first()["limit"]
    own = materialize(trusted.filter("lang is not null").groupBy("lang").agg(
        quantile(value, 0.5).alias("middle"), quantile(value, share_kept).alias("limit"), F.count("*").alias("n")))
    spread = trusted.join(own, "lang").agg(quantile(value - F.col("middle"), share_kept).alias("limit")).first()["limit"]
    expected = F.col("middle") + F.lit(spread).cast("double")
    by_language = own.select("lang", ((F.col("n") * F.col("limit") + PRIOR_DOCUMENTS * expected)
                                      / (F.col("n") + PRIOR_DOCUMENTS)).alias("threshold"))
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"), F.lit(float("inf")))
    return (scores.join(by_language, "lang", "left")
            .select("doc_id", "lang", "log_perplexity", threshold.alias("threshold"))
            .withColumn("keep", F.coalesce(F.col("log_perplexity") <= F.col("threshold"), F.lit(False))))


def run_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like the text that people have judged to be good?"""
    return classify(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
