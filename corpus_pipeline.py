"""From crawled documents to a training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of the session, the documents that its predecessor kept, and the folder
of the other tables. Stages decide by ``doc_id``: rows that share an id stay or go together, and a
row without an id passes the filters, since no decision can name it, but does not enter the mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.decontamination import contaminated
from citygrid.llm.mixing import mix
from citygrid.llm.quality import classify
from citygrid.llm.resharding import reshard_rows, shard_of_source
from citygrid.llm.simhash import near_duplicates
from citygrid.llm.texts import read_documents
from citygrid.session import fresh_subdir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``, which may grow with the corpus: always a merge join."""
    return docs.join(ids.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that read like trusted text."""
    verdicts = classify(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, verdicts.filter(~F.col("keep")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it."""
    groups = near_duplicates(docs)
    return _without(docs, groups.filter("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark question."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their weights: a document occurs as often as the mix takes its words.

    Documents stay whole, so the one at a source's cut counts when at least half of it is taken.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (mix(docs).filter("taken > 0").select("doc_id", times.alias("_times"))
             .groupBy("doc_id").agg(F.max("_times").alias("_times")).filter("_times > 0"))
    return (docs.join(taken, "doc_id").withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))


def shard_evenly(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Even out the shards, which hold whole sources so far, with the fewest bytes moved."""
    return reshard_rows(docs, shard_of_source(F.col("source")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_evenly),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored in the shared folder."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        path = fresh_subdir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
