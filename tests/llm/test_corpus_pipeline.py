"""The stages of the pipeline on the test tables and on odd rows."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_keeps_clean_documents_once_and_shards_them(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) < set(kept.columns)
    assert kept.select("doc_id").distinct().count() > 0.5 * docs.count()
    trusted = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1 and toxic = 0")
    read_well = corpus_pipeline.drop_poor_text(spark, docs, sf001).join(trusted, "doc_id").count()
    assert read_well >= 0.95 * docs.join(trusted, "doc_id").count()
    assert kept.groupBy("shard").agg((F.max("slot") + 1 - F.count("*")).alias("gap")).filter("gap <> 0").count() == 0


def test_stages_take_odd_rows_and_empty_tables(spark, odd):
    for docs in (spark.read.parquet(f"{odd}/documents.parquet"),
                 spark.read.parquet(f"{odd}/documents.parquet").limit(0)):
        columns = docs.columns
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES, start=1):
            out = stage(spark, docs, odd)
            assert number == len(corpus_pipeline.STAGES) or out.columns == columns
            out.count()
