import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0 < docs.count() < n
    assert docs.where(F.col("text").contains("@mail")).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_stages_leave_columns_named_like_their_results_alone(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(50)
    names = ["n_words", "kept", "spans", "n_removed", "symbols"]
    docs = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        rows = docs.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name
