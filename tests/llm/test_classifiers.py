import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canopy.llm import jobs, quality_model, toxicity
from canopy.llm.samples import labelled_texts


@pytest.mark.parametrize(
    ("job", "target", "least"), [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.93)]
)
def test_accuracy_on_held_out_documents(spark, job, target, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = job(spark, folder).join(labels, "doc_id").where("held_out")
    right, share, n = out.agg(
        F.avg((F.col("predicted") == F.col(target)).cast("int")), F.avg(target), F.count("*")
    ).first()
    assert n > 500
    assert right > max(least, share, 1 - share)


@pytest.mark.parametrize("model", [quality_model, toxicity])
def test_odd_texts_and_one_class(spark, model):
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "é" * 200_000, 5), (None, "a b c", 5), (1, None, 5)], "doc_id long, text string, score int"
    )
    fitted = model.fit(["some text", "more text here"], [1, 1], 0.9)
    out = model.scored(docs, fitted)
    assert sorted(out.columns) == ["doc_id", "score", "text"]
    assert all(0 <= r.score <= 1 for r in out.collect()) and out.count() == 5
    empty = model.fit([], [], 0.5)
    assert model.scored(docs.limit(0), empty).count() == 0


def test_sample_leaves_out_other_ids_and_conflicts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)] + [(50, None)], "doc_id long, text string")
    labels = [(i, i % 2) for i in range(40)] + [(3, 0), (50, 1), (None, 1), (4, None)]
    known = spark.createDataFrame(labels, "doc_id long, good int")
    texts, marks, share = labelled_texts(docs, known, "good", F.col("doc_id") != 7, 100)
    assert sorted(texts) == sorted(f"text {i}" for i in range(40) if i not in (3, 7))
    assert all(int(t.split()[1]) % 2 == m for t, m in zip(texts, marks)) and 0.4 < share < 0.6


def test_words_with_the_same_beginning_are_told_apart(spark):
    """The texts are made up for the test."""
    words = {"idiot": 1, "idiom": 0, "loser": 1, "lose": 0}
    texts = [(f"number {i} {word} again", toxic) for i in range(100) for word, toxic in words.items()]
    model = toxicity.fit(*map(list, zip(*texts)), 0.5)
    scores = toxicity.scored(spark.createDataFrame([(f"one {w} more",) for w in words], "text string"), model).collect()
    assert {r.text.split()[1]: int(r.score >= toxicity.THRESHOLD) for r in scores} == words


def test_padding_keeps_rows_apart():
    ids, starts = toxicity._buckets(pa.array(["a b", None, "c"]))
    assert starts.tolist() == [0, 4, 6] and len(ids) == 9
    assert (ids == toxicity.BUCKETS).sum() == 6
