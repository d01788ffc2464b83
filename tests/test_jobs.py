"""Whole jobs write their model, report and quarantine, and reruns replace them."""

from canopy.plans import reviews, training
from canopy.plans.common import output_path


def test_train_evaluate_writes_model_report_and_quarantine(spark, sf0001):
    first = training.train_evaluate(spark, sf0001).first()
    again = training.train_evaluate(spark, sf0001).first()
    assert first == again
    out = output_path(spark, "train_evaluate")
    nodes = spark.read.parquet(f"{out}/nodes")
    assert sorted(map(tuple, nodes.collect())) == sorted(map(tuple, training.id3_fit(spark, sf0001).collect()))
    report = spark.read.text(f"{out}/report", wholetext=True).collect()
    assert len(report) == 1
    text = report[0]["value"]
    assert text.startswith(f"accuracy:{first['accuracy']} \ntree:") and text.endswith(" \n")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(map(tuple, quarantine.collect())) == sorted(
        map(tuple, reviews.validate_reviews(spark, sf0001).collect())
    )
