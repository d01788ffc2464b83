"""Physical plans: one pruned scan for training, no Python UDFs, broadcast routing."""

import contextlib
import io

from canopy.operators import features as feat
from canopy.plans import reviews, training
from canopy.sources.tables import read_reviews


def _plan(df) -> str:
    """The physical plan text, as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_training_counts_scan_the_feed_once_with_pruned_columns(spark, sf001):
    counts = training.split_counts(feat.parse_reviews(read_reviews(spark, sf001)))
    plan = _plan(counts)
    assert plan.count("FileScan parquet") == 1
    assert "review_headline" not in plan and "product_title" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gain_queries_stay_in_the_jvm(spark, sf001):
    for q in (reviews.information_gain, reviews.gain_ranking, reviews.entropy, reviews.profile_reviews):
        plan = _plan(q(spark, sf001))
        assert "Python" not in plan, q.__name__
