"""Jobs that learn from what reviews say and from their exact ratings and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import (
    HELPFUL,
    LENGTH_CUTOFF,
    NOT_HELPFUL,
    STAR_CUTOFF,
    is_train_key,
    parse_int,
    utf16_length,
)
from canopy.operators import evaluation as ev
from canopy.operators import features as feat
from canopy.operators.cuts import best_cuts
from canopy.operators.stats import JOINT, SHANNON
from canopy.operators.text import fit_words, score_words, word_gains
from canopy.plans.common import output_path, write_table
from canopy.sources.tables import read_reviews

LABELS = (HELPFUL, NOT_HELPFUL)
FIXED_CUTS = {"star_rating": STAR_CUTOFF, "review_length": LENGTH_CUTOFF}


def best_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating and length cuts that tell most about helpfulness, beside the fixed ones."""
    parsed = feat.with_parse_status(read_reviews(spark, data_dir)).where(F.col("_reason").isNull())
    values = parsed.select(
        parse_int("star_rating").alias("star_rating"),
        utf16_length("review_body").alias("review_length"),
        (parse_int("helpful_votes") > 0).alias("positive"),
    )
    pairs = values.groupBy("star_rating", "review_length").agg(F.count("*").alias("n"), F.count_if("positive").alias("positive"))
    counts = (
        pairs.unpivot(["n", "positive"], list(FIXED_CUTS), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    )
    found = best_cuts(counts, FIXED_CUTS, {"reference": JOINT, "textbook": SHANNON})
    return found.withColumnsRenamed({"fixed_cut": "reference_cut", "fixed_gain": "reference_gain"})


def helpful_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the presence of each word tells about a review's helpfulness."""
    rows = feat.parse_reviews(read_reviews(spark, data_dir), ["review_body"])
    found = word_gains(rows, "review_body", F.col(feat.TARGET) == HELPFUL)
    return found.select(
        "word", F.col("n_rows").alias("n_reviews"), F.col("n_positive").alias("n_helpful"), F.round("gain", 9).alias("gain")
    )


def train_evaluate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the helpfulness of held-out reviews from their words.

    Writes the learned word table and its prior, the predictions, and the accuracy.
    """
    out = output_path(spark, "train_evaluate_text")
    rows = feat.parse_reviews(read_reviews(spark, data_dir), ["review_id", "review_body"])
    rows = rows.select("review_id", "review_body", feat.TARGET)
    words, prior = fit_words(rows.where(is_train_key("review_id")), "review_body", feat.TARGET, LABELS)
    words, prior = write_table(words, f"{out}/words"), write_table(prior, f"{out}/prior")
    scored = write_table(
        score_words(rows.where(~is_train_key("review_id")), "review_body", words, prior, LABELS), f"{out}/predictions"
    )
    write_table(ev.accuracy_of(scored, label=feat.TARGET), f"{out}/report")
    return scored.select("review_id", feat.TARGET, "log_odds", "prediction")
