"""Words of review texts: how much each tells about a label, and a naive Bayes model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.columns import UNKNOWN, words_of
from canopy.operators.cuts import two_way_gain
from canopy.operators.frames import materialize
from canopy.operators.stats import SHANNON


def word_gains(rows: DataFrame, text: str, positive: Column) -> DataFrame:
    """(word, n_rows, n_positive, gain) for every distinct word of a text column.

    n_rows counts rows that have the word at least once. ``gain`` is the textbook gain of
    the label from knowing whether a row has it. Words are counted map-side first, so a
    word that is in every row costs each task one row.
    """
    marked = rows.select(F.col(text).alias("_text"), positive.alias("_positive"))
    totals = marked.agg(F.struct(F.count("*").alias("n"), F.count_if("_positive").alias("positive"))).scalar()
    counts = (
        marked.select(F.explode(F.array_distinct(words_of("_text"))).alias("word"), "_positive")
        .groupBy("word")
        .agg(F.count("*").alias("n_rows"), F.count_if("_positive").alias("n_positive"))
        .withColumn("_all", totals)
    )
    gain = two_way_gain(F.col("n_positive"), F.col("n_rows"), F.col("_all.positive"), F.col("_all.n"), SHANNON)
    return counts.select("word", "n_rows", "n_positive", F.greatest(gain, F.lit(0.0)).alias("gain"))


def fit_words(train: DataFrame, text: str, label: str, labels: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """A multinomial naive Bayes model with add-one smoothing: (words, prior).

    ``words`` has, for each word, its occurrences under either label (n_first, n_second)
    and ``weight``, the log of how much likelier it is under the first. ``prior`` is one
    row: the rows of either label and the log odds before any word is read, null if a
    label has no rows.
    """
    first = F.col(label) == labels[0]
    counts = materialize(
        train.select(F.explode(words_of(text)).alias("word"), first.alias("_first"))
        .groupBy("word")
        .agg(F.count_if("_first").alias("n_first"), F.count_if(~F.col("_first")).alias("n_second"))
    )
    size = counts.agg(F.struct(F.sum("n_first").alias("first"), F.sum("n_second").alias("second"), F.count("*").alias("words"))).scalar()
    chance = lambda side: (F.col(f"n_{side}") + 1) / (F.col(f"_size.{side}") + F.col("_size.words"))
    words = counts.withColumn("_size", size).select("word", "n_first", "n_second", F.log(chance("first") / chance("second")).alias("weight"))
    prior = train.agg(F.count_if(first).alias("first"), F.count_if(~first).alias("second"))
    odds = F.when((F.col("first") > 0) & (F.col("second") > 0), F.log(F.col("first") / F.col("second")))
    return words, prior.select("first", "second", odds.alias("log_odds"))


def score_words(rows: DataFrame, text: str, words: DataFrame, prior: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """``rows`` without the text, with ``log_odds`` of the first label and ``prediction``.

    Words that the model doesn't know add nothing. If training lacked a label, log_odds is
    null and the other one is predicted, or 'unknown' if it had no rows at all.

    Rows need no key of their own: they are numbered when they are stored. Spark sends the
    word table to all rows while it is small; beyond that it deals both out by word and
    splits the partitions of frequent words (adaptive skew joins).
    """
    known = materialize(prior)
    numbered = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    sums = (
        numbered.select("_row", F.explode(words_of(text)).alias("word"))
        .join(words.select("word", "weight"), "word")
        .groupBy("_row")
        .agg(F.sum("weight").alias("_sum"))
    )
    start = known.select(F.struct("first", "second", "log_odds")).scalar()
    scored = numbered.drop(text).join(sums, "_row", "left").withColumn("_prior", start)
    log_odds = F.col("_prior.log_odds") + F.coalesce("_sum", F.lit(0.0))
    alone = F.when(F.col("_prior.first") > 0, labels[0]).when(F.col("_prior.second") > 0, labels[1]).otherwise(UNKNOWN)
    return scored.withColumn("log_odds", log_odds).withColumn(
        "prediction", F.when(F.col("log_odds") >= 0, labels[0]).when(F.col("log_odds") < 0, labels[1]).otherwise(alone)
    ).drop("_row", "_sum", "_prior")
