"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
each stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import jobs, packing, personal_data, quality_rules, simhash, substrings
from canopy.llm.columns import free_name
from canopy.operators.frames import materialize, release_shuffles


def _with_own_columns(docs: DataFrame, results: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` and return the columns of ``docs``, also those named like its results."""
    own = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in results}
    return stage(docs.withColumnsRenamed(own)).select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""

    def keep(own: DataFrame) -> DataFrame:
        texts = materialize(quality_rules.measured(own))
        cutoffs = quality_rules.safe_cutoffs(texts, jobs.read(spark, data_dir, "labels"))
        return quality_rules.judged(texts, cutoffs).where("kept")

    return _with_own_columns(docs, (*quality_rules.COUNTS, *quality_rules.MEASURES, "base_failed", "kept"), keep)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds."""
    return _with_own_columns(docs, ("n_words", "n_removed"), substrings.remove_repeats)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the names of their kinds."""
    return _with_own_columns(docs, ("spans",), personal_data.mask_personal_data)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences, with their token ids."""
    return packing.packed(docs, jobs.rank_file(os.environ["TOKENIZER_DIR"]), with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        release_shuffles(spark)
    return docs
