"""The text-preparation jobs over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import alignment, hard_negatives, packing, pieces, quality_model, search, shared_bytes, simhash, substrings, toxicity
from canopy.llm import personal_data as pii
from canopy.llm import quality_rules as rules
from canopy.llm.samples import labelled_texts
from canopy.operators.frames import materialize

SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def rank_file(folder: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary's rank file, read where the job starts."""
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages from earlier documents are cut."""
    kept = substrings.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and whether each document passes them all."""
    documents = read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    texts = materialize(rules.measured(documents).drop("text"))
    cutoffs = rules.safe_cutoffs(texts, read(spark, data_dir, "labels"))
    return rules.judged(texts, cutoffs).select("doc_id", *rules.COUNTS, "base_failed", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how many items of each kind."""
    found = pii.mask_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = pii.KINDS[:4]
    counts = [pii.counted(kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed().alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    documents = read(spark, data_dir, "documents")
    return packing.packed(documents, rank_file(os.environ["TOKENIZER_DIR"]))


def _fold(parts: int):
    """A fixed part of the ids, from 0 to ``parts`` - 1; some folds are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _classified(spark: SparkSession, data_dir: str, model, target: str, held_out, threshold: float) -> DataFrame:
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_texts(documents, read(spark, data_dir, "labels"), target, ~held_out, model.ROWS)
    out = model.scored(documents, model.fit(*sample))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, learned from two thirds of the labels."""
    return _classified(spark, data_dir, quality_model, "quality", _fold(3) == 1, 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labels."""
    return _classified(spark, data_dir, toxicity, "toxic", _fold(4) == 2, toxicity.THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), search.whole_numbers(F.col("embedding"), 64).alias("v")
    )
    return search.search(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to the same text."""
    model = rank_file(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    both = pieces.decoded(pieces.encoded(documents, model), model)
    same = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), same)


def shared_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document keeps once strings from earlier documents are cut."""
    kept = shared_bytes.remove_shared(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens in two vocabularies correspond."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    links = materialize(alignment.aligned(documents, rank_file(folder), rank_file(folder, "piece_bpe_32k.model")))
    rated = alignment.rated(links, alignment.pair_counts(links))
    return rated.select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh gets another label first, as noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), search.whole_numbers(F.col("embedding"), 256).alias("v")
    )
    return hard_negatives.hard_negatives(vectors, F.col("id") % 50 == 0)
