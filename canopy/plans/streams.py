"""Streaming jobs over the review table of a data folder.

Each function streams ``<data_dir>/reviews.parquet`` (a single file, or a folder
of files in file order), runs the job until every available row has arrived,
and returns its result table. Outputs and checkpoints live under
``canopy.plans.common.output_root``; running a function again resumes from
its checkpoint and processes nothing twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import models as mdl
from canopy.operators.features import parse_reviews
from canopy.plans.common import output_path
from canopy.plans.stored import MODEL_ATTRIBUTES, stored_models
from canopy.sources.tables import is_folder, table_path
from canopy.streaming import reviews as sr

STREAM_MODEL = "helpful-2015-08-a"


def _paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Output and checkpoint folders of one job over one source folder.

    The folders are keyed by the source folder, so a job over another folder
    never resumes this one's checkpoint, while a rerun over the same folder
    resumes it and processes only what is new.
    """
    source = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:16]
    return output_path(spark, name, source, "out"), output_path(spark, name, source, "checkpoint")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table as a stream. Spark streams folders only, so a single file is picked from its own."""
    path = table_path(data_dir, "reviews")
    if is_folder(spark, path):
        return sr.table_stream(spark, path, "*")
    return sr.table_stream(spark, data_dir, "reviews.parquet")


def _run(query) -> None:
    query.awaitTermination()


def streaming_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_ingest_reviews", data_dir)
    stream = _reviews(spark, data_dir)
    _run(sr.ingest_reviews(stream, out, ck))
    schema = parse_reviews(stream, ["review_id", "received_at"]).schema
    return sr.read_batches(spark, f"{out}/features", schema)


def streaming_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_dedupe_reviews", data_dir)
    _run(sr.dedupe_reviews(_reviews(spark, data_dir), out, ck))
    return spark.read.parquet(f"{out}/rows")


def streaming_upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_upsert_reviews", data_dir)
    _run(sr.upsert_reviews(_reviews(spark, data_dir), out, ck))
    return sr.current_reviews(spark, out)


def streaming_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_value_counts", data_dir)
    _run(sr.value_counts(_reviews(spark, data_dir), out, ck))
    return spark.read.parquet(f"{out}/counts")


def streaming_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_information_gain", data_dir)
    _run(sr.information_gain(_reviews(spark, data_dir), out, ck))
    return spark.read.parquet(f"{out}/gains")


def streaming_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_daily_label_counts", data_dir)
    _run(sr.daily_label_counts(_reviews(spark, data_dir), out, ck))
    return spark.read.parquet(f"{out}/counts")


def _stream_model(spark: SparkSession, data_dir: str, model_id: str = STREAM_MODEL) -> DataFrame:
    nodes = stored_models(spark, data_dir)
    one = nodes.filter(nodes["model_id"] == model_id)
    mdl.require_sound(one, mdl.model_domains(spark))
    return one


def streaming_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_score_reviews", data_dir)
    nodes = _stream_model(spark, data_dir).drop("model_id")
    _run(sr.score_reviews(_reviews(spark, data_dir), nodes, MODEL_ATTRIBUTES, out, ck))
    return spark.read.parquet(f"{out}/predictions")


def streaming_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_accuracy_by_day", data_dir)
    nodes = _stream_model(spark, data_dir).drop("model_id")
    _run(sr.accuracy_by_day(_reviews(spark, data_dir), nodes, MODEL_ATTRIBUTES, out, ck))
    return spark.read.parquet(f"{out}/accuracy")


def streaming_refit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "streaming_refit_tree", data_dir)
    _run(sr.refit_tree(_reviews(spark, data_dir), out, ck))
    return sr.latest_model(spark, out)
