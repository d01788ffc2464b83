"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads; False if there is nothing."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(hadoop)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed: one row per delivered review, numbers kept as text."""
    return read_table(spark, data_dir, "reviews")


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered review TSV files, one row per text line, in file order."""
    return read_table(spark, data_dir, "review_lines")


def read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tree models, one row per node."""
    return read_table(spark, data_dir, "tree_nodes")
