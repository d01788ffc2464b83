"""Shared pieces of the end-to-end jobs: output locations and table writes."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the folder the jobs write their tables under.
OUTPUT_CONF = "spark.canopy.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs.

    ``spark.canopy.output.dir`` when set; else a folder under the session's
    checkpoint folder; else under its SQL warehouse folder. All of these are
    folders the cluster shares; no machine-local path is chosen here.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(base, "canopy-output")


def source_key(data_dir: str) -> str:
    """A name for a source folder, so that outputs kept between runs don't mix sources."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def last_version(spark: SparkSession, path: str) -> int:
    """The number of the newest complete version of the table kept at ``path``; 0 for none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.globStatus(hadoop) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found), default=0)


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table kept at ``path``, or None."""
    last = last_version(spark, path)
    return spark.read.parquet(f"{path}/version={last}") if last else None


def merge_versions(spark: SparkSession, path: str, merge) -> DataFrame:
    """Replace the table kept at ``path`` by ``merge(table)``; None stands for no table yet.

    Every merge writes a new ``version=N`` folder. A version counts once it is complete,
    so readers change over in a single step, and a merge that breaks off leaves the table
    as it was. Earlier versions stay.
    """
    table = current_table(spark, path)
    return write_table(merge(table), f"{path}/version={last_version(spark, path) + 1}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing that table, and read it back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
