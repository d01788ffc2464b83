"""Tables written between the steps of a job, so that loops restart from a scan."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor sees, from ``spark.checkpoint.dir``.

    A local session without one gets a new temporary folder. A cluster session
    must name one, because its executors don't share their own disks.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="canopy-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """A new path in the shared folder; it is removed when the session's JVM ends."""
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: a lost executor doesn't cause the steps before it to
    run again, and the next plan starts from a scan of the stored columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space of shuffles that no DataFrame in use depends on.

    Spark removes a shuffle's files when the JVM collects its plan, which can take half
    an hour in a driver with little to do. Jobs that shuffle much text call this once
    they have stored a step's result.
    """
    spark.sparkContext._jvm.System.gc()
