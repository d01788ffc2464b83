"""Structured Streaming jobs over arriving reviews and delivered files.

Every job takes a streaming DataFrame (or a folder to watch), an output folder
and a checkpoint folder, and returns the started ``StreamingQuery``. Restarts
resume from the checkpoint: file sources record the files they have read,
aggregations keep their state there, and every ``foreachBatch`` sink writes
its output keyed by batch id, replacing only that batch's files, so a batch
replayed after a stop neither repeats nor loses rows.

Running totals (value counts, gains, daily counts, training counts) are
streaming aggregations whose state is tiny (one row per value, day or feature
combination); each batch emits the complete totals and the sink recomputes
the derived table from them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from canopy.functions.columns import is_train_key
from canopy.operators import features as feat
from canopy.operators import stats
from canopy.operators.evaluation import correct
from canopy.operators.tree import fit_tree, route, tree_depth
from canopy.operators.versions import latest_versions
from canopy.sources import lines

FEATURES = feat.FEATURES
TARGET = feat.TARGET
ATTRIBUTES = feat.ATTRIBUTES
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def table_stream(
    spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files matching ``file_glob`` in ``folder``, in file order."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of the per-batch outputs written under ``root`` (empty before any batch)."""
    try:
        df = spark.read.schema(schema).option("basePath", root).parquet(posixpath.join(root, "batch=*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch")


# --- stateless ingest -----------------------------------------------------


def ingest_reviews(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append parsed rows to ``features`` and rejected rows to ``quarantine``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = feat.parse_reviews(batch, ["review_id", "received_at"])
        good.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/features", batch_id))
        bad = feat.validate_reviews(batch)
        bad.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(sink), checkpoint, once)


def dedupe_reviews(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass each row on the first time it is seen; drop exact re-deliveries.

    Equal (review_id, received_at) means equal rows in this feed, so the seen
    state keeps only that key, not the text columns.
    """
    first = stream.dropDuplicates(["review_id", "received_at"])
    writer = first.writeStream.format("parquet").option("path", f"{out_dir}/rows").outputMode("append")
    return _start(writer, checkpoint, once)


def upsert_reviews(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge each batch into a current-version table keyed by review_id.

    Batch ``k`` reads snapshot ``k-1``, keeps the latest version per key and
    writes snapshot ``k``; ``latest`` then names it. A replayed batch rewrites
    the same snapshot from the same input, so the merge is applied once.
    """
    snapshots = f"{out_dir}/snapshots"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = batch
        if batch_id > 0:
            merged = spark.read.parquet(_batch_path(snapshots, batch_id - 1)).unionByName(batch)
        latest_versions(merged).write.mode("overwrite").parquet(_batch_path(snapshots, batch_id))
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{out_dir}/latest"
        )

    return _start(stream.writeStream.foreachBatch(sink), checkpoint, once)


def current_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot written by ``upsert_reviews``."""
    latest = spark.read.parquet(f"{out_dir}/latest").first()["batch_id"]
    return spark.read.parquet(_batch_path(f"{out_dir}/snapshots", latest))


# --- running totals -------------------------------------------------------


def _overwrite_sink(path: str, derive=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = batch if derive is None else derive(batch)
        out.write.mode("overwrite").parquet(path)

    return sink


def value_counts(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running (attribute, value, n_rows) over parsed rows."""
    f = feat.parse_reviews(stream)
    texts = f.select(*[feat.as_text(a).alias(a) for a in ATTRIBUTES])
    counts = texts.unpivot([], ATTRIBUTES, "attribute", "value").groupBy("attribute", "value").agg(
        F.count("*").alias("n_rows")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(f"{out_dir}/counts"))
    return _start(writer, checkpoint, once)


def information_gain(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Joint gain of each feature over all rows so far, after every batch."""
    f = feat.parse_reviews(stream)
    combos = f.groupBy(*[feat.as_text(a).alias(a) for a in ATTRIBUTES]).agg(F.count("*").alias("n"))

    def derive(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        g = stats.gains_of(stats.cell_counts(batch, FEATURES, TARGET), TARGET)
        return stats.attribute_list(spark, FEATURES).join(g, "attribute", "left").select(
            "attribute",
            F.coalesce("gain_joint", F.lit(0.0)).alias("gain"),
            F.coalesce("label_entropy", F.lit(0.0)).alias("label_entropy"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        )

    writer = combos.writeStream.outputMode("complete").foreachBatch(
        _overwrite_sink(f"{out_dir}/gains", derive)
    )
    return _start(writer, checkpoint, once)


def daily_label_counts(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Rows per (review day, label); late rows update their past day.

    No watermark: a row counts for its review day however late it arrives. The
    state holds one row per day and label.
    """
    f = feat.parse_reviews(stream, ["review_date"])
    day = F.when(F.col("review_date").rlike(_DATE), F.try_to_date(F.col("review_date"), "yyyy-MM-dd"))
    counts = (
        f.select(day.alias("review_day"), TARGET)
        .filter(F.col("review_day").isNotNull())
        .groupBy("review_day", TARGET)
        .agg(F.count("*").alias("n_rows"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(f"{out_dir}/counts"))
    return _start(writer, checkpoint, once)


# --- scoring ----------------------------------------------------------------


def _scored(stream: DataFrame, nodes: DataFrame, attributes: list[str]) -> DataFrame:
    f = feat.parse_reviews(stream, ["review_id", "received_at", "product_category"])
    return route(f, nodes, attributes, max_depth=tree_depth(nodes))


def score_reviews(
    stream: DataFrame, nodes: DataFrame, attributes: list[str], out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append (review_id, received_at, leaf_id, prediction) for each parsed row.

    The model is a static node table joined to every batch (broadcast after a
    size check); the file sink commits each batch exactly once.
    """
    scored = _scored(stream, nodes, attributes).select("review_id", "received_at", "leaf_id", "prediction")
    writer = scored.writeStream.format("parquet").option("path", f"{out_dir}/predictions").outputMode("append")
    return _start(writer, checkpoint, once)


def accuracy_by_day(
    stream: DataFrame, nodes: DataFrame, attributes: list[str], out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Running accuracy of a model per arrival day.

    The day is the UTC calendar date of ``received_at`` (from epoch seconds, so
    the session time zone plays no part).
    """
    scored = _scored(stream, nodes, attributes)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    agg = scored.groupBy(day.alias("arrival_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(correct(TARGET)).alias("n_correct"),
    )

    def derive(batch: DataFrame) -> DataFrame:
        return batch.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))

    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(f"{out_dir}/accuracy", derive))
    return _start(writer, checkpoint, once)


# --- retraining -------------------------------------------------------------


def refit_tree(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    threshold: int = 500,
    criterion: str = "joint",
    once: bool = True,
) -> StreamingQuery:
    """Retrain the helpfulness tree after every batch on all train rows so far.

    The training count table (one row per feature combination and label) is the
    streaming state; each batch grows a new tree from it and writes it as model
    version ``batch_id``, then marks it as the latest.
    """
    f = feat.parse_reviews(stream).filter(is_train_key("review_id"))
    counts = f.groupBy(*[feat.as_text(a).alias(a) for a in ATTRIBUTES]).agg(F.count("*").alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        nodes, _ = fit_tree(
            batch, FEATURES, TARGET, feat.domain_table(spark), threshold, criterion, weight="n"
        )
        nodes.write.mode("overwrite").parquet(posixpath.join(out_dir, "versions", f"version={batch_id}"))
        spark.createDataFrame([(batch_id,)], "version long").write.mode("overwrite").parquet(
            f"{out_dir}/latest"
        )

    writer = counts.writeStream.outputMode("complete").foreachBatch(sink)
    return _start(writer, checkpoint, once)


def latest_model(spark: SparkSession, out_dir: str) -> DataFrame:
    version = spark.read.parquet(f"{out_dir}/latest").first()["version"]
    return spark.read.parquet(posixpath.join(out_dir, "versions", f"version={version}"))


# --- delivered files --------------------------------------------------------


def ingest_files(
    spark: SparkSession,
    files_root: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Pick up delivered TSV files, parse their lines, quarantine bad lines.

    The file source records every file it has read in the checkpoint, so a file
    is handled once however often the job restarts. A file arrives whole in one
    batch; its lines are numbered from its input splits as in batch reads.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scan = reader.load(files_root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_src"),
        F.col("_metadata.file_block_start").alias("_blk"),
    )
    base = lines.relative_path_pattern(files_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        t = batch.withColumn("_seq", F.monotonically_increasing_id())
        indexed = lines.number_split_rows(t, base).persist()
        lines.parse_review_lines(indexed).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/features", batch_id)
        )
        lines.validate_review_lines(indexed).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/quarantine", batch_id)
        )
        indexed.unpersist()

    return _start(scan.writeStream.foreachBatch(sink), checkpoint, once)
