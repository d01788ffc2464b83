"""Feed handling jobs: delivered TSV lines, quarantine, versions and sketches.

Functions take a SparkSession and the folder holding the tables; the ones
that write tables put them under ``canopy.plans.common.output_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import HELPFUL, parse_int
from canopy.operators import features as feat
from canopy.operators import sketches
from canopy.operators import versions
from canopy.operators.frames import materialize
from canopy.operators.ranking import places
from canopy.operators.tree import route
from canopy.plans import training
from canopy.plans.common import merge_versions, output_path, source_key, write_table
from canopy.plans.reviews import profile_of
from canopy.sources import lines
from canopy.sources.tables import read_review_lines, read_reviews

DAY = 86_400_000_000  # microseconds

# --- delivered lines --------------------------------------------------------


def indexed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.row_index(read_review_lines(spark, data_dir))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexed_lines(spark, data_dir)


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.drop_header(indexed_lines(spark, data_dir))


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.scan_tsv(indexed_lines(spark, data_dir))


def validate_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.validate_review_lines(indexed_lines(spark, data_dir))


def ingest_lines(spark: SparkSession, indexed: DataFrame, out_dir: str) -> DataFrame:
    """Write good lines' features to ``<out_dir>/features`` and bad lines to
    ``<out_dir>/quarantine`` (file, position, reason); return the features.

    Both tables are replaced on a rerun, so a restarted job writes no line
    twice and loses none. Line positions are recomputed identically by the
    two writes, since they only depend on the input splits.
    """
    write_table(lines.validate_review_lines(indexed), f"{out_dir}/quarantine")
    return write_table(lines.parse_review_lines(indexed), f"{out_dir}/features")


def ingest_review_files(spark: SparkSession, files_root: str, out_dir: str) -> DataFrame:
    """Read every delivered TSV file under ``files_root`` as text and ingest it."""
    return ingest_lines(spark, lines.index_text_files(spark, files_root), out_dir)


def evaluate_lines(spark: SparkSession, indexed: DataFrame, out_dir: str) -> DataFrame:
    """The whole review job from delivered lines.

    Ingests (features + quarantine), records the load profile of the parsed
    lines at ``<out_dir>/profile``, then splits, trains, stores the model,
    scores and writes the report, in that order.
    """
    parsed = ingest_lines(spark, indexed, out_dir)
    write_table(profile_of(spark, parsed), f"{out_dir}/profile")
    counts = materialize(training.split_counts(parsed))
    return training.evaluate_counts(spark, counts, out_dir)


def train_evaluate_files(spark: SparkSession, files_root: str, out_dir: str) -> DataFrame:
    return evaluate_lines(spark, lines.index_text_files(spark, files_root), out_dir)


def load_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, write its features and quarantine; return the features.

    Every input row lands in exactly one of ``features`` and ``quarantine``.
    """
    out = output_path(spark, "load_review_features")
    reviews = read_reviews(spark, data_dir)
    write_table(feat.validate_reviews(reviews), f"{out}/quarantine")
    f = feat.parse_reviews(reviews, ["review_id", "received_at"])
    return write_table(f, f"{out}/features")


# --- versions ---------------------------------------------------------------


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.duplicate_reviews(read_reviews(spark, data_dir))


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored table of current versions (one row per review id).

    Stored reviews that the feed lacks stay, and merging a feed again changes nothing.
    """
    batch = read_reviews(spark, data_dir)
    out = output_path(spark, "upsert_reviews", source_key(data_dir))
    return merge_versions(
        spark, out, lambda stored: versions.merge_latest(batch if stored is None else stored, batch)
    )


def merge_lines(spark: SparkSession, indexed: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """Merge delivered lines into the table of current reviews kept at ``<out_dir>/current``.

    ``stored`` starts the table where none is kept yet. Lines that can't be parsed go to
    ``<out_dir>/quarantine`` with file, position and reason. file_name and line_index name
    the line that a review came from; they are null for reviews that no line has replaced.
    """
    write_table(lines.validate_review_lines(indexed), f"{out_dir}/quarantine")
    source = {"file_name": F.lit(None).cast("string"), "line_index": F.lit(None).cast("long")}
    start = stored.select(*lines.FIELDS).withColumns(source)
    delivered = lines.review_rows(indexed)
    return merge_versions(
        spark,
        f"{out_dir}/current",
        lambda kept: versions.replace_delivered(start if kept is None else kept, delivered, ["file_name", "line_index"]),
    )


def merge_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered lines into the feed's current reviews, one row per review id."""
    out = output_path(spark, "merge_review_files", source_key(data_dir))
    current = versions.latest_versions(read_reviews(spark, data_dir))
    return merge_lines(spark, indexed_lines(spark, data_dir), current, out)


def top_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.top_by_count(read_reviews(spark, data_dir))


def current_features(reviews: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Features of each review's current version, stored, with the columns ``keep``.

    Rows that don't parse have a ``_reason``; their unread values are in ``_raw``. Features
    are taken before versions are compared, so review texts are never shuffled.
    """
    raw = F.struct("star_rating", "helpful_votes").alias("_raw")
    fields = [F.col(c) for c in ("star_rating", "helpful_votes", "vine", "verified_purchase", "review_body")]
    reduced = feat.with_parse_status(reviews).select(
        "review_id", "received_at", "_reason", raw, *keep, *feat.feature_exprs(*fields)
    )
    return materialize(versions.latest_versions(reduced))


def train_evaluate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate on the current version of each review."""
    out = output_path(spark, "train_evaluate_current")
    current = current_features(read_reviews(spark, data_dir))
    bad = current.where(F.col("_reason").isNotNull())
    write_table(bad.select("review_id", "received_at", F.col("_reason").alias("reason"), "_raw.*"), f"{out}/quarantine")
    counts = materialize(training.split_counts(current.where(F.col("_reason").isNull())))
    return training.evaluate_counts(spark, counts, out)


def order_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's current reviews in the order that its page shows them.

    More votes come first. Reviews with equal votes follow the chance of being helpful: the
    share of helpful reviews among the training rows in the same leaf of the tree. Then the
    newest comes first. The order is written as a table for the product pages.
    """
    counts = training.review_counts(spark, data_dir)
    nodes, levels = training.fit_counts(counts, spark)
    nodes = materialize(nodes)
    leaf = lambda rows: route(rows, nodes, feat.FEATURES, max_depth=levels - 1)
    helpful = F.sum(F.when(F.col(feat.TARGET) == HELPFUL, F.col("n")).otherwise(0))
    chances = leaf(counts.where("is_train")).groupBy("leaf_id").agg((helpful / F.sum("n")).alias("chance"))
    current = current_features(read_reviews(spark, data_dir), ["product_id"]).where(F.col("_reason").isNull())
    votes = parse_int("_raw.helpful_votes").alias("votes")
    rows = leaf(current).join(chances, "leaf_id", "left").select("product_id", "review_id", "received_at", votes, "chance")
    # Popular products have very many reviews without votes; days split these up.
    day = F.floor(F.unix_micros("received_at") / DAY)
    group = F.struct(-F.col("votes").cast("long"), -F.coalesce("chance", F.lit(-1.0)), -day)
    placed = places(materialize(rows), "product_id", group, [F.desc("received_at"), F.asc("review_id")])
    placed = placed.select("product_id", F.col("place").cast("int").alias("place"), "review_id", "votes", "chance")
    return write_table(placed, output_path(spark, "order_product_reviews"))


# --- sketches ---------------------------------------------------------------


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_reviewers(read_reviews(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_review_length_quantiles(read_reviews(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_products(read_reviews(spark, data_dir), 0.01)
