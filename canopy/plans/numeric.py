"""Trees on exact numbers: own cuts of rating and length, and what was known of reviewer and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.columns import HELPFUL, NOT_HELPFUL, bin_length, bin_star, is_train_key, parse_int, utf16_length, yn_flag
from canopy.operators import evaluation as ev
from canopy.operators import features as feat
from canopy.operators import numeric_tree as nt
from canopy.operators.frames import materialize
from canopy.operators.ranking import running_sums
from canopy.plans.common import output_path, write_table
from canopy.plans.training import fit_counts, score_counts
from canopy.sources.tables import read_reviews

FEATURES, TARGET = feat.FEATURES, feat.TARGET
LABELS = (HELPFUL, NOT_HELPFUL)
HISTORY = ["reviewer_reviews", "reviewer_helpful", "product_reviews", "product_helpful"]
HOUR = 3_600_000_000  # microseconds


def _counts(rows: DataFrame, attributes: list[str]) -> DataFrame:
    """Rows per side of the train/test split, attributes and label."""
    sides = rows.withColumn("is_train", is_train_key("review_id"))
    return materialize(sides.groupBy("is_train", *attributes, TARGET).agg(F.count("*").alias("n")))


def _evaluated(counts: DataFrame, attributes: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """The tree trained on a count table, and its accuracy on the test side."""
    nodes = materialize(nt.fit_numeric_tree(counts.where("is_train"), attributes, TARGET, LABELS, weight="n"))
    scored = nt.route_numeric(counts.where("not is_train"), nodes, attributes)
    return nodes, ev.accuracy_of(scored, label=TARGET, weight="n").select(F.lit(name).alias("tree"), "*")


def fit_numeric_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness tree that finds its own rating and length cuts at every node.

    The node table is written for scoring. The report beside it compares the accuracy on
    held-out reviews with that of the tree on fixed bins.
    """
    out = output_path(spark, "fit_numeric_tree")
    parsed = feat.with_parse_status(read_reviews(spark, data_dir)).where(F.col("_reason").isNull())
    numbers = parsed.select(
        "review_id",
        parse_int("star_rating").alias("star_rating"),
        utf16_length("review_body").alias("review_length"),
        *[yn_flag(c).cast("int").alias(c) for c in feat.FLAG_FEATURES],
        F.when(parse_int("helpful_votes") > 0, HELPFUL).otherwise(NOT_HELPFUL).alias(TARGET),
    )
    counts = _counts(numbers, FEATURES)
    nodes, accuracy = _evaluated(counts, FEATURES, "own cuts")
    binned = counts.withColumns(
        {"star_rating": bin_star("star_rating"), "review_length": bin_length("review_length")}
        | {c: F.col(c).cast("boolean") for c in feat.FLAG_FEATURES}
    )
    fixed, levels = fit_counts(binned, spark)
    fixed_accuracy = ev.accuracy_of(score_counts(binned, fixed, levels), label=TARGET, weight="n")
    write_table(accuracy.union(fixed_accuracy.select(F.lit("fixed bins"), "*")), f"{out}/report")
    return write_table(nodes.withColumn("cut", F.col("cut").cast("int")), f"{out}/nodes")


def with_history(rows: DataFrame) -> DataFrame:
    """Rows with the track record of their reviewer and product as known when they arrived.

    ``rows`` has one row per review_id and received_at, with customer_id, product_id and the
    label. Known is the latest version of every other review that arrived strictly before.

    Each version adds its review to the record of its reviewer and product from its arrival
    on, and takes away what the version before it had added. Sums of these changes over time
    give every record at every moment, so no row is paired with the rows it counts. They are
    formed by the hour, which splits up even a product with a large share of all rows.
    """
    helpful = (F.col(TARGET) == HELPFUL).cast("long")
    state = F.struct(F.col("customer_id").cast("string").alias("reviewer"), F.col("product_id").alias("product"), helpful.alias("helpful"))
    before = F.lag("_now").over(Window.partitionBy("review_id").orderBy("received_at"))
    rows = materialize(rows.withColumn("_now", state).withColumn("_old", before))
    change = lambda kind, version, sign: F.struct(
        F.lit(kind).alias("kind"),
        F.col(f"{version}.{kind}").alias("who"),
        F.lit(sign).cast("long").alias("reviews"),
        (sign * F.col(f"{version}.helpful")).alias("helpful"),
    )
    changes = F.array(*[change(kind, v, sign) for kind in ("reviewer", "product") for v, sign in (("_now", 1), ("_old", -1))])
    sums = materialize(
        rows.select("received_at", F.explode(changes).alias("c"))
        .where("c.who is not null")
        .groupBy("c.kind", "c.who", "received_at")
        .agg(F.sum("c.reviews").alias("reviews"), F.sum("c.helpful").alias("helpful"))
    )
    hour = F.floor(F.unix_micros("received_at") / HOUR)
    known = materialize(running_sums(sums, ["kind", "who"], "received_at", hour, ["reviews", "helpful"]))
    for kind in ("reviewer", "product"):
        record = known.where(F.col("kind") == kind).select(
            F.col("who").alias("_who"), F.col("received_at").alias("_at"), "reviews_below", "helpful_below"
        )
        own = F.coalesce(F.col(f"_old.{kind}") == F.col(f"_now.{kind}"), F.lit(False))
        less = lambda c, mine: F.coalesce(F.col(c) - F.when(own, mine).otherwise(0), F.lit(0)).cast("long")
        same = (F.col(f"_now.{kind}") == F.col("_who")) & (F.col("received_at") == F.col("_at"))
        rows = (
            rows.join(record, same, "left")
            .withColumns({f"{kind}_reviews": less("reviews_below", F.lit(1)), f"{kind}_helpful": less("helpful_below", F.col("_old.helpful"))})
            .drop("_who", "_at", "reviews_below", "helpful_below")
        )
    return rows.drop("_now", "_old")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review features with the track record of reviewer and product at the time.

    Writes them as a feature table, with the exact rating and length, and a report of how
    well trees predict held-out reviews with and without the record.
    """
    out = output_path(spark, "history_features")
    reviews = read_reviews(spark, data_dir).withColumns(
        {"rating": parse_int("star_rating"), "body_length": utf16_length("review_body")}
    )
    keep = ["review_id", "received_at", "customer_id", "product_id", "rating", "body_length"]
    rows = feat.parse_reviews(reviews, keep).dropDuplicates(["review_id", "received_at"])
    columns = ["review_id", "received_at", *FEATURES, *HISTORY, TARGET]
    table = write_table(with_history(rows).select(*columns, "rating", "body_length"), f"{out}/features")
    numbers = table.withColumns(
        {"star_rating": F.col("rating"), "review_length": F.col("body_length")}
        | {c: F.col(c).cast("int") for c in feat.FLAG_FEATURES}
    )
    counts = _counts(numbers, FEATURES + HISTORY)
    _, without = _evaluated(counts, FEATURES, "without history")
    _, having = _evaluated(counts, FEATURES + HISTORY, "with history")
    write_table(without.union(having), f"{out}/report")
    return table.select(*columns)
