"""Review feature extraction: binning, flags, labels, validation and domains.

A review row parses when its star rating and helpful-vote count both read as
32-bit integers (see ``canopy.functions.parse_int``). Parsing yields four
binary features and a label:

    star_rating        'low' below 3 stars, else 'high'
    review_length      'short' under 200 UTF-16 units of body, else 'long'
    vine               true only for exactly 'Y'
    verified_purchase  true only for exactly 'Y'
    helpful_vote       'Helpful' with any helpful vote, else 'Not Helpful'

Rows that do not parse are returned by ``validate_reviews`` with a reason, so a
feed splits into a feature table and a quarantine with nothing lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import (
    bin_length,
    bin_star,
    helpful_label,
    parse_int,
    utf16_length,
    yn_flag,
)

FEATURES = ["star_rating", "review_length", "vine", "verified_purchase"]
TARGET = "helpful_vote"
ATTRIBUTES = FEATURES + [TARGET]
FLAG_FEATURES = ("vine", "verified_purchase")

# Declared value lists of the review attributes, in ordinal order.
REVIEW_DOMAINS = {
    "star_rating": ["low", "high"],
    "review_length": ["short", "long"],
    "vine": ["true", "false"],
    "verified_purchase": ["true", "false"],
    "helpful_vote": ["Helpful", "Not Helpful"],
}

FEATURE_COLUMNS = ["review_id"] + ATTRIBUTES

# Reasons given to rows that do not parse.
BAD_STAR_RATING = "bad_star_rating"
BAD_HELPFUL_VOTES = "bad_helpful_votes"


def _reject_reason(rating: Column, votes: Column) -> Column:
    return F.when(rating.isNull(), F.lit(BAD_STAR_RATING)).when(
        votes.isNull(), F.lit(BAD_HELPFUL_VOTES)
    )


def feature_exprs(
    star_rating: Column, helpful_votes: Column, vine: Column, verified: Column, body: Column
) -> list[Column]:
    """The five feature columns from raw review fields."""
    rating = parse_int(star_rating)
    votes = parse_int(helpful_votes)
    return [
        bin_star(rating).alias("star_rating"),
        bin_length(utf16_length(body)).alias("review_length"),
        yn_flag(vine).alias("vine"),
        yn_flag(verified).alias("verified_purchase"),
        helpful_label(votes).alias("helpful_vote"),
    ]


def with_parse_status(reviews: DataFrame) -> DataFrame:
    """Add ``_reason``: null for a row that parses, else why it does not."""
    reason = _reject_reason(parse_int("star_rating"), parse_int("helpful_votes"))
    return reviews.withColumn("_reason", reason)


def parse_reviews(reviews: DataFrame, keep: list[str] | tuple = ("review_id",)) -> DataFrame:
    """One feature row per parseable review row, repeats included.

    ``keep`` names raw columns carried through unchanged (``review_id`` by
    default; add ``received_at`` or ``product_category`` as needed).
    """
    parsed = with_parse_status(reviews).filter(F.col("_reason").isNull())
    feats = feature_exprs(
        F.col("star_rating"),
        F.col("helpful_votes"),
        F.col("vine"),
        F.col("verified_purchase"),
        F.col("review_body"),
    )
    return parsed.select(*[F.col(c) for c in keep], *feats)


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows whose star rating or helpful votes are not integers.

    One row per rejected row, repeats included, with the raw values and the
    reason: ``bad_star_rating`` is checked first, then ``bad_helpful_votes``.
    """
    return (
        with_parse_status(reviews)
        .filter(F.col("_reason").isNotNull())
        .select(
            "review_id",
            "received_at",
            F.col("_reason").alias("reason"),
            "star_rating",
            "helpful_votes",
        )
    )


def bin_star_rating(reviews: DataFrame) -> DataFrame:
    """Raw rating, its integer reading and its low/high bin, per review row."""
    rating = parse_int("star_rating")
    return reviews.select(
        "review_id",
        "star_rating",
        rating.alias("rating"),
        bin_star(rating).alias("star_bin"),
    )


def bin_review_length(reviews: DataFrame) -> DataFrame:
    """Body length in UTF-16 code units and its short/long bin, per review row."""
    n = utf16_length("review_body")
    return reviews.select("review_id", n.alias("body_length"), bin_length(n).alias("length_bin"))


def yn_flags(reviews: DataFrame) -> DataFrame:
    """The vine and verified-purchase flags read as booleans, per review row."""
    return reviews.select(
        "review_id", yn_flag("vine").alias("vine_flag"), yn_flag("verified_purchase").alias("verified_flag")
    )


def label_helpful(reviews: DataFrame) -> DataFrame:
    """Helpful-vote count read as an integer and the resulting label."""
    votes = parse_int("helpful_votes")
    return reviews.select("review_id", votes.alias("votes"), helpful_label(votes).alias("helpful_vote"))


def as_text(c: str) -> Column:
    """An attribute as text; booleans become 'true' / 'false'."""
    return F.col(c).cast("string")


def select_attribute(
    features: DataFrame, attributes: list[str] | None = None, id_cols: tuple = ("review_id",)
) -> DataFrame:
    """One row per input row and attribute: (id..., attribute, value as text).

    Asking for a name outside the review attributes raises ``ValueError``.
    """
    names = list(ATTRIBUTES if attributes is None else attributes)
    unknown = [a for a in names if a not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown attribute(s): {unknown}; expected some of {ATTRIBUTES}")
    texts = features.select(*id_cols, *[as_text(a).alias(a) for a in names])
    return texts.unpivot(list(id_cols), names, "attribute", "value")


def domain_table(spark: SparkSession, domains: dict[str, list[str]] | None = None) -> DataFrame:
    """Declared domains as a small table (attribute, value, ordinal)."""
    domains = REVIEW_DOMAINS if domains is None else domains
    rows = [(a, v, i) for a, values in domains.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "attribute string, value string, ordinal int")


def attribute_domains(features: DataFrame, domains: DataFrame) -> DataFrame:
    """Every declared (attribute, value, ordinal) with its row count, 0 if unseen.

    Counts are pre-aggregated over the feature combinations before unpivoting,
    so the shuffle carries at most a few dozen rows per partition.
    """
    attrs = ATTRIBUTES
    combos = features.groupBy(*[as_text(a).alias(a) for a in attrs]).agg(F.count("*").alias("n"))
    counts = (
        combos.unpivot(["n"], attrs, "attribute", "value")
        .groupBy("attribute", "value")
        .agg(F.sum("n").alias("n_rows"))
    )
    return domains.join(counts, ["attribute", "value"], "left").select(
        "attribute",
        "value",
        "ordinal",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def branch_filter(features: DataFrame, attribute: str, domains: DataFrame) -> DataFrame:
    """Send each row down the branch of ``attribute`` that matches its value.

    The declared domain is joined by value (a few rows, broadcast), so each row
    gets its branch value and ordinal; no row is duplicated or dropped when its
    value is declared.
    """
    if attribute not in FEATURES:
        raise ValueError(f"unknown split attribute {attribute!r}; expected one of {FEATURES}")
    branches = F.broadcast(
        domains.filter(F.col("attribute") == attribute).select(
            F.col("value").alias("branch_value"), F.col("ordinal").alias("branch_ordinal")
        )
    )
    rows = features.select("review_id", as_text(attribute).alias("branch_value"))
    return rows.join(branches, "branch_value", "left").select(
        "review_id", "branch_value", "branch_ordinal"
    )


def drop_null_rows(features: DataFrame) -> DataFrame:
    """Drop rows whose four features and label are all null; others stay."""
    return features.dropna(how="all", subset=ATTRIBUTES)
