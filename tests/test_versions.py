"""Repeated deliveries: current versions, merges and duplicate reports."""

import datetime as dt

from canopy.operators import versions

from fixtures import REVIEW_COLUMNS, review_row

T1 = dt.datetime(2015, 1, 1, 0, 0, 0)
T2 = dt.datetime(2015, 2, 1, 0, 0, 0)
T3 = dt.datetime(2015, 3, 1, 0, 0, 0)


def test_merge_keeps_the_latest_version_whatever_the_arrival_order(spark):
    # Made-up versions of two reviews.
    current = spark.createDataFrame([review_row("a", votes="5", received=T2)], REVIEW_COLUMNS)
    batch = spark.createDataFrame(
        [review_row("a", votes="1", received=T1), review_row("b", votes="0", received=T1)], REVIEW_COLUMNS
    )
    merged = {r["review_id"]: (r["helpful_votes"], r["received_at"]) for r in
              versions.merge_latest(current, batch).collect()}
    assert merged == {"a": ("5", T2), "b": ("0", T1)}
    newer = spark.createDataFrame([review_row("a", votes="9", received=T3)], REVIEW_COLUMNS)
    merged = {r["review_id"]: r["helpful_votes"] for r in
              versions.merge_latest(versions.merge_latest(current, batch), newer).collect()}
    assert merged == {"a": "9", "b": "0"}


def test_duplicate_report_counts_rows_versions_and_copies(spark):
    # Made-up deliveries: an exact copy, a later version, and a single review.
    rows = [
        review_row("a", received=T1), review_row("a", received=T1), review_row("a", votes="3", received=T2),
        review_row("b", received=T1),
    ]
    df = spark.createDataFrame(rows, REVIEW_COLUMNS)
    got = [tuple(r) for r in versions.duplicate_reviews(df).collect()]
    assert got == [("a", 3, 2, 1, T1, T2)]


def test_top_products_count_distinct_reviews(spark):
    # Made-up reviews of three products, with repeats.
    rows = [
        review_row("a", received=T1), review_row("a", received=T2), review_row("b", received=T1),
    ]
    rows = [r[:3] + ("P1",) + r[4:] for r in rows] + [
        review_row("c")[:3] + ("P2",) + review_row("c")[4:],
        review_row("d")[:3] + ("P0",) + review_row("d")[4:],
    ]
    got = [tuple(r) for r in versions.top_by_count(spark.createDataFrame(rows, REVIEW_COLUMNS), 2).collect()]
    assert got == [(1, "P1", 2), (2, "P0", 1)]
