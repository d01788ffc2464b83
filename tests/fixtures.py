"""Small inputs built by the tests themselves."""

from __future__ import annotations

import os


def data_root() -> str:
    """The folder that holds the sf0.001, sf0.01, sf0.1 and odd data folders."""
    return os.environ["TEST_DATA_DIR"]


REVIEW_COLUMNS = (
    "marketplace string, customer_id bigint, review_id string, product_id string, "
    "product_parent bigint, product_title string, product_category string, star_rating string, "
    "helpful_votes string, total_votes string, vine string, verified_purchase string, "
    "review_headline string, review_body string, review_date string, received_at timestamp"
)

# The 49-row review sample as counts per feature combination:
# (star_rating, review_length, vine, verified_purchase, n_helpful, n_not_helpful)
SAMPLE_COUNTS = [
    ("high", "long", False, False, 1, 2),
    ("high", "long", False, True, 3, 4),
    ("high", "long", True, False, 0, 1),
    ("high", "short", False, False, 2, 0),
    ("high", "short", False, True, 3, 26),
    ("low", "long", False, True, 1, 2),
    ("low", "short", False, True, 2, 2),
]

FEATURE_SCHEMA = (
    "review_id string, star_rating string, review_length string, vine boolean, "
    "verified_purchase boolean, helpful_vote string"
)


def sample_features(spark):
    rows = []
    k = 0
    for s, l, v, p, h, nh in SAMPLE_COUNTS:
        for label, n in (("Helpful", h), ("Not Helpful", nh)):
            for _ in range(n):
                rows.append((f"S{k:03d}", s, l, v, p, label))
                k += 1
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


# Made-up review rows for the tests; no real products or people.
def review_row(review_id, star="5", votes="0", vine="N", verified="Y", body="ok", category="Toys",
               received=None, date="2015-08-31"):
    import datetime as dt

    received = received or dt.datetime(2015, 8, 31, 12, 0, 0)
    return ("US", 1, review_id, "BZ00000001", 1, "t", category, star, votes, "0", vine, verified,
            "h", body, date, received)
