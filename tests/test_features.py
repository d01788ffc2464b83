"""Parsing review rows into features, with the odd rows the feed delivers."""

from canopy.operators import features as feat

from fixtures import REVIEW_COLUMNS, review_row


def test_edge_cases_follow_the_parsing_rules(spark):
    # Made-up review rows covering each parsing rule.
    rows = [
        review_row("a", star="2"),
        review_row("b", star="3"),
        review_row("c", body="x" * 199),
        review_row("d", body="x" * 200),
        review_row("e", body="😀" * 100),
        review_row("f", body=""),
        review_row("g", body=None),
        review_row("h", vine="y", verified=""),
        review_row("i", verified=None),
        review_row("j", votes="0"),
        review_row("k", votes="1"),
        review_row("l", star=" 5"),
        review_row("m", body='"quoted start'),
    ]
    df = spark.createDataFrame(rows, REVIEW_COLUMNS)
    got = {r["review_id"]: r for r in feat.parse_reviews(df).collect()}
    assert got["a"]["star_rating"] == "low" and got["b"]["star_rating"] == "high"
    assert got["c"]["review_length"] == "short" and got["d"]["review_length"] == "long"
    assert got["e"]["review_length"] == "long"
    assert got["f"]["review_length"] == "short" and got["g"]["review_length"] == "short"
    assert got["h"]["vine"] is False and got["h"]["verified_purchase"] is False
    assert got["i"]["verified_purchase"] is False
    assert got["j"]["helpful_vote"] == "Not Helpful" and got["k"]["helpful_vote"] == "Helpful"
    assert got["l"]["star_rating"] == "high"
    assert got["m"]["review_length"] == "short"


def test_bad_rows_are_quarantined_with_a_reason(spark):
    # Made-up rows whose rating or vote text is not an integer.
    rows = [
        review_row("x1", star="x"),
        review_row("x2", star="5.0"),
        review_row("x3", star=""),
        review_row("x4", star=None),
        review_row("x5", votes="n/a"),
        review_row("x6", votes=None),
        review_row("ok"),
    ]
    df = spark.createDataFrame(rows, REVIEW_COLUMNS)
    bad = {r["review_id"]: r["reason"] for r in feat.validate_reviews(df).collect()}
    assert bad == {
        "x1": "bad_star_rating", "x2": "bad_star_rating", "x3": "bad_star_rating",
        "x4": "bad_star_rating", "x5": "bad_helpful_votes", "x6": "bad_helpful_votes",
    }
    good = [r["review_id"] for r in feat.parse_reviews(df).collect()]
    assert good == ["ok"]
    assert len(bad) + len(good) == df.count()


def test_select_attribute_rejects_unknown_names(spark):
    df = spark.createDataFrame([review_row("a")], REVIEW_COLUMNS)
    f = feat.parse_reviews(df)
    assert feat.select_attribute(f).count() == 5
    try:
        feat.select_attribute(f, ["stars"])
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown attribute must raise")


def test_attribute_domains_keep_unseen_values_on_empty_input(spark):
    empty = spark.createDataFrame([], REVIEW_COLUMNS)
    d = feat.attribute_domains(feat.parse_reviews(empty), feat.domain_table(spark)).collect()
    assert len(d) == 10 and all(r["n_rows"] == 0 for r in d)
