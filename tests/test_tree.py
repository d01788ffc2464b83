"""The level-wise ID3 trainer against known trees and a brute-force recursion."""

import pytest
from pyspark.sql import functions as F

from canopy.operators import features as feat
from canopy.operators.tree import NODE_COLUMNS, fit_tree, observed_domains, route
from canopy.plans import documents, training

from bruteforce import id3
from fixtures import sample_features


def _table(nodes):
    return {r["node_id"]: r for r in nodes.collect()}


def _same_tree(got_rows, want_rows):
    got = {r[0]: tuple(r) for r in got_rows}
    want = {r[0]: tuple(r) for r in want_rows}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[:6] == w[:6] and g[7:] == w[7:], (g, w)
        if w[6] is None:
            assert g[6] is None
        else:
            assert g[6] == pytest.approx(w[6], abs=1e-9)


def test_sample_at_threshold_500_is_one_leaf(spark):
    nodes, _ = fit_tree(sample_features(spark), feat.FEATURES, feat.TARGET, feat.domain_table(spark), 500)
    rows = nodes.collect()
    assert len(rows) == 1 and rows[0]["prediction"] == "Not Helpful" and rows[0]["n_rows"] == 49


def test_sample_at_threshold_10_joint(spark):
    nodes, _ = fit_tree(sample_features(spark), feat.FEATURES, feat.TARGET, feat.domain_table(spark), 10)
    t = _table(nodes)
    assert t["r"]["split_attribute"] == "verified_purchase" and t["r"]["n_rows"] == 49
    assert t["r.00"]["split_attribute"] == "star_rating" and t["r.00"]["n_rows"] == 43
    assert t["r.00.00"]["prediction"] == "Not Helpful" and t["r.00.00"]["n_rows"] == 7
    assert t["r.00.01"]["split_attribute"] == "review_length" and t["r.00.01"]["n_rows"] == 36
    assert t["r.00.01.00"]["split_attribute"] == "vine" and t["r.00.01.00"]["gain"] == pytest.approx(0, abs=1e-12)
    assert t["r.00.01.00.00"]["prediction"] == "unknown" and t["r.00.01.00.00"]["n_rows"] == 0
    assert t["r.00.01.00.01"]["prediction"] == "Not Helpful" and t["r.00.01.00.01"]["n_rows"] == 29
    assert t["r.00.01.01"]["prediction"] == "Not Helpful" and t["r.00.01.01"]["n_rows"] == 7
    assert t["r.01"]["prediction"] == "Helpful" and t["r.01"]["n_rows"] == 6
    assert len(t) == 9


def test_sample_at_threshold_10_shannon_splits_on_length(spark):
    nodes, _ = fit_tree(sample_features(spark), feat.FEATURES, feat.TARGET, feat.domain_table(spark), 10,
                        criterion="shannon")
    assert _table(nodes)["r.00"]["split_attribute"] == "review_length"


def test_empty_input_gives_one_unknown_leaf(spark):
    empty = spark.createDataFrame([], "a string, t string")
    dom = spark.createDataFrame([("a", "x", 0)], "attribute string, value string, ordinal int")
    rows = fit_tree(empty, ["a"], "t", dom, 1)[0].collect()
    assert [(r["node_id"], r["prediction"], r["n_rows"]) for r in rows] == [("r", "unknown", 0)]


def test_threshold_boundary(spark):
    rows = [("a", "x")] * 5 + [("b", "y")] * 5
    df = spark.createDataFrame(rows, "a string, t string")
    dom = spark.createDataFrame([("a", "a", 0), ("a", "b", 1)], "attribute string, value string, ordinal int")
    assert fit_tree(df, ["a"], "t", dom, 11)[0].count() == 1
    assert fit_tree(df, ["a"], "t", dom, 10)[0].count() == 3


def test_identical_attributes_choose_the_first(spark):
    rows = [("a", "a", "x")] * 6 + [("b", "b", "y")] * 4
    df = spark.createDataFrame(rows, "p string, q string, t string")
    dom = spark.createDataFrame(
        [(c, v, i) for c in "pq" for i, v in enumerate("ab")], "attribute string, value string, ordinal int"
    )
    root = _table(fit_tree(df, ["p", "q"], "t", dom, 2)[0])["r"]
    assert root["split_attribute"] == "p"


def _brute(spark, data_dir, criterion, threshold=500, keys=None):
    counts = training.review_counts(spark, data_dir)
    train = counts.filter("is_train").groupBy(*feat.FEATURES, feat.TARGET).agg(F.sum("n").alias("n"))
    rows = [(r["star_rating"], r["review_length"], str(r["vine"]).lower(), str(r["verified_purchase"]).lower(),
             r["helpful_vote"], r["n"]) for r in train.collect()]
    return id3(rows, feat.FEATURES, feat.REVIEW_DOMAINS, threshold, criterion)


@pytest.mark.parametrize("criterion", ["joint", "shannon"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews_tree_matches_brute_force(spark, criterion, folder):
    import os

    from fixtures import data_root

    data_dir = os.path.join(data_root(), folder)
    counts = training.review_counts(spark, data_dir)
    nodes, _ = training.fit_counts(counts, spark, criterion)
    _same_tree([tuple(r) for r in nodes.select(*NODE_COLUMNS).collect()], _brute(spark, data_dir, criterion))


def test_threshold_sweep_matches_separate_fits(spark, sf0001):
    sweep = {r["threshold"]: r for r in training.threshold_sweep(spark, sf0001, (50, 500)).collect()}
    for t in (50, 500):
        assert sweep[t]["n_nodes"] == len(_brute(spark, sf0001, "joint", threshold=t))


def test_category_trees_match_brute_force(spark, sf001):
    nodes = training.id3_fit_by_category(spark, sf001)
    counts = training.review_counts(spark, sf001, ["category"]).filter("is_train")
    for cat in [r["category"] for r in counts.select("category").distinct().collect()]:
        rows = [(r["star_rating"], r["review_length"], str(r["vine"]).lower(),
                 str(r["verified_purchase"]).lower(), r["helpful_vote"], r["n"])
                for r in counts.filter(F.col("category") == cat).collect()]
        want = id3(rows, feat.FEATURES, feat.REVIEW_DOMAINS, 500)
        got = [tuple(r) for r in nodes.filter(F.col("category") == cat).select(*NODE_COLUMNS).collect()]
        _same_tree(got, want)


def test_document_tree_matches_brute_force(spark, sf001):
    nodes = documents.id3_fit_documents(spark, sf001)
    rows = documents.labelled_documents(spark, sf001)
    doms = {}
    for r in observed_domains(rows, documents.ATTRIBUTES).collect():
        doms.setdefault(r["attribute"], []).append((r["ordinal"], r["value"]))
    doms = {a: [v for _, v in sorted(vs)] for a, vs in doms.items()}
    train = [(r["lang"], r["source"], r["length_bin"], r["quality"], 1)
             for r in rows.filter("is_train").collect()]
    want = id3(train, documents.ATTRIBUTES, doms, documents.THRESHOLD)
    _same_tree([tuple(r) for r in nodes.select(*NODE_COLUMNS).collect()], want)


def test_children_add_up_and_each_row_reaches_one_leaf(spark, sf001):
    counts = training.review_counts(spark, sf001)
    nodes, levels = training.fit_counts(counts, spark)
    t = _table(nodes)
    for node_id, r in t.items():
        if r["split_attribute"]:
            kids = [c for c in t.values() if c["parent_id"] == node_id]
            assert sum(c["n_rows"] for c in kids) == r["n_rows"]
    test = training._test_rows(spark, sf001)
    routed = route(test, nodes, feat.FEATURES, max_depth=levels - 1)
    assert routed.count() == test.count()
    leaves = {k for k, r in t.items() if r["prediction"] is not None}
    assert {r["leaf_id"] for r in routed.select("leaf_id").distinct().collect()} <= leaves


def test_result_does_not_depend_on_partitioning(spark, sf001):
    counts = training.review_counts(spark, sf001)
    a = sorted(tuple(r) for r in training.fit_counts(counts, spark)[0].collect())
    b = sorted(tuple(r) for r in training.fit_counts(counts.repartition(7), spark)[0].collect())
    assert a == b


def test_node_table_round_trips_through_parquet(spark, sf001):
    stored = training.id3_fit(spark, sf001)
    again = spark.read.parquet(stored.inputFiles()[0].rsplit("/", 1)[0])
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, again.collect()))
