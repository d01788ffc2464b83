"""Queries without check SQL, compared with plain Python over the same rows."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from canopy.functions.columns import category_key
from canopy.operators import features as feat
from canopy.plans import feeds, training
from canopy.sources.tables import read_reviews


def _route(model, values):
    node = "r"
    while node in model and model[node]["prediction"] is None and model[node]["split_attribute"]:
        v = values.get(model[node]["split_attribute"])
        kids = sorted(k for k, c in model.items() if c["parent_id"] == node and c["edge_value"] == v)
        if not kids:
            break
        node = kids[0]
    pred = model.get(node, {}).get("prediction") or "unknown"
    return node, pred


def _values(r):
    return {
        "star_rating": r["star_rating"], "review_length": r["review_length"],
        "vine": str(r["vine"]).lower(), "verified_purchase": str(r["verified_purchase"]).lower(),
        "product_category": r["product_category"],
    }


def _text(model, node):
    n = model[node]
    if n["prediction"] is not None:
        return "LeafTree: " + n["prediction"]
    out = "\n DecisionTree("
    for k in sorted(c for c, v in model.items() if v["parent_id"] == node):
        out += "\t" + (n["split_attribute"] or "") + " = " + (model[k]["edge_value"] or "") + " : " + \
            _text(model, k) + " )\n"
    return out


def test_test_side_metrics_match_python_scoring(spark, sf001):
    counts = training.review_counts(spark, sf001)
    nodes, _ = training.fit_counts(counts, spark)
    model = {r["node_id"]: r.asDict() for r in nodes.collect()}
    test_rows = training._test_rows(spark, sf001).collect()
    pairs = Counter()
    leaves = Counter()
    for r in test_rows:
        leaf, pred = _route(model, _values({**r.asDict(), "product_category": None}))
        pairs[(r["helpful_vote"], pred)] += 1
        leaves[(leaf, r["helpful_vote"] == pred)] += 1
    acc = training.accuracy(spark, sf001).first()
    assert acc["n_test"] == len(test_rows)
    assert acc["n_correct"] == sum(n for (t, p), n in pairs.items() if t == p)
    got_pairs = {(r["helpful_vote"], r["prediction"]): r["n_rows"]
                 for r in training.prediction_counts(spark, sf001).collect()}
    assert got_pairs == dict(pairs)
    for r in training.leaf_test_accuracy(spark, sf001).collect():
        assert r["n_test"] == leaves[(r["leaf_id"], True)] + leaves[(r["leaf_id"], False)]
        assert r["n_correct"] == leaves[(r["leaf_id"], True)]


def test_row_index_matches_stored_order(spark, odd):
    table = pq.read_table(os.path.join(odd, "review_lines.parquet")).to_pylist()
    seen = Counter()
    want = set()
    for r in table:
        want.add((r["file_name"], seen[r["file_name"]], r["line"]))
        seen[r["file_name"]] += 1
    got = {tuple(r) for r in feeds.row_index(spark, odd).collect()}
    assert got == want


def test_sketches_stay_within_their_bounds(spark, sf001):
    raw = read_reviews(spark, sf001)
    rows = raw.select(category_key("product_category").alias("c"), "customer_id", "product_id").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r["c"]].add(r["customer_id"])
    for r in feeds.approx_distinct_reviewers(spark, sf001).collect():
        assert abs(r["est_reviewers"] - len(exact[r["category"]])) <= 0.05 * len(exact[r["category"]])
    n = len(rows)
    per_product = Counter(r["product_id"] for r in rows)
    got = {r["product_id"]: r for r in feeds.approx_top_products(spark, sf001).collect()}
    for p, c in per_product.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p]["est_rows"] - c) <= 0.01 * c
        if c < 0.005 * n:
            assert p not in got
    lengths = defaultdict(list)
    for r in raw.select(category_key("product_category").alias("c"), "review_body").collect():
        body = r["review_body"] or ""
        lengths[r["c"]].append(len(body.encode("utf-16-le")) // 2)
    for r in feeds.approx_review_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["category"]])
        k = len(values)
        slack = max(1, int(0.01 * k))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int(q * k) - slack - 1)]
            hi = values[min(k - 1, int(q * k) + slack)]
            assert lo <= r[col] <= hi
        assert r["p50"] <= r["p90"] <= r["p99"]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_train_evaluate_summary_is_consistent(spark, folder):
    from fixtures import data_root

    data_dir = os.path.join(data_root(), folder)
    row = training.train_evaluate(spark, data_dir).first()
    parsed = feat.parse_reviews(read_reviews(spark, data_dir)).count()
    assert row["n_train"] + row["n_test"] == parsed
    assert row["n_correct"] == training.accuracy(spark, data_dir).first()["n_correct"]


def test_sampled_ranking_with_the_whole_sample_equals_the_full_ranking(spark, sf001):
    from canopy.plans import reviews

    full = {r["attribute"]: (r["gain_joint"], r["rank_joint"]) for r in reviews.gain_ranking(spark, sf001).collect()}
    got = {r["attribute"]: (r["gain_joint"], r["rank_joint"])
           for r in reviews.sampled_gain_ranking(spark, sf001, fraction=1.0).collect()}
    assert set(got) == set(full)
    for a in full:
        assert got[a][0] == pytest.approx(full[a][0], abs=1e-12) and got[a][1] == full[a][1]


def test_level_summary_rows_flow_down_the_tree(spark, sf001):
    levels = {r["depth"]: r for r in training.id3_levels(spark, sf001).collect()}
    nodes = training.id3_fit(spark, sf001).collect()
    assert levels[0]["n_rows"] == sum(r["n_rows"] for r in nodes if r["depth"] == 0)
    for d in range(max(levels)):
        split_rows = sum(r["n_rows"] for r in nodes if r["depth"] == d and r["split_attribute"])
        assert levels[d + 1]["n_rows"] == split_rows
