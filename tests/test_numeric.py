"""Numeric trees, track records, drift and page order, compared with plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from canopy.functions.columns import HELPFUL, NOT_HELPFUL, category_key, is_train_key, parse_int, utf16_length
from canopy.operators import features as feat
from canopy.operators.numeric_tree import fit_numeric_tree, route_numeric
from canopy.operators.ranking import places
from canopy.plans import feeds, numeric, reviews, training, validation
from canopy.sources.tables import read_reviews
from test_learning import same

LABELS = (HELPFUL, NOT_HELPFUL)


@pytest.fixture(scope="module")
def rows(spark, odd):
    raw = read_reviews(spark, odd).withColumns({"stars": parse_int("star_rating"), "length": utf16_length("review_body")})
    raw = raw.withColumns({"votes": parse_int("helpful_votes"), "category": category_key("product_category")})
    keep = ["review_id", "received_at", "customer_id", "product_id", "stars", "length", "votes", "category"]
    return feat.parse_reviews(raw, keep).withColumn("train", is_train_key("review_id")).collect()


def entropy(counts):
    total = sum(counts)
    return -sum(c / total * math.log2(c / total) for c in counts if c) if total else 0.0


def grow(data, names, node="r", depth=0, min_rows=500, max_depth=6):
    """Node rows of the tree over (values, is helpful) pairs, trying every cut of every node."""
    good = sum(y for _, y in data)
    best = None
    if depth < max_depth and len(data) >= min_rows and 0 < good < len(data):
        for k, name in enumerate(names):
            counts = defaultdict(lambda: [0, 0])
            for x, y in data:
                counts[x[k]][y] += 1
            a = b = 0
            for cut in sorted(counts):
                if a + b:
                    m = a + b
                    inner = m * entropy((a, b)) + (len(data) - m) * entropy((len(data) - good - a, good - b))
                    gain = round(entropy((good, len(data) - good)) - inner / len(data), 9)
                    if gain > 0 and (best is None or gain > best[0]):
                        best = gain, name, cut, k
                a, b = a + counts[cut][0], b + counts[cut][1]
    parent = node.rpartition(".")[0] or None
    if not best:
        label = LABELS[2 * good < len(data)] if data else "unknown"
        return [(node, parent, depth, None, None, None, label, len(data))]
    gain, name, cut, k = best
    sides = [[d for d in data if (d[0][k] < cut) == below] for below in (True, False)]
    kids = [grow(side, names, f"{node}.0{i}", depth + 1, min_rows, max_depth) for i, side in enumerate(sides)]
    return [(node, parent, depth, name, cut, gain, None, len(data)), *kids[0], *kids[1]]


def guess(nodes, names, x):
    table, at = {n[0]: n for n in nodes}, "r"
    while table[at][3]:
        at += ".00" if x[names.index(table[at][3])] < table[at][4] else ".01"
    return table[at][6]


def test_numeric_tree(spark, odd, rows):
    x = lambda r: (r.stars, r.length, int(r.vine), int(r.verified_purchase))
    want = grow([(x(r), r.helpful_vote == HELPFUL) for r in rows if r.train], feat.FEATURES)
    same(numeric.fit_numeric_tree(spark, odd).collect(), want)
    report = {r.tree: r for r in spark.read.parquet(f"{spark.conf.get('spark.canopy.output.dir')}/fit_numeric_tree/report").collect()}
    assert report["own cuts"].n_correct == sum(guess(want, feat.FEATURES, x(r)) == r.helpful_vote for r in rows if not r.train)
    assert report["fixed bins"].n_correct == training.accuracy(spark, odd).first().n_correct


@pytest.mark.parametrize("seed", range(2))
def test_small_numeric_trees(spark, seed):
    names = ["a", "b"]
    made_up = [((h % 7, h // 7 % 9000 - 4500), h % 5 < (h % 7 > 3) + 2) for h in (hash((seed, k)) for k in range(300))]
    df = spark.createDataFrame([(*x, LABELS[not y]) for x, y in made_up], "a int, b int, label string")
    nodes = fit_numeric_tree(df, names, "label", LABELS, min_rows=10, max_depth=3)
    want = grow(made_up, names, min_rows=10, max_depth=3)
    same(nodes.collect(), want)
    same(route_numeric(df, nodes, names, 3).select("a", "b", "prediction").collect(), [(*x, guess(want, names, x)) for x, _ in made_up])


def test_numeric_tree_without_rows(spark):
    none = spark.createDataFrame([], "a int, label string")
    assert [tuple(r) for r in fit_numeric_tree(none, ["a"], "label", LABELS).collect()] == [("r", None, 0, None, None, None, "unknown", 0)]


def records(rows):
    """For each distinct row, counts over the latest earlier version of every other review."""
    distinct = {(r.review_id, r.received_at): (r.customer_id, r.product_id, r.helpful_vote == HELPFUL) for r in rows}
    moments = defaultdict(list)
    for (review, at), state in distinct.items():
        moments[at].append((review, state))
    found, latest, held = {}, {}, [defaultdict(dict), defaultdict(dict)]
    for at in sorted(moments):
        for review, state in moments[at]:
            groups = [[good for o, good in held[k][state[k]].items() if o != review] for k in (0, 1)]
            found[review, at] = tuple(f(g) for g in groups for f in (len, sum))
        for review, state in moments[at]:
            for k in (0, 1):
                if review in latest:
                    del held[k][latest[review][k]][review]
                held[k][state[k]][review] = state[2]
            latest[review] = state
    return found


def test_history(spark, odd, rows):
    got = numeric.history_features(spark, odd)
    want = records(rows)
    assert {(r.review_id, r.received_at): tuple(r[c] for c in numeric.HISTORY) for r in got.collect()} == want
    assert got.count() == len(want)


def test_history_of_changed_reviews(spark):
    import datetime as dt

    made_up = [
        (f"R{h % 9}", dt.datetime(2020, 1, 1) + dt.timedelta(minutes=h // 9 % 40 * 7), h // 400 % 3, f"P{h // 1200 % 2}", LABELS[h // 2400 % 2])
        for h in (k * 7919 for k in range(200))
    ]
    distinct = {(r[0], r[1]): r for r in made_up}
    df = spark.createDataFrame(list(distinct.values()), "review_id string, received_at timestamp, customer_id long, product_id string, helpful_vote string")
    got = numeric.with_history(df).collect()
    assert {(r.review_id, r.received_at): tuple(r[c] for c in numeric.HISTORY) for r in got} == records(df.collect())


def test_drift(spark, odd, rows):
    month = lambda r: r.received_at.date().replace(day=1)
    want = []
    for attribute in [*feat.ATTRIBUTES, "product_category"]:
        column = "category" if attribute == "product_category" else attribute
        for m in sorted({month(r) for r in rows})[1:]:
            now, old = (Counter(r[column] for r in rows if keep(month(r))) for keep in (lambda x: x == m, lambda x: x < m))
            n, k = now.total(), old.total()
            middle = [now[v] / n / 2 + old[v] / k / 2 for v in now | old]
            drift = entropy(middle) - (entropy(now.values()) + entropy(old.values())) / 2
            want.append((m, attribute, n, k, round(drift, 9)))
    same(validation.monthly_drift(spark, odd).collect(), want)


def test_page_order(spark, odd, rows):
    nodes = {r.node_id: r for r in training.id3_fit(spark, odd).collect()}
    kids = {(r.parent_id, r.edge_value): r.node_id for r in nodes.values()}

    def leaf(r):
        at = "r"
        while nodes[at].split_attribute:
            at = kids[at, str(r[nodes[at].split_attribute]).lower().replace("none", "")]
        return at

    trained = defaultdict(list)
    for r in rows:
        if r.train:
            trained[leaf(r)].append(r.helpful_vote == HELPFUL)
    latest = {r.review_id: r.received_at for r in feeds.upsert_reviews(spark, odd).collect()}
    pages = defaultdict(list)
    for r in {(r.review_id, r.received_at): r for r in rows}.values():
        if latest[r.review_id] == r.received_at:
            seen = trained[leaf(r)]
            pages[r.product_id].append((r, sum(seen) / len(seen) if seen else None))
    want = []
    for product, page in pages.items():
        page.sort(key=lambda x: x[0].review_id)
        page.sort(key=lambda x: (x[0].votes, -1 if x[1] is None else x[1], x[0].received_at), reverse=True)
        want += [(product, k + 1, r.review_id, r.votes, chance) for k, (r, chance) in enumerate(page)]
    same(feeds.order_product_reviews(spark, odd).collect(), want)


def test_places_across_buckets(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("x"))
    got = places(df, "k", F.floor(F.col("x") / 64), [F.asc("x")]).collect()
    assert all(r.place == r.x // 2 + 1 for r in got) and len(got) == 1000


def test_category_jobs_scan_the_feed_once(spark, odd):
    for job in (reviews.best_split, reviews.gain_by_category):
        plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        assert "review_body" not in plan
        assert "reviews.parquet" not in " ".join(job(spark, odd).inputFiles())
