"""Cuts, words, pruning and validation, compared with plain Python over the same rows."""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from bruteforce import gain, id3
from canopy.functions.columns import fold_of, is_train_key, words_of
from canopy.operators import features as feat
from canopy.plans import feeds, reviews, texts, training, validation
from canopy.sources import lines
from canopy.sources.tables import read_reviews

KEEP = ["review_id", "review_body", "received_at", "product_category"]


def same(got, want):
    """Rows with equal values, doubles up to rounding."""
    tidy = lambda rows: sorted(([round(v, 8) + 0.0 if isinstance(v, float) else v for v in r] for r in rows), key=repr)
    assert tidy(map(tuple, got)) == tidy(want)


@pytest.fixture(scope="module")
def rows(spark, odd):
    raw = feat.parse_reviews(read_reviews(spark, odd), KEEP)
    return raw.withColumn("fold", fold_of("review_id")).withColumn("train", is_train_key("review_id")).collect()


def _values(r):
    return tuple(str(r[a]).lower() if a in feat.FLAG_FEATURES else r[a] for a in feat.FEATURES)


def _tree(rows):
    """Nodes by id: (split attribute, prediction, children by edge value)."""
    counted = [(*v, n) for v, n in Counter((*_values(r), r.helpful_vote) for r in rows).items()]
    table = id3(counted, feat.FEATURES, feat.REVIEW_DOMAINS, 500)
    nodes = {r[0]: {"split": r[5], "prediction": r[7], "kids": {}, "row": r} for r in table}
    for r in table:
        if r[1]:
            nodes[r[1]]["kids"][r[4]] = r[0]
    return nodes


def _path(nodes, r):
    at = ["r"]
    while nodes[at[-1]]["split"]:
        at.append(nodes[at[-1]]["kids"][_values(r)[feat.FEATURES.index(nodes[at[-1]]["split"])]])
    return at


def _right(nodes, rows):
    return sum(nodes[_path(nodes, r)[-1]]["prediction"] == r.helpful_vote for r in rows)


def _scored(nodes, test):
    right = _right(nodes, test)
    return right, right / len(test) if test else None


def test_cross_validation(spark, odd, rows):
    want = []
    for k in range(5):
        train, test = [r for r in rows if r.fold != k], [r for r in rows if r.fold == k]
        nodes = _tree(train)
        leaves = sum(n["split"] is None for n in nodes.values())
        want.append((k, len(train), len(test), leaves, nodes["r"]["split"], *_scored(nodes, test)))
    same(validation.cross_validate(spark, odd).collect(), want)
    assert all((r.fold == 4) != r.train for r in rows)


def test_backtest(spark, odd, rows):
    quarter = lambda r: r.received_at.date().replace(month=(r.received_at.month - 1) // 3 * 3 + 1, day=1)
    want = []
    for q in sorted({quarter(r) for r in rows})[1:]:
        train = [r for r in rows if quarter(r) < q]
        known = {r.review_id for r in train}
        test = [r for r in rows if quarter(r) == q and r.review_id not in known]
        nodes = _tree(train)
        want.append((q, len(train), len(test), nodes["r"]["split"], *_scored(nodes, test)))
    same(validation.backtest_by_quarter(spark, odd).collect(), want)


def test_pruning(spark, odd, rows):
    nodes = _tree([r for r in rows if r.fold < 3])
    labels, held = defaultdict(Counter), defaultdict(list)
    for r in rows:
        for node in _path(nodes, r):
            if r.fold < 3:
                labels[node][r.helpful_vote] += 1
            elif r.fold == 3:
                held[node].append(r)
    before = len(nodes)

    def prune(node):
        here = nodes[node]
        if not here["split"]:
            return sum(r.helpful_vote == here["prediction"] for r in held[node])
        subtree = sum(prune(k) for k in here["kids"].values())
        majority = min(labels[node], key=lambda v: (-labels[node][v], v))
        as_leaf = sum(r.helpful_vote == majority for r in held[node])
        if as_leaf >= subtree:
            gone = [n for n in nodes if n.startswith(node + ".")]
            for n in gone:
                del nodes[n]
            here |= {"split": None, "prediction": majority, "kids": {}, "row": (*here["row"][:5], None, None, majority, here["row"][8])}
        return max(as_leaf, subtree)

    prune("r")
    out = validation.prune_tree(spark, odd)
    same(out.collect(), [n["row"] for n in nodes.values()])
    report = {r.tree: r for r in spark.read.parquet(f"{spark.conf.get('spark.canopy.output.dir')}/prune_tree/report").collect()}
    assert report["grown"].n_nodes == before and report["pruned"].n_nodes == len(nodes)
    assert report["pruned"].n_correct == _right(nodes, [r for r in rows if r.fold == 4])


def test_cut_points(spark, odd):
    raw = read_reviews(spark, odd).selectExpr("star_rating", "helpful_votes", "review_body").collect()
    number = lambda t: int(t) if t and re.fullmatch(r"[+-]?[0-9]+", t.strip(" ")) else None
    good = [(number(r.star_rating), len((r.review_body or "").encode("utf-16-le")) // 2, number(r.helpful_votes)) for r in raw]
    good = [(s, n, v > 0) for s, n, v in good if s is not None and v is not None]
    want = []
    for k, (attribute, fixed) in enumerate((("star_rating", 3), ("review_length", 200))):
        counts = Counter((r[k], r[2]) for r in good)
        values = sorted({v for v, _ in counts})
        for formula, criterion in (("reference", "joint"), ("textbook", "shannon")):
            def at(cut):
                return gain([(v < cut, y, n) for (v, y), n in counts.items()], 0, 1, criterion)
            scored = [(round(at(c), 12), -c) for c in values[1:]]
            best = -max(scored)[1] if scored else None
            want.append((attribute, formula, best, at(best) if scored else None, fixed, at(fixed)))
    got = texts.best_cut_points(spark, odd)
    same(got.collect(), want)
    ranking = {r.attribute: (r.gain_joint, r.gain_shannon) for r in reviews.gain_ranking(spark, odd).collect()}
    for r in got.collect():
        assert r.reference_gain == pytest.approx(ranking[r.attribute][r.formula == "textbook"], abs=1e-9)


def _words(text):
    """Words by looking at every character's category."""
    out, word = [], ""
    for c in text or "":
        kind = unicodedata.category(c)
        if kind[0] == "L" or kind == "Nd" or (word and kind[0] == "M"):
            word += c
        elif word:
            out, word = [*out, word.lower()], ""
    return out + [word.lower()] * bool(word)


def test_words_of_odd_texts(spark):
    made_up = ["Great<br />", "&#34;Zoë's&#34; 2nd", "éa ́b", "日本語です。ok", "ÀÉ_x-١٢ ²", "", None, "😀a😀", "ΟΔΟΣ"]
    got = spark.createDataFrame([(t,) for t in made_up], "t string").select(words_of("t")).collect()
    assert [r[0] for r in got] == [_words(t) for t in made_up]


def test_word_gains(spark, odd, rows):
    n, helpful = len(rows), sum(r.helpful_vote == "Helpful" for r in rows)
    having, good = Counter(), Counter()
    for r in rows:
        for word in set(_words(r.review_body)):
            having[word] += 1
            good[word] += r.helpful_vote == "Helpful"

    def entropy(a, k):
        return -sum(x / k * math.log2(x / k) for x in (a, k - a) if x) if k else 0.0

    want = []
    for word, k in having.items():
        g = good[word]
        inner = k / n * entropy(g, k) + (n - k) / n * entropy(helpful - g, n - k)
        want.append((word, k, g, round(max(entropy(helpful, n) - inner, 0.0), 9)))
    same(texts.helpful_words(spark, odd).collect(), want)


def test_text_model(spark, odd, rows):
    seen = {label: Counter() for label in texts.LABELS}
    for r in rows:
        if r.train:
            seen[r.helpful_vote].update(_words(r.review_body))
    a, b = (seen[label] for label in texts.LABELS)
    vocabulary = set(a) | set(b)
    sizes = [sum(c.values()) + len(vocabulary) for c in (a, b)]
    of = [sum(r.train and r.helpful_vote == label for r in rows) for label in texts.LABELS]
    want = []
    for r in rows:
        if not r.train:
            odds = math.log(of[0] / of[1]) + sum(
                math.log((a[w] + 1) / sizes[0] * sizes[1] / (b[w] + 1)) for w in _words(r.review_body) if w in vocabulary
            )
            want.append((r.review_id, r.helpful_vote, odds, texts.LABELS[odds < 0]))
    same(texts.train_evaluate_text(spark, odd).collect(), want)


@pytest.mark.parametrize(("labels", "prediction"), [(["Helpful"], "Helpful"), (["Not Helpful"], "Not Helpful"), ([], "unknown")])
def test_text_model_without_a_label(spark, labels, prediction):
    from canopy.operators.text import fit_words, score_words

    train = spark.createDataFrame([("good word", y) for y in labels], "body string, label string")
    test = spark.createDataFrame([("good", 1), (None, 1), (None, 1)], "body string, mine int")
    words, prior = fit_words(train, "body", "label", texts.LABELS)
    assert [tuple(r) for r in score_words(test, "body", words, prior, texts.LABELS).collect()] == [(1, None, prediction)] * 3


def test_merged_files(spark, odd):
    fields = [f for f in lines.FIELDS]
    want = {}
    for r in feeds.upsert_reviews(spark, odd).collect():
        want[r.review_id] = (*(r[f] for f in fields), None, None)
    good = {(r.file_name, r.line_index) for r in lines.parse_review_lines(feeds.indexed_lines(spark, odd)).collect()}
    for r in sorted(feeds.indexed_lines(spark, odd).collect(), key=lambda r: (r.file_name.encode(), r.line_index)):
        if (r.file_name, r.line_index) in good:
            parts = (r.line.removesuffix("\r").split("\t") + [""] * 15)[:15]
            for k in (1, 4):
                parts[k] = int(parts[k]) if re.fullmatch(r"[+-]?[0-9]+", parts[k].strip(" ")) else None
            want[parts[2]] = (*parts, r.file_name, r.line_index)
    for _ in range(2):  # merging the same files again changes nothing
        same(feeds.merge_review_files(spark, odd).collect(), list(want.values()))
    root = os.path.join(spark.conf.get("spark.canopy.output.dir"), "merge_review_files")
    quarantined = spark.read.option("recursiveFileLookup", "true").parquet(*[e.path + "/quarantine" for e in os.scandir(root)])
    assert quarantined.count() == feeds.validate_review_lines(spark, odd).count() > 0


def test_paired_predictions(spark, odd, rows):
    nodes = _tree([r for r in rows if r.train])
    guess = lambda r: nodes[_path(nodes, r)[-1]]["prediction"]
    want = [(r.review_id, r.helpful_vote, guess(r), guess(r) == r.helpful_vote) for r in rows if not r.train]
    same(training.pair_predictions(spark, odd).collect(), want)


def test_current_versions(spark, odd, rows):
    latest = {r.review_id: r.received_at for r in feeds.upsert_reviews(spark, odd).collect()}
    current = {r.review_id: r for r in rows if latest[r.review_id] == r.received_at}.values()
    train, test = ([r for r in current if r.train == side] for side in (True, False))
    nodes = _tree(train)
    got = feeds.train_evaluate_current(spark, odd).first()
    assert (got.n_train, got.n_test, got.n_nodes, got.n_correct) == (len(train), len(test), len(nodes), _right(nodes, test))
    bad = spark.read.parquet(f"{spark.conf.get('spark.canopy.output.dir')}/train_evaluate_current/quarantine")
    assert bad.count() == len(latest) - len(current)
    raw = {(r.review_id, r.reason, r.star_rating, r.helpful_votes) for r in reviews.validate_reviews(spark, odd).collect()}
    assert {(r.review_id, r.reason, r.star_rating, r.helpful_votes) for r in bad.collect()} <= raw


def test_trees_by_category(spark, odd, rows):
    groups = defaultdict(lambda: ([], []))
    for r in rows:
        groups[r.product_category.strip().lower()][r.train].append(r)
    want = []
    for category, (test, train) in groups.items():
        nodes = _tree(train) if train else {}
        right = _right(nodes, test) if train else 0
        want.append((category, len(train), len(test), len(nodes), right, right / len(test) if test else None))
    same(training.train_evaluate_by_category(spark, odd).collect(), want)
