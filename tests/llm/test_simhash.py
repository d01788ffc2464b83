import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from canopy.llm import simhash
from canopy.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_print(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(nodes):
    """nodes: (id, fingerprint) pairs; the smallest id reachable from each id."""
    root = {i: i for i, _ in nodes}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, p) in enumerate(nodes):
        for j, q in nodes[:k]:
            if (p ^ q).bit_count() <= 4:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in root}


def made_up_texts(n):
    """Invented texts: originals, exact copies and copies with a word changed."""
    rng = random.Random(3)
    words = [f"Wört{i}" for i in range(500)]
    texts = [None, "", " \n ", "one", "ONE", "one two THREE"]
    while len(texts) < n:
        if len(texts) > 20 and rng.random() < 0.5:
            copy = (rng.choice(texts[6:])).split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(3, 300))))
    return texts


def test_equals_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 16)
    monkeypatch.setattr(simhash, "BLOCK", 40)
    rows = list(enumerate(made_up_texts(500)))
    random.Random(1).shuffle(rows)
    out = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {r.id: r.print % (1 << 64) for r in out}
    assert prints == {i: plain_print(t) for i, t in rows}
    assert {r.id: r.component for r in out} == plain_components(sorted(prints.items()))


def test_fingerprints_a_few_bits_apart_are_all_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 300, dtype=np.int64)
    near = base.copy()
    for i in range(len(near)):
        for bit in rng.choice(63, 4, replace=False):
            near[i] ^= 1 << int(bit)
    rows = [(i, int(p)) for i, p in enumerate([*base, *near])]
    classes = spark.createDataFrame(rows, "id long, print long")
    found = {r.node: r.component for r in components(simhash._links(classes, 4)).collect()}
    want = plain_components([(i, p % (1 << 64)) for i, p in rows])
    assert found == {i: c for i, c in want.items() if i in found}
    assert all(i + 300 in found for i in range(300))


def test_every_fingerprint_of_a_repeated_id_is_compared(spark):
    far = (1 << 40) - 1
    classes = spark.createDataFrame([(1, 0), (1, far), (2, 1), (3, far - 1)], "id long, print long")
    found = components(simhash._links(classes, 4)).collect()
    assert {r.node: r.component for r in found} == {1: 1, 2: 1, 3: 1}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"a{i}" for i in range(50))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, text, 3), (9, "other words here", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.gone for r in kept.collect()) == [2, 3, 4, 5]
    assert simhash.one_of_each(docs.where(F.lit(False))).count() == 0
