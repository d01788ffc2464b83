import random

from pyspark.sql import functions as F

from canopy.llm import search as s


def plain(rows, k):
    out = []
    for q, v in rows:
        if q % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(v, x)), i) for i, x in rows if i != q]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(s, "RANGE", 90)
    monkeypatch.setattr(s, "CHUNK", 7)
    monkeypatch.setattr(s, "BLOCK", 8)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-9, 9) for _ in range(6)]) for i in range(400)]
    rows += [(i, [3, 3, 3, 3, 3, 3]) for i in range(400, 480)] + [(500, [2**40] * 6), (501, [-(2**18)])]
    vectors = spark.createDataFrame(rows + rows[:40] + [(None, [1]), (600, None)], "id long, v array<long>")
    got = sorted(tuple(r) for r in s.search(vectors, F.col("id") % 20 == 0).collect())
    assert got == plain(rows, 20)


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [2])], "id long, v array<long>")
    assert [tuple(r) for r in s.search(vectors, F.col("id") == 0).collect()] == [(0, 1, 1, 2)]
    assert s.search(vectors.limit(0), F.col("id") == 0).count() == 0


def test_whole_numbers(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(s.whole_numbers(F.col("v"), 64)).collect()] == [[32, -1], None, None, None, None, []]
