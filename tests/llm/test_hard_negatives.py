import math
import random

import pytest
from pyspark.sql import functions as F

from canopy.llm import jobs
from canopy.llm.hard_negatives import hard_negatives


def plain(rows: list[tuple], is_anchor) -> list[tuple]:
    """Every anchor against every row."""
    rows = list(dict.fromkeys((i, y, tuple(v)) for i, y, v in rows if None not in (i, y, v)))
    out = []
    for i, y, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(v, x)), j, z) for j, z, x in rows if j != i)
        for s, p, _ in [r for r in scored if r[2] == y][:5]:
            hard = [(-t, j) for t, j, z in scored if z != y and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(i, p, k + 1, j, -s, t) for k, (t, j) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_job_equals_comparing_all(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        x = r.embedding
        if r.label is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * c) for c in x]))
    got = sorted(tuple(r) for r in jobs.mined_negatives(spark, folder).collect())
    assert got == plain(rows, lambda i: i % 50 == 0) and got


def test_ties_chunks_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(0, 2), [rng.randint(-3, 9) for _ in range(rng.choice([3, 4]))]) for i in range(300)]
    rows += [(1000 + i, 1, [5, 5, 5]) for i in range(200)]  # one common vector
    rows += [rows[3], (7, None, [1, 2, 3]), (8, 1, None), (None, 1, [1, 1, 1]), (9, 1, []), (10, 2, [10**9] * 4)]
    vectors = spark.createDataFrame(rows, "id long, label int, v array<long>")
    got = hard_negatives(vectors, F.col("id") % 9 == 0, chunk=40, sample=100)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, lambda i: i % 9 == 0)
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
