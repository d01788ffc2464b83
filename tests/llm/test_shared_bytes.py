import hashlib
import random

import numpy as np
import pytest

from canopy.llm import jobs, shared_bytes, suffix_arrays


def plain(texts: list[tuple[int, str | None]], window: int) -> dict[int, tuple]:
    """The cut by looking up every string of ``window`` bytes in a dictionary."""
    raw = {i: (t or "").encode() for i, t in texts}
    first: dict[bytes, int] = {}
    for i in sorted(raw):
        for at in range(len(raw[i]) - window + 1):
            first.setdefault(raw[i][at : at + window], i)
    out = {}
    for i, text in raw.items():
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if first[text[at : at + window]] < i:
                gone[at : at + window] = b"\1" * window
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return out


def test_suffixes_equal_plain_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        letters = bytes(range(1, rng.choice([2, 3, 4, 6])))
        text = bytes(rng.choices(letters, k=rng.randint(0, 40))) + b"\0"
        reach = rng.choice([1, 3, 8, 50])
        data = np.frombuffer(text, np.uint8)
        order = suffix_arrays.order(data, reach)
        starts = [text[i : i + reach] for i in order]
        assert sorted(order.tolist()) == list(range(len(text))) and starts == sorted(starts)
        shared = suffix_arrays.common_prefixes(data, order, reach)
        for a, b in zip(order[:-1], order[1:]):
            k = 0
            while k < reach and max(a, b) + k < len(text) and text[a + k] == text[b + k]:
                k += 1
            assert shared[b] == k


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_equals_plain_lookup(spark, rows_by_id, request, folder):
    folder = request.getfixturevalue({"odd": "odd", "sf0.001": "sf0001"}[folder])
    texts = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert rows_by_id(jobs.shared_byte_strings(spark, folder)) == plain(texts, 50)


def test_hot_passages_runs_and_borders(spark, rows_by_id):
    """The texts are made up for the test."""
    rng = random.Random(3)
    line = "this line stands in very many documents, äöü, word for word. "
    noise = lambda n: "".join(rng.choices("abc déf😀", k=n))
    texts = [(i, noise(rng.randint(0, 40)) + line * rng.randint(0, 2) + noise(rng.randint(0, 90))) for i in range(300)]
    texts += [(300, "a" * 5000), (301, "b" + "a" * 70), (302, None), (303, ""), (304, texts[5][1]), (305, "x" * 49), (306, "x" * 49)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    out = shared_bytes.remove_shared(docs).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")
    assert rows_by_id(out) == plain(texts, 50)


def test_long_texts_are_read_in_steps(spark, rows_by_id, monkeypatch):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=1_100_000))
    texts = [(1, long), (2, long[1_048_500:1_048_700] + "!" + long[:120])]
    out = shared_bytes.remove_shared(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows_by_id(out.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans")) == {1: (1_100_000, 0, 0), 2: (321, 320, 2)}


def test_repeated_ids_null_ids_and_own_columns(spark):
    text = "one passage that is longer than fifty bytes, and the same in all rows"
    rows = [(4, text, 1, "v"), (4, text, 2, "v"), (None, text, 3, "v"), (9, text, 4, "v")]
    out = shared_bytes.remove_shared(spark.createDataFrame(rows, "doc_id long, text string, runs int, kept string"))
    assert out.columns == ["doc_id", "text", "runs", "n_bytes", "n_removed", "n_spans", "kept"]
    assert {r.runs: r.n_removed for r in out.collect()} == {1: 0, 2: 0, 3: 0, 4: len(text)}
    empty = shared_bytes.remove_shared(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.collect() == []


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_exactly_the_common_grams_are_marked(n):
    rng = np.random.default_rng(n)
    grams = rng.integers(0, 1 << 63, 20_000, np.uint64)
    common = np.sort(grams[:n])
    want = np.where(np.isin(grams, common), grams | np.uint64(1 << 63), grams)
    shared_bytes._marked(grams, common)
    assert (grams == want).all()
