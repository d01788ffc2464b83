import os
import random

import numpy as np
import pytest
import sentencepiece

from canopy.llm import jobs, pieces


@pytest.fixture(scope="module")
def model():
    return jobs.rank_file(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(6)
    parts = ["a", "aa", "the", "in", "er", "ing", " ", "  ", "    ", "\n", "\t", "é", "ß", "日本", "😀", "1", "2024", ".", "...", "==", "Th", "▁", "zzz"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(4000)] + ["", None, "x" * 3000, " ", "ab" * 500]


def test_equals_the_library(spark, model, odd):
    texts = made_up_texts() + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.decoded(pieces.encoded(docs, model), model).collect():
        assert r.ids == processor.encode(texts[r.doc_id] or ""), repr(texts[r.doc_id])[:200]
        assert r.decoded == processor.decode(r.ids)


def test_suffixes_sort_like_slices():
    codes = np.array([3, 3, 1, 0, 3, 3, 1, 65000, 0, 3, 3, 3, 3, 3, 3, 3, 0, 7])
    order = pieces.suffix_order(codes, 6)
    windows = [[*codes[i : i + 8], *[0] * 8][:8] for i in order]
    assert sorted(order) == list(range(len(codes))) and windows == sorted(windows)
    assert len(pieces.suffix_order(codes[:0], 6)) == 0
