import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from canopy.llm import jobs, packing


@pytest.fixture(scope="module")
def ranks():
    return jobs.rank_file(os.environ["TOKENIZER_DIR"])


def test_every_id_lies_in_one_place(spark, odd, ranks):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, "x  \n  y <|endoftext|>"), (-2, ""), (-3, " " * 5000), (-4, "a  <|endoftext|>  b<|endoftext|><|endoftext"), (None, "a b")], "doc_id long, text string"))
    rows = packing.packed(docs, ranks, group=300, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(
        (str(r.doc_id), [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect()
    )
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        pieces[str(r.doc_id)][r.start] = ids.tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    got = sorted((d, [i for s in sorted(p) for i in p[s]]) for d, p in pieces.items())
    assert got == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    tokens = sum(r.length for r in rows)
    assert tokens > 0.97 * 2048 * len(sequences)


def test_first_fit_takes_the_first_sequence_with_room():
    assert packing.first_fit([7, 6, 4, 3, 3], 10) == ([0, 1, 1, 0, 2], [0, 0, 6, 7, 0])
    assert packing.first_fit([], 10) == ([], [])


def test_empty_table(spark, ranks):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
