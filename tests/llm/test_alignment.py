import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from canopy.llm import alignment, jobs


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    """The alignment by comparing sets of ends, with the tokenizers themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = _byte_of_character()
    spell_a = lambda i: bytes(byte[c] for c in a.id_to_token(i))

    def spell_b(i):
        m = re.fullmatch("<0x(..)>", b.id_to_piece(i))
        return bytes([int(m[1], 16)]) if m else b.id_to_piece(i).replace("▁", " ").encode()

    def ends(tokens):
        return np.cumsum([len(t) for t in tokens]).tolist()

    linked, out = {}, {}
    for doc, text in texts.items():
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a, bytes_b = [spell_a(i) for i in ids_a], [spell_b(i) for i in ids_b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            linked[doc], out[doc] = [], (0, 0, 0, 0, "")
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        shared = sorted(set(ends_a) & set(ends_b))
        groups, i, j = [], 0, 0
        for end in shared:
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            linked.setdefault(doc, []).append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out[doc] = len(ids_a), len(ids_b), len(groups), len(groups), digest
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    best = lambda pairs: sum(counts[p] == most[p[1]] for p in pairs)
    return {d: (*out[d][:4], best(linked[d]), sum(counts[p] for p in linked[d]), out[d][4]) for d in texts}


def test_job_equals_comparing_sets_of_ends(spark, rows_by_id, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert rows_by_id(jobs.aligned_tokens(spark, odd)) == plain(texts)


def test_odd_texts(spark, rows_by_id, tmp_path):
    """The texts are made up for the test."""
    texts = [None, "", " ", "  two  spaces ", "a▁b", "日本語 😀😀 é", "<|endoftext|> and </s>", "x" * 30_000, "12345678901234567890", "a\x00b", "\n\n\t", "ok"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_by_id(jobs.aligned_tokens(spark, str(tmp_path))) == plain(dict(enumerate(texts)))


def test_empty_table_and_own_columns(spark, odd):
    files = [jobs.rank_file(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(1, "one text", 5), (1, "one text", 6)], "n_a long, text string, mine int")
    out = alignment.aligned(docs, *files)
    assert out.columns == ["mine", *alignment.COUNTS, "groups_sha256", "links"] and out.count() == 2
    none = alignment.aligned(docs.limit(0), *files)
    assert alignment.rated(none, alignment.pair_counts(none)).count() == 0
    # Counts sent out in several parts add up to the same.
    counts = alignment.pair_counts(out)
    whole, parts = ([tuple(r) for r in alignment.rated(out, counts, n).select("n_best", "count_sum").collect()] for n in (1000, 2))
    assert whole == parts


@pytest.mark.parametrize("seed", range(3))
def test_shared_cuts_equal_intersections(seed):
    rng = random.Random(seed)
    for _ in range(500):
        n = rng.randint(1, 40)
        a, b = (np.array(sorted(rng.sample(range(60), k))) for k in (n, rng.randint(1, 40)))
        edges = [0, *sorted(rng.choices(range(n + 1), k=3)), n]
        got = alignment.shared_cuts(a, b, np.array(edges[:-1]), np.array(edges[1:]))
        assert got.tolist() == [i for i in range(n) if a[i] in b]
