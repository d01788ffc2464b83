import numpy as np
import pytest

from canopy.llm.token_files import document_tokens

END = 2


def plain(ids):
    """(document, start, n_tokens, ended) by walking over the ids."""
    out, start = [], 0
    for i, token in enumerate(ids):
        if token == END:
            out.append((len(out), start, i - start, True))
            start = i + 1
    return out + ([(len(out), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("block_bytes", [2, 64, 1 << 20])
def test_equals_walking_over_the_ids(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr("canopy.llm.token_files.GROUP", 3)
    rng = np.random.default_rng(1)
    files = {"a": rng.integers(0, 9, 300), "b": np.full(40, END), "c": np.full(90, 7), "d": np.array([]), "e": [5, END], "f": [512, 2 * 256, END]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.asarray(ids, "<u2").tobytes() + b"\x02" * (name == "e"))
    got = {}
    for file, *row in document_tokens(spark, str(tmp_path), END, block_bytes=block_bytes).collect():
        got.setdefault(file[-1], []).append(tuple(row))
    assert {f: sorted(r) for f, r in got.items()} == {f: plain(ids) for f, ids in files.items() if len(ids)}
