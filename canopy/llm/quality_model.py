"""A quality score from how well a text compresses with good and with bad examples.

Two Zstandard dictionaries are built, one from good texts and one from bad. A text
that shrinks more with the good one resembles good text. The normalised difference
of the two sizes, with the sizes themselves relative to the text, goes through a
logistic calibration fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from canopy.llm import words as w
from canopy.llm.columns import schema_with, without
from canopy.llm.samples import fit_logistic

DICTIONARY_BYTES = 112_640
LEVEL = 3
ROWS = 2000  # labelled texts of each class to fit on


class Model(NamedTuple):
    good: bytes
    bad: bytes
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: use them as they are
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    plain = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**plain)
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, **plain)


def _measure(texts: list[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    sizes = np.array([(len(good.compress(t)), len(bad.compress(t)), len(t) + 1) for t in texts], float).reshape(-1, 3)
    g, b, n = sizes.T
    return np.c_[(b - g) / (b + g), np.log(g / n), np.log(b / n), np.log(n)]


def fit(texts: list[str], labels: list[int], share: float) -> Model:
    """A model from labelled texts; ``share`` is how common label 1 is.

    Every other text builds the dictionaries and the rest calibrate the score.
    Without examples of both classes every text scores ``share``.
    """
    y = np.array(labels, float)
    seen = np.arange(len(y)) % 2 == 0
    good = _dictionary([t for t, k, s in zip(texts, labels, seen) if s and k == 1])
    bad = _dictionary([t for t, k, s in zip(texts, labels, seen) if s and k == 0])
    rest = [t.encode() for t, s in zip(texts, seen) if not s]
    y = y[~seen]
    x = _measure(rest, _compressor(good), _compressor(bad))
    if not 0 < y.sum() < len(y):
        share = min(max(share, 0.01), 0.99)
        return Model(b"", b"", np.array([np.log(share / (1 - share)), 0, 0, 0, 0]), np.zeros(4), np.ones(4))
    center, scale = x.mean(0), x.std(0) + 1e-9
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return Model(good, bad, fit_logistic(np.c_[np.ones(len(x)), (x - center) / scale], y, weight), center, scale)


def _score(model, text_col: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        good, bad = _compressor(m.good), _compressor(m.bad)
        for batch in batches:
            for part in w.slices(batch, text_col):
                data, rows = w.buffers(part.column(text_col))
                raw = data.tobytes()
                x = _measure([raw[a:b] for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())], good, bad)
                z = np.c_[np.ones(len(x)), (x - m.center) / m.scale] @ m.weights
                columns = {n: part.column(n) for n in part.schema.names}
                yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))})

    return score


def scored(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that a text is good. Null counts as empty.

    An own column named score is replaced.
    """
    docs = without(docs, ["score"])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of DICTIONARY_BYTES at most
    return docs.mapInArrow(_score(shared, text_col), schema_with(docs, "score double"))
