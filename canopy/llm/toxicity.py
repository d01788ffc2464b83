"""A small convolutional text classifier for toxic language, trained in numpy.

Words (runs of letters, lower-cased) are hashed to rows of an embedding table, and so are
their stems. A word counts as the sum of both, so that inflected forms share something
while different words with the same beginning stay apart. Filters of several widths slide over them, each keeps its strongest response in the
whole text, and a logistic layer adds these up. An embedding's first value starts
from how much more often its words occur in toxic texts, so that the filters look
at telling words from the first step on.

The best threshold differs by language. The language is guessed from the text's own
function words, and the score is shifted so that each language's threshold lies at
``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.llm import words as w
from canopy.llm.columns import schema_with, without

BUCKETS = 1 << 15
SIZE = 8
FILTERS = 4
WIDTHS = (1, 2, 3)
EPOCHS = 10
BATCH = 256
STEM = 4  # bytes of a word that its inflected forms are taken to share
ROWS = 3000  # labelled texts of each class to fit on
THRESHOLD = 0.3
FUNCTION_WORDS = {
    "en": "the and of to is that with for",
    "de": "der die und das ist ein nicht mit",
    "fr": "le les et des est une du pas",
    "es": "el los y que las una por con",
}
_LETTER = np.zeros(256, bool)
_LETTER[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PAD = max(WIDTHS) - 1
_PADDING = (BUCKETS, 2 * BUCKETS + 1)  # embedding rows of a place without a word


class Model(NamedTuple):
    embedding: np.ndarray  # BUCKETS + 1 rows for words, then as many for stems; the last of each is the padding
    filters: list[np.ndarray]  # per width: (width, SIZE, FILTERS)
    bias: np.ndarray
    out: np.ndarray
    offset: float
    shift: np.ndarray  # per language, and for none


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding for each word and its stem, with padding after each text, and where each text starts."""
    data, rows = w.buffers(column)
    found = w.find(_LOWER[data], rows, _LETTER)
    n = np.diff(found.first)
    starts = np.cumsum(n + _PAD) - (n + _PAD)
    ids = np.tile(np.array(_PADDING), (int((n + _PAD).sum()), 1))
    place = np.arange(len(found.start)) + _PAD * found.row_of_word()
    stems = found._replace(end=np.minimum(found.end, found.start + STEM))
    for k, part in enumerate((found, stems)):
        ids[place, k] = (w.hashes(part) >> np.uint64(20)) % np.uint64(BUCKETS) + np.uint64(k * (BUCKETS + 1))
    return ids, starts


def _languages() -> np.ndarray:
    """One column per language that counts its function words."""
    table = np.zeros((BUCKETS + 1, len(FUNCTION_WORDS)), np.float32)
    for k, text in enumerate(FUNCTION_WORDS.values()):
        table[_buckets(pa.array([text]))[0][:-_PAD, 0], k] = 1
    return table


def _responses(tables: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Every filter's response at every word; zero at padding, the least that counts."""
    out = []
    for table in tables:
        n = len(ids) - len(table) + 1
        total = np.zeros((len(ids), FILTERS), np.float32)
        for k, part in enumerate(table):
            for column in ids[k : k + n].T:
                total[:n] += part[column]
        out.append(total)
    joined = np.concatenate(out, axis=1)
    joined[ids[:, 0] == BUCKETS] = 0
    return joined


def _tables(embedding: np.ndarray, filters: list[np.ndarray], bias: np.ndarray) -> list[np.ndarray]:
    """The embedding seen through each filter, so that a word costs a lookup."""
    tables = [np.matmul(embedding.astype(np.float32), f.astype(np.float32)) for f in filters]
    for k, table in enumerate(tables):
        table[0, : BUCKETS + 1] += bias[k * FILTERS : (k + 1) * FILTERS]  # once a word, not again with its stem
    return tables


def _language(counts: np.ndarray) -> np.ndarray:
    return np.where(counts.max(1) > 0, counts.argmax(1), len(FUNCTION_WORDS))


def _logits(model: Model, tables: list[np.ndarray], languages: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, starts = _buckets(column)
    if not len(starts):
        return np.empty(0), np.empty(0, int)
    best = np.maximum(np.maximum.reduceat(_responses(tables, ids), starts, axis=0), 0)
    return best @ model.out + model.offset, _language(np.add.reduceat(languages[ids[:, 0]], starts, axis=0))


def fit(texts: list[str], labels: list[int], share: float) -> Model:
    """Train on labelled texts; a fifth of them only sets the thresholds.

    ``share`` is how common label 1 is. Without examples of both classes every text
    gets that share as its score.
    """
    rng = np.random.default_rng(11)
    share = min(max(share, 0.01), 0.99)
    prior = float(np.log(share / (1 - share)))
    y = np.array(labels, np.float32)
    held = np.arange(len(y)) % 5 == 4
    wide = FILTERS * len(WIDTHS)
    none = np.zeros(len(FUNCTION_WORDS) + 1)
    embedding = rng.normal(0, 0.05, (2 * (BUCKETS + 1), SIZE))
    filters = [rng.normal(0, 0.1, (k, SIZE, FILTERS)) for k in WIDTHS]
    bias, out, offset = np.zeros(wide), np.full(wide, 1 / wide), 0.0
    if not 0 < y[~held].sum() < (~held).sum():
        return Model(embedding, filters, bias, np.zeros(wide), prior, none)

    docs = [_buckets(pa.array([t]))[0] for t in texts]
    train = np.flatnonzero(~held)
    seen = np.zeros((2, len(embedding)))
    for i in train:
        seen[int(y[i]), np.unique(docs[i])] += 1
    expected = seen.sum(0) * y[train].mean()
    embedding[:, 0] = np.tanh((seen[1] - expected) / np.sqrt(expected + 1) / 4)
    embedding[list(_PADDING)] = 0
    for f in filters:
        f[:, 0, :] = np.abs(f[:, 0, :]) + 1 / len(f)

    params = [embedding, *filters, bias, out]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(train)
        for at in range(0, len(train), BATCH):
            batch = train[at : at + BATCH]
            ids = np.concatenate([docs[i] for i in batch])
            ends = np.cumsum([len(docs[i]) for i in batch])
            all_responses = _responses(_tables(embedding, filters, bias), ids)
            where = np.array([a + all_responses[a:b].argmax(0) for a, b in zip([0, *ends[:-1]], ends)])
            best = np.maximum(np.take_along_axis(all_responses, where, 0), 0)
            error = (1 / (1 + np.exp(-np.clip(best @ out + offset, -30, 30))) - y[batch]) / len(batch)
            back = error[:, None] * out * (best > 0)
            grads = [np.zeros_like(p) for p in params]
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    word = ids[np.minimum(where[:, part] + j, len(ids) - 1)]
                    np.add.at(grads[0], word, (back[:, part, None] * filters[k][j].T[None])[:, :, None])
                    grads[1 + k][j] = np.einsum("bf,bfs->sf", back[:, part], embedding[word].sum(2))
            grads[0][list(_PADDING)] = 0
            grads[-2], grads[-1] = back.sum(0), best.T @ error
            step += 1
            offset -= 0.5 * float(error.sum())
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    # The sample holds more toxic texts than the corpus: move the score back, then set thresholds.
    model = Model(embedding, filters, bias, out, offset, none)
    check = pa.array([t for t, h in zip(texts, held) if h])
    z, language = _logits(model, _tables(embedding, filters, bias), _languages(), check)
    truth = y[held]
    weight = np.where(truth == 1, share / max(truth.mean(), 1e-3), (1 - share) / max(1 - truth.mean(), 1e-3))
    return model._replace(shift=_thresholds(z, language, truth, weight))


def _thresholds(z: np.ndarray, language: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How far to move each language's logits so that its best cut lies at THRESHOLD."""

    def best_cut(z, truth, weight):
        order = np.argsort(-z, kind="stable")
        z, hit, miss = z[order], np.cumsum((weight * truth)[order]), np.cumsum((weight * (1 - truth))[order])
        f1 = 2 * hit / (hit + miss + (weight * truth).sum())
        k = int(np.argmax(f1))
        return (z[k] + z[min(k + 1, len(z) - 1)]) / 2

    goal = np.log(THRESHOLD / (1 - THRESHOLD))
    if not 0 < truth.sum() < len(truth):
        return np.zeros(len(FUNCTION_WORDS) + 1)
    shift = np.full(len(FUNCTION_WORDS) + 1, goal - best_cut(z, truth, weight))
    for k in range(len(FUNCTION_WORDS)):
        own = language == k
        if truth[own].sum() >= 20 and (1 - truth[own]).sum() >= 20:
            shift[k] = goal - best_cut(z[own], truth[own], weight[own])
    return shift


def _score(model, text_col: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        tables, languages = _tables(m.embedding, m.filters, m.bias), _languages()
        for batch in batches:
            for part in w.slices(batch, text_col, 1 << 20):
                z, language = _logits(m, tables, languages, part.column(text_col))
                columns = {n: part.column(n) for n in part.schema.names}
                score = 1 / (1 + np.exp(-np.clip(z + m.shift[language], -30, 30)))
                yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(score)})

    return score


def scored(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; from THRESHOLD on a text counts as toxic.

    A null text counts as empty. An own column named score is replaced.
    """
    docs = without(docs, ["score"])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 2 * BUCKETS * SIZE numbers
    return docs.mapInArrow(_score(shared, text_col), schema_with(docs, "score double"))
