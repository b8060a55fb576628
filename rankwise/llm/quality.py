"""Document quality by attention over passages, learned from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankwise.llm.common import blocks, split_words
from rankwise.llm.labelled import Adam, labelled_sample, scorer, sigmoid
from rankwise.session import ship_package

#: Words per passage; the last passage of a text may be shorter.
PASSAGE_WORDS = 50
#: What is counted in each word, as a share of its characters.
CHARACTERS = [r"\p{Lu}", r"\p{N}", r"[^\p{L}\p{N}]", r"[%$#*&@^~=<>{}\[\]\\|_]", "!"]
FEATURES = len(CHARACTERS) + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, end to end, and the first passage of each text.

    Every text has at least one passage; an empty one has only zeros.
    """
    words, counts = split_words(texts)
    n = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(n) - n
    if not len(words):
        return np.zeros((int(n.sum()), FEATURES)), first
    coded = words.dictionary_encode()
    length = pc.utf8_length(coded.dictionary).to_numpy().astype(float)
    shares = [pc.count_substring_regex(coded.dictionary, c).to_numpy() / length for c in CHARACTERS]
    by_word = np.stack([np.log1p(length), *shares], axis=1)
    codes = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    passage = first[doc] + place // PASSAGE_WORDS
    repeated = np.zeros(len(codes))
    repeated[1:] = (codes[1:] == codes[:-1]) & (place[1:] > 0)
    size = np.bincount(passage, minlength=int(n.sum()))
    means = [np.bincount(passage, x[codes], len(size)) for x in by_word.T] + [np.bincount(passage, repeated, len(size))]
    return np.stack([*(m / np.maximum(size, 1) for m in means), size / PASSAGE_WORDS, size > 0], axis=1), first


@dataclass
class QualityModel:
    """Encoder, gated attention and output weights, with the features' means and deviations."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        """Probability of each text, and what its gradient needs."""
        encode, encode_bias, value, gate, attend, out, bias = self.weights
        h = np.tanh(x @ encode + encode_bias)
        t, g = np.tanh(h @ value), sigmoid(h @ gate)
        logit = (t * g) @ attend
        owner = np.repeat(np.arange(len(first)), np.diff([*first, len(x)]))
        a = np.exp(logit - np.maximum.reduceat(logit, first)[owner])
        a /= np.add.reduceat(a, first)[owner]
        z = np.add.reduceat(a[:, None] * h, first)
        return sigmoid(z @ out + bias[0]), z, a, h, t, g, owner

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.deviation

    def score(self, texts: pa.Array) -> np.ndarray:
        x, first = passages(texts)
        return self.forward(self.scaled(x), first)[0]


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 4_000, hidden: int = 12, steps: int = 250) -> QualityModel:
    """Fit on at most ``sample`` labelled documents (``labels``: ``doc_id``, ``label`` 0 or 1).

    Passages have no labels: gated attention learns which of them decide about a
    document. Their features are made on the executors; those of the sample are
    fitted where the job is started. Without labelled rows every score is 0.5.
    """
    ship_package(docs.sparkSession)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x, first = passages(batch.column("text"))
            rows = [part.ravel() for part in np.split(x, first[1:])]
            yield pa.record_batch({"label": batch.column("label"), "x": pa.array(rows, pa.list_(pa.float64()))})

    rows = labelled_sample(docs, labels, sample).mapInArrow(featured, "label double, x array<double>").toArrow()
    rng = np.random.default_rng(7)
    shapes = [(FEATURES, hidden), (hidden,), (hidden, hidden), (hidden, hidden), (hidden,), (hidden,), (1,)]
    weights = [rng.normal(0, 0.3, s) if s != (1,) else np.zeros(1) for s in shapes]
    if not rows.num_rows:
        weights[5][:] = 0
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    rows = rows.sort_by("label").combine_chunks()
    x = pc.list_flatten(rows["x"]).to_numpy().reshape(-1, FEATURES)
    n = pc.list_value_length(rows["x"]).to_numpy() // FEATURES
    first, y = np.cumsum(n) - n, rows["label"].to_numpy()
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    x, adam = model.scaled(x), Adam(weights, 0.02)
    for _ in range(steps):
        adam.update(_gradients(model, x, first, y))
    return model


def _gradients(model: QualityModel, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Of the mean log loss with a small penalty on the weights."""
    encode, _, value, gate, attend, out, _ = model.weights
    p, z, a, h, t, g, owner = model.forward(x, first)
    error = (p - y) / len(y)
    to_z = np.outer(error, out)[owner]
    to_a = (to_z * h).sum(axis=1)
    to_logit = a * (to_a - np.add.reduceat(a * to_a, first)[owner])
    to_t = to_logit[:, None] * attend * g * (1 - t * t)
    to_g = to_logit[:, None] * attend * t * g * (1 - g)
    to_h = (a[:, None] * to_z + to_t @ value.T + to_g @ gate.T) * (1 - h * h)
    found = [x.T @ to_h, to_h.sum(axis=0), h.T @ to_t, h.T @ to_g, (t * g).T @ to_logit, error @ z, np.array([error.sum()])]
    return [f + 1e-4 * w for f, w in zip(found, model.weights)]


def quality_score(model: QualityModel):
    """Column function from a text column to the probability of label 1; null counts as empty."""
    return scorer(model.score)
