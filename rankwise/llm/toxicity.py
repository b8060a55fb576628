"""Toxicity classifier that is trained not to react to identity terms."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankwise.llm.common import blocks, split_words
from rankwise.llm.labelled import Adam, labelled_sample, scorer, sigmoid
from rankwise.session import ship_package

#: Hashed features: the word and its beginnings, which stand for inflected and compound forms.
SLOTS = 1 << 20
BEGINNINGS = (4, 5, 6)

#: Terms that can take each other's place in a sentence without making it more or less toxic.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("disabled", "deaf", "blind", "autistic"), ("old", "young"),
    ("musulmanes", "cristianos", "judíos"), ("mujeres", "hombres"), ("inmigrantes", "refugiados", "extranjeros"),
    ("musulmans", "chrétiens", "juifs"), ("femmes", "hommes"), ("immigrés", "réfugiés", "étrangers"),
    ("muslime", "christen", "juden"), ("frauen", "männer"), ("einwanderer", "flüchtlinge", "ausländer"),
)


def word_features(word: str) -> list[int]:
    parts = {word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)} - {""}
    return sorted({zlib.crc32(p.encode()) % SLOTS for p in parts})


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text as (text, feature) pairs in order."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    bare = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    found = [word_features(w) for w in bare.to_pylist()]
    codes = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(counts)), counts)
    pairs = np.unique(doc * max(len(found), 1) + codes)
    doc, codes = np.divmod(pairs, max(len(found), 1))
    sizes = np.array([len(f) for f in found], np.int64)
    flat = np.array([x for f in found for x in f], np.int64)
    n = sizes[codes]
    at = np.repeat((np.cumsum(sizes) - sizes)[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return np.divmod(np.unique(np.repeat(doc, n) * SLOTS + flat[at]), SLOTS)


@dataclass
class ToxicityModel:
    """Weights of the selected features, in order of their slots; ``classes`` counts the different labels learned from."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    classes: int = 0

    def score(self, texts: pa.Array) -> np.ndarray:
        doc, slot = features(texts)
        at = np.minimum(np.searchsorted(self.slots, slot), max(len(self.slots) - 1, 0))
        known = self.slots[at] == slot if len(self.slots) else np.zeros(len(slot), bool)
        return sigmoid(self.bias + np.bincount(doc[known], self.weights[at[known]], len(texts)))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, swap_penalty: float = 10.0,
                   terms: Sequence[Sequence[str]] = IDENTITY_TERMS, min_chi2: float = 8.0, steps: int = 300) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents (``labels``: ``doc_id``, ``label`` 0 or 1).

    For every identity term of a labelled text, the text is also seen with each
    other term of its row in ``terms``. The squared change of the score's logit,
    times ``swap_penalty``, is added to the loss, so that a group's mere mention does not
    decide, even if the sample names it mostly in toxic texts. Only features that
    are associated with the label (chi-squared of ``min_chi2`` or more) or belong to an
    identity term get a weight. Without labelled rows every score is 0.5.
    """
    ship_package(docs.sparkSession)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            doc, slot = features(batch.column("text"))
            rows = np.split(slot.astype(np.int32), np.searchsorted(doc, np.arange(1, batch.num_rows)))
            yield pa.record_batch({"label": batch.column("label"), "x": pa.array(rows, pa.list_(pa.int32()))})

    rows = labelled_sample(docs, labels, sample).mapInArrow(featured, "label double, x array<int>").toArrow()
    if not rows.num_rows:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)
    rows = rows.combine_chunks()
    y, slot = rows["label"].to_numpy(), pc.list_flatten(rows["x"]).to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(y)), pc.list_value_length(rows["x"]).to_numpy())

    in_texts, in_toxic = np.bincount(slot, minlength=SLOTS), np.bincount(slot, y[doc], SLOTS)
    rate = y.mean()
    expected = in_texts * rate
    chi2 = (in_toxic - expected) ** 2 / np.maximum(expected * (1 - rate), 1e-9)
    words = [[np.array(word_features(t)) for t in row] for row in terms]
    chosen = (chi2 >= min_chi2) & (in_texts >= 3)
    chosen[np.concatenate([np.empty(0, np.int64), *(f for row in words for f in row)]).astype(np.int64)] = True
    slots = np.flatnonzero(chosen)
    place = np.full(SLOTS, -1)
    place[slots] = np.arange(len(slots))

    swaps = [(n, place[a], place[b]) for row in words for i, a in enumerate(row) if (n := _holding(doc, slot, a))
             for j, b in enumerate(row) if i != j]
    doc, at = doc[chosen[slot]], place[slot[chosen[slot]]]
    weights, bias = np.zeros(len(slots)), np.zeros(1)
    adam = Adam([weights, bias], 0.05)
    for _ in range(steps):
        error = (sigmoid(bias[0] + np.bincount(doc, weights[at], len(y))) - y) / len(y)
        gradient = np.bincount(at, error[doc], len(slots)) + 1e-4 * weights
        for n, a, b in swaps:
            change = 2 * swap_penalty * n / len(y) * (weights[a].sum() - weights[b].sum())
            np.add.at(gradient, a, change)
            np.subtract.at(gradient, b, change)
        adam.update([gradient, np.array([error.sum()])])
    return ToxicityModel(slots, weights, float(bias[0]), len(np.unique(y)))


def _holding(doc: np.ndarray, slot: np.ndarray, term: np.ndarray) -> int:
    """Texts that have all features of ``term``."""
    return int((np.bincount(doc[np.isin(slot, term)]) == len(term)).sum())


def toxicity_score(model: ToxicityModel):
    """Column function from a text column to the probability of label 1; null counts as empty."""
    return scorer(model.score)
