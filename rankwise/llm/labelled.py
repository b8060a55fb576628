"""Bounded samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.llm.common import blocks


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``text`` and ``label`` of at most ``size`` labelled documents, chosen by a hash of the id.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null in either take no part, and of
    several labels of one document the highest counts.
    """
    picked = (labels.dropna(subset=["doc_id", "label"])
              .groupBy(F.col("doc_id").cast("long").alias("_labelled")).agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("_labelled"), "_labelled").limit(size))
    # No more than ``size`` rows of two numbers are broadcast.
    return (docs.select(F.col("doc_id").cast("long").alias("_labelled"), "text")
            .join(F.broadcast(picked), "_labelled").select("text", "label"))


def scorer(score: Callable[[pa.Array], np.ndarray]) -> Callable[[str], Column]:
    """Turn a function from texts to probabilities into a column function."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [score(b.column("text")) for b in blocks(iter([pa.record_batch({"text": texts})]))]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return scored


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Plain Adam steps over a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(v / (1 - 0.999 ** self.step)) + 1e-8)
