"""Logistic regression on hashed features, trained by FTRL-proximal updates.

Training sees a bounded sample of labelled texts, one after the other, in one
task: every coordinate has its own learning rate, and the L1 term keeps all
weights at zero that the labels don't support. What remains is a small sparse
vector, which every scoring task gets along with its code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.llm.hashing import text_chunks
from tripmarts.llm.workers import lean

#: Hashed features of a column of texts: per feature its text's row, its 64-bit hash and its value.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Settings(NamedTuple):
    """Learning rate ``alpha`` / (``beta`` + gradient norm), penalties, passes, and bits of the feature index."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    passes: int = 4
    bits: int = 20


class Model(NamedTuple):
    """Sorted indexes of the features with a weight, their weights, the intercept and the index bits."""

    indexes: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """text and label (0 or 1) of at most ``rows`` labelled documents, the same ones on every run.

    ``labels`` needs doc_id and the label's column; rows with a null in either
    are left out. The sample is drawn by the hash of doc_id.
    """
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"), order.alias("order"))
        .dropna()
        .orderBy("order", "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("order", "doc_id", "text", "label")


class Examples(NamedTuple):
    """Some texts' features in flat arrays: text i has those from ``ends[i - 1]`` to ``ends[i]``, the intercept last."""

    indexes: np.ndarray
    values: np.ndarray
    ends: list[int]
    labels: list[int]


def examples(texts: pa.Array, labels: list[int], features: Features, bits: int) -> Iterator[Examples]:
    """The features of labelled texts; features of a text that share an index are added up."""
    size = 1 << bits
    for low, high in text_chunks(texts):
        rows, hashes, values = features(texts.slice(low, high - low))
        each = np.arange(high - low)
        keys = np.append(rows << bits + 1 | (hashes & np.uint64(size - 1)).astype(np.int64), each << bits + 1 | size)
        keys, places = np.unique(keys, return_inverse=True)
        sums = np.bincount(places, np.append(values, np.ones(len(each))), len(keys))
        ends = np.searchsorted(keys, (each + 1) << bits + 1).tolist()
        yield Examples((keys & (2 * size - 1)).astype(np.int32), sums.astype(np.float32), ends, labels[low:high])


def fit(seen: Sequence[Examples], settings: Settings) -> np.ndarray:
    """The weights of all indexes, the intercept last, after ``settings.passes`` passes over the examples."""
    size = 1 << settings.bits
    z, n, l1 = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, settings.l1)
    l1[size] = 0  # the intercept is free

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - l1[at], 0) * -np.sign(z[at])
        return shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for some in seen:
            for start, end, y in zip([0, *some.ends], some.ends, some.labels):
                at, x = some.indexes[start:end], some.values[start:end]
                w = weights(at)
                gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
                squares = n[at] + gradient**2
                z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / settings.alpha * w
                n[at] = squares
    return weights(np.arange(size + 1))


def train(sample: DataFrame, features: Features, settings: Settings = Settings()) -> Model:
    """Fit the weights on ``sample(order, doc_id, text, label)``, a bounded set of rows.

    Without any row every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [some for b in batches for some in examples(b["text"], b["label"].to_pylist(), features, settings.bits)]
        final = fit(seen, settings)
        kept = np.flatnonzero(final)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(final[kept])], ["index", "weight"])

    ordered = sample.select("order", "doc_id", "text", "label").repartition(1).sortWithinPartitions("order", "doc_id", "label")
    found = dict(map(tuple, ordered.mapInArrow(lean(run), "index long, weight double").collect()))
    intercept = found.pop(1 << settings.bits, 0.0)
    indexes = np.array(sorted(found), np.int64)
    return Model(indexes, np.array([found[i] for i in indexes.tolist()]), intercept, settings.bits)


def score(docs: DataFrame, model: Model, features: Features) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; a text without features gets the intercept's."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << model.bits)
        dense[model.indexes] = model.weights
        for batch in batches:
            for low, high in text_chunks(batch["text"]):
                rows, hashes, values = features(batch["text"].slice(low, high - low))
                weights = dense[(hashes & np.uint64(len(dense) - 1)).astype(np.int64)]
                weighty = np.flatnonzero(weights)
                sums = np.bincount(rows[weighty], weights[weighty] * values[weighty], high - low) + model.intercept
                scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(low, high - low), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(lean(apply), T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))
