"""Toxicity classifier on hashed word n-grams and skip-grams.

Words are runs of letters in lower case, so signs and capitals can't hide
them. Features are single words, their stems, adjacent pairs and pairs with one
word between, each counted once per text: one insult weighs as much in a long
text as in a short one. A stem is a word's first bytes; it carries what was
learned of one form of a word over to its other forms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmarts.llm.ftrl import Model, Settings, labelled_sample, score, train
from tripmarts.llm.hashing import LETTERS_ONLY, first_of_each, grams, word_hashes

SETTINGS = Settings(alpha=1.0, l1=6.0)
STEM_BYTES = 6
#: Labelled documents that the weights are fitted on, at most.
SAMPLE_ROWS = 10_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and value of every distinct word, stem, pair and skip-pair of the texts."""
    words, offsets = word_hashes(texts, LETTERS_ONLY)
    stems, _ = word_hashes(texts, LETTERS_ONLY, STEM_BYTES)
    found = [grams(words, offsets, *steps) for steps in ((), (1,), (2,))]
    found.append(grams(stems ^ np.uint64(STEM_BYTES), offsets))
    rows, hashes = (np.concatenate(x) for x in zip(*found))
    rows, hashes = first_of_each(rows, hashes)
    return rows, hashes, np.ones(len(rows))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on ``labels(doc_id, toxic)`` and the texts of ``docs``, on at most ``rows`` labelled documents."""
    return train(labelled_sample(docs, labels, "toxic", rows), features, SETTINGS)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row of ``docs``; 1 is toxic. Null and empty texts get the score of no evidence."""
    return score(docs, model, features)
