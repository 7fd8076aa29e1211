"""Quality classifier on hashed word n-grams.

Words keep their case, and runs of signs count as words of their own, so junk
shows in n-grams that many texts share. A word that repeats the one before it
pairs up as the same feature whatever the word is. Each feature weighs by its
share of the text, so a long text is judged like a short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmarts.llm.ftrl import Model, Settings, labelled_sample, score, train
from tripmarts.llm.hashing import byte_class, grams, word_hashes

SETTINGS = Settings(alpha=1.0, l1=0.5, l2=0.01)
#: Labelled documents that the weights are fitted on, at most.
SAMPLE_ROWS = 10_000
#: A feature that makes up a tenth of a text has the value 1.
SCALE = 10.0

_CASED_LETTERS = byte_class(lambda b: b >= 128 or 97 <= b <= 122 or 65 <= b <= 90, fold_case=False)
_SIGNS = byte_class(lambda b: 33 <= b < 127 and not chr(b).isalnum())
_REPETITION = np.uint64(0x5EED)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and value of every word and adjacent pair, of letters and of signs."""
    words, offsets = word_hashes(texts, _CASED_LETTERS)
    signs, sign_offsets = word_hashes(texts, _SIGNS)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
    found = [
        grams(words, offsets),
        grams(words, offsets, 1),
        grams(signs, sign_offsets),
        grams(signs, sign_offsets, 1),
        (rows[again], np.full(len(again), _REPETITION)),
    ]
    rows, hashes = (np.concatenate(x) for x in zip(*found))
    length = np.maximum(np.diff(offsets), 1)
    return rows, hashes, SCALE / length[rows]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on ``labels(doc_id, quality)`` and the texts of ``docs``, on at most ``rows`` labelled documents."""
    return train(labelled_sample(docs, labels, "quality", rows), features, SETTINGS)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row of ``docs``; 1 is good. Null and empty texts get the score of no evidence."""
    return score(docs, model, features)
