"""Mine hard negatives: vectors of another label that score just below a positive.

Scores are inner products of whole numbers and have to be exact, since they are
compared with limits and with each other. They are multiplied in a residue number
system: the components modulo a few small primes are small enough that a
single-precision matrix product of them is exact, and the remainders of all primes
give the signed score back (Chinese remainder theorem). As many primes are used as
the lengths of the vectors call for.

First every anchor meets the vectors of its own label and keeps the best as
positives. Each positive sets a window of scores, a little below its own, from
which the best vectors of other labels are taken. Both steps compare blocks of
anchors with blocks of vectors; a block keeps only its best matches, and the best of
all blocks are found by Spark. A label with many vectors has many blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripmarts.llm.text import stored

#: Vectors and anchors that one task compares at a time.
VECTOR_BLOCK = 8192
ANCHOR_BLOCK = 8192
#: Anchors whose scores with a block are held in memory at once.
TILE = 256
#: Whole numbers up to this one are exact in single precision.
EXACT = 1 << 24


def residue_primes(size: int, bound: int) -> list[int]:
    """Primes for exact products of vectors with ``size`` components whose scores lie within ``bound``."""
    half = isqrt(EXACT // max(size, 1))
    if half < 2:
        raise ValueError(f"vectors of {size} components are too long for single precision")
    found, product, number = [], 1, 2 * half + 1
    while product <= 2 * bound or not found:
        if number < 2:
            raise ValueError(f"no primes are left for scores up to {bound}")
        if all(number % k for k in range(2, isqrt(number) + 1)):
            found.append(number)
            product *= number
        number -= 1
    return found


def exact_scores(anchors: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of all rows, ``TILE`` anchors at a time: the first anchor's row and the scores."""
    size = vectors.shape[1]
    lengths = [float(np.sqrt((rows.astype(np.float64) ** 2).sum(1).max(initial=0))) for rows in (anchors, vectors)]
    primes = residue_primes(size, int(lengths[0] * lengths[1] * (1 + 1e-9)) + 1)

    def centred(numbers: np.ndarray, prime: int) -> np.ndarray:
        return (numbers + prime // 2) % prime - prime // 2

    left, right = ([centred(rows, p).astype(np.float32) for p in primes] for rows in (anchors, vectors.T))
    for start in range(0, len(anchors), TILE):
        total, scale = 0, 1
        for prime, a, v in zip(primes, left, right):
            missing = (a[start : start + TILE] @ v).astype(np.int64) - total
            # The next digit makes up what is missing modulo this prime; centred digits add up to a signed score.
            total = total + centred(missing % prime * pow(scale, -1, prime), prime) * scale
            scale *= prime
        yield start, total


def labelled_vectors(vectors: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """vec_id, label, x (each component times ``scale``, rounded down) and size.

    ``vectors`` needs vec_id and embedding; ``label`` is an expression on its columns.
    Rows with a null label or vector, or with a component that is null or not finite,
    are left out; so are vectors too long for their product with themselves to fit a long.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )
    x = F.transform("embedding", lambda v: F.floor(F.lit(scale) * v.cast("double")))
    squares = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    rows = vectors.select("vec_id", label.cast("long").alias("label"), "embedding").filter(usable & F.col("label").isNotNull())
    return rows.select("vec_id", "label", x.alias("x"), F.size("embedding").alias("size")).filter(squares < float(1 << 60))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return pa.concat_arrays([pa.array([], pa.int64()), *(c.flatten() for c in column.chunks)]).to_numpy().reshape(len(column), size)


def _positives(count: int):
    """The best vectors of a block for every anchor, all of one label."""

    def search(key: tuple, anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(vectors):
            size = key[0].as_py()
            vectors = vectors.sort_by("vec_id")
            own, ids = anchors["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            for start, scores in exact_scores(_matrix(anchors["x"], size), _matrix(vectors["x"], size)):
                for anchor, row in zip(own[start:], scores):
                    others = np.flatnonzero(ids != anchor)
                    if len(others) > count:  # only those that reach the last place by score
                        others = others[row[others] >= np.partition(row[others], -count)[-count]]
                    best = others[np.argsort(-row[others], kind="stable")][:count]
                    found.append((np.full(len(best), anchor), ids[best], row[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(count: int, low: int, high: int):
    """The best vectors of a block in the window of every positive."""

    def search(key: tuple, anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(vectors):
            size = key[0].as_py()
            vectors = vectors.sort_by("vec_id")
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            columns = [anchors[c].to_pylist() for c in ("vec_id", "label", "positives")]
            for start, scores in exact_scores(_matrix(anchors["x"], size), _matrix(vectors["x"], size)):
                for anchor, label, positives, row in zip(*(c[start:] for c in columns), scores):
                    # -(-a // b) rounds up: the lowest and highest score of each window.
                    windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
                    near = np.flatnonzero((row >= min(w[0] for w in windows)) & (row <= max(w[1] for w in windows)))
                    near = near[labels[near] != label]
                    near = near[np.argsort(-row[near], kind="stable")]
                    falling = -row[near]
                    for positive, (least, most) in zip(positives, windows):
                        first, last = np.searchsorted(falling, -most), np.searchsorted(falling, -least, side="right")
                        best = near[first : min(last, first + count)]
                        told = (anchor, positive["positive_id"], positive["positive_score"])
                        found.append((*(np.full(len(best), value) for value in told), ids[best], row[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _compared(anchors: DataFrame, vectors: DataFrame, keys: list[str], search: Callable, schema: str) -> DataFrame:
    """``search`` on all blocks of anchors and of vectors that agree in ``keys``."""
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))  # columns apart from those of ``vectors``

    def in_blocks(rows: DataFrame, most: int, name: str) -> tuple[DataFrame, DataFrame]:
        sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias(f"{name}s"))
        block = F.pmod(F.xxhash64("vec_id"), F.col(f"{name}s")).alias(name)
        return rows.join(sizes, keys).select(*rows.columns, block), sizes

    asked, asked_blocks = in_blocks(anchors, ANCHOR_BLOCK, "anchor_block")
    among, among_blocks = in_blocks(vectors, VECTOR_BLOCK, "vector_block")
    numbers = lambda name: F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name)
    asked = asked.join(among_blocks, keys).select(*asked.columns, numbers("vector_block"))
    among = among.join(asked_blocks, keys).select(*among.columns, numbers("anchor_block"))
    group = [*keys, "anchor_block", "vector_block"]
    return asked.groupBy(*group).cogroup(among.groupBy(*group)).applyInArrow(search, schema)


def _best(matches: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = W.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``vectors`` comes from ``labelled_vectors`` with unique vec_id; ``is_anchor`` picks the
    anchors by vec_id. An anchor's positives are the ``positives`` other vectors of its
    label with the highest scores. Its negatives for a positive are the ``negatives``
    best vectors of other labels that score ``low`` to ``high`` percent of the positive's
    score, so a positive below zero has none. Ties go to the smaller vec_id. Only
    vectors with as many components are compared. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; where fewer match, fewer
    rows, and none for an empty table.
    """
    rows = stored(vectors)
    anchors = rows.filter(is_anchor)
    long = lambda *names: ", ".join(f"{name} long" for name in names)
    own = _compared(anchors, rows, ["size", "label"], _positives(positives), long("anchor_id", "positive_id", "positive_score"))
    best = _best(own, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(windows, "vec_id"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _compared(asked, rows, ["size"], _negatives(negatives, low, high), long(*names))
    ranked = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
