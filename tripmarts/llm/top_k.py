"""Exact top-k search by inner product over buckets of vectors of like length.

No product exceeds the product of the two lengths. Vectors are therefore
grouped by length, longest first. A query first meets the longest bucket; its
k-th best score there is a bound that later buckets must beat. The bound
divided by the largest possible product in a bucket is the cosine that a match
there needs at least. Above 1 the query skips the bucket. A high one lets a
single coordinate rule out most vectors; for a low one it is enough to leave
out the vectors that are too short. What remains is multiplied out exactly.

Buckets hold a bounded number of vectors and meet the queries in blocks of
bounded size, so no task sees all of either side.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripmarts.llm.text import stored
from tripmarts.sources.storage import bounded_broadcast

BUCKET_ROWS = 8192
QUERY_BLOCK = 2048
#: Local cosine from which one coordinate is looked at instead of the length alone.
COORDINATE_FROM = 0.5
_MATCHES = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, x (each component times ``scale``, rounded down), size and length.

    ``vectors`` needs vec_id and embedding. Vectors that are null or hold a null
    or a value that isn't finite are left out.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    )
    x = F.transform("embedding", lambda v: F.floor(F.lit(scale) * v.cast("double")))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    return vectors.filter(usable).select("vec_id", x.alias("x"), F.size("embedding").alias("size")).withColumn("length", length)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    values = column.combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy().reshape(len(column), size)


def _candidates(q: np.ndarray, q_length: float, bound: float, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket, sorted by falling length, that can reach ``bound`` with the query."""
    if bound <= 0 or not q_length:
        return np.arange(len(x))
    slack = 1 - 1e-9
    long_enough = int(np.searchsorted(-lengths, -bound / q_length * slack, side="right"))
    cosine = bound / (q_length * lengths[0]) * slack if lengths[0] else 2.0
    if cosine < COORDINATE_FROM or not long_enough:
        return np.arange(long_enough)
    focus = int(np.abs(q).argmax())
    own = q[focus] / q_length
    reach = np.sqrt(max(0.0, 1 - min(cosine, 1) ** 2) * max(0.0, 1 - own**2)) + 1e-9
    unit = x[:long_enough, focus] / lengths[:long_enough]
    # A cosine above the bound only moves the interval towards the query's own coordinate.
    low = own * cosine - reach if own > 0 else -1.0
    high = own * cosine + reach if own < 0 else 1.0
    return np.flatnonzero((unit >= low) & (unit <= high))


def _search(k: int):
    def search(key: tuple, queries: pa.Table, bucket: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(bucket):
            size = key[0].as_py()
            bucket = bucket.sort_by([("length", "descending"), ("vec_id", "ascending")])
            ids, lengths, x = bucket["vec_id"].to_numpy(), bucket["length"].to_numpy(), _matrix(bucket["x"], size)
            q_lengths = queries["length"].to_numpy()
            if lengths[0] * q_lengths.max() < 2**52:  # sums are exact as doubles, and these are faster
                x = x.astype(np.float64)
            rows = zip(queries["vec_id"].to_pylist(), q_lengths, queries["bound"].to_pylist(), _matrix(queries["x"], size).astype(x.dtype))
            for query_id, q_length, bound, q in rows:
                at = _candidates(q, q_length, bound, x, lengths)
                at = at[ids[at] != query_id]
                scores = (x[at] @ q).astype(np.int64)
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
        columns = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def _best(matches: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query.

    ``vectors`` comes from ``scaled_vectors`` with unique vec_id; ``is_query`` picks
    the queries by its columns. Returns query_id, rank (from 1), vec_id and score,
    ties going to the smaller vec_id. Only vectors with as many components are
    compared; a query with fewer than ``k`` of these gets them all.
    """
    rows = stored(vectors)
    buckets = stored(
        rows.repartitionByRange(max(1, ceil(rows.count() / BUCKET_ROWS)), F.col("length").desc(), "vec_id")
        .withColumn("bucket", F.spark_partition_id())
    )
    blocks = max(1, ceil(buckets.filter(is_query).count() / QUERY_BLOCK))
    queries = buckets.filter(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    longest = buckets.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    first = longest.groupBy("size").agg(F.min("bucket").alias("bucket"))

    def matches(asked: DataFrame) -> DataFrame:
        keys = ["size", "bucket", "block"]
        # A bucket is copied only to the blocks with a query that it could answer.
        among = buckets.join(bounded_broadcast(stored(asked.select(*keys).distinct())), ["size", "bucket"])
        asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))  # columns apart from those of ``among``
        return asked.groupBy(*keys).cogroup(among.groupBy(*keys)).applyInArrow(_search(k), _MATCHES)

    columns = ["vec_id", "x", "size", "length", "block"]
    opening = queries.select(*columns, F.lit(0.0).alias("bound")).join(first, "size")
    opened = stored(matches(opening))
    bounds = _best(opened, k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound"))
    later = longest.join(first, ["size", "bucket"], "left_anti")
    asked = (
        queries.select(*columns)
        .join(bounds, "vec_id", "left")
        .fillna(0.0, ["bound"])
        .join(later, "size")
        .filter(F.col("length") * F.col("longest") >= F.col("bound") * (1 - 1e-9))
        .drop("longest")
    )
    return _best(opened.unionByName(matches(asked)), k).select("query_id", "rank", "vec_id", "score")
