"""Approximate summaries and sampling of the trip fact.

Quantiles use Spark's mergeable quantile sketch and distinct counts use
HyperLogLog++, so each group keeps a fixed-size summary however many rows it
has; a hot group costs memory bounded by the accuracy, not by its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Raw columns that identify a trip.
RAW_TRIP_KEY = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance")

# Quantile sketch accuracy: the rank error is at most 1/ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000


def quantiles(
    df: DataFrame, group: Sequence[str], value: str, probabilities: Sequence[float], names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``."""
    sketch = F.percentile_approx(value, list(probabilities), accuracy).alias("_q")
    summary = df.groupBy(*group).agg(F.count(F.lit(1)).alias("trips"), sketch)
    return summary.select(*group, "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def fare_quantiles_by_borough(fact: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of fare per pickup borough."""
    return quantiles(fact, ["pu_borough"], "fare_amount", [0.25, 0.5, 0.75, 0.99], ["q25", "q50", "q75", "q99"])


def daily_duration_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of trip duration per pickup day."""
    return quantiles(fact, ["pickup_date"], "trip_duration_sec", [0.5, 0.95], ["p50", "p95"])


# Hash buckets of the bucketed distinct estimate, and the error of each bucket's sketch.
DISTINCT_BUCKETS = 64
BUCKET_RSD = 0.02


def bucketed_distinct(
    df: DataFrame, group: Sequence[str], value_hash: str, buckets: int = DISTINCT_BUCKETS, rsd: float = BUCKET_RSD
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value_hash`` values per ``group``.

    The hash space is split into ``buckets`` disjoint parts, each estimated by
    its own small HyperLogLog sketch, and the estimates are summed: the
    errors are independent, so the total's relative error is about
    ``rsd / sqrt(buckets)`` while every sketch stays a few kilobytes.
    Column: approx_distinct.
    """
    part = F.pmod(F.col(value_hash), F.lit(buckets))
    per_bucket = df.where(F.col(value_hash).isNotNull()).groupBy(*group, part.alias("_bucket")).agg(
        F.approx_count_distinct(value_hash, rsd).alias("_n")
    )
    return per_bucket.groupBy(*group).agg(F.sum("_n").cast("bigint").alias("approx_distinct"))


def trip_key_hash(raw: DataFrame) -> F.Column:
    """64-bit hash of the raw trip key with its NULL flags, so NULL parts compare equal
    and a NULL in one position never collides with the same value in another."""
    cols = [F.col(c) for c in RAW_TRIP_KEY]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def distinct_trip_keys(raw: DataFrame) -> DataFrame:
    """Row count and estimated number of distinct trip keys of a raw trip frame."""
    keyed = raw.select(trip_key_hash(raw).alias("_key"), F.lit(0).alias("_all"))
    rows = keyed.groupBy("_all").agg(F.count(F.lit(1)).alias("rows"))
    approx = bucketed_distinct(keyed, ["_all"], "_key")
    return rows.join(approx, "_all").select("rows", F.col("approx_distinct").alias("approx_trips"))


def heavy_pairs(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``min_share`` of all trips, with their trip counts.

    Pair counts are combined inside each task before the shuffle, so the
    shuffle carries at most one row per pair and task whatever the trip
    volume; the total is a window over the pair counts, in the same pass.
    """
    pairs = fact.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = F.sum("approx_trips").over(Window.partitionBy())
    return (
        pairs.withColumn("_total", total)
        .where(F.col("approx_trips") >= F.lit(min_share) * F.col("_total"))
        .drop("_total")
    )


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float = 0.01,
    fractions: Mapping[str, float] | None = None,
    seed: int = 17,
) -> DataFrame:
    """Rows drawn without replacement, independently per ``stratum`` value.

    Each row is kept with its stratum's probability (``fractions`` overrides
    ``fraction`` per value; NULL is a stratum of its own under the default).
    The draw is a per-row random number, so no stratum is ever gathered.
    """
    p = F.lit(fraction)
    if fractions:
        chain = None
        for value, frac in fractions.items():
            cond = F.col(stratum).isNull() if value is None else F.col(stratum) == value
            chain = F.when(cond, F.lit(frac)) if chain is None else chain.when(cond, F.lit(frac))
        p = chain.otherwise(F.lit(fraction))
    return df.where(F.rand(seed) < p)
