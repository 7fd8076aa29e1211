"""Approximate summaries and samples of the trip fact and the raw files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators import approx, summaries
from tripmarts.plans.warehouse import input_paths, marts_for
from tripmarts.sources.storage import fresh_dir
from tripmarts.sources.trips import open_months, table_name


def approx_fare_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles and 99th percentile per pickup borough."""
    return approx.fare_quantiles_by_borough(marts_for(spark, data_dir).fact())


def approx_daily_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trip duration per day."""
    return approx.daily_duration_quantiles(marts_for(spark, data_dir).fact())


def approx_distinct_trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and estimated distinct trip keys of each monthly file."""
    trips, _ = input_paths(data_dir)
    months = open_months(spark, trips, on_missing="error")
    parts = [
        approx.distinct_trip_keys(df).select(F.lit(table_name(path)).alias("source_table"), "*")
        for path, df in months.frames
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def heavy_hitter_routes(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``min_share`` of all fact trips."""
    return approx.heavy_pairs(marts_for(spark, data_dir).fact(), min_share)


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """About ``fraction`` of the fact trips of every pickup borough."""
    return approx.stratified_sample(marts_for(spark, data_dir).fact(), "pu_borough", fraction)


def whole_weeks(first: dt.date = dt.date(2023, 1, 2), last: dt.date = dt.date(2023, 3, 26)) -> list[tuple[dt.date, dt.date]]:
    """Every range of whole weeks from ``first``, a Monday, to ``last``, a Sunday."""
    mondays = [first + dt.timedelta(weeks=k) for k in range(((last - first).days + 1) // 7)]
    return [(start, end + dt.timedelta(days=6)) for start in mondays for end in mondays if start <= end]


def date_range_trip_stats(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """How many trips and routes does each date range have, and what do its trips usually cost?

    One summary per pickup date is stored; every range is answered from these.
    """
    path = fresh_dir(spark, "trip-sketches")
    summaries.trip_sketches(marts_for(spark, data_dir).fact()).write.parquet(path)
    asked = spark.createDataFrame(whole_weeks() if ranges is None else list(ranges), "start_day date, end_day date")
    return summaries.range_stats(spark.read.parquet(path), asked)
