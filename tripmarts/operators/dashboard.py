"""Dashboard datasets: one filter over the trip fact feeding five small results.

The filter becomes column predicates on the fact, so the date range prunes
the fact's date folders and the payment codes reach the Parquet scan; the
zone dimension is broadcast. Every dataset is a partial-then-final
aggregation whose result is tiny.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmarts.functions.columns import PAYMENT_FILTER_LABELS, payment_method, pickup_hour, zone_label
from tripmarts.sources.storage import bounded_broadcast

# First day the dashboard offers.
DEFAULT_START = dt.date(2023, 1, 1)
TOP_ZONES = 10


@dataclass(frozen=True)
class TripFilter:
    """Dashboard filter.

    ``start``/``end`` bound pickup_date inclusively; ``end=None`` means the
    latest day of the mart, which no fact row lies beyond. ``boroughs`` and
    ``payments`` (labels of ``PAYMENT_FILTER_LABELS``) default to every
    choice; an empty list switches that filter off, which also admits payment
    codes outside the six labels.
    """

    start: dt.date | None = DEFAULT_START
    end: dt.date | None = None
    boroughs: Sequence[str] | None = None
    payments: Sequence[str] | None = None

    def payment_codes(self) -> list[int] | None:
        labels = list(PAYMENT_FILTER_LABELS.values()) if self.payments is None else list(self.payments)
        if not labels:
            return None
        return [code for code, label in PAYMENT_FILTER_LABELS.items() if label in labels]

    def date_predicate(self, day: Column) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (day >= F.lit(self.start))
        if self.end is not None:
            cond = cond & (day <= F.lit(self.end))
        return cond

    def predicate(self) -> Column:
        """Predicate over the joined frame (fact columns plus ``d_borough``)."""
        cond = self.date_predicate(F.col("pickup_date"))
        if self.boroughs is None:
            # Every borough of the dimension is chosen; they are never NULL.
            cond = cond & F.col("d_borough").isNotNull()
        elif len(self.boroughs) > 0:
            cond = cond & F.col("d_borough").isin(list(self.boroughs))
        codes = self.payment_codes()
        if codes is not None:
            cond = cond & F.col("payment_type").isin(codes)
        return cond


def filtered_trips(fact: DataFrame, dimension: DataFrame, flt: TripFilter = TripFilter()) -> DataFrame:
    """Fact rows inner-joined to the dimension on the pickup zone, then filtered.

    Adds ``d_borough`` and ``d_zone``: the joined dimension's text.
    """
    dim = bounded_broadcast(
        dimension.select(
            F.col("location_id").alias("d_location_id"),
            F.col("borough").alias("d_borough"),
            F.col("zone").alias("d_zone"),
        )
    )
    trips = fact.where(flt.date_predicate(F.col("pickup_date")))
    joined = trips.join(dim, F.col("pu_location_id") == F.col("d_location_id"), "inner")
    return joined.where(flt.predicate())


def cells(filtered: DataFrame, *keys: str) -> DataFrame:
    """Filtered trips counted and summed per zone label, payment label, hour and borough, and per ``keys``.

    All datasets but the trend can be summed up from these cells.
    """
    keyed = filtered.select(
        *keys,
        zone_label("d_borough", "d_zone").alias("pickup_zone"),
        payment_method("payment_type").alias("payment_method"),
        pickup_hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("d_borough").alias("pickup_borough"),
        "passenger_count", "trip_distance", "total_amount", "surrogate_key",
    )
    return keyed.groupBy(*keys, "pickup_zone", "payment_method", "pickup_hour", "pickup_borough").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("surrogate_key").alias("keyed_rows"),
        F.count("total_amount").alias("totals"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("distance"),
        F.sum("total_amount").alias("revenue"),
    )


def kpis(filtered: DataFrame) -> DataFrame:
    """One row of headline figures; no matching trip gives 0 trips and NULL elsewhere."""
    return filtered.agg(
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance_miles"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"),
        F.count("surrogate_key").alias("total_trips"),
    )


def kpis_by_borough(filtered: DataFrame) -> DataFrame:
    """Headline figures per joined borough plus one all-borough row (``is_total``)."""
    rolled = filtered.rollup(F.col("d_borough").alias("pu_borough")).agg(
        F.grouping_id().alias("_level"),
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance_miles"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"),
        F.count("surrogate_key").alias("total_trips"),
    )
    return rolled.select(
        "pu_borough",
        (F.col("_level") == 1).alias("is_total"),
        "total_passengers",
        "total_distance_miles",
        "total_revenue",
        "avg_fare",
        "total_trips",
    )


def trend(daily: DataFrame, flt: TripFilter = TripFilter()) -> DataFrame:
    """Daily trips and revenue within the filter's dates; borough and payment do not apply."""
    return daily.where(flt.date_predicate(F.col("day"))).select("day", "trips", "revenue")


def top_zones(filtered: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """The ``k`` pickup labels with the highest positive revenue; ties broken by label."""
    by_label = filtered.groupBy(zone_label("d_borough", "d_zone").alias("pickup_zone")).agg(
        F.sum("total_amount").alias("total_revenue")
    )
    return (
        by_label.where(F.col("total_revenue") > 0)
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("pickup_zone"))
        .limit(k)
    )


def payment_mix(filtered: DataFrame) -> DataFrame:
    """Trips per payment label; codes without a label of their own count as 'Other'."""
    return filtered.groupBy(payment_method("payment_type").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )


def demand(filtered: DataFrame) -> DataFrame:
    """Trips per pickup hour and joined borough (text as stored)."""
    return filtered.groupBy(
        pickup_hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("d_borough").alias("pickup_borough"),
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def demand_matrix(demand_rows: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Hours by boroughs with zeros filled in.

    Spellings of a borough that differ in case or outer blanks share a column, as
    columns can't be told apart by case. Every trip of a listed borough is counted.
    """
    columns = {b.strip(" ").lower(): b.strip(" ") for b in sorted(boroughs, reverse=True)}
    borough = F.lower(F.trim("pickup_borough"))
    cells = [
        F.coalesce(F.sum(F.when(borough == key, F.col("total_trips"))), F.lit(0)).cast("bigint").alias(name)
        for key, name in sorted(columns.items())
    ]
    return demand_rows.groupBy("pickup_hour").agg(*cells).orderBy("pickup_hour")


def filter_options(dimension: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct dimension boroughs with the default date range on every row."""
    latest = daily.agg(F.max("day")).scalar()
    return dimension.select("borough").distinct().select(
        "borough",
        F.lit(DEFAULT_START).alias("default_start"),
        latest.alias("default_end"),
    )
