"""Small tables with rows per pickup date, from which questions about any dates are answered without the trips.

Their measures merge: sums add up, and sketches of several dates combine into the
sketch of all their trips. So a load only has to redo the dates it changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.operators import dashboard

#: Registers of a date's route sketch as a power of two: a standard error of 0.4 %.
ROUTE_SKETCH_BITS = 16
#: Size of a date's sketch of totals: ranks are off by 0.25 % of the trips at most, in 99 of 100 cases.
TOTAL_SKETCH_SIZE = 2000


@dataclass(frozen=True)
class DateSummary:
    """A stored table's name and how its rows come from fact trips and the zone dimension.

    The rows carry pickup_date and ``rows``, a number of trips that is never NULL.
    """

    name: str
    of: Callable[[DataFrame, DataFrame], DataFrame]


def dashboard_cells(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cells of all trips per pickup date, with the columns that a dashboard filter tests."""
    everything = dashboard.TripFilter(start=None, boroughs=[], payments=[])
    trips = dashboard.filtered_trips(fact, dimension, everything)
    return dashboard.cells(trips, "pickup_date", "payment_type", "d_borough")


def trip_sketches(fact: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Per pickup date its number of trips and sketches of their routes and totals."""
    return fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.xxhash64("pu_location_id", "do_location_id"), ROUTE_SKETCH_BITS).alias("routes"),
        F.kll_sketch_agg_double("total_amount", TOTAL_SKETCH_SIZE).alias("totals"),
    )


DASHBOARD_CELLS = DateSummary("dashboard_cells", dashboard_cells)
TRIP_SKETCHES = DateSummary("trip_sketches", trip_sketches)


def range_stats(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Trips, distinct routes, median and 95th percentile of the totals for each date range.

    ``ranges`` holds start_day and end_day, both included. The number of trips is exact,
    the rest estimated. A range without trips has 0 trips and routes and NULL totals.
    """
    days = ranges.distinct().select("start_day", "end_day", F.explode(F.sequence("start_day", "end_day")).alias("pickup_date"))
    merged = days.join(sketches, "pickup_date", "left").groupBy("start_day", "end_day").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("trips"),
        F.hll_union_agg("routes").alias("routes"),
        F.kll_merge_agg_double("totals", TOTAL_SKETCH_SIZE).alias("totals"),
    )

    def total_at(share: float):
        return F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(share)))

    return merged.select(
        "start_day", "end_day", "trips",
        F.coalesce(F.hll_sketch_estimate("routes"), F.lit(0)).alias("approx_routes"),
        total_at(0.5).alias("median_total"), total_at(0.95).alias("p95_total"),
    )
