"""Marts: the enriched trips, the trip fact, the zone dimension and daily stats.

The zone table is a hand-kept list of a few hundred rows, so both zone roles
are broadcast hash joins (after a row-count check) and the trip side is
never shuffled for them; a pickup zone holding a large share of all trips
costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.columns import (
    distance_band,
    duration_seconds,
    pickup_hour,
    speed_mph,
    zone_label,
)
from tripmarts.sources.storage import bounded_broadcast

ENRICHED_COLUMNS = (
    "surrogate_key",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "pu_zone",
    "do_zone",
    "pu_borough",
    "do_borough",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_sec",
    "trip_speed_mph",
    "trip_category",
    "trip_duration",
    "pickup_date",
    "pickup_hour",
)

FACT_COLUMNS = (
    "surrogate_key",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_date",
    "pickup_hour",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "pu_zone",
    "do_zone",
    "pu_borough",
    "do_borough",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_sec",
    "trip_speed_mph",
    "trip_category",
)

DAILY_COLUMNS = ("day", "trips", "revenue", "avg_fare", "avg_tip", "avg_trips_7d_ma")

# The daily moving average covers the current row and this many rows before it.
MOVING_AVERAGE_ROWS = 7


def _zone_role(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        F.col("zone").alias(f"{role}_zone"),
        F.col("borough").alias(f"{role}_borough"),
    )


def enrich_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips with both zones' names and boroughs and the derived trip measures.

    Both joins are left joins against the staged zones as they are, so a zone
    id listed twice doubles its trips and an unknown id leaves NULL names.
    """
    small = bounded_broadcast(zones.select("location_id", "zone", "borough"))
    joined = (
        staged.join(_zone_role(small, "pu"), "pu_location_id", "left")
        .join(_zone_role(small, "do"), "do_location_id", "left")
        .where((F.col("fare_amount") > 0) & (F.col("total_amount") > 0) & (F.col("passenger_count") > 0))
    )
    seconds = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    derived = joined.select(
        "*",
        (F.col("tpep_dropoff_datetime") - F.col("tpep_pickup_datetime")).alias("trip_duration"),
        seconds.alias("trip_duration_sec"),
        speed_mph("trip_distance", seconds).alias("trip_speed_mph"),
        F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"),
        pickup_hour("tpep_pickup_datetime").alias("pickup_hour"),
        distance_band("trip_distance").alias("trip_category"),
    )
    return derived.select(*ENRICHED_COLUMNS)


def fact_trips(enriched: DataFrame) -> DataFrame:
    """The trip fact: enriched trips without the interval column, in fact column order."""
    return enriched.select(*FACT_COLUMNS)


def zone_dimension(staged_zones: DataFrame) -> DataFrame:
    """Distinct staged zone rows (all four columns compared) with a 'borough - zone' label."""
    return (
        staged_zones.where(F.col("location_id").isNotNull())
        .distinct()
        .select("*", zone_label("borough", "zone").alias("borough_zone_name"))
    )


def daily_totals(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean tip per pickup date (partial aggregation first)."""
    return trips.groupBy(F.col("pickup_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
    )


def with_moving_average(daily: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Add the mean of trips over this day and the ``rows - 1`` day rows before it.

    The window has no partition key: it runs over one row per day, a table
    bounded by the calendar rather than by trip volume.
    """
    w = Window.orderBy("day").rowsBetween(-(rows - 1), Window.currentRow)
    return daily.select(
        "day", "trips", "revenue", "avg_fare", "avg_tip",
        F.avg("trips").over(w).alias("avg_trips_7d_ma"),
    )


def daily_metrics(trips: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """One row per pickup day with the trailing moving average of trips, sorted by day."""
    return with_moving_average(daily_totals(trips), rows).orderBy("day")
