"""Freshness and day-over-day volume monitors of the daily mart.

Both read only the daily mart, one row per day, so each is a handful of
small joins; nothing scans the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A day is flagged when its trips differ from the day before by more than this share.
DEFAULT_THRESHOLD = 0.20


def freshness(daily: DataFrame) -> DataFrame:
    """One row: the latest day in the mart and 'ok', or NULL and 'empty'.

    The clock is never consulted, so any non-empty mart is fresh.
    """
    latest = daily.agg(F.max("day").alias("latest_day"))
    return latest.select(
        "latest_day",
        F.when(F.col("latest_day").isNotNull(), "ok").otherwise("empty").alias("status"),
    )


def _compare_with_previous_day(days: DataFrame, daily: DataFrame, threshold: float) -> DataFrame:
    """For each row of ``days`` (column ``day``), compare its trips with the previous calendar day."""
    today = daily.select("day", "trips")
    before = daily.select(F.col("day").alias("previous_day"), F.col("trips").alias("previous_trips"))
    rows = (
        days.join(today, "day", "left")
        .withColumn("previous_day", F.date_sub("day", 1))
        .join(before, "previous_day", "left")
    )
    change = F.try_divide(
        F.abs(F.col("trips") - F.col("previous_trips")).cast("double"),
        F.when(F.col("previous_trips") != 0, F.col("previous_trips").cast("double")),
    )
    status = (
        F.when(F.col("day").isNull(), "no_data")
        .when(F.col("previous_trips").isNull(), "incomplete")
        .when((F.col("previous_trips") > 0) & (F.col("change") > F.lit(threshold)), "anomaly")
        .otherwise("ok")
    )
    return (
        rows.withColumn("change", change)
        .withColumn("status", status)
        .select(
            "day",
            "trips",
            F.when(F.col("day").isNotNull(), F.col("previous_day")).alias("previous_day"),
            "previous_trips",
            "change",
            "status",
        )
    )


def volume_anomaly(daily: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Always one row comparing the latest day's trips with the previous calendar day.

    Status: 'no_data' for an empty mart, 'incomplete' when the previous day has
    no row, 'anomaly' when the relative change is strictly above ``threshold``,
    else 'ok'. Gaps are not skipped.
    """
    latest = daily.agg(F.max("day").alias("day"))
    return _compare_with_previous_day(latest, daily, threshold)


def volume_anomalies(daily: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The volume check applied to every day of the mart."""
    return _compare_with_previous_day(daily.select("day"), daily, threshold)


class StaleMart(RuntimeError):
    """Raised when the daily mart has no rows."""
