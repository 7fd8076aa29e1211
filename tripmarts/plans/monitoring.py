"""Monitors of the daily mart: freshness and day-over-day volume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators import monitors
from tripmarts.plans.warehouse import marts_for

log = logging.getLogger(__name__)

MONITOR_FRESHNESS_SQL = """
SELECT max(day) AS latest_day,
       CASE WHEN max(day) IS NOT NULL THEN 'ok' ELSE 'empty' END AS status
FROM agg_daily_stats
"""

# Day-over-day comparison of the rows of ``checked_days`` (column ``day``).
_VOLUME_COMPARISON = """
SELECT c.day, t.trips,
       CASE WHEN c.day IS NOT NULL THEN CAST(c.day - 1 AS DATE) END AS previous_day,
       p.trips AS previous_trips,
       CASE WHEN p.trips IS NULL OR p.trips = 0 THEN NULL
            ELSE CAST(abs(t.trips - p.trips) AS DOUBLE) / p.trips END AS change,
       CASE WHEN c.day IS NULL THEN 'no_data'
            WHEN p.trips IS NULL THEN 'incomplete'
            WHEN p.trips > 0 AND CAST(abs(t.trips - p.trips) AS DOUBLE) / p.trips > 0.20 THEN 'anomaly'
            ELSE 'ok' END AS status
FROM checked_days c
LEFT JOIN agg_daily_stats t ON t.day = c.day
LEFT JOIN agg_daily_stats p ON p.day = CAST(c.day - 1 AS DATE)
"""

MONITOR_VOLUME_ANOMALY_SQL = (
    "WITH checked_days AS (SELECT max(day) AS day FROM agg_daily_stats)" + _VOLUME_COMPARISON
)

DAILY_VOLUME_ANOMALIES_SQL = (
    "WITH checked_days AS (SELECT day FROM agg_daily_stats)" + _VOLUME_COMPARISON
)

RUN_MONITORS_SQL = """
WITH checked_days AS (SELECT max(day) AS day FROM agg_daily_stats),
volume AS (""" + _VOLUME_COMPARISON + """)
SELECT v.day AS latest_day, 'ok' AS freshness_status, v.status AS anomaly_status, v.change
FROM volume v WHERE v.day IS NOT NULL
"""


def monitor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest day of the daily mart and 'ok'; raises ``StaleMart`` when the mart is empty."""
    return freshness_of(marts_for(spark, data_dir).daily())


def freshness_of(daily: DataFrame) -> DataFrame:
    """The freshness row of a daily mart, logged; raises ``StaleMart`` when the mart is empty."""
    report = monitors.freshness(daily)
    row = report.first()
    log.info("freshness: latest day %s, status %s", row.latest_day, row.status)
    if row.status == "empty":
        raise monitors.StaleMart("the daily mart has no rows")
    return report


def monitor_volume_anomaly(
    spark: SparkSession, data_dir: str, threshold: float = monitors.DEFAULT_THRESHOLD
) -> DataFrame:
    """Latest day's trips against the previous calendar day's, always one row."""
    return monitors.volume_anomaly(marts_for(spark, data_dir).daily(), threshold)


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = monitors.DEFAULT_THRESHOLD
) -> DataFrame:
    """The volume check for every day of the mart."""
    return monitors.volume_anomalies(marts_for(spark, data_dir).daily(), threshold)


def run_monitors_on(daily: DataFrame, threshold: float = monitors.DEFAULT_THRESHOLD) -> DataFrame:
    """Freshness first; when fresh, the volume check. Raises ``StaleMart`` on an empty mart."""
    fresh = monitors.freshness(daily).first()
    log.info("freshness: latest day %s, status %s", fresh.latest_day, fresh.status)
    if fresh.status == "empty":
        raise monitors.StaleMart("the daily mart has no rows")
    volume = monitors.volume_anomaly(daily, threshold)
    return volume.select(
        F.col("day").alias("latest_day"),
        F.lit(fresh.status).alias("freshness_status"),
        F.col("status").alias("anomaly_status"),
        "change",
    )


def run_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic monitor run over the daily mart built from ``data_dir``."""
    return run_monitors_on(marts_for(spark, data_dir).daily())
