"""Streams end with the batch results, also across a restart between files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from tripmarts.plans import streams
from tripmarts.streaming import jobs

CASES = [
    "streaming_raw_ingest",
    "streaming_rejected_trips",
    "streaming_hourly_zone_counts",
    "streaming_trip_dedup",
    "streaming_daily_metrics",
    "streaming_volume_monitor",
]


def test_late_rows_do_not_depend_on_part_files(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for month in ("trips_2023_01", "trips_2023_02", "trips_2023_03"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{month}.parquet"))
        rows.repartition(3).write.parquet(f"{landing}/{month}.parquet")
    whole = streams.streaming_late_row_drop(spark, small_dir).drop("revenue").collect()
    parts = streams.streaming_late_row_drop(spark, landing).drop("revenue").collect()
    assert sorted(whole) == sorted(parts)


def test_trips_dated_after_their_month_are_counted(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    february = spark.read.parquet(os.path.join(small_dir, "trips_2023_02.parquet"))
    # The same trips also come a month too early, made up for the test.
    for month in ("trips_2023_01", "trips_2023_02"):
        february.write.parquet(f"{landing}/{month}.parquet")
    trips = {r.trips % 2 for r in streams.streaming_late_row_drop(spark, landing).filter("hour_start >= '2023-02-01'").collect()}
    assert trips == {0}


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day doesn't exist in the session's time zone.
        when = spark.sql("SELECT TIMESTAMP_NTZ '2023-03-12 02:30:00' AS t").select(jobs.clock_hour("t").cast("string"))
        assert when.first()[0] == "2023-03-12 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
