"""Streaming jobs run to completion over the monthly files of a folder.

Each function starts the stream with a new checkpoint folder, lets it
process every file that has arrived (available-now trigger), and returns
the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import staging
from tripmarts.plans.audit import REJECTED_TRIPS_SQL, TAGGED_CTE
from tripmarts.plans.marts import LOAD_MONTHLY_TRIPS_SQL
from tripmarts.plans.monitoring import DAILY_VOLUME_ANOMALIES_SQL
from tripmarts.plans.warehouse import input_paths
from tripmarts.sources.storage import fresh_dir
from tripmarts.streaming import jobs

# What the streams end with, stated over the input tables.
STREAMING_RAW_INGEST_SQL = LOAD_MONTHLY_TRIPS_SQL
STREAMING_TRIP_DEDUP_SQL = "SELECT * FROM stg_taxi_trips"
STREAMING_DAILY_METRICS_SQL = "SELECT * FROM agg_daily_stats"
STREAMING_VOLUME_MONITOR_SQL = DAILY_VOLUME_ANOMALIES_SQL
STREAMING_REJECTED_TRIPS_SQL = REJECTED_TRIPS_SQL
STREAMING_HOURLY_ZONE_COUNTS_SQL = TAGGED_CTE + """
SELECT pu_location_id, CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS hour_start,
       count(*) AS trips, sum(total_amount) AS revenue
FROM tagged_typed
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND passenger_count > 0
  AND pu_location_id BETWEEN 1 AND 263 AND do_location_id BETWEEN 1 AND 263
GROUP BY 1, 2
"""


def _zones(data_dir: str) -> str:
    return input_paths(data_dir)[1]


def streaming_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip table appended file by file as the monthly files arrive."""
    root = fresh_dir(spark, "stream")
    jobs.ingest(spark, data_dir, root).awaitTermination()
    return jobs.raw_rows(spark, root)


def streaming_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine filled as the monthly files arrive."""
    root = fresh_dir(spark, "stream")
    jobs.quarantine(spark, data_dir, root).awaitTermination()
    return spark.read.parquet(f"{root}/quarantine").drop("batch")


def streaming_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and revenue per pickup zone and clock hour."""
    root = fresh_dir(spark, "stream")
    jobs.hourly_zone_counts(spark, data_dir, root).awaitTermination()
    return jobs.running_hourly_counts(spark, root)


def _staged_stream(spark: SparkSession, data_dir: str) -> str:
    root = fresh_dir(spark, "stream")
    jobs.staged_upkeep(spark, data_dir, root, _zones(data_dir)).awaitTermination()
    return root


def streaming_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips kept current by keep-lowest upserts as rows stream in."""
    root = _staged_stream(spark, data_dir)
    store = jobs.store_of(spark, root, _zones(data_dir))
    return store.staged().select("surrogate_key", *staging.STAGED_COLUMNS)


def streaming_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart kept current as trips stream in."""
    root = _staged_stream(spark, data_dir)
    return jobs.store_of(spark, root, _zones(data_dir)).daily().orderBy("day")


def streaming_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day checks re-evaluated from the daily mart's change stream."""
    root = _staged_stream(spark, data_dir)
    jobs.volume_monitor(spark, root, _zones(data_dir)).awaitTermination()
    return jobs.volume_checks(spark, root)


def streaming_late_row_drop(spark: SparkSession, data_dir: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly zone counts with a lateness limit; rows too far behind the newest pickup are dropped."""
    root = fresh_dir(spark, "stream")
    jobs.late_row_drop(spark, data_dir, root, lateness).awaitTermination()
    return jobs.final_hourly_counts(spark, root)
