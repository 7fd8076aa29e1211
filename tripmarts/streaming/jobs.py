"""Streaming versions of the trip jobs.

Each job is a Structured Streaming query with its own checkpoint folder, so
a restart resumes after the last finished batch: no file is skipped and no
file is applied twice.

- ``ingest``: conformed raw rows appended to the raw trip table.
- ``quarantine``: rows that break a staging rule appended to a quarantine table.
- ``hourly_zone_counts``: per batch, trips and revenue per pickup zone and
  clock hour; the running totals are the sum over batches.
- ``staged_upkeep``: staged trips, fact and daily mart kept current by
  keep-lowest upserts; the days each batch changed go to a change log.
- ``volume_monitor``: a second stream over that change log re-checks every
  changed day and the day after it.
- ``late_row_drop``: hourly zone counts with an event-time watermark that moves
  once per delivery, so rows too far behind earlier deliveries are dropped.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmarts.functions.columns import clock_hour
from tripmarts.operators import audits, monitors, staging
from tripmarts.operators.incremental import TripStore, stage_delivery
from tripmarts.sources.storage import ensure_checkpoint_dir
from tripmarts.sources.trips import RAW_TRIP_SCHEMA
from tripmarts.streaming.files import SOURCE, read_batches, run_on_arrivals, write_batch


def ingest(spark: SparkSession, folder: str, root: str, **kw) -> StreamingQuery:
    """Append each arriving file's conformed rows (with ``source_table``) to ``root``/raw_trips."""
    table = f"{root}/raw_trips"

    def action(rows: DataFrame, key: str) -> None:
        write_batch(rows, table, key)

    return run_on_arrivals(spark, folder, f"{root}/_checkpoints/ingest", action, **kw)


def raw_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The raw trip table written by ``ingest``: the 19 raw columns."""
    df = read_batches(spark, f"{root}/raw_trips")
    return None if df is None else df.select(*RAW_TRIP_SCHEMA.fieldNames())


def quarantine(spark: SparkSession, folder: str, root: str, **kw) -> StreamingQuery:
    """Route rows that break a staging rule, with their file and first broken rule, to a quarantine."""
    table = f"{root}/quarantine"

    def action(rows: DataFrame, key: str) -> None:
        write_batch(audits.rejected_rows(rows), table, key)

    return run_on_arrivals(spark, folder, f"{root}/_checkpoints/quarantine", action, **kw)


def _valid_rows(rows: DataFrame) -> DataFrame:
    typed = staging.type_trips(rows.drop(SOURCE))
    return staging.valid_trips(typed)


def hourly_counts(valid: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and clock hour of valid typed rows."""
    return valid.groupBy("pu_location_id", clock_hour("tpep_pickup_datetime").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


def hourly_zone_counts(spark: SparkSession, folder: str, root: str, **kw) -> StreamingQuery:
    """Per batch, hourly zone counts of rows that pass staging's rules (repeats counted)."""
    table = f"{root}/hourly_zone_partials"

    def action(rows: DataFrame, key: str) -> None:
        write_batch(hourly_counts(_valid_rows(rows)), table, key)

    return run_on_arrivals(spark, folder, f"{root}/_checkpoints/hourly", action, **kw)


def running_hourly_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """The running totals: every batch's hourly zone counts summed."""
    partials = read_batches(spark, f"{root}/hourly_zone_partials")
    if partials is None:
        return None
    return partials.groupBy("pu_location_id", "hour_start").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").alias("revenue")
    )


def staged_upkeep(spark: SparkSession, folder: str, root: str, zones_path: str, **kw) -> StreamingQuery:
    """Keep staged trips, fact and daily mart current; log the days each batch changed."""
    store = TripStore(spark, f"{root}/store", zones_path)
    changes = f"{root}/daily_changes"

    def action(rows: DataFrame, key: str) -> None:
        changed = store.upsert(stage_delivery(rows.drop(SOURCE)), key)
        days = spark.createDataFrame([(d,) for d in changed], "day date")
        write_batch(days, changes, key)

    return run_on_arrivals(spark, folder, f"{root}/_checkpoints/staged", action, **kw)


def store_of(spark: SparkSession, root: str, zones_path: str) -> TripStore:
    """The staged-trip store maintained by ``staged_upkeep``."""
    return TripStore(spark, f"{root}/store", zones_path)


def volume_monitor(
    spark: SparkSession, root: str, zones_path: str, threshold: float = monitors.DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Re-check every day the daily mart changed, and the day after it, as changes arrive.

    Reads the change log of ``staged_upkeep`` as a stream and replaces the
    affected rows of the anomaly table.
    """
    ensure_checkpoint_dir(spark)
    store = store_of(spark, root, zones_path)
    table = f"{root}/volume_checks"
    changes = (
        spark.readStream.schema("day date")
        .option("recursiveFileLookup", "true")
        .parquet(f"{root}/daily_changes")
    )

    def on_batch(days: DataFrame, batch_id: int) -> None:
        affected = days.select("day").union(days.select(F.date_add("day", 1).alias("day"))).distinct()
        daily = store.daily()
        if daily is None:
            return
        mart_days = daily.select("day").join(affected, "day", "left_semi")
        fresh = monitors.volume_anomalies(daily, threshold).join(mart_days, "day", "left_semi")
        old = read_batches(spark, table)
        if old is not None:
            fresh = old.join(affected, "day", "left_anti").unionByName(fresh)
        write_batch(fresh.checkpoint(), table, "all")

    writer = changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/_checkpoints/volume")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def volume_checks(spark: SparkSession, root: str) -> DataFrame | None:
    """The day-over-day checks kept by ``volume_monitor``."""
    return read_batches(spark, f"{root}/volume_checks")


def _state_before(spark: SparkSession, table: str, key: str) -> DataFrame | None:
    """What the last delivery before ``key`` wrote to ``table``; None for the first delivery."""
    if read_batches(spark, table) is None:
        return None
    states = spark.read.parquet(table).filter(F.col("batch") < key)
    last = states.agg(F.max("batch")).first()[0]
    return None if last is None else states.filter(F.col("batch") == last).drop("batch")


def late_row_drop(spark: SparkSession, folder: str, root: str, lateness: str = "6 hours", **kw) -> StreamingQuery:
    """Hourly zone counts of arriving trips, dropping rows later than ``lateness``.

    The watermark trails the newest pickup seen by ``lateness``. It moves after
    each delivery, so rows of one delivery are never late for each other, in
    however many files they come. An hour's counts are emitted once the
    watermark passes its end, and rows arriving for an hour already behind the
    watermark are dropped. Rows dated after the month of their delivery are
    counted, but don't move the watermark.
    """
    ensure_checkpoint_dir(spark)
    table, waiting, marks = f"{root}/hourly_zone_final", f"{root}/hourly_zone_open", f"{root}/watermarks"
    hour_end = F.col("hour_start") + F.make_dt_interval(hours=F.lit(1))
    mark = (F.max("tpep_pickup_datetime") - F.lit(lateness).cast("interval")).alias("watermark")

    def action(rows: DataFrame, key: str) -> None:
        # A clock error dated after its delivery's month would move the watermark past a whole month.
        month = re.search(r"(\d{4})_(\d{2})$", key)
        next_month = F.add_months(F.lit(date(int(month[1]), int(month[2]), 1)), 1) if month else F.lit(date.max)
        valid = _valid_rows(rows)
        in_month = valid.filter(F.to_date("tpep_pickup_datetime") < next_month)
        counts = hourly_counts(valid)
        marked, still_open = _state_before(spark, marks, key), _state_before(spark, waiting, key)
        before = None if marked is None else marked.first()[0]
        if before is not None:
            counts = counts.filter(hour_end > F.lit(before))
        if still_open is not None:
            counts = counts.unionByName(still_open).groupBy("pu_location_id", "hour_start").agg(
                F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
            )
        counts = counts.checkpoint()
        watermark = max(filter(None, [before, in_month.agg(mark).first()[0]]), default=None)
        closed = F.lit(False) if watermark is None else hour_end <= F.lit(watermark)
        write_batch(counts.filter(closed), table, key)
        write_batch(counts.filter(~closed), waiting, key)
        write_batch(spark.createDataFrame([(watermark,)], "watermark timestamp_ntz"), marks, key)

    return run_on_arrivals(spark, folder, f"{root}/_checkpoints/late", action, **kw)


def final_hourly_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """Hourly zone counts emitted by ``late_row_drop``."""
    return read_batches(spark, f"{root}/hourly_zone_final")

