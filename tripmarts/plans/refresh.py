"""The unattended run from monthly files to dashboard data, with an account of every trip row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators import quality, staging
from tripmarts.plans.dashboard import datasets_of
from tripmarts.plans.marts import DECLARED_CHECKS, check_tables, load_monthly_trips, load_zone_lookup
from tripmarts.plans.monitoring import run_monitors_on
from tripmarts.plans.warehouse import Warehouse, build_warehouse, input_paths, loads_root
from tripmarts.sources.trips import open_months

log = logging.getLogger(__name__)

STAGES = ("load", "filter", "deduplicate", "enrich", "daily_mart")


def account(delivered: int, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Follow the trip rows from the files to the daily mart.

    One row per stage: step_no, stage, rows_in, removed, added, rows_out and unexplained.
    What a stage removes or adds is counted by its own rule, apart from the rows it
    stored, so a lost or doubled row shows as ``unexplained``.
    """
    typed = staging.type_trips(raw).withColumn("reason", staging.rejection_reason())
    loaded, rejected = typed.agg(F.count(F.lit(1)), F.count("reason")).first()
    valid = staging.valid_trips(typed)
    copies = valid.groupBy(*staging.TRIP_KEY).agg(F.count(F.lit(1)).alias("rows"))
    passed, repeated = copies.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum(F.col("rows") - 1), F.lit(0))).first()

    staged = wh.staged_trips()
    listed = wh.staged_zones().groupBy("location_id").agg(F.count(F.lit(1)).alias("times"))
    times = {side: F.coalesce(f"{side}_times", F.lit(1)) for side in ("pu", "do")}
    for side in times:
        zone = listed.select(F.col("location_id").alias(f"{side}_location_id"), F.col("times").alias(f"{side}_times"))
        staged = staged.join(zone, f"{side}_location_id", "left")
    kept, added = staged.agg(F.count(F.lit(1)), F.coalesce(F.sum(times["pu"] * times["do"] - 1), F.lit(0))).first()
    enriched = wh.fact().count()
    counted = wh.daily().agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]

    rows_out = (loaded, passed, kept, enriched, counted)
    rows = []
    for stage, rows_in, removed, more, out in zip(STAGES, (delivered, *rows_out), (0, rejected, repeated, 0, 0), (0, 0, 0, added, 0), rows_out):
        rows.append((len(rows) + 1, stage, rows_in, removed, more, out, out - (rows_in - removed + more)))
    schema = "step_no int, stage string, rows_in long, removed long, added long, rows_out long, unexplained long"
    return wh.spark.createDataFrame(rows, schema)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build, check, monitor and write the dashboard data; returns the account of all trip rows.

    Failed checks and an unusual volume are logged and don't stop the run; an empty
    daily mart does (``StaleMart``). The tables of the run before are replaced.
    """
    trips, _ = input_paths(data_dir)
    delivered = sum(df.count() for _, df in open_months(spark, trips).frames)
    raw = load_monthly_trips(spark, data_dir)
    load_zone_lookup(spark, data_dir)
    loads = loads_root(spark, data_dir)
    root = f"{loads}/refresh"
    wh = build_warehouse(spark, [f"{loads}/raw_trips"], f"{loads}/raw_zones", root, keep_raw=False)
    report = quality.run_checks(check_tables(wh), DECLARED_CHECKS)
    report.write.mode("overwrite").parquet(f"{root}/check_report")
    for row in spark.read.parquet(f"{root}/check_report").where(~F.col("passed")).collect():
        log.warning("check failed: %s.%s %s (%d)", row.model, row.column, row.check, row.failures)
    log.info("monitors: %s", run_monitors_on(wh.daily()).first())
    datasets_of(wh).write.mode("overwrite").parquet(f"{root}/dashboard")
    return account(delivered, raw, wh)
