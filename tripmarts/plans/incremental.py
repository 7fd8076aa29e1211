"""Monthly deliveries loaded into, and taken back from, the stored staged trips, fact and daily mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators.dashboard import TripFilter
from tripmarts.operators.incremental import TripStore, restatements
from tripmarts.operators.quality import Check
from tripmarts.operators.summaries import DASHBOARD_CELLS, DateSummary
from tripmarts.plans.dashboard import datasets_from
from tripmarts.plans.marts import DECLARED_CHECKS
from tripmarts.plans.warehouse import input_paths
from tripmarts.sources.storage import fresh_dir
from tripmarts.sources.trips import DEFAULT_MONTHS

# Loading every month one by one ends in the same fact and daily mart as a full build.
INCREMENTAL_MONTH_LOAD_SQL = "SELECT * FROM fct_trips"
INCREMENTAL_DAILY_METRICS_SQL = "SELECT * FROM agg_daily_stats"


#: The filters that ``dashboard_any_filter`` answers unless given others, by name.
SAVED_FILTERS = {
    "default": TripFilter(),
    "february": TripFilter(start=dt.date(2023, 2, 1), end=dt.date(2023, 2, 28)),
    "manhattan_cash": TripFilter(boroughs=["Manhattan"], payments=["Cash"]),
    "any_payment": TripFilter(payments=[]),
}


def load_each_month(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = DEFAULT_MONTHS,
    root: str | None = None,
    summaries: tuple[DateSummary, ...] = (),
    checks: tuple[Check, ...] = (),
) -> TripStore:
    """Apply the monthly files of ``data_dir`` one run each, in the given order."""
    trips, zones = input_paths(data_dir, months)
    store = TripStore(spark, root or fresh_dir(spark, "incremental"), zones, summaries, checks)
    for path in trips:
        store.load(path)
    return store


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after upserting January, February and March one delivery at a time."""
    return load_each_month(spark, data_dir).fact()


def incremental_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart after refreshing only changed days for each monthly delivery."""
    return load_each_month(spark, data_dir).daily().orderBy("day")


def withdraw_month_load(spark: SparkSession, data_dir: str, delivery: str = "trips_2023_02") -> DataFrame:
    """The fact after one faulty delivery is taken back from the three loaded months."""
    store = load_each_month(spark, data_dir)
    store.withdraw(delivery)
    return store.fact()


def daily_metrics_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did each day's published trips and revenue change with every later delivery?"""
    return restatements(load_each_month(spark, data_dir).publications())


def incremental_dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the sixteen checks fail after each monthly load?

    A load rechecks only the pickup dates whose trips it changed. A failed check is
    reported and doesn't stop the next load.
    """
    reports = load_each_month(spark, data_dir, checks=DECLARED_CHECKS).check_reports()
    return reports.select(F.col("delivery").alias("after_table"), "model", "column", "check", "failures", "passed")


def dashboard_any_filter(
    spark: SparkSession, data_dir: str, filters: Mapping[str, TripFilter] = SAVED_FILTERS
) -> DataFrame:
    """What does the dashboard show under each of these filters?

    Every load brings a table of cells up to date for the dates it changed. The answers
    come from these cells and the daily mart; the trips aren't read again.
    """
    store = load_each_month(spark, data_dir, summaries=(DASHBOARD_CELLS,))
    return answer_filters(store, filters)


def answer_filters(store: TripStore, filters: Mapping[str, TripFilter]) -> DataFrame:
    """The dashboard datasets under each named filter, from the store's cells and daily mart."""
    cells, daily = store.summary(DASHBOARD_CELLS.name), store.daily()
    answers = [
        datasets_from(cells.where(flt.predicate()), daily, flt).select(F.lit(name).alias("filter"), "*")
        for name, flt in filters.items()
    ]
    return reduce(DataFrame.unionByName, answers)
