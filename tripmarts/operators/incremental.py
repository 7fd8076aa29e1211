"""Incremental upkeep of the staged trips, the fact and the daily mart, one delivery at a time.

Every delivery's staged rows are kept, one per trip key, and the staged trips hold
the lowest total per key among all deliveries. So a delivery can be taken back: a
trip then falls back to the best row of the others. A trip's pickup date is part
of its key, so a delivery can only change the dates its own rows fall on. Staged
trips and fact are stored by pickup date. A date that one delivery alone has is taken
over as it is; on shared dates only trips that more than one delivery may hold are
compared, and the fact is rewritten only where the delivery holds a winning row.

A log records each delivery's state. What a stop left unfinished is finished before
anything else is loaded or taken back, and since a date is always worked out anew
from the kept deliveries, repeating a step changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmarts.operators import marts, quality, staging
from tripmarts.operators.summaries import DateSummary
from tripmarts.sources.storage import COMPRESSION, ensure_checkpoint_dir, fits_broadcast, trip_writes
from tripmarts.sources.trips import RAW_TRIP_SCHEMA, conform, table_name
from tripmarts.sources.zones import load_zones

log = logging.getLogger(__name__)

_ORIGIN = "_delivered"

# Checked tables that are stored by pickup date; the others are small and checked as a whole.
_TRIP_TABLES = {"stg_taxi_trips": "staged", "fct_trips": "fact"}


def stage_delivery(raw: DataFrame) -> DataFrame:
    """Stage one delivery: type, filter, keep the lowest total per key; add pickup_date and lay the rows out by it.

    The surrogate key follows from the other columns, so it is added where the tables are read.
    """
    valid = staging.valid_trips(staging.type_trips(raw))
    return _lowest_by_date(valid.withColumn("pickup_date", F.col("tpep_pickup_datetime").cast("date")), staging.trip_order())


def lowest_totals(rows: DataFrame) -> DataFrame:
    """The row with the lowest total per trip key, laid out by date; among equal rows one without ``_delivered`` stays."""
    return _lowest_by_date(rows, staging.trip_order() + [F.col(_ORIGIN).asc()])


def _lowest_by_date(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The first row per trip key by ``order``, sorted by date and time; one range shuffle serves comparison and layout.

    The distance isn't part of the ranges: Spark compares floating-point keys in a normalised
    form, and would shuffle again.
    """
    vendor, *rest = staging.TRIP_KEY
    laid = rows.repartitionByRange("pickup_date", *rest[:-1])
    return staging.keep_lowest(laid, ("pickup_date", *rest, vendor), order)


def best_rows(rows: DataFrame, main: Mapping[dt.date, str]) -> DataFrame:
    """The row with the lowest total per trip key among ``rows`` of several deliveries, each of which has a trip once.

    ``main`` names one delivery per date, best the one with most rows. Of two rows with one key
    at least one is from another delivery, and a month's trips nearly all come in its own delivery.
    So the keys of those other rows tell which rows have to be compared, and the rest isn't shuffled.
    When they are too many to broadcast, all rows are compared.
    """
    in_main = F.lit(False)
    for name in sorted({*main.values()}):
        in_main |= (F.col("delivery") == name) & F.col("pickup_date").isin([day for day, named in main.items() if named == name])
    keyed = rows.withColumn("_key", F.xxhash64(*staging.TRIP_KEY))
    shared = keyed.where(~in_main).select("_key").distinct()
    if not fits_broadcast(shared):
        return lowest_totals(rows.drop("delivery"))
    alone, compared = (keyed.join(F.broadcast(shared), "_key", how).drop("_key", "delivery") for how in ("left_anti", "left_semi"))
    return alone.unionByName(lowest_totals(compared))


@dataclass(frozen=True)
class TripStore:
    """Staged trips, fact and daily mart under ``root``, kept current delivery by delivery.

    ``summaries`` are tables with rows per pickup date that are kept beside the fact.
    With ``checks``, the results of the trip tables' checks are kept per pickup date as well,
    and each load leaves a report. Name the same ones whenever the store is opened, or they
    miss a load's changes.
    """

    spark: SparkSession
    root: str
    zones_path: str
    summaries: tuple[DateSummary, ...] = ()
    checks: tuple[quality.Check, ...] = ()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            # A folder without files is what a stop during its first or full replacement leaves.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _by_date(self, name: str, filled: str) -> DataFrame | None:
        df = self._read(name)
        return None if df is None else df.where(F.col(filled).isNotNull())  # see _replace_dates

    def _keyed(self, name: str) -> DataFrame | None:
        """A stored trip table with its surrogate key, which is worked out here because it takes a third of the space."""
        df = self._by_date(name, "tpep_pickup_datetime")
        return None if df is None else df.withColumn("surrogate_key", staging.surrogate_key_column())

    def staged(self) -> DataFrame | None:
        df = self._keyed("staged_trips")
        return None if df is None else df.select("surrogate_key", *staging.STAGED_COLUMNS, "pickup_date")

    def fact(self) -> DataFrame | None:
        df = self._keyed("fct_trips")
        return None if df is None else df.select(*marts.FACT_COLUMNS)

    def daily(self) -> DataFrame | None:
        df = self._read("agg_daily_stats")
        return None if df is None else df.select(*marts.DAILY_COLUMNS)

    def summary(self, name: str) -> DataFrame | None:
        """One of the tables kept by pickup date."""
        return self._by_date(name, "rows")

    def publications(self) -> DataFrame | None:
        """The daily mart as it was after each load: delivery, number (rising with each load) and its columns."""
        return self._read("publications")

    def check_reports(self) -> DataFrame | None:
        """The report of all checks after each load: delivery, model, column, check, failures, passed."""
        return self._read("check_reports")

    def check_report(self) -> DataFrame:
        """All checks on what is loaded now, from the kept results and the small tables.

        Results per date add up: a trip key holds the pickup time, so equal keys always
        fall on one date.
        """
        zones = staging.stage_zones(load_zones(self.spark, self.zones_path))
        small = {"stg_taxi_zones": zones, "dim_zones": marts.zone_dimension(zones)}
        daily, kept = self.daily(), self._by_date("check_results", "failures")
        if daily is not None:
            small["agg_daily_stats"] = daily
        parts = quality.run_checks(small, [c for c in self.checks if c.model in small])
        if kept is not None:
            parts = parts.unionByName(kept.drop("pickup_date"))
        return quality.combined_report(parts, self.checks)

    def states(self) -> dict[str, str]:
        """Last recorded state of each delivery: kept, loaded, leaving or withdrawn."""
        entries = self._read("load_log")
        return {} if entries is None else {r.delivery: r.state for r in entries.orderBy("number").collect()}

    def _record(self, delivery: str, state: str) -> None:
        entries = self._read("load_log")
        number = 1 if entries is None else entries.count() + 1
        row = self.spark.createDataFrame([(number, delivery, state)], "number int, delivery string, state string")
        row.write.mode("append").parquet(self.path("load_log"))

    def load(self, path: str) -> list[dt.date]:
        """Apply one monthly file; return the pickup dates whose rows changed.

        The file is conformed by position to the raw trip schema. A delivery that is
        loaded already is skipped; one that was withdrawn is loaded again.
        """
        delivery = table_name(path)
        self._finish()
        if self.states().get(delivery) == "loaded":
            log.info("delivery %s already loaded; nothing to do", delivery)
            return []
        return self.upsert(stage_delivery(conform(self.spark.read.parquet(path), RAW_TRIP_SCHEMA)), delivery)

    def upsert(self, delivered: DataFrame, delivery: str) -> list[dt.date]:
        """Keep the rows ``delivered``, from ``stage_delivery``, under a name and bring the tables up to date with them.

        Calling it again with the same rows gives the same tables and the same dates.
        """
        self._finish(but=delivery)
        if self.states().get(delivery) not in ("kept", "loaded"):
            path = self.path(f"deliveries/delivery={delivery}")
            with trip_writes(self.spark):
                delivered.write.mode("overwrite").parquet(path, compression=COMPRESSION)
            self._record(delivery, "kept")
        return self._load(delivery)

    def withdraw(self, delivery: str) -> list[dt.date]:
        """Take a loaded delivery back; return the pickup dates whose rows changed.

        Its trips fall back to the best row of the other deliveries or go. A delivery
        that isn't loaded, or was withdrawn before, changes nothing.
        """
        self._finish()
        if self.states().get(delivery) != "loaded":
            return []
        self._record(delivery, "leaving")
        return self._leave(delivery)

    def _finish(self, but: str | None = None) -> None:
        """Finish what a stopped run began."""
        for delivery, state in self.states().items():
            if delivery != but and state in ("kept", "leaving"):
                self._load(delivery) if state == "kept" else self._leave(delivery)

    def _load(self, delivery: str) -> list[dt.date]:
        touched, shared = self._dates_of(delivery)
        self._refresh_staged(touched, shared, self._kept(touched, delivery))
        changed = sorted({*touched} - {*shared} | {*self._won([*shared])})
        self._refresh(changed)
        if self.states()[delivery] != "loaded":
            daily = self.daily()
            if daily is not None:
                published = daily.withColumn("number", F.lit(self._read("load_log").count()))
                published.coalesce(1).write.mode("overwrite").parquet(self.path(f"publications/delivery={delivery}"))
            if self.checks:
                report = self.check_report().coalesce(1)
                report.write.mode("overwrite").parquet(self.path(f"check_reports/delivery={delivery}"))
            self._record(delivery, "loaded")
        return changed

    def _leave(self, delivery: str) -> list[dt.date]:
        touched, shared = self._dates_of(delivery)
        best = best_rows(self._kept([*shared], delivery), shared)
        won = best.where(F.col(_ORIGIN)).select("pickup_date").distinct().collect()
        changed = sorted({*touched} - {*shared} | {r.pickup_date for r in won})
        self._refresh_staged(changed, shared, self._kept(changed, delivery).where(~F.col(_ORIGIN)))
        self._refresh(changed)
        self._record(delivery, "withdrawn")
        return changed

    def _kept(self, dates: list[dt.date], delivery: str) -> DataFrame:
        """Rows of all deliveries that count, and of ``delivery``, on the dates."""
        rows = self._counted(delivery).where(F.col("pickup_date").isin(dates))
        return rows.withColumn(_ORIGIN, F.col("delivery") == delivery).drop("surrogate_key")

    def _counted(self, delivery: str) -> DataFrame:
        counted = [name for name, state in self.states().items() if state in ("kept", "loaded")]
        return self._read("deliveries").where(F.col("delivery").isin([*counted, delivery]))

    def _dates_of(self, delivery: str) -> tuple[list[dt.date], dict[dt.date, str]]:
        """The pickup dates of the delivery's rows.

        Those that other deliveries that count have as well come with the delivery that has most rows there.
        """
        rows = self._counted(delivery).groupBy("pickup_date", "delivery").agg(F.count(F.lit(1)).alias("n"))
        held = rows.groupBy("pickup_date").agg(
            F.max(F.col("delivery") == delivery).alias("own"),
            F.max(F.col("delivery") != delivery).alias("other"),
            F.max_by("delivery", F.struct("n", "delivery")).alias("main"),
        )
        dates = held.where("own").orderBy("pickup_date").collect()
        return [r.pickup_date for r in dates], {r.pickup_date: r.main for r in dates if r.other}

    def _refresh_staged(self, dates: list[dt.date], shared: Mapping[dt.date, str], rows: DataFrame) -> None:
        """Replace the staged trips of the dates by the best of ``rows``, all that the deliveries hold for them.

        Trips are compared on the ``shared`` dates. The files of a delivery lie by date and have each
        trip once, so its other dates are copied.
        """
        if dates:
            on_shared = F.col("pickup_date").isin([*shared])
            best = best_rows(rows.where(on_shared), shared)
            _replace_dates(rows.where(~on_shared).drop("delivery").unionByName(best), self.path("staged_trips"), dates)

    def _won(self, dates: list[dt.date]) -> list[dt.date]:
        """Those of the dates just staged on which the delivery holds a winning row that no other delivery has as well."""
        if not dates:
            return []
        path = self.path("staged_trips")
        staged = self.spark.read.option("basePath", path).parquet(*(f"{path}/pickup_date={d}" for d in dates))
        return [r.pickup_date for r in staged.where(F.col(_ORIGIN)).select("pickup_date").distinct().collect()]

    def _refresh(self, dates: list[dt.date]) -> None:
        """Bring all that follows from the staged trips up to date for the dates."""
        if not dates:
            return
        ensure_checkpoint_dir(self.spark)
        self._refresh_fact(dates)
        self._refresh_summaries(dates)
        self._refresh_checks(dates)
        self._refresh_daily(dates)
        log.info("rewrote %d pickup dates", len(dates))

    def _refresh_fact(self, dates: list[dt.date]) -> None:
        staged = self.staged().where(F.col("pickup_date").isin(dates)).select("surrogate_key", *staging.STAGED_COLUMNS)
        zones = staging.stage_zones(load_zones(self.spark, self.zones_path))
        # Computed from the staged table, not from the fact, so it can be written straight back. The
        # staged files hold one date each, so no shuffle is needed.
        fact = marts.fact_trips(marts.enrich_trips(staged, zones)).drop("surrogate_key")
        _replace_dates(fact, self.path("fct_trips"), dates)

    def _refresh_summaries(self, dates: list[dt.date]) -> None:
        if not self.summaries:
            return
        dimension = marts.zone_dimension(staging.stage_zones(load_zones(self.spark, self.zones_path)))
        changed = self.fact().where(F.col("pickup_date").isin(dates))
        for summary in self.summaries:
            rows = summary.of(changed, dimension).repartitionByRange("pickup_date", "rows")
            _replace_dates(rows, self.path(summary.name), dates)

    def _refresh_checks(self, dates: list[dt.date]) -> None:
        checks = [c for c in self.checks if c.model in _TRIP_TABLES]
        if not checks:
            return
        changed = {name: getattr(self, table)().where(F.col("pickup_date").isin(dates)) for name, table in _TRIP_TABLES.items()}
        dimension = marts.zone_dimension(staging.stage_zones(load_zones(self.spark, self.zones_path)))
        results = quality.run_checks(changed | {"dim_zones": dimension}, checks, by=["pickup_date"])
        _replace_dates(results.repartitionByRange("pickup_date", "failures"), self.path("check_results"), dates)

    def _refresh_daily(self, dates: list[dt.date]) -> None:
        """Recompute the changed days from the fact, keep the others, redo the moving average.

        Without a stored mart all days are computed.
        """
        old = self.daily()
        if old is None:
            fresh = marts.daily_totals(self.fact())
        else:
            fresh = marts.daily_totals(self.fact().where(F.col("pickup_date").isin(dates)))
            kept = old.where(~F.col("day").isin(dates)).select("day", "trips", "revenue", "avg_fare", "avg_tip")
            fresh = kept.unionByName(fresh)
        daily = marts.with_moving_average(fresh).orderBy("day").checkpoint()
        daily.coalesce(1).write.mode("overwrite").parquet(self.path("agg_daily_stats"))


def restatements(publications: DataFrame) -> DataFrame:
    """Each published day's trips and revenue beside those of the publication before.

    ``publications`` comes from ``TripStore.publications``. A day that the publication
    before didn't have, and every day of the first, has NULL there.
    """
    # One row per publication: the window has no partition key.
    order = publications.select("delivery", F.col("number").alias("place")).distinct()
    order = order.select("delivery", F.row_number().over(Window.orderBy("place")).alias("number"))
    publications = publications.drop("number").join(order, "delivery")
    now = publications.select("number", F.col("delivery").alias("after_table"), "day", "trips", "revenue")
    before = publications.select(
        (F.col("number") + 1).alias("number"), "day", F.col("trips").alias("previous_trips"), F.col("revenue").alias("previous_revenue")
    )
    return now.join(before, ["number", "day"], "left").select(
        "after_table", "day", "trips", "revenue", "previous_trips", "previous_revenue"
    )


def _replace_dates(df: DataFrame, path: str, dates: list[dt.date]) -> None:
    """Replace the folders of ``dates`` with the rows of ``df``; other dates stay untouched.

    ``df`` is written as it is partitioned, best with few dates in each partition.

    Spark replaces only folders that get a row. Each date therefore gets one row with
    nothing but the date, which the readers leave out, so a date without trips ends up empty.
    """
    empty = df.sparkSession.createDataFrame([(d,) for d in dates], "pickup_date date").coalesce(1)
    with trip_writes(df.sparkSession):
        (
            df.unionByName(empty, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pickup_date")
            .parquet(path, compression=COMPRESSION)
        )
