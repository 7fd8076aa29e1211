"""The stored marts of one set of inputs, and the daily build that produces them.

Layout under one root folder:

- ``raw_trips``      every delivered row, conformed to the first file's schema
- ``raw_zones``      the zone lookup as kept by hand
- ``staged_trips``   one row per trip key, partitioned by pickup date; the surrogate key, which
                     follows from the other columns, is worked out when the table is read
- ``fct_trips``      the trip fact, partitioned by pickup date
- ``dim_zones``      the zone dimension
- ``agg_daily_stats`` one row per pickup day, sorted by day

The build deduplicates the trips with one shuffle on the trip key (after a
per-task top-1, so a hot trip key is collapsed before it moves), then lays
the surviving rows out by pickup date with one range shuffle, so one heavy
date is split across tasks. The fact is derived from the staged files date
by date and written without another shuffle.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators import marts, staging
from tripmarts.sources.storage import COMPRESSION, shared_dir, trip_writes
from tripmarts.sources.trips import DEFAULT_MONTHS, load_months, month_path, open_months
from tripmarts.sources.zones import load_zones

log = logging.getLogger(__name__)

ZONE_TABLE = "zone_lookup"


@dataclass(frozen=True)
class Warehouse:
    """Paths and readers of the stored tables under ``root``.

    Each stored table is opened once and the opened frame is reused, so its
    files are listed and its schema read once rather than by every job;
    ``refresh`` forgets them after a table is rewritten.
    """

    spark: SparkSession
    root: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, compare=False, repr=False)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, name: str) -> DataFrame:
        """The stored table ``name``, opened on first use."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def refresh(self, *names: str) -> None:
        """Reopen the named tables (all when none is named) on their next use."""
        for name in names or list(self._opened):
            self._opened.pop(name, None)

    def raw_trips(self) -> DataFrame:
        return self.table("raw_trips")

    def raw_zones(self) -> DataFrame:
        return self.table("raw_zones")

    def staged_trips(self) -> DataFrame:
        """The staged trips view: the stored table with its surrogate key and without its layout column."""
        return staging.with_surrogate_key(self.table("staged_trips"))

    def staged_zones(self) -> DataFrame:
        return staging.stage_zones(self.raw_zones())

    def enriched_trips(self) -> DataFrame:
        return marts.enrich_trips(self.staged_trips(), self.staged_zones())

    def fact(self) -> DataFrame:
        return self.table("fct_trips").select(*marts.FACT_COLUMNS)

    def dimension(self) -> DataFrame:
        return self.table("dim_zones")

    def daily(self) -> DataFrame:
        return self.table("agg_daily_stats").select(*marts.DAILY_COLUMNS)

    def publish_views(self) -> None:
        """Register the staged and enriched views and the marts under their model names."""
        self.staged_trips().createOrReplaceTempView("stg_taxi_trips")
        self.staged_zones().createOrReplaceTempView("stg_taxi_zones")
        self.enriched_trips().createOrReplaceTempView("int_trips_enhanced")
        self.fact().createOrReplaceTempView("fct_trips")
        self.dimension().createOrReplaceTempView("dim_zones")
        self.daily().createOrReplaceTempView("agg_daily_stats")
        self.daily().createOrReplaceTempView("int_daily_metrics")


def staged_by_date(raw: DataFrame) -> DataFrame:
    """Staged trips plus ``pickup_date``, range-partitioned by date and trip key.

    Deduplication shuffles on the trip key after keeping the best row per key
    inside every map task, so even a trip reported millions of times sends at
    most one row per task. A range shuffle of the surviving rows then lays
    them out by date for the write: each task writes a few neighbouring
    dates, and a heavy date is split over several tasks by the key.
    """
    return staging.by_date(staging.lowest_trips(raw))


def write_staged(raw: DataFrame, path: str) -> None:
    """Replace the staged trip table, one folder per pickup date."""
    staged = staged_by_date(raw).drop("surrogate_key")
    with trip_writes(raw.sparkSession):
        staged.write.mode("overwrite").partitionBy("pickup_date").parquet(path, compression=COMPRESSION)


def write_marts(wh: Warehouse, daily_rows: int = marts.MOVING_AVERAGE_ROWS) -> None:
    """Write the fact, the dimension and the daily mart from the stored staged tables."""
    fact = marts.fact_trips(wh.enriched_trips())
    # The staged files are already one date each, so the fact is written by
    # date without another shuffle.
    with trip_writes(wh.spark):
        fact.write.mode("overwrite").partitionBy("pickup_date").parquet(wh.path("fct_trips"), compression=COMPRESSION)
    wh.refresh("fct_trips")
    marts.zone_dimension(wh.staged_zones()).coalesce(1).write.mode("overwrite").parquet(
        wh.path("dim_zones")
    )
    daily = marts.daily_metrics(wh.fact(), daily_rows)
    daily.coalesce(1).write.mode("overwrite").parquet(wh.path("agg_daily_stats"))
    wh.refresh("dim_zones", "agg_daily_stats")


def build_warehouse(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zone_path: str,
    root: str,
    on_missing: str = "error",
    keep_raw: bool = True,
) -> Warehouse:
    """Load the raw tables, then stage and publish every mart under ``root``.

    With ``keep_raw`` the raw trip table is stored first and staging reads it
    back (the full load-then-transform run); without it staging reads the
    monthly files directly and no raw copy is written.
    """
    wh = Warehouse(spark, root)
    raw = load_months(spark, trip_paths, on_missing)
    if keep_raw:
        raw.write.mode("overwrite").parquet(wh.path("raw_trips"), compression=COMPRESSION)
        wh.refresh("raw_trips")
        raw = wh.raw_trips()
    load_zones(spark, zone_path).write.mode("overwrite").parquet(wh.path("raw_zones"))
    write_staged(raw, wh.path("staged_trips"))
    wh.refresh()
    write_marts(wh)
    wh.publish_views()
    return wh


def input_paths(data_dir: str, months: Sequence[str] = DEFAULT_MONTHS) -> tuple[list[str], str]:
    """Paths of the monthly trip tables and the zone table inside ``data_dir``."""
    return [month_path(data_dir, m) for m in months], month_path(data_dir, ZONE_TABLE)


_BUILT: dict[tuple[str, str], tuple[str, Warehouse]] = {}


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Root folder of the marts built from ``data_dir`` by this application."""
    return f"{shared_dir(spark)}/tripmarts-marts/{_application(spark)}/{_digest(data_dir)}"


def loads_root(spark: SparkSession, data_dir: str) -> str:
    """Root folder of the raw tables loaded from ``data_dir``, the same for every application."""
    return f"{shared_dir(spark)}/tripmarts-loads/{_digest(data_dir)}"


def _digest(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _application(spark: SparkSession) -> str:
    return spark.conf.get("spark.app.id", None) or "default"


def _state(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the names, sizes and times of all files under ``paths``; no file is read."""
    files = spark.read.format("binaryFile").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{}-{}".format(*files.agg(F.count(F.lit(1)), F.sum(each)).first())


def marts_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The marts of ``data_dir``, built on first use in this application and reused until an input file changes.

    Marts built after a change get a folder of their own, so results opened before it stay readable.
    """
    key = (_application(spark), data_dir.rstrip("/"))
    trips, zones = input_paths(data_dir)
    open_months(spark, trips)
    state = _state(spark, [*trips, zones])
    built, wh = _BUILT.get(key, (None, None))
    if built != state:
        wh = build_warehouse(spark, trips, zones, f"{warehouse_root(spark, data_dir)}/{state}", keep_raw=False)
        _BUILT[key] = (state, wh)
    return wh


def forget_marts(spark: SparkSession, data_dir: str) -> None:
    """Drop the memo of built marts, so the next use rebuilds them."""
    _BUILT.pop((_application(spark), data_dir.rstrip("/")), None)
