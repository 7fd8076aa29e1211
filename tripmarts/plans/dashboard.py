"""Dashboard datasets over the stored marts, under the default filter unless given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators import dashboard
from tripmarts.operators.dashboard import TripFilter
from tripmarts.plans.warehouse import Warehouse, marts_for
from tripmarts.sources.storage import ensure_checkpoint_dir

# Fact trips joined to the dimension under the default dashboard filter.
FILTERED_CTE = """
WITH filtered AS (
    SELECT f.*, d.borough AS d_borough, d.zone AS d_zone
    FROM fct_trips f JOIN dim_zones d ON f.pu_location_id = d.location_id
    WHERE f.pickup_date BETWEEN DATE '2023-01-01' AND (SELECT max(day) FROM agg_daily_stats)
      AND d.borough IN (SELECT DISTINCT borough FROM dim_zones)
      AND f.payment_type IN (1, 2, 3, 4, 5, 6)
)
"""

DASH_KPI_SQL = FILTERED_CTE + """
SELECT CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       sum(trip_distance) AS total_distance_miles,
       sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_fare,
       count(surrogate_key) AS total_trips
FROM filtered
"""

DASH_DAILY_TREND_SQL = """
SELECT day, trips, revenue FROM agg_daily_stats
WHERE day BETWEEN DATE '2023-01-01' AND (SELECT max(day) FROM agg_daily_stats)
"""

DASH_TOP_ZONES_SQL = FILTERED_CTE + """
SELECT d_borough || ' - ' || d_zone AS pickup_zone, sum(total_amount) AS total_revenue
FROM filtered GROUP BY 1 HAVING sum(total_amount) > 0
ORDER BY 2 DESC LIMIT 10
"""

DASH_PAYMENT_MIX_SQL = FILTERED_CTE + """
SELECT CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' ELSE 'Other' END AS payment_method,
       count(*) AS total_trips
FROM filtered GROUP BY 1
"""

DASH_DEMAND_BY_HOUR_BOROUGH_SQL = FILTERED_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, d_borough AS pickup_borough,
       count(*) AS total_trips
FROM filtered GROUP BY 1, 2
"""

DASH_FILTER_OPTIONS_SQL = """
SELECT DISTINCT borough, DATE '2023-01-01' AS default_start,
       (SELECT max(day) FROM agg_daily_stats) AS default_end
FROM dim_zones
"""

KPI_ROLLUP_BY_BOROUGH_SQL = FILTERED_CTE + """
SELECT CASE WHEN grouping(d_borough) = 1 THEN NULL ELSE d_borough END AS pu_borough,
       grouping(d_borough) = 1 AS is_total,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       sum(trip_distance) AS total_distance_miles,
       sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_fare,
       count(surrogate_key) AS total_trips
FROM filtered GROUP BY ROLLUP (d_borough)
"""


def _filtered(spark: SparkSession, data_dir: str, flt: TripFilter) -> DataFrame:
    wh = marts_for(spark, data_dir)
    return dashboard.filtered_trips(wh.fact(), wh.dimension(), flt)


def dash_kpi(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """Headline figures of the filtered trips."""
    return dashboard.kpis(_filtered(spark, data_dir, flt))


def dash_daily_trend(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """Daily trips and revenue from the daily mart within the filter's dates."""
    return dashboard.trend(marts_for(spark, data_dir).daily(), flt)


def dash_top_zones(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """The ten pickup labels with the highest revenue among the filtered trips."""
    return dashboard.top_zones(_filtered(spark, data_dir, flt))


def dash_payment_mix(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """Filtered trips per payment label."""
    return dashboard.payment_mix(_filtered(spark, data_dir, flt))


def dash_demand_by_hour_borough(
    spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()
) -> DataFrame:
    """Filtered trips per pickup hour and joined borough."""
    return dashboard.demand(_filtered(spark, data_dir, flt))


def dash_demand_matrix(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """Hour-by-borough trip counts with zeros filled in, one column per borough of the dimension."""
    boroughs = sorted(r.borough for r in marts_for(spark, data_dir).dimension().select("borough").distinct().collect())
    return dashboard.demand_matrix(dashboard.demand(_filtered(spark, data_dir, flt)), boroughs)


def dash_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough choices and the default date range of the filter."""
    wh = marts_for(spark, data_dir)
    return dashboard.filter_options(wh.dimension(), wh.daily())


def kpi_rollup_by_borough(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """Headline figures per pickup borough plus an all-borough total row."""
    return dashboard.kpis_by_borough(_filtered(spark, data_dir, flt))


def dashboard_datasets(spark: SparkSession, data_dir: str, flt: TripFilter = TripFilter()) -> DataFrame:
    """Every dashboard dataset under one filter, in one long table.

    Columns: dataset, item, pickup_hour, metric, value. The headline figures,
    top zones, payment mix and hour-by-borough counts come from a single scan
    of the filtered fact: it is aggregated to one cell per zone label, payment
    label, hour and borough, and these few cells are stored and summed up for
    each dataset. The trend comes from the daily mart. Top zones keep the ten
    best positive revenues.
    """
    return datasets_of(marts_for(spark, data_dir), flt)


def datasets_of(wh: Warehouse, flt: TripFilter = TripFilter()) -> DataFrame:
    """``dashboard_datasets`` on the marts of one warehouse."""
    ensure_checkpoint_dir(wh.spark)
    cells = dashboard.cells(dashboard.filtered_trips(wh.fact(), wh.dimension(), flt)).checkpoint()
    return datasets_from(cells, wh.daily(), flt)


def datasets_from(cells: DataFrame, daily: DataFrame, flt: TripFilter = TripFilter()) -> DataFrame:
    """``dashboard_datasets`` from the filtered trips' cells and the daily mart."""
    sets = cells.groupingSets(
        [["pickup_zone"], ["payment_method"], ["pickup_hour", "pickup_borough"], []],
        "pickup_zone", "payment_method", "pickup_hour", "pickup_borough",
    ).agg(
        F.grouping_id().alias("_set"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("keyed_rows"), F.lit(0)).alias("keyed_rows"),
        F.sum("passengers").cast("double").alias("passengers"),
        F.sum("distance").alias("distance"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("revenue"), F.sum("totals")).alias("mean_total"),
    )
    # grouping_id bits: zone 8, payment 4, hour 2, borough 1 (1 = rolled up).
    kpi = sets.where("_set = 15").select(
        F.lit("kpi").alias("dataset"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("bigint").alias("pickup_hour"),
        F.inline(F.array(
            F.struct(F.lit("total_passengers").alias("metric"), F.col("passengers").alias("value")),
            F.struct(F.lit("total_distance_miles").alias("metric"), F.col("distance").alias("value")),
            F.struct(F.lit("total_revenue").alias("metric"), F.col("revenue").alias("value")),
            F.struct(F.lit("avg_fare").alias("metric"), F.col("mean_total").alias("value")),
            F.struct(F.lit("total_trips").alias("metric"), F.col("keyed_rows").cast("double").alias("value")),
        )),
    )
    zones = (
        sets.where("_set = 7 AND revenue > 0")
        .orderBy(F.desc("revenue"), F.asc_nulls_last("pickup_zone"))
        .limit(dashboard.TOP_ZONES)
        .select(F.lit("top_zones").alias("dataset"), F.col("pickup_zone").alias("item"),
                F.lit(None).cast("bigint").alias("pickup_hour"),
                F.lit("total_revenue").alias("metric"), F.col("revenue").alias("value"))
    )
    payments = sets.where("_set = 11").select(
        F.lit("payment_mix").alias("dataset"), F.col("payment_method").alias("item"),
        F.lit(None).cast("bigint").alias("pickup_hour"),
        F.lit("total_trips").alias("metric"), F.col("rows").cast("double").alias("value"),
    )
    heat = sets.where("_set = 12").select(
        F.lit("demand").alias("dataset"), F.col("pickup_borough").alias("item"), "pickup_hour",
        F.lit("total_trips").alias("metric"), F.col("rows").cast("double").alias("value"),
    )
    trend_rows = dashboard.trend(daily, flt).select(
        F.lit("trend").alias("dataset"), F.col("day").cast("string").alias("item"),
        F.lit(None).cast("bigint").alias("pickup_hour"),
        F.inline(F.array(
            F.struct(F.lit("trips").alias("metric"), F.col("trips").cast("double").alias("value")),
            F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")),
        )),
    )
    return kpi.unionByName(zones).unionByName(payments).unionByName(heat).unionByName(trend_rows)
