"""Analytical jobs over the stored trip fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import analytics
from tripmarts.plans.warehouse import marts_for

_PAYMENT_METHOD = (
    "CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' "
    "WHEN 4 THEN 'Dispute' ELSE 'Other' END"
)
_ISO_WEEKDAY = "CAST(isodow(pickup_date) AS INTEGER)"

ZONE_PAIR_FLOWS_SQL = """
SELECT pu_location_id, do_location_id, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration_sec) AS avg_duration_sec, avg(trip_distance) AS avg_distance
FROM fct_trips GROUP BY 1, 2
"""

BOROUGH_FLOW_MATRIX_SQL = """
SELECT pu_borough, do_borough, count(*) AS trips, sum(total_amount) AS revenue
FROM fct_trips GROUP BY 1, 2
"""

HOURLY_ZONE_DEMAND_SQL = """
SELECT pu_location_id, pickup_hour, count(*) AS trips, avg(total_amount) AS avg_total
FROM fct_trips GROUP BY 1, 2
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH cells AS (SELECT {_ISO_WEEKDAY} AS day_of_week, pickup_hour, count(*) AS trips FROM fct_trips GROUP BY 1, 2),
days AS (SELECT {_ISO_WEEKDAY} AS day_of_week, count(DISTINCT pickup_date) AS active_days FROM fct_trips GROUP BY 1)
SELECT c.day_of_week, c.pickup_hour, c.trips, d.active_days, CAST(c.trips AS DOUBLE) / d.active_days AS avg_trips
FROM cells c JOIN days d USING (day_of_week)
"""

REVENUE_ROLLUP_BOROUGH_ZONE_MONTH_SQL = """
SELECT CASE grouping(pu_borough, pu_zone, date_trunc('month', pickup_date))
            WHEN 0 THEN 'zone_month' WHEN 1 THEN 'zone' WHEN 3 THEN 'borough' ELSE 'total' END AS level,
       pu_borough, pu_zone, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
       count(*) AS trips, sum(total_amount) AS revenue
FROM fct_trips GROUP BY ROLLUP (pu_borough, pu_zone, date_trunc('month', pickup_date))
"""

REVENUE_CUBE_BOROUGH_PAYMENT_CATEGORY_SQL = f"""
SELECT CAST(grouping(pu_borough, {_PAYMENT_METHOD}, trip_category) AS INTEGER) AS grouping_id,
       pu_borough, {_PAYMENT_METHOD} AS payment_method, trip_category,
       count(*) AS trips, sum(total_amount) AS revenue
FROM fct_trips GROUP BY CUBE (pu_borough, {_PAYMENT_METHOD}, trip_category)
"""

TIP_RATE_BY_BOROUGH_PAYMENT_SQL = """
SELECT pu_borough, payment_type, count(*) AS trips, sum(tip_amount) AS tip_total,
       sum(fare_amount) AS fare_total, sum(tip_amount) / NULLIF(sum(fare_amount), 0) AS tip_rate
FROM fct_trips GROUP BY 1, 2
"""

TRIP_CATEGORY_DAILY_MIX_SQL = """
SELECT pickup_date, trip_category, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pickup_date) AS share
FROM fct_trips GROUP BY 1, 2
"""

VENDOR_DAILY_SHARE_SQL = """
SELECT pickup_date, vendorid, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pickup_date) AS share
FROM fct_trips GROUP BY 1, 2
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT pu_borough, passenger_count, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pu_borough) AS share
FROM fct_trips GROUP BY 1, 2
"""

DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_distance < 50 THEN floor(trip_distance) ELSE 50 END AS INTEGER) AS bucket,
       count(*) AS trips, sum(total_amount) AS revenue, avg(trip_duration_sec) AS avg_duration_sec
FROM fct_trips GROUP BY 1
"""

TOP_ROUTES_SQL = """
SELECT pu_location_id, do_location_id, any_value(pu_zone) AS pu_zone, any_value(do_zone) AS do_zone,
       count(*) AS trips
FROM fct_trips GROUP BY 1, 2 ORDER BY trips DESC, 1, 2 LIMIT 10
"""

DAILY_METRICS_BY_BOROUGH_SQL = """
SELECT pu_borough, pickup_date, count(*) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare,
       avg(count(*)) OVER (PARTITION BY pu_borough ORDER BY pickup_date
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_trips_7d_ma
FROM fct_trips GROUP BY 1, 2
"""

CALENDAR_7DAY_TRIP_MEAN_SQL = """
SELECT a.day, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d, sum(b.trips) / 7.0 AS avg_trips_7cd,
       CAST(count(*) AS INTEGER) AS days_present
FROM agg_daily_stats a JOIN agg_daily_stats b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.trips
"""

ZONE_ROLLING_28D_REVENUE_SQL = """
WITH daily AS (SELECT pu_location_id, pickup_date, sum(total_amount) AS revenue, count(*) AS trips
            FROM fct_trips GROUP BY 1, 2)
SELECT pu_location_id, pickup_date, revenue,
       sum(revenue) OVER w AS revenue_28d, sum(trips) OVER w AS trips_28d
FROM daily
WINDOW w AS (PARTITION BY pu_location_id ORDER BY pickup_date
             RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
"""

ZONE_REVENUE_RANK_IN_BOROUGH_SQL = """
WITH monthly AS (SELECT pu_borough, pu_location_id, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
                     sum(total_amount) AS revenue FROM fct_trips GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY pu_borough, pickup_month ORDER BY revenue DESC) AS INTEGER)
          AS revenue_rank
FROM monthly
"""

TOP_ZONES_PER_BOROUGH_SQL = """
WITH zones AS (SELECT pu_borough, pu_location_id, sum(total_amount) AS revenue, count(*) AS trips
            FROM fct_trips GROUP BY 1, 2)
SELECT pu_borough, pu_location_id, revenue, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY pu_borough ORDER BY revenue DESC, pu_location_id) AS rn FROM zones
) WHERE rn <= 3
"""

BUSIEST_HOUR_PER_ZONE_SQL = """
WITH hours AS (SELECT pu_location_id, pickup_hour, count(*) AS hour_trips FROM fct_trips GROUP BY 1, 2)
SELECT pu_location_id, pickup_hour AS busiest_hour, hour_trips, zone_trips FROM (
    SELECT *, row_number() OVER (PARTITION BY pu_location_id ORDER BY hour_trips DESC, pickup_hour) AS rn,
           sum(hour_trips) OVER (PARTITION BY pu_location_id) AS zone_trips
    FROM hours
) WHERE rn = 1
"""

ZONE_DAILY_TRIPS_ZERO_FILLED_SQL = """
WITH zones AS (SELECT DISTINCT location_id FROM dim_zones),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2023-04-01', INTERVAL 1 DAY) t(d)),
counts AS (SELECT pu_location_id AS location_id, pickup_date AS day, count(*) AS trips FROM fct_trips GROUP BY 1, 2)
SELECT z.location_id, d.day, coalesce(c.trips, 0) AS trips
FROM zones z CROSS JOIN days d LEFT JOIN counts c ON c.location_id = z.location_id AND c.day = d.day
"""

MONTH_OVER_MONTH_ZONE_GROWTH_SQL = """
WITH monthly AS (SELECT pu_location_id, CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month,
                     count(*) AS trips FROM fct_trips GROUP BY 1, 2)
SELECT m.pu_location_id, m.pickup_month, m.trips, p.trips AS previous_trips,
       CAST(m.trips - p.trips AS DOUBLE) / p.trips AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.pu_location_id = m.pu_location_id AND p.pickup_month = CAST(m.pickup_month - INTERVAL 1 MONTH AS DATE)
"""

IMPLAUSIBLE_TRIPS_SQL = """
SELECT surrogate_key, trip_distance, trip_duration_sec,
       CASE WHEN trip_duration_sec <= 0 THEN 'non_positive_duration'
            WHEN trip_duration_sec > 86400 THEN 'too_long'
            WHEN trip_speed_mph > 100 THEN 'too_fast' END AS problem
FROM fct_trips
WHERE trip_duration_sec <= 0 OR trip_duration_sec > 86400 OR trip_speed_mph > 100
"""

DURATION_PERCENTILES_BY_ZONE_SQL = """
WITH duration_ranks AS (SELECT pu_location_id, trip_duration_sec,
                    row_number() OVER (PARTITION BY pu_location_id ORDER BY trip_duration_sec) AS rn,
                    count(*) OVER (PARTITION BY pu_location_id) AS n
             FROM fct_trips)
SELECT pu_location_id, n AS trips,
       max(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN trip_duration_sec END) AS p50_duration_sec,
       max(CASE WHEN rn = CAST(ceil(0.9 * n) AS BIGINT) THEN trip_duration_sec END) AS p90_duration_sec
FROM duration_ranks GROUP BY pu_location_id, n
"""

CONCURRENT_TRIPS_PEAK_SQL = """
WITH trips AS (SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM fct_trips
            WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
moments AS (
    SELECT s AS moment FROM trips
    UNION
    SELECT CAST(d AS TIMESTAMP) FROM trips,
        range(CAST(CAST(s AS DATE) + 1 AS TIMESTAMP), e, INTERVAL 1 DAY) r(d)
),
counted AS (
    SELECT m.moment, (SELECT count(*) FROM trips t WHERE t.s <= m.moment AND m.moment < t.e) AS in_progress
    FROM moments m
)
SELECT CAST(moment AS DATE) AS day, max(in_progress) AS peak_trips,
       min(moment) FILTER (WHERE in_progress = mx) AS peak_at
FROM (SELECT *, max(in_progress) OVER (PARTITION BY CAST(moment AS DATE)) AS mx FROM counted)
GROUP BY 1
"""


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts_for(spark, data_dir).fact()


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix of trips, revenue, mean duration and distance."""
    return analytics.zone_pair_flows(_fact(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest zone pairs with their zone names."""
    return analytics.top_routes(_fact(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs."""
    return analytics.borough_flow_matrix(_fact(spark, data_dir))


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per pickup zone and hour."""
    return analytics.hourly_zone_demand(_fact(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and hour, and the mean per active day."""
    return analytics.weekday_hour_demand(_fact(spark, data_dir))


def revenue_rollup_borough_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rolled up from zone and month to zone, borough and total."""
    return analytics.revenue_rollup(_fact(spark, data_dir))


def revenue_cube_borough_payment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue over every subset of borough, payment method and distance band."""
    return analytics.revenue_cube(_fact(spark, data_dir))


def tip_rate_by_borough_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip totals over fare totals per borough and payment type."""
    return analytics.tip_rate(_fact(spark, data_dir))


def trip_category_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, trips per distance band and the band's share."""
    return analytics.category_daily_mix(_fact(spark, data_dir))


def vendor_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, trips per vendor and the vendor's share."""
    return analytics.vendor_daily_share(_fact(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count within each pickup borough."""
    return analytics.passenger_distribution(_fact(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per whole-mile distance bucket, 50 miles and more together."""
    return analytics.distance_histogram(_fact(spark, data_dir))


def daily_metrics_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and mean fare per pickup borough with a seven-row mean."""
    return analytics.daily_by_borough(_fact(spark, data_dir))


def calendar_7day_trip_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mart day, the mean daily trips over the seven calendar days ending that day."""
    return analytics.calendar_mean(marts_for(spark, data_dir).daily())


def zone_rolling_28d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and day, revenue over the trailing 28 calendar days."""
    return analytics.zone_rolling_revenue(_fact(spark, data_dir))


def zone_revenue_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each zone's monthly revenue within its borough."""
    return analytics.zone_revenue_rank(_fact(spark, data_dir))


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue pickup zones per borough."""
    return analytics.top_zones_per_borough(_fact(spark, data_dir))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest pickup hour of every zone."""
    return analytics.busiest_hour(_fact(spark, data_dir))


def zone_daily_trips_zero_filled(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2023, 3, 31),
) -> DataFrame:
    """Complete zone-by-day grid of pickups between ``start`` and ``end``."""
    wh = marts_for(spark, data_dir)
    return analytics.zone_day_grid(wh.fact(), wh.dimension(), start, end)


def month_over_month_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and month, trips and growth over the previous calendar month."""
    return analytics.month_over_month(_fact(spark, data_dir))


def concurrent_trips_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the largest number of trips in progress at one moment."""
    return analytics.concurrent_peak(_fact(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips with an impossible duration or speed."""
    return analytics.implausible(_fact(spark, data_dir))


def duration_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of trip duration per pickup zone."""
    return analytics.duration_percentiles(_fact(spark, data_dir))


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do cabs pile up or run short, hour by hour?"""
    return analytics.zone_balance(marts_for(spark, data_dir).staged_trips())


def route_overcharge_review(spark: SparkSession, data_dir: str, min_trips: int = 20, ratio: float = 3.0) -> DataFrame:
    """Which trips cost far more than is usual between their two zones?"""
    return analytics.overcharged_trips(marts_for(spark, data_dir).staged_trips(), min_trips, ratio)


def shared_ride_savings(spark: SparkSession, data_dir: str, max_wait: int = 300) -> DataFrame:
    """How many cab miles would sharing cabs save each day?"""
    return analytics.shared_rides(marts_for(spark, data_dir).staged_trips(), max_wait)
