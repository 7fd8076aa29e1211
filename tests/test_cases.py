"""Small hand-built cases with results worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripmarts.operators import dashboard, marts, monitors, staging
from tripmarts.operators.dashboard import TripFilter
from tripmarts.plans.monitoring import run_monitors_on
from tripmarts.sources.trips import MissingMonthError, RAW_TRIP_SCHEMA, conform, load_months

D = dt.date


def _daily(spark, rows):
    return spark.createDataFrame(rows, "day date, trips bigint")


@pytest.mark.parametrize(
    "today,status",
    [(120, "ok"), (121, "anomaly"), (80, "ok"), (79, "anomaly")],
)
def test_anomaly_boundary(spark, today, status):
    daily = _daily(spark, [(D(2023, 1, 1), 100), (D(2023, 1, 2), today)])
    row = monitors.volume_anomaly(daily).first()
    assert row.status == status and row.previous_trips == 100


def test_zero_baseline(spark):
    row = monitors.volume_anomaly(_daily(spark, [(D(2023, 1, 1), 0), (D(2023, 1, 2), 5)])).first()
    assert row.status == "ok" and row.change is None


def test_gap_before_latest_day(spark):
    row = monitors.volume_anomaly(_daily(spark, [(D(2023, 1, 1), 10), (D(2023, 1, 3), 10)])).first()
    assert row.status == "incomplete" and row.previous_day == D(2023, 1, 2) and row.previous_trips is None


def test_empty_mart(spark):
    empty = _daily(spark, [])
    assert monitors.freshness(empty).first().status == "empty"
    row = monitors.volume_anomaly(empty).first()
    assert row.status == "no_data" and row.day is None and row.previous_day is None
    with pytest.raises(monitors.StaleMart):
        run_monitors_on(empty.withColumn("revenue", F.lit(0.0)))


def test_moving_average_counts_rows_not_days(spark):
    days = [D(2023, 1, 1) + dt.timedelta(days=i * 2) for i in range(8)]
    daily = spark.createDataFrame(
        [(d, i + 1, 0.0, 0.0, 0.0) for i, d in enumerate(days)],
        "day date, trips bigint, revenue double, avg_fare double, avg_tip double",
    )
    rows = marts.with_moving_average(daily).orderBy("day").collect()
    assert rows[0].avg_trips_7d_ma == 1.0
    assert rows[-1].avg_trips_7d_ma == 5.0


def test_lenient_casts(spark):
    raw = spark.createDataFrame([(0.6,), (2.5,), (None,), (1e12,)], "passenger_count double")
    text = spark.createDataFrame([("2.5",), ("abc",), (" 3 ",)], "passenger_count string")
    from tripmarts.functions.columns import lenient_int
    from pyspark.sql import types as T

    got = [r[0] for r in raw.select(lenient_int("passenger_count", T.DoubleType())).collect()]
    assert got == [1, 2, None, None]
    got = [r[0] for r in text.select(lenient_int("passenger_count", T.StringType())).collect()]
    assert got == [3, None, 3]


def test_conform_by_position(spark):
    drifted = spark.createDataFrame(
        [(1, None, None, 2, 1.5, 1, "N", 4, 1, 1, 10.0, 0.0, 0.5, 2.0, 0.0, 1.0, 15.0, 2.5, 1.25)],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
        "total_amount double, congestion_surcharge double, Airport_fee double",
    )
    out = conform(drifted, RAW_TRIP_SCHEMA)
    assert out.schema == RAW_TRIP_SCHEMA
    row = out.first()
    assert row.passenger_count == 2.0 and row.RatecodeID == 1.0 and row.airport_fee == 1.25


def test_missing_month_policy(spark, small_dir):
    present = os.path.join(small_dir, "trips_2023_01.parquet")
    absent = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "trips_2023_02.parquet")
    assert load_months(spark, [present, absent], on_missing="skip").count() > 0
    with pytest.raises(MissingMonthError):
        load_months(spark, [present, absent], on_missing="error")


# The golden case: zones and trips of early January 2023, results worked out by hand.
ZONES = [(1, "EWR", "Airport", "a"), (2, "Queens", "Twin", "b"), (3, "Queens", "Twin", "b"),
         (4, "Manhattan", "Centre", "c"), (5, " ", "Blank", "d"), (6, "Bronx", None, "e"),
         (264, "Unknown", "Outside", None)]


def _trip(pickup, minutes=10, vendor=1, passengers=1.0, distance=2.0, pu=4, do=1, payment=1,
          fare=10.0, tip=2.0, total=15.0):
    start = dt.datetime.fromisoformat(pickup)
    return (vendor, start, start + dt.timedelta(minutes=minutes), passengers, distance, 1.0, "N", pu, do,
            payment, fare, 0.0, 0.0, tip, 0.0, 0.0, total, 0.0, 0.0)


GOLDEN_TRIPS = [
    _trip("2023-01-01 08:00"),
    _trip("2023-01-01 08:00"),
    _trip("2023-01-01 08:00", total=20.0),
    _trip("2023-01-01 08:00", fare=-10.0, total=-15.0),
    _trip("2023-01-01 09:00", distance=0.99, pu=2, payment=2, tip=None, total=12.0),
    _trip("2023-01-01 09:30", distance=10.0, pu=3, payment=5, fare=40.0, tip=4.0, total=50.0),
    _trip("2023-01-02 08:00", distance=1.0, minutes=0),
    _trip("2023-01-02 23:55", pu=5),
    _trip("2023-01-04 08:00", vendor=None, pu=6, minutes=-1),
    _trip("2023-01-04 10:00", payment=0),
    _trip("2023-01-05 08:00"),
    _trip("2023-01-06 08:00", passengers=0.0),
    _trip("2023-01-06 08:00", passengers=None),
    _trip("2023-01-06 08:00", distance=0.0),
    _trip("2023-01-06 08:00", total=0.0),
    _trip("2023-01-06 08:00", pu=264),
    _trip("2023-01-06 08:00", do=0),
]


@pytest.fixture(scope="module")
def golden(spark):
    raw = spark.createDataFrame(GOLDEN_TRIPS, RAW_TRIP_SCHEMA)
    zones = spark.createDataFrame(ZONES, "LocationID bigint, Borough string, Zone string, service_zone string")
    staged_zones = staging.stage_zones(zones)
    fact = marts.fact_trips(marts.enrich_trips(staging.stage_trips(raw), staged_zones)).cache()
    dim = marts.zone_dimension(staged_zones).cache()
    return fact, dim, marts.daily_metrics(fact)


def test_golden_fact(golden):
    fact, dim, _ = golden
    assert fact.count() == 8
    assert sorted(r.location_id for r in dim.collect()) == [1, 2, 3, 4, 6]
    keys = {r.surrogate_key for r in fact.collect()}
    # MD5 of '1|2023-01-01 08:00:00|2023-01-01 08:10:00|4|1|2.0' and of the NULL-vendor row.
    assert "7139665e77faa8f2f97532f5b7e70f03" in keys
    assert "8d46df6dafb82b5871e4b1e7a341957e" in keys
    first = fact.where("surrogate_key = '7139665e77faa8f2f97532f5b7e70f03'").first()
    assert first.total_amount == 15.0 and first.trip_speed_mph == 12.0 and first.trip_category == "Medium Trip"
    zero = fact.where("trip_distance = 1.0").first()
    assert zero.trip_speed_mph is None and zero.trip_category == "Medium Trip"
    late = fact.where("pu_location_id = 5").first()
    assert late.pickup_date == D(2023, 1, 2) and late.pu_zone is None
    negative = fact.where("vendorid IS NULL").first()
    assert negative.trip_speed_mph == -120.0


def test_golden_daily(golden):
    rows = {r.day: r for r in golden[2].collect()}
    assert [(d, r.trips, r.revenue) for d, r in sorted(rows.items())] == [
        (D(2023, 1, 1), 3, 77.0), (D(2023, 1, 2), 2, 30.0), (D(2023, 1, 4), 2, 30.0), (D(2023, 1, 5), 1, 15.0)
    ]
    assert rows[D(2023, 1, 1)].avg_fare == 20.0 and rows[D(2023, 1, 1)].avg_tip == 3.0
    assert abs(rows[D(2023, 1, 4)].avg_trips_7d_ma - 7 / 3) < 1e-12


def test_golden_dashboard(golden):
    fact, dim, daily = golden
    default = dashboard.filtered_trips(fact, dim, TripFilter())
    kpi = dashboard.kpis(default).first()
    assert (kpi.total_trips, kpi.total_passengers, kpi.total_revenue) == (6, 6, 122.0)
    assert abs(kpi.total_distance_miles - 17.99) < 1e-9
    open_filter = dashboard.filtered_trips(fact, dim, TripFilter(boroughs=[], payments=[]))
    kpi = dashboard.kpis(open_filter).first()
    assert (kpi.total_trips, kpi.total_revenue) == (7, 137.0)
    top = [(r.pickup_zone, r.total_revenue) for r in dashboard.top_zones(default).collect()]
    assert top == [("Queens - Twin", 62.0), ("Manhattan - Centre", 45.0), (None, 15.0)]
    mix = {r.payment_method: r.total_trips for r in dashboard.payment_mix(default).collect()}
    assert mix == {"Credit Card": 4, "Cash": 1, "Other": 1}
    matrix = {r.pickup_hour: r for r in dashboard.demand_matrix(dashboard.demand(default),
                                                                ["Bronx", "Manhattan", "Queens"]).collect()}
    assert (matrix[8].Bronx, matrix[8].Manhattan, matrix[8].Queens) == (1, 3, 0)
    assert (matrix[9].Bronx, matrix[9].Manhattan, matrix[9].Queens) == (0, 0, 2)
    nothing = dashboard.kpis(dashboard.filtered_trips(fact, dim, TripFilter(start=D(2030, 1, 1)))).first()
    assert nothing.total_trips == 0 and nothing.total_revenue is None
    anomaly = monitors.volume_anomaly(daily).first()
    assert anomaly.day == D(2023, 1, 5) and anomaly.change == 0.5 and anomaly.status == "anomaly"
