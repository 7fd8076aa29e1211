"""Questions answered from tables per pickup date, and shared rides, against plain counts of the trips."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tripmarts.operators import analytics
from tripmarts.operators.dashboard import TripFilter
from tripmarts.operators.summaries import DASHBOARD_CELLS, TRIP_SKETCHES, range_stats
from tripmarts.plans import approximate, incremental
from tripmarts.plans.dashboard import datasets_of
from tripmarts.plans.warehouse import marts_for


@pytest.fixture(scope="module")
def store(spark, small_dir):
    return incremental.load_each_month(spark, small_dir, summaries=(DASHBOARD_CELLS, TRIP_SKETCHES))


FILTERS = incremental.SAVED_FILTERS | {
    "nothing": TripFilter(start=dt.date(1990, 1, 1), end=dt.date(1990, 1, 2)),
    "all": TripFilter(start=None, boroughs=[], payments=[]),
}


def test_filters_are_answered_as_from_the_trips(spark, small_dir, store):
    answers = incremental.answer_filters(store, FILTERS).toPandas()
    for name, flt in FILTERS.items():
        own = answers[answers["filter"] == name].drop(columns="filter")
        assert_same_rows(datasets_of(marts_for(spark, small_dir), flt), own)


def test_withdrawn_month_leaves_the_summaries(spark, small_dir):
    months = ("trips_2023_01", "trips_2023_02")
    store = incremental.load_each_month(spark, small_dir, months, summaries=(DASHBOARD_CELLS,))
    store.withdraw("trips_2023_02")
    alone = incremental.load_each_month(spark, small_dir, months[:1], summaries=(DASHBOARD_CELLS,))
    assert_same_rows(store.summary(DASHBOARD_CELLS.name), alone.summary(DASHBOARD_CELLS.name).toPandas())


def test_kept_sketches_cover_the_fact(spark, store):
    day = dt.date(2023, 2, 1)
    asked = spark.createDataFrame([(day, day), (day, dt.date(2023, 3, 5))], "start_day date, end_day date")
    for row in range_stats(store.summary(TRIP_SKETCHES.name), asked).collect():
        assert row.trips == store.fact().where(F.col("pickup_date").between(row.start_day, row.end_day)).count() > 0


def test_range_stats_stay_within_their_bounds(spark, mid_dir):
    fact = marts_for(spark, mid_dir).fact().select("pickup_date", "pu_location_id", "do_location_id", "total_amount").toPandas()
    found = approximate.date_range_trip_stats(spark, mid_dir).collect()
    assert len(found) == 78
    for row in found:
        trips = fact[(fact.pickup_date >= row.start_day) & (fact.pickup_date <= row.end_day)]
        routes = len(trips[["pu_location_id", "do_location_id"]].drop_duplicates())
        assert row.trips == len(trips) > 0 and abs(row.approx_routes - routes) <= 0.03 * routes
        for share, total in ((0.5, row.median_total), (0.95, row.p95_total)):
            rank, slack = math.ceil(share * len(trips)), 0.01 * len(trips)
            below, upto = (trips.total_amount < total).sum(), (trips.total_amount <= total).sum()
            assert below + 1 <= rank + slack and upto >= rank - slack and upto > below


def test_range_without_trips(spark, small_dir):
    day = dt.date(1990, 1, 1)
    row = approximate.date_range_trip_stats(spark, small_dir, [(day, day)]).first()
    assert tuple(row)[2:] == (0, 0, None, None)


@pytest.mark.parametrize("seed", range(3))
def test_shared_rides_equal_pairing_one_by_one(spark, seed):
    """Runs of one busy route go on past midnight, over days with a single trip and over ties."""
    rng = random.Random(seed)
    at, rows = dt.datetime(2023, 1, 1, 20), []
    for k in range(600):
        at += dt.timedelta(seconds=rng.choice([0, 100, 299, 300, 300, 300.5, 301, 4000] if k % 50 else [80_000]))
        rows.append((f"k{rng.random()}", at, *rng.choice([(132, 4)] * 8 + [(4, 132)]), round(rng.uniform(0.1, 9), 2)))
    routes, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0.0])
    for key, at, pu, do, miles in rows:
        routes[pu, do].append((at, key, miles))
        expected[at.date()][0] += 1
    for trips in routes.values():
        trips.sort()
        k = 0
        while k < len(trips):
            paired = k + 1 < len(trips) and trips[k + 1][0] - trips[k][0] <= dt.timedelta(seconds=300)
            if paired:
                expected[trips[k][0].date()][1] += 1
                expected[trips[k][0].date()][2] += min(trips[k][2], trips[k + 1][2])
            k += 1 + paired
    schema = "surrogate_key string, tpep_pickup_datetime timestamp_ntz, pu_location_id int, do_location_id int, trip_distance double"
    found = analytics.shared_rides(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert {r.day: (r.trips, r.shared_rides, pytest.approx(r.miles_saved)) for r in found} == {d: tuple(v) for d, v in expected.items()}
