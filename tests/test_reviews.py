"""The CSV zone lookup, the full refresh and the reviews of staged trips, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmarts.operators import analytics
from tripmarts.plans import analysis, refresh
from tripmarts.plans.warehouse import marts_for
from tripmarts.sources.storage import fresh_dir
from tripmarts.sources.zones import read_zone_csv, write_raw_zones

HEADER = "LocationID,Borough,Zone,service_zone\n"


def _csv(tmp_path, name, text):
    path = tmp_path / name
    path.write_bytes((HEADER + text).encode())
    return str(path)


def test_csv_text_stays_exact(spark, tmp_path):
    path = _csv(tmp_path, "zones.csv", (
        '1, Queens,"Say ""hi"", please",Core Zone\n'
        '2,"","Two\nlines \\",\n'
        '2,"","Two\nlines \\",\n'
        '3,"  ",Café  Noir ,"back\\slash, comma"\n'
    ))
    rows = [tuple(r) for r in read_zone_csv(spark, path).collect()]
    assert rows == [
        (1, " Queens", 'Say "hi", please', "Core Zone"),
        (2, None, "Two\nlines \\", None),
        (2, None, "Two\nlines \\", None),
        (3, "  ", "Café  Noir ", "back\\slash, comma"),
    ]


@pytest.mark.parametrize("wrong", ["12a", "1.5", ""])
def test_wrong_id_leaves_the_stored_table(spark, tmp_path, wrong):
    target = fresh_dir(spark, "zones")
    assert write_raw_zones(spark, _csv(tmp_path, "good.csv", "1,Queens,A,B\n"), target) == 1
    with pytest.raises(ValueError, match=repr(wrong) if wrong else "None"):
        write_raw_zones(spark, _csv(tmp_path, "bad.csv", f"1,Queens,A,B\n{wrong},Bronx,C,D\n"), target)
    assert [r.Zone for r in spark.read.parquet(target).collect()] == ["A"]


@pytest.fixture(scope="module")
def staged(spark):
    """Most trips take one route; totals are odd amounts, and some are far above the usual."""
    rng = random.Random(3)
    rows = []
    for k in range(1500):
        pu, do = (132, 4) if k % 3 else (rng.randint(1, 6), rng.randint(1, 6))
        start = dt.datetime(2023, 1, 1, 22) + dt.timedelta(minutes=rng.randint(0, 600))
        total = round(rng.uniform(3, 40), 2) * rng.choice([1, 1, 1, 1, 5])
        rows.append((f"k{k}", start, start + dt.timedelta(minutes=rng.randint(-5, 90)), pu, do, total))
    schema = ("surrogate_key string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
              " pu_location_id int, do_location_id int, total_amount double")
    return rows, spark.createDataFrame(rows, schema).repartition(5)


def test_overcharged_trips_equal_brute_force(staged):
    rows, frame = staged
    totals = defaultdict(list)
    for *_, pu, do, total in rows:
        totals[pu, do].append(total)
    usual = {route: sorted(some)[(len(some) + 1) // 2 - 1] for route, some in totals.items()}
    expected = {
        (key, usual[pu, do], len(totals[pu, do]))
        for key, _, _, pu, do, total in rows if len(totals[pu, do]) >= 20 and total - 3 * usual[pu, do] > 0.005
    }
    found = analytics.overcharged_trips(frame).collect()
    assert {(r.surrogate_key, r.usual_total, r.route_trips) for r in found} == expected and expected
    assert len(found) == len(expected)


def test_zone_balance_equals_brute_force(staged):
    rows, frame = staged
    net, counts = Counter(), Counter()
    for _, start, end, pu, do, _ in rows:
        for zone, time, sign in ((pu, start, -1), (do, end, 1)):
            hour = time.replace(minute=0, second=0)
            net[zone, hour] += sign
            counts[zone, hour, sign] += 1
    found = {(r.location_id, r.hour_start): r for r in analytics.zone_balance(frame).collect()}
    assert found.keys() == net.keys()
    for (zone, hour), r in found.items():
        so_far = sum(n for (z, h), n in net.items() if z == zone and h.date() == hour.date() and h <= hour)
        assert (r.pickups, r.dropoffs, r.net, r.day_balance) == (counts[zone, hour, -1], counts[zone, hour, 1], net[zone, hour], so_far)


def test_staged_jobs_count_each_trip_once(spark, small_dir):
    trips = marts_for(spark, small_dir).staged_trips().count()
    sums = analysis.zone_cab_balance(spark, small_dir).agg(F.sum("pickups"), F.sum("dropoffs")).first()
    assert tuple(sums) == (trips, trips)
