"""Distances between zones and the repaired zone lookup, on small rows made up here."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tripmarts.operators import graph, staging
from tripmarts.sources.zones import ZONE_LOOKUP_SCHEMA


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_equal_shortest_chains(spark, seed):
    """A long chain of zones with a few random shortcuts, rare routes and a group apart."""
    rng = random.Random(seed)
    pairs = [(k, k + 1) for k in range(12)] * 4 + [(20, 21)] * 3
    pairs += [p for _ in range(6) for p in [(rng.randint(0, 12), rng.randint(0, 12))] * rng.randint(1, 5)]
    rows = [(*rng.choice([(a, b), (b, a)]), round(rng.uniform(0.5, 9), 2)) for a, b in pairs]
    trips = defaultdict(list)
    for a, b, miles in rows:
        if a != b:
            trips[min(a, b), max(a, b)].append(miles)
    links = {pair: sorted(some)[(len(some) + 1) // 2 - 1] for pair, some in trips.items() if len(some) >= 3}
    chain = defaultdict(lambda: math.inf, links | {(b, a): miles for (a, b), miles in links.items()})
    for mid in range(22):
        for a in range(22):
            for b in range(22):
                chain[a, b] = min(chain[a, b], chain[a, mid] + chain[mid, b])
    expected = {
        (a, b): (pytest.approx(links.get((a, b), chain[a, b])), len(trips.get((a, b), ())))
        for a in range(22) for b in range(a + 1, 22) if chain[a, b] < math.inf
    }
    staged = spark.createDataFrame(rows, "pu_location_id int, do_location_id int, trip_distance double")
    found = graph.zone_distances(staged).collect()
    assert {(r.zone_a, r.zone_b): (r.miles, r.direct_trips) for r in found} == expected and len(found) == len(expected)


def test_repaired_lookup(spark):
    rows = [
        (1, " STATEN  island", "B", None), (1, "Staten Island", "A", None), (1, "Staten Island", "A", "x"),
        (2, None, None, "y"), (2, " ", "é  ", "y"), (3, "Atlantis", None, None), (264, "queens", "Q", None),
    ]
    fixed = staging.repair_zones(spark.createDataFrame(rows, ZONE_LOOKUP_SCHEMA))
    found = {r.LocationID: tuple(r)[1:] for r in fixed.collect()}
    assert found[1] == ("Staten Island", "A", "x") and found[2] == ("Unknown", "é  ", "y")
    assert found[3] == found[100] == ("Unknown", None, None) and found[264] == ("Queens", "Q", None)
    assert sorted(found) == list(range(1, 265)) and fixed.count() == 264
    assert {r.LocationID: tuple(r)[1:] for r in staging.repair_zones(fixed).collect()} == found
