"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from tripmarts.operators.dashboard import TripFilter
from tripmarts.plans import dashboard
from tripmarts.plans.warehouse import input_paths, staged_by_date
from tripmarts.sources.trips import load_months


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_dashboard_prunes_dates_pushes_filters_and_broadcasts(spark, small_dir):
    flt = TripFilter(start=dt.date(2023, 2, 1), end=dt.date(2023, 2, 7), boroughs=["Manhattan"], payments=["Cash"])
    plan = _plan(dashboard.dash_kpi(spark, small_dir, flt))
    assert "BroadcastHashJoin" in plan
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2023-02-07" in plan
    assert "EqualTo(payment_type,2)" in plan
    fact_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "surrogate_key" in line]
    assert fact_schema and "tpep_dropoff_datetime" not in fact_schema[0]


def test_mart_layout_shuffles_only_deduplicated_rows(spark, small_dir):
    trips, _ = input_paths(small_dir)
    plan = _plan(staged_by_date(load_months(spark, trips)))
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 2
    # Nodes are numbered from the scans up: the key shuffle comes first, the date layout after it.
    assert plan.index("Arguments: hashpartitioning(vendorid") < plan.index("Arguments: rangepartitioning(pickup_date")


def test_surrogate_keys_are_not_shuffled(spark, small_dir):
    trips, _ = input_paths(small_dir)
    plan = _plan(staged_by_date(load_months(spark, trips)))
    layout = next(node for node in plan.split("\n\n") if "Arguments: rangepartitioning(pickup_date" in node)
    assert "vendorid" in layout and "surrogate_key" not in layout
