"""Audits agree with their SQL statements; approximate results stay within their bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from tripmarts.plans import approximate, audit

JOBS = [
    "rejected_trips",
    "rejection_summary",
    "duplicate_trip_report",
    "cross_file_repeats",
    "out_of_month_trips",
    "refund_pairs",
    "total_amount_reconciliation",
    "zone_lookup_audit",
    "raw_column_profile",
]


def test_schema_drift_report(spark, small_dir):
    rows = {(r.source_table, r.position): r for r in audit.schema_drift_report(spark, small_dir).collect()}
    assert len(rows) == 57
    assert not any(r.renamed or r.retyped for (t, _), r in rows.items() if t == "trips_2023_01")
    march = {r.column_name: r for (t, _), r in rows.items() if t == "trips_2023_03"}
    assert march["VendorID"].data_type == "int" and march["VendorID"].retyped
    assert march["passenger_count"].data_type == "bigint" and march["passenger_count"].retyped
    assert march["RatecodeID"].retyped
    assert march["Airport_fee"].renamed and not march["Airport_fee"].retyped
    assert sum(r.renamed or r.retyped for r in march.values()) == 4


def test_approx_profile_within_five_percent(spark, mid_dir):
    exact = {(r.source_table, r.column_name): r for r in audit.raw_column_profile(spark, mid_dir).collect()}
    approx_rows = audit.approx_column_profile(spark, mid_dir).collect()
    assert len(approx_rows) == len(exact)
    for r in approx_rows:
        e = exact[(r.source_table, r.column_name)]
        assert r.row_count == e.row_count and r.null_count == e.null_count
        assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count


def _rank_ok(values: list[float], got: float, p: float, n: int) -> bool:
    """``got`` is a value of the group whose rank lies within 1% of n of ceil(p*n)."""
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n
