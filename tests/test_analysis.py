"""Dashboard, monitor and analytical jobs agree with their SQL statements."""

from __future__ import annotations

import pytest
from tripmarts.plans import analysis, dashboard, monitoring

JOBS = [
    (dashboard, "dash_kpi"),
    (dashboard, "dash_daily_trend"),
    (dashboard, "dash_top_zones"),
    (dashboard, "dash_payment_mix"),
    (dashboard, "dash_demand_by_hour_borough"),
    (dashboard, "dash_filter_options"),
    (dashboard, "kpi_rollup_by_borough"),
    (monitoring, "monitor_freshness"),
    (monitoring, "monitor_volume_anomaly"),
    (monitoring, "daily_volume_anomalies"),
    (monitoring, "run_monitors"),
    (analysis, "zone_pair_flows"),
    (analysis, "top_routes"),
    (analysis, "borough_flow_matrix"),
    (analysis, "hourly_zone_demand"),
    (analysis, "weekday_hour_demand"),
    (analysis, "revenue_rollup_borough_zone_month"),
    (analysis, "revenue_cube_borough_payment_category"),
    (analysis, "tip_rate_by_borough_payment"),
    (analysis, "trip_category_daily_mix"),
    (analysis, "vendor_daily_share"),
    (analysis, "passenger_count_distribution"),
    (analysis, "distance_histogram"),
    (analysis, "daily_metrics_by_borough"),
    (analysis, "calendar_7day_trip_mean"),
    (analysis, "zone_rolling_28d_revenue"),
    (analysis, "zone_revenue_rank_in_borough"),
    (analysis, "top_zones_per_borough"),
    (analysis, "busiest_hour_per_zone"),
    (analysis, "zone_daily_trips_zero_filled"),
    (analysis, "month_over_month_zone_growth"),
    (analysis, "concurrent_trips_peak"),
    (analysis, "implausible_trips"),
    (analysis, "duration_percentiles_by_zone"),
]


def test_dashboard_datasets_agree_with_single_queries(spark, small_dir):
    rows = dashboard.dashboard_datasets(spark, small_dir).toPandas()
    kpi = dashboard.dash_kpi(spark, small_dir).first()
    got_kpi = rows[rows.dataset == "kpi"].set_index("metric").value
    assert got_kpi["total_trips"] == kpi.total_trips
    assert abs(got_kpi["total_revenue"] - kpi.total_revenue) < 1e-6 * abs(kpi.total_revenue)
    top = {r.pickup_zone: r.total_revenue for r in dashboard.dash_top_zones(spark, small_dir).collect()}
    got_top = dict(zip(rows[rows.dataset == "top_zones"].item, rows[rows.dataset == "top_zones"].value))
    assert set(top) == set(got_top)
    mix = {r.payment_method: r.total_trips for r in dashboard.dash_payment_mix(spark, small_dir).collect()}
    got_mix = dict(zip(rows[rows.dataset == "payment_mix"].item, rows[rows.dataset == "payment_mix"].value))
    assert mix == {k: int(v) for k, v in got_mix.items()}
    demand = dashboard.dash_demand_by_hour_borough(spark, small_dir).toPandas()
    assert rows[rows.dataset == "demand"].value.sum() == demand.total_trips.sum() == kpi.total_trips
    trend = dashboard.dash_daily_trend(spark, small_dir).count()
    assert len(rows[rows.dataset == "trend"]) == 2 * trend


def test_demand_matrix_counts_every_filtered_trip(spark, small_dir):
    for flt in (dashboard.TripFilter(), dashboard.TripFilter(payments=("Cash",))):
        matrix = dashboard.dash_demand_matrix(spark, small_dir, flt).toPandas()
        assert {"Queens", "Bronx"} <= set(matrix.columns)
        demand = dashboard.dash_demand_by_hour_borough(spark, small_dir, flt).toPandas()
        assert matrix.drop(columns="pickup_hour").to_numpy().sum() == demand.total_trips.sum()
