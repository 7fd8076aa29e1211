"""Stored marts follow their inputs, and repeated loads replace one table."""

from __future__ import annotations

import os
import shutil

import pytest

from tripmarts.plans import dashboard
from tripmarts.plans.warehouse import marts_for
from tripmarts.sources.storage import trip_writes


def test_marts_are_rebuilt_when_an_input_changes(spark, small_dir, tmp_path):
    for name in ("trips_2023_01", "trips_2023_02", "trips_2023_03", "zone_lookup"):
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    first = marts_for(spark, str(tmp_path))
    assert marts_for(spark, str(tmp_path)) is first
    before = first.fact().count()
    shutil.copyfile(tmp_path / "trips_2023_01.parquet", tmp_path / "trips_2023_02.parquet")
    assert marts_for(spark, str(tmp_path)).fact().count() < before
    assert first.fact().count() == before


def test_settings_return_after_trips_are_written(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.maxConcurrentOutputFileWriters")
    before = [spark.conf.get(name) for name in names]
    with pytest.raises(ValueError), trip_writes(spark):
        assert [spark.conf.get(name) for name in names] != before
        raise ValueError
    assert [spark.conf.get(name) for name in names] == before


def test_combined_datasets_agree_with_the_single_ones(spark, small_dir):
    rows = dashboard.dashboard_datasets(spark, small_dir).collect()
    kpi = dashboard.dash_kpi(spark, small_dir).first().asDict()
    combined = {r.metric: r.value for r in rows if r.dataset == "kpi"}
    assert combined.keys() == kpi.keys()
    assert all(abs(combined[name] - value) <= 1e-9 * abs(value) for name, value in kpi.items())
    mix = {r.payment_method: r.total_trips for r in dashboard.dash_payment_mix(spark, small_dir).collect()}
    assert {r.item: r.value for r in rows if r.dataset == "payment_mix"} == mix


def test_surrogate_keys_of_staged_trips_are_worked_out_on_reading(spark, small_dir):
    wh = marts_for(spark, small_dir)
    assert "surrogate_key" not in wh.table("staged_trips").columns
    keys = wh.staged_trips().select("surrogate_key")
    assert wh.fact().join(keys, "surrogate_key", "left_anti").count() == 0 < wh.fact().count()
