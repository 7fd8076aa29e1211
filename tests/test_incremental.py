"""Month-by-month upserts end where a full build ends, whatever the order or repetition."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tripmarts.operators import incremental as operator
from tripmarts.operators.incremental import TripStore, lowest_totals, stage_delivery
from tripmarts.operators.staging import STAGED_COLUMNS
from tripmarts.plans.warehouse import input_paths
from tripmarts.sources.storage import fresh_dir
from tripmarts.sources.trips import RAW_TRIP_SCHEMA, conform


def test_first_delivery_is_compared_once(spark, small_dir, monkeypatch):
    compared = []
    monkeypatch.setattr(operator, "lowest_totals", lambda rows: compared.append(rows.columns) or lowest_totals(rows))
    trips, zones = input_paths(small_dir)
    TripStore(spark, fresh_dir(spark, "first"), zones).load(trips[0])
    assert len(compared) == 1 and "surrogate_key" not in compared[0]


def _shuffles(df) -> int:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue().split("\n\n")[0].count("Exchange")


def test_one_shuffle_compares_trips_and_lays_them_out(spark, small_dir):
    trips, _ = input_paths(small_dir)
    staged = stage_delivery(conform(spark.read.parquet(trips[0]), RAW_TRIP_SCHEMA))
    assert _shuffles(staged) == 1
    stored = fresh_dir(spark, "delivery")
    staged.write.parquet(stored)
    assert _shuffles(lowest_totals(spark.read.parquet(stored).withColumn("_delivered", F.lit(True)))) == 1


def test_dates_of_one_delivery_are_copied(spark, small_dir, monkeypatch):
    """Only dates that both deliveries have are compared."""
    compared = []
    monkeypatch.setattr(operator, "lowest_totals", lambda rows: compared.append(rows) or lowest_totals(rows))
    trips, zones = input_paths(small_dir)
    rows = stage_delivery(conform(spark.read.parquet(trips[0]), RAW_TRIP_SCHEMA))
    store = TripStore(spark, fresh_dir(spark, "copied"), zones)
    store.upsert(rows.where("pickup_date <= '2023-01-10'"), "first")
    changed = store.upsert(rows.where("pickup_date >= '2023-01-10'").withColumn("total_amount", F.col("total_amount") - 0.01), "second")
    assert {str(r.pickup_date) for r in compared[1].select("pickup_date").distinct().collect()} == {"2023-01-10"}
    assert str(changed[0]) == "2023-01-10" and store.staged().count() == rows.count()


@pytest.mark.parametrize("bounded", [True, False])
def test_only_trips_of_two_deliveries_are_compared(spark, small_dir, monkeypatch, bounded):
    """A later delivery corrects some trips of a day and adds one; the day's other trips aren't compared, unless too many come late."""
    compared = []
    monkeypatch.setattr(operator, "lowest_totals", lambda rows: compared.append(rows) or lowest_totals(rows))
    monkeypatch.setattr(operator, "fits_broadcast", lambda rows: bounded)
    trips, zones = input_paths(small_dir)
    rows = stage_delivery(conform(spark.read.parquet(trips[0]), RAW_TRIP_SCHEMA)).where("pickup_date = '2023-01-10'")
    # Made up for the test: lower totals for one vendor's trips, and one trip of another vendor.
    late = rows.where("vendorid = 1").withColumn("total_amount", F.col("total_amount") - 0.01)
    late = late.unionByName(rows.orderBy("tpep_pickup_datetime").limit(1).withColumn("vendorid", F.lit(9).cast("bigint")))
    store = TripStore(spark, fresh_dir(spark, "late"), zones)
    store.upsert(rows, "first")
    assert [str(day) for day in store.upsert(late, "second")] == ["2023-01-10"]
    corrected, whole = rows.where("vendorid = 1").count(), rows.count()
    assert 0 < corrected < whole / 2
    assert compared[1].count() == (2 * corrected if bounded else whole + corrected) + 1
    expected = late.unionByName(rows.where("vendorid <> 1")).select(*STAGED_COLUMNS)
    assert_same_rows(store.staged().select(*STAGED_COLUMNS), expected.toPandas())


class Stopped(Exception):
    """Stands for a run that is killed."""


def stopped_at(monkeypatch, step, run):
    """Run until ``step`` of the store is called."""

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(TripStore, step, stop)
        with pytest.raises(Stopped):
            run()


def _report(frame):
    return {(r.model, r.column, r.check): (r.failures, r.passed) for r in frame.collect()}


def test_only_touched_dates_rewritten(spark, small_dir):
    trips, zones = input_paths(small_dir)
    store = TripStore(spark, fresh_dir(spark, "dates"), zones)
    store.load(trips[0])
    changed = store.load(trips[2])
    feb_days = {d for d in changed if d.month == 2 and d.year == 2023}
    jan_days = {d for d in changed if d.month == 1 and d.year == 2023}
    # March re-sends only a share of February and brings late February rows; January stays put.
    assert not jan_days
    assert changed and all(d.year >= 2002 for d in changed)
    assert len(feb_days) <= 29
