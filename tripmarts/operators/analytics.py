"""Analytical views of the trip fact.

Every function aggregates the fact before anything else: the partial
aggregation inside each map task collapses a hot pickup zone to one row
per task, so no result depends on one task seeing a heavy zone's rows.
Windows then run over the aggregated rows, whose number is bounded by zones,
hours and calendar days rather than by trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.columns import clock_hour, day_of_week, month_start, payment_method, share
from tripmarts.sources.storage import bounded_broadcast

# Trips of this many miles or more share the histogram's last bucket.
HISTOGRAM_CAP_MILES = 50


def _n() -> Column:
    return F.count(F.lit(1))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean duration and mean distance per (pickup, dropoff) zone pair."""
    return fact.groupBy("pu_location_id", "do_location_id").agg(
        _n().alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_sec").alias("avg_duration_sec"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone pairs with the most trips, with the zone names their rows carry."""
    pairs = fact.groupBy("pu_location_id", "do_location_id").agg(
        _n().alias("trips"),
        F.min("pu_zone").alias("pu_zone"),
        F.min("do_zone").alias("do_zone"),
    )
    return (
        pairs.orderBy(F.desc("trips"), "pu_location_id", "do_location_id")
        .limit(k)
        .select("pu_location_id", "do_location_id", "pu_zone", "do_zone", "trips")
    )


def borough_flow_matrix(fact: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup borough, dropoff borough); NULL is its own group."""
    return fact.groupBy("pu_borough", "do_borough").agg(
        _n().alias("trips"), F.sum("total_amount").alias("revenue")
    )


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips and mean total per pickup zone and hour of day."""
    return fact.groupBy("pu_location_id", "pickup_hour").agg(
        _n().alias("trips"), F.avg("total_amount").alias("avg_total")
    )


def weekday_hour_demand(fact: DataFrame) -> DataFrame:
    """Trips per (weekday, hour) and the mean per active day of that weekday."""
    keyed = fact.select(day_of_week("pickup_date").alias("day_of_week"), "pickup_hour", "pickup_date")
    cells = keyed.groupBy("day_of_week", "pickup_hour").agg(_n().alias("trips"))
    days = keyed.groupBy("day_of_week").agg(F.count_distinct("pickup_date").alias("active_days"))
    return cells.join(days, "day_of_week").select(
        "day_of_week", "pickup_hour", "trips", "active_days",
        share(F.col("trips"), F.col("active_days")).alias("avg_trips"),
    )


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue and trips by zone and month, rolled up to zone, borough and the grand total."""
    month = month_start("pickup_date").alias("pickup_month")
    rolled = fact.rollup("pu_borough", "pu_zone", month).agg(
        F.grouping_id().alias("_gid"), _n().alias("trips"), F.sum("total_amount").alias("revenue")
    )
    level = (
        F.when(F.col("_gid") == 0, "zone_month")
        .when(F.col("_gid") == 1, "zone")
        .when(F.col("_gid") == 3, "borough")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "pu_borough", "pu_zone", "pickup_month", "trips", "revenue")


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Trips and revenue for every subset of (borough, payment method, distance band)."""
    cubed = fact.cube(
        "pu_borough", payment_method("payment_type").alias("payment_method"), "trip_category"
    ).agg(F.grouping_id().cast("int").alias("grouping_id"), _n().alias("trips"),
          F.sum("total_amount").alias("revenue"))
    return cubed.select("grouping_id", "pu_borough", "payment_method", "trip_category", "trips", "revenue")


def tip_rate(fact: DataFrame) -> DataFrame:
    """Tips as a share of fares per (pickup borough, payment type)."""
    sums = fact.groupBy("pu_borough", "payment_type").agg(
        _n().alias("trips"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("fare_amount").alias("fare_total"),
    )
    return sums.withColumn("tip_rate", F.try_divide("tip_total", F.when(F.col("fare_total") != 0, F.col("fare_total"))))


def _share_within(counts: DataFrame, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group)
    return counts.withColumn("share", share(F.col("trips"), F.sum("trips").over(w)))


def category_daily_mix(fact: DataFrame) -> DataFrame:
    """Trips per (day, distance band) and the band's share of the day."""
    counts = fact.groupBy("pickup_date", "trip_category").agg(_n().alias("trips"))
    return _share_within(counts, ["pickup_date"])


def vendor_daily_share(fact: DataFrame) -> DataFrame:
    """Trips per (day, vendor) and the vendor's share of the day."""
    counts = fact.groupBy("pickup_date", "vendorid").agg(_n().alias("trips"))
    return _share_within(counts, ["pickup_date"])


def passenger_distribution(fact: DataFrame) -> DataFrame:
    """Trips per (pickup borough, passenger count) and the share within the borough."""
    counts = fact.groupBy("pu_borough", "passenger_count").agg(_n().alias("trips"))
    return _share_within(counts, ["pu_borough"])


def distance_histogram(fact: DataFrame, cap: int = HISTOGRAM_CAP_MILES) -> DataFrame:
    """Trips, revenue and mean duration per whole-mile bucket; ``cap`` collects the rest."""
    bucket = F.when(F.col("trip_distance") < cap, F.floor("trip_distance")).otherwise(cap).cast("int")
    return fact.groupBy(bucket.alias("bucket")).agg(
        _n().alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_sec").alias("avg_duration_sec"),
    )


def daily_by_borough(fact: DataFrame, rows: int = 7) -> DataFrame:
    """Daily trips, revenue and mean fare per pickup borough, with a trailing ``rows``-row mean."""
    daily = fact.groupBy("pu_borough", "pickup_date").agg(
        _n().alias("trips"), F.sum("total_amount").alias("revenue"), F.avg("fare_amount").alias("avg_fare")
    )
    w = Window.partitionBy("pu_borough").orderBy("pickup_date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn("avg_trips_7d_ma", F.avg("trips").over(w))


def _epoch_day(col: str) -> Column:
    return F.unix_date(F.col(col))


def calendar_mean(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per mart day, trips over the ``days`` calendar days ending that day (missing days are 0)."""
    w = Window.orderBy(_epoch_day("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day",
        "trips",
        F.sum("trips").over(w).cast("bigint").alias("trips_7d"),
        (F.sum("trips").over(w) / F.lit(float(days))).alias("avg_trips_7cd"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def zone_rolling_revenue(fact: DataFrame, days: int = 28) -> DataFrame:
    """Per (zone, day), the day's revenue and the trailing ``days``-calendar-day revenue and trips."""
    daily = fact.groupBy("pu_location_id", "pickup_date").agg(
        F.sum("total_amount").alias("revenue"), _n().alias("trips")
    )
    w = Window.partitionBy("pu_location_id").orderBy(_epoch_day("pickup_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pu_location_id",
        "pickup_date",
        "revenue",
        F.sum("revenue").over(w).alias("revenue_28d"),
        F.sum("trips").over(w).alias("trips_28d"),
    )


def zone_revenue_rank(fact: DataFrame) -> DataFrame:
    """Dense rank of each pickup zone's monthly revenue within its borough."""
    monthly = fact.groupBy("pu_borough", "pu_location_id", month_start("pickup_date").alias("pickup_month")).agg(
        F.sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("pu_borough", "pickup_month").orderBy(F.desc("revenue"))
    return monthly.withColumn("revenue_rank", F.dense_rank().over(w).cast("int"))


def top_zones_per_borough(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue pickup zones of each borough."""
    zones = fact.groupBy("pu_borough", "pu_location_id").agg(
        F.sum("total_amount").alias("revenue"), _n().alias("trips")
    )
    w = Window.partitionBy("pu_borough").orderBy(F.desc("revenue"), "pu_location_id")
    return zones.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def busiest_hour(fact: DataFrame) -> DataFrame:
    """Per pickup zone, the hour with the most trips (smallest hour on ties)."""
    hours = fact.groupBy("pu_location_id", "pickup_hour").agg(_n().alias("hour_trips"))
    zone = Window.partitionBy("pu_location_id")
    ranked = hours.select(
        "*",
        F.row_number().over(zone.orderBy(F.desc("hour_trips"), "pickup_hour")).alias("_rank"),
        F.sum("hour_trips").over(zone).alias("zone_trips"),
    )
    return ranked.where("_rank = 1").select(
        "pu_location_id", F.col("pickup_hour").alias("busiest_hour"), "hour_trips", "zone_trips"
    )


def zone_day_grid(
    fact: DataFrame, dimension: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Every (dimension zone, day in start..end) with its pickup count, 0 when none.

    The grid is generated per zone from a date sequence, not by a join of
    zones with days.
    """
    zones = dimension.select(F.col("location_id")).where(F.col("location_id").isNotNull()).distinct()
    grid = zones.select(
        "location_id",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    counts = (
        fact.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("pu_location_id").alias("location_id"), F.col("pickup_date").alias("day"))
        .agg(_n().alias("trips"))
    )
    return grid.join(counts, ["location_id", "day"], "left").select(
        "location_id", "day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


def month_over_month(fact: DataFrame) -> DataFrame:
    """Per (pickup zone, month), trips and the change from the zone's previous calendar month."""
    monthly = fact.groupBy("pu_location_id", month_start("pickup_date").alias("pickup_month")).agg(
        _n().alias("trips")
    )
    before = monthly.select(
        "pu_location_id",
        F.add_months("pickup_month", 1).alias("pickup_month"),
        F.col("trips").alias("previous_trips"),
    )
    joined = monthly.join(before, ["pu_location_id", "pickup_month"], "left")
    growth = F.try_divide((F.col("trips") - F.col("previous_trips")).cast("double"),
                          F.col("previous_trips").cast("double"))
    return joined.select("pu_location_id", "pickup_month", "trips", "previous_trips", growth.alias("growth"))


def concurrent_peak(fact: DataFrame) -> DataFrame:
    """Per day, the most trips in progress at one moment and the earliest such moment.

    A trip is in progress on [pickup, dropoff). Each day starts from the trips
    carried over midnight; within the day, the running count changes only at
    pickups and dropoffs. Events are first summed per timestamp, so the
    per-day running sum sorts at most one row per distinct timestamp.
    """
    trips = fact.where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")).select(
        F.col("tpep_pickup_datetime").alias("pickup"), F.col("tpep_dropoff_datetime").alias("dropoff")
    )
    dropoff_day = F.col("dropoff").cast("date")
    # Last midnight the trip is still in progress at.
    last_midnight = F.when(F.col("dropoff") > dropoff_day.cast("timestamp_ntz"), dropoff_day).otherwise(
        F.date_sub(dropoff_day, 1)
    )
    first_midnight = F.date_add(F.col("pickup").cast("date"), 1)
    carried = (
        trips.where(last_midnight >= first_midnight)
        .select(F.explode(F.sequence(first_midnight, last_midnight, F.expr("INTERVAL 1 DAY"))).alias("day"))
        .groupBy("day")
        .agg(_n().alias("carried"))
    )
    starts = trips.select(F.col("pickup").alias("at"), F.lit(1).alias("delta"))
    # A trip ending exactly at midnight is not in progress that day at all.
    ends = trips.where(F.col("dropoff") > dropoff_day.cast("timestamp_ntz")).select(
        F.col("dropoff").alias("at"), F.lit(-1).alias("delta")
    )
    midnights = carried.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("delta"))
    net = (
        starts.unionByName(ends)
        .unionByName(midnights)
        .groupBy(F.col("at").cast("date").alias("day"), "at")
        .agg(F.sum("delta").alias("net"))
    )
    w = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = net.join(carried, "day", "left").select(
        "day", "at",
        (F.coalesce("carried", F.lit(0)) + F.sum("net").over(w)).alias("in_progress"),
    )
    best = Window.partitionBy("day").orderBy(F.desc("in_progress"), "at")
    return (
        running.where(F.col("in_progress") > 0)
        .withColumn("_rank", F.row_number().over(best))
        .where("_rank = 1")
        .select("day", F.col("in_progress").cast("bigint").alias("peak_trips"), F.col("at").alias("peak_at"))
    )


def implausible(fact: DataFrame, max_speed: float = 100.0, max_duration: float = 86400.0) -> DataFrame:
    """Fact rows with a non-positive or too long duration, or a too high speed."""
    problem = (
        F.when(F.col("trip_duration_sec") <= 0, "non_positive_duration")
        .when(F.col("trip_duration_sec") > max_duration, "too_long")
        .when(F.col("trip_speed_mph") > max_speed, "too_fast")
    )
    return (
        fact.select("surrogate_key", "trip_distance", "trip_duration_sec", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def duration_percentiles(fact: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact median and 90th percentile of duration per pickup zone.

    The percentile p is the smallest duration v with at least p of the zone's
    trips at or below v. Trips are first counted per (zone, duration), so the
    sorted running count runs over distinct durations only: a zone with a
    large share of all trips adds rows only as far as it adds distinct
    durations, and the sort spills like any other.
    """
    counts = fact.groupBy("pu_location_id", "trip_duration_sec").agg(F.count(F.lit(1)).alias("n"))
    zone = Window.partitionBy("pu_location_id")
    running = counts.select(
        "pu_location_id",
        "trip_duration_sec",
        F.sum("n").over(zone.orderBy(F.asc_nulls_last("trip_duration_sec")).rowsBetween(Window.unboundedPreceding, 0))
        .alias("running"),
        F.sum("n").over(zone).alias("trips"),
    )
    names = {0.5: "p50_duration_sec", 0.9: "p90_duration_sec"}
    picks = [
        F.min(F.when(F.col("running") >= F.ceil(F.col("trips") * F.lit(p)), F.col("trip_duration_sec"))).alias(
            names.get(p, f"p{int(p * 100)}_duration_sec")
        )
        for p in probabilities
    ]
    return running.groupBy("pu_location_id").agg(F.max("trips").cast("bigint").alias("trips"), *picks)


def zone_balance(staged: DataFrame) -> DataFrame:
    """Arrivals against departures per zone and clock hour, with the day's balance so far.

    A trip counts as a pickup at its start and as a dropoff at its end, in either
    case at the time it carries. Hours without any trip have no row.
    """
    start, end = (clock_hour(f"tpep_{side}_datetime") for side in ("pickup", "dropoff"))
    moves = staged.select(F.inline(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), start.alias("hour_start"), F.lit(1).alias("pickup"), F.lit(0).alias("dropoff")),
        F.struct(F.col("do_location_id").alias("location_id"), end.alias("hour_start"), F.lit(0).alias("pickup"), F.lit(1).alias("dropoff")),
    )))
    hours = moves.groupBy("location_id", "hour_start").agg(F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs"))
    so_far = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy("hour_start")
    net = hours.withColumn("net", F.col("dropoffs") - F.col("pickups"))
    return net.withColumn("day_balance", F.sum("net").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def lower_medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group its number of rows, ``trips``, and ``median``: the lowest value that at least half of them don't exceed.

    A first count by whole units finds the unit that holds the median; only the rows
    of that unit are then counted by their exact values. So no task has to hold or
    sort all rows of a large group.
    """
    unit = F.floor(value).alias("unit")
    units = rows.groupBy(*group, unit).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = units.select(*group, "unit", "n", F.sum("n").over(up_to).alias("reached"), F.sum("n").over(whole).alias("trips"))
    rank = F.ceil(F.col("trips") / 2)
    median_unit = placed.where((F.col("reached") >= rank) & (F.col("reached") - F.col("n") < rank)).select(
        *group, "unit", "trips", (rank - (F.col("reached") - F.col("n"))).alias("rank")
    )
    near = rows.select(*group, unit, F.col(value).alias("value")).join(bounded_broadcast(median_unit), [*group, "unit"])
    exact = near.groupBy(*group, "trips", "rank", "value").agg(F.count(F.lit(1)).alias("n"))
    rising = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = exact.withColumn("reached", F.sum("n").over(rising)).where("reached >= rank")
    return reached.groupBy(*group, "trips").agg(F.min("value").alias("median"))


def usual_totals(staged: DataFrame) -> DataFrame:
    """Per route its trips and its usual charge, the lower median of its totals."""
    medians = lower_medians(staged, ["pu_location_id", "do_location_id"], "total_amount")
    return medians.withColumnsRenamed({"trips": "route_trips", "median": "usual_total"})


def overcharged_trips(staged: DataFrame, min_trips: int = 20, ratio: float = 3.0) -> DataFrame:
    """Trips that cost more than ``ratio`` times what is usual on their route, by over half a cent.

    Routes with fewer than ``min_trips`` trips are left out; the way back is another route.
    """
    usual = usual_totals(staged).where(F.col("route_trips") >= min_trips)
    priced = staged.select("surrogate_key", "pu_location_id", "do_location_id", "total_amount").join(
        bounded_broadcast(usual), ["pu_location_id", "do_location_id"]
    )
    high = priced.where(F.col("total_amount") - ratio * F.col("usual_total") > 0.005)
    return high.select(
        "surrogate_key", "pu_location_id", "do_location_id", "total_amount", "usual_total", "route_trips",
        (F.col("total_amount") / F.col("usual_total")).alias("times_usual"),
    )


def shared_rides(staged: DataFrame, max_wait: int = 300) -> DataFrame:
    """Cab miles saved per day if two trips of one route that start close together shared a cab.

    Trips of a route that follow each other within ``max_wait`` seconds form a run, and in a
    run the first rides with the second, the third with the fourth and so on, which gives
    the most shared rides. A pair counts for the day of its first trip.

    Places in a run are counted within a day first. What a run brings along from the days
    before comes from one row per route and day, so no task holds all trips of a busy route.
    """
    route = ["pu_location_id", "do_location_id"]
    wait = F.make_dt_interval(secs=F.lit(max_wait))
    in_day = Window.partitionBy(*route, "day").orderBy("at", "surrogate_key")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trips = staged.select(
        *route, F.to_date("tpep_pickup_datetime").alias("day"), F.col("tpep_pickup_datetime").alias("at"), "surrogate_key", "trip_distance"
    )
    placed = trips.select(
        "*",
        F.row_number().over(in_day).alias("place"),
        F.lag("at").over(in_day).alias("previous_at"),
        F.lead("at").over(in_day).alias("next_at"),
        F.lead("trip_distance").over(in_day).alias("next_distance"),
    ).withColumn("run_start", F.max(F.when(F.col("at") > F.col("previous_at") + wait, F.col("place"))).over(so_far))

    days = placed.groupBy(*route, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.min_by("trip_distance", "place").alias("first_distance"),
        F.max("run_start").alias("last_start"),
    )
    by_day = Window.partitionBy(*route).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # Places are now counted through all days of the route.
    opens = F.coalesce(F.col("first_at") > F.lag("last_at").over(by_day) + wait, F.lit(True))
    days = days.select("*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), opens.alias("opens"))
    own_start = F.when(F.col("opens"), F.col("before") + 1)
    days = days.select(
        *route, "day", "before",
        F.coalesce(own_start, F.max(F.greatest(own_start, F.col("last_start") + F.col("before"))).over(earlier)).alias("open_start"),
        F.lead("first_at").over(by_day).alias("day_after_at"),
        F.lead("first_distance").over(by_day).alias("day_after_distance"),
    )
    start = F.coalesce(F.col("run_start") + F.col("before"), "open_start")
    leads = (F.col("before") + F.col("place") - start) % 2 == 0
    pairs = leads & (F.coalesce("next_at", "day_after_at") <= F.col("at") + wait)
    saved = F.least("trip_distance", F.coalesce("next_distance", "day_after_distance"))
    return placed.join(days, [*route, "day"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(pairs, F.lit(False))).alias("shared_rides"),
        F.coalesce(F.sum(F.when(pairs, saved)), F.lit(0.0)).alias("miles_saved"),
    )
