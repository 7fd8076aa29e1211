"""Staging: typed, validated, deduplicated trips and typed zones.

Staging costs one shuffle, on the trip key. The top-1-per-key window lets
Spark keep only the best row per key inside each map task before the
shuffle (a partial window group limit), so repeated reports of one trip,
however many, cost no more shuffle volume than a single report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.functions.columns import (
    ACCEPTED_BOROUGHS,
    FIRST_ZONE_ID,
    LAST_ZONE_ID,
    is_blank,
    lenient_double,
    lenient_int,
    surrogate_key,
)

# Raw name -> (staged name, staged kind). 'keep' passes the value through uncast.
TRIP_TYPING = (
    ("VendorID", "vendorid", "keep"),
    ("tpep_pickup_datetime", "tpep_pickup_datetime", "keep"),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime", "keep"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("RatecodeID", "rate_code_id", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "keep"),
    ("PULocationID", "pu_location_id", "int"),
    ("DOLocationID", "do_location_id", "int"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("airport_fee", "airport_fee", "double"),
)
STAGED_COLUMNS = tuple(staged for _, staged, _ in TRIP_TYPING)

# A trip is identified by these columns; NULL matches NULL.
TRIP_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
)

# Among reports of one trip the lowest total wins; the remaining columns only
# make the choice between equal totals repeatable.
TIE_BREAK = (
    "passenger_count",
    "rate_code_id",
    "store_and_fwd_flag",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Staging rules in the order a rejected row is blamed for them.
REJECTION_REASONS = (
    "pickup_null",
    "dropoff_null",
    "fare_not_positive",
    "total_not_positive",
    "distance_not_positive",
    "passengers_not_positive",
    "pickup_zone_out_of_range",
    "dropoff_zone_out_of_range",
)


def _raw_field(df: DataFrame, name: str) -> T.StructField:
    lowered = {f.name.lower(): f for f in df.schema.fields}
    return lowered[name.lower()]


def typed_columns(raw: DataFrame) -> list[Column]:
    """The 19 staged columns as expressions over a raw trip frame."""
    cols = []
    for raw_name, staged, kind in TRIP_TYPING:
        field = _raw_field(raw, raw_name)
        c = F.col(field.name)
        if kind == "int" and not isinstance(field.dataType, T.IntegerType):
            c = lenient_int(c, field.dataType)
        elif kind == "double" and not isinstance(field.dataType, T.DoubleType):
            c = lenient_double(c)
        cols.append(c.alias(staged))
    return cols


def type_trips(raw: DataFrame) -> DataFrame:
    """Rename and type the raw columns; a value that does not convert becomes NULL."""
    return raw.select(typed_columns(raw))


def validity_rules(typed_cols: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """(reason, passing condition) pairs in blame order, over staged column names."""
    c = typed_cols or {name: F.col(name) for name in STAGED_COLUMNS}

    def in_range(col: Column) -> Column:
        return col.between(FIRST_ZONE_ID, LAST_ZONE_ID)

    conditions = (
        c["tpep_pickup_datetime"].isNotNull(),
        c["tpep_dropoff_datetime"].isNotNull(),
        c["fare_amount"] > 0,
        c["total_amount"] > 0,
        c["trip_distance"] > 0,
        c["passenger_count"] > 0,
        in_range(c["pu_location_id"]),
        in_range(c["do_location_id"]),
    )
    return list(zip(REJECTION_REASONS, conditions))


def is_valid(typed_cols: dict[str, Column] | None = None) -> Column:
    """True when a typed row passes every staging rule; NULL counts as failing."""
    cond = None
    for _, passes in validity_rules(typed_cols):
        passes = F.coalesce(passes, F.lit(False))
        cond = passes if cond is None else cond & passes
    return cond


def rejection_reason(typed_cols: dict[str, Column] | None = None) -> Column:
    """The first staging rule a typed row breaks, or NULL when it passes them all."""
    expr = None
    for reason, passes in validity_rules(typed_cols):
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, reason) if expr is None else expr.when(fails, reason)
    return expr


def valid_trips(typed: DataFrame) -> DataFrame:
    """Keep typed trips with both times, positive money, distance and passengers, zones 1..263."""
    for _, passes in validity_rules():
        typed = typed.where(passes)
    return typed


def keep_lowest(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the first by ``order``.

    Written as ``row_number() == 1`` so the optimizer applies the limit on
    both sides of the key shuffle.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def trip_order() -> list[Column]:
    """Lowest total first; the other columns break ties the same way every run."""
    return [F.asc_nulls_last("total_amount")] + [F.asc_nulls_last(c) for c in TIE_BREAK]


def surrogate_key_column() -> Column:
    """MD5 trip key over vendor, both times, both zones and distance, in that order."""
    return surrogate_key(*TRIP_KEY)


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Prepend the MD5 trip key to the 19 staged columns."""
    return df.select(surrogate_key_column().alias("surrogate_key"), *STAGED_COLUMNS)


def stage_trips(raw: DataFrame) -> DataFrame:
    """Typed, valid trips with one row per trip key, the lowest total winning.

    Exact copies need no separate DISTINCT: the top-1 window already keeps a
    single row for them, so staging shuffles once.
    """
    return with_surrogate_key(lowest_trips(raw))


def lowest_trips(raw: DataFrame) -> DataFrame:
    """The rows of ``stage_trips`` without their surrogate key."""
    return keep_lowest(valid_trips(type_trips(raw)), TRIP_KEY, trip_order())


def by_date(trips: DataFrame) -> DataFrame:
    """Trips with their surrogate key and ``pickup_date``, range-partitioned and sorted by date and time.

    The rest of the trip key splits a heavy date, or a heavy second, over several tasks.
    The surrogate key, a third of a row that can't be compressed, is worked out after the shuffle.
    """
    dated = trips.select(*STAGED_COLUMNS, F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"))
    laid = dated.repartitionByRange("pickup_date", *TRIP_KEY[1:]).sortWithinPartitions("pickup_date", "tpep_pickup_datetime")
    return laid.select(surrogate_key_column().alias("surrogate_key"), *STAGED_COLUMNS, "pickup_date")


def stage_zones(raw_zones: DataFrame) -> DataFrame:
    """Typed zones with id <= 263 and a non-blank borough; text is kept as stored.

    The id cast is strict: a LocationID that is not an integer fails the job.
    """
    typed = raw_zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )
    return typed.where(
        (F.col("location_id") <= LAST_ZONE_ID)
        & F.col("borough").isNotNull()
        & ~is_blank("borough")
    )


def repair_zones(raw_zones: DataFrame) -> DataFrame:
    """The raw zone lookup with one row per id, accepted boroughs only and no id of the range missing.

    A borough that differs from an accepted one by case or white space takes its spelling;
    any other, NULL and blank included, becomes 'Unknown'. Of several rows with one id the
    first by borough, zone and service zone stays, NULL last. Other text is kept as stored.
    Repairing a repaired lookup changes nothing.
    """
    # (?U) makes \s match white space of every script.
    spelled = F.lower(F.trim(F.regexp_replace("Borough", r"(?U)\s+", " ")))
    accepted = [F.when(spelled == b.lower(), b) for b in ACCEPTED_BOROUGHS]
    rows = raw_zones.withColumn("Borough", F.coalesce(*accepted, F.lit("Unknown")))
    order = [part for c in ("Zone", "service_zone") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = rows.groupBy("LocationID").agg(F.min(F.struct("Borough", *order)).alias("row"))
    listed = first.select("LocationID", "row.Borough", "row.Zone", "row.service_zone")
    ids = raw_zones.sparkSession.range(FIRST_ZONE_ID, LAST_ZONE_ID + 1).toDF("LocationID")
    missing = ids.join(listed, "LocationID", "left_anti").withColumn("Borough", F.lit("Unknown"))
    return listed.unionByName(missing, allowMissingColumns=True)
