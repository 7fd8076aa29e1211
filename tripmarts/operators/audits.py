"""Audits of the raw deliveries: what staging drops, repeats, refunds and data profiles.

The raw rows are typed with the same expressions staging uses, so an audit
and the staged trips never disagree on what a value means.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.functions.columns import ACCEPTED_BOROUGHS, FIRST_ZONE_ID, LAST_ZONE_ID, is_blank
from tripmarts.operators import staging

SOURCE = "source_table"

#: Registers of a column's distinct-count sketch as a power of two: a standard error of 0.8 %.
PROFILE_SKETCH_BITS = 14


def typed_with_source(tagged_raw: DataFrame) -> DataFrame:
    """Staged typing of raw rows that carry a ``source_table`` column."""
    return tagged_raw.select(F.col(SOURCE), *staging.typed_columns(tagged_raw.drop(SOURCE)))


def rejected_rows(tagged_raw: DataFrame) -> DataFrame:
    """Raw rows that fail a staging rule, with the first rule broken as ``reason``.

    The raw columns are kept as loaded; the rule is judged on the typed values.
    """
    raw_cols = [c for c in tagged_raw.columns if c != SOURCE]
    typed_exprs = staging.typed_columns(tagged_raw.drop(SOURCE))
    with_typed = tagged_raw.select(
        "*", *[expr.alias(f"_t_{name}") for name, expr in zip(staging.STAGED_COLUMNS, typed_exprs)]
    )
    typed = {name: F.col(f"_t_{name}") for name in staging.STAGED_COLUMNS}
    reason = staging.rejection_reason(typed)
    return (
        with_typed.select(SOURCE, *raw_cols, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per (source table, reason)."""
    return rejected.groupBy(SOURCE, "reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(typed_valid: DataFrame) -> DataFrame:
    """Trip keys reported more than once among valid typed rows, with how the copies differ.

    Equal rows are counted first, then equal totals, then keys: copies collapse before
    each shuffle, and no row is multiplied for a distinct count.
    """
    rows = typed_valid.groupBy(*staging.STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    totals = rows.groupBy(*staging.TRIP_KEY, "total_amount").agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")
    )
    grouped = totals.groupBy(*staging.TRIP_KEY).agg(
        F.sum("_copies").alias("copies"),
        F.sum("_rows").alias("distinct_rows"),
        F.count("total_amount").alias("distinct_totals"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
    )
    return grouped.where("copies >= 2").select(
        staging.surrogate_key_column().alias("surrogate_key"),
        "copies", "distinct_rows", "distinct_totals", "min_total", "max_total",
    )


def cross_file_keys(typed_tagged: DataFrame) -> DataFrame:
    """Trip keys delivered in at least two different source tables."""
    grouped = typed_tagged.groupBy(*staging.TRIP_KEY).agg(
        F.count_distinct(SOURCE).alias("tables"),
        F.min(SOURCE).alias("first_table"),
        F.max(SOURCE).alias("last_table"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where("tables >= 2").select(
        staging.surrogate_key_column().alias("surrogate_key"), "tables", "first_table", "last_table", "rows"
    )


def month_of_table(name: str) -> dt.date:
    """'trips_2023_02' -> 2023-02-01."""
    match = re.search(r"(\d{4})_(\d{2})$", name)
    if not match:
        raise ValueError(f"no month in table name {name!r}")
    return dt.date(int(match.group(1)), int(match.group(2)), 1)


def _next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


def pickups_against_month(raw: DataFrame, table: str) -> DataFrame:
    """One row for ``table``: pickups before, inside and after the month in its name."""
    start = month_of_table(table)
    end = _next_month(start)
    pickup = F.col("tpep_pickup_datetime").cast("date")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup.isNull()).alias("pickup_null"),
        F.count_if(pickup < F.lit(start)).alias("before_month"),
        F.count_if((pickup >= F.lit(start)) & (pickup < F.lit(end))).alias("in_month"),
        F.count_if(pickup >= F.lit(end)).alias("after_month"),
    ).select(F.lit(table).alias(SOURCE), "*")


def refund_matches(typed_tagged: DataFrame) -> DataFrame:
    """Each row with a negative total and how many rows of its trip carry the opposite total.

    Only rows that carry the opposite total of some refund of their trip are counted,
    with NULL-safe key equality. Refunds are few, so Spark can filter the large side by
    their keys before it is shuffled.
    """
    key_cols = list(staging.TRIP_KEY)
    refunds = typed_tagged.where(F.col("total_amount") < 0).select(
        SOURCE, *key_cols, "total_amount", "payment_type"
    )

    def opposite(refund: str, other: str) -> Column:
        same_trip = [F.col(f"{refund}.{k}").eqNullSafe(F.col(f"{other}.{k}")) for k in key_cols]
        return reduce(lambda a, b: a & b, same_trip) & (F.col(f"{other}.total_amount") == -F.col(f"{refund}.total_amount"))

    charged = typed_tagged.where(F.col("total_amount") > 0).select(*key_cols, "total_amount")
    wanted = charged.alias("t").join(refunds.alias("r"), opposite("r", "t"), "left_semi")
    counts = wanted.groupBy(*key_cols, "total_amount").agg(F.count(F.lit(1)).alias("matched_rows"))
    joined = refunds.alias("r").join(counts.alias("c"), opposite("r", "c"), "left")
    return joined.select(
        F.col(f"r.{SOURCE}").alias(SOURCE),
        staging.surrogate_key(*[F.col(f"r.{k}") for k in key_cols]).alias("surrogate_key"),
        F.col("r.total_amount").alias("refund_total"),
        F.col("r.payment_type").alias("payment_type"),
        F.coalesce(F.col("c.matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"),
    )


CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def unbalanced_totals(typed_valid: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Distinct valid rows whose total differs from the sum of their charges by more than ``tolerance``."""
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COLUMNS]
    component_sum = reduce(lambda a, b: a + b, parts)
    distinct_rows = typed_valid.select(*staging.STAGED_COLUMNS).distinct()
    return (
        distinct_rows.select(
            staging.surrogate_key_column().alias("surrogate_key"),
            "total_amount",
            component_sum.alias("component_sum"),
        )
        .withColumn("difference", F.col("total_amount") - F.col("component_sum"))
        .where(F.abs("difference") > tolerance)
    )


def zone_issues(zones: DataFrame) -> DataFrame:
    """One row per zone lookup row and problem it has."""
    repeated_ids = (
        zones.groupBy("LocationID").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        .select("LocationID", F.lit(True).alias("_repeated"))
    )
    shared_names = (
        zones.where(F.col("Zone").isNotNull())
        .groupBy("Zone").agg(F.count_distinct("LocationID").alias("_ids")).where("_ids > 1")
        .select("Zone", F.lit(True).alias("_shared"))
    )
    flagged = zones.join(repeated_ids, "LocationID", "left").join(shared_names, "Zone", "left")
    borough = F.col("Borough")
    rules: list[tuple[str, Column]] = [
        ("repeated_id", F.col("_repeated").isNotNull()),
        ("id_out_of_range", ~F.col("LocationID").between(FIRST_ZONE_ID, LAST_ZONE_ID)),
        ("borough_null", borough.isNull()),
        ("borough_blank", borough.isNotNull() & is_blank(borough)),
        ("borough_untrimmed", borough.isNotNull() & ~is_blank(borough) & borough.rlike(r"^\s|\s$")),
        ("borough_not_accepted", borough.isNotNull() & ~borough.isin(list(ACCEPTED_BOROUGHS))),
        ("zone_null", F.col("Zone").isNull()),
        ("zone_shared", F.col("_shared").isNotNull()),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), name) for name, cond in rules]))
    return flagged.select("LocationID", "Borough", "Zone", F.explode(issues).alias("issue"))


def column_profile(table: str, df: DataFrame, exact: bool = True) -> DataFrame:
    """Rows, NULLs and distinct values of every column of ``df``.

    Rows and NULLs are counted in one aggregation. Exact distinct counts unfold each row
    into one (column, value) pair per column and deduplicate these with partial
    aggregation; values are compared by their text form (numbers first normalised so
    -0.0 equals 0.0). Approximate ones keep one sketch per column in that same
    aggregation, so no value is shuffled.
    """

    def value(name: str) -> Column:
        c = F.col(f"`{name}`")
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        return c.cast("string") if exact else F.when(c.isNotNull(), F.xxhash64(c))

    def entry(name: str, number: int) -> Column:
        fields = [F.lit(name).alias("column_name"), F.col("_rows").alias("row_count"), (F.col("_rows") - F.col(f"_n{number}")).alias("null_count")]
        return F.struct(*fields, *([] if exact else [F.hll_sketch_estimate(f"_s{number}").alias("approx_distinct")]))

    measures = [F.count(F.lit(1)).alias("_rows")]
    for number, name in enumerate(df.columns):
        measures.append(F.count(f"`{name}`").alias(f"_n{number}"))
        if not exact:
            measures.append(F.hll_sketch_agg(value(name), PROFILE_SKETCH_BITS).alias(f"_s{number}"))
    counts = df.agg(*measures).select(F.inline(F.array(*(entry(name, k) for k, name in enumerate(df.columns)))))
    if not exact:
        return counts.select(F.lit(table).alias("source_table"), "*")
    pairs = [F.struct(F.lit(name).alias("column_name"), value(name).alias("value")) for name in df.columns]
    values = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return counts.join(distinct, "column_name", "left").select(
        F.lit(table).alias("source_table"),
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def profiles(tables: Sequence[tuple[str, DataFrame]], exact: bool = True) -> DataFrame:
    """Column profiles of several tables as one frame."""
    return reduce(DataFrame.unionByName, [column_profile(name, df, exact) for name, df in tables])
