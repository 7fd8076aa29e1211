"""Loading monthly trip deliveries into one raw trip table.

Each month arrives as its own Parquet file, and the files drift: a later file
may change a column's type or the case of its name. The raw table keeps the
first file's names and types; every later file is matched to it by position
and cast, so a drifted file is conformed rather than rejected. A value that
cannot be cast fails the load instead of turning into NULL.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Monthly trip tables of the first quarter of 2023, in load order.
DEFAULT_MONTHS = ("trips_2023_01", "trips_2023_02", "trips_2023_03")

# Raw trip columns as delivered in the first monthly file, in file order.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
RAW_TRIP_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)


class MissingMonthError(FileNotFoundError):
    """A monthly file named in the load is absent and the policy is 'error'."""


def month_path(data_dir: str, table: str) -> str:
    """Path of one monthly table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to ``schema`` by position: take its names, cast to its types.

    The cast is strict, so a value that does not fit fails the job rather than
    silently becoming NULL.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(
        [
            F.col(f.name) if renamed.schema[f.name].dataType == f.dataType
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class MonthlyFiles:
    """The monthly frames that exist, in order, and the paths that were missing."""

    frames: tuple[tuple[str, DataFrame], ...]
    missing: tuple[str, ...]


def open_months(
    spark: SparkSession, paths: Sequence[str], on_missing: str = "error"
) -> MonthlyFiles:
    """Open each monthly file; apply the missing-month policy ('skip' or 'error').

    Under 'error' every path is checked before anything is read or written.
    """
    if on_missing not in ("skip", "error"):
        raise ValueError("on_missing must be 'skip' or 'error'")
    frames, missing = [], []
    for path in paths:
        df = _read_or_none(spark, path)
        if df is None:
            missing.append(path)
            log.warning("monthly file not found: %s", path)
        else:
            frames.append((path, df))
    if missing and on_missing == "error":
        raise MissingMonthError(f"monthly files not found: {missing}")
    if not frames:
        raise MissingMonthError("no monthly file could be read")
    return MonthlyFiles(tuple(frames), tuple(missing))


def union_months(months: MonthlyFiles, source_column: str | None = None) -> DataFrame:
    """Union every month, conformed to the first month's schema by position.

    With ``source_column`` each row is tagged with the table name it came from
    (the file name without its extension).
    """
    first_schema = months.frames[0][1].schema
    parts = []
    for path, df in months.frames:
        part = conform(df, first_schema)
        if source_column:
            part = part.withColumn(source_column, F.lit(table_name(path)))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def table_name(path: str) -> str:
    """'.../trips_2023_02.parquet' -> 'trips_2023_02'."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def load_months(
    spark: SparkSession,
    paths: Sequence[str],
    on_missing: str = "error",
    source_column: str | None = None,
) -> DataFrame:
    """Raw trips of every listed month as one lazy DataFrame (no write)."""
    return union_months(open_months(spark, paths, on_missing), source_column)


def write_raw_trips(
    spark: SparkSession, paths: Sequence[str], target: str, on_missing: str = "error"
) -> int:
    """Full-refresh load: replace the raw trip table at ``target`` and return its row count.

    The count is observed while writing, so the table is not scanned twice.
    Under the 'error' policy a missing month fails the job before anything is written.
    """
    raw = load_months(spark, paths, on_missing)
    seen = Observation("raw_trip_load")
    raw.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    rows = int(seen.get["rows"])
    log.info("loaded %d raw trip rows into %s", rows, target)
    return rows


def schema_drift(months: MonthlyFiles) -> DataFrame:
    """Each file's column names and types by position against the first file's.

    Built from the files' schemas alone; no data is scanned.
    """
    spark = months.frames[0][1].sparkSession
    expected = months.frames[0][1].schema.fields
    rows = []
    for path, df in months.frames:
        for pos, field in enumerate(df.schema.fields, start=1):
            exp = expected[pos - 1] if pos <= len(expected) else None
            rows.append(
                (
                    table_name(path),
                    pos,
                    field.name,
                    field.dataType.simpleString(),
                    exp.name if exp else None,
                    exp.dataType.simpleString() if exp else None,
                )
            )
    schema = (
        "source_table string, position int, column_name string, data_type string, "
        "expected_name string, expected_type string"
    )
    report = spark.createDataFrame(rows, schema)
    return report.select(
        "*",
        (F.col("column_name") != F.col("expected_name")).alias("renamed"),
        (F.col("data_type") != F.col("expected_type")).alias("retyped"),
    )
