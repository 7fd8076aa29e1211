"""The hand-kept zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the zone lookup as kept by hand.
ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup unchanged, from Parquet or from a CSV file with a header."""
    return read_zone_csv(spark, path) if path.lower().rstrip("/").endswith(".csv") else spark.read.parquet(path)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a UTF-8 CSV file with a header line.

    Text stays as it is, quoted line breaks, quotes (doubled in the file) and backslashes
    included; an empty field is NULL. The whole file is checked first: an id that isn't a
    whole number raises ``ValueError`` naming it, and a record of another length fails.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in ZONE_LOOKUP_SCHEMA])
    rows = spark.read.csv(
        path, header=True, schema=text, mode="FAILFAST", encoding="UTF-8", multiLine=True, quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    whole = F.coalesce(F.col("LocationID").rlike(r"^\s*[+-]?[0-9]{1,18}\s*$"), F.lit(False))
    wrong = [r.LocationID for r in rows.where(~whole).select("LocationID").limit(5).collect()]
    if wrong:
        raise ValueError(f"{path}: LocationID must be a whole number, found {', '.join(map(repr, wrong))}")
    names = [f.name for f in ZONE_LOOKUP_SCHEMA][1:]
    return rows.select(F.trim("LocationID").cast("bigint").alias("LocationID"), *(F.nullif(F.col(c), F.lit("")).alias(c) for c in names))


def write_raw_zones(spark: SparkSession, path: str, target: str) -> int:
    """Replace the raw zone table at ``target`` with the lookup's rows; return the row count.

    A lookup that can't be read leaves the stored table as it was.
    """
    zones = load_zones(spark, path).persist()
    try:
        rows = zones.count()
        zones.write.mode("overwrite").parquet(target)
    finally:
        zones.unpersist()
    return rows
