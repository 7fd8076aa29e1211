"""Audits of the raw deliveries and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import audits, staging
from tripmarts.plans.warehouse import input_paths
from tripmarts.sources.storage import fresh_dir
from tripmarts.sources.trips import RAW_TRIP_COLUMNS, load_months, open_months, schema_drift, table_name
from tripmarts.sources.zones import ZONE_LOOKUP_SCHEMA, load_zones

# Raw rows tagged with their table, typed as staging types them.
TAGGED_CTE = """
WITH tagged AS (
    SELECT 'trips_2023_01' AS source_table, * FROM trips_2023_01
    UNION ALL SELECT 'trips_2023_02', * FROM trips_2023_02
    UNION ALL SELECT 'trips_2023_03', * FROM trips_2023_03
),
tagged_typed AS (
    SELECT source_table, VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        TRY_CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
        CAST(trip_distance AS DOUBLE) AS trip_distance,
        TRY_CAST(round_even(RatecodeID, 0) AS INTEGER) AS rate_code_id,
        store_and_fwd_flag,
        TRY_CAST(PULocationID AS INTEGER) AS pu_location_id,
        TRY_CAST(DOLocationID AS INTEGER) AS do_location_id,
        TRY_CAST(payment_type AS INTEGER) AS payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    FROM tagged
)
"""

_KEY_MD5 = """md5(coalesce(CAST(vendorid AS VARCHAR), '') || '|' ||
            coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '') || '|' ||
            coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '') || '|' ||
            coalesce(CAST(pu_location_id AS VARCHAR), '') || '|' ||
            coalesce(CAST(do_location_id AS VARCHAR), '') || '|' ||
            coalesce(CAST(trip_distance AS VARCHAR), ''))"""

_REASON = """CASE
    WHEN t.tpep_pickup_datetime IS NULL THEN 'pickup_null'
    WHEN t.tpep_dropoff_datetime IS NULL THEN 'dropoff_null'
    WHEN NOT coalesce(t.fare_amount > 0, false) THEN 'fare_not_positive'
    WHEN NOT coalesce(t.total_amount > 0, false) THEN 'total_not_positive'
    WHEN NOT coalesce(t.trip_distance > 0, false) THEN 'distance_not_positive'
    WHEN NOT coalesce(t.passenger_count > 0, false) THEN 'passengers_not_positive'
    WHEN NOT coalesce(t.pu_location_id BETWEEN 1 AND 263, false) THEN 'pickup_zone_out_of_range'
    WHEN NOT coalesce(t.do_location_id BETWEEN 1 AND 263, false) THEN 'dropoff_zone_out_of_range'
END"""

_RAW_REASON = """CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'pickup_null'
    WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_null'
    WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare_not_positive'
    WHEN NOT coalesce(total_amount > 0, false) THEN 'total_not_positive'
    WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive'
    WHEN NOT coalesce(TRY_CAST(round_even(passenger_count, 0) AS INTEGER) > 0, false)
        THEN 'passengers_not_positive'
    WHEN NOT coalesce(TRY_CAST(PULocationID AS INTEGER) BETWEEN 1 AND 263, false) THEN 'pickup_zone_out_of_range'
    WHEN NOT coalesce(TRY_CAST(DOLocationID AS INTEGER) BETWEEN 1 AND 263, false) THEN 'dropoff_zone_out_of_range'
END"""

REJECTED_TRIPS_SQL = TAGGED_CTE + f"""
SELECT * FROM (SELECT *, {_RAW_REASON} AS reason FROM tagged) WHERE reason IS NOT NULL
"""

REJECTION_SUMMARY_SQL = TAGGED_CTE + f"""
SELECT source_table, reason, count(*) AS rows FROM (
    SELECT t.source_table, {_REASON} AS reason FROM tagged_typed t
) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

_VALID_TYPED = """
    SELECT * FROM tagged_typed
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND passenger_count > 0
      AND pu_location_id BETWEEN 1 AND 263 AND do_location_id BETWEEN 1 AND 263
"""

DUPLICATE_TRIP_REPORT_SQL = TAGGED_CTE + f"""
, valid_typed AS ({_VALID_TYPED})
SELECT {_KEY_MD5} AS surrogate_key, count(*) AS copies,
       count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                       rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
                       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                       total_amount, congestion_surcharge, airport_fee)) AS distinct_rows,
       count(DISTINCT total_amount) AS distinct_totals, min(total_amount) AS min_total,
       max(total_amount) AS max_total
FROM valid_typed
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, trip_distance
HAVING count(*) >= 2
"""

CROSS_FILE_REPEATS_SQL = TAGGED_CTE + f"""
SELECT {_KEY_MD5} AS surrogate_key, count(DISTINCT source_table) AS tables,
       min(source_table) AS first_table, max(source_table) AS last_table, count(*) AS rows
FROM tagged_typed
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, trip_distance
HAVING count(DISTINCT source_table) >= 2
"""

OUT_OF_MONTH_TRIPS_SQL = """
SELECT source_table, count(*) AS rows,
       count_if(tpep_pickup_datetime IS NULL) AS pickup_null,
       count_if(CAST(tpep_pickup_datetime AS DATE) < m) AS before_month,
       count_if(CAST(tpep_pickup_datetime AS DATE) >= m
                AND CAST(tpep_pickup_datetime AS DATE) < CAST(m + INTERVAL 1 MONTH AS DATE)) AS in_month,
       count_if(CAST(tpep_pickup_datetime AS DATE) >= CAST(m + INTERVAL 1 MONTH AS DATE)) AS after_month
FROM (
    SELECT 'trips_2023_01' AS source_table, DATE '2023-01-01' AS m, tpep_pickup_datetime FROM trips_2023_01
    UNION ALL SELECT 'trips_2023_02', DATE '2023-02-01', tpep_pickup_datetime FROM trips_2023_02
    UNION ALL SELECT 'trips_2023_03', DATE '2023-03-01', tpep_pickup_datetime FROM trips_2023_03
) GROUP BY source_table
"""

REFUND_PAIRS_SQL = TAGGED_CTE + f"""
, counts AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
           trip_distance, total_amount, count(*) AS n
    FROM tagged_typed GROUP BY ALL
)
SELECT r.source_table, md5(coalesce(CAST(r.vendorid AS VARCHAR), '') || '|' ||
            coalesce(CAST(r.tpep_pickup_datetime AS VARCHAR), '') || '|' ||
            coalesce(CAST(r.tpep_dropoff_datetime AS VARCHAR), '') || '|' ||
            coalesce(CAST(r.pu_location_id AS VARCHAR), '') || '|' ||
            coalesce(CAST(r.do_location_id AS VARCHAR), '') || '|' ||
            coalesce(CAST(r.trip_distance AS VARCHAR), '')) AS surrogate_key,
       r.total_amount AS refund_total, r.payment_type, coalesce(c.n, 0) AS matched_rows
FROM tagged_typed r
LEFT JOIN counts c
  ON c.vendorid IS NOT DISTINCT FROM r.vendorid
 AND c.tpep_pickup_datetime IS NOT DISTINCT FROM r.tpep_pickup_datetime
 AND c.tpep_dropoff_datetime IS NOT DISTINCT FROM r.tpep_dropoff_datetime
 AND c.pu_location_id IS NOT DISTINCT FROM r.pu_location_id
 AND c.do_location_id IS NOT DISTINCT FROM r.do_location_id
 AND c.trip_distance IS NOT DISTINCT FROM r.trip_distance
 AND c.total_amount = -r.total_amount
WHERE r.total_amount < 0
"""

TOTAL_AMOUNT_RECONCILIATION_SQL = TAGGED_CTE + f"""
, valid_rows AS (SELECT DISTINCT * EXCLUDE (source_table) FROM ({_VALID_TYPED}))
SELECT {_KEY_MD5} AS surrogate_key, total_amount, component_sum, total_amount - component_sum AS difference
FROM (
    SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
              + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
              + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) AS component_sum
    FROM valid_rows
) WHERE abs(total_amount - component_sum) > 0.005
"""

ZONE_LOOKUP_AUDIT_SQL = """
WITH z AS (SELECT * FROM zone_lookup),
repeated AS (SELECT LocationID FROM z GROUP BY 1 HAVING count(*) > 1),
shared AS (SELECT Zone FROM z WHERE Zone IS NOT NULL GROUP BY 1 HAVING count(DISTINCT LocationID) > 1),
flags AS (
    SELECT z.LocationID, z.Borough, z.Zone, 'repeated_id' AS issue FROM z WHERE LocationID IN (SELECT * FROM repeated)
    UNION ALL SELECT LocationID, Borough, Zone, 'id_out_of_range' FROM z WHERE NOT (LocationID BETWEEN 1 AND 263)
    UNION ALL SELECT LocationID, Borough, Zone, 'borough_null' FROM z WHERE Borough IS NULL
    UNION ALL SELECT LocationID, Borough, Zone, 'borough_blank' FROM z WHERE trim(Borough) = ''
    UNION ALL SELECT LocationID, Borough, Zone, 'borough_untrimmed' FROM z
        WHERE trim(Borough) <> '' AND trim(Borough) <> Borough
    UNION ALL SELECT LocationID, Borough, Zone, 'borough_not_accepted' FROM z
        WHERE Borough IS NOT NULL
          AND Borough NOT IN ('Bronx', 'Brooklyn', 'EWR', 'Manhattan', 'Queens', 'Staten Island', 'Unknown')
    UNION ALL SELECT LocationID, Borough, Zone, 'zone_null' FROM z WHERE Zone IS NULL
    UNION ALL SELECT LocationID, Borough, Zone, 'zone_shared' FROM z WHERE Zone IN (SELECT * FROM shared)
)
SELECT * FROM flags
"""

def _tagged_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, _ = input_paths(data_dir)
    return load_months(spark, trips, source_column=audits.SOURCE)


def _typed_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.typed_with_source(_tagged_raw(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row staging drops, with its table and first broken rule.

    The rows are written to a quarantine table of their own; the stored table is returned.
    """
    target = fresh_dir(spark, "quarantine")
    audits.rejected_rows(_tagged_raw(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows per source table and reason."""
    return audits.rejection_counts(audits.rejected_rows(_tagged_raw(spark, data_dir)))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly file's columns by position against the first file's."""
    trips, _ = input_paths(data_dir)
    return schema_drift(open_months(spark, trips, on_missing="error"))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys reported more than once among valid rows, and how the copies differ."""
    typed = _typed_tagged(spark, data_dir).drop(audits.SOURCE)
    return audits.duplicate_keys(staging.valid_trips(typed))


def cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered in more than one monthly file."""
    return audits.cross_file_keys(_typed_tagged(spark, data_dir))


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, pickups before, inside and after its month, or missing."""
    trips, _ = input_paths(data_dir)
    months = open_months(spark, trips, on_missing="error")
    parts = [audits.pickups_against_month(df, table_name(path)) for path, df in months.frames]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-total rows matched with the rows of the same trip carrying the opposite total."""
    return audits.refund_matches(_typed_tagged(spark, data_dir))


def total_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid rows whose total differs from the sum of their charges."""
    typed = _typed_tagged(spark, data_dir).drop(audits.SOURCE)
    return audits.unbalanced_totals(staging.valid_trips(typed))


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the hand-kept zone lookup, one row per zone row and problem."""
    _, zones = input_paths(data_dir)
    return audits.zone_issues(load_zones(spark, zones))


def _profile_tables(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    trips, zones = input_paths(data_dir)
    tables = [(table_name(p), spark.read.parquet(p)) for p in trips]
    tables.append((table_name(zones), load_zones(spark, zones)))
    return tables


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows, NULLs and distinct values of every raw column."""
    return audits.profiles(_profile_tables(spark, data_dir), exact=True)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULLs of every raw column with a HyperLogLog distinct estimate."""
    return audits.profiles(_profile_tables(spark, data_dir), exact=False)


# Column names of each input table as stored; March spells one name differently.
_PROFILED_COLUMNS = {
    "trips_2023_01": RAW_TRIP_COLUMNS,
    "trips_2023_02": RAW_TRIP_COLUMNS,
    "trips_2023_03": RAW_TRIP_COLUMNS[:-1] + ("Airport_fee",),
    "zone_lookup": tuple(f.name for f in ZONE_LOOKUP_SCHEMA.fields),
}


def _profile_sql(distinct: str, name: str) -> str:
    parts = [
        f"SELECT '{table}' AS source_table, '{col}' AS column_name, count(*) AS row_count, "
        f"count(*) - count(\"{col}\") AS null_count, {distinct.format(col=col)} AS {name} FROM {table}"
        for table, cols in _PROFILED_COLUMNS.items()
        for col in cols
    ]
    return "\nUNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql('count(DISTINCT "{col}")', "distinct_count")
