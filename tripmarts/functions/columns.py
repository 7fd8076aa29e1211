"""Column expressions shared by the trip jobs.

Every function returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions stay inside whole-stage code generation and
never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zone ids the trip jobs accept; 264 and 265 are "unknown" and "outside the area".
FIRST_ZONE_ID = 1
LAST_ZONE_ID = 263

# Distance bands in miles: below SHORT_TRIP_MILES is short, from LONG_TRIP_MILES on is long.
SHORT_TRIP_MILES = 1.0
LONG_TRIP_MILES = 10.0

# Payment codes and the labels the dashboard filter offers for them.
PAYMENT_FILTER_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Codes with their own slice in the payment breakdown; every other code is "Other".
PAYMENT_BREAKDOWN_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
OTHER_PAYMENT_LABEL = "Other"

# Borough names the zone lookup may carry.
ACCEPTED_BOROUGHS = ("Bronx", "Brooklyn", "EWR", "Manhattan", "Queens", "Staten Island", "Unknown")

# Text that is empty or made only of space separators counts as blank.
BLANK_PATTERN = r"^\p{Zs}*$"


def lenient_int(col: Column | str, source_type: T.DataType) -> Column:
    """Cast to INT the forgiving way: bad or out-of-range values become NULL.

    Fractions round half to even (0.6 -> 1, 2.5 -> 2); text such as '2.5'
    rounds half up, as a decimal would.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        return F.rint(c).try_cast("int")
    if isinstance(source_type, T.DecimalType):
        return F.bround(c, 0).try_cast("int")
    if isinstance(source_type, T.StringType):
        return F.round(F.trim(c).try_cast("decimal(38,9)"), 0).try_cast("int")
    return c.try_cast("int")


def lenient_double(col: Column | str) -> Column:
    """Cast to DOUBLE; a value that cannot be read as a number becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def null_safe_text(col: Column | str) -> Column:
    """Text form of a value with NULL written as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns' text forms joined by '|' (NULL as '')."""
    return F.md5(F.concat_ws("|", *[null_safe_text(c) for c in cols]))


def is_blank(col: Column | str) -> Column:
    """True for empty text or text made only of space characters."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(BLANK_PATTERN)


def zone_label(borough: Column | str, zone: Column | str) -> Column:
    """'borough - zone' with the text unchanged; NULL when either part is NULL."""
    b = F.col(borough) if isinstance(borough, str) else borough
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.concat(b, F.lit(" - "), z)


def duration_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """Seconds from pickup to dropoff, fractions kept; zero or negative allowed."""
    return F.timestamp_diff("MICROSECOND", pickup, dropoff) / F.lit(1_000_000.0)


def speed_mph(distance: Column | str, seconds: Column) -> Column:
    """Miles per hour; NULL when the duration is zero, negative with a negative duration."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.try_divide(d, seconds / F.lit(3600.0))


def distance_band(distance: Column | str) -> Column:
    """'Short Trip' below one mile, 'Long Trip' from ten miles, else 'Medium Trip'."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return (
        F.when(d < SHORT_TRIP_MILES, "Short Trip")
        .when(d >= LONG_TRIP_MILES, "Long Trip")
        .otherwise("Medium Trip")
    )


def payment_method(code: Column | str) -> Column:
    """Breakdown label of a payment code; any other code, NULL included, is 'Other'."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in PAYMENT_BREAKDOWN_LABELS.items():
        expr = F.when(c == value, label) if expr is None else expr.when(c == value, label)
    return expr.otherwise(OTHER_PAYMENT_LABEL)


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day 0..23 as BIGINT."""
    return F.hour(ts).cast("bigint")


def month_start(day: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(day, "month")


def day_of_week(day: Column | str) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def share(part: Column, whole: Column) -> Column:
    """part / whole as DOUBLE, NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def clock_hour(when: str) -> Column:
    """The start of the hour, from date and hour alone, as the wall clock knows no time zone."""
    midnight = F.to_date(when).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(when))
