"""Column expressions used across the trip jobs."""

from tripmarts.functions.columns import (
    ACCEPTED_BOROUGHS,
    FIRST_ZONE_ID,
    LAST_ZONE_ID,
    PAYMENT_FILTER_LABELS,
    day_of_week,
    distance_band,
    duration_seconds,
    is_blank,
    lenient_double,
    lenient_int,
    month_start,
    null_safe_text,
    payment_method,
    pickup_hour,
    share,
    speed_mph,
    surrogate_key,
    zone_label,
)

__all__ = [
    "ACCEPTED_BOROUGHS",
    "FIRST_ZONE_ID",
    "LAST_ZONE_ID",
    "PAYMENT_FILTER_LABELS",
    "day_of_week",
    "distance_band",
    "duration_seconds",
    "is_blank",
    "lenient_double",
    "lenient_int",
    "month_start",
    "null_safe_text",
    "payment_method",
    "pickup_hour",
    "share",
    "speed_mph",
    "surrogate_key",
    "zone_label",
]
