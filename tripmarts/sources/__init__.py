"""Readers and writers of the raw inputs and the stored tables."""

from tripmarts.sources.storage import (
    bounded_broadcast,
    ensure_checkpoint_dir,
    fresh_dir,
    shared_dir,
)
from tripmarts.sources.trips import (
    DEFAULT_MONTHS,
    RAW_TRIP_COLUMNS,
    RAW_TRIP_SCHEMA,
    conform,
    load_months,
    month_path,
    open_months,
    schema_drift,
    table_name,
    write_raw_trips,
)
from tripmarts.sources.zones import ZONE_LOOKUP_SCHEMA, load_zones, write_raw_zones

__all__ = [
    "DEFAULT_MONTHS",
    "RAW_TRIP_COLUMNS",
    "RAW_TRIP_SCHEMA",
    "ZONE_LOOKUP_SCHEMA",
    "bounded_broadcast",
    "conform",
    "ensure_checkpoint_dir",
    "fresh_dir",
    "load_months",
    "load_zones",
    "month_path",
    "open_months",
    "schema_drift",
    "shared_dir",
    "table_name",
    "write_raw_trips",
    "write_raw_zones",
]
