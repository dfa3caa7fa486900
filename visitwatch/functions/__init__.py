"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from visitwatch.functions.dates import (
    business_day,
    hour_bucket_day,
    hour_bucket_end,
    hour_bucket_start,
    is_well_formed_hour,
    partition_columns,
)
from visitwatch.functions.labels import (
    EXCLUDED_LAG_BUCKETS,
    MEASURED_EXPOSURE,
    business_line_label,
    device_class,
    is_counted_lag,
)

__all__ = [
    "EXCLUDED_LAG_BUCKETS",
    "MEASURED_EXPOSURE",
    "business_day",
    "business_line_label",
    "device_class",
    "hour_bucket_day",
    "hour_bucket_end",
    "hour_bucket_start",
    "is_counted_lag",
    "is_well_formed_hour",
    "partition_columns",
]
