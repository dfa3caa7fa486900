"""Date and hour-bucket expressions.

The status log stores a business day as separate ``year``, ``month`` and ``day`` integers,
and sightings carry a local hour bucket as text ``YYYY-MM-DD HH``. Neither is trusted: a
missing part, an impossible date such as 30 February, or a malformed bucket must yield
NULL (or "not well formed") rather than an error, so every parse here is a ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a local hour bucket: a date, one space and an hour from 00 to 23.
HOUR_BUCKET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_day(year: str | Column = "year", month: str | Column = "month",
                 day: str | Column = "day") -> Column:
    """Date assembled from integer parts; NULL when a part is NULL or the date is impossible.

    ``concat`` (not ``concat_ws``) keeps a NULL part NULL, and ``try_cast`` turns
    2024-11-31 into NULL instead of failing under ANSI mode.
    """
    text = F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"),
                    F.lit("-"), _col(day).cast("string"))
    return text.try_cast("date")


def is_well_formed_hour(bucket: str | Column = "hour_local") -> Column:
    """True when the bucket is exactly ``YYYY-MM-DD HH`` with a real date and hour 00-23.

    NULL buckets give false, so the result can be used directly as a filter or a flag.
    """
    b = _col(bucket)
    ok = ((F.length(b) == 13) & b.rlike(HOUR_BUCKET_PATTERN)
          & F.substring(b, 1, 10).try_cast("date").isNotNull())
    return F.coalesce(ok, F.lit(False))


def hour_bucket_day(bucket: str | Column = "hour_local") -> Column:
    """Calendar day of a well-formed hour bucket (NULL for malformed text)."""
    return F.substring(_col(bucket), 1, 10).try_cast("date")


def hour_bucket_start(bucket: str | Column = "hour_local") -> Column:
    """Start of a well-formed hour bucket as a zone-less timestamp."""
    # Parsed without a zone: an hour that a clock change skips in the session's zone stays.
    return F.concat(_col(bucket), F.lit(":00:00")).try_cast("timestamp_ntz")


def hour_bucket_end(bucket: str | Column = "hour_local") -> Column:
    """End of a hour bucket (start plus one hour), on the same clock as arrival times."""
    return hour_bucket_start(bucket) + F.expr("INTERVAL 1 HOUR")


def partition_columns(day: str | Column) -> list[Column]:
    """Zero-padded ``y``, ``m`` and ``d`` partition values for a date column."""
    d = _col(day)
    return [F.date_format(d, "yyyy").alias("y"), F.date_format(d, "MM").alias("m"),
            F.date_format(d, "dd").alias("d")]
