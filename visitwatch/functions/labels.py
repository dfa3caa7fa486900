"""Business labels derived from dimension codes.

These mappings are part of the reported numbers, so they are stated here once and shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lag buckets left out of every attributed-visit count (NULL is left out as well).
EXCLUDED_LAG_BUCKETS = ("-1", "7", "8")

# Exposure type counted for each attribution feed (exact text).
MEASURED_EXPOSURE = {"offline": "AD_IMPRESSION", "online": "IMPRESSION"}

# Device class for each comma-joined device list of a device-targeting row (exact text).
DEVICE_CLASS_BY_CONSTRAINTS = {
    "app": "mobile",
    "web": "mobile",
    "app,web": "mobile",
    "web,app": "mobile",
    "desktop": "desktop",
    "ott": "ott",
    "ctv": "ctv",
    "ott,ctv": "ctv",
    "ctv,ott": "ctv",
}

# Targeting type that carries the device list.
DEVICE_TARGET_TYPE = 6

# Sales-channel label for business line 1 by business type; line 0 is always managed.
RESELLER_TYPES = (1, 2)
PLATFORM_TYPES = (3, 5, 6)
HOLDING_TYPES = (4,)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_counted_lag(lag: str | Column = "lag_bucket_id") -> Column:
    """True for lag buckets that count; NULL and the excluded buckets give false."""
    c = _col(lag)
    return F.coalesce(c.isNotNull() & ~c.isin(*EXCLUDED_LAG_BUCKETS), F.lit(False))


def device_class(constraints: str | Column = "constraints") -> Column:
    """Device class of a whole device list; anything unlisted, empty or NULL gives NULL."""
    c = _col(constraints)
    expr = None
    for text, label in DEVICE_CLASS_BY_CONSTRAINTS.items():
        expr = F.when(c == text, label) if expr is None else expr.when(c == text, label)
    return expr


def business_line_label(line: str | Column = "business_line",
                        btype: str | Column = "business_type") -> Column:
    """Sales-channel label; every unmatched combination, NULL codes included, is ''."""
    ln, bt = _col(line), _col(btype)
    return (F.when(ln == 0, "Managed")
            .when((ln == 1) & bt.isin(*RESELLER_TYPES), "Reseller")
            .when((ln == 1) & bt.isin(*PLATFORM_TYPES), "Platform")
            .when((ln == 1) & bt.isin(*HOLDING_TYPES), "Holding Co")
            .otherwise(""))
