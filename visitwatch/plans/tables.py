"""Standard parameters of the scheduled jobs and the folder-of-tables entry point they share."""

from __future__ import annotations

from pyspark.sql import SparkSession

from visitwatch.sources import TableFolder

# Run date of the scheduled jobs (replaces the wall clock so results are repeatable).
AS_OF = "2025-01-01"
# First day of the visit and comparison tables.
VISITS_FIRST_DAY = "2024-10-01"
VISITS_LAST_DAY = "2024-12-31"
# First day of the campaign-delivery table.
DELIVERY_FIRST_DAY = "2024-10-01"
# First day of the delivery feed, for a table with the whole history.
HISTORY_FIRST_DAY = "2023-07-01"
# Activity cutoff of the enrolled-accounts snapshot.
ENROLLED_SINCE = "2024-01-01"
# Campaign-start cutoff of the default-enabled snapshot.
DEFAULT_ENABLED_SINCE = "2024-07-01"


def tables(spark: SparkSession, data_dir: str | TableFolder) -> TableFolder:
    """The input tables stored as ``<name>.parquet`` under ``data_dir``.

    Jobs pass on what they were given as ``data_dir``, so a :class:`TableFolder` in its place
    lets any batch job read ORC files, catalog tables or DataFrames of any other origin.
    """
    return data_dir if isinstance(data_dir, TableFolder) else TableFolder(spark, data_dir)
