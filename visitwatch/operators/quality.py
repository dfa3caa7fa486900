"""Data-quality audits of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_row_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per table (all columns; NULL equals NULL).

    Each table is scanned once: rows are grouped on all columns with their copy count, and
    the groups are then counted and summed. Grouping combines copies map-side, so a group
    of copies holding a third of a table is collapsed before the shuffle.
    """
    parts = None
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        part = copies.agg(F.sum("copies").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "distinct_rows")
        parts = part if parts is None else parts.unionByName(part)
    return parts.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
