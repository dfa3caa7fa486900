"""Search for the parts of a day's visits that explain why the two attribution feeds disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.functions import business_line_label
from visitwatch.operators.delivery import device_classes
from visitwatch.operators.feeds import measured_rows
from visitwatch.session import shared_work_dir

# What a segment may fix, in order of preference between equal segments.
SEGMENT = ["tenant_id", "business_line", "device_type", "publisher_id"]
EQUAL_WITHIN = 1e-9


def visit_cells(offline: DataFrame, online: DataFrame, campaigns: DataFrame,
                targeting: DataFrame) -> DataFrame:
    """Counted visits of both feeds per day and per distinct lists of segment values.

    Visits are summed per campaign, ad group and publisher before they meet the lists of their
    campaign and ad group, so repeated dimension rows add nothing.
    """
    def visits(feed: str):
        return F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("visit"))), F.lit(0))

    sums = (measured_rows(offline, online, counted_lags_only=True).where("visit > 0")
            .groupBy("visit_date", "campaign_id", "adgroup_id", "publisher_id")
            .agg(visits("offline").alias("offline_visits"), visits("online").alias("online_visits")))
    of_campaign = campaigns.groupBy("campaign_id").agg(
        F.array_sort(F.collect_set("tenant_id")).alias("tenant_id"),
        F.array_sort(F.collect_set(business_line_label())).alias("business_line"))
    of_adgroup = device_classes(targeting).groupBy("adgroup_id").agg(
        F.array_sort(F.collect_set("device_type")).alias("device_type"))
    # A missing list and a missing value both mean that nothing can be fixed there.
    return (sums.join(of_campaign, "campaign_id", "left").join(of_adgroup, "adgroup_id", "left")
            .withColumn("publisher_id", F.array_compact(F.array("publisher_id")))
            .groupBy("visit_date", *(F.coalesce(c, F.array()).alias(c) for c in SEGMENT))
            .agg(F.sum("offline_visits").alias("offline_visits"),
                 F.sum("online_visits").alias("online_visits")))


def _best_segments(cells: DataFrame) -> DataFrame:
    """The segment of every day whose gap between the feeds stands out most from the day's."""
    visits, gap = F.expr("offline_visits + online_visits"), F.expr("offline_visits - online_visits")
    days = cells.groupBy("visit_date").agg(F.sum(gap).alias("day_gap"),
                                           F.sum(visits).alias("day_visits"))
    segments = cells
    for column in SEGMENT:
        segments = segments.withColumn(column, F.explode(F.array_append(column, F.lit(None))))
    fixed = sum(F.col(c).isNotNull().cast("int") for c in SEGMENT)
    excess = gap - F.col("day_gap").cast("double") * visits / F.col("day_visits")
    scored = (segments.where(fixed > 0).groupBy("visit_date", *SEGMENT)
              .agg(F.sum("offline_visits").alias("offline_visits"),
                   F.sum("online_visits").alias("online_visits"))
              .join(days, "visit_date").withColumn("excess", excess)
              .withColumn("score", F.abs("excess") / F.sqrt(visits))
              .where(F.col("score") > EQUAL_WITHIN))
    highest = scored.groupBy("visit_date").agg(F.max("score").alias("highest"))
    order = [fixed.alias("fixed"), *(part for i, c in enumerate(SEGMENT) for part in (
        F.col(c).isNull().alias(f"open_{i}"), F.col(c)))]
    return (scored.join(highest, "visit_date")
            .where(F.col("score") >= F.col("highest") - EQUAL_WITHIN).groupBy("visit_date")
            .agg(F.min(F.struct(*order, "offline_visits", "online_visits", "excess")).alias("best"))
            .select("visit_date", *(f"best.{c}" for c in (
                *SEGMENT, "offline_visits", "online_visits", "excess"))))


def deviation_drivers(cells: DataFrame, ranks: int = 3) -> DataFrame:
    """The ``ranks`` segments per day that best explain the gap between the feeds.

    A segment fixes one or more columns of ``SEGMENT``. Its excess is its gap beyond what its share
    of the day's visits would give, and it is ranked by the excess over the square root of its
    visits, as chance alone moves large segments more. Visits of a found segment are left out of
    the search for the next, so one cause isn't reported under several names.
    """
    shared_work_dir(cells.sparkSession)
    cells = cells.checkpoint()
    found = []
    for rank in range(1, ranks + 1):
        best = _best_segments(cells).checkpoint()
        found.append(best.select("visit_date", F.lit(rank).alias("rank"), *best.columns[1:]))
        if rank < ranks:
            inside = reduce(lambda a, b: a & b, (
                best[c].isNull() | F.array_contains(cells[c], best[c]) for c in SEGMENT))
            cells = cells.join(best, (cells["visit_date"] == best["visit_date"]) & inside,
                               "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, found)
