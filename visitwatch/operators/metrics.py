"""Dashboard metrics over the published visits comparison and the account cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _feed_totals():
    return [F.sum("offline_visits").alias("offline_visits"),
            F.coalesce(F.sum("online_visits"), F.lit(0)).alias("online_visits")]


def _with_deviation(df: DataFrame) -> DataFrame:
    diff = F.col("offline_visits") - F.col("online_visits")
    return (df.withColumn("diff", diff)
            .withColumn("deviation", F.when(F.col("online_visits") != 0,
                                            F.col("diff").cast("double")
                                            / F.col("online_visits"))))


def visit_trend(comparison: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Daily offline and online totals, their difference and relative deviation, optionally
    broken down by ``keys`` (such as the sales channel)."""
    return _with_deviation(comparison.groupBy("visit_date", *keys).agg(*_feed_totals()))


def visit_breakdown(comparison: DataFrame) -> DataFrame:
    """Trend measures per day by tenant and campaign, with tenant and whole-day subtotals.

    ``level`` is the grouping id: 0 per campaign, 1 per tenant, 3 for the whole day.
    """
    rolled = (comparison.rollup("visit_date", "tenant_id", "campaign_id")
              .agg(*_feed_totals(), F.grouping_id().alias("level"))
              .where(F.col("level") != 7))
    return _with_deviation(rolled).select(
        "visit_date", "tenant_id", "campaign_id", F.col("level").cast("int").alias("level"),
        "offline_visits", "online_visits", "diff", "deviation")


def visit_spikes(comparison: DataFrame, keys: Sequence[str] = ("tenant_id",), days: int = 7,
                 factor: float = 2.0) -> DataFrame:
    """Days whose offline visits exceed ``factor`` times the mean of the same ``keys``'
    preceding ``days`` calendar days that have data (no history, no spike).

    The window runs over the daily totals per key, at most one row per key and day.
    """
    daily = (comparison.groupBy(*keys, F.col("visit_date").try_cast("date")
                                .alias("visit_date"))
             .agg(F.sum("offline_visits").alias("offline_visits")))
    w = (Window.partitionBy(*keys).orderBy(F.unix_date("visit_date"))
         .rangeBetween(-days, -1))
    baseline = F.avg("offline_visits").over(w)
    return (daily.withColumn("baseline", baseline)
            .withColumn("is_spike", F.coalesce(F.col("offline_visits")
                                               > F.lit(factor) * F.col("baseline"),
                                               F.lit(False))))


def visit_incidents(comparison: DataFrame, missing_hours: DataFrame) -> DataFrame:
    """Spikes of a tenant on consecutive days as one incident, with what may explain it: the
    campaign with the most offline visits in these days (the lowest id of equal ones) and its
    share, and the number of ``missing_hours`` rows (``day``, one per unlogged hour).

    The window numbers at most one row per tenant and day.
    """
    order = Window.partitionBy("tenant_id").orderBy("visit_date")
    days = (visit_spikes(comparison).where("is_spike")
            .withColumn("run", F.date_sub("visit_date", F.row_number().over(order)))
            .join(missing_hours.groupBy(F.col("day").alias("visit_date"))
                  .agg(F.count("*").alias("missing")), "visit_date", "left"))
    incidents = days.groupBy("tenant_id", "run").agg(
        F.min("visit_date").alias("first_day"), F.max("visit_date").alias("last_day"),
        F.count("*").alias("days"), F.sum("offline_visits").alias("offline_visits"),
        F.sum(F.col("offline_visits") - F.col("baseline")).alias("excess_visits"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_hours"))
    campaigns = (comparison.groupBy("tenant_id", "campaign_id",
                                    F.col("visit_date").try_cast("date").alias("visit_date"))
                 .agg(F.sum("offline_visits").alias("visits"))
                 .join(days.select("tenant_id", "visit_date", "run"), ["tenant_id", "visit_date"])
                 .groupBy("tenant_id", "run", "campaign_id").agg(F.sum("visits").alias("visits"))
                 .groupBy("tenant_id", "run").agg(F.max(F.struct(
                     "visits", (-F.col("campaign_id")).alias("id"))).alias("top")))
    total = F.nullif("offline_visits", F.lit(0))
    return incidents.join(campaigns, ["tenant_id", "run"]).select(
        "tenant_id", "first_day", "last_day", "days", "offline_visits", "excess_visits",
        (-F.col("top.id")).alias("top_campaign_id"),
        (F.col("top.visits") / total).alias("top_campaign_share"), "missing_hours")


def campaign_deviation_ranking(comparison: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` campaigns whose offline and online counts differ most."""
    per_campaign = (comparison.groupBy("visit_date", "campaign_id").agg(*_feed_totals())
                    .withColumn("abs_diff", F.abs(F.col("offline_visits")
                                                  - F.col("online_visits"))))
    w = Window.partitionBy("visit_date").orderBy(F.col("abs_diff").desc(),
                                                 F.col("campaign_id").asc())
    return (per_campaign.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("visit_date", "rank", "campaign_id", "offline_visits", "online_visits",
                    "abs_diff"))


def adoption_rate(campaign_delivery: DataFrame, campaigns: DataFrame,
                  adoption: DataFrame) -> DataFrame:
    """Per delivery day, the share of delivering campaigns whose account had adopted by then.

    ``adoption`` holds ``(account_id, adoption_day)``. A campaign counts as adopted on a day
    when any of its accounts adopted on or before it, i.e. its earliest account adoption.
    """
    campaign_adoption = (campaigns.select("campaign_id", "account_id")
                         .join(adoption, "account_id")
                         .groupBy("campaign_id").agg(F.min("adoption_day").alias("adopted_on")))
    delivering = campaign_delivery.select("date", "campaign_id").distinct()
    joined = delivering.join(campaign_adoption, "campaign_id", "left")
    return (joined.groupBy("date")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 F.count_if(F.col("adopted_on") <= F.col("date")).alias("adopted"))
            .withColumn("rate", F.col("adopted") / F.col("campaigns")))


def tenant_adoption_rate(campaign_delivery: DataFrame, campaigns: DataFrame,
                         adoption: DataFrame) -> DataFrame:
    """Per delivery day and tenant, the share of the tenant's delivering campaigns whose
    account had adopted by then (a campaign counts under each of its tenants)."""
    campaign_adoption = (campaigns.select("campaign_id", "account_id")
                         .join(adoption, "account_id")
                         .groupBy("campaign_id").agg(F.min("adoption_day").alias("adopted_on")))
    tenants = campaigns.select("campaign_id", "tenant_id").distinct()
    delivering = (campaign_delivery.select("date", "campaign_id").distinct()
                  .join(tenants, "campaign_id"))
    joined = delivering.join(campaign_adoption, "campaign_id", "left")
    return (joined.groupBy("date", "tenant_id")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 F.count_if(F.col("adopted_on") <= F.col("date")).alias("adopted"))
            .withColumn("rate", F.col("adopted") / F.col("campaigns")))


def cohort_visit_comparison(comparison: DataFrame, enrolled: DataFrame,
                            default_enabled: DataFrame) -> DataFrame:
    """Offline and online visits per day split by account cohort.

    ``enrolled`` wins over ``default_enabled``; accounts in neither are ``other``. The three
    cohorts add up to the daily trend.
    """
    enrolled_ids = enrolled.select("account_id").distinct().withColumn("in_enrolled", F.lit(True))
    default_ids = (default_enabled.select("account_id").distinct()
                   .withColumn("in_default", F.lit(True)))
    tagged = (comparison.join(enrolled_ids, "account_id", "left")
              .join(default_ids, "account_id", "left"))
    cohort = (F.when(F.col("in_enrolled"), "enrolled")
              .when(F.col("in_default"), "default_enabled").otherwise("other"))
    return tagged.groupBy("visit_date", cohort.alias("cohort")).agg(*_feed_totals())
