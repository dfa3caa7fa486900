"""Account rollout of the new attribution workflow: enrolled and default-enabled cohorts.

Account id lists never pass through the driver: enrolment and exclusion are semi and anti
joins against the rollout table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.functions import business_line_label
from visitwatch.operators.delivery import positive_delivery

ATTRIBUTE_COLUMNS = ["account_name", "tenant_id", "tenant_name", "business_line"]


def enrolled_rows(rollout: DataFrame) -> DataFrame:
    """Rollout rows of enrolled accounts: a rollout date and an account id."""
    return rollout.where(F.col("rollout_date").isNotNull() & F.col("account_id").isNotNull())


def account_activity(delivery: DataFrame, campaigns: DataFrame, rollout: DataFrame,
                     since: str) -> DataFrame:
    """Positive impressions on or after ``since`` per enrolled account.

    Delivery is summed per campaign before the campaign join; each matching campaign row
    counts, so duplicate campaign rows count the impressions again.
    """
    per_campaign = (positive_delivery(delivery, start=since).groupBy("campaign_id")
                    .agg(F.sum("ad_impression").alias("ad_impression")))
    enrolled = enrolled_rows(rollout).select("account_id")
    return (per_campaign.join(campaigns.select("campaign_id", "account_id"), "campaign_id")
            .join(enrolled, "account_id", "left_semi")
            .groupBy("account_id").agg(F.sum("ad_impression").alias("ad_impression")))


def enrolled_accounts(rollout: DataFrame, campaigns: DataFrame, delivery: DataFrame,
                      since: str, as_of: str | date) -> DataFrame:
    """Snapshot of enrolled accounts with their attributes and whether they delivered since.

    Each enrolled rollout row (repeats kept, every rollout column) is joined to every
    distinct attribute row of its account's campaigns; accounts without a campaign drop.
    """
    enrolled = enrolled_rows(rollout)
    active = (account_activity(delivery, campaigns, rollout, since)
              .where(F.col("ad_impression") > 0).select("account_id")
              .withColumn("active", F.lit(True)))
    attributes = (campaigns.join(enrolled.select("account_id"), "account_id", "left_semi")
                  .select("account_id", "account_name", "tenant_id", "tenant_name",
                          business_line_label().alias("business_line"))
                  .distinct()
                  .join(active, "account_id", "left")
                  .withColumn("flag_spent_since", F.coalesce("active", F.lit(False)))
                  .drop("active"))
    clash = set(enrolled.columns) & set(ATTRIBUTE_COLUMNS + ["flag_spent_since"])
    if clash:
        raise ValueError(f"rollout columns clash with account attributes: {sorted(clash)}")
    joined = enrolled.join(attributes, "account_id")
    return joined.select(F.lit(str(as_of)).cast("date").alias("date_latest_refresh"),
                         *enrolled.columns, *ATTRIBUTE_COLUMNS, "flag_spent_since")


def default_enabled_accounts(rollout: DataFrame, campaigns: DataFrame, since: str,
                             as_of: str | date) -> DataFrame:
    """Snapshot of accounts enabled by default: absent from the rollout list (whatever their
    date) and with campaigns starting on or after ``since``.

    ``rollout_date`` is the earliest start among those campaigns, so an older account with a
    recent campaign counts as new.
    """
    excluded = rollout.where(F.col("account_id").isNotNull()).select("account_id")
    candidates = (campaigns
                  .where((F.col("start_date") >= F.lit(since).cast("date"))
                         & F.col("account_id").isNotNull())
                  .join(excluded, "account_id", "left_anti"))
    first_start = candidates.groupBy("account_id").agg(F.min("start_date").alias("rollout_date"))
    rows = (candidates.join(first_start, "account_id")
            .select("account_id", "rollout_date", "account_name", "tenant_id", "tenant_name",
                    business_line_label().alias("business_line"))
            .distinct())
    return rows.select(F.lit(str(as_of)).cast("date").alias("date_latest_refresh"), "*",
                       F.lit(True).alias("flag_spent_since"))


def cohort_counts(rollout: DataFrame, default_enabled: DataFrame) -> DataFrame:
    """One row: enrolled rollout rows (before any join) and distinct default-enabled accounts."""
    enrolled = (rollout.where(F.col("rollout_date").isNotNull())
                .agg(F.count(F.lit(1)).alias("v")).select(F.lit("enrolled_rows").alias("k"), "v"))
    default = (default_enabled.agg(F.count_distinct("account_id").alias("v"))
               .select(F.lit("default_enabled_accounts").alias("k"), "v"))
    both = enrolled.unionByName(default)
    return both.groupBy().agg(
        F.max(F.when(F.col("k") == "enrolled_rows", F.col("v"))).alias("enrolled_rows"),
        F.max(F.when(F.col("k") == "default_enabled_accounts", F.col("v")))
        .alias("default_enabled_accounts"))


def rollout_timeline(rollout: DataFrame) -> DataFrame:
    """Accounts newly enrolled per day and the running total.

    The running total is a window over the per-day counts, which hold one row per calendar
    day, so the single ordered partition stays small however many accounts there are.
    """
    first = (enrolled_rows(rollout).groupBy("account_id")
             .agg(F.min("rollout_date").alias("day")))
    per_day = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_accounts"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_accounts", F.sum("new_accounts").over(running))


def rollout_conflicts(rollout: DataFrame) -> DataFrame:
    """Accounts listed more than once in the rollout table and how their entries disagree."""
    return (rollout.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("rollout_date").alias("distinct_dates"),
                 F.bool_or(F.col("rollout_date").isNull()).alias("has_null_date"),
                 F.min("rollout_date").alias("earliest_date"),
                 F.max("rollout_date").alias("latest_date"))
            .where(F.col("rows") >= 2))


def account_adoption_day(*snapshots: DataFrame) -> DataFrame:
    """Each account's earliest rollout date over the given cohort snapshots."""
    stacked = None
    for snap in snapshots:
        part = snap.select("account_id", "rollout_date")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("account_id").agg(F.min("rollout_date").alias("adoption_day"))


def enrolment_effect(rollout: DataFrame, campaigns: DataFrame, delivery: DataFrame,
                     first_month: str, last_month: str) -> DataFrame:
    """Delivery of enrolled accounts by calendar months since the month of their enrolment.

    Every enrolled account with a campaign is observed in each month from ``first_month`` to
    ``last_month``, also without delivery, so that accounts that leave lower the mean.
    """
    owners = campaigns.select("campaign_id", "account_id").distinct()
    enrolled = (rollout.groupBy("account_id").agg(F.min("rollout_date").alias("enrolled_on"))
                .where(F.col("enrolled_on").isNotNull()).join(owners, "account_id", "left_semi"))
    months = F.sequence(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"),
                        F.expr("INTERVAL 1 MONTH"))
    observed = enrolled.select("account_id", "enrolled_on", F.explode(months).alias("month"))
    delivered = (delivery.where(F.col("ad_impression") > 0)
                 .groupBy("campaign_id", F.trunc("date", "month").alias("month"))
                 .agg(F.sum("ad_impression").alias("impressions")).join(owners, "campaign_id")
                 .groupBy("account_id", "month").agg(F.sum("impressions").alias("impressions")))
    since = F.months_between("month", F.trunc("enrolled_on", "month")).cast("int")
    return (observed.join(delivered, ["account_id", "month"], "left")
            .groupBy(since.alias("months_since"))
            .agg(F.count("*").alias("accounts"), F.count("impressions").alias("active_accounts"),
                 F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"))
            .withColumn("impressions_per_account", F.col("impressions") / F.col("accounts")))
