"""Campaign delivery: impressions of ad groups, their dimensions and delivery audits.

Delivery arrives at hour grain, so every job sums it to (day, campaign, ad group) or coarser
*before* touching a dimension: the joins then see one row per key instead of every hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.functions import device_class
from visitwatch.functions.labels import DEVICE_TARGET_TYPE
from visitwatch.operators.attribution import counted_feed_rows
from visitwatch.functions import MEASURED_EXPOSURE

# Ad-group filters of visit-measured display delivery (exact text).
LIVE_DISPLAY = {"adgroup_type": "DISPLAY", "del": 0, "adgroup_status": "ACTIVE",
                "enable_store_visitation": 1}


def device_classes(targeting: DataFrame) -> DataFrame:
    """Device class of every device-targeting row (repeats kept; unmapped lists give NULL)."""
    return (targeting.where(F.col("target_type") == DEVICE_TARGET_TYPE)
            .select("adgroup_id", "constraints", device_class("constraints").alias("device_type")))


def positive_delivery(delivery: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Delivery rows with positive impressions, optionally within inclusive days."""
    rows = delivery.where(F.col("ad_impression") > 0)
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return rows


def adgroup_lookup(adgroups: DataFrame, budgets: DataFrame, targeting: DataFrame) -> DataFrame:
    """Per live display ad group: each (device class, budget) and how many lookup rows give it.

    Lookups are not deduplicated: two targeting rows of one class, or two identical live
    ad-group rows, multiply impressions. The multiplicity is the product of the row counts,
    with an absent optional lookup counting once (NULL class or budget).
    """
    live = adgroups
    for column, value in LIVE_DISPLAY.items():
        live = live.where(F.col(column) == value)
    live = live.groupBy("adgroup_id").agg(F.count(F.lit(1)).alias("adgroup_rows"))
    classes = (device_classes(targeting).groupBy("adgroup_id", "device_type")
               .agg(F.count(F.lit(1)).alias("class_rows")))
    budget = (budgets.groupBy("adgroup_id", "total_budget")
              .agg(F.count(F.lit(1)).alias("budget_rows")))
    joined = live.join(classes, "adgroup_id", "left").join(budget, "adgroup_id", "left")
    mult = (F.col("adgroup_rows") * F.coalesce("class_rows", F.lit(1))
            * F.coalesce("budget_rows", F.lit(1)))
    return joined.select("adgroup_id", "device_type", "total_budget", mult.alias("multiplicity"))


def campaign_delivery(delivery: DataFrame, adgroups: DataFrame, budgets: DataFrame,
                      targeting: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Daily impressions of live, visit-measured display ad groups by device class and budget.

    Impressions are summed per (day, campaign, ad group) first, then joined once to the
    per-ad-group lookup and multiplied by its multiplicity, which equals summing the fanned
    out rows without a second aggregation.
    """
    daily = (positive_delivery(delivery, start, end)
             .groupBy("date", "campaign_id", "adgroup_id")
             .agg(F.sum("ad_impression").alias("impressions")))
    lookup = adgroup_lookup(adgroups, budgets, targeting)
    return (daily.join(lookup, "adgroup_id")
            .select("date", "campaign_id", "adgroup_id", "device_type", "total_budget",
                    (F.col("impressions") * F.col("multiplicity")).alias("impressions")))


def _versions(settings: DataFrame, value: Column) -> DataFrame:
    """Days on which each version of an ad group's settings is valid, as ``valid_from`` and
    ``valid_to`` (NULL: no bound).

    Rows of one ad group and ``updated_at`` are one version, with the greatest ``value``. A version
    is valid from the day of its update to the day before the next one's, the first also earlier.
    """
    order = Window.partitionBy("adgroup_id").orderBy("updated_at")
    day = F.to_date("updated_at")
    return (settings.where(F.col("adgroup_id").isNotNull())
            .groupBy("adgroup_id", "updated_at").agg(F.max(value).alias("value"))
            .select("adgroup_id", "value",
                    F.when(F.row_number().over(order) > 1, day).alias("valid_from"),
                    F.date_sub(F.lead(day).over(order), 1).alias("valid_to")))


def delivery_with_past_settings(delivery: DataFrame, adgroups: DataFrame, budgets: DataFrame,
                                targeting: DataFrame, start: str | None = None,
                                end: str | None = None) -> DataFrame:
    """``campaign_delivery`` with the ad-group settings and budget that were valid on each day.

    Targeting has no history, so its present rows hold for every day, each counted once.
    """
    daily = (positive_delivery(delivery, start, end)
             .groupBy("date", "campaign_id", "adgroup_id")
             .agg(F.sum("ad_impression").alias("impressions")))
    live = F.lit(True)
    for column, value in LIVE_DISPLAY.items():
        live = live & (F.col(column) == value)
    classes = (device_classes(targeting).groupBy("adgroup_id", "device_type")
               .agg(F.count(F.lit(1)).alias("class_rows")))

    def valid(versions: DataFrame) -> Column:
        return ((daily["adgroup_id"] == versions["adgroup_id"])
                & (versions["valid_from"].isNull() | (daily["date"] >= versions["valid_from"]))
                & (versions["valid_to"].isNull() | (daily["date"] <= versions["valid_to"])))

    settings = _versions(adgroups, F.coalesce(live, F.lit(False))).where("value")
    budget = _versions(budgets, F.col("total_budget"))
    return (daily.join(settings, valid(settings), "left_semi").join(budget, valid(budget), "left")
            .select(daily["*"], budget["value"].alias("total_budget"))
            .join(classes, "adgroup_id", "left")
            .select("date", "campaign_id", "adgroup_id", "device_type", "total_budget",
                    (F.col("impressions") * F.coalesce("class_rows", F.lit(1)))
                    .alias("impressions")))


def adgroup_dimension_fanout(adgroups: DataFrame, budgets: DataFrame,
                             targeting: DataFrame) -> DataFrame:
    """Ad groups with more than one ad-group, budget or device-targeting row, and the factor."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("adgroup_id").isNotNull()).select(
            "adgroup_id", *[F.lit(1 if n == name else 0).alias(n)
                            for n in ("adgroup_rows", "budget_rows", "device_rows")])

    stacked = (counts(adgroups, "adgroup_rows")
               .unionByName(counts(budgets, "budget_rows"))
               .unionByName(counts(targeting.where(F.col("target_type") == DEVICE_TARGET_TYPE),
                                   "device_rows")))
    totals = stacked.groupBy("adgroup_id").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in ("adgroup_rows", "budget_rows", "device_rows")])
    factor = (F.greatest("adgroup_rows", F.lit(1)) * F.greatest("budget_rows", F.lit(1))
              * F.greatest("device_rows", F.lit(1)))
    return (totals.where((F.col("adgroup_rows") > 1) | (F.col("budget_rows") > 1)
                         | (F.col("device_rows") > 1))
            .withColumn("factor", factor.cast("bigint")))


def orphan_delivery_rows(delivery: DataFrame, adgroups: DataFrame,
                         campaigns: DataFrame) -> DataFrame:
    """Per day, delivery rows whose ad group or campaign is missing from the dimensions."""
    keyed = (delivery.groupBy("date", "adgroup_id", "campaign_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(F.col("ad_impression") > 0, F.col("ad_impression")))
                  .alias("positive")))
    known_ad = adgroups.select("adgroup_id").distinct().withColumn("ad_known", F.lit(True))
    known_cp = campaigns.select("campaign_id").distinct().withColumn("cp_known", F.lit(True))
    flagged = keyed.join(known_ad, "adgroup_id", "left").join(known_cp, "campaign_id", "left")
    orphan_ad = F.col("ad_known").isNull()
    orphan_cp = F.col("cp_known").isNull()
    return (flagged.groupBy("date")
            .agg(F.coalesce(F.sum(F.when(orphan_ad, F.col("n"))), F.lit(0))
                 .alias("orphan_adgroup_rows"),
                 F.coalesce(F.sum(F.when(orphan_cp, F.col("n"))), F.lit(0))
                 .alias("orphan_campaign_rows"),
                 F.coalesce(F.sum(F.when(orphan_ad | orphan_cp, F.col("positive"))), F.lit(0))
                 .alias("orphan_impressions"))
            .where((F.col("orphan_adgroup_rows") > 0) | (F.col("orphan_campaign_rows") > 0)))


def late_delivery_rows(delivery: DataFrame, late_days: int = 3) -> DataFrame:
    """Per delivery day, rows that landed ``late_days`` or more days after the day began."""
    late = F.col("loaded_at") >= F.date_add("date", late_days).cast("timestamp_ntz")
    return delivery.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late & (F.col("ad_impression") > 0), F.col("ad_impression"))),
                   F.lit(0)).alias("late_impressions"),
        F.max("loaded_at").alias("last_loaded_at"))


def _campaign_attribute(campaigns: DataFrame, column: str) -> DataFrame:
    return (campaigns.select("campaign_id", column).distinct()
            .withColumn("has_campaign_row", F.lit(True)))


def tenant_daily_impressions(delivery: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impressions, clicks and campaigns per tenant and day (NULL tenant for unknown campaigns)."""
    per_campaign = (positive_delivery(delivery).groupBy("campaign_id", "date")
                    .agg(F.sum("ad_impression").alias("impressions"),
                         F.sum("ad_click").alias("clicks")))
    joined = per_campaign.join(_campaign_attribute(campaigns, "tenant_id"), "campaign_id", "left")
    return joined.groupBy("tenant_id", "date").agg(
        F.sum("impressions").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.count_distinct("campaign_id").alias("campaigns"))


def account_monthly_impressions(delivery: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impressions and active days per account and calendar month."""
    per_campaign = (positive_delivery(delivery).groupBy("campaign_id", "date")
                    .agg(F.sum("ad_impression").alias("impressions")))
    joined = per_campaign.join(_campaign_attribute(campaigns, "account_id"), "campaign_id", "left")
    return (joined.groupBy("account_id", F.trunc("date", "month").alias("month"))
            .agg(F.sum("impressions").alias("impressions"),
                 F.count_distinct("date").alias("active_days")))


def campaign_visit_rate(offline: DataFrame, delivery: DataFrame, start: str,
                        end: str) -> DataFrame:
    """Offline attributed visits per thousand delivered impressions, per campaign and day."""
    visits = (counted_feed_rows(offline, MEASURED_EXPOSURE["offline"], start, end)
              .groupBy("campaign_id", F.col("visit_date").alias("day_text"))
              .agg(F.sum("visit").alias("visits")))
    impressions = (positive_delivery(delivery, start, end)
                   .groupBy("campaign_id", F.date_format("date", "yyyy-MM-dd").alias("day_text"))
                   .agg(F.sum("ad_impression").alias("impressions")))
    joined = visits.join(impressions, ["campaign_id", "day_text"], "full_outer")
    imp = F.coalesce("impressions", F.lit(0))
    vis = F.coalesce("visits", F.lit(0))
    return joined.select(
        "campaign_id", F.col("day_text").try_cast("date").alias("date"),
        imp.alias("impressions"), vis.alias("visits"),
        F.when(imp != 0, vis * F.lit(1000.0) / imp).alias("visits_per_mille"))


def visits_by_device_class(offline: DataFrame, targeting: DataFrame) -> DataFrame:
    """Counted offline visits per day and targeted device class (NULL when the ad group has none).

    An ad group with several classes counts under each.
    """
    per_adgroup = (counted_feed_rows(offline, MEASURED_EXPOSURE["offline"])
                   .groupBy("visit_date", "adgroup_id").agg(F.sum("visit").alias("visits")))
    classes = (device_classes(targeting).where(F.col("device_type").isNotNull())
               .select("adgroup_id", "device_type").distinct())
    joined = per_adgroup.join(classes, "adgroup_id", "left")
    return joined.groupBy("visit_date", "device_type").agg(
        F.sum("visits").alias("visits"), F.count_distinct("adgroup_id").alias("adgroups"))
