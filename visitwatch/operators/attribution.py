"""Attributed visits of the two attribution feeds and their comparison.

Each feed reports visits already summed per day, campaign, ad group, publisher, exposure
type and lag bucket. A feed counts only its measured exposure type and the lag buckets
that are not excluded; publishers are matched by the decimal text of their id, so a
zero-padded id or ``unknown`` never matches and counts only in the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.functions import MEASURED_EXPOSURE, business_line_label, is_counted_lag

FEED_KEYS = ["visit_date", "campaign_id", "adgroup_id"]


def publisher_flags(publishers: DataFrame) -> DataFrame:
    """Publisher id as decimal text with its partner flag (one row per publisher)."""
    return publishers.select(F.col("publisher_id").cast("string").alias("publisher_text"),
                             F.col("is_data_partner"))


def counted_feed_rows(feed: DataFrame, exposure_type: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Rows of one feed that count: the measured exposure type and a counted lag bucket.

    ``start`` and ``end`` bound ``visit_date`` (ISO text, inclusive) so the filter reaches
    the Parquet scan.
    """
    rows = feed.where((F.col("exposure_type") == exposure_type) & is_counted_lag())
    if start is not None:
        rows = rows.where(F.col("visit_date") >= start)
    if end is not None:
        rows = rows.where(F.col("visit_date") <= end)
    return rows


def with_publisher_flag(rows: DataFrame, publishers: DataFrame) -> DataFrame:
    """Attach ``known`` and ``is_data_partner`` of each row's publisher text (left join)."""
    flags = publisher_flags(publishers).withColumn("known", F.lit(True))
    joined = rows.join(flags, rows["publisher_id"] == flags["publisher_text"], "left")
    return joined.drop("publisher_text").withColumn("known", F.coalesce("known", F.lit(False)))


def attributed_visits(feed: DataFrame, publishers: DataFrame, exposure_type: str,
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """Visits per day, campaign and ad group: in total and from partner / non-partner publishers.

    The split sums are NULL (not 0) when no row of the group has such a publisher. A NULL
    ad group forms its own group. Partial aggregation happens before the shuffle, so a hot
    campaign is reduced map-side.
    """
    rows = with_publisher_flag(counted_feed_rows(feed, exposure_type, start, end), publishers)
    flag = F.col("is_data_partner")
    return rows.groupBy(*FEED_KEYS).agg(
        F.sum("visit").alias("visits"),
        F.sum(F.when(flag == 0, F.col("visit"))).alias("visit_ap"),
        F.sum(F.when(flag == 1, F.col("visit"))).alias("visit_dp"),
    )


def campaign_labels(campaigns: DataFrame) -> DataFrame:
    """Distinct campaign attribute rows with how many campaign rows carry each.

    Duplicate campaign rows multiply every measure joined to them; carrying the multiplicity
    lets the comparison multiply once instead of re-aggregating after the join.
    """
    return (campaigns
            .select("campaign_id", "tenant_id", "tenant_name", "account_id", "account_name",
                    business_line_label().alias("business_line"))
            .groupBy("campaign_id", "tenant_id", "tenant_name", "account_id", "account_name",
                     "business_line")
            .agg(F.count(F.lit(1)).alias("campaign_rows")))


def visits_comparison(offline: DataFrame, online: DataFrame, publishers: DataFrame,
                      campaigns: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Offline against online attributed visits per day and ad group, with account labels.

    Offline keys drive the result: online sums attach where day, campaign and ad group are
    all equal (a NULL ad group never matches), so online-only keys are absent. Keys whose
    campaign is missing from the dimension are dropped; each matching campaign row counts.
    """
    off = attributed_visits(offline, publishers, MEASURED_EXPOSURE["offline"], start, end)
    on = attributed_visits(online, publishers, MEASURED_EXPOSURE["online"], start, end)
    off = off.select(*FEED_KEYS, F.col("visits").alias("offline_visits"),
                     F.col("visit_ap").alias("offline_visit_ap"),
                     F.col("visit_dp").alias("offline_visit_dp"))
    on = on.select(*FEED_KEYS, F.col("visits").alias("online_visits"),
                   F.col("visit_ap").alias("online_visit_ap"),
                   F.col("visit_dp").alias("online_visit_dp"))
    matched = off.join(on, FEED_KEYS, "left")
    labelled = matched.join(campaign_labels(campaigns), "campaign_id", "inner")
    n = F.col("campaign_rows")
    measures = ["offline_visits", "offline_visit_ap", "offline_visit_dp",
                "online_visits", "online_visit_ap", "online_visit_dp"]
    return labelled.select(
        "visit_date", "tenant_id", "tenant_name", "account_id", "account_name",
        "campaign_id", "adgroup_id", "business_line",
        *[(F.col(m) * n).alias(m) for m in measures],
    )


def full_visits_comparison(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Both feeds per day, campaign and ad group, keeping keys found in one feed only.

    ``presence`` is ``both``, ``offline_only`` or ``online_only``; the absent feed's sum is
    NULL. Keys with a NULL part never match, so each feed's NULL-ad-group group is its own
    row. Both sides are aggregated on the join keys, so the full join needs no extra shuffle.
    """
    def summed(feed: DataFrame, name: str) -> DataFrame:
        return (counted_feed_rows(feed, MEASURED_EXPOSURE[name])
                .groupBy(*FEED_KEYS)
                .agg(F.sum("visit").alias(f"{name}_visits"))
                .withColumn(f"in_{name}", F.lit(True)))

    off, on = summed(offline, "offline"), summed(online, "online")
    joined = off.join(on, [off[k] == on[k] for k in FEED_KEYS], "full_outer")
    in_off = F.coalesce(off["in_offline"], F.lit(False))
    in_on = F.coalesce(on["in_online"], F.lit(False))
    presence = (F.when(in_off & in_on, "both").when(in_off, "offline_only")
                .otherwise("online_only"))
    return joined.select(
        *[F.coalesce(off[k], on[k]).alias(k) for k in FEED_KEYS],
        presence.alias("presence"), off["offline_visits"], on["online_visits"],
    )
