"""Audits of the two attribution feeds: what the comparison counts, drops or cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.functions import EXCLUDED_LAG_BUCKETS, MEASURED_EXPOSURE, is_counted_lag
from visitwatch.operators.attribution import (
    counted_feed_rows,
    full_visits_comparison,
    publisher_flags,
)

FEED_COLUMNS = ["visit_date", "campaign_id", "adgroup_id", "publisher_id", "exposure_type",
                "lag_bucket_id", "visit"]


def both_feeds(offline: DataFrame, online: DataFrame) -> DataFrame:
    """The two feeds stacked, with a ``feed`` column naming each row's source."""
    return (offline.select(F.lit("offline").alias("feed"), *FEED_COLUMNS)
            .unionByName(online.select(F.lit("online").alias("feed"), *FEED_COLUMNS)))


def measured_rows(offline: DataFrame, online: DataFrame, counted_lags_only: bool) -> DataFrame:
    """Rows of each feed with its measured exposure type, optionally only counted lags."""
    off = offline.where(F.col("exposure_type") == MEASURED_EXPOSURE["offline"])
    on = online.where(F.col("exposure_type") == MEASURED_EXPOSURE["online"])
    if counted_lags_only:
        off, on = off.where(is_counted_lag()), on.where(is_counted_lag())
    return both_feeds(off, on)


def exposure_type_mix(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Rows and visits per feed, day and stored exposure type, and whether the type counts."""
    rows = both_feeds(offline, online)
    measured = (((F.col("feed") == "offline")
                 & (F.col("exposure_type") == MEASURED_EXPOSURE["offline"]))
                | ((F.col("feed") == "online")
                   & (F.col("exposure_type") == MEASURED_EXPOSURE["online"])))
    return (rows.groupBy("feed", "visit_date", "exposure_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("visit").alias("visits"))
            .withColumn("measured", F.coalesce(measured, F.lit(False))))


def lag_bucket_distribution(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Visits and rows per feed, day and lag bucket, flagging the buckets left out of counts."""
    rows = measured_rows(offline, online, counted_lags_only=False)
    excluded = (F.col("lag_bucket_id").isNull()
                | F.col("lag_bucket_id").isin(*EXCLUDED_LAG_BUCKETS))
    return (rows.groupBy("feed", "visit_date", "lag_bucket_id")
            .agg(F.sum("visit").alias("visits"), F.count(F.lit(1)).alias("rows"))
            .select("feed", "visit_date", "lag_bucket_id", excluded.alias("excluded"),
                    "visits", "rows"))


def publisher_attribution_daily(offline: DataFrame, online: DataFrame,
                                publishers: DataFrame) -> DataFrame:
    """Counted visits per feed, day and stored publisher text, with its match and flag.

    Rows are summed per publisher text before the dimension lookup, so the join sees one
    row per feed, day and publisher instead of every feed row.
    """
    summed = (measured_rows(offline, online, counted_lags_only=True)
              .groupBy("feed", "visit_date", "publisher_id")
              .agg(F.sum("visit").alias("visits"), F.count(F.lit(1)).alias("rows")))
    flags = publisher_flags(publishers).withColumn("known", F.lit(True))
    joined = summed.join(flags, summed["publisher_id"] == flags["publisher_text"], "left")
    return joined.select("feed", "visit_date", "publisher_id",
                         F.coalesce("known", F.lit(False)).alias("known"),
                         "is_data_partner", "visits", "rows")


def unknown_publisher_visits(offline: DataFrame, online: DataFrame,
                             publishers: DataFrame) -> DataFrame:
    """Per feed and day, counted visits whose publisher text matches no publisher."""
    per_publisher = publisher_attribution_daily(offline, online, publishers)
    unknown = ~F.col("known")
    return (per_publisher.groupBy("feed", "visit_date")
            .agg(F.sum("visits").alias("total_visits"),
                 F.coalesce(F.sum(F.when(unknown, F.col("visits"))), F.lit(0))
                 .alias("unknown_visits"),
                 F.coalesce(F.sum(F.when(unknown, F.col("rows"))), F.lit(0))
                 .alias("unknown_rows"))
            .withColumn("unknown_share",
                        F.try_divide(F.col("unknown_visits").cast("double"),
                                     F.col("total_visits").cast("double"))))


def feed_key_coverage(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Per day, keys and visits found in both feeds or in one only; zeros when none."""
    rows = full_visits_comparison(offline, online)

    def keys(p: str):
        return F.count_if(F.col("presence") == p)

    def total(p: str, measure: str):
        return F.coalesce(F.sum(F.when(F.col("presence") == p, F.col(measure))), F.lit(0))

    return rows.groupBy("visit_date").agg(
        keys("both").alias("keys_both"),
        keys("offline_only").alias("keys_offline_only"),
        keys("online_only").alias("keys_online_only"),
        total("both", "offline_visits").alias("visits_both_offline"),
        total("both", "online_visits").alias("visits_both_online"),
        total("offline_only", "offline_visits").alias("visits_offline_only"),
        total("online_only", "online_visits").alias("visits_online_only"),
    )


__all__ = ["both_feeds", "counted_feed_rows", "exposure_type_mix", "feed_key_coverage",
           "lag_bucket_distribution", "publisher_attribution_daily", "unknown_publisher_visits"]
