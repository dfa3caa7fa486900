"""Streaming jobs: running delivery and attribution totals, job freshness, hourly visits.

Sources are folders where files of a table land over time (``table_stream``). Every job
keeps its progress and operator state in a checkpoint folder, so a restart resumes where it
stopped: rows already counted are not counted again and state is not lost.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from visitwatch.functions import (
    MEASURED_EXPOSURE,
    business_day,
    hour_bucket_start,
    is_counted_lag,
)
from visitwatch.operators.attribution import publisher_flags
from visitwatch.operators.visits import COUNTRIES, kept_visits
from visitwatch.sources.tables import schema_of
from visitwatch.streaming.compaction import compacting_sink
from visitwatch.streaming.sinks import changes_sink, latest_values, run_until_caught_up


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder`` (oldest first)."""
    reader = spark.readStream.schema(schema_of(name)).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


# --- running delivery totals -------------------------------------------------------------

IMPRESSION_KEYS = ["campaign_id", "date"]
IMPRESSION_VALUES = ["impressions", "clicks"]


def campaign_impressions_stream(delivery: DataFrame) -> DataFrame:
    """Running positive impressions and clicks per campaign and day (``update`` mode).

    Every row counts however late it lands; the state holds one running total per
    campaign and day.
    """
    return (delivery.where(F.col("ad_impression") > 0).groupBy(*IMPRESSION_KEYS)
            .agg(F.sum("ad_impression").alias("impressions"), F.sum("ad_click").alias("clicks")))


def run_campaign_impressions(delivery: DataFrame, sink: str, checkpoint: str) -> None:
    """Process all available delivery files into the changes table at ``sink``."""
    writer = (campaign_impressions_stream(delivery).writeStream.outputMode("update")
              .foreachBatch(changes_sink(sink)).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def run_compacted_impressions(delivery: DataFrame, path: str, checkpoint: str,
                              merge_every: int = 1) -> None:
    """Process all available delivery files into running totals at ``path`` that are merged into a
    base table after every ``merge_every`` batches (see ``compaction``)."""
    writer = (campaign_impressions_stream(delivery).writeStream.outputMode("update")
              .foreachBatch(compacting_sink(path, IMPRESSION_KEYS, merge_every))
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def read_campaign_impressions(spark: SparkSession, sink: str) -> DataFrame:
    return latest_values(spark, sink, IMPRESSION_KEYS, IMPRESSION_VALUES)


# --- running offline attribution totals --------------------------------------------------

OFFLINE_KEYS = ["visit_date", "campaign_id"]
OFFLINE_VALUES = ["visits", "visit_ap", "visit_dp"]


def offline_visit_totals_stream(offline: DataFrame, publishers: DataFrame) -> DataFrame:
    """Running counted offline visits per day and campaign with the partner split.

    Publishers are a static table joined to every micro-batch.
    """
    rows = offline.where((F.col("exposure_type") == MEASURED_EXPOSURE["offline"])
                         & is_counted_lag())
    flags = publisher_flags(publishers)
    joined = rows.join(flags, rows["publisher_id"] == flags["publisher_text"], "left")
    flag = F.col("is_data_partner")
    return joined.groupBy(*OFFLINE_KEYS).agg(
        F.sum("visit").alias("visits"),
        F.sum(F.when(flag == 0, F.col("visit"))).alias("visit_ap"),
        F.sum(F.when(flag == 1, F.col("visit"))).alias("visit_dp"))


def run_offline_visit_totals(offline: DataFrame, publishers: DataFrame, sink: str,
                             checkpoint: str) -> None:
    writer = (offline_visit_totals_stream(offline, publishers).writeStream
              .outputMode("update").foreachBatch(changes_sink(sink))
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def read_offline_visit_totals(spark: SparkSession, sink: str) -> DataFrame:
    return latest_values(spark, sink, OFFLINE_KEYS, OFFLINE_VALUES)


# --- job freshness -----------------------------------------------------------------------

HOUR_KEYS = ["key", "day", "hour"]


def first_logged_stream(log: DataFrame) -> DataFrame:
    """Earliest write time of every job key and business hour (``update`` mode).

    The state holds one timestamp per key, day and hour: 24 per key and day.
    """
    rows = (log.withColumn("day", business_day())
            .where(F.col("day").isNotNull() & F.col("hour").between(0, 23)))
    return rows.groupBy(*HOUR_KEYS).agg(F.min("logged_at").alias("first_logged_at"))


def run_component_freshness(log: DataFrame, sink: str, checkpoint: str) -> None:
    writer = (first_logged_stream(log).writeStream.outputMode("update")
              .foreachBatch(changes_sink(sink)).option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def read_component_freshness(spark: SparkSession, sink: str) -> DataFrame:
    """Per key, the newest day whose 24 hours are all logged and when it completed."""
    hours = latest_values(spark, sink, HOUR_KEYS, ["first_logged_at"])
    days = (hours.groupBy("key", "day")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.max("first_logged_at").alias("completed_at"))
            .where(F.col("hours") == 24))
    newest = F.max(F.struct("day", "completed_at")).alias("m")
    return days.groupBy("key").agg(newest).select(
        "key", F.col("m.day").alias("latest_day"), F.col("m.completed_at").alias("completed_at"))


# --- hourly true visits with a lateness allowance ----------------------------------------

LATENESS_HOURS = 48
# Extra watermark room for sightings stamped slightly before their hour began.
CLOCK_SKEW_HOURS = 1


def on_time_sightings(true_visits: DataFrame, publishers: DataFrame,
                      countries=COUNTRIES, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Kept sightings received within the allowance after their hour, one row per known
    publisher, with the hour's start as event time."""
    start = hour_bucket_start("hour_local")
    allowed = start + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    # Watermarks need a zoned timestamp; the hour text stays the grouping key, so the
    # session time zone never changes which hour a sighting belongs to.
    kept = (kept_visits(true_visits, countries).where(F.col("received_at") <= allowed)
            .withColumn("event_ts", start.cast("timestamp")))
    exploded = kept.select("event_ts", "country", "hour_local", "uid", "poi_hash",
                           F.explode(F.array_distinct("pub_id")).alias("publisher_id"))
    return exploded.join(publishers.select("publisher_id", "is_data_partner"), "publisher_id")


def hourly_true_visits_stream(sightings: DataFrame,
                              lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Hourly distinct pairs and partner splits, each hour emitted once (``append`` mode).

    Two chained event-time aggregations share one watermark on the hour's start: pairs per
    hour, then pairs counted per hour. An hour is final once the watermark passes its end,
    which happens only after its lateness allowance.
    """
    delay = f"{lateness_hours + 1 + CLOCK_SKEW_HOURS} hours"
    flag = F.col("is_data_partner")
    pairs = (sightings.withWatermark("event_ts", delay)
             .groupBy(F.window("event_ts", "1 hour"), "country", "hour_local", "uid", "poi_hash")
             .agg(F.max((flag == 0).cast("int")).alias("has_ap"),
                  F.max((flag == 1).cast("int")).alias("has_dp")))
    return (pairs.groupBy(F.window(F.window_time("window"), "1 hour"), "country", "hour_local")
            .agg(F.count(F.lit(1)).alias("true_visit_total"),
                 F.count_if(F.col("has_ap") == 1).alias("true_visit_ap"),
                 F.count_if(F.col("has_dp") == 1).alias("true_visit_dp"))
            .drop("window"))


def run_hourly_true_visits(sightings: DataFrame, sink: str, checkpoint: str) -> str | None:
    """Process all available sightings; return the first hour that may still be open
    (``YYYY-MM-DD HH`` on the session clock), or None before any watermark exists."""
    writer = (hourly_true_visits_stream(sightings).writeStream.outputMode("append")
              .foreachBatch(changes_sink(sink)).option("checkpointLocation", checkpoint))
    query = run_until_caught_up(writer)
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark or mark.startswith("1970-01-01"):
        return None
    zone = ZoneInfo(sightings.sparkSession.conf.get("spark.sql.session.timeZone"))
    instant = datetime.fromisoformat(mark.replace("Z", "+00:00"))
    # Windows ending after the watermark are open; they start at most an hour before it.
    return (instant.astimezone(zone) - timedelta(hours=1)).strftime("%Y-%m-%d %H")


def drain_hourly_true_visits(sightings: DataFrame, sink: str,
                             open_from: str | None = None) -> None:
    """Close every hour still open once a bounded input has fully arrived.

    Spark advances a watermark only with new data, so at the end of a finished input the
    last hours stay open. This computes exactly those hours (not yet in the sink) from the
    same on-time rows and writes them once, as the final batch ``-1``. ``open_from`` (from
    :func:`run_hourly_true_visits`) limits the pass to the open tail of the input.
    """
    spark = sightings.sparkSession
    if open_from is not None:
        sightings = sightings.where(F.col("hour_local") >= open_from)
    flag = F.col("is_data_partner")
    pairs = (sightings.groupBy("country", "hour_local", "uid", "poi_hash")
             .agg(F.bool_or(flag == 0).alias("ap"), F.bool_or(flag == 1).alias("dp")))
    hourly = pairs.groupBy("country", "hour_local").agg(
        F.count(F.lit(1)).alias("true_visit_total"),
        F.count_if(F.col("ap")).alias("true_visit_ap"),
        F.count_if(F.col("dp")).alias("true_visit_dp"))
    try:
        emitted = (spark.read.parquet(sink).where(F.col("batch_id") >= 0)
                   .select("country", "hour_local"))
        if open_from is not None:
            emitted = emitted.where(F.col("hour_local") >= open_from)
        # One row per country and hour of the calendar at most (of the open tail, when known).
        hourly = hourly.join(F.broadcast(emitted), ["country", "hour_local"], "left_anti")
    except AnalysisException:
        pass  # nothing emitted yet: every hour is still open
    changes_sink(sink)(hourly, -1)


def read_hourly_true_visits(spark: SparkSession, sink: str) -> DataFrame:
    """One row per country and hour. A stream resumed after a drain emits the drained hours
    itself once they close; its rows then replace those of the drain (batch ``-1``)."""
    return latest_values(spark, sink, ["country", "hour_local"],
                         ["true_visit_total", "true_visit_ap", "true_visit_dp"])
