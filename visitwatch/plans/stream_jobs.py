"""Streaming jobs run over a folder of tables until caught up, returning their results.

Each job streams one table's files from ``data_dir``, keeps its checkpoint and output in a
fresh folder under the shared work folder, and returns the current result. The ``*_SQL``
constants state the final results in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitwatch.plans.freshness_jobs import _BDAY
from visitwatch.plans.tables import tables
from visitwatch.plans.visit_jobs import _EXPLODED
from visitwatch.session import new_run_dir
from visitwatch.streaming import streams

_COUNTED = "lag_bucket_id IS NOT NULL AND lag_bucket_id NOT IN ('-1', '7', '8')"

STREAMING_CAMPAIGN_IMPRESSIONS_SQL = """
SELECT campaign_id, date, CAST(SUM(ad_impression) AS BIGINT) AS impressions,
       CAST(SUM(ad_click) AS BIGINT) AS clicks
FROM ad_delivery WHERE ad_impression > 0 GROUP BY 1, 2"""

STREAMING_OFFLINE_VISIT_TOTALS_SQL = f"""
SELECT f.visit_date, f.campaign_id, CAST(SUM(f.visit) AS BIGINT) AS visits,
       CAST(SUM(CASE WHEN p.is_data_partner = 0 THEN f.visit END) AS BIGINT) AS visit_ap,
       CAST(SUM(CASE WHEN p.is_data_partner = 1 THEN f.visit END) AS BIGINT) AS visit_dp
FROM offline_visits f LEFT JOIN publishers p ON f.publisher_id = CAST(p.publisher_id AS VARCHAR)
WHERE f.exposure_type = 'AD_IMPRESSION' AND {_COUNTED}
GROUP BY 1, 2"""

STREAMING_COMPONENT_FRESHNESS_SQL = f"""
WITH h AS (SELECT key, {_BDAY} AS day, hour, min(logged_at) AS first FROM status_log
           WHERE {_BDAY} IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY 1, 2, 3),
d AS (SELECT key, day, max(first) AS completed_at FROM h GROUP BY 1, 2 HAVING COUNT(*) = 24)
SELECT key, max(day) AS latest_day, arg_max(completed_at, day) AS completed_at
FROM d GROUP BY key"""

STREAMING_HOURLY_TRUE_VISITS_SQL = f"""
WITH e AS (SELECT * FROM {_EXPLODED}
           WHERE received_at <= strptime(hour_local, '%Y-%m-%d %H') + INTERVAL 49 HOUR),
pairs AS (SELECT e.country, e.hour_local, e.uid, e.poi_hash,
                 bool_or(p.is_data_partner = 0) AS ap, bool_or(p.is_data_partner = 1) AS dp
          FROM e JOIN publishers p ON e.publisher_id = p.publisher_id GROUP BY 1, 2, 3, 4)
SELECT country, hour_local, CAST(COUNT(*) AS BIGINT) AS true_visit_total,
       CAST(COUNT(*) FILTER (WHERE ap) AS BIGINT) AS true_visit_ap,
       CAST(COUNT(*) FILTER (WHERE dp) AS BIGINT) AS true_visit_dp
FROM pairs GROUP BY 1, 2"""


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # A pattern matches the table both as one file and as a folder of part files.
    return streams.table_stream(spark, f"{data_dir}/{name}.parque[t]", name)


def streaming_campaign_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running impressions and clicks per campaign and day from the delivery stream."""
    run = new_run_dir(spark, "stream_impressions")
    streams.run_campaign_impressions(_stream(spark, data_dir, "ad_delivery"), f"{run}/out",
                                     f"{run}/checkpoint")
    return streams.read_campaign_impressions(spark, f"{run}/out")


def streaming_offline_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running offline visits per day and campaign, with the partner split."""
    run = new_run_dir(spark, "stream_offline")
    streams.run_offline_visit_totals(_stream(spark, data_dir, "offline_visits"),
                                     tables(spark, data_dir).publishers, f"{run}/out",
                                     f"{run}/checkpoint")
    return streams.read_offline_visit_totals(spark, f"{run}/out")


def streaming_component_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job key, the newest fully logged day and when it completed, from the log stream."""
    run = new_run_dir(spark, "stream_freshness")
    streams.run_component_freshness(_stream(spark, data_dir, "status_log"), f"{run}/out",
                                    f"{run}/checkpoint")
    return streams.read_component_freshness(spark, f"{run}/out")


def streaming_hourly_true_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly true visits from the sighting stream, each hour emitted once after 48 hours.

    The input here is a finished table, so the hours still open at its end are closed by a
    final drain.
    """
    run = new_run_dir(spark, "stream_true_visits")
    publishers = tables(spark, data_dir).publishers
    live = streams.on_time_sightings(_stream(spark, data_dir, "true_visits"), publishers)
    open_from = streams.run_hourly_true_visits(live, f"{run}/out", f"{run}/checkpoint")
    finished = streams.on_time_sightings(tables(spark, data_dir).true_visits, publishers)
    streams.drain_hourly_true_visits(finished, f"{run}/out", open_from)
    return streams.read_hourly_true_visits(spark, f"{run}/out")
