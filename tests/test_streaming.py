"""Streaming jobs: files landing in two steps give the batch result, and a restart from the
saved progress neither loses nor double counts rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import publishers, table, ts
from tests.compare import assert_same
from visitwatch.plans import stream_jobs
from visitwatch.plans.tables import tables
from visitwatch.streaming import streams


def _landing(spark, sf_dir, name, split_col):
    """A landing folder where the table arrives as two files, older rows first."""
    folder = tempfile.mkdtemp(prefix=f"visitwatch-landing-{name}-")
    df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
    cut = df.select(F.percentile_approx(split_col, 0.5)).first()[0]
    early, late = df.where(F.col(split_col) <= cut), df.where(F.col(split_col) > cut)
    return folder, early, late


def _land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{part}")


def test_delivery_stream_restarts_without_double_counting(spark, sf_dir):
    folder, early, late = _landing(spark, sf_dir, "ad_delivery", "loaded_at")
    run = tempfile.mkdtemp(prefix="visitwatch-stream-")
    src = f"{folder}/files"
    os.makedirs(src)
    _land(early, folder, "files/part1")
    source = streams.table_stream(spark, f"{src}/*", "ad_delivery")
    streams.run_campaign_impressions(source, f"{run}/out", f"{run}/ck")
    _land(late, folder, "files/part2")
    streams.run_campaign_impressions(streams.table_stream(spark, f"{src}/*", "ad_delivery"),
                                     f"{run}/out", f"{run}/ck")
    streams.run_campaign_impressions(streams.table_stream(spark, f"{src}/*", "ad_delivery"),
                                     f"{run}/out", f"{run}/ck")
    assert_same(streams.read_campaign_impressions(spark, f"{run}/out"), sf_dir,
                stream_jobs.STREAMING_CAMPAIGN_IMPRESSIONS_SQL)


def test_freshness_stream_keeps_state_across_restart(spark, sf_dir):
    folder, early, late = _landing(spark, sf_dir, "status_log", "logged_at")
    run = tempfile.mkdtemp(prefix="visitwatch-stream-")
    src = f"{folder}/files"
    os.makedirs(src)
    _land(early, folder, "files/part1")
    streams.run_component_freshness(streams.table_stream(spark, f"{src}/*", "status_log"),
                                    f"{run}/out", f"{run}/ck")
    _land(late, folder, "files/part2")
    streams.run_component_freshness(streams.table_stream(spark, f"{src}/*", "status_log"),
                                    f"{run}/out", f"{run}/ck")
    assert_same(streams.read_component_freshness(spark, f"{run}/out"), sf_dir,
                stream_jobs.STREAMING_COMPONENT_FRESHNESS_SQL)


def test_hourly_stream_emits_each_hour_once(spark, sf_dir):
    folder, early, late = _landing(spark, sf_dir, "true_visits", "received_at")
    run = tempfile.mkdtemp(prefix="visitwatch-stream-")
    src = f"{folder}/files"
    os.makedirs(src)
    known = tables(spark, sf_dir).publishers
    _land(early, folder, "files/part1")
    live = streams.on_time_sightings(streams.table_stream(spark, f"{src}/*", "true_visits"),
                                     known)
    streams.run_hourly_true_visits(live, f"{run}/out", f"{run}/ck")
    _land(late, folder, "files/part2")
    live = streams.on_time_sightings(streams.table_stream(spark, f"{src}/*", "true_visits"),
                                     known)
    open_from = streams.run_hourly_true_visits(live, f"{run}/out", f"{run}/ck")
    emitted = spark.read.parquet(f"{run}/out")
    assert emitted.count() > 0 and open_from is not None
    assert emitted.where(F.col("hour_local") > open_from).count() == 0
    finished = streams.on_time_sightings(spark.read.parquet(f"{src}/*"), known)
    streams.drain_hourly_true_visits(finished, f"{run}/out", open_from)
    out = streams.read_hourly_true_visits(spark, f"{run}/out")
    assert out.groupBy("country", "hour_local").count().where("count > 1").count() == 0
    assert_same(out, sf_dir, stream_jobs.STREAMING_HOURLY_TRUE_VISITS_SQL)


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="visitwatch-parts-")
    rows = spark.read.parquet(f"{small_dir}/ad_delivery.parquet")
    rows.repartition(3).write.parquet(f"{folder}/ad_delivery.parquet")
    got, expected = (stream_jobs.streaming_campaign_impressions(spark, d).collect()
                     for d in (folder, small_dir))
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_a_stream_resumed_after_a_drain_shows_no_hour_twice(spark):
    folder, run = (tempfile.mkdtemp(prefix="visitwatch-resume-") for _ in range(2))
    known = publishers(spark)

    def arrive(part, *hours):
        table(spark, "true_visits", [
            {"uid": "u1", "poi_hash": "p1", "pub_id": [1], "hour_local": h, "country": "us",
             "is_employee": 0, "is_open": 1, "proximity_mode": "in_store",
             "received_at": ts(f"{h}:30:00")} for h in hours]).write.parquet(f"{folder}/{part}")
        live = streams.on_time_sightings(
            streams.table_stream(spark, f"{folder}/*", "true_visits"), known)
        return streams.run_hourly_true_visits(live, f"{run}/out", f"{run}/ck")

    def drain(open_from):
        finished = streams.on_time_sightings(spark.read.parquet(f"{folder}/*"), known)
        streams.drain_hourly_true_visits(finished, f"{run}/out", open_from)

    def hours():
        return sorted(r["hour_local"] for r in
                      streams.read_hourly_true_visits(spark, f"{run}/out").collect())

    drain(arrive("part1", "2024-03-01 10", "2024-03-01 11"))
    assert hours() == ["2024-03-01 10", "2024-03-01 11"]
    open_from = arrive("part2", "2024-03-10 10")
    assert spark.read.parquet(f"{run}/out").count() == 4  # drained, then emitted by the stream
    assert hours() == ["2024-03-01 10", "2024-03-01 11"]
    drain(open_from)
    assert hours() == ["2024-03-01 10", "2024-03-01 11", "2024-03-10 10"]
