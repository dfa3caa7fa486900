"""Publishing: catch-up, no-op rerun, empty days, untouched older days, repair, restart,
snapshot replacement and validation before any write."""

from __future__ import annotations

import os
import tempfile
from datetime import date, timedelta

import pytest

from tests.builders import d
from tests.compare import normalise
from tests.conftest import data_root
from visitwatch.plans import freshness_jobs, publish_jobs
from visitwatch.sources import TableFolder


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"visitwatch-{prefix}-")


def _builder(spark, calls):
    """Rows on every day of the range except 03-07, with one value per day."""
    def build(first: date, last: date):
        calls.append((first, last))
        days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
        rows = [(x, x.day) for x in days if x != d("2024-03-07")]
        return spark.createDataFrame(rows, "date date, value int")
    return build


def test_status_snapshot_rerun_replaces_its_partition(spark, small_dir):
    dest = f"{_fresh('status')}/status"
    publish_jobs.write_status_snapshot(spark, small_dir, dest)
    out = publish_jobs.write_status_snapshot(spark, small_dir, dest)
    assert out.count() == 1
    assert os.path.isdir(f"{dest}/y=2025/m=01/d=01")


def test_refresh_all_stops_before_writing_when_a_column_is_missing(spark, small_dir):
    broken = _fresh("broken")
    for name in os.listdir(small_dir):
        if not name.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(small_dir, name))
        if name == "campaigns.parquet":
            df = df.drop("tenant_name")
        df.write.parquet(os.path.join(broken, name))
    root = f"{_fresh('all')}/out"
    with pytest.raises(ValueError, match="campaigns.tenant_name"):
        publish_jobs.refresh_all(spark, broken, root)
    assert not os.path.exists(root)


def test_refresh_all_writes_seven_outputs_and_rerun_writes_nothing(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    root = f"{_fresh('all')}/out"
    report = {r["output"]: r for r in publish_jobs.refresh_all(spark, data_dir, root).collect()}
    assert len(report) == 7
    again = {r["output"]: r for r in publish_jobs.refresh_all(spark, data_dir, root).collect()}
    for name in ("campaign_delivery", "visits_comparison", "true_visits_us", "true_visits_ca"):
        assert again[name]["first_day"] is None
        assert again[name]["rows"] == report[name]["rows"]


def test_orc_and_catalog_sources_read_like_parquet(spark, small_dir):
    from visitwatch.sources import read_table
    folder = _fresh("orc")
    spark.read.parquet(os.path.join(small_dir, "publishers.parquet")).write.orc(
        os.path.join(folder, "publishers.orc"))
    orc = read_table(spark, folder, "publishers", fmt="orc")
    parquet = read_table(spark, small_dir, "publishers")
    assert orc.exceptAll(parquet).count() == 0 and orc.count() == parquet.count()
    parquet.createOrReplaceTempView("publishers_view")
    assert read_table(spark, "", "publishers_view", fmt="catalog").count() == parquet.count()


def test_delivery_is_published_from_and_to_the_catalog(spark, small_dir, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS feeds")
    names = ("status_log", "ad_delivery", "adgroups", "adgroup_budgets", "adgroup_targeting")
    for name in names:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.mode("overwrite").saveAsTable(
            f"feeds.{name}")
    catalog = TableFolder(spark, "feeds", "catalog")
    publish_jobs.refresh_campaign_delivery_table(spark, catalog, f"{tmp_path}/delivery",
                                                 register_as="feeds.campaign_delivery")
    expected = publish_jobs.refresh_campaign_delivery(spark, small_dir)
    assert spark.table("feeds.campaign_delivery").count() == expected.count() > 0
    assert (sorted(map(tuple, freshness_jobs.last_reported_day(spark, catalog).collect()))
            == sorted(map(tuple, freshness_jobs.last_reported_day(spark, small_dir).collect())))


def test_a_wrong_input_column_stops_a_job_before_it_writes(spark, small_dir, tmp_path):
    rollout = spark.read.parquet(f"{small_dir}/account_rollout.parquet").drop("rollout_date")
    source = TableFolder(spark, small_dir, frames={"account_rollout": rollout})
    with pytest.raises(ValueError, match="account_rollout.rollout_date"):
        publish_jobs.publish_default_enabled_accounts(spark, source, f"{tmp_path}/accounts")
    assert not (tmp_path / "accounts").exists()


def test_refresh_all_reports_outputs_that_are_not_ready(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/status_log.parquet")
    source = TableFolder(spark, small_dir, frames={
        "status_log": log.where("key not in ('visits_ca', 'delivery_summary')")})
    for _ in range(2):
        report = {r["output"]: r
                  for r in publish_jobs.refresh_all(spark, source, f"{tmp_path}/out").collect()}
        assert len(report) == 7
        for name in ("true_visits_ca", "campaign_delivery"):
            assert (report[name]["first_day"], report[name]["rows"]) == (None, 0)
        assert report["true_visits_us"]["rows"] > 0
    publish_jobs.refresh_all(spark, small_dir, f"{tmp_path}/out")
    expected = publish_jobs.refresh_daily_true_visits(spark, small_dir)
    got = publish_jobs.read_daily_true_visits(spark, f"{tmp_path}/out/true_visits")
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, expected.collect()))
