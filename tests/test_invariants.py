"""Laws that hold between jobs, and plans that keep the work on the JVM and near the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tests.builders import d
from visitwatch.operators import visits
from visitwatch.plans import account_jobs, attribution_jobs, visit_jobs
from visitwatch.plans.tables import tables


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_partner_splits_never_exceed_total(spark, sf_dir):
    df = visit_jobs.hourly_true_visits(spark, sf_dir)
    assert df.where((F.col("true_visit_ap") > F.col("true_visit_total"))
                    | (F.col("true_visit_dp") > F.col("true_visit_total"))).count() == 0


def test_daily_equals_sum_of_hourly(spark, sf_dir):
    hourly = (visit_jobs.hourly_true_visits(spark, sf_dir)
              .groupBy("country", F.substring("hour_local", 1, 10).cast("date").alias("date"))
              .agg(F.sum("true_visit_total").alias("t")))
    daily = visit_jobs.daily_true_visits(spark, sf_dir).select("country", "date",
                                                               F.col("true_visit_total")
                                                               .alias("t"))
    assert hourly.exceptAll(daily).count() == 0 and daily.exceptAll(hourly).count() == 0


def test_range_run_equals_union_of_single_days(spark, sf_dir):
    t = tables(spark, sf_dir)
    whole = visits.daily_true_visits(t.true_visits, t.publishers, start="2024-10-01",
                                     end="2024-10-03")
    parts = [visits.daily_true_visits(t.true_visits, t.publishers, start=f"2024-10-0{i}",
                                      end=f"2024-10-0{i}") for i in (1, 2, 3)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert whole.exceptAll(union).count() == 0 and union.exceptAll(whole).count() == 0


def test_cohorts_are_disjoint_and_add_up_to_trend(spark, sf_dir):
    enrolled = account_jobs.enrolled_accounts(spark, sf_dir).select("account_id")
    default = account_jobs.default_enabled_accounts(spark, sf_dir).select("account_id")
    assert enrolled.intersect(default).count() == 0
    cohorts = (account_jobs.cohort_visit_comparison(spark, sf_dir).groupBy("visit_date")
               .agg(F.sum("offline_visits").alias("o"), F.sum("online_visits").alias("n")))
    trend = attribution_jobs.visit_trend(spark, sf_dir).select(
        "visit_date", F.col("offline_visits").alias("o"), F.col("online_visits").alias("n"))
    assert cohorts.exceptAll(trend).count() == 0 and trend.exceptAll(cohorts).count() == 0


def test_repartitioning_changes_nothing(spark, sf_dir):
    t = tables(spark, sf_dir)
    a = visits.hourly_true_visits(t.true_visits, t.publishers)
    b = visits.hourly_true_visits(t.true_visits.repartition(13, "uid"), t.publishers)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(visit_jobs.hourly_true_visits(spark, sf_dir))
    assert "PushedFilters" in plan and "EqualTo(is_employee,0)" in plan
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_udfs_in_the_reports(spark, sf_dir):
    jobs = [visit_jobs.hourly_true_visits, visit_jobs.top_places_daily,
            attribution_jobs.visit_trend, account_jobs.adoption_rate,
            visit_jobs.approx_hourly_true_visits]
    for job in jobs:
        plan = _plan(job(spark, sf_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_places_limit_runs_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in _plan(visit_jobs.top_places_daily(spark, sf_dir))


def test_visit_spikes_flags_against_preceding_week(spark):
    rows = [(1, "2024-03-01", 10), (1, "2024-03-03", 10), (1, "2024-03-04", 21),
            (1, "2024-03-20", 100)]
    from visitwatch.operators import metrics
    comparison = spark.createDataFrame(
        [(day, t, v, None) for t, day, v in rows],
        "visit_date string, tenant_id bigint, offline_visits bigint, online_visits bigint")
    got = {r["visit_date"]: (r["baseline"], r["is_spike"])
           for r in metrics.visit_spikes(comparison).collect()}
    assert got[d("2024-03-01")] == (None, False)
    assert got[d("2024-03-04")] == (10.0, True)
    assert got[d("2024-03-20")] == (None, False)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_dir):
    from tests.compare import assert_same
    from visitwatch.plans import stream_jobs
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(visit_jobs.late_sighting_share(spark, sf_dir), sf_dir,
                    visit_jobs.LATE_SIGHTING_SHARE_SQL)
        assert_same(stream_jobs.streaming_hourly_true_visits(spark, sf_dir), sf_dir,
                    stream_jobs.STREAMING_HOURLY_TRUE_VISITS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
