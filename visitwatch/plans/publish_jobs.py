"""Scheduled publishing: daily tables caught up to their sources, and account snapshots.

The ``*_table`` functions write to a destination chosen by the caller and return a
:class:`~visitwatch.plans.refresh.RefreshResult`. The ``(spark, data_dir)`` jobs write into
a fresh folder under the cluster's shared work folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from visitwatch.operators import accounts, attribution, delivery, freshness, visits
from visitwatch.plans import refresh
from visitwatch.plans.account_jobs import (
    PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL,
    PUBLISH_ENROLLED_ACCOUNTS_SQL,
)
from visitwatch.plans.attribution_jobs import VISITS_COMPARISON_SQL
from visitwatch.plans.delivery_jobs import CAMPAIGN_DELIVERY_SQL, delivery_ready_day
from visitwatch.plans.freshness_jobs import _BDAY, STATUS_SNAPSHOT_SQL
from visitwatch.plans.tables import (
    AS_OF,
    DEFAULT_ENABLED_SINCE,
    DELIVERY_FIRST_DAY,
    ENROLLED_SINCE,
    HISTORY_FIRST_DAY,
    VISITS_FIRST_DAY,
    tables,
)
from visitwatch.plans.visit_jobs import _PAIRS, QUARANTINE_MALFORMED_VISITS_SQL
from visitwatch.session import new_run_dir
from visitwatch.sources.tables import INPUT_TABLES, TableFolder, assert_valid_inputs
from visitwatch.sources.tables import validate_input_tables as check

log = logging.getLogger(__name__)

COUNTRY_KEYS = {"us": "visits_us", "ca": "visits_ca"}

REFRESH_CAMPAIGN_DELIVERY_SQL = CAMPAIGN_DELIVERY_SQL
REFRESH_VISITS_COMPARISON_SQL = VISITS_COMPARISON_SQL
REFRESH_STATUS_SNAPSHOT_SQL = STATUS_SNAPSHOT_SQL
__all__ = ["PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL", "PUBLISH_ENROLLED_ACCOUNTS_SQL",
           "QUARANTINE_MALFORMED_VISITS_SQL"]


def _country_ready_sql(key: str) -> str:
    return f"""(SELECT max(bday) FROM (SELECT bday FROM (SELECT {_BDAY} AS bday FROM status_log
                WHERE key = '{key}' AND hour IS NOT NULL
                  AND CAST(logged_at AS DATE) > DATE '{AS_OF}' - 31)
                GROUP BY bday HAVING COUNT(*) = 24))"""


REFRESH_DAILY_TRUE_VISITS_SQL = f"""
WITH h AS (SELECT country, hour_local, COUNT(*) AS t, COUNT(*) FILTER (WHERE ap) AS a,
                  COUNT(*) FILTER (WHERE dp) AS d
           FROM {_PAIRS} p GROUP BY 1, 2),
ready AS (SELECT 'us' AS country, {_country_ready_sql("visits_us")} AS last_day
          UNION ALL SELECT 'ca', {_country_ready_sql("visits_ca")})
SELECT h.country, CAST(substr(hour_local, 1, 10) AS DATE) AS date,
       CAST(SUM(t) AS BIGINT) AS true_visit_total, CAST(SUM(a) AS BIGINT) AS true_visit_ap,
       CAST(SUM(d) AS BIGINT) AS true_visit_dp
FROM h JOIN ready r ON r.country = h.country
WHERE CAST(substr(hour_local, 1, 10) AS DATE) BETWEEN DATE '{VISITS_FIRST_DAY}' AND r.last_day
GROUP BY 1, 2"""


def _checked_tables(spark: SparkSession, data_dir: str | TableFolder,
                    *names: str) -> TableFolder:
    """The input tables, after checking the declared columns of those a job reads, so that a
    wrong input stops the job before it writes anything."""
    t = tables(spark, data_dir)
    new = [name for name in names if name not in t.checked]
    if new:
        assert_valid_inputs(check(spark, t.existing(new), new))
        t.checked.update(new)
    return t


def refresh_campaign_delivery_table(spark: SparkSession, data_dir: str, dest: str,
                                    as_of: str = AS_OF, first_day: str = DELIVERY_FIRST_DAY,
                                    since: str | None = None,
                                    delivery_rows: DataFrame | None = None,
                                    register_as: str | None = None, until: str | None = None,
                                    batch_days: int | None = 92) -> refresh.RefreshResult:
    """Catch the campaign-delivery table at ``dest`` up to the delivery feed's ready day, or to
    ``until`` if that is earlier, committing every ``batch_days`` days
    (None: every calendar month).

    ``since`` rewrites every day from it through the ready day (repairing rows that landed
    late) and leaves older days untouched. ``delivery_rows`` replaces the stored delivery
    table, e.g. with a snapshot taken earlier. ``register_as`` names the catalog table whose
    partitions follow the written days.
    """
    t = _checked_tables(spark, data_dir, "status_log", "ad_delivery", "adgroups",
                        "adgroup_budgets", "adgroup_targeting")
    source = t.ad_delivery if delivery_rows is None else delivery_rows

    def build(first: date, last: date) -> DataFrame:
        return delivery.campaign_delivery(source, t.adgroups, t.adgroup_budgets,
                                          t.adgroup_targeting, str(first), str(last))

    ready = delivery_ready_day(spark, data_dir, as_of)
    return refresh.refresh_daily_table(spark, dest, build, ready, first_day, since=since,
                                       register_as=register_as, until=until,
                                       batch_days=batch_days)


def refresh_daily_true_visits_tables(spark: SparkSession, data_dir: str, dest_root: str,
                                     as_of: str = AS_OF, first_day: str = VISITS_FIRST_DAY,
                                     register_as: str | None = None
                                     ) -> dict[str, refresh.RefreshResult]:
    """Catch one daily true-visit table per country (``dest_root/country=<c>``) up to the
    day the country's visit job logged exactly 24 rows.

    Both countries' pending days come from one scan of the sightings and one write. With
    ``register_as``, the catalog lists them as tables of that name with ``_us`` or ``_ca``.
    """
    t = _checked_tables(spark, data_dir, "status_log", "true_visits", "publishers")
    ready = (freshness.latest_complete_day(t.status_log,
                                           {c: (k,) for c, k in COUNTRY_KEYS.items()}, as_of)
             .collect())
    ready_by_country = {r["component"]: r["latest_day"] for r in ready}

    def build(ranges: dict) -> DataFrame:
        start = min(first for first, _ in ranges.values())
        end = max(last for _, last in ranges.values())
        daily = visits.daily_true_visits(t.true_visits, t.publishers, tuple(ranges),
                                         str(start), str(end))
        wanted = None
        for country, (first, last) in ranges.items():
            cond = (F.col("country") == country) & F.col("date").between(F.lit(first),
                                                                          F.lit(last))
            wanted = cond if wanted is None else wanted | cond
        return daily.where(wanted)

    return refresh.refresh_keyed_daily_tables(spark, dest_root, "country", build,
                                              ready_by_country, first_day,
                                              register_as=register_as)


def comparison_ready_day(spark: SparkSession, data_dir: str) -> date | None:
    """Newest offline visit day: the ready mark of the visits comparison."""
    offline = tables(spark, data_dir).offline_visits
    return freshness.high_water_mark(offline, "visit_date").first()["newest_day"]


def refresh_visits_comparison_table(spark: SparkSession, data_dir: str, dest: str,
                                    first_day: str = VISITS_FIRST_DAY,
                                    until: str | None = None,
                                    register_as: str | None = None) -> refresh.RefreshResult:
    """Catch the visits-comparison table at ``dest`` up to the newest offline visit day.
    ``register_as`` names the catalog table whose partitions follow the written days."""
    t = _checked_tables(spark, data_dir, "offline_visits", "online_visits", "publishers",
                        "campaigns")

    def build(first: date, last: date) -> DataFrame:
        return attribution.visits_comparison(t.offline_visits, t.online_visits, t.publishers,
                                             t.campaigns, str(first), str(last))

    return refresh.refresh_daily_table(spark, dest, build, comparison_ready_day(spark, data_dir),
                                       first_day, day_col="visit_date", until=until,
                                       register_as=register_as)


def write_status_snapshot(spark: SparkSession, data_dir: str, dest: str,
                          as_of: str = AS_OF) -> DataFrame:
    """Write the freshness report row into the run date's partition (a rerun replaces it)."""
    t = _checked_tables(spark, data_dir, "status_log", "offline_visits")
    mark = freshness.high_water_mark(t.offline_visits, "visit_date")
    row = freshness.status_snapshot(t.status_log, mark, as_of)
    refresh.write_daily_partitions(row, dest, day_col="date_latest_refresh")
    return refresh.read_daily_table(spark, dest, as_of, as_of)


def _read_written(spark: SparkSession, result: refresh.RefreshResult, schema_of: DataFrame,
                  day_col: str = "date") -> DataFrame:
    if not result.wrote:
        return schema_of.limit(0)
    return refresh.read_daily_table(spark, result.path, result.first_day, result.last_day,
                                    day_col).select(*schema_of.columns)


def repair_campaign_delivery(spark: SparkSession, data_dir: str, dest: str, since: str,
                             as_of: str = AS_OF) -> DataFrame:
    """Rewrite the campaign-delivery table at ``dest`` from ``since`` through the ready day
    with the current delivery rows, and return the whole table after the repair."""
    refresh_campaign_delivery_table(spark, data_dir, dest, as_of, since=since)
    return refresh.read_daily_table(spark, dest)


def refresh_campaign_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign-delivery table into a fresh folder and return its rows."""
    result = refresh_campaign_delivery_table(spark, data_dir,
                                             new_run_dir(spark, "campaign_delivery"))
    t = tables(spark, data_dir)
    empty = delivery.campaign_delivery(t.ad_delivery, t.adgroups, t.adgroup_budgets,
                                       t.adgroup_targeting)
    return _read_written(spark, result, empty)


def read_daily_true_visits(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the per-country daily true-visit tables under ``root``."""
    rows = refresh.read_daily_table(spark, root)
    return rows.select("country", "date", "true_visit_total", "true_visit_ap",
                       "true_visit_dp")


def refresh_daily_true_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-country daily true-visit tables and return their rows."""
    root = new_run_dir(spark, "true_visits")
    results = refresh_daily_true_visits_tables(spark, data_dir, root)
    if not any(r.wrote for r in results.values()):
        t = tables(spark, data_dir)
        return visits.daily_true_visits(t.true_visits, t.publishers).limit(0)
    return read_daily_true_visits(spark, root)


def refresh_visits_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visits-comparison table into a fresh folder and return its rows."""
    result = refresh_visits_comparison_table(spark, data_dir,
                                             new_run_dir(spark, "visits_comparison"))
    t = tables(spark, data_dir)
    empty = attribution.visits_comparison(t.offline_visits, t.online_visits, t.publishers,
                                          t.campaigns)
    return _read_written(spark, result, empty, "visit_date")


def refresh_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the freshness report for the run date and return the written row."""
    return write_status_snapshot(spark, data_dir, new_run_dir(spark, "status"))


def publish_enrolled_accounts(spark: SparkSession, data_dir: str, dest: str | None = None,
                              as_of: str = AS_OF) -> DataFrame:
    """Replace the enrolled-accounts snapshot (gzip Parquet) and return it, reporting the
    number of enrolled rollout rows (before any join) in the log."""
    t = _checked_tables(spark, data_dir, "account_rollout", "campaigns", "ad_delivery")
    rows = accounts.enrolled_accounts(t.account_rollout, t.campaigns, t.ad_delivery,
                                      ENROLLED_SINCE, as_of)
    out = refresh.publish_snapshot(rows, dest or new_run_dir(spark, "enrolled_accounts"))
    enrolled = accounts.enrolled_rows(t.account_rollout).count()
    log.info("enrolled-accounts snapshot published: %d enrolled rollout rows", enrolled)
    return out


def publish_default_enabled_accounts(spark: SparkSession, data_dir: str, dest: str | None = None,
                                     as_of: str = AS_OF) -> DataFrame:
    """Replace the default-enabled snapshot (gzip Parquet) and return it, reporting the
    number of distinct accounts in the log."""
    t = _checked_tables(spark, data_dir, "account_rollout", "campaigns")
    rows = accounts.default_enabled_accounts(t.account_rollout, t.campaigns,
                                             DEFAULT_ENABLED_SINCE, as_of)
    out = refresh.publish_snapshot(rows, dest or new_run_dir(spark, "default_enabled"))
    n = out.agg(F.count_distinct("account_id")).first()[0]
    log.info("default-enabled snapshot published: %d distinct accounts", n)
    return out


def quarantine_malformed_visits(spark: SparkSession, data_dir: str,
                                dest: str | None = None) -> DataFrame:
    """Write sightings with a malformed hour bucket to their own table and return them."""
    rows = visits.malformed_visits(_checked_tables(spark, data_dir, "true_visits").true_visits)
    path = dest or new_run_dir(spark, "quarantine")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_all(spark: SparkSession, data_dir: str, root: str, as_of: str = AS_OF,
                parallel_outputs: int = 4) -> DataFrame:
    """Refresh all seven outputs under ``root`` in one application and report each one.

    Inputs are validated first, so a missing or mistyped column stops the run before any
    write. No output feeds another, so up to ``parallel_outputs`` of them are submitted
    concurrently and share the cluster. Returns one row per output: its path, the days
    written (NULL when up to date or not ready) and its row count after the run.
    """
    data_dir = _checked_tables(spark, data_dir, *INPUT_TABLES)
    run_day = date.fromisoformat(as_of)

    def delivery_output():
        r = refresh_campaign_delivery_table(spark, data_dir, f"{root}/campaign_delivery",
                                            as_of)
        return [("campaign_delivery", r.path, r.first_day, r.last_day)]

    def status_output():
        write_status_snapshot(spark, data_dir, f"{root}/status", as_of)
        return [("status", f"{root}/status", run_day, run_day)]

    def comparison_output():
        r = refresh_visits_comparison_table(spark, data_dir, f"{root}/visits_comparison")
        return [("visits_comparison", r.path, r.first_day, r.last_day)]

    def visits_output():
        results = refresh_daily_true_visits_tables(spark, data_dir, f"{root}/true_visits",
                                                   as_of)
        return [(f"true_visits_{c}", r.path, r.first_day, r.last_day)
                for c, r in results.items()]

    def enrolled_output():
        publish_enrolled_accounts(spark, data_dir, f"{root}/enrolled_accounts", as_of)
        return [("enrolled_accounts", f"{root}/enrolled_accounts", None, None)]

    def default_output():
        publish_default_enabled_accounts(spark, data_dir, f"{root}/default_enabled_accounts",
                                         as_of)
        return [("default_enabled_accounts", f"{root}/default_enabled_accounts", None, None)]

    steps = [delivery_output, status_output, comparison_output, visits_output,
             enrolled_output, default_output]
    with ThreadPoolExecutor(max_workers=max(1, parallel_outputs)) as pool:
        report = [row for rows in pool.map(lambda step: step(), steps) for row in rows]
    summary = spark.createDataFrame(report, "output string, path string, first_day date, "
                                            "last_day date")
    counts = spark.createDataFrame([], "output string, rows long")
    for output, path, _, _ in report:
        try:
            data = spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in refresh.NO_DATA:
                raise
            continue
        counts = counts.unionByName(data.select(F.lit(output).alias("output")).groupBy("output")
                                    .agg(F.count("*").alias("rows")))
    # counts holds one row per output.
    return (summary.join(F.broadcast(counts), "output", "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0))))


def publish_to_catalog(spark: SparkSession, source: str | TableFolder, root: str, database: str,
                       as_of: str = AS_OF) -> DataFrame:
    """Catch the four daily tables under ``root`` up to their sources and list them in the catalog
    ``database`` as ``campaign_delivery``, ``visits_comparison``, ``true_visits_us`` and
    ``true_visits_ca``.

    Returns every listed partition with its number of rows. Partitions that an earlier run wrote
    but did not register appear too, even if this run writes nothing.
    """
    refresh_campaign_delivery_table(spark, source, f"{root}/campaign_delivery", as_of,
                                    register_as=f"{database}.campaign_delivery")
    refresh_visits_comparison_table(spark, source, f"{root}/visits_comparison",
                                    register_as=f"{database}.visits_comparison")
    refresh_daily_true_visits_tables(spark, source, f"{root}/true_visits", as_of,
                                     register_as=f"{database}.true_visits")
    names = spark.createDataFrame([], "table_name string, y string, m string, d string, rows long")
    for table in ("campaign_delivery", "visits_comparison", "true_visits_us", "true_visits_ca"):
        if spark.catalog.tableExists(f"{database}.{table}"):
            names = names.unionByName(refresh.listed_partitions(spark, f"{database}.{table}"))
    return names


def catch_up_delivery_history(spark: SparkSession, data_dir: str | TableFolder, dest: str,
                              first_day: str = HISTORY_FIRST_DAY, as_of: str = AS_OF,
                              until: str | None = None) -> DataFrame:
    """Build the campaign-delivery table month by month from ``first_day``, keeping every month
    that an earlier, stopped run finished.

    Returns per calendar month the number of the run that finished it, its days with rows, its
    rows and its impressions.
    """
    refresh_campaign_delivery_table(spark, data_dir, dest, as_of, first_day, until=until,
                                    batch_days=None)
    month = F.trunc("date", "month").alias("month")
    # At most one row per day.
    runs = refresh.committing_runs(spark, dest).withColumnRenamed("day", "date")
    days = refresh.read_daily_table(spark, dest).groupBy("date").agg(
        F.count("*").alias("rows"), F.sum("impressions").alias("impressions"))
    return days.join(runs, "date").groupBy(month).agg(
        F.max("run").alias("run"), F.count("*").alias("days"), F.sum("rows").alias("rows"),
        F.sum("impressions").alias("impressions"))


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run refreshing all seven outputs into a fresh folder; one report row per output."""
    return refresh_all(spark, data_dir, new_run_dir(spark, "all_outputs"))

