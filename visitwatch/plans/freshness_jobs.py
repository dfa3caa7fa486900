"""Jobs over the hourly completion log: freshness probes, the status report and log audits.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwatch.operators import freshness
from visitwatch.operators.freshness import COMPONENTS, JOB_KEYS
from visitwatch.plans.refresh import pending_days as explode_pending
from visitwatch.plans.tables import AS_OF, VISITS_FIRST_DAY, VISITS_LAST_DAY, tables

# Evaluation days replayed by the freshness history, and its components.
HISTORY_FIRST_EVAL = "2024-10-15"
HISTORY_LAST_EVAL = "2025-01-01"
HISTORY_COMPONENTS = {"visits_us": ("visits_us",), "visits_ca": ("visits_ca",),
                      "location": ("location",)}

# Published marks of the daily outputs used by the pending-days report.
PUBLISHED_MARKS = {"campaign_delivery": "2024-12-20", "true_visits_us": "2024-12-25",
                   "true_visits_ca": "2024-12-31", "visits_comparison": "2024-09-30"}

_BDAY = ("try_cast(CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' "
         "|| CAST(day AS VARCHAR) AS DATE)")


def _values(pairs) -> str:
    return ", ".join(f"('{a}', '{b}')" for a, b in pairs)


_COMP = (f"(SELECT * FROM (VALUES {_values((c, k) for c, ks in COMPONENTS.items() for k in ks)})"
         " t(component, key))")
_LOG = f"""(SELECT l.*, c.component, {_BDAY} AS bday
            FROM status_log l JOIN {_COMP} c ON l.key = c.key)"""
_NAMES = f"(SELECT DISTINCT component FROM {_COMP})"
_FLOOR = f"DATE '{AS_OF}' - 31"

LATEST_COMPLETE_DAY_SQL = f"""
WITH d AS (SELECT component, bday FROM {_LOG}
           WHERE hour IS NOT NULL AND CAST(logged_at AS DATE) > {_FLOOR}
           GROUP BY 1, 2 HAVING COUNT(*) = 24)
SELECT n.component, max(d.bday) AS latest_day FROM {_NAMES} n LEFT JOIN d USING (component)
GROUP BY n.component"""

LATEST_LOGGED_DAY_SQL = f"""
WITH d AS (SELECT component, bday FROM {_LOG} WHERE bday > {_FLOOR})
SELECT n.component, max(d.bday) AS latest_day FROM {_NAMES} n LEFT JOIN d USING (component)
GROUP BY n.component"""

LATEST_QUORUM_DAY_SQL = f"""
WITH h AS (SELECT component, bday, hour FROM {_LOG}
           WHERE hour IS NOT NULL AND bday > {_FLOOR}
           GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2),
     d AS (SELECT component, bday FROM h GROUP BY 1, 2 HAVING COUNT(*) = 24)
SELECT n.component, max(d.bday) AS latest_day FROM {_NAMES} n LEFT JOIN d USING (component)
GROUP BY n.component"""

LAST_REPORTED_DAY_SQL = f"""
WITH l AS {_LOG}, m AS (SELECT component, max(logged_at) AS mx FROM l GROUP BY 1)
SELECT n.component, max(l.bday) AS latest_day
FROM {_NAMES} n LEFT JOIN m USING (component)
LEFT JOIN l ON l.component = m.component AND l.logged_at = m.mx
GROUP BY n.component"""

HIGH_WATER_MARK_SQL = """
SELECT 'offline_visits' AS source, try_cast(max(visit_date) AS DATE) AS newest_day
FROM offline_visits
UNION ALL SELECT 'online_visits', try_cast(max(visit_date) AS DATE) FROM online_visits
UNION ALL SELECT 'ad_delivery', max(date) FROM ad_delivery"""

_KEY_LOG = f"(SELECT *, {_BDAY} AS bday FROM status_log)"

JOINT_READY_DAY_SQL = f"""
WITH o AS (SELECT max(bday) AS d FROM {_KEY_LOG}
           WHERE key = 'online_summary' AND bday > {_FLOOR}),
     f AS (SELECT max(bday) AS d FROM {_KEY_LOG}
           WHERE key = 'offline_attribution' AND bday > {_FLOOR})
SELECT o.d AS online_day, f.d AS offline_day,
       CASE WHEN o.d IS NULL OR f.d IS NULL THEN NULL ELSE least(o.d, f.d) END AS ready_day
FROM o, f"""


def _complete_sql(keys) -> str:
    ks = ", ".join(f"'{k}'" for k in keys)
    return f"""(SELECT max(bday) FROM (SELECT bday FROM {_KEY_LOG}
               WHERE key IN ({ks}) AND hour IS NOT NULL
                 AND CAST(logged_at AS DATE) > {_FLOOR}
               GROUP BY bday HAVING COUNT(*) = 24))"""


def _quorum_sql(keys) -> str:
    ks = ", ".join(f"'{k}'" for k in keys)
    return f"""(SELECT max(bday) FROM (SELECT bday FROM (SELECT bday, hour FROM {_KEY_LOG}
               WHERE key IN ({ks}) AND hour IS NOT NULL AND bday > {_FLOOR}
               GROUP BY bday, hour HAVING COUNT(*) >= 2) GROUP BY bday HAVING COUNT(*) = 24))"""


def _reported_sql(key) -> str:
    return f"""(SELECT max(bday) FROM {_KEY_LOG} WHERE key = '{key}' AND logged_at =
               (SELECT max(logged_at) FROM status_log WHERE key = '{key}'))"""


STATUS_SNAPSHOT_SQL = f"""
SELECT DATE '{AS_OF}' AS date_latest_refresh,
       {_quorum_sql(("extract_a", "extract_b"))} AS date_latest_extract,
       {_complete_sql(("location",))} AS date_latest_location,
       {_quorum_sql(("core_a", "core_b", "core_c", "core_d"))} AS date_latest_core,
       {_quorum_sql(("sightings_a", "sightings_b"))} AS date_latest_sighting,
       {_complete_sql(("visits_us",))} AS date_latest_truevisit,
       {_reported_sql("offline_attribution")} AS date_latest_offline,
       (SELECT try_cast(max(visit_date) AS DATE) FROM offline_visits) AS date_latest_final_table,
       {_reported_sql("online_summary")} AS date_latest_online"""

COMPONENT_LAG_SQL = f"""
WITH s AS ({STATUS_SNAPSHOT_SQL}),
u AS (UNPIVOT s ON date_latest_extract, date_latest_location, date_latest_core,
      date_latest_sighting, date_latest_truevisit, date_latest_offline,
      date_latest_final_table, date_latest_online INTO NAME col VALUE latest_day)
SELECT replace(col, 'date_latest_', '') AS component, latest_day,
       CAST(date_diff('day', latest_day, date_latest_refresh) AS INTEGER) AS lag_days,
       CASE WHEN latest_day IS NULL THEN 'missing'
            WHEN date_diff('day', latest_day, date_latest_refresh) > 1 THEN 'late'
            ELSE 'ok' END AS status
FROM u
UNION ALL
SELECT replace(c, 'date_latest_', ''), NULL, NULL, 'missing'
FROM (VALUES ('date_latest_extract'), ('date_latest_location'), ('date_latest_core'),
             ('date_latest_sighting'), ('date_latest_truevisit'), ('date_latest_offline'),
             ('date_latest_final_table'), ('date_latest_online')) v(c)
WHERE c NOT IN (SELECT col FROM u)"""

STATUS_RETRIES_SQL = f"""
SELECT key, bday AS day, hour, CAST(COUNT(*) AS BIGINT) AS rows,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM {_KEY_LOG} WHERE hour IS NOT NULL AND bday IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2"""

STATUS_REPLAYS_SQL = f"""
WITH r AS (SELECT key, bday, hour, logged_at,
                  CAST(bday AS TIMESTAMP) + (hour + 1) * INTERVAL 1 HOUR AS hour_end
           FROM {_KEY_LOG} WHERE hour IS NOT NULL AND bday IS NOT NULL)
SELECT key, bday AS day, hour, logged_at,
       CAST(floor(date_diff('microsecond', hour_end, logged_at) / 3600000000.0) AS BIGINT)
           AS delay_hours
FROM r WHERE date_diff('microsecond', hour_end, logged_at) > 24 * 3600000000"""

COMPONENT_COMPLETION_DELAY_SQL = f"""
WITH h AS (SELECT key, bday, hour, min(logged_at) AS first FROM {_KEY_LOG}
           WHERE hour BETWEEN 0 AND 23 AND bday IS NOT NULL GROUP BY 1, 2, 3),
     d AS (SELECT key, bday, max(first) AS completed_at FROM h
           GROUP BY 1, 2 HAVING COUNT(*) = 24)
SELECT key, bday AS day, completed_at,
       date_diff('microsecond', CAST(bday + 1 AS TIMESTAMP), completed_at) / 3600000000.0
           AS delay_hours
FROM d"""

STATUS_MISSING_HOURS_SQL = f"""
WITH keys AS (SELECT * FROM (VALUES {", ".join(f"('{k}')" for k in JOB_KEYS)}) t(key)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{VISITS_FIRST_DAY}',
         DATE '{VISITS_LAST_DAY}' + 1, INTERVAL 1 DAY) t(d)),
grid AS (SELECT k.key, d.day, CAST(h.hour AS INTEGER) AS hour
         FROM keys k, days d, range(24) h(hour))
SELECT g.key, g.day, g.hour FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM {_KEY_LOG} l
                  WHERE l.key = g.key AND l.bday = g.day AND l.hour = g.hour)"""

FRESHNESS_HISTORY_SQL = f"""
WITH evals AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '{HISTORY_FIRST_EVAL}',
               DATE '{HISTORY_LAST_EVAL}' + 1, INTERVAL 1 DAY) t(d)),
comps AS (SELECT * FROM (VALUES ('visits_us'), ('visits_ca'), ('location')) t(component)),
d AS (SELECT c.component, e.as_of, l.bday
      FROM comps c JOIN {_KEY_LOG} l ON l.key = c.component
      JOIN evals e ON l.logged_at < CAST(e.as_of AS TIMESTAMP)
                  AND CAST(l.logged_at AS DATE) > e.as_of - 31
      WHERE l.hour IS NOT NULL
      GROUP BY 1, 2, 3 HAVING COUNT(*) = 24)
SELECT c.component, e.as_of, max(d.bday) AS latest_day
FROM comps c CROSS JOIN evals e
LEFT JOIN d ON d.component = c.component AND d.as_of = e.as_of
GROUP BY 1, 2"""

PENDING_DAYS_SQL = f"""
WITH ready AS (
    SELECT 'campaign_delivery' AS output, DATE '{PUBLISHED_MARKS["campaign_delivery"]}' AS mark,
           (SELECT max(bday) FROM {_KEY_LOG}
            WHERE key = 'delivery_summary' AND bday > {_FLOOR}) AS ready
    UNION ALL SELECT 'true_visits_us', DATE '{PUBLISHED_MARKS["true_visits_us"]}',
           {_complete_sql(("visits_us",))}
    UNION ALL SELECT 'true_visits_ca', DATE '{PUBLISHED_MARKS["true_visits_ca"]}',
           {_complete_sql(("visits_ca",))}
    UNION ALL SELECT 'visits_comparison', DATE '{PUBLISHED_MARKS["visits_comparison"]}',
           (SELECT try_cast(max(visit_date) AS DATE) FROM offline_visits))
SELECT output, CAST(d AS DATE) AS day
FROM ready, range(mark + 1, ready + 1, INTERVAL 1 DAY) t(d)
WHERE ready > mark"""


def latest_complete_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, newest day with exactly 24 log rows written in the last 31 days."""
    return freshness.latest_complete_day(tables(spark, data_dir).status_log, COMPONENTS, AS_OF)


def latest_logged_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, newest business day with any row inside the lookback."""
    return freshness.latest_logged_day(tables(spark, data_dir).status_log, COMPONENTS, AS_OF)


def latest_quorum_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, newest day whose 24 hours each have two or more rows."""
    return freshness.latest_quorum_day(tables(spark, data_dir).status_log, COMPONENTS, AS_OF)


def last_reported_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, the day named by its most recently written row."""
    return freshness.last_reported_day(tables(spark, data_dir).status_log, COMPONENTS)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest date of each dated source table."""
    t = tables(spark, data_dir)
    parts = [freshness.high_water_mark(t.offline_visits, "visit_date")
             .select(F.lit("offline_visits").alias("source"), "newest_day"),
             freshness.high_water_mark(t.online_visits, "visit_date")
             .select(F.lit("online_visits").alias("source"), "newest_day"),
             freshness.high_water_mark(t.ad_delivery, "date")
             .select(F.lit("ad_delivery").alias("source"), "newest_day")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def joint_ready_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day both the online-summary and offline-attribution jobs reached."""
    return freshness.joint_ready(tables(spark, data_dir).status_log, AS_OF)


def status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row freshness report for the run date (not written)."""
    t = tables(spark, data_dir)
    mark = freshness.high_water_mark(t.offline_visits, "visit_date")
    return freshness.status_snapshot(t.status_log, mark, AS_OF)


def component_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The freshness report as one row per component with delay and status."""
    return freshness.component_lag(status_snapshot(spark, data_dir))


def status_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job hours logged more than once."""
    return freshness.status_retries(tables(spark, data_dir).status_log)


def status_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows written more than a day after their hour ended."""
    return freshness.status_replays(tables(spark, data_dir).status_log)


def component_completion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each key's day became complete and how long after the day's end."""
    return freshness.component_completion_delay(tables(spark, data_dir).status_log)


def status_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key, day and hour of the visit period without a completion row."""
    return freshness.status_missing_hours(tables(spark, data_dir).status_log,
                                          VISITS_FIRST_DAY, VISITS_LAST_DAY, JOB_KEYS)


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-24-rows answer replayed for each past evaluation day."""
    return freshness.freshness_history(tables(spark, data_dir).status_log, HISTORY_COMPONENTS,
                                       HISTORY_FIRST_EVAL, HISTORY_LAST_EVAL)


def pending_days(spark: SparkSession, data_dir: str,
                 published: dict[str, str] = PUBLISHED_MARKS) -> DataFrame:
    """Days each daily output still lacks, from its published mark to its ready mark."""
    t = tables(spark, data_dir)
    log = t.status_log
    delivery_ready = freshness.latest_logged_day(
        log, {"campaign_delivery": ("delivery_summary",)}, AS_OF)
    visits_ready = freshness.latest_complete_day(
        log, {"true_visits_us": ("visits_us",), "true_visits_ca": ("visits_ca",)}, AS_OF)
    comparison_ready = (freshness.high_water_mark(t.offline_visits, "visit_date")
                        .select(F.lit("visits_comparison").alias("component"),
                                F.col("newest_day").alias("latest_day")))
    ready = delivery_ready.unionByName(visits_ready).unionByName(comparison_ready)
    marks = spark.createDataFrame([(k, v) for k, v in published.items()],
                                  "output string, mark string")
    joined = (F.broadcast(marks.withColumn("mark", F.col("mark").cast("date")))
              .join(ready.withColumnRenamed("component", "output")
                    .withColumnRenamed("latest_day", "ready"), "output"))
    return explode_pending(joined)
