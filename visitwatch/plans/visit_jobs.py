"""Jobs over device sightings: hourly and daily true visits, place and device reports.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwatch.operators import approx, graph, visits
from visitwatch.plans.tables import VISITS_FIRST_DAY, VISITS_LAST_DAY, tables

_WELL_FORMED = """length(hour_local) = 13
    AND regexp_full_match(hour_local, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])')
    AND try_cast(substr(hour_local, 1, 10) AS DATE) IS NOT NULL"""
_KEPT = f"""(SELECT * FROM true_visits WHERE {_WELL_FORMED}
    AND country IN ('us', 'ca') AND is_employee = 0 AND is_open = 1
    AND proximity_mode IS NOT NULL AND proximity_mode <> 'NA')"""
_EXPLODED = f"""(SELECT k.*, unnest(list_distinct(k.pub_id)) AS publisher_id FROM {_KEPT} k)"""
_PAIRS = f"""(SELECT e.country, e.hour_local, e.uid, e.poi_hash,
        bool_or(p.is_data_partner = 0) AS ap, bool_or(p.is_data_partner = 1) AS dp
    FROM {_EXPLODED} e JOIN publishers p ON e.publisher_id = p.publisher_id
    GROUP BY e.country, e.hour_local, e.uid, e.poi_hash)"""

HOURLY_TRUE_VISITS_SQL = f"""
SELECT country, hour_local, CAST(COUNT(*) AS BIGINT) AS true_visit_total,
       CAST(COUNT(*) FILTER (WHERE ap) AS BIGINT) AS true_visit_ap,
       CAST(COUNT(*) FILTER (WHERE dp) AS BIGINT) AS true_visit_dp
FROM {_PAIRS} p
WHERE substr(hour_local, 1, 10) BETWEEN '{VISITS_FIRST_DAY}' AND '{VISITS_LAST_DAY}'
GROUP BY country, hour_local"""

PARTNER_OVERLAP_HOURLY_SQL = f"""
SELECT country, hour_local,
       CAST(COUNT(*) FILTER (WHERE COALESCE(ap, false) AND COALESCE(dp, false)) AS BIGINT)
           AS both_pairs,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE(ap, false) AND NOT COALESCE(dp, false))
            AS BIGINT) AS neither_pairs
FROM {_PAIRS} p
WHERE substr(hour_local, 1, 10) BETWEEN '{VISITS_FIRST_DAY}' AND '{VISITS_LAST_DAY}'
GROUP BY country, hour_local"""

_PLACE_DAY = f"""(SELECT country, CAST(substr(hour_local, 1, 10) AS DATE) AS day, poi_hash,
        COUNT(*) AS visits
    FROM (SELECT DISTINCT e.country, e.hour_local, e.poi_hash, e.uid
          FROM {_EXPLODED} e JOIN publishers p ON e.publisher_id = p.publisher_id
          WHERE e.poi_hash IS NOT NULL)
    GROUP BY 1, 2, 3)"""

TOP_PLACES_DAILY_SQL = f"""
SELECT country, day, rank, poi_hash, visits FROM (
    SELECT country, day, poi_hash, CAST(visits AS BIGINT) AS visits,
           CAST(ROW_NUMBER() OVER (PARTITION BY country, day
                                   ORDER BY visits DESC, poi_hash) AS INTEGER) AS rank
    FROM {_PLACE_DAY}) WHERE rank <= 10"""

DEVICE_VISIT_FREQUENCY_SQL = f"""
WITH pairs AS (SELECT DISTINCT e.country, CAST(substr(e.hour_local, 1, 10) AS DATE) AS day,
                      e.uid, e.poi_hash
               FROM {_EXPLODED} e JOIN publishers p ON e.publisher_id = p.publisher_id
               WHERE e.uid IS NOT NULL AND e.poi_hash IS NOT NULL),
per_device AS (SELECT country, day, uid, COUNT(*) AS places FROM pairs GROUP BY 1, 2, 3)
SELECT country, day, CAST(places AS BIGINT) AS places, CAST(COUNT(*) AS BIGINT) AS devices
FROM per_device GROUP BY 1, 2, 3"""

MULTI_PLACE_DEVICES_SQL = f"""
SELECT country, hour_local, uid, CAST(COUNT(DISTINCT poi_hash) AS BIGINT) AS places
FROM {_KEPT} k WHERE uid IS NOT NULL AND poi_hash IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT poi_hash) >= 5"""

FRAUD_FREE_TRUE_VISITS_SQL = f"""
WITH s AS (SELECT DISTINCT uid FROM ({MULTI_PLACE_DEVICES_SQL})),
p AS (SELECT p.*, CAST(substr(hour_local, 1, 10) AS DATE) AS date, s.uid IS NOT NULL AS suspect
      FROM {_PAIRS} p LEFT JOIN s ON s.uid = p.uid
      WHERE substr(hour_local, 1, 10) BETWEEN '{VISITS_FIRST_DAY}' AND '{VISITS_LAST_DAY}')
SELECT country, date, COUNT(*) AS true_visit_total,
       COUNT(*) FILTER (WHERE NOT suspect) AS clean_total,
       COUNT(*) FILTER (WHERE NOT suspect AND ap) AS clean_ap,
       COUNT(*) FILTER (WHERE NOT suspect AND dp) AS clean_dp,
       COUNT(DISTINCT uid) FILTER (WHERE suspect) AS suspect_devices,
       COUNT(*) FILTER (WHERE suspect)::DOUBLE / COUNT(*) AS removed_share
FROM p GROUP BY 1, 2"""

PUBLISHER_SIGHTING_SHARE_SQL = f"""
WITH pairs AS (SELECT DISTINCT p.publisher_id, p.is_data_partner, e.hour_local, e.uid,
                      e.poi_hash
               FROM {_EXPLODED} e JOIN publishers p ON e.publisher_id = p.publisher_id)
SELECT publisher_id, CAST(substr(hour_local, 1, 10) AS DATE) AS day,
       max(is_data_partner) AS is_data_partner, CAST(COUNT(*) AS BIGINT) AS true_visits
FROM pairs GROUP BY 1, 2"""

VISIT_QUALITY_FUNNEL_SQL = f"""
WITH r AS (SELECT *, CAST(substr(hour_local, 1, 10) AS DATE) AS day,
                  is_employee = 0 AS s1,
                  is_employee = 0 AND is_open = 1 AS s2,
                  is_employee = 0 AND is_open = 1 AND proximity_mode IS NOT NULL
                      AND proximity_mode <> 'NA' AS s3,
                  EXISTS (SELECT 1 FROM unnest(pub_id) AS u(x)
                          JOIN publishers p ON p.publisher_id = u.x) AS known
           FROM true_visits WHERE {_WELL_FORMED})
SELECT country, day, CAST(COUNT(*) AS BIGINT) AS raw_rows,
       CAST(COUNT(*) FILTER (WHERE s1) AS BIGINT) AS non_employee_rows,
       CAST(COUNT(*) FILTER (WHERE s2) AS BIGINT) AS open_rows,
       CAST(COUNT(*) FILTER (WHERE s3) AS BIGINT) AS proximity_rows,
       CAST(COUNT(*) FILTER (WHERE s3 AND known) AS BIGINT) AS publisher_rows
FROM r GROUP BY country, day"""

LATE_SIGHTING_SHARE_SQL = f"""
WITH r AS (SELECT country, CAST(substr(hour_local, 1, 10) AS DATE) AS day, received_at,
                  strptime(hour_local, '%Y-%m-%d %H') + INTERVAL 1 HOUR AS hour_end
           FROM true_visits WHERE {_WELL_FORMED})
SELECT country, day, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE received_at > hour_end + INTERVAL 2 HOUR) AS BIGINT)
           AS late_rows,
       CAST(COUNT(*) FILTER (WHERE received_at > hour_end + INTERVAL 48 HOUR) AS BIGINT)
           AS very_late_rows
FROM r GROUP BY country, day"""

HOUR_OF_DAY_VISIT_PROFILE_SQL = f"""
WITH h AS ({HOURLY_TRUE_VISITS_SQL}),
grid AS (SELECT c.country, CAST(x.hour_of_day AS INTEGER) AS hour_of_day
         FROM (VALUES ('us'), ('ca')) c(country), range(24) x(hour_of_day)),
days AS (SELECT CAST(d AS DATE) AS day
         FROM range(DATE '{VISITS_FIRST_DAY}', DATE '{VISITS_LAST_DAY}' + 1, INTERVAL 1 DAY) t(d)),
full_grid AS (SELECT g.country, g.hour_of_day, strftime(d.day, '%Y-%m-%d') || ' '
                     || lpad(CAST(g.hour_of_day AS VARCHAR), 2, '0') AS hour_local
              FROM grid g, days d)
SELECT f.country, f.hour_of_day, AVG(COALESCE(h.true_visit_total, 0)) AS avg_total,
       CAST(MAX(COALESCE(h.true_visit_total, 0)) AS BIGINT) AS max_total
FROM full_grid f LEFT JOIN h ON f.country = h.country AND f.hour_local = h.hour_local
GROUP BY 1, 2"""

QUARANTINE_MALFORMED_VISITS_SQL = f"""
SELECT * FROM true_visits WHERE NOT COALESCE({_WELL_FORMED}, false)"""


def hourly_true_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device-place pairs per country and local hour of the visit period."""
    t = tables(spark, data_dir)
    return visits.hourly_true_visits(t.true_visits, t.publishers,
                                     start=VISITS_FIRST_DAY, end=VISITS_LAST_DAY)


def daily_true_visits(spark: SparkSession, data_dir: str, start: str = VISITS_FIRST_DAY,
                      end: str = VISITS_LAST_DAY) -> DataFrame:
    """Hourly true visits summed per country and day."""
    t = tables(spark, data_dir)
    return visits.daily_true_visits(t.true_visits, t.publishers, start=start, end=end)


def partner_overlap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs supplied by both publisher kinds, and by unflagged publishers only."""
    t = tables(spark, data_dir)
    return visits.partner_overlap_hourly(t.true_visits, t.publishers, start=VISITS_FIRST_DAY,
                                         end=VISITS_LAST_DAY)


def top_places_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest places per country and day."""
    t = tables(spark, data_dir)
    return visits.top_places_daily(t.true_visits, t.publishers)


def device_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by number of distinct places visited per country and day."""
    t = tables(spark, data_dir)
    return visits.device_visit_frequency(t.true_visits, t.publishers)


def multi_place_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices at five or more distinct places within one local hour."""
    return visits.multi_place_devices(tables(spark, data_dir).true_visits)


def fraud_free_true_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily true visits with and without devices that jump between places."""
    t = tables(spark, data_dir)
    return visits.fraud_free_true_visits(t.true_visits, t.publishers, start=VISITS_FIRST_DAY,
                                         end=VISITS_LAST_DAY)


def publisher_sighting_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """True visits supplied by each publisher per day."""
    t = tables(spark, data_dir)
    return visits.publisher_sighting_share(t.true_visits, t.publishers)


def visit_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting rows surviving each quality filter per country and day."""
    t = tables(spark, data_dir)
    return visits.visit_quality_funnel(t.true_visits, t.publishers)


def late_sighting_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per country and day that arrived late after their hour."""
    return visits.late_sighting_share(tables(spark, data_dir).true_visits)


def hour_of_day_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak hourly true visits per country and hour of day."""
    return visits.hour_of_day_profile(hourly_true_visits(spark, data_dir),
                                      VISITS_FIRST_DAY, VISITS_LAST_DAY)


def quarantine_malformed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings whose hour bucket is malformed (the rows no true-visit job can count)."""
    return visits.malformed_visits(tables(spark, data_dir).true_visits)


def approx_daily_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices with a kept visit per country and day."""
    return approx.approx_daily_unique_devices(tables(spark, data_dir).true_visits)


def approx_hourly_true_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated hourly true visits and partner splits per country."""
    t = tables(spark, data_dir)
    return approx.approx_hourly_true_visits(t.true_visits, t.publishers,
                                            start=VISITS_FIRST_DAY, end=VISITS_LAST_DAY)


def approx_place_visit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of daily place visits per country."""
    t = tables(spark, data_dir)
    return approx.approx_place_visit_percentiles(t.true_visits, t.publishers)


def approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places holding at least one percent of a country's kept sightings."""
    return approx.approx_top_places(tables(spark, data_dir).true_visits)


def device_place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped into clusters connected through shared places (both countries)."""
    kept = (visits.kept_visits(tables(spark, data_dir).true_visits)
            .where(F.col("uid").isNotNull() & F.col("poi_hash").isNotNull()))
    return graph.connected_device_clusters(kept.select("uid", "poi_hash"))


# Exact values the approximate jobs estimate (their results must lie within tolerance).
EXACT_DAILY_UNIQUE_DEVICES_SQL = f"""
SELECT country, CAST(substr(hour_local, 1, 10) AS DATE) AS day,
       CAST(COUNT(DISTINCT uid) AS DOUBLE) AS devices
FROM {_KEPT} k WHERE uid IS NOT NULL GROUP BY 1, 2"""

EXACT_HOURLY_TRUE_VISITS_SQL = f"""
SELECT country, hour_local, CAST(COUNT(*) AS DOUBLE) AS true_visit_total,
       CAST(COUNT(*) FILTER (WHERE ap) AS DOUBLE) AS true_visit_ap,
       CAST(COUNT(*) FILTER (WHERE dp) AS DOUBLE) AS true_visit_dp
FROM {_PAIRS} p
WHERE substr(hour_local, 1, 10) BETWEEN '{VISITS_FIRST_DAY}' AND '{VISITS_LAST_DAY}'
GROUP BY country, hour_local"""

EXACT_TOP_PLACES_SQL = f"""
WITH k AS (SELECT * FROM {_KEPT} WHERE poi_hash IS NOT NULL),
t AS (SELECT country, COUNT(*) AS n FROM k GROUP BY 1)
SELECT k.country, k.poi_hash, CAST(COUNT(*) AS BIGINT) AS est_rows, max(t.n) AS country_rows
FROM k JOIN t ON t.country = k.country GROUP BY 1, 2"""

PLACE_DAY_VISITS_SQL = f"SELECT * FROM {_PLACE_DAY}"
