"""Jobs over the two attribution feeds: per-feed counts, the comparison and its metrics.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The ``*_SQL`` constants
state the same results in plain SQL over the input tables; the tests check the jobs
against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitwatch.functions import MEASURED_EXPOSURE, business_line_label
from visitwatch.operators import attribution, drivers, feeds, metrics
from visitwatch.plans.delivery_jobs import DEVICE_CLASSES_SQL
from visitwatch.plans.freshness_jobs import STATUS_MISSING_HOURS_SQL, status_missing_hours
from visitwatch.plans.tables import VISITS_FIRST_DAY, tables

# Reusable SQL pieces: counted feed rows with their publisher flag, and campaign labels.
_COUNTED = "lag_bucket_id IS NOT NULL AND lag_bucket_id NOT IN ('-1', '7', '8')"
_LABEL = """CASE WHEN business_line = 0 THEN 'Managed'
            WHEN business_line = 1 AND business_type IN (1, 2) THEN 'Reseller'
            WHEN business_line = 1 AND business_type IN (3, 5, 6) THEN 'Platform'
            WHEN business_line = 1 AND business_type = 4 THEN 'Holding Co'
            ELSE '' END"""


def _feed_sums_sql(table: str, exposure: str, start: str | None) -> str:
    since = f"AND f.visit_date >= '{start}'" if start else ""
    return f"""SELECT f.visit_date, f.campaign_id, f.adgroup_id,
               CAST(SUM(f.visit) AS BIGINT) AS visits,
               CAST(SUM(CASE WHEN p.is_data_partner = 0 THEN f.visit END) AS BIGINT) AS visit_ap,
               CAST(SUM(CASE WHEN p.is_data_partner = 1 THEN f.visit END) AS BIGINT) AS visit_dp
        FROM {table} f LEFT JOIN publishers p ON f.publisher_id = CAST(p.publisher_id AS VARCHAR)
        WHERE f.exposure_type = '{exposure}' AND {_COUNTED} {since}
        GROUP BY f.visit_date, f.campaign_id, f.adgroup_id"""


OFFLINE_ATTRIBUTED_VISITS_SQL = _feed_sums_sql("offline_visits", "AD_IMPRESSION", None)
ONLINE_ATTRIBUTED_VISITS_SQL = _feed_sums_sql("online_visits", "IMPRESSION", None)

VISITS_COMPARISON_SQL = f"""
WITH off AS ({_feed_sums_sql("offline_visits", "AD_IMPRESSION", VISITS_FIRST_DAY)}),
     onl AS ({_feed_sums_sql("online_visits", "IMPRESSION", VISITS_FIRST_DAY)}),
     cmp AS (SELECT campaign_id, tenant_id, tenant_name, account_id, account_name,
                    {_LABEL} AS business_line FROM campaigns)
SELECT off.visit_date, c.tenant_id, c.tenant_name, c.account_id, c.account_name,
       off.campaign_id, off.adgroup_id, c.business_line,
       CAST(SUM(off.visits) AS BIGINT) AS offline_visits,
       CAST(SUM(off.visit_ap) AS BIGINT) AS offline_visit_ap,
       CAST(SUM(off.visit_dp) AS BIGINT) AS offline_visit_dp,
       CAST(SUM(onl.visits) AS BIGINT) AS online_visits,
       CAST(SUM(onl.visit_ap) AS BIGINT) AS online_visit_ap,
       CAST(SUM(onl.visit_dp) AS BIGINT) AS online_visit_dp
FROM off
LEFT JOIN onl ON off.visit_date = onl.visit_date AND off.campaign_id = onl.campaign_id
             AND off.adgroup_id = onl.adgroup_id
JOIN cmp c ON c.campaign_id = off.campaign_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""


def offline_attributed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline-feed visits per day, campaign and ad group, in total and per partner flag."""
    t = tables(spark, data_dir)
    return attribution.attributed_visits(t.offline_visits, t.publishers,
                                         MEASURED_EXPOSURE["offline"])


def online_attributed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online-feed visits per day, campaign and ad group, in total and per partner flag."""
    t = tables(spark, data_dir)
    return attribution.attributed_visits(t.online_visits, t.publishers,
                                         MEASURED_EXPOSURE["online"])


def visits_comparison(spark: SparkSession, data_dir: str,
                      start: str = VISITS_FIRST_DAY, end: str | None = None) -> DataFrame:
    """Offline against online visits per day and ad group, from ``start`` to the newest day."""
    t = tables(spark, data_dir)
    return attribution.visits_comparison(t.offline_visits, t.online_visits, t.publishers,
                                         t.campaigns, start, end)


BUSINESS_LINE_LABELS_SQL = f"""
SELECT DISTINCT campaign_id, business_line, business_type, {_LABEL} AS label FROM campaigns"""


def business_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-channel label of every distinct campaign code combination."""
    campaigns = tables(spark, data_dir).campaigns
    return (campaigns.select("campaign_id", "business_line", "business_type").distinct()
            .withColumn("label", business_line_label()))


_FEEDS_SQL = """(SELECT 'offline' AS feed, * FROM offline_visits
                 UNION ALL SELECT 'online' AS feed, * FROM online_visits)"""
_MEASURED_SQL = """((feed = 'offline' AND exposure_type = 'AD_IMPRESSION')
                    OR (feed = 'online' AND exposure_type = 'IMPRESSION'))"""

FULL_VISITS_COMPARISON_SQL = f"""
WITH off AS (SELECT visit_date, campaign_id, adgroup_id, CAST(SUM(visit) AS BIGINT) AS v
             FROM offline_visits WHERE exposure_type = 'AD_IMPRESSION' AND {_COUNTED}
             GROUP BY 1, 2, 3),
     onl AS (SELECT visit_date, campaign_id, adgroup_id, CAST(SUM(visit) AS BIGINT) AS v
             FROM online_visits WHERE exposure_type = 'IMPRESSION' AND {_COUNTED}
             GROUP BY 1, 2, 3)
SELECT COALESCE(off.visit_date, onl.visit_date) AS visit_date,
       COALESCE(off.campaign_id, onl.campaign_id) AS campaign_id,
       COALESCE(off.adgroup_id, onl.adgroup_id) AS adgroup_id,
       CASE WHEN off.v IS NOT NULL AND onl.v IS NOT NULL THEN 'both'
            WHEN off.v IS NOT NULL THEN 'offline_only' ELSE 'online_only' END AS presence,
       off.v AS offline_visits, onl.v AS online_visits
FROM off FULL OUTER JOIN onl
  ON off.visit_date = onl.visit_date AND off.campaign_id = onl.campaign_id
 AND off.adgroup_id = onl.adgroup_id"""

FEED_KEY_COVERAGE_SQL = f"""
WITH r AS ({FULL_VISITS_COMPARISON_SQL})
SELECT visit_date,
       CAST(COUNT(*) FILTER (WHERE presence = 'both') AS BIGINT) AS keys_both,
       CAST(COUNT(*) FILTER (WHERE presence = 'offline_only') AS BIGINT) AS keys_offline_only,
       CAST(COUNT(*) FILTER (WHERE presence = 'online_only') AS BIGINT) AS keys_online_only,
       CAST(COALESCE(SUM(offline_visits) FILTER (WHERE presence = 'both'), 0) AS BIGINT)
           AS visits_both_offline,
       CAST(COALESCE(SUM(online_visits) FILTER (WHERE presence = 'both'), 0) AS BIGINT)
           AS visits_both_online,
       CAST(COALESCE(SUM(offline_visits) FILTER (WHERE presence = 'offline_only'), 0) AS BIGINT)
           AS visits_offline_only,
       CAST(COALESCE(SUM(online_visits) FILTER (WHERE presence = 'online_only'), 0) AS BIGINT)
           AS visits_online_only
FROM r GROUP BY visit_date"""

PUBLISHER_ATTRIBUTION_DAILY_SQL = f"""
SELECT f.feed, f.visit_date, f.publisher_id, p.publisher_id IS NOT NULL AS known,
       p.is_data_partner, CAST(SUM(f.visit) AS BIGINT) AS visits,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM {_FEEDS_SQL} f
LEFT JOIN publishers p ON f.publisher_id = CAST(p.publisher_id AS VARCHAR)
WHERE {_MEASURED_SQL} AND {_COUNTED}
GROUP BY f.feed, f.visit_date, f.publisher_id, p.publisher_id, p.is_data_partner"""

UNKNOWN_PUBLISHER_VISITS_SQL = f"""
SELECT f.feed, f.visit_date, CAST(SUM(f.visit) AS BIGINT) AS total_visits,
       CAST(COALESCE(SUM(f.visit) FILTER (WHERE p.publisher_id IS NULL), 0) AS BIGINT)
           AS unknown_visits,
       CAST(COUNT(*) FILTER (WHERE p.publisher_id IS NULL) AS BIGINT) AS unknown_rows,
       CASE WHEN SUM(f.visit) = 0 THEN NULL
            ELSE COALESCE(SUM(f.visit) FILTER (WHERE p.publisher_id IS NULL), 0)::DOUBLE
                 / SUM(f.visit)::DOUBLE END AS unknown_share
FROM {_FEEDS_SQL} f
LEFT JOIN publishers p ON f.publisher_id = CAST(p.publisher_id AS VARCHAR)
WHERE {_MEASURED_SQL} AND {_COUNTED}
GROUP BY f.feed, f.visit_date"""

LAG_BUCKET_DISTRIBUTION_SQL = f"""
SELECT feed, visit_date, lag_bucket_id,
       (lag_bucket_id IS NULL OR lag_bucket_id IN ('-1', '7', '8')) AS excluded,
       CAST(SUM(visit) AS BIGINT) AS visits, CAST(COUNT(*) AS BIGINT) AS rows
FROM {_FEEDS_SQL} f WHERE {_MEASURED_SQL}
GROUP BY feed, visit_date, lag_bucket_id"""

EXPOSURE_TYPE_MIX_SQL = f"""
SELECT feed, visit_date, exposure_type, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(visit) AS BIGINT) AS visits, COALESCE({_MEASURED_SQL}, false) AS measured
FROM {_FEEDS_SQL} f GROUP BY feed, visit_date, exposure_type"""


def full_visits_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds per key, keeping keys found in only one of them."""
    t = tables(spark, data_dir)
    return attribution.full_visits_comparison(t.offline_visits, t.online_visits)


def feed_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, keys and visits in both feeds or in one only."""
    t = tables(spark, data_dir)
    return feeds.feed_key_coverage(t.offline_visits, t.online_visits)


def publisher_attribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted visits per feed, day and publisher text, with match and partner flag."""
    t = tables(spark, data_dir)
    return feeds.publisher_attribution_daily(t.offline_visits, t.online_visits, t.publishers)


def unknown_publisher_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, counted visits whose publisher matches nothing, and their share."""
    t = tables(spark, data_dir)
    return feeds.unknown_publisher_visits(t.offline_visits, t.online_visits, t.publishers)


def lag_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by lag bucket per feed and day, flagging excluded buckets."""
    t = tables(spark, data_dir)
    return feeds.lag_bucket_distribution(t.offline_visits, t.online_visits)


def exposure_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and visits per feed, day and stored exposure type."""
    t = tables(spark, data_dir)
    return feeds.exposure_type_mix(t.offline_visits, t.online_visits)


VISIT_TREND_SQL = f"""
WITH c AS ({VISITS_COMPARISON_SQL})
SELECT visit_date, CAST(SUM(offline_visits) AS BIGINT) AS offline_visits,
       CAST(COALESCE(SUM(online_visits), 0) AS BIGINT) AS online_visits,
       CAST(SUM(offline_visits) - COALESCE(SUM(online_visits), 0) AS BIGINT) AS diff,
       CASE WHEN COALESCE(SUM(online_visits), 0) = 0 THEN NULL
            ELSE (SUM(offline_visits) - COALESCE(SUM(online_visits), 0))::DOUBLE
                 / SUM(online_visits)::DOUBLE END AS deviation
FROM c GROUP BY visit_date"""

VISIT_BREAKDOWN_SQL = f"""
WITH c AS ({VISITS_COMPARISON_SQL}),
g AS (SELECT visit_date, tenant_id, campaign_id,
             CAST(GROUPING(visit_date, tenant_id, campaign_id) AS INTEGER) AS level,
             CAST(SUM(offline_visits) AS BIGINT) AS offline_visits,
             CAST(COALESCE(SUM(online_visits), 0) AS BIGINT) AS online_visits
      FROM c GROUP BY GROUPING SETS ((visit_date, tenant_id, campaign_id),
                                     (visit_date, tenant_id), (visit_date)))
SELECT visit_date, tenant_id, campaign_id, level, offline_visits, online_visits,
       offline_visits - online_visits AS diff,
       CASE WHEN online_visits = 0 THEN NULL
            ELSE (offline_visits - online_visits)::DOUBLE / online_visits END AS deviation
FROM g"""

VISIT_SPIKES_SQL = f"""
WITH c AS ({VISITS_COMPARISON_SQL}),
d AS (SELECT tenant_id, CAST(visit_date AS DATE) AS visit_date,
             CAST(SUM(offline_visits) AS BIGINT) AS offline_visits
      FROM c GROUP BY 1, 2),
b AS (SELECT d.tenant_id, d.visit_date, d.offline_visits,
             (SELECT AVG(p.offline_visits) FROM d p
              WHERE p.tenant_id = d.tenant_id
                AND p.visit_date BETWEEN d.visit_date - 7 AND d.visit_date - 1) AS baseline
      FROM d)
SELECT tenant_id, visit_date, offline_visits, baseline,
       COALESCE(offline_visits > 2.0 * baseline, false) AS is_spike
FROM b"""

VISIT_INCIDENTS_SQL = f"""
WITH c AS (SELECT tenant_id, campaign_id, CAST(visit_date AS DATE) AS day, offline_visits
           FROM ({VISITS_COMPARISON_SQL})),
s AS (SELECT *, visit_date - CAST(ROW_NUMBER() OVER (PARTITION BY tenant_id ORDER BY visit_date)
                                  AS INTEGER) AS run
      FROM ({VISIT_SPIKES_SQL}) WHERE is_spike),
m AS (SELECT day FROM ({STATUS_MISSING_HOURS_SQL}) WHERE key = 'offline_attribution'),
i AS (SELECT tenant_id, run, MIN(visit_date) AS first_day, MAX(visit_date) AS last_day,
             COUNT(*) AS days, CAST(SUM(offline_visits) AS BIGINT) AS offline_visits,
             SUM(offline_visits - baseline) AS excess_visits
      FROM s GROUP BY 1, 2),
t AS (SELECT i.tenant_id, i.run, c.campaign_id, SUM(c.offline_visits) AS visits
      FROM i JOIN c ON c.tenant_id = i.tenant_id AND c.day BETWEEN i.first_day AND i.last_day
      GROUP BY 1, 2, 3
      QUALIFY ROW_NUMBER() OVER (PARTITION BY i.tenant_id, i.run
                                 ORDER BY visits DESC, c.campaign_id) = 1)
SELECT i.tenant_id, i.first_day, i.last_day, i.days, i.offline_visits, i.excess_visits,
       t.campaign_id AS top_campaign_id,
       t.visits::DOUBLE / NULLIF(i.offline_visits, 0) AS top_campaign_share,
       (SELECT COUNT(*) FROM m WHERE m.day BETWEEN i.first_day AND i.last_day) AS missing_hours
FROM i JOIN t ON t.tenant_id = i.tenant_id AND t.run = i.run"""

CAMPAIGN_DEVIATION_RANKING_SQL = f"""
WITH c AS ({VISITS_COMPARISON_SQL}),
p AS (SELECT visit_date, campaign_id, CAST(SUM(offline_visits) AS BIGINT) AS offline_visits,
             CAST(COALESCE(SUM(online_visits), 0) AS BIGINT) AS online_visits
      FROM c GROUP BY 1, 2),
r AS (SELECT *, abs(offline_visits - online_visits) AS abs_diff,
             CAST(ROW_NUMBER() OVER (PARTITION BY visit_date
                  ORDER BY abs(offline_visits - online_visits) DESC, campaign_id) AS INTEGER)
                 AS rank
      FROM p)
SELECT visit_date, rank, campaign_id, offline_visits, online_visits, abs_diff
FROM r WHERE rank <= 10"""


def visit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily offline and online totals with difference and relative deviation."""
    return metrics.visit_trend(visits_comparison(spark, data_dir))


def visit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend measures per day by tenant and campaign with subtotals."""
    return metrics.visit_breakdown(visits_comparison(spark, data_dir))


def visit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant-days above twice the tenant's preceding-week daily mean."""
    return metrics.visit_spikes(visits_comparison(spark, data_dir))


def visit_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive spike days per tenant, with the leading campaign and missing job hours."""
    missing = status_missing_hours(spark, data_dir).where("key = 'offline_attribution'")
    return metrics.visit_incidents(visits_comparison(spark, data_dir), missing)


def campaign_deviation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten campaigns whose feeds differ most."""
    return metrics.campaign_deviation_ranking(visits_comparison(spark, data_dir))


BUSINESS_LINE_VISIT_TREND_SQL = f"""
WITH c AS ({VISITS_COMPARISON_SQL})
SELECT visit_date, business_line, CAST(SUM(offline_visits) AS BIGINT) AS offline_visits,
       CAST(COALESCE(SUM(online_visits), 0) AS BIGINT) AS online_visits,
       CAST(SUM(offline_visits) - COALESCE(SUM(online_visits), 0) AS BIGINT) AS diff,
       CASE WHEN COALESCE(SUM(online_visits), 0) = 0 THEN NULL
            ELSE (SUM(offline_visits) - COALESCE(SUM(online_visits), 0))::DOUBLE
                 / SUM(online_visits)::DOUBLE END AS deviation
FROM c GROUP BY visit_date, business_line"""


def business_line_visit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trend per sales channel, to see whether a channel drives a deviation."""
    return metrics.visit_trend(visits_comparison(spark, data_dir), keys=("business_line",))


def _best_segments_sql(rank: int) -> str:
    """Common table expressions: the best segment ``b`` of each day among the rows ``c`` that earlier
    segments left."""
    left = "" if rank == 1 else f"""
c{rank} AS MATERIALIZED (SELECT * FROM c{rank - 1} c WHERE NOT EXISTS (
    SELECT 1 FROM b{rank - 1} b WHERE b.visit_date = c.visit_date
      AND (b.tenant_id IS NULL OR list_contains(c.tenants, b.tenant_id))
      AND (b.business_line IS NULL OR list_contains(c.lines, b.business_line))
      AND (b.device_type IS NULL OR list_contains(c.devices, b.device_type))
      AND (b.publisher_id IS NULL OR c.publisher = b.publisher_id))),"""
    return f"""{left}
s{rank} AS (SELECT visit_date, tenant_id, business_line, device_type, publisher_id,
                   SUM(offline) AS offline, SUM(online) AS online
      FROM (SELECT visit_date, offline, online, tenant_id, business_line, device_type,
                   unnest(CASE WHEN publisher IS NULL THEN [NULL] ELSE [publisher, NULL] END)
                       AS publisher_id
            FROM (SELECT *, unnest(list_append(devices, NULL)) AS device_type
                  FROM (SELECT *, unnest(list_append(lines, NULL)) AS business_line
                        FROM (SELECT *, unnest(list_append(tenants, NULL)) AS tenant_id
                              FROM c{rank}))))
      WHERE COALESCE(CAST(tenant_id AS VARCHAR), business_line, device_type, publisher_id) IS NOT NULL
      GROUP BY ALL),
e{rank} AS (SELECT s.*, offline - online - g * (offline + online)::DOUBLE / v AS excess,
                   abs(excess) / sqrt(offline + online) AS score,
                   max(score) OVER (PARTITION BY s.visit_date) AS highest
      FROM s{rank} s JOIN (SELECT visit_date, SUM(offline - online)::DOUBLE AS g,
                                  SUM(offline + online)::DOUBLE AS v FROM c{rank} GROUP BY 1) d
           ON d.visit_date = s.visit_date),
b{rank} AS MATERIALIZED (SELECT * FROM e{rank} WHERE score > 1e-9 AND score >= highest - 1e-9
      QUALIFY ROW_NUMBER() OVER (PARTITION BY visit_date ORDER BY
          (tenant_id IS NOT NULL)::INT + (business_line IS NOT NULL)::INT
          + (device_type IS NOT NULL)::INT + (publisher_id IS NOT NULL)::INT,
          tenant_id NULLS LAST, business_line NULLS LAST, device_type NULLS LAST,
          publisher_id NULLS LAST) = 1)"""


DEVIATION_DRIVERS_SQL = f"""
WITH f AS (SELECT visit_date, campaign_id, adgroup_id, publisher_id, visit AS offline, 0 AS online
           FROM offline_visits WHERE exposure_type = 'AD_IMPRESSION' AND {_COUNTED} AND visit > 0
           UNION ALL
           SELECT visit_date, campaign_id, adgroup_id, publisher_id, 0, visit
           FROM online_visits WHERE exposure_type = 'IMPRESSION' AND {_COUNTED} AND visit > 0),
k AS (SELECT campaign_id, list(DISTINCT tenant_id) FILTER (WHERE tenant_id IS NOT NULL) AS tenants,
             list(DISTINCT {_LABEL}) AS lines FROM campaigns GROUP BY 1),
t AS (SELECT adgroup_id, list(DISTINCT device_type) FILTER (WHERE device_type IS NOT NULL) AS devices
      FROM ({DEVICE_CLASSES_SQL}) GROUP BY 1),
c1 AS MATERIALIZED (
    SELECT visit_date, offline, online, publisher_id AS publisher, COALESCE(tenants, []) AS tenants,
           COALESCE(lines, []) AS lines, COALESCE(devices, []) AS devices
    FROM f LEFT JOIN k ON k.campaign_id = f.campaign_id LEFT JOIN t ON t.adgroup_id = f.adgroup_id),
{",".join(_best_segments_sql(rank) for rank in (1, 2, 3))}
SELECT visit_date, rank, tenant_id, business_line, device_type, publisher_id,
       CAST(offline AS BIGINT) AS offline_visits, CAST(online AS BIGINT) AS online_visits, excess
FROM (SELECT 1 AS rank, * FROM b1 UNION ALL SELECT 2, * FROM b2 UNION ALL SELECT 3, * FROM b3)"""


def deviation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the three segments of visits that best explain why the feeds disagree."""
    t = tables(spark, data_dir)
    return drivers.deviation_drivers(drivers.visit_cells(t.offline_visits, t.online_visits,
                                                         t.campaigns, t.adgroup_targeting))
