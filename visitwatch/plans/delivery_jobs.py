"""Jobs over campaign delivery: the published delivery table and delivery audits.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over the input tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitwatch.operators import delivery, freshness
from visitwatch.plans.freshness_jobs import _FLOOR, _KEY_LOG
from visitwatch.plans.tables import (
    AS_OF,
    DELIVERY_FIRST_DAY,
    VISITS_FIRST_DAY,
    VISITS_LAST_DAY,
    tables,
)

_COUNTED = "lag_bucket_id IS NOT NULL AND lag_bucket_id NOT IN ('-1', '7', '8')"
_DEVICE_TYPE = """CASE WHEN constraints IN ('app', 'web', 'app,web', 'web,app') THEN 'mobile'
            WHEN constraints = 'desktop' THEN 'desktop' WHEN constraints = 'ott' THEN 'ott'
            WHEN constraints IN ('ctv', 'ott,ctv', 'ctv,ott') THEN 'ctv' END"""

DEVICE_CLASSES_SQL = f"""
SELECT adgroup_id, constraints, {_DEVICE_TYPE} AS device_type
FROM adgroup_targeting WHERE target_type = 6"""

DELIVERY_READY_SQL = f"""(SELECT max(bday) FROM {_KEY_LOG}
    WHERE key = 'delivery_summary' AND bday > {_FLOOR})"""


def campaign_delivery_sql(first_day: str, last_day_sql: str) -> str:
    """Delivery rows of live display ad groups for an inclusive day range, fan-out kept."""
    return f"""
SELECT d.date, d.campaign_id, d.adgroup_id, dc.device_type, b.total_budget,
       CAST(SUM(d.ad_impression) AS BIGINT) AS impressions
FROM ad_delivery d
JOIN adgroups a ON a.adgroup_id = d.adgroup_id AND a.adgroup_type = 'DISPLAY' AND a.del = 0
     AND a.adgroup_status = 'ACTIVE' AND a.enable_store_visitation = 1
LEFT JOIN adgroup_budgets b ON b.adgroup_id = d.adgroup_id
LEFT JOIN ({DEVICE_CLASSES_SQL}) dc ON dc.adgroup_id = d.adgroup_id
WHERE d.ad_impression > 0 AND d.date >= DATE '{first_day}' AND d.date <= {last_day_sql}
GROUP BY 1, 2, 3, 4, 5"""


CAMPAIGN_DELIVERY_SQL = campaign_delivery_sql(DELIVERY_FIRST_DAY, DELIVERY_READY_SQL)

ADGROUP_DIMENSION_FANOUT_SQL = """
WITH ids AS (SELECT adgroup_id FROM adgroups UNION SELECT adgroup_id FROM adgroup_budgets
             UNION SELECT adgroup_id FROM adgroup_targeting),
a AS (SELECT adgroup_id, COUNT(*) AS n FROM adgroups GROUP BY 1),
b AS (SELECT adgroup_id, COUNT(*) AS n FROM adgroup_budgets GROUP BY 1),
t AS (SELECT adgroup_id, COUNT(*) AS n FROM adgroup_targeting WHERE target_type = 6 GROUP BY 1),
c AS (SELECT ids.adgroup_id, COALESCE(a.n, 0) AS adgroup_rows, COALESCE(b.n, 0) AS budget_rows,
             COALESCE(t.n, 0) AS device_rows
      FROM ids LEFT JOIN a USING (adgroup_id) LEFT JOIN b USING (adgroup_id)
      LEFT JOIN t USING (adgroup_id) WHERE ids.adgroup_id IS NOT NULL)
SELECT adgroup_id, CAST(adgroup_rows AS BIGINT) AS adgroup_rows,
       CAST(budget_rows AS BIGINT) AS budget_rows, CAST(device_rows AS BIGINT) AS device_rows,
       CAST(greatest(adgroup_rows, 1) * greatest(budget_rows, 1) * greatest(device_rows, 1)
            AS BIGINT) AS factor
FROM c WHERE adgroup_rows > 1 OR budget_rows > 1 OR device_rows > 1"""

ORPHAN_DELIVERY_ROWS_SQL = """
WITH r AS (SELECT d.*,
             (d.adgroup_id IS NULL OR d.adgroup_id NOT IN (SELECT adgroup_id FROM adgroups
                                                           WHERE adgroup_id IS NOT NULL))
                 AS oa,
             d.campaign_id NOT IN (SELECT campaign_id FROM campaigns) AS oc
           FROM ad_delivery d)
SELECT date, CAST(COUNT(*) FILTER (WHERE oa) AS BIGINT) AS orphan_adgroup_rows,
       CAST(COUNT(*) FILTER (WHERE oc) AS BIGINT) AS orphan_campaign_rows,
       CAST(COALESCE(SUM(ad_impression) FILTER (WHERE (oa OR oc) AND ad_impression > 0), 0)
            AS BIGINT) AS orphan_impressions
FROM r GROUP BY date HAVING COUNT(*) FILTER (WHERE oa OR oc) > 0"""

LATE_DELIVERY_ROWS_SQL = """
SELECT date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE loaded_at >= CAST(date + 3 AS TIMESTAMP)) AS BIGINT)
           AS late_rows,
       CAST(COALESCE(SUM(ad_impression) FILTER (WHERE loaded_at >= CAST(date + 3 AS TIMESTAMP)
                                                AND ad_impression > 0), 0) AS BIGINT)
           AS late_impressions,
       max(loaded_at) AS last_loaded_at
FROM ad_delivery GROUP BY date"""

TENANT_DAILY_IMPRESSIONS_SQL = """
WITH ct AS (SELECT DISTINCT campaign_id, tenant_id FROM campaigns)
SELECT ct.tenant_id, d.date, CAST(SUM(d.ad_impression) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(d.ad_click), 0) AS BIGINT) AS clicks,
       CAST(COUNT(DISTINCT d.campaign_id) AS BIGINT) AS campaigns
FROM ad_delivery d LEFT JOIN ct ON ct.campaign_id = d.campaign_id
WHERE d.ad_impression > 0 GROUP BY 1, 2"""

ACCOUNT_MONTHLY_IMPRESSIONS_SQL = """
WITH ca AS (SELECT DISTINCT campaign_id, account_id FROM campaigns)
SELECT ca.account_id, CAST(date_trunc('month', d.date) AS DATE) AS month,
       CAST(SUM(d.ad_impression) AS BIGINT) AS impressions,
       CAST(COUNT(DISTINCT d.date) AS BIGINT) AS active_days
FROM ad_delivery d LEFT JOIN ca ON ca.campaign_id = d.campaign_id
WHERE d.ad_impression > 0 GROUP BY 1, 2"""

CAMPAIGN_VISIT_RATE_SQL = f"""
WITH v AS (SELECT campaign_id, visit_date AS day_text, SUM(visit) AS visits
           FROM offline_visits
           WHERE exposure_type = 'AD_IMPRESSION' AND {_COUNTED}
             AND visit_date >= '{VISITS_FIRST_DAY}' AND visit_date <= '{VISITS_LAST_DAY}'
           GROUP BY 1, 2),
i AS (SELECT campaign_id, strftime(date, '%Y-%m-%d') AS day_text,
             SUM(ad_impression) AS impressions
      FROM ad_delivery WHERE ad_impression > 0
        AND date BETWEEN DATE '{VISITS_FIRST_DAY}' AND DATE '{VISITS_LAST_DAY}'
      GROUP BY 1, 2)
SELECT COALESCE(v.campaign_id, i.campaign_id) AS campaign_id,
       try_cast(COALESCE(v.day_text, i.day_text) AS DATE) AS date,
       CAST(COALESCE(i.impressions, 0) AS BIGINT) AS impressions,
       CAST(COALESCE(v.visits, 0) AS BIGINT) AS visits,
       CASE WHEN COALESCE(i.impressions, 0) = 0 THEN NULL
            ELSE COALESCE(v.visits, 0) * 1000.0 / i.impressions END AS visits_per_mille
FROM v FULL OUTER JOIN i ON v.campaign_id = i.campaign_id AND v.day_text = i.day_text"""

VISITS_BY_DEVICE_CLASS_SQL = f"""
WITH o AS (SELECT visit_date, adgroup_id, visit FROM offline_visits
           WHERE exposure_type = 'AD_IMPRESSION' AND {_COUNTED}),
cls AS (SELECT DISTINCT adgroup_id, device_type FROM ({DEVICE_CLASSES_SQL})
        WHERE device_type IS NOT NULL)
SELECT o.visit_date, cls.device_type, CAST(SUM(o.visit) AS BIGINT) AS visits,
       CAST(COUNT(DISTINCT o.adgroup_id) AS BIGINT) AS adgroups
FROM o LEFT JOIN cls ON o.adgroup_id = cls.adgroup_id GROUP BY 1, 2"""


def delivery_ready_day(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> date | None:
    """Newest business day logged by the delivery-summary job inside the lookback.

    One date is collected to the driver: it bounds the refresh range.
    """
    log = tables(spark, data_dir).status_log
    marks = freshness.latest_logged_day(log, {"delivery": ("delivery_summary",)}, as_of)
    return marks.first()["latest_day"]


def device_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device class of every device-targeting row."""
    return delivery.device_classes(tables(spark, data_dir).adgroup_targeting)


def campaign_delivery(spark: SparkSession, data_dir: str, start: str = DELIVERY_FIRST_DAY,
                      end=None) -> DataFrame:
    """Daily impressions of live display ad groups from ``start`` to the ready day."""
    t = tables(spark, data_dir)
    if end is None:
        end = delivery_ready_day(spark, data_dir)
    end = None if end is None else str(end)
    rows = delivery.campaign_delivery(t.ad_delivery, t.adgroups, t.adgroup_budgets,
                                      t.adgroup_targeting, start, end)
    return rows if end is not None else rows.limit(0)


def adgroup_dimension_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad groups whose dimension rows multiply delivery impressions."""
    t = tables(spark, data_dir)
    return delivery.adgroup_dimension_fanout(t.adgroups, t.adgroup_budgets, t.adgroup_targeting)


def orphan_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, delivery rows whose ad group or campaign is unknown."""
    t = tables(spark, data_dir)
    return delivery.orphan_delivery_rows(t.ad_delivery, t.adgroups, t.campaigns)


def late_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day, rows that landed three or more days late."""
    return delivery.late_delivery_rows(tables(spark, data_dir).ad_delivery)


def tenant_daily_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and campaigns per tenant and day."""
    t = tables(spark, data_dir)
    return delivery.tenant_daily_impressions(t.ad_delivery, t.campaigns)


def account_monthly_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and active days per account and month."""
    t = tables(spark, data_dir)
    return delivery.account_monthly_impressions(t.ad_delivery, t.campaigns)


def campaign_visit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline visits per thousand impressions per campaign and day."""
    t = tables(spark, data_dir)
    return delivery.campaign_visit_rate(t.offline_visits, t.ad_delivery, VISITS_FIRST_DAY,
                                        VISITS_LAST_DAY)


def visits_by_device_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline visits per day and targeted device class."""
    t = tables(spark, data_dir)
    return delivery.visits_by_device_class(t.offline_visits, t.adgroup_targeting)
