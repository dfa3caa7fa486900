"""Jobs over the account rollout: cohort snapshots, their sizes, timeline and adoption.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitwatch.operators import accounts, metrics
from visitwatch.plans.attribution_jobs import _LABEL, VISITS_COMPARISON_SQL, visits_comparison
from visitwatch.plans.delivery_jobs import CAMPAIGN_DELIVERY_SQL, campaign_delivery
from visitwatch.plans.tables import (
    AS_OF,
    DEFAULT_ENABLED_SINCE,
    ENROLLED_SINCE,
    HISTORY_FIRST_DAY,
    VISITS_LAST_DAY,
    tables,
)

_ENROLLED = ("(SELECT * FROM account_rollout "
             "WHERE rollout_date IS NOT NULL AND account_id IS NOT NULL)")

ACCOUNT_ACTIVITY_SQL = f"""
SELECT c.account_id, CAST(SUM(d.ad_impression) AS BIGINT) AS ad_impression
FROM ad_delivery d JOIN campaigns c ON c.campaign_id = d.campaign_id
WHERE d.ad_impression > 0 AND d.date >= DATE '{ENROLLED_SINCE}'
  AND c.account_id IN (SELECT account_id FROM {_ENROLLED})
GROUP BY c.account_id"""

PUBLISH_ENROLLED_ACCOUNTS_SQL = f"""
WITH active AS (SELECT account_id FROM ({ACCOUNT_ACTIVITY_SQL}) WHERE ad_impression > 0),
attrs AS (SELECT DISTINCT c.account_id, c.account_name, c.tenant_id, c.tenant_name,
                 {_LABEL} AS business_line,
                 COALESCE(c.account_id IN (SELECT account_id FROM active), false)
                     AS flag_spent_since
          FROM campaigns c WHERE c.account_id IN (SELECT account_id FROM {_ENROLLED}))
SELECT DATE '{AS_OF}' AS date_latest_refresh, e.account_id, e.rollout_date, e.rollout_wave,
       e.enabled_by, e.note, e.updated_at, a.account_name, a.tenant_id, a.tenant_name,
       a.business_line, a.flag_spent_since
FROM {_ENROLLED} e JOIN attrs a ON a.account_id = e.account_id"""

PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL = f"""
WITH cand AS (SELECT * FROM campaigns
              WHERE start_date >= DATE '{DEFAULT_ENABLED_SINCE}' AND account_id IS NOT NULL
                AND account_id NOT IN (SELECT account_id FROM account_rollout
                                       WHERE account_id IS NOT NULL)),
first AS (SELECT account_id, min(start_date) AS rollout_date FROM cand GROUP BY 1)
SELECT DISTINCT DATE '{AS_OF}' AS date_latest_refresh, c.account_id, f.rollout_date,
       c.account_name, c.tenant_id, c.tenant_name, {_LABEL} AS business_line,
       true AS flag_spent_since
FROM cand c JOIN first f ON f.account_id = c.account_id"""

COHORT_COUNTS_SQL = f"""
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM account_rollout WHERE rollout_date IS NOT NULL)
           AS enrolled_rows,
       (SELECT CAST(COUNT(DISTINCT account_id) AS BIGINT)
        FROM ({PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL})) AS default_enabled_accounts"""

ROLLOUT_TIMELINE_SQL = f"""
WITH f AS (SELECT account_id, min(rollout_date) AS day FROM {_ENROLLED} GROUP BY 1),
d AS (SELECT day, COUNT(*) AS new_accounts FROM f GROUP BY 1)
SELECT day, CAST(new_accounts AS BIGINT) AS new_accounts,
       CAST(SUM(new_accounts) OVER (ORDER BY day) AS BIGINT) AS cumulative_accounts
FROM d"""

ROLLOUT_CONFLICTS_SQL = """
SELECT account_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT rollout_date) AS BIGINT) AS distinct_dates,
       bool_or(rollout_date IS NULL) AS has_null_date,
       min(rollout_date) AS earliest_date, max(rollout_date) AS latest_date
FROM account_rollout WHERE account_id IS NOT NULL
GROUP BY account_id HAVING COUNT(*) >= 2"""

ADOPTION_RATE_SQL = f"""
WITH cd AS ({CAMPAIGN_DELIVERY_SQL}),
adopt AS (SELECT account_id, min(rollout_date) AS day FROM (
              SELECT account_id, rollout_date FROM ({PUBLISH_ENROLLED_ACCOUNTS_SQL})
              UNION ALL
              SELECT account_id, rollout_date FROM ({PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL}))
          GROUP BY 1),
ca AS (SELECT c.campaign_id, min(a.day) AS adopted_on
       FROM campaigns c JOIN adopt a ON a.account_id = c.account_id GROUP BY 1),
dd AS (SELECT DISTINCT date, campaign_id FROM cd)
SELECT dd.date, CAST(COUNT(*) AS BIGINT) AS campaigns,
       CAST(COUNT(*) FILTER (WHERE ca.adopted_on <= dd.date) AS BIGINT) AS adopted,
       COUNT(*) FILTER (WHERE ca.adopted_on <= dd.date) / COUNT(*) AS rate
FROM dd LEFT JOIN ca ON ca.campaign_id = dd.campaign_id GROUP BY dd.date"""

TENANT_ADOPTION_RATE_SQL = f"""
WITH cd AS ({CAMPAIGN_DELIVERY_SQL}),
adopt AS (SELECT account_id, min(rollout_date) AS day FROM (
              SELECT account_id, rollout_date FROM ({PUBLISH_ENROLLED_ACCOUNTS_SQL})
              UNION ALL
              SELECT account_id, rollout_date FROM ({PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL}))
          GROUP BY 1),
ca AS (SELECT c.campaign_id, min(a.day) AS adopted_on
       FROM campaigns c JOIN adopt a ON a.account_id = c.account_id GROUP BY 1),
ct AS (SELECT DISTINCT campaign_id, tenant_id FROM campaigns),
dd AS (SELECT DISTINCT cd.date, cd.campaign_id, ct.tenant_id
       FROM cd JOIN ct ON ct.campaign_id = cd.campaign_id)
SELECT dd.date, dd.tenant_id, CAST(COUNT(*) AS BIGINT) AS campaigns,
       CAST(COUNT(*) FILTER (WHERE ca.adopted_on <= dd.date) AS BIGINT) AS adopted,
       COUNT(*) FILTER (WHERE ca.adopted_on <= dd.date) / COUNT(*) AS rate
FROM dd LEFT JOIN ca ON ca.campaign_id = dd.campaign_id GROUP BY dd.date, dd.tenant_id"""

COHORT_VISIT_COMPARISON_SQL = f"""
WITH c AS ({VISITS_COMPARISON_SQL}),
e AS (SELECT DISTINCT account_id FROM ({PUBLISH_ENROLLED_ACCOUNTS_SQL})),
d AS (SELECT DISTINCT account_id FROM ({PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL}))
SELECT visit_date,
       CASE WHEN account_id IN (SELECT account_id FROM e) THEN 'enrolled'
            WHEN account_id IN (SELECT account_id FROM d) THEN 'default_enabled'
            ELSE 'other' END AS cohort,
       CAST(SUM(offline_visits) AS BIGINT) AS offline_visits,
       CAST(COALESCE(SUM(online_visits), 0) AS BIGINT) AS online_visits
FROM c GROUP BY 1, 2"""


ENROLMENT_EFFECT_SQL = f"""
WITH o AS (SELECT DISTINCT campaign_id, account_id FROM campaigns),
e AS (SELECT account_id, date_trunc('month', min(rollout_date)) AS enrolled FROM account_rollout
      WHERE account_id IN (SELECT account_id FROM o) GROUP BY 1 HAVING min(rollout_date) IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(DATE '{HISTORY_FIRST_DAY}', DATE '{VISITS_LAST_DAY}',
                                         INTERVAL 1 MONTH)) AS DATE) AS month),
d AS (SELECT o.account_id, date_trunc('month', d.date) AS month, SUM(d.ad_impression) AS n
      FROM ad_delivery d JOIN o ON o.campaign_id = d.campaign_id WHERE d.ad_impression > 0 GROUP BY 1, 2)
SELECT CAST(datediff('month', e.enrolled, m.month) AS INTEGER) AS months_since, COUNT(*) AS accounts,
       COUNT(d.n) AS active_accounts, CAST(COALESCE(SUM(d.n), 0) AS BIGINT) AS impressions,
       COALESCE(SUM(d.n), 0)::DOUBLE / COUNT(*) AS impressions_per_account
FROM e CROSS JOIN m LEFT JOIN d ON d.account_id = e.account_id AND d.month = m.month GROUP BY 1"""


def enrolment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery of enrolled accounts by months before and after they joined the new workflow."""
    t = tables(spark, data_dir)
    return accounts.enrolment_effect(t.account_rollout, t.campaigns, t.ad_delivery,
                                     HISTORY_FIRST_DAY, VISITS_LAST_DAY)


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions since the cutoff per enrolled account."""
    t = tables(spark, data_dir)
    return accounts.account_activity(t.ad_delivery, t.campaigns, t.account_rollout,
                                     ENROLLED_SINCE)


def enrolled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the enrolled-accounts snapshot for the run date (not written)."""
    t = tables(spark, data_dir)
    return accounts.enrolled_accounts(t.account_rollout, t.campaigns, t.ad_delivery,
                                      ENROLLED_SINCE, AS_OF)


def default_enabled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the default-enabled snapshot for the run date (not written)."""
    t = tables(spark, data_dir)
    return accounts.default_enabled_accounts(t.account_rollout, t.campaigns,
                                             DEFAULT_ENABLED_SINCE, AS_OF)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the two rollout cohorts."""
    rollout = tables(spark, data_dir).account_rollout
    return accounts.cohort_counts(rollout, default_enabled_accounts(spark, data_dir))


def rollout_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts newly enrolled per day and the running total."""
    return accounts.rollout_timeline(tables(spark, data_dir).account_rollout)


def rollout_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts listed more than once in the rollout table."""
    return accounts.rollout_conflicts(tables(spark, data_dir).account_rollout)


def adoption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day, the share of delivering campaigns whose account had adopted."""
    adoption = accounts.account_adoption_day(enrolled_accounts(spark, data_dir),
                                             default_enabled_accounts(spark, data_dir))
    return metrics.adoption_rate(campaign_delivery(spark, data_dir),
                                 tables(spark, data_dir).campaigns, adoption)


def tenant_adoption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day and tenant, the share of delivering campaigns already adopted."""
    adoption = accounts.account_adoption_day(enrolled_accounts(spark, data_dir),
                                             default_enabled_accounts(spark, data_dir))
    return metrics.tenant_adoption_rate(campaign_delivery(spark, data_dir),
                                        tables(spark, data_dir).campaigns, adoption)


def cohort_visit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline and online visits per day by account cohort."""
    return metrics.cohort_visit_comparison(visits_comparison(spark, data_dir),
                                           enrolled_accounts(spark, data_dir),
                                           default_enabled_accounts(spark, data_dir))


ENROLLED_ACCOUNTS_SQL = PUBLISH_ENROLLED_ACCOUNTS_SQL
DEFAULT_ENABLED_ACCOUNTS_SQL = PUBLISH_DEFAULT_ENABLED_ACCOUNTS_SQL
