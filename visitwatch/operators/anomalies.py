"""Anomalous tenant-days: a model of both attribution feeds, calibrated on reviewed days.

A day is compared with the tenant's own past only, so every window holds at most one row per tenant
and day of the calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.operators.models import _fit_forest, _with_probability

HISTORY_DAYS = 56
MIN_HISTORY = 7
LEAST_SPREAD = 0.1
FEATURES = ["offline_jump", "weekday_jump", "online_jump", "gap_jump"]


def day_features(daily: DataFrame) -> DataFrame:
    """``daily`` (``tenant_id``, ``visit_date``, ``offline_visits``, ``online_visits``) with how far
    each day lies from the median of the tenant's preceding ``HISTORY_DAYS``.

    Distances are differences of logarithms in units of their usual spread (the middle half of past
    days), so that tenants with few and with many visits compare: of the offline feed, also against
    the same weekday, of the online feed, and of the gap between both. Unknown ones are 0. ``history`` is
    the number of past days, ``expected_visits`` the median of the same weekday.
    """
    def past(*keys: str):
        return (Window.partitionBy("tenant_id", *keys).orderBy(F.unix_date("visit_date"))
                .rangeBetween(-HISTORY_DAYS, -1))

    def quartiles(value: Column, *keys: str) -> Column:
        # Exact for so few values.
        return F.percentile_approx(value, [0.25, 0.5, 0.75]).over(past(*keys))

    def jump(value: Column, *keys: str) -> Column:
        q = quartiles(value, *keys)
        return F.coalesce((value - q[1]) / F.greatest(q[2] - q[0], F.lit(LEAST_SPREAD)), F.lit(0.0))

    offline, online = F.log1p("offline_visits"), F.log1p("online_visits")
    rows = daily.withColumn("weekday", F.dayofweek("visit_date"))
    return rows.select(
        *daily.columns, F.count("*").over(past()).alias("history"),
        F.expm1(F.coalesce(quartiles(offline, "weekday")[1], quartiles(offline)[1])).alias("expected_visits"),
        jump(offline).alias("offline_jump"), jump(offline, "weekday").alias("weekday_jump"),
        jump(online).alias("online_jump"), jump(offline - online).alias("gap_jump"))


def reviewed_days(reviews: DataFrame) -> DataFrame:
    """One row per tenant and reviewed day: the counts of its latest review, and ``label`` (1 anomaly,
    0 normal, NULL undecided) of its latest decided one."""
    decided = F.col("verdict").isin("anomaly", "normal")
    return (reviews.groupBy("tenant_id", F.col("day").alias("visit_date"))
            .agg(F.max_by(F.struct("offline_visits", "online_visits"), "review_id").alias("counts"),
                 F.max_by("verdict", F.when(decided, F.col("review_id"))).alias("verdict"))
            .select("tenant_id", "visit_date", "counts.*",
                    F.when(F.col("verdict") == "anomaly", 1.0).when(F.col("verdict") == "normal", 0.0)
                    .alias("label")))


@dataclass
class AnomalyModel:
    """A forest over ``FEATURES`` and the probability from which a day counts as an anomaly."""

    forest: PipelineModel
    threshold: float

    def score(self, features: DataFrame) -> DataFrame:
        """``features`` with ``anomaly_probability`` (NULL with too little history) and
        ``is_anomaly``."""
        scored = _with_probability(self.forest, features, "anomaly_probability")
        known = F.when(F.col("history") >= MIN_HISTORY, F.col("anomaly_probability"))
        return scored.withColumn("anomaly_probability", known).withColumn(
            "is_anomaly", F.coalesce(F.col("anomaly_probability") >= self.threshold, F.lit(False)))


def fit_anomaly_model(features: DataFrame) -> AnomalyModel:
    """Learn from labelled days with enough history. The threshold is the one of twenty that gives
    the best balance of precision and recall (F1) on them."""
    rows = features.where((F.col("history") >= MIN_HISTORY) & F.col("label").isNotNull())
    forest = _fit_forest(rows, FEATURES)
    steps = F.explode(F.array(*(F.lit(i / 20) for i in range(1, 20)))).alias("threshold")
    judged = _with_probability(forest, rows, "p").select("label", "p", steps)
    found = F.col("p") >= F.col("threshold")
    hits = F.count_if(found & (F.col("label") == 1))
    balance = 2 * hits / (F.count_if(found) + F.count_if(F.col("label") == 1))
    best = judged.groupBy("threshold").agg(balance.alias("f1")).orderBy(F.desc("f1"), "threshold")
    return AnomalyModel(forest, best.first()["threshold"])
