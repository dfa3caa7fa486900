"""Weekly forecasts of daily visits by exponential smoothing, and their error on past weeks.

Every forecast starts from an origin, the last day of its history. Its tables hold one row per
tenant, origin and day of history, whatever the size of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 56
# Weight that each day loses against the next; 0 is the plain mean of the weekday.
SMOOTHING = (0.0, 0.02, 0.05, 0.1, 0.2)
# How many weeks of the tenant's mean over all weekdays enter the mean of each weekday, which would
# otherwise rest on few days.
POOLED_WEEKS = 4
# Past weeks on which a tenant's smoothing is chosen.
CHOICE_WEEKS = 3


def _candidates(daily: DataFrame, origins: int) -> DataFrame:
    """Forecasts of the seven days after each of the newest ``origins`` week ends, per smoothing.

    A day's forecast is the mean of its weekday times the smoothed ratio of recent visits to the
    means of their weekdays. Days without a row count as 0.
    """
    span = daily.agg(F.struct(F.min("visit_date").alias("first"),
                              F.max("visit_date").alias("last"))).scalar()
    days = (daily.select("tenant_id").distinct()
            .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(origins - 1))))
            .withColumn("origin", F.date_sub(span["last"], F.col("week") * 7))
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_DAYS - 1))))
            .withColumn("visit_date", F.date_sub("origin", F.col("age")))
            .where(F.col("visit_date") >= span["first"]))
    weekday = Window.partitionBy("tenant_id", "origin", "weekday")
    history = (days.join(daily.select("tenant_id", "visit_date", "offline_visits"),
                         ["tenant_id", "visit_date"], "left")
               .withColumn("visits", F.coalesce("offline_visits", F.lit(0)).cast("double"))
               .withColumn("weekday", F.dayofweek("visit_date"))
               .withColumn("usual", (F.sum("visits").over(weekday) + POOLED_WEEKS
                                     * F.avg("visits").over(Window.partitionBy("tenant_id", "origin")))
                           / (F.count("*").over(weekday) + POOLED_WEEKS)))

    def ratio(smoothing: float):
        weight = F.pow(F.lit(1 - smoothing), F.col("age"))
        return F.coalesce(F.try_divide(F.sum(weight * F.col("visits")),
                                       F.sum(weight * F.col("usual"))), F.lit(0.0))

    levels = history.groupBy("tenant_id", "origin").agg(
        F.array(*(F.struct(F.lit(s).alias("smoothing"), ratio(s).alias("ratio"))
                  for s in SMOOTHING)).alias("levels"))
    # The last seven days of history have every weekday once.
    ahead = history.where("age < 7").select(
        "tenant_id", "origin", "usual", F.date_add("visit_date", 7).alias("forecast_date"))
    return (ahead.join(levels, ["tenant_id", "origin"]).withColumn("level", F.explode("levels"))
            .select("tenant_id", "origin", "forecast_date", "level.smoothing",
                    (F.col("usual") * F.col("level.ratio")).alias("forecast_visits")))


def weekly_forecasts(daily: DataFrame, weeks: int = 1) -> DataFrame:
    """Forecasts of daily offline visits per tenant after each of the newest ``weeks`` week ends.

    Every tenant gets the smoothing with the least absolute error over the ``CHOICE_WEEKS`` weeks
    before the origin. ``lower`` and ``upper`` lie two root mean squared errors of those weeks away.
    ``visits`` are the real ones, NULL for days after the end of ``daily``.
    """
    last = daily.agg(F.max("visit_date")).scalar()
    actual = daily.select("tenant_id", F.col("visit_date").alias("forecast_date"), "offline_visits")
    rows = (_candidates(daily, weeks + CHOICE_WEEKS)
            .join(actual, ["tenant_id", "forecast_date"], "left")
            .withColumn("visits", F.when(F.col("forecast_date") <= last,
                                         F.coalesce("offline_visits", F.lit(0)))))
    error = F.col("visits") - F.col("forecast_visits")
    keys = ["tenant_id", "origin", "smoothing"]
    before = (Window.partitionBy("tenant_id", "smoothing").orderBy(F.unix_date("origin"))
              .rangeBetween(-7 * CHOICE_WEEKS, -7))
    chosen = (rows.groupBy(*keys).agg(F.avg(F.abs(error)).alias("missed"),
                                      F.avg(error * error).alias("squared"))
              .select(*keys, F.avg("missed").over(before).alias("missed"),
                      F.sqrt(F.avg("squared").over(before)).alias("spread"))
              .groupBy("tenant_id", "origin")
              .agg(F.min(F.struct("missed", "smoothing", "spread")).alias("best"))
              .select("tenant_id", "origin", "best.smoothing", "best.spread"))
    point = F.col("forecast_visits")
    return (rows.join(chosen, keys).where(F.col("origin") > F.date_sub(last, 7 * weeks))
            .select("tenant_id", "forecast_date", F.col("origin").alias("history_end"),
                    point, F.greatest(point - 2 * F.col("spread"), F.lit(0.0)).alias("lower"),
                    (point + 2 * F.col("spread")).alias("upper"), "smoothing", "visits"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Per ``method``: forecast days, visits, and the sum of absolute errors as a share of visits."""
    missed = F.sum(F.abs(F.col("visits") - F.col("forecast_visits")))
    return (forecasts.where(F.col("visits").isNotNull()).groupBy("method")
            .agg(F.count("*").alias("days"), F.sum("visits").alias("visits"),
                 F.try_divide(missed, F.sum("visits")).alias("error_share")))
