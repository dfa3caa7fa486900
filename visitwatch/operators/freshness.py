"""Freshness of upstream jobs, read from their hourly completion log.

Each log row says a job key finished one business hour (``year``/``month``/``day``/``hour``)
and when the message was written (``logged_at``). A *component* is a group of job keys.
The probes answer "what is the newest usable day" under different completeness rules; every
probe returns one ``(component, latest_day)`` row per requested component, NULL when nothing
qualifies. ``as_of`` stands in for the wall clock so answers are repeatable.

The component table is built from parameters (a handful of rows), so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwatch.functions import business_day

# Pipeline components and the completion-log keys of the jobs that make them up.
COMPONENTS: dict[str, tuple[str, ...]] = {
    "extract": ("extract_a", "extract_b"),
    "core": ("core_a", "core_b", "core_c", "core_d"),
    "sighting": ("sightings_a", "sightings_b"),
    "visits_us": ("visits_us",),
    "visits_ca": ("visits_ca",),
    "location": ("location",),
    "online_summary": ("online_summary",),
    "offline_attribution": ("offline_attribution",),
    "delivery_summary": ("delivery_summary",),
}

# Every job key that writes to the completion log.
JOB_KEYS = ("visits_us", "visits_ca", "sightings_a", "sightings_b", "online_summary",
            "offline_attribution", "delivery_summary", "extract_a", "extract_b", "location",
            "core_a", "core_b", "core_c", "core_d")

LOOKBACK_DAYS = 31
HOURS_PER_DAY = 24


def component_keys(spark: SparkSession, components: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(component, key)`` rows for the requested components (small, built from parameters)."""
    rows = [(name, key) for name, keys in components.items() for key in keys]
    return F.broadcast(spark.createDataFrame(rows, "component string, key string"))


def _all_components(spark: SparkSession, components: Mapping[str, Sequence[str]]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(c,) for c in components], "component string"))


def _log_with_components(log: DataFrame, components: Mapping[str, Sequence[str]]) -> DataFrame:
    keys = component_keys(log.sparkSession, components)
    return log.join(keys, "key").withColumn("business_day", business_day())


def _per_component(spark: SparkSession, components: Mapping[str, Sequence[str]],
                   answers: DataFrame) -> DataFrame:
    """Left-join answers onto every requested component so none is missing."""
    return (_all_components(spark, components)
            .join(answers, "component", "left")
            .select("component", F.col("latest_day").cast("date").alias("latest_day")))


def _lookback_floor(as_of: str | date, lookback_days: int):
    return F.date_sub(F.lit(str(as_of)).cast("date"), lookback_days)


def latest_complete_day(log: DataFrame, components: Mapping[str, Sequence[str]] = COMPONENTS,
                        as_of: str | date = "2025-01-01",
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Newest business day with exactly 24 rows written inside the lookback.

    Rows are counted, not distinct hours: a full day plus one retry fails, and 23 hours
    plus a retry passes. Only rows with an hour and written after ``as_of - lookback`` count.
    """
    rows = (_log_with_components(log, components)
            .where(F.col("hour").isNotNull()
                   & (F.to_date("logged_at") > _lookback_floor(as_of, lookback_days))))
    days = (rows.groupBy("component", "business_day").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == HOURS_PER_DAY))
    answers = days.groupBy("component").agg(F.max("business_day").alias("latest_day"))
    return _per_component(log.sparkSession, components, answers)


def latest_logged_day(log: DataFrame, components: Mapping[str, Sequence[str]] = COMPONENTS,
                      as_of: str | date = "2025-01-01",
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Newest business day with any row whose business day is inside the lookback."""
    rows = (_log_with_components(log, components)
            .where(F.col("business_day") > _lookback_floor(as_of, lookback_days)))
    answers = rows.groupBy("component").agg(F.max("business_day").alias("latest_day"))
    return _per_component(log.sparkSession, components, answers)


def latest_quorum_day(log: DataFrame, components: Mapping[str, Sequence[str]] = COMPONENTS,
                      as_of: str | date = "2025-01-01", min_rows: int = 2,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Newest business day whose 24 hours each have ``min_rows`` rows from the component's keys.

    Any mix of keys counts towards an hour, so one key logged twice is enough.
    """
    rows = (_log_with_components(log, components)
            .where(F.col("hour").isNotNull()
                   & (F.col("business_day") > _lookback_floor(as_of, lookback_days))))
    hours = (rows.groupBy("component", "business_day", "hour")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows))
    days = (hours.groupBy("component", "business_day").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == HOURS_PER_DAY))
    answers = days.groupBy("component").agg(F.max("business_day").alias("latest_day"))
    return _per_component(log.sparkSession, components, answers)


def last_reported_day(log: DataFrame,
                      components: Mapping[str, Sequence[str]] = COMPONENTS) -> DataFrame:
    """Business day named by the most recently written row of each component.

    An aggregate of ``(logged_at, business_day)`` structs replaces a sort: among rows tied on
    the newest write time the later valid day wins, and NULL only if none is valid.
    """
    rows = _log_with_components(log, components)
    newest = F.max(F.struct(F.col("logged_at"), F.col("business_day")))
    answers = (rows.groupBy("component").agg(newest.alias("m"))
               .select("component", F.col("m.business_day").alias("latest_day")))
    return _per_component(log.sparkSession, components, answers)


def joint_ready_day(online_day, offline_day):
    """The earlier of two readiness marks, NULL when either is missing (column expression)."""
    return F.when(online_day.isNotNull() & offline_day.isNotNull(),
                  F.least(online_day, offline_day))


def joint_ready(log: DataFrame, as_of: str | date = "2025-01-01",
                online_key: str = "online_summary",
                offline_key: str = "offline_attribution") -> DataFrame:
    """One row: the online and offline jobs' newest logged days and the day both reached."""
    marks = latest_logged_day(log, {"online": (online_key,), "offline": (offline_key,)}, as_of)
    row = marks.groupBy().agg(
        F.max(F.when(F.col("component") == "online", F.col("latest_day"))).alias("online_day"),
        F.max(F.when(F.col("component") == "offline", F.col("latest_day"))).alias("offline_day"))
    return row.withColumn("ready_day", joint_ready_day(F.col("online_day"), F.col("offline_day")))


def high_water_mark(df: DataFrame, date_col: str) -> DataFrame:
    """Newest date in a column: the greatest value first, then read as a date (one row).

    For ISO text the greatest text is the newest date; a value that is not a valid date
    gives NULL, and so does an empty table.
    """
    return df.agg(F.max(date_col).alias("m")).select(
        F.col("m").try_cast("date").alias("newest_day"))


# Columns of the one-row freshness report, in order, with the rule that fills each.
SNAPSHOT_COLUMNS = (
    ("date_latest_extract", "quorum", ("extract_a", "extract_b")),
    ("date_latest_location", "complete", ("location",)),
    ("date_latest_core", "quorum", ("core_a", "core_b", "core_c", "core_d")),
    ("date_latest_sighting", "quorum", ("sightings_a", "sightings_b")),
    ("date_latest_truevisit", "complete", ("visits_us",)),
    ("date_latest_offline", "reported", ("offline_attribution",)),
    ("date_latest_final_table", "table", ()),
    ("date_latest_online", "reported", ("online_summary",)),
)


def status_snapshot(log: DataFrame, final_table_mark: DataFrame,
                    as_of: str | date = "2025-01-01",
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The one-row freshness report: ``as_of`` then the newest usable day of eight components.

    ``final_table_mark`` is a one-row ``newest_day`` frame (see :func:`high_water_mark`).
    The answers are stacked as ``(column, day)`` rows and pivoted with explicit values, which
    yields exactly one row even when the log is empty.
    """
    rules = {"quorum": {}, "complete": {}, "reported": {}}
    for column, rule, keys in SNAPSHOT_COLUMNS:
        if rule in rules:
            rules[rule][column] = keys
    parts = [
        latest_quorum_day(log, rules["quorum"], as_of, lookback_days=lookback_days),
        latest_complete_day(log, rules["complete"], as_of, lookback_days),
        last_reported_day(log, rules["reported"]),
        final_table_mark.select(F.lit("date_latest_final_table").alias("component"),
                                F.col("newest_day").alias("latest_day")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    names = [c for c, _, _ in SNAPSHOT_COLUMNS]
    wide = stacked.groupBy().pivot("component", names).agg(F.max("latest_day"))
    return wide.select(F.lit(str(as_of)).cast("date").alias("date_latest_refresh"),
                       *[F.col(n).cast("date").alias(n) for n in names])


def component_lag(snapshot: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """One row per report column: component, its day, the delay in days and a status."""
    names = [c for c, _, _ in SNAPSHOT_COLUMNS]
    stack = ", ".join(f"'{n.removeprefix('date_latest_')}', {n}" for n in names)
    rows = snapshot.selectExpr("date_latest_refresh",
                               f"stack({len(names)}, {stack}) as (component, latest_day)")
    lag = F.datediff("date_latest_refresh", "latest_day")
    status = (F.when(F.col("latest_day").isNull(), "missing")
              .when(lag > max_lag_days, "late").otherwise("ok"))
    return rows.select("component", "latest_day", lag.cast("int").alias("lag_days"),
                       status.alias("status"))


def _valid_hour_rows(log: DataFrame) -> DataFrame:
    return (log.withColumn("business_day", business_day())
            .where(F.col("hour").isNotNull() & F.col("business_day").isNotNull()))


def status_retries(log: DataFrame) -> DataFrame:
    """Job hours logged more than once, with the first and last write times."""
    return (_valid_hour_rows(log)
            .groupBy("key", F.col("business_day").alias("day"), "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("logged_at").alias("first_logged_at"),
                 F.max("logged_at").alias("last_logged_at"))
            .where(F.col("rows") >= 2))


def _hour_end(day_col: str = "business_day", hour_col: str = "hour"):
    return F.timestamp_add("HOUR", F.col(hour_col) + 1, F.col(day_col).cast("timestamp_ntz"))


def status_replays(log: DataFrame, min_delay_hours: int = 24) -> DataFrame:
    """Rows written more than ``min_delay_hours`` after the end of the hour they report."""
    rows = _valid_hour_rows(log).withColumn("hour_end", _hour_end())
    delay_us = F.timestamp_diff("MICROSECOND", F.col("hour_end"), F.col("logged_at"))
    return (rows.where(delay_us > min_delay_hours * 3_600_000_000)
            .select("key", F.col("business_day").alias("day"), "hour", "logged_at",
                    F.floor(delay_us / F.lit(3_600_000_000)).cast("bigint")
                    .alias("delay_hours")))


def component_completion_delay(log: DataFrame) -> DataFrame:
    """When each job key's day became complete (every hour 0-23 logged) and how late that was."""
    rows = _valid_hour_rows(log).where(F.col("hour").between(0, 23))
    first = rows.groupBy("key", "business_day", "hour").agg(F.min("logged_at").alias("first"))
    days = (first.groupBy("key", "business_day")
            .agg(F.count(F.lit(1)).alias("hours"), F.max("first").alias("completed_at"))
            .where(F.col("hours") == HOURS_PER_DAY))
    day_end = F.date_add("business_day", 1).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", day_end, F.col("completed_at")) / F.lit(3.6e9)
    return days.select("key", F.col("business_day").alias("day"), "completed_at",
                       delay.alias("delay_hours"))


def status_missing_hours(log: DataFrame, start: str, end: str,
                         keys: Sequence[str] = JOB_KEYS) -> DataFrame:
    """Every (key, day, hour) of the range with no completion row.

    The expected grid comes from the parameters (keys x days x 24); logged hours are reduced
    to distinct tuples before the anti join.
    """
    spark = log.sparkSession
    grid = (spark.createDataFrame([(k,) for k in keys], "key string")
            .select("key", F.explode(F.sequence(F.lit(start).cast("date"),
                                                F.lit(end).cast("date"))).alias("day"))
            .select("key", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    logged = (_valid_hour_rows(log)
              .select("key", F.col("business_day").alias("day"), "hour").distinct())
    return grid.join(logged, ["key", "day", "hour"], "left_anti")


def freshness_history(log: DataFrame, components: Mapping[str, Sequence[str]],
                      first_eval: str, last_eval: str,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The exact-24-rows answer as it would have been on each evaluation day.

    On evaluation day E a row counts when it was written before E and on a date after
    ``E - lookback``. A row therefore matters for at most ``lookback - 1`` evaluation days,
    so each row is copied to exactly those days (a bounded fan-out, not a cross join).
    """
    spark = log.sparkSession
    rows = (_log_with_components(log, components).where(F.col("hour").isNotNull())
            .withColumn("written", F.to_date("logged_at")))
    lo, hi = F.lit(first_eval).cast("date"), F.lit(last_eval).cast("date")
    first = F.greatest(F.date_add("written", 1), lo)
    last = F.least(F.date_add("written", lookback_days - 1), hi)
    spread = (rows.where(first <= last)
              .select("component", "business_day",
                      F.explode(F.sequence(first, last)).alias("as_of")))
    days = (spread.groupBy("component", "as_of", "business_day")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == HOURS_PER_DAY))
    answers = days.groupBy("component", "as_of").agg(F.max("business_day").alias("latest_day"))
    grid = (spark.createDataFrame([(c,) for c in components], "component string")
            .select("component", F.explode(F.sequence(lo, hi)).alias("as_of")))
    return grid.join(answers, ["component", "as_of"], "left").select(
        "component", "as_of", "latest_day")
