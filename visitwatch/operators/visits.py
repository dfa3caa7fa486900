"""True visits: device sightings at places, counted as distinct device-place pairs per hour.

A sighting counts when its hour bucket is well formed, the country is one of the requested
ones (exact text), the device is not an employee's, the place is open and the proximity
mode is known (not NULL, not the literal ``NA``). Each publisher id in the sighting is
looked up; unknown ids drop, and a sighting with no known publisher disappears.

Hourly numbers are distinct pairs per hour; daily numbers are sums of the hourly ones, so a
device seen at one place during three hours counts three times in its day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.functions import hour_bucket_day, hour_bucket_end, is_well_formed_hour

COUNTRIES = ("us", "ca")


def kept_visits(true_visits: DataFrame, countries: Sequence[str] | None = COUNTRIES,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Sightings that pass the quality filters, optionally bounded to local days.

    ``start``/``end`` (inclusive ISO days) become text bounds on ``hour_local`` so they reach
    the Parquet scan. ``countries=None`` keeps every country.
    """
    rows = true_visits.where((F.col("is_employee") == 0) & (F.col("is_open") == 1)
                             & F.col("proximity_mode").isNotNull()
                             & (F.col("proximity_mode") != "NA"))
    if countries is not None:
        rows = rows.where(F.col("country").isin(*countries))
    if start is not None:
        rows = rows.where(F.col("hour_local") >= f"{start} 00")
    if end is not None:
        rows = rows.where(F.col("hour_local") <= f"{end} 23")
    # The pattern test is the costly predicate, so it runs after the cheap ones.
    return rows.where(is_well_formed_hour("hour_local"))


def sighting_publishers(visits: DataFrame, publishers: DataFrame,
                        keep: Sequence[str]) -> DataFrame:
    """One row per sighting and distinct known publisher, with the publisher's partner flag.

    The publisher dimension is small, so Spark broadcasts it when its measured size allows;
    repeated ids inside one sighting are removed before the join.
    """
    exploded = visits.select(*keep, F.explode(F.array_distinct("pub_id")).alias("publisher_id"))
    return exploded.join(publishers.select("publisher_id", "is_data_partner"), "publisher_id")


def pair_flags(visits: DataFrame, publishers: DataFrame,
               keys: Sequence[str] = ("country", "hour_local")) -> DataFrame:
    """Distinct device-place pairs per ``keys`` with whether any known publisher is flagged 0/1.

    A NULL ``uid`` or ``poi_hash`` is a value like any other. This is the one wide shuffle of
    the hourly counts; map-side partial aggregation removes repeated sightings first.
    """
    rows = sighting_publishers(visits, publishers, [*keys, "uid", "poi_hash"])
    flag = F.col("is_data_partner")
    return rows.groupBy(*keys, "uid", "poi_hash").agg(
        F.bool_or(flag == 0).alias("has_ap"), F.bool_or(flag == 1).alias("has_dp"))


def hourly_true_visits(true_visits: DataFrame, publishers: DataFrame,
                       countries: Sequence[str] = COUNTRIES, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Distinct device-place pairs per country and local hour, in total and per partner flag."""
    pairs = pair_flags(kept_visits(true_visits, countries, start, end), publishers)
    return pairs.groupBy("country", "hour_local").agg(
        F.count(F.lit(1)).alias("true_visit_total"),
        F.count_if(F.col("has_ap")).alias("true_visit_ap"),
        F.count_if(F.col("has_dp")).alias("true_visit_dp"))


def daily_true_visits(true_visits: DataFrame, publishers: DataFrame,
                      countries: Sequence[str] = COUNTRIES, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Hourly true visits summed per country and local day."""
    hourly = hourly_true_visits(true_visits, publishers, countries, start, end)
    return (hourly.groupBy("country", hour_bucket_day("hour_local").alias("date"))
            .agg(F.sum("true_visit_total").alias("true_visit_total"),
                 F.sum("true_visit_ap").alias("true_visit_ap"),
                 F.sum("true_visit_dp").alias("true_visit_dp")))


def partner_overlap_hourly(true_visits: DataFrame, publishers: DataFrame,
                           countries: Sequence[str] = COUNTRIES, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Pairs supplied by both publisher kinds, and pairs whose publishers are all unflagged.

    Together with the hourly measures: total = ap + dp - both + neither.
    """
    pairs = pair_flags(kept_visits(true_visits, countries, start, end), publishers)
    ap = F.coalesce(F.col("has_ap"), F.lit(False))
    dp = F.coalesce(F.col("has_dp"), F.lit(False))
    return pairs.groupBy("country", "hour_local").agg(
        F.count_if(ap & dp).alias("both_pairs"), F.count_if(~ap & ~dp).alias("neither_pairs"))


def visits_with_known_publisher(visits: DataFrame, publishers: DataFrame,
                                keep: Sequence[str]) -> DataFrame:
    """Distinct ``keep`` tuples of sightings that have at least one known publisher."""
    return (sighting_publishers(visits, publishers, keep).select(*keep).distinct())


def place_day_visits(true_visits: DataFrame, publishers: DataFrame,
                     countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Visits of each place per country and day: per hour, distinct devices (NULL is one)."""
    kept = kept_visits(true_visits, countries).where(F.col("poi_hash").isNotNull())
    hourly = visits_with_known_publisher(kept, publishers,
                                         ["country", "hour_local", "poi_hash", "uid"])
    return (hourly.groupBy("country", hour_bucket_day("hour_local").alias("day"), "poi_hash")
            .agg(F.count(F.lit(1)).alias("visits")))


def top_places_daily(true_visits: DataFrame, publishers: DataFrame, top: int = 10,
                     countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """The ``top`` busiest places per country and day, ties broken by place text.

    The rank filter is a group limit, so each task keeps only its local top rows per day
    before the shuffle; a day with very many places never lands whole in one task.
    """
    visits = place_day_visits(true_visits, publishers, countries)
    w = Window.partitionBy("country", "day").orderBy(F.col("visits").desc(),
                                                     F.col("poi_hash").asc())
    return (visits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("country", "day", "rank", "poi_hash", "visits"))


def device_visit_frequency(true_visits: DataFrame, publishers: DataFrame,
                           countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """How many devices visit 1, 2, 3... distinct places per country and day."""
    kept = (kept_visits(true_visits, countries)
            .where(F.col("uid").isNotNull() & F.col("poi_hash").isNotNull())
            .withColumn("day", hour_bucket_day("hour_local")))
    pairs = visits_with_known_publisher(kept, publishers, ["country", "day", "uid", "poi_hash"])
    per_device = pairs.groupBy("country", "day", "uid").agg(F.count(F.lit(1)).alias("places"))
    return per_device.groupBy("country", "day", "places").agg(
        F.count(F.lit(1)).alias("devices"))


def multi_place_devices(true_visits: DataFrame, min_places: int = 5,
                        countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Devices seen at ``min_places`` or more distinct places within one local hour."""
    kept = (kept_visits(true_visits, countries)
            .where(F.col("uid").isNotNull() & F.col("poi_hash").isNotNull()))
    pairs = kept.select("country", "hour_local", "uid", "poi_hash").distinct()
    return (pairs.groupBy("country", "hour_local", "uid")
            .agg(F.count(F.lit(1)).alias("places"))
            .where(F.col("places") >= min_places))


def fraud_free_true_visits(true_visits: DataFrame, publishers: DataFrame, min_places: int = 5,
                           countries: Sequence[str] = COUNTRIES, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Daily true visits with and without devices that were ever at ``min_places`` or more
    distinct places within one local hour, in any of the countries and also outside the days
    asked for.

    Both populations come from the same distinct device-place pairs, which are shuffled once;
    everything after that works on one row per device and day. A NULL ``uid`` is no device.
    """
    rows = kept_visits(true_visits, countries).select(
        "country", "hour_local", "uid", "poi_hash",
        F.explode_outer(F.array_distinct("pub_id")).alias("publisher_id"))
    flag = F.col("is_data_partner")
    pairs = (rows.join(publishers.select("publisher_id", "is_data_partner",
                                         F.lit(True).alias("known")), "publisher_id", "left")
             .groupBy("country", "hour_local", "uid", "poi_hash")
             .agg(F.bool_or("known").alias("known"), F.bool_or(flag == 0).alias("has_ap"),
                  F.bool_or(flag == 1).alias("has_dp")))
    hours = pairs.groupBy("country", "hour_local", "uid").agg(
        F.count("poi_hash").alias("places"), F.count_if("known").alias("total"),
        F.count_if("has_ap").alias("ap"), F.count_if("has_dp").alias("dp"))
    devices = hours.groupBy("country", hour_bucket_day("hour_local").alias("date"), "uid").agg(
        F.max("places").alias("places"), *(F.sum(c).alias(c) for c in ("total", "ap", "dp")))
    jumps = F.max("places").over(Window.partitionBy("uid")) >= min_places
    devices = devices.withColumn("suspect", F.col("uid").isNotNull() & jumps)
    for bound, inside in ((start, F.col("date") >= start), (end, F.col("date") <= end)):
        devices = devices if bound is None else devices.where(inside)
    clean = {f"clean_{c}": F.coalesce(F.sum(F.when(~F.col("suspect"), F.col(c))), F.lit(0))
             for c in ("total", "ap", "dp")}
    return (devices.where("total > 0").groupBy("country", "date")
            .agg(F.sum("total").alias("true_visit_total"),
                 *(value.alias(name) for name, value in clean.items()),
                 F.count_if("suspect").alias("suspect_devices"))
            .withColumn("removed_share", (F.col("true_visit_total") - F.col("clean_total"))
                        / F.col("true_visit_total")))


def publisher_sighting_share(true_visits: DataFrame, publishers: DataFrame,
                             countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """True visits supplied by each publisher per day (hourly distinct pairs summed).

    Countries are pooled: the same pair seen in two countries in one hour counts once.
    """
    kept = kept_visits(true_visits, countries)
    rows = sighting_publishers(kept, publishers, ["hour_local", "uid", "poi_hash"])
    pairs = rows.select("publisher_id", "is_data_partner", "hour_local", "uid",
                        "poi_hash").distinct()
    return (pairs.groupBy("publisher_id", hour_bucket_day("hour_local").alias("day"))
            .agg(F.count(F.lit(1)).alias("true_visits"),
                 F.max("is_data_partner").alias("is_data_partner"))
            .select("publisher_id", "day", "is_data_partner", "true_visits"))


def visit_quality_funnel(true_visits: DataFrame, publishers: DataFrame) -> DataFrame:
    """Rows surviving each quality filter in turn, per stored country and day.

    The publisher test needs a per-row existence check. Rows are first counted per country,
    day and publisher list, and only the distinct lists are exploded and looked up, so the
    lookup never sees every sighting.
    """
    rows = (true_visits.where(is_well_formed_hour("hour_local"))
            .select("country", hour_bucket_day("hour_local").alias("day"), "pub_id",
                    "is_employee", "is_open", "proximity_mode"))
    non_employee = F.col("is_employee") == 0
    is_open = non_employee & (F.col("is_open") == 1)
    proximity = (is_open & F.col("proximity_mode").isNotNull()
                 & (F.col("proximity_mode") != "NA"))
    per_list = rows.groupBy("country", "day", "pub_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(non_employee).alias("non_employee_rows"),
        F.count_if(is_open).alias("open_rows"),
        F.count_if(proximity).alias("proximity_rows"))
    lists = per_list.where(F.col("proximity_rows") > 0).select("pub_id").distinct()
    known_lists = (lists.select("pub_id", F.explode(F.array_distinct("pub_id"))
                                .alias("publisher_id"))
                   .join(publishers.select("publisher_id"), "publisher_id", "left_semi")
                   .select("pub_id").distinct().withColumn("known", F.lit(True)))
    flagged = per_list.join(known_lists, "pub_id", "left")
    return flagged.groupBy("country", "day").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("non_employee_rows").alias("non_employee_rows"),
        F.sum("open_rows").alias("open_rows"),
        F.sum("proximity_rows").alias("proximity_rows"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("proximity_rows"))), F.lit(0))
        .alias("publisher_rows"))


def late_sighting_share(true_visits: DataFrame, late_hours: int = 2,
                        very_late_hours: int = 48) -> DataFrame:
    """Sightings per stored country and day, and how many arrived late after their hour."""
    rows = true_visits.where(is_well_formed_hour("hour_local"))
    end = hour_bucket_end("hour_local")
    late = F.col("received_at") > end + F.expr(f"INTERVAL {late_hours} HOURS")
    very_late = F.col("received_at") > end + F.expr(f"INTERVAL {very_late_hours} HOURS")
    return (rows.groupBy("country", hour_bucket_day("hour_local").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.count_if(very_late).alias("very_late_rows")))


def hour_of_day_profile(hourly: DataFrame, start: str, end: str,
                        countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Mean and peak hourly total per country and hour of day over every day of the range.

    Hours without a row count as 0. The country-by-hour grid comes from the parameters, so
    every pair gets a row even without data.
    """
    spark = hourly.sparkSession
    n_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    grid = (spark.createDataFrame([(c,) for c in countries], "country string")
            .select("country", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")))
    in_range = hourly.where((F.col("hour_local") >= f"{start} 00")
                            & (F.col("hour_local") <= f"{end} 23"))
    per_hour = (in_range.groupBy("country",
                                 F.substring("hour_local", 12, 2).cast("int").alias("hour_of_day"))
                .agg(F.sum("true_visit_total").alias("total"),
                     F.max("true_visit_total").alias("peak"),
                     F.count(F.lit(1)).alias("hours_with_rows")))
    peak = F.coalesce("peak", F.lit(0))
    # An hour missing on some day contributes a 0, which can be the peak.
    peak = F.when(F.coalesce("hours_with_rows", F.lit(0)) < n_days,
                  F.greatest(peak, F.lit(0))).otherwise(peak)
    # per_hour has at most 24 rows per country, so broadcasting it is bounded.
    return (grid.join(F.broadcast(per_hour), ["country", "hour_of_day"], "left")
            .select("country", "hour_of_day",
                    (F.coalesce("total", F.lit(0)) / F.lit(float(n_days))).alias("avg_total"),
                    peak.cast("bigint").alias("max_total")))


def malformed_visits(true_visits: DataFrame) -> DataFrame:
    """Sightings whose hour bucket is not well formed (NULL included), columns unchanged."""
    return true_visits.where(~is_well_formed_hour("hour_local"))
