"""Approximate true-visit measures from mergeable sketches.

Distinct counts use theta sketches, which keep the hashes of up to ``2^SKETCH_LG_K`` values. A
group with fewer distinct values is counted exactly and a larger one within about 0.8 %
(one standard error). Sketches merge map-side and need no shuffle of the values themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitwatch.functions import hour_bucket_day
from visitwatch.operators.visits import (
    COUNTRIES,
    kept_visits,
    place_day_visits,
    sighting_publishers,
)

# log2 of the number of hashes that a sketch keeps.
SKETCH_LG_K = 14


def _distinct(value: Column) -> Column:
    """Estimated number of distinct values that are not NULL; 0 if there are none."""
    sketch = F.theta_sketch_agg(value, SKETCH_LG_K)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def _pair_key() -> Column:
    # A NULL device or place is a value of its own: each part is tagged with whether it is
    # NULL and joined with a separator that cannot occur in the tag.
    def part(c):
        return F.concat(F.when(F.col(c).isNull(), "n").otherwise("v"),
                        F.coalesce(F.col(c), F.lit("")))
    return F.concat_ws("\u0000", part("uid"), part("poi_hash"))


def approx_daily_unique_devices(true_visits: DataFrame,
                                countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Estimated distinct devices per country and day."""
    kept = kept_visits(true_visits, countries).where(F.col("uid").isNotNull())
    # Sketches skip empty text, so a prefix keeps a device with an empty id.
    return (kept.groupBy("country", hour_bucket_day("hour_local").alias("day"))
            .agg(_distinct(F.concat(F.lit("v"), "uid")).alias("devices")))


def approx_hourly_true_visits(true_visits: DataFrame, publishers: DataFrame,
                              countries: Sequence[str] = COUNTRIES, start: str | None = None,
                              end: str | None = None) -> DataFrame:
    """Estimated hourly true visits and partner splits.

    A pair counts in the partner split when any of its known publishers has that flag, so
    each split is a distinct count of the pairs seen with such a publisher: one sketch
    aggregation per hour, without grouping pairs first.
    """
    kept = kept_visits(true_visits, countries, start, end)
    rows = sighting_publishers(kept, publishers, ["country", "hour_local", "uid", "poi_hash"])
    flag = F.col("is_data_partner")
    return rows.groupBy("country", "hour_local").agg(
        _distinct(_pair_key()).alias("true_visit_total"),
        _distinct(F.when(flag == 0, _pair_key())).alias("true_visit_ap"),
        _distinct(F.when(flag == 1, _pair_key())).alias("true_visit_dp"))


def approx_place_visit_percentiles(true_visits: DataFrame, publishers: DataFrame,
                                   countries: Sequence[str] = COUNTRIES,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily place visits per country.

    ``percentile_approx`` keeps a mergeable quantile summary per country, with a rank error
    of at most ``1 / accuracy`` of the number of values; every answer is a value of the list.
    """
    values = place_day_visits(true_visits, publishers, countries)
    q = F.percentile_approx("visits", [0.5, 0.9, 0.99], accuracy)
    per_country = values.groupBy("country").agg(q.alias("q"))
    grid = true_visits.sparkSession.createDataFrame([(c,) for c in countries], "country string")
    return (grid.join(per_country, "country", "left")
            .select("country", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def approx_top_places(true_visits: DataFrame, countries: Sequence[str] = COUNTRIES,
                      min_share: float = 0.01) -> DataFrame:
    """Places holding at least ``min_share`` of their country's kept sightings.

    Counting kept rows per place is one pass with map-side combining, so it is computed
    exactly: ``est_rows`` is the exact count and no place below the share appears. Country
    totals are summed from the per-place counts, so the sightings are scanned once.
    """
    kept = kept_visits(true_visits, countries).where(F.col("poi_hash").isNotNull())
    per_place = kept.groupBy("country", "poi_hash").agg(F.count(F.lit(1)).alias("est_rows"))
    totals = per_place.groupBy("country").agg(F.sum("est_rows").alias("country_rows"))
    # totals holds one row per country.
    return (per_place.join(F.broadcast(totals), "country")
            .where(F.col("est_rows") >= F.lit(min_share) * F.col("country_rows"))
            .select("country", "poi_hash", "est_rows"))
