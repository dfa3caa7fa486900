"""Forecasts and anomalies of tenant-days: only the past counts, and held-out days confirm them."""

from __future__ import annotations

import math
from datetime import timedelta

from tests.builders import d
from visitwatch.operators import anomalies, forecasts

SERIES = "tenant_id long, visit_date date, offline_visits long"


def _forecasts(spark, values: list[int], weeks: int = 1) -> dict:
    rows = [(1, d("2024-03-04") + timedelta(days=i), n) for i, n in enumerate(values)]
    found = forecasts.weekly_forecasts(spark.createDataFrame(rows, SERIES), weeks).collect()
    return {r["forecast_date"]: r for r in found}


def test_steady_visits_are_forecast_exactly(spark):
    found = _forecasts(spark, [20] * 60)
    last = d("2024-03-04") + timedelta(days=59)
    assert sorted(found) == [last + timedelta(days=i) for i in range(1, 8)]
    for r in found.values():
        assert math.isclose(r["forecast_visits"], 20) and math.isclose(r["lower"], r["upper"])
        assert r["visits"] is None and r["history_end"] == last


def test_forecasts_follow_a_new_level_and_ignore_the_future(spark):
    values = [20] * 42 + [60] * 28
    found = _forecasts(spark, values)
    assert all(r["forecast_visits"] > 50 and r["smoothing"] > 0 for r in found.values())
    earlier = {day: r for day, r in _forecasts(spark, values + [500] * 7, weeks=2).items()
               if r["visits"] is not None}
    assert set(earlier) == set(found)
    for day, r in earlier.items():
        assert r["visits"] == 500
        assert math.isclose(r["forecast_visits"], found[day]["forecast_visits"])


def test_the_latest_decided_review_labels_a_day(spark):
    def review(number, day, visits, verdict):
        return number, 1, d(day), visits, None, verdict

    rows = [review(1, "2024-01-01", 5, "normal"), review(2, "2024-01-01", 6, "anomaly"),
            review(3, "2024-01-01", 7, None), review(4, "2024-01-02", 8, None)]
    found = anomalies.reviewed_days(spark.createDataFrame(
        rows, "review_id long, tenant_id long, day date, offline_visits long, online_visits long, "
              "verdict string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, d("2024-01-01"), 7, None, 1.0), (1, d("2024-01-02"), 8, None, None)]


def test_features_compare_a_day_with_the_past_only(spark):
    rows = [(1, d("2024-03-01") + timedelta(days=i), 100, 100) for i in range(20)]
    rows += [(1, d("2024-03-21"), 800, 100), (1, d("2024-03-22"), 800, 800), (2, d("2024-03-21"), 3, None)]
    daily = spark.createDataFrame(rows, f"{SERIES}, online_visits long")
    found = {(r["tenant_id"], r["visit_date"].day): r for r in anomalies.day_features(daily).collect()}
    jump = (math.log1p(800) - math.log1p(100)) / anomalies.LEAST_SPREAD
    alone, both = found[1, 21], found[1, 22]
    assert math.isclose(alone["offline_jump"], jump) and math.isclose(alone["gap_jump"], jump)
    assert alone["online_jump"] == 0 and alone["history"] == 20
    assert math.isclose(both["online_jump"], jump) and both["gap_jump"] == 0
    assert found[1, 20]["offline_jump"] == 0
    assert [found[2, 21][c] for c in anomalies.FEATURES] == [0, 0, 0, 0]
