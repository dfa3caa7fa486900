"""Worked examples of the freshness probes (dates in 2024, run date 03-10)."""

from __future__ import annotations

from tests.builders import d, log_row, table
from visitwatch.operators import freshness

AS_OF = "2024-03-10"
ONE = {"c": ("k",)}


def _answer(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]["latest_day"]


def _full_day(key, day, hours=range(24)):
    return [log_row(key, day, h) for h in hours]


def test_exact_row_count_not_distinct_hours(spark):
    rows = (_full_day("k", "2024-03-05")
            + _full_day("k", "2024-03-06", range(23)) + [log_row("k", "2024-03-06", 22)]
            + _full_day("k", "2024-03-07") + [log_row("k", "2024-03-07", 5)]
            + _full_day("k", "2024-03-08", range(23)) + [log_row("k", "2024-03-08", None,
                                                                 "2024-03-08 23:00:00")])
    log = table(spark, "status_log", rows)
    assert _answer(freshness.latest_complete_day(log, ONE, AS_OF)) == d("2024-03-06")


def test_logged_day_lookback_is_strict(spark):
    old = table(spark, "status_log", [log_row("k", "2024-02-08", 3)])
    new = table(spark, "status_log", [log_row("k", "2024-02-09", 3)])
    assert _answer(freshness.latest_logged_day(old, ONE, AS_OF)) is None
    assert _answer(freshness.latest_logged_day(new, ONE, AS_OF)) == d("2024-02-09")


def test_lookback_uses_write_date_for_complete_and_business_day_for_logged(spark):
    rows = [log_row("k", "2024-01-01", h, "2024-03-09 10:00:00") for h in range(24)]
    log = table(spark, "status_log", rows)
    assert _answer(freshness.latest_complete_day(log, ONE, AS_OF)) == d("2024-01-01")
    assert _answer(freshness.latest_logged_day(log, ONE, AS_OF)) is None


def test_impossible_and_partial_dates_are_ignored(spark):
    rows = [log_row("k", None, 1, "2024-03-01 00:00:00", year=2024, month=2, dom=30),
            log_row("k", None, 1, "2024-03-01 00:00:00", year=2024, month=None, dom=3),
            log_row("k", "2024-02-20", 1)]
    rows[1]["month"] = None
    log = table(spark, "status_log", rows)
    assert _answer(freshness.latest_logged_day(log, ONE, AS_OF)) == d("2024-02-20")


def test_quorum_counts_rows_from_any_key(spark):
    rows = ([log_row("a", "2024-03-05", h) for h in range(24) for _ in range(2)]
            + [log_row(k, "2024-03-06", h) for h in range(23) for k in ("a", "b")]
            + [log_row("a", "2024-03-06", 23)])
    log = table(spark, "status_log", rows)
    comp = {"extract": ("a", "b")}
    assert _answer(freshness.latest_quorum_day(log, comp, AS_OF)) == d("2024-03-05")


def test_last_reported_follows_newest_write_even_backwards(spark):
    log = table(spark, "status_log", [log_row("k", "2024-03-07", 4, "2024-03-08 00:00:00"),
                                      log_row("k", "2024-03-02", 4, "2024-03-09 00:00:00")])
    assert _answer(freshness.last_reported_day(log, ONE)) == d("2024-03-02")


def test_every_component_gets_a_row(spark):
    log = table(spark, "status_log", [log_row("k", "2024-03-07", 4)])
    got = {r["component"]: r["latest_day"]
           for r in freshness.latest_logged_day(log, {"c": ("k",), "none": ("z",)},
                                                AS_OF).collect()}
    assert got == {"c": d("2024-03-07"), "none": None}


def test_joint_ready_day_needs_both(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(d("2024-03-05"), d("2024-03-07")), (d("2024-03-05"), None)],
                               "a date, b date")
    got = [r[0] for r in df.select(freshness.joint_ready_day(F.col("a"), F.col("b"))).collect()]
    assert got == [d("2024-03-05"), None]


def test_snapshot_on_empty_inputs_is_one_row_of_nulls(spark):
    log = table(spark, "status_log", [])
    offline = table(spark, "offline_visits", [])
    mark = freshness.high_water_mark(offline, "visit_date")
    rows = freshness.status_snapshot(log, mark, AS_OF).collect()
    assert len(rows) == 1
    assert rows[0][0] == d(AS_OF) and all(v is None for v in list(rows[0])[1:])
    assert len(rows[0]) == 9


def test_replays_and_retries(spark):
    log = table(spark, "status_log", [
        log_row("k", "2024-03-01", 5, "2024-03-01 06:00:00"),
        log_row("k", "2024-03-01", 5, "2024-03-01 06:30:00"),
        log_row("k", "2024-03-01", 6, "2024-03-03 08:30:00"),
    ])
    retries = freshness.status_retries(log).collect()
    assert [(r["hour"], r["rows"]) for r in retries] == [(5, 2)]
    replays = freshness.status_replays(log).collect()
    assert [(r["hour"], r["delay_hours"]) for r in replays] == [(6, 49)]
