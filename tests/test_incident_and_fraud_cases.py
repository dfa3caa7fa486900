"""Incidents and fraud-free visits on hand-made rows with known results."""

from __future__ import annotations

from datetime import timedelta

from tests.builders import d, publishers, table
from visitwatch.operators.metrics import visit_incidents
from visitwatch.operators.visits import fraud_free_true_visits


def test_consecutive_spikes_are_one_incident(spark):
    visits = [10, 10, 100, 300, 10, 500, 10]
    rows = [(1, campaign, str(d("2024-10-01") + timedelta(days=i)), n // 2, 0)
            for i, n in enumerate(visits) for campaign in (8, 7)]
    rows += [(2, 9, "2024-10-03", 50, 0), (1, 5, "2024-10-04", 1, 0)]
    comparison = spark.createDataFrame(rows, "tenant_id long, campaign_id long, visit_date string, "
                                             "offline_visits long, online_visits long")
    missing = spark.createDataFrame([(d("2024-10-03"), 4), (d("2024-10-04"), 5),
                                     (d("2024-10-05"), 6)], "day date, hour int")
    found = sorted(tuple(r) for r in visit_incidents(comparison, missing).collect())
    assert [r[:5] for r in found] == [
        (1, d("2024-10-03"), d("2024-10-04"), 2, 401), (1, d("2024-10-06"), d("2024-10-06"), 1, 500)]
    # The days before have means of 10 and 40.
    assert abs(found[0][5] - (90 + 261)) < 1e-9
    # Campaigns 7 and 8 have equal visits, so the lower id counts.
    assert found[0][6] == 7 and abs(found[0][7] - 200 / 401) < 1e-9
    assert [r[8] for r in found] == [2, 0]


def test_a_device_that_jumps_once_is_left_out_everywhere(spark):
    def seen(uid, place, hour, country="us", publisher=1):
        return {"uid": uid, "poi_hash": place, "pub_id": [publisher], "hour_local": hour,
                "country": country, "is_employee": 0, "is_open": 1, "proximity_mode": "in_store"}

    jumps = [seen("bad", f"p{i}", "2024-10-01 10", publisher=99) for i in range(5)]
    rows = [*jumps, seen("bad", "p1", "2024-10-02 09", "ca"), seen("good", "p1", "2024-10-02 09", "ca", 2),
            seen("good", "p1", "2024-10-02 09", "ca", 2), seen(None, "p1", "2024-10-03 09"),
            *(seen(None, f"p{i}", "2024-10-03 10") for i in range(6)),
            seen("bad", "p2", "2024-10-04 08")]
    result = fraud_free_true_visits(table(spark, "true_visits", rows), publishers(spark))
    got = sorted(tuple(r) for r in result.collect())
    # Publisher 99 is unknown: its sightings show the jump, but are no true visits.
    assert got == [("ca", d("2024-10-02"), 2, 1, 0, 1, 1, 0.5), ("us", d("2024-10-03"), 7, 7, 7, 0, 0, 0.0),
                   ("us", d("2024-10-04"), 1, 0, 0, 0, 1, 1.0)]
