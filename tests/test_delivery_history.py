"""Late delivery rows, past ad-group settings and drivers of a deviation on hand-made rows."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from tests.builders import d, log_row, publishers, table, ts
from visitwatch.operators.delivery import delivery_with_past_settings
from visitwatch.operators.drivers import deviation_drivers
from visitwatch.operators.visits import daily_true_visits
from visitwatch.sources import TableFolder


def _delivered(day: str, impressions: int, loaded_at: str, adgroup: int = 1) -> dict:
    return {"date": d(day), "hour": 1, "campaign_id": 5, "adgroup_id": adgroup,
            "ad_impression": impressions, "ad_click": 0, "loaded_at": ts(loaded_at)}


def _adgroup(adgroup: int, updated_at: str, status: str = "ACTIVE") -> dict:
    return {"adgroup_id": adgroup, "adgroup_type": "DISPLAY", "del": 0, "adgroup_status": status,
            "enable_store_visitation": 1, "updated_at": ts(updated_at)}


def _budget(adgroup: int, updated_at: str, budget: int | None) -> dict:
    return {"adgroup_id": adgroup, "total_budget": None if budget is None else Decimal(budget),
            "updated_at": ts(updated_at)}


def _inputs(spark, delivered: list[dict], ready: str) -> TableFolder:
    return TableFolder(spark, "", frames={
        "ad_delivery": table(spark, "ad_delivery", delivered),
        "adgroups": table(spark, "adgroups", [_adgroup(1, "2024-01-01"),
                                              _adgroup(2, "2024-01-01", "PAUSED")]),
        "adgroup_budgets": table(spark, "adgroup_budgets", []),
        "adgroup_targeting": table(spark, "adgroup_targeting", []),
        "status_log": table(spark, "status_log", [log_row("delivery_summary", ready, 0)])})


def _files(path: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(path) for name in names
            if "/y=" in folder and name.endswith(".parquet")}


ON_TIME = [_delivered(f"2024-12-0{i}", 10 * i, f"2024-12-0{i + 1}") for i in (2, 3, 4)]
LATE = [_delivered("2024-12-03", 7, "2024-12-09"), _delivered("2024-12-01", 1, "2024-12-09"),
        _delivered("2024-12-04", 5, "2024-12-09", adgroup=2),
        _delivered("2024-12-04", 0, "2024-12-09"), _delivered("2024-12-05", 50, "2024-12-09")]


def test_each_day_uses_the_settings_of_its_time(spark):
    settings = [_adgroup(1, "2024-03-02 10:00"), _adgroup(1, "2024-03-02 10:00", "PAUSED"),
                _adgroup(1, "2024-03-04 00:00", "PAUSED"), _adgroup(1, "2024-03-05 08:00", "PAUSED"),
                _adgroup(1, "2024-03-05 09:00")]
    budgets = [_budget(1, "2024-03-03 23:59", 100), _budget(1, "2024-03-03 23:59", 200),
               _budget(1, "2024-03-05 00:00", None)]
    targeting = [{"adgroup_id": 1, "target_type": 6, "constraints": c} for c in ("app", "web", "ott")]
    delivered = [_delivered(f"2024-03-0{i}", i, "2024-03-09") for i in range(1, 6)]

    def result(settings, budgets):
        return sorted(tuple(r) for r in delivery_with_past_settings(
            table(spark, "ad_delivery", delivered), table(spark, "adgroups", settings),
            table(spark, "adgroup_budgets", budgets), table(spark, "adgroup_targeting", targeting))
            .select("date", "device_type", "total_budget", "impressions").collect())

    # Paused on the fourth only; two targeting rows give the class mobile.
    expected = [(d(f"2024-03-0{i}"), kind, None if i == 5 else 200, i * times)
                for i in (1, 2, 3, 5) for kind, times in (("mobile", 2), ("ott", 1))]
    assert result(settings, budgets) == expected
    assert result(settings * 2, budgets * 2) == expected


def test_a_planted_cause_comes_first_and_is_named_once(spark):
    cells = [("2024-10-01", [tenant], [line], [device], [publisher], 100, 100)
             for tenant in (1, 2, 3) for line in ("Managed", "Reseller")
             for device in ("ctv", "mobile") for publisher in ("7", "8")]
    # Publisher 8 lost most online visits of tenant 2; a smaller loss hits ctv everywhere else.
    cells = [(*c[:6], 20 if c[1] == [2] and c[4] == ["8"] else 80 if c[3] == ["ctv"] else 100)
             for c in cells]
    cells += [("2024-10-02", [1], [""], [], [], 5, 5), ("2024-10-03", [], [], [], [], 9, 1)]
    found = deviation_drivers(spark.createDataFrame(
        cells, "visit_date string, tenant_id array<long>, business_line array<string>, "
               "device_type array<string>, publisher_id array<string>, offline_visits long, "
               "online_visits long")).orderBy("visit_date", "rank").collect()
    assert {r["visit_date"] for r in found} == {"2024-10-01"}
    assert [tuple(r)[1:8] for r in found][:2] == [
        (1, 2, None, None, "8", 400, 80), (2, None, None, "ctv", None, 1000, 800)]
