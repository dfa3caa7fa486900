"""Worked examples of the visit, attribution, delivery and cohort operators."""

from __future__ import annotations

from decimal import Decimal

from tests.builders import d, publishers, table, ts
from visitwatch.functions import business_line_label
from visitwatch.operators import accounts, attribution, delivery, visits


def _sighting(uid, pubs, hour="2024-03-01 10", poi="place", **extra):
    row = {"uid": uid, "poi_hash": poi, "pub_id": pubs, "hour_local": hour, "country": "us",
           "is_employee": 0, "is_open": 1, "proximity_mode": "in_store",
           "received_at": ts("2024-03-01 12:00:00")}
    row.update(extra)
    return row


def test_hourly_pairs_and_partner_splits(spark):
    rows = [_sighting("u1", [1, 2]), _sighting("u1", [1]), _sighting("u2", [3]),
            _sighting(None, [2]), _sighting("u3", [99]), _sighting("u4", []),
            _sighting("u1", [1], hour="2024-03-01 11")]
    tv = table(spark, "true_visits", rows)
    got = {r["hour_local"]: (r["true_visit_total"], r["true_visit_ap"], r["true_visit_dp"])
           for r in visits.hourly_true_visits(tv, publishers(spark)).collect()}
    assert got == {"2024-03-01 10": (3, 1, 2), "2024-03-01 11": (1, 1, 0)}
    day = visits.daily_true_visits(tv, publishers(spark)).collect()
    assert [(r["true_visit_total"], r["true_visit_ap"], r["true_visit_dp"]) for r in day] == \
        [(4, 2, 2)]


def test_quality_filters_and_malformed_buckets(spark):
    rows = [_sighting("a", [1]), _sighting("b", [1], is_employee=1),
            _sighting("c", [1], is_open=0), _sighting("e", [1], proximity_mode="NA"),
            _sighting("f", [1], proximity_mode=None), _sighting("g", [1], proximity_mode="na"),
            _sighting("h", [1], country="US"), _sighting("i", [1], hour="2024-03-01 7"),
            _sighting("j", [1], hour="2024-03-01T10"), _sighting("k", [1], hour="2024-02-30 10"),
            _sighting("l", [1], hour="2024-03-01 24")]
    tv = table(spark, "true_visits", rows)
    got = visits.hourly_true_visits(tv, publishers(spark)).collect()
    assert [(r["hour_local"], r["true_visit_total"]) for r in got] == [("2024-03-01 10", 2)]
    bad = sorted(r["uid"] for r in visits.malformed_visits(tv).collect())
    assert bad == ["i", "j", "k", "l"]


def test_partner_overlap_law(spark):
    rows = [_sighting("u1", [1, 2]), _sighting("u2", [3]), _sighting("u3", [1]),
            _sighting("u4", [2])]
    tv = table(spark, "true_visits", rows)
    pubs = publishers(spark)
    h = visits.hourly_true_visits(tv, pubs).first()
    o = visits.partner_overlap_hourly(tv, pubs).first()
    assert (o["both_pairs"], o["neither_pairs"]) == (1, 1)
    assert h["true_visit_total"] == (h["true_visit_ap"] + h["true_visit_dp"]
                                     - o["both_pairs"] + o["neither_pairs"])


def _feed_row(pub, visit, lag="2", date="2024-03-01", campaign=7, adgroup=70,
              exposure="AD_IMPRESSION"):
    return {"visit_date": date, "campaign_id": campaign, "adgroup_id": adgroup,
            "publisher_id": pub, "exposure_type": exposure, "lag_bucket_id": lag,
            "visit": visit}


def test_attributed_visits_match_decimal_text_only(spark):
    feed = table(spark, "offline_visits", [
        _feed_row("1", 4), _feed_row("01", 2), _feed_row("x", 1), _feed_row("1", 9, lag="7"),
        _feed_row("1", 9, lag=None), _feed_row("1", 5, exposure="CLICK")])
    got = attribution.attributed_visits(feed, publishers(spark), "AD_IMPRESSION").collect()
    assert [(r["visits"], r["visit_ap"], r["visit_dp"]) for r in got] == [(7, 4, None)]


def test_business_line_labels(spark):
    df = spark.createDataFrame([(0, None), (1, 2), (1, 6), (1, 4), (1, 7), (None, 1)],
                               "business_line int, business_type int")
    got = [r[0] for r in df.select(business_line_label()).collect()]
    assert got == ["Managed", "Reseller", "Platform", "Holding Co", "", ""]


def _campaign(cid, account=1, tenant=1, line=0, btype=1, start="2024-01-01", name="acct"):
    return {"campaign_id": cid, "campaign_name": f"c{cid}", "account_id": account,
            "account_name": name, "tenant_id": tenant, "tenant_name": "t", "business_line": line,
            "business_type": btype, "start_date": d(start) if start else None}


def test_comparison_is_driven_by_offline_and_known_campaigns(spark):
    offline = table(spark, "offline_visits", [_feed_row("1", 5, campaign=7),
                                              _feed_row("1", 3, campaign=8)])
    online = table(spark, "online_visits", [_feed_row("2", 4, campaign=9,
                                                      exposure="IMPRESSION")])
    campaigns = table(spark, "campaigns", [_campaign(7), _campaign(9)])
    rows = attribution.visits_comparison(offline, online, publishers(spark), campaigns).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["campaign_id"], r["offline_visits"], r["offline_visit_ap"]) == (7, 5, 5)
    assert r["online_visits"] is None and r["online_visit_ap"] is None


def test_duplicate_campaign_rows_multiply(spark):
    offline = table(spark, "offline_visits", [_feed_row("2", 5, campaign=7)])
    online = table(spark, "online_visits", [_feed_row("2", 2, campaign=7,
                                                      exposure="IMPRESSION")])
    campaigns = table(spark, "campaigns", [_campaign(7), _campaign(7), _campaign(7, btype=4,
                                                                                line=1)])
    rows = sorted(attribution.visits_comparison(offline, online, publishers(spark),
                                                campaigns).collect(),
                  key=lambda r: r["business_line"])
    assert [(r["business_line"], r["offline_visits"], r["online_visit_dp"]) for r in rows] == \
        [("Holding Co", 5, 2), ("Managed", 10, 4)]


def test_full_comparison_keeps_one_sided_and_null_keys(spark):
    offline = table(spark, "offline_visits", [_feed_row("1", 5), _feed_row("1", 1, adgroup=None)])
    online = table(spark, "online_visits", [
        _feed_row("1", 4, exposure="IMPRESSION"),
        _feed_row("1", 2, adgroup=None, exposure="IMPRESSION"),
        _feed_row("1", 6, campaign=9, exposure="IMPRESSION")])
    got = sorted((r["campaign_id"], r["adgroup_id"] or 0, r["presence"], r["offline_visits"],
                  r["online_visits"])
                 for r in attribution.full_visits_comparison(offline, online).collect())
    assert got == [(7, 0, "offline_only", 1, None), (7, 0, "online_only", None, 2),
                   (7, 70, "both", 5, 4), (9, 70, "online_only", None, 6)]


def test_device_classes_match_whole_text(spark):
    targeting = table(spark, "adgroup_targeting", [
        {"adgroup_id": 1, "target_type": 6, "constraints": "ctv,ott"},
        {"adgroup_id": 2, "target_type": 6, "constraints": "app,ctv"},
        {"adgroup_id": 3, "target_type": 5, "constraints": "app"},
        {"adgroup_id": 4, "target_type": 6, "constraints": " web"}])
    got = sorted((r["adgroup_id"], r["device_type"])
                 for r in delivery.device_classes(targeting).collect())
    assert got == [(1, "ctv"), (2, None), (4, None)]


def test_campaign_delivery_fans_out_over_lookups(spark):
    rows = [{"date": d("2024-03-01"), "hour": h, "campaign_id": 5, "adgroup_id": 50,
             "ad_impression": imp, "ad_click": 0, "loaded_at": ts("2024-03-02 00:00:00")}
            for h, imp in ((1, 10), (2, 5), (3, -3))]
    dlv = table(spark, "ad_delivery", rows)
    adgroups = table(spark, "adgroups", [
        {"adgroup_id": 50, "campaign_id": 5, "adgroup_type": "DISPLAY", "del": 0,
         "adgroup_status": "ACTIVE", "enable_store_visitation": 1,
         "updated_at": ts("2024-01-01 00:00:00")},
        {"adgroup_id": 51, "campaign_id": 5, "adgroup_type": "display", "del": 0,
         "adgroup_status": "ACTIVE", "enable_store_visitation": 1,
         "updated_at": ts("2024-01-01 00:00:00")}])
    targeting = table(spark, "adgroup_targeting", [
        {"adgroup_id": 50, "target_type": 6, "constraints": "app"},
        {"adgroup_id": 50, "target_type": 6, "constraints": "web"}])
    budgets = table(spark, "adgroup_budgets", [
        {"adgroup_id": 50, "total_budget": Decimal("100.00"), "updated_at": ts("2024-01-01 00:00:00")},
        {"adgroup_id": 50, "total_budget": Decimal("200.00"), "updated_at": ts("2024-01-01 00:00:00")}])
    got = sorted((r["device_type"], float(r["total_budget"]), r["impressions"])
                 for r in delivery.campaign_delivery(dlv, adgroups, budgets, targeting).collect())
    assert got == [("mobile", 100.0, 30), ("mobile", 200.0, 30)]


def _rollout(account, start, **extra):
    row = {"account_id": account, "rollout_date": d(start) if start else None,
           "rollout_wave": "w1", "enabled_by": "ops", "note": "", "updated_at":
           ts("2024-01-01 00:00:00")}
    row.update(extra)
    return row


def test_enrolled_accounts_flag_and_absence(spark):
    rollout = table(spark, "account_rollout", [_rollout(1, "2024-02-01"),
                                               _rollout(2, "2024-02-01"),
                                               _rollout(3, "2024-02-01")])
    campaigns = table(spark, "campaigns", [_campaign(10, account=1), _campaign(20, account=2)])
    dlv = table(spark, "ad_delivery", [
        {"date": d("2024-01-01"), "hour": 1, "campaign_id": 10, "adgroup_id": 1,
         "ad_impression": 5, "ad_click": 0, "loaded_at": ts("2024-01-02 00:00:00")},
        {"date": d("2023-06-01"), "hour": 1, "campaign_id": 20, "adgroup_id": 1,
         "ad_impression": 5, "ad_click": 0, "loaded_at": ts("2023-06-02 00:00:00")}])
    got = {r["account_id"]: r["flag_spent_since"]
           for r in accounts.enrolled_accounts(rollout, campaigns, dlv, "2024-01-01",
                                               "2024-03-10").collect()}
    assert got == {1: True, 2: False}


def test_default_enabled_accounts(spark):
    rollout = table(spark, "account_rollout", [_rollout(8, None), _rollout(None, "2024-01-01")])
    campaigns = table(spark, "campaigns", [
        _campaign(1, account=9, start="2024-01-15"), _campaign(2, account=9, start="2024-07-01"),
        _campaign(3, account=9, start="2024-09-01"), _campaign(4, account=8, start="2024-08-01"),
        _campaign(5, account=None, start="2024-08-01")])
    rows = accounts.default_enabled_accounts(rollout, campaigns, "2024-07-01",
                                             "2024-03-10").collect()
    assert [(r["account_id"], r["rollout_date"], r["flag_spent_since"]) for r in rows] == \
        [(9, d("2024-07-01"), True)]
    counts = accounts.cohort_counts(rollout, accounts.default_enabled_accounts(
        rollout, campaigns, "2024-07-01", "2024-03-10")).first()
    assert (counts["enrolled_rows"], counts["default_enabled_accounts"]) == (1, 1)
