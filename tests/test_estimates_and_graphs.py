"""Approximate measures within their error bounds, device clusters against a union-find,
and the monitoring models against a direct computation."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd

from tests.builders import d, table
from tests.compare import duckdb_rows
from tests.conftest import data_root
from visitwatch.operators import graph
from visitwatch.plans import visit_jobs


def _within(est, exact):
    if exact <= 1000:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in rows}


def test_daily_unique_devices_within_bounds(spark, sf_dir):
    got = _by_key([tuple(r) for r in visit_jobs.approx_daily_unique_devices(spark, sf_dir)
                   .collect()], 2)
    _, exact = duckdb_rows(sf_dir, visit_jobs.EXACT_DAILY_UNIQUE_DEVICES_SQL)
    exact = _by_key(exact, 2)
    assert got.keys() == exact.keys()
    assert all(_within(got[k][0], exact[k][0]) for k in exact)


def test_hourly_estimates_within_bounds(spark, sf_dir):
    got = _by_key([tuple(r) for r in visit_jobs.approx_hourly_true_visits(spark, sf_dir)
                   .collect()], 2)
    _, exact = duckdb_rows(sf_dir, visit_jobs.EXACT_HOURLY_TRUE_VISITS_SQL)
    exact = _by_key(exact, 2)
    assert got.keys() == exact.keys()
    assert all(_within(g, e) for k in exact for g, e in zip(got[k], exact[k]))


def test_sketch_path_is_accurate_for_large_groups(spark):
    from visitwatch.operators import approx
    rows = [{"uid": f"u{i}", "poi_hash": "p", "pub_id": [1], "hour_local": "2024-03-01 10",
             "country": "us", "is_employee": 0, "is_open": 1, "proximity_mode": "in_store"}
            for i in range(20_000)]
    tv = table(spark, "true_visits", rows)
    est = approx.approx_daily_unique_devices(tv).first()["devices"]
    assert abs(est - 20_000) <= 0.05 * 20_000


def test_place_percentiles_rank_within_one_percent(spark, sf_dir):
    _, values = duckdb_rows(sf_dir, visit_jobs.PLACE_DAY_VISITS_SQL)
    per_country = defaultdict(list)
    for country, _day, _place, visits in values:
        per_country[country].append(visits)
    got = {r["country"]: r for r in visit_jobs.approx_place_visit_percentiles(spark, sf_dir)
           .collect()}
    for country, vals in per_country.items():
        vals.sort()
        n = len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(p * n)
            v = got[country][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} is not a value of the list"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_top_places_cover_every_heavy_place(spark, sf_dir):
    got = {(r["country"], r["poi_hash"]): r["est_rows"]
           for r in visit_jobs.approx_top_places(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, visit_jobs.EXACT_TOP_PLACES_SQL)
    for country, place, n, total in exact:
        share = n / total
        if share >= 0.01:
            assert abs(got[(country, place)] - n) <= 0.001 * total
        if share < 0.009:
            assert (country, place) not in got


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, place in edges:
        a, b = find(("u", uid)), find(("p", place))
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        uids = sorted(n[1] for n in nodes if n[0] == "u")
        places = [n for n in nodes if n[0] == "p"]
        for u in uids:
            out[u] = (uids[0], len(uids), len(places))
    return out


def test_clusters_match_union_find_on_a_small_graph(spark):
    # Two components joined through place q, one isolated pair, and a chain.
    edges = [("b", "p"), ("a", "p"), ("c", "q"), ("b", "q"), ("x", "z"), ("m", "r1"),
             ("n", "r1"), ("n", "r2"), ("o", "r2"), ("o", "r3"), ("k", "r3")]
    df = spark.createDataFrame(edges, "uid string, poi_hash string")
    got = {r["uid"]: (r["cluster"], r["cluster_devices"], r["cluster_places"])
           for r in graph.connected_device_clusters(df).collect()}
    assert got == _union_find(edges)


def test_clusters_match_union_find_on_the_sample(spark, sf_dir):
    sql = ("SELECT DISTINCT uid, poi_hash FROM true_visits WHERE uid IS NOT NULL "
           "AND poi_hash IS NOT NULL AND country IN ('us', 'ca') AND is_employee = 0 "
           "AND is_open = 1 AND proximity_mode IS NOT NULL AND proximity_mode <> 'NA' "
           "AND length(hour_local) = 13 AND regexp_full_match(hour_local, "
           "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])') "
           "AND try_cast(substr(hour_local, 1, 10) AS DATE) IS NOT NULL")
    _, edges = duckdb_rows(sf_dir, sql)
    got = {r["uid"]: (r["cluster"], r["cluster_devices"], r["cluster_places"])
           for r in visit_jobs.device_place_clusters(spark, sf_dir).collect()}
    assert got == _union_find(edges)


def _daily(spark, rows):
    return spark.createDataFrame([(t, d(day), v) for t, day, v in rows],
                                 "tenant_id bigint, visit_date date, offline_visits bigint")


def test_distinct_devices_are_exact_around_a_thousand(spark):
    from visitwatch.operators import approx
    sizes = {"2024-03-01": 999, "2024-03-02": 1000, "2024-03-03": 1001, "2024-03-04": 5000}
    rows = [{"uid": f"u{i}" if i else "", "poi_hash": "p", "pub_id": [1],
             "hour_local": f"{day} 10", "country": "us", "is_employee": 0, "is_open": 1,
             "proximity_mode": "in_store"} for day, n in sizes.items() for i in range(n)]
    got = approx.approx_daily_unique_devices(table(spark, "true_visits", rows)).collect()
    assert {str(r["day"]): r["devices"] for r in got} == sizes


def test_odd_tables_run_through_the_estimates(spark):
    odd = os.path.join(data_root(), "odd")
    assert visit_jobs.approx_hourly_true_visits(spark, odd).count() > 0
    assert visit_jobs.device_place_clusters(spark, odd).count() > 0


def test_clusters_settle_on_a_long_chain(spark):
    import random
    ids = [f"u{i:04d}" for i in range(150)]
    random.Random(7).shuffle(ids)
    edges = ([(ids[i], f"p{i}") for i in range(len(ids))]
             + [(ids[i + 1], f"p{i}") for i in range(len(ids) - 1)])
    df = spark.createDataFrame(edges, "uid string, poi_hash string")
    got = {r["uid"]: (r["cluster"], r["cluster_devices"], r["cluster_places"])
           for r in graph.connected_device_clusters(df).collect()}
    assert got == _union_find(edges)


def test_hourly_sketch_path_for_a_large_hour(spark):
    from tests.builders import publishers
    from visitwatch.operators import approx
    rows = [{"uid": f"u{i}" if i % 97 else None, "poi_hash": f"p{i % 3}",
             "pub_id": [1] if i % 2 else [1, 2], "hour_local": "2024-03-01 10", "country": "us",
             "is_employee": 0, "is_open": 1, "proximity_mode": "in_store"}
            for i in range(6000)]
    tv = table(spark, "true_visits", rows)
    got = approx.approx_hourly_true_visits(tv, publishers(spark)).first()
    exact_total = len({(r["uid"], r["poi_hash"]) for r in rows})
    exact_dp = len({(r["uid"], r["poi_hash"]) for r in rows if 2 in r["pub_id"]})
    assert abs(got["true_visit_total"] - exact_total) <= 0.05 * exact_total
    assert abs(got["true_visit_ap"] - exact_total) <= 0.05 * exact_total
    assert abs(got["true_visit_dp"] - exact_dp) <= 0.05 * exact_dp


def test_components_agree_in_one_task_and_in_many(spark, monkeypatch):
    from visitwatch.operators import graph
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(100, 100 + i) for i in range(9)]
                                  + [(5, None), (3, 2)], "a long, b long")
    expected = {i: 0 for i in range(1, 13)} | {100 + i: 100 for i in range(1, 9)}
    assert {r["a"]: r["b"] for r in graph.star_forest(edges).collect()} == expected
    monkeypatch.setattr(graph, "ONE_TASK_EDGES", 0)
    monkeypatch.setattr(graph, "HOT_SHARE", 0.2)
    assert {r["a"]: r["b"] for r in graph.star_forest(edges).collect()} == expected
