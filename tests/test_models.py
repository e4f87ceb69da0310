"""Graph ranking against an exact linear solve; learned models against simple baselines."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_km
from wayfarer.operators.ranking import stationary_rank


def test_stationary_rank_solves_the_damped_walk(spark):
    # A small made-up graph: a cycle, a self-loop, parallel weights and a dangling node "e".
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("c", "c", 5), ("a", "d", 1), ("d", "e", 4), ("b", "a", 2)]
    df = spark.createDataFrame(edges, "s string, t string, w long")
    got = {r["t"]: r["rank"] for r in stationary_rank(df, ["s"], ["t"], "w").collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {k: i for i, k in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[ix[t], ix[s]] += w
    col = m.sum(0)
    p = np.where(col > 0, m / np.where(col > 0, col, 1), 1.0 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert max(abs(got[k] - want[ix[k]]) for k in nodes) < 1e-12
    assert abs(sum(got.values()) - 1) < 1e-12


def _brute_components(spark, rows):
    from wayfarer.functions.geo import haversine_km

    a, b = rows.alias("a"), rows.alias("b")
    pairs = (
        a.join(b, (F.col("a.user_id") < F.col("b.user_id")) & (F.abs(F.col("a.utc_s") - F.col("b.utc_s")) <= 3600))
        .where(haversine_km("a.lat", "a.lon", "b.lat", "b.lon") <= 0.1)
        .select("a.user_id", "b.user_id")
        .distinct()
        .collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in pairs:
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in groups.values() for x in m}


def test_colocated_components_equal_brute_force(spark, odd_dir):
    from wayfarer.plans import sessions

    got = {r.user_id: (r.component_id, r.n_users) for r in sessions.colocated_user_components(spark, odd_dir).collect()}
    rows = sessions._usable(spark, odd_dir).select("user_id", "utc_s", "lat", "lon")
    assert got == _brute_components(spark, rows)


def test_colocation_links_across_midnight_and_nearby_points(spark):
    from wayfarer.operators.colocation import connected_components, user_links

    day = 86_400 * 20000
    # Made-up rows: users 1-2 meet across midnight (50 min apart), 3-4 miss by 61 minutes,
    # 5-6 stand 90 m apart, 7-8 stand 110 m apart; many repeats of user 9 at one busy point with 10.
    rows = [
        (1, day - 1800, 10.0, 20.0), (2, day + 1200, 10.0, 20.0),
        (3, day, 11.0, 20.0), (4, day + 3660, 11.0, 20.0),
        (5, day, 12.0, 20.0), (6, day + 10, 12.0 + 0.09 / 111.195, 20.0),
        (7, day, 13.0, 20.0), (8, day + 10, 13.0 + 0.11 / 111.195, 20.0),
    ] + [(9, day + 60 * i, 14.0, 179.9999) for i in range(500)] + [(10, day + 60 * 499 + 3600, 14.0, -179.99995)]
    df = spark.createDataFrame(rows, "user_id long, utc_s long, lat double, lon double").withColumn(
        "rid", F.monotonically_increasing_id()
    )
    comps = {r.user_id: r.component_id for r in connected_components(user_links(df, 0.1, 3600)).collect()}
    assert comps == {1: 1, 2: 1, 5: 5, 6: 5, 9: 9, 10: 9}


def test_colocation_finds_links_in_every_direction(spark):
    import random

    from wayfarer.operators.colocation import connected_components, user_links

    rng = random.Random(5)
    centres = [(0.0, 0.0), (47.3, 8.5), (-33.9, 179.9999), (89.9995, 10.0), (-60.0, -180.0)]
    rows = []
    for user in range(400):  # made-up rows a few hundred metres and some hours around each centre
        lat, lon = rng.choice(centres)
        lon += rng.uniform(-0.003, 0.003) / max(0.01, math.cos(math.radians(lat)))
        rows.append((user, 1_500_000_000 + rng.randrange(40_000), lat + rng.uniform(-0.0005, 0.003) * (-1 if lat > 80 else 1), (lon + 180) % 360 - 180))
    df = spark.createDataFrame(rows, "user_id long, utc_s long, lat double, lon double")
    expected = {user: component for user, (component, _) in _brute_components(spark, df).items()}
    got = {r.user_id: r.component_id for r in connected_components(user_links(df, 0.1, 3600)).collect()}
    assert got == expected and len(set(expected.values())) > 20


def test_colocation_does_not_pair_points_of_different_days(spark):
    from threading import Timer

    from wayfarer.operators.colocation import user_links

    # Made-up rows: 30,000 points within 60 m, each visited on a day of its own. All pairs would be 900 million.
    df = spark.range(30_000).selectExpr(
        "id as user_id", "id * 86400 as utc_s", "48D + id * 1e-8D as lat", "2D + (id % 173) * 1e-6D as lon", "id as rid"
    )
    stop = Timer(60, spark.sparkContext.cancelAllJobs)
    stop.start()
    try:
        assert user_links(df, 0.1, 3600).isEmpty()
    finally:
        stop.cancel()
