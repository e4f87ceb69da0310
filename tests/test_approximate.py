"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wayfarer.plans import checkins, sessions


def _within(v, e, rel=0.02):
    return abs(v - e) <= rel * e


def test_approx_profile_within_two_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        approx = checkins.approx_dataset_profile(spark, d).first().asDict()
        exact = checkins.dataset_profile(spark, d).first().asDict()
        for k, e in exact.items():
            assert _within(approx[k], e), (k, approx[k], e)


def test_approx_daily_users_within_two_percent(spark, small_dir):
    a = checkins.approx_daily_active_users(spark, small_dir)
    e = checkins.daily_active_users(spark, small_dir)
    rows = a.join(e, "day", "full").collect()
    assert rows and all(r["n_users"] is not None for r in rows)
    assert all(_within(r[1], r[2]) for r in a.join(e.select("day", "n_users"), "day").collect())


def test_quantiles_are_session_lengths_near_their_rank(spark, small_dir):
    q = sessions.session_distance_quantiles(spark, small_dir).first()
    lengths = sorted(r[0] for r in sessions.session_distance(spark, small_dir).select("distance_km").collect())
    n = len(lengths)
    assert q["n_sessions"] == n
    for p, v in ((0.5, q["p50_km"]), (0.9, q["p90_km"]), (0.99, q["p99_km"])):
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks, v
        assert min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n + 1e-9


def test_quantiles_of_nothing_are_null(spark, small_dir):
    empty = sessions.session_distance(spark, small_dir).where(F.lit(False))
    row = empty.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("distance_km", [0.5], 100).alias("q")).first()
    assert row["n"] == 0 and row["q"] is None
