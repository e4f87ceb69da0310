"""Jobs on session paths read the check-ins once."""

from __future__ import annotations

import pytest

from wayfarer.plans import sessions


@pytest.mark.parametrize("job", [sessions.session_legs, sessions.implausible_speed_legs, sessions.city_transition_flows])
def test_one_scan_of_the_checkins(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "utc_time" in line]
    assert len(scans) == 1, plan
    assert "ReusedExchange" in plan
