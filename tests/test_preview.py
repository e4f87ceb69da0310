"""The preview shows rows of the local-time job, as many as asked for."""

from __future__ import annotations

from collections import Counter

import pytest

from wayfarer.plans.checkins import checkin_local_time, checkin_preview


@pytest.mark.parametrize("asked", [0, 10, None])
def test_preview_rows_are_rows_of_the_job(spark, odd_dir, asked):
    every = Counter(map(str, checkin_local_time(spark, odd_dir).collect()))
    n = every.total() + 5 if asked is None else asked
    shown = Counter(map(str, checkin_preview(spark, odd_dir, n).collect()))
    assert shown.total() == min(n, every.total())
    assert shown <= every
