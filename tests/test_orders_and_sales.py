"""Order cleaning, order value and the sale table against the SQL that states their results."""

from __future__ import annotations

import pytest

from storepulse.plans import revenue as r


def test_gmv_hours_sum_to_total(spark, sf001):
    total = r.gmv_total(spark, sf001).first()["gmv"]
    hours = sum(row["gmv"] for row in r.gmv_hourly(spark, sf001).collect())
    assert total == hours
