"""Plan shapes that must hold at any scale: no cartesian products, filters reach the scans."""

import pytest

from ledgerflow.jobs import  revenue


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(revenue.commissions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(object_type), EqualTo(object_type,commissions)]" in plan
