"""Median prices around a trade do not depend on how days are put into blocks."""

from __future__ import annotations

import datetime as dt

from empirica.plans.price_screen import local_medians


def test_medians_reach_across_blocks_without_another_shuffle(spark):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
    rows = [(bond, day(i), float(i * i % 17)) for bond in "AB" for i in range(30) if bond == "A" or i % 3]
    trades = spark.createDataFrame([*rows, rows[5]], "cusip_id string, trd_exctn_dt date, rptd_pr double")
    small, large = local_medians(trades, block_days=5), local_medians(trades, block_days=1000)
    assert sorted(small.collect()) == sorted(large.collect()) and small.count() == len(rows) + 1
    plan = local_medians(trades)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(cusip_id") == 1
