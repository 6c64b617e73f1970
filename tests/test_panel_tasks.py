"""Daily stock panels are dealt to as many tasks as their size asks for."""

from __future__ import annotations

import datetime as dt

import pytest

from empirica.operators.panel import task_count
from empirica.plans import betas, volatility


@pytest.mark.parametrize("estimate, keys", [(volatility.monthly_volatility, "permno, month"), (betas.estimate_every_day, "permno")])
def test_more_tasks_give_the_same_rows(spark, estimate, keys):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
    stocks = spark.createDataFrame([(p, day(i), float((i * p) % 11)) for p in (1, 2, 3) for i in range(90)],
                                   "permno long, date date, ret_excess double")
    factors = spark.createDataFrame([(day(i), float(i % 7), float(i % 5), float(i * i % 13)) for i in range(90)],
                                    "date date, mkt_excess double, smb double, hml double")
    spread = estimate(stocks, factors, tasks=task_count(stocks, 40))
    plan = spread._jdf.queryExecution().executedPlan().toString().replace("#", " ").split("Exchange hashpartitioning(")[1:]
    assert len(plan) == 1 and plan[0].split(")")[0].endswith(", 7") and all(k in plan[0].split(")")[0] for k in keys.split(", "))
    found = sorted(map(tuple, spread.collect()))
    assert found and found == sorted(map(tuple, estimate(stocks, factors).collect()))
