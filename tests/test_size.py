"""Size premia of all sort designs, worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from empirica.plans import size

STOCKS = ("permno long, gvkey string, month date, ret_excess double, mktcap double, mktcap_lag double, "
          "exchange string, industry string")


def premium(rows, n, exchanges, weighted, keep) -> float | None:
    months = []
    for month in sorted({row[2] for row in rows}):
        own = [row for row in rows if row[2] == month and keep(row) and row[3] is not None and (row[5] or 0) > 0]
        sizes = [row[5] for row in own if row[6].strip().upper() in exchanges]
        if not sizes:
            continue
        edges = sorted(set(np.quantile(sizes, [k / n for k in range(n + 1)]).tolist()))[1:-1]
        groups = {}
        for row in own:
            groups.setdefault(sum(edge <= row[5] for edge in edges), []).append(row)
        mean = lambda group: np.average([row[3] for row in group], weights=[row[5] for row in group] if weighted else None)
        months.append(mean(groups[min(groups)]) - mean(groups[max(groups)]))
    return float(np.mean(months)) if months else None


def test_every_design_equals_its_own_sort(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for month in (dt.date(1990, 4, 1), dt.date(1990, 5, 1), dt.date(1990, 6, 1), dt.date(1990, 7, 1)):
        for i in range(60):
            # Few distinct sizes in one month, so that breakpoints tie with each other and with the ends.
            value = float(rng.choice([1, 2, 3])) if month.month == 5 else rng.lognormvariate(3, 1)
            rows.append((i, str(i), month, rng.choice([None, *[rng.gauss(0, 0.1)] * 9]), value, rng.choice([None, 0.0, *[value] * 9]),
                         rng.choice(["NYSE", "nyse ", "NASDAQ", "AMEX", "Other"]), rng.choice([None, "Finance", "Retail"])))
    spark.createDataFrame([*rows, rows[0]], STOCKS).write.parquet(f"{tmp_path}/stock_months.parquet")
    found = {tuple(row)[:4]: row["size_premium"] for row in size.size_specification_sweep(spark, str(tmp_path)).select(
        "n_portfolios", "exchanges", "value_weighted", "sample", "size_premium").collect()}
    samples = {"all": lambda row: True, "no_finance": lambda row: row[7] != "Finance",
               "before": lambda row: row[2] < dt.date(1990, 6, 1), "after": lambda row: row[2] >= dt.date(1990, 6, 1)}
    assert len(found) == 48
    for n, exchanges, weighted, sample in itertools.product((2, 5, 10), ("NYSE", "NYSE, NASDAQ, AMEX"), (True, False), samples):
        want = premium(rows, n, exchanges.split(", "), weighted, samples[sample])
        assert found[n, exchanges, weighted, sample] == pytest.approx(want, rel=1e-9), (n, exchanges, weighted, sample)
