"""Option values and the volatilities that prices imply."""

from __future__ import annotations

import itertools
import math

import pytest

from empirica.plans import options

QUOTES = "quote_id long, s double, k double, r double, t double, sigma double, observed_price double"


def call_value(s: float, k: float, r: float, t: float, sigma: float) -> float:
    normal = lambda x: math.erfc(-x / math.sqrt(2)) / 2
    spread = sigma * math.sqrt(t)
    d1 = (math.log(s / k) + (r + sigma * sigma / 2) * t) / spread
    return s * normal(d1) - k * math.exp(-r * t) * normal(d1 - spread)


def stored(spark, rows, tmp_path) -> str:
    spark.createDataFrame(rows, QUOTES).write.parquet(f"{tmp_path}/option_quotes.parquet")
    return str(tmp_path)


def test_values_and_implied_volatilities(spark, tmp_path):
    grid = itertools.product([1.0, 50.0], [0.01, 49.0, 50.0, 400.0], [0.0, 0.05, -0.01], [0.01, 2.0], [0.02, 0.2, 3.0, 40.0])
    rows = [(i, *x, call_value(*x)) for i, x in enumerate(grid)]
    source = stored(spark, [*rows, (900, 50.0, None, 0.0, 1.0, 0.2, 3.0), (901, 50.0, 50.0, 0.0, 0.0, 0.2, 3.0),
                            (902, 50.0, 40.0, 0.0, 1.0, 0.2, 10.0), (903, 50.0, 40.0, 0.0, 1.0, 0.2, 50.0),
                            (904, 50.0, 40.0, 0.0, 1.0, 0.2, None)], tmp_path)
    values = {row.quote_id: row.black_scholes for row in options.black_scholes_valuation(spark, source).collect()}
    implied = {row.quote_id: row.implied_vol for row in options.implied_volatility(spark, source).collect()}
    assert values[900] is None and values[901] is None
    assert [implied[i] for i in range(900, 905)] == [None] * 5
    solved = 0
    for i, s, k, r, t, _, price in rows:
        assert values[i] == pytest.approx(price, abs=1e-12 * max(s, k))
        if max(s - k * math.exp(-r * t), 0) < price < s:
            assert call_value(s, k, r, t, implied[i]) == pytest.approx(price, abs=1e-9)
            solved += 1
        else:
            assert implied[i] is None
    assert solved > 60
