"""Factor models, event returns, trading costs, tilts, luck and price errors against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest

from empirica.plans import anomalies, factor_models, policy, price_screen, size, stock_events


def month(i: int) -> dt.date:
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def test_upper_tail_of_the_f_distribution():
    # With two numerator degrees of freedom the tail is a power; the others are tabulated 5 percent points.
    assert factor_models.f_upper_tail(3.0, 2, 10) == pytest.approx((1 + 6 / 10) ** -5)
    assert factor_models.f_upper_tail(2.978, 10, 10) == pytest.approx(0.05, abs=2e-4)
    assert factor_models.f_upper_tail(1.910, 10, 120) == pytest.approx(0.05, abs=2e-4)


def test_factor_models_against_least_squares(spark):
    rng = np.random.default_rng(8)
    T, names = 60, ["mkt_excess", "smb", "hml", "rmw", "cma", "me", "ia", "roe", "eg"]
    X, rest = rng.normal(size=(T, 9)), rng.normal(size=(T, 10))
    y = 0.1 + X[:, :3] @ rng.normal(size=(3, 10)) + rest
    rows = [("size", month(t), k + 1, float(y[t, k])) for t in range(T) for k in range(10) if (t, k) != (7, 4)]
    rows += [("beta", month(t), k + 1, float(X[t, 0] * k)) for t in range(T) for k in range(10)]  # explained without rest
    factors = [(month(t), *map(float, X[t, :8]), None if t == 9 else float(X[t, 8])) for t in range(T)]
    found = {(r["sort"], r["model"]): r for r in factor_models.compare_factor_models(
        spark.createDataFrame(rows, "sort string, month date, portfolio int, ret double"),
        spark.createDataFrame(factors, "month date, " + ", ".join(f"{n} double" for n in names))).collect()}
    assert len(found) == 12
    for model, columns in factor_models.MODELS.items():
        keep = [t for t in range(T) if t != 7 and (model != "q_factor" or t != 9)]
        F, Y = X[keep][:, [names.index(c) for c in columns]], y[keep]
        Z = np.column_stack([np.ones(len(keep)), F])
        b = np.linalg.lstsq(Z, Y, rcond=None)[0]
        S, V, m = np.cov((Y - Z @ b).T, ddof=0), np.atleast_2d(np.cov(F.T, ddof=0)), F.mean(axis=0)
        n, k = len(keep), len(columns)
        grs = (n - 10 - k) / 10 * b[0] @ np.linalg.inv(S) @ b[0] / (1 + m @ np.linalg.inv(V) @ m)
        row = found["size", model]
        assert (row["n_months"], row["grs"], row["mean_abs_alpha"]) == (n, pytest.approx(grs), pytest.approx(np.abs(b[0]).mean()))
        assert row["p_value"] == pytest.approx(factor_models.f_upper_tail(grs, 10, n - 10 - k))
    assert found["beta", "capm"]["grs"] is None and found["beta", "capm"]["n_months"] == T
    assert tuple(found["momentum", "capm"])[2:] == (None, None, None, 0)


def test_abnormal_returns_around_an_event(spark):
    rng = random.Random(3)
    days = [dt.date(2015, 12, 1) + dt.timedelta(i) for i in range(9) if i != 4]  # the event falls on a day without trading
    market = {d: rng.gauss(0, 0.01) for d in days}
    window = stock_events.event_window(spark.createDataFrame(list(market.items()), "date date, mkt_excess double"), "2015-12-05", 2)
    assert {r["date"]: r["relative_day"] for r in window.collect()} == dict(zip(days[1:7], range(-3, 3)))
    returns = {(p, d): rng.gauss(0, 0.02) for p in range(6) for d in days}
    returns[3, days[3]] = None  # a gap within the window
    betas, industries = {p: 0.5 + p / 4 for p in range(5)}, {0: "A", 1: "A", 2: "B", 3: "A", 5: "B"}
    found = {(r["industry"], r["relative_day"]): r for r in stock_events.abnormal_returns(
        spark.createDataFrame([(p, d, r) for (p, d), r in returns.items()], "permno long, date date, ret_excess double"),
        spark.createDataFrame(list(betas.items()), "permno long, beta_daily double"),
        spark.createDataFrame(list(industries.items()), "permno long, industry string"), window, 2).collect()}
    assert set(found) == set(itertools.product("AB", range(-2, 3)))
    for (industry, k), row in found.items():
        own = {"A": [0, 1], "B": [2]}[industry]
        gains = [[returns[p, d] - betas[p] * market[d] for d in days[2:k + 5]] for p in own]
        sums = [sum(g) for g in gains]
        assert row["n_stocks"] == len(own) and row["abnormal"] == pytest.approx(statistics.mean(g[-1] for g in gains))
        assert row["car"] == pytest.approx(statistics.mean(sums))
        want = None if industry == "B" else pytest.approx(statistics.mean(sums) / (statistics.stdev(sums) / 2 ** 0.5))
        assert row["t_stat"] == want


def test_trading_costs_follow_every_weight(spark):
    rng = random.Random(5)
    rows = [("bm", month(m), k, p, rng.gauss(0, 0.1), rng.lognormvariate(0, 1))
            for m in range(8) for k in (1, 10) for p in range(12) if p % 2 == (k == 10) and rng.random() < 0.7 and (m, k) != (3, 10)]
    found = {r["characteristic"]: r for r in anomalies.trading_costs(spark.createDataFrame(
        rows, "characteristic string, month date, portfolio int, permno long, ret_excess double, mktcap_lag double")).collect()}
    weights, ends = {}, {}
    for m, k in itertools.product(range(8), (1, 10)):
        own = [r for r in rows if r[1:3] == (month(m), k)]
        total = sum(r[5] for r in own)
        if own:
            weights[m, k] = {r[3]: (r[5] / total, r[4]) for r in own}
            ends[m, k] = sum(r[5] * r[4] for r in own) / total
    counted = [m for m in range(1, 8) if all((x, k) in ends for x in (m - 1, m) for k in (1, 10))]
    turnover = [sum(abs(weights[m, k].get(p, (0, 0))[0] - w * (1 + r) / (1 + ends[m - 1, k]))
                    for k in (1, 10) for p in range(12) for w, r in [weights[m - 1, k].get(p, (0, 0))]) for m in counted]
    spread = statistics.mean(ends[m, 10] - ends[m, 1] for m in counted)
    row = found["bm"]
    assert counted == [1, 2, 5, 6, 7] and row["n_months"] == 5 and len(found) == 6
    assert (row["mean"], row["turnover"]) == (pytest.approx(spread), pytest.approx(statistics.mean(turnover)))
    assert row["break_even_cost"] == pytest.approx(spread / statistics.mean(turnover))
    assert tuple(found["beta"]) == ("beta", None, None, None, 0)


def test_tilts_against_a_search_over_stock_weights(spark):
    rng = np.random.default_rng(2)
    stocks = [(month(m), float(0.01 * a - 0.004 * b + rng.normal(0, 0.1)), float(rng.lognormal()), float(a), float(b))
              for m in range(40) for a, b in rng.normal(size=(15, 2))]
    stocks.append((month(50), 0.5, 1.0, 1.0, 1.0))  # one stock cannot be standardised
    months = policy.tilt_returns(spark.createDataFrame(stocks, "month date, ret_excess double, mktcap_lag double, a double, b double"), ["a", "b"])
    benchmark, optimal = policy.compare_with_market(months, ["a", "b"])

    def value(theta):
        gains = []
        for m in range(40):
            r, w, *c = np.array([s[1:] for s in stocks if s[0] == month(m)]).T
            z = [(x - x.mean()) / x.std(ddof=1) for x in c]
            gains.append((w / w.sum() + sum(t * x for t, x in zip(theta, z)) / len(r)) @ r)
        gains = np.array(gains)
        return np.mean((1 + gains) ** -4.0) ** -0.25 - 1 if gains.min() > -1 else -1, gains

    best, gains = value(optimal[1:3])
    assert optimal[3:] == (pytest.approx(gains.mean()), pytest.approx(gains.std(ddof=1)), pytest.approx(best), 40)
    assert benchmark[5] == pytest.approx(value((0, 0))[0]) and best >= benchmark[5]
    steps = [(x, y) for x in (-0.05, 0, 0.05) for y in (-0.05, 0, 0.05) if x or y]
    assert all(value((optimal[1] + x, optimal[2] + y))[0] < best for x, y in steps)


def test_no_best_tilt_without_risk_or_months():
    market = np.array([0.01, -0.02, 0.03])
    assert policy.best_tilts(market, np.array([[0.01], [0.02], [0.0]])) is None  # more is always better
    assert policy.best_tilts(market, np.array([[0.01, 0.02], [-0.02, -0.04], [0.01, 0.02]])) is None  # the same tilt twice
    assert policy.best_tilts(np.array([]), np.empty((0, 2))) is None


def test_luck_of_many_series(spark):
    rng = np.random.default_rng(1)
    premia = np.column_stack([rng.normal(0, 1, 80), rng.normal(1, 1, 80), np.zeros(80), np.full(80, np.nan), rng.normal(0.2, 1, 80)])
    premia[:70, 4] = np.nan
    late = np.arange(80) >= 20
    found = size.luck_test(spark, premia, late)
    assert found == size.luck_test(spark, premia, late)
    assert found[2] == (0.0, None, None, 80) and found[3] == (None, None, None, 0)
    assert [f[3] for f in found] == [80, 80, 80, 0, 10]
    own = [premia[:, 0], premia[:, 1], premia[70:, 4]]
    stats = [x.mean() / (x.std(ddof=1) / len(x) ** 0.5) for x in own]
    assert [found[i][1] for i in (0, 1, 4)] == pytest.approx(stats)
    # The same draws one month at a time.
    largest = []
    for _ in range(4000):
        drawn = np.r_[rng.integers(0, 20, 20), rng.integers(20, 80, 60)]
        largest.append(max(abs(np.nanmean(premia[drawn, i]) - np.nanmean(premia[:, i])) / (np.nanstd(x, ddof=1) / len(x) ** 0.5)
                           for i, x in zip((0, 1, 4), own) if not np.isnan(premia[drawn, i]).all()))
    for i, t in zip((0, 1, 4), stats):
        assert found[i][2] == pytest.approx(np.mean(np.array(largest) >= abs(t)), abs=0.035)


def test_price_errors_against_every_trade_nearby(spark):
    # Made-up trades of three bonds; some prices are mis-keyed or missing.
    rng = random.Random(9)
    days = [dt.date(2015, 1, 1) + dt.timedelta(2 * i) for i in range(25)]
    rows = [(b, d, None if rng.random() < 0.1 else rng.choice([100.0, 101.5, round(rng.gauss(100, 3), 2), 10.0 if rng.random() < 0.3 else 99.0]))
            for b in "AB" for d in days for _ in range(rng.choice([0, 1, 1, 3]))]
    rows += [("C", days[0], 90.0), ("C", days[9], 50.0), ("C", days[9], 90.0), ("C", days[20], None), *rows[:5], *rows[:5]]
    trades = spark.createDataFrame(rows, "cusip_id string, trd_exctn_dt date, rptd_pr double").repartition(5)
    found = price_screen.judge_prices(trades, price_screen.local_medians(trades)).collect()
    calendar = sorted({r[1] for r in rows})
    want = []
    for bond, day, price in rows:
        at = calendar.index(day)
        near = [r[2] for r in rows if r[0] == bond and r[2] is not None and abs(calendar.index(r[1]) - at) <= 4]
        middle = statistics.median(near) if near else None
        want.append((bond, day, price, middle, None if price is None or len(near) < 3 else abs(price - middle) > 0.1 * abs(middle)))
    order = lambda r: tuple((x is not None, x) for x in r)
    assert sorted((tuple(r) for r in found), key=order) == sorted(want, key=order)
    assert {r[4] for r in want} == {True, False, None}
