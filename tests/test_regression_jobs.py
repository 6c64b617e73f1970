"""Panels and regressions of firms, stocks and bonds against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from empirica.plans import causal, factors, fama_macbeth, investment

STOCKS = "permno long, gvkey string, month date, ret_excess double, mktcap double, mktcap_lag double, exchange string"


def month(i: int) -> dt.date:
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def within(column: np.ndarray, dummies: np.ndarray) -> np.ndarray:
    return column - dummies @ np.linalg.lstsq(dummies, column, rcond=None)[0]


def test_bond_regressions_equal_regressions_on_dummies(spark, monkeypatch):
    rng = random.Random(12)
    rows = []
    for i in range(60):
        years, size, polluter = rng.uniform(1, 20), rng.gauss(12, 1), i % 3 == 0
        for m in range(180, 204):  # January 2015 to December 2016, with gaps
            # Only others trade in one month, so its gap cannot be estimated.
            if rng.random() < 0.7 and not (polluter and m == 185):
                post = m >= 191
                rows.append((f"bond{i}", month(m), years / 5 + m / 50 + 0.3 * (polluter and post) + rng.gauss(0, 0.2),
                             years, size, polluter, post, polluter and post))
    frame = spark.createDataFrame(rows, "cusip_id string, month date, avg_yield double, time_to_maturity double, "
                                        "log_offering_amount double, polluter boolean, post_period boolean, treated boolean")
    monkeypatch.setattr(causal, "_panel", lambda spark, source_dir: frame)
    panel = frame.toPandas()
    bonds, months = panel["cusip_id"].to_numpy(), panel["month"].to_numpy()
    D = np.column_stack([bonds == b for b in np.unique(bonds)] + [months == m for m in np.unique(months)[1:]]).astype(float)
    y, absorbed = within(panel["avg_yield"].to_numpy(), D), np.linalg.matrix_rank(D)
    treated = within(panel["treated"].to_numpy(float), D)
    slope = treated @ y / (treated @ treated)
    rest = y - slope * treated
    scores = [(treated * rest)[bonds == b].sum() for b in np.unique(bonds)]
    found = {(r["model"], r["term"]): r for r in causal.diff_in_diff(spark, "").collect()}
    assert set(found) == {("a", "treated"), ("b", "treated"), ("b", "time_to_maturity"), ("b", "log_offering_amount")}
    for model in "ab":
        row = found[model, "treated"]
        assert row["estimate"] == pytest.approx(slope, rel=1e-7) and row["n_obs"] == len(panel)
        want = np.sqrt(np.dot(scores, scores) * len(y) / (len(y) - 1 - absorbed)) / (treated @ treated)
        assert row["std_error"] == pytest.approx(want, rel=1e-6)
    assert found["b", "time_to_maturity"]["estimate"] is None  # constant per bond

    polluter = panel["polluter"].to_numpy(bool)
    relative = np.array([(m.year - 2015) * 12 + m.month - 12 for m in panel["month"]])
    terms = [m for m in np.unique(relative) if m != 0]
    rows = {r["relative_month"]: r for r in causal.event_study(spark, "").collect()}
    assert set(rows) == set(np.unique(relative).tolist())
    known = [m for m in terms if rows[m]["estimate"] is not None]
    assert set(terms) - set(known) == {-6}
    X = np.column_stack([within((polluter & (relative == m)).astype(float), D) for m in known])
    b, _, rank, _ = np.linalg.lstsq(X, y, rcond=1e-10)
    assert rank == len(known)
    errors = np.sqrt(np.sum((y - X @ b) ** 2) / (len(y) - rank - absorbed) * np.diag(np.linalg.inv(X.T @ X)))
    assert [rows[m]["estimate"] for m in known] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert [rows[m]["std_error"] for m in known] == pytest.approx(errors, rel=1e-6)
    assert tuple(rows[0]) == (0, 0.0, 0.0, 0.0, 0.0)


def test_investment_panel(spark):
    rng = random.Random(4)
    reports = {(f, y): [rng.choice([None, 0.0, *[rng.uniform(1, 9)] * 12]) for _ in range(4)]
               for f in "abcdefgh" for y in range(2000, 2010) if rng.random() < 0.9}
    sizes = {(p, f): rng.uniform(10, 20) for p, f in enumerate("aabcdefg")}  # two stocks of a, none of h
    accounts = spark.createDataFrame([(f, y, dt.date(y, 12, 31), *values) for (f, y), values in reports.items()],
                                     "gvkey string, year int, datadate date, be double, at double, capx double, oancf double")
    stocks = spark.createDataFrame([(p, f, dt.date(y, 12, 1), 0.0, s + y - 2000, s, "NYSE") for (p, f), s in sizes.items() for y in range(2000, 2010)], STOCKS)
    want = {}
    for (f, y), (be, at, _, oancf) in reports.items():
        before, after = reports.get((f, y - 1), [None] * 4)[1], reports.get((f, y + 1), [None] * 4)[2]
        if before and at and None not in (after, be, oancf) and f != "h":
            value = sum(s + y - 2000 for (_, g), s in sizes.items() if g == f)
            want[f, y] = (after / at, oancf / before, (value + at - be) / at)
    bounds = np.quantile(np.array(list(want.values())), [0.01, 0.99], axis=0)
    found = {(r["gvkey"], r["year"]): tuple(r)[2:] for r in investment.build_investment_panel(accounts, stocks).collect()}
    assert set(found) == set(want) and len(want) > 20
    for key, values in want.items():
        assert found[key] == pytest.approx(np.clip(values, *bounds)), key


def test_characteristics_serve_six_months_after_their_report(spark):
    stocks = spark.createDataFrame([(1, "g", month(i), i / 100, 100.0 + i, 99.0, "NYSE") for i in range(24) if i != 15], STOCKS)
    accounts = spark.createDataFrame([("g", month(2), 50.0), ("g", month(10), -7.0)], "gvkey string, datadate date, be double")
    betas = spark.createDataFrame([(1, month(2), 1.5)], "permno long, month date, beta_monthly double")
    found = {r["month"]: r for r in fama_macbeth.characteristics(stocks, accounts, betas).collect()}
    # The next month must be there with a return: months 14 and 23 have none, month 15 has no row.
    assert set(found) == {month(i) for i in range(8, 23) if i not in (14, 15)}
    for i, (be, at) in {8: (50, 102), 13: (50, 102), 16: (-7, 110), 22: (-7, 110)}.items():
        row = found[month(i)]
        # The second report has no beta of its own, so the first one's stays.
        assert tuple(row)[2:] == pytest.approx(((i + 1) / 100, 1.5, np.log(at), be / at)), i


def test_premia_are_means_of_monthly_regressions(spark):
    rng = np.random.default_rng(7)
    rows = [(i, month(m), *map(float, rng.normal(size=4))) for m in range(6) for i in range(4 if m == 2 else 9)]
    rows = [(*r[:3], 1.0, *r[4:]) if r[1] == month(4) else r for r in rows]  # no month 4: beta does not vary
    panel = spark.createDataFrame(rows, "permno long, month date, ret_excess_lead double, beta double, log_mktcap double, bm double")
    monthly = []
    for m in (0, 1, 3, 5):
        own = np.array([r[2:] for r in rows if r[1] == month(m)])
        monthly.append(np.linalg.lstsq(np.c_[np.ones(len(own)), own[:, 1:]], own[:, 0], rcond=None)[0])
    found = {r["term"]: r for r in fama_macbeth._summarise(fama_macbeth.monthly_estimates(panel)).collect()}
    assert set(found) == {"intercept", "beta", "log_mktcap", "bm"}
    for term, series in zip(("intercept", "beta", "log_mktcap", "bm"), np.transpose(monthly)):
        assert found[term]["n_months"] == 4 and found[term]["risk_premium"] == pytest.approx(100 * series.mean())
        assert found[term]["t_statistic"] == pytest.approx(series.mean() / statistics.stdev(series) * 2)


def test_sorting_variables_come_from_june_december_and_last_years_report(spark):
    stocks = spark.createDataFrame([(p, "g", month(i), 0.0, 100.0 * p + i, 1.0, " nyse") for p in (1, 2) for i in range(24) if (p, i) != (2, 11)], STOCKS)
    accounts = spark.createDataFrame([("g", 2000, 30.0, 0.2, 0.1), ("g", 2001, 40.0, None, 0.1)], "gvkey string, year int, be double, op double, inv double")
    row, = factors.sorting_variables(stocks, accounts).collect()
    assert tuple(row) == (1, dt.date(2001, 7, 1), "NYSE", 117.0, pytest.approx(30 / 111), 0.2, 0.1)


def test_five_factors_against_plain_python(spark):
    rng = random.Random(3)
    rows = [{"permno": i, "exchange": "NYSE" if i % 3 else "AMEX", "size": rng.random(), "bm": rng.random(), "op": rng.random(),
             "inv": rng.random(), "ret": rng.gauss(0, 1), "w": rng.lognormvariate(0, 1)} for i in range(150)]
    variables = spark.createDataFrame([(r["permno"], dt.date(2001, 7, 1), *[r[c] for c in ("exchange", "size", "bm", "op", "inv")]) for r in rows],
                                      "permno long, sorting_date date, exchange string, size double, bm double, op double, inv double")
    months = spark.createDataFrame([(r["permno"], dt.date(2001, 9, 1), r["ret"], r["w"]) for r in rows],
                                   "permno long, month date, ret_excess double, mktcap_lag double")
    found, = factors.five_factors(months, variables).collect()

    def ranks(own, name, probs):
        edges = np.quantile([r[name] for r in own if r["exchange"] == "NYSE"], probs)
        return [1 + int((edges <= r[name]).sum()) for r in own]

    cells = {}
    sides = ranks(rows, "size", [0.5])
    for s in (1, 2):
        own = [r for r, side in zip(rows, sides) if side == s]
        for name in ("bm", "op", "inv"):
            placed = ranks(own, name, [0.3, 0.7])
            for b in (1, 2, 3):
                held = [r for r, k in zip(own, placed) if k == b]
                cells[name, s, b] = sum(r["ret"] * r["w"] for r in held) / sum(r["w"] for r in held)
    mean = lambda **fixed: statistics.mean(v for (n, s, b), v in cells.items() if all({"n": n, "s": s, "b": b}[k] == x for k, x in fixed.items()))
    assert found["smb"] == pytest.approx(mean(s=1) - mean(s=2))
    assert found["hml"] == pytest.approx(mean(n="bm", b=3) - mean(n="bm", b=1))
    assert found["rmw"] == pytest.approx(mean(n="op", b=3) - mean(n="op", b=1))
    assert found["cma"] == pytest.approx(mean(n="inv", b=1) - mean(n="inv", b=3))
