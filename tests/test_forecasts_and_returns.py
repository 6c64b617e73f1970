"""Bond returns, standing trades, volatility, predictability and sorts against plain Python on small panels."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from empirica.operators.neural import Network, train_adam_averaged, train_lbfgs
from empirica.plans import anomalies, betas, bonds, factors, fama_macbeth, inputs, predictors, value, volatility
from empirica.sources.bonds import standing_trades


def month(i: int) -> dt.date:
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def test_standing_trades(spark):
    # Made-up messages: 2 corrects 1, 3 cancels 2, 5 reverses 4, 7 corrects a message that is absent.
    rows = [(1, None, "T"), (2, 1, "C"), (3, 2, "X"), (4, None, "T"), (5, 4, "Y"), (6, None, "T"), (6, None, "T"),
            (7, 99, "C"), (8, 6, "Z"), (9, None, None), (10, None, "X")]
    found = standing_trades(spark.createDataFrame(rows, "msg_id long, orig_msg_id long, trc_st string"))
    assert sorted(r["msg_id"] for r in found.collect()) == [6, 7]


def test_bond_returns_include_coupons(spark):
    day = lambda m, d: dt.date(2015, m, d)
    trades = [("A", day(1, 30), 100.0, 1.0)] * 5 + [("A", day(2, 27), p, v) for p, v in ((101.0, 3.0), (103.0, 1.0)) * 3] \
        + [("A", day(2, 28), 90.0, 1.0)] * 4 + [("A", day(4, 30), 99.0, 1.0)] * 5 + [("Z", day(m, 1), 50.0, 1.0) for m in (1, 2)] * 5
    universe = [("A", dt.date(2020, 2, 15), 2, 6.0), ("Z", dt.date(2020, 2, 15), 0, 6.0)]
    found = {r["cusip_id"]: r for r in bonds.bond_returns(
        bonds.month_end_prices(spark.createDataFrame(trades, "cusip_id string, trd_exctn_dt date, rptd_pr double, entrd_vol_qt double")),
        spark.createDataFrame(universe, "complete_cusip string, maturity date, interest_frequency int, coupon double")).collect()}
    # A: coupons on 15 February and August; 165 days accrued on 30 January, 12 on 27 February, 27 days in between.
    assert found["A"]["month"] == day(2, 1) and found["A"]["price"] == pytest.approx(101.5)
    assert found["A"]["accrued"] == pytest.approx(6 / 360 * 12)
    assert found["A"]["ret"] == pytest.approx((1.5 + 6 * 27 / 360) / (100 + 6 / 360 * 165))
    assert (found["Z"]["accrued"], found["Z"]["ret"]) == (0.0, 0.0)


def test_volatility_beside_factors(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2001, 1, 1) + dt.timedelta(i) for i in range(45)]
    X = rng.normal(size=(45, 3))
    y = X @ [1.0, 0.5, -0.3] + rng.normal(size=45)
    market = spark.createDataFrame([(d, *map(float, x)) for d, x in zip(days, X)], "date date, mkt_excess double, smb double, hml double")
    stock = spark.createDataFrame([(1, d, float(v)) for d, v in zip(days, y)] + [(2, days[0], None)], "permno long, date date, ret_excess double")
    found = {r["month"]: r for r in volatility.monthly_volatility(stock, market).collect()}
    assert set(found) == {dt.date(2001, 1, 1)}  # February has 14 days
    Z = np.column_stack([np.ones(31), X[:31]])
    rest = y[:31] - Z @ np.linalg.lstsq(Z, y[:31], rcond=None)[0]
    row = found[dt.date(2001, 1, 1)]
    assert row["idio_vol"] == pytest.approx(np.sqrt(rest @ rest / 27)) and row["n_days"] == 31
    assert row["total_vol"] == pytest.approx(np.std(y[:31], ddof=1))


def test_daily_betas_on_every_day_agree_at_month_ends(spark, sf001):
    every = betas.daily_beta_rolling_panel(spark, sf001)
    last = inputs.stock_days(spark, sf001).where("ret_excess is not null").groupBy(
        "permno", F.trunc("date", "month").alias("month")).agg(F.max("date").alias("date"))
    both = last.join(every, ["permno", "date"]).join(
        betas.daily_betas(spark, sf001).withColumnRenamed("beta_daily", "b"), ["permno", "month"], "full")
    rows = both.collect()
    assert len(rows) > 100
    assert all(r["b"] == pytest.approx(r["beta_daily"], abs=1e-9) for r in rows)


def test_predictability_of_the_market(spark):
    rng = np.random.default_rng(4)
    names, n = predictors.MACRO_COLUMNS, 30
    X = rng.normal(size=(n, len(names)))
    X[:, 1] = 2.5
    y = 0.4 * X[:, 0] + rng.normal(size=n)
    macro = spark.createDataFrame([(month(i), *map(float, X[i])) for i in range(n)], "month date, " + ", ".join(f"{c} double" for c in names))
    market = spark.createDataFrame([(month(i + 1), float(y[i])) for i in range(n - 1)], "month date, mkt_excess double")
    found = {r["predictor"]: r for r in predictors.predictability(macro, market).collect()}
    assert len(found) == 13 and found[names[1]]["slope"] is None and found[names[1]]["n_months"] == n - 1
    x, z = X[:-1, 0], y[:-1]
    slope = np.cov(x, z)[0, 1] / np.var(x, ddof=1)
    rest = z - z.mean() - slope * (x - x.mean())
    error = np.sqrt(rest @ rest / (n - 3) / ((x - x.mean()) ** 2).sum())
    assert found[names[0]]["slope"] == pytest.approx(slope) and found[names[0]]["t_stat"] == pytest.approx(slope / error)
    assert found[names[0]]["r2"] == pytest.approx(np.corrcoef(x, z)[0, 1] ** 2)


def test_forecasts_use_earlier_months_only(spark):
    panel = spark.createDataFrame([(p, month(m), 0.0, 1.0 * p, 2.0, 3.0) for p in (1, 2) for m in range(4)],
                                  "permno long, month date, ret_excess_lead double, beta double, log_mktcap double, bm double")
    estimates = spark.createDataFrame([(month(m), t, float(v * (m + 1))) for m in (0, 1, 3) for t, v in
                                       (("intercept", 1), ("beta", 10), ("log_mktcap", 0), ("bm", 1))], "month date, term string, estimate double")
    found = {(r["permno"], r["month"]): r["forecast"] for r in fama_macbeth.return_forecasts(panel, estimates, min_months=2).collect()}
    # The mean factor of months 0 and 1 is 1.5; month 3's own estimates stay out.
    assert found == {(p, month(m)): pytest.approx(1.5 * (1 + 10 * p + 3)) for p in (1, 2) for m in (2, 3)}


def stocks(n: int, seed: int):
    rng = np.random.default_rng(seed)
    return [{"permno": i, "exchange": "NYSE" if i % 3 else "AMEX", "a": float(rng.lognormal()), "b": float(rng.lognormal()),
             "ret": float(rng.normal()), "w": float(rng.lognormal())} for i in range(n)]


def side(rows, name, probs):
    edges = np.quantile([r[name] for r in rows if r["exchange"] == "NYSE"], probs)
    return [1 + int((edges <= r[name]).sum()) for r in rows]


def cell_mean(rows, keep):
    kept = [r for r, k in zip(rows, keep) if k]
    return sum(r["ret"] * r["w"] for r in kept) / sum(r["w"] for r in kept)


def test_three_factors_against_plain_python(spark):
    rows = stocks(60, 5)
    variables = spark.createDataFrame([(r["permno"], dt.date(2001, 7, 1), r["exchange"], r["a"], r["b"]) for r in rows],
                                      "permno long, sorting_date date, exchange string, size double, bm double")
    months = spark.createDataFrame([(r["permno"], m, r["ret"], r["w"]) for r in rows for m in
                                    (dt.date(2001, 6, 1), dt.date(2001, 7, 1), dt.date(2002, 6, 1), dt.date(2002, 7, 1))],
                                   "permno long, month date, ret_excess double, mktcap_lag double")
    found = {r["month"]: r for r in factors.three_factors(months, variables).collect()}
    assert set(found) == {dt.date(2001, 7, 1), dt.date(2002, 6, 1)}
    size, bm = side(rows, "a", [0.5]), side(rows, "b", [0.3, 0.7])
    cell = {(i, j): cell_mean(rows, [s == i and b == j for s, b in zip(size, bm)]) for i in (1, 2) for j in (1, 2, 3)}
    for row in found.values():
        assert row["smb"] == pytest.approx(np.mean([cell[1, j] - cell[2, j] for j in (1, 2, 3)]))
        assert row["hml"] == pytest.approx(np.mean([cell[i, 3] - cell[i, 1] for i in (1, 2)]))


def test_double_sorts_against_plain_python(spark):
    rows = stocks(400, 6)
    panel = spark.createDataFrame([(r["permno"], month(0), r["exchange"], r["a"], r["b"], r["ret"], r["w"]) for r in rows],
                                  "permno long, month date, exchange string, me double, bm double, ret_excess double, mktcap_lag double")
    probs = [0.2, 0.4, 0.6, 0.8]
    size, bm = side(rows, "a", probs), side(rows, "b", probs)
    within = {}
    for s in range(1, 6):
        group = [r for r, k in zip(rows, size) if k == s]
        within.update({r["permno"]: k for r, k in zip(group, side(group, "b", probs))})
    for sort, ranks in ((value.independent_sort, bm), (value.dependent_sort, [within[r["permno"]] for r in rows])):
        end = {k: np.mean([cell_mean(rows, [s == i and b == k for s, b in zip(size, ranks)]) for i in range(1, 6)]) for k in (1, 5)}
        assert sort(panel).first()["value_premium"] == pytest.approx(end[5] - end[1])


def test_a_report_serves_from_six_to_seventeen_months_later(spark):
    accounts = spark.createDataFrame([("g", dt.date(2000, 12, 31), 50.0)], "gvkey string, datadate date, be double")
    months = spark.createDataFrame([(1, "g", month(i), 0.01, 100.0 + i, 99.0 + i, "NYSE") for i in range(36)],
                                   "permno long, gvkey string, month date, ret_excess double, mktcap double, mktcap_lag double, exchange string")
    found = {r["month"]: r for r in value.book_to_market(accounts, months).collect()}
    assert (min(found), max(found), len(found)) == (dt.date(2001, 6, 1), dt.date(2002, 5, 1), 12)
    assert all(r["bm"] == pytest.approx(50 / 111) for r in found.values()) and found[dt.date(2001, 6, 1)]["me"] == 116.0


def test_scorecard_lists_every_characteristic(spark):
    returns = [0.05, 0.01, 0.03, 0.02]
    deciles = spark.createDataFrame([("bm", month(i), k, r if k == 10 else 0.0) for i, r in enumerate(returns) for k in (1, 5, 10)]
                                    + [("size", month(0), 1, 0.1)], "characteristic string, month date, portfolio int, ret double")
    market = spark.createDataFrame([(month(i), 0.01 * i) for i in range(4)], "month date, mkt_excess double")
    found = {r["characteristic"]: r for r in anomalies.scorecard(deciles, market).collect()}
    assert set(found) == set(anomalies.CHARACTERISTICS)
    assert found["bm"]["mean"] == pytest.approx(np.mean(returns)) and found["bm"]["n_months"] == 4
    assert found["bm"]["capm_alpha"] == pytest.approx(np.polyfit([0, 0.01, 0.02, 0.03], returns, 1)[1])
    assert (found["size"]["n_months"], found["size"]["mean"], found["beta"]["n_months"]) == (0, None, 0)


@pytest.mark.parametrize("kind", ["relu", "logistic"])
def test_networks_learn_a_curve(spark, kind):
    x = np.linspace(-2, 2, 400)
    rows = spark.createDataFrame([(float(v), float(v * v)) for v in x], "x double, y double").repartition(2).cache()
    net = Network([1, 10, 1], kind)
    theta = train_adam_averaged(net, rows, ["x"]) if kind == "relu" else train_lbfgs(net, rows, ["x"], 400, max_iter=60)
    error = net.predict(theta, x[:, None]) - x * x
    assert np.sqrt((error ** 2).mean()) < 0.3 * np.std(x * x)
