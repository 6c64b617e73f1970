"""Operators on small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from empirica.functions.buckets import bucket, interior_edges
from empirica.functions.normal import normal_cdf
from empirica.operators.panel import calendar_shift, fill_span
from empirica.operators.penalized import elastic_net, ridge
from empirica.operators.effects import absorb_two_way, period_products
from empirica.operators.regression import cross_products, fit_absorbed, grouped_ols
from empirica.operators.rolling import rolling_slope
from empirica.operators.stats import newey_west_mean, quantile_expr, weighted_mean, winsorize


def _edges_df(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    e = df.agg(quantile_expr("x", probs).alias("e")).first()["e"]
    return df.withColumn("e", F.array(*[F.lit(v) for v in e]))


def test_median_split_is_right_closed_and_quantiles_left_closed(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, None]
    df = _edges_df(spark, values, [0.0, 0.5, 1.0])
    df = df.withColumn("e", interior_edges("e", drop_repeats=False))
    got = df.select("x", bucket("x", "e", "right").alias("q1"),
                    bucket("x", "e", "left").alias("q2")).collect()
    by_x = {r["x"]: (r["q1"], r["q2"]) for r in got}
    assert [by_x[v][0] for v in values] == [1, 1, 1, 2, 2, None]
    assert [by_x[v][1] for v in values] == [1, 1, 2, 2, 2, None]


def test_tied_edges_collapse_into_one_bucket(spark):
    df = _edges_df(spark, [1.0, 1.0, 1.0, 2.0], [0.0, 0.5, 1.0])
    df = df.withColumn("e", interior_edges("e", drop_repeats=True))
    assert {r[0] for r in df.select(bucket("x", "e")).collect()} == {1}


def test_weighted_mean_uses_complete_pairs(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 3.0), (None, 5.0)], "r double, w double")
    assert df.agg(weighted_mean("r", "w")).first()[0] == pytest.approx(0.175)


def test_interpolated_quantiles(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, None]], "x double")
    q = df.agg(quantile_expr("x", [0.3, 0.7])).first()[0]
    assert q == pytest.approx([1.9, 4.4])


def _months(n, start=(2000, 1)):
    y, m = start
    out = []
    for i in range(n):
        out.append(dt.date(y + (m - 1 + i) // 12, (m - 1 + i) % 12 + 1, 1))
    return out


def test_rolling_slope_warm_up_and_gaps(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=70)
    rows = [(1, i, float(0.01 + 1.5 * x[i]), float(x[i])) for i in range(70)]
    df = spark.createDataFrame(rows, "id long, pos long, y double, x double")
    out = rolling_slope(df, "id", "pos", "y", "x", 60, 48).where("slope IS NOT NULL") \
        .orderBy("pos").collect()
    assert [r["pos"] for r in out] == list(range(59, 70))
    assert all(r["slope"] == pytest.approx(1.5) for r in out)
    gappy = df.where(~F.col("pos").between(19, 31))
    assert rolling_slope(gappy, "id", "pos", "y", "x", 60, 48).where(
        "slope IS NOT NULL").count() == 0


def test_rolling_slopes_equal_regressions_of_every_window(spark):
    rng = np.random.default_rng(3)
    rows = []
    for entity, size, offset in ((1, 900, 0.0), (2, 40, 1e6), (3, 300, 0.0)):
        for i in sorted(rng.choice(2 * size, size, replace=False).tolist()):
            x, y = offset + rng.normal(), offset + rng.normal()
            rows.append((entity, i, None if rng.random() < 0.1 else y, 5.0 if entity == 3 and i > 200 else x))
    df = spark.createDataFrame(rows, "id long, pos long, y double, x double")
    found = {(r["id"], r["pos"]): r["slope"] for r in rolling_slope(df, "id", "pos", "y", "x", 30, 8).collect()}
    checked = 0
    for entity, pos, _, _ in rows:
        own = [r for r in rows if r[0] == entity]
        pairs = [(x, y) for _, p, y, x in own if pos - 30 < p <= pos and y is not None]
        xs, ys = np.array(pairs).T if pairs else (np.zeros(0), np.zeros(0))
        if pos - own[0][1] < 29 or len(xs) < 8 or np.ptp(xs) == 0:
            assert found[entity, pos] is None
        else:
            slope = np.cov(xs, ys)[0, 1] / np.var(xs, ddof=1)
            assert found[entity, pos] == pytest.approx(slope, rel=1e-7 if entity == 2 else 1e-9, abs=1e-9)
            checked += 1
    assert checked > 500


def test_calendar_lag_does_not_cross_gaps(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 1, 2.0), (1, 3, 4.0)],
                               "id long, pos long, v double")
    got = {r["pos"]: r["v_lag"] for r in
           calendar_shift(df, "id", "pos", ["v"], -1, "_lag").collect()}
    assert got == {0: None, 1: 1.0, 3: None}


def test_fill_span_stays_inside_each_entity(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 3, 4.0), (2, 5, 5.0)],
                               "id long, pos long, v double")
    got = sorted((r["id"], r["pos"], r["observed"]) for r in fill_span(df, "id", "pos").collect())
    assert got == [(1, 0, True), (1, 1, False), (1, 2, False), (1, 3, True), (2, 5, True)]


def test_winsorize_keeps_nulls(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)] + [(None,)], "x double")
    out = winsorize(df, ["x"], 0.01)
    stats = out.agg(F.min("x"), F.max("x"), F.count(F.lit(1)) - F.count("x")).first()
    assert (stats[0], stats[1], stats[2]) == (1.0, 99.0, 1)


def test_newey_west_one_lag(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4])],
                               "t long, v double")
    r = newey_west_mean(df, "v", "t", 1).first()
    assert r["mean"] == pytest.approx(2.5)
    assert r["std_error"] == pytest.approx(0.625, rel=1e-12)


def test_normal_cdf_matches_erfc(spark):
    xs = np.linspace(-12, 12, 481)
    df = spark.createDataFrame([(float(v),) for v in xs], "x double")
    got = [r["p"] for r in df.select("x", normal_cdf("x").alias("p")).orderBy("x").collect()]
    want = [0.5 * math.erfc(-v / math.sqrt(2)) for v in xs]
    assert max(abs(a - b) for a, b in zip(got, want)) < 1e-13


def test_grouped_ols_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = []
    for g in range(3):
        X = rng.normal(size=(40, 2))
        y = 0.5 + X @ np.array([1.0, -2.0]) + rng.normal(size=40) * 0.1
        rows += [(g, float(a), float(b), float(c)) for (a, b), c in zip(X, y)]
    df = spark.createDataFrame(rows, "g int, x1 double, x2 double, y double")
    out = grouped_ols(df, "y", ["x1", "x2"], ["g"]).where("g = 1").toPandas().set_index("term")
    sub = np.array([r[1:] for r in rows if r[0] == 1])
    A = np.column_stack([np.ones(len(sub)), sub[:, :2]])
    b, res, *_ = np.linalg.lstsq(A, sub[:, 2], rcond=None)
    sigma2 = res[0] / (len(sub) - 3)
    se = np.sqrt(sigma2 * np.diag(np.linalg.inv(A.T @ A)))
    assert out.loc[["intercept", "x1", "x2"], "estimate"].to_numpy() == pytest.approx(b)
    assert out.loc[["intercept", "x1", "x2"], "std_error"].to_numpy() == pytest.approx(se)


def _unbalanced_panel(seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    firm_fx = rng.normal(size=30)
    year_fx = rng.normal(size=8)
    for f in range(30):
        for t in range(8):
            if rng.random() < 0.3:
                continue
            x = rng.normal() + firm_fx[f]
            y = 2.0 * x + firm_fx[f] + year_fx[t] + rng.normal() * 0.05
            rows.append((f"f{f}", 2000 + t, float(x), float(y)))
    return rows


def test_two_way_effects_equal_dummy_ols(spark):
    rows = _unbalanced_panel()
    df = spark.createDataFrame(rows, "firm string, year int, x double, y double")
    purged, absorbed = absorb_two_way(df, "firm", "year", ["y", "x"])
    fit = fit_absorbed(purged, "y", ["x"], absorbed, clusters=[["firm"], ["year"]])
    firms = sorted({r[0] for r in rows})
    years = sorted({r[1] for r in rows})
    D = np.array([[1.0 * (r[0] == f) for f in firms] + [1.0 * (r[1] == y) for y in years[1:]]
                  for r in rows])
    X = np.column_stack([[r[2] for r in rows], D])
    y = np.array([r[3] for r in rows])
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert fit["estimate"][0] == pytest.approx(b[0], rel=1e-9)
    assert fit["estimate"][0] == pytest.approx(2.0, abs=0.05)
    n, k = len(rows), X.shape[1]
    resid = y - X @ b
    sigma2 = resid @ resid / (n - k)
    se = np.sqrt(sigma2 * np.linalg.inv(X.T @ X)[0, 0])
    assert fit["std_error"][0] == pytest.approx(se, rel=1e-7)
    assert absorbed == len(firms) + len(years) - 1

    # Scores summed within firms, within years and within both, as the sandwich formula has them.
    purged_x = X[:, 0] - D @ np.linalg.lstsq(D, X[:, 0], rcond=None)[0]
    meats = []
    for key in (lambda r: r[0], lambda r: r[1], lambda r: r[:2]):
        sums = {}
        for row, u, v in zip(rows, resid, purged_x):
            sums[key(row)] = sums.get(key(row), 0.0) + u * v
        meats.append(sum(v * v for v in sums.values()))
    scale = n / (n - 1 - absorbed) / (purged_x @ purged_x) ** 2
    assert fit["cluster_std_error"][0] == pytest.approx(np.sqrt(scale * (meats[0] + meats[1] - meats[2])), rel=1e-7)
    by_firm = fit_absorbed(purged, "y", ["x"], absorbed, clusters=[["firm"]])
    assert by_firm["cluster_std_error"][0] == pytest.approx(np.sqrt(scale * meats[0]), rel=1e-7)


def test_two_kinds_of_many_effects_equal_dummy_ols(spark):
    """Workers who move between many firms; some firms share no workers with the others."""
    rng = np.random.default_rng(11)
    rows = []
    for worker in range(150):
        island = worker % 3
        for firm in rng.choice(40, rng.integers(1, 6), replace=False):
            x = rng.normal() + worker / 50
            rows.append((worker, int(island * 100 + firm), float(x), float(3 * x + worker * 0.1 + firm * 0.2 + rng.normal()), 7.1 * worker))
    df = spark.createDataFrame(rows, "worker long, firm long, x double, y double, constant double").repartition(4)
    purged, absorbed = absorb_two_way(df, "worker", "firm", ["y", "x", "constant"])
    fit = fit_absorbed(purged, "y", ["x", "constant"], absorbed)
    D = np.array([[row[0] == w for w in range(150)] + [row[1] == f for f in sorted({r[1] for r in rows})] for row in rows], float)
    X = np.c_[[row[2] for row in rows], D]
    want = np.linalg.lstsq(X, np.array([row[3] for row in rows]), rcond=None)[0]
    assert absorbed == np.linalg.matrix_rank(D)
    assert fit["estimate"][0] == pytest.approx(want[0], rel=1e-9) and np.isnan(fit["estimate"][1])


def test_period_products_equal_dummies(spark):
    rng = np.random.default_rng(2)
    rows = [(e, int(t), e % 3 == 0, float(rng.normal())) for e in range(40) for t in rng.choice(6, rng.integers(1, 6))]
    df = spark.createDataFrame(rows, "id long, t long, own boolean, y double").repartition(3)
    times, months, sums, total, n, entities = period_products(df, "id", "t", "own", "y")
    D = np.array([[row[1] == t for t in times] for row in rows], float)
    y, ids, own = (np.array([row[i] for row in rows]) for i in (3, 0, 2))
    within = lambda z: z - np.array([z[ids == i].mean(axis=0) for i in ids])
    for group in (False, True):
        part = own == group
        assert np.allclose(months[int(group)], within(D)[part].T @ D[part])
        assert np.allclose(sums[int(group)], within(D)[part].T @ y[part])
    assert (n, entities) == (len(rows), len(set(ids))) and total == pytest.approx(within(y) @ y)


def test_elastic_net_satisfies_optimality_conditions():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(80, 30))
    X[:, 5] = X[:, 4] + 1e-3 * rng.normal(size=80)
    y = X[:, 0] - 2 * X[:, 4] + rng.normal(size=80)
    G, c = X.T @ X / 80, X.T @ y / 80
    for l1, l2 in ((0.1, 0.0), (0.05, 0.05), (0.0, 0.3)):
        b = elastic_net(G, c, l1, l2)
        grad = c - G @ b - l2 * b
        active = b != 0
        assert np.allclose(grad[active], l1 * np.sign(b[active]), atol=1e-9)
        assert np.all(np.abs(grad[~active]) <= l1 + 1e-9)
    XtX, Xty = X.T @ X, X.T @ y
    assert ridge(XtX, Xty, 2.0) == pytest.approx(np.linalg.solve(XtX + 2 * np.eye(30), Xty))


@pytest.mark.parametrize("l2", [0.0, 5e-7])
def test_elastic_net_is_solved_when_the_sweeps_run_out(l2):
    from empirica.operators.penalized import standardize
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 14))
    Z, _, _ = standardize(np.c_[base, (base[:, :10, None] * base[:, None, :11]).reshape(60, -1)])  # some columns are equal
    y = rng.standard_normal(60)
    G, c, l1 = Z.T @ Z / 60, Z.T @ (y - y.mean()) / 60, 1e-6
    b = elastic_net(G, c, l1, l2, max_sweeps=20)
    gradient = c - G @ b - l2 * b
    assert np.abs(gradient - l1 * np.sign(b))[b != 0].max() < 1e-8
    assert np.abs(gradient).max() < l1 + 1e-8


def test_lasso_path_is_exact_when_features_outnumber_rows():
    from empirica.operators.penalized import elastic_net, lasso_path, standardize
    rng = np.random.default_rng(3)
    for n, p in [(40, 90), (200, 30)]:
        X = rng.normal(size=(n, p))
        y = X[:, :4] @ np.array([1.0, -2.0, 0.5, 3.0]) + rng.normal(size=n)
        Z, _, _ = standardize(X)
        G, c = Z.T @ Z / n, Z.T @ y / n
        alphas = np.array([10 ** (-6 + 8 * i / 99) for i in range(100)])
        path = lasso_path(G, c, alphas)
        for a, b in zip(alphas, path):
            g = c - G @ b
            on = b != 0
            assert np.all(np.abs(g[on] - a * np.sign(b[on])) < 1e-8)
            assert np.all(np.abs(g[~on]) <= a + 1e-8)
            if a > 1e-2:
                assert np.allclose(b, elastic_net(G, c, a, 0.0), atol=1e-8)


def test_cross_products_equal_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [tuple(float(v) for v in rng.normal(size=16)) for _ in range(300)]
    # Odd rows: nulls in some cells, which must add nothing to the products.
    rows += [(None,) + rows[0][1:], rows[1][:5] + (None,) * 11]
    cols = [f"c{i}" for i in range(16)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).repartition(3)
    n, found = cross_products(df, cols)
    Z = np.nan_to_num(np.array([[np.nan if v is None else v for v in r] for r in rows]))
    assert n == len(rows) and np.allclose(found, Z.T @ Z, rtol=1e-12, atol=1e-9)
