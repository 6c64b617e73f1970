"""Least squares on Spark: cross-products in Spark, small solves in NumPy.

Rows are reduced to sufficient statistics (counts, means, centred or raw
cross-products) by ordinary aggregations with map-side partial steps.  Only
those k x k summaries reach Python, either per group inside ``mapInPandas``
(many small regressions, e.g. one per month) or on the Spark driver (one
pooled model).

Fixed effects are taken out beforehand by ``empirica.operators.effects``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# ---- grouped OLS with intercept ---------------------------------------------

def ols_moments(df: DataFrame, y: str, xs: list[str], by: list[str]) -> DataFrame:
    """Per group: n, means and centred cross-products of complete rows.

    ``covar_pop`` merges partial results with a numerically stable update,
    so the centring needs no second pass over the rows.
    """
    cols = list(xs) + [y]
    complete = df.dropna(subset=cols)
    aggs = [F.count("*").alias("_n")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.expr(f"covar_pop({_q(cols[i])}, {_q(cols[j])})").alias(f"_c{i}_{j}"))
    return complete.groupBy(*by).agg(*aggs)


def _solve_centered(n, means, cov, k, min_obs, intercept_name="intercept", terms=None):
    """Estimates, classical errors and R2 from one group's moments."""
    if n < max(min_obs, k + 2):
        return None
    S = cov * n
    Sxx, Sxy, Syy = S[:k, :k], S[:k, k], S[k, k]
    scale = np.sqrt(np.diag(Sxx))
    if np.any(scale <= 0) or not np.all(np.isfinite(Sxx)):
        return None
    R = Sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(R, tol=1e-10) < k:
        return None
    b = np.linalg.solve(Sxx, Sxy)
    xbar, ybar = means[:k], means[k]
    a = ybar - b @ xbar
    ssr = max(Syy - b @ Sxy, 0.0)
    dof = n - k - 1
    sigma2 = ssr / dof if dof > 0 else np.nan
    inv = np.linalg.inv(Sxx)
    var_b = sigma2 * np.diag(inv)
    var_a = sigma2 * (1.0 / n + xbar @ inv @ xbar)
    r2 = 1 - ssr / Syy if Syy > 0 else np.nan
    est = np.concatenate([[a], b])
    se = np.sqrt(np.concatenate([[var_a], var_b]))
    return est, se, r2, np.sqrt(sigma2), np.sqrt(Syy / (n - 1))


def grouped_ols(df: DataFrame, y: str, xs: list[str], by: list[str],
                min_obs: int = 0) -> DataFrame:
    """OLS with intercept per group -> (by, term, estimate, std_error, t_stat, n_obs, r2, resid_sd, y_sd).

    A group with fewer than ``min_obs`` rows or a singular design has no rows.
    """
    k = len(xs)
    moments = ols_moments(df, y, xs, by)
    key_fields = [df.schema[b] for b in by]
    schema = StructType(key_fields + [
        StructField("term", StringType()), StructField("estimate", DoubleType()),
        StructField("std_error", DoubleType()), StructField("t_stat", DoubleType()),
        StructField("n_obs", LongType()), StructField("r2", DoubleType()),
        StructField("resid_sd", DoubleType()), StructField("y_sd", DoubleType())])
    terms = ["intercept"] + list(xs)
    m = k + 1

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                means = np.array([rec[f"_m{i}"] for i in range(m)], dtype=float)
                cov = np.zeros((m, m))
                for i in range(m):
                    for j in range(i, m):
                        cov[i, j] = cov[j, i] = rec[f"_c{i}_{j}"]
                res = _solve_centered(int(rec["_n"]), means, cov, k, min_obs)
                if res is None:
                    continue
                est, se, r2, resid_sd, y_sd = res
                for t, e, s in zip(terms, est, se):
                    out.append({**{b: rec[b] for b in by}, "term": t, "estimate": float(e),
                                "std_error": float(s),
                                "t_stat": float(e / s) if s > 0 else np.nan,
                                "n_obs": int(rec["_n"]), "r2": float(r2),
                                "resid_sd": float(resid_sd), "y_sd": float(y_sd)})
            yield pd.DataFrame(out, columns=schema.fieldNames())
    return moments.mapInPandas(solve, schema)


# ---- cross-products collected to the driver (one model) ---------------------

def cross_products(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray]:
    """(n, Z'Z) of the listed columns over all rows.

    A product with a null factor adds nothing, as in SQL ``sum``.  Only the
    sums reach the Spark driver.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(F.count("*"), *[F.sum(F.col(_q(cols[i])) * F.col(_q(cols[j]))) for i, j in pairs]).first()
    G = np.zeros((len(cols), len(cols)))
    for (i, j), value in zip(pairs, row[1:], strict=True):
        G[i, j] = G[j, i] = value or 0.0
    return int(row[0]), G


# ---- models without their fixed effects -----------------------------------------

def solve_products(n: int, G: np.ndarray, terms: list[str], absorbed: int) -> dict:
    """Least squares from the cross-products of ``terms`` and, last, the outcome.

    Terms without variation of their own, or that others determine, have null
    estimates.  ``columns`` and ``inverse`` of the result belong to the others.
    """
    k = len(terms)
    XtX, Xty, yty = G[:k, :k], G[:k, k], G[k, k]
    idx = np.where(np.diag(XtX) > 1e-12 * max(1.0, np.abs(XtX).max(initial=0)))[0]
    b, se, ssr, inv = np.full(k, np.nan), np.full(k, np.nan), yty, np.zeros((0, 0))
    if len(idx):
        idx = idx[_independent_subset(XtX[np.ix_(idx, idx)])]
        Xk = XtX[np.ix_(idx, idx)]
        b[idx] = bk = np.linalg.solve(Xk, Xty[idx])
        ssr = max(yty - 2 * bk @ Xty[idx] + bk @ Xk @ bk, 0.0)
        inv = np.linalg.inv(Xk)
    dof = n - len(idx) - absorbed
    se[idx] = np.sqrt((ssr / dof if dof > 0 else np.nan) * np.diag(inv))
    return {"n": n, "estimate": b, "std_error": se, "ssr": ssr, "tss": yty, "terms": list(terms), "dof": dof,
            "r2": 1 - ssr / yty if yty > 0 else np.nan, "columns": idx, "inverse": inv}


def fit_absorbed(purged: DataFrame, y: str, xs: list[str], absorbed: int,
                 clusters: list[list[str]] | None = None) -> dict:
    """OLS of purged y on purged xs (no intercept) with classical and clustered errors.

    ``clusters`` lists cluster groupings; their variances are combined as
    V_a + V_b - V_ab when two are given (the intersection is row-level when
    it is the panel key).  Returns a dict of NumPy arrays and counts; terms
    whose purged column has no variation get null estimates.
    """
    n, G = cross_products(purged, [*xs, y])
    result = solve_products(n, G, xs, absorbed)
    if clusters:
        idx, inv, b = result["columns"], result["inverse"], result["estimate"]
        result["cluster_std_error"] = np.full(len(xs), np.nan)
        if len(idx):
            resid = F.col(y) - sum((F.lit(float(b[i])) * F.col(xs[i]) for i in idx), F.lit(0.0))
            scored = purged.withColumn("_u", resid)
            scale = n / result["dof"] if result["dof"] > 0 else np.nan
            V = sum(sign * scale * (inv @ _cluster_meat(scored, [xs[i] for i in idx], "_u", keys) @ inv)
                    for sign, keys in _cluster_terms(clusters))
            result["cluster_std_error"][idx] = np.sqrt(np.where(np.diag(V) >= 0, np.diag(V), np.nan))
    return result


def _independent_subset(X: np.ndarray) -> np.ndarray:
    """Indices of a maximal set of linearly independent columns (greedy QR)."""
    chosen = []
    for j in range(X.shape[0]):
        trial = chosen + [j]
        sub = X[np.ix_(trial, trial)]
        d = np.sqrt(np.diag(sub))
        if np.linalg.matrix_rank(sub / np.outer(d, d), tol=1e-10) == len(trial):
            chosen = trial
    return np.array(chosen, dtype=int)


def _cluster_terms(clusters):
    if len(clusters) == 1:
        return [(1.0, clusters[0])]
    if len(clusters) == 2:
        a, b = clusters
        return [(1.0, a), (1.0, b), (-1.0, sorted(set(a) | set(b)))]
    raise ValueError("one or two cluster groupings are supported")


def _cluster_meat(df: DataFrame, xs: list[str], u: str, keys: list[str]) -> np.ndarray:
    """sum over clusters of s_g s_g', s_g = sum of x u within the cluster."""
    scores = df.groupBy(*keys).agg(*[F.sum(F.col(x) * F.col(u)).alias(f"_s{i}")
                                     for i, x in enumerate(xs)])
    _, meat = cross_products(scores, [f"_s{i}" for i in range(len(xs))])
    return meat
