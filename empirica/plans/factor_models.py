"""Which factor model explains the returns of sorted portfolios?

A model explains a sort if no portfolio earns more than its exposure to the
factors pays.  The test of Gibbons, Ross and Shanken (1989) judges the
intercepts of all ten portfolios together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.plans import beta_portfolios, inputs, market

N_PORTFOLIOS = 10
MODELS = {
    "capm": ["mkt_excess"],
    "three_factor": ["mkt_excess", "smb", "hml"],
    "five_factor": ["mkt_excess", "smb", "hml", "rmw", "cma"],
    "q_factor": ["mkt_excess", "me", "ia", "roe", "eg"],
}
SORTS = {"beta": beta_portfolios.beta_decile_portfolios, "momentum": beta_portfolios.momentum_decile_returns,
         "size": market.size_decile_returns}


def f_upper_tail(x: float, d1: int, d2: int) -> float:
    """P(F > x) for an even number ``d1`` of numerator degrees of freedom, where the incomplete beta is a finite sum."""
    if d1 % 2:
        raise ValueError("d1 must be even")
    rest = d1 * x / (d2 + d1 * x)
    term = total = 1.0
    for j in range(1, d1 // 2):
        term *= (d2 / 2 + j - 1) / j * rest
        total += term
    return float((1 - rest) ** (d2 / 2) * total)


def _solvable(cov: np.ndarray, size: np.ndarray) -> bool:
    """Whether a covariance has full rank; ``size`` holds the mean squares of the series, against which zero is judged."""
    sd = np.sqrt(np.diag(cov))
    return bool((sd > 1e-12 * np.sqrt(size)).all() and np.linalg.matrix_rank(cov / np.outer(sd, sd), tol=1e-10) == len(cov))


def joint_alpha_test(returns: np.ndarray, factors: np.ndarray) -> tuple[float | None, float | None, float | None]:
    """Mean absolute intercept, test statistic and p-value of portfolios (columns) on factors over months (rows).

    All are None if there are too few months or a covariance is singular.
    """
    (months, n), k = returns.shape, factors.shape[1]
    if months <= n + k:
        return None, None, None
    means = factors.mean(axis=0)
    centred = factors - means
    V = centred.T @ centred / months
    if not _solvable(V, (factors ** 2).mean(axis=0)):
        return None, None, None
    slopes = np.linalg.solve(V, centred.T @ returns / months)
    alphas = returns.mean(axis=0) - means @ slopes
    rest = returns - alphas - factors @ slopes
    S = rest.T @ rest / months
    if not _solvable(S, (returns ** 2).mean(axis=0)):
        return None, None, None
    grs = (months - n - k) / n * (alphas @ np.linalg.solve(S, alphas)) / (1 + means @ np.linalg.solve(V, means))
    return float(np.abs(alphas).mean()), float(grs), f_upper_tail(grs, n, months - n - k)


def compare_factor_models(portfolios: DataFrame, factors: DataFrame) -> DataFrame:
    """One row per sort and model of :data:`MODELS`.

    ``portfolios`` has ``sort``, ``month``, ``portfolio`` (1 to 10) and ``ret``.  A sort has one row per
    month once its portfolios stand side by side, so a test reads no more than the calendar.
    """
    side_by_side = portfolios.groupBy("sort", "month").agg(F.array(*[
        F.max(F.when(F.col("portfolio") == k, F.col("ret"))) for k in range(1, N_PORTFOLIOS + 1)]).alias("y"))
    models = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.array(*columns).alias("x"))
                                 for name, columns in MODELS.items()]))
    rows = side_by_side.join(F.broadcast(factors), "month").select("sort", "y", models.alias("m")).select(
        "sort", "m.model", "y", "m.x").where("forall(y, v -> v is not null) and forall(x, v -> v is not null)")

    def test(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
        found = joint_alpha_test(np.stack(months["y"]), np.stack(months["x"]))
        return pd.DataFrame([(*key, *found, len(months))], columns=["sort", "model", "mean_abs_alpha", "grs", "p_value", "n_months"])

    tested = rows.groupBy("sort", "model").applyInPandas(
        test, "sort string, model string, mean_abs_alpha double, grs double, p_value double, n_months long")
    every = portfolios.sparkSession.createDataFrame([(s, m) for s in SORTS for m in MODELS], "sort string, model string")
    return every.join(tested, ["sort", "model"], "left").withColumn("n_months", F.coalesce("n_months", F.lit(0).cast("long")))


def factor_model_tests(spark: SparkSession, src: str) -> DataFrame:
    """Test four published factor models on ten portfolios each sorted on beta, momentum and size."""
    portfolios = None
    for name, job in SORTS.items():
        own = job(spark, src).select(F.lit(name).alias("sort"), "month", "portfolio", "ret")
        portfolios = own if portfolios is None else portfolios.unionByName(own)
    factors = inputs.monthly_factors(spark, src).join(
        inputs.q_factors(spark, src).select("month", "me", "ia", "roe", "eg"), "month", "full")
    return compare_factor_models(portfolios, factors)
