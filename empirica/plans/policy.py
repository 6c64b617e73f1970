"""Portfolio weights that depend on stock characteristics.

Each stock's weight is its share of the market plus a tilt that is linear in
its characteristics (Brandt, Santa-Clara and Valkanov, 2009).  A month's portfolio return is
therefore linear in the tilts too: one pass over the stocks reduces every
month to the market's return and one return per characteristic, and the best tilts
follow from these few numbers, however many stocks there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.operators.stats import weighted_mean
from empirica.plans import beta_portfolios, inputs, value
from empirica.sources.tables import stage

TILTS = ["me", "bm", "momentum"]
RISK_AVERSION = 5


def tilt_returns(panel: DataFrame, characteristics: list[str]) -> DataFrame:
    """Per month the ``market`` return and the return of a unit tilt towards each characteristic.

    Characteristics are standardised within the month; months in which one does not vary are left out.
    """
    spread = panel.groupBy("month").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in characteristics], *[F.stddev_samp(c).alias(f"_s_{c}") for c in characteristics],
        *[(F.max(c) > F.min(c)).alias(f"_v_{c}") for c in characteristics])
    for c in characteristics:
        spread = spread.where(F.col(f"_v_{c}"))
    # One row per month, bounded by the calendar.
    placed = panel.join(F.broadcast(spread), "month")
    return placed.groupBy("month").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("market"),
        *[F.avg((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}") * F.col("ret_excess")).alias(c) for c in characteristics])


def certainty_equivalent(returns: np.ndarray, aversion: float = RISK_AVERSION) -> float | None:
    """The sure return that an investor with constant relative risk aversion finds as good; None after a total loss."""
    if not len(returns) or returns.min() <= -1:
        return None
    return float(np.mean((1 + returns) ** (1 - aversion)) ** (1 / (1 - aversion)) - 1)


def best_tilts(market: np.ndarray, tilts: np.ndarray, aversion: float = RISK_AVERSION) -> np.ndarray | None:
    """Tilts with the highest certainty equivalent; None if no single finite choice is best.

    Newton's method on a convex loss.  Where ever larger tilts are ever better, its steps
    grow with the tilts and never settle.  A market that itself loses everything in some
    month offers no starting point and gives None.
    """
    scale = np.sqrt((tilts ** 2).mean(axis=0)) if len(tilts) else np.zeros(tilts.shape[1])
    if not len(tilts) or market.min() <= -1 or (scale == 0).any():
        return None
    X, power = tilts / scale, aversion - 1
    theta = np.zeros(X.shape[1])
    loss = lambda t: np.mean((1 + market + X @ t) ** -power) if (1 + market + X @ t).min() > 0 else np.inf
    for _ in range(200):
        wealth = 1 + market + X @ theta
        slope = -power * X.T @ wealth ** (-power - 1) / len(X)
        bend = power * (power + 1) * (X.T * wealth ** (-power - 2)) @ X / len(X)
        size = np.sqrt(np.diag(bend))
        if not np.isfinite(bend).all() or np.linalg.matrix_rank(bend / np.outer(size, size), tol=1e-10) < len(theta):
            return None
        step = -np.linalg.solve(bend, slope)
        if np.abs(step).max() <= 1e-9 * (1 + np.abs(theta).max()):
            return (theta + step) / scale
        now, length = loss(theta), 1.0
        while loss(theta + length * step) > now + 1e-4 * length * (slope @ step) and length > 1e-12:
            length /= 2
        theta = theta + length * step
    return None


def compare_with_market(months: DataFrame, characteristics: list[str], aversion: float = RISK_AVERSION) -> list[tuple]:
    """Rows ``benchmark`` and ``optimal``: tilts, mean, standard deviation, certainty equivalent and months."""
    rows = months.select("market", *characteristics).collect()  # one per month
    data = np.array(rows, dtype=float).reshape(len(rows), len(characteristics) + 1)
    market, tilts = data[:, 0], data[:, 1:]

    def row(name: str, theta: np.ndarray | None) -> tuple:
        if theta is None:
            return (name, *[None] * (len(characteristics) + 3), len(data))
        returns = market + tilts @ theta
        return (name, *map(float, theta), float(returns.mean()) if len(data) else None,
                float(returns.std(ddof=1)) if len(data) > 1 else None, certainty_equivalent(returns, aversion), len(data))

    return [row("benchmark", np.zeros(len(characteristics))), row("optimal", best_tilts(market, tilts, aversion))]


def parametric_portfolio_policy(spark: SparkSession, src: str) -> DataFrame:
    """The tilts towards size, value and momentum that served an investor best, beside the market portfolio."""
    momentum = beta_portfolios.momentum_panel(inputs.stock_months(spark, src)).select("permno", "month", "momentum")
    panel = value.book_to_market_panel(spark, src).where("me > 0 and bm > 0 and mktcap_lag > 0").join(
        momentum, ["permno", "month"]).select("month", "ret_excess", "mktcap_lag", F.log("me").alias("me"), F.log("bm").alias("bm"), "momentum")
    months = tilt_returns(stage(panel, "policy_panel"), TILTS)
    return spark.createDataFrame(
        compare_with_market(months, TILTS), "portfolio string, " + ", ".join(f"theta_{c} double" for c in TILTS)
        + ", mean double, sd double, certainty_equivalent double, n_months long")
