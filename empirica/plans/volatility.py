"""Volatility of stocks' daily returns, in total and beside common factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.operators.panel import gathered
from empirica.operators.regression import grouped_ols
from empirica.plans import inputs

FACTORS = ["mkt_excess", "smb", "hml"]
MIN_DAYS = 15


def monthly_volatility(stock_days: DataFrame, daily_factors: DataFrame, min_days: int = MIN_DAYS,
                       tasks: int | None = None) -> DataFrame:
    """Residual and total standard deviation of daily returns per stock and month, not annualised.

    Months with fewer than ``min_days`` returns or with collinear factors have no row.
    The days of a stock and month are brought together first: summed up where they
    lie, almost every task would hold sums for almost every stock and month.
    """
    months = gathered(stock_days.select("permno", "date", F.trunc("date", "month").alias("month"), "ret_excess"), ["permno", "month"], tasks)
    days = months.join(F.broadcast(daily_factors.select("date", *FACTORS)), "date").select("permno", "month", "ret_excess", *FACTORS)
    fits = grouped_ols(days, "ret_excess", FACTORS, ["permno", "month"], min_obs=min_days)
    return fits.where("term = 'intercept'").select(
        "permno", "month", F.col("resid_sd").alias("idio_vol"), F.col("y_sd").alias("total_vol"),
        F.col("n_obs").alias("n_days"))


def idiosyncratic_volatility(spark: SparkSession, src: str) -> DataFrame:
    """Monthly volatility of each stock's daily returns, before and after removing three common factors."""
    return monthly_volatility(inputs.stock_days(spark, src), inputs.daily_factors(spark, src),
                              tasks=inputs.stock_day_tasks(spark, src))
