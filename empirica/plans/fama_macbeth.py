"""Fama-MacBeth regressions of next-month returns on stock characteristics.

Each month's cross-sectional regression is reduced to centred moments by
one grouped aggregation; the small per-month solves run in ``mapInPandas``
over that one-row-per-month table, and the time-series averages are plain
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.functions.dates import month_index
from empirica.operators.panel import calendar_shift, forward_fill
from empirica.operators.regression import grouped_ols
from empirica.operators.sorts import assign_buckets, breakpoints
from empirica.operators.stats import newey_west_mean
from empirica.plans import inputs
from empirica.plans.betas import estimate_monthly_betas
from empirica.sources.files import ln
from empirica.plans.value import REPORT_DELAY_MONTHS
from empirica.sources.tables import stage

CHARACTERISTICS = ["beta", "log_mktcap", "bm"]
MIN_MONTH_OBS = 5
NW_LAGS = 6


def characteristics(stock_months: DataFrame, accounts: DataFrame, betas: DataFrame,
                    delay: int = REPORT_DELAY_MONTHS) -> DataFrame:
    """Beta, log size and bm known ``delay`` months after the report, filled
    forward per stock column by column, with next month's return."""
    reports = accounts.select("gvkey", F.trunc("datadate", "month").alias("month"), "be")
    at_report = reports.join(
        stock_months.where(F.col("gvkey").isNotNull()).select("permno", "gvkey", "month",
                                                               "mktcap"),
        ["gvkey", "month"]).join(betas, ["permno", "month"], "left")
    usable = at_report.select(
        "permno", "gvkey", F.add_months("month", delay).alias("month"),
        F.col("beta_monthly").alias("beta"), ln("mktcap").alias("log_mktcap"),
        F.try_divide(F.col("be"), F.col("mktcap")).alias("bm"))
    panel = stock_months.select("permno", "gvkey", "month", "ret_excess") \
        .withColumn("_mi", month_index("month"))
    placed = panel.join(usable, ["permno", "gvkey", "month"], "left")
    filled = forward_fill(placed, "permno", "_mi", CHARACTERISTICS)
    led = calendar_shift(filled, "permno", "_mi", ["ret_excess"], 1, "_lead")
    return led.select("permno", "month", F.col("ret_excess_lead"), *CHARACTERISTICS) \
        .dropna(subset=["ret_excess_lead", *CHARACTERISTICS])


def _panel(spark: SparkSession, src: str) -> DataFrame:
    sm = inputs.stock_months(spark, src)
    betas = estimate_monthly_betas(sm, inputs.monthly_factors(spark, src))
    return characteristics(sm, inputs.annual_accounts(spark, src), betas)


def monthly_estimates(panel: DataFrame) -> DataFrame:
    return grouped_ols(panel, "ret_excess_lead", CHARACTERISTICS, ["month"],
                       min_obs=MIN_MONTH_OBS).select("month", "term", "estimate")


def _summarise(estimates: DataFrame) -> DataFrame:
    return estimates.groupBy("term").agg(
        (100 * F.avg("estimate")).alias("risk_premium"),
        (F.avg("estimate") / F.stddev_samp("estimate") * F.sqrt(F.count("*")))
        .alias("t_statistic"),
        F.count("*").alias("n_months"))


def characteristics_panel(spark: SparkSession, src: str) -> DataFrame:
    """Stock-months with beta, log size, bm and next month's return."""
    return _panel(spark, src)


def fama_macbeth(spark: SparkSession, src: str) -> DataFrame:
    """Average monthly slopes (x100) with their time-series t-statistics."""
    return _summarise(monthly_estimates(_panel(spark, src)))


def fama_macbeth_hac(spark: SparkSession, src: str) -> DataFrame:
    """Fama-MacBeth premia with 6-lag Newey-West t-statistics beside the plain ones."""
    est = stage(monthly_estimates(_panel(spark, src)), "monthly_estimates")
    plain = _summarise(est)
    nw = newey_west_mean(est, "estimate", "month", NW_LAGS, by=["term"]).select(
        "term", F.col("t_stat").alias("t_statistic_nw"))
    return plain.join(nw, "term").select(
        "term", F.bround("risk_premium", 3).alias("risk_premium"),
        F.bround("t_statistic", 3).alias("t_statistic"),
        F.bround("t_statistic_nw", 3).alias("t_statistic_nw"))


def return_forecasts(panel: DataFrame, estimates: DataFrame, min_months: int = 60) -> DataFrame:
    """Next-month return of each stock as forecast from the mean estimates of all earlier months.

    A month needs ``min_months`` earlier months with estimates.  Its own
    estimates are not used, as they rest on the return to be forecast.
    """
    terms = ["intercept", *CHARACTERISTICS]
    wide = estimates.groupBy("month").agg(*[
        F.max(F.when(F.col("term") == t, F.col("estimate"))).alias(f"_{t}") for t in terms])
    # One row per month, bounded by the calendar.
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    means = panel.select("month").distinct().join(wide, "month", "left").select(
        "month", F.count("_intercept").over(past).alias("_n"), *[F.avg(f"_{t}").over(past).alias(f"_{t}") for t in terms])
    forecast = sum((F.col(f"_{c}") * F.col(c) for c in CHARACTERISTICS), F.col("_intercept"))
    return panel.join(F.broadcast(means.where(F.col("_n") >= min_months)), "month").select(
        "permno", "month", forecast.alias("forecast"), "ret_excess_lead")


def forecast_deciles(forecasts: DataFrame) -> DataFrame:
    """Mean forecast and mean realised return of ten portfolios sorted on the forecast each month."""
    edges = breakpoints(forecasts, ["month"], "forecast", [k / 10 for k in range(1, 10)])
    placed = assign_buckets(forecasts, edges, ["month"], "forecast", drop_repeats=False, outer_infinite=False)
    return placed.groupBy("month", "portfolio").agg(
        F.avg("forecast").alias("forecast"), F.avg("ret_excess_lead").alias("ret"), F.count("*").alias("n_stocks"))


def forecast_decile_returns(spark: SparkSession, src: str) -> DataFrame:
    """Forecast and realised next-month returns of stocks sorted on forecasts from past regressions."""
    panel = stage(_panel(spark, src), "characteristics_panel")
    return forecast_deciles(stage(return_forecasts(panel, monthly_estimates(panel)), "return_forecasts"))
