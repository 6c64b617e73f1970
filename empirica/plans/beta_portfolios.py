"""Portfolios sorted on lagged beta: returns, long-short test, CAPM fit.

Do high-beta stocks earn more than low-beta stocks?  Each month, stocks are
split on last month's beta; value-weighted portfolio returns are one
grouped aggregation, and the long-short series is tested with Newey-West
errors.  The per-month breakpoints are a one-row-per-month table, broadcast
back to the stock rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.operators.sorts import assign_buckets, breakpoints
from empirica.operators.stats import newey_west_mean, weighted_mean
from empirica.plans import inputs
from empirica.plans.betas import estimate_monthly_betas
from empirica.sources.tables import stage

NW_LAGS = 6


def lagged_beta_panel(stock_months: DataFrame, betas: DataFrame) -> DataFrame:
    """Stock-months with a return and positive lagged size, joined to the
    stock's beta of exactly one calendar month earlier."""
    base = stock_months.where(F.col("ret_excess").isNotNull() & (F.col("mktcap_lag") > 0)) \
        .select("permno", "month", "ret_excess", "mktcap_lag")
    shifted = betas.select("permno", F.add_months("month", 1).alias("month"),
                           F.col("beta_monthly").alias("beta"))
    return base.join(shifted, ["permno", "month"])


def median_long_short(panel: DataFrame) -> DataFrame:
    """Value-weighted low and high halves around the monthly median beta."""
    med = breakpoints(panel, ["month"], "beta", [0.5], out="_q").select("month", F.col("_q")[0].alias("_median"))
    sided = panel.join(F.broadcast(med), "month").withColumn(
        "side", F.when(F.col("beta") <= F.col("_median"), "low").otherwise("high"))
    rets = sided.groupBy("month", "side").agg(weighted_mean("ret_excess", "mktcap_lag").alias("r"))
    wide = rets.groupBy("month").agg(
        F.max(F.when(F.col("side") == "low", F.col("r"))).alias("low"),
        F.max(F.when(F.col("side") == "high", F.col("r"))).alias("high"),
        F.count_if(F.col("side") == "low").alias("_nl"),
        F.count_if(F.col("side") == "high").alias("_nh"))
    return wide.where((F.col("_nl") > 0) & (F.col("_nh") > 0)).select(
        "month", "low", "high", (F.col("high") - F.col("low")).alias("long_short"))


def place_in_deciles(panel: DataFrame, n: int = 10, by: str = "beta") -> DataFrame:
    """The panel with each stock's monthly ``portfolio`` on ``by``; an edge value goes up."""
    edges = breakpoints(panel, ["month"], by, [k / n for k in range(1, n)])
    return assign_buckets(panel, edges, ["month"], by, "portfolio",
                          drop_repeats=False, outer_infinite=False, closed="left")


def decile_portfolios(panel: DataFrame, n: int = 10, by: str = "beta") -> DataFrame:
    """Value-weighted portfolios on ``by``, lagged beta unless told otherwise."""
    return place_in_deciles(panel, n, by).groupBy("month", "portfolio").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"),
        F.count("*").alias("n_stocks"))


def capm_performance(portfolios: DataFrame, factors: DataFrame) -> DataFrame:
    joined = portfolios.join(F.broadcast(factors.select("month", "mkt_excess")), "month")
    return joined.groupBy("portfolio").agg(
        F.regr_intercept("ret", "mkt_excess").alias("alpha"),
        F.regr_slope("ret", "mkt_excess").alias("beta"),
        F.avg("ret").alias("ret_mean"))


def beta_panel(spark: SparkSession, src: str) -> DataFrame:
    """Stored stock-months with last month's beta, ready to be sorted."""
    sm = inputs.stock_months(spark, src)
    betas = estimate_monthly_betas(sm, inputs.monthly_factors(spark, src))
    # The sorts read the panel twice: for the breakpoints and to place the stocks.
    return stage(lagged_beta_panel(sm, betas), "beta_panel")


def beta_median_long_short(spark: SparkSession, src: str) -> DataFrame:
    """Monthly returns of stocks above and below the median lagged beta."""
    return median_long_short(beta_panel(spark, src))


def beta_decile_portfolios(spark: SparkSession, src: str) -> DataFrame:
    """Monthly value-weighted returns of ten lagged-beta portfolios."""
    return decile_portfolios(beta_panel(spark, src))


def beta_long_short_test(spark: SparkSession, src: str) -> DataFrame:
    """Mean high-minus-low beta return with a 6-lag Newey-West t-statistic."""
    series = median_long_short(beta_panel(spark, src))
    return newey_west_mean(series, "long_short", "month", NW_LAGS).select(
        "mean", "std_error", "t_stat", F.col("n").alias("n_months"))


def beta_extreme_decile_test(spark: SparkSession, src: str) -> DataFrame:
    """Mean return of the highest minus the lowest beta decile with a 1-lag Newey-West t-statistic."""
    end = {name: F.max(F.when(F.col("portfolio") == k, F.col("ret"))) for name, k in (("low", 1), ("high", 10))}
    series = decile_portfolios(beta_panel(spark, src)).groupBy("month").agg(
        (end["high"] - end["low"]).alias("spread")).where("spread is not null")
    return newey_west_mean(series, "spread", "month", 1).select(
        "mean", "std_error", "t_stat", F.col("n").alias("n_months"))


def momentum_panel(stock_months: DataFrame) -> DataFrame:
    """Stock-months with a return, positive lagged size and the compound return of months t-12 to t-2.

    All eleven months must be there with a return; a gap is never bridged.
    """
    past = Window.partitionBy("permno").orderBy("mi").rangeBetween(-12, -2)
    momentum = F.when(F.count("ret_excess").over(past) == 11,
                      F.product(1 + F.col("ret_excess")).over(past) - 1)
    return inputs.with_month_index(stock_months).withColumn("momentum", momentum).where(
        "momentum is not null and ret_excess is not null and mktcap_lag > 0")


def stored_momentum_panel(spark: SparkSession, src: str) -> DataFrame:
    """Stored stock-months with their past return, ready to be sorted."""
    panel = momentum_panel(inputs.stock_months(spark, src))
    return stage(panel.select("permno", "month", "ret_excess", "mktcap_lag", "momentum"), "momentum_panel")


def momentum_decile_returns(spark: SparkSession, src: str) -> DataFrame:
    """Monthly value-weighted returns of ten portfolios sorted on past returns."""
    return decile_portfolios(stored_momentum_panel(spark, src), by="momentum")


def portfolio_capm_performance(spark: SparkSession, src: str) -> DataFrame:
    """CAPM alpha, beta and mean excess return of each beta portfolio."""
    return capm_performance(decile_portfolios(beta_panel(spark, src)),
                            inputs.monthly_factors(spark, src))


def security_market_line(spark: SparkSession, src: str) -> DataFrame:
    """Line of mean portfolio return on portfolio beta beside the CAPM line.

    Both lines come from one aggregation over the union of the portfolio
    rows and the months present, so no scalar has to be joined back.
    """
    ff = inputs.monthly_factors(spark, src)
    ports = decile_portfolios(beta_panel(spark, src))
    perf = capm_performance(ports, ff).select(
        "beta", "ret_mean", F.lit(None).cast("double").alias("mkt"))
    months = ports.select("month").distinct().join(F.broadcast(ff), "month").select(
        F.lit(None).cast("double").alias("beta"), F.lit(None).cast("double").alias("ret_mean"),
        F.col("mkt_excess").alias("mkt"))
    both = perf.unionByName(months)
    return both.agg(F.regr_intercept("ret_mean", "beta").alias("sml_intercept"),
                    F.regr_slope("ret_mean", "beta").alias("sml_slope"),
                    F.lit(0.0).alias("capm_intercept"),
                    F.avg("mkt").alias("capm_slope"))


def long_short_annual_returns(spark: SparkSession, src: str) -> DataFrame:
    """Yearly compounded returns of the lowest and highest beta portfolios."""
    ports = decile_portfolios(beta_panel(spark, src))
    monthly = ports.groupBy("month").agg(F.min_by("ret", "portfolio").alias("low"),
                                         F.max_by("ret", "portfolio").alias("high"))
    monthly = monthly.withColumn("long_short", F.col("high") - F.col("low"))
    compound = {c: (F.product(F.lit(1.0) + F.col(c)) - 1).alias(c)
                for c in ("low", "high", "long_short")}
    return monthly.groupBy(F.year("month").cast("int").alias("year")).agg(*compound.values())
