"""Stock characteristics judged by their extreme deciles: returns, and what trading them costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.functions.dates import month_index
from empirica.operators.sorts import assign_buckets, breakpoints
from empirica.operators.stats import newey_west_mean, weighted_mean
from empirica.plans import beta_portfolios, factors, inputs
from empirica.sources.tables import stage

ANNUAL = ["size", "bm", "op", "inv"]
CHARACTERISTICS = ["beta", "momentum", *ANNUAL]


def annual_decile_members(stock_months: DataFrame, variables: DataFrame) -> DataFrame:
    """Monthly members of deciles on NYSE breakpoints, formed each July and held for a year."""
    long = variables.unpivot(["permno", "sorting_date", "exchange"], ANNUAL, "characteristic", "value")
    by = ["sorting_date", "characteristic"]
    edges = breakpoints(long, by, "value", [k / 10 for k in range(1, 10)], inputs.exchange_is("NYSE"))
    placed = assign_buckets(long, edges, by, "value", drop_repeats=False, outer_infinite=False)
    return factors.held_returns(stock_months, placed.select("permno", *by, "portfolio"))


def annual_decile_returns(stock_months: DataFrame, variables: DataFrame) -> DataFrame:
    """Value-weighted returns of the same deciles."""
    return annual_decile_members(stock_months, variables).groupBy("characteristic", "month", "portfolio").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"))


def scorecard(deciles: DataFrame, market: DataFrame, lags: int = 6) -> DataFrame:
    """Mean, Newey-West t-statistic and CAPM alpha of decile 10 minus decile 1 per characteristic."""
    end = {k: F.max(F.when(F.col("portfolio") == k, F.col("ret"))) for k in (1, 10)}
    spread = stage(deciles.groupBy("characteristic", "month").agg((end[10] - end[1]).alias("long_short")).where(
        "long_short is not null"), "long_short")
    tests = newey_west_mean(spread, "long_short", "month", lags, by=["characteristic"])
    alphas = spread.join(F.broadcast(market.select("month", "mkt_excess")), "month").groupBy("characteristic").agg(
        F.regr_intercept("long_short", "mkt_excess").alias("capm_alpha"))
    every = deciles.sparkSession.createDataFrame([(c,) for c in CHARACTERISTICS], "characteristic string")
    return every.join(tests, "characteristic", "left").join(alphas, "characteristic", "left").select(
        "characteristic", "mean", "t_stat", "capm_alpha", F.coalesce("n", F.lit(0)).alias("n_months"))


def anomaly_scorecard(spark: SparkSession, src: str) -> DataFrame:
    """Compare beta, momentum, size, book-to-market, profitability and investment by their extreme deciles."""
    months, variables = factors._sort_inputs(spark, src)
    deciles = annual_decile_returns(months, variables)
    for name, job in (("beta", beta_portfolios.beta_decile_portfolios),
                      ("momentum", beta_portfolios.momentum_decile_returns)):
        deciles = deciles.unionByName(job(spark, src).select(F.lit(name).alias("characteristic"), "month", "portfolio", "ret"))
    return scorecard(deciles, inputs.monthly_factors(spark, src))


def trading_costs(members: DataFrame) -> DataFrame:
    """Mean return, turnover and break-even trading cost of decile 10 minus decile 1 per characteristic.

    ``members`` holds the stocks of both deciles: ``characteristic``, ``month``, ``portfolio``, ``permno``,
    ``ret_excess`` and ``mktcap_lag``.  Turnover compares a stock's weight with what last month's
    weight has grown to.  Months count if both deciles exist in them and in the month before.
    """
    keys = ["characteristic", "portfolio", "month"]
    # Two rows per characteristic and month, small enough to go back to every stock.
    totals = members.groupBy(*keys).agg(F.sum("mktcap_lag").alias("_total"), weighted_mean("ret_excess", "mktcap_lag").alias("ret"))
    held = members.join(totals, keys).withColumn("_weight", F.col("mktcap_lag") / F.col("_total"))
    grown = F.try_divide(F.col("_weight") * (1 + F.col("ret_excess")), 1 + F.col("ret"))
    # A stock that stays has one row from each month; whoever enters or leaves has one.
    trades = held.select(*keys, "permno", F.explode(F.array(
        F.struct(F.col("month").alias("at"), F.col("_weight").alias("change")),
        F.struct(F.add_months("month", 1).alias("at"), (-grown).alias("change")))).alias("_t")).groupBy(
        "characteristic", "portfolio", F.col("_t.at").alias("month"), "permno").agg(F.abs(F.sum("_t.change")).alias("_traded"))
    # Weights are shares of one, so what is left of a stock that only drifted is rounding.
    turnover = trades.groupBy(*keys).agg(F.sum(F.when(F.col("_traded") > 1e-12, F.col("_traded")).otherwise(0.0)).alias("_turnover"))
    end = {k: F.max(F.when(F.col("portfolio") == k, F.col("ret"))) for k in (1, 10)}
    months = totals.join(turnover, keys).groupBy("characteristic", "month").agg(
        (end[10] - end[1]).alias("_spread"), F.sum("_turnover").alias("_turnover")).where("_spread is not null")
    before = F.count("*").over(Window.partitionBy("characteristic").orderBy("_at").rangeBetween(-1, -1))
    found = months.withColumn("_at", month_index("month")).withColumn("_before", before).where("_before = 1").groupBy(
        "characteristic").agg(F.avg("_spread").alias("mean"), F.avg("_turnover").alias("turnover"), F.count("*").alias("n_months"))
    every = members.sparkSession.createDataFrame([(c,) for c in CHARACTERISTICS], "characteristic string")
    return every.join(found, "characteristic", "left").select(
        "characteristic", "mean", "turnover", F.try_divide("mean", "turnover").alias("break_even_cost"),
        F.coalesce("n_months", F.lit(0).cast("long")).alias("n_months"))


def anomaly_trading_costs(spark: SparkSession, src: str) -> DataFrame:
    """How much trading six anomaly strategies need, and the trading cost that uses up their mean return."""
    columns = ["characteristic", "month", "portfolio", "permno", "ret_excess", "mktcap_lag"]
    members = annual_decile_members(*factors._sort_inputs(spark, src)).select(*columns)
    for name, panel in (("beta", beta_portfolios.beta_panel(spark, src)),
                        ("momentum", beta_portfolios.stored_momentum_panel(spark, src))):
        placed = beta_portfolios.place_in_deciles(panel, by=name)
        members = members.unionByName(placed.withColumn("characteristic", F.lit(name)).select(*columns))
    return trading_costs(stage(members.where("portfolio in (1, 10)"), "extreme_deciles"))
