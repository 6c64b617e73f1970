"""Rolling CAPM betas from monthly and daily returns, and their summaries.

Plan shape: the stock panel is de-duplicated (partial aggregate), joined to
the market series (one row per period, bounded by the calendar, broadcast),
then shuffled once by stock.  Span filling, the history screen and the
rolling regression are window passes over that single partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.functions.dates import month_from_index, month_index
from empirica.operators.panel import fill_span, gathered
from empirica.operators.rolling import rolling_slope
from empirica.operators.sorts import breakpoints
from empirica.operators.stats import box_stats, distribution, quantile_expr
from empirica.plans import inputs
from empirica.sources.tables import stage, write_table

MONTHLY_WINDOW, MONTHLY_MIN_OBS = 60, 48
DAILY_WINDOW, DAILY_MIN_OBS = 60, 50
MIN_STOCK_OBS = 62
DECILE_PROBS = [k / 10 for k in range(1, 10)]


def _observations(panel: DataFrame, market: DataFrame, key: str) -> DataFrame:
    """Complete (return, market return) pairs of each stock."""
    return panel.select("permno", key, "ret_excess").join(
        F.broadcast(market.select(key, "mkt_excess")), key
    ).where(F.col("ret_excess").isNotNull() & F.col("mkt_excess").isNotNull())


def _with_enough_history(obs: DataFrame, min_obs: int) -> DataFrame:
    n = F.count("*").over(Window.partitionBy("permno"))
    return obs.withColumn("_n", n).where(F.col("_n") >= min_obs).drop("_n")


def estimate_monthly_betas(stock_months: DataFrame, factors: DataFrame,
                           window: int = MONTHLY_WINDOW, min_obs: int = MONTHLY_MIN_OBS,
                           min_stock_obs: int = MIN_STOCK_OBS) -> DataFrame:
    """(permno, month, beta_monthly) at every month of a stock's span with a beta.

    Gap months inside the span get rows too: the span is filled before the
    rolling window, so a beta is also reported for a month without a return.
    """
    obs = _observations(stock_months, factors, "month").withColumn("mi", month_index("month"))
    obs = _with_enough_history(obs, min_stock_obs).select("permno", "mi", "ret_excess",
                                                          "mkt_excess")
    filled = fill_span(obs, "permno", "mi")
    rolled = rolling_slope(filled, "permno", "mi", "ret_excess", "mkt_excess",
                           window, min_obs, "beta_monthly")
    return rolled.where(F.col("beta_monthly").isNotNull()).select(
        "permno", month_from_index("mi").alias("month"), "beta_monthly")


def trading_calendar(daily_factors: DataFrame) -> DataFrame:
    """Trading days with their position (1, 2, ...) on the factor calendar.

    The calendar is the factor file's dates: one row per trading day, a
    fixed-size table, so numbering it in one ordered pass is cheap.
    """
    return daily_factors.select("date", "mkt_excess").withColumn(
        "pos", F.row_number().over(Window.orderBy("date")))


def estimate_daily_betas(stock_days: DataFrame, daily_factors: DataFrame,
                         window: int = DAILY_WINDOW, min_obs: int = DAILY_MIN_OBS,
                         min_stock_obs: int = MIN_STOCK_OBS, tasks: int | None = None) -> DataFrame:
    """(permno, month, beta_daily): the beta on each month's last observed day."""
    cal = trading_calendar(daily_factors)
    obs = gathered(stock_days.select("permno", "date", "ret_excess"), ["permno"], tasks).join(F.broadcast(cal), "date") \
        .where(F.col("ret_excess").isNotNull() & F.col("mkt_excess").isNotNull())
    obs = _with_enough_history(obs, min_stock_obs)
    rolled = rolling_slope(obs, "permno", "pos", "ret_excess", "mkt_excess",
                           window, min_obs, "beta_daily")
    rolled = rolled.withColumn("month", F.trunc("date", "month"))
    rolled = rolled.withColumn("_last", F.max("date").over(Window.partitionBy("permno", "month")))
    return rolled.where((F.col("date") == F.col("_last")) & F.col("beta_daily").isNotNull()) \
        .select("permno", "month", "beta_daily")


def estimate_every_day(stock_days: DataFrame, daily_factors: DataFrame,
                       window: int = DAILY_WINDOW, min_obs: int = DAILY_MIN_OBS,
                       min_stock_obs: int = MIN_STOCK_OBS, tasks: int | None = None) -> DataFrame:
    """(permno, date, beta_daily) on every trading day of a stock's span with a beta, observed or not.

    Every step sorts the panel in the ``tasks`` partitions that the stocks are dealt to.
    """
    calendar = trading_calendar(daily_factors)
    stocks = gathered(stock_days.select("permno", "date", "ret_excess"), ["permno"], tasks)
    obs = _with_enough_history(_observations(stocks, calendar.select("date", "mkt_excess"), "date"), min_stock_obs)
    placed = obs.join(F.broadcast(calendar.select("date", "pos")), "date").drop("date")
    rolled = rolling_slope(fill_span(placed, "permno", "pos"), "permno", "pos", "ret_excess", "mkt_excess",
                           window, min_obs, "beta_daily").where("beta_daily is not null")
    return rolled.join(F.broadcast(calendar.select("date", "pos")), "pos").select("permno", "date", "beta_daily")


def combine_betas(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Wide table with both estimates per stock-month present in either."""
    return monthly.join(daily, ["permno", "month"], "full").select(
        "permno", "month", "beta_monthly", "beta_daily")


def betas_long(wide: DataFrame) -> DataFrame:
    """Long form (permno, month, name, value), nulls kept."""
    return wide.unpivot(["permno", "month"], ["beta_monthly", "beta_daily"], "name", "value")


# ---- jobs -----------------------------------------------------------------

def _monthly(spark, src):
    return estimate_monthly_betas(inputs.stock_months(spark, src), inputs.monthly_factors(spark, src))


def _daily(spark, src):
    return estimate_daily_betas(inputs.stock_days(spark, src), inputs.daily_factors(spark, src),
                                tasks=inputs.stock_day_tasks(spark, src))


def monthly_betas(spark: SparkSession, src: str) -> DataFrame:
    """Rolling 60-month CAPM beta per stock-month, stored as ``beta_monthly``."""
    return write_table(_monthly(spark, src), "beta_monthly")


def daily_betas(spark: SparkSession, src: str) -> DataFrame:
    """Rolling 60-trading-day beta at each month's last day, stored as ``beta_daily``."""
    return write_table(_daily(spark, src), "beta_daily")


def daily_beta_rolling_panel(spark: SparkSession, src: str) -> DataFrame:
    """Rolling 60-trading-day beta of each stock on every trading day, for event windows inside a month."""
    return estimate_every_day(inputs.stock_days(spark, src), inputs.daily_factors(spark, src),
                              tasks=inputs.stock_day_tasks(spark, src))


def beta_table(spark: SparkSession, src: str) -> DataFrame:
    """Both estimates per stock-month, stored wide (``beta``) and long (``beta_long``)."""
    wide = write_table(combine_betas(_monthly(spark, src), _daily(spark, src)), "beta")
    write_table(betas_long(wide), "beta_long")
    return wide


def beta_coverage(spark: SparkSession, src: str) -> DataFrame:
    """Share of stock-months with each beta estimate, per month."""
    base = inputs.stock_months(spark, src).select("permno", "month")
    wide = combine_betas(_monthly(spark, src), _daily(spark, src))
    joined = base.join(wide, ["permno", "month"], "left")
    per_month = joined.groupBy("month").agg(
        (F.count("beta_monthly") / F.count("*")).alias("beta_monthly"),
        (F.count("beta_daily") / F.count("*")).alias("beta_daily"))
    return per_month.unpivot(["month"], ["beta_monthly", "beta_daily"], "name", "share")


def beta_distribution(spark: SparkSession, src: str) -> DataFrame:
    """Distribution of both beta estimates over all stock-months, one row per estimate."""
    names = ["beta_monthly", "beta_daily"]
    base = inputs.stock_months(spark, src).select("permno", "month")
    wide = combine_betas(_monthly(spark, src), _daily(spark, src))
    long = base.join(wide, ["permno", "month"]).unpivot(["permno"], names, "name", "value")
    found = distribution(long.select("name", "value"), ["name"], [0.25, 0.5, 0.75])
    return spark.createDataFrame([(name,) for name in names], "name string").join(found, "name", "left").select(
        "name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "sd", "min", F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def _monthly_deciles(betas: DataFrame, approx_accuracy: int | None) -> DataFrame:
    if approx_accuracy:
        q = betas.groupBy("month").agg(quantile_expr("beta_monthly", DECILE_PROBS, approx_accuracy).alias("q"))
    else:
        q = breakpoints(betas, ["month"], "beta_monthly", DECILE_PROBS, out="q")
    return q.select("month", F.posexplode("q").alias("i", "value")).select(
        "month", ((F.col("i") + 1) * 10).cast("int").alias("quantile"), "value")


def beta_deciles(spark: SparkSession, src: str) -> DataFrame:
    """Monthly cross-sectional deciles (10..90) of monthly beta, exact."""
    return _monthly_deciles(_monthly(spark, src), None)


# Rank accuracy of the approximate deciles: 1 / 10000 of the cross-section.
APPROX_ACCURACY = 10000


def beta_deciles_approx(spark: SparkSession, src: str) -> DataFrame:
    """Monthly beta deciles from a mergeable quantile sketch, for huge cross-sections."""
    return _monthly_deciles(_monthly(spark, src), APPROX_ACCURACY)


def firm_mean_betas(betas: DataFrame, stock_months: DataFrame) -> DataFrame:
    """Mean monthly beta per (industry, permno), industry trimmed and non-null."""
    labelled = betas.join(stock_months.select("permno", "month", "industry"),
                          ["permno", "month"]) \
        .withColumn("industry", F.trim("industry")).where(F.col("industry").isNotNull())
    return labelled.groupBy("industry", "permno").agg(F.avg("beta_monthly").alias("beta"))


def beta_industry_medians(spark: SparkSession, src: str) -> DataFrame:
    """Median of firms' mean beta per industry, ranked from the highest."""
    firms = firm_mean_betas(_monthly(spark, src), inputs.stock_months(spark, src))
    per_industry = distribution(firms, ["industry"], [0.5], "beta").select(
        "industry", F.col("_q")[0].alias("median_beta"), F.col("n").alias("n_stocks"))
    # One row per industry: ranking the small result needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.desc("median_beta"), F.asc("industry")))
    return per_industry.withColumn("rank", rank.cast("int"))


def beta_box_stats(spark: SparkSession, src: str) -> DataFrame:
    """Box-plot statistics of firms' mean beta per industry."""
    firms = firm_mean_betas(_monthly(spark, src), inputs.stock_months(spark, src))
    return box_stats(stage(firms, "firm_betas"), ["industry"], "beta")


def beta_correlation(spark: SparkSession, src: str) -> DataFrame:
    """Pearson correlation of the two estimates where both exist."""
    wide = combine_betas(_monthly(spark, src), _daily(spark, src)).where(
        F.col("beta_monthly").isNotNull() & F.col("beta_daily").isNotNull())
    return wide.agg(F.corr("beta_monthly", "beta_daily").alias("correlation"),
                    F.count("*").alias("n_obs"))
