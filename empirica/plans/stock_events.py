"""Abnormal stock returns around an event, by industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.plans import inputs
from empirica.plans.betas import estimate_every_day, trading_calendar

CLIMATE_AGREEMENT = "2015-12-12"
DAYS_AROUND = 10


def event_window(daily_factors: DataFrame, event: str, around: int = DAYS_AROUND) -> DataFrame:
    """Trading days from ``around`` + 1 before to ``around`` after the first one on or after ``event``."""
    # The calendar has one row per trading day, a fixed-size table.
    zero = F.min(F.when(F.col("date") >= F.lit(event).cast("date"), F.col("pos"))).over(Window.partitionBy())
    days = trading_calendar(daily_factors).withColumn("relative_day", (F.col("pos") - zero).cast("int"))
    return days.where(F.col("relative_day").between(-around - 1, around)).select("date", "relative_day", "mkt_excess")


def abnormal_returns(stock_days: DataFrame, betas: DataFrame, industries: DataFrame, window: DataFrame,
                     around: int = DAYS_AROUND) -> DataFrame:
    """Mean abnormal and cumulative return per industry and day of the window.

    ``betas`` has one ``beta_daily`` and ``industries`` one ``industry`` per ``permno``.  Stocks that
    lack either, or a return on any day, are left out.
    """
    days = stock_days.where("ret_excess is not null").join(
        F.broadcast(window.where(F.col("relative_day") >= -around)), "date")
    own = Window.partitionBy("permno")  # one row per day of the window
    placed = days.join(betas, "permno").join(industries, "permno").withColumn(
        "_days", F.count("*").over(own)).where(F.col("_days") == 2 * around + 1)
    placed = placed.withColumn("_abnormal", F.col("ret_excess") - F.col("beta_daily") * F.col("mkt_excess"))
    summed = placed.withColumn("_car", F.sum("_abnormal").over(own.orderBy("relative_day")))
    found = summed.groupBy("industry", "relative_day", "date").agg(
        F.count("*").alias("n_stocks"), F.avg("_abnormal").alias("abnormal"), F.avg("_car").alias("car"),
        F.stddev_samp("_car").alias("_sd"))
    return found.select("industry", "relative_day", "date", "n_stocks", "abnormal", "car",
                        F.try_divide(F.col("car") * F.sqrt("n_stocks"), F.col("_sd")).alias("t_stat"))


def stock_event_study(spark: SparkSession, src: str, event: str = CLIMATE_AGREEMENT) -> DataFrame:
    """Abnormal returns per industry in the 21 trading days around an event, given each stock's earlier beta."""
    factors, days = inputs.daily_factors(spark, src), inputs.stock_days(spark, src)
    window = event_window(factors, event)
    # Known dates let the scans of returns and industries skip all other days and months.
    first, last, zero = window.agg(F.min("date"), F.max("date"), F.max(F.when(F.col("relative_day") == 0, F.col("date")))).first()
    before = F.col("date") == F.lit(first).cast("date")
    betas = estimate_every_day(days, factors, tasks=inputs.stock_day_tasks(spark, src)).where(before)
    industries = inputs.stock_months(spark, src).where(
        F.col("month") == F.add_months(F.trunc(F.lit(zero).cast("date"), "month"), -1)).select(
        "permno", F.trim("industry").alias("industry")).where("industry is not null")
    near = days.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select(
        "permno", "date", "ret_excess")
    return abnormal_returns(near, betas.select("permno", "beta_daily"), industries, window)
