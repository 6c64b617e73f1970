"""Mis-keyed bond prices, found by comparing each trade with the days around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.sources.tables import read_source, stage, write_table

DAYS_AROUND, MIN_PRICES, TOLERANCE = 4, 3, 0.1
BLOCK_DAYS = 64


def local_medians(trades: DataFrame, around: int = DAYS_AROUND, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Trades with the bond's median price over their trading day and ``around`` trading days on either side.

    Adds ``local_median`` and the number of prices ``_prices``.  The trades of a bond meet in blocks of days,
    together with the prices of the few days before and after, so almost every trade is shuffled just once.
    """
    # One row per trading day, bounded by the calendar.
    calendar = trades.select("trd_exctn_dt").distinct().withColumn("_day", F.row_number().over(Window.orderBy("trd_exctn_dt")))
    own = F.floor(F.col("_day") / block_days)
    blocks = F.sequence(F.floor((F.col("_day") - around) / block_days), F.floor((F.col("_day") + around) / block_days))
    placed = trades.join(F.broadcast(calendar), "trd_exctn_dt").withColumn("_own", own).withColumn("_block", F.explode(blocks))
    near = Window.partitionBy("cusip_id", "_block").orderBy("_day").rangeBetween(-around, around)
    return placed.withColumns({"local_median": F.percentile("rptd_pr", 0.5).over(near), "_prices": F.count("rptd_pr").over(near)}).where(
        "_block = _own").select(*trades.columns, "local_median", "_prices")


def judge_prices(trades: DataFrame, medians: DataFrame, tolerance: float = TOLERANCE, min_prices: int = MIN_PRICES) -> DataFrame:
    """The columns of ``trades`` and whether the price is an error (null: not judged), from :func:`local_medians`."""
    far = F.abs(F.col("rptd_pr") - F.col("local_median")) > tolerance * F.abs("local_median")
    return medians.select(*trades.columns, "local_median", F.when(F.col("_prices") >= min_prices, far).alias("price_error"))


def bond_price_screen(spark: SparkSession, src: str) -> DataFrame:
    """Trades with prices more than a tenth away from the bond's median of the surrounding days set apart.

    Stores the errors as ``bond_price_errors`` and all other trades as ``bond_trades_screened``; returns both.
    """
    trades = read_source(spark, src, "bond_trades")
    judged = stage(judge_prices(trades, local_medians(trades)), "judged_prices")
    error = F.coalesce("price_error", F.lit(False))
    clean = write_table(judged.where(~error), "bond_trades_screened")
    return clean.unionByName(write_table(judged.where(error), "bond_price_errors"))
