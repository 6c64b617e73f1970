"""Corporate bond market: universe, trade extract, activity and yields.

Trades are the largest table, and one bond can hold a tenth of them.  Every
trade aggregation therefore groups by keys that spread a hot bond (bond and
day, or day, or quarter and bond) with map-side partial aggregation, and the
universe filter is a semi join on the bond's identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.functions.dates import month_index, parse_yyyymmdd, years_between
from empirica.operators.intervals import count_covering, join_covering
from empirica.operators.panel import calendar_shift
from empirica.operators.stats import describe
from empirica.sources.bonds import extract_in_batches, screen_universe, standing_trades, universe_trades
from empirica.sources.schemas import BOND_TRADES
from empirica.sources.tables import read_source, read_table, source_path, write_table
from empirica.streaming.trades import read_stream_output, stream_locations, stream_universe_trades

TRADE_START, TRADE_END = "2014-01-01", "2016-11-30"
MIN_DAILY_TRADES = 5


def _universe(spark: SparkSession, src: str) -> DataFrame:
    return screen_universe(read_source(spark, src, "bond_issues"),
                           read_source(spark, src, "bond_issuers"))


def _trades(spark: SparkSession, src: str) -> DataFrame:
    return universe_trades(read_source(spark, src, "bond_trades"), _universe(spark, src),
                           TRADE_START, TRADE_END)


def bond_universe(spark: SparkSession, src: str) -> DataFrame:
    """Screened plain senior US corporate bonds with issuer SIC code, stored."""
    return write_table(_universe(spark, src), "bond_universe")


def bond_trades_extract(spark: SparkSession, src: str, batch_size: int = 1000,
                        batches_per_job: int | None = None) -> DataFrame:
    """Universe trades in the window, stored in bond batches, restartable."""
    extract_in_batches(read_source(spark, src, "bond_trades"), _universe(spark, src), "bond_trades",
                       TRADE_START, TRADE_END, batch_size, batches_per_job)
    return read_table(spark, "bond_trades")


def bond_trades_stream(spark: SparkSession, src: str) -> DataFrame:
    """Universe trades in the window, loaded by a restartable stream.

    The trade table may be one file or a folder of part files; a repeated
    call finds no new files and leaves the stored rows as they are.
    """
    out, checkpoint = stream_locations(spark, "bond_trades_stream", src, TRADE_START, TRADE_END)
    # As a pattern, which matches this name alone, the path may also name a single file.
    landed = source_path(src, "bond_trades").removesuffix("t") + "[t]"
    stream_universe_trades(spark, landed, _universe(spark, src), out, checkpoint, TRADE_START, TRADE_END)
    return read_stream_output(spark, out)


def outstanding_counts(universe: DataFrame, start: str, end: str) -> DataFrame:
    """Bonds alive at each quarter end inside [start, end] (each bond once).

    A quarter without bonds has count 0.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    quarters = universe.sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(first, "quarter").cast("date"), last, F.expr("interval 3 months"))).alias("date"))
    ends = quarters.withColumn("day", F.last_day(F.add_months("date", 2))).where(F.col("day").between(first, last))
    bonds = universe.select("complete_cusip", "offering_date", "maturity").dropDuplicates(["complete_cusip"])
    return count_covering(ends, bonds, "day", "offering_date", "maturity", out="count").select(
        "date", F.lit("Outstanding").alias("type"), "count")


def bonds_outstanding(spark: SparkSession, src: str) -> DataFrame:
    """Number of universe bonds alive at each quarter end of the trade window."""
    return outstanding_counts(_universe(spark, src), TRADE_START, TRADE_END)


def bonds_traded(spark: SparkSession, src: str) -> DataFrame:
    """Distinct bonds traded per quarter, stacked with the outstanding counts."""
    traded = _trades(spark, src).groupBy(F.trunc("trd_exctn_dt", "quarter").alias("date")).agg(
        F.count_distinct("cusip_id").alias("count")).select(
        "date", F.lit("Traded").alias("type"), "count")
    return traded.unionByName(bonds_outstanding(spark, src))


def bond_characteristics(spark: SparkSession, src: str) -> DataFrame:
    """Distribution of original maturity (years), coupon and amount / 1000."""
    u = _universe(spark, src).select(
        years_between("maturity", "offering_date").alias("maturity"), "coupon",
        (F.col("offering_amt") / 1000).alias("offering_amt"))
    return describe(u, ["maturity", "coupon", "offering_amt"], with_count=False)


def trading_activity(spark: SparkSession, src: str) -> DataFrame:
    """Distribution across days of dollar volume (millions) and trade counts."""
    t = _trades(spark, src)
    both = F.col("entrd_vol_qt").isNotNull() & F.col("rptd_pr").isNotNull()
    daily = t.groupBy("trd_exctn_dt").agg(
        (F.sum(F.when(both, F.col("entrd_vol_qt") * F.col("rptd_pr") / 100)) / 1e6)
        .alias("trade_size"),
        F.count("*").cast("double").alias("trade_number"))
    return describe(daily, ["trade_size", "trade_number"], with_count=False)


def daily_to_monthly_yields(trades: DataFrame, min_trades: int = MIN_DAILY_TRADES) -> DataFrame:
    """Per bond-month, the volume-weighted yield of the last day with enough trades."""
    valid = trades.dropna(subset=["cusip_id", "trd_exctn_dt", "rptd_pr", "entrd_vol_qt",
                                  "yld_pt"])
    w = F.col("entrd_vol_qt") * F.col("rptd_pr")
    daily = valid.groupBy("cusip_id", "trd_exctn_dt").agg(
        F.sum(w * F.col("yld_pt")).alias("_wy"), F.sum(w).alias("_w"),
        F.count("*").alias("_n"))
    kept = daily.where((F.col("_n") >= min_trades) & (F.col("_w") != 0)).select(
        "cusip_id", "trd_exctn_dt", (F.col("_wy") / F.col("_w")).alias("y"))
    return kept.groupBy("cusip_id", F.trunc("trd_exctn_dt", "month").alias("month")).agg(
        F.max_by("y", "trd_exctn_dt").alias("avg_yield"))


def monthly_bond_yields(spark: SparkSession, src: str) -> DataFrame:
    """One volume-weighted yield per bond and month."""
    return daily_to_monthly_yields(read_source(spark, src, "bond_trades"))


def clean_bond_trades(spark: SparkSession, src: str) -> DataFrame:
    """Trades that stand after corrections, cancellations and reversals, stored as ``bond_trades_clean``."""
    standing = standing_trades(read_source(spark, src, "bond_trade_reports"))
    return write_table(standing.select("msg_id", *BOND_TRADES.fieldNames()), "bond_trades_clean")


def day_count(date: str) -> Column:
    """Day number in a calendar of twelve months of 30 days."""
    return 360 * F.year(date) + 30 * F.month(date) + F.least(F.dayofmonth(date), F.lit(30))


def month_end_prices(trades: DataFrame, min_trades: int = MIN_DAILY_TRADES) -> DataFrame:
    """Per bond and month, the volume-weighted price ``price`` of the last day ``day`` with enough trades."""
    volume = F.col("entrd_vol_qt")
    daily = trades.where("cusip_id is not null and rptd_pr is not null").groupBy("cusip_id", "trd_exctn_dt").agg(
        F.sum(volume * F.col("rptd_pr")).alias("_vp"), F.sum(volume).alias("_v"), F.count("*").alias("_n"))
    kept = daily.where((F.col("_n") >= min_trades) & (F.col("_v") > 0))
    return kept.groupBy("cusip_id", F.trunc("trd_exctn_dt", "month").alias("month")).agg(
        F.max_by(F.col("_vp") / F.col("_v"), "trd_exctn_dt").alias("price"), F.max("trd_exctn_dt").alias("day"))


def bond_returns(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Monthly returns from prices, accrued interest and the coupons earned between two month-end days."""
    paid = F.col("interest_frequency") > 0
    bonds = universe.where("coupon is not null and maturity is not null").select(
        F.col("complete_cusip").alias("cusip_id"), F.when(paid, F.col("coupon")).otherwise(0.0).alias("coupon"),
        F.when(paid, (360 / F.col("interest_frequency")).cast("int")).alias("period"),
        day_count("maturity").alias("end"))
    since = F.pmod(F.col("n") - F.col("end"), F.col("period"))
    priced = prices.join(bonds, "cusip_id").withColumn("n", day_count("day")).withColumns({
        "accrued": F.coalesce(F.col("coupon") / 360 * since, F.lit(0.0)), "mi": month_index("month")})
    both = calendar_shift(priced, "cusip_id", "mi", ["price", "accrued", "n"], -1, "_0")
    paid_in = F.col("price_0") + F.col("accrued_0")
    earned = F.col("coupon") * (F.col("n") - F.col("n_0")) / 360
    return both.where(paid_in > 0).select(
        "cusip_id", "month", "price", "accrued", ((F.col("price") - F.col("price_0") + earned) / paid_in).alias("ret"))


def bond_return_panel(spark: SparkSession, src: str) -> DataFrame:
    """Monthly return of each universe bond, coupons included."""
    return bond_returns(month_end_prices(read_source(spark, src, "bond_trades")), _universe(spark, src))


def liquidity_panel(trades: DataFrame, universe: DataFrame, days: DataFrame) -> DataFrame:
    """Trading of each bond in every month in which it is alive on a trading day.

    ``days`` has one row per trading day, ``date``.  Trades on other days, or
    while the bond is not alive, do not count; repeated trades do.
    """
    span = trades.agg(F.min("trd_exctn_dt").alias("first"), F.max("trd_exctn_dt").alias("last"))
    open_days = days.join(F.broadcast(span), F.col("date").between(F.col("first"), F.col("last"))).select("date").distinct()
    months = open_days.groupBy(F.trunc("date", "month").alias("month")).agg(F.collect_list("date").alias("days"))
    bonds = universe.where("offering_date is not null and maturity is not null").select(
        F.col("complete_cusip").alias("cusip_id"), "offering_date", "maturity", "offering_amt",
        F.trunc("offering_date", "month").alias("from"), F.trunc("maturity", "month").alias("to"))
    alive = lambda day: day.between(F.col("offering_date"), F.col("maturity"))
    panel = join_covering(months, bonds, "month", "from", "to").withColumn(
        "days_alive", F.size(F.filter("days", alive)).cast("long")).where("days_alive > 0")
    # A bond can hold a tenth of all trades, so they are added up per day before anything is joined.
    daily = trades.where("cusip_id is not null").groupBy("cusip_id", F.col("trd_exctn_dt").alias("date")).agg(
        F.sum("entrd_vol_qt").alias("volume")).join(F.broadcast(open_days), "date")
    traded = daily.join(bonds, "cusip_id").where(alive(F.col("date"))).groupBy(
        "cusip_id", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days_traded"), F.sum("volume").alias("volume"))
    found = panel.join(traded, ["cusip_id", "month"], "left").fillna(0, ["days_traded", "volume"])
    return found.select("cusip_id", "month", "days_alive", "days_traded",
                        (1 - F.col("days_traded") / F.col("days_alive")).alias("zero_share"), "volume",
                        F.when(F.col("offering_amt") > 0, F.col("volume") / (1000 * F.col("offering_amt"))).alias("turnover"))


def bond_liquidity_panel(spark: SparkSession, src: str) -> DataFrame:
    """How often and how much each universe bond trades per month, months without trades included."""
    days = read_source(spark, src, "factor_file_daily", ["period"]).select(parse_yyyymmdd("period").alias("date"))
    return liquidity_panel(read_source(spark, src, "bond_trades", ["cusip_id", "trd_exctn_dt", "entrd_vol_qt"]),
                           _universe(spark, src), days)
