"""Book-to-market panel and value premia from 5 x 5 double sorts.

Accounting values reach the monthly panel without look-ahead: a report is
usable on the stock's row six months after its fiscal year-end month, is
carried forward for at most twelve months and is replaced by a newer one.
The carry-forward is a window over each stock's own rows (bounded by the
calendar), so no stock x month grid is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.functions.buckets import probabilities
from empirica.functions.dates import month_index
from empirica.operators.panel import calendar_shift
from empirica.operators.sorts import assign_buckets, breakpoints
from empirica.operators.stats import weighted_mean
from empirica.plans import inputs
from empirica.plans.inputs import exchange_is
from empirica.sources.tables import stage, write_table

REPORT_DELAY_MONTHS = 6
REPORT_MAX_AGE_MONTHS = 12


def report_matches(accounts: DataFrame, stock_months: DataFrame) -> DataFrame:
    """Each annual report beside every stock of its firm in the report month."""
    reports = accounts.select("gvkey", F.trunc("datadate", "month").alias("month"), "be")
    stocks = stock_months.where(F.col("gvkey").isNotNull()).select(
        "permno", "gvkey", "month", "mktcap")
    return reports.join(stocks, ["gvkey", "month"])


def book_to_market(accounts: DataFrame, stock_months: DataFrame,
                   delay: int = REPORT_DELAY_MONTHS,
                   max_age: int = REPORT_MAX_AGE_MONTHS) -> DataFrame:
    matched = report_matches(accounts, stock_months).select(
        "permno", F.add_months("month", delay).alias("month"),
        F.struct(month_index(F.add_months("month", delay)).alias("src"),
                 F.try_divide(F.col("be"), F.col("mktcap")).alias("bm"),
                 F.col("be").alias("be")).alias("_rep"))
    panel = stock_months.select("permno", "month", "ret_excess", "mktcap", "mktcap_lag",
                                "exchange").withColumn("_mi", month_index("month"))
    placed = panel.join(matched, ["permno", "month"], "left")
    carry = Window.partitionBy("permno").orderBy("_mi").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = placed.withColumn("_rep", F.last("_rep", ignorenulls=True).over(carry))
    filled = calendar_shift(filled, "permno", "_mi", ["mktcap"], -1, "_prev")
    fresh = (F.col("_mi") - F.col("_rep.src")) < max_age
    out = filled.where(fresh).select(
        "permno", "month", "ret_excess", "mktcap_lag", "exchange",
        F.col("mktcap_prev").alias("me"), F.col("_rep.bm").alias("bm"),
        F.col("_rep.be").alias("_be"))
    return out.where(F.col("ret_excess").isNotNull() & F.col("mktcap_lag").isNotNull()
                     & F.col("me").isNotNull() & F.col("bm").isNotNull()
                     & (F.col("_be") > 0)).drop("_be")


def _bm_panel(spark: SparkSession, src: str) -> DataFrame:
    return book_to_market(inputs.annual_accounts(spark, src), inputs.stock_months(spark, src))


def book_to_market_panel(spark: SparkSession, src: str) -> DataFrame:
    """Monthly panel with last month's size and a six-month-delayed book-to-market."""
    return _bm_panel(spark, src)


def _value_premium(cells: DataFrame) -> DataFrame:
    """Equal mean over size cells per bm bucket; highest minus lowest bucket."""
    per_bm = cells.groupBy("month", "bm_bucket").agg(F.avg("ret").alias("ret"))
    return per_bm.groupBy("month").agg(
        (F.max_by("ret", "bm_bucket") - F.min_by("ret", "bm_bucket")).alias("value_premium"))


def independent_sort(panel: DataFrame, n: int = 5) -> DataFrame:
    nyse = exchange_is("NYSE")
    probs = probabilities(n)
    size_edges = breakpoints(panel, ["month"], "me", probs, nyse, "edges")
    bm_edges = breakpoints(panel, ["month"], "bm", probs, nyse, "edges")
    placed = assign_buckets(panel, size_edges, ["month"], "me", "size_bucket")
    placed = assign_buckets(placed, bm_edges, ["month"], "bm", "bm_bucket")
    cells = placed.groupBy("month", "size_bucket", "bm_bucket").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"))
    return _value_premium(cells)


def dependent_sort(panel: DataFrame, n: int = 5) -> DataFrame:
    nyse = exchange_is("NYSE")
    probs = probabilities(n)
    size_edges = breakpoints(panel, ["month"], "me", probs, nyse, "edges")
    placed = assign_buckets(panel, size_edges, ["month"], "me", "size_bucket")
    # One row per month and size bucket: still bounded by the calendar.
    bm_edges = breakpoints(placed, ["month", "size_bucket"], "bm", probs, nyse, "edges")
    placed = assign_buckets(placed, bm_edges, ["month", "size_bucket"], "bm", "bm_bucket")
    cells = placed.groupBy("month", "size_bucket", "bm_bucket").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"))
    return _value_premium(cells)


def _store_with_mean(monthly: DataFrame, name: str) -> DataFrame:
    """Store the monthly premia, then their time mean from the stored copy,
    so the sort plan runs once."""
    stored = write_table(monthly, name + "_monthly")
    write_table(stored.agg(F.avg("value_premium").alias("value_premium"),
                           F.count("*").alias("n_months")), name)
    return stored


def independent_double_sort(spark: SparkSession, src: str) -> DataFrame:
    """Monthly value premium from independent NYSE 5 x 5 sorts on size and bm.

    The time mean of the premium is stored as ``value_premium_independent``.
    """
    monthly = independent_sort(stage(_bm_panel(spark, src), "bm_panel"))
    return _store_with_mean(monthly, "value_premium_independent")


def dependent_double_sort(spark: SparkSession, src: str) -> DataFrame:
    """Monthly value premium from bm quintiles formed within size quintiles."""
    monthly = dependent_sort(stage(_bm_panel(spark, src), "bm_panel"))
    return _store_with_mean(monthly, "value_premium_dependent")
