"""Cleaning of the stock panels and the annual accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from empirica.operators.panel import dedupe, latest_per_group, normalise_exchange


def stock_month_rules() -> Column:
    """True for a row that may enter the clean monthly panel."""
    return (F.col("permno").isNotNull() & F.col("month").isNotNull()
            & (F.dayofmonth("month") == 1)
            & (F.col("mktcap").isNull() | (F.col("mktcap") >= 0))
            & (F.col("mktcap_lag").isNull() | (F.col("mktcap_lag") >= 0)))


def split_stock_months(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) monthly rows.

    Clean rows are de-duplicated on (permno, month), with the exchange
    trimmed, upper-cased and mapped to NYSE, AMEX, NASDAQ or OTHER and the
    industry trimmed.  Rejected rows keep their raw values.
    """
    ok = stock_month_rules()
    clean = dedupe(raw.where(ok), ["permno", "month"]).select(
        "permno", "gvkey", "month", "ret_excess", "mktcap", "mktcap_lag",
        normalise_exchange("exchange").alias("exchange"),
        F.trim("industry").alias("industry"))
    rejected = raw.where(~F.coalesce(ok, F.lit(False)))
    return clean, rejected


def distinct_stock_months(raw: DataFrame) -> DataFrame:
    """One row per (permno, month); rows equal in those keys are copies.

    The de-duplication runs before any shuffle by stock: its map-side
    partial step collapses copies inside each input split, so even if one
    stock's copies held a third of the table, what crosses the network is
    at most one row per key and split.  Per-stock windows downstream then
    shuffle the distinct rows, whose size per stock is bounded by its
    listing span.
    """
    kept = raw.where(F.col("permno").isNotNull() & F.col("month").isNotNull())
    return dedupe(kept, ["permno", "month"])


def distinct_stock_days(raw: DataFrame) -> DataFrame:
    """One row per (permno, date), de-duplicated like the monthly panel."""
    kept = raw.where(F.col("permno").isNotNull() & F.col("date").isNotNull())
    return dedupe(kept, ["permno", "date"])


def latest_annual_accounts(raw: DataFrame) -> DataFrame:
    """One report per (gvkey, calendar year): the one with the latest datadate.

    Restated reports that share the latest date resolve to the greatest
    values, so the choice never depends on row order.
    """
    valid = raw.where(F.col("gvkey").isNotNull() & F.col("datadate").isNotNull()) \
        .withColumn("year", F.year("datadate"))
    best = latest_per_group(valid, ["gvkey", "year"], ["datadate"])
    return best.select("gvkey", "year", "datadate", "be", "op", "inv", "at", "capx", "oancf")
