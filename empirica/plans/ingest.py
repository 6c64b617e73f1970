"""Jobs that turn landed raw files into stored, clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.operators.panel import dedupe
from empirica.sources import files, schemas
from empirica.sources.landed import read_csv
from empirica.sources.stocks import latest_annual_accounts, split_stock_months
from empirica.sources.tables import read_source, write_table


def ingest_monthly_factors(spark: SparkSession, src: str, start=None, end=None) -> DataFrame:
    """Monthly factor file -> stored ``factors_monthly`` in fractions."""
    raw = read_source(spark, src, "factor_file_monthly")
    return write_table(files.monthly_factor_table(raw, start, end), "factors_monthly")


def ingest_daily_factors(spark: SparkSession, src: str, start=None, end=None) -> DataFrame:
    """Daily factor file -> stored ``factors_daily`` in fractions."""
    raw = read_source(spark, src, "factor_file_daily")
    return write_table(files.daily_factor_table(raw, start, end), "factors_daily")


def ingest_q_factors(spark: SparkSession, src: str, start=None, end=None) -> DataFrame:
    """q-factor file -> stored ``factors_q`` (me, ia, roe, eg in fractions)."""
    raw = read_source(spark, src, "q_factor_file")
    return write_table(files.q_factor_table(raw, start, end), "factors_q")


def ingest_industry_returns(spark: SparkSession, src: str, start=None, end=None) -> DataFrame:
    """Ten-industry file -> stored ``industries_monthly``; missing codes become null."""
    raw = read_source(spark, src, "industry_file")
    return write_table(files.industry_table(raw, start, end), "industries_monthly")


def macro_predictors(spark: SparkSession, src: str, start=None, end=None, lagged_price: bool = False) -> DataFrame:
    """Macro file -> stored ``macro_predictors`` (thirteen monthly predictors)."""
    raw = read_source(spark, src, "macro_file")
    return write_table(files.macro_predictor_table(raw, start, end, lagged_price), "macro_predictors")


def index_rebase(spark: SparkSession, src: str) -> DataFrame:
    """Price index rebased so that its latest month equals one."""
    return files.rebase_index(files.index_levels(read_source(spark, src, "macro_file")))


def clean_stock_months(spark: SparkSession, src: str) -> DataFrame:
    """Validated monthly stock panel, stored as ``stock_months_clean``.

    Rows breaking a rule (null key, month not a first of month, negative
    size) go to the ``stock_months_quarantine`` table with their raw values.
    """
    clean, rejected = split_stock_months(read_source(spark, src, "stock_months"))
    write_table(rejected, "stock_months_quarantine")
    return write_table(clean, "stock_months_clean")


def clean_accounts(spark: SparkSession, src: str) -> DataFrame:
    """One report per firm and calendar year (latest datadate), stored."""
    raw = read_source(spark, src, "accounts")
    return write_table(latest_annual_accounts(raw), "accounts_annual")


# Stored table: the landed file it comes from, and how it is made.
REFRESHED = {
    "factors_monthly": ("factor_file_monthly", files.monthly_factor_table),
    "factors_daily": ("factor_file_daily", files.daily_factor_table),
    "factors_q": ("q_factor_file", files.q_factor_table),
    "industries_monthly": ("industry_file", files.industry_table),
    "macro_predictors": ("macro_file", files.macro_predictor_table),
    "index_rebased": ("macro_file", lambda raw: files.rebase_index(files.index_levels(raw))),
}


def refresh_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Store all factor and macro tables from CSV folders, one per source file, and report on each.

    Every file has a header.  A rerun replaces the tables.  The report holds
    the rows, nulls and first and last date of each stored table.
    """
    report = None
    for name, (source, make) in REFRESHED.items():
        raw = read_csv(spark, f"{folder.rstrip('/')}/{source}", schemas.SOURCES[source])
        table = write_table(make(raw), name)
        date = "date" if "date" in table.columns else "month"
        nulls = sum(F.col(c).isNull().cast("long") for c in table.columns)
        row = table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"),
                        F.coalesce(F.sum(nulls), F.lit(0)).alias("n_nulls"),
                        F.min(date).alias("first_date"), F.max(date).alias("last_date"))
        report = row if report is None else report.unionByName(row)
    return report
