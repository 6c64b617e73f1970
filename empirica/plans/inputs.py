"""Clean inputs shared by the jobs, read straight from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.functions.dates import month_index
from empirica.operators.panel import task_count
from empirica.sources import files
from empirica.sources.stocks import (distinct_stock_days, distinct_stock_months,
                                     latest_annual_accounts)
from empirica.sources.tables import read_source


def stock_months(spark: SparkSession, src: str, columns: list[str] | None = None) -> DataFrame:
    df = distinct_stock_months(read_source(spark, src, "stock_months"))
    return df.select(*columns) if columns else df


def stock_days(spark: SparkSession, src: str) -> DataFrame:
    return distinct_stock_days(read_source(spark, src, "stock_days"))


def stock_day_tasks(spark: SparkSession, src: str) -> int:
    """Number of tasks for the daily stock panel; parquet files know their row counts."""
    return max(task_count(read_source(spark, src, "stock_days")), int(spark.conf.get("spark.sql.shuffle.partitions")))


def monthly_factors(spark: SparkSession, src: str) -> DataFrame:
    return files.monthly_factor_table(read_source(spark, src, "factor_file_monthly"))


def daily_factors(spark: SparkSession, src: str) -> DataFrame:
    return files.daily_factor_table(read_source(spark, src, "factor_file_daily"))


def q_factors(spark: SparkSession, src: str) -> DataFrame:
    return files.q_factor_table(read_source(spark, src, "q_factor_file"))


def industries(spark: SparkSession, src: str) -> DataFrame:
    return files.industry_table(read_source(spark, src, "industry_file"))


def macro(spark: SparkSession, src: str) -> DataFrame:
    return files.macro_predictor_table(read_source(spark, src, "macro_file"))


def annual_accounts(spark: SparkSession, src: str) -> DataFrame:
    return latest_annual_accounts(read_source(spark, src, "accounts"))


def with_month_index(df: DataFrame, col: str = "month", out: str = "mi") -> DataFrame:
    return df.withColumn(out, month_index(col))


def exchange_is(name: str, col: str = "exchange"):
    """Exchange test ignoring case and surrounding spaces."""
    return F.upper(F.trim(F.col(col))) == F.lit(name.upper())
