"""Ingest of the landed factor, macro and industry files.

Each function maps a raw DataFrame (read with its declared schema) to a
clean, month- or day-keyed table in fractions.  The files are small and
fixed in size (one row per period), so their plans are a scan, a projection
and a de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from empirica.functions.dates import parse_yyyymm, parse_yyyymmdd
from empirica.sources.schemas import INDUSTRIES

# Codes the industry return file uses for a missing value (percent units).
INDUSTRY_MISSING_CODES = (-99.99, -999.0)


def ln(col) -> Column:
    """Natural log; null for zero, negative or null input."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.log(c))


def _in_range(df: DataFrame, col: str, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df


def monthly_factor_table(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Monthly factor file -> (month, mkt_excess, smb, hml, rmw, cma, rf) in fractions."""
    out = raw.select(
        parse_yyyymm("period").alias("month"),
        (F.col("mkt_rf") / 100).alias("mkt_excess"),
        *[(F.col(c) / 100).alias(c) for c in ("smb", "hml", "rmw", "cma", "rf")],
    ).where(F.col("month").isNotNull()).dropDuplicates(["month"])
    return _in_range(out, "month", start, end)


def daily_factor_table(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Daily factor file -> (date, mkt_excess, smb, hml, rf) in fractions."""
    out = raw.select(
        parse_yyyymmdd("period").alias("date"),
        (F.col("mkt_rf") / 100).alias("mkt_excess"),
        *[(F.col(c) / 100).alias(c) for c in ("smb", "hml", "rf")],
    ).where(F.col("date").isNotNull()).dropDuplicates(["date"])
    return _in_range(out, "date", start, end)


def q_factor_table(raw: DataFrame, start=None, end=None) -> DataFrame:
    """q-factor file -> (month, me, ia, roe, eg); risk-free and market dropped."""
    valid = raw.where(F.col("year").isNotNull() & F.col("month").between(1, 12))
    out = valid.select(
        F.make_date("year", "month", F.lit(1)).alias("month"),
        *[(F.col(f"r_{c}") / 100).alias(c) for c in ("me", "ia", "roe", "eg")],
    ).dropDuplicates(["month"])
    return _in_range(out, "month", start, end)


def industry_table(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Industry file -> month and ten lower-case industry returns in fractions."""
    def frac(c):
        v = F.col(c)
        return F.when(v.isNull() | v.isin(*INDUSTRY_MISSING_CODES), F.lit(None).cast("double")) \
            .otherwise(v / 100)
    out = raw.select(parse_yyyymm("period").alias("month"),
                     *[frac(c).alias(c.lower()) for c in INDUSTRIES]) \
        .where(F.col("month").isNotNull()).dropDuplicates(["month"])
    return _in_range(out, "month", start, end)


def parse_thousands(col) -> Column:
    """A number written with thousands separators ("1,234.56") as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(c), ",", "").try_cast("double")


MACRO_COLUMNS = ["dp", "dy", "ep", "de", "svar", "bm", "ntis", "tbl", "lty", "ltr",
                 "tms", "dfy", "infl"]


def macro_predictor_table(raw: DataFrame, start=None, end=None, lagged_price: bool = False) -> DataFrame:
    """The thirteen monthly predictors of the macro file.

    ``dy`` uses the previous row's dividends in file order, taken before any
    date filter; the file has one row per month and a fixed length, so the
    ordered window runs over a small single partition.  With ``lagged_price``
    it is the yield of current dividends on the previous row's price.
    """
    base = raw.dropDuplicates(["yyyymm"]).select(
        "yyyymm", parse_thousands("index_level").alias("index_level"),
        "d12", "e12", "b_m", "tbl", "aaa", "baa", "lty", "ntis", "infl", "ltr", "svar")
    before = Window.orderBy("yyyymm")
    dividend_yield = ln("d12") - ln(F.lag("index_level" if lagged_price else "d12").over(before))
    out = base.select(
        F.make_date((F.col("yyyymm") / 100).cast("int"), F.pmod("yyyymm", F.lit(100)),
                    F.lit(1)).alias("month"),
        (ln("d12") - ln("index_level")).alias("dp"),
        dividend_yield.alias("dy"),
        (ln("e12") - ln("index_level")).alias("ep"),
        (ln("d12") - ln("e12")).alias("de"),
        "svar", F.col("b_m").alias("bm"), "ntis", "tbl", "lty", "ltr",
        (F.col("lty") - F.col("tbl")).alias("tms"),
        (F.col("baa") - F.col("aaa")).alias("dfy"),
        "infl",
    ).dropna(subset=MACRO_COLUMNS)
    return _in_range(out, "month", start, end)


def index_levels(raw: DataFrame) -> DataFrame:
    """(month, level) of the price index in the macro file."""
    return raw.dropDuplicates(["yyyymm"]).select(
        F.make_date((F.col("yyyymm") / 100).cast("int"), F.pmod("yyyymm", F.lit(100)),
                    F.lit(1)).alias("month"),
        parse_thousands("index_level").alias("level"))


def rebase_index(levels: DataFrame, time: str = "month", value: str = "level") -> DataFrame:
    """Divide an index by its value in the latest period that has one."""
    valid = levels.where(F.col(value).isNotNull())
    # The index has one row per period (bounded by the calendar), so a window
    # over the whole series is a small single-partition step.
    base = F.max_by(value, time).over(Window.partitionBy(F.lit(0)))
    return valid.select(time, F.try_divide(F.col(value), base).alias("value"))
