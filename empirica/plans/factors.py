"""Replication of size, value, profitability and investment factors.

Sorting variables are fixed each July from June size, December market
equity and the previous calendar year's report; the July assignment is held
from that July through the next June.  Breakpoints are NYSE quantiles per
sorting date (one row per year, broadcast), cells are value-weighted, and
factors are differences of cell means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.functions.dates import holding_formation_date
from empirica.operators.sorts import assign_buckets, breakpoints
from empirica.operators.stats import weighted_mean
from empirica.plans import inputs
from empirica.plans.inputs import exchange_is
from empirica.sources.tables import stage

FACTOR_NAMES = ["smb", "hml", "rmw", "cma"]


def sorting_variables(stock_months: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per stock and July: size, bm, op, inv and the June exchange."""
    june = stock_months.where(F.month("month") == 6).select(
        "permno", "gvkey", F.year("month").alias("year"), F.col("mktcap").alias("size"),
        F.upper(F.trim("exchange")).alias("exchange"))
    december = stock_months.where(F.month("month") == 12).select(
        "permno", (F.year("month") + 1).alias("year"), F.col("mktcap").alias("me_dec"))
    reports = accounts.select("gvkey", (F.col("year") + 1).alias("year"), "be", "op", "inv")
    joined = june.join(december, ["permno", "year"]).join(reports, ["gvkey", "year"])
    valid = joined.where(F.col("size").isNotNull() & F.col("me_dec").isNotNull()
                         & F.col("be").isNotNull() & F.col("op").isNotNull()
                         & F.col("inv").isNotNull() & (F.col("me_dec") > 0))
    return valid.select("permno", F.make_date("year", F.lit(7), F.lit(1)).alias("sorting_date"),
                        "exchange", "size", (F.col("be") / F.col("me_dec")).alias("bm"),
                        "op", "inv")


def _sort_inputs(spark: SparkSession, src: str):
    sm = inputs.stock_months(spark, src)
    return sm, stage(sorting_variables(sm, inputs.annual_accounts(spark, src)), "sorting_variables")


def held_returns(stock_months: DataFrame, assignments: DataFrame) -> DataFrame:
    """Monthly returns with the assignment of their July-to-June holding year."""
    rets = stock_months.where(F.col("ret_excess").isNotNull() & (F.col("mktcap_lag") > 0)) \
        .select("permno", "month", "ret_excess", "mktcap_lag",
                holding_formation_date("month").alias("sorting_date"))
    return rets.join(assignments, ["permno", "sorting_date"])


def three_factors(stock_months: DataFrame, variables: DataFrame) -> DataFrame:
    nyse = exchange_is("NYSE")
    size_edges = breakpoints(variables, ["sorting_date"], "size", [0, 0.5, 1], nyse)
    bm_edges = breakpoints(variables, ["sorting_date"], "bm", [0, 0.3, 0.7, 1], nyse)
    placed = assign_buckets(variables, size_edges, ["sorting_date"], "size", "size_b",
                            drop_repeats=False)
    placed = assign_buckets(placed, bm_edges, ["sorting_date"], "bm", "bm_b", drop_repeats=False)
    held = held_returns(stock_months, placed.select("permno", "sorting_date", "size_b", "bm_b"))
    cells = held.groupBy("month", "size_b", "bm_b").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"))
    r = F.col("ret")
    return cells.groupBy("month").agg(
        (F.avg(F.when(F.col("size_b") == 1, r)) - F.avg(F.when(F.col("size_b") == 2, r)))
        .alias("smb"),
        (F.avg(F.when(F.col("bm_b") == 3, r)) - F.avg(F.when(F.col("bm_b") == 1, r)))
        .alias("hml"))


def five_factors(stock_months: DataFrame, variables: DataFrame) -> DataFrame:
    nyse = exchange_is("NYSE")
    size_edges = breakpoints(variables, ["sorting_date"], "size", [0, 0.5, 1], nyse)
    sized = assign_buckets(variables, size_edges, ["sorting_date"], "size", "size_b",
                           drop_repeats=False)
    long = sized.unpivot(["permno", "sorting_date", "exchange", "size_b"], ["bm", "op", "inv"],
                         "sort", "value")
    # One row per sorting date, size bucket and variable: bounded by the calendar.
    edges = breakpoints(long, ["sorting_date", "size_b", "sort"], "value", [0.3, 0.7], nyse)
    placed = assign_buckets(long, edges, ["sorting_date", "size_b", "sort"], "value", "b",
                            drop_repeats=False, outer_infinite=False, closed="left")
    held = held_returns(stock_months,
                        placed.select("permno", "sorting_date", "size_b", "sort", "b"))
    cells = held.groupBy("month", "sort", "size_b", "b").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"))
    r, s, b = F.col("ret"), F.col("sort"), F.col("b")

    def cell_mean(cond):
        return F.avg(F.when(cond, r))
    return cells.groupBy("month").agg(
        (cell_mean(F.col("size_b") == 1) - cell_mean(F.col("size_b") == 2)).alias("smb"),
        (cell_mean((s == "bm") & (b == 3)) - cell_mean((s == "bm") & (b == 1))).alias("hml"),
        (cell_mean((s == "op") & (b == 3)) - cell_mean((s == "op") & (b == 1))).alias("rmw"),
        (cell_mean((s == "inv") & (b == 1)) - cell_mean((s == "inv") & (b == 3))).alias("cma"))


def annual_sorting_variables(spark: SparkSession, src: str) -> DataFrame:
    """One row per stock and July with the variables of the factor sorts."""
    return _sort_inputs(spark, src)[1]


def three_factor_replication(spark: SparkSession, src: str) -> DataFrame:
    """Monthly SMB and HML from an independent 2 x 3 sort held July to June."""
    return three_factors(*_sort_inputs(spark, src))


def five_factor_replication(spark: SparkSession, src: str) -> DataFrame:
    """Monthly SMB, HML, RMW and CMA from sorts within size halves."""
    return five_factors(*_sort_inputs(spark, src))


def replication_fit(published: DataFrame, replicas: DataFrame,
                    factors: list[str] = FACTOR_NAMES, digits: int = 4) -> DataFrame:
    """Regress each published factor on its replica (rounded half to even)."""
    pub = published.select("month", *[F.bround(f, digits).alias(f"p_{f}") for f in factors])
    rep = replicas.select("month", *[F.bround(f, digits).alias(f"r_{f}") for f in factors])
    pairs = pub.join(rep, "month").select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f"p_{f}").alias("y"), F.col(f"r_{f}").alias("x"))
        for f in factors])).alias("p")).select("p.*")
    return pairs.groupBy("factor").agg(
        F.regr_intercept("y", "x").alias("intercept"), F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"), F.regr_count("y", "x").alias("n_obs"))


def factor_replication_report(spark: SparkSession, src: str) -> DataFrame:
    """Fit of published factors on their replicas."""
    return replication_fit(inputs.monthly_factors(spark, src),
                           five_factors(*_sort_inputs(spark, src)))
