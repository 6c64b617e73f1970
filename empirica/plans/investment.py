"""Corporate investment regressions: pooled, firm effects, two-way effects,
and standard errors clustered by firm and by firm and year.

The firm-year panel is stored once (it feeds several Spark jobs per
model), fixed effects are absorbed exactly, and only k x k summaries and
one number per year reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.operators.effects import absorb_entity, absorb_two_way
from empirica.operators.panel import calendar_shift
from empirica.operators.regression import fit_absorbed, grouped_ols
from empirica.operators.stats import describe, winsorize
from empirica.plans import inputs
from empirica.sources.tables import stage

Y = "investment_lead"
XS = ["cash_flows", "tobins_q"]
WINSOR_CUT = 0.01


def build_investment_panel(accounts: DataFrame, stock_months: DataFrame,
                           cut: float = WINSOR_CUT) -> DataFrame:
    """Firm-year investment_lead, cash_flows and tobins_q, winsorised pooled."""
    firm_size = stock_months.where(F.col("gvkey").isNotNull()).groupBy("gvkey", "month") \
        .agg(F.sum("mktcap").alias("mktcap"))
    acc = accounts.select("gvkey", "year", "datadate", "be", "at", "capx", "oancf")
    acc = calendar_shift(acc, "gvkey", "year", ["at"], -1, "_lag")
    acc = acc.withColumns({
        "investment": F.try_divide(F.col("capx"), F.col("at_lag")),
        "cash_flows": F.try_divide(F.col("oancf"), F.col("at_lag"))})
    acc = calendar_shift(acc, "gvkey", "year", ["investment"], 1, "_lead")
    acc = acc.withColumn("month", F.trunc("datadate", "month")) \
        .join(firm_size, ["gvkey", "month"], "left")
    panel = acc.select(
        "gvkey", F.col("year").cast("int").alias("year"),
        F.col("investment_lead").alias(Y), "cash_flows",
        F.try_divide(F.col("mktcap") + F.col("at") - F.col("be"), F.col("at")).alias("tobins_q")
    ).dropna(subset=[Y, *XS])
    return winsorize(panel, [Y, *XS], cut)


def _panel(spark: SparkSession, src: str) -> DataFrame:
    return stage(build_investment_panel(inputs.annual_accounts(spark, src), inputs.stock_months(spark, src)),
                 "investment_panel")


def _rows(spark, fit: dict, se_key: str = "std_error", with_r2: bool = True) -> DataFrame:
    rows = []
    for i, term in enumerate(fit["terms"]):
        est, se = fit["estimate"][i], fit[se_key][i]
        ok = np.isfinite(est) and np.isfinite(se) and se > 0
        rows.append((term, _f(est), _f(se), float(est / se) if ok else None, int(fit["n"]),
                     _f(fit["r2"])))
    schema = "term string, estimate double, std_error double, t_stat double, n_obs bigint, " \
             "r2 double"
    df = spark.createDataFrame(rows, schema)
    return df if with_r2 else df.drop("r2")


def _f(v):
    return float(v) if v is not None and np.isfinite(v) else None


def investment_panel(spark: SparkSession, src: str) -> DataFrame:
    """Firm-year panel of next-year investment, cash flows and Tobin's q."""
    return _panel(spark, src)


def investment_summary(spark: SparkSession, src: str) -> DataFrame:
    """Distribution of the winsorised panel variables."""
    return describe(_panel(spark, src), [Y, *XS])


def _pooled(panel):
    return grouped_ols(panel, Y, XS, []).select("term", "estimate", "std_error", "t_stat",
                                                 "n_obs", "r2")


def pooled_investment_ols(spark: SparkSession, src: str) -> DataFrame:
    """Pooled OLS of next-year investment on cash flows and Tobin's q."""
    return _pooled(_panel(spark, src))


def _firm_fit(panel):
    purged, absorbed = absorb_entity(panel, "gvkey", [Y, *XS])
    return fit_absorbed(purged, Y, XS, absorbed)


def firm_effects_regression(spark: SparkSession, src: str) -> DataFrame:
    """Within (firm fixed effects) estimator with within R-squared."""
    return _rows(spark, _firm_fit(_panel(spark, src)))


def _two_way_fits(panel, *clusters):
    """One fit for each way to cluster the errors; the effects are absorbed once."""
    purged, absorbed = absorb_two_way(panel, "gvkey", "year", [Y, *XS])
    return [fit_absorbed(purged, Y, XS, absorbed, clusters=own) for own in clusters]


def two_way_effects_regression(spark: SparkSession, src: str) -> DataFrame:
    """Firm and year fixed effects, exact on an unbalanced panel."""
    return _rows(spark, _two_way_fits(_panel(spark, src), None)[0], with_r2=False)


def firm_clustered_errors(spark: SparkSession, src: str) -> DataFrame:
    """Two-way effects with standard errors clustered by firm."""
    fit, = _two_way_fits(_panel(spark, src), [["gvkey"]])
    return _rows(spark, fit, "cluster_std_error", with_r2=False)


def two_way_clustered_errors(spark: SparkSession, src: str) -> DataFrame:
    """Two-way effects with errors clustered by firm and by year."""
    fit, = _two_way_fits(_panel(spark, src), [["gvkey"], ["year"]])
    return _rows(spark, fit, "cluster_std_error", with_r2=False)


def investment_model_comparison(spark: SparkSession, src: str) -> DataFrame:
    """Estimates and errors of the five investment models side by side."""
    panel = _panel(spark, src)
    two_way, two_way_2 = _two_way_fits(panel, [["gvkey"]], [["gvkey"], ["year"]])
    parts = [
        _pooled(panel).withColumn("model", F.lit("pooled")),
        _rows(spark, _firm_fit(panel)).withColumn("model", F.lit("firm")),
        _rows(spark, two_way).withColumn("model", F.lit("two_way")),
        _rows(spark, two_way, "cluster_std_error").withColumn("model", F.lit("cluster_firm")),
        _rows(spark, two_way_2, "cluster_std_error").withColumn("model",
                                                                F.lit("cluster_two_way")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "term", "estimate", "std_error", "n_obs")
