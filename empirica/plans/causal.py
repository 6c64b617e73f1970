"""Climate-event study on corporate bond yields.

Bonds of polluting industries are compared with other bonds around an
event date.  Both the difference-in-differences and the event-study
regressions absorb bond and month fixed effects exactly (unbalanced panel).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.functions.dates import relative_months, years_between
from empirica.operators.effects import absorb_two_way, period_products
from empirica.operators.regression import fit_absorbed, solve_products
from empirica.operators.stats import describe
from empirica.plans.bonds import _universe, daily_to_monthly_yields
from empirica.sources.files import ln
from empirica.sources.tables import read_source, write_table

EVENT_DATE = "2015-12-12"
# Two-digit SIC major groups counted as polluting industries.
POLLUTER_SIC2 = (10, 13, 20, 26, 28, 29, 32, 33, 37, 40, 42, 45, 49, 53, 99)
MIN_YEARS_TO_MATURITY = 1.0


def select_treatment_sample(universe: DataFrame, event_date: str = EVENT_DATE,
                            polluters=POLLUTER_SIC2) -> DataFrame:
    event = F.lit(event_date).cast("date")
    ttm = years_between("maturity", event)
    sic2 = F.substring("sic_code", 1, 2).try_cast("int")
    return universe.where((ttm >= MIN_YEARS_TO_MATURITY) & F.col("sic_code").isNotNull()
                          & (F.col("offering_amt") > 0)).select(
        F.col("complete_cusip").alias("cusip_id"), ttm.alias("time_to_maturity"),
        ln("offering_amt").alias("log_offering_amount"), "sic_code",
        F.coalesce(sic2.isin(*polluters), F.lit(False)).alias("polluter"))


def build_treatment_panel(sample: DataFrame, yields: DataFrame,
                          event_date: str = EVENT_DATE) -> DataFrame:
    event_month = F.trunc(F.lit(event_date).cast("date"), "month")
    joined = sample.join(yields, "cusip_id").dropna()
    post = F.col("month") >= event_month
    return joined.select("cusip_id", "month", "avg_yield", "time_to_maturity",
                         "log_offering_amount", "polluter", post.alias("post_period"),
                         (F.col("polluter") & post).alias("treated"))


def _sample(spark, src):
    return select_treatment_sample(_universe(spark, src))


def _panel(spark, src):
    return build_treatment_panel(_sample(spark, src),
                                 daily_to_monthly_yields(read_source(spark, src, "bond_trades")))


def treatment_sample(spark: SparkSession, src: str) -> DataFrame:
    """Event-study bonds with maturity at the event, log size and polluter flag."""
    return _sample(spark, src)


def treatment_panel(spark: SparkSession, src: str) -> DataFrame:
    """Bond-month panel with treatment indicators; summary stored beside it."""
    panel = write_table(_panel(spark, src), "treatment_panel")
    write_table(describe(panel, ["avg_yield", "time_to_maturity", "log_offering_amount"]),
                "treatment_panel_summary")
    return panel


def _fe_rows(spark, model: str, fit: dict, se_key: str) -> list[tuple]:
    rows = []
    for i, term in enumerate(fit["terms"]):
        est, se = fit["estimate"][i], fit[se_key][i]
        ok = np.isfinite(est) and np.isfinite(se) and se > 0
        rows.append((model, term, float(est) if np.isfinite(est) else None,
                     float(se) if np.isfinite(se) else None,
                     float(est / se) if ok else None, int(fit["n"])))
    return rows


def diff_in_diff(spark: SparkSession, src: str) -> DataFrame:
    """Effect of the event on polluters' yields, bond and month effects absorbed.

    Model 'a' uses the treatment indicator alone; model 'b' adds maturity and
    size, which are constant per bond and so absorbed by the bond effects
    (their estimates are null).  Errors are clustered by bond.
    """
    panel = _panel(spark, src).withColumn("treated", F.col("treated").cast("double"))
    terms = ["treated", "time_to_maturity", "log_offering_amount"]
    purged, absorbed = absorb_two_way(panel, "cusip_id", "month", ["avg_yield", *terms])
    rows = []
    for model, xs in (("a", terms[:1]), ("b", terms)):
        fit = fit_absorbed(purged, "avg_yield", xs, absorbed, clusters=[["cusip_id"]])
        rows += _fe_rows(spark, model, fit, "cluster_std_error")
    return spark.createDataFrame(rows, "model string, term string, estimate double, "
                                       "std_error double, t_stat double, n_obs bigint")


def event_study(spark: SparkSession, src: str, event_date: str = EVENT_DATE) -> DataFrame:
    """Polluter yield gap for each month relative to the event (month 0 = 0).

    The regression needs only how often polluters and other bonds appear
    together in two months, and their yields per month.
    """
    panel = _panel(spark, src).withColumn(
        "rel", relative_months("month", F.trunc(F.lit(event_date).cast("date"), "month")))
    rels, months, yields, total, n, bonds = period_products(panel, "cusip_id", "rel", "polluter", "avg_yield")
    terms = [m for m in rels if m != 0]
    own = [i for i, m in enumerate(rels) if m != 0]
    # Indicators of all months but the first, then those of polluters; the months are taken out of the rest.
    every, polluters = months.sum(axis=0)[1:, 1:], months[1]
    rest = np.c_[polluters[1:, own], yields.sum(axis=0)[1:]]
    products = np.block([[polluters[np.ix_(own, own)], yields[1][own, None]], [yields[1][None, own], np.array([[total]])]])
    products -= rest.T @ np.linalg.pinv(every, rcond=1e-12, hermitian=True) @ rest
    absorbed = bonds + int(np.linalg.matrix_rank(every, hermitian=True)) if len(every) else bonds
    fit = solve_products(n, products, terms, absorbed)
    rows = [(0, 0.0, 0.0, 0.0, 0.0)] if 0 in rels else []
    for i, m in enumerate(terms):
        est, se = fit["estimate"][i], fit["std_error"][i]
        if np.isfinite(est) and np.isfinite(se):
            rows.append((int(m), float(est), float(se), float(est - 1.96 * se),
                         float(est + 1.96 * se)))
        else:
            rows.append((int(m), None, None, None, None))
    return spark.createDataFrame(rows, "relative_month int, estimate double, std_error double, "
                                       "ci_low double, ci_high double")
