"""Market structure of the stock panel: concentration, exchange shares,
size distributions, size-decile returns and panel completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.functions.buckets import probabilities
from empirica.functions.dates import month_from_index, month_index
from empirica.operators.panel import fill_span, normalise_exchange
from empirica.operators.sorts import assign_buckets, breakpoints
from empirica.operators.stats import SUMMARY_PROBS, describe, distribution, weighted_mean, winsorize
from empirica.plans import inputs
from empirica.plans.inputs import exchange_is
from empirica.sources.stocks import distinct_stock_months
from empirica.sources.tables import read_source

CONCENTRATION_LEVELS = [("top01", 0.99), ("top05", 0.95), ("top10", 0.90), ("top25", 0.75)]


def concentration(panel: DataFrame, time: str = "month", value: str = "mktcap") -> DataFrame:
    """Share of the period total held by rows at or above each top quantile."""
    rows = panel.where(F.col(value).isNotNull()).select(time, value)
    probs = [p for _, p in CONCENTRATION_LEVELS]
    q = breakpoints(rows, [time], value, probs, out="_q")
    joined = rows.join(F.broadcast(q), time)
    v = F.col(value)
    aggs = [F.try_divide(F.sum(F.when(v >= F.col("_q")[i], v)), F.sum(v)).alias(name)
            for i, (name, _) in enumerate(CONCENTRATION_LEVELS)]
    return joined.groupBy(time).agg(*aggs)


def market_concentration(spark: SparkSession, src: str) -> DataFrame:
    """Monthly share of market value held by the largest 1, 5, 10 and 25 percent."""
    return concentration(inputs.stock_months(spark, src))


def exchange_market_share(spark: SparkSession, src: str) -> DataFrame:
    """Each exchange's share of total market value per month."""
    sm = inputs.stock_months(spark, src).where(F.col("mktcap").isNotNull())
    labelled = sm.select("month", F.coalesce(normalise_exchange("exchange"), F.lit("OTHER"))
                         .alias("exchange"), "mktcap")
    sums = labelled.groupBy("month", "exchange").agg(F.sum("mktcap").alias("_v"))
    # A month has at most four exchange rows, so the window is tiny per month.
    total = F.sum("_v").over(Window.partitionBy("month"))
    return sums.select("month", "exchange", F.try_divide(F.col("_v"), total).alias("share"))


def size_summary_by_exchange(spark: SparkSession, src: str) -> DataFrame:
    """Market value distribution in the latest month, per exchange and overall."""
    raw = read_source(spark, src, "stock_months")
    latest = raw.agg(F.max("month")).first()[0]
    rows = distinct_stock_months(raw.where(F.col("month") == F.lit(latest))).where("mktcap is not null")
    exchange = F.coalesce(normalise_exchange("exchange"), F.lit("OTHER"))
    both = rows.select(F.explode(F.array(exchange, F.lit("Overall"))).alias("exchange"), F.col("mktcap").alias("value"))
    found = distribution(both, ["exchange"], SUMMARY_PROBS)
    stats = {"mean": "mean", "sd": "sd", "min": "min", "p05": F.col("_q")[0], "p50": F.col("_q")[1],
             "p95": F.col("_q")[2], "max": "max"}
    return found.select("exchange", "n", *[F.bround(c, 0).alias(name) for name, c in stats.items()])


def sortable_months(panel: DataFrame) -> DataFrame:
    """Stock-months usable in a size sort: a return and positive lagged size."""
    return panel.where(F.col("ret_excess").isNotNull() & (F.col("mktcap_lag") > 0))


def size_deciles(panel: DataFrame, n: int = 10) -> DataFrame:
    rows = sortable_months(panel)
    edges = breakpoints(rows, ["month"], "mktcap_lag", probabilities(n), exchange_is("NYSE"))
    placed = assign_buckets(rows, edges, ["month"], "mktcap_lag", "portfolio",
                            drop_repeats=True, outer_infinite=True, closed="left")
    return placed.groupBy("month", "portfolio").agg(
        weighted_mean("ret_excess", "mktcap_lag").alias("ret"), F.count("*").alias("n_stocks"))


def size_decile_returns(spark: SparkSession, src: str) -> DataFrame:
    """Monthly value-weighted returns of size deciles on NYSE breakpoints."""
    return size_deciles(inputs.stock_months(spark, src))


def stock_summary_statistics(spark: SparkSession, src: str) -> DataFrame:
    """Distribution of monthly excess returns and market values."""
    return describe(inputs.stock_months(spark, src), ["ret_excess", "mktcap"])


def complete_panel(panel: DataFrame, entity: str = "permno", time: str = "month") -> DataFrame:
    """Every calendar month between an entity's first and last row."""
    rows = panel.select(entity, month_index(time).alias("_mi"), "ret_excess", "mktcap")
    filled = fill_span(rows, entity, "_mi")
    return filled.select(entity, month_from_index("_mi").alias(time), "ret_excess", "mktcap",
                         "observed")


def complete_monthly_panel(spark: SparkSession, src: str) -> DataFrame:
    """Monthly stock panel with a row for every month inside each listing."""
    return complete_panel(inputs.stock_months(spark, src))


# Rank accuracy of the pooled approximate quantiles: 1 / 100000 of the rows.
WINSOR_ACCURACY = 100000


def winsorize_approx(spark: SparkSession, src: str) -> DataFrame:
    """Monthly excess returns clipped to approximate pooled 1% and 99% quantiles."""
    sm = inputs.stock_months(spark, src).select("permno", "month", "ret_excess")
    clipped = winsorize(sm, ["ret_excess"], 0.01, approx_accuracy=WINSOR_ACCURACY)
    return clipped.withColumnRenamed("ret_excess", "ret_w")
