"""Size premium for one sort design and for a sweep of 48 designs.

Breakpoints for every (edge sample, breakpoint exchanges) pair come from one
pass over the panel; percentiles at k/10 also serve the 2- and 5-portfolio
sorts.  All breakpoints of a month cut its stocks into a few dozen cells that no design
splits.  Returns and weights are added up per cell once; every design then
adds up cells, so no stock-month is copied.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.functions.buckets import bucket, interior_edges, pick_edges
from empirica.operators.sorts import breakpoints
from empirica.operators.stats import histogram
from empirica.plans import inputs
from empirica.plans.market import sortable_months
from empirica.sources.tables import stage

ALL_EXCHANGES = ("NYSE", "NASDAQ", "AMEX")
SAMPLE_SPLIT = "1990-06-01"
SWEEP_PORTFOLIOS = (2, 5, 10)
SWEEP_EXCHANGES = {"NYSE": ("NYSE",), "NYSE, NASDAQ, AMEX": ALL_EXCHANGES}
SWEEP_SAMPLES = ("all", "no_finance", "before", "after")


_SAMPLE_SQL = {
    "all": "true",
    "no_finance": "(_industry IS NULL OR _industry <> 'Finance')",
    "before": f"month < DATE'{SAMPLE_SPLIT}'",
    "after": f"month >= DATE'{SAMPLE_SPLIT}'",
}


def _sample_member(sample: str) -> Column:
    if sample not in _SAMPLE_SQL:
        raise ValueError(f"unknown sample {sample}")
    return F.expr(_SAMPLE_SQL[sample])


def monthly_size_premia(panel: DataFrame, designs: list[tuple]) -> DataFrame:
    """Lowest minus highest size portfolio per design and month, value-weighted (``p_vw``) and equally (``p_ew``).

    ``designs`` holds (n_portfolios, exchanges_label, exchanges, sample) tuples.
    """
    rows = sortable_months(panel).select(
        "month", "ret_excess", "mktcap_lag",
        F.upper(F.trim("exchange")).alias("_exch"), F.trim("industry").alias("_industry"))
    ns = sorted({d[0] for d in designs})
    probs = sorted({k / n for n in ns for k in range(n + 1)})
    index = {n: [probs.index(k / n) for k in range(n + 1)] for n in ns}
    exch_sets = {d[1]: tuple(d[2]) for d in designs}
    edge_samples = {"no_finance" if d[3] == "no_finance" else "all" for d in designs}

    # One row per stock-month and set of breakpoint stocks that it belongs to.
    sets = {f"_e_{es}_{_slug(label)}": _sample_member(es) & F.col("_exch").isin(*members)
            for es in sorted(edge_samples) for label, members in exch_sets.items()}
    member = rows.select("month", "mktcap_lag", F.explode(F.array_compact(F.array(
        *[F.when(use, F.lit(name)) for name, use in sets.items()]))).alias("_set"))
    found = breakpoints(member, ["month", "_set"], "mktcap_lag", probs)
    # One row per month, bounded by the calendar: broadcast back.
    edges = stage(found.groupBy("month").agg(*[F.max(F.when(F.col("_set") == name, F.col("edges"))).alias(name)
                                               for name in sets]), "size_edges")
    every = edges.select("month", F.flatten(F.array_compact(F.array(*sets))).alias("_every"))
    # Stocks that passed the same breakpoints fall into the same portfolio in every design.
    passed = F.expr("size(filter(_every, edge_ -> edge_ <= mktcap_lag))")
    finest = rows.join(F.broadcast(every), "month").groupBy(
        "month", F.when(F.col("_industry") == "Finance", F.col("_industry")).alias("_industry"), passed.alias("_cell")).agg(
        F.sum(F.col("mktcap_lag") * F.col("ret_excess")).alias("_weighted"), F.sum("mktcap_lag").alias("_weight"),
        F.sum("ret_excess").alias("_return"), F.count("*").alias("_n"), F.min("mktcap_lag").alias("mktcap_lag"))
    joined = finest.join(F.broadcast(edges), "month")

    # Each distinct (edge sample, exchanges, n) assignment is computed once,
    # in stages (chosen edges, interior edges, bucket) so that every
    # expression refers to a plain column and plan trees stay small.
    chosen, interior, assign = {}, {}, {}
    for n, label, _, sample in designs:
        es = "no_finance" if sample == "no_finance" else "all"
        key = f"{es}_{_slug(label)}_{n}"
        if key in assign:
            continue
        chosen[f"_c_{key}"] = pick_edges(f"_e_{es}_{_slug(label)}", index[n])
        interior[f"_i_{key}"] = interior_edges(f"_c_{key}", drop_repeats=True)
        assign[f"_p_{key}"] = bucket("mktcap_lag", f"_i_{key}", "left")
    placed = joined.withColumns(chosen).withColumns(interior).withColumns(assign)
    slots = []
    for n, label, _, sample in designs:
        es = "no_finance" if sample == "no_finance" else "all"
        port = f"_p_{es}_{_slug(label)}_{n}"
        slots.append(
            f"CASE WHEN {_SAMPLE_SQL[sample]} AND {port} IS NOT NULL THEN named_struct("
            f"'n_portfolios', {int(n)}, 'exchanges', '{label}', 'sample', '{sample}', "
            f"'portfolio', {port}) END")
    expanded = placed.select("month", "_weighted", "_weight", "_return", "_n",
                             F.expr(f"explode(array_compact(array({', '.join(slots)})))")
                             .alias("d"))
    keys = ["n_portfolios", "exchanges", "sample"]
    cells = expanded.groupBy(*[F.col(f"d.{k}").alias(k) for k in keys], "month",
                             F.col("d.portfolio").alias("portfolio")).agg(
        F.try_divide(F.sum("_weighted"), F.sum("_weight")).alias("vw"),
        F.try_divide(F.sum("_return"), F.sum("_n")).alias("ew"))
    return cells.groupBy(*keys, "month").agg(
        (F.min_by("vw", "portfolio") - F.max_by("vw", "portfolio")).alias("p_vw"),
        (F.min_by("ew", "portfolio") - F.max_by("ew", "portfolio")).alias("p_ew"))


def size_sort_premia(panel: DataFrame, designs: list[tuple]) -> DataFrame:
    """Premium per design of :func:`monthly_size_premia`: the mean over its months.

    Both weightings are returned for each.  Output columns:
    n_portfolios, exchanges, sample, value_weighted, size_premium, n_months.
    """
    keys = ["n_portfolios", "exchanges", "sample"]
    premia = monthly_size_premia(panel, designs).groupBy(*keys).agg(
        F.avg("p_vw").alias("vw"), F.avg("p_ew").alias("ew"), F.count("*").alias("n_months"))
    return premia.select(*keys, F.explode(F.array(
        F.struct(F.lit(True).alias("value_weighted"), F.col("vw").alias("size_premium")),
        F.struct(F.lit(False).alias("value_weighted"), F.col("ew").alias("size_premium")))
    ).alias("w"), "n_months").select(*keys, "w.value_weighted", "w.size_premium", "n_months")


def _slug(label: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in label)


def size_premium(spark: SparkSession, src: str, n: int = 10,
                 exchanges: tuple = ALL_EXCHANGES, value_weighted: bool = True) -> DataFrame:
    """Average monthly smallest-minus-largest size-portfolio return; null over 0 months if none qualifies."""
    label = ", ".join(exchanges)
    premia = size_sort_premia(inputs.stock_months(spark, src), [(n, label, exchanges, "all")])
    return premia.where(F.col("value_weighted") == F.lit(value_weighted)).agg(
        F.max("size_premium").alias("size_premium"), F.coalesce(F.max("n_months"), F.lit(0)).alias("n_months"))


def sweep_designs() -> list[tuple]:
    return [(n, label, members, sample) for n, (label, members), sample in
            itertools.product(SWEEP_PORTFOLIOS, SWEEP_EXCHANGES.items(), SWEEP_SAMPLES)]


def size_specification_sweep(spark: SparkSession, src: str) -> DataFrame:
    """Size premium for 3 x 2 x 2 x 4 combinations of design and sample."""
    designs = sweep_designs()
    premia = size_sort_premia(inputs.stock_months(spark, src), designs)
    grid = spark.createDataFrame(
        [(n, label, vw, sample) for n, label, _, sample in designs for vw in (True, False)],
        "n_portfolios int, exchanges string, value_weighted boolean, sample string")
    return grid.join(premia.drop("n_months"),
                     ["n_portfolios", "exchanges", "value_weighted", "sample"], "left")


def premium_histogram(spark: SparkSession, src: str, bins: int = 20) -> DataFrame:
    """Counts of the sweep's premia in equal-width bins."""
    premia = stage(size_specification_sweep(spark, src), "size_premia")
    return histogram(premia, "size_premium", bins)


RESAMPLES, RESAMPLES_PER_TASK = 40_000, 1_000


def luck_test(spark: SparkSession, premia: np.ndarray, late: np.ndarray, seed: int = 1) -> list[tuple]:
    """(mean, t-statistic, adjusted p-value, months) of each series, given that all of them were tried.

    ``premia`` has a row per month and a column per series, NaN where a series has no value; ``late`` tells
    the two periods apart, whose months are drawn separately.  Every resample of months serves all series and
    notes how far the most extreme one strays from its mean; a p-value is the share of
    resamples that stray at least as far as the series' own t-statistic.  Of ``RESAMPLES`` draws, it is off by
    0.0025 (one standard error) at most.  Series without two different values take no part.
    """
    known = ~np.isnan(premia)
    n = known.sum(axis=0)
    values = np.where(known, premia, 0.0)
    means = np.divide(values.sum(axis=0), n, out=np.full(len(n), np.nan), where=n > 0)
    errors = np.full(len(n), np.nan)
    for i, own in enumerate(premia.T):
        own = own[known[:, i]]
        if len(own) > 1 and own.min() < own.max():
            errors[i] = own.std(ddof=1) / np.sqrt(len(own))
    part = ~np.isnan(errors)
    stats = means / errors
    if not part.any():
        return [(None if np.isnan(m) else float(m), None, None, int(k)) for m, k in zip(means, n, strict=True)]
    periods = [np.flatnonzero(late == side) for side in (False, True)]
    centred, sizes, limits = np.where(known, premia - means, 0.0)[:, part], known[:, part].astype(float), np.abs(stats[part])

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["id"]:
                rng = np.random.default_rng([seed, block])
                times = np.zeros((RESAMPLES_PER_TASK, len(premia)))
                for months in periods:
                    if len(months):
                        times[:, months] = rng.multinomial(len(months), np.full(len(months), 1 / len(months)), RESAMPLES_PER_TASK)
                # A series none of whose months were drawn does not stray.
                strayed = np.abs(times @ centred) / np.maximum(times @ sizes, 1) / errors[part]
                largest = np.sort(strayed.max(axis=1))
                yield pd.DataFrame({"series": np.flatnonzero(part), "hits": len(largest) - np.searchsorted(largest, limits)})

    blocks = RESAMPLES // RESAMPLES_PER_TASK
    hits = spark.range(0, blocks, 1, min(blocks, spark.sparkContext.defaultParallelism)).mapInPandas(draw, "series int, hits long")
    shares = {row[0]: row[1] / RESAMPLES for row in hits.groupBy("series").agg(F.sum("hits")).collect()}
    return [(None if np.isnan(m) else float(m), float(t) if i in shares else None, shares.get(i), int(k))
            for i, (m, t, k) in enumerate(zip(means, stats, n, strict=True))]


def size_premium_luck_test(spark: SparkSession, src: str) -> DataFrame:
    """How likely each design's size premium is mere luck, given that all 48 designs were tried."""
    designs = sweep_designs()
    # 24 rows per month at most, so what reaches the driver is bounded by the calendar.
    rows = monthly_size_premia(inputs.stock_months(spark, src), designs).collect()
    months = sorted({row["month"] for row in rows})
    place = {month: i for i, month in enumerate(months)}
    grid = [(n, label, weighted, sample) for n, label, _, sample in designs for weighted in (True, False)]
    column = {design: i for i, design in enumerate(grid)}
    premia = np.full((len(months), len(grid)), np.nan)
    for row in rows:
        for weighted, name in ((True, "p_vw"), (False, "p_ew")):
            if row[name] is not None:
                premia[place[row["month"]], column[row["n_portfolios"], row["exchanges"], weighted, row["sample"]]] = row[name]
    late = np.array([str(month) >= SAMPLE_SPLIT for month in months], dtype=bool)
    return spark.createDataFrame(
        [(*design, *found) for design, found in zip(grid, luck_test(spark, premia, late), strict=True)],
        "n_portfolios int, exchanges string, value_weighted boolean, sample string, "
        "size_premium double, t_stat double, adjusted_p double, n_months long")
