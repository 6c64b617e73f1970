"""Distribution statistics: quantiles, summaries, winsorising, histograms.

Exact quantiles interpolate between order statistics, NumPy's default
definition, and are found without gathering a group in one task.  The
``approx`` variants use ``percentile_approx`` with a stated rank accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from empirica.operators.quantiles import exact_quantiles

SUMMARY_PROBS = (0.05, 0.5, 0.95)


def quantile_expr(col, probs, approx_accuracy: int | None = None) -> Column:
    """Array of quantiles of ``col`` at ``probs`` (ascending, nulls ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if approx_accuracy:
        return F.percentile_approx(c, arr, approx_accuracy)
    return F.percentile(c, arr)


def _unpack_summary(df: DataFrame, keys: list[str], with_count: bool) -> DataFrame:
    cols = list(keys) + (["n"] if with_count else []) + ["mean", "sd", "min"]
    return df.select(*cols, F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                     F.col("_q")[2].alias("p95"), "max")


def describe(df: DataFrame, measures: list[str], by: list[str] | None = None,
             with_count: bool = True) -> DataFrame:
    """One row per measure (and group): n, mean, sd, min, p05, p50, p95, max.

    The measures are unpivoted into one value column, and no task holds a
    whole measure.
    """
    by = list(by or [])
    wide = df.select(*by, *[F.col(m).cast("double").alias(m) for m in measures])
    long = wide.unpivot(by, measures, "measure", "value")
    summary = distribution(long, ["measure", *by], SUMMARY_PROBS)
    return _unpack_summary(summary, ["measure", *by], with_count)


def distribution(df: DataFrame, by: list[str], probs, value: str = "value") -> DataFrame:
    """n, mean, sd, min, max and the quantiles ``_q`` of a double column per group; nulls don't count."""
    group, v = F.struct(F.lit(0), *by).alias("_group"), F.col(value)
    moments = df.groupBy(group).agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                                    F.min(v).alias("min"), F.max(v).alias("max"))
    found = exact_quantiles(df, by, value, probs, "_q").select(group, "_q")
    return moments.join(found, "_group", "left").select(
        *[F.col("_group")[name].alias(name) for name in by], "n", "mean", "sd", "min", "_q", "max")


def weighted_mean(value: str, weight: str) -> Column:
    """sum(w x) / sum(w) over complete pairs; null when the weights sum to 0."""
    v, w = F.col(value), F.col(weight)
    ok = v.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(ok, v * w)), F.sum(F.when(ok, w)))


def clip(col: str, lo, hi) -> Column:
    """Clip to [lo, hi]; a null stays null (``greatest`` alone would not)."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def pooled_quantiles(df: DataFrame, cols: list[str], probs,
                     approx_accuracy: int | None = None) -> dict[str, list[float]]:
    """Quantiles of several pooled columns, a few scalars, without one task seeing a whole column."""
    if approx_accuracy:
        row = df.agg(*[quantile_expr(c, probs, approx_accuracy).alias(c) for c in cols]).first()
        return {c: list(row[c]) if row[c] is not None else None for c in cols}
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "measure", "value")
    found = {r["measure"]: r["quantiles"] for r in exact_quantiles(long, ["measure"], "value", probs).collect()}
    return {c: found.get(c) for c in cols}


def winsorize(df: DataFrame, cols: list[str], cut: float = 0.01,
              approx_accuracy: int | None = None) -> DataFrame:
    """Clip each column to its pooled ``cut`` and ``1 - cut`` quantiles.

    The bounds are two scalars per column from one global aggregation; the
    clipping itself is a per-row expression with no further shuffle.
    """
    bounds = pooled_quantiles(df, cols, [cut, 1 - cut], approx_accuracy)
    out = df
    for c in cols:
        if bounds[c] is None:
            continue
        lo, hi = bounds[c]
        out = out.withColumn(c, clip(c, lo, hi))
    return out


def box_stats(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the number of outliers per group."""
    q = exact_quantiles(df.select(*by, col), by, col, [0.25, 0.5, 0.75], "_q").select(
        *by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    v = F.col(col)
    low_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    high_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = df.join(q, by)
    return joined.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
        F.count(F.when((v < low_fence) | (v > high_fence), 1)).alias("n_outliers"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max (max in the last bin)."""
    spark = df.sparkSession
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.greatest(F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)), F.lit(1))
    else:
        b = F.lit(1)
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")).orderBy("bin")


def newey_west_mean(df: DataFrame, value: str, order: str, lags: int,
                    by: list[str] | None = None) -> DataFrame:
    """Mean of a series with a Newey-West (Bartlett kernel) standard error.

    Var(mean) = (sum e_t^2 + 2 sum_l (1 - l/(L+1)) sum_t e_t e_{t-l}) / T^2,
    lags counted by row in ``order``.  One row per group of ``by``; the
    series of a group is a time series bounded by the calendar.
    """
    by = list(by or [])
    part = [F.col(b) for b in by] if by else [F.lit(0)]
    e = F.col(value) - F.avg(value).over(Window.partitionBy(*part))
    ordered = Window.partitionBy(*part).orderBy(order)
    resid = df.select(*by, order, F.col(value), e.alias("_e"))
    resid = resid.withColumns({f"_l{l}": F.lag("_e", l).over(ordered) for l in range(1, lags + 1)})
    gamma = F.sum(F.col("_e") * F.col("_e"))
    for l in range(1, lags + 1):
        gamma = gamma + 2.0 * (1.0 - l / (lags + 1.0)) * F.coalesce(
            F.sum(F.col("_e") * F.col(f"_l{l}")), F.lit(0.0))
    n = F.count(value)
    agg = resid.groupBy(*by).agg(F.avg(value).alias("mean"), (gamma / (n * n)).alias("_var"),
                                 n.alias("n"))
    se = F.sqrt(F.col("_var"))
    return agg.select(*by, "mean", se.alias("std_error"),
                      F.try_divide(F.col("mean"), se).alias("t_stat"), "n")
