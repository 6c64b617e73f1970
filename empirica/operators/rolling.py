"""Rolling-window least squares on a calendar position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Differences of running sums below this share of the sums themselves are rounding errors.
ROUNDING = 1e-12


def rolling_slope(df: DataFrame, entity: str, position: str, y: str, x: str,
                  window: int, min_obs: int, out: str = "slope") -> DataFrame:
    """Trailing-window OLS slope of ``y`` on ``x`` (with intercept) per entity.

    The window is a *range* over the integer calendar position, so missing
    periods use up window slots.  A slope is reported at position ``p`` only
    when ``p`` is at least ``window - 1`` positions after the entity's first
    position and the window holds ``min_obs`` complete pairs; pairs with a null do not count.

    A window's cross-products are the difference of two running sums: up to
    ``p``, and up to the position just before the window.  Both grow by one row at a time, so the
    cost does not depend on the window's width.  Deviations from the entity's
    means keep the sums small and the differences exact.
    """
    everything = Window.partitionBy(entity)
    complete = F.col(y).isNotNull() & F.col(x).isNotNull()
    own = {"_y": F.when(complete, F.col(y) - F.avg(F.when(complete, F.col(y))).over(everything)),
           "_x": F.when(complete, F.col(x) - F.avg(F.when(complete, F.col(x))).over(everything))}
    terms = {"n": F.when(complete, 1.0), "x": F.col("_x"), "y": F.col("_y"), "xx": F.col("_x") * F.col("_x"),
             "xy": F.col("_x") * F.col("_y")}
    ordered = everything.orderBy(position)
    until = ordered.rangeBetween(Window.unboundedPreceding, 0)
    before = ordered.rangeBetween(Window.unboundedPreceding, -window)
    sums = {f"_{name}_{part}": F.coalesce(F.sum(term).over(frame), F.lit(0.0))
            for name, term in terms.items() for part, frame in (("until", until), ("before", before))}
    summed = df.withColumns(own).withColumns({**sums, "_first": F.min(position).over(everything)})
    n, sx, sy, sxx, sxy = (F.col(f"_{name}_until") - F.col(f"_{name}_before") for name in terms)
    spread = sxx - sx * sx / n
    enough = (F.col(position) - F.col("_first") >= window - 1) & (n >= min_obs) & (
        spread > ROUNDING * F.col("_xx_until"))
    return summed.withColumn(out, F.when(enough, (sxy - sx * sy / n) / spread)).select(*df.columns, out)
