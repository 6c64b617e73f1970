"""Portfolio sorts: per-period breakpoints, bucket assignment, returns.

Breakpoints are a handful of exact quantiles per period, found without
gathering a cross-section in one task, and joined back by period.  The edge table has one row per
period, bounded by the calendar, so it is broadcast; the assignment is a
column expression that counts passed edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from empirica.functions.buckets import bucket, interior_edges
from empirica.operators.quantiles import exact_quantiles


def breakpoints(df: DataFrame, by: list[str], col: str, probs,
                universe: Column | None = None, out: str = "edges") -> DataFrame:
    """Quantile edges of ``col`` per group, over rows where ``universe`` holds; groups without any are absent."""
    rows = df if universe is None else df.where(universe)
    return exact_quantiles(rows.select(*by, col), by, col, probs, out)


def assign_buckets(df: DataFrame, edges: DataFrame, by: list[str], col: str,
                   out: str = "portfolio", drop_repeats: bool = True,
                   outer_infinite: bool = True, closed: str = "left",
                   edges_col: str = "edges") -> DataFrame:
    """Join per-period edges and place each row into a bucket.

    ``outer_infinite`` drops the first and last edge (0 and 1 quantiles), so
    they act as minus and plus infinity; otherwise every edge is interior.
    Rows of periods without edges get no bucket and are dropped.
    """
    e = F.col(edges_col)
    joined = df.join(F.broadcast(edges.where(e.isNotNull())), by)
    if outer_infinite:
        joined = joined.withColumn(edges_col, interior_edges(edges_col, drop_repeats))
    elif drop_repeats:
        joined = joined.withColumn(edges_col, F.array_distinct(edges_col))
    return joined.withColumn(out, bucket(col, edges_col, closed)).drop(edges_col)
