"""Exact quantiles of groups of any size.

Spark's ``percentile`` gathers all distinct values of a group in one task.
Here, equal values are counted first, the counts are range-partitioned and
sorted, and each partition learns how many values come before it.  The two
order statistics around a quantile are then found where they lie.

In large groups, a sketch first brackets each quantile.  Only values inside a
bracket are counted one by one; all others count at the bound next to them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from empirica.sources.tables import stage


# A bracket spans two to four of this many parts of a group.
BRACKET_PARTS = 1000


def bracketed(df: DataFrame, by: list[str], value: str, probs: list[float], parts: int = BRACKET_PARTS) -> DataFrame:
    """``df`` (``by`` and ``value``) with the values far from all quantiles ``probs`` moved to a bound of a bracket.

    The move keeps the order of values and leaves those inside a bracket as they
    are, so the quantiles stay exactly the same.  The sketch is off by a tenth
    of a part at most, which a bracket of a whole part on either side covers.
    Groups with fewer than four values per part, or with NaN, are left as they are.
    """
    near = [(max(math.floor(p * parts) - 1, 0) / parts, min(math.ceil(p * parts) + 1, parts) / parts) for p in probs]
    v, bounds = F.col(value), F.col("_bounds")
    sketch = F.percentile_approx(v, [p for pair in near for p in pair], 10 * parts)
    large = (F.count(v) >= 4 * parts) & ~F.bool_or(F.isnan(v))
    groups = df.groupBy(F.struct(F.lit(0), *by).alias("_group")).agg(F.when(large, sketch).alias("_bounds"))
    inside = F.lit(False)
    for i in range(len(near)):
        inside = inside | v.between(bounds[2 * i], bounds[2 * i + 1])
    below = F.array_max(F.filter(bounds, lambda bound: bound <= v))
    moved = F.when(bounds.isNull() | v.isNull() | inside, v).otherwise(F.coalesce(below, F.array_min(bounds)))
    return df.withColumn("_group", F.struct(F.lit(0), *by)).join(groups, "_group").select(*by, moved.alias(value))


def value_counts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Stored counts ``_n`` of each value per group (nulls too), in ranges ``_part`` of sorted values."""
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n"))
    ranged = counts.repartitionByRange(*by, value).withColumn("_part", F.spark_partition_id())
    return stage(ranged, "value_counts")


def _between(p: float, value: str) -> Column:
    """Linear interpolation between the order statistics around ``p``."""
    place = (F.col("_total") - 1) * F.lit(float(p))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n")), F.col(value)))

    low, share = at(F.floor(place)), F.max(place - F.floor(place))
    # In this form, equal neighbours give exactly their value, so ties sit on the edge.
    return low + (at(F.ceil(place)) - low) * share


def counted_quantiles(counts: DataFrame, by: list[str], value: str, probs: list[float],
                      out: str = "quantiles") -> DataFrame:
    """Array of quantiles per group from the result of :func:`value_counts`; nulls are ignored.

    Groups without a value are absent.  Group keys may be null.
    """
    group = F.struct(F.lit(0), *by).alias("_group")
    known = counts.where(F.col(value).isNotNull()).select(group, F.col(value), "_n", "_part")
    # One row per group and range: bounded by the number of partitions, not of values.
    sizes = known.groupBy("_group", "_part").agg(F.sum("_n").alias("_size"))
    every = Window.partitionBy("_group")
    sizes = sizes.select("_group", "_part", F.sum("_size").over(every).alias("_total"),
                         (F.sum("_size").over(every.orderBy("_part")) - F.col("_size")).alias("_first"))
    within = Window.partitionBy("_group", "_part").orderBy(value)
    ranked = known.withColumn("_upto", F.sum("_n").over(within)).join(sizes, ["_group", "_part"]).withColumn(
        "_before", F.col("_first") + F.col("_upto") - F.col("_n"))
    found = ranked.groupBy("_group").agg(F.array(*[_between(p, value) for p in probs]).alias(out))
    return found.select(*[F.col("_group")[name].alias(name) for name in by], out)


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float],
                    out: str = "quantiles") -> DataFrame:
    """Quantiles of ``value`` per group, as ``percentile`` defines them."""
    near = bracketed(df.select(*by, value), by, value, probs)
    return counted_quantiles(value_counts(near, by, value), by, value, probs, out)
