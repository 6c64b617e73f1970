"""Panel operators: de-duplication, span filling, calendar lags and fills.

A panel is a long table keyed by an entity column and a time column.  The
operators here partition by the entity only; a panel has at most one row per
entity and period, so an entity's partition is bounded by the length of the
calendar no matter how large the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    Planned as a hash aggregate with a map-side partial step, so even a key
    repeated across a third of the table is collapsed before the shuffle.
    """
    return df.dropDuplicates(keys)


def task_count(rows: DataFrame, rows_per_task: int = 500_000) -> int:
    """Number of tasks that keeps their memory the same however large the table is."""
    return -(-rows.count() // rows_per_task) or 1


def gathered(df: DataFrame, by: list[str], tasks: int | None = None) -> DataFrame:
    """Rows with equal ``by`` brought together, in ``tasks`` partitions or, by default, in as many as the session sets."""
    return df.repartition(tasks, *by) if tasks else df.repartition(*by)


def fill_span(df: DataFrame, entity: str, position: str,
              observed_col: str = "observed") -> DataFrame:
    """Add a row for every integer position between an entity's observations.

    Each observation emits itself and the missing positions up to the next
    observation of the same entity (found with ``lead``), so the filled panel
    is produced in one pass over the entity's sorted rows, with no join
    against a calendar and no positions outside the entity's own span.
    Filled rows carry nulls in every other column and ``observed = false``.
    """
    others = [c for c in df.columns if c not in (entity, position)]
    w = Window.partitionBy(entity).orderBy(position)
    df = df.withColumn("_next", F.lead(position).over(w))
    nxt = F.col("_next")
    pos = F.col(position)
    gaps = F.when(nxt - pos > 1, F.sequence(pos + 1, nxt - 1)).otherwise(
        F.array().cast("array<long>"))
    slots = F.concat(
        F.array(F.struct(pos.cast("long").alias("p"), F.lit(True).alias("o"))),
        F.transform(gaps.cast("array<long>"),
                    lambda g: F.struct(g.alias("p"), F.lit(False).alias("o"))))
    exploded = df.withColumn("_slot", F.explode(slots)).drop("_next")
    return exploded.select(
        entity,
        F.col("_slot.p").cast(df.schema[position].dataType).alias(position),
        *[F.when(F.col("_slot.o"), F.col(c)).alias(c) for c in others],
        F.col("_slot.o").alias(observed_col))


def calendar_shift(df: DataFrame, entity: str, position: str, cols: list[str],
                   offset: int, suffix: str) -> DataFrame:
    """Attach each column's value exactly ``offset`` positions away.

    ``offset`` -1 is the previous calendar period, +1 the next.  A range frame
    of width zero on the integer position finds the row at exactly that
    distance, so a gap in the panel gives null instead of reaching across it
    the way a row-based ``lag`` would.
    """
    w = Window.partitionBy(entity).orderBy(position).rangeBetween(offset, offset)
    return df.withColumns({f"{c}{suffix}": F.first(c).over(w) for c in cols})


def forward_fill(df: DataFrame, entity: str, order: str, cols: list[str]) -> DataFrame:
    """Carry each column's last non-null value forward, column by column."""
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def latest_per_group(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` (then other columns) per key.

    Uses ``max`` of a struct, a partial aggregate, rather than a window, so a
    hot key is reduced map-side.  Ties on ``order_cols`` resolve to the
    greatest remaining values, which makes the pick deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.max(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest])


def normalise_exchange(col: str | Column = "exchange") -> Column:
    """Exchange code trimmed and upper-cased; unknown codes become OTHER."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(c.isin("NYSE", "AMEX", "NASDAQ"), c).otherwise(F.lit("OTHER"))
