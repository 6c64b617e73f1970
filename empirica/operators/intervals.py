"""Joins and counts of points inside intervals, without a product of the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_covering(points: DataFrame, spans: DataFrame, at: str, start: str, end: str,
                   by: list[str] | None = None, out: str = "covering") -> DataFrame:
    """How many of ``spans`` hold each point, both ends included.

    A span adds one where it starts and takes one away behind its end; the running
    sum of these events at a point is the count.  Events are added up per
    position before they are sorted, so the sorted part grows with the distinct
    positions of a group ``by``, not with the spans.  Positions are dates or
    whole numbers.  Spans with a null end or key, or that end before they start,
    hold nothing.  Rows and columns of ``points`` are kept; a null point has count 0.
    """
    by = by or []
    behind = F.date_add(end, 1) if dict(spans.dtypes)[end] == "date" else F.col(end) + 1
    real = spans.where(F.col(start) <= F.col(end))
    events = real.select(*by, F.col(start).alias("_at"), F.lit(1).alias("_step")).union(
        real.select(*by, behind, F.lit(-1)))
    steps = events.groupBy(*by, "_at").agg(F.sum("_step").alias("_step"))
    asked = points.select(*by, F.col(at).alias("_at")).where("_at is not null").distinct()
    # The points stand among the events with a step of zero, so one running sum serves both.
    both = asked.withColumns({"_step": F.lit(0).cast("long"), "_asked": F.lit(True)}).unionByName(
        steps.withColumn("_asked", F.lit(False)))
    running = F.sum("_step").over(Window.partitionBy(*by).orderBy("_at"))  # equal positions count together
    found = both.withColumn(out, running).where("_asked").select(*by, F.col("_at").alias(at), out)
    return points.join(found, [*by, at], "left").withColumn(out, F.coalesce(out, F.lit(0).cast("long"))).select(
        *points.columns, out)


def _number(frame: DataFrame, column: str) -> Column:
    return F.unix_date(column) if dict(frame.dtypes)[column] == "date" else F.col(column).cast("long")


def join_covering(points: DataFrame, spans: DataFrame, at: str, start: str, end: str,
                  on: list[str] | None = None) -> DataFrame:
    """Every pair of a point and a span that holds it, both ends included.

    A span is filed under bins about as wide as itself, so it has one or two of
    them however long it is.  A point is looked up once for every width that
    occurs.  The join is then one on equal keys, which Spark distributes and
    splits like any other.  Positions are dates or whole numbers; ``on`` lists
    columns that must be equal too.  Apart from those, the two inputs share no column names.
    Spans with a null end, or that end before they start, hold nothing.
    """
    on = on or []
    low, high = _number(spans, start), _number(spans, end)
    width = F.length(F.bin(high - low)).cast("int")  # bins of 2 ** width positions are wider than the span
    filed = spans.where(low <= high).withColumn("_width", width).withColumn("_bin", F.explode(
        F.array_distinct(F.array(*[F.call_function("shiftright", x.cast("long"), F.col("_width")) for x in (low, high)]))))
    widths = [row[0] for row in filed.select("_width").distinct().collect()]  # 64 at most
    asked = points.withColumn("_width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>"))).withColumn(
        "_bin", F.call_function("shiftright", _number(points, at).cast("long"), F.col("_width")))
    return asked.join(filed, [*on, "_width", "_bin"]).where(F.col(at).between(F.col(start), F.col(end))).drop("_width", "_bin")
