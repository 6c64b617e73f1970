"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empirica.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b``; the result has ``id`` and
    ``component`` for every linked id but the smallest of each component, which
    is its own.  Each round first points the larger neighbours of an id at its
    smallest neighbour, then does the same for the smaller ones, until every
    id points at the smallest of its component.  The number of links never
    grows.  Minima are combined before the shuffle, and an id with many links
    is only ever joined with its single minimum, so adaptive execution can
    split it.
    """
    links = store(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if links.isEmpty():
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = store(larger.distinct())
        lows = stars.groupBy("a").agg(F.min("b").alias("low"))
        smaller = stars.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        after = store(smaller.union(lows.toDF("a", "b")).distinct())
        # Finished when every id has one link, and none points at an id that points on.
        forked = after.groupBy("a").count().where("count > 1")
        chained = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        if forked.isEmpty() and chained.isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = after
