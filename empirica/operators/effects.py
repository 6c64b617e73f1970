"""Fixed effects of two kinds of groups, taken out of columns by repeated projection.

A column without entity and time effects has mean zero in every entity and in
every period.  Taking out one kind of mean brings some of the other back on an
unbalanced panel, so both are taken out in turn until nothing changes.  Each
turn is one pass over the cluster; conjugate directions make a few turns do the
work of very many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from empirica.sources.tables import stage

# Share of a column's own size that its rounding errors stay below.
ROUNDING = 1e-14


def demean(df: DataFrame, entity: str, cols: list[str]) -> DataFrame:
    """Subtract the entity mean from each column (entity groups are bounded)."""
    w = Window.partitionBy(entity)
    return df.withColumns({c: F.col(c) - F.avg(c).over(w) for c in cols})


def absorb_entity(df: DataFrame, entity: str, cols: list[str]) -> tuple[DataFrame, int]:
    """Within transformation: (demeaned DataFrame, number of entities)."""
    return demean(df, entity, cols), df.select(entity).distinct().count()


def with_time_index(df: DataFrame, time: str) -> tuple[DataFrame, list]:
    """Add ``_t``, the rank of each row's period; also returns the periods in order."""
    times = [row[0] for row in df.select(time).distinct().orderBy(time).collect()]
    index = df.sparkSession.createDataFrame([(t, i) for i, t in enumerate(times)], StructType(
        [df.schema[time], StructField("_t", IntegerType())]))
    return df.join(index, time), times


def _flat(periods: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods of all entities in one array, with where each entity starts and how many it has."""
    lengths = periods.map(len).to_numpy(np.int64)
    return np.concatenate(periods.to_numpy()).astype(np.int64), lengths.cumsum() - lengths, lengths


def _within_entities(members: DataFrame, values: np.ndarray) -> np.ndarray:
    """Give every row its period's ``values``, take out entity means, and sum by period."""
    shared, shape = members.sparkSession.sparkContext.broadcast(values), values.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                periods, starts, lengths = _flat(batch["periods"])
                rows = shared.value[periods]
                rows -= np.repeat(np.add.reduceat(rows, starts) / lengths[:, None], lengths, axis=0)
                total += np.stack([np.bincount(periods, column, shape[0]) for column in rows.T], axis=1)
        used = total.any(axis=1).nonzero()[0]
        yield pd.DataFrame(total[used], columns=[f"c{i}" for i in range(shape[1])]).assign(t=used)

    names = [f"c{i}" for i in range(shape[1])]
    found = members.mapInPandas(add, ", ".join(f"{name} double" for name in names) + ", t long").groupBy("t").agg(
        *[F.sum(name).alias(name) for name in names]).toPandas()
    result = np.zeros(shape)
    result[found["t"]] = found[names].to_numpy()
    return result


def _linked_periods(members: DataFrame, count: int) -> int:
    """Number of sets of periods that no entity links with each other."""
    def join(labels: np.ndarray, periods: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        while True:
            low = np.repeat(np.minimum.reduceat(labels[periods], starts), lengths)
            if (labels[periods] == low).all():
                return
            np.minimum.at(labels, labels[periods], low)
            np.minimum.at(labels, periods, low)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels = np.arange(count)
        for batch in batches:
            if len(batch):
                join(labels, *_flat(batch["periods"]))
        yield pd.DataFrame({"a": np.arange(count), "b": labels}).query("a != b")

    pairs = members.mapInPandas(link, "a long, b long").distinct().toPandas().to_numpy()
    labels = np.arange(count)
    if len(pairs):
        join(labels, pairs.ravel(), np.arange(0, pairs.size, 2), np.full(len(pairs), 2))
    return int((labels == np.arange(count)).sum())


def absorb_two_way(df: DataFrame, entity: str, time: str, cols: list[str], tolerance: float = 1e-10,
                   max_rounds: int = 1000) -> tuple[DataFrame, int]:
    """Project entity and time effects out of ``cols``, also on unbalanced panels.

    Returns the stored rows without the effects, and the number of independent
    effects.  The time effects solve ``D'MD p = D'Mz``, with D the period of each
    row and M the removal of entity means.  The product on the left is computed on the rows in every
    round, so no matrix of periods by periods is built: the Spark driver holds
    one number per period and column.  Rounds end when the rest is below
    ``tolerance`` of what it was; if it never is, an error is raised.  Take the
    kind of group with fewer members as ``time``.
    """
    base, times = with_time_index(stage(df, "absorbed"), time)
    members = stage(base.groupBy(entity).agg(F.collect_list("_t").alias("periods")), "absorbed")
    found = demean(base, entity, cols).groupBy("_t").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"c{i}") for i, c in enumerate(cols)]).orderBy("_t").toPandas()
    size, rest = found[["n"]].to_numpy(float), found[[f"c{i}" for i in range(len(cols))]].to_numpy(float)
    effects, start = np.zeros_like(rest), (rest * rest / size).sum(axis=0)
    # A column that does not vary within entities leaves nothing but rounding errors, which never settle.
    squares = np.array(base.agg(*[F.sum(F.col(c) * F.col(c)) for c in cols]).first(), float)
    enough = np.maximum(tolerance ** 2 * start, ROUNDING ** 2 * squares)
    direction, length = rest / size, start
    for _ in range(max_rounds):
        if (length <= enough).all():
            break
        seen = _within_entities(members, direction)
        step = np.divide(length, (direction * seen).sum(axis=0), out=np.zeros_like(length), where=length > enough)
        effects, rest = effects + step * direction, rest - step * seen
        before, length = length, (rest * rest / size).sum(axis=0)
        direction = rest / size + np.divide(length, before, out=np.zeros_like(length), where=before > 0) * direction
    else:
        raise ArithmeticError(f"the effects of {entity} and {time} did not settle in {max_rounds} rounds")
    shifts = df.sparkSession.createDataFrame([(i, row.tolist()) for i, row in enumerate(effects)], "_t int, _shift array<double>")
    shifted = base.join(shifts, "_t").withColumns({c: F.col(c) - F.col("_shift")[i] for i, c in enumerate(cols)})
    purged = stage(demean(shifted, entity, cols).drop("_t", "_shift"), "absorbed")
    return purged, members.count() + len(times) - _linked_periods(members, len(times))


def period_products(df: DataFrame, entity: str, time: str, group: str, y: str) -> tuple[list, np.ndarray, np.ndarray, float, int, int]:
    """Cross-products of period indicators with each other and with ``y``, without entity means.

    The boolean ``group`` is constant within an entity.  Indicators are never
    written out: rows are counted by entity, period and group.  Returns the
    periods, the products for both values of ``group`` (false first), those with
    ``y``, that of ``y`` with itself, and the numbers of rows and entities.  Their size is that of the calendar.
    """
    indexed, times = with_time_index(stage(df.select(entity, time, group, y), "periods"), time)
    rows = indexed.groupBy(entity).agg(F.first(group).cast("int").alias("own"), F.collect_list(
        F.struct("_t", F.col(y).cast("double").alias("y"))).alias("rows"))
    rows = rows.select("own", F.col("rows._t").alias("periods"), F.col("rows.y").alias("y"))
    count = len(times)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last column of each group is that of y; one more entry each for y with itself, rows and entities.
        total, last = np.zeros((2, count, count + 1)), np.zeros(3)
        for batch in batches:
            for own, periods, values in zip(batch["own"], batch["periods"], batch["y"], strict=True):
                centred = values - values.mean()
                np.add.at(total[own], (periods, periods), 1.0)
                np.subtract.at(total[own], np.ix_(periods, periods), 1 / len(periods))
                np.add.at(total[own][:, count], periods, centred)
                last += centred @ centred, len(periods), 1
        both = np.r_[total.ravel(), last]
        used = both.nonzero()[0]
        yield pd.DataFrame({"place": used, "value": both[used]})

    found = rows.mapInPandas(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    both = np.zeros(2 * count * (count + 1) + 3)
    both[found["place"]] = found["value"]
    total = both[:-3].reshape(2, count, count + 1)
    return times, total[:, :, :count], total[:, :, count], float(both[-3]), int(both[-2]), int(both[-1])
