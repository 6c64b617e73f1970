"""Whitening of embedding vectors with an exact covariance.

Vectors are cut into whole steps, so that sums of squares are exact whatever the
order of the tasks.  The variance of a sum of two dimensions holds their
covariance: ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``.  Squares of centred
values are therefore summed for every dimension and every pair of dimensions,
and differences of these variances fill the covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import python_stage, read, store

ROWS = 4096  # vectors handled at once
SAFE = 1 << 24  # squares of sums of two such numbers add up in 64 bits over ROWS rows
PART = 10 ** 18
LARGEST = (1 << 63) - 1


@dataclass
class Whitening:
    """Exact sums of the fitted vectors, and the directions that whiten them."""

    count: int
    sums: list[int]
    directions: np.ndarray  # one column per component, already divided by its deviation
    explained: np.ndarray

    @property
    def centre(self) -> list[int]:
        """The whole number next to each mean."""
        return [(2 * total + self.count) // (2 * self.count) for total in self.sums]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Differences from the mean in double precision."""
        centre = self.centre
        rest = [(total - self.count * near) / self.count for total, near in zip(self.sums, centre, strict=True)]
        return (rows - whole(centre)).astype(float) - np.array(rest)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of (count * x - sum) squared; null beyond the range of a long."""
        centre = self.centre
        near = rows - whole(centre)
        rest = whole([total - self.count * middle for total, middle in zip(self.sums, centre, strict=True)])
        reach = (int(np.abs(near).max(initial=0)) + 1) * self.count
        if reach * reach * rows.shape[1] > LARGEST:
            near = near.astype(object)
        steps = near * self.count - rest
        return [int(x) if x <= LARGEST else None for x in (steps * steps).sum(axis=1)]


def whole(values: list[int]) -> np.ndarray:
    """Whole numbers of 64 bits, or of any size where these do not suffice."""
    return np.array(values, np.int64 if max(map(abs, values), default=0) < 1 << 40 else object)


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    lengths = vectors.map(len).to_numpy(np.int64)
    rows = np.zeros((len(vectors), width), np.int64)
    if lengths.sum():
        rows[np.arange(width) < lengths[:, None]] = np.concatenate(vectors.to_numpy())
    return rows if ((-1 << 40 < rows) & (rows < 1 << 40)).all() else rows.astype(object)


def parts(batches: Iterator[pd.DataFrame], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            yield stacked(batch["x"].iloc[first:first + ROWS], width)


def summed(fitted: DataFrame, measure, width: int) -> dict[tuple[int, int], int]:
    """Add up exact whole numbers that ``measure`` finds in the vectors, by their two indices."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for rows in parts(batches, width):
            for i, values in measure(rows):
                total[i] = total.get(i, 0) + values.astype(object)
        for i, values in total.items():
            high, low = zip(*(divmod(int(x), PART) for x in values), strict=True)
            yield pd.DataFrame({"i": i, "j": np.arange(len(values)), "high": map(Decimal, high), "low": map(Decimal, low)})

    # Squares of the largest numbers have more digits than a decimal, so they are added in two parts.
    found = python_stage(fitted, add, "i int, j int, high decimal(38, 0), low decimal(38, 0)").groupBy("i", "j")
    return {(x.i, x.j): int(x.high) * PART + int(x.low)
            for x in found.agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()}


def fit_whitening(fitted: DataFrame, components: int = 16) -> Whitening | None:
    """Exact covariance of the whole-number vectors ``x`` and its leading eigenvectors.

    Only sums reach the Spark driver, one for each pair of dimensions.
    Directions in which the vectors do not differ are left out; ``None`` without vectors.
    """
    count, width = fitted.agg(F.count("*"), F.max(F.size("x"))).first()
    if not count:
        return None
    sums = summed(fitted, lambda rows: [(0, rows.sum(axis=0))], width)
    fit = Whitening(count, [sums[0, j] for j in range(width)], np.zeros((width, 0)), np.zeros(0))
    centre = whole(fit.centre)

    def squares(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        near = rows - centre
        if np.abs(near).max(initial=0) >= SAFE:
            near = near.astype(object)
        yield 0, (near * near).sum(axis=0)
        for i in range(1, width):  # dimensions that lie i apart
            pair = near[:, :-i] + near[:, i:]
            yield i, (pair * pair).sum(axis=0)

    found = summed(fitted, squares, width)
    rest = [total - count * middle for total, middle in zip(fit.sums, fit.centre, strict=True)]
    # Sums of squares around the whole-number centre become those around the mean itself, times count squared.
    own = [count * found[0, j] - rest[j] ** 2 for j in range(width)]
    covariance = np.diag([x / count ** 2 for x in own]) if width else np.zeros((0, 0))
    for i in range(1, width):
        for j in range(width - i):
            both = count * found[i, j] - (rest[j] + rest[i + j]) ** 2
            covariance[j, i + j] = covariance[i + j, j] = (both - own[j] - own[i + j]) / (2 * count ** 2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values.max(initial=0), 0) * width * 1e-15
    fit.directions = vectors[:, real] / np.sqrt(values[real])
    fit.explained = values[real] / np.trace(covariance)
    return fit


def identity_error(fitted: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, measured on all of them."""
    k, width = fit.directions.shape[1], len(fit.sums)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k + 1))
        for rows in parts(batches, width):
            found = fit.centred(rows) @ fit.directions
            total += found.T @ np.c_[found, np.ones(len(found))]
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    total = np.zeros(k * (k + 1))
    rows = python_stage(fitted, multiply, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    for place, value in rows.collect():
        total[place] = value / fit.count
    total = total.reshape(k, k + 1)
    return float(np.abs(total[:, :k] - np.outer(total[:, k], total[:, k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64) -> DataFrame:
    """Project every vector on the leading components of all distinct vectors, with unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Entries are rounded down to multiples of ``1 / steps``, and covariances are
    taken over the distinct results.  Returns one row per vector and component:
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum over dimensions of ``(n * x - sum of x) ** 2`` in steps;
    null beyond the range of a long), ``whitened``, ``explained`` (share of all
    variance) and ``identity_error`` of the whole fit.

    Vectors that are null or hold null or non-finite entries are left out.
    Shorter vectors are filled up with zeros.  Repeated rows and rows without an id
    keep their own results.  Directions without variance are no components, so a
    table of equal vectors gives no rows.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    given = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c.cast("double") * steps)).alias("x"))
    fitted = store(given.select("x").distinct())
    fit = fit_whitening(fitted, components)
    error = identity_error(fitted, fit) if fit else 0.0

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch) if fit else 0, ROWS):
                part = batch.iloc[first:first + ROWS]
                rows = stacked(part["x"], len(fit.sums))
                yield pd.DataFrame({"vec_id": part["vec_id"].astype("Int64"),
                                    "deviation": pd.array(fit.deviations(rows), "Int64"),
                                    "found": list(fit.centred(rows) @ fit.directions)})

    shares = F.array(*[F.lit(float(x)) for x in fit.explained]) if fit and len(fit.explained) else F.array(F.lit(0.0))
    return (python_stage(given, project, "vec_id long, deviation long, found array<double>")
            .select("vec_id", "deviation", F.posexplode("found").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components."""
    return whiten(read(spark, source_dir, "embeddings", "vec_id", "embedding"))
