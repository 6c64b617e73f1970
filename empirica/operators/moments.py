"""Sums over wide designs, reduced per partition so that only summaries leave the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_vectors(df: DataFrame, measure: Callable[[Iterator[pd.DataFrame]], np.ndarray | None]) -> np.ndarray:
    """Add up the vectors that ``measure`` makes of the partitions of ``df``.

    The sum is taken on the cluster, entry by entry, so the Spark driver
    receives one vector however many partitions there are.  ``measure`` may return None for
    a partition without rows; without any vector the sum is empty.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = measure(batches)
        if vector is not None:
            yield pd.DataFrame({"i": np.arange(len(vector)), "v": vector})

    sums = df.mapInPandas(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(len(sums))
    total[sums["i"]] = sums["v"]
    return total


def standardized_moments(df: DataFrame, matrix: Callable[[pd.DataFrame], np.ndarray], p: int):
    """(mean, scale, mean of y, Z'Z / n, Z'y / n, n) for the z-scores Z of a design's ``p`` columns.

    ``matrix`` makes the design, with y as its last column, from a pandas
    batch.  A constant column has an infinite scale, so its z-scores are 0.
    One pass gives everything: columns are shifted by their values in some row,
    which keeps their products as small as their spread.
    """
    one = df.limit(1).toPandas()
    if one.empty:
        return np.zeros(p), np.full(p, np.inf), 0.0, np.zeros((p, p)), np.zeros(p), 0
    shift, upper = matrix(one)[0], np.triu_indices(p + 2)

    def products(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros((p + 2, p + 2))
        for batch in batches:
            if len(batch):
                rows = np.c_[np.ones(len(batch)), matrix(batch) - shift]
                total += rows.T @ rows
        return total[upper]

    total = np.zeros((p + 2, p + 2))
    total[upper] = sum_vectors(df, products)
    n, rest = int(total[0, 0]), total[0, 1:] / total[0, 0]
    covariance = total[1:, 1:] / n
    covariance = np.triu(covariance) + np.triu(covariance, 1).T - np.outer(rest, rest)
    mean, sd = shift + rest, np.sqrt(np.maximum(np.diag(covariance), 0))
    # What rounding leaves of a constant column grows with its distance from the shift.
    scale = np.where(sd > np.maximum(1e-12 * np.maximum(1.0, np.abs(mean)), 1e-7 * np.abs(rest)), sd, np.inf)[:p]
    return mean[:p], scale, float(mean[p]), covariance[:p, :p] / np.outer(scale, scale), covariance[:p, p] / scale, n
