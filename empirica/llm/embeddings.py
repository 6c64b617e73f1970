"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import merge_labels, mix, python_stage, read, store, whole_groups
from empirica.llm.components import connected_components
from empirica.session import ship_package

PAIRS = 1 << 17  # pairs of vectors compared at once


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Normalised rows in double precision; shorter vectors are filled up with zeros."""
    lengths = vectors.map(len).to_numpy(np.int64)
    rows = np.zeros((len(vectors), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.concatenate(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge numbers would vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(rows: np.ndarray, lengths: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """One bucket per vector and table: random projections, shifted and cut into steps of ``width``."""
    random = np.random.default_rng(20)
    shifts = random.uniform(0, width, tables * projections)
    lines = random.standard_normal((rows.shape[1], tables * projections))
    steps = np.floor((rows @ lines + shifts) / width).astype(np.int64).view(np.uint64)
    keys = lengths.astype(np.uint64)[:, None] + (np.arange(tables, dtype=np.uint64) << np.uint64(32))
    for i in range(projections):
        keys = mix(keys * np.uint64(31) + steps[:, i::projections])
    return keys


def bucket_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal keys; the keys are sorted."""
    rows, apart = np.arange(len(keys)), 1
    while len(rows):
        rows = rows[rows + apart < len(keys)]
        rows = rows[keys[rows] == keys[rows + apart]]
        for first in range(0, len(rows), PAIRS):
            yield rows[first:first + PAIRS], rows[first:first + PAIRS] + apart
        apart += 1


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = 40, projections: int = 14,
                           width: float = 2.0, crowd: int = 20_000) -> DataFrame:
    """Links of every vector to others with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns for each row ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is its own).

    Candidates are vectors that share a bucket in any of the ``tables``; their
    cosine is then computed exactly.  With the given numbers, a pair at cosine
    0.95 is found with a chance of 0.998, closer pairs almost surely.  A pair that
    meets in several tables counts once.  Equal vectors are handled as one, and
    links are counted where they are found, so no list of pairs is ever written.

    A bucket with more than ``crowd`` different vectors is cut into parts, and
    every two parts meet in a cell of their own.  A cell holds about twice
    ``crowd`` vectors however large the bucket is, and all its pairs are still
    compared: exact link counts need them.

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, and vectors of different lengths never link.  Equal rows are
    different vectors that link; rows without an id count as links of others and
    have no group of their own.
    """
    whole = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                       F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    given = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(whole, F.lit(False)).alias("whole"))
    # Equal vectors, whatever their number, are one row from here on.
    distinct = given.where("whole").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))

    @F.pandas_udf("array<long>")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            lengths = found.map(len).to_numpy(np.int64)
            yield pd.Series([*bucket_keys(unit_vectors(found), lengths, tables, projections, width).view(np.int64)],
                            dtype=object)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "cell", 10_000):
            frame = frame[frame["cell"].duplicated(keep=False)].reset_index(drop=True)
            if frame.empty:
                continue
            rows, table, n = unit_vectors(frame["embedding"]), frame["table"].to_numpy(), frame["n"].to_numpy()
            keys = np.stack(frame["buckets"])
            links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
            own, other = frame["own"].to_numpy(), frame["other"].to_numpy()
            for low, high in bucket_pairs(frame["cell"].to_numpy()):
                due = (own[low] != own[high]) | (own[low] == other[low])  # pairs within a part meet in its own cell
                low, high = low[due], high[due]
                near = np.einsum("ij,ij->i", rows[low], rows[high]) >= threshold
                low, high = low[near], high[near]
                # A pair belongs to the first table in which it meets.
                low, high = (x[(keys[low] == keys[high]).argmax(axis=1) == table[low]] for x in (low, high))
                links += np.bincount(low, n[high], len(rows)).astype(np.int64)
                links += np.bincount(high, n[low], len(rows)).astype(np.int64)
                merge_labels(labels, low, high)
            found = links > 0
            row = frame["row"].to_numpy()
            yield pd.DataFrame({"row": row[found], "near": row[labels[found]], "links": links[found]})

    ship_package(vectors.sparkSession)
    classes = store(distinct.withColumns({"row": F.monotonically_increasing_id(), "buckets": buckets("embedding")}))
    # Only vectors that share a bucket travel to be compared; until then, a place is three numbers.
    places = classes.select("row", F.posexplode("buckets").alias("table", "bucket"))
    shared = places.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / crowd).alias("parts"))
    cells = (places.join(shared, "bucket").withColumn("own", F.pmod(F.xxhash64("row"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("row", "table", "own", "other",
                     F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
             .join(classes.select("row", "n", "embedding", "buckets"), "row"))
    found = store(python_stage(cells.repartition("cell").sortWithinPartitions("cell"), compare,
                               "row long, near long, links long"))
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("near").alias("b")))
    counted = found.groupBy("row").agg(F.sum("links").alias("links"))
    joined = (classes.join(groups, F.col("row") == groups["id"], "left").drop(groups["id"])
              .withColumn("group", F.coalesce("component", "row")).join(counted, "row", "left"))
    names = joined.groupBy("group").agg(F.min("id").alias("component_id"))
    told = joined.join(names, "group").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    lone = F.col("component_id").isNull()
    return (given.withColumn("key", F.when(F.col("whole"), F.col("embedding")))
            .join(told, F.col("key") == told["embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(lone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read(spark, source_dir, "embeddings", "vec_id", "embedding"))
