"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import merge_labels, python_stage, read, store, whole_groups
from empirica.llm.components import connected_components
from empirica.session import ship_package

FAN = 16  # nodes below each node of the index
PAIRS = 1 << 20  # pairs of nodes compared at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    ASCII capitals are lowered.  A bit is set if more than half of the shingle
    hashes have it.  Fewer words than ``shingle`` form one shingle; no words
    give zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and spaces
    if not words:
        return 0
    joined = [b" ".join(x) for x in zip(*(words[i:] for i in range(shingle)), strict=False)] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in joined), "<u8", len(joined))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[first:first + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the Gray sequence, whose neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def near_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows whose codes differ in at most ``max_bits`` bits.

    The codes should be in Gray order, so that neighbours share most bits.  An
    upper node keeps the bits on which all codes below it agree, as a mask and a
    pattern.  Bits that differ between two nodes differ for all codes below
    them, so a pair of nodes with too many is dropped with everything below.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        pattern, mask = levels[-1]
        first = np.arange(0, len(pattern), FAN)
        every, some = np.bitwise_and.reduceat(pattern, first), np.bitwise_or.reduceat(pattern, first)
        shared = np.bitwise_and.reduceat(mask, first) & ~(every ^ some)
        levels.append((every & shared, shared))
    step = np.arange(FAN)
    # Pairs of nodes whose children wait to be compared; the first stands for the whole tree.
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, low, high = waiting.pop()
        pattern, mask = levels[level]
        low, high = (x.ravel() for x in np.broadcast_arrays(low[:, None, None] * FAN + step[:, None],
                                                            high[:, None, None] * FAN + step))
        real = (low <= high) & (high < len(pattern))
        low, high = low[real], high[real]
        near = np.bitwise_count((pattern[low] ^ pattern[high]) & mask[low] & mask[high]) <= max_bits
        low, high = low[near], high[near]
        if level == 0:
            yield low[low < high], high[low < high]
            continue
        for first in range(0, len(low), PAIRS // FAN ** 2):
            waiting.append((level - 1, low[first:first + PAIRS // FAN ** 2], high[first:first + PAIRS // FAN ** 2]))


def fingerprint_links(classes: DataFrame, max_bits: int, crowd: int = 50_000) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of each other.

    ``classes`` has distinct fingerprints ``fp`` with an ``id`` each; the links
    (``a``, ``b``) name ids.  They join the same groups as all near pairs would,
    but there is at most one per fingerprint and bucket.

    The 64 bits are cut into ``max_bits + 1`` bands.  Near fingerprints agree on
    at least one band, so each band's value is a bucket with an index of its own.
    A bucket with more than ``crowd`` fingerprints would be too much for one
    task: those fingerprints meet at the codes half way between them instead, of
    which each has a fixed number, and a code is near few fingerprints.
    """
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    bands = [F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fp", low).bitwiseAND(
        F.lit((1 << high - low) - 1 if high - low < 64 else -1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))]
    placed = classes.withColumn("place", F.explode(F.array(*bands)))
    crowded = store(placed.groupBy("place").count().where(F.col("count") > crowd).select("place"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "bucket"):
            frame = frame[frame["bucket"].duplicated(keep=False)]
            codes, ids = frame["fp"].to_numpy(np.int64).view(np.uint64), frame["id"].to_numpy()
            order = np.lexsort((gray_rank(codes), frame["bucket"].to_numpy()))
            codes, ids, labels = codes[order], ids[order], np.arange(len(order))
            for low, high in near_pairs(codes, max_bits):
                merge_labels(labels, low, high)
            linked = labels != np.arange(len(labels))
            yield pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    bucket = F.xxhash64("place.value", "place.band").alias("bucket")
    small = placed.join(crowded, "place", "left_anti").select(bucket, "fp", "id")
    links = python_stage(small.repartition("bucket").sortWithinPartitions("bucket"), search, "a long, b long")
    if crowded.isEmpty():
        return links
    half = (max_bits + 1) // 2
    flips = [sum(1 << bit for bit in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    signed = F.array(*[F.lit(x - (1 << 64) if x >> 63 else x).cast("long") for x in flips])
    busy = placed.join(crowded, "place", "left_semi").select("fp", "id").distinct()
    points = busy.select("id", "fp", F.explode(signed).alias("flip")).select(
        "id", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"),
        (F.bit_count("flip") <= max_bits // 2).alias("close"))
    centres = points.where("close").groupBy("point").agg(F.min("id").alias("b"))
    return links.union(points.join(centres, "point").where("id <> b").select(F.col("id").alias("a"), "b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint of every document and the smallest ``doc_id`` of its group.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over links.
    Equal fingerprints are handled as one, so copies cost nothing more.  Null and
    empty texts have fingerprint 0.  Repeated rows come back as often as they
    stand in ``docs``.  A row without an id belongs to the group of its
    fingerprint but never names one; with no other member, its group is null.
    Returns ``doc_id``, ``fp`` (as a signed number) and ``component_id``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            codes = np.array([fingerprint(text, shingle) for text in texts], np.uint64)
            yield pd.Series(codes.view(np.int64))

    prints = store(docs.select(F.col("doc_id").cast("long"), hashed("text").alias("fp")))
    classes = store(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id")))
    groups = connected_components(fingerprint_links(classes, max_bits))
    named = classes.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two bits."""
    found = near_duplicate_groups(read(spark, source_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
