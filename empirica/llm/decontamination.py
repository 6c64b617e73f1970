"""Search for benchmark items inside documents by MinHash sketches and exact containment."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import read, store

SKETCH_ROWS = 200_000  # sketch rows, of 16 bytes, that are broadcast at once


def shingles(words: str | Column, size: int) -> Column:
    """All runs of ``size`` consecutive words; fewer words are one run, none give none."""
    words = F.col(words) if isinstance(words, str) else words
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(places, lambda i: F.slice(words, i, size))).otherwise(
        F.array().cast("array<array<string>>"))


def with_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words``: lower-case runs of letters and digits, so punctuation cannot hide a copy."""
    cut = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return df.withColumn("words", F.array_remove(cut, ""))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) where a document holds at least ``threshold`` of an item's shingles.

    A short item inside a long document has next to no Jaccard similarity, so
    the search asks for containment.  Items are partitioned by size, and each
    sketch keeps the smallest shingle hashes of its item: so many, for the
    largest item of the partition, that no document can miss them all and still
    hold ``threshold`` of the shingles.  A document with any sketch hash is a
    candidate, which is then verified by exact shingle containment.

    ``items`` has ``item_id`` and ``text`` and may be large: its sketches are
    broadcast in blocks of bounded size, with one pass over ``docs`` each.
    Null and empty texts contain nothing and are found nowhere; an item shorter
    than a shingle is found only in documents that equal it.  Repeated rows of
    either table give one pair.  Rows without an id are left out.  Other columns
    are ignored.  The result also has ``containment``.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = with_words(items.select("item_id", "text").where("item_id is not null").distinct()).select(
        "item_id", F.array_distinct(shingles("words", shingle)).alias("shingles")).where(F.size("shingles") > 0)
    largest = F.pow(2, F.ceil(F.log2(F.size("shingles"))))  # of the item's size partition
    width = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    hashes = F.sort_array(F.transform("shingles", lambda x: F.xxhash64(x)))
    items = store(items.withColumn("sketch", F.slice(hashes, 1, width)))
    sketches = store(items.select("item_id", F.explode("sketch").alias("hash")))
    blocks = max(1, math.ceil(sketches.count() / SKETCH_ROWS))
    found = with_words(docs).select("doc_id", shingles("words", shingle).alias("shingles")).select(
        "doc_id", F.explode(F.transform("shingles", lambda x: F.xxhash64(x))).alias("hash"))
    in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    pairs = [found.join(F.broadcast(sketches.where(in_block == block)), "hash").select("doc_id", "item_id").distinct()
             for block in range(blocks)]
    candidates = store(reduce(DataFrame.union, pairs))
    near = candidates.join(items.select("item_id", "shingles"), "item_id")
    text = with_words(docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")).select(
        "doc_id", shingles("words", shingle).alias("own"))
    share = F.size(F.array_intersect("shingles", "own")) / F.size("shingles")
    return (text.join(near, "doc_id").select("doc_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= threshold).groupBy("doc_id", "item_id")
            .agg(F.max("containment").alias("containment")))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return contained_items(read(spark, source_dir, "documents", "doc_id", "text"),
                           read(spark, source_dir, "benchmark", "item_id", "text"))
