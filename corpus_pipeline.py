"""Preparation of a document corpus for language-model training, stage by stage.

Every stage takes the documents that the one before kept, and its decisions take
effect: what a stage rejects or cuts out does not reach the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import read, store
from empirica.llm.decontamination import contained_items
from empirica.llm.factoring import remove_copied_text
from empirica.llm.packing import pack_documents
from empirica.llm.quality import quality_model, score_quality
from empirica.llm.simhash import near_duplicate_groups


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below one half."""
    return score_quality(docs, quality_model(spark, sf_dir, docs)).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group (three words, two bits)."""
    groups = near_duplicate_groups(docs, shingle=3, max_bits=2)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; drop documents of which nothing stays."""
    cut = remove_copied_text(docs).where("n_removed < n_words or n_removed = 0")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold at least 0.8 of the five-word shingles of a benchmark item."""
    leaks = contained_items(docs, read(spark, sf_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into sequences of power-of-two lengths."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each of them returns."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
