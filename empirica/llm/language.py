"""Language identification with Bloom filters whose slots are language bitmasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.llm.common import mix, python_stage, read
from empirica.session import ship_package

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
# Characters of a text that are looked up at once; the parts of a longer text overlap.
PART = 200_000


def letters_only(text: str | None) -> str:
    """Lower-case words between single spaces; empty when there is no letter."""
    text = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {text} " if any(map(str.isalpha, text)) else ""  # fractions and the like are no letters


def gram_hashes(text: str, sizes: tuple[int, ...]) -> np.ndarray:
    """Hashes of all character n-grams of ``text`` of the given sizes."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for size in sizes:
        total = np.full(max(len(codes) - size + 1, 0), size, np.uint64)
        for i in range(size):
            total = (total << np.uint64(21)) * np.uint64(0x2545F491) + codes[i:i + len(total)]
        found.append(mix(total))
    return np.concatenate(found)


@dataclass
class LanguageFilter:
    """Bloom filters of all languages in one table of bitmasks.

    Slot ``s`` of ``slots`` holds one bit for each language whose filter has
    bit ``s`` set.  The conjunction of an n-gram's slots is thus the set of
    languages that contain it.
    """

    languages: list[str]
    slots: np.ndarray  # slots x bytes, 8 languages a byte
    probes: int
    sizes: tuple[int, ...]

    @classmethod
    def build(cls, grams: pd.DataFrame, sizes: tuple[int, ...], slots: int = 1 << 20, probes: int = 3) -> LanguageFilter:
        """``grams`` has a row for each language (``lang``) and n-gram hash (``gram``) in it."""
        languages = sorted(grams["lang"].unique())
        table = np.zeros((slots, (len(languages) + 7) // 8), np.uint8)
        made = cls(languages, table, probes, sizes)
        for i, name in enumerate(languages):
            hashes = grams.loc[grams["lang"] == name, "gram"].to_numpy(np.int64).view(np.uint64)
            for place in made.places(hashes):
                table[place, i // 8] |= np.uint8(1 << i % 8)
        return made

    def places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
        for i in range(self.probes):
            yield ((low + np.uint64(i) * high) % np.uint64(len(self.slots))).astype(np.int64)

    def false_rates(self) -> np.ndarray:
        """Chance, per language, that an n-gram which it lacks seems to be in it."""
        filled = np.unpackbits(self.slots, axis=1, bitorder="little")[:, :len(self.languages)].mean(axis=0)
        return filled ** self.probes

    def counts(self, text: str) -> tuple[np.ndarray, int]:
        """N-grams of ``text`` that each language contains, and n-grams in all."""
        hits, total, bits = np.zeros(8 * self.slots.shape[1]), 0, np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for first in range(0, len(text), PART):
            hashes = gram_hashes(text[first:first + PART + max(self.sizes) - 1], self.sizes)
            total += len(hashes)
            for column in range(self.slots.shape[1]):
                masks = np.full(len(hashes), 255, np.uint8)
                for place in self.places(hashes):
                    masks &= self.slots[place, column]
                hits[8 * column:8 * column + 8] += np.bincount(masks, minlength=256) @ bits
        return hits[:len(self.languages)], total

    def predict(self, text: str | None, rates: np.ndarray) -> tuple[str, float]:
        """Language and its share of all languages' corrected counts."""
        text = letters_only(text)
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        hits, total = self.counts(text)
        true = np.maximum(hits - total * rates, 0) / np.maximum(1 - rates, 1e-9)
        best = int(true.argmax())
        return self.languages[best], float(true[best] / true.sum()) if true.sum() else 0.0


def learn_languages(labelled: DataFrame, sizes: tuple[int, ...] = (3, 4), docs_per_language: int = 1500,
                    grams_per_language: int = 40_000, min_docs: int = 3) -> LanguageFilter:
    """Learn which n-grams each language contains.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows that lack a text or
    a language teach nothing.  The sample is bounded: about
    ``docs_per_language`` documents of each language, chosen by a hash of their
    id, and from them the ``grams_per_language`` n-grams found in most
    documents, at least ``min_docs``.  A language with few documents keeps
    those that it has.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    shares = {row["lang"]: docs_per_language / row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not shares:
        return LanguageFilter([], np.zeros((1, 1), np.uint8), 1, sizes)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                for lang, texts in batch.iloc[first:first + 200].groupby("lang")["text"]:
                    found = [np.unique(gram_hashes(letters_only(text), sizes)) for text in texts]
                    gram, docs = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "docs": docs})

    counts = python_stage(sample, grams, "lang string, gram long, docs long").groupBy("lang", "gram").agg(
        F.sum("docs").alias("docs"))
    enough = F.least(F.lit(min_docs), F.col("most"))  # a single document must still teach its language
    by_use = Window.partitionBy("lang").orderBy(F.desc("docs"), "gram")
    kept = (counts.withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= grams_per_language)
            .withColumn("most", F.max("docs").over(Window.partitionBy("lang"))).where(F.col("docs") >= enough))
    return LanguageFilter.build(kept.select("lang", "gram").toPandas(), sizes)


def identify_languages(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0.  Equal
    counts go to the language first in the alphabet.  Repeated rows and null
    ids are kept, and columns of ``docs`` with the two names are replaced.
    """
    filters = docs.sparkSession.sparkContext.broadcast(learned)  # bounded by slots and languages
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rates = filters.value.false_rates()
        for texts in batches:
            found = [filters.value.predict(text, rates) for text in texts]
            yield pd.DataFrame({"lang_pred": [x[0] for x in found], "score": np.array([x[1] for x in found], float)})

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, source_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learned = learn_languages(docs.where(~held_out))
    return identify_languages(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
