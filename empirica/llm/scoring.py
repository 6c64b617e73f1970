"""Log-probabilities of whole texts by a log-bilinear neural language model.

Words fall into a fixed number of classes: the most frequent words have one each,
all others share classes by their last letters.  The neural part predicts the
class of a word from those of the two before; counts over the whole corpus, of
every word that occurs in it, give the word within its class.  Both parts are
normalised, so the probabilities of all continuations add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log10

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import CHUNK_WORDS, pack, python_stage, read, store, unpack
from empirica.session import ship_package

CLASSES = 128
ENDINGS = 64  # classes shared by words with equal last letters; the first class is the end of a text
END = b"\n"  # no word holds white space
CHUNKS = ("chunk long, doc_id array<long>, learn binary, lengths binary, tokens binary, keys array<long>, "
          "counts array<long>, endings array<int>")


class Vocabulary(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _number_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of words, in chunks of about a million that share a vocabulary."""
    chunk = TaskContext.get().partitionId() << 32

    def gathered() -> pd.DataFrame:
        tokens, lengths, known = np.concatenate(parts), np.array([len(x) for x in parts], np.int64), np.array(learn)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
        endings = np.fromiter((xxhash.xxh32_intdigest(word.decode("utf-8", "replace")[-2:]) % ENDINGS for word in words),
                              np.int32, len(words))
        counts = np.bincount(tokens[np.repeat(known, lengths)], minlength=len(words))
        return pd.DataFrame([(chunk, names, known.tobytes(), lengths.tobytes(), pack(tokens), keys, counts, endings)],
                            columns=["chunk", "doc_id", "learn", "lengths", "tokens", "keys", "counts", "endings"])

    words, names, learn, parts, size = Vocabulary(), [], [], [], 0
    for batch in batches:
        for name, own, text in zip(batch["doc_id"], batch["learn"], batch["text"], strict=True):
            # Lowering bytes changes ASCII letters only, and bytes are split at ASCII white space only.
            found = (text or "").encode("utf-8", "surrogatepass").lower().split() + [END]
            parts.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            names.append(None if pd.isna(name) else int(name))
            learn.append(bool(own))
            size += len(found)
            if size >= CHUNK_WORDS:
                yield gathered()
                words, names, learn, parts, size, chunk = Vocabulary(), [], [], [], 0, chunk + 1
    if parts:
        yield gathered()


@dataclass
class Classes:
    """Class of each word: its own for the most frequent ones, else that of its last letters."""

    frequent: np.ndarray  # sorted hashes
    own: np.ndarray

    def of(self, keys: np.ndarray, endings: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.frequent, keys), max(len(self.frequent) - 1, 0))
        known = self.frequent[place] == keys if len(self.frequent) else np.zeros(len(keys), bool)
        return np.where(known, self.own[place] if len(self.own) else 0, CLASSES - ENDINGS + endings)


def contexts(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The two classes before each token, as one number; texts begin as if after two ends."""
    one, two = np.r_[0, classes[:-1]], np.r_[0, 0, classes[:-2]][:len(classes)]
    two[lengths.cumsum() - lengths] = 0  # an end stands before each text, but not twice
    return two * CLASSES + one


@dataclass
class LogBilinearModel:
    """Word classes predicted from the sum of two context vectors."""

    before: np.ndarray  # a vector for each class, one and two places back
    after: np.ndarray
    bias: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """Normalised log10 probability of every class after every context, by one batch of matrix products."""
        seen = (self.before[1][:, None] + self.before[0][None]).reshape(-1, self.after.shape[1])
        logits = seen @ self.after.T + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return (logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)


def fit_model(counts: np.ndarray, size: int = 32, steps: int = 250, noise: float = 20.0, rate: float = 0.05) -> LogBilinearModel:
    """Train by noise-contrastive estimation on the ``counts`` of classes (columns) after contexts (rows).

    Each observed class is told apart from ``noise`` times as many drawn from the
    overall distribution.  With few classes the drawn ones need no sampling:
    their expected number enters the gradient.
    """
    random = np.random.default_rng(3)
    k = counts.shape[1]
    rows = counts.sum(axis=1).nonzero()[0]
    total = max(counts.sum(), 1)
    overall = (counts.sum(axis=0) + 1) / (counts.sum() + k)
    parts = [random.normal(0, 0.1, (k, size)), random.normal(0, 0.1, (k, size)), random.normal(0, 0.1, (k, size)), np.log(overall)]
    seen = (counts[rows] / total).astype(np.float32)
    drawn = (noise * seen.sum(axis=1, keepdims=True) * overall).astype(np.float32)
    log_drawn = np.log(noise * overall)
    older, newer = rows // k, rows % k
    groups = [np.eye(k, dtype=np.float32)[place] for place in (newer, older)]
    first, second = [np.zeros_like(x) for x in parts], [np.zeros_like(x) for x in parts]
    for step in range(1, steps + 1 if len(rows) else 0):
        one, two, after, bias = parts
        context = (one[newer] + two[older]).astype(np.float32)
        chance = 1 / (1 + np.exp(np.clip(log_drawn - context @ after.T - bias, -30, 30)))
        slope = (seen - chance * (seen + drawn)).astype(np.float32)
        back = slope @ after.astype(np.float32)
        slopes = [groups[0].T @ back, groups[1].T @ back, slope.T @ context, slope.sum(axis=0)]
        for i, x in enumerate(slopes):  # steps scaled by running moments of the slopes
            first[i] = 0.9 * first[i] + 0.1 * x
            second[i] = 0.99 * second[i] + 0.01 * x * x
            parts[i] = parts[i] + (rate * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9 ** step))
                                   / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9))
    return LogBilinearModel(np.stack(parts[:2]), parts[2], parts[3])


def count_contexts(chunks: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each two others in the texts to learn from.

    Tasks add up their own chunks, then one row per task and class is summed as a stream.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for row in batch.itertuples():
                lengths, tokens = np.frombuffer(row.lengths, np.int64), unpack(row.tokens, np.int32)
                found = classes.of(np.asarray(row.keys), np.asarray(row.endings))[tokens]
                used = np.repeat(np.frombuffer(row.learn, bool), lengths)
                total += np.bincount((contexts(found, lengths) * CLASSES + found)[used], minlength=len(total))
        rows = total.reshape(CLASSES, -1)
        yield pd.DataFrame({"class": np.arange(CLASSES), "counts": [pack(x) for x in rows]})[rows.any(axis=1)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for name, counts in zip(batch["class"], batch["counts"], strict=True):
                total[name] = total.get(name, 0) + unpack(counts, np.int64)
        yield pd.DataFrame({"class": [*total], "counts": [pack(x) for x in total.values()]})

    schema, result = "class int, counts binary", np.zeros((CLASSES, CLASSES ** 2), np.int64)
    found = python_stage(chunks.select("learn", "lengths", "tokens", "keys", "endings"), count, schema)
    for row in python_stage(found.repartition("class"), add, schema).collect():
        result[row["class"]] = unpack(row["counts"], np.int64)
    return result.reshape(CLASSES ** 2, CLASSES)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text, by a model of the texts for which ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``; of other columns, only those in ``learn``
    are used.  Words are runs without ASCII white space, with A-Z lowered, and
    every text has an end, which counts as a token.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in the texts learned from),
    ``train_tokens`` (all tokens of those), ``base_score`` (by word frequency
    alone, with one added to each count) and ``score`` (by the model).

    A null text is empty and has only its end.  Repeated rows and rows without an
    id are scored and learned from like others.  Without any text to learn from, all classes are equally
    likely.  Words are counted by 64-bit hashes of their letters.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = store(python_stage(given, _number_words, CHUNKS))
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("keys", "counts", "endings")).alias("place", "word")).select(
        "chunk", "place", "word.*")
    counts = store(words.where("counts > 0").groupBy(F.col("keys").alias("key")).agg(
        F.sum("counts").alias("count"), F.min("endings").alias("ending")))
    end = np.uint64(xxhash.xxh3_64_intdigest(END)).view(np.int64)
    top = [row.key for row in counts.where(F.col("key") != int(end)).orderBy(F.desc("count"), "key")
           .limit(CLASSES - ENDINGS - 1).collect()]
    frequent = np.array([int(end), *top], np.int64)
    order = np.argsort(frequent)
    classes = Classes(frequent[order], order)
    groups = counts.groupBy("ending", F.col("key").isin(frequent.tolist()).alias("own")).agg(
        F.sum("count").alias("tokens"), F.count("*").alias("types")).collect()
    train_tokens = sum(row.tokens for row in groups)
    base = log10(train_tokens + sum(row.types for row in groups) + 1)
    # Words of a shared class, and one that was never seen, divide its probability by their counts plus one.
    shared = np.zeros(CLASSES)
    shared[CLASSES - ENDINGS:] = 1
    for row in groups:
        if not row.own:
            shared[CLASSES - ENDINGS + row.ending] += row.tokens + row.types
    shared_log = np.log10(np.maximum(shared, 1))
    model = docs.sparkSession.sparkContext.broadcast(fit_model(count_contexts(chunks, classes)))

    def score(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        lengths, tokens = np.frombuffer(row["lengths"], np.int64), unpack(row["tokens"], np.int32)
        known = np.zeros(len(row["endings"]))
        known[found["place"]] = found["count"]
        groups = CLASSES - ENDINGS + np.asarray(row["endings"])
        place = np.asarray(row["frequent"])
        groups[place[place > 0] - 1] = classes.own[place > 0]
        seen = np.log10(known + 1)
        within = np.where(groups < CLASSES - ENDINGS, 0.0, seen - shared_log[groups])
        following = groups[tokens]
        chance = model.value.table[contexts(following, lengths), following] + within[tokens]
        starts = lengths.cumsum() - lengths
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_id"]), "Int64"), "n_tokens": lengths,
            "n_known": np.add.reduceat(known[tokens] > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(seen[tokens] - base, starts), "score": np.add.reduceat(chance, starts)})

    answers = words.join(counts, F.col("keys") == F.col("key")).select(F.col("chunk").alias("asked"), "place", "count")
    # Only the places of frequent words travel with the texts, not the hashes of all words.
    own = F.transform(F.array(*map(F.lit, classes.frequent.tolist())), lambda key: F.array_position("keys", key))
    texts = chunks.select("chunk", "doc_id", "lengths", "tokens", "endings", own.alias("frequent"))
    return (texts.groupBy("chunk").cogroup(answers.groupBy("asked"))
            .applyInPandas(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(train_tokens).cast("long")))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents, with a seventh of them held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read(spark, source_dir, "documents", "doc_id", "text"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
