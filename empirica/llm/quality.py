"""Text quality scored by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import WORD, python_stage, read
from empirica.session import ship_package

FEATURES = ["log_words", "word_length", "upper", "digits", "symbols", "pipes", "non_ascii", "distinct_words",
            "top_word", "repeated_neighbours", "distinct_lines", "line_words", "marked_words", "sentence_ends"]


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text that do not depend on its language; an empty text gives zeros."""
    words = WORD.findall(text or "")
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    visible = max(codes[33:].sum(), 1)  # control characters alone have no shares
    upper, digits, plain = codes[65:91].sum(), codes[48:58].sum(), codes[[33, 39, 44, 46, 58, 59, 63]].sum()
    symbols = codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum() - plain
    used, lines = Counter(words), [line for line in text.split("\n") if line.strip()]
    ends = codes[[33, 46, 63]].sum()
    n = len(words)
    return [np.log1p(n), len(text) / n, upper / visible, digits / visible, symbols / visible, codes[124] / n,
            codes[128:].sum() / visible, len(used) / n ** 0.9, used.most_common(1)[0][1] / n,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines) if lines else 1.0,
            np.log1p(n / max(len(lines), 1)), (codes[33:48].sum() + codes[58:65].sum()) / n, ends / n]


@dataclass
class AdditiveModel:
    """A log-odds score that adds one looked-up value per feature and per chosen pair of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, values[:, i], "right") for i, edge in enumerate(self.edges)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(values)), -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """Values per bin of a tree with a few splits, from the gradients summed in each bin."""
    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-9, 0)
        for low, high in zip(cuts, cuts[1:], strict=False):
            g, w = gradient[low:high].cumsum(), weight[low:high].cumsum()
            gain = g * _leaf(g, w) + (g[-1] - g) * _leaf(g[-1] - g, w[-1] - w) - g[-1] * _leaf(g[-1], w[-1])
            if len(gain) > 1 and gain[:-1].max() > best[0]:
                best = (gain[:-1].max(), low + int(gain[:-1].argmax()) + 1)
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    values = np.empty(len(gradient))
    for low, high in zip(cuts, cuts[1:], strict=False):
        values[low:high] = _leaf(gradient[low:high].sum(), weight[low:high].sum())
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each of two features once."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    quarters = [lambda x: x[1:-1, 1:-1], lambda x: x[1:-1, -1:] - x[1:-1, 1:-1],
                lambda x: x[-1:, 1:-1] - x[1:-1, 1:-1],
                lambda x: x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]]
    leaves = [_leaf(part(g), part(w)) for part in quarters]
    gain = sum(part(g) * leaf for part, leaf in zip(quarters, leaves, strict=True))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = np.empty_like(gradient)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:] = leaves[0][i, j], leaves[1][i, j]
    values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaves[2][i, j], leaves[3][i, j]
    return float(gain[i, j]), values


def fit_additive_model(values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.2,
                       n_pairs: int = 6, max_bins: int = 32) -> AdditiveModel:
    """Boost shallow trees over one feature after the other, then over the most useful pairs.

    Every tree adds to the lookup table of its feature, so a score can be read
    as a sum.  Without rows of both labels, every text scores as the rows do.
    """
    inner = np.linspace(0, 1, max_bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(column, inner)) for column in values.T] if len(values)
                          else [np.zeros(0)] * len(FEATURES))
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(edge) + 1) for edge in model.edges]
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(values), np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gradient, weight = slopes()
            step = rate * _shallow_tree(*(np.bincount(bins[:, i], x, len(table)) for x in (gradient, weight)))
            table += step
            total += step[bins[:, i]]

    def summed(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        place = bins[:, i] * shape[1] + bins[:, j]
        return [np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in slopes()]

    gains = {pair: _quadrants(*summed(*pair))[0] for pair in combinations(range(values.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * _quadrants(*summed(i, j))[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = np.array([text_features(text) for text in batch["text"]], float).reshape(-1, len(FEATURES))
        yield pd.DataFrame({"quality": batch["quality"].to_numpy(float), "values": list(values)})


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, those with the smallest id hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels and
    labels without a document are left out.  The bound keeps the sample small
    enough to fit in one place; scoring covers every document.
    """
    chosen = (labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = python_stage(sample, _measure, "quality double, values array<double>").toPandas()
    values = np.array(rows["values"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort([*values.T, rows["quality"]])  # the fit does not depend on the order of tasks
    return fit_additive_model(values[order], rows["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the chance that a text is good, to every column of ``docs``.

    The score comes from ``text`` alone.  Null and empty texts get the score of
    a text without words.  Repeated rows and rows with null ids keep their own
    scores.  A column of ``docs`` that is called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few small tables
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_features(text) for text in texts], float).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(values))

    return docs.withColumn("score", score("text"))


def quality_model(spark: SparkSession, source_dir: str, docs: DataFrame) -> AdditiveModel:
    """The model learned from two thirds of the labelled documents."""
    labels = read(spark, source_dir, "labels", "doc_id", "quality")
    return learn_quality(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, with a third of the labels held out."""
    docs = read(spark, source_dir, "documents", "doc_id", "text")
    scored = score_quality(docs, quality_model(spark, source_dir, docs))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
