"""Chat turns recovered from plain transcripts with a hidden Markov model."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empirica.llm.common import python_stage
from empirica.session import ship_package

# A speaker marker: one or two words before a colon, perhaps behind signs as in "### User:".
MARKER = re.compile(r"^[^\w\n]{0,6}(\w+(?: \w+)?)[^\w\n:]{0,4}:[ \t]*")
NO_MARKER = ""
MARKERS = 1000  # marker words that are told apart
LINES = 100_000  # lines decoded at once; only a single longer transcript exceeds it
TURNS = "array<struct<role: string, content: string>>"


def line_features(lines: list[str]) -> Iterator[tuple[str, str]]:
    """For every line: its speaker marker, then its shape (blank line before, question, length)."""
    blank = False
    for line in lines:
        found = MARKER.match(line)
        words = len(line.split())
        yield (found[1].lower() if found else NO_MARKER,
               f"{int(blank)}{int(line.rstrip().endswith('?'))}{min(words.bit_length(), 7)}")
        blank = not words


@dataclass
class RoleModel:
    """Log-probabilities of a hidden Markov model whose states are the first and later lines of each role.

    ``markers`` and ``shapes`` name the rows of the two tables; the last row is for all other values.
    """

    roles: list[str]
    start: np.ndarray
    steps: np.ndarray
    markers: dict[str, int]
    shapes: dict[str, int]
    marker_table: np.ndarray
    shape_table: np.ndarray

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> RoleModel:
        """``counts`` has ``kind`` (step, marker or shape), ``state``, ``value`` and ``n``; each count gets 0.5 more."""
        roles = sorted({x[1:] for x in counts["state"]} - {""})
        states = [f"{part}{role}" for role in roles for part in "BI"]
        place = {name: i for i, name in enumerate(states)}

        def table(kind: str, values: list[str]) -> np.ndarray:
            found, column = np.full((len(states), len(values)), 0.5), {x: i for i, x in enumerate(values)}
            own = counts[(counts["kind"] == kind) & counts["state"].isin(place)]
            for state, value, n in zip(own["state"], own["value"], own["n"], strict=True):
                found[place[state], column.get(value, -1)] += n
            return np.log(found / found.sum(axis=1, keepdims=True))

        marked = counts[counts["kind"] == "marker"].groupby("value")["n"].sum().sort_index()
        markers = [*marked.sort_values(ascending=False, kind="stable").index[:MARKERS], None]
        shapes = [*sorted(counts.loc[counts["kind"] == "shape", "value"].unique()), None]
        marker, shape = table("marker", markers), table("shape", shapes)
        steps = table("step", states) if states else np.zeros((0, 0))
        first = counts[(counts["kind"] == "step") & (counts["state"] == "")].set_index("value")["n"]
        start = np.array([first.get(x, 0) + 0.5 for x in states if x[0] == "B"], float)
        for i, a in enumerate(states):  # a later line follows only a line of the same role
            steps[i, [j for j, b in enumerate(states) if b[0] == "I" and b[1:] != a[1:]]] = -1e6
        opening = np.full(len(states), -1e6)  # no transcript begins with a later line
        opening[::2] = np.log(start / start.sum()) if states else start
        return cls(roles, opening, steps,
                   {x: i for i, x in enumerate(markers[:-1])}, {x: i for i, x in enumerate(shapes[:-1])},
                   marker.T.copy(), shape.T.copy())

    def states(self, texts: list[list[str]]) -> list[list[int]]:
        """The most likely sequence of states for the lines of each text, by the Viterbi algorithm.

        All texts advance together, one line at a time.
        """
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))  # texts that go on stand before those that end
        lengths = np.array([len(texts[i]) for i in order])
        first = lengths.cumsum() - lengths
        found = [(self.markers.get(marker, -1), self.shapes.get(shape, -1))
                 for i in order for marker, shape in line_features(texts[i])]
        marker, shape = np.array(found).T
        seen = self.marker_table[marker] + self.shape_table[shape]
        score, back = self.start + seen[first], np.zeros(seen.shape, np.int16)
        going = np.searchsorted(-lengths, -np.arange(lengths[0]))  # texts that have this line
        for line in range(1, lengths[0]):
            ways = score[:going[line], :, None] + self.steps
            own = first[:going[line]] + line
            back[own] = ways.argmax(axis=1)
            score[:going[line]] = ways.max(axis=1) + seen[own]
        path = np.zeros(len(seen), np.int64)
        path[first + lengths - 1] = score.argmax(axis=1)
        for line in range(lengths[0] - 1, 0, -1):
            own = first[:going[line]] + line
            path[own - 1] = back[own, path[own]]
        told = {i: path[low:low + n].tolist() for i, low, n in zip(order, first, lengths, strict=True)}
        return [told[i] for i in range(len(texts))]

    def turns(self, texts: Iterable[str | None]) -> Iterator[list[dict[str, str]]]:
        """Turns of each transcript, without their speaker markers; none for a text without words."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.split("\n") if self.roles and (text or "").strip() else [])
            size += len(waiting[-1])
            if size >= LINES:
                yield from self._cut(waiting)
                waiting, size = [], 0
        yield from self._cut(waiting)

    def _cut(self, texts: list[list[str]]) -> Iterator[list[dict[str, str]]]:
        full = [lines for lines in texts if lines]
        states = iter(self.states(full) if full else [])
        for lines in texts:
            found: list[tuple[str, list[str]]] = []
            for line, state in zip(lines, next(states) if lines else [], strict=True):
                if state % 2 == 0:
                    marker = MARKER.match(line)
                    known = marker and marker[1].lower() in self.markers
                    found.append((self.roles[state // 2], [line[marker.end():] if known else line]))
                else:
                    found[-1][1].append(line)
            yield [{"role": role, "content": "\n".join(own).strip()} for role, own in found]


def learn_roles(turns: DataFrame) -> RoleModel:
    """Count how labelled turns look and follow each other.

    ``turns`` has one row per transcript with ``turns``, an array of ``role`` and
    ``content`` in order, where the content still has its speaker marker.  Turns
    without a role or content are passed over.  What is counted is bounded by the
    number of roles and marker words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for own in batch["turns"]:
                told = [x for x in (() if own is None else own) if x["role"] is not None and x["content"] is not None]
                lines = [(f"{'I' if i else 'B'}{x['role']}", line) for x in told for i, line in
                         enumerate(x["content"].split("\n"))]
                states = [state for state, _ in lines]
                seen.update(("step", a, b) for a, b in zip(["", *states], states, strict=False))
                for state, (marker, shape) in zip(states, line_features([line for _, line in lines]), strict=True):
                    seen.update([("marker", state, marker), ("shape", state, shape)])
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["kind", "state", "value", "n"])

    counts = python_stage(turns.select("turns"), count, "kind string, state string, value string, n long").groupBy(
        "kind", "state", "value").agg(F.sum("n").alias("n"))
    common = counts.where("kind = 'marker'").groupBy("value").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "value").limit(MARKERS).select("value")
    known = F.when(F.col("common"), F.col("value"))
    counts = counts.join(F.broadcast(common.withColumn("common", F.lit(True))), "value", "left").withColumn(
        "value", F.when(F.col("kind") == "marker", F.coalesce(known, F.lit("\n"))).otherwise(F.col("value")))
    return RoleModel.from_counts(counts.groupBy("kind", "state", "value").agg(F.sum("n").alias("n")).toPandas())


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Add ``turns`` and their canonical rendering ``chat`` to every row.

    ``text`` is the transcript; null and blank ones have no turns and an empty
    rendering.  Columns of ``transcripts`` with the two names are replaced, all
    other columns and repeated rows are kept.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers
    ship_package(transcripts.sparkSession)

    @F.pandas_udf(TURNS)
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([*shared.value.turns(texts)], dtype=object)

    one = F.transform("turns", lambda x: F.concat(F.lit("<|"), x["role"], F.lit("|>\n"), x["content"], F.lit("\n<|end|>\n")))
    return transcripts.withColumn("turns", parse("text")).withColumn("chat", F.array_join(one, ""))
