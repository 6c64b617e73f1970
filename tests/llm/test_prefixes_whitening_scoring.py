"""Shared beginnings, whitening and language-model scores, compared with brute force on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from empirica.llm import prefixes, scoring, whitening

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


@pytest.fixture(scope="module")
def talks() -> list[tuple]:
    """Conversations made up for the test, from few turns, so that most beginnings are shared."""
    rng = random.Random(5)
    turns = [("user", "hä"), ("user", "why"), ("assistant", "why"), (None, None), ("", "x" * 3000)]
    rows = [(i, [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 9]))], "clash") for i in range(300)]
    rows += [(i, [turns[0], turns[1]], "copies") for i in range(1000, 1200)]
    return [*rows, rows[3], (2000, None, "none"), (2001, [turns[1]] * 700, "long"), (None, [turns[0]], "no id")]


def trie(talks) -> dict[tuple, tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for name, turns, _ in talks:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1 if name is not None else 0):
            members[path[:depth]].append((name, len(path) == depth))
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved, found = Counter(), Counter(), {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        ends = ",".join(str(name) for name, end in sorted(members[path]) if end)
        found[min(members[path])[0], len(path)] = (
            min(members[path[:-1]])[0] if path else None, len(members[path]), len(children[path]), leaves[path],
            saved[path], sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("shard_nodes", [1_000_000, 60])
def test_tries_equal_brute_force(spark, talks, shard_nodes):
    given = spark.createDataFrame(talks, CONVERSATIONS).repartition(5)
    found = prefixes.prefix_trie(given, shard_nodes).collect()
    want = trie(talks)
    assert len(found) == len(want)
    assert {(row.conv_id, row.depth): tuple(row)[2:] for row in found} == want


def test_parentheses_close_where_a_stack_closes_them():
    rng = random.Random(2)
    for n in (1, 2, 40, 700, 5000):
        depth = [0]
        while len(depth) < n:
            depth.append(rng.randint(max(1, depth[-1] - 60), depth[-1] + 1) if rng.random() < 0.3 else depth[-1] + 1)
        tree, stack, want = prefixes.Parentheses(np.array(depth)), [], {}
        for place, opens in enumerate(tree.bits):
            if opens:
                stack.append(place)
            else:
                want[stack.pop()] = place
        assert [want[x] for x in tree.opens] == tree.closes().tolist()


def test_no_conversations_have_no_trie(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n string"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    rows = (rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32)
    given = [(i, row.tolist(), "clash") for i, row in enumerate(rows)]
    given += [(400 + i, rows[0].tolist(), "copy") for i in range(50)]
    odd = [(600, None, ""), (601, [1.0, None] + [0.0] * 4, ""), (602, [math.nan] * 6, ""), (603, [math.inf] * 6, "")]
    short = [(604, rows[1].tolist()[:5], "short"), (None, rows[2].tolist(), "no id"), (605, [], "empty")]
    found = whitening.whiten(spark.createDataFrame(given + odd + short, VECTORS).repartition(4), 4).collect()
    x = np.floor(64 * np.vstack([rows, np.r_[rows[1][:5], 0], np.zeros(6)]).astype(float))
    fitted = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - fitted.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * (350 + 3) and {row.n for row in found} == {len(fitted)}
    assert max(row.identity_error for row in found) < 1e-9
    first = {}
    for row in found:
        place = {604: 300, 605: 301}.get(row.vec_id, 0 if (row.vec_id or 0) >= 400 else row.vec_id)
        if place is None:
            place = 2
        sign = first.setdefault(row.component, np.sign(row.whitened * want[place, row.component - 1]))
        assert row.whitened == pytest.approx(sign * want[place, row.component - 1], abs=1e-9)
        assert row.deviation == sum((len(fitted) * int(a) - int(b)) ** 2 for a, b in zip(x[place], fitted.sum(axis=0)))
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum())


def test_whitening_of_huge_and_equal_vectors(spark):
    huge = [(1, [1e30, 2.0], ""), (2, [-1e30, 1.0], ""), (3, [0.0, 0.0], "")]
    found = whitening.whiten(spark.createDataFrame(huge, VECTORS)).collect()
    assert {row.vec_id for row in found} == {1, 2, 3} and all(math.isfinite(row.whitened) for row in found)
    equal = [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]
    assert whitening.whiten(spark.createDataFrame(equal, VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_text_scores(spark):
    rng = random.Random(3)
    words = {"a": ["der", "hund", "läuft", "schnell", "weg"], "b": ["the", "dog", "runs", "away", "fast"]}
    texts = [" ".join(rng.choices(words[rng.choice("ab")], k=rng.randint(1, 60))) for _ in range(400)]
    texts += ["The DOG\truns\x0bÄ ä", "unseen words", None, "", "the " * 30_000, texts[0], texts[0]]
    rows = [(i if i != 3 else None, text, i % 4 != 1, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean, score string").repartition(3)
    found = {row.doc_id: row for row in scoring.score_texts(docs, F.col("known")).collect()}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None] for text in texts]
    counts = Counter(word for row, own in zip(rows, tokens) if row[2] for word in own)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for row, own in zip(rows, tokens):
        scored = found[row[0]]
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own)
        assert scored.base_score == pytest.approx(base, rel=1e-9)
        assert (scored.n_tokens, scored.train_tokens) == (len(own), total)
        assert scored.n_known == sum(counts[word] > 0 for word in own) and scored.score < 0


def test_a_model_learns_which_class_follows():
    """Classes that follow in a circle are predicted from the one before; all chances add up to one."""
    k = 8
    counts = np.zeros((k * k, k), np.int64)
    for older in range(k):
        for newer in range(k):
            counts[older * k + newer, (newer + 1) % k] = 100
    table = 10 ** scoring.fit_model(counts).table
    assert table.sum(axis=1) == pytest.approx(np.ones(k * k))
    assert min(table[i, (i % k + 1) % k] for i in range(k * k)) > 0.9


def test_scores_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = scoring.score_texts(docs, F.lit(False)).collect()
    assert {(row.doc_id, row.base_score, row.train_tokens) for row in found} == {(1, 0.0, 0), (2, 0.0, 0)}
    assert scoring.score_texts(docs.where("false"), F.lit(True)).count() == 0
