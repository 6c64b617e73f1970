"""Operators that look for repeated content, compared with brute force on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from empirica.llm import components, decontamination, embeddings, factoring, simhash, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, starts string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str]]:
    """Random texts that share passages of many lengths, with odd rows."""
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    shared = [fresh(n) for n in (12, 13, 14, 49, 50, 51, 80, 200)]
    rows = []
    for i in range(60):
        words = fresh(rng.randint(0, 40))
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(shared)
            cut = rng.randint(0, 5)
            words += part[cut:] if rng.random() < 0.5 else part
            words += fresh(rng.randint(0, 30))
        rows.append((i * 3, rng.choice([" ", "\n", " \t"]).join(words), "clash"))
    rows += [(500, "same " * 300, "x"), (501, "same " * 40, "x"), (502, None, "x"), (503, "", "x"), (504, "a b", "x")]
    return rows + [rows[5], rows[5]] + [(700, rows[7][1], "x")]


def windows(texts, size: int) -> dict[tuple, set[int]]:
    found: dict[tuple, set[int]] = {}
    for name, text, _ in texts:
        words = WORD.findall(text or "")
        for i in range(len(words) - size + 1):
            found.setdefault(tuple(words[i:i + size]), set()).add(name)
    return found


def test_copied_words_are_removed(spark, texts):
    own = windows(texts, 13)
    whole = (None, texts[0][1], "no id")
    docs = spark.createDataFrame([*texts, whole], DOCS).repartition(5)
    found = factoring.remove_copied_text(docs).toPandas()
    assert len(found) == len(texts) + 1 and set(found["starts"]) == {"clash", "x", "no id"}
    kept = {(-1 if np.isnan(x.doc_id) else x.doc_id): (WORD.findall(x.text or ""), x.n_words, x.n_removed)
            for x in found.itertuples()}
    for name, text, _ in texts:
        words = WORD.findall(text or "")
        stays = [True] * len(words)
        for i in range(len(words) - 12):
            if min(own[tuple(words[i:i + 13])]) < name:
                stays[i:i + 13] = [False] * 13
        left = [word for word, stay in zip(words, stays, strict=True) if stay]
        assert kept[name] == (left, len(words), len(words) - len(left))
    assert kept[-1][2] == 0
    assert factoring.remove_copied_text(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_are_found(spark, texts):
    own, want = windows(texts, 50), set()
    for name, text, _ in texts:
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            if len(own[tuple(words[i:i + 50])]) > 1:
                want |= {(name, j) for j in range(i, i + 50)}
    found = suffixes.repeated_passages(spark.createDataFrame(texts, DOCS).repartition(5)).collect()
    assert {(x["doc_id"], x["start_word"] + j) for x in found for j in range(x["n_words"])} == want
    first = min(x["doc_id"] for x in found)
    assert not any(x["in_earlier"] for x in found if x["doc_id"] == first)
    assert suffixes.repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_removing_repeated_passages_leaves_one_copy(spark, texts, parts):
    rng = random.Random(3)
    a, b, c = ([f"v{rng.randint(0, 10**6)}" for _ in range(60)] for _ in range(3))
    # Documents 1 and 4 share only 40 words; 10, 11 and 12 share 33 words and 10 more on one side each.
    made = {1: a + c[:40], 2: a + b, 3: b, 4: c, 5: c, 10: a[:10] + b[:33] + c[:10], 11: a[:10] + b[:33], 12: b[:33] + c[:10]}
    rows = [*texts, *[(1000 + name, " ".join(words), "x") for name, words in made.items()]]
    own, want = windows(rows, 50), set()
    for name, text, _ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            if min(own[tuple(words[i:i + 50])]) < name:
                want |= {(name, j) for j in range(i, i + 50)}
    found = suffixes.repeated_passages(spark.createDataFrame(rows, DOCS).repartition(parts)).collect()
    assert {(x["doc_id"], x["start_word"] + j) for x in found if x["in_earlier"] for j in range(x["n_words"])} == want
    assert sorted((x["doc_id"] - 1000, x["start_word"], x["n_words"], x["in_earlier"]) for x in found if x["doc_id"] > 1000) == [
        (1, 0, 60, False), (2, 0, 60, True), (2, 60, 60, False), (3, 0, 60, True), (4, 0, 60, False), (5, 0, 60, True)]


def groups(near: np.ndarray) -> np.ndarray:
    labels = np.arange(len(near))
    for _ in near:
        labels = np.where(near, labels, len(near)).min(axis=1)
    return labels


@pytest.mark.parametrize(("max_bits", "crowd"), [(2, 50_000), (2, 3), (1, 3), (3, 3), (0, 50_000)])
def test_near_fingerprints_are_linked(spark, max_bits, crowd):
    rng = np.random.default_rng(max_bits)
    codes = [int(x) for x in rng.integers(0, 1 << 63, 60, dtype=np.uint64)]
    for _ in range(400):
        codes.append(codes[rng.integers(len(codes))] ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 4))))
    codes = np.array(sorted(set(codes)), np.uint64)
    classes = spark.createDataFrame(list(enumerate(codes.view(np.int64).tolist())), "id long, fp long")
    links = simhash.fingerprint_links(classes, max_bits, crowd)
    found = np.arange(len(codes))
    for row in components.connected_components(links).collect():
        found[row["id"]] = row["component"]
    near = np.bitwise_count(codes[:, None] ^ codes) <= max_bits
    assert found.tolist() == groups(near).tolist()


def test_documents_with_odd_texts_are_grouped(spark):
    rows = [(4, "One two three four", "x"), (9, "one TWO three  four", "x"), (2, None, "x"), (3, " ", "x"),
            (9, "one TWO three  four", "x"), (None, "One two three four", "x"), (None, "nothing like it at all", "x")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((x["doc_id"] or -1, x["component_id"] or -1) for x in found) == [
        (-1, -1), (-1, 4), (2, 2), (3, 2), (4, 4), (9, 4), (9, 4)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 300)
    links = [*zip(names[:150], names[1:150], strict=False), *zip(names[150:], names[151:], strict=False), (5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {x: min(part) for part in (names[:150], names[150:]) for x in part if x != min(part)}
    assert {x["id"]: x["component"] for x in found} == want


def test_components_of_small_graphs(spark):
    rng = random.Random(5)
    graphs = [[(4, 1), (4, 3), (5, 3), (5, 2)]]  # after one round, id 3 has two links and no link goes on
    for _ in range(25):
        size = rng.randint(4, 12)
        graphs.append([(rng.randrange(size), rng.randrange(size)) for _ in range(rng.randint(3, size))])
    for links in graphs:
        near = np.eye(12, dtype=bool)
        for a, b in links:
            near[a, b] = near[b, a] = True
        found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        want = [(i, int(low)) for i, low in enumerate(groups(near)) if i != low]
        assert sorted((x["id"], x["component"]) for x in found) == want


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_near_vectors_are_linked(spark, crowd):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 32))
    rows = [(i, (centres[i % 20] + rng.standard_normal(32) * 0.08).tolist()) for i in range(200)]
    rows += [(300 + i, rows[0][1]) for i in range(5)]
    odd = [(400, None), (401, []), (402, [0.0] * 32), (403, [None] * 32), (404, [float("nan")] * 32),
           (405, [float("inf")] * 32), (406, rows[0][1][:16])]
    found = {x["vec_id"]: x for x in embeddings.near_duplicate_vectors(
        spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), crowd=crowd).collect()}
    assert len(found) == len(rows) + len(odd)
    vectors = np.array([x for _, x in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.95
    links = np.array([found[name]["n_links"] for name, _ in rows])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (near.sum() - len(rows))
    assert [found[name]["component_id"] for name, _ in rows] == [rows[i][0] for i in groups(near)]
    assert all(found[name]["n_links"] == 0 and found[name]["kept"] for name, _ in odd)


def test_pairs_close_to_the_threshold_are_linked(spark):
    rng = np.random.default_rng(8)
    one, other = rng.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.96, (2000, 1))
    rows = enumerate(np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * other]).tolist())
    found = embeddings.near_duplicate_vectors(spark.createDataFrame([*rows], "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1").count() >= 0.995 * 4000


def test_items_inside_documents(spark):
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    items = [(i, fresh(rng.choice([2, 5, 9, 30, 60]))) for i in range(30)]
    docs = []
    for i in range(80):
        part = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 3)):
            part[rng.randrange(len(part))] = "changed"
        docs.append((i, fresh(rng.randint(0, 3000)) + part + fresh(rng.randint(0, 50))))
    docs.append((90, items[0][1]))
    cut = lambda words: {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))}
    want = {(i, j) for i, doc in docs for j, item in items if len(cut(doc) & cut(item)) >= 0.8 * len(cut(item))}
    rows = [(i, ", ".join(words).upper(), "x") for i, words in docs] + [(None, "a", "x"), (91, None, "x"), (92, "", "x")]
    asked = [(i, " ".join(words)) for i, words in items] + [(50, None), (51, " "), (None, "a b"), (3, " ".join(items[3][1]))]
    found = decontamination.contained_items(spark.createDataFrame([*rows, rows[0]], DOCS),
                                            spark.createDataFrame(asked, "item_id long, text string"))
    assert sorted((x["doc_id"], x["item_id"]) for x in found.collect()) == sorted(want)
    assert len(want) > 20
