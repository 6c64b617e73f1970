"""Corpus operators that score, label, pack or format texts, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from empirica.llm import chat, language, packing, quality, warc

DOCS = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_word_by_word_tokens_equal_those_of_the_whole_text(tokenizer_path):
    from tokenizers import Tokenizer

    whole, known, rng = Tokenizer.from_file(tokenizer_path), packing.WordTokens(tokenizer_path), random.Random(3)
    parts = ["a", "B", "é", "É", "Σ", "'s", "'", ",", "!!", "<|endoftext|>", "<|EndOfText|>", " ", "\n", "\t", "\xa0", "1",
             "́", "İ", "中", "_", "\x1c", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    together = packing.WordTokens(tokenizer_path).of(texts)
    for text, ids in zip(texts, together, strict=True):
        assert next(known.of([text])) == ids
        assert np.frombuffer(next(known.of([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_pieces_restore_every_document(spark, tokenizer_path):
    rows = [(1, "word " * 5000, "en", "x"), (2, None, None, None), (3, "", "en", "x"), (None, "one two", "en", "x"),
            (4, "same", "en", "x"), (4, "same", "en", "x")]
    found = packing.pack_documents(spark.createDataFrame(rows, DOCS), tokenizer_path, max_length=1024).toPandas()
    assert found["sequence_id"].is_unique and set(found["length"]) <= {1 << i for i in range(11)}
    assert (found["ids"].map(len) == 4 * found["length"]).all()
    first = found[found["doc_id"] == 1].sort_values("start")
    ids = np.frombuffer(b"".join(first["ids"]), "<u4")
    assert len(ids) == 5001 and len(set(ids[:-1])) == 1 and ids[-1] == 1
    assert found[found["doc_id"].isin([2, 3])]["length"].tolist() == [1, 1]
    assert found[found["doc_id"] == 4]["length"].tolist() == [2, 2]  # one word and the end, for each of two rows
    assert found[found["doc_id"].isna()]["doc_tokens"].tolist() == [3, 3]
    assert packing.pack_documents(spark.createDataFrame([], DOCS), tokenizer_path).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame(rows, DOCS), tokenizer_path, max_length=1000)


def test_languages_of_unseen_texts(spark):
    words = {"xx": "balo mirano tesik orun kalemi", "yy": "scht pfrun gratz wolk henst"}
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choices(words[lang].split(), k=30))
    learned = language.learn_languages(spark.createDataFrame(
        [(i, text(x), x, None) for i in range(40) for x in words] + [(99, None, "xx", None), (98, "a", None, None)], DOCS))
    asked = [(i, text(x), x, "clash") for i in range(10) for x in words] + [
        (20, None, "und", "clash"), (21, "12 -- !", "und", "clash"), (22, "½ ² ①", "und", "clash"), (None, text("xx") * 9000, "xx", "clash")]
    found = language.identify_languages(spark.createDataFrame(asked, DOCS), learned).toPandas()
    assert (found["lang"] == found["lang_pred"]).all() and found["score"].between(0, 1).all()
    nothing = language.learn_languages(spark.createDataFrame([], DOCS))
    assert language.identify_languages(spark.createDataFrame(asked[:1], DOCS), nothing).first()["lang_pred"] == "und"


def test_false_positives_are_corrected():
    grams = pd.DataFrame({"lang": ["a"] * 400 + ["b"] * 4, "gram": np.arange(404)})
    learned = language.LanguageFilter.build(grams, (3,), slots=512, probes=1)
    rates = learned.false_rates()
    hits, total = learned.counts("".join(chr(0x4E00 + i) for i in range(3000)))
    assert rates[0] > 0.4 and abs(hits[0] / total - rates[0]) < 0.05


def test_quality_learns_thresholds_and_interactions():
    rng = np.random.default_rng(0)
    values = rng.random((6000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(values[:4000], labels[:4000])
    assert ((model.score(values[4000:]) >= 0.5) == labels[4000:]).mean() > 0.95
    assert (0, 1) in model.pairs
    alone = quality.fit_additive_model(values[:50], np.ones(50))
    assert (alone.score(values) > 0.9).all()


def test_control_characters_have_features():
    assert np.isfinite(quality.text_features("\x01 \x02")).all() and np.isfinite(quality.text_features("\x7f")).all()


def test_transcripts_without_markers_begin_with_a_turn():
    """Where every turn seen had a marker, lines without one look like later lines, but some line must be the first."""
    counts = [("step", "", "Buser", 1000), ("step", "Buser", "Iuser", 1000), ("step", "Iuser", "Iuser", 1000),
              ("marker", "Buser", "user", 1000), ("marker", "Iuser", "", 2000), ("shape", "Iuser", "001", 2000)]
    model = chat.RoleModel.from_counts(pd.DataFrame(counts, columns=["kind", "state", "value", "n"]))
    assert list(model.turns(["a\nb\nc"])) == [[{"role": "user", "content": "a\nb\nc"}]]


def test_quality_scores_every_row(spark):
    good, bad = "The cat sat on the mat. It was warm.\n", "&&& $$$ BUY!!! "
    docs = spark.createDataFrame([(i, (good if i % 2 else bad) * (1 + i % 7), "en", "clash") for i in range(200)]
                                 + [(None, None, None, None), (201, "", "en", "x"), (201, "", "en", "x")], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None), (999, 1)],
                                   "doc_id long, quality int")
    found = quality.score_quality(docs, quality.learn_quality(docs, labels)).toPandas()
    assert len(found) == 203 and found["score"].between(0, 1).all()
    held_out = found[found["doc_id"].between(100, 199)]
    assert ((held_out["score"] >= 0.5) == (held_out["doc_id"] % 2 == 1)).all()


def test_archives_round_trip(spark, tmp_path):
    page = "pages: page_id long, url string, html string".partition(": ")[2]
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3", long), (4, "http://a/4", "small"),
            (5, "http://a/5", "small"), (6, "x\r\ny", None), (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n\r\n" * 100_000)]
    pages = warc.mark_revisits(spark.createDataFrame(rows, page))
    whole = warc.write_archives(pages, f"file://{tmp_path}/whole")
    index = warc.normalise_archives(whole, f"file://{tmp_path}/records")
    found = {int(x["record_id"].rpartition(":")[2]): x for x in warc.read_records(index.orderBy("size")).collect()}
    assert {i: x["refers_to"] for i, x in found.items() if x["record_type"] == "revisit"} == {1: "urn:page:3", 2: "urn:page:3"}
    for i, _, html in rows:
        assert found[i]["payload_bytes"] == len((html or "").encode())
        if i not in (1, 2):
            assert found[i]["payload"].decode() == (html or "")
    assert index.count() == len(rows) == sum(len(x.read_text().splitlines()) for x in tmp_path.glob("records/*.index"))
    nothing = warc.write_archives(pages.where("false"), f"file://{tmp_path}/none")
    assert warc.normalise_archives(nothing, f"file://{tmp_path}/none").count() == 0


def test_truncated_archive_is_an_error():
    one = warc.record(1, "http://a", b"payload")
    assert list(warc.split_records(iter([one[:50], one[50:], one]))) == [one, one]
    with pytest.raises(ValueError):
        list(warc.split_records(iter([one[:-20]])))


def test_roles_are_recovered(spark):
    # Chat turns made up for the test.
    rng = random.Random(5)

    def talk(marks: tuple[str, str]) -> list[tuple[str, str]]:
        return [part for _ in range(rng.randint(1, 4)) for part in (
            ("user", f"{marks[0]}what is {rng.randint(1, 99)}?"),
            ("assistant", f"{marks[1]}It is a number.\nNote: it has digits and some more words to read."))]

    told = [talk(marks) for _ in range(40) for marks in (("User: ", "Bot: "), ("### Q: ", "### A: "))]
    turns = "turns array<struct<role: string, content: string>>"
    model = chat.learn_roles(spark.createDataFrame([(x,) for x in told[:60]] + [(None,), ([(None, "x")],)], turns))
    asked = [("\n".join(text for _, text in x), i) for i, x in enumerate(told[60:])] + [(None, -1), (" \n ", -2)]
    found = chat.parse_transcripts(spark.createDataFrame(asked, "text string, chat int"), model).collect()
    for row, want in zip(found, told[60:], strict=False):
        assert [x["role"] for x in row["turns"]] == [role for role, _ in want]
        assert row["turns"][0]["content"].startswith("what is") and row["chat"].startswith("<|user|>\nwhat is")
    assert [row["turns"] for row in found[-2:]] == [[], []] and found[-1]["chat"] == ""
