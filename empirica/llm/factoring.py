"""Removal of passages that an earlier document already holds, by an index of word windows.

Every run of ``window`` words is looked up by its hash in an index of the whole
corpus, which is cut into blocks by hash and knows the smallest id that holds
each window.  Windows that a document with a smaller id holds are copied, and
those that overlap or touch are one span, whichever documents they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import WORD, chunks, pack, python_stage, read, unpack, window_hashes
from empirica.llm.spans import answers, block_count, find_spans, pack_starts, unpack_starts
from empirica.session import ship_package

SENT = "block int, hashes binary, keys binary, starts binary, known_keys binary, known_starts binary"


def copied_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Word spans of each document that are copied from documents with smaller ids.

    Returns ``doc_id`` and the arrays ``starts`` and ``ends``, for documents with
    such spans only.  A window that several documents of one chunk share is sent
    to the index once, so text with very many copies costs one entry per chunk.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    blocks = block_count(docs)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for names, lengths, words in chunks(batches):
            if len(words) < window:
                continue
            doc = np.repeat(np.arange(len(names), dtype=np.int32), lengths)
            place = (doc[window - 1:] == doc[:len(doc) - window + 1]).nonzero()[0]
            hashes, doc = window_hashes(words, window)[place], doc[place]
            keys, starts = names[doc], place - (lengths.cumsum() - lengths)[doc]
            if not len(place):
                continue
            # Documents stand in the order of their ids, so the first of equal windows has the smallest.
            order = np.argsort(hashes, kind="stable")
            fresh = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
            lowest = np.empty(len(order), np.int64)
            lowest[order] = keys[order[fresh]][fresh.cumsum() - 1]
            known = keys > lowest
            block = (hashes & np.uint64(blocks - 1)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            rows = []
            for b in range(blocks):
                own = order[cuts[b]:cuts[b + 1]]
                old, new = own[known[own]], own[~known[own]]
                if len(own):
                    # The block stands for the lowest byte of the hash.
                    rows.append((b, pack(hashes[new])[len(new):], pack(keys[new]), pack_starts(keys[new], starts[new]),
                                 pack(keys[old]), pack_starts(keys[old], starts[old])))
            yield pd.DataFrame(rows, columns=["block", "hashes", "keys", "starts", "known_keys", "known_starts"])

    def search(block: pd.DataFrame) -> Iterator[tuple]:
        keys = [unpack(x, np.int64) for x in block["keys"]]
        starts = np.concatenate([unpack_starts(k, x) for k, x in zip(keys, block["starts"], strict=True)])
        hashes = np.concatenate([unpack(bytes(len(x) // 7) + x, np.uint64) for x in block["hashes"]])
        keys = np.concatenate(keys)
        order = np.lexsort((keys, hashes))
        fresh = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]][:len(order)]
        copied = order[keys[order] > keys[order[fresh]][fresh.cumsum() - 1]]
        known = [unpack(x, np.int64) for x in block["known_keys"]]
        known_starts = [unpack_starts(k, x) for k, x in zip(known, block["known_starts"], strict=True)]
        keys, starts = np.concatenate([keys[copied], *known]), np.concatenate([starts[copied], *known_starts])
        return answers(blocks, keys, starts, starts + window, np.ones(len(keys), np.uint8))

    return find_spans(python_stage(docs, send, SENT), blocks, search).select("doc_id", "starts", "ends")


def remove_copied_text(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut out every word of a window that also starts in a document with a smaller ``doc_id``.

    Keeps all rows and columns of ``docs`` and the white space between the words
    that stay; adds ``n_words`` and ``n_removed`` (columns of these names are
    replaced).  Windows are judged on the text as given.  A null text has no
    words and stays null.  A row without an id is left whole and is no reference.
    Repeated rows are not copies of each other, as their ids are equal; rows that
    share an id are expected to share their text.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in columns:
            rows = []
            for text, lows, highs in zip(texts, starts, ends, strict=True):
                if lows is None or text is None:
                    rows.append((text, len(WORD.findall(text or "")), 0))
                    continue
                places = [m.start() for m in WORD.finditer(text)]
                n = len(places)
                places.append(len(text))
                kept = [text[places[a]:places[b]] for a, b in zip([0, *highs], [*lows, n], strict=True)]
                rows.append((text[:places[0]] + "".join(kept), n, int(sum(highs) - sum(lows))))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    spans = copied_spans(docs, window).select(F.col("doc_id").alias("_id"), "starts", "ends").select(
        "_id", F.struct("starts", "ends").alias("_spans"))
    # Otherwise a filter on the new columns would move below them and cut every text a second time.
    cut = cut.asNondeterministic()
    # The spans are far smaller than the texts, so their side is hashed and the texts are not sorted.
    found = (docs.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left")
             .withColumn("_cut", cut("text", "_spans.starts", "_spans.ends")))
    return found.withColumns({name: F.col(f"_cut.{name}") for name in ("text", "n_words", "n_removed")}).drop(
        "_id", "_spans", "_cut")


def documents_without_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier documents."""
    cut = remove_copied_text(read(spark, source_dir, "documents", "doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
