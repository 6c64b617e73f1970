"""Repeated passages of a corpus, found with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import chunks, mix, pack, python_stage, read, unpack, window_hashes
from empirica.llm.spans import answers, block_count, find_spans, pack_starts, unpack_starts

SENT = ("block int, cores binary, keys binary, starts binary, left binary, right binary, "
        "known_keys binary, known_starts binary, known_ends binary")
GRAM = 8  # words whose hash decides whether a suffix is retained
SPREAD = 18  # of so many suffixes in a row, at least one is retained


def _running(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def minimiser_positions(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions whose next words have the smallest hash of some ``SPREAD`` neighbours.

    The choice depends on nothing but the words around a position, so copies of
    a passage retain the same suffixes.
    """
    if len(words) < GRAM + SPREAD - 1:
        return np.zeros(0, np.int64)
    grams = window_hashes(words, GRAM) | np.uint64(1)
    lowest = _running(grams, SPREAD, np.minimum)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    lowest[doc[:len(lowest)] != doc[GRAM + SPREAD - 2:]] = 0  # windows across two documents choose nothing
    padding = np.zeros(SPREAD - 1, np.uint64)
    return (_running(np.r_[padding, lowest, padding], SPREAD, np.maximum) == grams).nonzero()[0]


def extensions(cores: np.ndarray, side: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many words beyond its core each suffix shares with a neighbour of another document.

    The suffixes are sorted by core and then by ``side``, the words beyond it;
    the best match is then one of the two nearest of other documents.  -1: none
    has the core.
    """
    n, width = side.shape
    text = np.concatenate([cores.astype(">u8").view(np.uint8).reshape(n, 8),
                           side.astype(">u2").view(np.uint8).reshape(n, 2 * width)], axis=1)
    order = np.argsort(np.ascontiguousarray(text).view(f"S{8 + 2 * width}").ravel(), kind="stable")
    cores, side, keys, best = cores[order], side[order], keys[order], np.full(n, -1)
    change = np.r_[True, keys[1:] != keys[:-1], True].nonzero()[0]
    run = np.repeat(np.arange(len(change) - 1), np.diff(change))
    for other in (change[run] - 1, change[run + 1]):
        mine = ((other >= 0) & (other < n)).nonzero()[0]
        mine = mine[cores[mine] == cores[other[mine]]]
        same = (side[mine] == side[other[mine]]) & (side[mine] != 0)
        best[mine] = np.maximum(best[mine], np.where(same.all(axis=1), width, same.argmin(axis=1)))
    back = np.empty(n, np.int64)
    back[order] = best
    return back


def shared_windows(cores: np.ndarray, left: np.ndarray, right: np.ndarray,
                   keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Which windows around each core other documents hold as a whole.

    A window is a core with ``width`` more words, ``before`` of them on its left.
    Yields ``before``, the suffixes whose window stands in two or more documents,
    and whether one of these has a smaller key.
    """
    width, step = left.shape[1], np.uint64(0x9E3779B97F4A7C15)
    ahead = [np.zeros(len(cores), np.uint64)]
    for column in right.T:
        ahead.append(mix(ahead[-1] * step + column))
    behind = cores
    for before in range(width + 1):
        if before:
            behind = mix(behind * step + left[:, before - 1])
        after = width - before
        full = np.ones(len(cores), bool)
        for side, size in ((left, before), (right, after)):
            if size:
                full &= side[:, size - 1] != 0
        own = full.nonzero()[0]
        _, group = np.unique(mix(behind[own] * step + ahead[after][own]), return_inverse=True)
        lowest, highest = np.full(len(own), np.iinfo(np.int64).max), np.full(len(own), np.iinfo(np.int64).min)
        np.minimum.at(lowest, group, keys[own])
        np.maximum.at(highest, group, keys[own])
        shared = lowest[group] < highest[group]
        yield before, own[shared], (keys[own] > lowest[group])[shared]


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in two or more documents.

    Returns ``doc_id``, ``start_word``, ``n_words`` and ``in_earlier``: whether all
    words stand in passages of that length that documents with smaller ids hold.
    Whoever removes these keeps a copy of every word in an earlier document.
    Overlapping passages are one, but are cut where ``in_earlier`` changes, so a
    part can be shorter than ``min_words``.

    Suffixes are retained only at minimiser positions.  Those that share their
    first words are sorted and compared with their neighbours, to the right and
    to the left, and extended until the texts differ.  Any passage that is long
    enough contains a retained suffix near its start, so none is missed.  The best
    partner may differ between the two sides, so every window of ``min_words``
    around a suffix is then checked to stand in another document as a whole.
    Words beyond the shared core are compared by 16-bit hashes.

    Other columns are ignored.  Null or short texts and rows without an id have
    no passages; repeated rows count as one document.
    """
    if min_words < GRAM + SPREAD:
        raise ValueError(f"min_words must be at least {GRAM + SPREAD}")
    side = SPREAD - 1
    core = min_words - side
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    blocks = block_count(docs)
    columns = [x.split()[0] for x in SENT.split(", ")]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for names, lengths, words in chunks(batches):
            doc, end = np.repeat(np.arange(len(names)), lengths), np.repeat(lengths.cumsum(), lengths)
            place = minimiser_positions(words, lengths)
            place = place[place + core <= end[place]] if len(place) else place
            if not len(place):
                continue
            cores, short = window_hashes(words, core)[place], (words % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
            first = end[place] - lengths[doc[place]]
            reach = place[:, None] + np.arange(core, core + side)
            right = np.where(reach < end[place][:, None], short[np.minimum(reach, len(words) - 1)], 0).astype(np.uint16)
            reach = place[:, None] - np.arange(1, side + 1)
            left = np.where(reach >= first[:, None], short[np.maximum(reach, 0)], 0).astype(np.uint16)
            keys, starts = names[doc[place]], place - first
            # Suffixes that are equal as far as they are compared: the first document speaks for all.
            whole = cores.copy()
            for column in (*left.T, *right.T):
                whole = whole * np.uint64(0x9E3779B97F4A7C15) + column
            order = np.argsort(mix(whole), kind="stable")
            fresh = np.r_[True, whole[order[1:]] != whole[order[:-1]]]
            lowest = np.empty(len(order), np.int64)
            lowest[order] = keys[order[fresh]][fresh.cumsum() - 1]
            known = keys > lowest
            low, high = starts - (left != 0).sum(axis=1), starts + core + (right != 0).sum(axis=1)
            known &= high - low >= min_words
            block = (cores & np.uint64(blocks - 1)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1))
            rows = []
            for b in range(blocks):
                own = order[cuts[b]:cuts[b + 1]]
                old, new = own[known[own]], own[~known[own]]
                if len(own):
                    rows.append((b, pack(cores[new])[len(new):], pack(keys[new]), pack_starts(keys[new], starts[new]),
                                 left[new].tobytes(), right[new].tobytes(), pack(keys[old]),
                                 pack_starts(keys[old], low[old]), pack((2 * (high - low) + 1)[old].astype(np.int32))))
            # The first document of locally equal suffixes is repeated too, if only later on.
            told = ~known & np.isin(whole, whole[known])
            if told.any():
                rows.append((int(names[0] % blocks), b"", b"", b"", b"", b"", pack(keys[told]),
                             pack_starts(keys[told], low[told]), pack((2 * (high - low))[told].astype(np.int32))))
            yield pd.DataFrame(rows, columns=columns)

    def search(block: pd.DataFrame) -> Iterator[tuple]:
        keys = [unpack(x, np.int64) for x in block["keys"]]
        starts = np.concatenate([unpack_starts(k, x) for k, x in zip(keys, block["starts"], strict=True)])
        keys = np.concatenate(keys)
        cores = np.concatenate([unpack(bytes(len(x) // 7) + x, np.uint64) for x in block["cores"]])
        left, right = (np.frombuffer(b"".join(block[name]), np.uint16).reshape(-1, side) for name in ("left", "right"))
        _, group, size = np.unique(cores, return_inverse=True, return_counts=True)
        many = (size[group] > 1).nonzero()[0]
        low, high = (extensions(cores[many], x[many], keys[many]) for x in (left, right))
        many = many[(low >= 0) & (low + core + high >= min_words)]
        # The windows of a suffix all hold its core, so the first and the last of them bound its passage.
        reach = np.full((2, 2, len(many)), -1)  # for all and for marked passages: words before the core, words after it
        for before, own, earlier in shared_windows(cores[many], left[many], right[many], keys[many]):
            for bounds, found in zip(reach, (own, own[earlier]), strict=True):
                bounds[0, found] = before
                bounds[1, found] = np.maximum(bounds[1, found], side - before)
        kind, found = (reach[:, 0] >= 0).nonzero()
        many, low, high = many[found], reach[kind, 0, found], reach[kind, 1, found]
        known = [unpack(x, np.int64) for x in block["known_keys"]]
        known_starts = np.concatenate([unpack_starts(k, x) for k, x in zip(known, block["known_starts"], strict=True)])
        told = np.concatenate([unpack(x, np.int32) for x in block["known_ends"]])
        return answers(
            blocks, np.concatenate([keys[many], *known]), np.concatenate([starts[many] - low, known_starts]),
            np.concatenate([starts[many] + core + high, known_starts + told // 2]),
            np.concatenate([kind == 1, told % 2 == 1]).astype(np.uint8))

    spans = find_spans(python_stage(docs, send, SENT), blocks, search)
    one = F.explode(F.arrays_zip("starts", "ends", "marks")).alias("one")
    return spans.select("doc_id", one).select(
        "doc_id", F.col("one.starts").alias("start_word"), (F.col("one.ends") - F.col("one.starts")).alias("n_words"),
        (F.col("one.marks") > 0).alias("in_earlier"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read(spark, source_dir, "documents", "doc_id", "text"))
