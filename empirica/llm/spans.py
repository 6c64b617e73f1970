"""Exchange of word positions between documents and blocks of a corpus-wide index.

Operators that look for repeated text send compact columns of numbers instead
of one row per word: a row holds everything that one chunk of documents has for
one block of the index.  Blocks answer in the same form with the word spans
that they found, which are then merged per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from empirica.llm.common import mix, pack, unpack
from empirica.session import ship_package

SPANS = "doc_id long, starts array<int>, ends array<int>, marks array<int>"
ANSWER = "part int, keys binary, starts binary, ends binary, marks binary"


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = 8 << 20) -> int:
    """A power of two, so that a block of the index serves about ``block_bytes`` of text."""
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 << max(0, int(size // block_bytes)).bit_length()


def pack_starts(keys: np.ndarray, starts: np.ndarray) -> bytes:
    """Pack positions as distances from the one before in the same document."""
    before = np.r_[0, starts][:len(starts)]
    before[1:][keys[1:] != keys[:-1]] = 0
    return pack((starts - before).astype(np.int32))


def unpack_starts(keys: np.ndarray, data: bytes) -> np.ndarray:
    steps = unpack(data, np.int32).astype(np.int64)
    if not len(steps):
        return steps
    total = steps.cumsum()
    first = np.r_[True, keys[1:] != keys[:-1]]
    return total - np.repeat((total - steps)[first], np.diff(np.r_[first.nonzero()[0], len(keys)]))


def answers(parts: int, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            marks: np.ndarray) -> Iterator[tuple]:
    """Rows of found spans, dealt out by document."""
    place = (mix(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((starts, keys, place))
    place, keys, starts, ends, marks = (x[order] for x in (place, keys, starts, ends, marks))
    for part in np.unique(place):
        low, high = np.searchsorted(place, [part, part + 1])
        own = slice(low, high)
        yield (int(part), pack(keys[own]), pack_starts(keys[own], starts[own]),
               pack((ends[own] - starts[own]).astype(np.int32)), pack(marks[own].astype(np.uint8)))


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what is left when overlapping or touching spans are joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.r_[True, starts[1:] > reach[:-1]][:len(starts)].nonzero()[0]
    return starts[fresh], reach[np.r_[fresh[1:], len(starts)][:len(fresh)] - 1]


def merged(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> pd.DataFrame:
    """Union of overlapping or touching spans, one row per document.

    A mark is 0 or 1 and holds for the words of its own span only: the union is
    cut where marked words meet others.
    """
    names, rank = np.unique(keys, return_inverse=True)
    first = rank << 40  # documents lie far apart on one line
    low, high = union(first + starts, first + ends)
    marked = np.ones(len(low), np.uint8)
    if not marks.all():
        on = marks > 0
        own_low, own_high = union((first + starts)[on], (first + ends)[on])
        # What the marked spans leave of the union begins where it begins or one of them ends.
        rest_low, rest_high = np.sort(np.r_[low, own_high]), np.sort(np.r_[high, own_low])
        left = rest_low < rest_high
        low, high = np.r_[own_low, rest_low[left]], np.r_[own_high, rest_high[left]]
        marked = (np.arange(len(low)) < len(own_low)).astype(np.uint8)
        order = np.argsort(low)
        low, high, marked = low[order], high[order], marked[order]
    rank = low >> 40
    spans = [x.astype(np.int32) for x in (low - (rank << 40), high - (rank << 40), marked)]
    cuts = np.searchsorted(rank, np.arange(1, len(names)))
    return pd.DataFrame({"doc_id": names} | {name: np.split(x, cuts) for name, x in
                                             zip(("starts", "ends", "marks"), spans, strict=True)})


def find_spans(sent: DataFrame, parts: int, search: Callable[[pd.DataFrame], Iterator[tuple]]) -> DataFrame:
    """Let ``search`` answer every block of ``sent``, then merge the answers per document."""
    ship_package(sent.sparkSession)

    def answer(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search(block), columns=["part", "keys", "starts", "ends", "marks"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack(x, np.int64) for x in part["keys"]]
        starts = np.concatenate([unpack_starts(k, x) for k, x in zip(keys, part["starts"], strict=True)])
        return merged(np.concatenate(keys), starts,
                      starts + np.concatenate([unpack(x, np.int32) for x in part["ends"]]),
                      np.concatenate([unpack(x, np.uint8) for x in part["marks"]]))

    return (sent.groupBy("block").applyInPandas(answer, ANSWER)
            .groupBy("part").applyInPandas(merge, SPANS))
