"""Helpers shared by the corpus operators: stored stages, Python stages, word hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from empirica.session import ship_package
from empirica.sources.tables import read_source, stage

# Words are runs of anything but the six ASCII white-space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Distinct words whose hash or tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
# Words that a worker handles at once; only a single longer document exceeds it.
CHUNK_WORDS = 1_000_000


def read(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    """Scan the listed columns of a source table."""
    return read_source(spark, source_dir, name, list(columns) or None)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint store and read it back.

    The written files cut the lineage and survive the loss of executors.
    """
    return stage(df, "texts")


def python_stage(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 schema: str) -> DataFrame:
    """Run a pandas generator over the partitions of ``df``."""
    ship_package(df.sparkSession)
    return df.mapInPandas(function, schema)


class WordHashes(dict):
    """64-bit hash of each word, remembered while a worker meets the word again."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text`` in order; none for a null text."""
        words = WORD.findall(text or "")
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; needs at least ``size`` words."""
    count = len(words) - size + 1
    total = np.zeros(max(count, 0), np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    return mix(total)


def chunks(batches: Iterator[pd.DataFrame], key: str = "doc_id", text: str = "text",
           limit: int = CHUNK_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Gather documents into chunks of about ``limit`` words.

    Yields the keys of the chunk's documents in ascending order, their word
    counts, and the word hashes of all of them in one array.
    """
    known, keys, parts, size = WordHashes(), [], [], 0

    def gathered() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names = np.array(keys, np.int64)
        order = np.argsort(names, kind="stable")
        held = [parts[i] for i in order]
        return names[order], np.array([len(x) for x in held]), np.concatenate(held)

    for batch in batches:
        for name, body in zip(batch[key], batch[text], strict=True):
            keys.append(name)
            parts.append(known.of(body))
            size += len(parts[-1])
            if size >= limit:
                yield gathered()
                keys, parts, size = [], [], 0
    if keys:
        yield gathered()


def pack(values: np.ndarray) -> bytes:
    """Bytes of whole numbers, all lowest bytes first, so that shuffles compress them."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that :func:`pack` wrote."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked rows in place; a group's label is its first row."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` into frames that hold whole groups."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        size += len(batch)
        if size >= rows and batch[key].iloc[-1] != held[0][key].iloc[0]:
            frame = pd.concat(held, ignore_index=True)
            open_from = int((frame[key] != frame[key].iloc[-1]).to_numpy().nonzero()[0][-1]) + 1
            yield frame.iloc[:open_from].reset_index(drop=True)
            held = [frame.iloc[open_from:]]
            size = len(held[0])
    if held:
        yield pd.concat(held, ignore_index=True)
