"""Packing of tokenised documents into training sequences without mixing documents."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import python_stage, read

PIECES = "doc_id long, start long, length long, doc_tokens long, bucket int, ids binary"
# Words whose token ids a worker remembers, about 200 bytes each, before it starts afresh.
REMEMBERED_TOKENS = 700_000
TEXT_SIZE = 2_000_000  # characters whose words are looked up together
SIGNS_AFTER_LETTER = re.compile(rb"(?<=[A-Za-z0-9])[!-/:-@\[-`{-~]+$")


class WordTokens(dict):
    """Token ids of each space-separated word, as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins across it, so the ids of a
    text are the ids of its words one after the other.  It also lowers capitals
    and splits signs from letters, so ``Word,`` is looked up as ``word`` and ``,``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Words of lower-case letters alone are neither changed nor split, so those steps are left out for them.
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, tokens = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[number for token, number in tokens.items() if token.endswith(suffix)]] = True

    def encode(self, words: Iterable[bytes]) -> None:
        """Look up new words; those with special tokens are never cut."""
        plain, others = [], []
        for word in words:
            text = word.decode("utf-8")
            (plain if text.isalpha() and text == text.lower() and is_normalized("NFC", text) else others).append(text)
        # Plain words are coded as one text, which is cut where a token ends a word.
        ids = np.array(self.plain.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        cuts, raw = (4 * self.ends_word[ids].nonzero()[0] + 4).tolist(), ids.tobytes()
        for text, start, end in zip(plain, [0, *cuts], cuts, strict=False):
            self[text.encode()] = raw[start:end]
        for text, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self[text.encode()] = np.array(coded.ids, "<u4").tobytes()

    def of(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text; words that are new in any of them are looked up together."""
        split = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            # Lowering bytes changes ASCII letters only, which no other character depends on.
            split.append((raw if b"<|" in raw else raw.lower()).replace(b"\n", b" ").split(b" "))
        used = set().union(*split)
        new = [word for word in used if word not in self]
        if len(self) + len(new) > REMEMBERED_TOKENS:
            self.clear()
            new = list(used)
        cut = {word: found for word in new if b"<|" not in word and (found := SIGNS_AFTER_LETTER.search(word))}
        parts = {part for found in cut.values() for part in (found.string[:found.start()], found[0])}
        self.encode({part for part in parts.union(word for word in new if word not in cut) if part not in self})
        for word, found in cut.items():
            self[word] = self[word[:found.start()]] + self[found[0]]
        for words in split:
            yield b"".join(map(self.__getitem__, words))


@cache
def word_tokens(path: str) -> WordTokens:
    """The words that this worker process has met, whichever tasks they came from."""
    return WordTokens(path)


def text_groups(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Cut a batch into documents of about ``TEXT_SIZE`` characters; only a single longer one exceeds it."""
    place = batch["text"].str.len().fillna(0).cumsum() // TEXT_SIZE
    for _, part in batch.groupby(place, sort=False):
        yield part


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut each document into pieces whose lengths are powers of two.

    Every piece is a training sequence of its own: it holds tokens of one
    document only and needs no padding.  ``bucket`` is the binary logarithm of
    the length; a batch drawn from one bucket has sequences of equal length.
    Long pieces come first, so a document loses little context.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text gives one piece that holds ``end_id`` alone.  Repeated rows
    are packed once each, and a null ``doc_id`` is kept.  ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit numbers.
    ``sequence_id`` is unique; it names the input partition and the piece in it.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = word_tokens(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_groups(batch):
                pieces = []
                for name, ids in zip(part["doc_id"], known.of(part["text"].tolist()), strict=True):
                    ids, start = ids + end, 0
                    for length in binary_lengths(len(ids) // 4, max_length):
                        pieces.append((name, start, length, len(ids) // 4, length.bit_length() - 1,
                                       ids[4 * start:4 * (start + length)]))
                        start += length
                frame = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "doc_tokens", "bucket", "ids"])
                yield frame.astype({"doc_id": "Int64"})

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return python_stage(docs, cut, PIECES).withColumn("sequence_id", F.monotonically_increasing_id())


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                     docs: DataFrame | None = None) -> DataFrame:
    """Where each token of the corpus stands in sequences of at most 2048 tokens."""
    docs = read(spark, source_dir, "documents", "doc_id", "text") if docs is None else docs
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket")
