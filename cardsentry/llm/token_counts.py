"""Exact byte-pair token counts from merges applied to many words at once.

The distinct words of a block of texts lie in one flat array of symbols.  Each
round finds every word's lowest-ranked adjacent pair and merges it everywhere
in all words together; a word without a known pair is done, and its remaining
symbols are its tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsentry.llm.texts import read_documents, text_blocks

#: How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Words whose counts a task remembers.
MOST_WORDS = 300_000

_NO_RANK = np.iinfo(np.int32).max


class MergeCounter:
    """Counts tokens as the byte-level tokenizer in a `tokenizers` JSON file does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.byte_symbols = np.array([vocab[c] for c in _byte_characters()], np.int64)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.known: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text.

        Characters that Python's Unicode tables don't know yet may be letters
        for one library and not for the other; the tokenizer's own splitter
        cuts texts that hold one.
        """
        if text.isascii() or not any(unicodedata.category(c) == "Cn" for c in set(text)):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string in a text is one token."""
        split = []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            split.append((len(parts) - 1, [w for part in parts for w in self.words(part)]))
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = [w for w in set().union(*(words for _, words in split)) if w not in self.known]
        if new:
            self.known.update(zip(new, self.count_words([w.encode() for w in new]).tolist()))
        return [special + sum(map(self.known.__getitem__, words)) for special, words in split]

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """The symbols that remain of each non-empty word after all merges."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_symbols[np.frombuffer(b"".join(words), np.uint8)]
        counts, open_words = lengths.copy(), np.arange(len(words))
        while len(open_words):
            starts = np.cumsum(lengths) - lengths
            rank = self._ranks(symbols, starts)
            lowest = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != _NO_RANK))
            at = _without_overlaps(at)
            symbols[at] = self.merged[rank[at]]
            keep = np.repeat(lowest != _NO_RANK, lengths)
            keep[at + 1] = False
            gone = np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(lengths))
            counts[open_words] -= gone
            still = lowest != _NO_RANK
            symbols, lengths, open_words = symbols[keep], (lengths - gone)[still], open_words[still]
        return counts

    def _ranks(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The rank of each symbol with the next one of its word."""
        rank = np.full(len(symbols), _NO_RANK, np.int32)
        pairs = (symbols[:-1] << 32) | symbols[1:]
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        rank[:-1] = np.where(self.pairs[place] == pairs, self.ranks[place], _NO_RANK)
        rank[starts[1:] - 1] = _NO_RANK
        return rank


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """Of places in a row, as in `aaa`, every other one from the left."""
    if not len(at):
        return at
    first = np.r_[True, np.diff(at) > 1]
    run_start = at[first][np.cumsum(first) - 1]
    return at[(at - run_start) % 2 == 0]


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def _counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the column `output`: how many tokens each text has.

    `tokenizer` is the path of a byte-level `tokenizers` JSON file that every
    executor can open.  Counts equal the library's without added special
    tokens.  A null or empty text has 0 tokens; rows stay as they are, repeated
    ones too; an older column `output` is replaced.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer)
        return pa.array([n for block in text_blocks(texts) for n in counter.count(block)], pa.int64())

    return docs.withColumn(output, count(F.col(text)))


def run_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_documents(spark, data_dir).select("doc_id", "text"), tokenizer)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
