"""Removal of passages that an earlier document holds, by windows of consecutive words.

Neighbouring windows mostly share their minimiser, the run of a few words with
the smallest hash.  They travel as one packed string to that minimiser's
bucket, where sorting brings equal windows together.  Minimisers are counted
first: what only one document holds can't be repeated and isn't sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import WordHashes, in_bitmap, key_bitmap, maybe_in, mixed, read_documents, text_blocks, written

#: Words in a window and in a minimiser.
WINDOW = 13
MINIMISER = 4

#: Bytes of text whose repeats are found before anything is sent, and rows counted together.
SENT_BYTES = 8 << 20
COUNTED_ROWS = 200_000

#: A bucket with a larger share of all strings has its windows spread by their own hashes.
LARGEST_SHARE = 1 / 8192

#: Buckets are numbered with 40 bits, which take less room when they are sent.
UNUSED_BITS = np.uint64(24)

_PACKED = "bucket long, doc_id long, identity int, begin int, end int, words binary"
_CUTS = "doc_id long, identity int, begin int, end int"
_FACTOR = 0x9E3779B97F4A7C15


class Words:
    """The words of several texts in one buffer, with a number for each distinct word."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        after_word = space & np.r_[False, ~space[:-1]]
        kept = ~space | after_word  # each word and one white space character
        ends = np.cumsum(kept)[after_word]
        self.places = np.r_[0, ends].astype(np.int64)
        self.buffer = data[kept]
        self.buffer[ends - 1] = 32
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.text_ends = np.searchsorted(np.flatnonzero(after_word), text_ends)
        self.text_begins = np.r_[0, self.text_ends[:-1]]
        array = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends), [None, pa.py_buffer(self.places), pa.py_buffer(self.buffer)]
        ).dictionary_encode()
        self.codes = array.indices.to_numpy(zero_copy_only=False)
        self.distinct = array.dictionary

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every window and the text that it lies in."""
        counts = np.maximum(self.text_ends - self.text_begins - WINDOW + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + self.text_begins[text], text

    def packed(self, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The words from each begin up to its end, joined by one space."""
        whole = self.buffer.tobytes()
        return [whole[a:b] for a, b in zip(self.places[begins].tolist(), (self.places[ends] - 1).tolist())]


def _combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every `n` consecutive values, in order."""
    factor = np.uint64(_FACTOR)
    total, width, out, done = hashes, 1, None, 0
    while n:
        if n & 1:  # the widths that make up n, smallest first
            part = total[done:]
            out = part if out is None else out[: len(part)] * factor ** np.uint64(width) + part
            done += width
        n >>= 1
        if n:
            total = total[:-width] * factor ** np.uint64(width) + total[width:]
            width *= 2
    return out


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every `n` consecutive values."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return values if width == n else np.minimum(values[: width - n], values[n - width :])


def _runs(texts: list[bytes], hashes: WordHashes, shared: np.ndarray | None = None, spread: np.ndarray | None = None):
    """Consecutive windows with one bucket: the words, and of each run its text, first word, end and bucket.

    With `shared`, a bitmap of buckets, others are left out; the windows of
    buckets in `spread` get buckets of their own.
    """
    words = Words(texts)
    first, text = words.windows()
    if not len(first):
        return words, text, first, first, first
    own = hashes.of(words.distinct.to_pylist())[words.codes]
    bucket = _smallest(mixed(_combined(own, MINIMISER)), WINDOW - MINIMISER + 1)[first] >> UNUSED_BITS
    if shared is not None:
        kept = in_bitmap(shared, bucket)
        first, text, bucket = first[kept], text[kept], bucket[kept]
        alone = np.isin(bucket, spread)
        bucket[alone] = mixed(_combined(own, WINDOW)[first[alone]]) >> UNUSED_BITS
    new = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (first[1:] != first[:-1] + 1)][: len(first)])
    last = np.r_[new[1:], len(first)][: len(new)] - 1
    return words, text[new], first[new], first[last] + WINDOW, bucket[new].astype(np.int64)


def _joined(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ordered stretches, with those of one text that touch made one."""
    if not len(text):
        return text, begin, end
    new = np.r_[True, (text[1:] != text[:-1]) | (begin[1:] > end[:-1])]
    return text[new], begin[new], end[np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    for batch in batches:
        at = 0
        for texts in text_blocks(batch["text"], SENT_BYTES):
            part = batch.slice(at, len(texts))
            at += len(texts)
            yield [t.encode() for t in texts], part["doc_id"].to_numpy(), part["identity"].to_numpy()


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a block have a string for each bucket."""
    hashes = WordHashes()
    for texts, _, _ in _blocks(batches):
        _, text, _, _, bucket = _runs(texts, hashes)
        order = np.lexsort((text, bucket))
        text, bucket = text[order], bucket[order]
        once = np.ones(len(text), bool)
        once[1:] = (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])
        found, count = np.unique(bucket[once], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(count, pa.int64())], ["bucket", "n"])


def _pack(shared, spread: np.ndarray):
    """Packed strings of a task's texts; repeats within a block are settled there.

    Of equal strings only those of the smallest doc_id are sent: the others are
    sure to go, and come out as rows without words.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for texts, doc_ids, identities in _blocks(batches):
            words, text, begin, end, bucket = _runs(texts, hashes, shared.value, spread)
            packed = pa.array(words.packed(begin, end), pa.binary())
            same = packed.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            least = np.full(len(packed), np.iinfo(np.int64).max)
            np.minimum.at(least, same, doc_ids[text])
            sent = doc_ids[text] == least[same]
            gone_text, gone_begin, gone_end = _joined(text[~sent], begin[~sent], end[~sent])
            text, begin, end = (np.r_[a[sent], b] for a, b in ((text, gone_text), (begin, gone_begin), (end, gone_end)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[bucket[sent], identities[gone_text].astype(np.int64)]),
                    pa.array(doc_ids[text]),
                    pa.array(identities[text]),
                    pa.array((begin - words.text_begins[text]).astype(np.int32)),
                    pa.array((end - words.text_begins[text]).astype(np.int32)),
                    pa.concat_arrays([packed.filter(pa.array(sent)), pa.nulls(len(gone_text), pa.binary())]),
                ],
                ["bucket", "doc_id", "identity", "begin", "end", "words"],
            )

    return pack


def _same_windows(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each window, equal where all words are."""
    hashes = _combined(mixed(codes.astype(np.uint64) + np.uint64(1)), WINDOW)[first]
    order = np.argsort(hashes)
    alike = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    for offset in range(WINDOW):
        if (codes[first[order[alike]] + offset] != codes[first[order[alike + 1]] + offset]).any():
            rows = codes[first[:, None] + np.arange(WINDOW)]  # different windows share a hash
            return np.unique(rows, axis=0, return_inverse=True)[1].ravel()
    new = np.ones(len(order), bool)
    new[alike + 1] = False
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group


def _find_repeats(rows: pa.Table) -> pa.RecordBatch:
    """Stretches of words that a smaller doc_id holds too, from whole buckets ordered by bucket."""
    settled = rows.filter(pa.compute.is_null(rows["words"])).select(["doc_id", "identity", "begin", "end"])
    rows = rows.filter(pa.compute.is_valid(rows["words"]))
    bucket, doc_ids = rows["bucket"].to_numpy(), rows["doc_id"].to_numpy()
    out = [settled]
    if len(bucket):
        begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        several = np.minimum.reduceat(doc_ids, begins) < np.maximum.reduceat(doc_ids, begins)
        rows = rows.filter(pa.array(np.repeat(several, np.diff(np.r_[begins, len(bucket)]))))
    if len(rows):
        doc_ids = rows["doc_id"].to_numpy()
        words = Words(rows["words"].to_pylist())
        first, text = words.windows()
        group = _same_windows(words.codes, first)
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, doc_ids[text])
        gone = doc_ids[text] > least[group]
        text, begin, end = _joined(text[gone], first[gone], first[gone] + WINDOW)
        shift = rows["begin"].to_numpy()[text] - words.text_begins[text]
        found = rows.select(["doc_id", "identity"]).take(pa.array(text))
        found = found.append_column("begin", pa.array((begin + shift).astype(np.int32)))
        out.append(found.append_column("end", pa.array((end + shift).astype(np.int32))))
    return pa.concat_tables(out).combine_chunks()


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_find_repeats` over a partition ordered by bucket, some whole buckets at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= COUNTED_ROWS:
            rows = pa.Table.from_batches(held)
            bucket = rows["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if whole:
                yield from _find_repeats(rows.slice(0, whole)).to_batches()
            held, n = rows.slice(whole).to_batches(), n - whole
    if n:
        yield from _find_repeats(pa.Table.from_batches(held)).to_batches()


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, identity, begin, end): words of a document covered by windows of one with a smaller doc_id.

    `docs` has doc_id, identity and text.  Stretches of one document may overlap.
    """
    counted = docs.mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    several = written(counted.filter("n > 1"), "passage-buckets")
    most = several.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * LARGEST_SHARE
    spread = np.array([r.bucket for r in several.filter(F.col("n") > max(most, 2)).collect()], np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(several, "bucket"))
    packed = docs.mapInArrow(_pack(shared, spread), _PACKED)
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_count_windows, _CUTS)


def _remaining(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """n_words, n_removed and kept_sha256 of each text without the words in its cuts."""
    out, at = [], 0
    for block in text_blocks(texts):
        for text, stretches in zip(block, cuts.slice(at, len(block)).to_pylist()):
            words = text.encode().split()
            kept, done = [], 0
            for cut in sorted((c["begin"], c["end"]) for c in stretches or ()):
                kept += words[done : cut[0]]
                done = max(done, cut[1])
            kept += words[done:]
            digest = hashlib.sha256(b" ".join(kept)).hexdigest()
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_sha256": digest})
        at += len(block)
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of every row after its repeated passages are removed.

    A word goes if one of the windows of 13 words that cover it also starts in a
    document with a smaller doc_id; the first holder keeps it.  Windows are those
    of the input, not of what is left.  Words are the stretches between ASCII
    white space.  Rows without a doc_id are neither earlier nor later than
    others and stay whole; so do texts under 13 words.  Rows that share a doc_id
    take nothing from each other.  A null text counts as empty.
    """
    rows = docs.select("doc_id", "text", F.hash("text").alias("identity"))
    stretches = repeated_stretches(rows.filter("doc_id is not null and text is not null"))
    cuts = written(
        stretches.groupBy("doc_id", "identity").agg(F.collect_set(F.struct("begin", "end")).alias("cuts")), "passage-cuts"
    )
    hinted = maybe_in(rows, cuts, "doc_id", "has_cuts")
    whole = hinted.filter("not has_cuts").select("doc_id", "text", F.lit(None).cast(cuts.schema["cuts"].dataType).alias("cuts"))
    cut = hinted.filter("has_cuts").join(cuts, ["doc_id", "identity"], "left").select("doc_id", "text", "cuts")
    remaining = F.arrow_udf(_remaining, "n_words long, n_removed long, kept_sha256 string")
    return whole.unionByName(cut).select("doc_id", remaining("text", "cuts").alias("left")).select("doc_id", "left.*")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_passages(read_documents(spark, data_dir))
