"""Text probabilities from mixed predictions of single bits, and from the word before.

A word is spelt as bytes and a byte as eight yes-or-no questions.  Five
contexts, the last one to four bytes, across word ends, and the word so far,
each predict the next bit from how often it was 0 and 1 after them in the
training texts.  A gate picks the weights that add the predictions up in the
logistic domain, and a last table corrects the sum by what came true at such
sums before.  What followed the previous word in the training texts is then
weighed against this spelling.

All counts are exact and grow with the texts.  Only a word's first three bytes
can see what stands before it: the rest is computed once for each distinct word,
the first bytes and the previous word in the order of each text.  Weights and
corrections are learned online, each bit predicted from counts without one of
its own occurrences.  When texts are scored everything stands still, so a
text's score depends on no other row.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import lower_words, mixed, read_documents, text_blocks, written

#: Contexts of one to ORDERS bytes, and the word so far.
ORDERS = 4
CONTEXTS = ORDERS + 1

#: Texts are packed with a dictionary of their words in blocks of about so many bytes.
PACK_BYTES = 24 << 20

#: Words are spelt out at once up to about so many bytes.
SPELL_BYTES = 1 << 18

#: So many bytes of them are predicted together.
BYTES_AT_ONCE = 1 << 16

#: So many tokens of a block are looked at together.
TOKENS_AT_ONCE = 1 << 18

#: So many words of a block's dictionary are spelt together.
WORDS_AT_ONCE = 1 << 15

#: The spelling counts as much as so many occurrences of the previous word.
SPELLING_WEIGHT = 200.0

GATES = 4 * (CONTEXTS + 1)
_BUCKETS = 33
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.uint64(8)
_LAST_4, _LAST_5 = np.uint64(2**32 - 1), np.uint64(2**40 - 1)
_TEXT_START = np.uint64(0x0A0A0A0A)


class ByteContexts:
    """How often which byte followed which bytes, from runs of five bytes as numbers."""

    def __init__(self, grams: np.ndarray, times: np.ndarray):
        self.levels = []
        for order in range(1, ORDERS + 1):
            keys, at = np.unique(grams & _low_bytes(order + 1), return_inverse=True)
            self.levels.append((keys, np.r_[0.0, np.cumsum(np.bincount(at, times, len(keys)))]))

    def seen(self, grams: np.ndarray) -> np.ndarray:
        """By context, and for 0 to 8 bits: how often the last byte's first bits followed the bytes before."""
        return np.stack([self.seen_after(i + 1, grams & _low_bytes(i + 2)) for i in range(ORDERS)])

    def seen_after(self, order: int, values: np.ndarray) -> np.ndarray:
        """The same for one context, from runs of its bytes and the one that follows."""
        keys, total = self.levels[order - 1]
        out = np.empty((9, len(values)))
        for bits in range(9):
            rest = np.uint64(8 - bits)
            low = values >> rest << rest
            out[bits] = total[np.searchsorted(keys, low + (np.uint64(1) << rest))] - total[np.searchsorted(keys, low)]
        return out


class KnownRuns:
    """The counts of `ByteContexts` for given runs, worked out once for each distinct context and byte."""

    def __init__(self, grams: np.ndarray, contexts: ByteContexts):
        self.grams, self.levels = grams, []
        for order, (keys, _) in enumerate(contexts.levels, 1):
            place = np.searchsorted(keys, grams & _low_bytes(order + 1)).astype(np.int32)
            self.levels.append((place, contexts.seen_after(order, keys).T.astype(np.float32, order="C")))

    def rows(self, grams: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.grams, grams)

    def seen(self, rows: np.ndarray) -> np.ndarray:
        """As `ByteContexts.seen`, for the runs at these places."""
        out = np.empty((ORDERS, 9, len(rows)), np.float32)
        for i, (place, counts) in enumerate(self.levels):
            out[i] = counts[place[rows]].T
        return out


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


@dataclass
class BitModel:
    """Mixing weights by gate and corrections by gate and sum."""

    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, CONTEXTS), 0.3))
    outcomes: np.ndarray = field(default_factory=lambda: np.zeros((2, GATES * _BUCKETS)))
    steps: int = 0

    def inputs(self, seen: np.ndarray, place: int, bit: np.ndarray, without: float) -> tuple[np.ndarray, np.ndarray]:
        """Each context's log-odds of a 1 and the gate; `without` takes own occurrences off the counts."""
        total = np.maximum(seen[:, place] - without, 0)
        alike = np.maximum(seen[:, place + 1] - without, 0)
        odds = np.where(bit, 1, -1) * np.log((alike + 0.3) / (total - alike + 0.3))
        gate = np.zeros(len(bit), np.int64)
        for i, count in enumerate(total):
            level = (count > 3).astype(np.int64) + (count > 30) + (count > 1000)
            gate = np.where(count > 0, 4 * (i + 1) + level, gate)
        return odds, gate

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ij,ji->j", odds, self.weights[gate]), -12, 12)

    def refined(self, mixed_odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """The probability of a 1, halfway between the sum's and what came true at such sums."""
        plain = 1 / (1 + np.exp(-mixed_odds))
        zeros, ones = self.outcomes[:, _bucket(mixed_odds, gate)]
        return (plain + (ones + 8 * plain) / (zeros + ones + 8)) / 2

    def learn(self, seen: np.ndarray, byte: np.ndarray, times: np.ndarray) -> None:
        """One online step for each of the eight bits of a batch of bytes, each seen so many times."""
        for place in range(8):
            self.steps += 1
            rate = 0.5 / math.sqrt(self.steps / 8 + 1)
            bit = _bit(byte, place)
            odds, gate = self.inputs(seen, place, bit, 1.0)
            total = self.mix(odds, gate)
            error = (bit - 1 / (1 + np.exp(-total))) * times
            weight = np.maximum(np.bincount(gate, times, GATES), 1)
            for i in range(CONTEXTS):
                self.weights[:, i] += rate * np.bincount(gate, error * odds[i], GATES) / weight
            at = _bucket(total, gate)
            for value in (0, 1):
                self.outcomes[value] += np.bincount(at, times * (bit == value), GATES * _BUCKETS)

    def log10_probabilities(self, seen: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after its contexts."""
        out = np.zeros(len(byte))
        for place in range(8):
            bit = _bit(byte, place)
            odds, gate = self.inputs(seen, place, bit, 0.0)
            one = self.refined(self.mix(odds, gate), gate)
            out += np.log10(np.where(bit, one, 1 - one))
        return out


def _bit(byte: np.ndarray, place: int) -> np.ndarray:
    return (byte >> np.uint64(7 - place) & np.uint64(1)).astype(bool)


def _bucket(odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return gate * _BUCKETS + np.rint((odds + 12) * ((_BUCKETS - 1) / 24)).astype(np.int64)


class Spelling:
    """The bytes of many words in one array, each between two spaces.

    The empty word, which stands for the end of a text, is a line end without a
    space after it.  `gram` has each byte with the four before it.
    """

    def __init__(self, words: list[bytes]):
        self.data = np.frombuffer(b"".join(b" " + w + b" " if w else b" \n" for w in words), np.uint8).astype(np.uint64)
        self.sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        self.begins = np.cumsum(self.sizes + 1) - self.sizes
        self.gram = self.data.copy()
        for back in range(1, ORDERS + 1):
            self.gram[back:] |= self.data[:-back] << np.uint64(8 * back)

    def inner(self, first: int) -> tuple[np.ndarray, np.ndarray]:
        """(word, place in the data) of all bytes from the word's byte `first` on."""
        left = np.maximum(self.sizes - first, 0)
        word = np.repeat(np.arange(len(left)), left)
        return word, np.arange(len(word)) + (self.begins + first - np.cumsum(left) + left)[word]

    def seen_in_words(self, times: np.ndarray) -> np.ndarray:
        """For 0 to 8 bits of every byte from the fifth on: how often words began like this one up to there.

        The words are distinct, in the order of their spelling, and all that
        share their first four bytes are there.
        """
        out = np.repeat(times.astype(float), self.sizes + 1)[None].repeat(9, 0)
        rows = np.flatnonzero(self.sizes > 4)
        start = self.gram[self.begins[rows] + 3] & _LAST_4
        same = np.r_[False, start[1:] == start[:-1]][: len(rows)]
        at = 4
        while True:
            shared = same | np.r_[same[1:], False][: len(rows)]
            rows, same = rows[shared], same[shared]
            if not len(rows):
                return out
            place = self.begins[rows] + at
            byte = self.data[place]
            differ = np.r_[np.uint64(255), byte[1:] ^ byte[:-1]]
            for bits in range(9):
                alike = same & (differ >> np.uint64(8 - bits) == 0)
                group = np.cumsum(~alike) - 1
                out[bits, place] = np.bincount(group, times[rows])[group]
            same, at = alike, at + 1


@dataclass
class SpellingModel:
    """Probabilities of words, byte by byte.

    Up to a word's fourth byte the last four bytes hold the word so far, so runs
    of five bytes say all; `start_scores` has their log10 probabilities.
    """

    runs: KnownRuns
    start_scores: np.ndarray
    later: BitModel = field(default_factory=BitModel)

    @classmethod
    def of(cls, grams: np.ndarray, times: np.ndarray) -> SpellingModel:
        runs, starts = KnownRuns(grams, ByteContexts(grams, times)), BitModel()
        scores, since = np.zeros(len(grams)), _since_word_end(grams)
        rows = np.random.default_rng(1).permutation(np.flatnonzero(since < ORDERS))
        parts = [rows[i : i + (1 << 13)] for i in range(0, len(rows), 1 << 13)]
        for part in parts:
            known = part[times[part] > 0]
            starts.learn(_with_word(runs.seen(known), since[known]), grams[known], times[known])
        for part in parts:
            scores[part] = starts.log10_probabilities(_with_word(runs.seen(part), since[part]), grams[part])
        return cls(runs, scores)

    def later_bytes(self, spelling: Spelling, times: np.ndarray, wanted: np.ndarray):
        """(word, byte, counts by context) of the bytes from the wanted words' fifth on, some at a time."""
        in_words = spelling.seen_in_words(times)
        word, place = spelling.inner(4)
        word, place = word[wanted[word]], place[wanted[word]]
        for begin in range(0, len(word), BYTES_AT_ONCE):
            at = place[begin : begin + BYTES_AT_ONCE]
            seen = np.empty((CONTEXTS, 9, len(at)), np.float32)
            seen[:-1], seen[-1] = self.runs.seen(self.runs.rows(spelling.gram[at] & _LAST_5)), in_words[:, at]
            yield word[begin : begin + BYTES_AT_ONCE], spelling.data[at], seen

    def score_rest(self, words: list[bytes], times: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """log10 of the probability of each wanted word's bytes from the fourth on, with its end."""
        spelling = Spelling(words)
        out = np.zeros(len(words))
        for word, byte, seen in self.later_bytes(spelling, times, wanted):
            out += np.bincount(word, self.later.log10_probabilities(seen, byte), len(words))
        fourth = np.flatnonzero(wanted & (spelling.sizes > 3))
        out[fourth] += self.score_starts(spelling.gram[spelling.begins[fourth] + 3] & _LAST_5)
        return out

    def score_starts(self, grams: np.ndarray) -> np.ndarray:
        return self.start_scores[self.runs.rows(grams)]

    def starts(self) -> StartScores:
        """What is needed to score the first three bytes of words, a small part of the model."""
        some = _since_word_end(self.runs.grams) < ORDERS - 1
        return StartScores(self.runs.grams[some], self.start_scores[some])


@dataclass
class StartScores:
    """log10 probabilities of words' first three bytes after the bytes before them."""

    grams: np.ndarray
    scores: np.ndarray

    def of(self, grams: np.ndarray) -> np.ndarray:
        return self.scores[np.searchsorted(self.grams, grams)]


def _since_word_end(grams: np.ndarray) -> np.ndarray:
    """How many bytes stand between the last byte and the last word end before it, ORDERS for none."""
    since = np.full(len(grams), ORDERS)
    for back in range(ORDERS, 0, -1):
        byte = grams >> np.uint64(8 * back) & np.uint64(255)
        since[(byte == 32) | (byte == 10)] = back - 1
    return since


def _with_word(seen: np.ndarray, since: np.ndarray) -> np.ndarray:
    """The counts with those of the word so far, which is the context that reaches back to the word end."""
    return np.concatenate([seen, seen[since, :, np.arange(len(since))].T[None]])


def _is_training(key: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 != 2, F.lit(True))


def _planes(values: np.ndarray) -> bytes:
    """The values' lowest bytes, then their next ones and so on: small values compress well this way."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), kind)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers into a dictionary of their words.

    From doc_id, text and `training`; a row has the documents of a block with
    their bytes, the distinct words, how often each is in a training text, and
    for every document its words' places.  Every document ends with the empty
    word.
    """

    def pack(batches):
        ids, training, sizes, lengths, places, words, bytes_held = [], [], [], [], [], _Places(), 0
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"]):
                for text in block:
                    found = lower_words(text)
                    found.append(b"")
                    places.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                    sizes.append(len(found))
                    lengths.append(len(text.encode()))
                    bytes_held += lengths[-1]
                ids += batch["doc_id"].slice(at, len(block)).to_pylist()
                training += batch["training"].slice(at, len(block)).to_pylist()
                at += len(block)
                if bytes_held >= PACK_BYTES:
                    yield _packed(ids, training, sizes, lengths, places, words)
                    ids, training, sizes, lengths, places, words, bytes_held = [], [], [], [], [], _Places(), 0
        if ids:
            yield _packed(ids, training, sizes, lengths, places, words)

    packed = docs.select("doc_id", "text", "training").mapInArrow(
        pack,
        "doc_ids array<long>, training array<boolean>, sizes array<int>, lengths array<long>, places binary, "
        "words array<binary>, times array<int>",
    )
    return packed.withColumn("block", F.monotonically_increasing_id())


class _Places(dict):
    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


def _packed(ids, training, sizes, lengths, places, words) -> pa.RecordBatch:
    flat = np.concatenate(places)
    times = np.bincount(flat[np.repeat(training, sizes)], minlength=len(words))
    columns = [
        pa.array([ids], pa.list_(pa.int64())),
        pa.array([training], pa.list_(pa.bool_())),
        pa.array([sizes], pa.list_(pa.int32())),
        pa.array([lengths], pa.list_(pa.int64())),
        pa.array([_planes(flat)], pa.binary()),
        pa.array([list(words)], pa.list_(pa.binary())),
        pa.ListArray.from_arrays(pa.array([0, len(times)], pa.int32()), pa.array(times, pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_ids", "training", "sizes", "lengths", "places", "words", "times"])


class Tokens:
    """The tokens of a packed block in order.  The end of a text stands before the next one's first word."""

    def __init__(self, places: bytes, words: list[bytes]):
        self.at, self.words = _from_planes(places, np.int32), words
        self.before = np.roll(self.at, 1)

    def pairs(self) -> np.ndarray:
        """A hash of each token with the one before it."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        return mixed(hashes[self.before] * _PAIR + hashes[self.at])

    def starts(self):
        """(tokens, their byte with the four before it) for first, second and third bytes, some tokens at a time."""
        sizes, shift, tail, *first = self._edges()
        for begin in range(0, len(self.at), TOKENS_AT_ONCE):
            token = np.arange(begin, min(begin + TOKENS_AT_ONCE, len(self.at)))
            at, before = self.at[token], self.before[token]
            recent = (tail[self.before[token - 1]] << shift[before] | tail[before]) & _LAST_4
            for place, byte in enumerate(first):
                recent = (recent << _BYTE | byte[at]) & _LAST_5
                held = sizes[at] > place
                yield token[held], recent[held]

    def _edges(self) -> list[np.ndarray]:
        """For every word its size, the bits and the value of its last bytes, and its first three bytes.

        Spelt out, a whole dictionary takes many times its size, so this goes by some words at a time.
        """
        parts = []
        for begin in range(0, len(self.words), WORDS_AT_ONCE):
            spelling = Spelling(self.words[begin : begin + WORDS_AT_ONCE])
            ends = spelling.begins + spelling.sizes - 1
            shift = np.minimum(spelling.sizes, 4).astype(np.uint64) * _BYTE
            tail = spelling.gram[ends] & ((np.uint64(1) << shift) - np.uint64(1))
            is_end = spelling.data[ends] == 10
            shift[is_end], tail[is_end] = 32, _TEXT_START
            parts.append((spelling.sizes, shift, tail, *(spelling.data[np.minimum(spelling.begins + place, ends)] for place in range(3))))
        return [np.concatenate(column) for column in zip(*parts)]


def count_byte_runs(blocks: DataFrame) -> DataFrame:
    """(gram, times): runs of five bytes in all texts and how often training texts have them."""

    def count(batches):
        for row in _blocks(batches):
            tokens, times = Tokens(row["places"], row["words"]), np.array(row["times"])
            training = np.repeat(row["training"], row["sizes"])
            grams, counts = [], []
            for token, gram in tokens.starts():
                found, n = np.unique(gram << np.uint64(1) | training[token], return_counts=True)
                grams.append(found >> np.uint64(1))
                counts.append(n * (found & np.uint64(1)).astype(np.int64))
            for begin in range(0, len(times), WORDS_AT_ONCE):
                spelling = Spelling(row["words"][begin : begin + WORDS_AT_ONCE])
                word, place = spelling.inner(3)
                found, at = np.unique(spelling.gram[place] & _LAST_5, return_inverse=True)
                grams.append(found)
                counts.append(np.bincount(at, times[begin + word], len(found)).astype(np.int64))
            found, at = np.unique(np.concatenate(grams), return_inverse=True)
            total = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(total)], ["gram", "times"])

    rows = blocks.select("training", "sizes", "places", "words", "times").mapInArrow(count, "gram long, times long")
    return rows.groupBy("gram").agg(F.sum("times").alias("times"))


def group_words(entries: DataFrame) -> DataFrame:
    """Rows of distinct words in order and their times, with all that a row's own words need to be counted.

    Words with the same first four bytes are in one row, or in several where they
    are many: see `bounded_groups`.
    """
    totals = entries.select(F.substring("word", 1, 4).alias("start"), "word", "times").repartition("start")
    totals = totals.groupBy("start", "word").agg(F.sum("times").alias("times")).sortWithinPartitions("start")

    def group(batches):
        words, times, held, last = [], [], 0, None
        for batch in batches:
            for start, word, n in zip(*(batch[c].to_pylist() for c in ("start", "word", "times"))):
                if held >= SPELL_BYTES and start != last:
                    yield from grouped(words, times)
                    words, times, held = [], [], 0
                words.append(word)
                times.append(n)
                held, last = held + len(word) + 1, start
        if words:
            yield from grouped(words, times)

    def grouped(words, times):
        for some, counts, begin, end in bounded_groups(words, times):
            columns = [pa.array([some], pa.list_(pa.binary())), pa.array([counts], pa.list_(pa.int64()))]
            columns += [pa.array([begin], pa.int32()), pa.array([end], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["words", "times", "own_from", "own_to"])

    return totals.mapInArrow(group, "words array<binary>, times array<long>, own_from int, own_to int")


def bounded_groups(words: list[bytes], times: list[int], most: int = SPELL_BYTES):
    """(words, times, begin, end): the words in order, cut into parts of about `most` bytes.

    A part's own words are those from `begin` to `end`.  The words around them
    stand for all others: of those that share equally many bits with the part's
    edge there is one, with the times of all, so that every beginning of an own
    word is counted in full.
    """
    order = sorted(range(len(words)), key=[w + b" " for w in words].__getitem__)
    words, times = [words[i] for i in order], np.array(times, np.int64)[order]
    ends = np.cumsum([len(w) + 1 for w in words])
    cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(words)]
    if len(cuts) == 2 or ends[-1] < 2 * most:
        yield words, times, 0, len(words)
        return
    shared = np.array([0, *map(_shared_bits, words, words[1:])])
    for begin, end in zip(cuts, cuts[1:]):
        before, times_before = _stand_ins(shared[begin:0:-1], times[:begin][::-1])
        after, times_after = _stand_ins(shared[end:], times[end:])
        some = [words[begin - 1 - i] for i in before[::-1]] + words[begin:end] + [words[end + i] for i in after]
        yield some, np.concatenate([times_before[::-1], times[begin:end], times_after]), len(before), len(before) + end - begin


def _shared_bits(one: bytes, other: bytes) -> int:
    """How many bits two words begin with alike, a space after each."""
    size = max(len(one), len(other)) + 1
    differ = int.from_bytes(one.ljust(size)) ^ int.from_bytes(other.ljust(size))
    return 8 * size - differ.bit_length()


def _stand_ins(shared: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the bits that neighbours share, going away from an edge: one place for each number shared with the edge."""
    if not len(shared):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(np.minimum.accumulate(shared), prepend=-1))
    return first, np.add.reduceat(times, first)


def _blocks(batches):
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _rows(batches):
    """(words, times, whether it is the row's own) of every row of `group_words`."""
    for row in _blocks(batches):
        own = np.zeros(len(row["words"]), bool)
        own[row["own_from"] : row["own_to"]] = True
        yield row["words"], np.array(row["times"], np.int64), own


def train_spelling(runs: DataFrame, groups: DataFrame) -> SpellingModel:
    """The model from the counts of byte runs and all words."""
    table = runs.orderBy("gram").toArrow()
    model = SpellingModel.of(table["gram"].to_numpy().astype(np.uint64), table["times"].to_numpy())
    shared = groups.sparkSession.sparkContext.broadcast(model)

    def fit(batches):
        learned, total = BitModel(), 0.0
        for words, times, own in _rows(batches):
            for word, byte, seen in shared.value.later_bytes(Spelling(words), times, own & (times > 0)):
                learned.learn(seen, byte, times[word])
                total += float(times[word].sum())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((total, learned.weights, learned.outcomes))], pa.binary())], ["state"])

    states = [pickle.loads(bytes(row.state)) for row in groups.mapInArrow(fit, "state binary").collect()]
    total = sum(n for n, *_ in states)
    if total:
        model.later.weights = sum(n * weights for n, weights, _ in states) / total
        model.later.outcomes = sum(outcomes for *_, outcomes in states)
    return model


def count_pairs(blocks: DataFrame) -> DataFrame:
    """(of, part, found): how often training texts have each distinct pair of neighbours in a block.

    The pairs' hashes are cut into as many ranges as there are blocks.  A range
    adds up what all blocks have in it and answers each of them in the order of
    its hashes.
    """
    parts = np.uint64(max(blocks.count(), 1))

    def ask(batches):
        for row in _blocks(batches):
            pairs = Tokens(row["places"], row["words"]).pairs()
            learned, n = np.unique(pairs[np.repeat(row["training"], row["sizes"])], return_counts=True)
            pairs = np.unique(pairs)
            times = np.zeros(len(pairs), np.int64)
            times[np.searchsorted(pairs, learned)] = n
            part = ((pairs >> np.uint64(32)) * parts >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for a, b in zip(cuts, cuts[1:]):
                steps = np.diff(pairs[a:b], prepend=np.uint64(0))
                columns = [pa.array([part[a]]), pa.array([row["block"]]), pa.array([_planes(steps)]), pa.array([_planes(times[a:b])])]
                yield pa.RecordBatch.from_arrays(columns, ["part", "of", "pairs", "times"])

    def answer(asked: pa.Table) -> pa.Table:
        pairs = [np.cumsum(_from_planes(p.as_py(), np.uint64), dtype=np.uint64) for p in asked["pairs"]]
        times = np.concatenate([_from_planes(t.as_py(), np.int64) for t in asked["times"]])
        distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(at, times, len(distinct)).astype(np.int64)[at]
        found = np.split(total, np.cumsum([len(p) for p in pairs])[:-1])
        return pa.table({"of": asked["of"], "part": asked["part"], "found": pa.array([_planes(f) for f in found], pa.binary())})

    asked = blocks.select("block", "training", "sizes", "places", "words").mapInArrow(ask, "part long, of long, pairs binary, times binary")
    return asked.groupBy("part").applyInArrow(answer, "of long, part long, found binary")


def score_documents(docs: DataFrame) -> DataFrame:
    """Token counts and log10 probabilities of every document.

    `docs` has doc_id, text and `training`, which says what to learn from.
    Tokens are the words between ASCII white space with A-Z as a-z, and an end
    for each text.  n_known counts tokens that training texts hold; train_tokens
    is the number of training tokens; base_score adds up the tokens' smoothed
    frequencies; score is the model's log10 probability of the tokens in their
    order and bits_per_byte the bits that this takes per byte of text, null for
    empty ones.  A null text counts as empty and has the end only.  Repeated rows
    each get a row.
    """
    spark = docs.sparkSession
    blocks = written(pack_documents(docs), "packed-documents")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "times")).alias("place", "x"))
    entries = entries.select("block", "place", F.col("x.words").alias("word"), F.col("x.times").alias("times"))
    groups = written(group_words(entries), "word-groups")
    model = train_spelling(count_byte_runs(blocks), groups)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for words, times, own in _rows(batches):
            found = pa.table({"word": pa.array(words, pa.binary()), "times": times, "score": shared.value.score_rest(words, times, own)})
            yield from found.filter(pa.array(own)).to_batches()

    scored = written(groups.mapInArrow(score, "word binary, times long, score double"), "word-scores")
    starts = spark.sparkContext.broadcast(model.starts())
    tokens, distinct = scored.filter("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    of_block = entries.select(F.col("block").alias("of"), "place", "word").join(scored, "word").drop("word")
    of_block = of_block.unionByName(count_pairs(blocks), allowMissingColumns=True)

    def finish(packed: pa.Table, facts: pa.Table) -> pa.Table:
        row = packed.slice(0, 1).to_pylist()[0]
        of_word = facts.filter(facts["place"].is_valid())
        times, rest = np.zeros(len(of_word)), np.zeros(len(of_word))
        place = of_word["place"].to_numpy()
        times[place], rest[place] = of_word["times"].to_numpy(), of_word["score"].to_numpy()
        answers = facts.filter(facts["part"].is_valid()).select(["part", "found"]).sort_by("part")
        in_pairs = np.concatenate([_from_planes(f.as_py(), np.int64) for f in answers["found"]])
        text = Tokens(row["places"], row["words"])
        spelt = rest[text.at]
        for token, gram in text.starts():
            spelt[token] += starts.value.of(gram)
        pairs = text.pairs()
        distinct_pairs, scores = np.unique(pairs), spelt + math.log10(SPELLING_WEIGHT)
        for begin in range(0, len(pairs), TOKENS_AT_ONCE):
            some = slice(begin, begin + TOKENS_AT_ONCE)
            together = in_pairs[np.searchsorted(distinct_pairs, pairs[some])]
            np.log10(together + SPELLING_WEIGHT * 10.0 ** spelt[some], where=together > 0, out=scores[some])
            scores[some] -= np.log10(times[text.before[some]] + SPELLING_WEIGHT)
        sizes, lengths = np.array(row["sizes"]), np.array(row["lengths"])
        begins = np.cumsum(sizes) - sizes
        base = np.log10((times + 1) / (tokens + distinct + 1))
        score = np.add.reduceat(scores, begins)
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "training": pa.array(row["training"], pa.bool_()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((times > 0)[text.at].astype(np.int64), begins), pa.int64()),
                "train_tokens": pa.array(np.full(len(sizes), tokens), pa.int64()),
                "base_score": np.add.reduceat(base[text.at], begins),
                "score": score,
                "bits_per_byte": pa.array(-score * math.log2(10) / np.maximum(lengths, 1), mask=lengths == 0),
            }
        )

    kind = (
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
        "bits_per_byte double"
    )
    packed = blocks.select("block", "doc_ids", "training", "sizes", "lengths", "places", "words")
    return packed.groupBy("block").cogroup(of_block.groupBy("of")).applyInArrow(finish, kind)


def run_context_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document from a model that has not seen the held-out seventh."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", _is_training().alias("training"))
    return score_documents(docs).withColumn("held_out", ~F.col("training")).drop("training")
