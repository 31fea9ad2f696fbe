"""SentencePiece encoding by backtracking over longest matches, and decoding.

Merging symbols pair by pair gives each text one encoding, and a sequence of
pieces is that encoding exactly when every two neighbours are what merging
their joint text gives.  So the encoder walks the text from the left, takes the
longest piece that is compatible with the one before it, and steps back where
no piece fits.  The encoding of a prefix is unique as well, so a position from
which the rest could not be reached needs no second try; such positions are
bits of one integer.

The new stretches of a block are walked together as numpy arrays, each one step
on or back at a time; the last few, and those with unknown characters, alone.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import read_documents, text_blocks

#: Stretches of text and pairs of pieces that a task remembers.
MOST_KNOWN = 300_000

#: Places for pairs of pieces whose compatibility the joint walk remembers, as a
#: power of two, and the fewest stretches that it goes on with.
PAIR_BITS = 21
FEWEST = 16

_SPACE = "▁"
_NEVER = float("-inf")


class PieceCodec:
    """Encodes and decodes as the byte-pair SentencePiece model in a file does."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.end = model.eos_id()
        self.matches = ahocorasick.Automaton()
        self.pieces_in_order = list(self.ids)
        number = {piece: n for n, piece in enumerate(self.pieces_in_order)}
        self.single = np.full(0x110000, -1, np.int32)  # pieces of one character by its number
        for piece, n in number.items():
            if len(piece) == 1:
                self.single[ord(piece)] = n
            else:
                self.matches.add_word(piece, n)
        self.matches.make_automaton()
        self.shorter = {piece: self._shorter(piece) for piece in self.ids}
        # The same for pieces by number; -1 is none.
        self.id_of = np.array(list(self.ids.values()))
        self.size = np.array([len(piece) for piece in self.ids])
        self.shorter_of = np.array([number.get(self.shorter[piece], -1) for piece in self.ids])
        self.pair_keys, self.pair_fits = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)
        # No piece holds a space mark after another character, nor a line end:
        # text can be cut there, and words that come again are looked up.
        if any(re.search(f"[^{_SPACE}]{_SPACE}|\n", piece) for piece in self.ids):
            raise ValueError("the model has pieces that reach over a space or a line end")
        self.stretches = re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.joins: dict[str, tuple[str, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin and end."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, without begin and end."""
        known, found = self.known, [self.stretches.findall(self.model.normalize(t)) for t in texts]
        if len(known) > MOST_KNOWN:
            known.clear()
        new = [stretch for stretch in set(chain.from_iterable(found)) if stretch not in known]
        for stretch, ids in zip(new, self._walk_together(new)):
            known[stretch] = ids or tuple(chain.from_iterable(map(self._ids_of, self.pieces(stretch))))
        return [list(chain.from_iterable(map(known.__getitem__, stretches))) for stretches in found]

    def _walk_together(self, stretches: list[str]) -> list[tuple[int, ...]]:
        """The ids of each stretch, or none where it is left to be walked alone."""
        text = "\n".join(stretches)  # no piece reaches over a line end
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        end = np.cumsum(size + 1) - 1
        matches = np.fromiter(chain.from_iterable(self.matches.iter(text)), np.int64).reshape(-1, 2)
        arrived = np.full(len(text) + 1, -1)  # the piece that ends at a place, and the longest that starts there
        longest = np.append(self.single[np.frombuffer(text.encode("utf-32-le"), np.uint32)], -1).astype(np.int64)
        failed = np.zeros(len(text) + 1, bool)
        # Matches come by their ends, so the last one kept for a place is the longest.
        longest[matches[:, 0] + 1 - self.size[matches[:, 1]]] = matches[:, 1]
        which, at = np.arange(len(stretches)), end - size
        piece, done = longest[at], np.zeros(len(stretches), bool)
        while len(which) >= FEWEST:
            none = piece < 0
            before, after = arrived[at], at + self.size[piece]
            fits = ~none & ~failed[np.where(none, 0, after)]
            asked = np.flatnonzero(fits & (before >= 0))
            fits[asked] = self._fit(before[asked], piece[asked])
            arrived[after[fits]] = piece[fits]
            failed[at[none]] = True
            shorter = self.shorter_of[np.where(none, before, piece)]
            at = np.where(fits, after, np.where(none, at - self.size[before], at))
            piece = np.where(fits, longest[at], shorter)
            ended = fits & (at == end[which])
            done[which[ended]] = True
            on = ~ended & ~(none & (before < 0))
            which, at, piece = which[on], at[on], piece[on]
        which = np.flatnonzero(done)
        at, begin, walked, taken = end[which], (end - size)[which], [which[:0]], [which[:0]]
        while len(which):  # from the ends back
            piece = arrived[at]
            walked.append(which)
            taken.append(piece)
            at = at - self.size[piece]
            on = at > begin
            which, at, begin = which[on], at[on], begin[on]
        walked, taken = np.concatenate(walked[::-1]), np.concatenate(taken[::-1])
        ids = self.id_of[taken[np.argsort(walked, kind="stable")]].tolist()
        ends = np.cumsum(np.bincount(walked, minlength=len(stretches))).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`compatible` for pairs of pieces by number."""
        key = left * len(self.size) + right
        place = (key * 0x9E3779B1 >> 7) & (len(self.pair_keys) - 1)
        fits = self.pair_fits[place]
        new = np.flatnonzero(self.pair_keys[place] != key)
        if len(new):
            pairs, first, back = np.unique(key[new], return_index=True, return_inverse=True)
            names = self.pieces_in_order
            found = [self.compatible(names[a], names[b]) for a, b in zip(left[new][first].tolist(), right[new][first].tolist())]
            fits[new] = np.array(found)[back]
            self.pair_keys[place[new][first]], self.pair_fits[place[new][first]] = pairs, found
        return fits

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)

    def _shorter(self, piece: str) -> str | None:
        """The longest piece, or else single character, that a piece begins with."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), None)

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[f"<0x{b:02X}>"] for b in piece.encode()]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text; characters that no piece has stand alone."""
        # Matches come by their ends, so the last one kept for a place is the longest.
        names = self.pieces_in_order
        longest = {end + 1 - len(names[n]): names[n] for end, n in self.matches.iter(text)}
        taken, at, failed = [], 0, 0
        piece = longest.get(0, text[:1])
        while at < len(text):
            while piece:
                if not failed >> (at + len(piece)) & 1 and (not taken or self.compatible(taken[-1], piece)):
                    taken.append(piece)
                    at += len(piece)
                    piece = longest.get(at, text[at : at + 1])
                    break
                piece = self.shorter.get(piece)
            else:
                failed |= 1 << at
                last = taken.pop()
                at -= len(last)
                piece = self.shorter.get(last)
        return taken

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives the two again."""
        pair = (left, right)
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) > MOST_KNOWN:
                self.pairs.clear()
            fits = self.pairs[pair] = self._stay_apart(left, right)
        return fits

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo the joins that made two pieces, last ones first: at no time may their inner ends have been joined.

        Joins happen in the order of their scores, the left one of equals first.
        A piece that was made before one of its parts' scores would allow is
        merged anew instead.
        """
        score, limit, ties = self.scores, _NEVER, False
        while True:
            joint = score.get(left + right)
            if joint is not None and (joint > limit or ties and joint == limit):
                return False
            a = self._last_join(left) if len(left) > 1 else None
            b = self._last_join(right) if len(right) > 1 else None
            if a == () or b == ():
                return self.merge(left + right) == [left, right]
            if b and not (a and score[left] < score[right]):
                limit, ties, right = score[right], True, b[0]
            elif a:
                limit, ties, left = score[left], False, a[1]
            else:
                return True

    def _last_join(self, piece: str) -> tuple[str, ...]:
        """The two parts joined last to make a piece; nothing if the order of scores doesn't tell."""
        parts = self.joins.get(piece)
        if parts is None:
            parts = tuple(self.merge(piece, whole=False))
            own = self.scores[piece]
            ordered = len(parts) == 2 and all(len(p) == 1 or self.scores[p] > own and self._last_join(p) for p in parts)
            parts = self.joins[piece] = parts if ordered else ()
        return parts

    def merge(self, text: str, whole: bool = True) -> list[str]:
        """The pieces of a short text: join the best pair, the leftmost of equals, until none is left.

        Without `whole` the last two symbols stay apart.
        """
        symbols, score = list(text), self.scores.get
        joint = [score(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while len(joint) > (not whole) and (best := max(joint)) != _NEVER:
            at = joint.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del joint[at]
            if at:
                joint[at - 1] = score(symbols[at - 1] + symbols[at], _NEVER)
            if at < len(joint):
                joint[at] = score(symbols[at] + symbols[at + 1], _NEVER)
        return symbols


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str, text: str = "text", output: str = "piece_ids") -> DataFrame:
    """Add the column `output`: the ids of each text with an end id after them.

    `model` is the path of a SentencePiece model that every executor can open.
    A null or empty text has the end id only.  Rows stay as they are, repeated
    ones too; an older column `output` is replaced.
    """

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        ids = [pa.array(found + [codec.end], pa.int32()) for block in text_blocks(texts) for found in codec.encode_all(block)]
        return pa.ListArray.from_arrays(
            pa.array([0, *_running_total(map(len, ids))], pa.int32()), pa.concat_arrays(ids or [pa.array([], pa.int32())])
        )

    # Spark would encode again for every later use of the ids if it took the function for repeatable.
    return docs.withColumn(output, F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text)))


def _running_total(sizes) -> list[int]:
    total, out = 0, []
    for n in sizes:
        total += n
        out.append(total)
    return out


def decode_documents(docs: DataFrame, model: str, ids: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """Add the column `output`: the text of each row's ids; control ids have none, null counts as no ids."""

    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array((codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows), pa.string())

    return docs.withColumn(output, F.arrow_udf(decode, "string")(F.col(ids)))


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Add piece_ids and decoded as the two functions above do, in one pass with one Python worker a task."""

    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        ids, decoded = [], []
        for block in text_blocks(texts):
            for found in codec.encode_all(block):
                found.append(codec.end)
                ids.append(pa.array(found, pa.int32()))
                decoded.append(codec.decode(found))
        offsets = pa.array([0, *_running_total(map(len, ids))], pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(ids or [pa.array([], pa.int32())]))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["piece_ids", "decoded"])

    found = F.arrow_udf(both, "piece_ids array<int>, decoded string")(F.col("text"))
    kept = [c for c in docs.columns if c not in ("piece_ids", "decoded")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.*")


def run_piece_round_trip(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; the count of its ids and digests of ids and decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(read_documents(spark, data_dir).select("doc_id", "text"), model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
