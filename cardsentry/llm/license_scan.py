"""Licence notices in documents, found exactly and with a few edits.

Exact phrases are looked up in the normalised words.  Notices, and phrases that
stand outside one, may carry edits: a notice with at most k edits holds one of
its k + 1 pieces unchanged, so one pass over the text for all pieces finds every
candidate place, and bounded fuzzy matching of the notice there confirms it and
gives its span.  Words that tell licences apart, such as version numbers, must be
the notice's own.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import read_documents, text_blocks

#: Phrases that count wherever their words stand consecutively.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Notices looked for with edits, in normalised words.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("licensed under cc by sa", "cc-by-sa"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl-3"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("mozilla public license version 2 0", "mpl-2"),
    ("all rights reserved", "all-rights-reserved"),
)

#: One edit is allowed for each so many characters of a notice.  Shorter ones must
#: be exact: "cc by nd", another licence, is one edit away from "cc by nc".
CHARS_PER_EDIT = 15

#: Words besides numbers that tell one licence from another.
TELLING = {"nc", "nd", "sa", "lesser", "affero"}

#: A-Z in lower case, every other ASCII character but a-z and 0-9 a space.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)

SCAN_TYPE = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label string, begin_word long, end_word long, edits int>>"
)


@dataclass(frozen=True)
class Notice:
    """A notice text, its label and the edits it may carry."""

    text: str
    label: str

    @property
    def edits(self) -> int:
        return len(self.text) // CHARS_PER_EDIT

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f"(?b)(?:{regex.escape(self.text)}){{e<={self.edits}}}")

    def pieces(self) -> list[tuple[str, int]]:
        """One piece more than edits, each with the offset at which it ends."""
        n = self.edits + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return [(self.text[a:b], b) for a, b in zip(cuts, cuts[1:])]


def _telling(text: str) -> list[str]:
    return [word for word in text.split() if word.isdigit() or word in TELLING]


def _same_licence(text: str, match: regex.Match, notice: Notice) -> bool:
    """Whether the telling words from a match on are the notice's, or the first of them up to the match's end."""
    wanted = _telling(notice.text)
    begin = text.rfind(" ", 0, match.start() + 1) + 1
    end = text.find(" ", max(match.end() - 1, 0))
    end = len(text) if end < 0 else end
    found = _telling(text[begin:end])
    following = text[end : end + 16].split()[:1]
    if len(found) < len(wanted) and following:  # an edit may have left out the last number
        found += _telling(following[0])
    return found == wanted or 0 < len(found) < len(wanted) and found == wanted[: len(found)]


class Spans:
    """Stretches that don't overlap, in order."""

    def __init__(self):
        self.begins: list[int] = []
        self.ends: list[int] = []

    def add(self, begin: int, end: int) -> bool:
        """Add a stretch unless it overlaps another; whether it was added."""
        at = bisect_left(self.begins, end)
        if at and self.ends[at - 1] > begin:
            return False
        self.begins.insert(at, begin)
        self.ends.insert(at, end)
        return True


@lru_cache(maxsize=2)
def _seeds(notices: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    by_piece: dict[str, list[tuple[Notice, int]]] = {}
    for text, label in notices:
        notice = Notice(text, label)
        for piece, end in notice.pieces():
            by_piece.setdefault(piece, []).append((notice, end))
    automaton = ahocorasick.Automaton()
    for piece, uses in by_piece.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton


def find_notices(text: str, notices=NOTICES, kept: Spans | None = None) -> list[tuple[str, int, int, int, float]]:
    """(label, begin, end, edits, likeness) of each notice in a normalised text.

    Where notices overlap, the one with the fewest edits for its length stays;
    none overlaps those in `kept`, to which they are added.
    """
    kept = Spans() if kept is None else kept
    found, searched = [], {}
    for end, uses in _seeds(notices).iter(text):
        for notice, offset in uses:
            begin = end + 1 - offset
            if begin < searched.get(notice, -1):
                continue
            match = notice.pattern.search(
                text, max(0, begin - notice.edits), begin + len(notice.text) + notice.edits
            )
            if match and _same_licence(text, match, notice):
                searched[notice] = match.end()
                edits = sum(match.fuzzy_counts)
                found.append((edits / len(notice.text), match.start(), match.end(), notice.label, edits))
    stay = [
        (label, begin, end, edits, 1 - unlike) for unlike, begin, end, label, edits in sorted(found) if kept.add(begin, end)
    ]
    return sorted(stay, key=lambda x: x[1])


def scan_text(text: str, phrases=PHRASES, notices=NOTICES) -> dict:
    """The scan of one text; see `scan_licenses`."""
    words = text.encode().translate(_PLAIN).split()
    plain = f" {b' '.join(words).decode()} "
    places, base = [], set()
    for phrase, label in phrases:
        at = plain.find(f" {phrase} ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = plain.find(f" {phrase} ", at + 1)
    kept = Spans()
    fuzzy = sorted(find_notices(plain, notices, kept) + find_notices(plain, phrases, kept), key=lambda x: x[1])
    spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32) if places or fuzzy else np.zeros(0)

    def words_before(place: int) -> int:
        return int(np.searchsorted(spaces, place))

    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": words_before(min(places)) if places else None,
        "last_word": words_before(max(places)) if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {label for label, *_ in fuzzy})),
        "score": 1.0 if base else max((likeness for *_, likeness in fuzzy), default=0.0),
        "notices": [
            {
                "label": label,
                "begin_word": max(0, words_before(begin + 1) - 1),
                "end_word": words_before(end - 1),
                "edits": edits,
            }
            for label, begin, end, edits, _ in fuzzy
        ],
    }


_SCAN_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        (
            "notices",
            pa.list_(
                pa.struct(
                    [("label", pa.string()), ("begin_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int32())]
                )
            ),
        ),
    ]
)


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array([scan_text(t) for block in text_blocks(texts) for t in block], _SCAN_ARROW)


def scan_licenses(docs: DataFrame, text: str = "text", output: str = "licenses") -> DataFrame:
    """Add the struct `output` with the licence notices of each text.

    n_words: words of the text; n_base, first_word, last_word, base_labels:
    places of the exact phrases, their smallest and largest first word and
    their labels; notices: every notice or phrase found, edits allowed, with its first
    word and the word after its last; labels: those of both; score: 1 for an
    exact phrase, else the likeness of the best notice, 0 without one.  A null
    text counts as empty: no words, no places, empty labels, score 0.  Rows
    stay as they are, repeated ones too; an older column `output` is replaced.
    """
    return docs.withColumn(output, F.arrow_udf(_scan, SCAN_TYPE)(F.col(text)))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence scan of every document, one row each."""
    scanned = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.select("doc_id", "licenses.*")
