"""Repeated passages, vector codes and hard negatives against brute-force versions on small odd tables."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from cardsentry.llm import hard_negatives, repeated_passages, vector_codes
from cardsentry.llm.repeated_passages import WINDOW


def _without_repeats(rows):
    """What `remove_repeated_passages` returns, window by window."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - WINDOW + 1 if doc_id is not None else 0):
            window = tuple(words[i : i + WINDOW])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - WINDOW + 1 if doc_id is not None else 0):
            if first[tuple(words[i : i + WINDOW])] < doc_id:
                gone.update(range(i, i + WINDOW))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def passages():
    """Made up for the tests: few distinct words, a passage in many texts, null, empty and long texts, repeated rows."""
    rng = random.Random(3)
    words = ["a", "b", "c ", "dé", "the", "\tq", " "]
    rows = [
        (rng.choice([None, *range(60)]), " ".join(rng.choices(words, k=rng.choice([0, 5, 13, 14, 40, 300])))) for _ in range(80)
    ]
    passage = " ".join(map(str, range(40)))
    rows += [(100 + i, f"x{i} y{i} {passage} z{i}") for i in range(50)]
    return rows + [(200, None), (201, ""), (202, "j " * 5000), (203, "j " * 50), (7, passage), (7, passage), (None, passage)]


@pytest.mark.parametrize("counted_rows", [200_000, 50])
def test_repeated_passages_equal_a_window_by_window_search(spark, passages, counted_rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COUNTED_ROWS", counted_rows)
    docs = spark.createDataFrame([(*r, "old", 1) for r in passages], "doc_id long, text string, identity string, begin int")
    found = repeated_passages.remove_repeated_passages(docs.repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == _without_repeats(passages)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_windows_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeated_passages, "mixed", lambda x: x * np.uint64(0))
    codes = np.array([*range(14), *range(13)])
    group = repeated_passages._same_windows(codes, np.array([0, 1, 14]))
    assert group[0] == group[2] != group[1]


def test_passages_of_a_stored_table_equal_a_window_by_window_search(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()]
    found = repeated_passages.run_repeated_passages(spark, odd)
    assert sorted(map(tuple, found.collect()), key=str) == _without_repeats(rows)


def _usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def _codes(rows, parts=8, entries=16, rounds=6):
    """What `compress_vectors` returns, comparing every part with every entry."""
    kept = sorted(((i, label, [math.floor(4096 * x) for x in v]) for i, label, v in rows if _usable(v)), key=lambda r: (r[0], r[2]))
    width = len(kept[0][2]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        held = [[[] for _ in book] for book in books]
        for c in cut:
            for p in range(parts):
                held[p][nearest(c[p], p)[1]].append(c[p])
        books = [
            [[sum(x) // len(h) for x in zip(*h)] if h else entry for h, entry in zip(held[p], books[p])] for p in range(parts)
        ]
    found = [[nearest(c[p], p) for p in range(parts)] for c in cut]
    errors = {}
    for (_, label, _), f in zip(kept, found):
        errors[label] = errors.get(label, 0) + sum(e for e, _ in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(
        (i, "".join(f"{e:02x}" for _, e in f), sum(e for e, _ in f), errors[label], digest) for (i, label, _), f in zip(kept, found)
    )


def _vectors(n, seed, size=16):
    """Made up for the tests: clustered vectors with ties, repeats, nulls and non-finite components."""
    rng = random.Random(seed)
    rows = [(i, rng.choice([None, 0, 1, 2]), [round(4 * rng.gauss(i % 3, 1)) / 4 for _ in range(size)]) for i in range(n)]
    rows += [(n + i, 1, rows[5][2]) for i in range(30)] + [(n + 30, 0, None), (n + 31, 0, [None] * size), (n + 32, 0, [math.nan] * size)]
    return rows + [(n + 33, 0, [math.inf] * size), (n + 34, 2, [0.0] * size)]


VECTORS = "vec_id long, label int, embedding array<float>, vector string, code string"


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "old", "old") for r in rows], VECTORS)


@pytest.mark.parametrize("n", [3, 335])
def test_vector_codes_equal_a_plain_search(spark, n):
    rows = _vectors(300, 7)[:n]
    found = vector_codes.compress_vectors(_frame(spark, rows).repartition(3))
    assert sorted(map(tuple, found.collect())) == _codes(rows)


def test_vector_steps_on_empty_and_uneven_tables(spark):
    none, uneven = _frame(spark, []), _frame(spark, [(1, 1, [1.0] * 8), (2, 1, [1.0] * 16)])
    assert vector_codes.compress_vectors(none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, "true").count() == 0
    with pytest.raises(ValueError, match="8 to 16"):
        vector_codes.compress_vectors(uneven)
    with pytest.raises(ValueError, match="8 to 16"):
        hard_negatives.mine_hard_negatives(uneven, "true")


def _negatives(rows, every, positives=5, negatives=10):
    """What `mine_hard_negatives` returns, scoring all pairs."""
    kept = [(i, label, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, label, v in rows if label is not None and _usable(v)]
    out = []
    for i, label, v in kept:
        if i % every:
            continue
        scores = sorted((-int(v @ w), j, other) for j, other, w in kept if j != i)
        for positive, p, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out += [(i, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [64, 8192])
def test_hard_negatives_equal_scoring_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 4)
    rows = _vectors(300, 1)
    found = hard_negatives.mine_hard_negatives(_frame(spark, rows), "vec_id % 4 = 0")
    assert sorted(map(tuple, found.collect())) == _negatives(rows, 4) != []


def test_scores_outside_their_bounds_are_not_computed():
    rng = np.random.default_rng(0)
    anchors = 1000 + rng.normal(size=(20, 8)).round(3)
    candidates = rng.normal(size=(500, 8)) * 100
    exact = anchors @ candidates.T
    scored = 0
    for anchor, rows, scores in hard_negatives.bounded_scores(anchors, candidates, lambda a, low, high: high >= 200_000):
        assert set(np.flatnonzero(exact[anchor] >= 200_000)) <= set(rows) and np.allclose(scores, exact[anchor, rows])
        scored += len(rows)
    assert scored < exact.size / 2
