"""Every operator over small odd tables, and exact results where a plain computation gives them."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsentry.llm import (
    context_mixing,
    dart_minhash,
    decision_lists,
    license_scan,
    piece_encoding,
    quality_classifier,
    raking,
    token_counts,
    vantage_trees,
    virtual_slots,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string, topic string"
WORDS = "the of and a to in is that for was on with as by at from rain river stone field light".split()


def _prose(seed, n=80):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(n))


# Made up for the tests: nulls, an empty text, a very long one, repeated rows and clashing column names.
TEXTS = [
    None,
    "",
    " \n\t ",
    "Released under the MIT Licence.",
    "x",
    _prose(1),
    _prose(1) + " end",
    _prose(2),
    _prose(3, 30_000),
    "日本語 <|endoftext|> <s> é\0ü  don't  stop",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", "old", "old", "old") for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (None, _prose(1), None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_license_scan_finds_exact_and_edited_notices(odd_docs, no_docs):
    found = license_scan.scan_text("Under the MIT License. Licenced undr the Apache License version 2.0; cc-by-nc")
    assert (found["n_base"], found["first_word"], found["last_word"]) == (3, 0, 12)
    assert found["base_labels"] == "apache-2,cc-by-nc,mit" and found["score"] == 1
    scanned = {r.doc_id: r.licenses for r in license_scan.scan_licenses(odd_docs).collect()}
    assert scanned[3].labels == "mit" and scanned[3].n_base == 0 and 0.9 < scanned[3].score < 1
    assert (scanned[3].notices[0].begin_word, scanned[3].notices[0].end_word) == (0, 5)
    assert scanned[0].n_words == 0 and scanned[5].labels == "" and scanned[5].score == 0
    assert license_scan.scan_licenses(no_docs).count() == 0


@pytest.mark.parametrize(
    ("text", "labels"),  # made up for the test
    [
        ("Distributed under the MIT Licence.", "mit"),
        ("available under the mit licence", "mit"),
        ("See the Apache Licence, version 2.0", "apache-2"),
        ("See the Apache License, version 1.1", ""),
        ("a cc by new stone", ""),
        ("Licensed under the Apache License, Version 1.1", ""),
        ("Licensed under CC BY-ND", ""),
        ("GNU General Public License version 1", ""),
        ("Mozilla Public License version 1.1", ""),
        ("Mozilla Public Licence, version 2.", "mpl-2"),
        ("(c) Rain and River. All rights reserved.", "all-rights-reserved"),
    ],
)
def test_edited_phrases_need_no_lead_in(text, labels):
    found = license_scan.scan_text(text)
    assert found["labels"] == labels and (found["score"] > 0.9) == bool(labels)


def test_many_notices_in_one_text_are_counted():
    found = license_scan.scan_text("Released under the MIT License. " * 5000)
    assert (found["n_base"], len(found["notices"]), found["first_word"], found["last_word"]) == (5000, 5000, 1, 24996)


def test_edited_notices_equal_a_search_without_seeds():
    chosen = random.Random(4)
    notice = license_scan.Notice(*license_scan.NOTICES[0])
    for _ in range(300):
        text = list(notice.text)
        for _ in range(chosen.randrange(5)):
            text[chosen.randrange(len(text))] = chosen.choice(["", "q", "zz"])
        text = f" rain {''.join(text)} stone "
        found = license_scan.find_notices(text, (license_scan.NOTICES[0],))
        assert bool(found) == bool(notice.pattern.search(text))


def test_token_counts_equal_the_library(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(odd_docs, path).select("text", "n_tokens").collect()
    assert len(rows) == len(TEXTS) + 4
    for r in rows:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_piece_encoding_equals_the_library(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_encoding.decode_documents(piece_encoding.encode_documents(odd_docs, path), path).collect()
    for r in rows:
        assert r.piece_ids == library.encode(r.text or "") + [library.eos_id()]
        assert r.decoded == library.decode(r.piece_ids)
    assert piece_encoding.encode_documents(no_docs, path).count() == 0


def test_shards_are_even_and_places_gapless(spark, odd_docs, no_docs, tmp_path):
    docs = odd_docs.unionByName(
        spark.range(100, 3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a"), F.col("id").cast("int") % 90).alias("text")),
        allowMissingColumns=True,
    ).filter("doc_id != 8 or doc_id is null")
    rows = virtual_slots.shard_documents(docs, 4, f"{tmp_path}/map").collect()
    assert len(rows) == docs.count()
    held, places = Counter(), {}
    for r in rows:
        held[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.slot)
    assert max(held.values()) - min(held.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert virtual_slots.read_slot_map(spark, f"{tmp_path}/map", 1).count() == virtual_slots.SLOTS
    assert virtual_slots.shard_documents(no_docs, 4, f"{tmp_path}/empty").count() == 0


def test_near_duplicates_join_copies_only(odd_docs, no_docs):
    classes = Counter((r.doc_id, r.class_id) for r in dart_minhash.near_duplicate_classes(odd_docs).collect())
    assert sum(classes.values()) == odd_docs.count()
    assert classes[5, 5] == 3 and classes[6, 5] == 1 and classes[None, 5] == 1
    assert classes[0, 0] == classes[1, 0] == classes[2, 0] == classes[None, 0] == 1
    assert classes[7, 7] == classes[8, 8] == classes[4, 4] == 1
    kept = sorted(r.doc_id for r in dart_minhash.drop_near_duplicates(odd_docs).collect())
    assert kept == [0, 3, 4, 5, 7, 8, 9]
    assert dart_minhash.near_duplicate_classes(no_docs).count() == 0


def test_texts_that_share_an_id_both_stay(spark):
    docs = spark.createDataFrame([(1, _prose(1)), (1, _prose(2)), (1, _prose(2)), (2, _prose(2) + " end")], "doc_id long, text string")
    assert sorted(r.text for r in dart_minhash.drop_near_duplicates(docs).collect()) == sorted([_prose(1), _prose(2)])


def test_large_groups_of_copies_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(dart_minhash, "BLOCK_SETS", 16)
    chosen, texts = random.Random(8), []
    for _ in range(120):  # each copy has up to five words of the original replaced
        words = _prose(5, 120).split()
        for _ in range(chosen.randrange(6)):
            words[chosen.randrange(120)] = f"new{chosen.randrange(10**6)}"
        texts.append(" ".join(words))
    runs = [{tuple(t.split()[i : i + 5]) for i in range(116)} for t in texts]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicate_classes(docs).collect()}
    assert 1 < len(set(expected)) < 100 and [found[i] for i in range(len(texts))] == expected


def test_dart_signatures_estimate_weighted_similarity():
    values = np.random.default_rng(1)
    element = values.integers(0, 2**63, 60).astype(np.uint64)
    a = values.random(60) * 3
    b = a * values.uniform(0.5, 1.5, 60)
    x, y = dart_minhash.dart_signatures(np.repeat([0, 1], 60), np.r_[element, element], np.r_[a, b], 2, 4096)
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_rules_learn_from_labels_and_counts_are_exact(spark, odd_docs, no_docs):
    counted = {r.doc_id: r for r in decision_lists.text_statistics(odd_docs).collect() if r.doc_id is not None}
    assert (counted[0].n_words, counted[2].n_words, counted[8].n_words) == (0, 0, 30_000)
    text = "a b c a b c d\nx y\nx y\n\n\n$ $"  # made up
    row = decision_lists.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 13, 2, 1, 6)
    labelled = [(i, ("$$ " if i % 4 == 0 else "") * 60 + _prose(i), int(i % 4 > 0)) for i in range(400)]
    known = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    known = decision_lists.with_shares(decision_lists.text_statistics(known))
    rules = decision_lists.learn_rules(known)
    wrong = known.filter((decision_lists.verdict(rules) == 0) != (F.col("quality") == 1))
    assert rules and wrong.count() == 0
    empty = decision_lists.with_shares(decision_lists.text_statistics(no_docs)).withColumn("quality", F.lit(1))
    assert decision_lists.learn_rules(empty) == []


def test_quality_classifier_separates_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i, _prose(i) if i % 3 else _prose(i).replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train_quality_model(known.filter("doc_id < 400"))
    scored = known.filter("doc_id >= 400").withColumn("score", quality_classifier.quality_score(model))
    assert scored.filter((F.col("score") >= 0.7) != (F.col("quality") == 1)).count() == 0
    assert odd_docs.withColumn("score", quality_classifier.quality_score(model)).filter("score between 0 and 1").count() == 14
    assert quality_classifier.train_quality_model(no_docs.withColumn("quality", F.lit(1))).scores(["a"])[0] == 0.5


def test_text_scores_count_tokens_and_prefer_known_words(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("training", F.lit(True))
    extra = spark.createDataFrame([(50, "the1 of2 and3", False), (51, "qzx9 wvk8 jjq7", False)], "doc_id long, text string, training boolean")
    rows = {r.doc_id: r for r in context_mixing.score_documents(docs.unionByName(extra, allowMissingColumns=True)).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 1 and rows[8].n_tokens == 30_001
    assert rows[51].n_known == 1 and rows[50].n_known == 4
    assert rows[51].score < rows[50].score < 0 and rows[51].base_score < rows[50].base_score < 0
    assert context_mixing.score_documents(no_docs.withColumn("training", F.lit(True))).count() == 0


def test_bit_probabilities_of_all_continuations_sum_to_one():
    values = np.random.default_rng(2)
    grams = np.unique(values.integers(0, 2**40, 5000).astype(np.uint64) & np.uint64(0x0303030FFF) | np.uint64(0x2000000000))
    times = values.integers(0, 9, len(grams))
    after = (grams[7] >> np.uint64(8) << np.uint64(8)) + np.arange(256, dtype=np.uint64)
    model = context_mixing.BitModel()
    contexts = context_mixing.ByteContexts(grams, times)
    for _ in range(2):  # before and after learning
        seen = contexts.seen(after)
        log = model.log10_probabilities(np.concatenate([seen, seen[-1:]]), after)
        assert abs((10**log).sum() - 1) < 1e-9
        seen = contexts.seen(grams)
        model.learn(np.concatenate([seen, seen[-1:]]), grams, times)


def test_word_contexts_count_all_words_that_begin_alike():
    chosen = random.Random(6)
    words = {"".join(chosen.choice("ab\1") for _ in range(chosen.randrange(1, 9))).encode() for _ in range(300)}
    words = sorted(words, key=lambda w: w + b" ")
    times = np.array([chosen.choice([0, 1, 2**25]) for _ in words])
    spelling = context_mixing.Spelling(words)
    seen = spelling.seen_in_words(times)
    bits = ["".join(f"{b:08b}" for b in w + b" ") for w in words]
    for word, place in zip(*spelling.inner(4)):
        at = 8 * (place - spelling.begins[word])
        for n in range(9):
            start = bits[word][: at + n]
            assert seen[n, place] == sum(t for b, t in zip(bits, times) if b.startswith(start))


def test_word_contexts_are_whole_where_many_words_begin_alike():
    chosen = random.Random(7)
    words = list({b"same" + "".join(chosen.choice("ab\1") for _ in range(chosen.randrange(9))).encode() for _ in range(900)})
    times = [chosen.choice([0, 1, 5]) for _ in words]
    (ordered, counts, *_), = context_mixing.bounded_groups(words, times)
    assert sorted(zip(ordered, counts)) == sorted(zip(words, times))
    whole = context_mixing.Spelling(ordered)
    seen, found = whole.seen_in_words(counts), []
    for some, n, begin, end in context_mixing.bounded_groups(words, times, most=300):
        assert sum(map(len, some)) < 900
        part = context_mixing.Spelling(some)
        seen_in_part = part.seen_in_words(n)
        for i in range(begin, end):
            at, there = part.begins[i], whole.begins[len(found)]
            assert some[i] == ordered[len(found)]
            later = np.arange(4, part.sizes[i])
            assert (seen_in_part[:, at + later] == seen[:, there + later]).all()
            found.append(some[i])
    assert found == ordered


def test_known_runs_have_the_counts_of_their_contexts():
    values = np.random.default_rng(4)
    grams = np.unique(values.integers(0, 2**40, 3000).astype(np.uint64) & np.uint64(0x0303030F0F))
    contexts = context_mixing.ByteContexts(grams, values.integers(0, 9, len(grams)))
    runs = context_mixing.KnownRuns(grams, contexts)
    assert (runs.seen(runs.rows(grams[::3])) == contexts.seen(grams[::3])).all()


def test_a_dictionary_is_spelt_some_words_at_a_time(monkeypatch):
    text = b"the rain falls on a river of stone and  the rain".split() + [b""] + [b"a", b""]  # made up for the test
    words = list(dict.fromkeys(text))
    places = context_mixing._planes(np.array([words.index(w) for w in text], np.int32))
    whole = [(t.tolist(), g.tolist()) for t, g in context_mixing.Tokens(places, words).starts()]
    spelt = []

    class Noted(context_mixing.Spelling):
        def __init__(self, some):
            spelt.append(len(some))
            super().__init__(some)

    monkeypatch.setattr(context_mixing, "Spelling", Noted)
    monkeypatch.setattr(context_mixing, "WORDS_AT_ONCE", 4)
    assert [(t.tolist(), g.tolist()) for t, g in context_mixing.Tokens(places, words).starts()] == whole
    assert sum(spelt) == len(words) and max(spelt) == 4


def test_text_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "the rain falls on a river of stone " * 3, True) for i in range(50)]  # made up for the test
    rows += [(100, "the rain falls on a river of stone", False), (101, "stone a falls river the of on rain", False), (102, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    found = {r.doc_id: r for r in context_mixing.score_documents(docs).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score) and found[100].score > found[101].score + 3
    assert found[100].bits_per_byte == pytest.approx(-found[100].score * np.log2(10) / 34) and found[102].bits_per_byte is None


def test_mixing_meets_reachable_targets(spark, odd_docs, no_docs):
    cells = [(s, g, t, 1000 * (i + 1)) for i, (s, g, t) in enumerate((s, g, t) for s in "ab" for g in "xy" for t in "pq")]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    half = {m: cells.groupBy(F.col(m).alias("value")).agg(F.lit(0.5).alias("share")) for m in raking.MARGINS}
    rows = raking.rake(cells, half, keep=0.3).collect()
    for margin in raking.MARGINS:
        totals = Counter()
        for r in rows:
            totals[r[margin]] += r.wanted
        assert all(abs(t / (0.15 * 36_000) - 1) < 0.01 for t in totals.values())
    mixed = raking.mix_documents(odd_docs).collect()
    assert len(mixed) == 14 and all(0 <= r.probability <= 1 for r in mixed)
    assert raking.mix_documents(no_docs).count() == 0


def test_neighbours_equal_brute_force_without_relaxing(spark):
    values = np.random.default_rng(3)
    vectors = values.normal(size=(700, 8)).astype(np.float32)
    vectors[300:420] = vectors[7]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (904, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vantage_trees.nearest_neighbours(table, F.col("id") % 50 == 0, 5, relax=1.0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    for query in range(0, 700, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        want = np.lexsort((np.arange(700), -score))[:5].tolist()
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == want
    assert vantage_trees.nearest_neighbours(table.limit(0), F.col("id") % 50 == 0, 5).count() == 0


def test_copies_of_queries_for_each_tree_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vantage_trees, "SHARD_ROWS", 16)
    values = np.random.default_rng(4).normal(size=(600, 4)).tolist()
    table = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>")
    found = vantage_trees.nearest_neighbours(table, F.col("id") % 50 == 0, 5, relax=1.0)
    assert len(found.collect()) == 60
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "Join" in plan and "BroadcastExchange" not in plan


def test_pieces_fit_as_merging_tells():
    codec = piece_encoding.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chosen, pieces = random.Random(5), list(codec.ids)
    pairs = [(chosen.choice(pieces), chosen.choice(pieces[:n])) for n in (300, 30_000) for _ in range(3000)]
    pairs += [(p[:i], p[i:]) for p in chosen.sample(pieces, 500) for i in range(1, len(p)) if p[:i] in codec.ids and p[i:] in codec.ids]
    assert all(codec.compatible(a, b) == (codec.merge(a + b) == [a, b]) for a, b in pairs)


def test_texts_encoded_together_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library = piece_encoding.PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    chosen = random.Random(6)
    texts = ["".join(chosen.choices("aeinrst▁ \nübc日語0195.,'", k=chosen.randrange(60))) for _ in range(2000)]
    assert codec.encode_all(texts) == [library.encode(t) for t in texts]
