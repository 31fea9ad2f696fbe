"""The stages of the corpus pipeline on small tables: rows come through as they were."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_rows_unchanged(spark, sf0001):
    """Documents get columns whose names the stages use themselves, made up for the test."""
    docs = corpus_pipeline.read_documents(spark, sf0001)
    docs = docs.withColumns({c: F.concat(F.lit("own "), F.col("doc_id")) for c in ("n_words", "topic", "probability", "class_id")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count() and kept.exceptAll(docs).count() == 0


def test_near_duplicates_of_one_text_leave_one(spark, sf0001):
    docs = corpus_pipeline.read_documents(spark, sf0001).limit(40)
    copies = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1_000_000))
    kept = corpus_pipeline.drop_near_duplicates(spark, copies, sf0001)
    assert kept.count() == corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).count()


def test_last_stage_decodes_each_text(spark, sf0001):
    docs = corpus_pipeline.read_documents(spark, sf0001).filter("length(text) between 1 and 500").limit(20)
    encoded = {r.doc_id: r for r in corpus_pipeline.encode_pieces(spark, docs, sf0001).collect()}
    assert set(encoded) == {r.doc_id for r in docs.collect()}
    assert all(len(r.piece_ids) == r.n_tokens > 1 and r.decoded for r in encoded.values())
