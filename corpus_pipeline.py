"""From raw documents to tokens for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of `documents`; the last returns ids and decoded text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import dart_minhash, decision_lists, piece_encoding, quality_classifier, raking
from cardsentry.llm.texts import maybe_in, read_documents, written
from cardsentry.session import read_table

#: Documents that are less likely good than this go.
LEAST_QUALITY = 0.5


def with_whole_row(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a step uses and the row as it is, so that what the step adds replaces none of it."""
    return docs.select(F.struct(*docs.columns).alias("whole_row"), *used)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, takes for good."""
    model = quality_classifier.learn_from_labels(spark, read_documents(spark, sf_dir), sf_dir)
    return docs.filter(quality_classifier.quality_score(model) >= LEAST_QUALITY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no learned rule for bad texts covers."""
    labels = read_table(spark, sf_dir, "labels")
    labelled = maybe_in(read_documents(spark, sf_dir).select("doc_id", "text"), labels, "doc_id", "labelled").filter("labelled")
    known = written(decision_lists.text_statistics(labelled).drop("text"), "known-statistics")
    rules = decision_lists.learn_from_labels(spark, known, sf_dir)
    judged = decision_lists.with_shares(decision_lists.text_statistics(with_whole_row(docs, "text")))
    return judged.filter(decision_lists.verdict(rules) == 0).select("whole_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return dart_minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of tokens."""
    rows = with_whole_row(docs, "doc_id", "text", "source", "lang")
    return raking.mix_documents(rows).filter("sampled").select("whole_row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, the ids of each text with an end id, how many they are, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.round_trip(docs.select("doc_id", "text"), model).drop("text")
    return encoded.withColumn("n_tokens", F.size("piece_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written as Parquet and read again by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
