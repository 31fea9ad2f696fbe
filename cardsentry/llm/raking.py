"""Mixing a corpus to target shares of sources, languages and topics.

Iterative proportional fitting scales the tokens of each (source, language,
topic) cell until the totals of every source, language and topic meet their
targets.  No cell can give more tokens than it has.  A document is then sampled
with its cell's calibrated probability.  All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.texts import read_documents, written

MARGINS = ("source", "lang", "topic")

#: Target shares are the present ones to this power, which lifts the small groups.
TEMPER = 0.7

#: The share of all tokens to sample.
KEEP = 0.5

SWEEPS = 12

#: Up to so many cells are broadcast to the documents; more are joined by a shuffle.
BROADCAST_CELLS = 50_000

#: Topics and marks of them, in lower case; the first that a text holds counts.
TOPICS = (
    ("legal", ("licen", "copyright", "all rights reserved")),
    ("contact", ("@", "http", "www.")),
    ("table", (" | ",)),
)


def topic_of(text: str = "text") -> Column:
    """The topic of a text by the marks in TOPICS, else prose; a null is prose too."""
    lower, topic = F.lower(F.col(text)), F.lit("prose")
    for name, marks in reversed(TOPICS):
        found = F.lit(False)
        for mark in marks:
            found |= F.contains(lower, F.lit(mark))
        topic = F.when(found, name).otherwise(topic)
    return topic


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """(value, share) of a margin: its present token shares to a power, scaled to sum to 1."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    total = raised.agg(F.sum("raised")).first()[0] or 1.0
    return raised.select(F.col(margin).alias("value"), (F.col("raised") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP, sweeps: int = SWEEPS) -> DataFrame:
    """Add `wanted`, the tokens to sample from each cell.

    `cells` has the margins and `tokens`; `targets` has (value, share) for each
    margin.  A value without a target gets nothing.  The last step of a sweep
    limits cells to the tokens they have, so a target that the corpus cannot
    meet is met as far as it goes.
    """
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for margin, target in targets.items():
        target = target.select(F.col("value").alias("_value"), F.col("share").alias(f"_{margin}"))
        cells = cells.join(target, F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = written(cells.withColumn("wanted", F.col("tokens") * F.lit(float(keep))), "cells")
    for sweep in range(1, sweeps + 1):
        for margin in targets:
            now = F.sum("wanted").over(Window.partitionBy(margin))
            scaled = F.col("wanted") * F.try_divide(F.coalesce(f"_{margin}", F.lit(0.0)) * budget, now)
            cells = cells.withColumn("wanted", F.coalesce(scaled, F.lit(0.0)))
        cells = cells.withColumn("wanted", F.least("wanted", F.col("tokens").cast("double")))
        if sweep % 4 == 0 or sweep == sweeps:
            cells = written(cells, "raked-cells")
    return cells.drop(*(f"_{m}" for m in targets))


def mix_documents(docs: DataFrame, keep: float = KEEP, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add `topic`, `n_words`, `probability` and `sampled` to every document.

    Tokens are words between ASCII white space; a text without one, or a null,
    weighs one token, so it can be sampled.  Null sources and languages are
    groups of their own.  Chance comes from a hash of doc_id and text, so a rerun
    samples the same rows and repeated rows fare alike.  Older columns of these
    names are replaced.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+"))
    docs = docs.withColumns({"topic": topic_of(), "n_words": words.cast("long")}).drop("probability", "sampled")
    cells = docs.groupBy(*MARGINS).agg(F.sum(F.greatest("n_words", F.lit(1))).alias("tokens"))
    cells = written(cells, "token-cells")
    raked = rake(cells, targets or {m: tempered_targets(cells, m) for m in MARGINS}, keep)
    chance = raked.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("wanted") / F.col("tokens")).alias("probability"))
    if chance.count() <= BROADCAST_CELLS:
        chance = F.broadcast(chance)
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    luck = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    mixed = docs.join(chance, same).drop(*(f"_{m}" for m in MARGINS))
    return mixed.withColumn("sampled", luck < F.col("probability"))


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling probability of every document and whether it is in the mix."""
    mixed = mix_documents(read_documents(spark, data_dir).select("doc_id", "text", "source", "lang"))
    return mixed.select("doc_id", *MARGINS, "n_words", "probability", "sampled")
