"""Text quality from a linear classifier over naive-Bayes-scaled n-grams.

Words and pairs of words are hashed to a fixed number of features.  Counting
each feature in good and bad texts gives its log-count ratio; a text's
indicators times those ratios, at unit length, are its input.  A hinge-loss
model is fitted on them by dual coordinate descent, and its margins are turned
into probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.texts import WordHashes, mixed, read_documents, text_blocks
from cardsentry.session import read_table

BITS = 18

#: About so many labelled texts, taken by a hash of their ids, are learned from:
#: their ids and labels are broadcast, so that no text is moved to its label.
LEARN_ROWS = 200_000

#: About so many of them fit the linear model; the log-count ratios come from all.
FIT_ROWS = 8000

#: Scores from here on predict a good text.
GOOD = 0.7

_TOKENS = re.compile(r"\w+|[^\w\s]+")
_AGAIN = np.uint64(0x5D8E1F0C3B7A6921)  # stands for a word that repeats the one before it
_hashes = WordHashes()


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every distinct one- and two-word feature, by text."""
    words = [_TOKENS.findall(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = np.repeat(np.arange(len(texts)), sizes)
    one = np.concatenate([_hashes.of(w) for w in words]) if texts else np.zeros(0, np.uint64)
    joined = text[1:] == text[:-1]
    one[1:][joined & (one[1:] == one[:-1])] = _AGAIN
    two = mixed(one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:])[joined]
    feature = np.concatenate([one, two]) >> np.uint64(64 - BITS)
    both = np.unique((np.concatenate([text, text[1:][joined]]) << BITS) | feature.astype(np.int64))
    return both >> BITS, both & ((1 << BITS) - 1)


@dataclass(frozen=True)
class QualityModel:
    """Ratios and weights by feature, a bias, and the line from margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, texts: list[str]) -> np.ndarray:
        text, feature = ngram_features(texts)
        pull = np.bincount(text, (self.weights * self.ratios)[feature], len(texts))
        length = np.sqrt(np.bincount(text, self.ratios[feature] ** 2, len(texts)))
        return pull / np.maximum(length, 1e-9) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def fit_hinge(inputs: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, costs: np.ndarray, rounds: int = 8):
    """Weights and bias of the linear hinge-loss model, by dual coordinate descent.

    Each input is (features, values) of unit length.  The dual has one bounded
    variable for each text; a step solves it for one text exactly.
    """
    weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(inputs))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(inputs)):
            feature, value = inputs[i]
            gradient = signs[i] * (weights[feature] @ value + bias) - 1
            now = min(max(dual[i] - gradient / 2, 0), costs[i])
            step, dual[i] = (now - dual[i]) * signs[i], now
            if step:
                weights[feature] += step * value
                bias += step
    return weights, bias


def fit_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of being good over the margin, by Newton's method."""
    line, x = np.array([1.0, 0.0]), np.c_[margins, np.ones(len(margins))]
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - good) + 1e-2 * line
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def _fit(texts: list[str], good: np.ndarray, ratios: np.ndarray) -> QualityModel:
    """Fit on four fifths of the texts, and the scores' line on the rest."""
    inputs = []
    for t in texts:
        _, feature = ngram_features([t])
        value = ratios[feature]
        inputs.append((feature, value / max(np.sqrt(value @ value), 1e-9)))
    signs = np.where(good, 1.0, -1.0)
    costs = np.where(good, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3))
    held = np.arange(len(texts)) % 5 == 0
    fit = np.flatnonzero(~held)
    weights, bias = fit_hinge([inputs[i] for i in fit], signs[fit], costs[fit])
    margins = np.array([weights[f] @ v + bias for f, v in inputs])
    check = held if len(set(good[held])) == 2 else np.ones(len(texts), bool)
    slope, offset = fit_line(margins[check], good[check]) if check.any() else (1.0, 0.0)
    return QualityModel(ratios, weights, float(bias), slope, offset)


def train_quality_model(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from (doc_id, text, quality): quality 1 is good, 0 bad, null is left out.

    Without texts of both kinds every score is the share of good ones, or one
    half if there are none.
    """
    labelled = labelled.select("doc_id", "text", "quality").filter("quality in (0, 1)")

    def count(batches):
        totals, texts = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            at, quality = 0, batch["quality"].to_numpy()
            for block in text_blocks(batch["text"]):
                good = quality[at : at + len(block)]
                text, feature = ngram_features(block)
                for kind in (0, 1):
                    totals[kind] += np.bincount(feature[good[text] == kind], minlength=1 << BITS)
                    texts[kind] += (good == kind).sum()
                at += len(block)
        seen = np.flatnonzero(totals.any(axis=0))
        rows = [np.r_[seen, -1], np.r_[totals[0][seen], texts[0]], np.r_[totals[1][seen], texts[1]]]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["feature", "bad", "good"])

    # At most 2 ** BITS + 1 rows come to the driver.
    counted = (
        labelled.mapInArrow(count, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    feature, bad, good = (counted[c].to_numpy() for c in ("feature", "bad", "good"))
    texts = int((bad + good)[feature == -1].sum())
    n_good = int(good[feature == -1].sum())
    if not 0 < n_good < texts:
        share = n_good / texts if texts else 0.5
        zeros = np.zeros(1 << BITS)
        return QualityModel(zeros, zeros, 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    present = feature >= 0
    per_kind = []
    for n in (good, bad):
        smoothed = np.ones(1 << BITS)
        smoothed[feature[present]] += n[present]
        per_kind.append(np.log(smoothed / smoothed.sum()))
    ratios = per_kind[0] - per_kind[1]
    share = min(1.0, fit_rows / texts)

    def fit(batches):
        texts, quality = [], []
        for batch in batches:
            texts += [t or "" for t in batch["text"].to_pylist()]
            quality += batch["quality"].to_pylist()
        model = _fit(texts, np.array(quality) == 1, ratios)
        numbers = [model.bias, model.slope, model.offset]
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), pa.array([numbers], pa.list_(pa.float64()))],
            ["weights", "numbers"],
        )

    sample = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < int(share * (1 << 20)))
    fitted = (
        sample.select("text", F.col("quality").cast("int").alias("quality"))
        .repartition(1)
        .mapInArrow(fit, "weights binary, numbers array<double>")
        .first()
    )
    return QualityModel(ratios, np.frombuffer(bytes(fitted.weights)), *fitted.numbers)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability, 0 to 1, that a text is good; a null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        blocks = [model.scores(block) for block in text_blocks(texts)]
        return pa.array(np.concatenate(blocks) if blocks else [], pa.float64())

    return F.arrow_udf(score, "double")(F.col(text))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_from_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """A model from at most about LEARN_ROWS labelled documents, none of the fourth that is held out by id."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~_held_out())
    share = min(1.0, LEARN_ROWS / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return train_quality_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out of training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = learn_from_labels(spark, docs, data_dir)
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
