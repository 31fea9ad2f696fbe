"""Hard negatives for contrastive training, with scores bounded along trees of anchors.

A candidate's score with an anchor differs from its score with another anchor
by at most the distance of the two times the candidate's norm.  Anchors of one
label form a spanning tree of short edges; each anchor takes its parent's
scores as bounds, and only candidates whose bounds reach the wanted range are
scored again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.texts import written
from cardsentry.llm.vectors import common_length, complete_vectors, scaled
from cardsentry.session import read_table

SCALE = 256

#: Anchors and candidates that one piece of work compares.
ANCHOR_BLOCK = 1024
CANDIDATE_BLOCK = 8192

#: A negative's score lies between these hundredths of the positive's.
LOW, HIGH = 30, 90


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) of a shortest spanning tree, parents first; the root has parent -1."""
    parent, away = np.full(len(points), -1), np.full(len(points), np.inf)
    left, tree, at = np.ones(len(points), bool), [], 0
    for _ in range(len(points)):
        left[at] = False
        tree.append((at, int(parent[at]), 0.0 if parent[at] < 0 else float(away[at])))
        now = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        nearer = left & (now < away)
        away[nearer], parent[nearer] = now[nearer], at
        at = int(np.argmin(np.where(left, away, np.inf)))
    return tree


def bounded_scores(anchors: np.ndarray, candidates: np.ndarray, wanted):
    """For each anchor its place, the candidates that may matter, and their exact scores.

    `wanted(anchor, low, high)` marks the candidates whose score, known to lie
    from low to high, may be of use.
    """
    norms = np.sqrt((candidates**2).sum(axis=1))
    low, high = np.empty((2, len(anchors), len(candidates)))
    for anchor, parent, distance in spanning_tree(anchors):
        if parent < 0:
            low[anchor], high[anchor] = -np.inf, np.inf
        else:
            reach = distance * norms * (1 + 1e-9) + 1e-3  # rounding never tightens a bound
            low[anchor], high[anchor] = low[parent] - reach, high[parent] + reach
        rows = np.flatnonzero(wanted(anchor, low[anchor], high[anchor]))
        scores = candidates[rows] @ anchors[anchor]
        low[anchor, rows] = high[anchor, rows] = scores
        yield anchor, rows, scores


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n largest scores, ties to the smaller id."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))


def _table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = scaled(rows["vector"], SCALE).astype(np.float64)
    if len(vectors) and (vectors**2).sum(axis=1).max() >= 2**53:
        raise ValueError("vectors are too long for exact scores")
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors


def _result(names: list[str], columns: list[list[np.ndarray]]) -> pa.Table:
    return pa.table({n: np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64) for n, c in zip(names, columns)})


def _find_positives(k: int):
    """A block's k best candidates of each anchor's own label."""

    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        (ids, labels, vectors), (others, other_labels, points) = _table(anchors), _table(candidates)
        out = [], [], []
        for label in np.unique(labels):
            own, same = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)

            def wanted(anchor, low, high):
                other = others[same] != ids[own[anchor]]
                least = np.partition(low[other], -k)[-k] if other.sum() > k else -np.inf
                return other & (high >= least)  # at least k scores reach `least`

            for anchor, rows, scores in bounded_scores(vectors[own], points[same], wanted):
                best = _best(scores, others[same[rows]], k)
                for column, values in zip(out, (np.full(len(best), ids[own[anchor]]), others[same[rows[best]]], scores[best])):
                    column.append(values)
        return _result(["anchor_id", "positive_id", "positive_score"], out)

    return find


def _find_negatives(k: int):
    """A block's k best candidates of other labels in the range of each positive."""

    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        (ids, labels, vectors), (others, other_labels, points) = _table(anchors), _table(candidates)
        positives = anchors["positive_scores"].to_pylist()
        out = [], [], [], []
        for label in np.unique(labels):
            own, differ = np.flatnonzero(labels == label), np.flatnonzero(other_labels != label)

            def wanted(anchor, low, high):
                may = np.zeros(len(low), bool)
                for positive in positives[own[anchor]]:
                    may |= (100 * high >= LOW * positive) & (100 * low <= HIGH * positive)
                return may

            for anchor, rows, scores in bounded_scores(vectors[own], points[differ], wanted):
                for positive in positives[own[anchor]]:
                    inside = np.flatnonzero((100 * scores >= LOW * positive) & (100 * scores <= HIGH * positive))
                    best = inside[_best(scores[inside], others[differ[rows[inside]]], k)]
                    found = np.full(len(best), ids[own[anchor]]), np.full(len(best), positive), others[differ[rows[best]]], scores[best]
                    for column, values in zip(out, found):
                        column.append(values)
        return _result(["anchor_id", "positive_score", "negative_id", "negative_score"], out)

    return find


def _compare(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], find, schema: str) -> DataFrame:
    """`find` over every block of anchors with every block of candidates."""
    names = ("anchor_block", "block")

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        other = F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1))
        return rows.withColumn(names[own], F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")).withColumn(
            names[1 - own], F.explode(other)
        )

    return dealt(anchors, 0).groupBy(*names).cogroup(dealt(candidates, 1).groupBy(*names)).applyInArrow(find, schema)


def mine_hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, vector: str = "embedding") -> DataFrame:
    """The best-scored rows of other labels within the wanted range of each anchor's positives.

    `rows` has vec_id, label and the vector column; `is_anchor` is a condition on
    them.  Components become floor(256 * x); a score is the inner product with
    the anchor; ties go to the smaller vec_id.  An anchor's positives are its
    best `positives` other rows of its label.  For each, the best `negatives`
    rows of other labels with 30 to 90 hundredths of its score are returned with
    their rank; a negative positive score leaves none.

    Rows without vec_id or label, and those whose vector is null or has a null or
    non-finite component, take no part; vectors of several lengths are an error.
    Repeated rows are candidates each time.  Of anchors that share a vec_id the
    one with the smallest label and vector counts.
    """
    usable = complete_vectors(rows.filter("vec_id is not null and label is not null"), vector)
    usable = written(usable.select("vec_id", "label", F.col(vector).alias("vector")), "candidates")
    common_length(usable, "vector")
    anchors = usable.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*")
    anchors = written(anchors, "anchors")
    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1, -(-usable.count() // CANDIDATE_BLOCK) or 1

    found = _compare(anchors, usable, blocks, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = written(found.withColumn("n", F.row_number().over(best_first)).filter(F.col("n") <= positives), "positives")

    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    found = _compare(anchors.join(scores, "vec_id"), usable, blocks, _find_negatives(negatives), schema)
    best_first = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= negatives)
    return ranked.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
