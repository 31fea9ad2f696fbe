"""Nearest neighbours by cosine from vantage-point trees, one for each shard of vectors.

A tree splits its vectors by their distance to one of them.  The triangle
inequality bounds how near anything in a branch can be to a query; a branch
whose bound, times `relax`, is farther than the neighbours found so far is not
visited.  relax = 1 gives exact search; more prunes more.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.session import materialize, read_table

#: Vectors in a tree, queries searched together and vectors in a leaf.
SHARD_ROWS = 4096
QUERY_BLOCK = 2048
LEAF = 64

#: Beyond so many trees they get larger first, up to LARGER times: each tree gets a copy of all queries.
MANY_SHARDS = 64
LARGER = 4

#: Distances are compared to so many digits, so that equal directions tie.
_DIGITS = 12


class VantageTree:
    """Distinct vectors of one shard, with the smallest ids of each, as a tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, ids_kept: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        rank = np.argsort(np.argsort(first))  # distinct vectors in the order of their smallest ids
        group = rank[group.ravel()]
        by_group = np.argsort(group, kind="stable")
        begins = np.r_[0, np.cumsum(np.bincount(group))]
        self.ids = [ids[by_group[a : min(b, a + ids_kept)]] for a, b in zip(begins, begins[1:])]
        self.vectors = vectors[np.sort(first)]
        self.units = _unit(self.vectors)
        self.root = self._split(np.arange(len(self.vectors)))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "units"}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, units=_unit(state["vectors"]))

    def _split(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        vantage = members[0]
        away = _distance(self.units[vantage][None], self.units[members])[0]
        order = np.argsort(away, kind="stable")
        half = len(members) // 2
        parts = [order[:half], order[half:]]
        return vantage, [(away[p].min(), away[p].max(), self._split(np.sort(members[p]))) for p in parts]

    def nearest(self, units: np.ndarray, k: int, relax: float) -> np.ndarray:
        """For each query the places of its k nearest distinct vectors, -1 where there are fewer."""
        far = np.full((len(units), k), np.inf)
        place = np.full((len(units), k), -1)

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                away = _distance(units[active], self.units[node])
                gains = away.min(axis=1) <= far[active, -1]
                active, away = active[gains], np.c_[far[active[gains]], away[gains]]
                places = np.c_[place[active], np.broadcast_to(node, (len(active), len(node)))]
                order = np.lexsort((places, away), axis=-1)[:, :k]
                far[active] = np.take_along_axis(away, order, 1)
                place[active] = np.take_along_axis(places, order, 1)
                return
            vantage, branches = node
            away = _distance(units[active], self.units[vantage][None])[:, 0]
            least = np.stack([np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in branches])
            nearer = np.argmin(np.stack([np.abs(away - (low + high) / 2) for low, high, _ in branches]), axis=0)
            for turn in (0, 1):
                for side, (_, _, below) in enumerate(branches):
                    mine = np.flatnonzero(nearer == (side if turn == 0 else 1 - side))
                    mine = mine[relax * least[side][mine] <= far[active[mine], -1] + 1e-9]
                    if len(mine):
                        visit(below, active[mine])

        visit(self.root, np.arange(len(units)))
        return place


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight-line distances of unit vectors; they grow as the cosine falls."""
    return np.sqrt(np.round(np.maximum(2 - 2 * (a @ b.T), 0), _DIGITS))


def _cosine(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    a, b = vector.astype(np.float64), others.astype(np.float64)
    return (b * a).sum(axis=1) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum(axis=1)))


def _table(batch: pa.Table, *names: str) -> list[np.ndarray]:
    vectors = batch["vector"].combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return [*(batch[n].to_numpy() for n in names), flat.reshape(len(vectors), -1)]


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared.

    Left out are null ids, null and all-zero vectors, those with a null or
    non-finite component, and those of another length than most.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.filter(F.size("vector") == (lengths[0].n if lengths else 0))


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int, relax: float = 1.15, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest rows of each query row.

    `is_query` is a condition on the column `id`.  Nearness is the cosine in
    double precision; ties go to the smaller id; a row is no neighbour of its
    own.  Every usable row (`usable_vectors`) is indexed.  Trees and blocks of
    queries have bounded sizes; a task takes the blocks of its tree one by one.
    """
    rows = usable_vectors(vectors, key, vector)
    total = rows.count()
    shard_rows = min(max(SHARD_ROWS, total // MANY_SHARDS), LARGER * SHARD_ROWS)
    shards, blocks = -(-total // shard_rows) or 1, -(-rows.filter(is_query).count() // QUERY_BLOCK) or 1

    def build(batch: pa.Table) -> pa.Table:
        shard, ids, own = _table(batch, "shard", "id")
        tree = pickle.dumps(VantageTree(ids, own, k + 1))
        return pa.table({"shard": pa.array(shard[:1], pa.int32()), "tree": pa.array([tree], pa.binary())})

    def pack(batch: pa.Table) -> pa.Table:
        block, ids, own = _table(batch, "block", "id")
        return pa.table({"block": pa.array(block[:1], pa.int32()), "queries": pa.array([pickle.dumps((ids, own))], pa.binary())})

    def search(batches):
        loaded, tree = None, None
        for batch in batches:
            for shard, packed, queries in zip(batch["shard"].to_pylist(), batch["tree"], batch["queries"]):
                if shard != loaded:
                    loaded, tree = shard, pickle.loads(packed.as_py())
                yield _search(tree, *pickle.loads(queries.as_py()), k, relax)

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    trees = materialize(
        rows.withColumn("shard", part(shards)).groupBy("shard").applyInArrow(build, "shard int, tree binary")
    )
    queries = (
        rows.filter(is_query).withColumn("block", part(blocks)).groupBy("block").applyInArrow(pack, "block int, queries binary")
    )
    copies = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # The copies are many times the queries that a broadcast would be judged by, so both sides are dealt by tree.
    work = copies.repartition(2 * shards, "shard").hint("merge").join(trees.repartition(2 * shards, "shard"), "shard")
    found = work.select("shard", "tree", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(tree: VantageTree, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> pa.RecordBatch:
    out = [], [], []
    for query, vector, places in zip(ids.tolist(), queries, tree.nearest(_unit(queries), k + 1, relax)):
        places = places[places >= 0]
        scores = np.repeat(_cosine(vector, tree.vectors[places]), [len(tree.ids[p]) for p in places])
        near = np.concatenate([tree.ids[p] for p in places])
        order = np.lexsort((near, -scores))
        order = order[near[order] != query][:k]
        for column, values in zip(out, ([query] * len(order), near[order].tolist(), scores[order].tolist())):
            column.extend(values)
    return pa.RecordBatch.from_arrays(
        [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
        ["query_id", "vec_id", "score"],
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k)
