"""Training-set operators: feature selection, stratified split, class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.schema import FEATURE_COLUMNS, LABEL_COLUMN

# Hash buckets for the split; a 64-bit hash spreads rows evenly over them.
SPLIT_BUCKETS = 4096


class MissingFeatures(ValueError):
    """The input lacks columns the model needs."""


def select_features(
    df: DataFrame, columns: list[str] = FEATURE_COLUMNS, label: str | None = LABEL_COLUMN, keys: list[str] = ()
) -> DataFrame:
    """Project `keys`, the model columns in order and the label; fail listing any missing."""
    wanted = list(keys) + list(columns) + ([label] if label else [])
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise MissingFeatures(f"missing columns: {', '.join(missing)}")
    return df.select(*wanted)


def split_sizes(n: int, n_pos: int, test_size: float) -> tuple[int, int]:
    """Test rows of the negative and positive class.

    The test part holds ceil(test_size * n) rows; positives take
    ceil(test_size * n_pos) of them, and each class then lands on the floor
    or ceiling of its own share.
    """
    import math

    total = math.ceil(round(test_size * n, 9))
    pos = min(math.ceil(round(test_size * n_pos, 9)), total)
    return total - pos, pos


def stratified_split(
    df: DataFrame, label: str = LABEL_COLUMN, id_col: str = "row_id", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `split` ('train' or 'test'), keeping each class's ratio in both parts.

    Rows are ordered within their class by a seeded 64-bit hash of the id, so
    the split depends only on the seed and the ids, not on partitioning.  The
    rank is computed per hash bucket plus the bucket's offset, so no class is
    sorted in a single task.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 52) + F.lit(SPLIT_BUCKETS // 2))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # Test quota per class, from a table with one row per label value.
    per_class = counts.groupBy(label).agg(F.sum("_n").alias("_nc"))
    whole = Window.partitionBy()
    n = F.sum("_nc").over(whole)
    n_pos = F.sum(F.when(F.col(label) == 1, F.col("_nc")).otherwise(0)).over(whole)
    total = F.ceil(F.round(F.lit(test_size) * n, 9))
    pos = F.least(F.ceil(F.round(F.lit(test_size) * n_pos, 9)), total)
    quotas = per_class.select(
        label, F.when(F.col(label) == 1, pos).otherwise(total - pos).alias("_quota")
    )
    offsets = offsets.join(quotas, label)
    quota = F.col("_quota")
    within = Window.partitionBy(label, "_b").orderBy("_h", id_col)
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(within)
    )
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop(
        "_h", "_b", "_off", "_rank", "_quota"
    )


def class_balance(df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    total = Window.partitionBy()
    # One row per label value: a global window over this table is cheap.
    return counts.withColumn("fraction", F.col("row_count") / F.sum("row_count").over(total))


def class_weights(train: DataFrame, label: str = LABEL_COLUMN, scheme: str = "ratio") -> DataFrame:
    """Per-label training weight.

    `ratio`: label 0 weighs 1 and label 1 weighs n_neg / max(n_pos, 1).
    `balanced`: each label weighs n / (2 * n_label).
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy()
    n_neg = F.sum(F.when(F.col(label) == 0, F.col("_n")).otherwise(0)).over(whole)
    n_pos = F.sum(F.when(F.col(label) == 1, F.col("_n")).otherwise(0)).over(whole)
    if scheme == "ratio":
        w = F.when(F.col(label) == 1, n_neg / F.greatest(n_pos, F.lit(1))).otherwise(F.lit(1.0))
    elif scheme == "balanced":
        w = F.sum("_n").over(whole) / (2.0 * F.col("_n"))
    else:
        raise ValueError(f"unknown weighting scheme {scheme!r}")
    return counts.select(label, w.cast("double").alias("weight"))


def with_class_weights(train: DataFrame, label: str = LABEL_COLUMN, scheme: str = "ratio") -> DataFrame:
    """Add a `weight` column; the weight table has one row per label value."""
    return train.join(F.broadcast(class_weights(train, label, scheme)), label)
