"""Running sums and exact quantiles that scale past one task per group.

A window `partitionBy(group).orderBy(value)` puts a whole group, for example
all scores of one model, into a single task.  Here the sorted values of a group
are cut into buckets at approximate quantiles; bucket totals (a small table)
give each bucket its offset, and the running sum is taken inside each
(group, bucket) only.  The result is exact: the buckets only decide where the
work is split, never what is summed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import materialize

N_BUCKETS = 256

# Key of the only group when quantiles are taken over a whole table.  It is
# computed from the row (always 0) so the optimizer keeps joins on it as
# equi-joins instead of folding them into cross joins.
ONE_GROUP = "_one_group"


def one_group_key(value_col: str) -> Column:
    return F.xxhash64(F.col(value_col)) * F.lit(0)


def _order(c: str, descending: bool) -> Column:
    return F.col(c).desc() if descending else F.col(c).asc()


def value_buckets(df: DataFrame, group_cols: list[str], order_col: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Add `_bucket`, a monotone bucket index of `order_col` within each group.

    Equal values always share a bucket, so ties never straddle a boundary.
    """
    if not group_cols:
        keyed = df.withColumn(ONE_GROUP, one_group_key(order_col))
        return value_buckets(keyed, [ONE_GROUP], order_col, n_buckets).drop(ONE_GROUP)
    qs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(F.percentile_approx(order_col, qs, 10_000).alias("_bounds"))
    if group_cols == [ONE_GROUP]:
        # A single group has a single row of bounds.
        bounds = F.broadcast(bounds)
    joined = df.join(bounds, group_cols)
    v = F.col(order_col)
    return joined.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Inclusive running sums `cum_<c>` of `sum_cols` in `order_col` order.

    `df` must hold one row per group and distinct `order_col` value (counts of
    ties aggregated beforehand), so a row's running sum includes exactly the
    values at or before it.  Keeps `_bucket` for later lookups.
    """
    if not group_cols:
        keyed = df.withColumn(ONE_GROUP, one_group_key(order_col))
        return running_totals(keyed, [ONE_GROUP], order_col, sum_cols, descending, n_buckets).drop(ONE_GROUP)
    b = value_buckets(df, group_cols, order_col, n_buckets)
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = (
        Window.partitionBy(*group_cols)
        .orderBy(_order("_bucket", descending))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    within = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(_order(order_col, descending))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = b.join(offsets, group_cols + ["_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop(*[f"_o_{c}" for c in sum_cols])


def exact_quantiles(df: DataFrame, value_col: str, group_cols: list[str], qs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * q.

    Returns one row per group and q: `q`, `value` and the group's `n`.  NULL
    values are ignored.  Values are counted per distinct value, ranked with
    `running_totals`, and the two ranks around each position are found in
    their bucket by an equi-join, so no group is gathered into one task.
    """
    if not group_cols:
        return _ungrouped_quantiles(df, value_col, qs)
    return _exact_quantiles(df, value_col, group_cols, qs)


def _rank_targets(base: DataFrame, keep: list[str], qs: list[float]) -> DataFrame:
    """For each q, the two ranks around position (n - 1) * q and how far it lies between them.

    Positions are worked out in whole numbers: in doubles, one that is a whole
    rank can come out just below it.
    """
    parts = [(q, Fraction(str(q)).limit_denominator(10**6)) for q in map(float, qs)]
    each = F.array(*(F.struct(F.lit(q).alias("q"), F.lit(f.numerator).alias("up"), F.lit(f.denominator).alias("down")) for q, f in parts))
    targets = base.select(*keep, "n", F.explode(each).alias("_q")).select(*keep, "n", "_q.*")
    scaled = (F.col("n") - 1) * F.col("up")
    left = scaled % F.col("down")
    rank = ((scaled - left) / F.col("down")).cast("long")
    sides = F.array(
        F.struct(F.lit("lo").alias("side"), rank.alias("rank")),
        F.struct(F.lit("hi").alias("side"), (rank + (left > 0).cast("long")).alias("rank")),
    )
    placed = targets.select(*keep, "n", "q", (left / F.col("down")).alias("_between"), F.explode(sides).alias("_t"))
    return placed.select(*keep, "n", "q", "_between", "_t.side", "_t.rank")


def _interpolate(found: DataFrame, keep: list[str], value_col: str) -> DataFrame:
    sides = found.groupBy(*keep, "n", "q", "_between").agg(
        F.max(F.when(F.col("side") == "lo", F.col(value_col))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col(value_col))).alias("_hi"),
    )
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_between")
    )
    return sides.select(*keep, "n", "q", value.alias("value"))


def _ungrouped_quantiles(df: DataFrame, value_col: str, qs: list[float]) -> DataFrame:
    keyed = df.withColumn(ONE_GROUP, one_group_key(value_col))
    return _exact_quantiles(keyed, value_col, [ONE_GROUP], qs).drop(ONE_GROUP)


def _exact_quantiles(df: DataFrame, value_col: str, group_cols: list[str], qs: list[float]) -> DataFrame:
    vals = df.filter(F.col(value_col).isNotNull())
    # Counts per distinct value, read by every branch below: computed once.
    counts = materialize(vals.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    cum = running_totals(counts, group_cols, value_col, ["_c"]).withColumn("_before", F.col("cum__c") - F.col("_c"))
    spans = cum.groupBy(*group_cols, "_bucket").agg(
        F.min("_before").alias("_lo_rank"), F.max("cum__c").alias("_hi_rank")
    )
    n = counts.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    targets = _rank_targets(n, group_cols, qs)
    if group_cols == [ONE_GROUP]:
        # At most N_BUCKETS spans.
        spans = F.broadcast(spans)
    located = targets.join(spans, group_cols).where(
        (F.col("rank") >= F.col("_lo_rank")) & (F.col("rank") < F.col("_hi_rank"))
    )
    found = located.join(
        cum.select(*group_cols, "_bucket", value_col, "_before", "cum__c"), group_cols + ["_bucket"]
    ).where((F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("cum__c")))
    return _interpolate(found, group_cols, value_col)
