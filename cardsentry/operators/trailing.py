"""Trailing per-transaction features over (t - 1 h, t] and (t - 24 h, t].

The obvious plan, a range window `partitionBy(card).orderBy(t)`, sends each
card to one task and re-evaluates every sliding frame row by row.  Instead
each transaction at time t in hour H of its card is evaluated in the
partition (card, H), from pieces that are all running (unbounded-preceding)
aggregates or small tables:

* 1 h set  = rows of hour H at or before t
           + rows of hour H - 1 after t - 1 h   (shifted one hour forward)
* 24 h set = rows of hour H at or before t
           + whole hours H - 23 .. H - 1        (merged hourly partials)
           + rows of hour H - 24 after t - 24 h (shifted a day forward)

Rows of the two earlier hours are copied into partition (card, H) with only
the columns they need.  Means and variances of the pieces are combined with
Chan's pairwise formula; a set whose values are all equal has stddev 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.scalar import amount_zscore
from cardsentry.operators.windows import merged_m2, sample_stddev
from cardsentry.schema import ENTITY_KEY

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

CURRENT, PREV_HOUR, PREV_DAY = 0, 1, 2

TRAILING_COLUMNS = [
    "txn_id",
    "card_id",
    "event_time",
    "amount",
    "txn_count_1h",
    "txn_amount_sum_1h",
    "txn_amount_avg_1h",
    "txn_amount_max_1h",
    "txn_count_24h",
    "txn_amount_avg_24h",
    "distinct_merchant_categories_1h",
    "amount_zscore_vs_24h",
    "txn_amount_stddev_24h",
]


def _piece(n: Column, total: Column, m2: Column) -> Column:
    n = F.coalesce(n, F.lit(0)).cast("long")
    mean = F.when(n > 0, total / n).otherwise(F.lit(0.0))
    return F.struct(n.alias("n"), mean.alias("mean"), F.coalesce(m2, F.lit(0.0)).alias("m2"))


def trailing_features(events: DataFrame, time_col: str = "event_time", keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight features per transaction over its trailing hour and day.

    `events` are valid transactions.  Both sets include the row itself, its
    repeats and rows at the same instant.  The z-score is of the row's own
    amount against the trailing day.  Columns named in `keep` follow unchanged.
    """
    base = events.select(
        "txn_id",
        ENTITY_KEY,
        F.col(time_col).alias("event_time"),
        "amount",
        "merchant_category",
        F.unix_micros(time_col).alias("_us"),
        *keep,
    ).withColumn("_h", F.floor(F.col("_us") / HOUR_US).cast("long"))

    # One scan: each transaction becomes its own row plus the two copies.
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    def copy(kind: int, hour: Column, us: Column, txn: Column, when: Column, category: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("_k"),
            hour.alias("_h"),
            us.alias("_us"),
            txn.alias("txn_id"),
            when.alias("event_time"),
            F.col("amount").alias("amount"),
            category.alias("merchant_category"),
            *[F.when(F.lit(kind == CURRENT), F.col(c)).alias(c) for c in keep],
        )

    h, us, cat = F.col("_h"), F.col("_us"), F.col("merchant_category")
    rows = base.select(
        ENTITY_KEY,
        F.explode(
            F.array(
                copy(CURRENT, h, us, F.col("txn_id"), F.col("event_time"), cat),
                copy(PREV_HOUR, h + 1, us + HOUR_US, null_s, null_t, cat),
                copy(PREV_DAY, h + 24, us + DAY_US, null_s, null_t, null_s),
            )
        ).alias("_r"),
    ).select(ENTITY_KEY, "_r.*")

    def only(kind: int, c: str) -> Column:
        return F.when(F.col("_k") == kind, F.col(c))

    part = Window.partitionBy(ENTITY_KEY, "_h")
    # Ascending, ties included: rows of hour H at or before t.
    upto = part.orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The whole of hour H, from the same sort.
    whole = part.orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Descending, current rows first on ties: copied rows strictly after t.
    after = part.orderBy(F.col("_us").desc(), F.col("_k").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    amt_p = only(CURRENT, "amount")
    amt_1 = only(PREV_HOUR, "amount")
    amt_24 = only(PREV_DAY, "amount")
    framed = rows.select(
        "*",
        F.count(amt_p).over(upto).alias("p_n"),
        F.sum(amt_p).over(upto).alias("p_s"),
        (F.var_pop(amt_p).over(upto) * F.count(amt_p).over(upto)).alias("p_m2"),
        F.min(amt_p).over(upto).alias("p_lo"),
        F.max(amt_p).over(upto).alias("p_hi"),
        F.collect_set(only(CURRENT, "merchant_category")).over(upto).alias("p_cats"),
        F.count(amt_p).over(whole).alias("hour_n"),
        F.sum(amt_p).over(whole).alias("hour_s"),
        (F.var_pop(amt_p).over(whole) * F.count(amt_p).over(whole)).alias("hour_m2"),
        F.min(amt_p).over(whole).alias("hour_lo"),
        F.max(amt_p).over(whole).alias("hour_hi"),
        F.count(amt_1).over(after).alias("h_n"),
        F.sum(amt_1).over(after).alias("h_s"),
        F.max(amt_1).over(after).alias("h_hi"),
        F.collect_set(only(PREV_HOUR, "merchant_category")).over(after).alias("h_cats"),
        F.count(amt_24).over(after).alias("d_n"),
        F.sum(amt_24).over(after).alias("d_s"),
        (F.var_pop(amt_24).over(after) * F.count(amt_24).over(after)).alias("d_m2"),
        F.min(amt_24).over(after).alias("d_lo"),
        F.max(amt_24).over(after).alias("d_hi"),
    ).filter(F.col("_k") == CURRENT)

    # Whole-hour partials, one row per (card, hour), and the 23 hours before.
    hourly = framed.groupBy(ENTITY_KEY, "_h").agg(
        F.first("hour_n").alias("n"),
        F.first("hour_s").alias("s"),
        F.first("hour_m2").alias("m2"),
        F.first("hour_lo").alias("lo"),
        F.first("hour_hi").alias("hi"),
    ).withColumn("mean", F.col("s") / F.col("n"))
    # A card's hourly rows grow with the hours it is active, not its volume.
    block = Window.partitionBy(ENTITY_KEY).orderBy("_h").rangeBetween(-23, -1)
    blocks = hourly.select(
        ENTITY_KEY,
        "_h",
        F.coalesce(F.sum("n").over(block), F.lit(0)).alias("b_n"),
        F.sum("s").over(block).alias("b_s"),
        merged_m2(F.collect_list(F.struct("n", "mean", "m2")).over(block)).alias("b_m2"),
        F.min("lo").over(block).alias("b_lo"),
        F.max("hi").over(block).alias("b_hi"),
    )

    out = framed.join(blocks, [ENTITY_KEY, "_h"], "left")
    zero = F.lit(0.0)
    n1 = F.col("p_n") + F.col("h_n")
    s1 = F.coalesce("p_s", zero) + F.coalesce("h_s", zero)
    n24 = F.col("p_n") + F.coalesce("b_n", F.lit(0)) + F.col("d_n")
    s24 = F.coalesce("p_s", zero) + F.coalesce("b_s", zero) + F.coalesce("d_s", zero)
    m2 = merged_m2(
        F.array(
            _piece(F.col("p_n"), F.col("p_s"), F.col("p_m2")),
            _piece(F.col("b_n"), F.col("b_s"), F.col("b_m2")),
            _piece(F.col("d_n"), F.col("d_s"), F.col("d_m2")),
        )
    )
    lo = F.least("p_lo", "b_lo", "d_lo")
    hi = F.greatest("p_hi", "b_hi", "d_hi")
    result = out.select(
        "txn_id",
        ENTITY_KEY,
        "event_time",
        "amount",
        n1.cast("long").alias("txn_count_1h"),
        s1.alias("txn_amount_sum_1h"),
        (s1 / n1).alias("txn_amount_avg_1h"),
        F.greatest("p_hi", "h_hi").alias("txn_amount_max_1h"),
        n24.cast("long").alias("txn_count_24h"),
        (s24 / n24).alias("txn_amount_avg_24h"),
        F.size(F.array_union("p_cats", "h_cats")).cast("long").alias("distinct_merchant_categories_1h"),
        sample_stddev(n24, m2, lo, hi).alias("txn_amount_stddev_24h"),
        *keep,
    )
    return result.withColumn(
        "amount_zscore_vs_24h", amount_zscore("amount", "txn_amount_avg_24h", "txn_amount_stddev_24h")
    ).select(*TRAILING_COLUMNS, *keep)
