"""Known fraud patterns in each card's history.

A transaction's past is everything its card did strictly before it.  Totals of
earlier hours and running totals within the hour stand for that past, so no task
holds a card's whole history, and a category is new to a card exactly when the
transaction is as old as the first one in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.trailing import HOUR_US
from cardsentry.schema import ENTITY_KEY

#: Card testing: so many amounts in this range within an hour.
TEST_AMOUNTS = (1.0, 5.0)
TEST_COUNT = 3

#: An anomaly is so many times the mean of the card's past amounts.
ANOMALY_RATIO = 8.0

#: A jump to a new merchant category counts from this amount.
JUMP_AMOUNT = 200.0


def fraud_patterns(transactions: DataFrame) -> DataFrame:
    """Mark card testing, unusual amounts and jumps to a new category; one row per transaction.

    `transactions` has one valid row for each txn_id.  Transactions at the same
    instant are not each other's past, but count together for card testing.  A
    card's first transactions are never anomalies or jumps.  Categories are
    compared in lower case without outer spaces.
    """
    events = transactions.select(
        "txn_id",
        ENTITY_KEY,
        "event_time",
        "amount",
        F.lower(F.trim("merchant_category")).alias("_category"),
        F.unix_micros("event_time").alias("_us"),
        F.col("amount").between(*TEST_AMOUNTS).alias("_small"),
    ).withColumn("_hour", F.floor(F.col("_us") / HOUR_US))

    # Small amounts also stand in the next hour, where they may complete a series.
    own = F.struct(F.col("_hour"), F.lit(True).alias("_own"))
    later = F.struct((F.col("_hour") + 1).alias("_hour"), F.lit(False).alias("_own"))
    placed = events.withColumn("_at", F.explode(F.when(F.col("_small"), F.array(own, later)).otherwise(F.array(own))))
    placed = placed.drop("_hour").select("*", "_at.*").drop("_at")

    earlier = Window.partitionBy(ENTITY_KEY, "_hour").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy(ENTITY_KEY, "_hour", "_small").orderBy("_us")
    amount = F.when(F.col("_own"), F.col("amount"))
    marked = (
        placed.withColumn("_n", F.count(amount).over(earlier))
        .withColumn("_sum", F.coalesce(F.sum(amount).over(earlier), F.lit(0.0)))
        .withColumn("_series", F.lag("_us", TEST_COUNT - 1).over(alike))
        .withColumn("_series", F.max("_series").over(alike.rangeBetween(0, 0)))
        .filter("_own")
    )

    before = Window.partitionBy(ENTITY_KEY).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(ENTITY_KEY, "_hour").agg(F.count("*").alias("n"), F.sum("amount").alias("s"))
    hours = hours.select(
        ENTITY_KEY,
        "_hour",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("s").over(before), F.lit(0.0)).alias("_sum_before"),
    )
    firsts = events.groupBy(ENTITY_KEY, "_category").agg(F.min("_us").alias("_us")).withColumn("_first", F.lit(True))

    n = F.col("_n") + F.col("_n_before")
    mean = F.try_divide(F.col("_sum") + F.col("_sum_before"), n)
    usual = (mean > 0) & (mean < float("inf"))
    return (
        marked.join(hours, [ENTITY_KEY, "_hour"])
        .join(firsts, [ENTITY_KEY, "_category", "_us"], "left")
        .select(
            "txn_id",
            ENTITY_KEY,
            "event_time",
            (F.col("_small") & F.coalesce(F.col("_series") > F.col("_us") - HOUR_US, F.lit(False))).alias("card_testing"),
            F.coalesce(usual & (F.col("amount") >= ANOMALY_RATIO * mean), F.lit(False)).alias("amount_anomaly"),
            ((F.col("amount") >= JUMP_AMOUNT) & (n > 0) & F.col("_first").isNotNull()).alias("category_jump"),
        )
    )
