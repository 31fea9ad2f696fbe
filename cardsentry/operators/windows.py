"""Windowed card features, defined once for batch and stream.

A `WindowSpec` names a tumbling duration and its aggregates.  The same spec is
compiled to `groupBy(key, window(event_time, duration)).agg(...)` for a
backfill and for a streaming aggregate, so the two cannot drift apart.

`card_features` is the flagship row: the hour's statistics, the statistics of
the card's UTC day containing the hour, and the hour's maximum amount as a
z-score against the day.  Raw rows are shuffled once, into hourly partials
(count, sum, mean, M2, min, max).  The day is then merged from the at most 24
hourly partials of a (card, day) window with Chan's pairwise formula, which is
numerically stable and needs no second pass over raw rows and no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.scalar import amount_zscore
from cardsentry.schema import ENTITY_KEY


@dataclass(frozen=True)
class WindowSpec:
    """A named tumbling window and the aggregates computed over it.

    `aggregates` pairs an output column with a Spark SQL aggregate expression.
    `watermark` is the allowed lateness when the spec runs on a stream.
    """

    name: str
    duration: str
    aggregates: tuple[tuple[str, str], ...]
    watermark: str = "5 minutes"

    def columns(self) -> list[Column]:
        return [F.expr(expr).alias(name) for name, expr in self.aggregates]


HOURLY = WindowSpec(
    "1h",
    "1 hour",
    (
        ("txn_count_1h", "count(1)"),
        ("txn_amount_sum_1h", "sum(amount)"),
        ("txn_amount_avg_1h", "avg(amount)"),
        ("txn_amount_max_1h", "max(amount)"),
        ("distinct_merchant_categories_1h", "count(DISTINCT merchant_category)"),
    ),
)

DAILY = WindowSpec(
    "24h",
    "24 hours",
    (
        ("txn_count_24h", "count(1)"),
        ("txn_amount_avg_24h", "avg(amount)"),
        ("_sd", "stddev_samp(amount)"),
        ("_min", "min(amount)"),
        ("_max", "max(amount)"),
    ),
)

WEEKLY = WindowSpec(
    "7d",
    "7 days",
    (
        ("txn_count_7d", "count(1)"),
        ("avg_amount_7d", "avg(amount)"),
    ),
)

# Hourly partials from which any coarser grain can be merged exactly.
HOURLY_PARTIALS = WindowSpec(
    "1h",
    "1 hour",
    HOURLY.aggregates
    + (
        ("_m2", "var_pop(amount) * count(amount)"),
        ("_min", "min(amount)"),
    ),
)


def window_features(
    events: DataFrame,
    spec: WindowSpec,
    key: str | list[str] = ENTITY_KEY,
    time_col: str = "event_time",
) -> DataFrame:
    """Aggregate `events` per key and tumbling window of `spec`.

    Windows are aligned to the Unix epoch (hours and days on UTC boundaries;
    7-day windows start on Thursdays).  Empty windows give no row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = events.groupBy(*keys, F.window(time_col, spec.duration).alias("_w")).agg(*spec.columns())
    return agg.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[name for name, _ in spec.aggregates],
    )


def stddev_guard(sd: Column, lo: Column, hi: Column) -> Column:
    """A sample stddev that is exactly 0 when every value is equal."""
    return F.when(sd.isNull(), sd).when(lo == hi, F.lit(0.0)).otherwise(sd)


def hourly_features(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per card and UTC hour: count, sum, mean and max of amount, distinct categories."""
    return window_features(events, HOURLY, time_col=time_col)


def daily_features(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per card and UTC day: count, mean and sample stddev of amount."""
    d = window_features(events, DAILY, time_col=time_col)
    return d.select(
        ENTITY_KEY,
        "window_start",
        "window_end",
        "txn_count_24h",
        "txn_amount_avg_24h",
        stddev_guard(F.col("_sd"), F.col("_min"), F.col("_max")).alias("txn_amount_stddev_24h"),
    )


def weekly_features(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per card and epoch-aligned 7-day window: count and mean amount."""
    return window_features(events, WEEKLY, time_col=time_col)


def merged_m2(partials: Column) -> Column:
    """M2 of the union of an array of struct(n, mean, m2) partials (Chan et al.)."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc: Column, x: Column) -> Column:
        n = acc["n"] + x["n"]
        delta = x["mean"] - acc["mean"]
        return F.struct(
            n.alias("n"),
            F.when(n == 0, F.lit(0.0)).otherwise(acc["mean"] + delta * x["n"] / n).alias("mean"),
            F.when(n == 0, F.lit(0.0))
            .otherwise(acc["m2"] + x["m2"] + delta * delta * acc["n"] * x["n"] / n)
            .alias("m2"),
        )

    return F.aggregate(partials, zero, step)["m2"]


def sample_stddev(n: Column, m2: Column, lo: Column, hi: Column) -> Column:
    """Sample stddev from a count and M2; NULL below two values, 0 when all equal."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
    )


def merge_category_partials(partials: DataFrame) -> DataFrame:
    """Hourly partials from those of single merchant categories, of which there may be several each.

    Deviations are taken from the hour's mean, which a first pass over the sorted
    partials adds, so no list of them is held and both passes share a shuffle.
    """
    hour = Window.partitionBy(ENTITY_KEY, "window_start")
    n, mean = F.col("txn_count_1h"), F.col("txn_amount_avg_1h")
    with_mean = partials.withColumn("_mean", F.sum("txn_amount_sum_1h").over(hour) / F.sum(n).over(hour))
    return with_mean.groupBy(ENTITY_KEY, "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.sum(n).alias("txn_count_1h"),
        F.sum("txn_amount_sum_1h").alias("txn_amount_sum_1h"),
        F.max("_mean").alias("txn_amount_avg_1h"),
        F.max("txn_amount_max_1h").alias("txn_amount_max_1h"),
        F.count_distinct("merchant_category").alias("distinct_merchant_categories_1h"),
        F.sum(F.col("_m2") + n * (mean - F.col("_mean")) * (mean - F.col("_mean"))).alias("_m2"),
        F.min("_min").alias("_min"),
    )


def join_windows(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach to each card-hour the row of the card's day that contains it.

    Written as an equi-join on (card_id, day start) rather than the interval
    condition `day.start <= hour.start < day.end`, so Spark plans a hash or
    sort-merge join instead of pairing each hour with all of the card's days.
    """
    h = hourly.withColumn("_day", F.date_trunc("day", "window_start"))
    d = daily.select(
        ENTITY_KEY,
        F.col("window_start").alias("_day"),
        "txn_count_24h",
        "txn_amount_avg_24h",
        "txn_amount_stddev_24h",
    )
    return h.join(d, [ENTITY_KEY, "_day"], "left").drop("_day")


_FEATURE_ROW_ORDER = [
    "card_id",
    "window_start",
    "window_end",
    "txn_count_1h",
    "txn_amount_sum_1h",
    "txn_amount_avg_1h",
    "txn_amount_max_1h",
    "txn_count_24h",
    "txn_amount_avg_24h",
    "distinct_merchant_categories_1h",
    "amount_zscore_vs_24h",
    "txn_amount_stddev_24h",
    "event_date",
]


def hours_with_day_stats(hourly_partials: DataFrame, daily_scope: str = "full_day") -> DataFrame:
    """Add the day's count, mean and stddev to each row of hourly partials.

    `full_day` uses every hour of the card's UTC day, as the feature stream
    does; `to_date` uses only the hours up to and including the row's own, so
    no later event of the day leaks into an earlier hour.
    """
    keyed = hourly_partials.withColumn("_day", F.date_trunc("day", "window_start"))
    ordered = Window.partitionBy(ENTITY_KEY, "_day").orderBy("window_start")
    if daily_scope == "full_day":
        frame = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    elif daily_scope == "to_date":
        frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"daily_scope must be 'full_day' or 'to_date', not {daily_scope!r}")
    part = F.struct(
        F.col("txn_count_1h").alias("n"),
        F.col("txn_amount_avg_1h").alias("mean"),
        F.col("_m2").alias("m2"),
    )
    # One window operator: every aggregate shares the (card, day) frame.
    framed = keyed.select(
        "*",
        F.sum("txn_count_1h").over(frame).alias("txn_count_24h"),
        F.sum("txn_amount_sum_1h").over(frame).alias("_day_sum"),
        F.min("_min").over(frame).alias("_day_lo"),
        F.max("txn_amount_max_1h").over(frame).alias("_day_hi"),
        F.collect_list(part).over(frame).alias("_day_parts"),
    )
    n = F.col("txn_count_24h")
    return framed.withColumn("txn_amount_avg_24h", F.col("_day_sum") / n).withColumn(
        "txn_amount_stddev_24h",
        sample_stddev(n, merged_m2(F.col("_day_parts")), F.col("_day_lo"), F.col("_day_hi")),
    ).drop("_day", "_day_sum", "_day_parts")


def card_features(events: DataFrame, daily_scope: str = "full_day", time_col: str = "event_time") -> DataFrame:
    """The feature row per card and hour (see module docstring).

    `events` are valid transactions with an `event_time`.  `event_date` is the
    UTC date of `window_end`, so the 23:00 hour is filed under the next day.
    """
    return feature_rows(window_features(events, HOURLY_PARTIALS, time_col=time_col), daily_scope)


def feature_rows(hourly_partials: DataFrame, daily_scope: str = "full_day") -> DataFrame:
    """The feature rows from hourly partials, which must hold every hour of a card's day."""
    rows = hours_with_day_stats(hourly_partials, daily_scope)
    return rows.withColumn(
        "amount_zscore_vs_24h",
        amount_zscore("txn_amount_max_1h", "txn_amount_avg_24h", "txn_amount_stddev_24h"),
    ).withColumn("event_date", F.to_date("window_end")).select(*_FEATURE_ROW_ORDER)
