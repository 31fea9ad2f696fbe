"""Stateful hourly and daily card aggregates over the transaction stream.

Both grains read the same parsed, validated and watermarked stream and are
unioned into one update-mode aggregate with a `grain` column.  (Spark does not
allow joining two streaming aggregates, so the hour-to-day join happens per
micro-batch in `cardsentry.streaming.features`.)  A late event is dropped only
from windows whose end the watermark has passed, so it can miss its hour and
still count in its day.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.windows import DAILY, HOURLY, WindowSpec
from cardsentry.schema import ENTITY_KEY

WATERMARK = "5 minutes"


def streamed(spec: WindowSpec, names: dict[str, str]) -> WindowSpec:
    """A batch window for a stream: the same aggregates, under the names of the stream's state.

    A streaming aggregate can't count distinct values, but it can collect them.
    """
    distinct = re.compile(r"count\(DISTINCT (\w+)\)")
    aggregates = [(names[n], distinct.sub(r"cast(size(collect_set(\1)) as bigint)", e)) for n, e in spec.aggregates]
    return WindowSpec(spec.name, spec.duration, (*aggregates, ("last_arrival", "max(kafka_timestamp)")), WATERMARK)


HOURLY_STREAM = streamed(
    HOURLY,
    {
        "txn_count_1h": "txn_count",
        "txn_amount_sum_1h": "amount_sum",
        "txn_amount_avg_1h": "amount_avg",
        "txn_amount_max_1h": "amount_max",
        "distinct_merchant_categories_1h": "distinct_categories",
    },
)

DAILY_STREAM = streamed(
    DAILY,
    {
        "txn_count_24h": "txn_count",
        "txn_amount_avg_24h": "amount_avg",
        "_sd": "amount_stddev",
        "_min": "amount_min",
        "_max": "day_max",
    },
)

# Every column of the unioned aggregate, in order; a grain leaves the others NULL.
STATE_COLUMNS = {
    "txn_count": "bigint",
    "amount_sum": "double",
    "amount_avg": "double",
    "amount_max": "double",
    "distinct_categories": "bigint",
    "amount_stddev": "double",
    "amount_min": "double",
    "day_max": "double",
    "last_arrival": "timestamp",
}

OUTPUT_COLUMNS = [
    "grain",
    "card_id",
    "window_start",
    "window_end",
    "txn_count",
    "amount_sum",
    "amount_avg",
    "amount_max",
    "distinct_categories",
    "amount_stddev",
]


def _grain(events: DataFrame, spec: WindowSpec, time_col: str) -> DataFrame:
    agg = events.groupBy(ENTITY_KEY, F.window(time_col, spec.duration).alias("_w")).agg(*spec.columns())
    names = {n for n, _ in spec.aggregates}
    return agg.select(
        F.lit(spec.name).alias("grain"),
        ENTITY_KEY,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[(F.col(c) if c in names else F.lit(None)).cast(t).alias(c) for c, t in STATE_COLUMNS.items()],
    )


def stream_window_features(
    valid_events: DataFrame,
    specs: tuple[WindowSpec, ...] = (HOURLY_STREAM, DAILY_STREAM),
    time_col: str = "event_time",
    watermark: str = WATERMARK,
) -> DataFrame:
    """Union of the per-grain windowed aggregates under one event-time watermark.

    Run it in update mode: each micro-batch emits the windows that changed.
    """
    marked = valid_events.withWatermark(time_col, watermark)
    parts = [_grain(marked, s, time_col) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def final_state(log: DataFrame) -> DataFrame:
    """The last emitted version of every (grain, card, window), public columns only.

    A day whose amounts are all equal has stddev exactly 0.
    """
    best = F.max_by(F.struct(*log.columns), F.col("batch_id"))
    latest = log.groupBy("grain", ENTITY_KEY, "window_start").agg(best.alias("_r")).select("_r.*")
    sd = F.col("amount_stddev")
    guarded = F.when(sd.isNotNull() & (F.col("amount_min") == F.col("day_max")), F.lit(0.0)).otherwise(sd)
    return latest.withColumn("amount_stddev", guarded).select(*OUTPUT_COLUMNS)
