"""Point-in-time (as-of) join of labelled transactions to feature history.

Each label of card c at time t takes the newest feature row of c that was
available at t (`available_at <= t`) and had not expired
(`t < available_at + ttl`); ties on available_at go to the greater
window_start, then batch_id.  Without such a row the label gets the cold-start
defaults.  No feature row available after t can change a result.

Spark has no as-of join, so it is a union and a running `last` in time order.
To stay balanced when one card holds a large share of all transactions, label
rows are partitioned by (card, hour of t), not by card.  Feature rows
available inside that hour join the partition, and one carry-in row per
(card, hour) brings the newest feature available before the hour began.  The
carry-in is computed over feature rows and hour markers only, whose number
grows with card-hours, not with transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.schema import COLD_START_DEFAULTS, ENTITY_KEY, FEATURE_COLUMNS, ONLINE_TTL_SECONDS

_ORDER = ["_ts", "_kind", "_ws", "_bid"]


def _feature_struct(features: DataFrame) -> DataFrame:
    return features.select(
        ENTITY_KEY,
        F.col("available_at").alias("_ts"),
        F.col("window_start").alias("_ws"),
        F.col("batch_id").alias("_bid"),
        F.struct(
            "available_at", "window_start", "batch_id", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]
        ).alias("_f"),
    )


def point_in_time_join(
    labels: DataFrame,
    features: DataFrame,
    time_col: str = "event_time",
    ttl_seconds: int = ONLINE_TTL_SECONDS,
) -> DataFrame:
    """Attach the newest unexpired features available at each label's time.

    Adds `feature_source` ('offline_store' or 'cold_start_default'),
    `window_start` of the chosen row and the eight features as doubles (NULLs
    of a chosen row kept, defaults for a cold start).
    """
    feats = _feature_struct(features.filter(F.col(ENTITY_KEY).isNotNull() & F.col("available_at").isNotNull()))
    label_cols = labels.columns
    lab = labels.withColumn("_hour", F.date_trunc("hour", time_col))

    # Carry-in: newest feature available strictly before each (card, hour).
    markers = lab.select(ENTITY_KEY, "_hour").distinct().select(
        ENTITY_KEY,
        F.col("_hour").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_ws"),
        F.lit(None).cast("long").alias("_bid"),
        F.lit(None).cast(feats.schema["_f"].dataType).alias("_f"),
    )
    history = feats.select(ENTITY_KEY, "_ts", F.lit(1).alias("_kind"), "_ws", "_bid", "_f")
    per_card = Window.partitionBy(ENTITY_KEY).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        markers.unionByName(history)
        .withColumn("_prev", F.last("_f", ignorenulls=True).over(per_card))
        .filter((F.col("_kind") == 0) & F.col("_prev").isNotNull())
        .select(
            ENTITY_KEY,
            F.col("_ts").alias("_hour"),
            F.col("_prev.available_at").alias("_ts"),
            F.lit(0).alias("_kind"),
            F.col("_prev.window_start").alias("_ws"),
            F.col("_prev.batch_id").alias("_bid"),
            F.col("_prev").alias("_f"),
        )
    )

    # In-hour features, labels, and the carry-in, per (card, hour).
    in_hour = feats.select(
        ENTITY_KEY,
        F.date_trunc("hour", "_ts").alias("_hour"),
        "_ts",
        F.lit(0).alias("_kind"),
        "_ws",
        "_bid",
        "_f",
    )
    label_rows = lab.select(
        ENTITY_KEY,
        "_hour",
        F.col(time_col).alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_ws"),
        F.lit(None).cast("long").alias("_bid"),
        F.lit(None).cast(feats.schema["_f"].dataType).alias("_f"),
        F.struct(*label_cols).alias("_label"),
    )
    label_type = label_rows.schema["_label"].dataType
    carry = carry.withColumn("_label", F.lit(None).cast(label_type))
    in_hour = in_hour.withColumn("_label", F.lit(None).cast(label_type))
    per_hour = (
        Window.partitionBy(ENTITY_KEY, "_hour").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = (
        label_rows.unionByName(in_hour)
        .unionByName(carry)
        .withColumn("_chosen", F.last("_f", ignorenulls=True).over(per_hour))
        .filter(F.col("_kind") == 1)
    )
    t = F.col("_label." + time_col)
    live = F.col("_chosen").isNotNull() & (t < F.timestamp_add("SECOND", F.lit(ttl_seconds), F.col("_chosen.available_at")))
    out = merged.select(
        *[F.col("_label." + c).alias(c) for c in label_cols],
        F.when(live, F.lit("offline_store")).otherwise(F.lit("cold_start_default")).alias("feature_source"),
        F.when(live, F.col("_chosen.window_start")).alias("window_start"),
        *[
            F.when(live, F.col("_chosen." + c)).otherwise(F.lit(COLD_START_DEFAULTS[c])).alias(c)
            for c in FEATURE_COLUMNS
        ],
    )
    return out
