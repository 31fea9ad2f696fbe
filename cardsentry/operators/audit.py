"""Online/offline consistency audit.

Every card's online record is compared with its newest offline row, feature by
feature.  A card on one side only is reported as missing on the other.  The
comparison is a full outer join on card_id followed by an unpivot, so it runs
as one shuffle per side and never collects rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.schema import ENTITY_KEY, FEATURE_COLUMNS

REL_TOLERANCE = 1e-6

#: What tells one delivery of a transaction from another, arrival times aside.
_DELIVERED = ("card_id", "amount", "merchant", "merchant_category", "timestamp", "is_fraud_label")


def differing_features(a: str, b: str) -> Column:
    """How many model features differ between two struct columns.

    Values agree when both are null or |a - b| <= 1e-6 * max(1, |a|, |b|).
    """
    def differs(name: str) -> Column:
        x, y = F.col(f"{a}.{name}").cast("double"), F.col(f"{b}.{name}").cast("double")
        close = F.abs(x - y) <= REL_TOLERANCE * F.greatest(F.lit(1.0), F.abs(x), F.abs(y))
        return (~F.coalesce(close | x.eqNullSafe(y), F.lit(False))).cast("int")

    return sum((differs(c) for c in FEATURE_COLUMNS), F.lit(0))


def compare_history(stream: DataFrame, history: DataFrame) -> DataFrame:
    """Every card and hour of two sets of feature rows: counts, differing features and a status.

    Status is missing_stream or missing_history for an hour on one side only,
    else match or drift.
    """
    keys = [ENTITY_KEY, "window_start"]
    sides = [rows.select(*keys, F.struct(*FEATURE_COLUMNS).alias(n)) for n, rows in (("_s", stream), ("_h", history))]
    both = sides[0].join(sides[1], keys, "full_outer")
    differing = F.when(F.col("_s").isNotNull() & F.col("_h").isNotNull(), differing_features("_s", "_h")).cast("int")
    status = (
        F.when(F.col("_s").isNull(), "missing_stream")
        .when(F.col("_h").isNull(), "missing_history")
        .when(F.col("differing") == 0, "match")
        .otherwise("drift")
    )
    counts = [F.col(f"{side}.txn_count_1h").alias(n) for side, n in (("_s", "stream_count"), ("_h", "history_count"))]
    return both.withColumn("differing", differing).select(*keys, *counts, "differing", status.alias("status"))


def compare_stores(records: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Each card's online features, and whether the warehouse's newest hour of the card holds the same.

    `records` are decoded online records, `warehouse` feature rows with batch_id,
    of which an hour's last batch counts.  A card that one side lacks isn't equal.
    """
    newest = F.max_by(F.struct("window_start", *FEATURE_COLUMNS), F.struct("window_start", "batch_id"))
    online = records.select(ENTITY_KEY, F.struct(*FEATURE_COLUMNS).alias("_o"))
    both = online.join(warehouse.groupBy(ENTITY_KEY).agg(newest.alias("_w")), ENTITY_KEY, "full_outer")
    equal = F.col("_o").isNotNull() & F.col("_w").isNotNull() & (differing_features("_o", "_w") == 0)
    return both.select(ENTITY_KEY, "_w.window_start", *[f"_o.{c}" for c in FEATURE_COLUMNS], equal.alias("stores_equal"))


def audit_landing(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Each transaction id of two sets of deliveries: rows on each side and a status.

    Status is missing_message or not_landed for a transaction on one side only,
    match when every combination of values occurs equally often on both, else
    changed.  Nulls equal nulls and NaN amounts count as null.  Equal rows are
    counted, never paired.  Rows without a txn_id are left out.
    """
    def side(rows: DataFrame, messages: int) -> DataFrame:
        values = [F.nanvl("amount", F.lit(None)).alias(c) if c == "amount" else F.col(c) for c in _DELIVERED]
        own = [F.lit(n).cast("long").alias(c) for n, c in ((messages, "messages"), (1 - messages, "landed_rows"))]
        return rows.filter("txn_id is not null").select("txn_id", *values, *own)

    sums = [F.sum(c).alias(c) for c in ("messages", "landed_rows")]
    distinct = side(messages, 1).unionByName(side(landed, 0)).groupBy("txn_id", *_DELIVERED).agg(*sums)
    found = distinct.groupBy("txn_id").agg(*sums, F.bool_and(F.col("messages") == F.col("landed_rows")).alias("_same"))
    status = (
        F.when(F.col("messages") == 0, "missing_message")
        .when(F.col("landed_rows") == 0, "not_landed")
        .when(F.col("_same"), "match")
        .otherwise("changed")
    )
    return found.select("txn_id", "messages", "landed_rows", status.alias("status"))


def audit_consistency(online: DataFrame, offline_latest: DataFrame, rel: float = REL_TOLERANCE) -> DataFrame:
    """One row per card and feature: online_value, offline_value and a status.

    `online` holds decoded records (card_id and the features); `offline_latest`
    one current row per card.  Status is missing_online, missing_offline,
    match (both NULL, or |a - b| <= rel * max(|a|, |b|)) or drift.
    """
    on = online.select(
        F.col(ENTITY_KEY).alias("_on_card"),
        F.struct(*[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]).alias("_on"),
    )
    off = offline_latest.select(
        F.col(ENTITY_KEY).alias("_off_card"),
        F.struct(*[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]).alias("_off"),
    )
    both = on.join(off, on["_on_card"] == off["_off_card"], "full_outer")
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col("_on." + c).alias("online_value"), F.col("_off." + c).alias("offline_value"))
            for c in FEATURE_COLUMNS
        ]
    )
    long = both.select(
        F.coalesce("_on_card", "_off_card").alias(ENTITY_KEY),
        F.col("_on_card").isNotNull().alias("_has_on"),
        F.col("_off_card").isNotNull().alias("_has_off"),
        F.explode(pairs).alias("_p"),
    ).select(ENTITY_KEY, "_has_on", "_has_off", "_p.*")
    a, b = F.col("online_value"), F.col("offline_value")
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    status = (
        F.when(~F.col("_has_on"), F.lit("missing_online"))
        .when(~F.col("_has_off"), F.lit("missing_offline"))
        .when(a.isNull() & b.isNull(), F.lit("match"))
        .when(a.isNull() | b.isNull(), F.lit("drift"))
        .when(close, F.lit("match"))
        .otherwise(F.lit("drift"))
    )
    return long.select(ENTITY_KEY, "feature", "online_value", "offline_value", status.alias("status"))


def audit_summary(audit: DataFrame) -> DataFrame:
    """Card counts on each side, features compared and matching, and the match rate."""
    per_card = audit.groupBy(ENTITY_KEY).agg(
        F.max(F.col("status") != "missing_online").alias("on"),
        F.max(F.col("status") != "missing_offline").alias("off"),
        F.count_if(F.col("status") == "match").alias("m"),
    )
    s = per_card.agg(
        F.count_if("on").alias("cards_online"),
        F.count_if("off").alias("cards_offline"),
        F.count_if(F.col("on") & F.col("off")).alias("cards_both"),
        F.sum("m").cast("long").alias("features_matching"),
    )
    compared = (F.col("cards_both") * len(FEATURE_COLUMNS)).cast("long")
    return s.select(
        "cards_online",
        "cards_offline",
        "cards_both",
        compared.alias("features_compared"),
        F.coalesce("features_matching", F.lit(0).cast("long")).alias("features_matching"),
        F.try_divide(F.col("features_matching").cast("double"), compared).alias("match_rate"),
    )
