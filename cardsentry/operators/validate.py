"""Validation of landed transaction events and of score requests.

Both keep every input row and add a verdict, so the caller can route rejected
rows to a quarantine table and pass the valid ones on; neither drops rows
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.scalar import non_empty, parse_iso_timestamp, usable_number

MAX_REQUEST_AMOUNT = 1_000_000.0
DEFAULT_CATEGORY = "unknown"


def validate_events(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add `event_time`, `is_valid` and `reject_reason` to transaction rows.

    A row is valid when txn_id, card_id, merchant and merchant_category are
    non-empty, amount is a number (not NULL or NaN) and the event time parses
    as ISO-8601.  Zero and negative amounts (refunds) are valid; a missing
    label is valid.  `reject_reason` names the first failed rule.
    """
    event_time = parse_iso_timestamp(time_col)
    checks = [
        ("missing_txn_id", non_empty("txn_id")),
        ("missing_card_id", non_empty("card_id")),
        ("bad_amount", usable_number("amount")),
        ("missing_merchant", non_empty("merchant")),
        ("missing_merchant_category", non_empty("merchant_category")),
        ("bad_timestamp", F.col("event_time").isNotNull()),
    ]
    reason = F.lit(None).cast("string")
    for code, ok in reversed(checks):
        reason = F.when(~ok, F.lit(code)).otherwise(reason)
    return (
        events.withColumn("event_time", event_time)
        .withColumn("reject_reason", reason)
        .withColumn("is_valid", F.col("reject_reason").isNull())
        .select(*[c for c in events.columns], "event_time", "is_valid", "reject_reason")
    )


def quarantined(checked: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows of a checked table, with their reasons, to `path`; returns the table."""
    checked.filter(~F.col("is_valid")).write.mode("overwrite").parquet(path)
    return checked


def valid_events(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Only the valid rows of `validate_events`, with their event time."""
    return validate_events(events, time_col).filter("is_valid").drop("is_valid", "reject_reason")


def rejected_events(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The quarantine side of `validate_events`."""
    return validate_events(events, time_col).filter(~F.col("is_valid"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check score requests; add `is_valid` and an `errors` array.

    card_id and merchant need at least one character (nothing is trimmed) and
    amount must lie in (0, 1,000,000].  A NULL merchant_category becomes
    'unknown'.
    """
    amount = F.col("amount")
    rules = [
        ("invalid_card_id", non_empty("card_id")),
        ("invalid_merchant", non_empty("merchant")),
        (
            "invalid_amount",
            usable_number(amount) & (amount > 0) & (amount <= F.lit(MAX_REQUEST_AMOUNT)),
        ),
    ]
    errors = F.filter(
        F.array(*[F.when(~ok, F.lit(code)) for code, ok in rules]), lambda e: e.isNotNull()
    )
    return (
        requests.withColumn("merchant_category", F.coalesce("merchant_category", F.lit(DEFAULT_CATEGORY)))
        .withColumn("errors", errors)
        .withColumn("is_valid", F.size("errors") == 0)
        .select(*requests.columns, "is_valid", "errors")
    )
