"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.schema import BLOCK_THRESHOLD, FLAG_THRESHOLD

# ISO-8601 date-time accepted on the wire: date, 'T', time to the second, an
# optional 1-6 digit fraction and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: str | Column) -> Column:
    """The instant named by ISO-8601 text, or NULL.

    The text must match `ISO_TIMESTAMP_PATTERN` exactly (no trimming); text
    without an offset is read as UTC.  Impossible dates and times give NULL.
    """
    t = _col(text)
    # Offset-free text is taken as UTC by appending 'Z', so the result does
    # not depend on the session time zone.
    # Once the pattern has matched, an offset is present exactly when the text
    # ends in 'Z' or its sixth character from the end is a sign.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    parsed = F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), parsed)


def amount_zscore(amount: str | Column, mean: str | Column, stddev: str | Column) -> Column:
    """(amount - mean) / s, with s = 1.0 when the stddev is NULL or 0."""
    sd = _col(stddev)
    safe = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return (_col(amount) - _col(mean)) / safe


def decide(score: str | Column, flag: float = FLAG_THRESHOLD, block: float = BLOCK_THRESHOLD) -> Column:
    """BLOCK / FLAG / ALLOW on the unrounded score; NULL or NaN gives NULL.

    Spark orders NaN above every number, so NaN is caught before the
    comparisons instead of turning into BLOCK.
    """
    s = _col(score)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s >= F.lit(block), F.lit("BLOCK"))
        .when(s >= F.lit(flag), F.lit("FLAG"))
        .otherwise(F.lit("ALLOW"))
    )


def round_score(score: str | Column, places: int = 4) -> Column:
    """Score shown to callers: rounded half to even."""
    return F.bround(_col(score), places)


def non_empty(c: str | Column) -> Column:
    """Non-NULL text of at least one character (white space counts)."""
    x = _col(c)
    return x.isNotNull() & (F.length(x) > 0)


def usable_number(c: str | Column) -> Column:
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def epoch_micros(c: str | Column) -> Column:
    return F.unix_micros(_col(c))


def complete_object(text: Column) -> Column:
    """The text if it is one complete JSON object and nothing else, else NULL.

    A parser stops at the end of the first value.  Put into an array, with and
    without an element after it, a complete object counts as exactly one; text
    behind it that closes the array early fails one of the two counts.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & (alone == 1) & (followed == 2), text)
