"""The online feature store: one live JSON record per card.

A record is `key = 'features:<card_id>'`, a JSON payload holding the eight
features and `_updated_at`, and `expires_at` 86,400 s after the write.

The Parquet-backed online table takes each batch's records as one write (a
retried batch replaces its own), and a read keeps the newest record per key: the
greatest feature window, then the greatest batch.  So a late update to an old
window never replaces a newer one.  `purge_online` takes expired and superseded
records out of storage.  `write_online_client` is the hook for a real key-value
store: each executor pushes its partition to a caller-supplied client.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.scalar import complete_object, parse_iso_timestamp
from cardsentry.schema import (
    COLD_START_DEFAULTS,
    COUNT_FEATURES,
    ENTITY_KEY,
    FEATURE_COLUMNS,
    ONLINE_KEY_PREFIX,
    ONLINE_TTL_SECONDS,
)
from cardsentry.sources.versioned import VersionedTable

ONLINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Payload fields are read as doubles so that any JSON number is accepted;
# strings, booleans and non-numeric tokens give NULL.
_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
    + [T.StructField("_updated_at", T.StringType())]
)
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given as a datetime or ISO text (UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    return F.lit(value).cast("timestamp")


def online_key(card_id: str | Column) -> Column:
    c = F.col(card_id) if isinstance(card_id, str) else card_id
    return F.concat(F.lit(ONLINE_KEY_PREFIX), c)


def online_records(
    features: DataFrame, now: Column, ttl_seconds: int = ONLINE_TTL_SECONDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Key, JSON payload and expiry for each feature row (plus any `keep` columns).

    NULL features are written as JSON null, not dropped, so a reader can tell
    a stored NULL from an old payload without the field.
    """
    payload = F.to_json(
        F.struct(
            *[F.col(c) for c in FEATURE_COLUMNS],
            F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("_updated_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    return features.select(
        online_key(ENTITY_KEY).alias("key"),
        payload.alias("payload"),
        F.timestamp_add("SECOND", F.lit(ttl_seconds), now).alias("expires_at"),
        *keep,
    )


def decode_payload(payload: str | Column) -> list[Column]:
    """The eight feature columns and `updated_at` of a payload (NULL when unusable)."""
    text = complete_object(F.col(payload) if isinstance(payload, str) else payload)
    p = F.from_json(text, _PAYLOAD_SCHEMA, _JSON_OPTIONS)
    cols = []
    for c in FEATURE_COLUMNS:
        v = p[c]
        cols.append((v.try_cast("long") if c in COUNT_FEATURES else v).alias(c))
    cols.append(parse_iso_timestamp(p["_updated_at"]).alias("updated_at"))
    return cols


def feature_records(records: DataFrame) -> DataFrame:
    """Records of the feature name space, decoded; expired ones included."""
    prefix = F.lit(ONLINE_KEY_PREFIX)
    return records.filter(F.startswith("key", prefix)).select(
        F.substring("key", len(ONLINE_KEY_PREFIX) + 1, 1 << 30).alias(ENTITY_KEY),
        "expires_at",
        *decode_payload("payload"),
    )


def read_online(records: DataFrame, as_of: Column) -> DataFrame:
    """Live feature records as of `as_of`: a record is gone exactly at expires_at."""
    return (
        feature_records(records.filter(F.col("expires_at") > as_of))
        .select(ENTITY_KEY, *FEATURE_COLUMNS, "updated_at")
    )


def with_defaults(df: DataFrame, columns: Iterable[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace NULL (and NaN) features by their cold-start default, as doubles."""
    out = df
    for c in columns:
        v = F.col(c).cast("double")
        out = out.withColumn(
            c, F.when(v.isNull() | F.isnan(v), F.lit(COLD_START_DEFAULTS.get(c, 0.0))).otherwise(v)
        )
    return out


def feature_vector(online: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Model input per card: an array of doubles in model order, with defaults."""
    vals = [F.col(c).cast("double") for c in columns]
    missing = [v.isNull() | F.isnan(v) for v in vals]
    filled = [
        F.when(m, F.lit(COLD_START_DEFAULTS.get(c, 0.0))).otherwise(v) for c, v, m in zip(columns, vals, missing)
    ]
    n_defaulted = sum((m.cast("int") for m in missing), F.lit(0))
    return online.select(ENTITY_KEY, F.array(*filled).alias("features"), n_defaulted.cast("int").alias("n_defaulted"))


def lookup_features(requests: DataFrame, live: DataFrame) -> DataFrame:
    """Each request with its card's live features, or the cold-start defaults.

    A hit is decided by the key (the right-hand card id), never by NULL values.
    """
    right = live.select(F.col(ENTITY_KEY).alias("_hit_card"), *FEATURE_COLUMNS)
    joined = requests.join(right, requests[ENTITY_KEY] == right["_hit_card"], "left")
    source = F.when(F.col("_hit_card").isNotNull(), F.lit("online_store")).otherwise(F.lit("cold_start_default"))
    return with_defaults(joined.withColumn("feature_source", source)).drop("_hit_card")


# ---------------------------------------------------------------- the table


def write_online(records: DataFrame, path: str, batch_id: int, window_start: str | None = "window_start") -> int:
    """Upsert records into the online table at `path`; returns the number of keys.

    Empty input writes nothing.  Writing the same batch again leaves the table
    unchanged.
    """
    rows = records.select(
        "key",
        "payload",
        "expires_at",
        (F.col(window_start) if window_start else F.lit(None)).cast("timestamp").alias("window_start"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    ).persist()
    try:
        n = rows.select("key").distinct().count()
        if n:
            online_table(path).write(rows, f"batch-{batch_id}")
        return n
    finally:
        rows.unpersist()


def online_table(path: str) -> VersionedTable:
    return VersionedTable(path, ONLINE_TABLE_SCHEMA)


def _current(log: DataFrame) -> DataFrame:
    """The newest record of each key: the greatest feature window, then the greatest batch."""
    order = F.struct(F.coalesce("window_start", ts_literal("1970-01-01 00:00:00")), "batch_id")
    return log.groupBy("key").agg(F.max_by(F.struct(*ONLINE_TABLE_SCHEMA.names), order).alias("_r")).select("_r.*")


def read_online_table(spark: SparkSession, path: str) -> DataFrame:
    """Current record per key of the online table; expired ones included."""
    return _current(online_table(path).read(spark)).select("key", "payload", "expires_at")


def purge_online(spark: SparkSession, path: str, as_of: Column) -> int:
    """Take expired and superseded records out of the online table's storage; returns how many.

    What stays is each key's current record if it expires after `as_of`.  A key
    whose current record has expired goes as a whole: an older record with a
    later expiry doesn't come back.  Further batches may be written afterwards.
    """
    table = online_table(path)
    names = table.names(spark)
    stored = table.read(spark)
    before = stored.count()
    table.replace(names, {"live": _current(stored).filter(F.col("expires_at") > as_of)})
    return before - table.read(spark).count()


def write_online_client(records: DataFrame, client_factory: Callable[[], object], chunk: int = 500) -> None:
    """Push records to an external key-value store from the executors.

    `client_factory()` runs once per partition and must return an object with
    `set(key, value, expires_at)` and an optional `flush()`.  Where `records` has
    a window_start, it is passed as a fourth argument: the client must then keep
    the record of the newer window (a conditional put), so that neither a retry
    nor a late change to an older hour replaces a newer record.  Records are sent
    in bounded chunks, so no partition is held in memory at once.
    """

    def push(rows):
        client = client_factory()
        n = 0
        for r in rows:
            client.set(*r)
            n += 1
            if n % chunk == 0 and hasattr(client, "flush"):
                client.flush()
        if hasattr(client, "flush"):
            client.flush()

    version = ["window_start"] if "window_start" in records.columns else []
    records.select("key", "payload", "expires_at", *version).foreachPartition(push)
