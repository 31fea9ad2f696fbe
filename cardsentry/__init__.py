"""cardsentry: card-transaction features and fraud scoring on Spark.

One feature definition serves batch backfills and Structured Streaming; the
results feed an offline (date-partitioned Parquet) store and an online
(latest value per card) store, point-in-time training sets, MLlib models and
distributed evaluation.  Every operator is a function from DataFrames to a
DataFrame so Catalyst plans the whole job.
"""

from cardsentry.schema import (
    COLD_START_DEFAULTS,
    ENTITY_KEY,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
)

__all__ = ["COLD_START_DEFAULTS", "ENTITY_KEY", "FEATURE_COLUMNS", "LABEL_COLUMN"]
