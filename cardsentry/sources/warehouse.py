"""Export of feature rows to an external warehouse table.

The warehouse is any Spark data source: a JDBC database (`format="jdbc"` with
`url`, `dbtable` and credentials in `options`), a catalog table (`table=`), or
a path-based format.  Appending is the only mode, so existing rows stay.
Warehouse rows carry no `event_date`; the warehouse partitions for itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.schema import ENTITY_KEY, FEATURE_ROW_COLUMNS


def write_warehouse(
    features: DataFrame,
    target_format: str,
    options: dict[str, str] | None = None,
    table: str | None = None,
) -> None:
    """Append feature rows to the configured warehouse table."""
    _append(features.select(*FEATURE_ROW_COLUMNS), target_format, options, table)


def append_batch(
    features: DataFrame,
    batch_id: int,
    target_format: str,
    options: dict[str, str] | None = None,
    table: str | None = None,
) -> None:
    """Append the rows of one batch, with its batch_id, that the table doesn't hold yet."""
    rows = features.select(*FEATURE_ROW_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
    try:
        stored = read_warehouse(features.sparkSession, target_format, options, table).filter(F.col("batch_id") == batch_id)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
    else:
        rows = rows.join(stored.select(ENTITY_KEY, "window_start"), [ENTITY_KEY, "window_start"], "left_anti")
    _append(rows.select(*FEATURE_ROW_COLUMNS, "batch_id"), target_format, options, table)


def _append(rows: DataFrame, target_format: str, options: dict[str, str] | None, table: str | None) -> None:
    writer = rows.write.mode("append").format(target_format).options(**(options or {}))
    if table:
        writer.saveAsTable(table)
    else:
        writer.save()


def read_warehouse(spark, target_format: str, options: dict[str, str] | None = None, table: str | None = None):
    if table:
        return spark.read.table(table)
    return spark.read.format(target_format).options(**(options or {})).load()
