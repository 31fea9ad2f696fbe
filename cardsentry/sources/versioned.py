"""A Parquet table made of separate writes, with a list of those that count.

`<path>/data/write=<name>` holds the rows of one write; `<path>/versions` the
names that make up each of the last few versions of the table.  A write counts
from the moment the next version lists it, so readers never see half of one.
Writing a name again replaces its rows: a retried batch changes nothing.

`replace` swaps writes for a smaller set, as compaction and purging do, and then
takes the old rows out of storage.  A reader that started before it must have
ended by then.  One writer at a time may change the list.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Versions kept, so that one is always whole while the next is written.
_VERSIONS = 4


def read_if_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The Parquet table at `path`, or nothing if there is no such path."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class VersionedTable:
    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    def _latest(self, spark: SparkSession) -> tuple[int, list[str]]:
        stored = read_if_stored(spark, f"{self.path}/versions", "version long, name string, place int")
        rows = [] if stored is None else stored.collect()
        last = max((r.version for r in rows), default=0)
        return last, sorted(r.name for r in rows if r.version == last and r.name)

    def _switch(self, spark: SparkSession, version: int, names: list[str]) -> None:
        rows = [(version, n, version % _VERSIONS) for n in names] or [(version, None, version % _VERSIONS)]
        self._put(spark.createDataFrame(rows, "version long, name string, place int").coalesce(1), f"{self.path}/versions", "place")

    @staticmethod
    def _put(rows: DataFrame, path: str, *partition_by: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(path)

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/write={name}"

    def _store(self, rows: DataFrame, name: str) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._folder(name))

    def names(self, spark: SparkSession) -> list[str]:
        """The writes that count now."""
        return self._latest(spark)[1]

    def read(self, spark: SparkSession, of: Callable[[str], bool] = lambda name: True) -> DataFrame:
        """The rows of all writes, or of those whose name `of` accepts."""
        folders = [self._folder(n) for n in self.names(spark) if of(n)]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*folders).select(*self.schema.names)

    def write(self, rows: DataFrame, name: str) -> None:
        """Add a write, or replace the one of that name."""
        self._store(rows, name)
        version, names = self._latest(rows.sparkSession)
        if name not in names:
            self._switch(rows.sparkSession, version + 1, [*names, name])

    def replace(self, old: list[str], new: dict[str, DataFrame]) -> None:
        """Put the rows in `new`, by the start of their names, in place of the writes `old`.

        The old rows may be what the new ones are computed from.  They leave the
        storage once the new ones count.
        """
        spark = next(iter(new.values())).sparkSession
        version, names = self._latest(spark)
        version += 1
        added = {f"{start}-{version}": rows for start, rows in new.items()}
        for name, rows in added.items():
            self._store(rows, name)
        self._switch(spark, version, [n for n in names if n not in old] + [*added])
        if old:  # a row without content takes the place of each old write
            emptied = spark.createDataFrame([(n, True) for n in old], "write string, replaced boolean").coalesce(1)
            self._put(emptied, f"{self.path}/data", "write")
