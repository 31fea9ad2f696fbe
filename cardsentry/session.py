"""Session settings and the shared work folder.

Jobs that write tables (stores, model artifacts, stream checkpoints) write
under the cluster's shared checkpoint folder, `spark.checkpoint.dir`.  A local
session without one gets a private folder; a cluster session without one is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """All event times in this library are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, set to a private one in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; cluster jobs need a shared folder for "
            "their tables and checkpoints"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cardsentry-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "rdd"))
    return _LOCAL_ROOTS[key]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return f"{checkpoint_root(spark)}/cardsentry/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df):
    """Compute `df` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several branches of a plan read,
    so the input is not scanned once per branch; a lost executor re-reads the
    written table instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
