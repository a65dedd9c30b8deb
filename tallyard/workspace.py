"""Manage intermediate data on the cluster's shared storage.

No data depends solely on executor-local storage, so a job can recover from executor loss by
rereading its intermediate results.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return f"{configured_dir.rstrip('/')}/tallyard-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back to avoid recomputation."""
    spark = rows.sparkSession
    path = new_scratch_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, retaining lineage to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
