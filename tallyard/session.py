"""Spark session configuration. Jobs use the caller's session and restore any config they change."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RECOMMENDED_CONF = {
    # Capturing the Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model fitting and streaming run the same generated code repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Smaller batches keep hundreds of diary columns, or long text values, within the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

_SETTINGS_LOCK = threading.RLock()


def session_builder(app_name: str = "tallyard") -> SparkSession.Builder:
    """Return a builder with the recommended config, leaving master and resources to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=_RECOMMENDED_CONF)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Holds a lock, so keep the ``with`` block short."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in values}
        try:
            _apply_conf(spark, values)
            yield
        finally:
            _apply_conf(spark, previous)


def _apply_conf(spark: SparkSession, values: Mapping[str, str | None]) -> None:
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
