"""Helpers for stream deduplication and incremental aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.sinks.store import Store, Table


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A batch keeps its timestamp when retried after a failure.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def upsert_with_retractions(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Upsert ``df`` and return the new rows with ``sign`` 1 and the replaced rows with -1.

    Applying these changes to a running total updates it without re-aggregating the whole table.
    """
    committed_store = Store(store.spark, store.path)
    written_df = store.upsert(table, df)
    changes_df = written_df.withColumn("sign", F.lit(1))
    if not committed_store.has(table):
        return changes_df
    replaced_df = committed_store.read(table, written_df.select(*table.key))
    return changes_df.unionByName(replaced_df.withColumn("sign", F.lit(-1)))


def add_to_totals(
    store: Store, table: Table, deltas_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of ``deltas_df`` to a small table of per-key totals and return it."""
    combined_df = (
        deltas_df.unionByName(store.read(table)) if store.has(table) else deltas_df
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in deltas_df.columns if name not in key_columns
    )
    return store.replace(table, combined_df.groupBy(*key_columns).agg(*sum_exprs))
