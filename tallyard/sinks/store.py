"""Parquet tables with atomic multi-table commits.

Spark writes each batch to a new directory. A small JSON manifest per revision lists the directories
that make up each table, and publishing the manifest is the only step visible to readers. A job that
fails midway therefore leaves the previous revision intact, and no file is overwritten or deleted.

An upsert writes only the incoming rows, as a new part. Parts are compacted once the newer ones
together reach the size of an older one, so a table stays within a constant factor of its live size
while each row is rewritten only a logarithmic number of times. A compacted part has one row per key
and is partitioned by key range, so lookups read only the partitions they need.
"""

import hashlib
import itertools
import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tallyard import files
from tallyard.errors import InputError
from tallyard.functions.columns import nested_literal
from tallyard.operators.joins import lookup_join
from tallyard.operators.positions import compute_range_bounds, get_range_index
from tallyard.operators.small import fits_broadcast
from tallyard.operators.versions import latest_per_key

DELETED = "is_deleted"
WRITE_NUMBER = "write_no"

PARTS_PER_FOLD = 4
RANGE_BYTES = 2**27
# Each task sorts its key range in memory, where narrow rows take many times their compressed size.
RANGE_ROWS = 1_000_000
# Rows in unkeyed tables are never superseded, so only parts below this size are worth compacting.
SMALL_PART_BYTES = 2**30


@dataclass(frozen=True)
class Table:
    """A table's name, optional ``key`` and merge rules for rows with the same key.

    The row with the highest ``version`` is kept; without version columns, the last write wins.
    ``summed`` and ``highest`` columns instead take the sum and maximum over all rows for the key.

    A latest row with ``is_deleted`` set is a tombstone: it hides the key and is retained so that a
    late-arriving older row cannot restore it. A key is also hidden until all its ``shown_if``
    columns are true. These flag columns are not exposed to readers.

    Rows are partitioned by the first key column, so lookups should use that column.
    """

    name: str
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = (WRITE_NUMBER,)
    summed: tuple[str, ...] = ()
    highest: tuple[str, ...] = ()
    shown_if: tuple[str, ...] = ()

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to the latest row per key, including hidden rows."""
        if not self.key:
            return df
        return latest_per_key(df, self.key, self.version, self.summed, self.highest)

    def visible(self, latest_df: DataFrame) -> DataFrame:
        """Filter out hidden rows and drop internal columns from the deduplicated data."""
        for flag in self.shown_if:
            latest_df = latest_df.filter(flag)
        if DELETED in latest_df.columns:
            latest_df = latest_df.filter(~F.col(DELETED))
        return latest_df.drop(WRITE_NUMBER, DELETED, *self.shown_if)


class Store:
    """A set of tables in one directory, opened at the latest revision.

    Changes are visible to this instance immediately and to other readers after ``commit``. A store
    supports one writer at a time; if two start from the same revision, the second commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rollback()

    def rollback(self) -> None:
        """Discard uncommitted changes and load the latest revision."""
        self.revision = self._newest_revision()
        manifest = {}
        if self.revision:
            manifest = json.loads(
                files.read_text(self.spark, self._revision_file(self.revision))
            )
        self._tables: dict = manifest.get("tables", {})
        self._last_batch: str | None = manifest.get("last_batch")
        self._era: int = manifest.get("era", 0)
        self.properties: dict = manifest.get("properties", {})

    @contextmanager
    def transaction(self, batch_id: str | None = None) -> Iterator[None]:
        """Commit the changes made in a ``with`` block, or roll them back if it fails."""
        try:
            yield
            self.commit(batch_id)
        except BaseException:
            self.rollback()
            raise

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in the store."""
        return table.name in self._tables

    def has_applied(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` was committed in this or an earlier revision."""
        return batch_id == self._last_batch or files.exists(
            self.spark, self._marker_file(batch_id)
        )

    def read(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows of ``table``, optionally filtered to those matching ``keys_df``.

        ``keys_df`` must be materialized and contain at least the first key column. The filter is
        applied before deduplication, so looking up a batch does not shuffle the rest of the table.
        """
        if not table.key:
            return self.versions(table)
        if keys_df is None:
            return table.visible(self._winners(table))
        return table.visible(
            table.resolve(self._matching(table, self._parts(table), keys_df))
        )

    def versions(self, table: Table) -> DataFrame:
        """Return all stored rows of ``table``, including superseded rows and tombstones."""
        return self._scan(table, self._parts(table))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Merge ``df`` into ``table`` (append, if it has no key) and return the written rows."""
        self._fold_if_due(table)
        versioned_df = self._numbered(table, df)
        part = self._new_part()
        versioned_df.write.parquet(f"{self.path}/{part}")
        self._register(table, versioned_df.schema, [part])
        return self._scan(table, [part]).drop(WRITE_NUMBER)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the contents of ``table`` with ``df`` and return the written rows."""
        self.drop(table)
        return self.upsert(table, df)

    def drop(self, *tables: Table) -> None:
        """Drop ``tables`` from the next revision, retaining their files for earlier revisions."""
        for table in tables:
            self._tables.pop(table.name, None)

    def start_over(self) -> None:
        """Drop all tables from the next revision and reset the history of applied batches."""
        self._tables, self._last_batch, self._era = {}, None, self.revision + 1

    def route(
        self,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[Table, Sequence[str]],
    ) -> dict[Table, DataFrame]:
        """Upsert each row into the table given by ``table_name``, in a single pass over ``df``.

        ``columns_by_table`` lists each table's columns, including the version for keyed tables.
        """
        output_dir = self._new_part()
        routed_df = df.withColumn("destination", table_name)
        routed_df.write.partitionBy("destination").parquet(f"{self.path}/{output_dir}")
        written_by_table = {}
        for table, columns in columns_by_table.items():
            self._fold_if_due(table)
            part = f"{output_dir}/destination={table.name}"
            parts = [part] if files.exists(self.spark, f"{self.path}/{part}") else []
            self._register(
                table, StructType([df.schema[name] for name in columns]), parts
            )
            written_by_table[table] = self._scan(table, parts)
        return written_by_table

    def compact(self, table: Table) -> None:
        """Compact all parts of ``table``. Useful for a snapshot that many batches will update."""
        self._fold(table, list(self._parts(table)))

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by this revision, for manual cleanup.

        They are safe to delete once no job is writing to the store or reading an earlier revision.
        """
        referenced_dirs = {
            part.split("/")[1]
            for entry in self._tables.values()
            for part in entry["parts"]
        }
        existing_dirs = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in existing_dirs
            if name not in referenced_dirs
        ]

    def commit(self, batch_id: str | None = None) -> None:
        """Publish pending changes as the next revision and record their ``batch_id``."""
        # A manifest records only its own batch ID, so write a marker for the previous batch first.
        if self._last_batch is not None:
            marker_path = self._marker_file(self._last_batch)
            if not files.exists(self.spark, marker_path):
                files.write_text_atomic(self.spark, marker_path, self._last_batch)
        manifest = {"tables": self._tables, "properties": self.properties}
        manifest |= {"last_batch": batch_id, "era": self._era}
        files.write_text_atomic(
            self.spark, self._revision_file(self.revision + 1), json.dumps(manifest)
        )
        self.revision, self._last_batch = self.revision + 1, batch_id

    def _marker_file(self, batch_id: str) -> str:
        return f"{self.path}/batches/{self._era}/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _revision_file(self, revision: int) -> str:
        return f"{self.path}/revisions/{revision:010d}.json"

    def _newest_revision(self) -> int:
        """Find the latest revision by exponential search; streams create too many files to list."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._revision_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _new_part(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _parts(self, table: Table) -> dict[str, dict]:
        """Return part metadata, oldest first: ``bytes`` and, if compacted by key, ``bounds``."""
        if not self.has(table):
            raise InputError(f"{self.path} holds no table named {table.name}")
        return self._tables[table.name]["parts"]

    def _numbered(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.key or table.version != (WRITE_NUMBER,):
            return df
        self.properties[WRITE_NUMBER] = write_number = (
            self.properties.get(WRITE_NUMBER, 0) + 1
        )
        return df.withColumn(WRITE_NUMBER, F.lit(write_number).cast("bigint"))

    def _register(
        self, table: Table, schema: StructType, parts: Sequence[str], **layout
    ) -> None:
        entry = self._tables.setdefault(
            table.name, {"schema": schema.jsonValue(), "parts": {}}
        )
        if _column_types(schema) != _column_types(StructType.fromJson(entry["schema"])):
            raise InputError(
                f"the new rows do not have the columns of table {table.name}"
            )
        for part in parts:
            size_bytes = files.get_size_bytes(self.spark, f"{self.path}/{part}")
            entry["parts"][part] = {"bytes": size_bytes, **layout}

    def _scan(self, table: Table, relative_paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{path}" for path in relative_paths))

    def _winners(self, table: Table) -> DataFrame:
        """Return the latest row per key, shuffling only the changed keys when there are few."""
        parts = self._parts(table)
        base_parts = list(parts)[:1]
        delta_parts = list(parts)[1:]
        if not base_parts or "bounds" not in parts[base_parts[0]]:
            return table.resolve(self.versions(table))
        base_df = self._scan(table, base_parts)
        if not delta_parts:
            return base_df
        changes_df = self._scan(table, delta_parts)
        keys_df = changes_df.select(*table.key)
        if not fits_broadcast(keys_df):
            return table.resolve(self.versions(table))
        unchanged_df = base_df.join(F.broadcast(keys_df), keys_df.columns, "left_anti")
        affected_df = changes_df.union(self._matching(table, base_parts, keys_df))
        return table.resolve(affected_df).unionByName(unchanged_df)

    def _matching(
        self, table: Table, parts: Iterable[str], keys_df: DataFrame
    ) -> DataFrame:
        """Read the rows of ``parts`` that match ``keys_df``, pruning partitions by key range."""
        scan_paths = []
        for part in parts:
            if bounds := self._parts(table)[part].get("bounds"):
                range_indexes = (
                    keys_df.select(
                        get_range_index(_partition_key(table, keys_df), bounds)
                    )
                    .distinct()
                    .collect()
                )
                required_dirs = {f"key_range={index}" for (index,) in range_indexes}
                matching_dirs = required_dirs.intersection(
                    files.list_names(self.spark, f"{self.path}/{part}")
                )
                scan_paths += [f"{part}/{name}" for name in sorted(matching_dirs)]
            else:
                scan_paths.append(part)
        df = self._scan(table, scan_paths)
        return lookup_join(df, keys_df, keys_df.columns, "left_semi").select(
            *df.columns
        )

    def _fold_if_due(self, table: Table) -> None:
        """Given enough parts, compact from the oldest one no larger than all newer ones combined."""
        parts = self._parts(table) if self.has(table) else {}
        candidates = [
            name
            for name in parts
            if table.key or parts[name]["bytes"] < SMALL_PART_BYTES
        ]
        sizes = [parts[name]["bytes"] for name in candidates]
        for start in range(len(candidates) - PARTS_PER_FOLD + 1):
            if sum(sizes[start + 1 :]) >= sizes[start]:
                self._fold(table, candidates[start:])
                return

    def _fold(self, table: Table, parts: Sequence[str]) -> None:
        df = self._scan(table, parts)
        new_part = self._new_part()
        if table.key:
            total_bytes = sum(
                self._parts(table)[old_part]["bytes"] for old_part in parts
            )
            num_ranges = math.ceil(
                max(total_bytes / RANGE_BYTES, df.count() / RANGE_ROWS)
            )
            partition_key = _partition_key(table, df)
            bounds = (
                compute_range_bounds(df, partition_key, num_ranges)
                if num_ranges > 1
                else []
            )
            compacted_df = table.resolve(df).withColumn(
                "key_range", get_range_index(partition_key, bounds)
            )
            if bounds:
                compacted_df = compacted_df.repartitionById(
                    *_assign_write_tasks(table, df, bounds, num_ranges)
                )
            compacted_df.write.partitionBy("key_range").parquet(
                f"{self.path}/{new_part}"
            )
            self._register(table, df.schema, [new_part], bounds=bounds)
        else:
            df.write.parquet(f"{self.path}/{new_part}")
            self._register(table, df.schema, [new_part])
        for old_part in parts:
            del self._parts(table)[old_part]


def _partition_key(table: Table, df: DataFrame) -> Column:
    """Return the range partitioning key: the first key column if integral, otherwise its hash."""
    key_column = table.key[0]
    return (
        F.col(key_column)
        if isinstance(df.schema[key_column].dataType, IntegralType)
        else F.xxhash64(key_column)
    )


def _assign_write_tasks(
    table: Table, df: DataFrame, bounds: Sequence[int], target_tasks: int
) -> tuple[int, Column]:
    """Return the number of write tasks and each row's task ID, based on its ``key_range``.

    Each task writes about ``1 / target_tasks`` of the rows, all from one range. Range bounds cannot
    split a hot value of the first key column, so a skewed range is spread across several tasks by
    hashing the full key.
    """
    row_counts = dict(
        df.groupBy(get_range_index(_partition_key(table, df), bounds)).count().collect()
    )
    rows_per_task = sum(row_counts.values()) / target_tasks
    task_counts = [
        max(1, round(row_counts.get(index, 0) / rows_per_task))
        for index in range(len(bounds) + 1)
    ]
    *offsets, total_tasks = itertools.accumulate(task_counts, initial=0)
    offset, task_count = (
        nested_literal(values, "array<int>")[F.col("key_range")]
        for values in (offsets, task_counts)
    )
    return total_tasks, offset + F.pmod(F.xxhash64(*table.key), task_count).cast("int")


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
