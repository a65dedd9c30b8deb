"""Backfill a streaming job by replaying a stored table in micro-batches."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard import files
from tallyard.operators.joins import get_shuffle_partitions
from tallyard.operators.positions import compute_range_bounds, get_range_index
from tallyard.sinks.store import Store
from tallyard.sources.tables import read_table, table_path
from tallyard.streaming.target import StreamTarget
from tallyard.workspace import new_scratch_folder

StartJob = Callable[[DataFrame, StreamTarget], StreamingQuery]

MIN_BATCHES = 3
BATCH_BYTES = 2**38

_MIN_BYTES_PER_STATE_PARTITION = 2**19


class StreamReplay:
    """Replays an input table through a streaming job, dropping the ``unused`` columns.

    The checkpoint and output tables are written to ``output_dir``, which defaults to a scratch
    directory. A stopped replay resumes when rerun with the same directory. The default is one
    batch per ``BATCH_BYTES`` of input, with a minimum of ``MIN_BATCHES``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        output_dir: str | None = None,
        num_batches: int | None = None,
        unused: Sequence[str] = (),
    ):
        if num_batches is not None and num_batches < 1:
            raise ValueError(f"a replay needs at least one batch, not {num_batches}")
        self.spark = spark
        self.source = table_path(data_dir, table_name)
        self.rows = read_table(spark, data_dir, table_name)
        self.schema = self.rows.drop(*unused).schema
        size_bytes = files.get_size_bytes(spark, self.source)
        self.batches = num_batches or max(
            MIN_BATCHES, math.ceil(size_bytes / BATCH_BYTES)
        )
        partitions_by_size = math.ceil(size_bytes / _MIN_BYTES_PER_STATE_PARTITION)
        self.target = StreamTarget(
            output_dir or new_scratch_folder(spark, "replay"),
            state_partitions=max(
                1, min(partitions_by_size, get_shuffle_partitions(self.rows))
            ),
        )

    def in_order(self, start_job: StartJob, order_key: Column) -> Store:
        """Replay batches ordered by the integer ``order_key``, and return the output store.

        The job stops after each batch and restarts from its checkpoint for the next one.
        """
        staging_dir = self._staged(order_key)
        input_dir = f"{self.target.path}/inbox"
        if files.list_names(self.spark, input_dir):
            self._catch_up(start_job, input_dir, recursiveFileLookup=True)
        pending_ids = (
            int(name.removeprefix("batch="))
            for name in files.list_names(self.spark, staging_dir)
        )
        for batch_id in sorted(pending_ids):
            files.move(
                self.spark, f"{staging_dir}/batch={batch_id}", f"{input_dir}/{batch_id}"
            )
            self._catch_up(start_job, input_dir, recursiveFileLookup=True)
        return self.target.store(self.spark)

    def in_any_order(self, start_job: StartJob, partition_key: Column) -> Store:
        """Stream the table's files in place, and return the output store.

        The table is copied only if it has fewer files than batches, in which case it is
        range-partitioned by the integer ``partition_key``. A resumed replay keeps its original mode.
        """
        files_per_batch = len(self.rows.inputFiles()) / self.batches
        is_first_run = not files.exists(self.spark, self.target.checkpoint)
        if (
            files.exists(self.spark, self._staging_note)
            or is_first_run
            and files_per_batch < 1
        ):
            return self.in_order(start_job, partition_key)
        self._catch_up(
            start_job, self.source, maxFilesPerTrigger=math.ceil(files_per_batch)
        )
        return self.target.store(self.spark)

    @property
    def _staging_note(self) -> str:
        return f"{self.target.path}/staged-in"

    def _staged(self, order_key: Column) -> str:
        """Return the directory of pending batches, staging them first if needed.

        The marker file is written only after staging completes.
        """
        if not files.exists(self.spark, self._staging_note):
            dir_name = f"pending-{uuid.uuid4().hex}"
            staging_dir = f"{self.target.path}/{dir_name}"
            batch_id = get_range_index(
                order_key, compute_range_bounds(self.rows, order_key, self.batches)
            )
            batched_df = self.rows.select(*self.schema.names, batch_id.alias("batch"))
            batched_df.write.partitionBy("batch").parquet(staging_dir)
            if not files.list_names(self.spark, staging_dir):
                # For empty input, stage one empty batch so the job still publishes its tables.
                batched_df.drop("batch").write.parquet(f"{staging_dir}/batch=0")
            files.write_text_atomic(self.spark, self._staging_note, dir_name)
        return f"{self.target.path}/{files.read_text(self.spark, self._staging_note)}"

    def _catch_up(self, start_job: StartJob, input_dir: str, **options) -> None:
        stream_df = (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(input_dir)
        )
        start_job(stream_df, self.target).awaitTermination()
