"""Read and write text files as DataFrames with ``file_name`` and ``line`` columns."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard import files
from tallyard.errors import InputError
from tallyard.operators.joins import lookup_join
from tallyard.workspace import materialize, new_scratch_folder

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def read_lines(spark: SparkSession, path: str, what: str = "the input") -> DataFrame:
    """Read lines from a text file or directory. ``what`` describes the input in error messages."""
    try:
        text_df = spark.read.option("recursiveFileLookup", True).text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"{what} is missing: there is nothing at {path}") from None
        raise
    return _with_file_metadata(text_df)


def stream_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from text files in ``input_dir``, about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return _with_file_metadata(reader.text(input_dir))


def assign_line_ids(lines: DataFrame, after: int = 0) -> DataFrame:
    """Assign an increasing ``line_id`` greater than ``after`` to lines read directly from files.

    IDs are ordered by file name, then by position in the file. Lines are numbered within each file
    split, and only one row per split is sorted to compute the split offsets.
    """
    split_key = ["file_name", "piece_start"]
    indexed_df = materialize(
        lines.withColumn("row", F.monotonically_increasing_id()), "lines"
    )
    splits_df = indexed_df.groupBy(*split_key).agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    last_id = after + F.sum(F.col("last") - F.col("first") + 1).over(
        Window.orderBy(*split_key)
    )
    offsets_df = splits_df.select(*split_key, (last_id - F.col("last")).alias("shift"))
    joined_df = lookup_join(indexed_df, materialize(offsets_df, "pieces"), split_key)
    line_id = (F.col("row") + F.col("shift")).alias("line_id")
    return joined_df.select(line_id, "file_name", "file_bytes", "line")


def export_lines(lines: DataFrame, header: str | None = None) -> str:
    """Write archived lines as text files in a new directory and return its path.

    If given, ``header`` is prepended to every file. Partitions are written without a shuffle.
    """
    line = F.col("line")
    if header is not None:
        is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        line = F.when(is_first_row, F.concat(F.lit(header + "\n"), line)).otherwise(
            line
        )
    output_dir = new_scratch_folder(lines.sparkSession, "text-files")
    lines.select(line).write.option("maxRecordsPerFile", 0).text(output_dir)
    if header is not None and lines.isEmpty():
        files.write_text_atomic(
            lines.sparkSession, f"{output_dir}/header.txt", header + "\n"
        )
    return output_dir


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.col("value").alias("line"),
    )
