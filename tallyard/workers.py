"""Utilities for code that runs in the executors' Python workers."""

import io
import itertools
import weakref
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import tallyard
from tallyard import files
from tallyard.workspace import new_scratch_folder

TEXT_SLICE_BYTES = 6 * 2**20

_contexts_with_library = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    package_dir = Path(tallyard.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{new_scratch_folder(spark, 'library')}.zip"
    files.write_bytes_atomic(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _contexts_with_library.add(spark.sparkContext)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``sizes`` into contiguous slices, each summing below ``limit`` without its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    start_indices = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*start_indices, len(sizes)]))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield ``texts`` in chunks to limit worker memory use, replacing nulls with empty strings."""
    texts = texts.fill_null("").cast(pa.string())
    for chunk_slice in bounded_slices(
        pc.binary_length(texts).to_numpy(), TEXT_SLICE_BYTES
    ):
        yield texts[chunk_slice]


def list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return each list's start offset in ``list_array.flatten()``, plus the final end offset."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]
