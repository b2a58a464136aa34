"""Utilities for running this library's Python code on the executors."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import cardsift
from cardsift.sources import storage, workspace

# Text is processed in slices of about this size to bound Python worker memory.
SLICE_BYTES = 2 * 2**20

# Spark's default is 64 MiB, and each task buffers several batches in both the JVM and Python.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so it need not be installed there."""
    package_dir = Path(cardsift.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    path = storage.join(
        workspace.new_temp_path(spark, "library"), f"cardsift-{uuid.uuid4().hex}.zip"
    )
    storage.write_chunks(spark, path, [zip_buffer.getvalue()])
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def broadcast_file(spark: SparkSession, chunks: Iterable[bytes]) -> str:
    """Distribute `chunks` to all executors as a file, and return its `SparkFiles` name.

    The file is available for the rest of the session. Unlike a broadcast variable, it does not
    have to be held fully in memory by the driver or by each Python worker.
    """
    file_name = f"{uuid.uuid4().hex}.bin"
    path = storage.join(workspace.new_temp_path(spark, "broadcast"), file_name)
    storage.write_chunks(spark, path, chunks)
    spark.sparkContext.addFile(path)
    return file_name


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after shipping this library to the executors.

    Sets a small Arrow batch size unless the session already configures one.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(apply_and_release_memory, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about `target_size` bytes of `column`.

    A slice may exceed the target by one row. For array columns, `target_size` counts elements.
    """
    for batch in batches:
        if batch.num_rows:
            values = batch[column]
            length_func = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            lengths = length_func(values).fill_null(0).to_numpy()
            split_points = (
                np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_size))
                + 1
            )
            for start, stop in zip([0, *split_points], [*split_points, batch.num_rows]):
                yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in batches:
        yield from zip(*map(_to_pylist, batch.columns))


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, so their allocators would otherwise retain the peak memory of
    every earlier stage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list, via NumPy where possible to avoid creating an Arrow scalar per value."""
    is_non_null_int64 = column.type == pa.int64() and not column.null_count
    if is_non_null_int64 or column.type in (pa.string(), pa.binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
