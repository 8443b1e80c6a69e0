"""Utilities for Python tasks: shipping the library to executors, limiting batch size and retry-safe file I/O."""

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import SparkContext, TaskContext
from pyspark.sql import SparkSession

from filmstrata.session import scratch_folder
from filmstrata.sources.filesystem import FileSystem

# Arrays with an entry per word take about twenty times the memory of the text.
_BATCH_BYTES = 2 * 1024 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. A zipped library is skipped, as ``--py-files`` already shipped it."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'library')}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
    _shipped_contexts.add(spark.sparkContext)


def limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches with a few megabytes of ``text`` each."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0)) // _BATCH_BYTES
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:end]
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TaskFolder:
    """A folder in shared storage that tasks read from and write to directly."""

    storage: pyarrow.fs.FileSystem
    path: str

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        """Return a handle to an existing folder for reading."""
        return cls(*FileSystem(spark, folder).for_tasks(folder))

    @classmethod
    def new(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        """Create an output folder. It must be missing or empty to avoid mixing files from different runs."""
        fs = FileSystem(spark, folder)
        if fs.names_in(folder):
            raise FileExistsError(f"{folder} is not empty")
        fs.make_folder(folder)
        return cls.existing(spark, folder)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file as a raw byte stream, without decompression."""
        return self.storage.open_input_stream(f"{self.path}/{name}", compression=None)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success. A failed attempt leaves that file behind."""
        temp_path = f"{self.path}/.{name}.{uuid.uuid4().hex}"
        with self.storage.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            yield stream
        self.storage.move(temp_path, f"{self.path}/{name}")


def get_part_file_name(suffix: str) -> str:
    """Return the current task's output file name. Names are stable across retries and sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"
