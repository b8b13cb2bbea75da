"""Helpers for running Python on executors: shipping this package and resizing Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import SparkSession

from gapfold.runtime import new_scratch_dir
from gapfold.sources import files

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext. Thread-safe."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, source in _iter_source_files(
                resources.files("gapfold"), "gapfold"
            ):
                archive.writestr(path, source)
        context.addPyFile(
            files.create_file(
                spark,
                f"{new_scratch_dir(spark)}/gapfold-workers.zip",
                buffer.getvalue(),
            )
        )
        _shipped_contexts.add(context)


def rechunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Yield a task's record batches as tables of ``n_rows`` rows each; the last table may be smaller."""
    buffered, rows_needed = [], n_rows
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.Table.from_batches([*buffered, batch.slice(0, rows_needed)])
            batch = batch.slice(rows_needed)
            buffered = []
            rows_needed = n_rows
        buffered.append(batch)
        rows_needed -= len(batch)
    if rows_needed < n_rows:
        yield pa.Table.from_batches(buffered)
