"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from seatkeeper.filesystem import Location
from seatkeeper.operators.scratch import create_temp_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 512

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if package.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{create_temp_folder(spark, 'code')}/{package.name}-tasks.zip"
            Location(spark, path).create(buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(batches)), schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows. It must return the columns of `schema` as a dict keyed by name."""

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch_slice))
            for batch in batches
            for batch_slice in slice_batch(batch, slice_bytes)
        )

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each whole group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: pa.table(func(group)), schema)


def slice_batch(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split a batch on row boundaries into slices of about `slice_bytes`. Oversized rows are not split."""
    sizes = np.full(batch.num_rows, ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return split_on_label_change(batch, np.cumsum(sizes) // slice_bytes)


def split_on_label_change(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with the same label."""
    bounds = [
        0,
        *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(),
        batch.num_rows,
    ]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(bounds)
        if end > start
    )


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[object, Batches]]:
    """Yield each value of the sorted column `key` with an iterator of its batches, without buffering whole groups."""
    runs = (
        run
        for batch in batches
        for run in split_on_label_change(
            batch, batch[key].to_numpy(zero_copy_only=False)
        )
    )
    return groupby(runs, lambda run: run[key][0].as_py())
