"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, count, expr, when, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from seatkeeper.filesystem import Location
from seatkeeper.functions.columns import quoted

_WORD_BYTES = 8


class MaterializedTable(NamedTuple):
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, int]


def scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="seatkeeper-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{scratch_root(spark).rstrip('/')}/seatkeeper-{purpose}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint directory that is deleted when the application exits."""
    folder = new_scratch_path(spark, purpose)
    Location(spark, folder).create_temporary()
    return folder


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed in-memory size of `rows`."""
    row_bytes = " + ".join(
        _value_bytes(quoted(field.name), field.dataType) for field in rows.schema
    )
    return expr(f"coalesce(sum({_WORD_BYTES} + {row_bytes}), 0)")


def _value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"{_WORD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_bytes = (
            _value_bytes(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
        return f"{2 * _WORD_BYTES} + " + " + ".join(field_bytes)
    if isinstance(kind, ArrayType):
        item_bytes = _value_bytes("item", kind.elementType)
        return f"{2 * _WORD_BYTES} + coalesce(aggregate({value}, 0, (size, item) -> size + {item_bytes}), 0)"
    return str(_WORD_BYTES)


def _materialize_with_metrics(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], totals: dict[str, Column]
) -> MaterializedTable:
    # Observe metrics in the final stage, where Spark counts each partition once regardless of task retries.
    observation = Observation()
    metrics = {"n_rows": count("*"), "n_bytes": total_bytes(rows), **totals}
    materialized = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    metric_values = dict(observation.get)
    return MaterializedTable(
        materialized,
        metric_values.pop("n_rows"),
        metric_values.pop("n_bytes"),
        metric_values,
    )


def checkpoint_with_metrics(rows: DataFrame, **totals: Column) -> MaterializedTable:
    """Materialize `rows` as a reliable checkpoint, the faster option for aggregates that are read in full."""
    scratch_root(rows.sparkSession)
    return _materialize_with_metrics(
        rows, lambda observed: observed.checkpoint(), totals
    )


def stored(rows: DataFrame, **totals: Column) -> MaterializedTable:
    """Materialize `rows` as a temporary Parquet table for the lifetime of the application.

    Unlike a checkpoint, it supports column pruning and has accurate statistics, which suits large
    results and iterative algorithms.
    """
    spark = rows.sparkSession

    def save_as_parquet(observed: DataFrame) -> DataFrame:
        folder = create_temp_folder(spark, "scratch")
        observed.write.parquet(folder, mode="append")
        return spark.read.schema(rows.schema).parquet(folder)

    return _materialize_with_metrics(rows, save_as_parquet, totals)


def iterate_until_converged(
    start: DataFrame,
    step: Callable[[MaterializedTable], DataFrame],
    convergence_filter: Column | None = None,
) -> MaterializedTable:
    """Apply `step` to a table of distinct rows until it is empty or stops changing.

    If `convergence_filter` is given, only matching rows are compared between iterations.
    """
    row_hash = xxhash64(*start.columns)
    fingerprint = bit_xor(
        row_hash if convergence_filter is None else when(convergence_filter, row_hash)
    )
    current = stored(start, fingerprint=fingerprint)
    while current.n_rows:
        previous = current
        current = stored(step(current), fingerprint=fingerprint)
        if current.totals == previous.totals:
            break
    return current
