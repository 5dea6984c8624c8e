"""Staged output writers. Readers see either the old output or the new one, never a partial result.

Output is written to a hidden staging folder and renamed into place when complete. The previous output moves to
a sibling `_superseded/` folder and is never deleted here; retention is up to the folder's owner.

Replacing output takes two renames, and the path is briefly missing between them. If the second rename fails, the
previous output is restored. The path stays missing only if the process is killed in that window, in which case the
previous output is the newest entry in `_superseded/`.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from seatkeeper.filesystem import Location
from seatkeeper.functions.delimited import OUTPUT_DELIMITER
from seatkeeper.operators.scratch import new_scratch_path, stored

log = logging.getLogger(__name__)

# CSV options for the delivery format. By default, Spark escapes with backslashes and trims values.
_CSV_OPTIONS = {
    "sep": OUTPUT_DELIMITER,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
}
_VERBATIM_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new one under the shared checkpoint folder."""
    if output is None:
        output = new_scratch_path(spark, "output")
        log.info("No output folder was given; writing to %s", output)
    return str(output).rstrip("/")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Write to a staging folder with `write_fn`, then move that folder to `path`."""
    target = Location(spark, path)
    attempt_id = f"{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging = target.beside(f"_staging/{attempt_id}")
    write_fn(str(staging))
    superseded = target.beside(f"_superseded/{attempt_id}")
    if target.exists():
        target.move_to(superseded)
    try:
        staging.move_to(target)
    finally:
        if not target.exists() and superseded.exists():
            superseded.move_to(target)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as a Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    publish(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def upsert_table(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Upsert `df` into a small published table, matching on `keys`."""
    spark = df.sparkSession
    if Location(spark, path).exists():
        existing_df = spark.read.schema(df.schema).parquet(path)
        df = stored(df).rows
        df = df.unionByName(existing_df.join(df, list(keys), "anti"))
    publish(spark, path, df.write.parquet)


def write_delimited(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Publish `df` as a folder of pipe-delimited UTF-8 part files, each with a header.

    If `order_by` is given, rows are sorted ascending, nulls last, across the part files in filename order.
    """
    if order_by:
        df = df.orderBy(*map(asc_nulls_last, order_by))
    publish(
        df.sparkSession, path, df.write.options(**_CSV_OPTIONS, **_VERBATIM_OPTIONS).csv
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by `write_delimited`."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
    )
