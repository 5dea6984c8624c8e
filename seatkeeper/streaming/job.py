"""Shared source, sink and execution helpers for streaming jobs."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from seatkeeper.errors import MissingColumnsError
from seatkeeper.session import STATE_DEFAULTS, shuffle_partitions, with_defaults
from seatkeeper.sources.schemas import SCHEMAS, to_ddl
from seatkeeper.sources.stored_tables import KeyedTable

# 1,000 years, which puts the age cutoff before 1970 for any realistic file timestamp.
_MAX_FILE_AGE = "365250d"
# Per-type sentinels that never occur in real records. The reader fills missing columns with these instead of nulls.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "string": "'<no such column in this file>'",
    "timestamp_ntz": "TIMESTAMP_NTZ'1600-01-01 00:00:00.000001'",
    # The reader does not support binary defaults, but a delivery's content is never null.
    "binary": "NULL",
}
_MISSING_COLUMN_PATTERN = re.compile(r"cannot read \w+: \S+/\S+ lacks the column \w+")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to save each micro-batch under `folder` and read the current result.

    The checkpoint is stored in the same folder, so a job recreated on it resumes where the previous one stopped.
    `save` receives the batch ID and must be idempotent, since a restart can replay a batch.
    """

    rows: DataFrame
    output_mode: str
    save: Callable[[DataFrame, int], None]
    folder: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background. `trigger` is passed to `DataStreamWriter.trigger`.

        Streaming state is kept on disk unless the session configures its own state store.
        """
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.save
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with with_defaults(self.rows.sparkSession, STATE_DEFAULTS):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def run(self, **trigger: str | bool) -> None:
        """Run until the query terminates. Raise `MissingColumnsError` if an input file is missing a column."""
        try:
            self.start(**trigger).awaitTermination()
        except StreamingQueryException as error:
            if error_match := _MISSING_COLUMN_PATTERN.search(str(error)):
                raise MissingColumnsError(error_match[0]) from error
            raise

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.run(availableNow=True)
        return self.result()


def file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with no age limit. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_stream(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `landing`/`table` using the table's declared schema.

    A batch fails if a file is missing a column that the job reads, since filling it with nulls could mark withdrawn
    students as active. The job can resume once the file has been replaced.
    """
    schema = StructType.fromDDL(to_ddl(SCHEMAS[table]))
    for name, dtype in SCHEMAS[table].items():
        schema[name].metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]}

    def require_column(name: str, dtype: str) -> Column:
        error_message = format_string(
            f"cannot read {table}: %s lacks the column {name}", "_metadata.file_path"
        )
        is_missing = col(name).eqNullSafe(expr(_MISSING_COLUMN_SENTINELS[dtype]))
        return (
            when(is_missing, raise_error(error_message))
            .otherwise(col(name))
            .alias(name)
        )

    df = (
        file_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{landing}/{table}", recursiveFileLookup=True)
    )
    return df.select(
        *(require_column(name, dtype) for name, dtype in SCHEMAS[table].items())
    )


def build_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str, name: str
) -> StreamJob:
    """Build a job that upserts each batch's updated aggregates into the stored table `name`."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/{name}", aggregated_df.schema, keys
    )
    return StreamJob(aggregated_df, "update", table.upsert, folder, table.read)


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Deduplicate a stream by `keys`, however late the duplicates arrive.

    Streaming deduplication has no map-side step, so rows are first deduplicated by salted key. The task that
    owns a key then sees at most one row per salt bucket. The bucket count equals the shuffle partition count
    and may change between runs, since the second stage alone guarantees uniqueness.
    """
    salt = pmod(xxhash64(salt_column), shuffle_partitions(df.sparkSession)).cast("int")
    partially_deduplicated = (
        df.withColumn("_lane", salt).dropDuplicates([*keys, "_lane"]).drop("_lane")
    )
    return partially_deduplicated.dropDuplicates(list(keys))
