"""Streaming ingestion of raw files delivered by schools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from seatkeeper.session import run_concurrently
from seatkeeper.sources.deliveries import (
    content_digest,
    loaded_records,
    get_rejected_files,
)
from seatkeeper.sources.stored_tables import BatchTable
from seatkeeper.streaming.job import StreamJob, deduplicate_stream


def delivery_stream(deliveries: DataFrame, output: str) -> StreamJob:
    """Append the records of each distinct file to `records`, and files that fail to load to `quarantine`.

    Files are deduplicated by content, regardless of filename. The job's result is a per-school summary of the records.
    """
    spark = deliveries.sparkSession
    records = BatchTable(spark, f"{output}/records", loaded_records(deliveries).schema)
    quarantine = BatchTable(
        spark, f"{output}/quarantine", get_rejected_files(deliveries).schema
    )

    def process_batch(files: DataFrame, batch: int) -> None:
        try:
            # Materialize the cache with count() so deduplication runs once, before both writes read the result.
            files.persist().count()
            run_concurrently(
                files.sparkSession,
                lambda: records.append(loaded_records(files), batch),
                lambda: quarantine.append(get_rejected_files(files), batch),
            )
        finally:
            files.unpersist()

    new_files = deduplicate_stream(
        deliveries.withColumn("digest", content_digest()), ["digest"], "file_id"
    )
    return StreamJob(
        new_files,
        "append",
        process_batch,
        output,
        lambda: count_records_by_school(records.read()),
    )


def count_records_by_school(records: DataFrame) -> DataFrame:
    """Count the files, records and students loaded for each school."""
    return records.groupBy("rbd").agg(
        count_distinct("file_id").alias("n_files"),
        count("*").alias("n_records"),
        count_distinct("sal_run").alias("n_students"),
    )
