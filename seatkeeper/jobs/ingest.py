"""Ingest and standardize raw files from schools. Invalid files are quarantined without failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    lit,
    sequence,
    transform,
    try_element_at,
    when,
)

from seatkeeper.functions.delimited import (
    OUTPUT_DELIMITER,
    clean_name,
    join_fields,
    null_if_token,
)
from seatkeeper.operators.scratch import stored
from seatkeeper.session import run_concurrently
from seatkeeper.sources.deliveries import (
    explode_records,
    loaded_records,
    get_rejected_files,
    with_format,
)
from seatkeeper.sources.schemas import SCHEMAS, Schema
from seatkeeper.sources.sinks import (
    upsert_table,
    resolve_output_folder,
    publish,
    write_table,
)
from seatkeeper.sources.tables import Source, read_table


def load_deliveries(
    deliveries_df: DataFrame, output_dir: str, schema: Schema = SCHEMAS["enrollments"]
) -> DataFrame:
    """Write and return the records from valid files, and quarantine the rejected files."""
    records_df, _ = run_concurrently(
        deliveries_df.sparkSession,
        lambda: write_table(
            loaded_records(deliveries_df, schema),
            f"{output_dir}/delivered_records.parquet",
        ),
        lambda: upsert_table(
            get_rejected_files(deliveries_df),
            f"{output_dir}/quarantined_files.parquet",
            ["file_id"],
        ),
    )
    return records_df


def csv_enrollment_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the seven required enrollment columns from files with varying delimiters and layouts into one table."""
    return load_deliveries(
        read_table(spark, source, "deliveries"), resolve_output_folder(spark, output)
    ).drop("sent_at")


def standardize_lines(deliveries_df: DataFrame) -> DataFrame:
    """Format each record of the readable files as an output `line`, padded or truncated to fit its cleaned header."""
    files_df = with_format(deliveries_df).withColumn(
        "width", array_size("column_names")
    )
    records_df = explode_records(files_df, col("width").isNotNull(), "width")
    values = transform(
        sequence(lit(1), "width"),
        lambda index: null_if_token(try_element_at("fields", index)),
    )
    fields = when(col("record_no") == 0, transform("fields", clean_name)).otherwise(
        values
    )
    return records_df.select("file_id", "record_no", join_fields(fields).alias("line"))


def csv_standardize(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Convert every readable file to pipe-delimited UTF-8 with a cleaned header, and report unreadable files.

    All lines are written to `standardized.txt`, prefixed with their file ID and record number, to avoid
    creating one small file per input.
    """
    output_dir = resolve_output_folder(spark, output)
    deliveries_df = read_table(spark, source, "deliveries")
    unreadable_df = (
        get_rejected_files(deliveries_df)
        .filter(col("missing").isNull())
        .select("file_id", "file_name", "status")
    )
    lines_df, _ = run_concurrently(
        spark,
        lambda: stored(standardize_lines(deliveries_df)).rows,
        lambda: write_table(unreadable_df, f"{output_dir}/unreadable_files.parquet"),
    )
    prefixed_lines_df = lines_df.select(concat_ws(OUTPUT_DELIMITER, *lines_df.columns))
    publish(spark, f"{output_dir}/standardized.txt", prefixed_lines_df.write.text)
    return lines_df
