"""Duplicate key checks for the lookup tables and enrollments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_json

from seatkeeper.functions.dates import parse_date
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.keys import key_statistics, repeated_keys
from seatkeeper.operators.lookup import Lookup
from seatkeeper.plans.lookups import UNIQUE_KEY_LOOKUPS, LOOKUP_KEYS, read_keyed_input
from seatkeeper.sources.sinks import resolve_output_folder, write_table
from seatkeeper.sources.tables import Source, read_table


def repeated_lookup_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each duplicate key in the lookup tables, serialized as JSON, with its row count."""
    tables = (read_keyed_input(spark, source, name) for name in LOOKUP_KEYS)
    return union_all(
        repeated_keys(table.rows, table.keys).select(
            lit(table.name).alias("table_name"),
            to_json(struct(*table.keys), {"ignoreNullFields": "false"}).alias("key"),
            "n_rows",
        )
        for table in tables
    )


def lookup_key_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check which lookup keys repeat and whether that stops the job; the keys go to `repeated_keys.parquet`."""
    write_table(
        repeated_lookup_keys(spark, source),
        f"{resolve_output_folder(spark, output)}/repeated_keys.parquet",
    )
    return key_statistics(
        *(read_keyed_input(spark, source, name) for name in LOOKUP_KEYS)
    ).select(
        "table_name",
        "n_rows",
        "n_keys",
        "n_repeated_keys",
        (col("n_rows") - col("n_keys")).alias("n_surplus_rows"),
        (
            col("table_name").isin(*UNIQUE_KEY_LOOKUPS) & (col("n_repeated_keys") > 0)
        ).alias("stops_job"),
    )


def repeated_student_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the student IDs with multiple enrollment records, which the roster must deduplicate."""
    duplicate_ids = repeated_keys(read_table(spark, source, "enrollments"), ["sal_run"])
    return duplicate_ids.select(
        "sal_run",
        col("n_rows").alias("n_records"),
        (col("n_rows") - 1).alias("n_surplus"),
    )


def duplicate_student_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each duplicate student ID to distinguish exact duplicates, transfers and ID collisions.

    Duplicate IDs are found first with a single-column scan, so only their records are compared in full.
    """
    duplicate_ids = Lookup.computed(repeated_student_ids(spark, source), ["sal_run"])
    enrollments = read_table(spark, source, "enrollments")
    # Drop exact duplicates first so that only narrow rows are expanded for the distinct counts.
    distinct_records = (
        duplicate_ids.attach(enrollments, "inner").drop("src_order").distinct()
    )
    return distinct_records.groupBy("sal_run", "n_records", "n_surplus").agg(
        (col("n_records") - count("*")).alias("n_copies"),
        count_distinct("rbd").alias("n_schools"),
        count_distinct(parse_date("sal_fec_nac")).alias("n_birth_dates"),
    )
