"""Upsert late-arriving records and corrections from schools into the enrollment table.

A correction updates every record matching its student and school, or is inserted if there is no match.
`corrected_by` tracks the correction version applied to each record, and only a newer version replaces it.
Merges are therefore idempotent and independent of file order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_date, unix_date, when

from seatkeeper.functions.columns import first_match, is_true, reverse_integer_order
from seatkeeper.jobs.ingest import load_deliveries
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.sieve import split_by_bloom_filter
from seatkeeper.plans.roster import seat_priority
from seatkeeper.sources.schemas import RECORD_COLUMNS
from seatkeeper.sources.sinks import upsert_table, resolve_output_folder
from seatkeeper.sources.stored_tables import Arrivals, KeyedTable
from seatkeeper.sources.tables import Source, read_table

CORRECTION_KEY = ("sal_run", "rbd")
CORRECTED_COLUMNS = tuple(name for name in RECORD_COLUMNS if name not in CORRECTION_KEY)
_STAMP_SCHEMA = "struct<sent_at: timestamp_ntz, file_id: bigint, record_no: bigint>"


def load_corrections(
    deliveries_df: DataFrame, enrollments_df: DataFrame, output_dir: str
) -> DataFrame:
    """Load each `correction` with the column types of `enrollments_df` and a version `stamp` for ordering.

    Files that fail to load and records with a null student or school ID are quarantined in `output_dir`.
    """
    records_df = load_deliveries(deliveries_df, output_dir, dict(enrollments_df.dtypes))
    has_key = col("sal_run").isNotNull() & col("rbd").isNotNull()
    upsert_table(
        records_df.filter(~has_key),
        f"{output_dir}/quarantined_records.parquet",
        ["file_id", "record_no"],
    )
    version = struct("sent_at", "file_id", "record_no")
    correction = struct(*CORRECTED_COLUMNS)
    return records_df.filter(has_key).select(
        *CORRECTION_KEY, version.alias("stamp"), correction.alias("correction")
    )


def get_latest_corrections(corrections_df: DataFrame) -> Lookup:
    """Return a lookup of the latest correction for each student and school."""
    latest_df = deduplicate_by_preference(
        corrections_df, CORRECTION_KEY, col("stamp"), ["stamp", "correction"]
    )
    return Lookup.stored(latest_df, CORRECTION_KEY)


def merge_correction_history(
    deliveries_df: DataFrame, enrollments_df: DataFrame, output_dir: str
) -> tuple[Arrivals, DataFrame]:
    """Upsert corrections into the history table and return the affected students with their full history.

    The table in `output_dir` keeps the latest correction per student, school and `day` (days since the Unix epoch).
    """
    key = [*CORRECTION_KEY, "day"]
    dated_df = load_corrections(deliveries_df, enrollments_df, output_dir).withColumn(
        "day", unix_date(to_date("stamp.sent_at"))
    )
    daily_latest_df = deduplicate_by_preference(
        dated_df, key, col("stamp"), ["stamp", "correction"]
    )
    table = KeyedTable(
        deliveries_df.sparkSession,
        f"{output_dir}/corrections",
        daily_latest_df.schema,
        key,
    )
    table.upsert(table.improvements(daily_latest_df, col("stamp")))
    affected_students = Arrivals.of(dated_df.select("sal_run").distinct(), ["sal_run"])
    return affected_students, table.read(only=affected_students)


def corrected_seat_preference() -> Column:
    """Build the seat priority key. Inserted records lack `src_order` and lose ties; among them, lowest `rbd` wins."""
    return struct(
        seat_priority().alias("seat"),
        reverse_integer_order("rbd").alias("lower_school"),
    )


def prepare_for_corrections(enrollments_df: DataFrame) -> DataFrame:
    """Add the `corrected_by` column required by `apply_corrections`, initialized to null."""
    return enrollments_df.withColumn("corrected_by", lit(None).cast(_STAMP_SCHEMA))


def apply_corrections(records_df: DataFrame, corrections: Lookup) -> DataFrame:
    """Apply corrections and return all records with a `changed` flag. Inserted records have a null `src_order`."""
    matched_keys_df = (
        corrections.attach(records_df, "semi").select(*CORRECTION_KEY).distinct()
    )
    joined_df = union_all(
        [
            corrections.attach(records_df),
            corrections.rows.join(matched_keys_df, list(CORRECTION_KEY), "anti"),
        ]
    )
    new_version = col("stamp")
    current_version = col("corrected_by")
    flagged_df = joined_df.withColumn(
        "changed", new_version.isNotNull() & ~is_true(current_version >= new_version)
    )
    new_values = {
        "corrected_by": new_version,
        **{name: col("correction")[name] for name in CORRECTED_COLUMNS},
    }
    updates = {
        name: when(col("changed"), value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return flagged_df.withColumns(updates).select(*records_df.columns, "changed")


def enrollment_corrections_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert school corrections into the enrollment table, initializing it from the source on the first run.

    Only changed records are written. Returns all records in the table, each with the `action` applied to it.
    """
    output_dir = resolve_output_folder(spark, output)
    enrollments_df = prepare_for_corrections(read_table(spark, source, "enrollments"))
    table = KeyedTable(
        spark,
        f"{output_dir}/enrollments",
        enrollments_df.schema,
        ["src_order", *CORRECTION_KEY],
    )
    if table.is_new():
        table.upsert(enrollments_df, sort=False)
    corrections = get_latest_corrections(
        load_corrections(
            read_table(spark, source, "deliveries"), enrollments_df, output_dir
        )
    )
    candidates_df, _ = split_by_bloom_filter(
        table.read(), corrections.rows, CORRECTION_KEY, corrections.rows.count()
    )
    table.upsert(apply_corrections(candidates_df, corrections).filter("changed"))

    actions = {
        "inserted": col("src_order").isNull(),
        "kept": col("corrected_by").isNull(),
    }
    return table.read().select(
        "src_order", *RECORD_COLUMNS, first_match(actions, "updated").alias("action")
    )
