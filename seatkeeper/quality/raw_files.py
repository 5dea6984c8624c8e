"""Pre-ingestion checks on the raw files that schools send."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    nullif,
    posexplode,
    when,
)

from seatkeeper.functions.delimited import null_if_token, second_record, split_fields
from seatkeeper.functions.inference import infer_narrowest_type
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.sources.deliveries import (
    content_digest,
    explode_records,
    file_text,
    with_format,
    with_status,
)
from seatkeeper.sources.tables import Source, read_table


def csv_detect_format(spark: SparkSession, source: Source) -> DataFrame:
    """Detect the delimiter and normalized column names of each raw file. Both are null for unreadable files."""
    files = with_format(read_table(spark, source, "deliveries"))
    return files.select(
        "file_id",
        "delimiter",
        array_size("column_names").alias("n_columns"),
        "column_names",
    )


def csv_preview(spark: SparkSession, source: Source, n_columns: int = 3) -> DataFrame:
    """Preview the first `n_columns` columns of each readable file, with values from its first data record."""
    files = with_format(read_table(spark, source, "deliveries"))
    first_records = files.withColumn(
        "fields", split_fields(second_record(file_text()), "delimiter")
    )
    exploded_names = posexplode(F.slice("column_names", 1, n_columns)).alias(
        "index", "column_name"
    )
    return first_records.select("file_id", "fields", exploded_names).select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        null_if_token(get("fields", "index")).alias("first_value"),
    )


def csv_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each file's load status, rejection reason, ragged record counts and the file it duplicates, if any."""
    deliveries = read_table(spark, source, "deliveries")
    files = checkpoint_with_metrics(
        with_status(deliveries).select(
            "file_id", "status", "missing", content_digest().alias("sha")
        )
    )
    originals = files.rows.groupBy("sha").agg(F.min("file_id").alias("original"))
    files_with_original = Lookup(originals, ["sha"], files.n_bytes).attach(
        files.rows, spread_by="file_id"
    )
    audit = files_with_original.join(_count_records(deliveries), "file_id", "left")
    return audit.withColumn("copy_of", nullif("original", "file_id")).drop(
        "sha", "original"
    )


def _count_records(deliveries: DataFrame) -> DataFrame:
    """Count the data records in each readable file, and how many have fewer or more fields than the header."""
    files = with_format(deliveries).withColumn("width", array_size("column_names"))
    field_count_diff = array_size("fields") - col("width")
    return (
        explode_records(files, col("width").isNotNull(), "width")
        .withColumn("surplus", field_count_diff)
        .groupBy("file_id")
        .agg(
            F.max("record_no").alias("n_records"),
            count_if(col("surplus") < 0).alias("n_short"),
            count_if(col("surplus") > 0).alias("n_long"),
        )
    )


def csv_infer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each file's column types from all its values, to detect files with non-numeric IDs or codes."""
    files = with_format(read_table(spark, source, "deliveries"))
    records = explode_records(files, col("delimiter").isNotNull(), "column_names")
    # Keep the header as an all-null record so that header-only files still appear in the output.
    is_data = col("record_no") > 0
    cells = records.select(
        "*", posexplode("column_names").alias("index", "column_name")
    )
    values = cells.withColumn(
        "value", when(is_data, null_if_token(get("fields", "index")))
    )
    return values.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        infer_narrowest_type("value").alias("inferred_type"),
        count("value").alias("n_values"),
        (count_if(is_data) - count("value")).alias("n_null"),
    )
