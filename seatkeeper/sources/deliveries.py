"""Parse the many small raw files that schools send, stored as a table with one file per row.

Every file has its own delimiter and column order, so its header is parsed once per row of that table and
its records are then exploded in the same task. Only the records of large files are shuffled.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    decode,
    get,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    sha2,
    struct,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from seatkeeper.functions.columns import first_match
from seatkeeper.functions.delimited import (
    RAW_ENCODING,
    clean_name,
    detect_delimiter,
    first_record,
    null_if_token,
    split_fields,
    split_records,
)
from seatkeeper.functions.numbers import parse_integer
from seatkeeper.session import shuffle_partitions
from seatkeeper.sources.schemas import RECORD_COLUMNS, SCHEMAS, Schema

# About 10,000 records. Records from larger files are repartitioned across all tasks before parsing.
LARGE_FILE_BYTES = 2**20


def read_inbox(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder of school files as a batch or streaming `deliveries` table. `file_id` is a hash of the path."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = reader.load(folder, "binaryFile", schema, recursiveFileLookup=True)
    return files.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("sent_at"),
        "content",
    )


def content_digest() -> Column:
    """Return the SHA-256 digest of a file's content, used to detect duplicate files."""
    return unhex(sha2("content", 256))


def file_text() -> Column:
    return decode("content", RAW_ENCODING)


def with_format(deliveries: DataFrame) -> DataFrame:
    """Add each file's `header`, `delimiter` and normalized `column_names`; the last two are null if detection fails."""
    return (
        deliveries.withColumn("header", first_record(file_text()))
        .withColumn("delimiter", detect_delimiter("header"))
        .withColumn(
            "column_names", transform(split_fields("header", "delimiter"), clean_name)
        )
    )


def with_status(deliveries: DataFrame) -> DataFrame:
    """Add the format columns, the load `status` and `missing`, which lists any required columns the file lacks."""
    missing_columns = array_except(lit(sorted(RECORD_COLUMNS)), "column_names")
    rejection_conditions = {
        "empty": col("header") == "",
        "no_delimiter": col("delimiter").isNull(),
        "missing_columns": col("missing").isNotNull(),
    }
    files = with_format(deliveries).withColumn(
        "missing", nullif(array_join(missing_columns, ","), lit(""))
    )
    return files.withColumn("status", first_match(rejection_conditions, "loaded"))


def explode_records(
    files: DataFrame, predicate: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode files matching `predicate` into one row per record: `file_id`, `record_no` (0 for the header) and `fields`.

    The predicate is applied inside the explode because a separate filter would be pushed down to the scan
    and parse every header a second time.
    """
    records = posexplode(when(predicate, split_records(file_text()))).alias(
        "record_no", "record"
    )
    is_large = length("content") > LARGE_FILE_BYTES
    small_file_records, large_file_records = (
        files.filter(size_filter).select(
            "file_id", *passthrough_cols, "delimiter", records
        )
        for size_filter in (~is_large, is_large)
    )
    repartitioned = large_file_records.repartition(
        shuffle_partitions(files.sparkSession), "file_id", "record_no"
    )
    fields = split_fields("record", "delimiter").alias("fields")
    return small_file_records.union(repartitioned).select(
        "file_id", *passthrough_cols, col("record_no").cast("bigint"), fields
    )


def loaded_records(
    deliveries: DataFrame, schema: Schema = SCHEMAS["enrollments"]
) -> DataFrame:
    """Return the records of all valid files, typed according to `schema`, with `file_id`, `sent_at` and `record_no`."""
    column_positions = array(
        *(array_position("column_names", name).cast("int") for name in RECORD_COLUMNS)
    )
    files = with_status(deliveries).withColumn("places", column_positions)
    records = explode_records(files, col("status") == "loaded", "sent_at", "places")

    def parse_field(index: int, name: str) -> Column:
        field = try_element_at("fields", get("places", index))
        return (parse_integer if schema[name] == "bigint" else null_if_token)(
            field
        ).alias(name)

    columns = (parse_field(index, name) for index, name in enumerate(RECORD_COLUMNS))
    return records.filter(col("record_no") > 0).select(
        "file_id", "sent_at", "record_no", *columns
    )


def get_rejected_files(deliveries: DataFrame) -> DataFrame:
    """Return the rejected files with their full content and the rejection reason in `status` and `missing`."""
    rejection = when(col("status") != "loaded", array(struct("status", "missing")))
    return with_status(deliveries).select(*SCHEMAS["deliveries"], inline(rejection))
