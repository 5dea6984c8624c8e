"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from seatkeeper.functions.columns import ColumnOrName, quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def valid_utf8_text(column: ColumnOrName = "text") -> Column:
    """Sanitize text so Python can decode it: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and sanitized `text`, the only columns most operators need."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text().alias("text")
    )


def doc_key(*extra_columns: str) -> Column:
    """Build a compact struct key `doc` that sorts by ID and distinguishes documents with null or duplicate IDs."""
    return struct(
        col("doc_id").alias("id"), xxhash64("text").alias("content"), *extra_columns
    ).alias("doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def pack_passthrough_columns(
    docs: DataFrame, names: Sequence[str] | None = None
) -> Column:
    """Pack the caller's columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, names or docs.columns)).alias("row")


def unpack_passthrough_columns(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack `row` in its original column order. `new_columns` replace columns of the same name or are appended."""
    names = rows.schema["row"].dataType.names
    unpacked_columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *unpacked_columns, *(column.alias(name) for name, column in new_columns.items())
    )
