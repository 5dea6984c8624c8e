"""Column expressions for delimited text whose delimiter varies by row.

`from_csv` requires a fixed delimiter and field count for the whole column, but these vary between
schools' files. The patterns use possessive quantifiers to avoid the time and stack cost of backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from seatkeeper.functions.columns import ColumnOrName, as_column, first_match

# Raw file format: the encoding and the supported delimiters in order of precedence.
RAW_ENCODING = "ISO-8859-1"
DELIMITERS = ("|", ";", ",")
OUTPUT_DELIMITER = "|"

# Missing-value markers written by spreadsheets and statistical software.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED = r'"(?:[^"]++|"")*+"'
# An opening quote is recognized only at the start of a field, so a stray quote cannot consume subsequent lines.
_RECORD = rf'(?:[^"\r\n]++|(?<![^{"".join(DELIMITERS)}\r\n]){_QUOTED}|")++'
_WHITE_SPACE = r"[\s\x1c-\x1f\x85\xa0]"


def first_record(text: ColumnOrName) -> Column:
    """Extract the first record from a file's text, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def second_record(text: ColumnOrName) -> Column:
    """Extract the record after the header without splitting the whole file, or an empty string if there is none."""
    return regexp_extract(text, rf"\A[\r\n]*+{_RECORD}[\r\n]++({_RECORD})", 1)


def split_records(text: ColumnOrName) -> Column:
    """Split a file's text into records, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def ends_within_quotes(line: ColumnOrName, delimiter: str) -> Column:
    """Check whether a record's first line ends inside a quoted field, indicating a multiline record."""
    closed_field = rf'(?:{_QUOTED}|(?!"))[^{delimiter}]*+[{delimiter}]'
    return as_column(line).rlike(rf'\A(?:{closed_field})*+"(?:[^"]++|"")*+\z')


def detect_delimiter(header: ColumnOrName) -> Column:
    """Return the first of `DELIMITERS` that appears outside quotes in the header, or null if none does."""
    unquoted = regexp_replace(header, _QUOTED, "")
    return first_match(
        {delimiter: unquoted.contains(delimiter) for delimiter in DELIMITERS}
    )


def split_fields(record: ColumnOrName, delimiter: ColumnOrName) -> Column:
    """Split a record into fields and unquote them. Return null if the delimiter is null."""
    record = as_column(record)
    field_pattern = replace(lit(rf"[@]((?:{_QUOTED})?+[^@]*+)"), lit("@"), delimiter)
    quote_aware_split = transform(
        regexp_extract_all(concat(delimiter, record), field_pattern, 1), _unquote
    )
    simple_split = split(record, concat(lit("\\"), delimiter))
    return when(record.contains('"'), quote_aware_split).otherwise(simple_split)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def clean_name(name: Column) -> Column:
    """Trim and lowercase a header field."""
    return lower(regexp_replace(name, rf"\A{_WHITE_SPACE}++|{_WHITE_SPACE}++\z", ""))


def null_if_token(field: Column) -> Column:
    """Replace `NULL_TOKENS` with null, leaving other values unchanged."""
    return when(~field.isin(*NULL_TOKENS), field)


def join_fields(fields: ColumnOrName) -> Column:
    """Join fields with `OUTPUT_DELIMITER`, writing nulls as empty strings and quoting only where needed."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(rf'[{OUTPUT_DELIMITER}"\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), OUTPUT_DELIMITER, "")
