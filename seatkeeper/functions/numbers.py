"""Number parsing for manually entered text, and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_number,
    raise_error,
    substring,
    substring_index,
    translate,
    when,
)

from seatkeeper.functions.columns import ColumnOrName, as_column

# A plain cast would also accept 'NaN', 'inf' and '2f', so validate the format first.
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER = r"\A *+[+-]?\d++ *\z"
_EXPORTED_INTEGER = r"\A *+[+-]?\d++(?:\.0)? *\z"
_INTEGER_LIMIT = float(2**63 - 1)


def is_number_text(text: ColumnOrName) -> Column:
    """Check whether the text is a number in decimal or scientific notation."""
    return as_column(text).rlike(_NUMBER)


def is_integer_text(text: ColumnOrName) -> Column:
    """Check whether the text is an optionally signed integer that fits in a bigint."""
    text = as_column(text)
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def _parse_digits_only(text: Column) -> Column:
    """Parse digit-only text. This fast path covers nearly all values at a third of the cost of a regex."""
    digit_at_both_ends = text.between("0", ":") & substring(text, -1, 1).between(
        "0", "9"
    )
    return when(digit_at_both_ends & ~text.contains("."), text.try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a numeric literal as a double. Return null if it is invalid or outside the bigint range."""
    text = as_column(text)
    number = text.try_cast("double")
    in_range = number.between(-_INTEGER_LIMIT, _INTEGER_LIMIT)
    return coalesce(
        _parse_digits_only(text).cast("double"),
        when(is_number_text(text) & in_range, number),
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an ID or code losslessly, accepting the '.0' that spreadsheets append. Return null if invalid."""
    text = as_column(text)
    digits = substring_index(text, ".", 1)
    return coalesce(
        _parse_digits_only(text),
        when(text.rlike(_EXPORTED_INTEGER), digits.try_cast("bigint")),
    )


def truncate_to_integer(number: ColumnOrName, value_name: str) -> Column:
    """Truncate toward zero. A null or non-finite value fails the job with an error mentioning `value_name`."""
    return coalesce(
        as_column(number).try_cast("bigint"),
        raise_error(f"{value_name} is missing or not finite"),
    )


def group_thousands(count: ColumnOrName, separator: str = ".") -> Column:
    """Format a count with thousands separators, using the Chilean convention by default: 2.525.539."""
    return translate(format_number(count, 0), ",", separator)
