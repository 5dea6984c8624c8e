"""Date and timestamp parsing for manually entered text, and exact age calculation."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    length,
    lit,
    month,
    regexp_replace,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from seatkeeper.functions.columns import ColumnOrName, as_column, first_match

# Dates outside these bounds are sentinel values such as 9999-12-31, or typos.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

_YEAR_MONTH_DAY = r"\A\d{4}-\d{1,2}-\d{1,2}\z"
_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
# Other manually entered date formats, each mapped to the replacement that converts it to year-month-day.
_DATE_REWRITE_PATTERNS = {
    r"\A(\d\d)/(\d\d)/(\d{4})\z": "$3-$2-$1",
    r"\A(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
    r"(?s)\A(\d{4}-\d\d-\d\d) .*": "$1",
}


def _starts_with_safe_year(text: Column) -> Column:
    """Check whether the leading year is entirely within bounds, using string comparison to avoid parsing."""
    return text.between(str(EARLIEST_DATE.year + 1), str(LATEST_DATE.year))


def parse_date(text: ColumnOrName) -> Column:
    """Parse year-month-day with optional zero padding. Return null for other text and out-of-range dates."""
    text = as_column(text)
    parsed_date = text.try_cast("date")
    in_bounds = _starts_with_safe_year(text) | parsed_date.between(
        str(EARLIEST_DATE), str(LATEST_DATE)
    )
    return when(text.rlike(_YEAR_MONTH_DAY) & in_bounds, parsed_date)


def normalize_date_text(text: ColumnOrName) -> Column:
    """Normalize day-first, compact, space-padded and datetime strings to the format `parse_date` accepts."""
    text = as_column(text)
    normalized = trim(text)
    for pattern, replacement in _DATE_REWRITE_PATTERNS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(text.rlike(_YEAR_MONTH_DAY), text).otherwise(normalized)


def date_form(text: ColumnOrName) -> Column:
    """Classify a date string by format and validity. `parse_date` accepts only 'standard' and 'unpadded'."""
    text = as_column(text)
    parsed_date = text.try_cast("date")
    conditions = {
        "missing": text.isNull() | (trim(text) == ""),
        "other_format": ~text.rlike(_YEAR_MONTH_DAY),
        "impossible": parsed_date.isNull() | text.startswith("0000"),
        "out_of_range": ~parsed_date.between(str(EARLIEST_DATE), str(LATEST_DATE)),
        "unpadded": length(text) < len("yyyy-mm-dd"),
    }
    return first_match(conditions, "standard")


def parse_timestamp(text: ColumnOrName, *extra_formats: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`, falling back to `extra_formats`."""
    text = as_column(text)
    standard = when(
        text.rlike(_DATE_AND_TIME) & _starts_with_safe_year(text),
        text.try_cast("timestamp_ntz"),
    )
    # Parse as UTC and offset from the epoch to avoid daylight saving gaps in the session time zone.
    fallbacks = [
        timestamp_add(
            "MICROSECOND",
            unix_micros(try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))),
            lit("1970-01-01").cast("timestamp_ntz"),
        )
        for pattern in extra_formats
    ]
    valid_fallbacks = (
        when(F.year(ts).between(EARLIEST_DATE.year + 1, LATEST_DATE.year - 1), ts)
        for ts in fallbacks
    )
    return coalesce(standard, *valid_fallbacks)


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years on `as_of`. In non-leap years, a 29 February birthday falls on 1 March."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def month_ends(year: int, first_month: int, n_months: int) -> list[date]:
    """Return consecutive month-end dates. Months outside 1 to 12 roll over into earlier or later years."""
    months = (
        divmod(year * 12 + first_month - 1 + offset, 12) for offset in range(n_months)
    )
    return [date(y, m + 1, monthrange(y, m + 1)[1]) for y, m in months]
