"""Type inference based on all values in a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit

from seatkeeper.functions.columns import ColumnOrName, as_column, first_match
from seatkeeper.functions.numbers import is_integer_text, is_number_text

# Ordered from narrowest to widest: each type can represent the values of the preceding types.
VALUE_TYPES = ("empty", "integer", "number", "text")


def infer_narrowest_type(text: ColumnOrName) -> Column:
    """Build an aggregate expression that returns the narrowest of `VALUE_TYPES` fitting every non-null value."""
    text = as_column(text)
    type_index = first_match(
        dict(enumerate([text.isNull(), is_integer_text(text), is_number_text(text)])), 3
    )
    return get(lit(list(VALUE_TYPES)), coalesce(F.max(type_index), lit(0)))
