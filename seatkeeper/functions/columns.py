"""Column helpers for classifying, ordering and sampling rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def first_match(
    conditions: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the first key of `conditions` whose condition is true."""
    (value, condition), *remaining = conditions.items()
    case_expr = reduce(
        lambda acc, branch: acc.when(branch[1], branch[0]),
        remaining,
        when(condition, value),
    )
    return case_expr.otherwise(otherwise)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def reverse_integer_order(number: ColumnOrName) -> Column:
    """Reverse an integer's order within a sort key. Unlike negation, this cannot overflow."""
    return bitwise_not(number)


def deterministic_uniform(salt: str, *columns: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing `salt` and the column values.

    The result is stable across task retries, reruns and storage layouts.
    """
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(2**53)
