"""A common interface for reading job inputs from Parquet, raw CSV or DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from seatkeeper.errors import MissingColumnsError, SourceError
from seatkeeper.functions.numbers import parse_integer
from seatkeeper.operators.scratch import stored
from seatkeeper.session import run_concurrently
from seatkeeper.sources.csv_files import CsvSource
from seatkeeper.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    TEXT_OR_NUMBER_IDS,
    Schema,
)

Source = str | Mapping[str, str | CsvSource | DataFrame]
"""A folder containing `NAME.parquet` for each table, or a mapping from table names to their data.

In a mapping, a path that ends in `.parquet` is read as Parquet and any other path as raw CSV.
"""


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema, or raise a `SourceError` that names the table.

    Only `OPTIONAL_COLUMNS` may be missing, and are filled with nulls. Raw CSV is parsed eagerly and materialized.
    """
    with _wrap_read_errors(name):
        match _open_source(spark, source, name):
            case CsvSource() as csv_source:
                return csv_source.read(spark, SCHEMAS[name], OPTIONAL_COLUMNS)
            case df:
                return _conform_to_schema(df, SCHEMAS[name])


def open_inputs(
    spark: SparkSession, source: Source, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several inputs concurrently, once each, so a job can validate them all before writing."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(read_table, spark, source, name) for name in names)
            ),
        )
    )


def requires_columns(table: str, *columns: str) -> Callable[[Callable], Callable]:
    """Declare the optional columns that a job depends on, so that it rejects an input without them."""

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(spark: SparkSession, source: Source, *args, **kwargs) -> DataFrame:
            with _wrap_read_errors(table):
                data = _open_source(spark, source, table)
                _check_required_columns(
                    columns,
                    (
                        data.header(spark).names
                        if isinstance(data, CsvSource)
                        else data.columns
                    ),
                )
            return job(spark, source, *args, **kwargs)

        return wrapper

    return decorator


@contextmanager
def _wrap_read_errors(name: str) -> Iterator[None]:
    try:
        yield
    except (SourceError, AnalysisException) as error:
        error_type = type(error) if isinstance(error, SourceError) else SourceError
        raise error_type(f"cannot read {name}: {error}") from error


def _check_required_columns(required: Iterable[str], actual: Iterable[str]) -> None:
    if missing := set(required) - {name.lower() for name in actual}:
        raise MissingColumnsError(
            f"it lacks the column(s) {', '.join(sorted(missing))}"
        )


def _open_source(
    spark: SparkSession, source: Source, name: str
) -> CsvSource | DataFrame:
    """Resolve a table from `source`. Parquet keeps its own schema; otherwise missing columns would read as null."""
    if not isinstance(source, Mapping):
        return spark.read.parquet(f"{source}/{name}.parquet")
    if name not in source:
        raise SourceError("no path or table was given for it")
    if isinstance(source[name], DataFrame | CsvSource):
        return source[name]
    path = str(source[name])
    return spark.read.parquet(path) if is_parquet(path) else CsvSource(path)


def _conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Check for required columns and cast to the declared types. NaN and malformed numbers become null."""
    if df.dtypes == list(schema.items()):
        return df
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    _check_required_columns(
        set(schema) - {*OPTIONAL_COLUMNS, "src_order"}, actual_types
    )
    if "src_order" in schema and "src_order" not in actual_types:
        # Input row order is the tiebreaker. Materialize it, since it could change between reads.
        indexed_df = df.select(
            monotonically_increasing_id().alias("src_order"),
            *filter(schema.get, actual_types),
        )
        return _conform_to_schema(stored(indexed_df).rows, schema)

    def cast_column(name: str, dtype: str) -> Column:
        if name not in actual_types:
            return lit(None).cast(dtype)
        if (actual_types[name], dtype) == ("string", "bigint"):
            return col(name) if name in TEXT_OR_NUMBER_IDS else parse_integer(name)
        return col(name).try_cast(dtype)

    return df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in schema.items())
    )
