"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from seatkeeper.sources.schemas import SCHEMAS
from seatkeeper.statements import load_statement

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def expected_table(name: str, data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(load_statement(name)).df()


def collect_rows(df: DataFrame) -> list[tuple]:
    table: pa.Table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_counts.values()) / partition_counts.total()


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output as a string, bypassing stdout because it is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:4]}; {len(missing)} lacking: {missing[:4]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the schema and rows of a DuckDB query over the tables in `data_dir`."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.dtypes == [
        (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(df, expected.fetchall())
