"""Exact column profiles of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    split,
    when,
)

from seatkeeper.functions.dates import date_form
from seatkeeper.operators.combine import unpivot_rows, union_all
from seatkeeper.sources.schemas import DATE_COLUMNS, JOB_INPUTS
from seatkeeper.sources.tables import Source, read_table, requires_columns


def input_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the nine inputs: null counts, exact distinct counts, ranges and string lengths.

    All tables are unpivoted into a single pre-aggregated shuffle, with each column identified by an integer index.
    """
    qualified_names, unpivoted_dfs = [], []
    for table in JOB_INPUTS:
        df = read_table(spark, source, table)
        unpivoted_dfs.append(_unpivot_cells(df, len(qualified_names)))
        qualified_names += [f"{table}.{name}" for name in df.columns]
    # Zero-count placeholder rows keep the columns of empty tables in the profile.
    placeholders = spark.range(len(qualified_names), numPartitions=1).selectExpr(
        "int(id) as column_no", "0 as n"
    )

    value_counts = (
        union_all([*unpivoted_dfs, placeholders])
        .groupBy("column_no", "number", "text")
        .agg(F.sum("n").alias("n"))
    )
    is_null = col("number").isNull() & col("text").isNull()
    profile = value_counts.groupBy("column_no").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_null, col("n"))).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max(length("text")).cast("bigint").alias("max_length"),
    )
    name_parts = split(get(lit(qualified_names), "column_no"), r"\.")
    return profile.select(
        name_parts[0].alias("table_name"),
        name_parts[1].alias("column_name"),
        *profile.columns[1:],
    )


def _unpivot_cells(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per cell, with the value in `number` or `text` and columns numbered from `start_index`."""
    stack_args = (
        (
            f"{index}, bigint(null), {name}"
            if dtype == "string"
            else f"{index}, {name}, string(null)"
        )
        for index, (name, dtype) in enumerate(df.dtypes, start=start_index)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) as (column_no, number, text)",
        "1 as n",
    )


@requires_columns("enrollments", "cod_region")
def date_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the formats of the three enrollment dates per region, showing how many silently parse to null."""
    dates = unpivot_rows(
        {"column_name": name, "text": col(name)} for name in DATE_COLUMNS.values()
    )
    unpivoted = read_table(spark, source, "enrollments").select(
        "cod_region", "rbd", dates
    )
    return unpivoted.groupBy(
        "cod_region", "column_name", date_form("text").alias("form")
    ).agg(count("*").alias("n_records"), count_distinct("rbd").alias("n_schools"))
