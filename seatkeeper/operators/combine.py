"""Join and union helpers for DataFrames with nullable keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns across the DataFrames per key, defaulting to 0.

    This is equivalent to a full outer join of their totals, but needs only one pre-aggregated shuffle.
    """
    combined = union_all(dfs)
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    )
    return combined.groupBy(*keys).agg(*sums)


def single_row(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals. Unlike `createDataFrame`, this starts no Python worker."""
    return spark.range(1, numPartitions=1)


def unpivot_rows(row_specs: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per entry of `row_specs`, each mapping column names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return inline(array(*structs))
