"""Deduplication and top-N selection per key.

A preference is a ranking column, usually a struct, ordered descending with nulls last. Each task reduces
its own rows before the shuffle, so a skewed key contributes only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def deduplicate_by_preference(
    rows: DataFrame,
    keys: Sequence[str],
    preference: Column,
    columns: Sequence[str],
    **totals: Column
) -> DataFrame:
    """Return one row per key, with `columns` from its top-ranked row and `totals` aggregated over all its rows.

    On a stream this is a stateful aggregation with one row of state per key.
    """
    best_row = max_by(struct(*columns), preference).alias("_best")
    aggregated = rows.groupBy(*keys).agg(
        best_row, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return aggregated.select(*keys, "_best.*", *totals)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], preference: Column, n: int
) -> DataFrame:
    """Return the top `n` rows per key by `preference`, numbered from 1 in `position`. Intended for small `n`."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(preference.desc()))
    return rows.withColumn("position", position).filter(col("position") <= n)


def top_n_rows(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, numbered in `position`, without a full sort."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
