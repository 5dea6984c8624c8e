"""Key uniqueness checks. Null is treated as a regular key value."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from seatkeeper.errors import IntegrityError
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.scratch import MaterializedTable, stored, total_bytes


class KeyConstraint(NamedTuple):
    """A named table and the columns that should uniquely identify its rows."""

    name: str
    rows: DataFrame
    keys: Sequence[str]


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row counts in `n_rows`."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


def key_statistics(*tables: KeyConstraint) -> DataFrame:
    """Return one row per table with its row, distinct key and duplicate key counts and its size in bytes."""

    def compute_stats(table: KeyConstraint) -> DataFrame:
        key_counts = table.rows.groupBy(*table.keys).agg(
            count("*").alias("_n"), total_bytes(table.rows).alias("_size")
        )
        return key_counts.select(
            lit(table.name).alias("table_name"),
            coalesce(F.sum("_n"), lit(0)).alias("n_rows"),
            count("*").alias("n_keys"),
            count_if(col("_n") > 1).alias("n_repeated_keys"),
            coalesce(F.sum("_size"), lit(0)).alias("n_bytes"),
        )

    return union_all(map(compute_stats, tables))


def require_unique(*tables: KeyConstraint) -> dict[str, int]:
    """Raise `IntegrityError` if any table has duplicate keys; otherwise return sizes in bytes by table name.

    All tables are checked in one query, so their scans run in parallel.
    """
    stats_by_table = {row.table_name: row for row in key_statistics(*tables).collect()}
    for table in tables:
        stats = stats_by_table[table.name]
        if stats.n_repeated_keys:
            example = (
                repeated_keys(table.rows, table.keys)
                .select(*table.keys)
                .first()
                .asDict()
            )
            raise IntegrityError(
                f"{table.name} repeats {stats.n_repeated_keys} key(s) in "
                f"{stats.n_rows - stats.n_keys} surplus row(s), such as {example}"
            )
    return {name: stats.n_bytes for name, stats in stats_by_table.items()}


def materialize_validated(
    table: KeyConstraint, required: Sequence[str], **metrics: Column
) -> MaterializedTable:
    """Materialize a table, raising `IntegrityError` on duplicate keys or nulls in a `required` column.

    The checks run in the same pass that computes the table. A result that was just grouped by its key
    already has the layout the window needs, so they add neither a shuffle nor a sort.
    """
    rows_per_key = count("*").over(Window.partitionBy(*table.keys))
    checks = {
        "repeats its key": count_if(col("_copies") > 1),
        **{f"has no {name}": count_if(col(name).isNull()) for name in required},
    }
    result = stored(table.rows.withColumn("_copies", rows_per_key), **checks, **metrics)
    for violation in checks:
        if n_rows := result.totals.pop(violation):
            raise IntegrityError(f"{table.name} {violation} in {n_rows} row(s)")
    return result._replace(rows=result.rows.drop("_copies"))
