"""Skew-aware row numbering within ordered groups.

A window function sorts each group in a single task, which becomes a straggler when one student id or school
holds a third of the table. Oversized groups are therefore split into range buckets. Windows run per bucket,
and a summary with one row per bucket carries the running count and last row over to the next bucket.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from seatkeeper.functions.columns import deterministic_uniform
from seatkeeper.operators.combine import join_matching_nulls, union_all
from seatkeeper.operators.scratch import (
    MaterializedTable,
    checkpoint_with_metrics,
    stored,
)
from seatkeeper.session import hot_key_threshold, shuffle_partitions

# Caps the size of the broadcast range bounds and bucket summary, regardless of table size.
MAX_RANGE_BUCKETS = 16_384
SAMPLES_PER_BUCKET = 32


class _ScanSpec(NamedTuple):
    """A prefix scan over a group: `step` is the position increment per row and `handed_on` is the value to lag."""

    order: Sequence[str]
    descending: bool
    step: Column
    handed_on: Column | None

    def over(self, keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(
            *map(desc if self.descending else asc, self.order)
        )
        start = Window.unboundedPreceding
        columns = {
            "position": F.sum(self.step).over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "group_size": F.sum(self.step).over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
        if self.handed_on is not None:
            columns["previous"] = lag(self.handed_on).over(window)
        return columns


def add_group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    previous: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add a 1-based `position` and the `group_size` to every row.

    The `order_by` columns must uniquely identify rows within a group; null sorts as the lowest value.
    `previous` lists columns to lag into a `previous` struct, which is null for a group's first row.
    With `weight`, each row spans that many positions and `position` is the last of them.
    """
    table = stored(df)
    step = lit(1) if weight is None else col(weight)
    scan = _ScanSpec(
        order_by, descending, step, struct(*previous) if previous else None
    )
    keyed = table.rows if keys else table.rows.withColumn("_all", lit(0))
    keys = list(keys) or ["_all"]

    bounds = _compute_range_bounds(keyed, keys, order_by, table.n_rows)
    if bounds is None:
        numbered = keyed.withColumns(scan.over(keys))
    else:
        small_groups = join_matching_nulls(
            keyed, broadcast(bounds.rows), keys, "anti"
        ).withColumns(scan.over(keys))
        numbered = union_all(
            [
                small_groups,
                _scan_range_buckets(
                    _assign_range_buckets(keyed, keys, order_by, bounds), keys, scan
                ),
            ]
        )
    return numbered.select(
        *df.columns, "position", "group_size", *(["previous"] if previous else [])
    )


def _compute_range_bounds(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> MaterializedTable | None:
    """Return the sorted `order_by` range bounds of each oversized group, or None if no group is oversized.

    The bounds come from a uniform sample. They affect only partitioning, never the result.
    """
    n_buckets = min(4 * shuffle_partitions(df.sparkSession), MAX_RANGE_BUCKETS)
    rows_per_bucket = max(hot_key_threshold(df.sparkSession), n_rows // n_buckets)
    if n_rows <= rows_per_bucket:
        return None
    samples = df.filter(
        deterministic_uniform("cut points", *keys, *order_by)
        < SAMPLES_PER_BUCKET / rows_per_bucket
    )
    sorted_samples = sort_array(collect_list(struct(*order_by)))
    split_points = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_BUCKET == 0
    )
    oversized = (
        samples.groupBy(*keys)
        .agg(split_points.alias("_cuts"))
        .filter(size("_cuts") > 0)
    )
    bounds = checkpoint_with_metrics(oversized, longest=F.max(size("_cuts")))
    return bounds if bounds.n_rows else None


def _assign_range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bounds: MaterializedTable,
) -> DataFrame:
    """Return the rows of oversized groups with their bucket index, `_slice`.

    The index is the number of bounds at or below the row's sort key, found by binary search.
    """
    df = join_matching_nulls(df, broadcast(bounds.rows), keys)
    df = df.withColumns({"_place": struct(*order_by), "_slice": lit(0)})
    for power in reversed(range(bounds.totals["longest"].bit_length())):
        at_or_above_bound = get("_cuts", col("_slice") + (2**power - 1)) <= col(
            "_place"
        )
        df = df.withColumn(
            "_slice", col("_slice") + when(at_or_above_bound, 2**power).otherwise(0)
        )
    return df.drop("_cuts", "_place")


def _scan_range_buckets(
    df: DataFrame, keys: Sequence[str], scan: _ScanSpec
) -> DataFrame:
    bucket_keys = [*keys, "_slice"]
    aggregates = [F.sum(scan.step).alias("_size")]
    bucket_offset = col("_position") - col("_size")
    adjusted_columns = {
        "position": bucket_offset + col("position"),
        "group_size": col("_group_size"),
    }
    cross_bucket_scan = _ScanSpec(["_slice"], scan.descending, col("_size"), None)
    if scan.handed_on is not None:
        last_by = min_by if scan.descending else max_by
        aggregates.append(last_by(scan.handed_on, struct(*scan.order)).alias("_last"))
        adjusted_columns["previous"] = coalesce("previous", "_previous")
        cross_bucket_scan = cross_bucket_scan._replace(handed_on=col("_last"))

    summary = df.groupBy(*bucket_keys).agg(*aggregates)
    cumulative_summary = summary.withColumns(
        {f"_{name}": column for name, column in cross_bucket_scan.over(keys).items()}
    )
    locally_numbered = df.withColumns(scan.over(bucket_keys))
    return join_matching_nulls(
        locally_numbered, broadcast(cumulative_summary), bucket_keys
    ).withColumns(adjusted_columns)
