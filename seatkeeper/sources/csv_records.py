"""Read CSV records line by line, so that a file can be split across any number of tasks.

Most records are a single line. When a quoted field contains line breaks, whether a line continues a record depends
on all preceding lines. Each line sets, toggles or preserves the quote state, so the state can be computed from
running aggregates within each file split, combined with an aggregate of the preceding splits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    decode,
    greatest,
    least,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    sort_array,
    struct,
    when,
)

from seatkeeper.errors import SourceError
from seatkeeper.functions.delimited import ends_within_quotes
from seatkeeper.operators.scratch import stored

_SPLIT_KEY = ["file", "split"]


def read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each line into `record`, keeping any trailing CR, along with its `file`, `split` and `place`.

    `place` increases within a file: it is the split's byte offset plus the line's index in its task. A task reads
    fewer lines than a split has bytes, so the `place` ranges of two splits cannot overlap.
    """
    split_offset = col("_metadata.file_block_start")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        split_offset.alias("split"),
        (split_offset + monotonically_increasing_id().bitwiseAND(2**33 - 1)).alias(
            "place"
        ),
        decode(col("value").cast("binary"), encoding).alias("record"),
    )


def has_unclosed_quote(delimiter: str) -> Column:
    """Check whether `record`, parsed from its start, ends inside a quoted field and continues on the next line."""
    return col("record").contains('"') & ends_within_quotes("record", delimiter)


def joined_lines(lines: DataFrame, delimiter: str) -> DataFrame:
    """Merge `lines` into one row per `record`, with its `file`, first `split` and `place`, `last` place and `n_lines`.

    Raises `SourceError` if a multiline quote is never closed or is closed in the middle of a field, since either
    would silently merge the intervening records into one.
    """
    line, opens_quote, stays_open, in_quotes = map(
        col, ("record", "opens", "stays_open", "inside")
    )
    stays_open_expr = ends_within_quotes(concat(lit('"'), line), delimiter)
    lines = lines.withColumns(
        {"opens": has_unclosed_quote(delimiter), "stays_open": stays_open_expr}
    )

    lines = _with_running_aggregate(
        lines,
        "flips",
        F.sum,
        lambda a, b: nvl(a + b, nvl(a, b)),
        (opens_quote & ~stays_open).cast("int"),
    )
    is_toggled = nvl("flips", lit(0)) % 2 == 1
    state_reset = when(
        opens_quote == stays_open,
        struct("place", (opens_quote != is_toggled).alias("state")),
    )
    lines = _with_running_aggregate(lines, "fixed", F.max, greatest, state_reset)
    lines = lines.withColumn("inside", nvl("fixed.state", lit(False)) != is_toggled)
    lines = _with_running_aggregate(
        lines, "start", F.max, greatest, when(~in_quotes, col("place"))
    )

    fragments = lines.filter(in_quotes | opens_quote).withColumn(
        "start", when(in_quotes, col("start")).otherwise(col("place"))
    )
    is_valid_continuation = line.rlike(
        rf'\A(?:[^"]++|"")*+(?:\z|"(?:[{delimiter}]|\r?\z))'
    )
    is_well_formed = bool_or(in_quotes & ~stays_open) & bool_and(
        ~in_quotes | is_valid_continuation
    )
    by_record = fragments.groupBy("file", "start")
    first_line = min_by(left(line, lit(80)), "place").alias("line")
    malformed = by_record.agg(is_well_formed.alias("sound"), first_line).filter(
        "not sound"
    )
    if first_error := malformed.orderBy("file", "start").first():
        raise SourceError(
            f"{first_error.file} has a quote that is never closed, in the line {first_error.line!r}"
        )

    record_text = array_join(
        sort_array(collect_list(struct("place", "record")))["record"], "\n"
    )
    multiline_records = by_record.agg(
        F.min("split"), record_text, F.max("place"), count("*")
    )
    single_line_records = lines.filter(~in_quotes & ~opens_quote).select(
        "file", "place", "split", "record"
    )
    return single_line_records.withColumns(
        {"last": col("place"), "n_lines": lit(1)}
    ).union(multiline_records)


def find_files_with_skipped_lines(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Find the files in which one of the `records`, assembled from a subset of `lines`, is missing a line."""
    split_bounds = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
        .drop("split")
    )
    # `place` is not contiguous across splits, so a gap alone does not imply a skipped line.
    records_with_gaps = records.filter(col("last") - col("place") >= col("n_lines"))
    n_lines_in_split = greatest(
        least("last", "high") - greatest("place", "low") + 1, lit(0)
    )
    line_counts = (
        records_with_gaps.join(split_bounds, "file")
        .groupBy("file", "place", "n_lines")
        .agg(F.sum(n_lines_in_split).alias("n_covered"))
    )
    return (
        line_counts.filter(col("n_covered") > col("n_lines")).select("file").distinct()
    )


def _with_running_aggregate(
    lines: DataFrame,
    output_col: str,
    aggregate: Callable,
    combine: Callable,
    value: Column,
) -> DataFrame:
    """Add the `aggregate` of `value` over all preceding lines of the file. No window holds more than one split's lines."""
    lines = stored(lines).rows
    preceding_frame = Window.unboundedPreceding, -1
    split_aggregates = lines.groupBy(*_SPLIT_KEY).agg(
        aggregate(value).alias(output_col)
    )
    prior_splits_agg = aggregate(output_col).over(
        Window.partitionBy("file").orderBy("split").rowsBetween(*preceding_frame)
    )
    prior_lines_agg = aggregate(value).over(
        Window.partitionBy(*_SPLIT_KEY).orderBy("place").rowsBetween(*preceding_frame)
    )
    return lines.join(
        split_aggregates.withColumn(output_col, prior_splits_agg), _SPLIT_KEY
    ).withColumn(output_col, combine(col(output_col), prior_lines_agg))
