"""Reports on student enrollments, withdrawals and school transfers during the year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from seatkeeper.functions.columns import is_true
from seatkeeper.functions.dates import month_ends
from seatkeeper.operators.combine import unpivot_rows
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.roster import typed_records
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table, requires_columns


def _get_multi_school_records(enrollments: DataFrame) -> DataFrame:
    """Return the records with a join date for students who appear at more than one school.

    Only these students can have transfers or overlapping enrollments.
    """
    by_student = enrollments.dropna(subset="sal_run").groupBy("sal_run")
    multi_school_ids = (
        by_student.agg((F.min("rbd") < F.max("rbd")).alias("moved"))
        .filter("moved")
        .select("sal_run")
    )
    records = typed_records(
        Lookup.computed(multi_school_ids, ["sal_run"]).attach(enrollments, "semi")
    ).dropna(subset="joined")
    return records.select("sal_run", "src_order", "rbd", "joined", "withdrawn")


def detect_transfers(enrollments: DataFrame) -> DataFrame:
    """Return one row per change of school between a student's consecutive records."""
    records = _get_multi_school_records(enrollments)
    timeline = add_group_positions(
        records, ["sal_run"], ["joined", "src_order"], previous=["rbd", "withdrawn"]
    )
    return timeline.filter(col("previous.rbd") != col("rbd")).select(
        "sal_run",
        col("previous.rbd").alias("from_rbd"),
        col("rbd").alias("to_rbd"),
        col("previous.withdrawn").isNull().alias("left_open"),
    )


def school_transfer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count the transfers between each pair of schools, and how many have no withdrawal date at the origin."""
    return (
        detect_transfers(read_table(spark, source, "enrollments"))
        .groupBy("from_rbd", "to_rbd")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("sal_run").alias("n_students"),
            count_if("left_open").alias("n_left_open"),
        )
    )


def overlapping_enrollments(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find the students who were enrolled at two or more schools on the same days.

    Records are converted to disjoint intervals per school, and a running sum over the interval boundaries
    counts concurrent schools. Both windows follow an aggregation by day, so no window partition exceeds one
    row per day of the year, however many records share an id.
    """
    year_start, year_end = (
        lit(str(date(rules.school_year + offset, 1, 1))).cast("date")
        for offset in (0, 1)
    )
    intervals = _get_multi_school_records(
        read_table(spark, source, "enrollments")
    ).select(
        "sal_run",
        "rbd",
        greatest("joined", year_start).alias("start"),
        least("withdrawn", year_end).alias("stop"),
    )
    is_nonempty = col("start") < col("stop")
    longest_intervals = (
        intervals.filter(is_nonempty)
        .groupBy("sal_run", "rbd", "start")
        .agg(F.max("stop").alias("stop"))
    )
    preceding_window = (
        Window.partitionBy("sal_run", "rbd")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_intervals = longest_intervals.withColumn(
        "start", greatest("start", F.max("stop").over(preceding_window))
    ).filter(is_nonempty)

    boundaries = unpivot_rows(
        [{"day": col("start"), "change": 1}, {"day": col("stop"), "change": -1}]
    )
    daily_deltas = (
        disjoint_intervals.select("sal_run", boundaries)
        .groupBy("sal_run", "day")
        .agg(F.sum("change").alias("change"))
    )
    student_window = Window.partitionBy("sal_run").orderBy("day")
    school_counts = daily_deltas.withColumns(
        {
            "schools": F.sum("change").over(student_window),
            "until": lead("day").over(student_window),
        }
    )
    return (
        school_counts.filter(col("schools") > 1)
        .groupBy("sal_run")
        .agg(
            F.sum(datediff("until", "day")).alias("n_days"),
            F.min("day").alias("first_day"),
            date_sub(F.max("until"), 1).alias("last_day"),
            F.max("schools").alias("max_schools"),
        )
    )


@requires_columns("enrollments", "cod_region")
def monthly_active_enrollment(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the active regular-education records and students at each month end of the year, per region.

    Months are aggregated as columns and then unpivoted, so a record is shuffled once instead of twelve times.
    """
    month_end_dates = [str(day) for day in month_ends(rules.school_year, 1, 12)]
    records = (
        typed_records(read_table(spark, source, "enrollments"), rules)
        .filter("regular")
        .dropna(subset="joined")
    )
    active_count_exprs = (
        count_if((col("joined") <= day) & ~is_true(col("withdrawn") <= day)).alias(day)
        for day in month_end_dates
    )
    students = records.groupBy("cod_region", "sal_run").agg(*active_count_exprs)
    month_structs = (
        struct(
            lit(day).cast("date").alias("month_end"),
            F.sum(day).alias("n_records"),
            count(when(col(day) > 0, col("sal_run"))).alias("n_students"),
        )
        for day in month_end_dates
    )
    return (
        students.groupBy("cod_region")
        .agg(array(*month_structs).alias("months"))
        .select("cod_region", inline("months"))
    )
