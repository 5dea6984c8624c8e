"""Effective-dated history of each student's guaranteed seat, for point-in-time roster lookups during appeals.

The latest correction per student, school and day is retained. Each run uses these to recompute the history of the
students listed in its files, so late-arriving files are applied in the order they were sent.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from seatkeeper.jobs.corrections import (
    CORRECTION_KEY,
    corrected_seat_preference,
    merge_correction_history,
)
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics, stored
from seatkeeper.plans.roster import SEAT, RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.schemas import RECORD_COLUMNS
from seatkeeper.sources.sinks import resolve_output_folder
from seatkeeper.sources.stored_tables import KeyedTable
from seatkeeper.sources.tables import Source, read_table

# Periods are computed in days since the Unix epoch; these sentinels sort before and after every date.
_START, _END = -(2**31), 2**31 - 1


def roster_seat_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Merge school correction files into the stored seat history, initializing it from the roster on the first run.

    Returns one row per student and continuous period in the same seat. `valid_from` is null for a seat held from
    the start. `valid_until` is exclusive, and is null for the current seat.
    """
    folder = resolve_output_folder(spark, output)
    plan = RosterPlan(spark, source, rules)
    initial_seats = plan.winners().withColumns({"day": lit(_START), "until": lit(_END)})
    initial_history = initial_seats.select(
        "sal_run", array(_period_struct()).alias("periods")
    )
    history = KeyedTable(
        spark, f"{folder}/seat_history", initial_history.schema, ["sal_run"]
    )
    if history.is_new():
        history.upsert(initial_history)

    deliveries = read_table(spark, source, "deliveries")
    students, corrections = merge_correction_history(
        deliveries, plan.enrollments, folder
    )
    records = stored(
        students.lookup.attach(
            plan.enrollments.select("src_order", *RECORD_COLUMNS), "semi"
        )
    ).rows
    periods = _build_seat_periods(plan, records, corrections)
    existing_periods = history.read(only=students).withColumnRenamed("periods", "held")
    history.upsert(
        periods.join(existing_periods, "sal_run", "left").filter(
            ~col("periods").eqNullSafe(col("held"))
        )
    )

    exploded_periods = history.read().select("sal_run", posexplode("periods"))
    return exploded_periods.select(
        "sal_run", (col("pos") + 1).cast("bigint").alias("period_no"), "col.*"
    )


def _period_struct() -> Column:
    bounds = {
        "valid_from": nullif("day", lit(_START)),
        "valid_until": nullif("until", lit(_END)),
    }
    return struct(
        *SEAT, *(date_from_unix_date(day).alias(name) for name, day in bounds.items())
    )


def _versions(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each record version with its validity interval, from `since` (inclusive) to `until` (exclusive).

    A correction gives all of a student's records at a school the same values, so the earliest one represents them.
    """
    key, day = list(CORRECTION_KEY), col("day")
    next_correction_day = lead(day, 1, _END).over(Window.partitionBy(*key).orderBy(day))
    corrected = corrections.select(
        *key, "correction.*", day.alias("since"), next_correction_day.alias("until")
    )
    earliest_records = records.groupBy(*key).agg(F.min("src_order").alias("src_order"))
    first_correction = Lookup.computed(
        corrections.groupBy(*key).agg(F.min(day).alias("until")), key
    )
    original = (
        first_correction.attach(records)
        .fillna({"until": _END})
        .withColumn("since", lit(_START))
    )
    return union_all([original, corrected.join(earliest_records, key, "left")])


def _build_seat_periods(
    plan: RosterPlan, records: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Build `periods` per corrected student. Windows hold at most one row per day, regardless of record count."""
    corrections = checkpoint_with_metrics(corrections).rows
    candidates = plan.candidates(stored(_versions(records, corrections)).rows)
    candidates = candidates.withColumn("merit", corrected_seat_preference())
    intervals = deduplicate_by_preference(
        candidates, ["sal_run", "since", "until"], col("merit"), [*SEAT, "merit"]
    )
    days = corrections.select(
        "sal_run", explode(array("day", lit(_START))).alias("day")
    ).distinct()
    active = days.join(intervals, "sal_run").filter(
        col("day").between(col("since"), col("until") - 1)
    )
    seats = days.join(
        deduplicate_by_preference(active, ["sal_run", "day"], col("merit"), SEAT),
        ["sal_run", "day"],
        "left",
    )

    student_window = Window.partitionBy("sal_run").orderBy("day")
    seat = struct(*SEAT)
    changes = seats.withColumn(
        "changed", ~seat.eqNullSafe(lag(seat).over(student_window))
    ).filter("changed")
    periods = changes.withColumn("until", lead("day", 1, _END).over(student_window))
    seated_period = when(
        col("rbd_2019").isNotNull(), struct("day", _period_struct().alias("period"))
    )
    return periods.groupBy("sal_run").agg(
        sort_array(collect_list(seated_period))["period"].alias("periods")
    )
