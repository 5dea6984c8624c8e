"""Update the stored roster and report seat changes per student. Only changed rows are written."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seatkeeper.functions.columns import first_match
from seatkeeper.jobs.corrections import (
    corrected_seat_preference,
    get_latest_corrections,
    merge_correction_history,
    prepare_for_corrections,
    apply_corrections,
)
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.keys import KeyConstraint, require_unique
from seatkeeper.operators.scratch import stored
from seatkeeper.plans.offer import OfferPlan
from seatkeeper.plans.roster import ROSTER_COLUMNS, SEAT, RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.schemas import RECORD_COLUMNS
from seatkeeper.sources.sinks import resolve_output_folder
from seatkeeper.sources.stored_tables import KeyedTable
from seatkeeper.sources.tables import Source, read_table

OLD_SEAT = ("old_rbd", "old_nivel")


def get_or_create_roster_table(plan: RosterPlan, folder: str) -> KeyedTable:
    """Return the roster table stored in `folder`, initializing it from `plan` on the first run."""
    winners = plan.winners()
    roster = KeyedTable(
        winners.sparkSession, f"{folder}/roster", winners.schema, ["sal_run"]
    )
    if roster.is_new():
        roster.upsert(winners)
    return roster


def diff_rosters(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per student in either roster, with both seats and a `change`: insert, delete, update or same."""
    combined = union_all(
        [
            old_df.select(*ROSTER_COLUMNS).toDF("sal_run", *OLD_SEAT),
            new_df.select(*ROSTER_COLUMNS),
        ]
    )
    students = combined.groupBy("sal_run").agg(
        *(F.max(name).alias(name) for name in (*OLD_SEAT, *SEAT))
    )
    change_conditions = {
        "insert": col("old_rbd").isNull(),
        "delete": col("rbd_2019").isNull(),
        "update": (col("old_rbd") != col("rbd_2019"))
        | (col("old_nivel") != col("cod_nivel_2019")),
    }
    return students.select(
        "sal_run",
        first_match(change_conditions, "same").alias("change"),
        *OLD_SEAT,
        *SEAT,
    )


def _is_change_type(change_type: str) -> Column:
    return col("change") == change_type


def roster_refresh_on_offer_change(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Refresh the stored roster using the computed offer instead of the supplied one and return affected students."""
    roster, new_plan = run_concurrently(
        spark,
        lambda: get_or_create_roster_table(
            RosterPlan(spark, source, rules), resolve_output_folder(spark, output)
        ),
        lambda: RosterPlan(
            spark, source, rules, offer=OfferPlan(spark, source, rules).valid()
        ),
    )
    changes = stored(
        diff_rosters(roster.read(), new_plan.winners()).filter(~_is_change_type("same"))
    ).rows
    roster.upsert(changes, delete_where=_is_change_type("delete"))
    return changes


def _get_corrected_student_records(
    enrollments: DataFrame, deliveries: DataFrame, folder: str
) -> DataFrame:
    """Return all records for the students in `deliveries`, with corrections from this and earlier runs applied."""
    students, corrections = merge_correction_history(deliveries, enrollments, folder)
    records = apply_corrections(
        prepare_for_corrections(students.lookup.attach(enrollments, "semi")),
        get_latest_corrections(corrections),
    )
    return stored(records.select("src_order", *RECORD_COLUMNS)).rows


def roster_upsert_corrections(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Apply school correction files to the stored roster and return every student's old and new seat.

    Only students listed in the files are re-evaluated. Corrections from earlier runs still apply, so files can be
    split across runs, arrive out of order or be replayed.
    """
    folder = resolve_output_folder(spark, output)
    plan = RosterPlan(spark, source, rules)
    roster, records = run_concurrently(
        spark,
        lambda: get_or_create_roster_table(plan, folder),
        lambda: _get_corrected_student_records(
            plan.enrollments, read_table(spark, source, "deliveries"), folder
        ),
    )
    winners = deduplicate_by_preference(
        plan.candidates(records), ["sal_run"], corrected_seat_preference(), SEAT
    )

    old_df = roster.read()
    corrected_students = records.select("sal_run").distinct()
    changes = stored(
        diff_rosters(old_df.join(corrected_students, "sal_run", "semi"), winners)
    ).rows
    unaffected = old_df.join(changes, "sal_run", "anti").select(
        "sal_run", lit("same"), *SEAT, *SEAT
    )
    comparison = changes.union(unaffected)
    require_unique(
        KeyConstraint(
            "the corrected roster",
            comparison.filter(~_is_change_type("delete")).select("sal_run"),
            ["sal_run"],
        )
    )
    roster.upsert(
        changes.filter(~_is_change_type("same")), delete_where=_is_change_type("delete")
    )
    return comparison
