"""Capacity reports comparing offered seats with demand from guaranteed and displaced students."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct

from seatkeeper.functions.columns import reverse_integer_order
from seatkeeper.operators.best import deduplicate_by_preference, top_n_per_key
from seatkeeper.operators.combine import sum_by_key, join_matching_nulls
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.admission import build_plans
from seatkeeper.plans.roster import RECORD_STAGES, SEAT, RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, requires_columns

SCHOOL_LEVEL = ("rbd", "cod_nivel")


def infer_school_regions(enrollments: DataFrame) -> DataFrame:
    """Return each school's most frequent region code, breaking ties by the lowest code."""
    region_counts = (
        enrollments.dropna(subset="cod_region").groupBy("rbd", "cod_region").count()
    )
    return deduplicate_by_preference(
        region_counts,
        ["rbd"],
        struct("count", reverse_integer_order("cod_region")),
        ["cod_region"],
    )


def is_displaced(rules: Rules = RULES_2019) -> Column:
    """Return whether a student's closest record is below the final level and failed only the offer check."""
    no_offer = col("stage") == RECORD_STAGES["no_offer"]
    return (
        col("sal_run").isNotNull() & no_offer & (col("cod_nivel") < rules.final_level)
    )


def excess(left_column: str, right_column: str) -> Column:
    """Return `left_column` minus `right_column`, floored at 0."""
    return greatest(col(left_column) - col(right_column), lit(0))


def get_guaranteed_demand(plan: RosterPlan) -> DataFrame:
    """Convert each roster row into demand for one `guaranteed` seat at its school and level."""
    return plan.winners().select(*SEAT, lit(1)).toDF(*SCHOOL_LEVEL, "guaranteed")


def compute_seat_balance(offer: DataFrame, demand: DataFrame) -> DataFrame:
    """Sum offered seats and demand per school and level, and derive vacancies and overbooking.

    The count columns of `demand` must include `guaranteed`.
    """
    supply = offer.select(*SCHOOL_LEVEL, col("total_cupos").alias("seats"))
    return sum_by_key([supply, demand], SCHOOL_LEVEL).withColumns(
        {
            "vacancies": excess("seats", "guaranteed"),
            "overbooked": excess("guaranteed", "seats"),
        }
    )


def seat_balance(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Compare offered and guaranteed seats per school and level to find vacancies and overbooking."""
    offer_plan, roster_plan = build_plans(spark, source, rules)
    return compute_seat_balance(offer_plan.offer(), get_guaranteed_demand(roster_plan))


def get_seat_demand(plan: RosterPlan) -> DataFrame:
    """Return each seated or displaced student's school and next level, with 0/1 `guaranteed` and `n_displaced`."""
    students = plan.closest_records("rbd", "cod_nivel", *SEAT).filter(
        col("seated") | is_displaced(plan.rules)
    )
    return students.select(
        "sal_run",
        coalesce("rbd_2019", "rbd").alias("rbd"),
        col("cod_nivel_2019").alias("cod_nivel"),
        col("seated").cast("int").alias("guaranteed"),
        (~col("seated")).cast("int").alias("n_displaced"),
    )


@requires_columns("enrollments", "cod_region")
def vacancies_by_region_level(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Compare vacancies with the number of displaced students per region and level."""
    offer_plan, roster_plan = build_plans(spark, source, rules)
    balance = compute_seat_balance(
        offer_plan.offer(), get_seat_demand(roster_plan).drop("sal_run")
    )
    balance_with_region = balance.join(
        infer_school_regions(roster_plan.enrollments), "rbd", "left"
    )
    group_keys = ["cod_region", "cod_nivel"]
    region_totals = sum_by_key(
        [
            balance_with_region.select(
                *group_keys, "vacancies", "overbooked", "n_displaced"
            )
        ],
        group_keys,
    )
    return region_totals.withColumn("shortfall", excess("n_displaced", "vacancies"))


@requires_columns("enrollments", "cod_region")
def top_displacing_schools(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019, n: int = 10
) -> DataFrame:
    """Return the top `n` schools per region by number of students who lose continuity below the final level."""
    plan = RosterPlan(spark, source, rules)
    displaced = plan.closest_records("rbd", "cod_nivel").filter(is_displaced(rules))
    counts = displaced.groupBy("rbd").agg(count("*").alias("n_displaced"))
    schools = checkpoint_with_metrics(
        counts.join(infer_school_regions(plan.enrollments), "rbd", "left")
    ).rows
    top_schools = top_n_per_key(
        schools, ["cod_region"], struct("n_displaced", reverse_integer_order("rbd")), n
    )
    region_totals = schools.groupBy("cod_region").agg(
        F.sum("n_displaced").alias("n_region")
    )
    share = (col("n_displaced") / col("n_region")).alias("region_share")
    ranking = join_matching_nulls(top_schools, region_totals, ["cod_region"])
    return ranking.select("cod_region", "position", "rbd", "n_displaced", share)
