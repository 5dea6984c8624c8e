"""Preliminary school placements for students without continuity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    md5,
    sequence,
    shiftright,
    struct,
)

from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.admission import build_plans
from seatkeeper.reports.capacity import (
    compute_seat_balance,
    infer_school_regions,
    get_seat_demand,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, requires_columns

AREA = ("cod_region", "cod_nivel")
# The range join bins queue and seat numbers into blocks of 2^5, so a student is compared with at most 32 schools.
_BLOCK_BITS = 5


@requires_columns("enrollments", "cod_region")
def displaced_student_placement(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Propose a vacant seat for each displaced student at their next level in their region, subject to capacity.

    Within each region and level, students are ordered by a hash of their id, and seats are numbered starting
    at the school with the most vacancies. Student n gets seat n; `proposed_rbd` is null when no seats remain
    or the student's school has no known region.
    """
    offer_plan, roster_plan = build_plans(spark, source, rules)
    region_lookup = Lookup.computed(
        infer_school_regions(roster_plan.enrollments), ["rbd"]
    )
    students = stored(get_seat_demand(roster_plan)).rows

    displaced = region_lookup.attach(
        students.filter(col("n_displaced") > 0), spread_by="sal_run"
    )
    hashed_students = displaced.withColumn("ticket", md5(col("sal_run").cast("string")))
    queue = add_group_positions(
        hashed_students, AREA, ["ticket", "sal_run"]
    ).withColumnRenamed("position", "queue_no")

    vacancies = compute_seat_balance(
        offer_plan.offer(), students.drop("sal_run")
    ).filter(col("vacancies") > 0)
    vacancies_with_region = region_lookup.attach(
        vacancies, "inner", spread_by="cod_nivel"
    )
    ranked_schools = add_group_positions(
        vacancies_with_region,
        AREA,
        ["vacancies", "rbd"],
        descending=True,
        weight="vacancies",
    )
    demand_lookup = Lookup.computed(
        displaced.groupBy(*AREA).agg(count("*").alias("n_queued")), AREA
    )
    seat_ranges = demand_lookup.attach(ranked_schools, "inner", spread_by="rbd").select(
        *AREA,
        col("rbd").alias("proposed_rbd"),
        (col("position") - col("vacancies") + 1).alias("first_seat"),
        least("position", "n_queued").alias("last_seat"),
    )
    return _range_join_seats(queue, seat_ranges).select(
        "sal_run", "rbd", *AREA, "queue_no", "proposed_rbd"
    )


def _range_join_seats(queue: DataFrame, seat_ranges: DataFrame) -> DataFrame:
    """Range join `queue_no` to each school's seat range, using an equi-join on fixed-size blocks."""
    block_ids = sequence(
        shiftright("first_seat", _BLOCK_BITS), shiftright("last_seat", _BLOCK_BITS)
    )
    exploded_ranges = seat_ranges.filter(
        col("first_seat") <= col("last_seat")
    ).withColumn("block", explode(block_ids))
    ranges_by_block = exploded_ranges.groupBy(*AREA, "block").agg(
        collect_list(struct("first_seat", "last_seat", "proposed_rbd")).alias("schools")
    )
    joined = queue.withColumn("block", shiftright("queue_no", _BLOCK_BITS)).join(
        ranges_by_block, [*AREA, "block"], "left"
    )
    matching_schools = F.filter(
        "schools",
        lambda school: col("queue_no").between(school.first_seat, school.last_seat),
    )
    return joined.withColumn("proposed_rbd", get(matching_schools, 0).proposed_rbd)
