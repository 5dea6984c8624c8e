"""Student-level reports for handling appeals and identifying students who need a new school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, max_by, min_by, sequence, struct, when

from seatkeeper.functions.columns import first_match, reverse_integer_order
from seatkeeper.operators.best import top_n_per_key
from seatkeeper.operators.combine import join_matching_nulls
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.roster import (
    ROSTER_COLUMNS,
    SEAT,
    RosterPlan,
    has_candidate,
    read_records_with_levels,
    record_outcome,
    seat_ranking_columns,
    seat_priority,
)
from seatkeeper.plans.routes import ROUTE_KEY, build_routes, find_consecutive_level_runs
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table


def _join_candidate_routes(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per eligible record and route. Duplicate merger rows stay aggregated in `n_candidates`."""
    candidates = Lookup.computed(routes, ROUTE_KEY, unique=False).attach(
        records.filter("eligible"), "inner"
    )
    return candidates.select(
        "sal_run", "src_order", "rbd", "joined", *SEAT, "n_candidates"
    )


def continuity_candidates(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """List each student's candidate seats, ranked by `choice`. Choice 1 is the seat assigned in the roster."""
    routes = build_routes(
        read_table(spark, source, "mergers"),
        read_table(spark, source, "supplied_offer"),
    )
    candidates = _join_candidate_routes(
        read_records_with_levels(spark, source, rules), routes
    ).withColumns(seat_ranking_columns())
    ranked = add_group_positions(
        candidates,
        ["sal_run"],
        list(seat_ranking_columns()),
        descending=True,
        weight="n_candidates",
    )
    choices = sequence(col("position") - col("n_candidates") + 1, "position")
    return ranked.select(
        "sal_run", explode(choices).alias("choice"), "src_order", "rbd", "joined", *SEAT
    )


def duplicate_resolution_audit(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Report the winner, runner-up and deciding tie-breaker for each student with multiple candidates."""
    plan = RosterPlan(spark, source, rules)
    candidate_counts = (
        plan.candidates()
        .groupBy("sal_run")
        .agg(F.sum("n_candidates").alias("n_candidates"))
    )
    multi_candidate_lookup = Lookup.computed(
        candidate_counts.filter(col("n_candidates") > 1), ["sal_run"]
    )
    records = plan.levelled(multi_candidate_lookup.attach(plan.enrollments, "semi"))

    # A student's top two candidates are always among the top two destinations of each of their records.
    top_routes = top_n_per_key(
        build_routes(plan.mergers, plan.offer), ROUTE_KEY, col("rbd_2019"), 2
    )
    top_candidates = top_n_per_key(
        _join_candidate_routes(records, top_routes), ["sal_run"], seat_priority(), 2
    )
    candidate = struct("joined", "src_order", *SEAT, "n_candidates")
    winner = min_by(candidate, "position")
    runner_up = max_by(candidate, "position")
    candidate_pairs = top_candidates.groupBy("sal_run").agg(
        winner.alias("winner"),
        when(winner["n_candidates"] > 1, winner)
        .otherwise(runner_up)
        .alias("runner_up"),
    )

    tie_breakers = {
        "join_date": "joined",
        "school": "rbd_2019",
        "file_order": "src_order",
    }
    tie_break_conditions = {
        name: ~col("winner")[field].eqNullSafe(col("runner_up")[field])
        for name, field in tie_breakers.items()
    }
    return join_matching_nulls(
        candidate_pairs, multi_candidate_lookup.rows, ["sal_run"]
    ).select(
        "sal_run",
        "n_candidates",
        "winner.rbd_2019",
        "winner.cod_nivel_2019",
        col("runner_up.rbd_2019").alias("runner_up_rbd"),
        col("runner_up.cod_nivel_2019").alias("runner_up_nivel"),
        first_match(tie_break_conditions, "repeat").alias("decided_by"),
    )


def students_without_seat(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """List the students with no guaranteed seat, each with the record closest to qualifying and the reason."""
    students = RosterPlan(spark, source, rules).closest_records(
        "src_order", "rbd", "cod_nivel"
    )
    unassigned = students.filter(~col("seated") & col("sal_run").isNotNull())
    return unassigned.select(
        "sal_run",
        "src_order",
        "rbd",
        "cod_nivel",
        record_outcome().alias("reason"),
        "n_records",
    )


def seats_from_older_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find the students whose seat comes from an older record because their latest record has no continuity."""
    records = RosterPlan(spark, source, rules).eligible().dropna(subset="sal_run")
    students = records.groupBy("sal_run").agg(
        max_by(struct(*SEAT, "joined"), when(has_candidate(), seat_priority())).alias(
            "seat"
        ),
        max_by(
            struct("rbd", "joined"),
            struct("joined", reverse_integer_order("src_order")),
        ).alias("newest"),
    )
    uses_older_record = col("seat").isNotNull() & ~col("newest.joined").eqNullSafe(
        col("seat.joined")
    )
    return students.filter(uses_older_record).select(
        "sal_run",
        "seat.rbd_2019",
        "seat.cod_nivel_2019",
        col("seat.joined").alias("seat_joined"),
        col("newest.rbd").alias("newest_rbd"),
        col("newest.joined").alias("newest_joined"),
    )


def guaranteed_years(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Calculate how many years each pre-enrolled student can stay, assuming the school's offer does not change."""
    plan = RosterPlan(spark, source, rules)
    last_level_lookup = Lookup.computed(
        find_consecutive_level_runs(plan.offer)
        .select("rbd", "cod_nivel", "last_level")
        .toDF(*SEAT, "last"),
        SEAT,
    )
    last_level = col("last")
    return last_level_lookup.attach(plan.winners(), spread_by="sal_run").select(
        *ROSTER_COLUMNS,
        last_level.alias("last_level"),
        (last_level - col("cod_nivel_2019") + 1).alias("n_years"),
        (last_level >= rules.final_level).alias("finishes_school"),
    )
