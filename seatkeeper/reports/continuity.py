"""Reports on enrollment continuity: offered level ranges, continuity rates and causes of loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping_id, lit, when

from seatkeeper.functions.columns import first_match
from seatkeeper.functions.labels import ADMINISTRATIONS, label
from seatkeeper.operators.combine import union_all
from seatkeeper.plans.roster import ATTRIBUTES, RosterPlan, has_candidate
from seatkeeper.plans.routes import find_consecutive_level_runs
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table, requires_columns


def school_level_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the supplied offer into ranges of consecutive levels per school."""
    runs = find_consecutive_level_runs(
        read_table(spark, source, "supplied_offer")
    ).groupBy("rbd", "last_level")
    spans = runs.agg(
        F.min("cod_nivel").alias("first_level"),
        F.sum("n_courses").alias("n_courses"),
        F.max("next_level").alias("next_level"),
    )
    return spans.select("rbd", "first_level", "last_level", "n_courses", "next_level")


def continuity_loss_by_level(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the eligible records that lose continuity by level and cause: level gap, last level or no offer."""
    plan = RosterPlan(spark, source, rules)
    cohorts = (
        plan.eligible()
        .groupBy("rbd", "cod_nivel", "cod_nivel_2019", "n_candidates")
        .agg(count("*").alias("n"))
    )
    highest_levels = plan.routes.rows.groupBy("rbd").agg(
        F.max("cod_nivel_2019").alias("highest_level")
    )
    outcome_conditions = {
        "n_continuing": has_candidate(),
        "n_level_gap": col("highest_level") > col("cod_nivel_2019"),
        "n_last_level": col("highest_level").isNotNull(),
        "n_no_offer": col("highest_level").isNull(),
    }
    classified = cohorts.join(highest_levels, "rbd", "left").withColumn(
        "fate", first_match(outcome_conditions)
    )
    level_counts = classified.groupBy("cod_nivel").agg(
        F.sum("n").alias("n_eligible"),
        *(
            F.sum(when(col("fate") == outcome, col("n")).otherwise(0)).alias(outcome)
            for outcome in outcome_conditions
        ),
    )
    return level_counts.withColumn(
        "loss_rate", (col("n_eligible") - col("n_continuing")) / col("n_eligible")
    )


@requires_columns("enrollments", "cod_region", "tipo_dependencia")
def continuity_rate_cube(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Compute the share of records that keep a seat by region, administration and level, with all subtotals.

    `rolled_up` is a bitmask of the aggregated dimensions: region (4), administration (2) and level (1).
    Records are pre-aggregated to the finest grain so that the cube does not expand each one eight times.
    """
    plan = RosterPlan(spark, source, rules)
    group_keys = [*ATTRIBUTES, "cod_nivel"]
    record_counts = (
        plan.levelled()
        .groupBy(*group_keys)
        .agg(count("*").alias("n"), count_if("eligible").alias("eligible"))
    )
    seated_counts = (
        plan.winners(*group_keys).groupBy(*group_keys).agg(count("*").alias("seated"))
    )
    base_counts = union_all([record_counts, seated_counts]).withColumn(
        "administration", label("tipo_dependencia", ADMINISTRATIONS)
    )
    dimensions = ["cod_region", "administration", "cod_nivel"]
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("n_records"),
        F.sum("eligible").alias("n_eligible"),
        coalesce(F.sum("seated"), lit(0)).alias("n_seated"),
    )
    rate = (col("n_seated") / col("n_records")).alias("seated_rate")
    return cube.select(
        "rolled_up", *dimensions, "n_records", "n_eligible", "n_seated", rate
    )
