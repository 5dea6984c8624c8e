"""Distributions of guaranteed seats by region, administration, school and age."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from seatkeeper.functions.columns import reverse_integer_order
from seatkeeper.functions.labels import ADMINISTRATIONS, REGIONS, label
from seatkeeper.functions.numbers import group_thousands
from seatkeeper.operators.best import top_n_rows
from seatkeeper.operators.combine import union_all
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.admission import build_plans
from seatkeeper.plans.offer import OFFER_COLUMNS, OFFER_ORDER
from seatkeeper.plans.roster import RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, requires_columns

OVER_AGE_YEARS = 2


def _count_students_by(roster: DataFrame, *group_keys: Column | str) -> DataFrame:
    return roster.groupBy(*group_keys).agg(count("*").alias("n_students"))


def count_seats_by_region(roster: DataFrame) -> DataFrame:
    """Count seats per region code, in descending order. Each unknown code keeps its own row, with a null name."""
    counts = _count_students_by(roster.dropna(subset="cod_region"), "cod_region")
    # The unpartitioned window is safe because there is only one row per region code.
    position = row_number().over(Window.orderBy(desc("n_students"), "cod_region"))
    return counts.select(
        "cod_region",
        label("cod_region", REGIONS).alias("region"),
        "n_students",
        group_thousands("n_students").alias("n_text"),
        position.alias("position"),
    ).orderBy("position")


def count_seats_by_administration(roster: DataFrame) -> DataFrame:
    """Count seats per administration name, in descending order. Unmapped codes are excluded."""
    labeled = roster.select(
        label("tipo_dependencia", ADMINISTRATIONS).alias("administration")
    ).dropna()
    counts = _count_students_by(labeled, "administration").withColumn(
        "n_text", group_thousands("n_students")
    )
    return top_n_rows(
        counts, [desc("n_students"), asc("administration")], len(ADMINISTRATIONS)
    )


@requires_columns("enrollments", "cod_region")
def count_by_region(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the guaranteed seats per region, in descending order, with region names and formatted counts."""
    return count_seats_by_region(RosterPlan(spark, source, rules).winners("cod_region"))


@requires_columns("enrollments", "tipo_dependencia")
def count_by_administration(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the guaranteed seats per type of school administration, in descending order."""
    return count_seats_by_administration(
        RosterPlan(spark, source, rules).winners("tipo_dependencia")
    )


def count_by_school(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Rank all schools by guaranteed seats, descending, then by ID. Scales to any number of schools."""
    counts = _count_students_by(RosterPlan(spark, source, rules).winners(), "rbd_2019")
    ranked = add_group_positions(
        counts.withColumn("fewer", -col("n_students")), [], ["fewer", "rbd_2019"]
    )
    return ranked.select(*counts.columns, "position").orderBy("position")


@requires_columns("enrollments", "cod_region")
def top_regions(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019, n: int = 5
) -> DataFrame:
    """Return the `n` regions with the most guaranteed seats."""
    roster = RosterPlan(spark, source, rules).winners("cod_region")
    counts = _count_students_by(roster.dropna(subset="cod_region"), "cod_region")
    top_counts = top_n_rows(counts, [desc("n_students"), asc("cod_region")], n)
    return top_counts.select(
        "position",
        "cod_region",
        label("cod_region", REGIONS).alias("region"),
        "n_students",
    )


def roster_head(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019, n: int = 5
) -> DataFrame:
    """Return the first `n` rows of the roster in output order."""
    return top_n_rows(
        RosterPlan(spark, source, rules).winners(), [asc_nulls_last("sal_run")], n
    )


def deliverable_heads(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019, n: int = 5
) -> DataFrame:
    """Return the first `n` rows of both deliverables for manual inspection."""
    offer_plan, roster_plan = build_plans(spark, source, rules)
    offer = top_n_rows(offer_plan.offer(), [asc(name) for name in OFFER_ORDER], n)
    roster = top_n_rows(
        roster_plan.winners().toDF("sal_run", "rbd", "cod_nivel"),
        [asc_nulls_last("sal_run")],
        n,
    )
    previews = (
        df.withColumn("deliverable", lit(name))
        for name, df in {"offer": offer, "roster": roster}.items()
    )
    return union_all(previews).select(
        "deliverable", "position", "sal_run", *OFFER_COLUMNS
    )


def age_by_level(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Summarize pre-enrolled students' ages per level, and count those at least `OVER_AGE_YEARS` above the mode.

    The exact median and mode are computed from a histogram, so each level's window partition has one row per age.
    """
    histogram = _count_students_by(
        RosterPlan(spark, source, rules).winners("age_2019"),
        "cod_nivel_2019",
        "age_2019",
    )
    age = col("age_2019")
    n_students = col("n_students")
    level_window = Window.partitionBy("cod_nivel_2019")
    histogram_with_stats = histogram.withColumns(
        {
            "usual": max_by(age, struct(n_students, reverse_integer_order(age))).over(
                level_window
            ),
            "past_middle": 2 * F.sum(n_students).over(level_window.orderBy(age))
            >= F.sum(n_students).over(level_window),
        }
    )
    return histogram_with_stats.groupBy("cod_nivel_2019").agg(
        F.sum(n_students).alias("n_students"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        (F.sum(age * n_students) / F.sum(n_students)).alias("mean_age"),
        F.min(when(col("past_middle"), age)).alias("median_age"),
        F.min("usual").alias("usual_age"),
        F.sum(
            when(age >= col("usual") + OVER_AGE_YEARS, n_students).otherwise(0)
        ).alias("n_over_age"),
    )
