"""Funnel reports: row counts remaining after each rule."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    element_at,
    explode,
    least,
    lit,
    sequence,
    when,
)

from seatkeeper.operators.combine import unpivot_rows, union_all
from seatkeeper.plans.admission import build_plans
from seatkeeper.plans.offer import LINE_STAGES, OFFER_COLUMNS, OfferPlan, winning_lines
from seatkeeper.plans.roster import ROSTER_COLUMNS, SEAT, RosterPlan, has_candidate
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.schemas import RECORD_COLUMNS
from seatkeeper.sources.tables import Source

# Maps each count column to the published label of its roster funnel stage.
ROSTER_FUNNEL = {
    "n_raw": "1. Matrícula Bruta 2018",
    "n_active_regular": "2. Estudiantes Activos (Regulares)",
    "n_candidates": "3. Con Nivel, Edad y Oferta Validada",
    "n_students": "4. Continuidad Asegurada Final",
}
RECORD_COUNTS = ("n_raw", "n_active_regular", "n_eligible", "n_candidates")
OFFER_FUNNEL = (
    "raw",
    "published",
    "with_seats",
    "in_catalog",
    "school_listed",
    "offered",
)

# Maps each count column to the published label of its audit step and the columns available at that step.
AUDIT_STEPS = {
    "n_courses": ("Oferta 2019 Final", OFFER_COLUMNS),
    "n_raw": ("Ingesta Matrícula Bruta", RECORD_COLUMNS),
    "n_candidates": (
        "Matrícula Post-Filtros y Continuidad",
        (*RECORD_COLUMNS, "age_2019", "cod_nivel", *SEAT),
    ),
    "n_students": ("Nómina Final Preinscripción", ROSTER_COLUMNS),
}


def ingestion_count_exprs() -> list[Column]:
    """Return the aggregate expressions for the first two roster funnel stages, which only require typed records."""
    return [
        F.count("*").alias("n_raw"),
        count_if(col("active") & col("regular")).alias("n_active_regular"),
    ]


def record_count_exprs() -> list[Column]:
    """Return the `RECORD_COUNTS` aggregates over assessed records. They are additive across any partitioning."""
    return [
        *ingestion_count_exprs(),
        count_if("eligible").alias("n_eligible"),
        coalesce(F.sum("n_candidates"), lit(0)).alias("n_candidates"),
    ]


def compute_roster_totals(plan: RosterPlan) -> DataFrame:
    """Compute all roster funnel counts as one row, in a single scan and without selecting a record per student."""
    distinct_id_count = count_distinct(when(has_candidate(), col("sal_run")))
    null_id_indicator = least(
        count_if(has_candidate() & col("sal_run").isNull()), lit(1)
    )
    return plan.assessed().select(
        *record_count_exprs(),
        (distinct_id_count + null_id_indicator).alias("n_students")
    )


def unpivot_funnel_totals(totals: DataFrame) -> DataFrame:
    """Unpivot a row of totals into four rows, one per roster funnel stage."""
    stages = enumerate(ROSTER_FUNNEL.items(), start=1)
    return totals.select(
        unpivot_rows(
            {"stage": stage, "label": label, "n_records": col(column)}
            for stage, (column, label) in stages
        )
    )


def unpivot_audit_counts(counts: Mapping[str, Column | int]) -> Column:
    """Unpivot `counts`, keyed as in `AUDIT_STEPS`, into audit trail rows."""
    steps = (
        (*AUDIT_STEPS[name], lit(count).cast("bigint"))
        for name, count in counts.items()
    )
    return unpivot_rows(
        {"step": step, "n_rows": n_rows, "n_cols": len(columns)}
        for step, columns, n_rows in steps
    )


def filter_funnel(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the raw records, the active regular records, their candidates and the students on the roster."""
    return unpivot_funnel_totals(
        compute_roster_totals(RosterPlan(spark, source, rules))
    )


def audit_dimensions(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the row and column counts that the batch job logs, without writing its deliverables."""
    offer_plan, roster_plan = build_plans(spark, source, rules)
    offer_totals = offer_plan.offer().select(F.count("*").alias("n_courses"))
    roster_totals = compute_roster_totals(roster_plan)
    return union_all(
        totals.select(
            unpivot_audit_counts(
                {name: col(name) for name in totals.columns if name in AUDIT_STEPS}
            )
        )
        for totals in (offer_totals, roster_totals)
    )


def offer_funnel(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the course lines, declarations and schools remaining after each offer rule."""
    plan = OfferPlan(spark, source, rules)
    final_stage = LINE_STAGES["offered"]
    n_lines = F.count("*").alias("n_lines")
    exit_stage_counts = (
        plan.assessed().groupBy("rbd", "id_log_cupo", "stage").agg(n_lines)
    )
    reached_stage_counts = exit_stage_counts.withColumn(
        "stage", explode(sequence(lit(1), "stage"))
    )
    offered_counts = (
        winning_lines(plan.valid())
        .groupBy("rbd", "id_log_cupo")
        .agg(n_lines, lit(final_stage).alias("stage"))
    )
    placeholders = spark.range(1, final_stage + 1, numPartitions=1).selectExpr(
        "int(id) as stage", "0L as n_lines"
    )
    return (
        union_all([reached_stage_counts, offered_counts, placeholders])
        .groupBy("stage")
        .agg(
            element_at(lit(list(OFFER_FUNNEL)), col("stage")).alias("label"),
            F.sum("n_lines").alias("n_lines"),
            count_distinct("id_log_cupo").alias("n_declarations"),
            count_distinct("rbd").alias("n_schools"),
        )
        .orderBy("stage")
    )
