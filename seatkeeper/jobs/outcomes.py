"""Report the outcome of every input row and write out rejected rows with their raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from seatkeeper.operators.combine import union_all
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored
from seatkeeper.plans.offer import (
    LINE_STAGES,
    OFFER_KEY,
    OfferPlan,
    line_outcome,
    winning_lines,
)
from seatkeeper.plans.roster import (
    RECORD_STAGES,
    RosterPlan,
    has_candidate,
    record_outcome,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.sinks import resolve_output_folder, write_table
from seatkeeper.sources.tables import Source


def enrollment_outcomes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Say for every record whether it gave a seat or which rule removed it; see `rejected_records.parquet`."""
    plan = RosterPlan(spark, source, rules)
    winners = stored(plan.winners("src_order", "rbd", n_rivals=count("*") - 1)).rows
    # A candidate can only be superseded by another one, so join only the few students with multiple candidates.
    multi_candidate_winners = winners.filter(col("n_rivals") > 0).select(
        "sal_run", col("src_order").alias("winner")
    )
    records = Lookup.computed(multi_candidate_winners, ["sal_run"]).attach(
        plan.assessed(), counted_on=plan.enrollments
    )
    rejected_records = records.filter(
        ~has_candidate() | (col("winner") != col("src_order"))
    )
    rejected_outcomes = write_table(
        rejected_records.select(
            *plan.enrollments.columns, "stage", record_outcome().alias("outcome")
        ),
        f"{resolve_output_folder(spark, output)}/rejected_records.parquet",
    )
    seated = winners.withColumns(
        {"stage": lit(RECORD_STAGES["seated"]), "outcome": lit("seated")}
    )
    return union_all([rejected_outcomes, seated]).select(
        "src_order", "sal_run", "rbd", "stage", "outcome"
    )


def course_line_outcomes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Label each course line as offered or with the rule that rejected it, and write `rejected_lines.parquet`."""
    plan = OfferPlan(spark, source, rules)
    offer = stored(
        winning_lines(plan.valid()).withColumn("winner_src_order", col("src_order"))
    )
    winner_lookup = Lookup(
        offer.rows.select(*OFFER_KEY, "winner_src_order"), OFFER_KEY, offer.n_bytes
    )
    winner = when(col("stage") == LINE_STAGES["superseded"], col("winner_src_order"))
    rejected_lines = winner_lookup.attach(plan.assessed()).filter(
        ~winner.eqNullSafe(col("src_order"))
    )
    rejected_outcomes = write_table(
        rejected_lines.select(
            *plan.lines.columns,
            line_outcome().alias("outcome"),
            winner.alias("winner_src_order"),
        ),
        f"{resolve_output_folder(spark, output)}/rejected_lines.parquet",
    )
    offered = offer.rows.drop("total_cupos").withColumn("outcome", lit("offered"))
    return union_all([rejected_outcomes, offered]).select(
        "src_order", "id_log_cupo", "rbd", "outcome", "winner_src_order"
    )
