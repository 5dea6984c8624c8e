"""Build, validate and publish the two deliverables: the course offer and the roster."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from seatkeeper.functions.numbers import group_thousands
from seatkeeper.operators.combine import single_row, union_all
from seatkeeper.operators.keys import KeyConstraint, materialize_validated
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.admission import build_plans
from seatkeeper.plans.lookups import load_validated_lookups
from seatkeeper.plans.offer import OFFER_KEY, OFFER_ORDER, OfferPlan
from seatkeeper.plans.roster import (
    ATTRIBUTES,
    ROSTER_COLUMNS,
    SEAT,
    RosterPlan,
    typed_records,
)
from seatkeeper.reports.distributions import (
    count_seats_by_administration,
    count_seats_by_region,
)
from seatkeeper.reports.funnels import (
    AUDIT_STEPS,
    unpivot_audit_counts,
    unpivot_funnel_totals,
    ingestion_count_exprs,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.schemas import (
    JOB_INPUTS,
    OFFER_INPUTS,
    ROSTER_INPUTS,
    STUDENT_INPUTS,
)
from seatkeeper.sources.sinks import (
    resolve_output_folder,
    read_delimited,
    write_delimited,
    write_table,
)
from seatkeeper.sources.tables import Source, open_inputs, read_table, requires_columns

log = logging.getLogger(__name__)

# File names expected by the admissions system.
OFFER_FILE = "1_oferta_2019.csv"
ROSTER_FILE = "2_estudiantes_a_preinscribir.csv"


def _log_audit(counts: Mapping[str, int]) -> None:
    for name, n_rows in counts.items():
        step, columns = AUDIT_STEPS[name]
        log.info("%s: %d rows, %d columns", step, n_rows, len(columns))


def publish_offer(plan: OfferPlan, output_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Validate and publish the offer. Return its rows and audit count."""
    offer = materialize_validated(
        KeyConstraint("the offer", plan.offer(), OFFER_KEY),
        required=["rbd", "cod_nivel"],
    )
    write_delimited(offer.rows, f"{output_dir}/{OFFER_FILE}", OFFER_ORDER)
    counts = {"n_courses": offer.n_rows}
    _log_audit(counts)
    return offer.rows, counts


def publish_roster(
    plan: RosterPlan, output_dir: str, *extra_columns: str
) -> tuple[DataFrame, dict[str, int]]:
    """Validate and publish the roster. Return its rows, including `extra_columns`, and audit counts."""
    selected_df = plan.winners(*extra_columns, n_candidates=F.sum("n_candidates"))
    n_candidates = coalesce(F.sum("n_candidates"), lit(0))
    roster = materialize_validated(
        KeyConstraint("the roster", selected_df, ["sal_run"]),
        required=SEAT,
        n_candidates=n_candidates,
    )
    write_delimited(
        roster.rows.select(*ROSTER_COLUMNS), f"{output_dir}/{ROSTER_FILE}", ["sal_run"]
    )
    counts = {
        "n_raw": plan.enrollments.count(),
        "n_candidates": roster.totals["n_candidates"],
        "n_students": roster.n_rows,
    }
    _log_audit(counts)
    return roster.rows.drop("n_candidates"), counts


def course_offer(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Build and publish next year's course offer, with seats per school and course."""
    plan = OfferPlan(spark, open_inputs(spark, source, OFFER_INPUTS), rules)
    offer_df, _ = publish_offer(plan, resolve_output_folder(spark, output))
    return offer_df


def preenrollment_roster(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Build and publish the roster of students with a guaranteed seat, using the supplied offer."""
    plan = RosterPlan(spark, open_inputs(spark, source, ROSTER_INPUTS), rules)
    roster_df, _ = publish_roster(plan, resolve_output_folder(spark, output))
    return roster_df


@requires_columns("enrollments", "cod_region", "tipo_dependencia")
def roster_with_attributes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Publish the roster and return it with the region and administration type of each selected record."""
    plan = RosterPlan(spark, open_inputs(spark, source, ROSTER_INPUTS), rules)
    roster_df, _ = publish_roster(
        plan, resolve_output_folder(spark, output), *ATTRIBUTES
    )
    return roster_df


def chained_offer_roster(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Publish the offer, then the roster derived from it, for runs without a supplied offer."""
    output_dir = resolve_output_folder(spark, output)
    inputs = open_inputs(spark, source, [*OFFER_INPUTS, *STUDENT_INPUTS])
    # Validate the roster's lookup keys first, so invalid level codes cannot leave a new offer with a stale roster.
    load_validated_lookups(spark, inputs, "level_codes")
    offer_df, _ = publish_offer(OfferPlan(spark, inputs, rules), output_dir)
    roster_df, _ = publish_roster(
        RosterPlan(spark, inputs, rules, offer_df), output_dir
    )
    return roster_df


def batch_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Publish the offer, then the roster based on the supplied offer, and return the audit trail.

    The job fails on the first error. Outputs already published remain intact, and the job can be rerun
    without cleanup.
    """
    output_dir = resolve_output_folder(spark, output)
    try:
        _, offer_counts = publish_offer(
            OfferPlan(spark, open_inputs(spark, source, OFFER_INPUTS), rules),
            output_dir,
        )
        _, roster_counts = publish_roster(
            RosterPlan(spark, open_inputs(spark, source, ROSTER_INPUTS), rules),
            output_dir,
        )
    except Exception as error:
        log.error("The batch job for %s stopped: %s", output_dir, error)
        raise
    return single_row(spark).select(unpivot_audit_counts(offer_counts | roster_counts))


@requires_columns("enrollments", "cod_region", "tipo_dependencia")
def continuity_report_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Publish the offer and roster, and write the same run's funnel and distributions to `report.parquet`."""
    output_dir = resolve_output_folder(spark, output)
    offer_plan, roster_plan = build_plans(
        spark, open_inputs(spark, source, JOB_INPUTS), rules
    )
    (offer_df, _), (roster_df, counts) = run_concurrently(
        spark,
        lambda: publish_offer(offer_plan, output_dir),
        lambda: publish_roster(roster_plan, output_dir, *ATTRIBUTES),
    )

    count_literals = (
        lit(counts[name]).cast("bigint").alias(name)
        for name in ("n_candidates", "n_students")
    )
    totals_df = typed_records(roster_plan.enrollments, rules).select(
        *ingestion_count_exprs(), *count_literals
    )
    reports = {
        "offer": offer_df.select(lit(1), lit(None).cast("string"), count("*")),
        "funnel": unpivot_funnel_totals(totals_df),
        "region": count_seats_by_region(roster_df).select(
            "position", "region", "n_students"
        ),
        "administration": count_seats_by_administration(roster_df).select(
            "position", "administration", "n_students"
        ),
    }
    report_df = union_all(
        df.select(lit(name), "*").toDF("report", "position", "label", "n")
        for name, df in reports.items()
    )
    return write_table(
        report_df.withColumn("n_text", group_thousands("n")),
        f"{output_dir}/report.parquet",
    )


@requires_columns("schools", "nombre")
def school_roster_lists(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = RULES_2019,
) -> DataFrame:
    """Deliver each school its numbered list of pre-enrolled students, in `school_lists.csv`."""
    roster_df = (
        RosterPlan(spark, source, rules)
        .winners("rbd")
        .withColumn("unidentified", col("sal_run").isNull())
    )
    sort_columns = ["cod_nivel_2019", "unidentified", "sal_run"]
    (school_lookup,) = Lookup.checked(
        KeyConstraint("schools", read_table(spark, source, "schools"), ["rbd"])
    )
    enriched_df = school_lookup.renamed(rbd="rbd_2019").attach(
        add_group_positions(roster_df, ["rbd_2019"], sort_columns), spread_by="position"
    )
    school_lists = stored(
        enriched_df.select(
            "rbd_2019",
            col("position").alias("list_no"),
            "sal_run",
            "cod_nivel_2019",
            (col("rbd") != col("rbd_2019")).alias("via_merger"),
            "nombre",
            col("group_size").alias("list_size"),
        )
    )
    write_delimited(
        school_lists.rows,
        f"{resolve_output_folder(spark, output)}/school_lists.csv",
        ["rbd_2019", "list_no"],
    )
    return school_lists.rows


@requires_columns("schools", "nombre")
def school_directory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the participating schools and their names to `schools.csv`, and return the rows read back from it."""
    schools_df = read_table(spark, source, "schools")
    path = f"{resolve_output_folder(spark, output)}/schools.csv"
    write_delimited(schools_df, path, ["rbd"])
    return read_delimited(spark, path, schools_df.schema)
