"""Intermediate steps that transform enrollment records into the roster and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    count,
    desc,
    desc_nulls_last,
)

from seatkeeper.functions.labels import ADMINISTRATIONS, REGIONS, label
from seatkeeper.functions.numbers import group_thousands
from seatkeeper.plans.lookups import load_validated_lookups
from seatkeeper.plans.roster import (
    ATTRIBUTES,
    SEAT,
    RosterPlan,
    read_records_with_levels,
    typed_records,
)
from seatkeeper.plans.routes import get_merger_destinations, get_offered_levels
from seatkeeper.reports.funnels import filter_funnel
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.schemas import DATE_COLUMNS, RECORD_COLUMNS
from seatkeeper.sources.tables import Source, read_table, requires_columns

RECORD_ID_COLUMNS = ("src_order", "sal_run", "rbd")


def _read_typed_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    return typed_records(read_table(spark, source, "enrollments"), rules)


def needed_record_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the enrollment columns used by the roster rules."""
    return read_table(spark, source, "enrollments").select("src_order", *RECORD_COLUMNS)


def record_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed values of each record's three date columns."""
    return _read_typed_records(spark, source).select(
        *RECORD_ID_COLUMNS, *DATE_COLUMNS.values(), *DATE_COLUMNS
    )


def active_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose withdrawal date is missing or unparseable."""
    return (
        _read_typed_records(spark, source)
        .filter("active")
        .select(*RECORD_ID_COLUMNS, "fecha_retiro")
    )


def regular_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return records in regular education."""
    return (
        _read_typed_records(spark, source, rules)
        .filter("regular")
        .select(*RECORD_ID_COLUMNS, "cod_ens")
    )


def record_ages(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each record with the student's age in completed years as of the cutoff date."""
    return _read_typed_records(spark, source, rules).select(
        *RECORD_ID_COLUMNS, "born", "age_2019"
    )


def records_old_enough(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return records of students who meet the minimum age as of the cutoff date."""
    return (
        _read_typed_records(spark, source, rules)
        .filter("old_enough")
        .select(*RECORD_ID_COLUMNS, "born", "age_2019")
    )


def record_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join records to the level code lookup on education type and grade."""
    (level_lookup,) = load_validated_lookups(spark, source, "level_codes")
    return level_lookup.attach(
        read_table(spark, source, "enrollments").select(
            *RECORD_ID_COLUMNS, *level_lookup.keys
        ),
        "inner",
    )


def eligible_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return records that pass all student eligibility rules, including the final minimum level check."""
    return (
        read_records_with_levels(spark, source, rules)
        .filter("eligible")
        .select(*RECORD_ID_COLUMNS, "cod_nivel")
    )


def promoted_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each record's current and next-year level."""
    return read_records_with_levels(spark, source, rules).select(
        *RECORD_ID_COLUMNS, "cod_nivel", "cod_nivel_2019"
    )


def destination_schools(spark: SparkSession, source: Source) -> DataFrame:
    """Map each school in the mergers table to its destinations, or to itself if no principal school is given."""
    return get_merger_destinations(
        read_table(spark, source, "mergers")
    ).withColumnRenamed("n_candidates", "n_rows")


def record_destinations(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count eligible records by school, level and destination, whether or not the next level is offered there."""
    cohort_counts_df = (
        eligible_records(spark, source, rules)
        .groupBy("rbd", "cod_nivel")
        .agg(count("*").alias("n_records"))
    )
    joined_df = cohort_counts_df.join(destination_schools(spark, source), "rbd", "left")
    return joined_df.select(
        "rbd", "cod_nivel", coalesce("rbd_2019", "rbd").alias("rbd_2019"), "n_records"
    )


def offered_school_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (school, level) pairs in the supplied offer."""
    return get_offered_levels(read_table(spark, source, "supplied_offer"))


def continuing_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return eligible records whose next level is offered at a destination, each with its top-ranked seat."""
    return (
        RosterPlan(spark, source, rules)
        .candidates()
        .select(*RECORD_ID_COLUMNS, "joined", *SEAT, "n_candidates")
    )


def competing_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Sort continuing records by student, with each student's top-ranked record first."""
    sort_order = [
        asc_nulls_last("sal_run"),
        desc_nulls_last("joined"),
        desc("rbd_2019"),
        asc("src_order"),
    ]
    return (
        continuing_records(spark, source, rules)
        .drop("n_candidates")
        .orderBy(*sort_order)
    )


def winning_records(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each student's assigned seat and the enrollment record it came from."""
    return RosterPlan(spark, source, rules).winners("src_order", "rbd", "joined")


@requires_columns("enrollments", "cod_region", "tipo_dependencia")
def labelled_roster(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the roster with region and administration labels for each selected record."""
    label_columns = {
        "region": label("cod_region", REGIONS),
        "administration": label("tipo_dependencia", ADMINISTRATIONS),
    }
    return (
        RosterPlan(spark, source, rules).winners(*ATTRIBUTES).withColumns(label_columns)
    )


def printable_funnel(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the roster funnel with counts formatted using Chilean and English thousands separators."""
    formatted_columns = {
        "n_text": group_thousands("n_records"),
        "n_text_en": group_thousands("n_records", ","),
    }
    return filter_funnel(spark, source, rules).withColumns(formatted_columns)
