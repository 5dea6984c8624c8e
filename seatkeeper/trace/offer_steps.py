"""Trace views for each transformation from declarations to the offer."""

from pyspark.sql import DataFrame, SparkSession

from seatkeeper.functions.numbers import truncate_to_integer
from seatkeeper.plans.declarations import is_published, get_published_ids, parse_log
from seatkeeper.plans.lookups import (
    COURSE_KEYS,
    load_validated_lookups,
    read_keyed_input,
)
from seatkeeper.plans.offer import (
    OfferPlan,
    has_seats,
    parse_course_lines,
    winning_lines,
    with_campus,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table

LINE_ID_COLUMNS = ("src_order", "id_log_cupo", "rbd")


def _read_typed_lines(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    return parse_course_lines(read_table(spark, source, "course_lines"), rules)


def log_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed timestamp of each log row."""
    log_df = parse_log(read_table(spark, source, "declaration_log"))
    return log_df.select(*LINE_ID_COLUMNS, "fecha_ultima_actualizacion", "updated_at")


def published_log_rows(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the log rows marked as published."""
    return read_table(spark, source, "declaration_log").filter(is_published(rules))


def published_lines(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the course lines whose declaration was published at least once."""
    published_ids = get_published_ids(
        read_table(spark, source, "declaration_log"), rules
    )
    return published_ids.attach(read_table(spark, source, "course_lines"), "semi")


def annex_campuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the annexes with their join key renamed to match the course lines."""
    return read_keyed_input(spark, source, "annexes").rows


def line_campuses(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each line's annex ID, matched annex number and derived campus code."""
    (annexes,) = load_validated_lookups(spark, source, "annexes")
    lines = with_campus(read_table(spark, source, "course_lines"), annexes, rules)
    return lines.select(*LINE_ID_COLUMNS, "id_sede_anexo", "n_correlativo", "cod_sede")


def declared_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and parsed seat count of each line."""
    return _read_typed_lines(spark, source).select(
        *LINE_ID_COLUMNS, "total_cupos", "seats"
    )


def lines_with_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines with a positive seat count."""
    return declared_seats(spark, source).filter(has_seats())


def whole_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines with seats, adding the truncated seat count each would contribute to the offer."""
    return lines_with_seats(spark, source).withColumn(
        "offered_seats", truncate_to_integer("seats", "the number of seats")
    )


def line_specialties(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each line's specialty before and after normalizing placeholder codes."""
    return _read_typed_lines(spark, source, rules).select(
        *LINE_ID_COLUMNS, "cod_esp", "specialty"
    )


def line_intakes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's gender intake and shift, using the catalog's column names."""
    return _read_typed_lines(spark, source).select(
        *LINE_ID_COLUMNS, "cod_genero", "cod_jor"
    )


def line_course_keys(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each line's six catalog join keys, with defaults for a missing campus or specialty."""
    (annexes,) = load_validated_lookups(spark, source, "annexes")
    return with_campus(_read_typed_lines(spark, source, rules), annexes, rules).select(
        *LINE_ID_COLUMNS, *COURSE_KEYS
    )


def catalogued_lines(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the lines that match the catalog, with their course and level."""
    (catalog,) = load_validated_lookups(spark, source, "course_catalog")
    return catalog.attach(line_course_keys(spark, source, rules), "inner")


def lines_of_listed_schools(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines for schools that participate in admissions."""
    (schools,) = load_validated_lookups(spark, source, "schools")
    return schools.attach(read_table(spark, source, "course_lines"), "semi")


def offer_with_sources(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return each offered course with the source declaration and line selected for it."""
    return winning_lines(OfferPlan(spark, source, rules).valid())
