"""Compute the valid courses each school offers next year and their seat counts.

A course line is valid if its declaration was ever published, it has seats, its course is in the catalog
and its school participates in admissions. Valid lines are deduplicated per course, keeping the newest declaration.
A newer declaration that omits the course, or gives it no seats, therefore does not cancel an older one.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from seatkeeper.functions.columns import first_match, is_true
from seatkeeper.functions.labels import label
from seatkeeper.functions.numbers import parse_number, truncate_to_integer
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.lookup import Lookup
from seatkeeper.plans.declarations import get_published_ids
from seatkeeper.plans.lookups import load_validated_lookups
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.tables import Source, read_table

OFFER_KEY = ("rbd", "cod_nivel", "cod_curso")
OFFER_COLUMNS = (*OFFER_KEY, "total_cupos")
OFFER_ORDER = ("rbd", "cod_curso", "cod_nivel")

# Course line outcomes mapped to stage numbers, in rule evaluation order.
LINE_STAGES = {
    "unpublished": 1,
    "no_seats": 2,
    "no_course": 3,
    "school_not_listed": 4,
    "superseded": 5,
    "offered": 6,
}


def parse_course_lines(lines: DataFrame, rules: Rules = RULES_2019) -> DataFrame:
    """Add numeric `seats` and the catalog join keys that need no lookup: `specialty`, `cod_genero`, `cod_jor`."""
    specialty = col("specialty")
    return lines.withColumn("specialty", parse_number("cod_esp")).withColumns(
        {
            "seats": parse_number("total_cupos"),
            "specialty": when(
                ~specialty.isin(*rules.specialty_fillers), specialty.cast("bigint")
            ).otherwise(0),
            "cod_genero": col("tipo_alumnado"),
            "cod_jor": col("tipo_jornada"),
        }
    )


def with_campus(
    lines: DataFrame, annexes: Lookup, rules: Rules = RULES_2019
) -> DataFrame:
    """Add `cod_sede`: the line's annex number, defaulting to the main campus."""
    return annexes.attach(lines).withColumn(
        "cod_sede", coalesce("n_correlativo", lit(rules.main_campus))
    )


def has_seats() -> Column:
    """Return whether `seats` is positive. This is checked before truncation, so 0.5 passes and is offered as 0."""
    return is_true(col("seats") > 0)


def line_priority() -> Column:
    """Return the sort key for deduplicating a course's lines: prefer the newest declaration, then the later line."""
    return struct("id_log_cupo", "src_order")


def line_outcome() -> Column:
    """Map a line's `stage` to its outcome label."""
    return label("stage", {stage: outcome for outcome, stage in LINE_STAGES.items()})


def winning_lines(valid_lines: DataFrame, per_declaration: bool = False) -> DataFrame:
    """Deduplicate valid lines to the highest-priority line per course, optionally within each declaration."""
    keys = [*OFFER_KEY, "id_log_cupo"] if per_declaration else OFFER_KEY
    columns = [
        name for name in ("seats", "id_log_cupo", "src_order") if name not in keys
    ]
    total_seats = truncate_to_integer("seats", "the number of seats").alias(
        "total_cupos"
    )
    deduplicated = deduplicate_by_preference(
        valid_lines, keys, line_priority(), columns
    )
    return deduplicated.select(*OFFER_KEY, total_seats, "id_log_cupo", "src_order")


class CourseLookups(NamedTuple):
    """Lookups used to validate that a line refers to a known course at a participating school."""

    annexes: Lookup
    catalog: Lookup
    schools: Lookup

    @classmethod
    def checked(cls, spark: SparkSession, source: Source) -> "CourseLookups":
        return cls(
            *load_validated_lookups(
                spark, source, "annexes", "course_catalog", "schools"
            )
        )

    def publishable(self, lines: DataFrame, rules: Rules = RULES_2019) -> DataFrame:
        """Return the `lines` that pass validation, ignoring publication status."""
        keyed = with_campus(
            parse_course_lines(lines, rules).filter(has_seats()), self.annexes, rules
        )
        return self.schools.attach(
            self.catalog.attach(keyed, "inner"), "semi", counted_on=lines
        )


class OfferPlan:
    """Apply the offer rules to one set of inputs. Construction validates lookup keys and measures lookup sizes."""

    def __init__(self, spark: SparkSession, source: Source, rules: Rules = RULES_2019):
        self._spark = spark
        self._source = source
        self.rules = rules
        self.log = read_table(spark, source, "declaration_log")
        self.lookups, self.published = run_concurrently(
            spark,
            lambda: CourseLookups.checked(spark, source),
            lambda: get_published_ids(self.log, rules),
        )

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(self._spark, self._source, "course_lines")

    def valid(self, lines: DataFrame | None = None) -> DataFrame:
        """Return the valid rows of `lines`, which defaults to all course lines."""
        lines = self.lines if lines is None else lines
        return self.published.attach(
            self.lookups.publishable(lines, self.rules), "semi", counted_on=lines
        )

    def offer(self) -> DataFrame:
        """Return one row per school and course, with its seat count."""
        return winning_lines(self.valid()).select(*OFFER_COLUMNS)

    def assessed(self) -> DataFrame:
        """Return every line with its course, the `published` and `listed` flags, and the `stage` it reaches.

        All valid lines are marked 'superseded' here; `winning_lines` determines which are offered.
        """
        annexes, catalog, schools = self.lookups
        lines = catalog.attach(
            with_campus(parse_course_lines(self.lines, self.rules), annexes, self.rules)
        )
        lines = self.published.flag(lines, "published", counted_on=self.lines)
        lines = schools.flag(lines, "listed", counted_on=self.lines)
        failure_conditions = {
            LINE_STAGES["unpublished"]: ~col("published"),
            LINE_STAGES["no_seats"]: ~has_seats(),
            LINE_STAGES["no_course"]: col("cod_curso").isNull(),
            LINE_STAGES["school_not_listed"]: ~col("listed"),
        }
        return lines.withColumn(
            "stage", first_match(failure_conditions, LINE_STAGES["superseded"])
        )
