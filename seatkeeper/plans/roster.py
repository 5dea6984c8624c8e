"""Compute which students keep a guaranteed seat next year, and at which school and level.

A record is *eligible* if the student is active, in regular education, old enough and at a known level
from pre-kindergarten up. It yields a *candidate* for each destination school, after mergers, that offers
the next level. A student's *winner* is their highest-priority candidate, so a student whose newest
record has no candidate keeps the seat from an older one. All records with a null id count as one student.
"""

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, struct, when

from seatkeeper.functions.columns import first_match, is_true, reverse_integer_order
from seatkeeper.functions.dates import age_in_years, parse_date
from seatkeeper.functions.labels import label
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.lookup import Lookup
from seatkeeper.plans.lookups import load_validated_lookups
from seatkeeper.plans.routes import ROUTE_KEY, build_routes, select_best_routes
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.schemas import DATE_COLUMNS
from seatkeeper.sources.tables import Source, read_table

SEAT = ("rbd_2019", "cod_nivel_2019")
ROSTER_COLUMNS = ("sal_run", *SEAT)
ATTRIBUTES = ("cod_region", "tipo_dependencia")

# Enrollment record outcomes mapped to stage numbers, in rule evaluation order.
RECORD_STAGES = {
    "withdrawn": 1,
    "not_regular": 2,
    "no_birth_date": 3,
    "too_young": 4,
    "no_level": 5,
    "level_too_low": 6,
    "no_offer": 7,
    "superseded": 8,
    "seated": 9,
}


def typed_records(records: DataFrame, rules: Rules = RULES_2019) -> DataFrame:
    """Add the parsed dates `joined`, `withdrawn` and `born`, plus `age_2019` and three non-null flags.

    An unparseable withdrawal date leaves a record `active`; an unparseable birth date makes `old_enough` false.
    """
    education_code = col("cod_ens")
    return records.withColumns(
        {name: parse_date(raw_column) for name, raw_column in DATE_COLUMNS.items()}
    ).withColumns(
        {
            "age_2019": age_in_years("born", rules.age_cutoff),
            "active": col("withdrawn").isNull(),
            "regular": education_code.isNotNull()
            & education_code.isin(*rules.regular_education),
            "old_enough": is_true(col("born") <= str(rules.latest_birth_date)),
        }
    )


def with_levels_and_eligibility(
    records: DataFrame, levels: Lookup, rules: Rules = RULES_2019
) -> DataFrame:
    """Parse records and add this year's `cod_nivel`, next year's `cod_nivel_2019` and the `eligible` flag."""
    level = col("cod_nivel")
    meets_min_level = level.isNotNull() & (level >= rules.min_level)
    return levels.attach(typed_records(records, rules)).withColumns(
        {
            "cod_nivel_2019": level + rules.promotion_step,
            "eligible": col("regular")
            & col("active")
            & col("old_enough")
            & meets_min_level,
        }
    )


def read_records_with_levels(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Read all enrollment records and apply `with_levels_and_eligibility`, for jobs that do not need the offer."""
    (levels,) = load_validated_lookups(spark, source, "level_codes")
    return with_levels_and_eligibility(
        read_table(spark, source, "enrollments"), levels, rules
    )


def seat_ranking_columns() -> dict[str, Column]:
    """Return the columns that rank candidates: latest join date, then highest school id, then earliest source row."""
    return {
        "joined": col("joined"),
        "rbd_2019": col("rbd_2019"),
        "earlier": reverse_integer_order("src_order"),
    }


def seat_priority() -> Column:
    """Combine the ranking columns into one sort key, where the largest value has the highest priority."""
    return struct(
        *(column.alias(name) for name, column in seat_ranking_columns().items())
    )


def has_candidate() -> Column:
    return col("n_candidates") > 0


def _candidate_count() -> Column:
    """Return an eligible record's candidate count from the routes join. An unmatched null school raises an error."""
    missing_school_error = when(
        col("rbd").isNull(), raise_error("an eligible enrollment record has no school")
    )
    return coalesce("n_candidates", missing_school_error, lit(0))


def record_outcome() -> Column:
    """Map a record's `stage` to its outcome label."""
    return label("stage", {stage: outcome for outcome, stage in RECORD_STAGES.items()})


class RosterPlan:
    """Apply the roster rules to one set of inputs. Construction validates the level codes and computes the routes.

    `offer` overrides the supplied offer. Methods operate on the source's enrollments unless given
    `records`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        rules: Rules = RULES_2019,
        offer: DataFrame | None = None,
    ):
        self._spark = spark
        self._source = source
        self.rules = rules
        self.offer = (
            read_table(spark, source, "supplied_offer") if offer is None else offer
        )
        self.mergers = read_table(spark, source, "mergers")
        (self.levels,), self.routes = run_concurrently(
            spark,
            lambda: load_validated_lookups(spark, source, "level_codes"),
            lambda: Lookup.computed(
                select_best_routes(build_routes(self.mergers, self.offer)), ROUTE_KEY
            ),
        )

    @cached_property
    def enrollments(self) -> DataFrame:
        return read_table(self._spark, self._source, "enrollments")

    def narrowed_to(self, records: DataFrame) -> "RosterPlan":
        """Return a copy of the plan that uses a batch of `records` as its enrollments, with routes pruned to their schools."""
        plan = copy(self)
        plan.enrollments, plan.routes = records, self.routes.narrowed_to(records, "rbd")
        return plan

    def levelled(self, records: DataFrame | None = None) -> DataFrame:
        """Return every record with its parsed dates, levels and eligibility flags."""
        return with_levels_and_eligibility(
            self.enrollments if records is None else records, self.levels, self.rules
        )

    def eligible(self, records: DataFrame | None = None) -> DataFrame:
        """Return one row per eligible record, with its `n_candidates` and its best `rbd_2019`, if any."""
        enriched = self.levelled(records)
        with_routes = self.routes.attach(
            enriched.filter("eligible"), counted_on=enriched
        )
        return with_routes.withColumn("n_candidates", _candidate_count())

    def candidates(self, records: DataFrame | None = None) -> DataFrame:
        """Return the eligible records that have at least one candidate."""
        return self.eligible(records).filter(has_candidate())

    def winners(
        self,
        *extra_columns: str,
        records: DataFrame | None = None,
        **aggregates: Column
    ) -> DataFrame:
        """Return the roster: each student's top candidate with its `extra_columns`, plus `aggregates` over their candidates."""
        return deduplicate_by_preference(
            self.candidates(records),
            ["sal_run"],
            seat_priority(),
            [*SEAT, *extra_columns],
            **aggregates
        )

    def assessed(self, records: DataFrame | None = None) -> DataFrame:
        """Return every record with its `n_candidates`, its best `rbd_2019` if any, and the `stage` it reaches.

        All records with a candidate are marked 'superseded' here; `winners` determines which are seated.
        """
        is_eligible = col("eligible")
        with_routes = self.routes.attach(self.levelled(records)).withColumns(
            {
                "rbd_2019": when(is_eligible, col("rbd_2019")),
                "n_candidates": when(is_eligible, _candidate_count()).otherwise(0),
            }
        )
        failure_conditions = {
            RECORD_STAGES["withdrawn"]: ~col("active"),
            RECORD_STAGES["not_regular"]: ~col("regular"),
            RECORD_STAGES["no_birth_date"]: col("born").isNull(),
            RECORD_STAGES["too_young"]: ~col("old_enough"),
            RECORD_STAGES["no_level"]: col("cod_nivel").isNull(),
            RECORD_STAGES["level_too_low"]: ~is_eligible,
            RECORD_STAGES["no_offer"]: ~has_candidate(),
        }
        return with_routes.withColumn(
            "stage", first_match(failure_conditions, RECORD_STAGES["superseded"])
        )

    def closest_records(self, *extra_columns: str) -> DataFrame:
        """Return one row per student: the `stage` and `extra_columns` of their highest-stage record, and `n_records`.

        For a student on the roster, this is the record selected by `winners`, and `seated` is true.
        """
        priority = struct("stage", seat_priority().alias("seat"))
        students = deduplicate_by_preference(
            self.assessed(),
            ["sal_run"],
            priority,
            ["stage", *extra_columns],
            n_records=count("*"),
        )
        return students.withColumn("seated", col("stage") > RECORD_STAGES["no_offer"])
