"""What-if analysis of the roster under alternative rules. Each report evaluates all its scenarios in one scan."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, max_by, struct, when

from seatkeeper.functions.columns import first_match
from seatkeeper.functions.dates import month_ends, normalize_date_text
from seatkeeper.operators.combine import unpivot_rows
from seatkeeper.plans.roster import SEAT, RosterPlan, seat_priority
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.schemas import DATE_COLUMNS
from seatkeeper.sources.tables import Source


def age_cutoff_sensitivity(
    spark: SparkSession,
    source: Source,
    rules: Rules = RULES_2019,
    months_around: int = 3,
) -> DataFrame:
    """Compute the roster size with the age cutoff set to each month end around the configured cutoff."""
    cutoffs = month_ends(
        rules.age_cutoff.year,
        rules.age_cutoff.month - months_around,
        2 * months_around + 1,
    )
    candidates = RosterPlan(
        spark, source, replace(rules, age_cutoff=cutoffs[-1])
    ).candidates()
    students = candidates.groupBy("sal_run").agg(F.min("born").alias("born"))

    def count_eligible(cutoff: date) -> Column:
        return count_if(
            col("born") <= str(replace(rules, age_cutoff=cutoff).latest_birth_date)
        )

    roster_sizes = students.select(
        count_eligible(rules.age_cutoff).alias("actual"),
        *(count_eligible(cutoff).alias(str(cutoff)) for cutoff in cutoffs)
    )
    unpivoted = roster_sizes.select(
        "actual",
        unpivot_rows(
            {"cutoff": str(day), "n_students": col(str(day))} for day in cutoffs
        ),
    )
    difference = (col("n_students") - col("actual")).alias("difference")
    return unpivoted.select(col("cutoff").cast("date"), "n_students", difference)


def date_repair_impact(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """List the students whose seat would change if dates in other common formats were parsed instead of nulled."""
    plan = RosterPlan(spark, source, rules)

    def select_best_seat(variant: str) -> Column:
        return max_by(struct(*SEAT), when(col(variant), seat_priority())).alias(variant)

    seats = (
        plan.candidates(_expand_date_variants(plan.enrollments))
        .groupBy("sal_run")
        .agg(select_best_seat("strict"), select_best_seat("repaired"))
    )
    strict = col("strict")
    repaired = col("repaired")
    return seats.filter(~strict.eqNullSafe(repaired)).select(
        "sal_run",
        first_match(
            {"gained": strict.isNull(), "lost": repaired.isNull()}, "moved"
        ).alias("change"),
        strict["rbd_2019"].alias("strict_rbd"),
        strict["cod_nivel_2019"].alias("strict_nivel"),
        repaired["rbd_2019"].alias("repaired_rbd"),
        repaired["cod_nivel_2019"].alias("repaired_nivel"),
    )


def _expand_date_variants(records: DataFrame) -> DataFrame:
    """Explode records into raw and normalized date variants, flagged as `strict` and `repaired`.

    A record whose dates are unchanged by normalization yields a single row with both flags set.
    """
    date_columns = list(DATE_COLUMNS.values())
    raw_dates = struct(*date_columns)
    normalized_dates = col("mended")
    variants = when(raw_dates == normalized_dates, array(raw_dates)).otherwise(
        array(raw_dates, normalized_dates)
    )
    return (
        records.withColumn(
            "mended",
            struct(*(normalize_date_text(name).alias(name) for name in date_columns)),
        )
        .select("*", explode(variants).alias("dates"))
        .withColumns(
            {
                "strict": col("dates") == raw_dates,
                "repaired": col("dates") == normalized_dates,
            }
        )
        .withColumns({name: col("dates")[name] for name in date_columns})
    )
