"""Reports on the version history of seat declarations and its effect on the offer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, max_by, struct, when

from seatkeeper.functions.columns import first_match, is_true
from seatkeeper.functions.dates import month_ends, parse_timestamp
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import unpivot_rows
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.declarations import (
    VERSION_KEY,
    get_latest_versions,
    filter_published,
    recency_sort_key,
    parse_log,
)
from seatkeeper.plans.offer import (
    LINE_STAGES,
    OFFER_KEY,
    CourseLookups,
    OfferPlan,
    line_priority,
    winning_lines,
)
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table, requires_columns

# Schools declare their seats from June to October.
DECLARATION_MONTHS = range(6, 11)
DAY_FIRST_TIMES = ("dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm")


def latest_log_version(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find the latest published version of every school's seat declaration."""
    return get_latest_versions(
        read_table(spark, source, "declaration_log"), rules
    ).drop("n_published")


def log_time_repair_impact(
    spark: SparkSession,
    source: Source,
    rules: Rules = RULES_2019,
    formats: Sequence[str] = DAY_FIRST_TIMES,
) -> DataFrame:
    """List the declarations whose latest published version changes when fallback timestamp `formats` are used.

    `n_repaired` counts a declaration's published rows whose timestamps parse only with those formats.
    """
    repaired_at = parse_timestamp(
        "fecha_ultima_actualizacion", *rules.log_time_formats, *formats
    )
    log = parse_log(read_table(spark, source, "declaration_log"), rules).withColumn(
        "repaired_at", repaired_at
    )
    declarations = log.filter("published").groupBy(*VERSION_KEY)
    latest_versions = declarations.agg(
        F.max(recency_sort_key()).alias("strict"),
        F.max(recency_sort_key("repaired_at")).alias("repaired"),
        (count("repaired_at") - count("updated_at")).alias("n_repaired"),
    )
    return latest_versions.filter(col("strict") != col("repaired")).select(
        *VERSION_KEY,
        col("strict.src_order").alias("strict_src_order"),
        col("repaired.src_order").alias("repaired_src_order"),
        col("repaired.time").alias("repaired_at"),
        "n_repaired",
    )


def declaration_publication_periods(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Derive each declaration's publication periods from the version log.

    State transitions alternate between starting and ending a period, so consecutive transitions
    are paired by row number.
    """
    log = parse_log(read_table(spark, source, "declaration_log"), rules)
    versions = log.select(
        "id_log_cupo", "updated_at", "src_order", "published"
    ).dropna()
    history = add_group_positions(
        versions, ["id_log_cupo"], ["updated_at", "src_order"], previous=["published"]
    )
    is_published = col("published")
    transitions = history.filter(is_published != is_true("previous.published")).select(
        "id_log_cupo",
        "updated_at",
        is_published,
        col("position").alias("version"),
        (col("group_size") + 1).alias("end"),
    )
    numbered_transitions = add_group_positions(
        transitions, ["id_log_cupo"], ["version"]
    )
    return numbered_transitions.groupBy(
        "id_log_cupo", ceil(col("position") / 2).alias("period_no")
    ).agg(
        F.min("updated_at").alias("published_from"),
        F.max(when(~is_published, col("updated_at"))).alias("published_until"),
        (
            F.min(when(is_published, col("end")).otherwise(col("version")))
            - F.min("version")
        ).alias("n_versions"),
    )


@requires_columns("schools", "nombre")
def school_declaration_status(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Report each listed school's seat declaration status, to follow up with schools that have no offer."""
    plan = OfferPlan(spark, source, rules)
    declarations = (
        parse_log(plan.log, rules)
        .groupBy(*VERSION_KEY)
        .agg(
            F.max("published").alias("public"),
            F.max(when(col("published"), col("updated_at"))).alias("last"),
        )
    )
    declaration_stats = declarations.groupBy("rbd").agg(
        count("id_log_cupo").alias("n_declarations"),
        count(when(col("public"), col("id_log_cupo"))).alias("n_published"),
        F.max("last").alias("last_published_at"),
    )
    course_counts = plan.offer().groupBy("rbd").agg(count("*").alias("n_courses"))
    column_by_status = {
        "offering": "n_courses",
        "no_valid_course": "n_published",
        "unpublished": "n_declarations",
    }
    status = first_match(
        {name: col(column) > 0 for name, column in column_by_status.items()},
        "not_declared",
    )
    schools = (
        read_table(spark, source, "schools")
        .join(declaration_stats, "rbd", "left")
        .join(course_counts, "rbd", "left")
    )
    return schools.fillna(0, list(column_by_status.values())).withColumn(
        "status", status
    )


def seat_revision_history(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Track changes in each offered course's seat count between consecutive published declarations."""
    lines = (
        OfferPlan(spark, source, rules)
        .valid()
        .withColumn("total_cupos", col("seats").cast("bigint"))
    )
    revisions = deduplicate_by_preference(
        lines, [*OFFER_KEY, "id_log_cupo"], col("src_order"), ["total_cupos"]
    )
    return add_group_positions(
        revisions, OFFER_KEY, ["id_log_cupo"], previous=["total_cupos"]
    ).select(
        *OFFER_KEY,
        "id_log_cupo",
        col("position").alias("revision"),
        "total_cupos",
        (col("total_cupos") - col("previous.total_cupos")).alias("seat_change"),
        (col("position") == col("group_size")).alias("is_current"),
    )


def stale_offer_courses(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find the offered courses that are missing or have no seats in the school's latest published declaration."""
    lines = (
        OfferPlan(spark, source, rules)
        .assessed()
        .filter(col("published") & col("listed"))
    )
    is_valid = col("stage") == LINE_STAGES["superseded"]
    courses = lines.groupBy(*OFFER_KEY).agg(
        max_by(struct("seats", "id_log_cupo"), when(is_valid, line_priority())).alias(
            "offered"
        ),
        F.max("id_log_cupo").alias("last_mention"),
    )
    # Window partitions are small: a school has at most one row per catalog course, plus one for all unknown courses.
    courses = courses.withColumn(
        "newest_id", F.max("last_mention").over(Window.partitionBy("rbd"))
    )
    return courses.filter(col("offered.id_log_cupo") < col("newest_id")).select(
        *OFFER_KEY,
        col("offered.seats").cast("bigint").alias("total_cupos"),
        "offered.id_log_cupo",
        "newest_id",
        when(col("last_mention") == col("newest_id"), "no_seats")
        .otherwise("omitted")
        .alias("reason"),
    )


def retracted_offer_courses(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find the offered courses whose declaration was retracted: its latest timestamped version is unpublished."""
    plan = OfferPlan(spark, source, rules)
    versions = parse_log(plan.log, rules).dropna(subset="updated_at")
    latest_versions = deduplicate_by_preference(
        versions,
        ["id_log_cupo"],
        struct("updated_at", "src_order"),
        ["published", "updated_at"],
    )
    retracted = latest_versions.filter(~col("published")).select(
        "id_log_cupo", col("updated_at").alias("last_saved_at")
    )
    courses = Lookup.computed(retracted, ["id_log_cupo"]).attach(
        winning_lines(plan.valid()), "inner"
    )
    return courses.drop("src_order")


def offer_as_of_month_ends(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Build a snapshot of the offer as of each month end in the declaration period, aggregated by level."""
    snapshot_dates = [
        str(day)
        for day in month_ends(
            rules.school_year, DECLARATION_MONTHS.start, len(DECLARATION_MONTHS)
        )
    ]
    published_log = parse_log(
        filter_published(read_table(spark, source, "declaration_log"), rules), rules
    )
    first_publications = published_log.groupBy("id_log_cupo").agg(
        F.min("updated_at").cast("date").alias("public_since")
    )
    course_lines = read_table(spark, source, "course_lines")
    publishable = CourseLookups.checked(spark, source).publishable(course_lines, rules)
    published_lines = Lookup.computed(first_publications, ["id_log_cupo"]).attach(
        publishable, "inner", counted_on=course_lines
    )
    seats_by_day = (
        max_by(
            col("seats").cast("bigint"),
            when(col("public_since") <= day, line_priority()),
        ).alias(day)
        for day in snapshot_dates
    )
    courses = published_lines.groupBy(*OFFER_KEY).agg(*seats_by_day)
    snapshots = courses.select(
        "rbd",
        "cod_nivel",
        unpivot_rows({"as_of": day, "seats": col(day)} for day in snapshot_dates),
    )
    return (
        snapshots.dropna(subset="seats")
        .groupBy(col("as_of").cast("date").alias("as_of"), "cod_nivel")
        .agg(
            count_distinct("rbd").alias("n_schools"),
            count("*").alias("n_courses"),
            F.sum("seats").alias("seats"),
        )
    )
