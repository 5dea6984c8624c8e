"""Record linkage for enrollments with a missing or placeholder student id.

The roster treats all records with one id as one student, so these children share a single seat. Names are
unavailable, so records are linked by a shared birth date together with one of four match rules:

- *double entry*: one school opens the records on the same day;
- *return*: a school closes a record and later opens another;
- *handover*: one school closes a record at about the time another opens one in the same grade;
- *left open*: a record is never closed, and in mid-year another school of the region opens one in the same grade.

Each arrival is matched against all unmatched departures that satisfy its rule, preferring the same region and education
type. The probability of a coincidental match grows with the candidate pool and is reported as `chance`. In an
evaluation with known ids masked, pairwise recall was 68% on 3,900 records and 64% on 36,500, with a precision of 90%
and 52% respectively.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    inline,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from seatkeeper.functions.dates import parse_date, normalize_date_text
from seatkeeper.operators.combine import unpivot_rows, union_all
from seatkeeper.operators.components import connected_components
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import stored
from seatkeeper.operators.sequence import add_group_positions
from seatkeeper.plans.roster import SEAT, RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.schemas import DATE_COLUMNS
from seatkeeper.sources.tables import Source, read_table, requires_columns

# A new school may open its record some days before the old one closes, or some weeks after.
HANDOVER_DAYS_EARLY, HANDOVER_DAYS_LATE = 7, 21
# Enrollments from this month onward count as transfers rather than start-of-year intake.
MID_YEAR_MONTH = 4
_DAYS_PER_YEAR = 365
# Additional blocking keys for each matching pass, from strictest to loosest.
_MATCH_KEY_PRIORITY = (["cod_region", "cod_ens"], ["cod_region"], ["cod_ens"], [])


def find_placeholder_ids(enrollments: DataFrame, rules: Rules = RULES_2019) -> Lookup:
    """Return the student ids with too many distinct birth dates to belong to one child."""
    by_student = enrollments.dropna(subset="sal_run").groupBy("sal_run")
    birth_date_counts = by_student.agg(
        count_distinct(parse_date("sal_fec_nac")).alias("n_birth_dates")
    )
    placeholder_ids = birth_date_counts.filter(
        col("n_birth_dates") > rules.max_birth_dates
    )
    return Lookup.computed(placeholder_ids.select("sal_run"), ["sal_run"])


@requires_columns("enrollments", "cod_region")
def unidentified_record_linkage(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Assign each record with a missing or placeholder id a `child_id`: the child's minimum `src_order`.

    `n_records` and `n_schools` are counts per child. `chance` is the probability that an unrelated child of the
    same birth year would match the weakest link, and 0 for a single record. Records without a parseable birth date
    are not linked.
    """
    linked = stored(
        _link_unidentified_records(read_table(spark, source, "enrollments"), rules)
    )
    child_stats = linked.rows.groupBy("child_id").agg(
        count("*").alias("n_records"),
        count_distinct("rbd").alias("n_schools"),
        (1 - exp(-F.max("look_alikes"))).alias("chance"),
    )
    with_stats = Lookup(child_stats, ["child_id"], linked.n_bytes).attach(linked.rows)
    return with_stats.select(
        "src_order",
        "sal_run",
        "rbd",
        "born",
        "child_id",
        "n_records",
        "n_schools",
        "chance",
    )


@requires_columns("enrollments", "cod_region")
def unidentified_children_seats(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Return the seats that children with missing or placeholder ids would hold if each had a unique id."""
    plan = RosterPlan(spark, source, rules)
    linked = _link_unidentified_records(plan.enrollments, rules).withColumn(
        "sal_run", col("child_id")
    )
    seats = plan.winners("src_order", records=linked.select(*plan.enrollments.columns))
    return seats.select(col("sal_run").alias("child_id"), "src_order", *SEAT)


def _link_unidentified_records(enrollments: DataFrame, rules: Rules) -> DataFrame:
    """Return the unidentified records with leniently parsed dates and a `child_id`.

    `look_alikes` is the expected number of unrelated children that would match the record's link by coincidence.
    """
    flagged = find_placeholder_ids(enrollments, rules).flag(enrollments, "filler")
    unidentified = flagged.filter(col("filler") | col("sal_run").isNull())
    parsed_dates = {
        name: parse_date(normalize_date_text(raw_col))
        for name, raw_col in DATE_COLUMNS.items()
    }
    singleton_key = when(col("born").isNull(), col("src_order")).alias("alone")
    keys = {
        "birth_year": year("born"),
        "stay": struct("born", "rbd", "joined", singleton_key),
    }
    records = stored(unidentified.withColumns(parsed_dates).withColumns(keys)).rows

    spells = stored(_group_enrollment_spells(records))
    transfers = stored(_link_transfers(spells.rows, rules))
    by_spell = union_all(
        [spells.rows, transfers.rows.withColumnRenamed("target", "stay_id")]
    ).groupBy("stay_id")
    spell_stats = by_spell.agg(
        F.max("stay").alias("stay"), F.max("look_alikes").alias("look_alikes")
    )
    with_spell_ids = Lookup(spell_stats, ["stay"], spells.n_bytes).attach(records)
    components = connected_components(transfers.rows).renamed(node="stay_id")
    return components.attach(with_spell_ids).withColumn(
        "child_id", coalesce("root", "stay_id")
    )


def _group_enrollment_spells(records: DataFrame) -> DataFrame:
    """Aggregate records into one enrollment spell per birth date, school and enrollment date."""
    cohort_keys = ["rbd", "joined", "birth_year"]
    spells = records.groupBy("stay", "born", *cohort_keys).agg(
        F.min("src_order").alias("stay_id"),
        count("*").alias("n_records"),
        when(count("withdrawn") == count("*"), F.max("withdrawn")).alias("withdrawn"),
        F.max("cod_gra").alias("grade"),
        F.max("cod_region").alias("cod_region"),
        F.max("cod_ens").alias("cod_ens"),
    )
    cohort_counts = records.groupBy(*cohort_keys).agg(
        (count_distinct("born") - 1).alias("n_others")
    )
    spells = Lookup.computed(cohort_counts, cohort_keys).attach(
        spells, spread_by="stay_id", counted_on=records
    )
    expected_false_matches = when(
        col("n_records") > 1, col("n_others") / _DAYS_PER_YEAR
    ).otherwise(0)
    return spells.withColumn("look_alikes", expected_false_matches)


def _link_transfers(spells: DataFrame, rules: Rules) -> DataFrame:
    """Link each arrival to an unmatched departure with the same birth date, match rule and blocking keys.

    A matching education type is preferred but not required, since a child who transfers often changes track.
    """
    joined = col("joined")
    withdrawn = col("withdrawn")
    grade = col("grade")
    is_mid_year = joined >= str(date(rules.school_year, MID_YEAR_MONTH, 1))
    window_start = when(
        withdrawn.isNotNull(), greatest(joined + 1, withdrawn - HANDOVER_DAYS_EARLY)
    )

    # Per rule: the area and grade both spells must share, the earliest departure date, and the arrival date.
    match_rules = {
        "return": (col("rbd"), None, window_start, joined),
        "handover": (None, grade, window_start, joined),
        "left open": (
            col("cod_region"),
            grade,
            when(withdrawn.isNull(), joined + 1),
            when(is_mid_year, joined),
        ),
    }
    event_specs = [
        {
            "story": rule_name,
            "area": area,
            "level": level,
            "arrives": is_arrival,
            "day": day,
        }
        for rule_name, (area, level, *days) in match_rules.items()
        for is_arrival, day in zip((False, True), days)
    ]
    events = (
        spells.dropna(subset="born")
        .select("*", unpivot_rows(event_specs))
        .dropna(subset="day")
        .drop("stay")
    )

    block_keys = ["story", "area", "level", "birth_year"]
    is_handover = col("story") == "handover"
    unmatched, matches = events, []
    for extra_keys in _MATCH_KEY_PRIORITY:
        matches.append(
            stored(
                _match_events(unmatched, [*block_keys, "born", *extra_keys]).drop(
                    "born", *extra_keys
                )
            ).rows
        )
        endpoints = [
            {"arrives": False, "stay_id": col("source")},
            {"arrives": True, "stay_id": col("target")},
        ]
        matched = union_all(matches).select("story", unpivot_rows(endpoints))
        unmatched = events.join(matched, ["story", "arrives", "stay_id"], "anti")

    departure_counts = events.groupBy(*block_keys).agg(
        count_if(~col("arrives")).alias("n_leavers")
    )
    window_fraction = when(
        is_handover, (HANDOVER_DAYS_EARLY + HANDOVER_DAYS_LATE) / _DAYS_PER_YEAR
    ).otherwise(1)
    expected_false_matches = (
        (col("n_leavers") - 1) / _DAYS_PER_YEAR * window_fraction
    ).alias("look_alikes")
    pairs = Lookup.computed(departure_counts, block_keys).attach(
        union_all(matches), spread_by="target"
    )
    return pairs.select("source", "target", expected_false_matches)


def _match_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """Match departures (`source`) to arrivals (`target`) one-to-one on `keys`.

    Arrivals are matched greedily in date order. A handover uses the departure that expires first, which leaves the
    most candidates for later arrivals. Under the other rules departures never expire, and the latest is used.
    """
    is_arrival, day = col("arrives"), col("day")
    expiry = when(
        col("story") == "handover", unix_date("withdrawn") + HANDOVER_DAYS_LATE
    )
    departure = struct(
        expiry.alias("lapses"), (-unix_date(day)).alias("age"), "stay_id", "day"
    )
    groups = events.groupBy(*keys).agg(
        sort_array(collect_list(when(~is_arrival, departure))).alias("departures"),
        sort_array(collect_list(when(is_arrival, struct("day", "stay_id")))).alias(
            "arrivals"
        ),
    )

    def match_arrival(state: Column, arrival: Column) -> Column:
        def is_eligible(candidate: Column) -> Column:
            not_expired = candidate["lapses"].isNull() | (
                unix_date(arrival["day"]) <= candidate["lapses"]
            )
            return (candidate["day"] <= arrival["day"]) & not_expired

        def record_match(acc: Column, candidate: Column) -> Column:
            remaining = F.filter(
                acc["waiting"], lambda other: other["stay_id"] != candidate["stay_id"]
            )
            link = struct(
                candidate["stay_id"].alias("source"), arrival["stay_id"].alias("target")
            )
            return struct(
                remaining.alias("waiting"),
                array_append(acc["links"], link).alias("links"),
            )

        return aggregate(
            F.slice(F.filter(state["waiting"], is_eligible), 1, 1), state, record_match
        )

    empty_links = array().cast("array<struct<source: bigint, target: bigint>>")
    initial_state = struct(
        col("departures").alias("waiting"), empty_links.alias("links")
    )
    links = aggregate(
        "arrivals", initial_state, match_arrival, lambda state: state["links"]
    )
    return groups.filter(size("departures") > 0).select(*keys, inline(links))
