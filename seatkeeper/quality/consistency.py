"""Referential integrity and consistency checks across the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
)

from seatkeeper.functions.columns import first_match, is_true
from seatkeeper.functions.labels import FEE_PAYING_PRIVATE
from seatkeeper.operators.combine import sum_by_key
from seatkeeper.operators.lookup import Lookup
from seatkeeper.plans.lookups import COURSE_KEYS
from seatkeeper.plans.offer import OfferPlan, has_seats
from seatkeeper.plans.roster import RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.sources.tables import Source, read_table, requires_columns

# Relationship name -> (child table, foreign key columns, parent table, referenced columns).
FOREIGN_KEYS = {
    "line_declaration": (
        "course_lines",
        ["id_log_cupo"],
        "declaration_log",
        ["id_log_cupo"],
    ),
    "line_annex": ("course_lines", ["id_sede_anexo"], "annexes", ["id_anexo"]),
    "line_school": ("course_lines", ["rbd"], "schools", ["rbd"]),
    "enrollment_school": ("enrollments", ["rbd"], "schools", ["rbd"]),
    "offer_school": ("supplied_offer", ["rbd"], "schools", ["rbd"]),
    "merger_principal": ("mergers", ["rbd_principal"], "schools", ["rbd"]),
    "enrollment_grade": (
        "enrollments",
        ["cod_ens", "cod_gra"],
        "level_codes",
        ["cod_ens", "cod_gra"],
    ),
}


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List foreign key values that are missing from the table they reference."""

    def read_key_occurrences(
        relationship: str, table_name: str, columns: list[str], count_column: str
    ) -> DataFrame:
        key_values = read_table(spark, source, table_name).select(*columns).dropna()
        key_parts = (
            col(name).alias(f"part_{index}") for index, name in enumerate(columns)
        )
        return key_values.select(
            lit(relationship).alias("link"), *key_parts, lit(1).alias(count_column)
        )

    occurrences = []
    for relationship, (
        child_table,
        child_keys,
        parent_table,
        parent_keys,
    ) in FOREIGN_KEYS.items():
        occurrences += [
            read_key_occurrences(relationship, child_table, child_keys, "n_rows"),
            read_key_occurrences(relationship, parent_table, parent_keys, "n_held"),
        ]
    orphans = sum_by_key(occurrences, ["link", "part_0", "part_1"]).filter(
        col("n_held") == 0
    )
    return orphans.select(
        "link", concat_ws("/", "part_0", "part_1").alias("value"), "n_rows"
    )


def unmatched_catalog_keys(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """List course keys that appear on otherwise valid lines but are missing from the catalog."""
    lines = OfferPlan(spark, source, rules).assessed()
    unmatched = lines.filter(
        col("published") & col("listed") & has_seats() & col("cod_curso").isNull()
    )
    missing_keys = unmatched.groupBy(*COURSE_KEYS).agg(
        count("*").alias("n_lines"),
        count_distinct("rbd").alias("n_schools"),
        F.min("src_order").alias("first_src_order"),
    )
    return missing_keys.withColumnRenamed("specialty", "cod_esp")


def offer_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Reconcile the offer computed from declarations with the supplied offer, per school and level."""
    keys = ["rbd", "cod_nivel"]
    offer = OfferPlan(spark, source, rules).offer()
    computed = offer.select(
        *keys, lit(1).alias("n_computed"), col("total_cupos").alias("seats")
    )
    supplied = (
        read_table(spark, source, "supplied_offer")
        .dropna()
        .select(*keys, lit(1).alias("n_supplied"))
    )
    status_conditions = {
        "computed_only": col("n_supplied") == 0,
        "supplied_only": col("n_computed") == 0,
    }
    status = first_match(status_conditions, "both").alias("status")
    return sum_by_key([computed, supplied], keys).select(
        *keys, status, "n_computed", "seats", "n_supplied"
    )


@requires_columns("enrollments", "tipo_dependencia")
def private_school_seats(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find guaranteed seats at fee-paying private schools and unlisted schools, which should have none."""
    roster = RosterPlan(spark, source, rules).winners("tipo_dependencia")
    seat_counts = roster.groupBy("rbd_2019").agg(
        count("*").alias("n_students"),
        count_if(col("tipo_dependencia") == FEE_PAYING_PRIVATE).alias("n_private"),
    )
    schools = seat_counts.join(
        read_table(spark, source, "schools"), col("rbd") == col("rbd_2019"), "left"
    )
    report = schools.select(
        "rbd_2019", col("rbd").isNotNull().alias("listed"), "n_students", "n_private"
    )
    return report.filter((col("n_private") > 0) | ~col("listed"))


def merger_list_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each merged school for multiple principals, chained mergers, self-mappings and principals without an offer."""
    mergers = read_table(spark, source, "mergers").dropna(subset="rbd")
    merges_into_other = is_true(col("rbd_principal") != col("rbd"))
    indicators = [
        mergers.filter(merges_into_other).select("rbd", lit(1).alias("n_onward")),
        read_table(spark, source, "supplied_offer")
        .dropna()
        .select("rbd", lit(1).alias("n_offered")),
    ]
    principals = Lookup.computed(sum_by_key(indicators, ["rbd"]), ["rbd"]).renamed(
        rbd="rbd_principal"
    )
    merger_pairs = principals.attach(
        mergers.groupBy("rbd", "rbd_principal").count(), spread_by="rbd"
    )
    schools = merger_pairs.groupBy("rbd").agg(
        F.sum("count").alias("n_rows"),
        count_if(merges_into_other).alias("n_principals"),
        bool_or(~merges_into_other).alias("keeps_itself"),
        bool_or(merges_into_other & is_true(col("n_onward") > 0)).alias("chained"),
        bool_or(merges_into_other & ~is_true(col("n_offered") > 0)).alias(
            "principal_without_offer"
        ),
    )
    enrollment_counts = (
        read_table(spark, source, "enrollments")
        .groupBy("rbd")
        .agg(count("*").alias("n_records"))
    )
    return schools.join(enrollment_counts, "rbd", "left").fillna(0, "n_records")
