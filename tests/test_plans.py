"""Test the physical plans of queries over the large tables."""

import re

from seatkeeper import OfferPlan, RosterPlan
from seatkeeper.operators.best import top_n_per_key
from seatkeeper.sources.deliveries import LARGE_FILE_BYTES, loaded_records
from seatkeeper.sources.schemas import RECORD_COLUMNS
from seatkeeper.sources.tables import read_table
from seatkeeper.statements import load_statement
from seatkeeper.trace.roster_steps import competing_records
from tests.compare import connect_duckdb, physical_plan, collect_rows

# The JVM interprets methods above this size instead of JIT-compiling them, which is several times slower.
JIT_LIMIT_BYTES = 8000


def test_roster_prunes_columns_pushes_down_filters_and_shuffles_once(spark, given):
    roster_df = RosterPlan(spark, given).winners()
    plan = physical_plan(roster_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan

    scan_pattern = r"enrollments.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)"
    pushed_filters, read_schema = re.search(
        scan_pattern, physical_plan(roster_df, "formatted")
    ).groups()
    assert "In(cod_ens" in pushed_filters
    assert re.findall(r"(\w+):", read_schema) == ["src_order", *RECORD_COLUMNS]


def test_offer_shuffles_once(spark, given):
    plan = physical_plan(OfferPlan(spark, given).offer())
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


def test_only_hot_key_lists_are_broadcast_above_threshold(crowded_spark, awkward):
    plan = physical_plan(RosterPlan(crowded_spark, awkward).winners(), "formatted")
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert broadcast_inputs and all("_lanes" in columns for columns in broadcast_inputs)


def test_top_n_applies_partial_limit_before_shuffle(spark, given):
    df = read_table(spark, given, "enrollments")
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(top_n_per_key(df, ["rbd"], df.src_order, 10)),
    )


def test_raw_files_are_parsed_once_and_only_large_files_are_shuffled(spark, given):
    plan = physical_plan(loaded_records(read_table(spark, given, "deliveries")))
    unshuffled, shuffled = plan.split("Exchange")
    assert (
        f"<= {LARGE_FILE_BYTES}" in unshuffled and f"> {LARGE_FILE_BYTES}" in shuffled
    )
    assert unshuffled.count("regexp_extract(") == shuffled.count("regexp_extract(") == 1
    assert "Python" not in plan


def test_generated_methods_stay_below_jit_limit(spark, given):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for df in (
        RosterPlan(session, given).closest_records("rbd", "age_2019"),
        OfferPlan(session, given).assessed(),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_competing_records_are_sorted_by_preference(spark, awkward):
    assert (
        collect_rows(competing_records(spark, awkward))
        == connect_duckdb(awkward).sql(load_statement("competing_records")).fetchall()
    )
