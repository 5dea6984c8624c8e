"""Test that every job with a DuckDB reference query returns exactly the same rows as that query."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from seatkeeper.catalog import batch_jobs
from seatkeeper.statements import load_statement
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan

JOBS = batch_jobs()
# These jobs have no exact expected output and are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_age_quantiles",
    "approx_heavy_keys",
    "approx_students_by_area",
    "declared_seats_model",
    "level_imputation_model",
    "roster_audit_sample",
    "school_profile_clusters",
    "transfer_communities",
    "unidentified_children_seats",
    "unidentified_record_linkage",
    "withdrawal_risk_model",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, crowded_spark, given, awkward, empty
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons in a thread pool, since each one alone leaves most cores idle."""
    scenarios = {
        "given": (spark, given),
        "awkward": (crowded_spark, awkward),
        "empty": (spark, empty),
    }

    def check_job(name: str, tables: str) -> None:
        session, data_dir = scenarios[tables]
        result_df = JOBS[name](session, data_dir)
        assert not re.search("Cartesian|NestedLoop|Python", physical_plan(result_df))
        if name in JOBS_WITHOUT_SQL:
            assert_rows_equal(result_df, [])
        else:
            assert_matches_sql(result_df, load_statement(name), data_dir)

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(check_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    comparisons, name, tables
):
    comparisons[name, tables].result()
