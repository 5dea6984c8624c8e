"""Test reports against hand-calculated results on small synthetic datasets, covering ties, boundaries and nulls."""

from datetime import date, datetime

import pytest

from seatkeeper.jobs.roster_updates import roster_upsert_corrections
from seatkeeper.jobs.seat_history import roster_seat_history
from seatkeeper.quality.raw_files import csv_infer_types
from seatkeeper.reports.capacity import (
    top_displacing_schools,
    vacancies_by_region_level,
)
from seatkeeper.reports.continuity import continuity_loss_by_level
from seatkeeper.reports.declarations import (
    latest_log_version,
    log_time_repair_impact,
    offer_as_of_month_ends,
)
from seatkeeper.reports.distributions import age_by_level
from seatkeeper.reports.mobility import monthly_active_enrollment
from seatkeeper.reports.placement import displaced_student_placement
from seatkeeper.reports.what_if import date_repair_impact
from seatkeeper.rules import Rules
from seatkeeper.sources.schemas import RECORD_COLUMNS, SCHEMAS
from tests.compare import assert_rows_equal
from tests.tables import make_df

LOOKUPS = {
    "level_codes": [(110, level, level) for level in (1, 2, 12)],
    "course_catalog": [(9002, 2, 2, 110, "0", 1, 3, 1)],
    "schools": [(100, "A"), (200, "B")],
    "supplied_offer": [(100, 2), (200, 2)],
}


def record(
    student_id,
    rbd,
    level=1,
    joined="2018-03-01",
    withdrawn=None,
    born="2011-05-05",
    region=13,
) -> tuple:
    return student_id, rbd, joined, withdrawn, 110, level, born, region, 1, None


def line(declaration_id: int, rbd: int, seats: int) -> tuple:
    return declaration_id, rbd, None, 110, 2, "0", 3, 1, str(seats)


def make_delivery(file_id: int, sent_at: datetime, *records: tuple) -> tuple:
    lines = (
        ";".join(str(value or "") for value in values[:7])
        for values in (RECORD_COLUMNS, *records)
    )
    return file_id, "late.csv", sent_at, "\n".join(lines).encode()


@pytest.fixture
def tables(spark):
    def build_tables(**overrides: list[tuple]) -> dict:
        source = {}
        for name, schema in SCHEMAS.items():
            rows = (LOOKUPS | overrides).get(name, [])
            indexed_rows = (
                [(i, *row) for i, row in enumerate(rows)]
                if "src_order" in schema
                else rows
            )
            source[name] = make_df(spark, indexed_rows, **schema)
        return source

    return build_tables


def test_continuity_loss_counts_each_record_under_first_matching_cause(spark, tables):
    level_one_rows = [
        record(1, rbd) for rbd in (100, 100, 200, 300, 400, 500, 600, 700)
    ]
    source = tables(
        enrollments=[
            *level_one_rows,
            record(2, 100, withdrawn="2018-05-01"),
            record(3, 100, 2),
            record(None, 200, 2),
        ],
        supplied_offer=[(100, 2), (200, 3), (300, 1), (400, None)],
        mergers=[(500, 200), (500, 300), (600, 300), (600, 100)],
    )
    assert_rows_equal(
        continuity_loss_by_level(spark, source),
        [(1, 8, 3, 2, 1, 2, 0.625), (2, 2, 1, 0, 1, 0, 0.5)],
    )


def test_vacancies_are_not_netted_against_overbooking(spark, tables):
    seated = [record(1, 100), record(2, 200), record(3, 200), record(None, 200)]
    displaced = [
        record(4, 300),
        record(5, 300),
        record(6, 300, region=5),
        record(7, 400, region=None),
    ]
    source = tables(
        enrollments=[*seated, *displaced, record(8, 300, 12)],
        course_lines=[line(1, 100, 2), line(2, 200, 1)],
        declaration_log=[(100, 1, None, 1), (200, 2, None, 1)],
    )
    assert_rows_equal(
        vacancies_by_region_level(spark, source),
        [(13, 2, 1, 2, 3, 2), (None, 2, 0, 0, 1, 1)],
    )


def test_placement_fills_schools_by_descending_vacancies_until_full(spark, tables):
    source = tables(
        enrollments=[
            *(record(student_id, 300) for student_id in (1, 2, 3, 4)),
            record(5, 400, region=None),
        ]
        + [record(9, rbd, withdrawn="2018-05-01") for rbd in (100, 200)],
        course_lines=[line(1, 100, 2), line(2, 200, 1)],
        declaration_log=[(100, 1, None, 1), (200, 2, None, 1)],
    )
    # Queue order follows the MD5 digest of the student ID: 4 (a8...), 1 (c4...), 2 (c8...), 3 (ec...).
    queue = [
        (4, 300, 13, 2, 1, 100),
        (1, 300, 13, 2, 2, 100),
        (2, 300, 13, 2, 3, 200),
        (3, 300, 13, 2, 4, None),
    ]
    assert_rows_equal(
        displaced_student_placement(spark, source), [*queue, (5, 400, None, 2, 1, None)]
    )


def test_top_displacing_schools_breaks_ties_by_lowest_school_id_and_region_code(
    spark, tables
):
    region_13_rows = [record(rbd, rbd) for rbd in range(1, 12)] + [
        record(12, 11),
        record(13, 10, 12),
    ]
    other_region_rows = [
        record(14, 20, region=8),
        record(15, 20, region=5),
        record(16, 30, region=None),
    ]
    expected = [
        (13, 1, 11, 2, 2 / 12),
        *((13, rbd + 1, rbd, 1, 1 / 12) for rbd in range(1, 10)),
    ]
    result_df = top_displacing_schools(
        spark, tables(enrollments=region_13_rows + other_region_rows)
    )
    assert_rows_equal(result_df, [*expected, (5, 1, 20, 2, 1.0), (None, 1, 30, 1, 1.0)])


def test_date_repair_impact_reports_gained_lost_and_moved_seats(spark, tables):
    enrollments = [
        record(1, 100, born="05/05/2011"),
        record(2, 100, withdrawn="20180601"),
        record(3, 100),
        record(3, 200, joined="2018-08-01 08:00"),
        record(4, 100, born="5/5/2011"),
        record(5, 100, withdrawn="31/02/2018"),
        record(None, 200, born=" 2011-05-05 "),
    ]
    expected = [
        (1, "gained", None, None, 100, 2),
        (2, "lost", 100, 2, None, None),
        (3, "moved", 100, 2, 200, 2),
        (None, "gained", None, None, 200, 2),
    ]
    assert_rows_equal(
        date_repair_impact(spark, tables(enrollments=enrollments)), expected
    )


def test_published_declaration_applies_from_month_end_even_if_later_unpublished(
    spark, tables
):
    source = tables(
        course_lines=[
            line(1, 100, 30),
            line(2, 100, 20),
            line(3, 200, 70),
            line(4, 200, 5),
            line(5, 200, 99),
        ],
        declaration_log=[
            (100, 1, "2018-06-30 23:59:59", 1),
            (100, 2, "2018-08-01 00:00:00", 1),
            (100, 2, "2018-09-05 00:00:00", 0),
            (200, 3, "sin fecha", 1),
            (200, 4, "2018-10-31 12:00:00", 1),
            (200, 5, "2018-11-01 00:00:00", 1),
        ],
    )
    expected = [
        (date(2018, 6, 30), 2, 1, 1, 30),
        (date(2018, 7, 31), 2, 1, 1, 30),
        (date(2018, 8, 31), 2, 1, 1, 20),
        (date(2018, 9, 30), 2, 1, 1, 20),
        (date(2018, 10, 31), 2, 2, 2, 25),
    ]
    assert_rows_equal(offer_as_of_month_ends(spark, source), expected)


def test_active_enrollment_includes_join_date_and_excludes_withdrawal_date(
    spark, tables
):
    enrollments = [
        record(1, 100, joined="2018-03-31", withdrawn="2018-05-31"),
        record(1, 200, joined="2018-04-01", withdrawn="2018-06-01"),
        record(None, 100, joined="2018-12-31"),
        record(2, 100, joined="marzo", region=5),
        record(3, 100, joined="2019-01-01", region=None),
    ]
    monthly_df = monthly_active_enrollment(spark, tables(enrollments=enrollments))
    assert_rows_equal(monthly_df.groupBy("cod_region").count(), [(13, 12), (None, 12)])
    expected = [(3, 31, 1, 1), (4, 30, 2, 1), (5, 31, 1, 1), (12, 31, 1, 0)]
    assert_rows_equal(
        monthly_df.filter("n_records > 0"),
        [(13, date(2018, month, day), *n) for month, day, *n in expected],
    )


def test_age_median_and_mode_use_lower_value_on_ties(spark, tables):
    birth_dates = {
        1: "2012-04-01",
        2: "2012-04-01",
        3: "2012-03-31",
        4: "2011-03-31",
        5: "2010-04-01",
        None: "1990-01-01",
    }
    source = tables(
        enrollments=[
            record(student_id, 100, born=born)
            for student_id, born in birth_dates.items()
        ]
    )
    assert_rows_equal(age_by_level(spark, source), [(2, 6, 6, 29, 64 / 6, 7, 6, 3)])


def test_single_nonconforming_value_widens_inferred_column_type(spark, tables):
    content = b'A;b;c;d;e\n" -1 ";9223372036854775807;1;NA;1\n9223372036854775807;9223372036854775808; ;\n'
    source = tables(
        deliveries=[
            (1, "a", datetime(2019, 1, 1), content),
            (2, "b", datetime(2019, 1, 1), b"a\tb\n1\t2"),
        ]
    )
    expected = [
        (1, 1, "a", "integer", 2, 0),
        (1, 2, "b", "number", 2, 0),
        (1, 3, "c", "text", 2, 0),
        (1, 4, "d", "empty", 0, 2),
        (1, 5, "e", "integer", 1, 1),
    ]
    assert_rows_equal(csv_infer_types(spark, source), expected)


LOG = [
    (100, 1, "2018-07-02 09:00:00", 1),
    (100, 1, "2018-07-02 09:00:00", 1),
    (100, 1, "2018-07-01 09:00:00", 1),
    (100, 1, "2018-07-09 09:00:00", 0),
    (None, 1, "01/07/2018 09:00", 1),
    (None, 1, "2018-07-05 09:00:00", 1),
    (200, None, "06/07/2018 09:00:30", 1),
    (300, 3, "06/07/2262 09:00", 1),
]


def test_latest_log_version_prefers_unparseable_timestamp_and_breaks_ties_by_last_row(
    spark, tables
):
    source = tables(declaration_log=LOG)
    school_100_row = (100, 1, datetime(2018, 7, 2, 9), 1)
    assert_rows_equal(
        latest_log_version(spark, source),
        [school_100_row, (None, 1, None, 4), (200, None, None, 6), (300, 3, None, 7)],
    )
    day_first_df = latest_log_version(
        spark, source, Rules(log_time_formats=("dd/MM/yyyy HH:mm",))
    )
    assert_rows_equal(
        day_first_df.filter("id_log_cupo = 1"),
        [school_100_row, (None, 1, datetime(2018, 7, 5, 9), 5)],
    )


def test_additional_time_formats_change_selected_row_or_its_timestamp(spark, tables):
    expected = [
        (None, 1, 4, 5, datetime(2018, 7, 5, 9), 1),
        (200, None, 6, 6, datetime(2018, 7, 6, 9, 0, 30), 1),
    ]
    assert_rows_equal(
        log_time_repair_impact(spark, tables(declaration_log=LOG)), expected
    )
    assert_rows_equal(
        log_time_repair_impact(spark, tables(declaration_log=LOG), formats=()), []
    )


def test_upsert_persists_withdrawals_across_runs(spark, tables, tmp_path):
    enrollments = [record(1, 100, joined="2018-04-01"), record(1, 200)]
    for rbd, expected_change in {
        100: (1, "update", 100, 2, 200, 2),
        200: (1, "delete", 200, 2, None, None),
    }.items():
        delivery = make_delivery(
            rbd, datetime(2019, 1, 1), record(1, rbd, withdrawn="2018-12-01")
        )
        changes_df = roster_upsert_corrections(
            spark, tables(enrollments=enrollments, deliveries=[delivery]), tmp_path
        )
        assert_rows_equal(changes_df, [expected_change])


def test_seat_history_backfills_late_arriving_file_and_omits_changes_reverted_same_day(
    spark, tables, tmp_path
):
    enrollments = [record(1, 100), record(2, 100), record(None, 200)]
    withdrawals = [
        record(student_id, 100, withdrawn="2018-12-01") for student_id in (1, 2)
    ]
    batches = [
        [
            make_delivery(1, datetime(2019, 1, 9), record(1, 100)),
            make_delivery(2, datetime(2019, 1, 5, 9), record(2, 100)),
        ],
        [make_delivery(3, datetime(2019, 1, 5, 8), *withdrawals, record(3, 200))],
    ]
    for batch in [*batches, batches[0]]:
        history_df = roster_seat_history(
            spark, tables(enrollments=enrollments, deliveries=batch), tmp_path
        )
    expected = [
        (1, 1, 100, 2, None, date(2019, 1, 5)),
        (1, 2, 100, 2, date(2019, 1, 9), None),
        (2, 1, 100, 2, None, None),
        (3, 1, 200, 2, date(2019, 1, 5), None),
        (None, 1, 200, 2, None, None),
    ]
    assert_rows_equal(history_df, expected)
