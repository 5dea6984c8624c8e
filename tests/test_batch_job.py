"""End-to-end tests of the batch job on the example dataset, from raw files to output files."""

import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from seatkeeper import RULES_2019, CsvSource, IntegrityError, RosterPlan, SourceError
from seatkeeper.catalog import batch_jobs
from seatkeeper.jobs.deliverables import (
    OFFER_FILE,
    ROSTER_FILE,
    batch_job,
    chained_offer_roster,
    continuity_report_job,
    course_offer,
    preenrollment_roster,
    roster_with_attributes,
    school_roster_lists,
)
from seatkeeper.jobs.roster_updates import roster_upsert_corrections
from seatkeeper.reports.funnels import filter_funnel
from seatkeeper.sources.schemas import RECORD_COLUMNS, SCHEMAS
from seatkeeper.sources.tables import read_table
from seatkeeper.statements import load_statement
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.example import (
    EXPECTED_OFFER,
    RAW_FILES,
    EXPECTED_ROSTER,
    read_output_text,
    write_example,
)
from tests.tables import make_df, override_tables
from tests.test_statements import JOBS_WITHOUT_SQL


def replace_in_enrollments(old: str, new: str) -> str:
    assert old in RAW_FILES["enrollments"]
    return RAW_FILES["enrollments"].replace(old, new)


def test_batch_job_writes_offer_and_roster_and_returns_audit_trail(
    spark, tmp_path, caplog
):
    output_dir = tmp_path / "not yet" / "there"
    with caplog.at_level(logging.INFO, "seatkeeper"):
        audit_df = batch_job(spark, write_example(tmp_path), output_dir)

    assert read_output_text(output_dir / OFFER_FILE) == EXPECTED_OFFER
    assert read_output_text(output_dir / ROSTER_FILE) == EXPECTED_ROSTER
    steps = [
        ("Oferta 2019 Final", 6, 4),
        ("Ingesta Matrícula Bruta", 20, 7),
        ("Matrícula Post-Filtros y Continuidad", 12, 11),
        ("Nómina Final Preinscripción", 8, 3),
    ]
    assert_rows_equal(audit_df, steps)
    assert caplog.messages == [
        f"{step}: {n_rows} rows, {n_columns} columns"
        for step, n_rows, n_columns in steps
    ]


def test_report_job_writes_reports_and_deliverables(spark, tmp_path):
    continuity_report_job(spark, write_example(tmp_path), tmp_path)

    assert (
        read_output_text(tmp_path / OFFER_FILE),
        read_output_text(tmp_path / ROSTER_FILE),
    ) == (EXPECTED_OFFER, EXPECTED_ROSTER)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report.parquet").drop("n_text"),
        [
            ("offer", 1, None, 6),
            ("funnel", 1, "1. Matrícula Bruta 2018", 20),
            ("funnel", 2, "2. Estudiantes Activos (Regulares)", 18),
            ("funnel", 3, "3. Con Nivel, Edad y Oferta Validada", 12),
            ("funnel", 4, "4. Continuidad Asegurada Final", 8),
            ("region", 1, "Metropolitana", 3),
            ("region", 2, "Valparaíso", 2),
            ("region", 3, "Biobío", 1),
            ("region", 4, None, 1),
            ("administration", 1, "Part. Subvencionado", 3),
            ("administration", 2, "Municipal", 2),
            ("administration", 3, "Adm. Delegada", 1),
            ("administration", 4, "Slep", 1),
        ],
    )


def test_failure_between_steps_keeps_offer_and_rerun_completes(spark, tmp_path, caplog):
    paths = write_example(tmp_path)
    with pytest.raises(SourceError, match="enrollments"):
        batch_job(spark, paths | {"enrollments": f"{tmp_path}/elsewhere.csv"}, tmp_path)
    assert "stopped" in caplog.text
    assert read_output_text(tmp_path / OFFER_FILE) == EXPECTED_OFFER
    assert not (tmp_path / ROSTER_FILE).exists()

    batch_job(spark, paths, tmp_path)
    assert (
        read_output_text(tmp_path / OFFER_FILE),
        read_output_text(tmp_path / ROSTER_FILE),
    ) == (EXPECTED_OFFER, EXPECTED_ROSTER)


@pytest.mark.parametrize(
    ("table", "added"),
    [
        ("annexes", "70;2\n70;3\n"),
        ("annexes", ";2\n;3\n"),
        ("course_catalog", "9002;2;2;110;0;1;3;1\n"),
        ("schools", "100,Otra\n"),
        ("level_codes", "110,1,5\n"),
    ],
)
@pytest.mark.parametrize("job", [continuity_report_job, chained_offer_roster])
def test_duplicate_lookup_key_fails_before_writing_output(
    spark, tmp_path, job, table, added
):
    with pytest.raises(IntegrityError, match=f"{table} repeats 1 key"):
        job(
            spark,
            write_example(tmp_path, **{table: RAW_FILES[table] + added}),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_rejects_offered_course_with_null_level(spark, tmp_path):
    catalog_csv = RAW_FILES["course_catalog"].replace("9001;1;", "9001;;")
    with pytest.raises(IntegrityError, match="no cod_nivel in 1 row"):
        course_offer(
            spark, write_example(tmp_path, course_catalog=catalog_csv), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_rejects_eligible_record_with_null_school(spark, tmp_path):
    paths = write_example(
        tmp_path, enrollments=replace_in_enrollments("\n1;100;", "\n1;;")
    )
    with pytest.raises(Exception, match="eligible enrollment record has no school"):
        preenrollment_roster(spark, paths, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_ignores_withdrawn_record_with_null_school(spark, tmp_path):
    paths = write_example(
        tmp_path, enrollments=replace_in_enrollments("\n3;100;", "\n3;;")
    )
    assert RosterPlan(spark, paths).winners().count() == 8


@pytest.mark.parametrize(
    ("changed", "complaint"),
    [
        ({"mergers": "rbd\n100\n"}, "mergers.*delimiters"),
        ({"level_codes": ""}, "level_codes.*missing or empty"),
        (
            {"enrollments": replace_in_enrollments("sal_fec_nac", "nacimiento")},
            "enrollments.*lacks.*sal_fec_nac",
        ),
    ],
)
def test_source_error_reports_table_and_cause(spark, tmp_path, changed, complaint):
    with pytest.raises(SourceError, match=complaint):
        preenrollment_roster(spark, write_example(tmp_path, **changed), tmp_path)


def make_enrollment_csv(**notes: str) -> str:
    """Build an enrollment CSV with mixed line endings and optional notes keyed by `s<student_id>`."""
    header = RAW_FILES["enrollments"].partition("\n")[0]
    records = (
        f"{n};100;2018-03-01;;110;1;2011-05-05;13;1;{notes.get(f's{n}', '')}"
        for n in range(1000)
    )
    return "".join(
        line + ("\r\n" if n % 2 else "\n") for n, line in enumerate([header, *records])
    )


def test_quoted_newline_with_mixed_line_endings_drops_no_records(spark, tmp_path):
    batch_job(
        spark,
        write_example(tmp_path, enrollments=make_enrollment_csv(s10='"ver\nficha"')),
        tmp_path,
    )
    assert read_output_text(tmp_path / ROSTER_FILE).splitlines()[1:] == [
        f"{n}|100|2" for n in range(1000)
    ]


@pytest.mark.parametrize("later_note", ["", '"a;b"'])
def test_unclosed_quote_fails_before_writing_roster(spark, tmp_path, later_note):
    paths = write_example(
        tmp_path, enrollments=make_enrollment_csv(s10='"ver ficha', s500=later_note)
    )
    with pytest.raises(SourceError, match="enrollments.*never closed.*ver ficha"):
        batch_job(spark, paths, tmp_path)
    assert not (tmp_path / ROSTER_FILE).exists()


def test_reads_each_plain_csv_once_with_broadcast_disabled(
    crowded_spark, tmp_path, monkeypatch
):
    original_parse = CsvSource._parsed

    def parse_and_truncate_file(source, *args):
        parsed = original_parse(source, *args)
        Path(source.path).write_text("")
        return parsed

    monkeypatch.setattr(CsvSource, "_parsed", parse_and_truncate_file)
    report_df = continuity_report_job(crowded_spark, write_example(tmp_path), tmp_path)
    assert_rows_equal(
        report_df.filter("report = 'funnel'").select("n"), [(20,), (18,), (12,), (8,)]
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("enrollments", "cod_region"),
        ("enrollments", "tipo_dependencia"),
        ("schools", "nombre"),
    ],
)
def test_optional_column_is_required_by_jobs_that_use_it(spark, awkward, table, column):
    source = override_tables(
        awkward, **{table: read_table(spark, awkward, table).drop(column)}
    )
    # Skip duplicate_student_ids: it compares whole records using whichever columns are present.
    sql_jobs = set(batch_jobs()) - JOBS_WITHOUT_SQL - {"duplicate_student_ids"}
    for name in (name for name in sql_jobs if column in load_statement(name)):
        with pytest.raises(SourceError, match=f"{table}.*lacks.*{column}"):
            batch_jobs()[name](spark, source)
    assert_matches_sql(batch_job(spark, source), load_statement("batch_job"), awkward)


@pytest.mark.parametrize(
    "job", [preenrollment_roster, school_roster_lists, filter_funnel]
)
def test_rejects_parquet_input_missing_required_column(spark, tmp_path, job):
    paths = write_example(tmp_path)
    read_table(spark, paths, "enrollments").drop("fecha_retiro").write.parquet(
        f"{tmp_path}/short.parquet"
    )
    with pytest.raises(SourceError, match="enrollments.*fecha_retiro"):
        job(spark, paths | {"enrollments": f"{tmp_path}/short.parquet"})


def test_input_with_different_types_and_no_row_numbers_produces_same_roster(
    spark, tmp_path
):
    paths = write_example(tmp_path)
    retyped_df = (
        CsvSource(paths["enrollments"])
        .read(spark)
        .withColumns(
            {
                "sal_run": expr("int(sal_run)"),
                "cod_region": expr("nvl(double(cod_region), double('NaN'))"),
            }
        )
    )
    retyped_df.withColumnRenamed("rbd", "RBD").write.parquet(
        f"{tmp_path}/loose.parquet"
    )
    roster_df = roster_with_attributes(
        spark, paths | {"enrollments": f"{tmp_path}/loose.parquet"}, tmp_path
    )
    assert read_output_text(tmp_path / ROSTER_FILE) == EXPECTED_ROSTER
    assert_rows_equal(roster_df.filter("sal_run = 15"), [(15, 100, 2, None, 5)])


def test_null_student_ids_are_deduplicated_and_sorted_last(spark, tmp_path):
    enrollments_csv = replace_in_enrollments("\n1;100;", "\n;100;").replace(
        "\n4;100;", "\n;100;"
    )
    roster_with_attributes(
        spark, write_example(tmp_path, enrollments=enrollments_csv), tmp_path
    )
    assert (
        read_output_text(tmp_path / ROSTER_FILE)
        == EXPECTED_ROSTER.replace("1|100|0\n4|100|2\n", "") + "|100|0\n"
    )


def test_supports_student_ids_with_check_letter(spark, tmp_path):
    paths = write_example(
        tmp_path, enrollments=replace_in_enrollments("\n12;", "\n12-K;")
    )
    source = paths | {
        "enrollments": CsvSource(paths["enrollments"], text_columns=["sal_run"])
    }
    assert_rows_equal(
        preenrollment_roster(spark, source).filter("sal_run like '12%'"),
        [("12-K", 100, 2)],
    )

    transfer_csv = ";".join(RECORD_COLUMNS) + "\n12-K;200;2018-12-01;;110;1;2011-05-05"
    source["deliveries"] = make_df(
        spark,
        [(1, "a.csv", datetime(2019, 1, 1), transfer_csv.encode())],
        **SCHEMAS["deliveries"],
    )
    changes_df = roster_upsert_corrections(spark, source).filter("change <> 'same'")
    assert_rows_equal(changes_df, [("12-K", "update", 100, 2, 200, 2)])


def test_rules_are_configurable(spark, tmp_path):
    rules = replace(
        RULES_2019,
        age_cutoff=date(2019, 4, 1),
        min_level=-2,
        regular_education=(10, 165),
    )
    roster_df = RosterPlan(spark, write_example(tmp_path), rules).winners()
    assert_rows_equal(roster_df, [(1, 100, 0), (2, 100, 0), (5, 100, 2), (6, 100, -1)])


def test_school_lists_are_sorted_by_school_and_list_position(spark, tmp_path):
    school_roster_lists(spark, write_example(tmp_path), tmp_path)
    assert read_output_text(tmp_path / "school_lists.csv").splitlines()[1:] == [
        "100|1|1|0|false|Escuela Ñandú|6",
        "100|2|4|2|false|Escuela Ñandú|6",
        "100|3|9|2|true|Escuela Ñandú|6",
        "100|4|12|2|false|Escuela Ñandú|6",
        "100|5|13|2|false|Escuela Ñandú|6",
        "100|6|15|2|false|Escuela Ñandú|6",
        "200|1|11|2|true|Liceo Río Claro|2",
        "200|2|14|3|false|Liceo Río Claro|2",
    ]
