"""CLI tests on the example dataset."""

import pytest

from seatkeeper.cli import main
from seatkeeper.jobs.deliverables import OFFER_FILE, ROSTER_FILE
from seatkeeper.sources.tables import read_table
from tests.example import (
    EXPECTED_OFFER,
    RAW_FILES,
    EXPECTED_ROSTER,
    read_output_text,
    write_example,
)


@pytest.fixture
def inputs(spark, tmp_path) -> list[str]:
    return [f"--input={name}={path}" for name, path in write_example(tmp_path).items()]


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"batch_job", "count_by_region", "roster_stream"} <= set(descriptions)


def test_peek_previews_raw_file(spark, tmp_path, capsys):
    assert main(["peek", write_example(tmp_path)["schools"], "--types"]) == 0
    stdout = capsys.readouterr().out
    assert stdout.startswith("delimiter: ,\ntypes: rbd bigint, nombre string")
    assert "Escuela Ñandú" in stdout and "Liceo" not in stdout


def test_runs_batch_job_from_input_paths(inputs, tmp_path, capsys):
    assert main(["run", "batch_job", *inputs, "--output", str(tmp_path)]) == 0
    assert (
        read_output_text(tmp_path / OFFER_FILE),
        read_output_text(tmp_path / ROSTER_FILE),
    ) == (EXPECTED_OFFER, EXPECTED_ROSTER)
    assert "Oferta 2019 Final" in capsys.readouterr().out


def test_reads_landed_log_with_extra_timestamp_format(spark, tmp_path, capsys):
    day_first_log = RAW_FILES["declaration_log"].replace(
        "sin fecha", "31/12/2018 07:30"
    )
    path = write_example(tmp_path, declaration_log=day_first_log)["declaration_log"]
    assert main(["land", f"declaration_log={path}", "--output", str(tmp_path)]) == 0
    assert (
        main(
            [
                "run",
                "latest_log_version",
                "--data",
                str(tmp_path),
                "--log-time-format",
                "dd/MM/yyyy HH:mm",
            ]
        )
        == 0
    )
    assert "2018-12-31 07:30:00" in capsys.readouterr().out
    assert main(["land", f"schools={path}", "--output", str(tmp_path)]) == 1


def test_saves_report_with_rule_override(inputs, tmp_path):
    assert (
        main(
            [
                "run",
                "filter_funnel",
                *inputs,
                "--age-cutoff",
                "2019-04-01",
                "--save",
                f"{tmp_path}/f.csv",
            ]
        )
        == 0
    )
    assert read_output_text(tmp_path / "f.csv").endswith(
        "Continuidad Asegurada Final|9\n"
    )


def test_detects_format_of_inbox_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "late.csv").write_text("RBD;Año\n", encoding="latin-1")
    assert (
        main(
            [
                "run",
                "csv_detect_format",
                "--inbox",
                f"{tmp_path}/inbox",
                "--save",
                f"{tmp_path}/f.csv",
            ]
        )
        == 0
    )
    assert read_output_text(tmp_path / "f.csv").endswith('|;|2|"[""rbd"",""año""]"\n')


def test_stream_processes_available_data_and_stops(spark, inputs, tmp_path, capsys):
    read_table(spark, write_example(tmp_path), "enrollments").write.parquet(
        f"{tmp_path}/enrollments/monday"
    )
    assert (
        main(
            [
                "stream",
                "funnel_stream",
                *inputs,
                "--landing",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert "|5|3|3|3|3|" in capsys.readouterr().out.replace(" ", "")


def test_stream_deduplicates_redelivered_inbox_files(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    for name in ("first.csv", "sent again.csv"):
        (tmp_path / "inbox" / name).write_text(
            RAW_FILES["enrollments"], encoding="latin-1"
        )
        assert (
            main(
                [
                    "stream",
                    "delivery_stream",
                    "--inbox",
                    f"{tmp_path}/inbox",
                    "--output",
                    f"{tmp_path}/out",
                ]
            )
            == 0
        )
        assert "|200|1|4|3|" in capsys.readouterr().out.replace(" ", "")


def test_missing_input_logs_error_and_exits_nonzero(spark, caplog):
    assert main(["run", "latest_log_version"]) == 1
    assert "cannot read declaration_log" in caplog.text
