"""Tests for reading raw CSV exports from paths. The malformed files are synthetic."""

import csv
import gzip
import io
from random import Random

import pytest

from seatkeeper import CsvSource, SourceError
from seatkeeper.sources.csv_records import joined_lines
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def source(tmp_path):
    def make_source(text: str, **options) -> CsvSource:
        path = tmp_path / "nómina (2).csv"
        path.write_bytes(text.encode(options.get("encoding", "latin-1")))
        return CsvSource(str(path), **options)

    return make_source


@pytest.mark.parametrize(
    ("header", "delimiter", "names"),
    [
        ("a,b;c|d", "|", ["a,b;c", "d"]),
        ("a,b;c", ";", ["a,b", "c"]),
        ('"a|b",c', ",", ["a|b", "c"]),
        ('\r\n\n AÑO\xa0;"dos\nlíneas"', ";", ["año", "dos\nlíneas"]),
    ],
)
def test_detects_delimiter_and_column_names_from_header(
    spark, source, header, delimiter, names
):
    csv_source = source(f"{header}\n1{delimiter}2\n")
    assert (csv_source.header(spark).delimiter, csv_source.header(spark).names) == (
        delimiter,
        names,
    )
    assert csv_source.read(spark).columns == names
    assert_rows_equal(csv_source.read(spark), [("1", "2")])


@pytest.mark.parametrize(
    "text", ["a\tb\n1\t2\n", "a\n1;2\n", "\n\n", '"never closed;a\n1;2\n']
)
def test_rejects_file_without_supported_delimiter(spark, source, text):
    with pytest.raises(SourceError, match="delimiters"):
        source(text).read(spark)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_accents_spaces_and_quotes_and_normalizes_ragged_records(
    spark, source, line_end, caplog
):
    lines = [
        "id;t;ID",
        "1; Ñandú ;x",
        '2.0;"a;""b""";x',
        "",
        "3-K;C:\\;x;surplus",
        "4",
        "NA;#N/A N/A;x",
        '6;"";x',
    ]
    csv_source = source(line_end.join(lines))
    expected = [
        (" Ñandú ", 1),
        ('a;"b"', 2),
        ("C:\\", None),
        (None, 4),
        (None, None),
        (None, 6),
    ]
    df, *counts = csv_source.load(spark, {"t": "string", "id": "bigint"})
    assert_rows_equal(df, expected)
    assert counts == [6, 1, 1, 1, 5]
    assert caplog.messages == [
        f"{csv_source.path} has 1 short and 1 long record(s), 1 unreadable value(s)"
    ]


def test_reads_mixed_line_endings(spark, source):
    csv_source = source("a;b\r\n1;2\n3;4\r\n5;6\n")
    assert_rows_equal(csv_source.read(spark), [("1", "2"), ("3", "4"), ("5", "6")])


def test_quoted_newline_does_not_split_record(spark, source):
    csv_source = source('id,t\n1,"dos\nlíneas"\n2,x\n')
    assert_rows_equal(csv_source.read(spark), [("1", "dos\nlíneas"), ("2", "x")])


@pytest.fixture
def session(spark):
    """Return a session that divides even small files into many input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_multiline_records_across_splits_match_python_csv_reader(session, source):
    rng = Random(1)
    fields = [
        "x",
        '5" disk',
        '"a;b"',
        '"a\nb"',
        '"\r\n\n"',
        '"""\n"""',
        '"\n;"',
        '"' + 'long;""line""\n' * 120 + '"',
    ]
    records = (
        ";".join([str(n), *rng.choices(fields, [90, 9, 9, 9, 9, 9, 9, 1], k=2)])
        for n in range(200)
    )
    text = "n;a;b\n" + "".join(
        record + rng.choice(["\n", "\r\n"]) for record in records
    )
    df = source(text).read(
        session, {"src_order": "bigint", "n": "string", "a": "string", "b": "string"}
    )
    assert [list(row[1:]) for row in sorted(collect_rows(df))] == list(
        csv.reader(io.StringIO(text), delimiter=";")
    )[1:]


def test_single_line_records_skip_multiline_reassembly(session, source, monkeypatch):
    joined_line_counts = []

    def joined_lines_spy(lines, delimiter):
        joined_line_counts.append(lines.count())
        return joined_lines(lines, delimiter)

    monkeypatch.setattr("seatkeeper.sources.csv_files.joined_lines", joined_lines_spy)
    long_field = "a" * 800 + "\n\nb\nc"
    csv_source = source(
        "n;t\n" + "1;x\n" * 300 + f'2;"{long_field}"\n\n' + "3;y\n" * 300
    )
    df, *counts = csv_source.load(session)
    assert_rows_equal(df, [("1", "x"), ("3", "y")] * 300 + [("2", long_field)])
    # Only the four lines of the multiline record and the blank line after it go through reassembly.
    assert (counts, joined_line_counts) == ([601, 0, 0, 0, 0], [5])


def test_lines_inside_quoted_field_are_not_parsed_as_records_or_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('n;t\n1;"a\n8;x\nn;t\nb"\n2;y\n')
    (tmp_path / "2.csv").write_text('n;t\n3;"c\nd"\n4\n')
    df, *counts = CsvSource(str(tmp_path)).load(spark)
    assert_rows_equal(
        df, [("1", "a\n8;x\nn;t\nb"), ("2", "y"), ("3", "c\nd"), ("4", None)]
    )
    assert counts == [4, 1, 0, 0, 1]


def test_rejects_cr_only_line_endings(spark, source):
    with pytest.raises(SourceError, match="line feed"):
        source("a;b\r1;2\r").read(spark)


def test_preserves_source_order_across_splits_and_part_files(session, tmp_path):
    bounds = [0, 900, 905, 905, 2000]
    for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
        (tmp_path / f"part {part}.csv").write_text(
            "n|m\n" + "".join(f"{n}|\n" for n in range(start, end))
        )

    df = CsvSource(str(tmp_path)).read(session, {"src_order": "bigint", "n": "bigint"})
    assert df.rdd.getNumPartitions() > 10
    assert [n for _, n in sorted(collect_rows(df))] == list(range(2000))
    assert df.select("src_order").distinct().count() == 2000


def test_same_named_part_files_in_different_partitions_are_each_read_once(
    spark, tmp_path
):
    for region, records in enumerate(['1|"dos\nlineas"\n2|x\n', "3|y\n"]):
        (tmp_path / f"region={region}").mkdir()
        (tmp_path / f"region={region}" / "part 0.csv").write_text(f"n|t\n{records}")

    df = CsvSource(str(tmp_path)).read(
        spark, {"src_order": "bigint", "n": "bigint", "t": "string"}
    )
    assert [row[1:] for row in sorted(collect_rows(df))] == [
        (1, "dos\nlineas"),
        (2, "x"),
        (3, "y"),
    ]


def test_rejects_part_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a;b\n1;2\n")
    (tmp_path / "2.csv").write_text("b;a\n2;1\n")
    with pytest.raises(SourceError, match="2.csv"):
        CsvSource(str(tmp_path)).read(spark).collect()


def test_reads_gzip_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("a;año\n1;ñ\n".encode("latin-1")))
    assert_rows_equal(
        CsvSource(str(tmp_path / "a.csv.gz")).read(spark, {"año": "string"}), [("ñ",)]
    )


def test_reads_utf8_with_byte_order_mark(spark, source):
    assert_rows_equal(
        source("\ufeffa;b\n1;€\n", encoding="UTF-8").read(
            spark, {"a": "bigint", "b": "string"}
        ),
        [(1, "€")],
    )


def test_infers_schema_from_all_rows(spark, source):
    csv_source = source("id,seats,run,blank\n" + "1,2,3,NA\n" * 500 + "NA,2.5,3-K,\n")
    assert csv_source.infer_schema(spark) == {
        "id": "bigint",
        "seats": "double",
        "run": "string",
        "blank": "string",
    }
    assert_rows_equal(csv_source.preview(spark), [("1", "2", "3", None)])


def test_strict_mode_error_reports_invalid_value(spark, source):
    with pytest.raises(SourceError, match="sal_run is not a bigint: 17-K"):
        source("sal_run;rbd\n17-K;1\n", strict=True).read(
            spark, {"sal_run": "bigint"}
        ).collect()
