"""Tests for parsing files stored in a table, checked against Python's csv module. All data is synthetic."""

import csv
import io
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from seatkeeper.functions.delimited import join_fields
from seatkeeper.jobs.ingest import csv_enrollment_load, csv_standardize
from seatkeeper.quality.raw_files import csv_load_audit
from seatkeeper.sources.deliveries import (
    explode_records,
    loaded_records,
    read_inbox,
    with_format,
)
from seatkeeper.sources.schemas import RECORD_COLUMNS, SCHEMAS
from tests.compare import assert_rows_equal, largest_partition_fraction, collect_rows
from tests.tables import make_df

HEADER = ";".join(RECORD_COLUMNS).encode()
FIELDS = st.text('ab ñ|;,"\\\r\n\x85', max_size=6)
FILES = st.tuples(
    st.sampled_from("|;,"),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=5),
)


def deliveries(spark, *contents: bytes):
    rows = [
        (file_id, "a.csv", datetime(2019, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, rows, **SCHEMAS["deliveries"])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(FILES, min_size=20, max_size=30))
def test_csv_writer_output_round_trips(spark, file_specs):
    contents, expected = [], []
    for file_id, (delimiter, quoting, records) in enumerate(file_specs):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(
            [["x", "y"], *records]
        )
        contents.append(buffer.getvalue().encode("latin-1"))
        expected += [
            (file_id, record_no, record)
            for record_no, record in enumerate([["x", "y"], *records])
        ]

    parsed_df = explode_records(with_format(deliveries(spark, *contents)), lit(True))
    assert_rows_equal(parsed_df, expected)
    for fields, line in collect_rows(parsed_df.select("fields", join_fields("fields"))):
        assert (next(csv.reader([line], delimiter="|")) or [""]) == fields


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.binary(max_size=30) | FIELDS.map(lambda text: text.encode("latin-1")),
        min_size=40,
        max_size=60,
    )
)
def test_arbitrary_bytes_do_not_fail_load(spark, payloads):
    files_df = deliveries(
        spark, *payloads, *(HEADER + b"\n" + content for content in payloads)
    )
    audit_df = csv_load_audit(spark, {"deliveries": files_df}).filter(
        "status = 'loaded'"
    )
    assert sum(n for (n,) in collect_rows(audit_df.select("n_records"))) == len(
        collect_rows(loaded_records(files_df))
    )


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    files_df = deliveries(
        spark, HEADER + b';note\n1;1;;;;;;5" tall\n2;1;;;;;;\n3;1;;;;;;6" tall\n'
    )
    assert_rows_equal(loaded_records(files_df).select("sal_run"), [(1,), (2,), (3,)])


def test_large_file_is_fully_parsed_across_partitions(spark):
    long_text = 'a""\n;' * 200_000
    files_df = deliveries(
        spark, HEADER + f'\n1;1;"{long_text}"\n'.encode() + b"2;1\n" * 100_000
    )
    summary_df = loaded_records(files_df).select(
        F.max("record_no"), F.max(length("fecha_incorporacion"))
    )
    assert_rows_equal(summary_df, [(100_001, 800_000)])
    assert (
        largest_partition_fraction(loaded_records(files_df).select("record_no")) < 0.2
    )


def test_quarantines_invalid_files_with_reason(spark, tmp_path):
    incomplete_header = HEADER.replace(b"rbd;", b"").replace(b"cod_gra;", b"")
    source = {
        "deliveries": deliveries(
            spark, HEADER + b"\n1;2", b"\n", b"a\tb", incomplete_header
        )
    }
    csv_enrollment_load(spark, source, tmp_path)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantined_files.parquet").select(
            "content", "status", "missing"
        ),
        [
            (b"\n", "empty", None),
            (b"a\tb", "no_delimiter", None),
            (incomplete_header, "missing_columns", "cod_gra,rbd"),
        ],
    )
    csv_standardize(spark, source, tmp_path)
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files.parquet")
    assert_rows_equal(
        unreadable_df, [(1, "a.csv", "empty"), (2, "a.csv", "no_delimiter")]
    )
    assert ("0|1|1|2|||||",) in collect_rows(
        spark.read.text(f"{tmp_path}/standardized.txt")
    )


def test_reads_inbox_directory_as_deliveries_table(spark, tmp_path):
    (tmp_path / "liceo").mkdir()
    (tmp_path / "liceo" / "a.csv").write_bytes(HEADER + b"\n7;100")
    assert_rows_equal(
        loaded_records(read_inbox(spark.read, str(tmp_path))).select("sal_run", "rbd"),
        [(7, 100)],
    )
