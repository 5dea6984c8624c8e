"""Test derived WARC records, including file round trips, using synthetic valid and corrupt responses."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql.functions import contains, lit

from seatkeeper.llm.derivatives import build_derivatives, derive_records
from seatkeeper.llm.web_archive import parse_record, read_archives, write_archives
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.tables import make_df

PAGE = "<title>A &amp; B</title><meta name=k content=v><p>Señal <a href='/x?a&amp;b'>link</a><script>no</script><p>End"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body: bytes, *http_headers: str, number: int = 1, kind: str = "response"
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n"
        f"WARC-Target-URI: http://a.example/{number}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nX-Note: folded\r\n\tline\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return make_df(spark, [(record,) for record in records], record="binary")


def test_derived_records_reference_response_and_preserve_headers_and_digests():
    source = response(
        PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    metadata, conversion = (parse_record(row.record) for row in derive_records(source))
    assert conversion.block.decode() == "Señal link\nEnd"
    for record, warc_type, concurrent_record in (
        (metadata, "metadata", conversion),
        (conversion, "conversion", metadata),
    ):
        expected = {
            "warc-type": warc_type,
            "warc-refers-to": "<urn:test:1>",
            "warc-concurrent-to": concurrent_record.fields["warc-record-id"],
            "warc-target-uri": "http://a.example/1",
            "warc-date": "2020-02-03T04:05:06Z",
            "warc-source-payload-digest": sha1(PAGE.encode()),
            "warc-block-digest": sha1(record.block),
        }
        assert expected.items() <= record.fields.items()

    envelope = json.loads(metadata.block)["Envelope"]
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]))
        == parse_record(source).headers
    )
    assert ["X-Note", "folded line"] in envelope["WARC-Header-Metadata"]
    assert envelope["Payload-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    expected_html_metadata = {
        "Title": "A & B",
        "Metas": [{"name": "k", "content": "v"}],
        "Links": ["/x?a&b"],
    }
    assert envelope["Payload-Metadata"]["HTML-Metadata"] == expected_html_metadata


@pytest.mark.parametrize(
    ("body", "headers", "text", "problem"),
    [
        (b"", [], "", None),
        (b"<p>\xf1", ["Content-Type: text/html; charset=ISO-8859-1"], "ñ", None),
        (b"<meta charset='windows-1252'>\x80", [], "€", None),
        (
            "<p>ñ".encode("utf-16"),
            ["Content-Type: text/html; charset=ascii"],
            "ñ",
            None,
        ),
        (
            b"a <b>\xff",
            ["Content-Type: text/plain; charset=nonsense"],
            "a <b>\ufffd",
            None,
        ),
        (b"\x89PNG", ["Content-Type: image/png"], "", None),
        (
            b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
            "abc",
            None,
        ),
        (
            b"a body\nnot in chunks",
            ["Transfer-Encoding: chunked"],
            "a body not in chunks",
            None,
        ),
        (gzip.compress(b"<p>packed"), ["Content-Encoding: gzip"], "packed", None),
        (
            b"??",
            ["Content-Encoding: br"],
            "",
            "the body cannot be decoded: unknown encoding br",
        ),
    ],
)
def test_decodes_body_according_to_http_headers(body, headers, text, problem):
    _, conversion = derive_records(response(body, *headers))
    assert (parse_record(conversion.record).block.decode(), conversion.problem) == (
        text,
        problem,
    )


def test_handles_corrupt_and_duplicate_records(spark):
    valid = response(b"fine")
    records = [
        valid,
        valid,
        valid.replace(b"fine", b"fake"),
        valid[:-9],
        b"junk",
        None,
        response(b"", kind="request"),
    ]
    derived_df = build_derivatives(
        with_conflicting_columns(make_records_df(spark, records))
    ).filter("warc_type <=> 'metadata' is false")
    expected = [
        *[("<urn:test:1>", None)] * 2,
        (
            "<urn:test:1>",
            "the block digest does not match; the payload digest does not match",
        ),
        (None, "the record is cut short"),
        *[(None, "not a WARC record")] * 2,
    ]
    assert_rows_equal(derived_df.select("refers_to", "problem"), expected)
    assert derived_df.select("record_id").dropna().distinct().count() == 1


def test_archives_round_trip_from_crawl_files_to_indexed_derivatives(spark, tmp_path):
    bodies = [b"<p>page %d\r\n\r\nWARC/1.0\r\n" % n for n in range(40)] + [
        b"<p>long" * 100_000
    ]
    crawl_records = [response(body, number=n) for n, body in enumerate(bodies)]
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl/0.warc.gz").write_bytes(
        b"".join(map(gzip.compress, crawl_records[:20]))
    )
    (tmp_path / "a crawl/1.warc").write_bytes(b"".join(crawl_records[20:]))
    crawl_df = read_archives(spark, f"{tmp_path}/a crawl").select("record")
    assert_rows_equal(crawl_df, [(record,) for record in crawl_records])

    derived_df = build_derivatives(crawl_df.union(make_records_df(spark, [None])))
    index_df = write_archives(derived_df, f"{tmp_path}/out", max_bytes=1500)
    records_by_id = dict(
        collect_rows(derived_df.select("record_id", "record").dropna())
    )
    assert index_df.count() == len(records_by_id) + 1 == 83
    for row in index_df.dropna(subset="file").collect():
        assert row.file.endswith(f".{row.kind}.gz")
        gzip_member = (tmp_path / "out" / row.file).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member) == records_by_id[row.record_id]

    (tmp_path / "out/lost-attempt.warc.wet.gz").write_bytes(b"\x1f\x8b half a file")
    written_df = read_archives(spark, f"{tmp_path}/out").filter(
        ~contains("record", lit(b"WARC-Type: warcinfo"))
    )
    assert_rows_equal(
        written_df.select("record"), [(record,) for record in records_by_id.values()]
    )


def test_truncated_file_raises_error_with_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        response(b"whole") + response(b"not whole")[:-9]
    )
    with pytest.raises(Exception, match="cut.warc: the record is cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert_rows_equal(
        write_archives(build_derivatives(make_records_df(spark, [])), str(tmp_path)), []
    )
    assert_rows_equal(read_archives(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    ("charset", "body", "text"),
    [
        ("iso-8859-1", b"<p>\x93se\xf1al\x94", "“señal”"),
        ("utf-7", b"<div class=+2AA->a+2AA-</div>", "a\ufffd"),
        ("unheard-of", b"<meta charset=koi8-r><p>\xc4\xc1", "да"),
        ("unheard-of", "<meta charset=utf-16><p>señal".encode(), "señal"),
        ("hex", b"<p>no text codec", ""),
    ],
)
def test_incorrect_charset_does_not_raise(charset, body, text):
    _, conversion = derive_records(
        response(body, f"Content-Type: text/html; charset={charset}")
    )
    assert parse_record(conversion.record).block.decode() == text
    assert (conversion.problem is None) == bool(text)
