"""Deriving metadata (WAT) and plain-text (WET) records from the responses in a web archive."""

import codecs
import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from seatkeeper.llm.markup import Page, attributes, parse_page
from seatkeeper.llm.tasks import map_slices
from seatkeeper.llm.web_archive import (
    UNKNOWN_DATE,
    WarcRecord,
    build_record,
    headers_to_dict,
    digest,
    digest_matches,
    parse_record,
    record_id,
    split_message,
)

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+) *(?:;[^\n]*)?\r?\n")
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
# What a page that declares one of these codecs is really written in, as browsers assume.
_CODEC_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
}
# Beyond this a compressed body is taken for an attack, and reported instead of unpacked.
MAX_DECOMPRESSED_BYTES = 1 << 28


class DerivedRecord(NamedTuple):
    """One row of the result."""

    kind: str | None = None
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    concurrent_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    content_length: int | None = None
    record: bytes | None = None


_TYPES = dict.fromkeys(DerivedRecord._fields, ("string", pa.string()))
_TYPES |= {"content_length": ("long", pa.int64()), "record": ("binary", pa.binary())}


def build_derivatives(records: DataFrame) -> DataFrame:
    """Turn each WARC `record` of type response into a metadata and a conversion record, as rows of `Derived`.

    Both name the response in WARC-Refers-To, and each other in WARC-Concurrent-To. The metadata is JSON with all
    WARC and HTTP headers of the response, its digests, and the page's title, meta tags and links. The conversion is
    the visible text in UTF-8, a line per block; it is empty for an empty body or one that is not text.

    Other types of record give no row. A null or unreadable record gives one row with only a `problem`. A digest
    that does not match, or a body that cannot be decoded, is named in the `problem` of both rows. New ids depend
    only on the response, so a repeated response gives the same rows again. Other columns are ignored.
    """
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in _TYPES.items())
    return map_slices(records.select("record"), _derive_batch, schema)


def _derive_batch(records: pa.RecordBatch) -> dict:
    rows = [
        row
        for data in records["record"].to_pylist()
        for row in derive_records(data or b"")
    ]
    columns = list(zip(*rows)) or [()] * len(_TYPES)
    return {
        name: pa.array(values, kind)
        for (name, (_, kind)), values in zip(_TYPES.items(), columns)
    }


def derive_records(data: bytes) -> Iterator[DerivedRecord]:
    """The rows for one record."""
    try:
        source = parse_record(data)
    except ValueError as error:
        yield DerivedRecord(problem=str(error))
        return
    if source.fields.get("warc-type", "").lower() != "response":
        return

    response = _read_response(source)
    source_id = source.fields.get("warc-record-id") or record_id(digest(data))
    uri = source.fields.get("warc-target-uri")
    date = source.fields.get("warc-date")
    metadata_id = record_id(f"metadata {source_id}")
    conversion_id = record_id(f"conversion {source_id}")
    metadata = json.dumps({"Envelope": response.envelope}, separators=(",", ":"))
    for kind, warc_type, own_id, other_id, content_type, content in (
        (
            "warc.wat",
            "metadata",
            metadata_id,
            conversion_id,
            "application/json",
            metadata,
        ),
        (
            "warc.wet",
            "conversion",
            conversion_id,
            metadata_id,
            "text/plain; charset=utf-8",
            response.text,
        ),
    ):
        block = content.encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": own_id,
            "WARC-Date": date or UNKNOWN_DATE,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": other_id,
            "WARC-Truncated": source.fields.get("warc-truncated"),
            "WARC-Source-Payload-Digest": response.payload_digest,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        links = own_id, source_id, other_id, uri, date
        digests = response.payload_digest, fields["WARC-Block-Digest"]
        yield DerivedRecord(
            kind,
            warc_type,
            *links,
            *digests,
            response.problem,
            len(block),
            build_record(fields, block),
        )


class _Response(NamedTuple):
    envelope: dict
    text: str
    payload_digest: str
    problem: str | None


def _read_response(source: WarcRecord) -> _Response:
    is_http = source.block.startswith(b"HTTP/")
    status_line, headers, body = (
        split_message(source.block) if is_http else (None, [], source.block)
    )
    named = (
        headers_to_dict(headers)
        if is_http
        else {"content-type": source.fields.get("content-type", "")}
    )
    payload = (
        _decode_chunked_body(body)
        if "chunked" in named.get("transfer-encoding", "").lower()
        else body
    )

    block_digest = source.fields.get("warc-block-digest")
    payload_digest = source.fields.get("warc-payload-digest")
    problems = []
    if digest_matches(block_digest, source.block) is False:
        problems.append("the block digest does not match")
    # Crawlers disagree on whether the payload includes the chunk sizes.
    if digest_matches(payload_digest, payload) is False and not digest_matches(
        payload_digest, body
    ):
        problems.append("the payload digest does not match")
    payload_digest = payload_digest or digest(payload)
    http = {
        "Status-Line": status_line,
        "Headers": headers,
        "Entity-Length": len(payload),
        "Entity-Digest": payload_digest,
    }

    text = ""
    media_type = named.get("content-type", "").partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES or media_type.startswith("text/"):
        try:
            unpacked = _decompress_payload(
                payload, named.get("content-encoding", "").lower()
            )
            text = _decode_body(unpacked, named.get("content-type", ""))
        except (ValueError, LookupError, zlib.error) as error:
            problems.append(f"the body cannot be decoded: {error}")
    if media_type in _HTML_TYPES:
        page = parse_page(text)
        http["HTML-Metadata"] = _page_metadata(page)
        text = "\n".join([block.text for block in page.blocks()])

    envelope = {
        "WARC-Header-Metadata": source.headers,
        "Block-Digest": block_digest or digest(source.block),
        "Payload-Metadata": http,
    }
    return _Response(envelope, text, payload_digest, "; ".join(problems) or None)


def _page_metadata(page: Page) -> dict:
    links = [
        link
        for raw in page.anchors
        if (link := attributes(raw).get("href")) is not None
    ]
    return {
        "Title": page.title,
        "Metas": [attributes(raw) for raw in page.metas],
        "Links": links,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Some crawlers store the body decoded but keep the header, so a body without chunks stays as it is."""
    chunks, place = [], 0
    while (size_line := _CHUNK_SIZE.match(body, place)) and (
        size := int(size_line[1], 16)
    ):
        place = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : place])
    return b"".join(chunks) if chunks or size_line else body


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown encoding {encoding}")
    has_header = payload.startswith((b"\x1f\x8b", b"\x78"))
    stream = zlib.decompressobj(32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS)
    unpacked = stream.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if stream.unconsumed_tail:
        raise ValueError(f"it unpacks to more than {MAX_DECOMPRESSED_BYTES} bytes")
    return unpacked


def _decode_body(body: bytes, content_type: str) -> str:
    """A byte-order mark decides, then the HTTP header, then a meta tag, and otherwise it is UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if (
        body.startswith(codecs.BOM_UTF8)
        or (codec := _detect_codec(body, content_type)) == "utf-8"
    ):
        return body.decode("utf-8-sig", "replace")
    # Some codecs let half a surrogate pair through, which no later step could encode.
    return (
        body.decode(codec, "replace")
        .encode("utf-16-le", "surrogatepass")
        .decode("utf-16-le", "replace")
    )


def _detect_codec(body: bytes, content_type: str) -> str:
    if in_header := _extract_codec(content_type):
        return in_header
    in_page = _extract_codec(body[:1024].decode("latin-1"))
    # A page in which that tag could be read byte by byte is not in UTF-16, whatever it says.
    return in_page if in_page and not in_page.startswith("utf-16") else "utf-8"


def _extract_codec(text: str) -> str | None:
    try:
        name = (label := _CHARSET.search(text)) and codecs.lookup(label[1]).name
    except LookupError:
        return None
    return _CODEC_OVERRIDES.get(name, name)
