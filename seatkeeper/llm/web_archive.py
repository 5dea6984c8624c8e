"""Read and write WARC records (ISO 28500) as DataFrames, writing each record as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing
from functools import partial
from itertools import batched
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from seatkeeper.errors import SourceError
from seatkeeper.filesystem import Location
from seatkeeper.llm import files
from seatkeeper.llm.tasks import Batches, map_batches, slice_batch
from seatkeeper.session import shuffle_partitions

Headers = list[tuple[str, str]]
# The standard requires a date, and output must not depend on when a task ran.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_INDEX = "_index/records"
_GZIP_FORMAT = 16


class WarcRecord(NamedTuple):
    """A parsed record: its ordered headers, the same headers keyed by lowercase name, and its content block."""

    headers: Headers
    fields: dict[str, str]
    block: bytes


def split_message(data: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into start line, headers and body, unfolding multiline headers."""
    header_bytes, separator, body = data.partition(b"\r\n\r\n")
    if b"\n\n" in header_bytes:
        header_bytes, separator, body = data.partition(b"\n\n")
    start_line, *lines = header_bytes.decode(errors="replace").split("\n")
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return start_line.strip(), headers, body


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercase header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_record(data: bytes) -> WarcRecord:
    """Parse a WARC record, raising `ValueError` if it is malformed or truncated."""
    version, headers, body = split_message(data)
    fields = headers_to_dict(headers)
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record")
    if len(body) < int(length):
        raise ValueError("the record is cut short")
    return WarcRecord(headers, fields, body[: int(length)])


def build_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding `Content-Length`."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items() if value])
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest of `data`: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or base32 digest against `data`. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual_digest = hashlib.new(algorithm, data).digest()
    return value == actual_digest.hex() or value.rstrip("=") == base64.b32encode(
        actual_digest
    ).decode().lower().rstrip("=")


def record_id(name: str) -> str:
    """Return a name-based UUID that is deterministic across reruns and task retries."""
    h = hashlib.sha1(name.encode()).hexdigest()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-5{h[13:16]}-8{h[17:20]}-{h[20:32]}>"


def write_archives(
    records_df: DataFrame, folder: str, *, max_bytes: int = 1 << 30, level: int = 1
) -> DataFrame:
    """Write each `record` to a `*.KIND.gz` file according to its `kind`, in a new folder on shared storage.

    Returns the index stored alongside the files: the other columns plus each record's `file`, `offset` and `length`,
    which allow it to be decompressed independently. These three are null for null records. Each file starts
    with a `warcinfo` record and rolls over once it reaches `max_bytes`.
    """
    spark = records_df.sparkSession
    if Location(spark, folder).n_entries():
        raise FileExistsError(f"{folder} is not empty")
    records_df = records_df.drop("file", "offset", "length")
    schema = f"{records_df.drop('record').schema.toDDL()}, file string, offset long, length long"
    index_df = map_batches(
        records_df, partial(_write, folder, max_bytes, level), schema
    )
    index_df.write.parquet(f"{folder}/{_INDEX}")
    return spark.read.schema(index_df.schema).parquet(f"{folder}/{_INDEX}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at `path` into `file` and `record` columns. Each file is streamed by one task.

    If an index from `write_archives` exists, only the files it lists are read. A corrupt file fails the job.
    """
    if Location(spark, f"{path}/{_INDEX}").exists():
        paths_df = spark.read.parquet(f"{path}/{_INDEX}").select(
            concat(lit(f"{path}/"), "file").alias("file")
        )
        paths_df, decode_path = paths_df.dropna().distinct(), str
    else:
        paths_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select(col("_metadata.file_path").alias("file"))
        )
        decode_path = unquote

    def read_partition(batches: Batches) -> Batches:
        for file_path in (
            decode_path(file_path)
            for batch in batches
            for file_path in batch["file"].to_pylist()
        ):
            for records in batched(_iter_records(file_path), 64):
                yield pa.record_batch(
                    {
                        "file": [file_path] * len(records),
                        "record": pa.array(records, pa.binary()),
                    }
                )

    return map_batches(
        paths_df.repartition(shuffle_partitions(spark), "file"),
        read_partition,
        "file string, record binary",
    )


def _iter_records(path: str) -> Iterator[bytes]:
    with files.open_file(path) as file:
        stream: BinaryIO = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            while header_bytes := next((line for line in stream if line.strip()), b""):
                while (line := stream.readline()).strip():
                    header_bytes += line
                length = headers_to_dict(split_message(header_bytes)[1]).get(
                    "content-length", ""
                )
                record = (
                    header_bytes
                    + line
                    + stream.read(int(length) if length.isdecimal() else 0)
                )
                parse_record(record)
                yield record + b"\r\n\r\n"
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise SourceError(f"{path}: {error}") from error


class _RollingArchiveWriter:
    """Writes one task's records of a single kind, rolling over to a new file at `max_bytes`."""

    def __init__(self, folder: str, kind: str, max_bytes: int, level: int):
        self._folder = folder
        self._kind = kind
        self._max_bytes = max_bytes
        self._level = level
        self._file, self._name, self._size = None, "", 0

    def append(self, record: bytes) -> tuple[str, int, int]:
        if self._file is None or self._size >= self._max_bytes:
            self._start_file()
        offset = self._size
        self._write(record)
        return self._name, offset, self._size - offset

    def _start_file(self) -> None:
        self.close()
        self._name = f"{files.unique_attempt_filename('archive')}.{self._kind}.gz"
        self._file, self._size = files.create(f"{self._folder}/{self._name}"), 0
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(self._name),
            "WARC-Date": UNKNOWN_DATE,
            "WARC-Filename": self._name,
            "Content-Type": "application/warc-fields",
        }
        self._write(
            build_record(
                fields, b"software: seatkeeper\r\nformat: WARC File Format 1.1\r\n"
            )
        )

    def _write(self, record: bytes) -> None:
        self._size += self._file.write(
            zlib.compress(record, self._level, _GZIP_FORMAT + zlib.MAX_WBITS)
        )

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _write(folder: str, max_bytes: int, level: int, batches: Batches) -> Batches:
    writers: dict[str, _RollingArchiveWriter] = {}
    with ExitStack() as stack:

        def write_record(kind: str | None, record: bytes | None) -> tuple:
            if record is None:
                return None, None, None
            if kind not in writers:
                writers[kind] = stack.enter_context(
                    closing(
                        _RollingArchiveWriter(folder, kind or "warc", max_bytes, level)
                    )
                )
            return writers[kind].append(record)

        for rows in (
            batch_slice for batch in batches for batch_slice in slice_batch(batch)
        ):
            filenames, offsets, lengths = zip(
                *map(write_record, rows["kind"].to_pylist(), rows["record"].to_pylist())
            )
            rows = rows.drop_columns("record").append_column(
                "file", pa.array(filenames, pa.string())
            )
            rows = rows.append_column("offset", pa.array(offsets, pa.int64()))
            yield rows.append_column("length", pa.array(lengths, pa.int64()))
