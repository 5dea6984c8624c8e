"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports.

Each task attempt writes to a unique filename and returns that name as a row. Spark keeps only the rows from the
attempt it accepts, so a failed or duplicate attempt can leave an orphaned file but never corrupts the result.
"""

import os
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file:").removeprefix("//")
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def unique_attempt_filename(stem: str) -> str:
    """Generate a filename unique to this task attempt."""
    return f"{stem}-{uuid4().hex[:12]}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)
