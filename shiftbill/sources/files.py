"""Read and write individual files from within Spark tasks."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a PyArrow filesystem and the path within it."""
    if "://" in path:
        return fs.FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
        )
    return fs.LocalFileSystem(), path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, source_path = resolve_filesystem(path)
    return filesystem.open_input_file(source_path)


@contextmanager
def replacing(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that atomically replaces ``path`` when the block exits successfully.

    Data is written to a unique temporary file and then moved into place, so neither a failed task nor concurrent
    task attempts can leave a partial file at ``path``.
    """
    filesystem, target_path = resolve_filesystem(path)
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(temp_path, buffer_size=1 << 16)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, target_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
