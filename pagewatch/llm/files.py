"""Binary files in the shared folder, written and read by tasks.

Spark has no writer for arbitrary binary files. Paths are URIs of any store
that Arrow reaches (local mounts, HDFS, S3 and others).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import NativeFile, fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def replaced(uri: str) -> Iterator[NativeFile]:
    """A file to write that appears under its name only when it is complete.

    Task retries and speculative copies write the same bytes, so the last to
    finish may replace an earlier one.
    """
    store, path = open_store(uri)
    folder, _, name = path.rpartition("/")
    partial = f"{folder}/_partial-{name}-{uuid4().hex}"
    with store.open_output_stream(partial, compression=None) as out:
        yield out
    store.move(partial, path)
