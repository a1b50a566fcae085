"""Binary files beside Spark tables: opened from tasks by the address that Spark uses."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def located(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of ``file:/a``, ``hdfs://host/a``, ``s3://bucket/a`` or ``/a``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


@contextmanager
def replaced(address: str) -> Iterator[NativeFile]:
    """Write a file under another name and give it its own when it is whole.

    A task that is lost or runs twice leaves either no file or the same file.
    """
    system, path = located(address)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, path)


def opened(address: str) -> NativeFile:
    """A file open for reads at any position."""
    system, path = located(address)
    return system.open_input_file(path)
