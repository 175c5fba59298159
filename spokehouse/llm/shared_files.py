"""Files in the folder that all machines of a cluster share (``spark.checkpoint.dir``)."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from spokehouse.sources.warehouse import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """URI of a folder for one run; nothing else writes there."""
    return f"{shared_dir(spark)}/spokehouse-llm/{label}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def mounted(uri: str) -> str:
    """The path under which every machine sees a shared folder; memory mapping needs a mounted one."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri}: files to be memory-mapped need a shared folder that is mounted on every machine")
    return unquote(parts.path)


@contextmanager
def new_array(path: str) -> Iterator[BinaryIO]:
    """A file to write arrays to, one after another. It appears at once or not at all, so a repeated task leaves the same file."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        yield f
    os.replace(part, path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI (local, HDFS or an object store) and the path in it."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file to write that appears under its name once it's complete, so a repeated task replaces it with its like."""
    store, path = file_system(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as f:
        yield f
    store.move(part, path)
